"""Entry point for ``python -m eventlake``."""

import sys

from eventlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
