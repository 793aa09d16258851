"""Entry point for ``spark-submit``. Accepts the same arguments as the ``eventlake`` CLI."""

import sys

from eventlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
