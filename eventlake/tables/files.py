"""Minimal file and directory operations for any file system that Spark supports."""

from pyspark.sql import SparkSession


class HadoopFiles:
    """Wraps the Hadoop FileSystem for paths under ``root``. Exposes no delete operation."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        hadoop = spark._jvm.org.apache.hadoop
        self._path = hadoop.fs.Path
        self._paths_of = hadoop.fs.FileUtil.stat2Paths
        self._as_text = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._fs.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create ``path`` and its parents, unless they exist."""
        self._fs.mkdirs(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the entry names in ``directory``, or an empty list if it doesn't exist."""
        path = self._path(directory)
        if not self._fs.exists(path):
            return []
        # Fetch the listing as one string, "{dir/a,dir/b}", to avoid a slow Py4J call per entry.
        listing = self._as_text(self._paths_of(self._fs.listStatus(path)))
        prefix = self._fs.makeQualified(path).toString()
        return [entry[:-1] for entry in listing.split(f"{prefix}/")[1:]]

    def size(self, *directories: str) -> int:
        """Return the total size of ``directories`` in bytes."""
        return sum(
            self._fs.getContentSummary(self._path(path)).getLength()
            for path in directories
        )

    def read_text(self, path: str) -> str:
        """Read the contents of a small text file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_dir: str, target: str) -> None:
        """Rename the completed ``staging_dir`` to ``target``, failing if it is already published.

        Hadoop moves a directory *into* an existing target. The name of ``staging_dir`` must
        therefore start with an underscore, so Spark readers ignore it if this writer loses a race.
        """
        if self.exists(target):
            raise FileExistsError(f"another writer has published {target}")
        if not self._fs.rename(self._path(staging_dir), self._path(target)):
            raise OSError(f"could not rename {staging_dir} to {target}")
        if self.exists(f"{target}/{staging_dir.rpartition('/')[2]}"):
            raise FileExistsError(f"another writer has published {target}")
