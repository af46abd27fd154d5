"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the path, or its child `name` if given, exists."""
        return self._files.exists(self._path.suffix(f"/{name}"))

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch all paths as one string, `{a,b}`, to avoid three JVM calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        if len(paths) == 0:
            return []
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return f",{listing[1:-1]}".split(f",{paths[0].toString().rpartition('/')[0]}/")[
            1:
        ]

    def fingerprint(self) -> str:
        """Return a metadata fingerprint that changes when files at the path are added or rewritten."""
        status = self._files.getFileStatus(self._path)
        summary = self._files.getContentSummary(self._path)
        return f"{status.getPath()} {status.getModificationTime()} {summary.getFileCount()} {summary.getLength()}"

    def make_folder(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def write_note(self, name: str, text: str) -> None:
        """Create the small text file `name` in the directory, failing if it already exists."""
        with closing(
            self._files.create(self._path.suffix(f"/{name}"), False)
        ) as stream:
            stream.write(text.encode())

    def read_note(self, name: str) -> str:
        """Read the small text file `name` from the directory."""
        with closing(self._files.open(self._path.suffix(f"/{name}"))) as stream:
            return bytes(stream.readAllBytes()).decode()
