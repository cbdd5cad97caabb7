"""File utilities built on the Hadoop FileSystem API, so they support any path that Spark can read."""

import re
from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def encode_path_segment(label: str) -> str:
    """Encode a label as a collision-free path segment that is safe on any file system."""
    return re.sub(r"[^A-Za-z0-9.-]", lambda match: f"_{ord(match[0]):x}_", label)


class Location:
    """A file or directory on any Hadoop-compatible file system. `str()` returns the path to pass to Spark."""

    def __init__(
        self, spark: SparkSession, path: "str | Location", size: int | None = None
    ):
        self._spark = spark
        self._path = str(path).rstrip("/")
        self._size = size
        self._hadoop: tuple[JavaObject, JavaObject] | None = None

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, child: str) -> "Location":
        return Location(self._spark, f"{self._path}/{child}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(self._spark, self._path.rpartition("/")[0])

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, for readers that would expand them."""
        return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self._path)

    @property
    def uri(self) -> str:
        """The path as a percent-encoded URI."""
        return self.hadoop()[1].toUri().toString()

    def hadoop(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop `FileSystem` and `Path` for this location."""
        if self._hadoop is None:
            path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._path)
            self._hadoop = (
                path.getFileSystem(self._spark._jsc.hadoopConfiguration()),
                path,
            )
        return self._hadoop

    def absolute(self) -> "Location":
        """Return the fully qualified location, with its scheme and absolute path."""
        fs, path = self.hadoop()
        return Location(self._spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, path = self.hadoop()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        if self._size is not None:
            return self._size
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def walk(self) -> Iterator["Location"]:
        """Recursively yield all files, including hidden ones. Yields nothing if the directory does not exist."""
        fs, path = self.hadoop()
        pending_dirs = [path] if fs.exists(path) else []
        while pending_dirs:
            statuses = fs.listStatus(pending_dirs.pop())
            for status in map(statuses.__getitem__, range(len(statuses))):
                if status.isDirectory():
                    pending_dirs.append(status.getPath())
                else:
                    yield Location(
                        self._spark, status.getPath().toString(), status.getLen()
                    )

    def glob(self, pattern: str) -> list["Location"]:
        """Return the locations under this directory that match `pattern`, sorted by path."""
        return [
            Location(self._spark, status.getPath().toString())
            for status in self._matches(pattern)
        ]

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last `glob` match, if any, without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return (
            Location(self._spark, matches[-1].getPath().toString()) if matches else None
        )

    def check_replaceable(self) -> None:
        """Raise if this location contains anything other than the output of a previous Spark write."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return
        if fs.isFile(path) or len(self._matches("*")) > len(
            self._matches("{part-,batch-,_,.}*")
        ):
            raise FileExistsError(
                f"{self} holds files from elsewhere, and will not be replaced"
            )

    def make_folder(self) -> "Location":
        """Create this directory and its parents, if they do not exist."""
        fs, path = self.hadoop()
        fs.mkdirs(path)
        return self

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(str(target))
        fs, path = self.hadoop()
        target.parent.make_folder()
        if not fs.rename(path, target.hadoop()[1]):
            raise OSError(f"Could not move {self} to {target}")

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, overwriting any existing content."""
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file, overwriting any existing content."""
        fs, path = self.hadoop()
        stream = fs.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _matches(self, pattern: str) -> Sequence[JavaObject]:
        fs, path = Location(self._spark, f"{self.literal}/{pattern}").hadoop()
        return fs.globStatus(path) or ()
