"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Collection, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

_TEXT = "text"


class Folder:
    """Listing, renaming and small text file I/O under a base path. Never overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())
        self._claimed: set[str] = set()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder exists at the given relative path."""
        return self._files.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a relative glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of all files under this folder or the given subfolder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def make(self, name: str) -> None:
        """Create a folder if it does not exist."""
        self._files.mkdirs(self._at(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the destination exists."""
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            error_type = FileExistsError if self.exists(new_name) else OSError
            raise error_type(f"Cannot move {name} to {new_name} in {self.path}")

    def write(self, name: str, content: bytes) -> None:
        """Create a small file."""
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(content)

    def publish_text(self, name: str, text: str) -> None:
        """Atomically publish a small text file under an unused name.

        The file is staged in a folder that is then renamed: on local disk or HDFS, a rename may
        overwrite a file but never a non-empty folder. If two writers race, one gets
        `FileExistsError`.
        """
        staging_dir = f"{name}.{uuid.uuid4().hex}.draft"
        self.write(f"{staging_dir}/{_TEXT}", text.encode())
        self.rename(staging_dir, name)
        if self.read_text(name) != text:
            raise FileExistsError(
                f"Another text was published as {name} in {self.path}"
            )

    def has_text(self, name: str) -> bool:
        """Return whether text has been published under ``name``."""
        return self.exists(f"{name}/{_TEXT}")

    def read_text(self, name: str) -> str:
        """Read the text published under ``name``."""
        with closing(self._files.open(self._at(f"{name}/{_TEXT}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def claim(self, name: str) -> str:
        """Claim an unused subfolder name and return its path. `release` may later delete it."""
        if self.exists(name):
            raise FileExistsError(f"{name} is already in {self.path}")
        self._claimed.add(name)
        return f"{self.path}/{name}"

    def release(self, keep: Collection[str] = ()) -> None:
        """Delete the subfolders claimed by this instance, except those in ``keep``."""
        for name in self._claimed.difference(keep):
            self._files.delete(self._at(name), True)
        self._claimed.intersection_update(keep)

    def owns(self, name: str) -> bool:
        """Return whether ``name`` is, or is inside, a subfolder claimed by this instance."""
        return name.partition("/")[0] in self._claimed

    def release_parts(self, pattern: str, keep: Collection[str]) -> None:
        """Delete the matching folders that this instance `owns`, except those in ``keep``."""
        for name in filter(self.owns, set(self.glob(pattern)).difference(keep)):
            self._files.delete(self._at(name), True)

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a uniquely named temporary subfolder and delete it on exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._files.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
