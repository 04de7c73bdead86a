"""Directory listing and marker file operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI of this directory."""
        return self._system.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the files and directories directly under this one."""
        if not self._system.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._root)
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._system.exists(self._path_type(self._root, name))

    def read(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._path_type(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, content: str | bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        stream = self._system.create(self._path_type(self._root, f"{name}.draft"))
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        self.rename(f"{name}.draft", name)

    def remove(self) -> None:
        """Delete this directory recursively."""
        self._system.delete(self._root, True)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, raising `OSError` if the target exists or the rename fails."""
        source, target = (
            self._path_type(self._root, child) for child in (name, new_name)
        )
        if self.has(new_name) or not self._system.rename(source, target):
            raise OSError(f"cannot rename {source} to {target}")
