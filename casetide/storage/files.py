"""Small-file I/O on any Hadoop-compatible file system."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._resolve("").getFileSystem(self._settings)

    @property
    def address(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._resolve("")).toString()

    def _resolve(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}")

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted names of the non-hidden entries in ``subdir``, or an empty list if it does not exist."""
        path = self._resolve(subdir)
        if not self._files.exists(path):
            return []
        names = (status.getPath().getName() for status in self._files.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists, even if it is hidden."""
        return self._files.exists(self._resolve(name))

    def read_bytes(self, name: str) -> bytes:
        """Read a file as bytes."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def write_bytes(self, name: str, content: bytes, replace: bool = False) -> None:
        """Write a file atomically by writing to a hidden temporary file and renaming it."""
        temp_name = posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}")
        stream = self._files.create(self._resolve(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        try:
            self.move(temp_name, self, name, replace)
        except FileExistsError:
            self.remove(temp_name)
            raise

    def write_text(self, name: str, text: str, replace: bool = False) -> None:
        """Write UTF-8 text atomically using `write_bytes`."""
        self.write_bytes(name, text.encode(), replace)

    def move(
        self,
        name: str,
        destination: "Folder",
        new_name: str | None = None,
        replace: bool = False,
    ) -> None:
        """Move a file or directory created by the caller to ``destination`` on the same file system.

        An existing file is overwritten only if ``replace`` is set. An existing directory is never overwritten.
        """
        source = self._resolve(name)
        target = destination._resolve(new_name or name)
        target_exists = self._files.exists(target)
        if target_exists and not (
            replace and self._files.getFileStatus(target).isFile()
        ):
            raise FileExistsError(target.toString())
        self._files.mkdirs(target.getParent())
        if self._files.rename(source, target):
            return
        if not target_exists:
            raise OSError(f"Could not move {self.path}/{name} to {target.toString()}")
        # On HDFS, renaming over an existing file requires the FileContext API with the OVERWRITE option.
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._settings
        )
        file_context.rename(source, target, options)

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory created by the caller."""
        self._files.delete(self._resolve(name), True)
