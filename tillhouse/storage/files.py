"""Directory and small-file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, unquote
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession

from tillhouse.functions.sql import named_columns
from tillhouse.storage.frames import has_same_rows

SUCCESS_MARKER = "_SUCCESS"
INCOMING_PREFIX = "_incoming-"
REPLACED_PREFIX = "_replaced-"

_temporary_paths: list[str] = []


class Folder:
    """A reference to a folder that may not exist yet. ``folder / name`` returns a subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as required by the catalog."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    def exists(self, name: str = "") -> bool:
        fs, path = self._locate(name)
        return fs.exists(path)

    def is_finished(self) -> bool:
        """Return whether this folder contains the success marker of a completed write."""
        return self.exists(SUCCESS_MARKER)

    def names(self) -> list[str]:
        return sorted(entry.getPath().getName() for entry in self._entries())

    def subfolders(self) -> list[str]:
        return sorted(
            entry.getPath().getName()
            for entry in self._entries()
            if entry.isDirectory()
        )

    def data_files(self) -> dict[str, int]:
        """Map each data file name to its size in bytes, skipping hidden and metadata files."""
        files = {entry.getPath().getName(): entry for entry in self._entries()}
        return {
            name: files[name].getLen()
            for name in sorted(files)
            if name[0] not in "_." and files[name].isFile()
        }

    def partitions(self, column: str) -> dict[str, Folder]:
        """Map each value of a partition column to its subfolder."""
        prefix = f"{column}="
        return {
            name.removeprefix(prefix): self / name
            for name in self.names()
            if name.startswith(prefix)
        }

    def create(self) -> Folder:
        fs, path = self._locate()
        fs.mkdirs(path)
        return self

    def new_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_folder = (self / f"{prefix}-{uuid4().hex}").create()
        fs, path = temp_folder._locate()
        fs.deleteOnExit(path)
        _temporary_paths.append(f"{temp_folder.path}/")
        return temp_folder

    def discard(self) -> bool:
        """Delete this folder if it is inside a temporary folder created by this run.

        Return whether it no longer exists. Other paths hold persistent data, which only an operator should delete.
        """
        if self.path.startswith(
            tuple(_temporary_paths)
        ) and ".." not in self.path.split("/"):
            fs, path = self._locate()
            fs.delete(path, True)
        return not self.exists()

    @contextmanager
    def workspace(self) -> Iterator[Folder]:
        """Yield a hidden, uniquely named staging subfolder and delete it on exit."""
        staging_folder = (self / f"{INCOMING_PREFIX}{uuid4().hex}").create()
        try:
            yield staging_folder
        finally:
            fs, path = staging_folder._locate()
            fs.delete(path, True)

    def move_to(self, target: Folder) -> None:
        """Rename this folder, failing if ``target`` already exists."""
        fs, source_path = self._locate()
        _, target_path = target._locate()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise FileExistsError(f"could not rename {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        fs, path = self._locate(name)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_file = self / f"{INCOMING_PREFIX}{uuid4().hex}"
        fs, path = temp_file._locate()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def write(self, df: DataFrame, *partition_by: str, mode: str = "error") -> None:
        """Write ``df`` as Snappy Parquet. Use ``mode="append"`` to add to an existing folder."""
        options = {
            "compression": "snappy",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        df.write.options(**options).partitionBy(*partition_by).parquet(self.path, mode)

    def replace(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to the subfolder ``name``, unless it already holds a completed write of the same rows.

        An existing folder stays readable until the new one is complete. It is then kept as a hidden
        backup rather than deleted, so an accidental rerun can be rolled back.
        """
        self.finish_swaps()
        target = self / name
        if not target.exists():
            target.write(df)
            return
        with self.workspace() as workspace:
            staged = workspace / "rows"
            observation = Observation()
            staged.write(df.observe(observation, *named_columns(rows="count(*)")))
            staged_df = self.spark.read.schema(df.schema).parquet(staged.path)
            row_count = observation.get["rows"]
            if not (
                target.is_finished()
                and has_same_rows(
                    self.spark.read.parquet(target.path), staged_df, row_count
                )
            ):
                self.swap_in(name, staged)

    def swap_in(self, name: str, staged: Folder) -> Folder:
        """Replace ``name`` with the fully written ``staged`` folder and return the backup of the old one."""
        swap_id = f"{uuid4().hex}-{quote(name)}"
        staged.move_to(self / f"{INCOMING_PREFIX}{swap_id}")
        (self / name).move_to(self / f"{REPLACED_PREFIX}{swap_id}")
        self._finish_swap(swap_id)
        return self / f"{REPLACED_PREFIX}{swap_id}"

    def finish_swaps(self) -> None:
        """Complete any ``swap_in`` in this folder that was interrupted after backing up the old data."""
        names = self.names()
        for name in names:
            swap_id = name.removeprefix(REPLACED_PREFIX)
            if swap_id != name and f"{INCOMING_PREFIX}{swap_id}" in names:
                self._finish_swap(swap_id)

    def _finish_swap(self, swap_id: str) -> None:
        incoming = self / f"{INCOMING_PREFIX}{swap_id}"
        try:
            incoming.move_to(self / unquote(swap_id.partition("-")[2]))
        except (FileExistsError, Py4JJavaError):
            # A concurrent job may have already completed this swap.
            if incoming.exists():
                raise

    def _locate(self, name: str = ""):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _entries(self):
        fs, path = self._locate()
        return fs.listStatus(path) if fs.exists(path) else []
