"""File system utilities for any storage the session can access: local disk, HDFS or an object store."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20


class StoragePath:
    """A path on a Hadoop file system, resolved with the session's configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self._path.getName()

    @property
    def parent(self) -> StoragePath:
        """The parent folder."""
        return StoragePath(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def depth(self) -> int:
        """The number of path components below the file system root."""
        return self._fs.makeQualified(self._path).depth()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def parquet_files(self, name_filter: Callable[[str], bool] = bool) -> Iterator[str]:
        """Yield the Parquet files at or below this path that match ``name_filter``. Subfolders are listed lazily."""

        def walk(statuses: Iterable[Any]) -> Iterator[str]:
            for status in statuses:
                name = (path := status.getPath()).getName()
                if name.startswith(("_", ".")):
                    continue
                if status.isDirectory():
                    yield from walk(self._fs.listStatus(path))
                elif name.endswith(".parquet") and name_filter(name):
                    yield path.toString()

        return walk(self._fs.listStatus(self._path) if self.exists() else [])

    def any_parquet_file(self, name_filter: Callable[[str], bool] = bool) -> str | None:
        """Return the first match from :meth:`parquet_files`, or None if there is none."""
        return next(self.parquet_files(name_filter), None)

    def parquet_columns(self) -> list[str]:
        """Read the column names from this Parquet file's footer."""
        parquet = self._spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path, self._fs.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return [
                column.getName()
                for column in reader.getFileMetaData().getSchema().getFields()
            ]

    def size(self) -> list[int]:
        """Return the count and total size in bytes of the files at or below this path."""
        summary = self._fs.getContentSummary(self._path)
        return [summary.getFileCount(), summary.getLength()]

    def signature(self) -> list[Any]:
        """Return the path, modification time and :meth:`size`, used to detect replaced or appended input."""
        return [
            str(self),
            self._fs.getFileStatus(self._path).getModificationTime(),
            *self.size(),
        ]

    def read_json(self) -> Any:
        """Parse a small JSON file, or return None if it does not exist."""
        if not self.exists():
            return None
        with closing(self._fs.open(self._path)) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, content: Any) -> None:
        """Atomically write a small JSON file."""
        with self._replacement() as stream:
            stream.write(json.dumps(content, indent=2).encode())

    def write_joined(self, header: bytes, parts: Sequence[StoragePath]) -> None:
        """Atomically write one file containing ``header`` followed by the concatenated ``parts``."""
        with self._replacement() as target:
            target.write(header)
            for part in parts:
                with closing(part._fs.open(part._path)) as source:
                    self._hadoop.io.IOUtils.copyBytes(
                        source, target, _COPY_BUFFER_BYTES
                    )

    def create_temporary_folder(self) -> None:
        """Create this folder, which must not already exist, and register it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def new_subfolder(self) -> Iterator[StoragePath]:
        """Yield a uniquely named subfolder that is deleted on success and left in place on failure."""
        folder = self / uuid.uuid4().hex
        self._fs.mkdirs(folder._path)
        yield folder
        self._fs.delete(folder._path, True)

    @contextmanager
    def _replacement(self) -> Iterator[Any]:
        """Yield an output stream to a hidden temporary file in the same folder, renamed to this path on success."""
        if self.exists() and not self.is_file():
            raise IsADirectoryError(str(self))
        temp_file = self.parent / f".{self.name}.{uuid.uuid4().hex}"
        with closing(self._fs.create(temp_file._path, False)) as stream:
            yield stream
        rename_enum = getattr(self._hadoop.fs, "Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(
            self._fs.makeQualified(temp_file._path),
            self._fs.makeQualified(self._path),
            options,
        )
