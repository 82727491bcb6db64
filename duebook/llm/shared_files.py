"""Direct binary file I/O from Spark tasks, on storage shared by all executors."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from duebook.sources.files import Location


def resolve_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return ``folder`` fully qualified, so it resolves identically on every node. Raise if it is not empty."""
    location = Location(spark, folder)
    if location.children():
        raise FileExistsError(f"{folder} is not empty")
    return location.qualified()


def open_file(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def whole_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed or retried task cannot corrupt ``path``."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder, _, name = fs_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(folder)
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    scheme, separator, rest = path.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, safe='/:@')}"
    )
