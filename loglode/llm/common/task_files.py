"""Direct file I/O from Spark tasks, on any filesystem that PyArrow supports."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from loglode.sources.files import require_absent, resolve_hadoop_path


def resolve_new_folder(spark: SparkSession, folder: str) -> str:
    """Check that ``folder`` doesn't exist and return its fully qualified URI, which is the same on every node."""
    require_absent(spark, folder)
    return qualify_path(spark, folder)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path using Spark's default filesystem and working directory."""
    filesystem, hadoop_path = resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def open_file(address: str) -> pa.NativeFile:
    """Open a file for reading."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so task failures and duplicate attempts are safe."""
    filesystem, path = _resolve_filesystem(address)
    folder, name = posixpath.split(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except Exception:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    scheme = urlsplit(address).scheme
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), posixpath.abspath(address.removeprefix("file:"))
    return fs.FileSystem.from_uri(
        quote(
            "s3" + address.removeprefix(scheme) if scheme == "s3a" else address, "/:@"
        )
    )
