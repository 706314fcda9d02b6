"""Task-side file I/O on shared storage, for formats that Spark has no writer for.

Paths are fully qualified URIs, as returned by ``sources.filesystem.qualify_path``, on a mounted
file system, HDFS or an object store that Arrow supports.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def to_local_path(uri: str) -> str | None:
    """Return the local path for a ``file:`` URI, or None for any other scheme."""
    return re.sub(r"^file:/+", "/", uri) if uri.startswith("file:") else None


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``uri`` on success, so task retries are safe."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if path := to_local_path(uri):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
