"""Files that tasks write and read themselves, in a folder that all of them can reach.

Paths are local or URIs of a file system that Arrow knows, such as ``hdfs://`` or ``s3://``.
"""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    parts = urlsplit(uri)
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(
            parts.path if parts.scheme else uri
        )
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only once it is complete, so a task may be run twice."""
    system, path = _resolve_uri(uri)
    folder, name = posixpath.split(path)
    system.create_dir(folder)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(draft, compression=None, buffer_size=2**20) as file:
        yield file
    system.move(draft, path)


def open_file(uri: str) -> pa.NativeFile:
    system, path = _resolve_uri(uri)
    return system.open_input_file(path)


def require_empty_folder(folder: str) -> None:
    """Refuse an output folder that holds anything already."""
    system, path = _resolve_uri(folder)
    if system.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        raise FileExistsError(f"{folder} is not empty")
