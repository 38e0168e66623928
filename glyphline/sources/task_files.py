"""Executor-side file I/O on a shared filesystem, using PyArrow."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a retried task fully replaces its output."""
    filesystem, path = _resolve_filesystem(uri)
    directory, _, name = path.rpartition("/")
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_files(uris: Iterable[str]) -> Iterator[bytes]:
    """Yield the full contents of each file, reusing the filesystem connection for files in the same directory."""
    resolve_cached = lru_cache(maxsize=256)(_resolve_filesystem)
    for uri in uris:
        parent, _, name = uri.rpartition("/")
        filesystem, directory = resolve_cached(f"{parent}/", use_mmap=False)
        with filesystem.open_input_file(f"{directory.rstrip('/')}/{name}") as file:
            yield file.read()


def tasks_can_open(uri: str) -> bool:
    """Return whether PyArrow can access the URI's filesystem. It supports fewer filesystems than Spark's readers."""
    try:
        filesystem, path = _resolve_filesystem(uri)
        filesystem.get_file_info(path)
    except (pa.ArrowException, OSError):
        return False
    return True


def _resolve_filesystem(uri: str, use_mmap: bool = True) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=use_mmap), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
