"""Files that tasks write to and read from the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder named by URI or by absolute path."""
    return fs.FileSystem.from_uri(uri)


@contextmanager
def replacing(uri: str) -> Iterator[pa.NativeFile]:
    """A file that appears under its name only when complete, so a task that runs twice does no harm."""
    store, path = locate(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    draft = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        yield out
    store.move(draft, path)


def map_file(uri: str) -> pa.Buffer:
    """The bytes of a file: memory-mapped on a local or mounted disk, read in full elsewhere."""
    store, path = locate(uri)
    if isinstance(store, fs.LocalFileSystem):
        with pa.memory_map(path) as file:
            return file.read_buffer()
    with store.open_input_file(path) as file:
        return file.read_buffer()


def open_shared(uri: str) -> pa.NativeFile:
    """A file to read in pieces: memory-mapped on a local or mounted disk, by ranges elsewhere."""
    store, path = locate(uri)
    return pa.memory_map(path) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(path)
