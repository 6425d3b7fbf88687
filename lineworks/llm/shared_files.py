"""Binary files in a folder that all executors share.

Paths may be plain, ``file:`` URIs, or URIs of any store that pyarrow reaches.
A task that runs twice writes two files; the name that a successful task
returns is the one to read, so a lost executor leaves no half-read output.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or path.startswith("/"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path)


def new_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A file of a name not used before, opened for writing."""
    store, inside = _located(folder)
    store.create_dir(inside, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{inside}/{name}", compression=None)


def open_file(path: str) -> pa.NativeFile:
    """A file for reading at any position; memory-mapped where the store is a mounted file system."""
    store, inside = _located(path)
    return pa.memory_map(inside) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(inside)
