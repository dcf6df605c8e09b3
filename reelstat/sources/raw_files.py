"""Write single files from tasks, on any file system that a URI names."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyarrow import fs


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system that a URI or plain path names, and the path within it."""
    if uri.startswith("file:/"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def put(uri: str, parts: Iterable[bytes]) -> None:
    """Write a file so that it appears under its name only when complete.

    A task that runs twice writes the same content under the same name.
    """
    system, path = filesystem(uri)
    folder, _, name = path.rpartition("/")
    system.create_dir(folder, recursive=True)
    unfinished = f"{folder}/_{uuid.uuid4().hex}.{name}"  # readers pass over names that start with _
    with system.open_output_stream(unfinished, compression=None) as out:
        for part in parts:
            out.write(part)
    system.move(unfinished, path)
