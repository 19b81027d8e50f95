"""Files that tasks read and write directly, on any file system the executors share."""

from __future__ import annotations

import os

from pyarrow import fs


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file given as a URI or local path."""
    if "://" in uri and not uri.startswith("file:"):
        return fs.FileSystem.from_uri(uri)
    local = uri.removeprefix("file:")
    while local.startswith("//"):
        local = local[1:]
    return fs.LocalFileSystem(), os.path.abspath(local)
