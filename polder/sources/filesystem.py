"""Files written or read by tasks, on local disks or shared storage."""

from __future__ import annotations

import os

from pyarrow import fs


def open_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path or URI names, and the path on it."""
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), os.path.abspath(path))
