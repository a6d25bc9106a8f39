"""Open a folder URI from a Python worker, with the schemes that Spark uses."""

from __future__ import annotations

from urllib.parse import unquote, urlparse


def open_storage(uri: str):
    """PyArrow file system and path of a Spark folder URI (``s3a://`` and ``file:/x`` included)."""
    import pyarrow.fs as pafs

    parts = urlparse(uri)
    if parts.scheme in ("", "file"):
        return pafs.LocalFileSystem(), unquote(parts.path)
    if parts.scheme in ("s3a", "s3n"):
        uri = "s3" + uri[3:]
    return pafs.FileSystem.from_uri(uri)
