"""Opening files on storage that the driver and all executors share."""

from __future__ import annotations

import re

from pyarrow import fs


def shared_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file named by a Spark path.

    Takes plain absolute paths and the schemes that Arrow opens (``file``,
    ``hdfs``, ``s3``, ``gs``, ``abfs``); Spark's ``s3a`` names the same store as ``s3``.
    """
    if re.match(r"file:/|/", uri):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", uri)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
