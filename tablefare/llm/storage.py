"""Binary files in the session's shared folder, written and read inside Spark tasks.

Spark has no writer for raw byte files, so tasks open them through pyarrow's
file systems. A task writes under a name of its own attempt and returns that
name as a row; only files named by the rows of the finished job count, so a
task that runs again after a lost executor never leaves half a file in use.
"""

from __future__ import annotations

import re

from pyarrow import fs

_HADOOP_S3 = re.compile(r"^s3[an]://")


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system behind ``uri`` and the path inside it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(_HADOOP_S3.sub("s3://", uri))


def write_file(folder: str, name: str, chunks) -> None:
    """Writes the byte strings of ``chunks`` to ``folder/name``, creating the folder."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    with system.open_output_stream(f"{path}/{name}") as out:
        for chunk in chunks:
            out.write(chunk)
