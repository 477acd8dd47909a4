"""Reading and writing files from inside a task: on a shared mount, HDFS, S3 or GCS."""

from __future__ import annotations

import posixpath
import string
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem

from shelfcast.llm.tasks import BATCH_BYTES


def read_chunks(uri: str) -> Iterator[bytes]:
    """The bytes of a file as they are stored, a few megabytes at a time."""
    system, path = _resolve_filesystem(uri)
    with system.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(BATCH_BYTES):
            yield chunk


def write_atomically(uri: str, content: bytes) -> None:
    """Write a file that gets its name only when it is whole. A repeated task may write it again."""
    system, path = _resolve_filesystem(uri)
    folder = posixpath.dirname(path)
    draft = f"{folder}/.draft-{uuid.uuid4().hex}"
    system.create_dir(folder)
    with system.open_output_stream(draft, compression=None) as stream:
        stream.write(content)
    system.move(draft, path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Hadoop leaves letters beyond ASCII in an address unescaped, and has its own name for S3."""
    return FileSystem.from_uri(
        quote(uri, string.punctuation).replace("s3a://", "s3://", 1)
    )
