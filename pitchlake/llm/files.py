"""Binary files that tasks write to shared storage."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable

from pyarrow import fs


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(level=4, wbits=31)
    return packer.compress(data) + packer.flush()


def write_file(url: str, parts: Iterable[bytes]) -> None:
    """Writes a file under a name of its own and then moves it into place, so that a task which is
    lost or runs twice leaves one whole file. ``url`` is a path or any address that Arrow knows."""
    store, path = fs.FileSystem.from_uri(url)
    folder, _, name = path.rpartition("/")
    store.create_dir(folder, recursive=True)
    # Readers of a folder pass over names that begin with a dot.
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(unfinished, compression=None) as out:
        for part in parts:
            out.write(part)
    store.move(unfinished, path)
