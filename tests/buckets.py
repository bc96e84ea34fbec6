"""Fake object stores that need no server."""

from __future__ import annotations

import io
from pathlib import Path

from pyarrow import fs

from shardwright.storage import Folder


def in_bucket(uri: str, root_dir: Path) -> Folder:
    """Return a location in a fake object store backed by ``root_dir``.

    The store has no directories and moves objects by copying. As with Arrow's clients, an object
    becomes visible when its upload stream is closed or garbage collected.
    """

    class FakeUploadStream(io.BufferedIOBase):
        def __init__(self, file: Path):
            self._file, self._content = file, bytearray()

        def write(self, data):
            self._content += data

        def close(self):
            if not self.closed:
                self._file.parent.mkdir(parents=True, exist_ok=True)
                self._file.write_bytes(self._content)
            super().close()

    class FakeObjectStore(fs.SubTreeFileSystem):
        def open_output_stream(self, path, *options):
            return FakeUploadStream(Path(root_dir, path))

        def move(self, source, target):
            self.create_dir(target.rpartition("/")[0])
            self.copy_file(source, target)
            self.delete_file(source)

    return Folder(
        uri,
        lambda object_uri: (
            FakeObjectStore(str(root_dir), fs.LocalFileSystem()),
            object_uri[5:],
        ),
    )
