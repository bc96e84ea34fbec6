"""Shard manifests: sidecar text files that list the source of each record in a shard."""

from __future__ import annotations

import re
from collections.abc import Sequence

EXTENSION = ".metadata"

# Every manifest starts with this five-line header, followed by one line per record.
HEADER_TEMPLATE = (
    "# Generated meta-data file\n"
    "Worker ID:     {worker_id}\n"
    "Record File:   {record_file}\n"
    "Num Files:     {num_files}\n"
    "File List:\n"
)
HEADER_LINE_COUNT = HEADER_TEMPLATE.count("\n")


def get_manifest_path(shard_path: str) -> str:
    """Return the path of a shard's manifest."""
    return re.sub(r"(?ai)\.tfrecord\Z", "", shard_path) + EXTENSION


def render(shard_path: str, sources: Sequence[str | None]) -> bytes:
    """Render a manifest. A source that is None or contains a newline is written as an empty line.

    The worker id is always 0, so the output does not depend on which task wrote it.
    """
    lines = [
        "\n" if source is None or "\n" in source else f"{source}\n"
        for source in sources
    ]
    header = HEADER_TEMPLATE.format(
        worker_id=0, record_file=shard_path, num_files=len(lines)
    )
    return (header + "".join(lines)).encode()
