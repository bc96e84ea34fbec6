"""A sink that writes one file per row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shardwright.scratch import materialize, get_shared_folder
from shardwright.storage import Folder, Location, publishing
from shardwright.tasks import make_io_starmap, map_steps, row_step


def write_files(
    df: DataFrame, output: Location, path: str = "out_path", content: str = "content"
) -> DataFrame:
    """Write each row's ``content`` to its ``path`` under ``output``, creating folders as needed.

    An existing file at that path is replaced atomically; other files are left untouched. No file
    is written for rows with null content.
    """
    with publishing(output, get_shared_folder(df.sparkSession)) as publisher:

        def write_file(rel_path: str, data: bytes | None):
            if data is not None:
                publisher.put(rel_path, data)
            yield ()

        io_starmap = make_io_starmap(df.sparkSession, Folder(output))
        step = row_step(
            write_file, [path, content], drop=[content], call_each=io_starmap
        )
        return materialize(map_steps(df, step))
