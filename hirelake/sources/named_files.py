"""Write files with names taken from a column, which Spark's built-in writers do not support."""

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame

from hirelake.sources import files


def write_named_files(df: DataFrame, folder: str, order_by: Sequence[str] = ()) -> None:
    """Write one UTF-8 file per ``file_name`` under ``folder``, concatenating ``content`` sorted by ``order_by``.

    Without ``order_by``, ``file_name`` must be unique and no shuffle occurs. Tasks write through
    Arrow's file systems (local, HDFS, S3, Google Cloud Storage, Azure), which take credentials from
    the executor environment. Each file is written to a hidden temporary path and renamed when complete,
    so a failed task exposes no partial output and retries are idempotent.
    """
    uri = files.arrow_uri(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        temp_path = f"{root}/.unfinished-{uuid.uuid4().hex}"
        rows = (
            row
            for batch in batches
            for row in zip(batch["file_name"].to_pylist(), batch["content"])
        )
        for name, file_rows in groupby(rows, lambda row: row[0]):
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 16
            ) as stream:
                for _, content in file_rows:
                    stream.write(content.as_buffer())
            if "/" in name:
                file_system.create_dir(f"{root}/{name.rpartition('/')[0]}")
            file_system.move(temp_path, f"{root}/{name}")
        return iter(())

    if order_by:
        df = df.repartition("file_name").sortWithinPartitions("file_name", *order_by)
    df.select("file_name", "content").mapInArrow(
        write_partition, "file_name string"
    ).write.format("noop").mode("append").save()
