"""Read and write token ids as length-delimited, checksummed records, with an index for random access.

All numbers are little-endian. Record layout::

    uint64   length of the payload
    uint32   masked CRC-32 of those 8 bytes
    payload  int64 doc_id, uint8 flag (1 if doc_id is not null), uint8 bytes per token id (2 or 4), token ids
    uint32   masked CRC-32 of the payload

Each file can be read sequentially without the index. The ``index.parquet`` table in the same folder has
one row per record. It is written last, so a folder without it is treated as an incomplete write.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from hirelake import settings
from hirelake.llm.batches import slice_by_size, find_group_boundaries, iter_text_chunks
from hirelake.llm.tokens import Encoder, Tokenizer
from hirelake.schemas import INT, LONG, TEXT, schema
from hirelake.sources import files
from hirelake.sources.scratch import intermediate_tables, materialize

_LOCATION_SCHEMA = schema(
    doc_id=LONG, file=TEXT, offset=LONG, length=LONG, n_tokens=LONG
)
INDEX_SCHEMA = schema(schema(record_no=LONG, start=LONG), _LOCATION_SCHEMA)
RECORD_SCHEMA = schema(record_no=LONG, start=LONG, doc_id=LONG, ids=BinaryType())

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_HEADER = "<q?B"
# Standard CRC masking constant. Masking keeps checksums reliable on data that itself contains checksums.
_MASK_DELTA = 0xA282EAD8
_READ_TASK_BYTES = 16 << 20


class Record(NamedTuple):
    """A decoded record and the byte offset of the next record."""

    doc_id: int | None
    ids: np.ndarray
    end: int


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one record. Token ids are stored as uint16 if they all fit, otherwise as uint32."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload = (
        struct.pack(_HEADER, doc_id or 0, doc_id is not None, width)
        + ids.astype(f"<u{width}").tobytes()
    )
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def decode_record(data: bytes, offset: int = 0) -> Record:
    """Decode the record at ``offset``. Raise ValueError if it is corrupt or truncated."""

    def read_verified(start: int, size: int) -> bytes:
        content = data[start : start + size]
        checksum = data[start + size : start + size + _CHECKSUM_BYTES]
        if checksum != _masked_checksum(content):
            raise ValueError("a record is damaged or cut short")
        return content

    length = int.from_bytes(read_verified(offset, _LENGTH_BYTES), "little")
    payload = read_verified(
        payload_start := offset + _LENGTH_BYTES + _CHECKSUM_BYTES, length
    )
    doc_id, has_id, width = struct.unpack_from(_HEADER, payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEADER))
    return Record(
        doc_id if has_id else None, ids, payload_start + length + _CHECKSUM_BYTES
    )


@intermediate_tables()
def write_records(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    file_bytes: int = 256 << 20,
) -> None:
    """Tokenize each full ``text`` in ``docs``, append ``end_id`` and write the records in ascending ``doc_id`` order.

    Each task writes one range partition to files of about ``file_bytes``, whose names sort in record
    order. Files are written to a temporary path and renamed on completion, and a retried task writes
    identical bytes. ``folder`` may be any URI accessible to both Spark and Arrow. FileExistsError is
    raised if it already contains a completed write.

    A null or empty text produces a record containing only ``end_id``. Null ``doc_id`` values sort last,
    ties are broken by text hash, and duplicate rows are preserved. Empty input produces an empty
    index. Other columns are ignored.
    """
    spark = docs.sparkSession
    index_folder = files.join_uri(folder, "index.parquet")
    if files.exists(spark, index_folder):
        raise FileExistsError(f"{folder} already holds records")
    uri = files.arrow_uri(spark, folder)
    run_id = uuid.uuid4().hex[:8]
    output_schema = schema(schema(range_no=INT), INDEX_SCHEMA)
    arrow_schema = to_arrow_schema(output_schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        range_no = TaskContext.get().partitionId()
        record_no = 0
        token_offset = 0
        for file_no, records in groupby(
            _encode_records(batches, tokenizer, end_id),
            lambda record: record[0] // file_bytes,
        ):
            name = f"part-{range_no:06d}-{file_no:06d}-{run_id}.records"
            temp_path = f"{root}/.{uuid.uuid4().hex}"
            entries = []
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as stream:
                for _, doc_id, n_tokens, data in records:
                    entries.append(
                        (
                            range_no,
                            record_no,
                            token_offset,
                            doc_id,
                            name,
                            stream.tell(),
                            len(data),
                            n_tokens,
                        )
                    )
                    stream.write(data)
                    record_no, token_offset = record_no + 1, token_offset + n_tokens
                    if len(entries) == 10_000:
                        yield _to_record_batch(entries, arrow_schema)
                        entries = []
            file_system.move(temp_path, f"{root}/{name}")
            yield _to_record_batch(entries, arrow_schema)

    # The last sort key lets a long run of duplicate rows span multiple range partitions.
    sort_keys = [F.asc_nulls_last("doc_id"), "hash", "origin"]
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts = texts.withColumns(
        {"hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    partitioned = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    index = materialize(partitioned.mapInArrow(write_partition, output_schema))

    totals = {
        row[0]: row[1:]
        for row in index.groupBy("range_no")
        .agg(F.count("*"), F.sum("n_tokens"))
        .collect()
    }
    for position, name in enumerate(("record_no", "start")):
        sizes = (
            totals[range_no][position] if range_no in totals else 0
            for range_no in range(max(totals, default=0))
        )
        index = index.withColumn(
            name,
            F.col(name) + F.lit(list(accumulate(sizes, initial=0)))[F.col("range_no")],
        )
    staging = files.join_uri(folder, f".index-{run_id}")
    index.drop("range_no").write.parquet(staging)
    files.move(spark, staging, index_folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index, which holds each record's number, global token offset (``start``) and file location."""
    return spark.read.schema(INDEX_SCHEMA).parquet(
        files.join_uri(folder, "index.parquet")
    )


def read_records(
    index: DataFrame, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read and verify the records referenced by ``index``, which may be a subset of the full index.

    ``ids`` holds little-endian uint32 values. With ``shuffle_seed``, rows are returned in a random
    order that depends only on the seed. Contiguous records are fetched in a single read.
    """
    n_partitions = settings.shuffle_partitions(index.sparkSession)
    uri = files.arrow_uri(index.sparkSession, folder)
    if shuffle_seed is None:
        file_split = F.expr(f"offset div {_READ_TASK_BYTES}")
        index = index.repartition(
            n_partitions, "file", file_split
        ).sortWithinPartitions("record_no")
    else:
        shuffle_key = F.xxhash64(F.lit(shuffle_seed), "record_no")
        index = index.repartitionByRange(
            n_partitions, shuffle_key
        ).sortWithinPartitions(shuffle_key)
    arrow_schema = to_arrow_schema(RECORD_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = arrow_fs.FileSystem.from_uri(uri)
        for index_batch in (
            batch[chunk]
            for batch in batches
            for chunk in slice_by_size(batch["length"].to_numpy())
        ):
            records = dict(_fetch_records(index_batch, file_system, root))
            entries = zip(
                index_batch["record_no"].to_pylist(), index_batch["start"].to_pylist()
            )
            rows = [
                (no, start, records[no].doc_id, records[no].ids.astype("<u4").tobytes())
                for no, start in entries
            ]
            yield _to_record_batch(rows, arrow_schema)

    return index.mapInArrow(read_partition, RECORD_SCHEMA)


def _masked_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def _to_record_batch(rows: list[tuple], arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(arrow_schema)))


def _encode_records(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, end_id: int
) -> Iterator[tuple]:
    """Yield the byte offset, ``doc_id``, token count and serialized record for each document."""
    encoder, byte_offset = Encoder(tokenizer), 0
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for encoded in map(encoder.encode, iter_text_chunks(batch["text"])):
            ids = encoded.values.to_numpy()
            for (start, end), doc_id in zip(
                pairwise(encoded.offsets.to_pylist()), doc_ids
            ):
                data = frame(doc_id, np.append(ids[start:end], end_id))
                yield byte_offset, doc_id, end - start + 1, data
                byte_offset += len(data)


def _fetch_records(
    index_batch: pa.RecordBatch, file_system: arrow_fs.FileSystem, root: str
) -> Iterator[tuple[int, Record]]:
    for name, entries in groupby(
        index_batch.sort_by("record_no").to_pylist(), lambda entry: entry["file"]
    ):
        entries = list(entries)
        contiguous_group_ids = np.array(
            [entry["record_no"] - i for i, entry in enumerate(entries)]
        )
        with file_system.open_input_file(f"{root}/{name}") as file:
            for start, stop in pairwise(find_group_boundaries(contiguous_group_ids)):
                base_offset, last_entry = entries[start]["offset"], entries[stop - 1]
                data = file.read_at(
                    last_entry["offset"] + last_entry["length"] - base_offset,
                    base_offset,
                )
                for entry in entries[start:stop]:
                    try:
                        yield entry["record_no"], decode_record(
                            data, entry["offset"] - base_offset
                        )
                    except ValueError as error:
                        raise ValueError(
                            f"{error}: {name} at byte {entry['offset']}"
                        ) from None
