import zlib
from itertools import accumulate

import numpy as np
import pytest

from hirelake.llm import queries, records
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import read_rows, values


def scan_records(records_dir):
    """Yield every record by scanning the files in filename order, without using the index."""
    for path in sorted(records_dir.glob("*.records")):
        data, offset = path.read_bytes(), 0
        while offset < len(data):
            doc_id, ids, offset = records.decode_record(data, offset)
            yield doc_id, ids.tolist()


def test_detects_truncated_and_corrupted_records():
    data = records.frame(-5, np.array([1, 70_000]))
    doc_id, ids, end = records.decode_record(b"xx" + data, 2)
    assert (doc_id, ids.tolist(), end) == (-5, [1, 70_000], 2 + 8 + 4 + 18 + 4)
    for offset in range(len(data)):
        for corrupted in (
            data[:offset],
            data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :],
        ):
            with pytest.raises(ValueError, match="damaged"):
                records.decode_record(corrupted)


def test_edge_case_rows_round_trip_ordered_and_shuffled(
    spark, as_if_large, tmp_path, tokenizer, plain_ids
):
    rows = [
        (-3, None),
        (-2, ""),
        (-1, prose(30_000)),
        *[(n, prose(n, n)) for n in range(60)],
    ]
    rows += [*[(70, "again 😀")] * 40, (None, "no id")]
    docs = with_conflicting_columns(
        documents(spark, rows[::-1]), "hash", "origin", "start"
    )
    path = str(tmp_path / "a b")
    records.write_records(docs, path, tokenizer, end_id=7, file_bytes=1000)
    expected = [(doc_id, plain_ids(text) + [7]) for doc_id, text in rows]
    assert list(scan_records(tmp_path / "a b")) == expected

    index = records.read_index(spark, path)
    assert index.select("file").distinct().count() > 8
    token_offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    numbered = [
        (n, start, *record)
        for n, (start, record) in enumerate(zip(token_offsets, expected))
    ]

    def read(index_df, seed=None):
        record_rows = records.read_records(index_df, path, seed).collect()
        return [
            (*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in record_rows
        ]

    assert sorted(read(index.filter("record_no % 3 > 0"))) == [
        row for row in numbered if row[0] % 3
    ]
    shuffled = read(index, 1)
    assert sorted(shuffled) == numbered != shuffled and read(
        index.repartition(3), 1
    ) == shuffled != read(index, 2)
    with pytest.raises(FileExistsError):
        records.write_records(docs, path, tokenizer, end_id=7)


def test_empty_input_produces_empty_index(spark, tmp_path, tokenizer):
    records.write_records(documents(spark, []), str(tmp_path), tokenizer, end_id=0)
    assert (
        records.read_records(
            records.read_index(spark, str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )


def test_task_retry_does_not_duplicate_records(
    spark, tmp_path, tokenizer, plain_ids, monkeypatch
):
    original_frame = records.frame
    task_context = records.TaskContext

    def fail_on_first_attempt(doc_id, ids):
        if doc_id == 30 and task_context.get().attemptNumber() == 0:
            raise OSError("lost on purpose")
        return original_frame(doc_id, ids)

    monkeypatch.setattr(records, "frame", fail_on_first_attempt)
    texts = [prose(20, n) for n in range(40)]
    records.write_records(
        documents(spark, texts), str(tmp_path), tokenizer, end_id=0, file_bytes=500
    )
    assert list(scan_records(tmp_path)) == [
        (n, plain_ids(text) + [0]) for n, text in enumerate(texts)
    ]


def test_sample_corpus_offsets_and_checksums_match_reference(
    spark, sample_dir, plain_ids
):
    expected, start = [], 0
    for row in sorted(
        read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(plain_ids(row["text"]) + [0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    actual = queries.token_records(spark, sample_dir)
    assert values(actual, *actual.columns) == expected
