from hirelake.llm import records
from hirelake.llm.__main__ import main
from tests.llm.support import documents, prose
from tests.support import read_rows, values


def test_jobs_write_output(spark, sample_dir, tokenizer_dir, tmp_path):
    for job in ("chat", "records"):
        main([job, "--input", sample_dir, "--output", str(tmp_path / job)])
    conversation_ids = {
        row["conv_id"] for row in read_rows(sample_dir, "conversations")
    }
    assert spark.read.parquet(str(tmp_path / "chat")).filter(
        "segment = 0"
    ).count() == len(conversation_ids)
    assert records.read_index(spark, str(tmp_path / "records")).count() == len(
        read_rows(sample_dir, "documents")
    )


def write_corpus(spark, directory, rows):
    documents(spark, rows).write.parquet(str(directory / "documents.parquet"))
    return str(directory)


def test_padded_batches_contain_all_documents(spark, plain_ids, tmp_path):
    texts = [None, "", *(prose(count) for count in range(1, 40))]
    main(
        [
            "padded-batches",
            "--input",
            write_corpus(spark, tmp_path, texts),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    batches = spark.read.parquet(str(tmp_path / "out")).collect()
    actual = [
        (doc_id, ids[:n])
        for row in batches
        for doc_id, n, ids in zip(row.doc_ids, row.lengths, row.input_ids)
    ]
    assert sorted(actual) == [
        (doc_id, [*plain_ids(text), 0]) for doc_id, text in enumerate(texts)
    ]


def test_totals_apply_revision_idempotently(spark, plain_ids, tmp_path):
    unchanged, old, new = (prose(count) for count in (5, 20, 50))
    totals_args = ["totals", "--state", str(tmp_path / "state")]
    main(
        [
            *totals_args,
            "--batch",
            "first",
            "--added",
            write_corpus(spark, tmp_path / "first", [unchanged, old, None]),
        ]
    )
    revision_args = [
        "--batch",
        "second",
        "--added",
        write_corpus(spark, tmp_path / "new", [new]),
    ]
    revision_args += ["--removed", write_corpus(spark, tmp_path / "old", [old])]
    main([*totals_args, *revision_args])
    main([*totals_args, *revision_args, "--output", str(tmp_path / "out")])
    actual = values(
        spark.read.parquet(str(tmp_path / "out")), "n_documents", "n_tokens"
    )
    assert actual == [(3, len(plain_ids(unchanged)) + len(plain_ids(new)))]
