import random
import zlib
from collections import Counter

import pytest

from hirelake.llm import queries
from hirelake.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import read_rows, table, values

# Made-up insults.
INSULTS = ["grobnak", "zilchwit", "vurp", "plonkbrain"]
LABELS_SCHEMA = "doc_id long, toxic int"


def insulting(count, seed):
    rng = random.Random(seed)
    words = prose(count, seed).split()
    for i in rng.sample(range(count), 2 + count // 40):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [(insulting if n % 4 == 0 else prose)(40 + n, n) for n in range(300)] + [
        None,
        "",
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(302)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return documents(spark, texts), table(spark, LABELS_SCHEMA, labels)


def test_detects_toxic_passages_at_any_position_and_scores_edge_cases(spark, corpus):
    model = fit_toxicity(
        with_conflicting_columns(corpus[0], "hash", "toxic", "bytes"), corpus[1]
    )
    toxic = [
        insulting(100, 1000),
        insulting(100, 1001).upper(),
        prose(20_000, 1002) + " " + insulting(400, 1003),
    ]
    clean = [
        prose(100, 1004),
        prose(20_000, 1005),
        prose(200, 1006, "de"),
        "😀" * 5000,
        None,
        "",
        "?!",
    ]
    rows = [*enumerate(toxic + clean), (0, toxic[0])]
    scored = (
        score_toxicity(
            with_conflicting_columns(documents(spark, rows), "score", "predicted"),
            model,
        )
        .sort("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored] == [1] * 4 + [0] * 7
    assert [row.score for row in scored[-3:]] == [0, 0, 0] and all(
        0 <= row.score <= 1 for row in scored
    )


def test_model_is_invariant_to_partitioning_and_duplicates(corpus):
    docs, labels = corpus
    model = fit_toxicity(docs, labels, sample_texts=60)
    assert model == fit_toxicity(
        docs.union(docs).repartition(7), labels, sample_texts=60
    )
    assert model != fit_toxicity(docs, labels, sample_bytes=20_000)


@pytest.mark.parametrize("labels, predicted", [([], 0), ([(0, 0)], 0), ([(0, 1)], 1)])
def test_prediction_is_constant_with_fewer_than_two_classes(spark, labels, predicted):
    docs = documents(spark, ["one text", "another"])
    model = fit_toxicity(docs, table(spark, LABELS_SCHEMA, labels))
    assert values(score_toxicity(docs, model), "predicted") == [predicted] * 2
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_training_on_texts_without_words_yields_zero_scores(spark):
    docs = documents(spark, ["!", "?"])
    assert values(
        score_toxicity(
            docs, fit_toxicity(docs, table(spark, LABELS_SCHEMA, [(0, 0), (1, 1)]))
        ),
        "score",
    ) == [0, 0]


def test_held_out_accuracy_on_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    labeled_rows = [
        (row["toxic"], scored[row["doc_id"]]) for row in read_rows(data_dir, "labels")
    ]
    confusion = Counter(
        (toxic, row.predicted) for toxic, row in labeled_rows if row.held_out
    )
    assert confusion[1, 1] > 0.88 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[0, 1] < 0.02 * (confusion[0, 0] + confusion[0, 1])
