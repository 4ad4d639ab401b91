import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelake.functions.text import WHITE_SPACE
from hirelake.llm import tokens
from hirelake.llm.batches import rebatch_by_key
from hirelake.llm.tokens import Encoder, Tokenizer
from tests.llm.support import documents, prose

TEXT_FRAGMENTS = [
    *"aZ9é'.,!中😀\x00᠎",
    *WHITE_SPACE,
    *" \n" * 8,
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return Encoder(tokenizer)


@settings(max_examples=1500, deadline=None)
@given(st.lists(TEXTS, max_size=6))
def test_piecewise_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encoder.encode(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).to_pylist() == list(map(plain_ids, texts))


def test_encodes_long_texts_when_cache_is_full(tokenizer, plain_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_PIECES", 100)
    encoder = Encoder(tokenizer)
    for text in (prose(30_000, seed, "de") for seed in range(3)):
        assert encoder.encode(pa.array([text])).to_pylist() == [plain_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding(tokenizer_dir):
    word_bpe = Tokenizer.load("word_bpe_49k.json", str(tokenizer_dir))
    text = "It's   Two words."
    expected = (
        tokenizers.Tokenizer.from_str(word_bpe.definition)
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert Encoder(word_bpe).encode(pa.array([text, None])).to_pylist() == [
        expected,
        [],
    ]


def test_special_tokens_can_be_encoded_as_plain_text(tokenizer, tokenizer_dir):
    as_text = Tokenizer.load(folder=str(tokenizer_dir), special_as_text=True)
    texts = pa.array(["<|endoftext|>"])
    assert (
        Encoder(tokenizer).count(texts).to_pylist()
        == [1]
        < Encoder(as_text).count(texts).to_pylist()
    )
    assert as_text.version != tokenizer.version


def test_token_id_and_count_columns_match_reference(spark, tokenizer, plain_ids):
    docs = documents(spark, [prose(50), "", None])
    for text, ids, count in docs.select(
        "text", tokenizer.ids("text"), tokenizer.count("text")
    ).collect():
        assert ids == plain_ids(text) and count == len(ids)


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1, 2], [], [2], [2, 3, 4])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ] == [[1, 1, 1], [2, 2, 2, 3], [4]]
