"""Compute token ids and counts using a ``tokenizers`` definition file.

Byte-level BPE never merges across word boundaries, and words repeat throughout a corpus. Texts are
therefore pre-tokenized at boundaries where the tokenizer is guaranteed to split, and each distinct piece
is encoded once per task and cached. This gives the same ids as encoding the full text, but much faster.
"""

import codecs
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.llm.batches import iter_text_chunks

_REMEMBERED_PIECES = 1_000_000
# Matches pieces of Latin or Cyrillic letters, which the pre-tokenizer would not split further.
_SINGLE_WORD_PATTERN = r"^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
# Byte-level models map each byte to a character; unprintable bytes map to code points starting at U+0100.
_UNPRINTABLE = (*range(33), *range(127, 161), 173)
_BYTE_CHARACTERS = "".join(
    chr(256 + _UNPRINTABLE.index(n) if n in _UNPRINTABLE else n) for n in range(256)
)
# The second-to-last byte of every multi-byte UTF-8 whitespace character.
_SPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer definition, serialized with each task so that executors do not need a copy of the file.

    With ``special_as_text``, special token strings are encoded as ordinary text.
    """

    name: str
    definition: str = field(repr=False)
    special_as_text: bool = False

    @classmethod
    def load(
        cls, file: str = "byte_bpe_50k.json", folder: str | None = None, **options: bool
    ) -> "Tokenizer":
        """Load ``file`` from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file)
        return cls(path.stem, path.read_text(encoding="utf-8"), **options)

    @property
    def version(self) -> str:
        """A version string that changes whenever the token ids could change."""
        content = f"{self.special_as_text}{self.definition}".encode()
        return f"{self.name}@{hashlib.sha256(content).hexdigest()[:12]}"

    def ids(self, text: Column | str) -> Column:
        """Return the token ids of the full text, without adding special tokens. Null text counts as empty."""

        @F.arrow_udf("array<int>")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(Encoder(self).encode, batches)

        return token_ids(text)

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens that :meth:`ids` produces."""

        @F.arrow_udf("long")
        def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(Encoder(self).count, batches)

        return token_count(text)


class Encoder:
    """Per-task text encoder with a bounded cache of encoded pieces."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        return pa.concat_arrays(
            [self._known_ids[:0], *map(self._encode_chunk, iter_text_chunks(texts))]
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        counts = [
            self._encode_chunk(chunk).value_lengths()
            for chunk in iter_text_chunks(texts)
        ]
        return pa.chunked_array(counts, pa.int32()).combine_chunks().cast(pa.int64())

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        backend = tokenizers.Tokenizer.from_str(self._tokenizer.definition)
        backend.no_truncation()
        backend.no_padding()
        backend.encode_special_tokens = self._tokenizer.special_as_text
        return backend

    @cached_property
    def _cuts_at_words(self) -> bool:
        """Whether this is a plain byte-level BPE. Other tokenizers receive each text unsplit."""
        backend = self._library
        pre_tokenizer = self._library.pre_tokenizer
        added_tokens = backend.get_added_tokens_decoder().values()
        return (
            isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and isinstance(backend.model, tokenizers.models.BPE)
            and pre_tokenizer.use_regex
            and backend.normalizer is None
            and not (pre_tokenizer.add_prefix_space or backend.model.dropout)
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode_chunk(self, texts: pa.StringArray) -> pa.ListArray:
        if not self._cuts_at_words:
            ids_per_text = (
                self._library.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            )
            return pa.array(ids_per_text, pa.list_(pa.int32()))
        added_tokens = [
            token.content for token in self._library.get_added_tokens_decoder().values()
        ]
        pieces, text_offsets = _pre_tokenize(texts, added_tokens)
        pieces = pieces.dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _look_up(self, pieces: pa.StringArray) -> pa.ListArray:
        if len(self._known) > _REMEMBERED_PIECES:
            self._forget()
        cache_indices = pc.index_in(pieces, self._known).fill_null(-1).to_numpy().copy()
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        apply_bpe = self._library.model.tokenize
        encode = self._library.encode
        new_ids = (
            (
                [
                    token.id
                    for token in apply_bpe(
                        codecs.charmap_decode(piece, "strict", _BYTE_CHARACTERS)[0]
                    )
                ]
                if is_word
                else encode(piece.decode(), add_special_tokens=False).ids
            )
            for piece, is_word in zip(
                *map(
                    _as_list,
                    (
                        misses.cast(pa.binary()),
                        pc.match_substring_regex(misses, _SINGLE_WORD_PATTERN),
                    ),
                )
            )
        )
        self._known = pa.concat_arrays([self._known, misses])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, pa.array(new_ids, self._known_ids.type, size=len(misses))]
        )
        return self._known_ids.take(cache_indices)


def _as_list(values: pa.Array) -> list:
    return values.to_numpy(zero_copy_only=False).tolist()


def _pre_tokenize(
    texts: pa.StringArray, added_tokens: list[str]
) -> tuple[pa.StringArray, np.ndarray]:
    """Return the non-empty pieces of all texts, and offsets: each text's first piece index, then the piece count."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    is_letter = ((data | 32) - np.uint8(ord("a"))) < 26
    is_visible = (data > 32) & (data < 127)
    ends_visible = is_visible | (data > 127) & ~np.isin(
        np.roll(data, 1), _SPACE_PENULTIMATE_BYTES, kind="sort"
    )
    is_newline = data == ord("\n")

    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        | ends_visible[:-1] & (is_newline | (data == 32))[1:]
    )
    is_start[2:-1] |= ends_visible[:-2] & is_newline[1:-1] & is_visible[2:]
    for token in added_tokens:
        for index in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
            is_start[bounds[index] : bounds[index + 1]] = False
    is_start[bounds] = True
    offsets = np.flatnonzero(is_start).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(offsets, bounds)
