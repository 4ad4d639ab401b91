"""Synthetic documents for the corpus tests."""

import random
import re

from hirelake.llm.corpus import WORD_PATTERN
from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
COMMON_WORDS = {
    "en": "the of and to a in is that it for".split(),
    "de": "der die und in den von zu das mit sich".split(),
}
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at".split(),
    "de": "en ch sch ei un ge ö ü ß te ber".split(),
}


def prose(count, seed=0, lang="en"):
    """Generate ``count`` synthetic words grouped into sentences. About a quarter are stop words."""
    rng = random.Random(f"{seed}{lang}")

    def random_word():
        if rng.random() < 0.25:
            return rng.choices(COMMON_WORDS[lang], [1 / rank for rank in range(1, 11)])[
                0
            ]
        return "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))

    words = [random_word() for _ in range(count)]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, count, 12)
    )


def replace_random_words(text, num_edits, seed):
    """Replace ``num_edits`` randomly chosen words in ``text`` with random strings."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def split_words(text):
    return re.findall(WORD_PATTERN, text or "")


def documents(spark, rows):
    """Create a documents DataFrame from texts (assigned sequential IDs) or tuples starting with ``(doc_id, text)``."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [(*row, *("en", "web", 0)[len(row) - 2 :]) for row in rows],
    )


def with_conflicting_columns(df, *names):
    """Add columns to ``df`` whose names collide with an operator's own columns."""
    return df.selectExpr("*", *[f"'clash' as `{name}`" for name in names])
