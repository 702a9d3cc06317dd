"""Helpers for building small test corpora. All words are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tests.frames import create_df

_SYLLABLES = (
    "ba be do du fa gi ka ko la li ma mo na ne pa po ra ri sa su ta te vé zü".split()
)

EDGE_CASE_TEXTS = [None, "", " \t\n", "?!", "one", "\x00 \x00", "Ünï 字 😀 a b"]


def words(seed: int, num_words: int) -> list[str]:
    """Generate random words of two to four syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(seed, num_words))


def make_sentences(seed: int, num_words: int, language: int = 0) -> str:
    """Generate capitalized, punctuated sentences of Zipf-distributed words in a synthetic language."""
    rng = random.Random(seed)
    vocabulary = _SYLLABLES[language::3] + words(-1 - language, 292)
    tokens = rng.choices(vocabulary, [1 / rank for rank in range(1, 301)], k=num_words)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def make_documents_df(texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df("doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's columns, plus one with a dot in its name."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in (*names, "a.b")))


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict keyed by ID, asserting that the IDs are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
