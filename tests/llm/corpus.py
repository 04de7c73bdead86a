"""Synthetic test documents: clean prose, low-quality text and edge-case rows."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "_value",
    "key",
    "row",
    "kept",
    "copies",
    "size",
    "text_hash",
    "probability",
    "place",
)

# Fragments that exercise boundary cases in tokenizers, normalisers and word splitters.
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x1c\x85\xa0 　​\x00'<!.1aÉİΣßﬁ①ｶﾞ́😀𓀀中▁�",
    *"'s 're 'r 'l ll 'T the ing 23 aaaa ---- <s> </s> <|endoftext|> <|startoftext|> <|end".split(),
    *[" ", " ", "  ", "\n\n"],
]

_SYLLABLES = "an be con de er for in is lo ma ne on ra st th to un ve".split()


def prose(seed: int, words: int = 80) -> str:
    """Generate deterministic sentences of pseudo-words."""
    rng, sentences = random.Random(seed), []
    while words > 0:
        length = min(words, rng.randint(5, 14))
        tokens = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
        ]
        sentences.append(" ".join(tokens).capitalize() + "." + rng.choice("  \n"))
        words -= length
    return "".join(sentences).strip()


def junk(seed: int) -> str:
    """Generate low-quality text using one of four corruptions, selected by `seed`."""
    words = prose(seed).split()
    return [
        " ".join(word + "$#%"[len(word) % 3] * 3 for word in words),
        " ".join([word.upper() + "!!" for word in words[:20]] * 4),
        " | ".join(words),
        " ".join(word for word in words[:5] for _ in range(16)),
    ][seed % 4]


def make_edge_case_texts(count: int) -> list[str]:
    """Generate random strings from the edge-case fragments."""
    rng = random.Random(count)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, 25)))
        for _ in range(count)
    ]


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls, blank and very long texts, duplicate rows and IDs, extreme IDs."""
    texts = [
        *map(prose, range(30)),
        *make_edge_case_texts(60),
        None,
        "",
        " \n\t",
        prose(99, 30_000),
    ]
    rows = [
        (3 * i - 20, text, ("b", "a", "é", None)[i % 4]) for i, text in enumerate(texts)
    ]
    id_edge_cases = [
        (None, prose(100), "a"),
        (None, prose(1), "a"),
        (None, None, None),
        (rows[2][0], prose(101), "b"),
        (2**63 - 1, "x" * 40_000, "b"),
        (-(2**63), "lowest id", "blank"),
    ]
    return [*rows, *id_edge_cases, rows[0], rows[0], rows[5]]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns to expose name collisions."""
    return make_df(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders IDs ascending, nulls last."""
    return doc_id is None, doc_id or 0
