"""Synthetic documents for corpus operator tests, and helpers for brute-force reference implementations."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.datasets import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "\x00",
    "É\N{NO-BREAK SPACE}é 😀 İ",
    "x" * 70_000,
    "<|endoftext|>",
]
# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "result",
    "Found",
    "row",
    "place",
    "score",
    "document",
    "drops",
    "lines",
    "retries",
    "rank",
    "a.b",
]


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCS_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add the conflicting columns and any extra ones, each with its own name as a literal value."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ),
    )


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate one line of stop words and random pseudo-words, with some capitalisation and punctuation."""

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "a"])
        return "".join(
            rng.choice("bdfgklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    words = [
        generate_word() + rng.choice([""] * 10 + [",", "."]) for _ in range(n_words)
    ]
    return " ".join(
        word.capitalize() if prev.endswith(".") else word
        for prev, word in zip([".", *words], words)
    )


def connected_component_labels(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
