"""Synthetic test corpora and reference implementations of shared computations."""

import random
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.sources.small import create_small_dataframe

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "key",
    "KEY_",
    "value",
    "count",
    "spans",
    "edited",
    "slot",
    "entries",
    "copy_no",
)
# Synthetic texts covering pre-tokenizer regex edge cases, characters split across tokens and a
# special token.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "\n\n",
    "I'm sure it's 'twas, we'll've 'S ''s  's\n'd'",
    "a  b   \n c\t\td  e　　f  ",
    "año 2024½ ٣ 3.14e-5, $5!!!",
    "日本語のテキスト 🙂👍🏽 é \U00020000 \U000e0001 \U0010ffff",
    "<|endoftext|>",
    "one<|endoftext|> two  <|endoftext|><|endoftext|>'s <|endoftext",
    "\x00\x1c\x1f\x7f\x85 \r\n",
    "a" * 1001,
    " " * 300 + "x",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate `n_words` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ri",
        "mo",
        "sen",
        "qué",
        "lu",
        "ña",
        "or",
        "be",
        "ix",
        "da",
        "ko",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def create_corpus_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(3)


def add_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that collide with internal columns and `extra_names`, each set to its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_names)}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
