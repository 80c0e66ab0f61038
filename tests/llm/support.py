"""Synthetic documents and helpers for testing the corpus operators."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

from txrisk.sources.tables import create_local_table

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé zö".split()

# Covers null and empty texts, unusual whitespace and characters, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "One"),
    (5, "two\tWORDS"),
    (6, "ÉCOLE école \N{GRINNING FACE} a\N{NO-BREAK SPACE}b \x00 \x1c end\n\nend\nend"),
    (7, "same row twice over"),
    (7, "same row twice over"),
    (7, "same id and another text"),
    (None, "a row without an id"),
    (None, None),
    (-(2**63), "the smallest id of all"),
]


def prose(seed: int, num_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    """Add string columns with the given names and the operators' temporary column names, to test name collisions."""
    temp_cols = (
        "row",
        "draw",
        "start",
        "stretch",
        "key",
        "doc",
        "owner",
        "member",
        "keeper",
        "pattern",
        "total",
        "id",
    )
    return df.selectExpr(
        "*",
        *[
            f"'extra' AS `{name}`"
            for name in dict.fromkeys((*temp_cols, "a.b", *col_names))
        ],
    )


def to_sorted_tuples(rows: DataFrame | list) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
