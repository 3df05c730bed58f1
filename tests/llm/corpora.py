"""Small synthetic corpora and reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from pawledger.sources.tables import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\tWORDS \n",
    "it's 1234 o'clock, isn't it?!",
    "naïve cafe\u0301 ΟΔΥΣΣΕΥΣ İstanbul straße",
    "no\u00a0break\u2003em\u3000wide\x85next\x1cfile",
    "한국어 텍스트와 日本語 🐕‍🦺🐈",
    "nul\x00byte \x01 and\x01control",
    "a <|endoftext|> in the<|startoftext|>middle",
    "trailing spaces   \n\n\n",
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "id key row size group digit words marks ids turn rank lot spans features grams statistics".split()


def documents(
    spark: SparkSession,
    rows: Sequence[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    return literal_table(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in [*INTERNAL_COLUMN_NAMES, "with.dot"]}
    )


def assert_conflicting_columns_preserved(row) -> None:
    assert all(
        row[name] == f"own {name}" for name in [*INTERNAL_COLUMN_NAMES, "with.dot"]
    )


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )


def find_connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[int]:
    """Label each node with the smallest index in its connected component by checking all pairs."""
    component_ids = list(range(num_nodes))
    for i, j in combinations(range(num_nodes), 2):
        if component_ids[i] != component_ids[j] and has_edge(i, j):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return component_ids


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def get_reference_token_ids(path: str, text: str | None) -> list[int]:
    return _tokenizer(path).encode(text or "", add_special_tokens=False).ids


def as_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()
