"""Helpers for building small synthetic corpora, and reference implementations of the operators."""

import random
import re
from collections.abc import Callable, Iterable
from itertools import combinations

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillhouse.sql import expected_sql


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: int, length: int) -> str:
    """Generate ``length`` random words that are very unlikely to overlap with those of another seed."""
    rng = random.Random(seed)
    word_lengths = (rng.randint(4, 11) for _ in range(length))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=size))
        for size in word_lengths
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_replacements):
        words[index] = random_text(1_000_000 * seed + index, 1)
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows. Each extra column is filled with its own name."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    return df.withColumns({name: F.lit(name) for name in extra_columns})


def brute_force_components(
    nodes: list, has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each node to the smallest node in its connected component by checking every pair."""
    labels = {node: node for node in nodes}
    for left, right in combinations(nodes, 2):
        if labels[left] != labels[right] and has_edge(left, right):
            min_label, max_label = sorted((labels[left], labels[right]))
            labels = {
                node: min_label if label == max_label else label
                for node, label in labels.items()
            }
    return labels


def assert_matches_sql(
    spark: SparkSession, job: Callable, data_dir: str, table: str
) -> None:
    result = job(spark, data_dir)
    with duckdb.connect(
        config={"temp_directory": "", "memory_limit": "2GB"}
    ) as connection:
        connection.register(
            table, spark.read.parquet(f"{data_dir}/{table}.parquet").toArrow()
        )
        expected = connection.sql(expected_sql(job))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())
