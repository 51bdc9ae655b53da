"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame


def words(seed, count: int, alphabet: str = string.ascii_lowercase) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(count)]


def random_text(seed, num_words: int, alphabet: str = string.ascii_lowercase) -> str:
    return " ".join(words(seed, num_words, alphabet))


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    return frame(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns({name: F.lit(f"my {name}") for name in names.split()})


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_shuffle_after_last_join(df: DataFrame) -> bool:
    return "Exchange" in executed_plan(df).split("Join")[0]
