"""Helpers for building small test corpora from synthetic words."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "row found count size id key salt hot_key line lines site page content removed group before label "
    "score notice folder own url time rank vector side odd.name"
).split()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in rows], to_arrow_schema(struct)
    )
    return spark.createDataFrame(arrow_table, struct)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: Iterable[dict]) -> None:
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def collect_sorted_rows(df: DataFrame, *sort_by: str) -> list[dict]:
    return (
        df.toArrow()
        .sort_by([(name, "ascending") for name in sort_by or ["doc_id"]])
        .to_pylist()
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def random_words(
    rng: random.Random,
    count: int,
    syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo",
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(random_words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(num_sentences)
    )
