"""The ready-made corpus queries on the sample tables, against SQL and held-out labels."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from cyclewatch.llm import queries, sql
from cyclewatch.sources.tables import table_path
from cyclewatch.workspace import run_concurrently
from tests.support import assert_same_rows

_QUERIES = [
    queries.embedding_neighbours,
    queries.near_duplicate_groups,
    queries.pages_without_boilerplate,
    queries.source_mix,
    queries.benchmark_leaks,
    queries.document_quality,
    queries.document_toxicity,
    queries.document_languages,
]


@pytest.fixture(scope="module")
def database(spark, sample_tables):
    """The sample tables, and the result of each query under its name."""

    def run(query) -> pa.Table:
        return query(spark.newSession(), sample_tables).toArrow()

    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark", "pages", "embeddings"):
            connection.read_parquet(table_path(sample_tables, name)).create_view(name)
        for query, result in zip(
            _QUERIES,
            run_concurrently(spark, *(partial(run, query) for query in _QUERIES)),
        ):
            connection.register(query.__name__, result)
        yield connection


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        ("near_duplicate_groups", sql.NEAR_DUPLICATE_GROUPS),
        ("source_mix", sql.MIX_TARGETS),
        ("pages_without_boilerplate", sql.PAGES_WITHOUT_BOILERPLATE),
    ],
)
def test_equals_its_sql(database, query, statement):
    expected = database.sql(statement).to_arrow_table()
    assert_same_rows(
        database.table(query).to_arrow_table().select(expected.column_names), expected
    )


def test_nine_in_ten_true_neighbours_are_found(database):
    recall, error = database.sql(f"""
        SELECT count(found.score) / count(*), max(abs(found.score - exact.score))
        FROM ({sql.EXACT_NEIGHBOURS}) exact LEFT JOIN embedding_neighbours found USING (query_id, vec_id)
    """).fetchall()[0]
    assert recall >= 0.9
    assert error < 1e-14


def test_every_verbatim_leak_is_found_and_little_else(database):
    verbatim = set(database.sql(sql.VERBATIM_LEAKS).fetchall())
    found = set(
        database.sql(
            "SELECT doc_id, unnest(leaks).item_id FROM benchmark_leaks"
        ).fetchall()
    )
    assert verbatim <= found
    assert 0 < len(found) <= 1.1 * len(verbatim)


@pytest.mark.parametrize(
    ("hits", "least"),
    [
        ("predicted = quality FROM document_quality JOIN labels", 0.97),
        ("predicted = toxic FROM document_toxicity JOIN labels", 0.93),
        ("lang_pred = lang FROM document_languages JOIN documents", 0.98),
    ],
)
def test_held_out_accuracy(database, hits, least):
    outcomes = [
        hit
        for (hit,) in database.sql(
            f"SELECT {hits} USING (doc_id) WHERE held_out"
        ).fetchall()
    ]
    assert sum(outcomes) / len(outcomes) >= least


def test_most_held_out_toxic_documents_are_caught(spark, sample_tables):
    folder = str(Path(sample_tables).with_name("sf0.1"))
    judged = queries.document_toxicity(spark, folder).join(
        queries.read_corpus(spark, folder, "labels"), "doc_id"
    )
    assert (
        judged.where("held_out AND toxic = 1").selectExpr("avg(predicted)").first()[0]
        >= 0.8
    )


def test_a_score_right_on_the_limit_is_predicted(spark):
    scored = spark.sql(
        "SELECT * FROM VALUES (1, 0.69999d), (2, 0.7d) AS scored(doc_id, score)"
    )
    assert [
        row.predicted
        for row in queries._predict_labels(
            scored, "score", queries.in_fold(0, 2), 0.7
        ).collect()
    ] == [0, 1]


def test_every_page_stays_and_loses_its_markup(database):
    pages, with_markup = database.sql("""
        SELECT count(*), count(*) FILTER (regexp_matches(text, '</?[a-z]+>|&[a-z]+;')) FROM pages_without_boilerplate
    """).fetchall()[0]
    assert (pages, with_markup) == (len(database.table("pages")), 0)


def test_sites_with_enough_pages_lose_exactly_their_repeated_lines(
    spark, sample_tables
):
    folder = str(Path(sample_tables).with_name("sf0.1"))
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(folder, "pages")).create_view("pages")
        expected = connection.sql(sql.PAGES_WITHOUT_BOILERPLATE).to_arrow_table()
    cleaned = queries.pages_without_boilerplate(spark, folder).toArrow()
    assert sum(cleaned["removed_lines"].to_pylist()) > 0
    assert_same_rows(cleaned, expected)
