"""Compare each report with its DuckDB reference query."""

import duckdb
import pytest

from noctispec.llm import queries
from tests.llm.made_up import count_rows_by

REPORTS = {
    "near_duplicate_components": queries.near_duplicate_components,
    "repeated_words": queries.repeated_passage_report,
    "benchmark_words": queries.contamination_report,
    "source_divergence": queries.divergence_report,
    "embedding_clusters": queries.embedding_clusters,
    "repeated_bytes": queries.repeated_bytes_report,
}


@pytest.fixture(scope="module")
def results(spark, compute, corpus):
    return compute(
        **{
            name: lambda report=report: report(spark, corpus)
            for name, report in REPORTS.items()
        }
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(results, corpus, name):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{corpus}/{table}.parquet").create_view(table)
        expected = conn.sql(queries.load_reference_sql(name))
        assert list(results[name][0]) == expected.columns
        assert sorted(
            count_rows_by(results[name], *expected.columns).elements()
        ) == sorted(expected.fetchall())
