"""Compare queries with DuckDB reference SQL where SQL can express the logic. Edge-case rows are synthetic."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playlake.llm.queries import exact_copy_groups, license_labels, url_verdicts
from tests.comparing import STATEMENTS, assert_same_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "MIT License, mit\n\nlicense.\nMIT licenses",
    "CC_BY cc-by-sa ÉCC by cc by\xa0x",
    "the GNU General.\nPublic License or Apache\tLicense",
    "the GNU General. Public License or  Apache License",
    "MİT License, gnu general public",
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "HTTP://WWW.Example.COM/en/X?a=/b#c",
    "http://example.com",
    "http://example.com?x=/en/",
    "http://example.com:80/en/",
    "http://badexample.com/en/",
    "http://a.www.example.com/en/",
    "http://É.example.com/EN/",
    "http://net/es/\nx",
    "x?y=http://a.net/fr/#http://b.com/",
]


@pytest.fixture(params=["sample", "odd"])
def folder(request, sample_archive, tmp_path):
    if request.param == "sample":
        return sample_archive
    pages = {
        "page_id": range(len(EDGE_CASE_URLS)),
        "url": EDGE_CASE_URLS,
        "html": EDGE_CASE_URLS,
    }
    pq.write_table(
        pa.table({"doc_id": range(len(EDGE_CASE_TEXTS)), "text": EDGE_CASE_TEXTS}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(pa.table(pages), tmp_path / "pages.parquet")
    return str(tmp_path)


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(STATEMENTS[query_name]).to_arrow_table()


def test_exact_copy_groups_match_reference_sql(spark, folder):
    assert_same_table(
        exact_copy_groups(spark, folder), run_reference_sql(folder, "exact_copy_groups")
    )


def test_license_mentions_match_reference_sql(spark, folder):
    assert_same_table(
        license_labels(spark, folder).drop("labels", "score"),
        run_reference_sql(folder, "license_mentions"),
    )


def test_url_rules_match_reference_sql(spark, folder):
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    result_df = url_verdicts(spark, folder).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert_same_table(result_df, run_reference_sql(folder, "url_rules"))
