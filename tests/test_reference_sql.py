"""Every query with reference SQL returns exactly the rows its SQL states.

The SQL is written directly against the raw extracts, independently of the Spark
operators; it runs in DuckDB over the same Parquet files.
"""

from __future__ import annotations

import pytest

from duck_views import duck_for
from helpers import assert_same_rows
from riskledger.plans.registry import batch_queries
from riskledger.plans.sql import reference_sql

SQL = reference_sql()
QUERIES = batch_queries()


def test_every_reference_has_a_query():
    assert set(SQL) <= set(QUERIES)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, request, folder_fixture, name):
    folder = request.getfixturevalue(folder_fixture)
    con = duck_for(folder)
    expected = con.execute(SQL[name]).fetchall()
    actual = QUERIES[name](spark, folder).collect()
    assert_same_rows(actual, expected, name)


@pytest.mark.parametrize("name", ["fct_policy_premium", "offers_with_uniqueness"])
def test_column_names_and_order_match(spark, sf0001, name):
    con = duck_for(sf0001)
    expected = [d[0] for d in con.execute(SQL[name]).description]
    assert QUERIES[name](spark, sf0001).columns == expected


@pytest.mark.parametrize("name", ["offers_with_uniqueness", "offer_chains", "unique_offer_counts", "loss_development_triangle"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    con = duck_for(sf001)
    expected = con.execute(SQL[name]).fetchall()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        actual = QUERIES[name](spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert_same_rows(actual, expected, name)
