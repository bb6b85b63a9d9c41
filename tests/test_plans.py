"""Physical plans: no Cartesian products, no nested-loop joins, no Python evaluation."""

from __future__ import annotations

import pytest

from riskledger.plans import analytics, audits, checks, history, jobs, kpis, models
from riskledger.plans.registry import batch_queries

# Queries that write, iterate or fit: their plans are checked through the operators they use.
NOT_PLANNED = set(jobs.QUERY_NAMES) | set(models.QUERY_NAMES) | {"renewal_chains"}
PLANNED = sorted(set(batch_queries()) - NOT_PLANNED)
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF"]


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_cartesian_or_python(spark, sf0001, name):
    plan = executed_plan(batch_queries()[name](spark, sf0001))
    assert not [f for f in FORBIDDEN if f in plan], plan


def test_top_n_per_product_is_limited_before_the_shuffle(spark, sf0001):
    plan = executed_plan(analytics.largest_claims_per_product(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = executed_plan(audits.audit_missing_birth_dates(spark, sf0001))
    assert "PushedFilters: [IsNull(birth_date)]" in plan
    plan = executed_plan(kpis.kpi_totals(spark, sf0001))
    claim_scans = [line for line in plan.splitlines() if "claims.parquet" in line]
    assert claim_scans and all("claim_date" not in line for line in claim_scans)


def test_headline_figures_need_no_join(spark, sf0001):
    plan = executed_plan(kpis.kpi_totals(spark, sf0001))
    assert "Join" not in plan and "customers.parquet" not in plan
    assert "customers.parquet" not in executed_plan(kpis.kpi_by_sales_channel(spark, sf0001))


def test_history_and_checks_plans_are_clean(spark, sf0001):
    for df in (history.policy_version_changes(spark, sf0001), checks.check_suite(spark, sf0001)):
        plan = executed_plan(df)
        assert not [f for f in FORBIDDEN if f in plan]
