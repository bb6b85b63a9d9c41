"""Worked examples for exposure counting and report slicers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from riskledger.operators import dimensions, measures, staging
from riskledger.sources.schemas import CLAIMS, CUSTOMERS, POLICIES, PRODUCT_RULES

LOAD = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.date(2025, 6, 30)


def pol(pid, code, variant, vehicles=None, risks=None, customer=1, premium="100.00", version=1):
    return (pid, customer, code, variant, dt.date(2025, 1, 1), dt.date(2025, 12, 31), "Active", Decimal(premium),
            Decimal("1.00"), "EUR", "Online", version, vehicles, risks, LOAD)


RULES = [("AUTO", "vehicles", "vehicle"), ("HOME", "risks", "risk object"), ("TRAVEL", "policies", "policy")]


def test_counting_rule_example_gives_six(spark):
    policies = spark.createDataFrame(
        [pol("P-1", "AUTO", "CASCO", vehicles=2), pol("P-2", "HOME", "HomeBasic", risks=3), pol("P-3", "TRAVEL", "World")],
        POLICIES,
    )
    out = measures.exposure_counts(staging.current_policy_rows(policies), spark.createDataFrame(RULES, PRODUCT_RULES))
    got = {r["product_code"]: (r["count_rule"], r["exposure_count"], r["n_policies"]) for r in out.collect()}
    assert got == {"AUTO": ("vehicles", 2, 1), "HOME": ("risks", 3, 1), "TRAVEL": ("policies", 1, 1)}
    assert sum(v[1] for v in got.values()) == 6


def test_unmapped_products_count_policies_and_null_quantities_add_zero(spark):
    policies = spark.createDataFrame(
        [pol("P-1", "AUTO", "CASCO", vehicles=None), pol("P-2", "PET", "Cat"), pol("P-3", "PET", "Dog"),
         pol("P-1", "AUTO", "CASCO", vehicles=4, version=2)],
        POLICIES,
    )
    out = measures.exposure_counts(staging.current_policy_rows(policies), spark.createDataFrame(RULES, PRODUCT_RULES))
    got = {r["product_code"]: (r["count_rule"], r["exposure_count"]) for r in out.collect()}
    assert got == {"AUTO": ("vehicles", 4), "PET": ("policies", 2)}


def test_slicers_and_across_or_within_null_fails(spark):
    def cust(cid, city, birth):
        return (cid, "A", "B", birth and dt.date.fromisoformat(birth), "M", city, "SME", dt.datetime(2020, 1, 1), "LV")

    customers = spark.createDataFrame(
        [cust(1, "Riga", "1990-01-01"), cust(2, "Riga", None), cust(3, None, "1990-01-01")], CUSTOMERS)
    policies = spark.createDataFrame(
        [pol("P-1", "HOME", "HomeBasic", customer=1, premium="10.00"),
         pol("P-2", "HOME", "HomeBasic", customer=2, premium="20.00"),
         pol("P-3", "AUTO", "CASCO", customer=3, premium="40.00"),
         pol("P-4", "AUTO", None, customer=1, premium="80.00")], POLICIES)
    claims = spark.createDataFrame([("C-1", "P-1", dt.date(2025, 2, 1), Decimal("5.00"), LOAD),
                                    ("C-9", "X-9", dt.date(2025, 2, 1), Decimal("7.00"), LOAD)], CLAIMS)
    stg = staging.stg_policies(policies)
    dim_c = dimensions.dim_customers(staging.stg_customers(customers), AS_OF)
    star = measures.build_star(stg, staging.stg_claims(claims), dim_c, AS_OF)

    def written(**lists):
        return measures.kpi_totals(measures.slice_star(star, **lists)).first()

    # Age band 35-44 and a product code among HOME/AUTO: P-1 only (P-2 has no band, P-3 no
    # matching city, P-4 has no product key because its variant is NULL).
    row = written(product_codes=["HOME", "AUTO"], age_groups=["35-44"], cities=["Riga"])
    assert (row["total_written_premium"], row["total_claims"]) == (Decimal("10.00"), Decimal("5.00"))
    # No slicer: every fact row counts once, orphan claims included.
    row = written()
    assert (row["total_written_premium"], row["total_claims"]) == (Decimal("150.00"), Decimal("12.00"))
