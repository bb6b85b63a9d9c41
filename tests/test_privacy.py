"""Former customers lose names and day of birth, once, and nobody else changes."""

from __future__ import annotations

import datetime as dt

import pytest

from riskledger.operators import staging
from riskledger.plans import privacy
from riskledger.sources.schemas import CLAIMS, CUSTOMERS

TERMS = "idd_pol_policy string, idd_cus_customer long, d_cov_end date"
AS_OF, LIMIT, OLD = dt.date(2026, 6, 30), dt.date(2024, 6, 30), dt.date(2015, 1, 1)


def _customer(number, created=dt.datetime(2015, 1, 1), born=dt.date(1980, 5, 17)):
    # Made-up people.
    return number, f"First{number}", f"Last{number}", born, "F", "Ulm", "retail", created, "DE"


@pytest.fixture
def stored(spark, tmp_dir):
    customers = [_customer(i) for i in range(1, 9)] + [_customer(9, dt.datetime(2024, 6, 30)), _customer(10, born=None)]
    policies = [
        ("P2", 2, LIMIT), ("P3", 3, LIMIT - dt.timedelta(1)), ("P4", 4, None), ("P4b", 4, OLD), ("P5", 5, OLD), ("P6", 6, OLD), ("P7", 7, OLD), (None, 8, OLD)]
    claims = [("a", "P5", AS_OF, None, None), ("b", "P6", None, None, None), ("c", "p7", AS_OF, None, None), ("d", None, AS_OF, None, None)]
    privacy.store_customers(spark.createDataFrame(customers, CUSTOMERS), tmp_dir)
    return tmp_dir, spark.createDataFrame(policies, TERMS), spark.createDataFrame(claims, CLAIMS), customers


def _files(spark, root):
    return set(privacy.stored_customers(spark, root).inputFiles())


def test_who_is_anonymised(spark, stored):
    root, policies, claims, customers = stored
    before = _files(spark, root)
    got = {r["customer_id"]: tuple(r) for r in privacy.anonymise_former_customers(spark, root, policies, claims, AS_OF).collect()}
    former = {1, 3, 6, 7, 8, 10}
    for row in customers:
        want = (row[0], None, None, row[3] and dt.date(1980, 1, 1), *row[4:], True) if row[0] in former else (*row, False)
        assert got[row[0]] == want
    # The files with removed names are gone, and those of parts without a former customer are the same.
    names = spark.read.parquet(f"{root}/customers")
    assert names.where("anonymised AND (first_name IS NOT NULL OR last_name IS NOT NULL)").isEmpty() and names.count() == len(customers)
    assert before & _files(spark, root)
    log = privacy.anonymisation_log(spark, root).collect()
    assert sorted(r["customer_id"] for r in log) == sorted(former) and {r["as_of"] for r in log} == {AS_OF}


def test_a_second_run_changes_nothing_and_a_later_one_goes_on(spark, stored):
    root, policies, claims, _ = stored
    privacy.anonymise_former_customers(spark, root, policies, claims, AS_OF)
    files, log = _files(spark, root), privacy.anonymisation_log(spark, root).collect()
    privacy.anonymise_former_customers(spark, root, policies, claims, AS_OF)
    assert _files(spark, root) == files and sorted(privacy.anonymisation_log(spark, root).collect()) == sorted(log)
    later = privacy.anonymise_former_customers(spark, root, policies, claims, AS_OF + dt.timedelta(1))
    assert {r["customer_id"] for r in later.where("anonymised").collect()} == {1, 2, 3, 6, 7, 8, 9, 10}


def test_a_run_cut_off_after_its_log_is_made_good(spark, stored):
    root, policies, claims, _ = stored
    privacy.anonymisation_log(spark, root)
    spark.createDataFrame([(1, AS_OF, dt.datetime(2026, 7, 1))], privacy.LOG).write.mode("append").parquet(f"{root}/anonymised")
    got = privacy.anonymise_former_customers(spark, root, policies, claims, AS_OF)
    assert got.where("anonymised").count() == 6 == privacy.anonymisation_log(spark, root).count()


def test_odd_rows(spark, odd, tmp_dir):
    raw = {t: spark.read.parquet(f"{odd}/{t}.parquet") for t in ("customers", "policies", "claims")}
    privacy.store_customers(raw["customers"], tmp_dir)
    got = privacy.anonymise_former_customers(spark, tmp_dir, staging.stg_policies(raw["policies"]), raw["claims"], AS_OF)
    assert got.count() == raw["customers"].count()
