"""Parsing claim files sent as text lines (the lines are made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from riskledger.sources.claim_feed import parse_claim_feed
from riskledger.sources.schemas import CLAIM_FEED_LINES

T1 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2025, 3, 2, tzinfo=dt.timezone.utc)


def lines(file, texts, first_id, received):
    return [(first_id + i, file, i + 1, t, received) for i, t in enumerate(texts)]


def test_headers_quotes_and_quarantine(spark):
    rows = lines("a.csv", [
        "\ufeffClaim_ID, policy_id ,CLAIM_DATE,claim_amount\r",
        "C-1,P-1,2025-01-02,100.5\r",
        "",
        '"C-2","P-2 ""north""",2025-01-03,-7',
        "C-3,P-3,03.01.2025,5.00",
        "C-4,P-4,2025-01-04,1 234,50",
        "C-5,,2025-01-05,1.00",
        "C-6,P-6,2025-02-30,1.00",
        "C-7,P-7,2025-01-07,n/a",
        "C-8,P-8,2025-01-08",
    ], 1, T1) + lines("b.csv", [
        "claim_amount,claim_date,policy_id,claim_id",
        "9.99,2025-01-09,P-9,C-9",
        "1.00,2025-01-01,P-1,C-1",
    ], 100, T2) + lines("a_resend.csv", [
        "claim_id,policy_id,claim_date,claim_amount",
        "C-1,P-1,2025-01-02,100.5",
    ], 200, T2)
    parsed = parse_claim_feed(spark.createDataFrame(rows, CLAIM_FEED_LINES))
    claims = {r["claim_id"]: r for r in parsed.claims.collect()}
    assert set(claims) == {"C-1", "C-2", "C-9"}
    assert claims["C-1"]["file_name"] == "a.csv" and claims["C-1"]["line_no"] == 2
    assert claims["C-1"]["claim_amount"] == Decimal("100.50")
    assert claims["C-2"]["policy_id"] == 'P-2 "north"' and claims["C-2"]["claim_amount"] == Decimal("-7.00")
    assert claims["C-9"]["claim_date"] == dt.date(2025, 1, 9)
    quarantined = {(r["file_name"], r["line_no"]): r["reason"] for r in parsed.quarantine.collect()}
    assert quarantined == {
        ("a.csv", 5): "bad_date",
        ("a.csv", 6): "field_count",
        ("a.csv", 7): "missing_policy_id",
        ("a.csv", 8): "bad_date",
        ("a.csv", 9): "bad_amount",
        ("a.csv", 10): "field_count",
    }
