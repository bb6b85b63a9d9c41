"""Reference SQL for the offer queries."""

from riskledger.plans.sql.common import STG_POLICIES, with_ctes

_GROUPED = "customer_id IS NOT NULL AND coverage_hash IS NOT NULL AND offer_datetime IS NOT NULL"

OFFERS_WITH_UNIQUENESS_SQL = f"""
WITH nxt AS (
  SELECT *, lead(offer_datetime) OVER (PARTITION BY customer_id, coverage_hash
                                       ORDER BY offer_datetime, offer_id) AS next_dt
  FROM offers WHERE {_GROUPED}),
gaps AS (SELECT *, (epoch_us(next_dt) - epoch_us(offer_datetime)) / 86400000000.0 AS gap FROM nxt)
SELECT * EXCLUDE (next_dt, gap),
       CAST(CASE WHEN next_dt IS NULL OR gap > 1 THEN 1 ELSE 0 END AS TINYINT) AS is_unique_day,
       CAST(CASE WHEN next_dt IS NULL OR gap > 7 THEN 1 ELSE 0 END AS TINYINT) AS is_unique_week,
       CAST(CASE WHEN next_dt IS NULL OR gap > 30 THEN 1 ELSE 0 END AS TINYINT) AS is_unique_month
FROM gaps
UNION ALL
SELECT *, CAST(1 AS TINYINT), CAST(1 AS TINYINT), CAST(1 AS TINYINT) FROM offers WHERE NOT ({_GROUPED})"""

UNIQUE_OFFER_COUNTS_SQL = f"""
SELECT CAST(offer_datetime AS DATE) AS offer_date, product_code, count(*) AS n_offers,
       CAST(sum(is_unique_day) AS BIGINT) AS unique_day_offers,
       CAST(sum(is_unique_week) AS BIGINT) AS unique_week_offers,
       CAST(sum(is_unique_month) AS BIGINT) AS unique_month_offers
FROM ({OFFERS_WITH_UNIQUENESS_SQL}) GROUP BY 1, 2"""

OFFER_CHAINS_SQL = f"""
WITH prev AS (
  SELECT customer_id, coverage_hash, offer_id, offer_datetime,
         lag(offer_datetime) OVER (PARTITION BY customer_id, coverage_hash ORDER BY offer_datetime, offer_id) AS prev_dt,
         row_number() OVER (PARTITION BY customer_id, coverage_hash ORDER BY offer_datetime, offer_id) AS rn
  FROM offers WHERE {_GROUPED}),
horizons(h) AS (VALUES (1), (7), (30)),
marked AS (
  SELECT h, p.*, CASE WHEN prev_dt IS NULL
                       OR (epoch_us(offer_datetime) - epoch_us(prev_dt)) / 86400000000.0 > h THEN 1 ELSE 0 END AS is_start
  FROM prev p CROSS JOIN horizons),
numbered AS (
  SELECT *, sum(is_start) OVER (PARTITION BY h, customer_id, coverage_hash ORDER BY rn) AS chain_no FROM marked)
SELECT CAST(h AS INTEGER) AS horizon_days, customer_id, coverage_hash, min(offer_datetime) AS chain_start,
       max(offer_datetime) AS chain_end, count(*) AS n_offers
FROM numbered GROUP BY h, customer_id, coverage_hash, chain_no"""

OFFER_TO_POLICY_CONVERSION_SQL = with_ctes(
    STG_POLICIES,
    body="""
, d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY offer_id) AS k FROM offers) WHERE k = 1
        AND customer_id IS NOT NULL AND offer_datetime IS NOT NULL),
judged AS (
  SELECT CAST(date_trunc('month', offer_datetime) AS DATE) AS offer_month, d.product_code,
         EXISTS (SELECT 1 FROM stg_policies p
                 WHERE p.idd_cus_customer = d.customer_id AND p.product_code = d.product_code
                   AND p.product_variant = d.product_variant
                   AND p.d_cov_start BETWEEN CAST(d.offer_datetime AS DATE)
                                         AND CAST(d.offer_datetime AS DATE) + 30) AS converted
  FROM d)
SELECT offer_month, product_code, count(*) AS n_offers, count(*) FILTER (WHERE converted) AS n_converted,
       CAST(count(*) FILTER (WHERE converted) AS DOUBLE) / count(*) AS conversion_rate
FROM judged GROUP BY 1, 2""",
)

OFFER_PREMIUM_SPREAD_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY offer_id) AS k FROM offers) WHERE k = 1
           AND customer_id IS NOT NULL AND coverage_hash IS NOT NULL)
SELECT customer_id, coverage_hash, count(*) AS n_offers, min(premium_offered) AS min_premium,
       max(premium_offered) AS max_premium, CAST(avg(premium_offered) AS DOUBLE) AS mean_premium,
       CASE WHEN min(premium_offered) <> 0
            THEN CAST(max(premium_offered) - min(premium_offered) AS DOUBLE) / CAST(min(premium_offered) AS DOUBLE)
       END AS relative_spread
FROM d GROUP BY customer_id, coverage_hash HAVING count(*) >= 2"""

QUOTE_REPRICING_BY_SOURCE_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY offer_id) AS k FROM offers) WHERE k = 1
           AND {_GROUPED}),
p AS (SELECT *, lag(premium_offered) OVER w AS prev_premium, lag(offer_id) OVER w AS prev_id
      FROM d WINDOW w AS (PARTITION BY customer_id, coverage_hash ORDER BY offer_datetime, offer_id))
SELECT sales_source, CAST(date_trunc('month', offer_datetime) AS DATE) AS offer_month,
       count(*) AS n_repeat_quotes,
       count(*) FILTER (WHERE premium_offered IS DISTINCT FROM prev_premium) AS n_repriced,
       CAST(count(*) FILTER (WHERE premium_offered IS DISTINCT FROM prev_premium) AS DOUBLE) / count(*) AS repricing_rate
FROM p WHERE prev_id IS NOT NULL GROUP BY 1, 2"""
