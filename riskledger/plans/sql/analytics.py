"""Reference SQL for the analytical reports and policy history."""

from riskledger.plans.sql.common import AS_OF, STG_CUSTOMERS, STG_POLICIES, with_ctes, with_star

_DISTINCT_CLAIMS = """
dclaims AS (SELECT * EXCLUDE (k) FROM (SELECT *, row_number() OVER (PARTITION BY claim_id) AS k FROM claims) WHERE k = 1)"""

CLAIMS_DEDUPLICATED_SQL = """
SELECT claim_id, any_value(policy_id) AS policy_id, any_value(claim_date) AS claim_date,
       any_value(claim_amount) AS claim_amount, any_value(loaded_at) AS loaded_at, count(*) AS copies
FROM claims GROUP BY claim_id"""

CLAIMS_MONTHLY_BY_PRODUCT_SQL = with_ctes(
    STG_POLICIES,
    _DISTINCT_CLAIMS,
    body="""
SELECT p.product_code, p.product_variant, CAST(date_trunc('month', d.claim_date) AS DATE) AS claim_month,
       count(*) AS n_claims, CAST(coalesce(sum(d.claim_amount), 0) AS DECIMAL(38,2)) AS total_amount
FROM dclaims d LEFT JOIN stg_policies p ON d.policy_id = p.idd_pol_policy
GROUP BY 1, 2, 3""",
)

CLAIM_AMOUNT_QUANTILES_SQL = with_ctes(
    STG_POLICIES,
    _DISTINCT_CLAIMS,
    body="""
, c AS (SELECT p.product_code, d.claim_amount FROM dclaims d LEFT JOIN stg_policies p ON d.policy_id = p.idd_pol_policy
        WHERE d.claim_amount IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY claim_amount) AS rn,
             count(*) OVER (PARTITION BY product_code) AS n FROM c)
SELECT product_code, any_value(n) AS n_claims,
       min(claim_amount) FILTER (WHERE rn * 100 >= 50 * n) AS p50,
       min(claim_amount) FILTER (WHERE rn * 100 >= 90 * n) AS p90,
       min(claim_amount) FILTER (WHERE rn * 100 >= 99 * n) AS p99
FROM r GROUP BY product_code""",
)

DISTINCT_CUSTOMERS_BY_PRODUCT_SQL = with_ctes(
    STG_POLICIES,
    body="""
, h AS (SELECT product_code, count(DISTINCT idd_cus_customer) AS n FROM stg_policies GROUP BY 1),
q AS (SELECT product_code, count(DISTINCT customer_id) AS n FROM offers GROUP BY 1)
SELECT coalesce(h.product_code, q.product_code) AS product_code,
       CAST(coalesce(h.n, 0) AS BIGINT) AS n_policy_holders, CAST(coalesce(q.n, 0) AS BIGINT) AS n_quoted_customers
FROM h FULL OUTER JOIN q ON h.product_code IS NOT DISTINCT FROM q.product_code""",
)

CLAIMS_PER_POLICY_HISTOGRAM_SQL = with_ctes(
    STG_POLICIES,
    body="""
, n AS (SELECT p.idd_pol_policy, p.product_code,
               (SELECT count(DISTINCT c.claim_id) FROM claims c WHERE c.policy_id = p.idd_pol_policy) AS n_claims
        FROM stg_policies p)
SELECT product_code, CAST(n_claims AS BIGINT) AS n_claims, count(*) AS n_policies FROM n GROUP BY 1, 2""",
)

CUMULATIVE_CLAIMS_PER_POLICY_SQL = with_ctes(
    STG_POLICIES,
    _DISTINCT_CLAIMS,
    body="""
, c AS (SELECT claim_id, policy_id AS idd_pol_policy, claim_date AS d_claim_date, claim_amount AS amt_claim
        FROM dclaims WHERE claim_date IS NOT NULL AND claim_amount IS NOT NULL
          AND policy_id IN (SELECT idd_pol_policy FROM stg_policies))
SELECT *, CAST(row_number() OVER w AS INTEGER) AS claim_seq,
       CAST(sum(amt_claim) OVER w AS DECIMAL(38,2)) AS cumulative_amount
FROM c WINDOW w AS (PARTITION BY idd_pol_policy ORDER BY d_claim_date, claim_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
)

TOP_CUSTOMERS_BY_CLAIMS_SQL = with_star(
    """
, per AS (SELECT DISTINCT idd_cus_customer, claim_id, amt_claim FROM fact_claims WHERE idd_cus_customer IS NOT NULL),
tot AS (SELECT idd_cus_customer, CAST(sum(amt_claim) AS DECIMAL(38,2)) AS total_claims,
               count(DISTINCT claim_id) AS n_claims FROM per GROUP BY 1 HAVING sum(amt_claim) IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY total_claims DESC, idd_cus_customer) AS INTEGER) AS rank,
       idd_cus_customer, total_claims, n_claims
FROM tot QUALIFY rank <= 100"""
)

LARGEST_CLAIMS_PER_PRODUCT_SQL = with_ctes(
    STG_POLICIES,
    _DISTINCT_CLAIMS,
    body="""
, c AS (SELECT p.product_code, d.claim_id, d.policy_id, d.claim_amount
        FROM dclaims d JOIN stg_policies p ON d.policy_id = p.idd_pol_policy WHERE d.claim_amount IS NOT NULL)
SELECT product_code, CAST(row_number() OVER (PARTITION BY product_code ORDER BY claim_amount DESC, claim_id) AS INTEGER)
       AS rank, claim_id, policy_id, claim_amount
FROM c QUALIFY rank <= 10""",
)

LOSS_DEVELOPMENT_TRIANGLE_SQL = with_ctes(
    _DISTINCT_CLAIMS,
    body="""
, cells AS (
  SELECT CAST(year(claim_date) AS INTEGER) AS accident_year,
         CAST(year(loaded_at AT TIME ZONE 'UTC') - year(claim_date) AS INTEGER) AS development_year,
         count(*) AS n_claims, CAST(sum(claim_amount) AS DECIMAL(38,2)) AS incremental_amount
  FROM dclaims WHERE claim_date IS NOT NULL AND claim_amount IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(sum(incremental_amount) OVER (PARTITION BY accident_year ORDER BY development_year) AS DECIMAL(38,2))
          AS cumulative_amount
FROM cells""",
)

EARNED_PREMIUM_BY_MONTH_SQL = with_ctes(
    STG_POLICIES,
    body=f"""
, p AS (SELECT *, least(d_cov_end, {AS_OF}) AS last_day_counted,
               date_diff('day', d_cov_start, d_cov_end) + 1 AS total
        FROM stg_policies
        WHERE d_cov_start IS NOT NULL AND d_cov_end IS NOT NULL AND amt_written_premium IS NOT NULL
          AND d_cov_end >= d_cov_start AND d_cov_start <= {AS_OF}),
m AS (SELECT p.*, CAST(unnest(generate_series(date_trunc('month', d_cov_start), date_trunc('month', last_day_counted),
                                              INTERVAL 1 MONTH)) AS DATE) AS month FROM p)
SELECT product_code, product_variant, month,
       sum(CAST(amt_written_premium AS DOUBLE)
           * (date_diff('day', greatest(month, d_cov_start), least(last_day(month), last_day_counted)) + 1)
           / total) AS earned_premium
FROM m GROUP BY 1, 2, 3""",
)

_MONTH_ENDS = f"""
bounds AS (SELECT date_trunc('month', min(d_cov_start)) AS first_month,
                  CASE WHEN last_day({AS_OF}) = {AS_OF} THEN {AS_OF}
                       ELSE date_trunc('month', {AS_OF}) - INTERVAL 1 DAY END AS last_end FROM stg_policies),
month_ends AS (SELECT last_day(CAST(m AS DATE)) AS month_end
               FROM bounds, unnest(generate_series(first_month, last_end, INTERVAL 1 MONTH)) AS t(m)
               WHERE last_day(CAST(m AS DATE)) <= CAST(last_end AS DATE))"""

IN_FORCE_POLICIES_MONTHLY_SQL = with_ctes(
    STG_POLICIES,
    _MONTH_ENDS,
    body="""
SELECT m.month_end, p.product_code, count(*) AS n_in_force,
       CAST(sum(p.amt_sum_insured) AS DECIMAL(38,2)) AS sum_insured_in_force
FROM month_ends m JOIN stg_policies p
  ON p.d_cov_start <= m.month_end AND (p.d_cov_end >= m.month_end OR p.d_cov_end IS NULL)
GROUP BY 1, 2""",
)

CLAIM_RATIO_HISTORY_MONTHLY_SQL = with_ctes(
    STG_POLICIES,
    _MONTH_ENDS,
    body="""
, earned AS (
  SELECT m.month_end, p.product_code,
         round(CAST(p.amt_written_premium *
               CASE WHEN m.month_end < p.d_cov_start THEN 0
                    WHEN m.month_end >= p.d_cov_end THEN date_diff('day', p.d_cov_start, p.d_cov_end) + 1
                    ELSE date_diff('day', p.d_cov_start, m.month_end) + 1 END AS DOUBLE)
               / CASE WHEN date_diff('day', p.d_cov_start, p.d_cov_end) + 1 <> 0
                      THEN CAST(date_diff('day', p.d_cov_start, p.d_cov_end) + 1 AS DOUBLE) END * 100) / 100 AS e
  FROM month_ends m, stg_policies p),
prem AS (SELECT month_end, product_code, CAST(coalesce(sum(CAST(e AS DECIMAL(18,2))), 0) AS DECIMAL(38,2)) AS e
         FROM earned GROUP BY 1, 2),
clm AS (SELECT m.month_end, p.product_code, sum(c.claim_amount) AS c
        FROM month_ends m JOIN claims c ON c.claim_date <= m.month_end
        LEFT JOIN stg_policies p ON c.policy_id = p.idd_pol_policy GROUP BY 1, 2)
SELECT coalesce(prem.month_end, clm.month_end) AS month_end,
       coalesce(prem.product_code, clm.product_code) AS product_code,
       CAST(coalesce(prem.e, 0) AS DECIMAL(38,2)) AS earned_premium,
       CAST(coalesce(clm.c, 0) AS DECIMAL(38,2)) AS total_claims,
       CASE WHEN coalesce(prem.e, 0) <> 0 THEN CAST(coalesce(clm.c, 0) AS DOUBLE) / CAST(prem.e AS DOUBLE) END
         AS claim_ratio
FROM prem FULL OUTER JOIN clm
  ON prem.month_end = clm.month_end AND prem.product_code IS NOT DISTINCT FROM clm.product_code""",
)

CUSTOMER_360_SQL = with_star(
    """
, pol AS (SELECT idd_cus_customer, count(*) AS n_policies, sum(amt_written_premium) AS w,
                 sum(CAST(amt_earned_premium AS DECIMAL(18,2))) AS e FROM fct_policy_premium GROUP BY 1),
clm AS (SELECT idd_cus_customer, count(DISTINCT claim_id) AS n_claims, sum(amt_claim) AS c
        FROM (SELECT DISTINCT idd_cus_customer, claim_id, amt_claim FROM fact_claims) GROUP BY 1),
off AS (SELECT customer_id AS idd_cus_customer, count(DISTINCT offer_id) AS n_offers,
               max(offer_datetime) AS last_offer_at FROM offers GROUP BY 1)
SELECT s.idd_cus_customer, CAST(coalesce(n_policies, 0) AS BIGINT) AS n_policies,
       CAST(coalesce(w, 0) AS DECIMAL(38,2)) AS total_written_premium,
       CAST(coalesce(e, 0) AS DECIMAL(38,2)) AS total_earned_premium,
       CAST(coalesce(n_claims, 0) AS BIGINT) AS n_claims, CAST(coalesce(c, 0) AS DECIMAL(38,2)) AS total_claims,
       CAST(coalesce(n_offers, 0) AS BIGINT) AS n_offers, last_offer_at
FROM stg_customers s LEFT JOIN pol USING (idd_cus_customer) LEFT JOIN clm USING (idd_cus_customer)
LEFT JOIN off USING (idd_cus_customer)"""
)

CUSTOMER_DUPLICATES_SQL = with_ctes(
    STG_CUSTOMERS,
    body="""
, k AS (SELECT customer_id, lower(regexp_replace(first_name, '^\\s+|\\s+$', '', 'g')) AS f,
               lower(regexp_replace(last_name, '^\\s+|\\s+$', '', 'g')) AS l, birth_date
        FROM customers WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND birth_date IS NOT NULL)
SELECT customer_id, min(customer_id) OVER w AS master_customer_id, count(*) OVER w AS group_size
FROM k WINDOW w AS (PARTITION BY f, l, birth_date) QUALIFY group_size > 1""",
)

_VERSIONS = """
versions AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY policy_id, policy_version ORDER BY loaded_at DESC,
           customer_id DESC NULLS LAST, product_code DESC NULLS LAST, product_variant DESC NULLS LAST,
           start_date DESC NULLS LAST, end_date DESC NULLS LAST, policy_status DESC NULLS LAST,
           written_premium DESC NULLS LAST, sum_insured DESC NULLS LAST, currency DESC NULLS LAST,
           sales_channel DESC NULLS LAST, vehicles DESC NULLS LAST, risks DESC NULLS LAST) AS k
    FROM policies WHERE policy_version IS NOT NULL) WHERE k = 1)"""

_TRACKED = sorted(
    ["customer_id", "product_code", "product_variant", "start_date", "end_date", "policy_status",
     "written_premium", "sum_insured", "currency", "sales_channel", "vehicles", "risks"]
)

POLICY_VERSION_CHANGES_SQL = with_ctes(
    _VERSIONS,
    body="""
, pairs AS (SELECT a.*, """
    + ", ".join(f"lead({c}) OVER w AS n_{c}" for c in _TRACKED)
    + """, lead(policy_version) OVER w AS to_version FROM versions a
            WINDOW w AS (PARTITION BY policy_id ORDER BY policy_version))
SELECT policy_id, policy_version AS from_version, to_version,
       list_filter(["""
    + ", ".join(f"CASE WHEN {c} IS DISTINCT FROM n_{c} THEN '{c}' END" for c in _TRACKED)
    + """], lambda x: x IS NOT NULL) AS changed_columns,
       CAST(n_written_premium - written_premium AS DECIMAL(18,2)) AS premium_change
FROM pairs WHERE to_version IS NOT NULL""",
)

POLICY_HISTORY_SCD2_SQL = with_ctes(
    _VERSIONS,
    body="""
SELECT policy_id, policy_version, customer_id, product_code, product_variant, start_date, end_date, policy_status,
       written_premium, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, lead(policy_version) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY policy_id ORDER BY policy_version)""",
)

CLAIM_REPORTING_DELAY_BY_PRODUCT_SQL = with_ctes(
    STG_POLICIES,
    _DISTINCT_CLAIMS,
    body="""
, c AS (SELECT p.product_code,
               date_diff('day', d.claim_date, CAST(d.loaded_at AT TIME ZONE 'UTC' AS DATE)) AS delay
        FROM dclaims d LEFT JOIN stg_policies p ON d.policy_id = p.idd_pol_policy WHERE d.claim_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_code ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY product_code) AS n FROM c)
SELECT product_code, any_value(n) AS n_claims, avg(CAST(delay AS DOUBLE)) AS mean_delay_days,
       min(delay) FILTER (WHERE rn * 100 >= 50 * n) AS p50_delay_days,
       min(delay) FILTER (WHERE rn * 100 >= 90 * n) AS p90_delay_days
FROM r GROUP BY product_code""",
)

CHAIN_LADDER_ULTIMATES_SQL = with_ctes(
    _DISTINCT_CLAIMS,
    body="""
, cells AS (
  SELECT CAST(year(claim_date) AS INTEGER) AS accident_year,
         CAST(year(loaded_at AT TIME ZONE 'UTC') - year(claim_date) AS INTEGER) AS development_year,
         sum(claim_amount) AS incremental_amount
  FROM dclaims WHERE claim_date IS NOT NULL AND claim_amount IS NOT NULL GROUP BY 1, 2),
b AS (SELECT max(accident_year + development_year) AS last_cal, max(development_year) AS max_dev FROM cells),
spans AS (SELECT DISTINCT c.accident_year, least(b.last_cal - c.accident_year, b.max_dev) AS latest_dev
          FROM cells c, b),
grid AS (SELECT accident_year, latest_dev, unnest(generate_series(0, latest_dev)) AS development_year FROM spans),
cum AS (SELECT g.accident_year, g.latest_dev, g.development_year,
               CAST(sum(coalesce(c.incremental_amount, 0)) OVER (PARTITION BY g.accident_year ORDER BY g.development_year)
                    AS DECIMAL(38,2)) AS cum
        FROM grid g LEFT JOIN cells c USING (accident_year, development_year)),
f AS (SELECT a.development_year AS j,
             CASE WHEN sum(a.cum) <> 0 THEN CAST(sum(n.cum) AS DOUBLE) / CAST(sum(a.cum) AS DOUBLE) ELSE 1.0 END AS f
      FROM cum a JOIN cum n ON a.accident_year = n.accident_year AND n.development_year = a.development_year + 1
      GROUP BY a.development_year),
tails AS (SELECT j AS latest_dev, product(f) OVER (ORDER BY j DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 AS cdf FROM f)
SELECT c.accident_year, CAST(c.latest_dev AS INTEGER) AS latest_development_year, c.cum AS reported_amount,
       coalesce(t.cdf, 1.0) AS development_factor, CAST(c.cum AS DOUBLE) * coalesce(t.cdf, 1.0) AS ultimate_amount,
       CAST(c.cum AS DOUBLE) * coalesce(t.cdf, 1.0) - CAST(c.cum AS DOUBLE) AS reserve
FROM cum c LEFT JOIN tails t ON t.latest_dev = c.latest_dev
WHERE c.development_year = c.latest_dev""",
)

# The day's terms by a plain join of each claim with all rows of its policy loaded so far.
CLAIMS_WITH_TERMS_AT_LOSS_SQL = """
WITH losses AS (SELECT DISTINCT claim_id, policy_id, claim_date, claim_amount FROM claims)
SELECT c.claim_id, c.policy_id, c.claim_date, c.claim_amount,
       p.policy_version, p.start_date, p.end_date, p.sum_insured,
       CASE WHEN p.policy_id IS NOT NULL
            THEN coalesce(c.claim_date BETWEEN p.start_date AND coalesce(p.end_date, DATE '9999-12-31'), false) END AS in_cover,
       CASE WHEN p.policy_id IS NOT NULL AND c.claim_amount IS NOT NULL
            THEN if(c.claim_amount > p.sum_insured, c.claim_amount - p.sum_insured, 0) END AS amount_above_insured
FROM losses c LEFT JOIN policies p
  ON p.policy_id = c.policy_id AND CAST(p.loaded_at AT TIME ZONE 'UTC' AS DATE) <= c.claim_date
QUALIFY row_number() OVER (
  PARTITION BY c.claim_id
  ORDER BY p.policy_version DESC NULLS LAST, p.loaded_at DESC NULLS LAST, p.customer_id DESC NULLS LAST,
           p.product_code DESC NULLS LAST, p.product_variant DESC NULLS LAST, p.start_date DESC NULLS LAST,
           p.end_date DESC NULLS LAST, p.policy_status DESC NULLS LAST, p.written_premium DESC NULLS LAST,
           p.sum_insured DESC NULLS LAST) = 1"""
