"""Shared SQL pieces (DuckDB dialect) for the reference queries.

The raw extracts are views named ``customers``, ``policies``, ``claims``, ``offers``,
``product_rules`` and ``claim_feed_lines``. Valuation-date queries use the reporting
date 2025-06-30.
"""

AS_OF = "DATE '2025-06-30'"

# Current row per policy id: highest version (NULL lowest), then latest load, then the
# remaining columns, all descending with NULLs last.
CURRENT_POLICY_ROWS = """
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY policy_id
      ORDER BY policy_version DESC NULLS LAST, loaded_at DESC NULLS LAST,
               customer_id DESC NULLS LAST, product_code DESC NULLS LAST, product_variant DESC NULLS LAST,
               start_date DESC NULLS LAST, end_date DESC NULLS LAST, policy_status DESC NULLS LAST,
               written_premium DESC NULLS LAST, sum_insured DESC NULLS LAST, currency DESC NULLS LAST,
               sales_channel DESC NULLS LAST, vehicles DESC NULLS LAST, risks DESC NULLS LAST) AS rn
    FROM policies)
  WHERE rn = 1)"""

STG_POLICIES = CURRENT_POLICY_ROWS + """,
stg_policies AS (
  SELECT policy_id AS idd_pol_policy, customer_id AS idd_cus_customer, product_code, product_variant,
         start_date AS d_cov_start, end_date AS d_cov_end, policy_status,
         written_premium AS amt_written_premium, sum_insured AS amt_sum_insured, currency, sales_channel
  FROM current_rows)"""

STG_CUSTOMERS = """
stg_customers AS (
  SELECT customer_id AS idd_cus_customer, first_name, last_name, birth_date AS d_birth_date, gender, city,
         segment, CAST(created_at AS DATE) AS d_created, country
  FROM customers)"""

STG_CLAIMS = """
stg_claims AS (
  SELECT claim_id, policy_id AS idd_pol_policy, claim_date AS d_claim_date, claim_amount AS amt_claim
  FROM claims)"""

# Age bands as closed ranges of calendar-year ages.
DIM_CUSTOMERS = STG_CUSTOMERS + f""",
age_bands(low, high, label) AS (
  VALUES (-9999, 17, '00-17'), (18, 24, '18-24'), (25, 34, '25-34'), (35, 44, '35-44'), (45, 54, '45-54'),
         (55, 64, '55-64'), (65, 9999, '65+')),
ages AS (
  SELECT idd_cus_customer AS of_customer, CAST(date_part('year', {AS_OF}) - date_part('year', d_birth_date) AS BIGINT) AS age
  FROM stg_customers),
dim_customers AS (
  SELECT idd_cus_customer, first_name, last_name, gender, city, segment, d_created, country, d_birth_date,
         age AS age_years, ifnull((SELECT label FROM age_bands WHERE age BETWEEN low AND high), 'Unknown') AS age_group
  FROM stg_customers JOIN ages ON of_customer = idd_cus_customer)"""

DIM_PRODUCTS = """
dim_products AS (
  SELECT md5(coalesce(product_code, '') || '|' || coalesce(product_variant, '')) AS idd_prd_product,
         product_code, product_variant
  FROM (SELECT DISTINCT product_code, product_variant FROM stg_policies))"""

# Product key of each current policy; a policy without variant has none. Days are counted from
# the part of the term that lies on or before the valuation date.
FCT_POLICY_PREMIUM = DIM_PRODUCTS + f""",
keyed AS (
  SELECT *, if(product_variant IS NULL, NULL, md5(product_code || '|' || product_variant)) AS idd_prd_product,
         d_cov_end - d_cov_start + 1 AS term_days,
         if(d_cov_start > {AS_OF}, 0, least(d_cov_end, {AS_OF}) - d_cov_start + 1) AS past_days
  FROM stg_policies),
fct_policy_premium AS (
  SELECT idd_pol_policy, idd_cus_customer, idd_prd_product, d_cov_start, d_cov_end, amt_written_premium,
         CAST(nullif(term_days, 0) AS DOUBLE) AS cov_days_total, CAST(past_days AS BIGINT) AS cov_days_elapsed,
         round(CAST(amt_written_premium * past_days AS DOUBLE) / nullif(term_days, 0) * 100) / 100 + 0.0
           AS amt_earned_premium
  FROM keyed)"""

FACT_CLAIMS = """
fact_claims AS (
  SELECT claim_id, idd_pol_policy, keyed.idd_cus_customer, keyed.idd_prd_product,
         d_claim_date, amt_claim
  FROM stg_claims LEFT JOIN keyed USING (idd_pol_policy))"""

# Staged models, both facts and both dimensions.
STAR = "WITH " + ",".join([STG_POLICIES, STG_CLAIMS, DIM_CUSTOMERS, FCT_POLICY_PREMIUM, FACT_CLAIMS])


def with_star(body: str) -> str:
    return STAR + "\n" + body


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body
