"""Reference SQL for the raw-data audits and the declared model tests."""

from riskledger.plans.sql.common import AS_OF, STG_POLICIES, with_ctes, with_star

AUDIT_DUPLICATE_POLICIES_SQL = """
SELECT * FROM policies
WHERE policy_id IN (SELECT policy_id FROM policies GROUP BY policy_id HAVING count(*) > 1)"""

AUDIT_INVERTED_PERIODS_SQL = "SELECT * FROM policies WHERE end_date < start_date"

AUDIT_ORPHAN_CLAIMS_SQL = """
SELECT c.* FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM policies p WHERE p.policy_id IS NOT DISTINCT FROM c.policy_id)"""

AUDIT_CLAIMS_OUTSIDE_COVERAGE_SQL = """
SELECT c.claim_id, c.policy_id, c.claim_date, c.claim_amount, p.start_date, p.end_date
FROM claims c JOIN policies p ON c.policy_id = p.policy_id
WHERE c.claim_date < p.start_date OR c.claim_date > p.end_date"""

AUDIT_CLAIMS_OUTSIDE_LATEST_COVERAGE_SQL = with_ctes(
    STG_POLICIES,
    body="""
SELECT c.claim_id, c.policy_id, c.claim_date, c.claim_amount, p.d_cov_start AS start_date, p.d_cov_end AS end_date
FROM claims c JOIN stg_policies p ON c.policy_id = p.idd_pol_policy
WHERE c.claim_date < p.d_cov_start OR c.claim_date > p.d_cov_end""",
)

AUDIT_MISSING_BIRTH_DATES_SQL = "SELECT * FROM customers WHERE birth_date IS NULL"

AUDIT_IMPLAUSIBLE_BIRTH_DATES_SQL = f"""
SELECT customer_id, birth_date, CAST(year({AS_OF}) - year(birth_date) AS BIGINT) AS age_years,
       CASE WHEN birth_date > {AS_OF} THEN 'future' ELSE 'too_old' END AS reason
FROM customers
WHERE birth_date IS NOT NULL AND (birth_date > {AS_OF} OR year({AS_OF}) - year(birth_date) > 120)"""

AUDIT_SUMMARY_SQL = f"""
SELECT 'Duplicate policy_id rows' AS "check", count(*) AS failing_rows FROM ({AUDIT_DUPLICATE_POLICIES_SQL})
UNION ALL SELECT 'Policies with end_date < start_date', count(*) FROM ({AUDIT_INVERTED_PERIODS_SQL})
UNION ALL SELECT 'Claims with unknown policy_id', count(*) FROM ({AUDIT_ORPHAN_CLAIMS_SQL})
UNION ALL SELECT 'Claims outside policy coverage window', count(*) FROM ({AUDIT_CLAIMS_OUTSIDE_COVERAGE_SQL})
UNION ALL SELECT 'Customers with missing birth_date', count(*) FROM ({AUDIT_MISSING_BIRTH_DATES_SQL})"""

AUDIT_EXAMPLES_SQL = f"""
SELECT * FROM (
  SELECT 'duplicate_policies' AS example_set,
         CAST(row_number() OVER (ORDER BY policy_id NULLS LAST, policy_version NULLS LAST, loaded_at NULLS LAST,
              customer_id NULLS LAST, product_code NULLS LAST, product_variant NULLS LAST, start_date NULLS LAST,
              end_date NULLS LAST, policy_status NULLS LAST, written_premium NULLS LAST, sum_insured NULLS LAST,
              currency NULLS LAST, sales_channel NULLS LAST, vehicles NULLS LAST, risks NULLS LAST) AS INTEGER) AS position,
         policy_id, policy_version, CAST(NULL AS VARCHAR) AS claim_id, CAST(NULL AS DATE) AS claim_date,
         start_date, end_date
  FROM ({AUDIT_DUPLICATE_POLICIES_SQL})) WHERE position <= 10
UNION ALL
SELECT * FROM (
  SELECT 'claims_outside_coverage' AS example_set, CAST(row_number() OVER (ORDER BY claim_id NULLS LAST,
              policy_id NULLS LAST, start_date NULLS LAST, end_date NULLS LAST, claim_date NULLS LAST,
              claim_amount NULLS LAST) AS INTEGER) AS position,
         policy_id, CAST(NULL AS INTEGER) AS policy_version, claim_id, claim_date, start_date, end_date
  FROM ({AUDIT_CLAIMS_OUTSIDE_COVERAGE_SQL})) WHERE position <= 10"""

# ---------------------------------------------------------------- model tests

CHECK_NOT_NULL_SQL = with_star(
    """
SELECT 'stg_customers' AS model, 'idd_cus_customer' AS column_name, count(*) FILTER (WHERE idd_cus_customer IS NULL) AS null_rows FROM stg_customers
UNION ALL SELECT 'stg_policies', 'idd_pol_policy', count(*) FILTER (WHERE idd_pol_policy IS NULL) FROM stg_policies
UNION ALL SELECT 'stg_policies', 'idd_cus_customer', count(*) FILTER (WHERE idd_cus_customer IS NULL) FROM stg_policies
UNION ALL SELECT 'stg_claims', 'claim_id', count(*) FILTER (WHERE claim_id IS NULL) FROM stg_claims
UNION ALL SELECT 'dim_customers', 'idd_cus_customer', count(*) FILTER (WHERE idd_cus_customer IS NULL) FROM dim_customers
UNION ALL SELECT 'dim_products', 'idd_prd_product', count(*) FILTER (WHERE idd_prd_product IS NULL) FROM dim_products"""
)

_UNIQUE_PARTS = [
    ("stg_customers", "idd_cus_customer"),
    ("stg_policies", "idd_pol_policy"),
    ("stg_claims", "claim_id"),
    ("dim_customers", "idd_cus_customer"),
    ("dim_products", "idd_prd_product"),
]
CHECK_UNIQUE_SQL = with_star(
    "\nUNION ALL ".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n_records "
        f"FROM {m} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"
        for m, c in _UNIQUE_PARTS
    )
)

CHECK_ACCEPTED_VALUES_SQL = with_star(
    """
SELECT 'stg_customers' AS model, 'gender' AS column_name, gender AS value, count(*) AS n_records
FROM stg_customers WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F') GROUP BY gender
UNION ALL
SELECT 'stg_customers', 'segment', segment, count(*)
FROM stg_customers WHERE segment IS NOT NULL AND segment NOT IN ('Retail', 'SME', 'Corporate') GROUP BY segment"""
)

CHECK_RELATIONSHIPS_SQL = with_star(
    """
SELECT 'stg_policies' AS model, 'idd_cus_customer' AS column_name, CAST(idd_cus_customer AS VARCHAR) AS value, count(*) AS n_records
FROM stg_policies WHERE idd_cus_customer IS NOT NULL
  AND idd_cus_customer NOT IN (SELECT idd_cus_customer FROM stg_customers WHERE idd_cus_customer IS NOT NULL)
GROUP BY idd_cus_customer
UNION ALL
SELECT 'stg_claims', 'idd_pol_policy', idd_pol_policy, count(*)
FROM stg_claims WHERE idd_pol_policy IS NOT NULL
  AND idd_pol_policy NOT IN (SELECT idd_pol_policy FROM stg_policies WHERE idd_pol_policy IS NOT NULL)
GROUP BY idd_pol_policy
UNION ALL
SELECT 'fact_claims', 'idd_cus_customer', CAST(idd_cus_customer AS VARCHAR), count(*)
FROM fact_claims WHERE idd_cus_customer IS NOT NULL
  AND idd_cus_customer NOT IN (SELECT idd_cus_customer FROM dim_customers WHERE idd_cus_customer IS NOT NULL)
GROUP BY idd_cus_customer"""
)

CHECK_AGE_NONNEGATIVE_SQL = with_star(
    "SELECT idd_cus_customer, d_birth_date, age_years FROM dim_customers WHERE age_years < 0"
)

CHECK_SUITE_SQL = f"""
WITH nn AS ({CHECK_NOT_NULL_SQL}),
un AS ({CHECK_UNIQUE_SQL}),
av AS ({CHECK_ACCEPTED_VALUES_SQL}),
rl AS ({CHECK_RELATIONSHIPS_SQL}),
ex AS ({CHECK_AGE_NONNEGATIVE_SQL}),
rules(model, column_name, rule) AS (VALUES
  ('stg_customers', 'idd_cus_customer', 'not_null'), ('stg_policies', 'idd_pol_policy', 'not_null'),
  ('stg_policies', 'idd_cus_customer', 'not_null'), ('stg_claims', 'claim_id', 'not_null'),
  ('dim_customers', 'idd_cus_customer', 'not_null'), ('dim_products', 'idd_prd_product', 'not_null'),
  ('stg_customers', 'idd_cus_customer', 'unique'), ('stg_policies', 'idd_pol_policy', 'unique'),
  ('stg_claims', 'claim_id', 'unique'), ('dim_customers', 'idd_cus_customer', 'unique'),
  ('dim_products', 'idd_prd_product', 'unique'),
  ('stg_customers', 'gender', 'accepted_values'), ('stg_customers', 'segment', 'accepted_values'),
  ('stg_policies', 'idd_cus_customer', 'relationships'), ('stg_claims', 'idd_pol_policy', 'relationships'),
  ('fact_claims', 'idd_cus_customer', 'relationships'),
  ('dim_customers', 'age_years', 'expression_is_true')),
counted AS (
  SELECT model, column_name, 'not_null' AS rule, CAST(null_rows AS BIGINT) AS failures FROM nn
  UNION ALL SELECT model, column_name, 'unique', count(*) FROM un GROUP BY ALL
  UNION ALL SELECT model, column_name, 'accepted_values', count(*) FROM av GROUP BY ALL
  UNION ALL SELECT model, column_name, 'relationships', CAST(sum(n_records) AS BIGINT) FROM rl GROUP BY ALL
  UNION ALL SELECT 'dim_customers', 'age_years', 'expression_is_true', count(*) FROM ex)
SELECT r.model, r.column_name, r.rule, CAST(coalesce(c.failures, 0) AS BIGINT) AS failures,
       coalesce(c.failures, 0) = 0 AS passed
FROM rules r LEFT JOIN counted c USING (model, column_name, rule)"""
