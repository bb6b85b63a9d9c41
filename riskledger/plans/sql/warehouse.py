"""Reference SQL for the staged models, dimensions, facts and marts."""

from riskledger.plans.sql.common import (
    AS_OF,
    DIM_CUSTOMERS,
    STG_CLAIMS,
    STG_CUSTOMERS,
    STG_POLICIES,
    with_ctes,
    with_star,
)

STG_CUSTOMERS_SQL = with_ctes(STG_CUSTOMERS, body="SELECT * FROM stg_customers")
STG_POLICIES_SQL = with_ctes(STG_POLICIES, body="SELECT * FROM stg_policies")
STG_CLAIMS_SQL = with_ctes(STG_CLAIMS, body="SELECT * FROM stg_claims")
STG_OFFERS_SQL = """
SELECT offer_id, customer_id AS idd_cus_customer, product_code, product_variant, offer_datetime AS dt_offer,
       premium_offered AS amt_premium_offered, sales_source, sum_insured AS amt_sum_insured, coverage_hash
FROM offers"""
DIM_CUSTOMERS_SQL = with_ctes(DIM_CUSTOMERS, body="SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = with_star("SELECT * FROM dim_products")
FACT_CLAIMS_SQL = with_star("SELECT * FROM fact_claims")
FCT_POLICY_PREMIUM_SQL = with_star("SELECT * FROM fct_policy_premium")
CLAIMS_BY_PRODUCT_SQL = with_star(
    "SELECT idd_prd_product, sum(amt_claim) AS amt_total_claims, count(*) AS n_claim_rows "
    "FROM fact_claims GROUP BY idd_prd_product"
)
PREMIUM_BY_PRODUCT_SQL = with_star(
    """
SELECT idd_prd_product, sum(CAST(amt_earned_premium AS DECIMAL(18,2))) AS amt_total_earned_premium,
       sum(amt_written_premium) AS amt_total_written_premium, count(*) AS n_policies
FROM fct_policy_premium GROUP BY idd_prd_product"""
)
MART_AVG_BY_AGE_GROUP_PER_POLICY_SQL = with_star(
    """
, p AS (SELECT dc.age_group, CAST(avg(f.amt_written_premium) AS DOUBLE) AS avg_premium_per_policy
        FROM fct_policy_premium f LEFT JOIN dim_customers dc ON f.idd_cus_customer = dc.idd_cus_customer GROUP BY 1),
c AS (SELECT dc.age_group, CAST(avg(fc.amt_claim) AS DOUBLE) AS avg_claim_per_claim
      FROM fact_claims fc LEFT JOIN dim_customers dc ON fc.idd_cus_customer = dc.idd_cus_customer GROUP BY 1)
SELECT coalesce(p.age_group, c.age_group) AS age_group, p.avg_premium_per_policy, c.avg_claim_per_claim
FROM p FULL OUTER JOIN c ON p.age_group IS NOT DISTINCT FROM c.age_group
ORDER BY 1 NULLS LAST"""
)

# One record per person; people are told apart by trimmed, lower-case names and birth date.
MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH people AS (
  SELECT *, CASE WHEN first_name IS NULL OR last_name IS NULL OR birth_date IS NULL THEN customer_id
            ELSE min(customer_id) OVER (PARTITION BY
              lower(regexp_replace(first_name, '^\\s+|\\s+$', '', 'g')),
              lower(regexp_replace(last_name, '^\\s+|\\s+$', '', 'g')), birth_date) END AS person
  FROM customers),
held AS (
  SELECT customer_id, count(*) AS n FROM (
    SELECT customer_id FROM policies QUALIFY row_number() OVER (
      PARTITION BY policy_id
      ORDER BY policy_version DESC NULLS LAST, loaded_at DESC, customer_id DESC NULLS LAST) = 1)
  GROUP BY customer_id),
quoted AS (SELECT customer_id, count(DISTINCT offer_id) AS n FROM offers GROUP BY customer_id)
SELECT person, first(first_name ORDER BY customer_id) FILTER (first_name IS NOT NULL),
       first(last_name ORDER BY customer_id) FILTER (last_name IS NOT NULL),
       first(birth_date ORDER BY customer_id) FILTER (birth_date IS NOT NULL),
       first(gender ORDER BY customer_id) FILTER (gender IS NOT NULL),
       first(city ORDER BY customer_id) FILTER (city IS NOT NULL),
       first(segment ORDER BY customer_id) FILTER (segment IS NOT NULL),
       first(created_at ORDER BY customer_id) FILTER (created_at IS NOT NULL),
       first(country ORDER BY customer_id) FILTER (country IS NOT NULL),
       count(*), coalesce(sum(held.n), 0), coalesce(sum(quoted.n), 0)
FROM people LEFT JOIN held USING (customer_id) LEFT JOIN quoted USING (customer_id)
GROUP BY person"""
