"""Reference SQL for the KPI reports over the two-fact star."""

from riskledger.plans.sql.common import with_star

# Both facts as rows carrying written, earned and claimed money plus their attributes.
_ROWS = """
, key_codes AS (SELECT DISTINCT idd_prd_product, product_code FROM dim_products),
prem AS (
  SELECT f.idd_pol_policy, f.amt_written_premium AS w, CAST(f.amt_earned_premium AS DECIMAL(18,2)) AS e,
         CAST(NULL AS DECIMAL(18,2)) AS c, 1 AS is_premium,
         p.product_code, p.product_variant, p.sales_channel, k.product_code AS key_code, dc.city, dc.age_group,
         CAST(year(p.d_cov_start) AS INTEGER) AS underwriting_year
  FROM fct_policy_premium f
  LEFT JOIN stg_policies p ON f.idd_pol_policy = p.idd_pol_policy
  LEFT JOIN key_codes k ON f.idd_prd_product = k.idd_prd_product
  LEFT JOIN dim_customers dc ON f.idd_cus_customer = dc.idd_cus_customer),
clm AS (
  SELECT fc.idd_pol_policy, CAST(NULL AS DECIMAL(18,2)), CAST(NULL AS DECIMAL(18,2)), fc.amt_claim, 0,
         p.product_code, p.product_variant, p.sales_channel, k.product_code, dc.city, dc.age_group,
         CAST(year(p.d_cov_start) AS INTEGER)
  FROM fact_claims fc
  LEFT JOIN stg_policies p ON fc.idd_pol_policy = p.idd_pol_policy
  LEFT JOIN key_codes k ON fc.idd_prd_product = k.idd_prd_product
  LEFT JOIN dim_customers dc ON fc.idd_cus_customer = dc.idd_cus_customer),
star_rows AS (SELECT * FROM prem UNION ALL SELECT * FROM clm)
"""

_MEASURES = """
CAST(coalesce(sum(w), 0) AS DECIMAL(38,2)) AS total_written_premium,
CAST(coalesce(sum(e), 0) AS DECIMAL(38,2)) AS total_earned_premium,
CAST(coalesce(sum(c), 0) AS DECIMAL(38,2)) AS total_claims,
CASE WHEN coalesce(sum(e), 0) <> 0 THEN CAST(coalesce(sum(c), 0) AS DOUBLE) / CAST(sum(e) AS DOUBLE) END AS claim_ratio"""


def _star_query(body: str) -> str:
    return with_star(_ROWS + body)


KPI_TOTALS_SQL = _star_query(f"SELECT {_MEASURES} FROM star_rows")

KPI_SLICED_SQL = _star_query(
    f"SELECT {_MEASURES} FROM star_rows WHERE key_code IN ('HOME', 'AUTO') AND age_group IN ('25-34', '35-44')"
)

CLAIM_RATIO_BY_PRODUCT_CODE_SQL = _star_query(
    f"SELECT key_code AS product_code, {_MEASURES} FROM star_rows GROUP BY key_code"
)

KPI_BY_SALES_CHANNEL_SQL = _star_query(f"SELECT sales_channel, {_MEASURES} FROM star_rows GROUP BY sales_channel")

CLAIM_RATIO_BY_AGE_GROUP_SQL = _star_query(
    f"""SELECT age_group, CAST(count(*) FILTER (WHERE is_premium = 1) AS BIGINT) AS n_policies,
       CAST(count(*) FILTER (WHERE is_premium = 0) AS BIGINT) AS n_claim_rows, {_MEASURES}
FROM star_rows GROUP BY age_group"""
)

KPI_ROLLUP_BY_PRODUCT_SQL = _star_query(
    f"""SELECT CASE grouping(product_code, product_variant) WHEN 0 THEN 'variant' WHEN 1 THEN 'code' ELSE 'total' END
         AS grouping_level, product_code, product_variant, {_MEASURES}
FROM star_rows GROUP BY ROLLUP (product_code, product_variant)"""
)

KPI_CUBE_CITY_AGE_PRODUCT_SQL = _star_query(
    f"""SELECT concat_ws(',', CASE WHEN grouping(city) = 0 THEN 'city' END,
                         CASE WHEN grouping(age_group) = 0 THEN 'age_group' END,
                         CASE WHEN grouping(product_code) = 0 THEN 'product_code' END) AS grouped_by,
       city, age_group, product_code, {_MEASURES}
FROM star_rows GROUP BY CUBE (city, age_group, product_code)"""
)

EXPOSURE_COUNTS_SQL = with_star(
    """
, cur AS (SELECT * FROM current_rows)
SELECT cur.product_code, coalesce(r.count_rule, 'policies') AS count_rule,
       CAST(sum(CASE coalesce(r.count_rule, 'policies') WHEN 'vehicles' THEN coalesce(vehicles, 0)
                                                        WHEN 'risks' THEN coalesce(risks, 0) ELSE 1 END) AS BIGINT)
         AS exposure_count,
       count(*) AS n_policies
FROM cur LEFT JOIN product_rules r ON cur.product_code = r.product_code
GROUP BY cur.product_code, coalesce(r.count_rule, 'policies')"""
)

LOSS_RATIO_BY_UNDERWRITING_YEAR_SQL = _star_query(
    f"SELECT underwriting_year, product_code, {_MEASURES} FROM star_rows GROUP BY underwriting_year, product_code"
)


def _known_policies(name: str, day: str) -> str:
    """The current row of every policy as far as it was loaded by the end of a day."""
    return f"""
{name} AS (
  SELECT policy_id, product_code, start_date, end_date, written_premium FROM policies
  WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) <= {day}
  QUALIFY row_number() OVER (
    PARTITION BY policy_id
    ORDER BY policy_version DESC NULLS LAST, loaded_at DESC, customer_id DESC NULLS LAST,
             product_code DESC NULLS LAST, product_variant DESC NULLS LAST, start_date DESC NULLS LAST,
             end_date DESC NULLS LAST, policy_status DESC NULLS LAST, written_premium DESC NULLS LAST) = 1)"""


def _earned_at(day: str) -> str:
    """Premium earned by the end of a day, in cents rounded half away from zero."""
    days = f"if(start_date > {day}, 0, least(end_date, {day}) - start_date + 1)"
    return (f"CAST(round(CAST(written_premium * {days} AS DOUBLE) / nullif(end_date - start_date + 1, 0) * 100) / 100"
            " AS DECIMAL(18,2))")


_THEN, _NOW = "DATE '2025-03-31'", "DATE '2025-06-30'"

CLAIM_RATIO_MOVEMENT_SQL = f"""
WITH {_known_policies("old", _THEN)}, {_known_policies("cur", _NOW)},
amounts AS (
  SELECT cur.product_code, 'e_then' AS kind, {_earned_at(_THEN)} AS amount
  FROM (SELECT * EXCLUDE (product_code) FROM old) JOIN (SELECT policy_id, product_code FROM cur) cur USING (policy_id)
  UNION ALL SELECT product_code, 'e_restated', {_earned_at(_THEN)} FROM cur
  UNION ALL SELECT product_code, 'e_now', {_earned_at(_NOW)} FROM cur
  UNION ALL
  SELECT cur.product_code,
         CASE WHEN CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) <= {_THEN} THEN 'c_then'
              WHEN claim_date > {_THEN} THEN 'c_new' ELSE 'c_late' END,
         claim_amount
  FROM claims LEFT JOIN cur USING (policy_id) WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) <= {_NOW}),
sums AS (
  SELECT product_code,
         {", ".join(f"coalesce(sum(amount) FILTER (kind = '{k}'), 0) AS {k}"
                    for k in ["e_then", "e_restated", "e_now", "c_then", "c_late", "c_new"])}
  FROM amounts GROUP BY product_code)
SELECT product_code, e_then, e_restated - e_then, e_now - e_restated, c_then, c_late, c_new,
       CAST(c_then AS DOUBLE) / nullif(CAST(e_then AS DOUBLE), 0),
       CAST(c_then + c_late + c_new AS DOUBLE) / nullif(CAST(e_now AS DOUBLE), 0)
FROM sums"""
