"""Reference SQL for the portfolio queries."""

from riskledger.plans.sql.common import AS_OF, STG_POLICIES, with_ctes, with_star

# Every covered day of every policy as a row of its own.
DOUBLE_INSURED_DAYS_SQL = with_ctes(
    STG_POLICIES,
    f"""
insured AS (
  SELECT idd_cus_customer, product_code, product_variant,
         CAST(unnest(range(d_cov_start, least(coalesce(d_cov_end, {AS_OF}), {AS_OF}) + 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM stg_policies),
daily AS (SELECT idd_cus_customer, product_code, product_variant, day, count(*) AS n FROM insured GROUP BY ALL HAVING n > 1)""",
    body="""
SELECT idd_cus_customer, product_code, product_variant, count(*) AS double_days, min(day) AS first_day,
       max(day) AS last_day, max(n) AS most_policies
FROM daily GROUP BY ALL""",
)

# Lengths are compared with all others of their group; an open term ends in the year 9999.
POLICY_SURVIVAL_BY_CHANNEL_SQL = with_ctes(
    STG_POLICIES,
    f"""
terms AS (
  SELECT *, coalesce(d_cov_end, DATE '9999-12-01') AS last FROM stg_policies
  WHERE d_cov_start <= {AS_OF} AND coalesce(d_cov_end, d_cov_start) >= d_cov_start),
before AS (
  SELECT *, max(last) OVER (PARTITION BY idd_cus_customer, product_code ORDER BY d_cov_start, idd_pol_policy
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far FROM terms),
numbered AS (
  SELECT *, sum(if(d_cov_start <= so_far + 31, 0, 1)) OVER (
    PARTITION BY idd_cus_customer, product_code ORDER BY d_cov_start, idd_pol_policy) AS stretch
  FROM before),
stretches AS (
  SELECT product_code, arg_min(coalesce(sales_channel, '?none'), (d_cov_start, idd_pol_policy)) AS channel,
         least(max(last), {AS_OF}) - min(d_cov_start) + 1 AS days, max(last) + 31 <= {AS_OF} AS ended
  FROM numbered GROUP BY idd_cus_customer, product_code, stretch),
counted AS (
  SELECT s.product_code, s.channel, s.days, count(*) AS n_at_risk, count(*) FILTER (WHERE o.ended AND o.days = s.days) AS n_ended
  FROM (SELECT DISTINCT product_code, channel, days FROM stretches WHERE ended) s
  JOIN stretches o ON o.product_code = s.product_code AND o.channel = s.channel AND o.days >= s.days
  GROUP BY ALL)""",
    body="""
SELECT product_code, nullif(channel, '?none') AS sales_channel, CAST(days AS BIGINT) AS days, n_at_risk, n_ended,
       product(1 - n_ended / n_at_risk) OVER (PARTITION BY product_code, channel ORDER BY days) AS share_lasting
FROM counted""",
)

# The variance components by their definitions, from the differences themselves.
CREDIBLE_CLAIM_RATIO_SQL = with_star("""
, claimed AS (SELECT idd_pol_policy, sum(amt_claim) AS c FROM fact_claims GROUP BY 1),
rated AS (
  SELECT k.product_code, lower(trim(u.city)) AS city, CAST(p.amt_earned_premium AS DOUBLE) AS w,
         CAST(coalesce(c.c, 0) AS DOUBLE) AS c
  FROM fct_policy_premium p JOIN keyed k USING (idd_pol_policy)
  LEFT JOIN stg_customers u ON u.idd_cus_customer = p.idd_cus_customer LEFT JOIN claimed c ON c.idd_pol_policy = p.idd_pol_policy
  WHERE p.amt_earned_premium > 0),
segments AS (SELECT product_code, city, count(*) AS n, sum(w) AS wi, sum(c) / sum(w) AS x FROM rated GROUP BY ALL),
means AS (SELECT product_code, sum(c) / sum(w) AS m, sum(w) AS total FROM rated GROUP BY ALL),
noise AS (
  SELECT r.product_code, sum(w * (c / w - x) ** 2) AS deviations
  FROM rated r JOIN segments s ON s.product_code = r.product_code AND s.city IS NOT DISTINCT FROM r.city GROUP BY ALL),
parts AS (
  SELECT s.product_code, any_value(m) AS m, any_value(deviations) / nullif(sum(n - 1), 0) AS s2, count(*) AS i,
         sum(wi * (x - m) ** 2) AS apart, any_value(total) - sum(wi * wi) / any_value(total) AS scale
  FROM segments s JOIN means USING (product_code) JOIN noise USING (product_code) GROUP BY ALL),
between_cities AS (
  SELECT *, CASE WHEN i > 1 AND s2 IS NOT NULL THEN greatest((apart - (i - 1) * s2) / scale, 0) ELSE 0 END AS a FROM parts),
trusted AS (
  SELECT s.*, m, if(a > 0, a * wi / (a * wi + s2), 0) AS z FROM segments s JOIN between_cities USING (product_code))
SELECT product_code, city, n AS n_policies, round(wi, 2) AS earned_premium, x AS claim_ratio, z AS credibility,
       z * x + (1 - z) * m AS credible_ratio
FROM trusted""")
