"""Reference SQL (DuckDB dialect) for the product, audit, cohort and chat analyses, used to test the Spark operators."""

from basketry.operators.cleaning_sql import CLEAN_LAYER_CTES

_SPELLINGS = "WITH " + CLEAN_LAYER_CTES + r""",
spelled AS (
  SELECT product AS spelling, trim(regexp_replace(product, '[ \t\n\r]+', ' ', 'g'), ' ') AS tidy, price, customer_id
  FROM tx WHERE product IS NOT NULL
),
names AS (
  SELECT lower(tidy) AS k, first(tidy ORDER BY n DESC, tidy) AS name
  FROM (SELECT tidy, count(*) AS n FROM spelled WHERE tidy <> '' GROUP BY tidy) GROUP BY lower(tidy)
)
"""

PRODUCT_MASTER_SQL = _SPELLINGS + """
SELECT name AS product, count(DISTINCT spelling) AS spelling_count, count(*) AS tran_count,
       CAST(sum(price) AS DECIMAL(18,2)) AS sum_amount
FROM spelled JOIN names ON lower(tidy) = k GROUP BY name"""

PRODUCT_AFFINITY_SQL = _SPELLINGS + """,
bought AS (SELECT DISTINCT customer_id, name FROM spelled JOIN names ON lower(tidy) = k WHERE customer_id IS NOT NULL),
everyone AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
buyers AS (SELECT name, count(*) AS b FROM bought GROUP BY name),
pairs AS (
  SELECT x.name AS a, y.name AS b, count(*) AS c FROM bought x JOIN bought y ON x.customer_id = y.customer_id AND x.name < y.name
  GROUP BY x.name, y.name
)
SELECT a AS product_a, pairs.b AS product_b, c AS common_buyers, p.b AS buyers_a, q.b AS buyers_b,
       CAST(c AS DOUBLE) * n / (CAST(p.b AS DOUBLE) * q.b) AS lift
FROM pairs JOIN buyers p ON p.name = a JOIN buyers q ON q.name = pairs.b, everyone WHERE 100 * c >= n"""

REVENUE_AUDIT_SQL = "WITH " + CLEAN_LAYER_CTES.replace("raw_tx AS (\n  SELECT ", "raw_tx AS (\n  SELECT line, ", 1).replace(
    "typed AS (\n  SELECT ", "typed AS (\n  SELECT line, ", 1).replace(
    "repaired AS (\n  SELECT ", "repaired AS (\n  SELECT line, ", 1) + """,
sold AS (
  SELECT line, any_value(price) AS price, any_value(product) AS product, any_value(tran_dt) AS sold_at, count(*) AS n
  FROM repaired WHERE tran_dt IS NOT NULL GROUP BY line
),
medians AS (SELECT product, median(CAST(price AS DOUBLE)) AS m FROM sold WHERE price IS NOT NULL GROUP BY product),
judged AS (
  SELECT coalesce(price, 0) AS price, year(sold_at) AS y, quarter(sold_at) AS q, n,
         coalesce(sold.product IS NOT NULL AND m > 0 AND price > 50 * m, false) AS high
  FROM sold LEFT JOIN medians ON sold.product = medians.product
),
sums AS (
  SELECT y, q, sum(price * n) AS total, sum(n - 1) AS rn, sum(price * (n - 1)) AS ra,
         count(*) FILTER (high) AS hn, coalesce(sum(price) FILTER (high), 0) AS ha
  FROM judged GROUP BY y, q
)
SELECT CAST(y AS INT) AS tran_year, CAST(q AS INT) AS tran_quarter, CAST(total AS DECIMAL(18,2)) AS sum_amount,
       CAST(rn AS BIGINT) AS repeated_count, CAST(ra AS DECIMAL(18,2)) AS repeated_amount, hn AS overpriced_count,
       CAST(ha AS DECIMAL(18,2)) AS overpriced_amount, CAST(total - ra - ha AS DECIMAL(18,2)) AS net_amount
FROM sums"""

CUSTOMER_COHORT_RETENTION_SQL = "WITH " + CLEAN_LAYER_CTES + """,
months AS (SELECT DISTINCT customer_id, year(tran_dt) * 12 + month(tran_dt) - 1 AS m FROM tx WHERE customer_id IS NOT NULL),
won AS (SELECT customer_id, min(m) AS c FROM months GROUP BY customer_id),
sizes AS (SELECT c, count(*) AS n FROM won GROUP BY c),
grid AS (SELECT c, n, unnest(range(c, (SELECT max(m) FROM months) + 1)) AS m FROM sizes),
active AS (SELECT c, m, count(*) AS a FROM months JOIN won USING (customer_id) GROUP BY c, m)
SELECT CAST(c // 12 AS INT) AS cohort_year, CAST(c % 12 + 1 AS INT) AS cohort_month, CAST(m - c AS INT) AS months_since,
       n AS cohort_size, coalesce(a, 0) AS active_count, coalesce(a, 0) / n AS retention
FROM grid LEFT JOIN active USING (c, m)"""

CHAT_CONVERSATIONS_SQL = """
WITH read AS (
  SELECT talker_id, local_id, any_value(is_sender) AS mine, any_value(TRY_CAST(create_time AS BIGINT)) AS t
  FROM chat_messages WHERE regexp_full_match(create_time, '[0-9]+') AND TRY_CAST(create_time AS BIGINT) IS NOT NULL
  GROUP BY talker_id, local_id
),
opened AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= 14400 THEN 0 ELSE 1 END AS opens FROM read WINDOW w AS (PARTITION BY talker_id ORDER BY t, local_id)
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY talker_id ORDER BY t, local_id) AS k FROM opened)
SELECT talker_id, min(t) AS start_time, max(t) AS end_time, first(mine ORDER BY t, local_id) AS opened_by_owner,
       count(*) FILTER (mine) AS sent_count, count(*) FILTER (NOT mine) AS received_count
FROM numbered GROUP BY talker_id, k"""
