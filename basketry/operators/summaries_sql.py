"""Reference SQL (DuckDB dialect) for summaries, scores, review analytics, reports and chat activity.

Builds on the clean-layer relations of :mod:`basketry.operators.cleaning_sql`.
Rounded means are computed in integer arithmetic (half up on hundredths)
and weighted scores with the same double-precision steps as the operators,
so both sides agree to the last digit.
"""

from basketry.operators.cleaning_sql import CLEAN_LAYER_CTES


def _mean(total: str, count: str, precision: int = 18) -> str:
    """Half-up mean to two places of a two-place decimal ``total`` over ``count``; NULL when count is 0."""
    cents = f"CAST(round(({total}) * 100) AS HUGEINT)"
    return (f"CASE WHEN ({count}) = 0 THEN NULL ELSE CAST(CAST(sign({cents}) * ((2 * abs({cents}) + ({count})) "
            f"// (2 * ({count}))) AS DECIMAL(38,0)) * 0.01 AS DECIMAL({precision},2)) END")


def _r4(x: str) -> str:
    return f"(floor(({x}) * 10000.0 + 0.5) / 10000.0)"


def _term(weight: float, feature: str, maximum: str) -> str:
    return (f"(CASE WHEN CAST({maximum} AS DOUBLE) != 0 THEN CAST({weight} AS DOUBLE) * CAST({feature} AS DOUBLE) "
            f"/ CAST({maximum} AS DOUBLE) END)")


_KEYS6 = "tran_year, tran_quarter, tran_month, tran_month_week, tran_day, tran_range"
_KEYS4 = "tran_year, tran_quarter, tran_month, tran_month_week"

_STORE_WEIGHTS = [("revenue", 0.1), ("buyers", 0.1), ("week_avg_uq_cnt", 0.1),
                  ("avg_month_add_customer_cnt", 0.3), ("avg_review_score", 0.1), ("week_top3_count", 0.3)]
_LOYALTY_WEIGHTS = [("sum_amount", 0.07), ("tran_count", 0.07), ("month_avg_amount", 0.08),
                    ("month_avg_count", 0.08), ("sum_amount_recent_3_month", 0.15),
                    ("sum_count_recent_3_month", 0.15), ("sum_amount_recent_3_week", 0.20),
                    ("sum_count_recent_3_week", 0.20)]


def _store_score_expr() -> str:
    terms = [_r4(_term(w, f, f"m_{f}")) for f, w in _STORE_WEIGHTS]
    total = terms[0]
    for t in terms[1:]:
        total = f"({total} + {t})"
    return f"CAST({_r4(total)} AS DECIMAL(5,4))"


def _loyalty_expr() -> str:
    terms = [_term(w, f, f"m_{f}") for f, w in _LOYALTY_WEIGHTS]
    total = terms[0]
    for t in terms[1:]:
        total = f"({total} + {t})"
    return f"CAST({_r4(total)} AS DECIMAL(5,4))"


SUMMARY_CTES = f"""
cal_days AS (
  SELECT unnest(generate_series(CAST(min(tran_dt) AS DATE), CAST(max(tran_dt) AS DATE), INTERVAL 1 DAY)) AS d FROM tx
),
calendar AS (
  SELECT CAST(year(d) AS INT) AS tran_year, CAST(quarter(d) AS INT) AS tran_quarter, CAST(month(d) AS INT) AS tran_month,
         CAST((day(d) + 6) // 7 AS INT) AS tran_month_week, CAST(day(d) AS INT) AS tran_day, CAST(s AS INT) AS tran_range
  FROM cal_days, range(1, 9) AS t(s)
),
slot_sales AS (SELECT {_KEYS6}, sum(price) AS s, count(price) AS n FROM tx GROUP BY ALL),
rollup_raw AS (
  SELECT {_KEYS6}, CAST(GROUPING({_KEYS6}) AS BIGINT) AS gid, coalesce(sum(s), 0) AS s, coalesce(sum(n), 0) AS n
  FROM calendar LEFT JOIN slot_sales USING ({_KEYS6})
  GROUP BY ROLLUP ({_KEYS6})
),
sales_time_rollup AS (
  SELECT {_KEYS6}, gid, CAST(s AS DECIMAL(18,2)) AS sum_amount, coalesce({_mean('s', 'n')}, 0) AS avg_amount,
         CAST(n AS BIGINT) AS tran_count
  FROM rollup_raw
),
known AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
cal_months AS (SELECT DISTINCT tran_year, tran_month FROM calendar),
cm AS (SELECT customer_id, tran_year, tran_month, sum(price) AS s, count(price) AS n
       FROM tx WHERE customer_id IS NOT NULL GROUP BY ALL),
cms_raw AS (
  SELECT CAST(0 AS BIGINT) AS gid, m.tran_year, m.tran_month, k.customer_id, coalesce(cm.s, 0) AS s, coalesce(cm.n, 0) AS n
  FROM known k CROSS JOIN cal_months m LEFT JOIN cm USING (customer_id, tran_year, tran_month)
  UNION ALL
  SELECT CAST(6 AS BIGINT), CAST(NULL AS INT), CAST(NULL AS INT), k.customer_id, coalesce(sum(cm.s), 0), coalesce(sum(cm.n), 0)
  FROM known k LEFT JOIN cm USING (customer_id) GROUP BY k.customer_id
),
customer_month_spend AS (
  SELECT gid, tran_year, tran_month, customer_id, CAST(s AS DECIMAL(18,2)) AS sum_amount,
         coalesce({_mean('s', 'n')}, 0) AS avg_amount, CAST(n AS BIGINT) AS tran_count
  FROM cms_raw
),
sales_by_country AS (
  SELECT c.country, CAST(sum(t.price) AS DECIMAL(18,2)) AS sum_amount, {_mean('sum(t.price)', 'count(t.price)')} AS avg_amount,
         count(t.transaction_id) AS tran_count, count(DISTINCT t.customer_id) AS uq_customer_count
  FROM tx t JOIN customers c ON t.customer_id = c.customer_id
  GROUP BY c.country
),
unique_customers_rollup AS (
  SELECT {_KEYS4}, count(DISTINCT customer_id) AS uq_customer_count, CAST(GROUPING({_KEYS4}) AS BIGINT) AS gid
  FROM tx GROUP BY ROLLUP ({_KEYS4})
),
product_months AS (
  SELECT product, tran_year, tran_month, count(transaction_id) AS k FROM tx WHERE product IS NOT NULL GROUP BY ALL
),
product_summary AS (
  SELECT p.product, p.sum_amount, p.uq_customer_count, p.tran_count, m.avg_month_count
  FROM (SELECT product, CAST(sum(price) AS DECIMAL(18,2)) AS sum_amount, count(DISTINCT customer_id) AS uq_customer_count,
               count(transaction_id) AS tran_count FROM tx WHERE product IS NOT NULL GROUP BY product) p
  JOIN (SELECT product, {_mean('sum(k)', 'count(*)', 10)} AS avg_month_count FROM product_months GROUP BY product) m
    USING (product)
),
store_sales AS (
  SELECT store_id, count(transaction_id) AS tran_count, CAST(sum(price) AS DECIMAL(18,2)) AS sum_amount FROM tx GROUP BY store_id
),
store_product_reach AS (
  SELECT store_id, product, count(DISTINCT customer_id) AS uq_customer_cnt FROM tx GROUP BY ALL
),
store_staff_ratio AS (
  SELECT b.store_id, CASE WHEN b.u = 0 THEN NULL ELSE CAST(s.employee_number AS DOUBLE) / b.u END AS emp_cus_ratio
  FROM (SELECT store_id, count(DISTINCT customer_id) AS u FROM tx WHERE store_id IS NOT NULL GROUP BY store_id) b
  JOIN stores s ON b.store_id = s.store_id
),
store_month_sales AS (
  SELECT store_id, tran_year, tran_month, CAST(sum(price) AS DECIMAL(18,2)) AS sum_amount FROM tx GROUP BY ALL
),
store_slot_traffic AS (SELECT store_id, tran_range, count(*) AS range_flow FROM tx GROUP BY ALL),
store_review_mean AS (
  SELECT store_id, CAST(sum(review_score) AS DOUBLE) / nullif(count(review_score), 0) AS avg_review_score
  FROM reviews GROUP BY store_id
),
store_weekly_buyers AS (
  SELECT store_id, CAST(avg(u) AS DOUBLE) AS week_avg_uq_cnt
  FROM (SELECT store_id, {_KEYS4}, count(DISTINCT customer_id) AS u FROM tx GROUP BY ALL) GROUP BY store_id
),
store_weekly_top3 AS (
  SELECT store_id, count(*) AS week_top3_count
  FROM (SELECT *, dense_rank() OVER (PARTITION BY tran_year, tran_month, tran_month_week ORDER BY rev DESC NULLS LAST) AS r
        FROM (SELECT store_id, tran_year, tran_month, tran_month_week, sum(price) AS rev FROM tx GROUP BY ALL))
  WHERE r <= 3 GROUP BY store_id
),
first_purchases AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                              ORDER BY tran_dt NULLS FIRST, transaction_id NULLS FIRST) AS rn
                 FROM tx WHERE customer_id IS NOT NULL) WHERE rn = 1
),
store_new_customers AS (
  SELECT store_id, CAST(avg(c) AS DOUBLE) AS avg_month_add_customer_cnt
  FROM (SELECT store_id, tran_year, tran_month, count(*) AS c FROM first_purchases GROUP BY ALL) GROUP BY store_id
),
store_quarter_buyers AS (
  SELECT DISTINCT store_id, customer_id, tran_year * 4 + tran_quarter - 1 AS q
  FROM tx WHERE store_id IS NOT NULL AND customer_id IS NOT NULL AND tran_year IS NOT NULL AND tran_quarter IS NOT NULL
),
store_customer_churn AS (
  SELECT a.store_id, CAST(a.q // 4 AS INT) AS tran_year, CAST(a.q % 4 + 1 AS INT) AS tran_quarter,
         count(*) AS active_customers, count(n.customer_id) AS retained_customers,
         count(*) - count(n.customer_id) AS churned_customers,
         {_r4('CAST(count(*) - count(n.customer_id) AS DOUBLE) / count(*)')} AS churn_rate
  FROM store_quarter_buyers a
  LEFT JOIN store_quarter_buyers n
    ON n.store_id = a.store_id AND n.customer_id = a.customer_id AND n.q = a.q + 1
  WHERE a.q < (SELECT max(q) FROM store_quarter_buyers)
  GROUP BY a.store_id, a.q
),
store_features AS (
  SELECT b.store_id, b.revenue, b.buyers, w.week_avg_uq_cnt, n.avg_month_add_customer_cnt, r.avg_review_score,
         t.week_top3_count
  FROM (SELECT store_id, sum(price) AS revenue, count(DISTINCT customer_id) AS buyers FROM tx GROUP BY store_id) b
  JOIN store_weekly_buyers w ON w.store_id = b.store_id
  JOIN store_new_customers n ON n.store_id = b.store_id
  JOIN store_review_mean r ON r.store_id = b.store_id
  JOIN store_weekly_top3 t ON t.store_id = b.store_id
),
store_maxima AS (SELECT {', '.join(f'max({f}) AS m_{f}' for f, _ in _STORE_WEIGHTS)} FROM store_features),
store_score AS (SELECT store_id, {_store_score_expr()} AS sale_factor FROM store_features, store_maxima),
store_customer_monthly AS (
  SELECT store_id, customer_id, {_mean('sum(s)', 'count(s)')} AS month_avg_amount,
         {_mean('sum(k)', 'count(k)')} AS month_avg_count
  FROM (SELECT store_id, customer_id, tran_year, tran_month, sum(price) AS s, count(transaction_id) AS k FROM tx GROUP BY ALL)
  GROUP BY ALL
),
aged AS (
  SELECT t.*, date_diff('day', CAST(t.tran_dt AS DATE), l.latest) AS age
  FROM tx t, (SELECT CAST(max(tran_dt) AS DATE) AS latest FROM tx) l
),
store_customer_recency AS (
  SELECT store_id, customer_id,
         CAST(sum(price) AS DECIMAL(18,2)) AS sum_amount_recent_3_month,
         count(transaction_id) AS sum_count_recent_3_month,
         CAST(coalesce(sum(price) FILTER (WHERE age <= 21), 0) AS DECIMAL(18,2)) AS sum_amount_recent_3_week,
         count(transaction_id) FILTER (WHERE age <= 21) AS sum_count_recent_3_week
  FROM aged WHERE age <= 90 GROUP BY ALL
),
loyalty_features AS (
  SELECT l.store_id, l.customer_id, l.sum_amount, l.tran_count, m.month_avg_amount, m.month_avg_count,
         r.sum_amount_recent_3_month, r.sum_count_recent_3_month, r.sum_amount_recent_3_week, r.sum_count_recent_3_week
  FROM (SELECT DISTINCT store_id, customer_id FROM aged
        WHERE age <= 21 AND store_id IS NOT NULL AND customer_id IS NOT NULL) a
  JOIN (SELECT store_id, customer_id, sum(price) AS sum_amount, count(transaction_id) AS tran_count FROM tx GROUP BY ALL) l
    ON l.store_id = a.store_id AND l.customer_id = a.customer_id
  JOIN store_customer_monthly m ON m.store_id = a.store_id AND m.customer_id = a.customer_id
  JOIN store_customer_recency r ON r.store_id = a.store_id AND r.customer_id = a.customer_id
),
loyalty_maxima AS (SELECT {', '.join(f'max({f}) AS m_{f}' for f, _ in _LOYALTY_WEIGHTS)} FROM loyalty_features),
loyalty_score AS (SELECT store_id, customer_id, {_loyalty_expr()} AS faith_factor FROM loyalty_features, loyalty_maxima),
review_coverage AS (
  SELECT CASE WHEN count(t.transaction_id) = 0 THEN NULL
              ELSE CAST(count(r.review_score) AS DOUBLE) / count(t.transaction_id) END AS review_coverage
  FROM tx t LEFT JOIN reviews r ON t.transaction_id = r.transaction_id
),
review_distribution AS (SELECT review_score, count(*) AS review_distribution FROM reviews GROUP BY ALL),
good_pairs AS (
  SELECT t.customer_id, r.store_id, count(*) AS k
  FROM reviews r JOIN tx t ON r.transaction_id = t.transaction_id WHERE r.review_score >= 4 GROUP BY ALL
),
good_totals AS (SELECT customer_id, sum(k) AS n FROM good_pairs GROUP BY ALL HAVING sum(k) >= 3),
favourite_stores AS (
  SELECT * FROM (
    SELECT p.customer_id, p.store_id,
           CAST(CAST((200 * p.k + g.n) // (2 * g.n) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(3,2)) AS cus_store_good_rate
    FROM good_pairs p JOIN good_totals g ON p.customer_id IS NOT DISTINCT FROM g.customer_id)
  WHERE cus_store_good_rate > 0.66
),
store_review_histogram AS (
  SELECT s.store_name, g.score AS review_score, coalesce(c.k, 0) AS review_score_cnt
  FROM stores s CROSS JOIN (VALUES (1), (2), (3), (4), (5)) g(score)
  LEFT JOIN (SELECT store_id, CAST(review_score AS INT) AS sc, count(*) AS k FROM reviews
             WHERE review_score IN (1, 2, 3, 4, 5) GROUP BY ALL) c
    ON c.store_id = s.store_id AND c.sc = g.score
),
customer_segments AS (
  SELECT CAST(GROUPING(country, gender, credit_type) AS BIGINT) AS gid, country, gender, credit_type,
         count(customer_id) AS agg_cnt
  FROM customers GROUP BY GROUPING SETS ((country, gender, credit_type), (country, gender), (credit_type))
),
customers_by_job AS (SELECT job, count(customer_id) AS job_cnt FROM customers GROUP BY job),
customers_by_email_domain AS (SELECT email, count(customer_id) AS email_cnt FROM customers GROUP BY email)
"""

_WITH = "WITH " + CLEAN_LAYER_CTES + "," + SUMMARY_CTES


def _select(name: str) -> str:
    return _WITH + f"SELECT * FROM {name}"


CUSTOMER_SEGMENTS_SQL = _select("customer_segments")
CUSTOMERS_BY_JOB_SQL = _select("customers_by_job")
CUSTOMERS_BY_EMAIL_DOMAIN_SQL = _select("customers_by_email_domain")
CALENDAR_SPINE_SQL = _select("calendar")
SALES_TIME_ROLLUP_SQL = _select("sales_time_rollup")
CUSTOMER_MONTH_SPEND_SQL = _select("customer_month_spend")
SALES_BY_COUNTRY_SQL = _select("sales_by_country")
UNIQUE_CUSTOMERS_ROLLUP_SQL = _select("unique_customers_rollup")
PRODUCT_SUMMARY_SQL = _select("product_summary")
STORE_SALES_SQL = _select("store_sales")
STORE_PRODUCT_REACH_SQL = _select("store_product_reach")
STORE_STAFF_RATIO_SQL = _select("store_staff_ratio")
STORE_MONTH_SALES_SQL = _select("store_month_sales")
STORE_SLOT_TRAFFIC_SQL = _select("store_slot_traffic")
STORE_REVIEW_MEAN_SQL = _select("store_review_mean")
STORE_WEEKLY_BUYERS_SQL = _select("store_weekly_buyers")
STORE_WEEKLY_TOP3_SQL = _select("store_weekly_top3")
STORE_NEW_CUSTOMERS_SQL = _select("store_new_customers")
STORE_CUSTOMER_CHURN_SQL = _select("store_customer_churn")
STORE_SCORE_SQL = _select("store_score")
STORE_CUSTOMER_MONTHLY_SQL = _select("store_customer_monthly")
STORE_CUSTOMER_RECENCY_SQL = _select("store_customer_recency")
LOYALTY_SCORE_SQL = _select("loyalty_score")
REVIEW_COVERAGE_SQL = _select("review_coverage")
REVIEW_DISTRIBUTION_SQL = _select("review_distribution")
FAVOURITE_STORES_SQL = _select("favourite_stores")
STORE_REVIEW_HISTOGRAM_SQL = _select("store_review_histogram")

# ---------------------------------------------------------------- reports

TOP_CARD_TYPES_SQL = _WITH + """
SELECT credit_type, rnk FROM (
  SELECT credit_type, CAST(dense_rank() OVER (ORDER BY agg_cnt DESC NULLS LAST) AS INT) AS rnk
  FROM customer_segments WHERE gid = 6) WHERE rnk <= 3"""

TOP_JOBS_SQL = _WITH + """
SELECT job, job_cnt, rnk FROM (
  SELECT job, job_cnt, CAST(dense_rank() OVER (ORDER BY job_cnt DESC NULLS LAST) AS INT) AS rnk
  FROM customers_by_job) WHERE rnk <= 5"""

QUARTERLY_REVENUE_SQL = _WITH + "SELECT tran_year, tran_quarter, sum_amount FROM sales_time_rollup WHERE gid = 15"

REVENUE_BY_SLOT_SQL = _WITH + """
SELECT tran_range, CAST(sum(sum_amount) AS DECIMAL(18,2)) AS sum_amount FROM sales_time_rollup WHERE gid = 0
GROUP BY tran_range"""

TOP_CUSTOMERS_BY_SPEND_SQL = _WITH + """
SELECT customer_id, sum_amount, rnk FROM (
  SELECT customer_id, sum_amount, CAST(dense_rank() OVER (ORDER BY sum_amount DESC NULLS LAST) AS INT) AS rnk
  FROM customer_month_spend WHERE gid = 6) WHERE rnk <= 10"""

TOP_CUSTOMERS_BY_COUNT_SQL = _WITH + """
SELECT customer_id, tran_count, rnk FROM (
  SELECT customer_id, tran_count, CAST(dense_rank() OVER (ORDER BY tran_count DESC NULLS LAST) AS INT) AS rnk
  FROM customer_month_spend WHERE gid = 6) WHERE rnk <= 10"""

QUARTERLY_UNIQUE_CUSTOMERS_SQL = _WITH + """
SELECT concat(tran_year, '_', tran_quarter) AS year_quarter, uq_customer_count
FROM unique_customers_rollup WHERE gid = 3"""

PRODUCT_REVENUE_RANK_SQL = _WITH + """
SELECT product, sum_amount, CAST(dense_rank() OVER (ORDER BY sum_amount DESC NULLS LAST) AS INT) AS rnk
FROM product_summary"""

TOP_STORES_SQL = _WITH + """
SELECT s.store_name, r.sale_factor, r.rnk FROM (
  SELECT store_id, sale_factor, CAST(dense_rank() OVER (ORDER BY sale_factor DESC NULLS LAST) AS INT) AS rnk
  FROM store_score) r JOIN stores s ON s.store_id = r.store_id
WHERE r.rnk <= 3"""

STORE_MONTH_OVER_MONTH_SQL = _WITH + """,
months AS (SELECT DISTINCT tran_year, tran_month FROM calendar),
ids AS (SELECT DISTINCT store_id FROM stores WHERE store_id IS NOT NULL),
cells AS (
  SELECT i.store_id, m.tran_year, m.tran_month, sms.sum_amount AS rev
  FROM ids i CROSS JOIN months m
  LEFT JOIN store_month_sales sms
    ON sms.store_id = i.store_id AND sms.tran_year = m.tran_year AND sms.tran_month = m.tran_month
),
ser AS (SELECT *, lag(rev) OVER (PARTITION BY store_id ORDER BY tran_year, tran_month) AS prev FROM cells)
SELECT s.store_name, ser.tran_year,
       concat(ser.tran_month, '/', CASE WHEN ser.tran_month = 1 THEN 12 ELSE ser.tran_month - 1 END) AS chain_name,
       CAST(ser.rev - ser.prev AS DECIMAL(18,2)) AS chain_value
FROM stores s JOIN ser ON s.store_id = ser.store_id, (SELECT min(tran_year) AS y0 FROM months) f
WHERE NOT (ser.tran_year = f.y0 AND ser.tran_month = 1)"""

COUNTRY_REVENUE_SQL = _WITH + "SELECT country, sum_amount FROM sales_by_country"

CUSTOMER_COUNTRY_KPIS_SQL = _WITH + """
SELECT count(*) AS all_cnt, count(*) FILTER (WHERE country = 'China') AS china_cnt,
       count(*) FILTER (WHERE country = 'Canada') AS canada_cnt,
       count(*) FILTER (WHERE country = 'United States') AS usa_cnt
FROM customers WHERE customer_id IS NOT NULL"""

STORE_SCORE_KPIS_SQL = _WITH + """,
top AS (
  SELECT s.store_name, r.sale_factor FROM (
    SELECT store_id, sale_factor, dense_rank() OVER (ORDER BY sale_factor DESC NULLS LAST) AS rnk FROM store_score) r
  JOIN stores s ON s.store_id = r.store_id WHERE r.rnk <= 3
),
nm AS (SELECT max(store_name) FILTER (WHERE store_id = 1) AS n1, max(store_name) FILTER (WHERE store_id = 2) AS n2,
              max(store_name) FILTER (WHERE store_id = 3) AS n3 FROM stores)
SELECT CAST(coalesce(sum(sale_factor) FILTER (WHERE store_name = n1), 0) AS DECIMAL(5,4)) AS store1_sale_factor,
       CAST(coalesce(sum(sale_factor) FILTER (WHERE store_name = n2), 0) AS DECIMAL(5,4)) AS store2_sale_factor,
       CAST(coalesce(sum(sale_factor) FILTER (WHERE store_name = n3), 0) AS DECIMAL(5,4)) AS store3_sale_factor
FROM nm LEFT JOIN top ON TRUE"""

DOMESTIC_FOREIGN_KPIS_SQL = _WITH + """
SELECT CAST(coalesce(sum(sum_amount), 0) AS DECIMAL(18,2)) AS all_amount,
       CAST(coalesce(sum(tran_count), 0) AS BIGINT) AS all_count,
       CAST(coalesce(sum(sum_amount) FILTER (WHERE country = 'China'), 0) AS DECIMAL(18,2)) AS domestic_amount,
       CAST(coalesce(sum(tran_count) FILTER (WHERE country = 'China'), 0) AS BIGINT) AS domestic_count,
       CAST(coalesce(sum(uq_customer_count) FILTER (WHERE country = 'China'), 0) AS BIGINT) AS domestic_uq_customer_count,
       CAST(coalesce(sum(sum_amount) FILTER (WHERE country IS NULL OR country <> 'China'), 0) AS DECIMAL(18,2))
         AS foreign_amount,
       CAST(coalesce(sum(tran_count) FILTER (WHERE country IS NULL OR country <> 'China'), 0) AS BIGINT) AS foreign_count,
       CAST(coalesce(sum(uq_customer_count) FILTER (WHERE country IS NULL OR country <> 'China'), 0) AS BIGINT)
         AS foreign_uq_customer_count
FROM sales_by_country"""

GENDER_KPIS_SQL = _WITH + """
SELECT CAST(coalesce(sum(agg_cnt) FILTER (WHERE gender = 'Male'), 0) AS BIGINT) AS male_customer_count,
       CAST(coalesce(sum(agg_cnt) FILTER (WHERE gender = 'Female'), 0) AS BIGINT) AS female_customer_count
FROM customer_segments WHERE gid = 1"""

# ---------------------------------------------------------------- chat activity

_HOURS = """
WITH h AS (
  SELECT *, CASE WHEN regexp_full_match(str_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                      AND TRY_CAST(str_time AS TIMESTAMP) IS NOT NULL
                 THEN CAST(substr(str_time, 12, 2) AS INT) END AS hh
  FROM chat_messages
)
"""

ACTIVITY_BY_DAYPART_SQL = _HOURS + """
SELECT CASE WHEN hh BETWEEN 2 AND 5 THEN '02-06' WHEN hh BETWEEN 6 AND 9 THEN '06-10'
            WHEN hh BETWEEN 10 AND 13 THEN '10-14' WHEN hh BETWEEN 14 AND 17 THEN '14-18'
            WHEN hh BETWEEN 18 AND 21 THEN '18-22' ELSE '22-02' END AS time_slot,
       count(*) AS chat_count
FROM h GROUP BY 1"""

ACTIVITY_IN_HOURS_SQL = _HOURS + "SELECT * EXCLUDE (hh) FROM h WHERE hh BETWEEN 2 AND 5"
