"""Reference SQL (DuckDB dialect) for customer profiles, store scorecards and the log quality reports."""

from basketry.operators.summaries_sql import SUMMARY_CTES
from basketry.operators.cleaning_sql import CLEAN_LAYER_CTES, json_field_sql

_WITH = "WITH " + CLEAN_LAYER_CTES + "," + SUMMARY_CTES

CUSTOMER_PROFILE_SQL = _WITH + """
SELECT k.customer_id, CAST(coalesce(p.s, 0) AS DECIMAL(18,2)) AS sum_amount, CAST(coalesce(p.n, 0) AS BIGINT) AS tran_count,
       p.first_tran_dt, p.last_tran_dt, CAST(coalesce(p.stores, 0) AS BIGINT) AS store_count
FROM known k LEFT JOIN (
  SELECT customer_id, sum(price) AS s, count(*) AS n, min(tran_dt) AS first_tran_dt, max(tran_dt) AS last_tran_dt,
         count(DISTINCT store_id) AS stores
  FROM tx WHERE customer_id IS NOT NULL GROUP BY customer_id) p USING (customer_id)"""

STORE_SCORECARD_SQL = _WITH + """
SELECT s.store_id, s.store_name, s.employee_number, CAST(coalesce(ss.tran_count, 0) AS BIGINT) AS tran_count,
       ss.sum_amount, CAST(coalesce(b.u, 0) AS BIGINT) AS uq_customer_count, m.avg_review_score, sc.sale_factor
FROM stores s
LEFT JOIN store_sales ss ON ss.store_id = s.store_id
LEFT JOIN (SELECT store_id, count(DISTINCT customer_id) AS u FROM tx GROUP BY store_id) b ON b.store_id = s.store_id
LEFT JOIN store_review_mean m ON m.store_id = s.store_id
LEFT JOIN store_score sc ON sc.store_id = s.store_id
WHERE s.store_id IS NOT NULL"""

INGEST_QUALITY_REPORT_SQL = "WITH " + CLEAN_LAYER_CTES + """
SELECT
  (SELECT count(*) FROM txn_log) AS raw_lines,
  (SELECT count(*) FROM raw_tx WHERE transaction_id IS NULL AND customer_id IS NULL AND store_id IS NULL
     AND price IS NULL AND product IS NULL AND date IS NULL AND time IS NULL) AS broken_lines,
  (SELECT count(*) FROM rejects) AS rejected,
  (SELECT count(*) FROM surplus) AS rekeyed,
  (SELECT count(*) FROM repaired WHERE tran_dt IS NOT NULL AND TRY_CAST(split_part(time, ':', 1) AS INT) >= 24)
    AS hour_rollover,
  (SELECT count(*) FROM review_log) AS review_lines,
  (SELECT count(*) FROM typed_review r WHERE r.transaction_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM tx t WHERE t.transaction_id = r.transaction_id)) AS orphan_reviews,
  (SELECT count(*) FROM typed_review r JOIN tx t ON t.transaction_id = r.transaction_id
     WHERE t.store_id IS NOT NULL AND (r.store_id IS NULL OR r.store_id <> t.store_id)) AS store_overridden,
  (SELECT count(*) FROM typed_review WHERE review_score IS NULL) AS blank_scores"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH raw AS (SELECT arrived, {json_field_sql('date')}, {json_field_sql('time')} FROM txn_log),
parts AS (
  SELECT arrived,
    regexp_full_match(date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
      AND regexp_full_match(time, '[0-9]{{1,2}}:[0-9]{{1,2}}(:[0-9]{{1,2}})?') AS well_formed,
    TRY_CAST(split_part(time, ':', 1) AS INT) AS hh, TRY_CAST(split_part(time, ':', 2) AS INT) AS mi,
    coalesce(TRY_CAST(nullif(split_part(time, ':', 3), '') AS INT), 0) AS ss,
    TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(split_part(date, '-', 1) AS INT),
                    TRY_CAST(split_part(date, '-', 2) AS INT), TRY_CAST(split_part(date, '-', 3) AS INT)) AS DATE) AS dd
  FROM raw
),
dated AS (
  SELECT arrived, CAST(dd AS TIMESTAMP) + to_days(hh // 24) + to_hours(hh % 24) + to_minutes(mi) + to_seconds(ss) AS tran_dt
  FROM parts WHERE well_formed AND hh <= 47 AND mi <= 59 AND ss <= 59 AND dd IS NOT NULL
),
lags AS (
  SELECT tran_dt, date_diff('day', CAST(tran_dt AS DATE), CAST(timezone('UTC', arrived) AS DATE)) AS lag FROM dated
)
SELECT CAST(year(tran_dt) AS INT) AS tran_year, CAST(month(tran_dt) AS INT) AS tran_month, count(*) AS lines,
       count(*) FILTER (WHERE lag >= 1) AS late_lines, count(*) FILTER (WHERE lag >= 7) AS week_late_lines,
       CAST(max(lag) AS INT) AS max_lag_days
FROM lags GROUP BY ALL"""
