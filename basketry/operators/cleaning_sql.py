"""Reference SQL (DuckDB dialect) for the clean layer, used to test the Spark operators.

The statements run over the source tables registered as views under their
own names (``shoppers``, ``outlets``, ``txn_log``, ``review_log``). They
state each rule directly -- row_number windows, plain casts -- so they are
an independent second reading of what the operators compute.
``CLEAN_LAYER_CTES`` defines the relations ``raw_tx``, ``typed``, ``repaired``,
``tx``, ``customers``, ``stores``, ``raw_review``, ``reconciled`` and
``reviews``; the query constants select from them.
"""


def json_field_sql(key: str) -> str:
    """One top-level field of the JSON ``line`` as text, bare numbers kept as written."""
    number = r"""regexp_extract(line, '"%s"\s*:\s*(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)\s*[,}]', 1)""" % key
    value = f"json_extract_string(line, '$.{key}')"
    return (f"CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' AND {value} IS NOT NULL "
            f"THEN coalesce(nullif(CASE WHEN contains(line, '\"{key}\":\"') THEN '' ELSE {number} END, ''), {value}) "
            f"END AS {key}")


def _id(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"


def _dec(c: str, p: int, s: int) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim({c}) AS DECIMAL({p},{s})) END")


_TX_KEYS = ["transaction_id", "customer_id", "store_id", "price", "product", "date", "time"]
_REVIEW_KEYS = ["transaction_id", "store_id", "review_score"]
_ORDER = "tran_dt NULLS FIRST, customer_id NULLS FIRST, store_id NULLS FIRST, price NULLS FIRST, product NULLS FIRST"

CLEAN_LAYER_CTES = f"""
raw_tx AS (
  SELECT {', '.join(json_field_sql(k) for k in _TX_KEYS)} FROM txn_log
),
typed AS (
  SELECT {_id('transaction_id')} AS transaction_id, {_id('customer_id')} AS customer_id,
         {_id('store_id')} AS store_id, {_dec('price', 10, 2)} AS price, product, date, time
  FROM raw_tx
),
parts AS (
  SELECT *,
    regexp_full_match(date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
      AND regexp_full_match(time, '[0-9]{{1,2}}:[0-9]{{1,2}}(:[0-9]{{1,2}})?') AS well_formed,
    TRY_CAST(split_part(time, ':', 1) AS INT) AS hh,
    TRY_CAST(split_part(time, ':', 2) AS INT) AS mi,
    coalesce(TRY_CAST(nullif(split_part(time, ':', 3), '') AS INT), 0) AS ss,
    TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(split_part(date, '-', 1) AS INT),
                    TRY_CAST(split_part(date, '-', 2) AS INT), TRY_CAST(split_part(date, '-', 3) AS INT)) AS DATE) AS dd
  FROM typed
),
repaired AS (
  SELECT transaction_id, customer_id, store_id, price, product, date, time,
    CASE WHEN well_formed AND hh <= 47 AND mi <= 59 AND ss <= 59 AND dd IS NOT NULL
         THEN CAST(dd AS TIMESTAMP) + to_days(hh // 24) + to_hours(hh % 24) + to_minutes(mi) + to_seconds(ss)
    END AS tran_dt
  FROM parts
),
good AS (SELECT transaction_id, customer_id, store_id, price, product, tran_dt FROM repaired WHERE tran_dt IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY {_ORDER}) AS rn_in_id FROM good
),
surplus AS (
  SELECT *, row_number() OVER (ORDER BY transaction_id NULLS FIRST, {_ORDER}) AS k FROM ranked WHERE rn_in_id > 1
),
tx_base AS (
  SELECT transaction_id, customer_id, store_id, price, product, tran_dt FROM ranked WHERE rn_in_id = 1
  UNION ALL
  SELECT coalesce((SELECT max(transaction_id) FROM good), 0) + k, customer_id, store_id, price, product, tran_dt
  FROM surplus
),
tx AS (
  SELECT *, CAST(year(tran_dt) AS INT) AS tran_year, CAST(quarter(tran_dt) AS INT) AS tran_quarter,
         CAST(month(tran_dt) AS INT) AS tran_month, CAST((day(tran_dt) + 6) // 7 AS INT) AS tran_month_week,
         CAST(day(tran_dt) AS INT) AS tran_day, CAST(hour(tran_dt) // 3 + 1 AS INT) AS tran_range
  FROM tx_base
),
rejects AS (
  SELECT transaction_id, customer_id, store_id, price, product, date, time FROM repaired WHERE tran_dt IS NULL
),
customers AS (
  SELECT customer_id, customer_name, credit_no, credit_type, job, gender, country,
         CASE WHEN email IS NULL THEN NULL WHEN contains(email, '@') THEN regexp_extract(email, '@([^@]*)$', 1)
              ELSE '' END AS email
  FROM shoppers
),
stores AS (SELECT store_id, store_name, employee_number FROM outlets),
raw_review AS (
  SELECT {', '.join(json_field_sql(k) for k in _REVIEW_KEYS)} FROM review_log
),
typed_review AS (
  SELECT {_id('transaction_id')} AS transaction_id, {_id('store_id')} AS store_id,
         {_dec('review_score', 3, 2)} AS review_score
  FROM raw_review
),
reconciled AS (
  SELECT r.transaction_id, coalesce(t.store_id, r.store_id) AS store_id, r.review_score
  FROM typed_review r
  LEFT JOIN (SELECT transaction_id, store_id FROM tx WHERE transaction_id IS NOT NULL AND store_id IS NOT NULL) t
    ON r.transaction_id = t.transaction_id
),
score_mean AS (
  SELECT CAST(CASE WHEN n = 0 THEN NULL
                   ELSE sign(c) * ((2 * abs(c) + n) // (2 * n)) / 100 END AS DECIMAL(3,2)) AS mean_score
  FROM (SELECT CAST(sum(review_score * 100) AS HUGEINT) AS c, count(review_score) AS n FROM reconciled)
),
reviews AS (
  SELECT transaction_id, store_id, CAST(coalesce(review_score, mean_score) AS DECIMAL(3,2)) AS review_score
  FROM reconciled, score_mean
)
"""

_WITH = "WITH " + CLEAN_LAYER_CTES

INGEST_TRANSACTION_LOG_SQL = _WITH + "SELECT * FROM raw_tx"
INGEST_REVIEW_LOG_SQL = _WITH + "SELECT * FROM raw_review"
TYPE_TRANSACTIONS_SQL = _WITH + "SELECT * FROM typed"
REPAIR_TIMESTAMPS_SQL = _WITH + "SELECT * FROM repaired"
TRANSACTION_REJECTS_SQL = _WITH + "SELECT * FROM rejects"
REKEY_DUPLICATES_SQL = _WITH + "SELECT * FROM tx_base"
ADD_CALENDAR_KEYS_SQL = _WITH + "SELECT * FROM tx"
CLEAN_CUSTOMERS_SQL = _WITH + "SELECT * FROM customers"
CLEAN_STORES_SQL = _WITH + "SELECT * FROM stores"
RECONCILE_REVIEW_STORES_SQL = _WITH + "SELECT * FROM reconciled"
IMPUTE_REVIEW_SCORES_SQL = _WITH + "SELECT * FROM reviews"
AUDIT_NULL_KEYS_SQL = _WITH + "SELECT * FROM customers WHERE customer_id IS NULL"
