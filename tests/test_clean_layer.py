"""Clean-layer operators against the reference SQL, on the shared test tables."""

import pytest

from basketry.operators import cleaning_sql as ref
from basketry.plans import queries as q
from tests.compare import assert_same_rows
from tests.conftest import data_dir, run_duckdb

CASES = [
    (q.ingest_transaction_log, ref.INGEST_TRANSACTION_LOG_SQL),
    (q.ingest_review_log, ref.INGEST_REVIEW_LOG_SQL),
    (q.type_transactions, ref.TYPE_TRANSACTIONS_SQL),
    (q.repair_timestamps, ref.REPAIR_TIMESTAMPS_SQL),
    (q.transaction_rejects, ref.TRANSACTION_REJECTS_SQL),
    (q.add_calendar_keys, ref.ADD_CALENDAR_KEYS_SQL),
    (q.clean_customers, ref.CLEAN_CUSTOMERS_SQL),
    (q.clean_stores, ref.CLEAN_STORES_SQL),
    (q.audit_null_keys, ref.AUDIT_NULL_KEYS_SQL),
    (q.reconcile_review_stores, ref.RECONCILE_REVIEW_STORES_SQL),
    (q.impute_review_scores, ref.IMPUTE_REVIEW_SCORES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, folder, query, sql):
    source = data_dir(folder)
    assert_same_rows(query(spark, source), run_duckdb(sql, source))
