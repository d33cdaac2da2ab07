"""The clean layer: typed, repaired and re-keyed facts, and clean dimensions.

Chain for sales: raw transactions -> :func:`type_transactions` ->
:func:`repair_timestamps` -> (:func:`transaction_rejects` | :func:`rekey_duplicates`)
-> :func:`add_calendar_keys`, giving the fact table ``tx``. Reviews are typed,
re-stored by their sale and imputed. All functions are lazy except
:func:`rekey_duplicates`, which writes its rows, the marked rows and one sorted
copy of the surplus to the checkpoint folder, so surplus rows are numbered in
one fixed global order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.parsing import mean_half_up, parse_decimal, parse_id
from basketry.functions.timestamps import calendar_columns, repair_timestamp
from basketry.operators.numbering import number_in_order
from basketry.session import store

# Columns of the clean transaction facts before calendar keys.
TX_BASE_COLUMNS = ["transaction_id", "customer_id", "store_id", "price", "product", "tran_dt"]

# Order that decides which sale keeps a shared id, and the order of re-keyed rows.
REKEY_ORDER = ["tran_dt", "customer_id", "store_id", "price", "product"]

# Sales are counted by this many hash values of their ids; ids of a value with more sales than these are not gathered in one task each.
HASH_VALUES = 65_536
CROWDED_ROWS = 200_000

CUSTOMER_COLUMNS = ["customer_id", "customer_name", "credit_no", "credit_type", "job", "gender", "country", "email"]
STORE_COLUMNS = ["store_id", "store_name", "employee_number"]


def type_transactions(raw_tx: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """64-bit ids and a DECIMAL(10,2) price; text that is not a valid value becomes NULL.

    Columns named in ``keep`` are carried through.
    """
    return raw_tx.select(
        parse_id("transaction_id").alias("transaction_id"),
        parse_id("customer_id").alias("customer_id"),
        parse_id("store_id").alias("store_id"),
        parse_decimal("price", 10, 2).alias("price"),
        "product",
        "date",
        "time",
        *keep,
    )


def repair_timestamps(typed_tx: DataFrame) -> DataFrame:
    """Add ``tran_dt`` from the ``date`` and ``time`` text; NULL when unrepairable."""
    return typed_tx.withColumn("tran_dt", repair_timestamp("date", "time"))


def transaction_rejects(repaired_tx: DataFrame) -> DataFrame:
    """Sales whose time cannot be repaired, with their original date and time text."""
    return repaired_tx.where(F.col("tran_dt").isNull()).drop("tran_dt")


def dated_sales(repaired_tx: DataFrame) -> DataFrame:
    """Sales with a time, under the ids of the log: the rows of ``tx`` for results that need no unique ids.

    The split index keeps the optimizer from moving the filter below the repair, which would run it twice.
    """
    return (repaired_tx.withColumn("_split", F.spark_partition_id())
            .where(F.col("tran_dt").isNotNull() & (F.col("_split") >= 0)).drop("_split"))


def _null_safe_equal(left: list[Column], right: list[Column]) -> Column:
    cond = F.lit(True)
    for a, b in zip(left, right):
        cond = cond & a.eqNullSafe(b)
    return cond


def _mark_first_by_join(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Distinct rows with their number ``_n`` and whether they come first of their id, for ids that hold any share of the rows.

    Identical rows collapse to one row and a count per input partition, so no group of copies is larger than one input split. Each id's first
    row is a ``min(struct)`` aggregate, which combines on every task, joined back on the id, where adaptive execution splits a skewed key.
    """
    tuples = rows.groupBy(key, *order, F.spark_partition_id().alias("_split")).agg(F.count(F.lit(1)).alias("_n"))
    firsts = tuples.groupBy(key).agg(F.min(F.struct(*order, "_split")).alias("_first"))
    marked = tuples.alias("t").join(firsts.alias("f"), F.col(f"t.{key}").eqNullSafe(F.col(f"f.{key}")))
    is_first = _null_safe_equal([F.col(f"t.{c}") for c in [*order, "_split"]], [F.col(f"f._first.{c}") for c in [*order, "_split"]])
    return marked.select(*[F.col(f"t.{c}") for c in [key, *order, "_split", "_n"]], is_first.alias("_is_first"))


def _mark_first(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``rows`` with ``_n``, the copies that a row stands for, and ``_is_first``, true for one row of each id.

    Rows are counted per hash value of their id. Only ids whose hash value holds more than ``CROWDED_ROWS`` rows take the way
    that bears any number of rows per id; all others meet in one task per id, so that each sale is moved once.
    """
    value = F.pmod(F.xxhash64(key), F.lit(HASH_VALUES)).alias("_value")
    rows = rows.select(key, *order, value)
    crowded = F.broadcast(rows.groupBy("_value").count().where(F.col("count") > CROWDED_ROWS).select("_value"))
    of_id = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    few = (rows.join(crowded, "_value", "left_anti")
           .select(key, *order, F.lit(0).alias("_split"), F.lit(1).cast("long").alias("_n"), (F.row_number().over(of_id) == 1).alias("_is_first")))
    return few.unionByName(_mark_first_by_join(rows.join(crowded, "_value", "left_semi"), key, order))


def rekey_duplicates(repaired_tx: DataFrame, key: str = "transaction_id",
                     order: list[str] = REKEY_ORDER, taken: DataFrame | None = None, stored: bool = False) -> DataFrame:
    """Give every sale a unique id without dropping a row.

    Rows sharing an id (NULL ids form one group) are ordered by ``order``,
    NULLs first; the first keeps the id. All other rows, ordered by old id
    and then the same order, get ``max(id) + 1, + 2, ...``.

    ``taken`` (optional) holds ids already in use, such as a published fact
    table: rows carrying one of them are all re-keyed, and new ids start
    above its maximum too, so published ids never change.

    ``stored`` says that ``repaired_tx`` is read from files that hold the repaired
    times; otherwise its sales are written once to the checkpoint folder, since
    they are read more than once.

    The first sale of each id is marked by :func:`_mark_first`. The marked rows are
    written once to the checkpoint folder; surplus copies are expanded and
    numbered in global order by :func:`number_in_order`.
    """
    rows = (dated_sales(repaired_tx) if not stored else repaired_tx.where(F.col("tran_dt").isNotNull())).select(key, *order)
    marked = _mark_first(rows if stored else store(rows), key, order)
    taken_max = None
    if taken is not None:
        used = taken.select(F.col(key).alias("_used"), F.lit(True).alias("_is_used")).distinct()
        marked = (marked.join(used, F.col(key).eqNullSafe(F.col("_used")), "left")
                  .withColumn("_is_first", F.col("_is_first") & F.col("_is_used").isNull()).drop("_used", "_is_used"))
        taken_max = taken.agg(F.max(key).alias("_taken_max"))
    # Written once: four later steps read the marks.
    marked = store(marked.withColumn("_keep", F.col("_is_first").cast("long")).drop("_is_first"))

    keepers = marked.where(F.col("_keep") == 1).select(key, *order)
    max_id = marked.agg(F.max(key).alias("_max_id"))
    if taken_max is not None:
        max_id = max_id.crossJoin(taken_max).select(F.greatest("_max_id", "_taken_max").alias("_max_id"))

    surplus = (marked.where(F.col("_n") > F.col("_keep"))
               .select(key, *order, "_split",
                       F.explode(F.sequence(F.lit(1), F.col("_n") - F.col("_keep"))).alias("_copy")))
    sort_keys = [F.col(c).asc_nulls_first() for c in [key, *order]] + [F.col("_split"), F.col("_copy")]
    numbered = number_in_order(surplus, sort_keys, "_number")
    renumbered = (numbered.crossJoin(F.broadcast(max_id))
                  .select((F.coalesce(F.col("_max_id"), F.lit(0)) + F.col("_number")).alias(key), *order))
    return keepers.unionByName(renumbered).select(*TX_BASE_COLUMNS)


def add_calendar_keys(rekeyed_tx: DataFrame, ts: str = "tran_dt") -> DataFrame:
    """Add year, quarter, month, week of month, day and three-hour slot: the fact table ``tx``."""
    return rekeyed_tx.withColumns(calendar_columns(ts))


def clean_customers(raw_customer: DataFrame) -> DataFrame:
    """Domain columns of the customer snapshot, the e-mail reduced to its mail domain.

    The domain is the text after the last ``@``; an address with no ``@``
    gives the empty string and NULL stays NULL.
    """
    email = F.col("email")
    domain = (F.when(email.isNull(), F.lit(None).cast("string"))
              .when(F.instr(email, "@") > 0, F.substring_index(email, "@", -1))
              .otherwise(F.lit("")))
    return raw_customer.select(*[domain.alias(c) if c == "email" else F.col(c) for c in CUSTOMER_COLUMNS])


def clean_stores(raw_store: DataFrame) -> DataFrame:
    """Store id, name and head count, copied unchanged."""
    return raw_store.select(*STORE_COLUMNS)


def audit_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows of a dimension that have no key, for the data owner to fix."""
    return df.where(F.col(key).isNull())


def type_reviews(raw_review: DataFrame) -> DataFrame:
    """Reviews with 64-bit ids and a DECIMAL(3,2) score; invalid text becomes NULL."""
    return raw_review.select(
        parse_id("transaction_id").alias("transaction_id"),
        parse_id("store_id").alias("store_id"),
        parse_decimal("review_score", 3, 2).alias("review_score"),
    )


def reconcile_review_stores(raw_review: DataFrame, tx: DataFrame) -> DataFrame:
    """Typed reviews whose store is the reviewed sale's store when that sale has one.

    Reviews without a typed transaction id cannot match a sale; they skip the
    join so that they do not pile up in the partition of the NULL key.
    """
    typed = type_reviews(raw_review)
    sale_store = (tx.where(F.col("transaction_id").isNotNull() & F.col("store_id").isNotNull())
                  .select("transaction_id", F.col("store_id").alias("_sale_store")))
    with_id = typed.where(F.col("transaction_id").isNotNull())
    matched = with_id.join(sale_store, "transaction_id", "left").select(
        "transaction_id",
        F.coalesce("_sale_store", "store_id").alias("store_id"),
        "review_score",
    )
    return matched.unionByName(typed.where(F.col("transaction_id").isNull()))


def impute_review_scores(reviews: DataFrame) -> DataFrame:
    """Replace NULL scores by the mean of all scores, rounded half up to two places."""
    mean = reviews.agg(mean_half_up(F.sum("review_score"), F.count("review_score"), 2, 3).alias("_mean"))
    return (reviews.crossJoin(F.broadcast(mean))
            .select("transaction_id", "store_id",
                    F.coalesce("review_score", "_mean").cast("decimal(3,2)").alias("review_score")))


def clean_transactions(raw_tx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fact table ``tx`` and the rejects table from raw transactions."""
    repaired = repair_timestamps(type_transactions(raw_tx))
    return add_calendar_keys(rekey_duplicates(repaired)), transaction_rejects(repaired)
