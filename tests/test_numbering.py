"""Global numbering: the distributed path gives the same numbers as one ordered window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators import cleaning_sql, numbering
from basketry.plans import queries as q
from tests.compare import assert_same_rows
from tests.conftest import data_dir, run_duckdb


def test_distributed_numbering_matches_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    order = [F.col("g").desc(), F.col("k")]
    spread = numbering.number_in_order(df.repartition(7), order, "n")
    single = df.withColumn("n", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert sorted(spread.collect()) == sorted(single.collect())
    assert spread.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, 5000, 5000)


def test_rekey_numbers_on_odd_rows(spark):
    source = data_dir("odd")
    assert_same_rows(q.rekey_duplicates(spark, source), run_duckdb(cleaning_sql.REKEY_DUPLICATES_SQL, source))
