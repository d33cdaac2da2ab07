"""Customers registered more than once: accounts that share a card or an e-mail address are one person's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.session import materialize


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` with ``least``, the smallest ``b`` of the same ``a``.

    The smallest is found by an aggregation that starts on every task, so a node with very many edges is no task's burden.
    """
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def connected_groups(edges: DataFrame) -> DataFrame:
    """The smallest member (``group``) of every ``member`` that some edge (``a``, ``b``) joins to a smaller one.

    Each round hangs the larger neighbours of every node, then the smaller ones, on its smallest neighbour. Edges thus turn into
    stars around the smallest members in a number of rounds that grows with the logarithm of the longest chain.
    """
    edges = materialize(edges.select("a", "b").where("a != b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _least_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        smaller = _least_neighbour(larger.where("a != b").distinct())
        hung = smaller.select("a", F.col("least").alias("b")).unionByName(smaller.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = materialize(hung.distinct())
        last, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == last:
            return edges.select(F.col("a").alias("member"), F.col("b").alias("group"))


def match_customers(accounts: DataFrame) -> DataFrame:
    """``person_id`` (the person's smallest id) and ``account_count`` for every distinct ``customer_id``.

    Card numbers compare without spaces, e-mail addresses without outer spaces and in lower case; NULL and empty
    ones link nothing. An account is linked to the smallest id with the same card or address, not to every other one.
    """
    ids = accounts.where(F.col("customer_id").isNotNull())
    keys = F.explode(F.array(F.struct(F.lit("card").alias("kind"), F.replace("credit_no", F.lit(" "), F.lit("")).alias("key")),
                             F.struct(F.lit("email").alias("kind"), F.lower(F.trim("email")).alias("key"))))
    held = ids.select("customer_id", keys.alias("k")).select("customer_id", "k.*").where("key != ''").distinct()
    first = held.groupBy("kind", "key").agg(F.min("customer_id").alias("first"))
    edges = held.join(first, ["kind", "key"]).select(F.col("customer_id").alias("a"), F.col("first").alias("b"))
    groups = connected_groups(edges)
    persons = (ids.select("customer_id").distinct().join(groups, F.col("customer_id") == F.col("member"), "left")
               .select("customer_id", F.coalesce("group", "customer_id").alias("person_id")))
    return persons.join(persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("account_count")), "person_id").select(
        "customer_id", "person_id", "account_count")
