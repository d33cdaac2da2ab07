"""Mixing sources to target weights with a budget that flows down a tree.

The tree's levels are columns, such as domain, language and source. A node's
budget is shared among its children by weight. No child gets more than its
subtree can supply (its tokens times the allowed epochs); what it cannot use
goes to its siblings first, and only when all of them are full does the
shortage reach the parent's own siblings. The whole split is one window per
level over a table with a row per node.

Each leaf then takes whole epochs of its documents and, for the rest of its
budget, a prefix of one more epoch in a seeded order. That order is cut into
cells by its leading bits, so only the documents of the one cell in which
the budget runs out are ever sorted: a source with a third of all documents
costs no more than the others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import checkpoint_dir

# Documents per cell of the seeded order, on average.
_CELL_DOCS = 512


def estimated_tokens(text: str = "text") -> Column:
    """Tokens of a text, at four bytes of UTF-8 each; 0 for a null text."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def _weight(level: str, column: Column, weights: dict[str, dict[str, float]]) -> Column:
    """The weight given to a value of ``level``; 1 where none is given."""
    given = weights.get(level) or {}
    if not given:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in given.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(F.element_at(table, column), F.lit(1.0))


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` over ``nodes`` by ``weight``, up to each node's ``capacity``.

    All nodes that are not full get the same amount per unit of weight. With nodes in
    the order in which they fill up, that rate is the largest of
    (budget - capacity of the nodes before) / (weight from here on).
    """
    filling = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = F.coalesce(F.sum("capacity").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    rated = nodes.where("weight > 0").withColumn("rate", (F.col("budget") - before) / onward)
    rate = F.max("rate").over(Window.partitionBy(*parent))
    return rated.withColumn("budget", F.least("capacity", F.col("weight") * rate)).drop("rate")


def _stored(leaves: DataFrame) -> DataFrame:
    """A table with a row per leaf, written as files: Spark then knows its size and need not shuffle the documents to join it."""
    path = f"{checkpoint_dir(leaves.sparkSession)}/mix-{uuid.uuid4().hex}"
    leaves.write.parquet(path)
    return leaves.sparkSession.read.schema(leaves.schema).parquet(path)


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
                 budget: float, max_epochs: int) -> DataFrame:
    """Add ``budget`` (tokens) to ``leaves``: one row per leaf with the level columns and ``tokens``.

    Leaves below a weight of 0 are left out first, so that no node is given budget for tokens it may not use.
    """
    for level in levels:
        leaves = leaves.where(_weight(level, F.col(level), weights) > 0)
    shares = leaves.groupBy().agg(F.least(F.lit(float(budget)), F.sum("tokens") * float(max_epochs)).alias("budget"))
    shares = shares.withColumn("root", F.lit(0))
    above: list[str] = ["root"]
    for depth, level in enumerate(levels):
        path = levels[:depth + 1]
        nodes = (leaves.groupBy(*path).agg((F.sum("tokens") * float(max_epochs)).alias("capacity"))
                 .withColumns({"root": F.lit(0), "node": F.col(level), "weight": _weight(level, F.col(level), weights)}))
        shares = _share_out(nodes.join(shares, above), above).select("root", *path, "budget")
        above = ["root", *path]
    return leaves.join(shares.drop("root"), levels)


def mix_sources(docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float,
                max_epochs: int = 4, seed: int = 0, tokens: Column | None = None) -> DataFrame:
    """The documents of one training mix, one row per document and epoch.

    ``weights`` maps a level to the weights of its values; values not named
    weigh 1 and a weight of 0 leaves a subtree out. ``budget`` is in tokens, as
    counted by ``tokens`` (by default a quarter of the text's bytes). A leaf's
    last document may run over its budget. Returns the columns of ``docs`` and
    ``mix_epoch`` (from 1) and ``mix_tokens``, which replace columns of these names, as in an earlier mix.

    A null level value counts as the empty string. Texts without tokens cost
    nothing and are taken where the order reaches them. Repeated rows are
    separate rows. A budget above what ``max_epochs`` can supply gives every
    document that many times; an empty table gives no rows.
    """
    keys = [f"_level{i}" for i in range(len(levels))]
    named = dict(zip(levels, keys, strict=True))
    rows = docs.withColumns({k: F.coalesce(F.col(name).cast("string"), F.lit("")) for name, k in named.items()})
    rows = rows.withColumn("mix_tokens", estimated_tokens() if tokens is None else tokens)

    leaves = rows.groupBy(*keys).agg(F.sum("mix_tokens").alias("tokens"), F.count(F.lit(1)).alias("docs"))
    leaves = leaves.where("tokens > 0")
    planned = leaf_budgets(leaves, keys, {named[k]: v for k, v in weights.items()}, budget, max_epochs)
    epochs = F.least(F.floor(F.col("budget") / F.col("tokens") + 1e-9), F.lit(max_epochs))
    planned = _stored(planned.select(
        *keys, epochs.cast("int").alias("_epochs"),
        F.greatest(F.lit(0.0), F.col("budget") - epochs * F.col("tokens")).alias("_rest"),
        F.greatest(F.lit(1), F.ceil(F.log2(F.col("docs") / _CELL_DOCS))).cast("int").alias("_bits")))

    order = F.xxhash64(F.lit(seed), F.col("_epochs") + 1, F.col("doc_id"))
    placed = rows.join(planned, keys).withColumn("_order", order)
    placed = placed.withColumn("_cell", F.expr("shiftrightunsigned(_order, 64 - _bits)"))
    cells = placed.groupBy(*keys, "_rest", "_cell").agg(F.sum("mix_tokens").alias("size"))
    before = F.sum("size").over(Window.partitionBy(*keys).orderBy("_cell")) - F.col("size")
    last = (cells.withColumn("before", before).where("before < _rest").groupBy(*keys)
            .agg(F.max(F.struct("_cell", "before")).alias("_last")))
    last = _stored(last)

    placed = placed.join(last, keys, "left")
    at_edge = F.coalesce(F.col("_cell") == F.col("_last._cell"), F.lit(False))
    inside = F.coalesce(F.col("_cell") < F.col("_last._cell"), F.lit(False))
    edge = placed.where(at_edge)
    within = Window.partitionBy(*keys).orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    used = F.col("_last.before") + F.coalesce(F.sum("mix_tokens").over(within), F.lit(0))
    chosen = placed.where(~at_edge).withColumn("_more", inside).unionByName(
        edge.withColumn("_more", used < F.col("_rest")))
    taken = F.col("_epochs") + F.col("_more").cast("int")
    return (chosen.where(taken > 0).withColumn("mix_epoch", F.explode(F.sequence(F.lit(1), taken)))
            .select(*[c for c in docs.columns if c not in ("mix_epoch", "mix_tokens")], "mix_epoch", "mix_tokens"))
