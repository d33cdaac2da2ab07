"""Preference data from pairs of conversations.

A chosen and a rejected conversation usually open with the same turns. Those
turns are rendered once, as the prompt; what follows is rendered twice, as the
two completions. Text that a model should not be trained on -- the turns of
anyone but the assistant -- is masked by character spans.

The common prefix ends at the first position at which the two sides differ,
so it is a minimum over joined turns and never compares whole conversations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def render_turn(role: Column, text: Column) -> Column:
    """One turn as text: a header line with the role, the text, and an end marker."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"), text, F.lit("<|end|>\n"))


def _sides(turns: DataFrame) -> DataFrame:
    """Turns of either side, numbered from 0 without gaps; nulls made plain."""
    clean = turns.select(
        "pair_id", "side", F.col("turn"), F.coalesce("role", F.lit("user")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).where("pair_id is not null")
    order = Window.partitionBy("pair_id", "side").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return clean.withColumn("position", F.row_number().over(order) - 1)


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair: ``prompt``, ``chosen``, ``rejected`` and the spans to train on.

    ``turns`` has ``pair_id``, ``side`` (``chosen`` or ``rejected``), ``turn``, ``role``
    and ``text``. ``chosen_spans`` and ``rejected_spans`` list ``start`` and ``end``
    (characters within the completion) of assistant texts with their end
    marker; everything else is masked. ``prompt_turns`` is the length of the
    common prefix.

    A null role counts as the user's and a null text as empty. Turns with the same
    number are taken in order of role and text. Identical sides give
    empty completions, and a missing side an empty prompt and completion.
    Rows without ``pair_id`` are left out; an empty table gives no rows.
    """
    rows = _sides(turns)
    both = rows.groupBy("pair_id", "position").agg(
        F.count(F.lit(1)).alias("sides"), F.min(F.struct("role", "text")).alias("low"),
        F.max(F.struct("role", "text")).alias("high"))
    differs = (F.col("sides") < 2) | (F.col("low") != F.col("high"))
    prefix = both.groupBy("pair_id").agg(
        F.coalesce(F.min(F.when(differs, F.col("position"))), F.count(F.lit(1)).cast("int")).alias("prompt_turns"))

    parts = rows.join(prefix, "pair_id")
    parts = parts.where("position >= prompt_turns or side = 'chosen'")
    parts = parts.withColumns({
        "part": F.when(F.col("position") < F.col("prompt_turns"), "prompt").otherwise(F.col("side")),
        "rendered": render_turn(F.col("role"), F.col("text"))})
    earlier = Window.partitionBy("pair_id", "part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("rendered")).over(earlier), F.lit(0))
    body = start + F.length("role") + 5
    span = F.when((F.col("role") == "assistant") & (F.col("part") != "prompt"),
                  F.struct(body.alias("start"), (start + F.length("rendered") - 1).alias("end")))
    parts = parts.withColumn("span", span)

    def text_of(part: str) -> Column:
        found = F.sort_array(F.collect_list(F.when(F.col("part") == part, F.struct("position", "rendered"))))
        return F.array_join(F.transform(found, lambda x: x["rendered"]), "").alias(part)

    def spans_of(part: str) -> Column:
        return F.sort_array(F.collect_list(F.when(F.col("part") == part, F.col("span")))).alias(f"{part}_spans")

    return parts.groupBy("pair_id", "prompt_turns").agg(
        text_of("prompt"), text_of("chosen"), text_of("rejected"), spans_of("chosen"), spans_of("rejected"))
