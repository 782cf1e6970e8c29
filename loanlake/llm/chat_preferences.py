"""Preference pairs for training on chosen and rejected conversations.

The turns that both conversations of a pair begin with are the prompt and are rendered once. What
follows is rendered once per side, with the assistant's turns marked for training and all others masked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_TEMPLATE = "<|{role}|>\n{text}<|end|>\n"
TRAINED_ROLE = "assistant"
_KEY = ["pair_id", "turn", "repeat"]


def _turns(side: DataFrame) -> DataFrame:
    """Distinct turns; different texts under one turn number follow each other in text order."""
    rows = side.select("pair_id", "turn", "role", "text").distinct()
    return rows.withColumn("repeat", F.row_number().over(Window.partitionBy("pair_id", "turn").orderBy("role", "text")))


def _rendered(template: str) -> Column:
    """The turn in the template; a missing role or text is rendered as an empty one."""
    head, _, rest = template.partition("{role}")
    middle, _, tail = rest.partition("{text}")
    return F.concat(F.lit(head), F.coalesce("role", F.lit("")), F.lit(middle), F.coalesce("text", F.lit("")), F.lit(tail))


def format_preferences(chosen: DataFrame, rejected: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """Render preference pairs from two tables of turns (``pair_id``, ``turn``, ``role``, ``text``).

    One row per rendered turn: ``pair_id``, ``part`` (prompt, chosen or rejected), ``turn``, ``repeat``,
    ``role``, ``rendered`` and ``trained``. A part's text is its rows in order of ``turn`` and
    ``repeat``. ``trained`` is true for assistant turns of the two completions; everything else is
    masked. Turns are compared one by one, so a very long conversation is never gathered in one place.

    Pairs that never differ have a prompt only, and pairs that differ from the first turn on have no
    prompt. A conversation that is missing on one side, or shorter, has no turns there. Repeated rows
    count once; turns without a ``turn`` number come first.
    """
    left, right = _turns(chosen), _turns(rejected)
    other = right.select(*(F.col(c).alias(f"{c}_2") for c in right.columns))
    matched = left.join(other, [F.col(c).eqNullSafe(F.col(f"{c}_2")) for c in _KEY], "full_outer")
    # A turn that exists on one side only differs, as its repeat number is missing on the other.
    same = [F.col(c).eqNullSafe(F.col(f"{c}_2")) for c in ("repeat", "role", "text")]
    place = F.struct(F.coalesce("turn", "turn_2").alias("turn"), F.coalesce("repeat", "repeat_2").alias("repeat"))
    parting = matched.where(~(same[0] & same[1] & same[2])).groupBy(
        F.coalesce("pair_id", "pair_id_2").alias("pair")).agg(F.min(place).alias("parting"))

    sides = left.withColumn("part", F.lit("chosen")).unionByName(right.withColumn("part", F.lit("rejected")))
    placed = sides.join(parting, F.col("pair_id").eqNullSafe(F.col("pair")), "left")
    shared = F.col("parting").isNull() | (F.struct("turn", "repeat") < F.col("parting"))
    return (placed.withColumn("shared", shared).where(~F.col("shared") | (F.col("part") == "chosen")).select(
        "pair_id", F.when(F.col("shared"), "prompt").otherwise(F.col("part")).alias("part"), "turn", "repeat", "role",
        _rendered(template).alias("rendered"),
        (~F.col("shared") & F.col("role").eqNullSafe(F.lit(TRAINED_ROLE))).alias("trained")))
