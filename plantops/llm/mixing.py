"""Mixes sources to target weights by entropy balancing.

Each document gets a rate, the number of times the mix should take it. Among all
rates that give every constrained group its target number of words, those are
chosen that stay closest to taking each word once (in relative entropy). They have
the form exp(sum of one multiplier per constraint). The multipliers minimise a
convex dual, which Newton steps solve: each step sums the mix's words by group in
Spark and moves the group's multiplier by the gap over the slope, both taken of the
logarithm of the words, in which the dual's condition is nearly straight.

Rates then become whole copies. Documents are dealt into parts of limited size;
within a part, from the longest to the shortest, each takes the number of copies
next to its rate that best makes up for what the ones before it left over. So a
part misses its words by about half its shortest document.

Odd input: a null text has no words; documents without a source are a source of
their own. Repeated rows are mixed like different documents. An empty table gives
an empty mix; a source without words has the target 0.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from plantops.llm.scratch import drop, store
from plantops.llm.sqltext import words

PART_ROWS = 5000
TOLERANCE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple = (3, 1, 2), budget: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, source_size, target``: ``budget`` times all words, shared by weight.

    ``sizes`` has ``source, size``. Sources take ``weights`` in turn, by code point
    and null last. No target exceeds ``most`` times its source; what is above goes to
    the others by weight. Sources fill up in the order of their limit over their
    weight, so one pass in that order finds who is full.
    """
    every = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("_weight", F.get(F.array(*map(F.lit, weights)), turn).cast("double"))
               .withColumn("_limit", F.col("source_size") * most)
               .withColumn("_fills", F.col("_limit") / F.col("_weight")))
    filling = Window.orderBy("_fills", F.col("source").asc_nulls_last())
    before, on = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * budget - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    sources = sources.withColumn("_level", left / F.sum("_weight").over(on))
    open_from = F.when(F.col("_fills") > F.col("_level"), F.col("_fills"))
    level = F.min_by("_level", open_from).over(every)
    return sources.withColumn("_final", level).select("source", "source_size", F.least(
        "_limit", F.coalesce(F.col("_final") * F.col("_weight"), F.col("_limit"))).alias("target"))


def balance(cells: DataFrame, targets: dict[str, DataFrame], most: float = 2.0, rounds: int = 40) -> DataFrame:
    """``cells`` with ``rate``, so that the words of each constrained group meet its target.

    ``cells`` has ``size``, the words of all documents alike in the columns that
    ``targets`` names; ``targets`` gives for each of these columns a table of its
    values and their ``target``. Targets that contradict each other end as near as
    ``rounds`` steps bring them.
    """
    rate = F.least(F.lit(most), F.exp("_tilt"))
    state = store(cells.withColumns({"_tilt": F.lit(0.0), "_off": F.lit(0.0)}), "mix-cells")
    for _ in range(rounds):
        worst = 0.0
        for column, wanted in targets.items():
            sums = state.groupBy(column).agg(
                F.sum(F.col("size") * rate).alias("_taken"),
                F.sum(F.when(F.exp("_tilt") < most, F.col("size") * rate)).alias("_slope"))
            gap = F.col("target") - F.col("_taken")
            newton = F.log(F.col("target") / F.col("_taken")) * F.col("_taken") / F.col("_slope")
            step = (F.when(F.col("target") <= 0, F.lit(float("-inf")))
                    .when(F.col("_slope") > 0, F.greatest(F.lit(-20.0), F.least(F.lit(20.0), newton)))
                    .otherwise(F.when(gap < -TOLERANCE * F.col("target"), F.lit(-0.5)).otherwise(0.0)))
            steps = sums.join(wanted.withColumnRenamed(column, "_value"), F.col(column).eqNullSafe(F.col("_value"))).select(
                "_value", step.alias("_step"), (F.abs(gap) / F.greatest("target", F.lit(1.0))).alias("_miss"))
            moved = state.join(steps, F.col(column).eqNullSafe(F.col("_value"))).select(
                *cells.columns, (F.col("_tilt") + F.col("_step")).alias("_tilt"), F.col("_miss").alias("_off"))
            moved = store(moved, "mix-cells")
            drop(state)
            state = moved
            worst = max(worst, state.agg(F.max("_off")).first()[0] or 0.0)
        if worst <= TOLERANCE:
            break
    return state.select(*cells.columns, rate.alias("rate"))


def _whole_copies(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "doc_id", "_text"], ascending=[False, True, True], kind="stable")
    copies, over = [], 0.0
    for size, rate in zip(rows["size"], rows["rate"]):
        wanted = over + rate * size
        least, most = np.floor(rate + 1e-6), np.ceil(rate - 1e-6)
        taken = min(max(round(wanted / size), least), most) if size else least
        over = wanted - taken * size
        copies.append(int(taken))
    return rows.assign(copies=copies)


def mix(rows: DataFrame, targets: dict[str, DataFrame], most: float = 2.0) -> DataFrame:
    """``rows`` with ``rate`` and ``copies``.

    ``rows`` has ``doc_id, size``, a hash ``_text`` of the text and the columns that
    ``targets`` names.
    """
    columns = list(targets)
    cells = rows.groupBy(*columns).agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("_rows"))
    rates = balance(cells, targets, most).withColumn("_parts", F.ceil(F.col("_rows") / PART_ROWS).cast("int"))
    rates = rates.select(*[F.col(c).alias(f"_of_{c}") for c in columns], "rate", "_parts")
    alike = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in columns]
    part = F.pmod(F.xxhash64("doc_id", "_text"), F.col("_parts")).alias("_part")
    dealt = rows.join(rates, alike).select(*rows.columns, "rate", part)
    schema = dealt.withColumn("copies", F.lit(0)).schema
    return dealt.groupBy(*columns, "_part").applyInPandas(_whole_copies, schema).drop("_part")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, _text`` of every row: its words and a hash of its text."""
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"),
                       F.xxhash64(F.coalesce("text", F.lit(""))).alias("_text"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as the mix takes it.

    Rows that repeat an id and its text share their copies.
    """
    sizes = store(document_sizes(docs), "mix-sizes")
    taken = (mix(sizes, {"source": source_targets(sizes).select("source", "target")})
             .groupBy("doc_id", "_text").agg(F.sum("copies").alias("_copies")).where("_copies > 0"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")
    rows = (docs.select(F.col("doc_id").alias("_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("_hash"), row)
            .dropDuplicates(["_id", "_hash"]))
    same = F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("_text"))
    return rows.join(taken, same).select("_row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("_row.*")
