"""Mixing sources to target weights along a training curriculum.

Each source has a weight that changes linearly over training. Its integral is
the source's share of all words. A source supplies its documents in a fixed
random order, again from the start when it runs out. The cumulative demand
curve of the source, inverted, gives each document's moment in training, and
sorting by that moment gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from campusflow.llm.storage import stored

# (weight at the start, weight at the end) of training, by the source's rank
# in name order and repeating. The means are 5, 2 and 1: the heavy sources fade
# out while the light ones grow.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
MAX_PASSES = 3  # a document is used at most this often
# Each source's running word count is taken in this many independent pieces.
PIECES = 1024


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, schedules=SCHEDULES) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source, source_size``. Adds
    ``start_weight, end_weight, target``. Targets share the total size by mean
    weight; none exceeds ``MAX_PASSES`` times its source, and what a small
    source can't give is shared among the others by weight.
    """
    everything = W.Window.partitionBy(F.lit(0))  # one row per source
    rank = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.pmod(rank, F.lit(len(schedules))) + 1
    weighed = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*(F.lit(float(s)) for s, _ in schedules)), turn).alias("start_weight"),
        F.element_at(F.array(*(F.lit(float(e)) for _, e in schedules)), turn).alias("end_weight"),
    ).withColumn("weight", (F.col("start_weight") + F.col("end_weight")) / 2).withColumn(
        "most", F.col("source_size") * MAX_PASSES)
    # Sources that reach their limit first come first. Sharing what earlier
    # sources leave evenly among the rest raises the level as long as limits
    # bind, and lowers it afterwards: the highest level is the right one.
    order = everything.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(W.Window.unboundedPreceding, -1)
    later = order.rowsBetween(0, W.Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(later))
    levels = levels.withColumn("level", F.max("level").over(everything))
    target = F.least(F.col("most").cast("double"), F.col("level") * F.col("weight"))
    return levels.select("source", "source_size", "start_weight", "end_weight", target.alias("target"))


def moment(share: Column, start: Column, end: Column) -> Column:
    """When, from 0 to 1, a source has supplied ``share`` of its target, if its
    weight runs linearly from ``start`` to ``end``."""
    rising = (F.sqrt(start * start + (end * end - start * start) * share) - start) / F.nullif(end - start, F.lit(0.0))
    return F.coalesce(rising, share)


def plan_mixture(docs: DataFrame, carry: list[str] | None = None, schedules=SCHEDULES) -> DataFrame:
    """Decide how often and when each row of ``docs`` is used in training.

    ``docs`` needs ``doc_id, text, source``. Returns ``row`` (a struct of the
    columns in ``carry``, all by default), ``size`` (the text's words),
    ``source_size`` and ``target`` of its source, and ``moments``, one number
    from 0 to 1 for each use, in order. A null source is a source of its own,
    the last. Null and blank texts have size 0 and add nothing. Equal inputs
    give equal plans.
    """
    order = F.xxhash64("doc_id", "text")
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in carry or docs.columns)).alias("row"), F.col("doc_id"),
        word_count(F.col("text")).alias("size"), F.coalesce("source", F.lit("")).alias("name"),
        F.col("source").isNull().alias("unnamed"), order.alias("draw"), F.pmod(order, F.lit(PIECES)).alias("piece"))
    pieces = stored(rows.groupBy("name", "unnamed", "piece").agg(F.sum("size").alias("piece_size")), "source-sizes")
    totals = pieces.groupBy("name", "unnamed").agg(F.sum("piece_size").alias("source_size")).select(
        F.when(~F.col("unnamed"), F.col("name")).alias("source"), "source_size")
    targets = source_targets(totals, schedules).select(
        F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("unnamed"),
        "source_size", "start_weight", "end_weight", "target")
    before = (W.Window.partitionBy("name", "unnamed").orderBy("piece")
              .rowsBetween(W.Window.unboundedPreceding, -1))
    offsets = pieces.withColumn("offset", F.coalesce(F.sum("piece_size").over(before), F.lit(0))).drop("piece_size")
    offsets = stored(offsets.join(targets, ["name", "unnamed"]), "source-plan")

    running = (W.Window.partitionBy("name", "unnamed", "piece").orderBy("draw", "doc_id")
               .rowsBetween(W.Window.unboundedPreceding, 0))
    placed = rows.withColumn("upto", F.sum("size").over(running)).join(offsets, ["name", "unnamed", "piece"])
    # A use counts when the middle of the document lies within the target.
    middle = F.col("offset") + F.col("upto") - F.col("size") / 2
    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1)), lambda p: middle + p * F.col("source_size")),
                    lambda at: at < F.col("target"))
    moments = F.transform(uses, lambda at: moment(at / F.col("target"), F.col("start_weight"), F.col("end_weight")))
    return placed.select("row", "size", "source_size", "target", moments.alias("moments"))


def training_order(plan: DataFrame) -> DataFrame:
    """Documents in the order of training, repeated as planned: the input
    columns of ``plan_mixture``, range-sorted across partitions."""
    uses = plan.select("row", F.explode("moments").alias("moment"))
    order = ["moment", F.col("row.doc_id")]
    return uses.repartitionByRange(*order).sortWithinPartitions(*order).select("row.*")
