"""Sharding by a hierarchical weighted hash tree.

Shards sit in racks and racks in regions. A row descends the tree: at each
level every node makes a hash draw from the row's key, scaled by the node's
weight (the summed weight of its shards), and the best draw wins. Shares
follow the weights, nothing is stored, and any task finds a row's shard alone.
Changing a weight changes only that node's draws, so rows move only between
the subtrees whose weights change.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

# Rows of a shard are numbered in this many independent pieces.
PIECES = 1024


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(n_shards: int, shards_per_rack: int = 5, racks_per_region: int = 2) -> list[Shard]:
    """Equal shards 0 to ``n_shards - 1``, filling racks and regions in order."""
    return [Shard(s // (shards_per_rack * racks_per_region), s // shards_per_rack, s) for s in range(n_shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard in a region of its own, so that growing
    moves rows to the new shard only."""
    return [*tree, Shard(*(1 + max(s[i] for s in tree) for i in range(3)), weight)]


def _draws(keys: list[Column], level: int, weights: dict[int, float]) -> Column:
    """The node that wins the draw at one level."""

    def draw(node: int, weight: float) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(F.lit(level), F.lit(node), *keys), 11) + F.lit(0.5)) / F.lit(2.0**53)
        return F.struct((-F.ln(even) / F.lit(weight)).alias("draw"), F.lit(node).alias("node"))

    nodes = [draw(n, w) for n, w in sorted(weights.items())]
    return (nodes[0] if len(nodes) == 1 else F.least(*nodes))["node"]


def shard_of(keys: list[Column], tree: list[Shard]) -> Column:
    """The shard of a row with these key columns. Null keys are keys like others."""
    regions: dict[int, float] = defaultdict(float)
    racks: dict[int, dict[int, float]] = defaultdict(lambda: defaultdict(float))
    shards: dict[tuple[int, int], dict[int, float]] = defaultdict(dict)
    for s in tree:
        if s.weight > 0:
            regions[s.region] += s.weight
            racks[s.region][s.rack] += s.weight
            shards[s.region, s.rack][s.shard] = s.weight

    def descend(choice: Column, below: dict[int, Column]) -> Column:
        out = F
        for node, column in below.items():
            out = out.when(choice == node, column)
        return out

    in_region = {r: descend(_draws(keys, 2, racks[r]), {k: _draws(keys, 3, shards[r, k]) for k in racks[r]})
                 for r in racks}
    return descend(_draws(keys, 1, regions), in_region)


def stored_order() -> tuple[Column, Column]:
    """Order of the rows in a table that was written sorted and is read from
    its Parquet files: the file, by the number of the task that wrote it, and
    the row within it."""
    name = F.col("_metadata.file_name")
    task = F.regexp_extract(name, r"^part-(\d+)", 1).cast("long")
    return F.struct(task.alias("task"), name.alias("name")), F.col("_metadata.row_index")


def shard_documents(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None,
                    order: tuple[Column, Column] | None = None) -> DataFrame:
    """Place every row of ``docs`` by its ``doc_id``.

    Adds ``shard``, ``slot`` (position within the shard, from 0 without gaps)
    and, if a ``grown`` tree is given, ``grown_shard``; columns of these names
    in the input are replaced. ``docs`` needs only ``doc_id``. Rows
    with equal ids, or without id, share a shard. An empty table gives no rows.

    With ``order``, slots follow it within each shard: first by its first
    column, whose every value should hold no more rows than a task can sort,
    then by its second. Without, identical rows take neighbouring slots and
    the order means nothing.
    """
    key = [F.col("doc_id")]
    added = ["shard", "slot", "grown_shard"] if grown else ["shard", "slot"]
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    kept = F.struct(*columns).alias("row")
    piece, place = order or (F.pmod(F.xxhash64(*columns), F.lit(PIECES)).cast("int"), F.col("doc_id"))
    piece = piece.alias("piece")
    rows = docs.select(kept, place.alias("place"), shard_of(key, tree).alias("shard"), piece)

    # Numbers start where the shard's earlier pieces end.
    sizes = docs.select(shard_of(key, tree).alias("shard"), piece).groupBy("shard", "piece").count()
    before = W.Window.partitionBy("shard").orderBy("piece").rowsBetween(W.Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    within = F.row_number().over(W.Window.partitionBy("shard", "piece").orderBy("place"))
    out = rows.withColumn("number", within).join(offsets, ["shard", "piece"])
    columns = ["row.*", "shard", (F.col("offset") + F.col("number") - 1).alias("slot")]
    if grown:
        columns.append(shard_of([F.col("row.doc_id")], grown).alias("grown_shard"))
    return out.select(*columns)
