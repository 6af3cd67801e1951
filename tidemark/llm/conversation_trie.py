"""The trie of conversations: which beginnings they share, and what text that
would save.

A node is a sequence of turns with which at least one conversation begins.
Identical conversations are collapsed into one path with a weight, named after
the smallest of them. A node belongs to the smallest path through it, so each
path owns the nodes from some depth on: every node is told by its owner and
its depth, and sums over subtrees are sums over paths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import saved

KEY = ["key", "key2"]
#: Ids of conversations are written to text in groups of up to 2 to this power.
ID_BITS = 12
NOTHING = hashlib.sha256().hexdigest()


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every node that each conversation passes, from the root at depth 0 on.
    128 bits in `KEY` stand for all turns up to there."""
    kind = turns.schema["turn"].dataType
    said = turns.select("conv_id", F.lit(1).alias("said"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    start = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("said"), F.lit(None).cast(kind).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    order = Window.partitionBy("conv_id").orderBy("said", F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = said.union(start).where("conv_id IS NOT NULL").withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
    place = F.when(F.col("said") == 1, F.col("depth")).otherwise(0)
    return steps.select(
        "conv_id", "depth", F.octet_length("text").cast("long").alias("size"),
        F.bit_xor(F.xxhash64(place, "role", "text")).over(so_far).alias("key"),
        F.bit_xor(F.xxhash64(F.lit("second"), place, "role", "text")).over(so_far).alias("key2"),
        F.sum(F.octet_length("text").cast("long")).over(so_far).alias("so_far"),
        F.lead("depth").over(order).isNull().alias("last"))


def _checksums(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the checksum of their ids. Rows
    hold many ids each and are read one by one, so a node may have any number."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for key, parts in groupby(rows, lambda row: (row["key"], row["key2"])):
            found, comma = hashlib.sha256(), ""
            for part in parts:
                found.update((comma + part["ids"]).encode())
                comma = ","
            yield pa.RecordBatch.from_arrays([pa.array([value]) for value in (*key, found.hexdigest())], [*KEY, "ends_sha256"])

    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    parts = ends.groupBy(*KEY, F.shiftright("conv_id", ID_BITS).alias("part")).agg(ids.alias("ids"))
    return parts.repartition(*KEY).sortWithinPartitions(*KEY, "part").mapInArrow(digest, "key long, key2 long, ends_sha256 string")


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of `turns` (`conv_id, turn, role,
    text`). `conversations` may name more of them (`conv_id`), without turns.

    Turns are ordered by `turn`, null first, then by role and text; each row is
    a turn, repeated ones too. Null roles and texts are empty; rows without
    `conv_id` are left out. Without conversations there are no nodes.

    `conv_id` is the smallest conversation that begins with the node's turns
    and `n_convs` their number, `parent_conv_id` is that of the node above.
    `n_children` counts the nodes right below, `n_leaves` the ends of branches
    from here on. `saved_tokens` is the size in bytes of all texts from this
    node's last one on that need not be stored again. `ends_sha256` is the
    checksum of the ids of conversations that end here, ascending and
    comma-joined.
    """
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    steps = saved(_steps(turns, named), "turns")
    ends = steps.where("last")

    # Identical conversations become one path; `left` is the size of its texts from a node on.
    weights = ends.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.max("so_far").alias("total")).drop(*KEY)
    paths = saved(steps.join(weights, "conv_id").select("conv_id", "depth", *KEY, "last", "n", (F.col("total") - F.col("so_far") + F.col("size")).alias("left")), "paths")
    leaves = paths.where("last").join(paths.where("NOT last").select(*KEY).distinct(), KEY, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owners = paths.groupBy(*KEY).agg(F.min(F.struct("conv_id", "depth", "left")).alias("first"))
    owned = owners.groupBy("first.conv_id").agg(F.min(F.struct("first.depth", "first.left")).alias("own"))
    paths = saved(paths.join(leaves, "conv_id", "left").join(owned, "conv_id", "left").select(
        "*", F.col("own.depth").alias("since"), F.coalesce("own.left", F.lit(0)).alias("own_left")).drop("own"), "weighted-paths")

    stored = F.when(F.col("depth") >= F.col("since"), F.col("left")).otherwise(F.col("own_left"))
    owner = F.min(F.struct("conv_id", "depth", "since", "last"))
    nodes = saved(paths.groupBy(*KEY).agg(
        owner.alias("owner"), F.sum("n").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.sum(F.col("n") * F.col("left") - stored).alias("saved_tokens"),
        F.count(F.when(F.col("depth") == F.col("since") - 1, 1)).alias("branches"), F.max("last").alias("ends")), "nodes")

    # Where each path leaves an older one.
    above = (paths.where("depth = since - 1").select(*KEY, F.col("conv_id").alias("branch"))
             .join(nodes.select(*KEY, F.col("owner.conv_id").alias("above")), KEY).drop(*KEY))
    branched = F.col("owner.depth") == F.col("owner.since")
    return (nodes.join(above, F.col("owner.conv_id") == F.col("branch"), "left").join(_checksums(ends), KEY, "left").select(
        "owner.conv_id", "owner.depth", F.when(branched, F.col("above")).otherwise(F.col("owner.conv_id")).alias("parent_conv_id"), "n_convs",
        (F.col("branches") + (~F.col("owner.last")).cast("long")).alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256")))
