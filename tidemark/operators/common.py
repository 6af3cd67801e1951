"""Small helpers shared by operators: rounding and ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root

def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, computed now and kept in the shared work folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column],
                    k: Column | int, rank_col: str = "rank") -> DataFrame:
    """Keep the best ``k`` rows per group with a ``rank`` from 1.

    ``row_number`` with a ``<=`` filter lets Spark plan a per-partition
    group limit before the shuffle, so only k rows per group travel.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    limit = F.lit(k) if isinstance(k, int) else k
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= limit))


def round_half_away(value: Column, places: int = 2) -> Column:
    """Round a decimal half away from zero and return it as double."""
    return F.round(value, places).cast("double")


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows from 1 in ``order`` without moving them to one task.

    The rows are range-partitioned and sorted, tagged with an id that holds
    the partition number in its upper bits, and checkpointed so that ids and
    partitions stay fixed. Per-partition counts (one number per partition)
    give each partition's offset.
    """
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted(tagged.groupBy(part.alias("p")).count().collect())
    offset, offsets = 0, []
    for row in counts:
        offsets.append((row["p"], offset))
        offset += row["count"]
    spark = df.sparkSession
    offset_df = F.broadcast(spark.createDataFrame(offsets, "p long, offset long"))
    local = F.col("_mid") - F.shiftleft(F.col("p"), 33)
    return (tagged.withColumn("p", part).join(offset_df, "p")
                  .withColumn(rank_col, (F.col("offset") + local + 1).cast("int"))
                  .drop("_mid", "p", "offset"))


def max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
               partitions: int | None = None) -> DataFrame:
    """Add the largest ``value_col`` over all rows with a smaller
    ``order_col`` (NULL for the first row), without a single-task window.

    Rows are range-partitioned on ``order_col``; each partition computes a
    running max locally and the maxima of earlier partitions (one value per
    partition) are joined back as a broadcast prefix.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = (df.repartitionByRange(n, order_col).sortWithinPartitions(order_col)
                .withColumn("_part", F.spark_partition_id())
                .checkpoint(eager=True))
    w_local = (Window.partitionBy("_part").orderBy(order_col)
                     .rowsBetween(Window.unboundedPreceding, -1))
    part_max = ranged.groupBy("_part").agg(F.max(value_col).alias("_pmax"))
    w_prev = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    prefix = F.broadcast(part_max.withColumn("_prev", F.max("_pmax").over(w_prev))
                                 .select("_part", "_prev"))
    local = F.max(value_col).over(w_local)
    return (ranged.join(prefix, "_part")
                  .withColumn(out_col, F.greatest(local, F.col("_prev")))
                  .drop("_part", "_prev"))
