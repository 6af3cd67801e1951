"""Dense embeddings: exact and approximate nearest neighbours by cosine,
and k-means cells on unit vectors.

Similarity work runs in blocks: vectors are cut into blocks, each block
pair is scored in one task with a matrix product, and only each vector's
local top-k leaves the task. A window over the union keeps the global top-k.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import top_k_per_group

DIM = 64
#: A task compares about this many vectors with as many others at most; fewer than the least are not worth a task.
MOST_VECTORS = 50_000
LEAST_VECTORS = 1_000
#: Scores held at once.
COMPARED_AT_ONCE = 1 << 22


def valid_vectors(emb: DataFrame, dim: int = DIM) -> DataFrame:
    """Rows whose embedding has ``dim`` non-NULL finite elements and a
    non-zero length, as (vec_id, v array<double>, norm)."""
    v = F.col("embedding").cast("array<double>")
    ok = (v.isNotNull() & (F.size(v) == dim)
          & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x)
                     & (F.abs(x) != F.lit(float("inf")))))
    sq = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x)
    return (emb.where(ok).select("vec_id", v.alias("v"), F.sqrt(sq).alias("norm"))
               .where(F.col("norm") > 0))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _top_pairs(left: pa.Table, right: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of ``right`` for each of ``left``, by cosine, then by
    id. Compares a few rows at a time, so memory does not grow with their product."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(left) and len(right):
        right = right.sort_by("vec_id")
        ids, others = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        vectors, norms, candidates, sizes = _matrix(left["v"]), left["norm"].to_numpy(), _matrix(right["v"]).T, right["norm"].to_numpy()
        k, step = min(k, len(others)), max(1, COMPARED_AT_ONCE // len(others))
        for start in range(0, len(ids), step):
            part = slice(start, start + step)
            scores = vectors[part] @ candidates
            scores /= np.outer(norms[part], sizes)
            scores[ids[part, None] == others] = -np.inf
            least = np.partition(scores, -k, axis=1)[:, -k, None]
            at, other = np.nonzero((scores >= least) & (scores > -np.inf))
            score = scores[at, other]
            order = np.lexsort((-score, at))  # stable, so ids ascend among ties
            at, other, score = at[order], other[order], score[order]
            best = np.arange(len(at)) - np.searchsorted(at, at) < k
            found.append((ids[part][at[best]], others[other[best]], score[best]))
    return pa.table([np.concatenate(column) for column in zip(*found)], ["vec_id", "neighbor_id", "score"])


def _dealt(vectors: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
    """Each vector in one of ``parts``, once for each part of the other side."""
    return (vectors.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))
                   .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))


def _blocked_top_k(left: DataFrame, right: DataFrame, left_parts: int, right_parts: int, k: int) -> DataFrame:
    """Compare the vectors of ``left`` and ``right`` that share a ``cell``. Each
    part of the one side meets each part of the other in a task."""
    key, columns = ["cell", "left", "right"], ["vec_id", "v", "norm"]
    left = _dealt(left, "left", left_parts, "right", right_parts).select(*key, *columns)
    right = _dealt(right, "right", right_parts, "left", left_parts).select(*key, *columns)
    # Fresh column identities on each side: both sides come from one table.
    left, right = (df.select(*[F.col(name).alias(name) for name in df.columns]) for df in (left, right))
    pairs = (left.groupBy(*key).cogroup(right.groupBy(*key))
                 .applyInArrow(lambda a, b: _top_pairs(a, b, k), "vec_id long, neighbor_id long, score double"))
    ranked = top_k_per_group(pairs, ["vec_id"], [F.col("score").desc(), F.col("neighbor_id")], k)
    return ranked.select("vec_id", F.col("rank").cast("int").alias("rank"), "neighbor_id", "score")


def exact_neighbors(vectors: DataFrame, k: int = 10, per_block: int = MOST_VECTORS) -> DataFrame:
    """Every vector's ``k`` most similar other vectors, exactly.

    Vectors are cut into blocks and every block meets every other once, so no
    task holds more than two. Each vector travels twice for each block. So
    there are only as many blocks as keep all cores busy, or as memory asks for.
    """
    n = vectors.count()
    busy = math.ceil(math.sqrt(2 * vectors.sparkSession.sparkContext.defaultParallelism))
    blocks = max(1, -(-n // per_block), min(busy, n // LEAST_VECTORS))
    vectors = vectors.withColumn("cell", F.lit(0))
    return _blocked_top_k(vectors, vectors, blocks, blocks, k)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("u", F.transform("v", lambda x: x / F.col("norm")))


def kmeans_cells(vectors: DataFrame, k: int = 16, seed: int = 7) -> tuple[DataFrame, list]:
    """k-means on unit vectors with Spark ML, run to a fixed point.

    Returns (vec_id, cluster) and the centres. A tolerance of 0 makes the
    loop stop only when no centre moves, so every vector sits with its
    nearest centre and each centre is its members' mean.
    """
    units = unit_vectors(vectors).withColumn("features", array_to_vector("u"))
    steps = 500
    while True:  # a run that used up its steps starts over with more
        model = KMeans(k=k, seed=seed, maxIter=steps, tol=0.0, featuresCol="features",
                       predictionCol="cluster").fit(units)
        if model.summary.numIter < steps:
            break
        steps *= 4
    assigned = model.transform(units).select("vec_id", F.col("cluster").cast("int").alias("cluster"))
    return assigned, [c.tolist() for c in model.clusterCenters()]


def approx_neighbors(vectors: DataFrame, k: int = 10, cells: int = 16, probes: int = 12) -> DataFrame:
    """Approximate top-k by probing each vector's ``probes`` nearest k-means
    cells (an inverted-file search). Scores are exact cosines; recall grows
    with ``probes`` and is measured against ``exact_neighbors``."""
    n = vectors.count()
    cells = max(1, min(cells, n))
    assigned, centers = kmeans_cells(vectors, cells)
    units = unit_vectors(vectors)
    # every vector is compared with the few broadcast centres
    sims = (units.select("vec_id", "u", F.explode(F.array(*[
                F.struct(F.lit(i).alias("cell"), F.array(*[F.lit(float(x)) for x in c]).alias("c"))
                for i, c in enumerate(centers)])).alias("cc"))
                 .select("vec_id", "u", "cc.cell", "cc.c")
                 .select("vec_id", "cell", F.aggregate(F.zip_with("u", "c", lambda a, b: a * b),
                                                       F.lit(0.0), lambda acc, x: acc + x).alias("s")))
    probe = top_k_per_group(sims, ["vec_id"], [F.col("s").desc(), F.col("cell")], min(probes, cells))
    probe_ids = probe.select(F.col("vec_id").alias("qid"), "cell")
    cell_ids = assigned.select(F.col("vec_id").alias("cid"), F.col("cluster").alias("cell"))
    queries = vectors.join(probe_ids, F.col("vec_id") == F.col("qid")).drop("qid")
    cands = vectors.join(cell_ids, F.col("vec_id") == F.col("cid")).drop("cid")
    # A cell is searched by up to all vectors and holds a few times its share of them.
    return _blocked_top_k(queries, cands, -(-n // MOST_VECTORS), -(-4 * n // cells // MOST_VECTORS), k)


def cluster_vectors(vectors: DataFrame, k: int = 16) -> DataFrame:
    assigned, _ = kmeans_cells(vectors, k)
    return assigned
