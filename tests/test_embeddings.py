import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.operators import embeddings as EM
from tidemark.plans import embeddings as jobs


def _valid(spark, d):
    rows = spark.read.parquet(f"{d}/embeddings.parquet").collect()
    out = {}
    for r in rows:
        e = r["embedding"]
        if e is None or len(e) != 64 or any(x is None for x in e):
            continue
        v = np.array(e, dtype=float)
        if not np.all(np.isfinite(v)) or np.linalg.norm(v) == 0:
            continue
        out[r["vec_id"]] = v
    return out


def _brute(vecs, k=10):
    ids = sorted(vecs)
    m = np.stack([vecs[i] for i in ids])
    n = np.linalg.norm(m, axis=1)
    sims = (m @ m.T) / np.outer(n, n)
    res = {}
    for a, i in enumerate(ids):
        cand = [(-sims[a, b], ids[b]) for b in range(len(ids)) if b != a]
        cand.sort()
        res[i] = [(j, -s) for s, j in cand[:k]]
    return res


def test_exact_neighbors_match_brute_force(spark, tables_dir):
    vecs = _valid(spark, tables_dir)
    want = _brute(vecs)
    got = {}
    for r in jobs.nearest_neighbors_embeddings(spark, tables_dir).collect():
        got.setdefault(r["vec_id"], []).append((r["rank"], r["neighbor_id"], r["score"]))
    assert set(got) == set(want)
    for i, hits in want.items():
        g = sorted(got[i])
        assert [r for r, _, _ in g] == list(range(1, len(hits) + 1))
        for (_, j, s), (wj, ws) in zip(g, hits):
            assert abs(s - ws) < 1e-9
        assert [j for _, j, _ in g] == [j for j, _ in hits] or \
               np.allclose([s for _, _, s in g], [s for _, s in hits])


def test_ann_recall_and_scores(spark, tables_dir):
    vecs = _valid(spark, tables_dir)
    want = _brute(vecs)
    got = jobs.ann_search_embeddings(spark, tables_dir).collect()
    pairs = {(r["vec_id"], r["neighbor_id"]) for r in got}
    truth = {(i, j) for i, hits in want.items() for j, _ in hits}
    assert len(pairs & truth) >= 0.9 * len(truth)
    ids = sorted(vecs)
    for r in got[:200]:
        a, b = vecs[r["vec_id"]], vecs[r["neighbor_id"]]
        assert abs(r["score"] - a @ b / (np.linalg.norm(a) * np.linalg.norm(b))) < 1e-9
    assert len(ids) >= 11


def test_kmeans_is_a_fixed_point(spark, tables_dir):
    vecs = _valid(spark, tables_dir)
    out = {r["vec_id"]: r["cluster"] for r in jobs.cluster_embeddings(spark, tables_dir).collect()}
    assert set(out) == set(vecs) and set(out.values()) == set(range(16))
    units = {i: v / np.linalg.norm(v) for i, v in vecs.items()}
    cents = {c: np.mean([units[i] for i in out if out[i] == c], axis=0) for c in range(16)}
    for i, u in units.items():
        own = np.linalg.norm(u - cents[out[i]])
        best = min(np.linalg.norm(u - c) for c in cents.values())
        assert own <= best * (1 + 1e-6) + 1e-12


def test_large_blocks_are_compared_in_strips(monkeypatch):
    """Made-up vectors, many of them equal: memory follows the strip, not the
    product of both sides, and ties go to the smaller id."""
    rng = np.random.default_rng(5)
    vectors = rng.integers(-1, 2, (300, 4)).astype(float) + 3
    table = pa.table({"vec_id": rng.permutation(300), "v": list(vectors), "norm": np.linalg.norm(vectors, axis=1)})
    whole = EM._top_pairs(table, table, 10)
    sizes, partition = [], np.partition
    monkeypatch.setattr(np, "partition", lambda a, *rest, **named: (sizes.append(a.size), partition(a, *rest, **named))[1])
    monkeypatch.setattr(EM, "COMPARED_AT_ONCE", 3_000)
    strips = EM._top_pairs(table, table, 10)
    assert max(sizes) <= 3_000 and len(strips) == 3_000
    assert strips["vec_id"].equals(whole["vec_id"]) and np.allclose(strips["score"], whole["score"])
    for mine in (strips.slice(i, 10) for i in range(0, 3_000, 10)):
        order = [(-round(score, 9), other) for score, other in zip(mine["score"].to_pylist(), mine["neighbor_id"].to_pylist())]
        assert [x for x, _ in order] == sorted(x for x, _ in order)


def test_vectors_travel_no_oftener_when_there_are_more(spark, monkeypatch):
    dealt, parts = EM._dealt, []
    monkeypatch.setattr(EM, "_dealt", lambda vectors, own, n, other, copies: (parts.append(copies), dealt(vectors, own, n, other, copies))[1])
    for n in (20_000, 45_000):
        EM.exact_neighbors(spark.range(n).select(F.col("id").alias("vec_id"), F.array(F.lit(1.0)).alias("v"), F.lit(1.0).alias("norm")))
    assert len(set(parts)) == 1
