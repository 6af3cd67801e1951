"""Find near copies of documents with a MinHash LSH forest.

Documents are sets of word shingles. Equal sets are one class, and only one
member of a class is compared further. Every class is sorted several times,
each time by another order of its MinHash values. Similar sets share long
prefixes and so stand near each other in some order. Each is compared with the
neighbours that share at least `DEPTH` values. In crowded regions the sorting
goes by more values, so that the neighbours are those with the longest common
prefix. Neighbours whose signatures look alike form families. A family's texts
are then brought together, and links are confirmed on the full shingle sets.

A family too large for one task is split by the rare shingles that its members
share. What is still too large is compared part by part with itself, except for
members already known to be linked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .components import connected_components, merge_labels
from .tables import saved
from .words import SPACED_LOWER, find_words, mix, text_groups, window_hashes

SHINGLE = 4
SIMILARITY = 0.8
ORDERS = 16
DEPTH = 3
VALUES = ORDERS * DEPTH
#: Neighbours on either side that a set is compared with in each order.
REACH = 128
#: Sets of similarity 0.8 have fewer equal values in 48 in one of five million cases.
LIKELY = 23
#: Shingles that one task compares at once. Larger families are split.
TASK_SHINGLES = 2_000_000
#: Members of a large family that each of its parts is compared with at first.
HUBS = 16
#: Stands for a null id, which comes after all others.
NO_ID = (1 << 63) - 1


def shingle_sets(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text in a row, and where each
    text's begin. A text with fewer words is one shingle."""
    words = find_words(data, offsets, SPACED_LOWER)
    text_of = words.text
    texts, hashes = [], []
    for size in range(1, length + 1):
        at, found = window_hashes(words, size)
        if size < length:
            short = words.counts[text_of[at]] == size
            at, found = at[short], found[short]
        texts.append(text_of[at])
        hashes.append(found)
    texts, hashes = np.concatenate(texts), np.concatenate(hashes)
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(texts[new], np.arange(len(offsets)))


def set_sums(hashes: np.ndarray, first: np.ndarray, salt: int) -> np.ndarray:
    """A checksum of every set, the same wherever it stands in the row."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes ^ np.uint64(salt)), dtype=np.uint64)])
    return np.diff(sums[first]).view(np.int64)


def signatures(hashes: np.ndarray, first: np.ndarray, values: int, seed: int = 1) -> np.ndarray:
    """MinHash values of every set, one row each; zeros for empty sets."""
    found = np.zeros((len(first) - 1, values), np.uint32)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        factors = mix(np.arange(seed * 1_000, seed * 1_000 + values, dtype=np.uint64)) | np.uint64(1)
        for i, factor in enumerate(factors):
            shuffled = ((hashes * factor) >> np.uint64(32)).astype(np.uint32)
            found[filled, i] = np.minimum.reduceat(shuffled, first[filled])
    return found


def describe(documents: DataFrame, shingle: int) -> DataFrame:
    """Per document `doc`, `n_shingles`, two checksums of its set that together
    name the set, and its signature."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, after, data, offsets in text_groups(batch["text"]):
                hashes, first = shingle_sets(data, offsets, shingle)
                values = signatures(hashes, first, VALUES).astype("<u4")
                columns = [batch["doc"].slice(row, after - row), pa.array(np.diff(first)), *(pa.array(set_sums(hashes, first, salt)) for salt in (1, 2)),
                           pa.array([x.tobytes() for x in values], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "n_shingles", "set_a", "set_b", "signature"])

    return documents.mapInArrow(scan, "doc long, n_shingles long, set_a long, set_b long, signature binary")


def forest_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per class and order: the hash of the first values, the values
    that follow, and a short form of the signature in the same order."""
    for batch in batches:
        values = np.frombuffer(b"".join(batch["signature"].to_pylist()), "<u4").reshape(-1, VALUES)
        for order in range(ORDERS):
            turned = np.roll(values, -order * DEPTH, axis=1).astype(np.uint64)
            prefix = np.full(len(values), order, np.uint64)
            for i in range(DEPTH):
                prefix = mix(prefix ^ turned[:, i])
            following = [(turned[:, i] << np.uint64(31)) | (turned[:, i + 1] >> np.uint64(1)) for i in (DEPTH, DEPTH + 2)]
            brief = pa.array([x.tobytes() for x in turned.astype(np.uint8)], pa.binary())
            columns = [pa.array(prefix.view(np.int64)), *(pa.array(x.astype(np.int64)) for x in following), batch["doc"], brief]
            yield pa.RecordBatch.from_arrays(columns, ["prefix", "next", "then", "doc", "brief"])


def link_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the sorted rows with up to `REACH` rows before them that share
    their prefix, and link each to the smallest document it is joined with."""
    prefix, doc, brief = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, VALUES), np.uint8)
    for batch in batches:
        prefix = np.concatenate([prefix[-REACH:], batch["prefix"].to_numpy()])
        doc = np.concatenate([doc[-REACH:], batch["doc"].to_numpy()])
        brief = np.concatenate([brief[-REACH:], np.frombuffer(b"".join(batch["brief"].to_pylist()), np.uint8).reshape(-1, VALUES)])
        labels = np.arange(len(doc))
        for distance in range(1, REACH + 1):
            near = np.flatnonzero(prefix[distance:] == prefix[:-distance])
            if not len(near):
                break
            near = near[labels[near] != labels[near + distance]]
            alike = near[(brief[near] == brief[near + distance]).sum(1) >= LIKELY]
            labels = merge_labels(labels, alike, alike + distance)
        joined = np.flatnonzero(labels != np.arange(len(doc)))
        yield pa.RecordBatch.from_arrays([pa.array(doc[joined]), pa.array(doc[labels[joined]])], ["a", "b"])


def confirm_links(similarity: float, shingle: int):
    """Within the families of a group, link each document to the smallest one
    that confirmed links join it with. Documents of equal `known` are linked
    already."""
    percent = round(similarity * 100)

    def confirm(group: pa.Table) -> pa.Table:
        group = group.sort_by([("family", "ascending"), ("doc", "ascending")])
        docs, family = group["doc"].to_numpy(), group["family"].to_numpy()
        parts = [shingle_sets(data, offsets, shingle) for chunk in group["text"].chunks for _, _, data, offsets in text_groups(chunk)]
        sizes = np.concatenate([np.diff(first) for _, first in parts])
        first = np.concatenate([[0], np.cumsum(sizes)])
        hashes = np.concatenate([found for found, _ in parts])
        brief = signatures(hashes, first, 256, seed=2).astype(np.uint8)
        _, shingles = np.unique(hashes, return_inverse=True)
        marked = np.zeros(len(hashes), bool)
        labels = np.arange(len(docs))
        if "known" in group.column_names:
            _, start, place = np.unique(group["known"].to_numpy(), return_index=True, return_inverse=True)
            labels = start[place]
        ends = np.searchsorted(family, family, "right")
        for i in range(len(docs)):
            later = np.arange(i + 1, ends[i])
            later = later[labels[later] != labels[i]]
            small, large = np.minimum(sizes[later], sizes[i]), np.maximum(sizes[later], sizes[i])
            later = later[100 * small >= percent * large]
            # 256 values tell the similarity to within 0.15 in all but one of ten million cases.
            later = later[(brief[later] == brief[i]).sum(1) >= 256 * (similarity - 0.15)]
            if not len(later):
                continue
            own = shingles[first[i] : first[i + 1]]
            marked[own] = True
            shared = np.array([np.count_nonzero(marked[shingles[first[j] : first[j + 1]]]) for j in later])
            marked[own] = False
            linked = later[100 * shared >= percent * (sizes[i] + sizes[later] - shared)]
            labels = merge_labels(labels, np.full(len(linked), i), linked)
        return pa.table([pa.array(docs), pa.array(docs[labels])], ["a", "b"])

    return confirm


def add_parts(families: DataFrame, classes: DataFrame) -> DataFrame:
    """Give the members of families their `n_shingles`, and the number of
    `parts` that the family fills."""
    sized = families.join(classes.select(F.col("member").alias("doc"), "n_shingles"), "doc")
    totals = sized.groupBy("family").agg(F.ceil(F.sum("n_shingles") / TASK_SHINGLES).alias("parts"))
    return saved(sized.join(totals, "family"), "families")


def split_families(members: DataFrame, similarity: float, shingle: int) -> DataFrame:
    """Split families, given as `doc, family, text`, into smaller ones without
    parting sets that are alike.

    In any order of all shingles, two sets of similarity s share one of the
    first (1 - s) of their shingles. With the rarest first, few others share
    them. Members joined by such shingles stay together; one without any
    resembles no other and is left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, after, data, offsets in text_groups(batch["text"]):
                hashes, first = shingle_sets(data, offsets, shingle)
                sizes = np.diff(first)
                text = np.repeat(np.arange(len(sizes)), sizes)
                # Texts that share an id are told apart by their sets.
                sets = set_sums(hashes, first, 1)
                columns = [batch[name].slice(row, after - row).take(pa.array(text)) for name in ("doc", "family")]
                columns += [pa.array(x) for x in (sets[text], sizes[text], hashes.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "family", "set", "size", "shingle"])

    rows = saved(members.select("doc", "family", "text").mapInArrow(scan, "doc long, family long, set long, size long, shingle long"), "shingles")
    shared = rows.groupBy("family", "shingle").agg(F.count("*").alias("n"), F.min("doc").alias("first")).where("n > 1")
    place = F.dense_rank().over(Window.partitionBy("doc", "set").orderBy(F.coalesce("n", F.lit(1)), "shingle"))
    ranked = rows.join(shared, ["family", "shingle"], "left").withColumn("place", place)
    rare = ranked.where(F.col("n").isNotNull() & (100 * (F.col("place") - 1) <= (100 - round(similarity * 100)) * F.col("size")))
    return connected_components(rare.select(F.col("doc").alias("a"), F.col("first").alias("b")).distinct()).toDF("doc", "family")


def link_large_families(large: DataFrame, confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Confirmed links `a, b` within families that no task can hold.

    Each part of a family is first compared with itself and some hubs, which
    joins most of what belongs together. Then every member outside the largest
    group of its family is compared with all others.
    """
    part = F.pmod(F.xxhash64("doc"), F.col("parts"))
    hubs = large.groupBy("family", "parts", F.pmod(F.xxhash64("doc", F.lit(1)), F.lit(HUBS))).agg(F.min("doc").alias("doc"))
    everywhere = hubs.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = large.withColumn("part", part).select("doc", "family", "part").union(everywhere.select("doc", "family", "part")).distinct()
    early = saved(confirm(dealt.withColumn("task", F.xxhash64("family", "part")).drop("part")), "links")

    grouped = large.join(connected_components(early).toDF("doc", "known"), "doc", "left").withColumn("known", F.coalesce("known", "doc"))
    sizes = grouped.groupBy("family", "known").agg(F.sum("n_shingles").alias("size"))
    largest = sizes.groupBy("family").agg(F.max(F.struct("size", "known"))["known"].alias("largest"))
    grouped = saved(grouped.join(largest, "family").withColumn("outside", F.col("known") != F.col("largest")), "groups")
    sides = grouped.groupBy("family", "outside").agg(F.ceil(F.sum("n_shingles") * 2 / TASK_SHINGLES).alias("parts"))
    members = grouped.drop("parts").join(sides, ["family", "outside"]).withColumn("part", part)

    parts = sides.select("family", "outside", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    others = parts.where("outside").select("family", F.col("part").alias("other"))
    pairs = parts.join(others, "family").where("NOT outside OR part <= other").withColumn("task", F.xxhash64("family", "outside", "part", "other"))
    places = pairs.select("family", "outside", "part", "task").union(pairs.select("family", F.lit(True), "other", "task")).distinct()
    late = confirm(members.join(places, ["family", "outside", "part"]).select("doc", "family", "known", "task"))
    return early.union(late)


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE) -> DataFrame:
    """One row per document: `doc_id, n_shingles, component_id, kept`.

    Documents are linked where their sets of `shingle` lower-cased words in a
    row are at least `similarity` alike (Jaccard; 0.8 is what the forest is laid
    out for). `component_id` is the smallest id that links lead to, and `kept`
    marks the document that has it. Documents without words are linked with
    nothing. Null ids come last. Rows that share an id stay or go together.
    """
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text")
    described = saved(describe(texts, shingle), "signatures")
    sets = ["set_a", "set_b", "n_shingles"]
    classes = saved(described.where("n_shingles > 0").groupBy(*sets).agg(F.min("doc").alias("member"), F.first("signature").alias("signature")), "classes")

    rows = classes.select(F.col("member").alias("doc"), "signature").mapInArrow(
        forest_rows, "prefix long, next long, then long, doc long, brief binary")
    order = ["prefix", "next", "then", "brief", "doc"]
    near = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(link_neighbours, "a long, b long")
    families = connected_components(near).toDF("doc", "family")

    sized = add_parts(families, classes)
    large = sized.where("parts > 1")
    if not large.isEmpty():
        smaller = split_families(large.select("doc", "family").distinct().hint("merge").join(texts, "doc"), similarity, shingle)
        sized = add_parts(sized.where("parts = 1").select("doc", "family").distinct().union(smaller), classes)
        large = sized.where("parts > 1")

    def confirm(dealt: DataFrame) -> DataFrame:
        # The families grow with the corpus, so they are never broadcast.
        return dealt.hint("merge").join(texts, "doc").groupBy("task").applyInArrow(confirm_links(similarity, shingle), "a long, b long")

    tasks = F.lit(int((sized.agg(F.sum("n_shingles")).first()[0] or 0) * 2 // TASK_SHINGLES + 1))
    links = confirm(sized.where("parts = 1").select("doc", "family", F.pmod(F.xxhash64("family"), tasks).alias("task")))
    if not large.isEmpty():
        links = connected_components(links.union(link_large_families(large, confirm))).toDF("a", "b")

    # Different texts may share an id, which then has several links.
    links = links.groupBy("a").agg(F.min("b").alias("b"))
    of_class = classes.join(links, classes["member"] == links["a"], "left").select(*sets, F.coalesce("b", "member").alias("component"))
    found = described.join(of_class, sets, "left").withColumn("component", F.coalesce("component", "doc"))
    return found.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_shingles", F.nullif("component", F.lit(NO_ID)).alias("component_id"),
                        (F.col("doc") == F.col("component")).alias("kept"))


def keep_first_copies(documents: DataFrame, **options) -> DataFrame:
    """The documents without near copies of documents with smaller ids, all
    columns kept."""
    copies = near_duplicates(documents, **options).where("NOT kept").select(F.col("doc_id").alias("_copy")).distinct()
    return documents.join(copies, documents["doc_id"].eqNullSafe(copies["_copy"]), "left_anti")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
