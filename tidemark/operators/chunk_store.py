"""A chunk table that follows the filing stage.

Documents lie in buckets by name. A version is a record that says, for every
bucket, which run wrote it; a run writes the buckets anew that hold a changed
document and publishes them together. So a stop at any point leaves the table as
it was, and the work grows with the changed buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.versions import latest_version, publish_version
from . import documents as D
from .common import checkpointed

BUCKETS = 64


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("document_name"), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, path: str, version: int, buckets: int) -> None:
    (rows.withColumn("bucket", _bucket(buckets)).repartition("bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/chunks/v{version}"))


def create_store(spark: SparkSession, path: str, chunks: DataFrame, buckets: int = BUCKETS) -> None:
    """Start a store with the rows of an existing chunk table."""
    _write(chunks.select(*D.CHUNK_SCHEMA.names), path, 1, buckets)
    written = [row[0] for row in spark.read.parquet(f"{path}/chunks/v1").select("bucket").distinct().collect()] if not chunks.isEmpty() else []
    publish_version(spark, path, {"version": 1, "buckets": buckets, "written": {str(b): 1 for b in written}, "seen": []})


def _read_buckets(spark: SparkSession, path: str, written: dict[str, int]) -> DataFrame:
    folders = [f"{path}/chunks/v{version}/bucket={bucket}" for bucket, version in written.items()]
    if not folders:
        return spark.createDataFrame([], D.CHUNK_SCHEMA)
    return spark.read.schema(D.CHUNK_SCHEMA).parquet(*folders)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table as the last complete run left it."""
    return _read_buckets(spark, path, latest_version(spark, path)["written"])


def current_uploads(stage: DataFrame) -> DataFrame:
    """The newest upload of each path: latest ``modified_at``, then largest
    ``file_id``. File contents take no part."""
    newest = stage.groupBy("relative_path").agg(F.max(F.struct("modified_at", "file_id")).alias("newest"))
    return newest.select("relative_path", "newest.file_id", "newest.modified_at")


def sync_store(spark: SparkSession, path: str, stage: DataFrame) -> int:
    """Bring the store in line with the staged files; returns its version.

    A document whose name at least one path with text yields holds the chunks
    of all those paths' newest uploads, and nothing else. If the newest upload of
    a path has no text, the path counts as absent, and is recorded with its error
    under ``errors``. Other documents keep their rows. Documents whose uploads
    have not changed since the last run are not read again, and a run without
    changes writes nothing.
    """
    record = latest_version(spark, path)
    version, buckets = record["version"] + 1, record["buckets"]
    uploads = current_uploads(stage)
    meta = D.document_metadata(uploads.select("file_id", "relative_path"))
    state = F.bit_xor(F.xxhash64("relative_path", "file_id", "modified_at")).alias("state")
    states = meta.join(uploads, ["file_id", "relative_path"]).groupBy("document_name").agg(state)
    if record["seen"]:
        seen = spark.read.parquet(*[f"{path}/seen/v{n}" for n in record["seen"]])
        states = states.join(seen.groupBy("document_name").agg(F.max_by("state", "version").alias("state")), ["document_name", "state"], "left_anti")
    states = checkpointed(states)
    if states.isEmpty():
        return record["version"]

    changed = checkpointed(meta.join(states, "document_name", "left_semi"))
    parsed = checkpointed(D.parse_documents(stage.join(changed, ["file_id", "relative_path"], "left_semi")))
    (parsed.where("error IS NOT NULL").select("relative_path", "file_id", "error")
           .write.mode("overwrite").parquet(f"{path}/errors/v{version}"))
    replaced = changed.join(parsed.where("text IS NOT NULL"), "file_id", "left_semi").select("document_name").distinct()
    touched = {str(row[0]) for row in replaced.select(_bucket(buckets)).distinct().collect()}
    before = {bucket: written for bucket, written in record["written"].items() if bucket in touched}
    kept = _read_buckets(spark, path, before).join(replaced, "document_name", "left_anti")
    _write(kept.unionByName(D.chunks_of_files(parsed, changed)), path, version, buckets)
    states.withColumn("version", F.lit(version)).write.mode("overwrite").parquet(f"{path}/seen/v{version}")
    publish_version(spark, path, {"version": version, "buckets": buckets, "seen": [*record["seen"], version],
                                  "written": record["written"] | dict.fromkeys(touched, version)})
    return version
