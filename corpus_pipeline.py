"""Turn a raw document table into token files, in five stages.

Each stage gets the session, what its predecessor kept, and the folder of all
tables. `run` writes the result of each stage as Parquet below
`spark.checkpoint.dir` and reads it again for the next one, so a lost executor
costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, mixing, near_dedup, quality_rules, token_files
from tidemark.llm.tables import saved
from tidemark.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the counts or the perplexity band."""
    return quality_rules.keep_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies: sets of five-word
    shingles that are at least 0.8 alike."""
    return near_dedup.keep_first_copies(docs, shingle=5)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the `benchmark` table."""
    return decontamination.remove_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their shares."""
    return mixing.repeat_documents(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files, and report what they hold per document."""
    return token_files.token_report(docs, token_files.default_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the `documents` table on."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
