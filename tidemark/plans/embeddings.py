"""Embedding jobs over the stored vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import embeddings as EM
from ..sources.tables import read_table


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EM.valid_vectors(read_table(spark, tables_dir, "embeddings"))


def nearest_neighbors_embeddings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each valid vector's ``k`` most similar other vectors, exactly."""
    return EM.exact_neighbors(_vectors(spark, tables_dir), k)


def ann_search_embeddings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Approximate ``k`` nearest neighbours by probing k-means cells."""
    return EM.approx_neighbors(_vectors(spark, tables_dir), k)


def cluster_embeddings(spark: SparkSession, tables_dir: str, k: int = 16) -> DataFrame:
    """k-means cells of the unit vectors, run to a fixed point."""
    return EM.cluster_vectors(_vectors(spark, tables_dir), k)
