"""Table access: read a named table from a folder of Parquet tables, create
tables in a namespace, append rows and take independent snapshots."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table stored as ``<tables_dir>/<name>.parquet``.

    Filters and projections applied later reach the Parquet scan, so callers
    select only what they use.
    """
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet rows at ``path``, or None where nothing has been written.
    Any other failure to read is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      schema: T.StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of one table as a stream.

    ``<name>.parquet`` may be one file or a folder, whose files are picked up
    as they land.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    base = tables_dir.rstrip("/")
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{base}/{name}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return reader.parquet(f"{base}/{name}.parquet")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)  # a stream's path must be a folder


def create_table(spark: SparkSession, namespace: str, name: str,
                 schema: T.StructType, location: str | None = None) -> str:
    """``CREATE TABLE IF NOT EXISTS`` in a namespace chosen at run time.

    Existing rows are kept. Returns the qualified table name.
    """
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:ns)", args={"ns": namespace})
    qualified = f"`{namespace}`.`{name}`"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({cols}) USING parquet{loc}")
    return qualified


def append_rows(df: DataFrame, table: str) -> None:
    """``INSERT INTO table``: columns match by position, as in SQL."""
    df.write.insertInto(table)


def snapshot_table(spark: SparkSession, source: DataFrame, namespace: str,
                   name: str) -> str:
    """Write an independent physical copy of ``source`` as a table.

    Any earlier copy of the same name is replaced completely; later changes
    to the source do not reach the copy, and the other way round.
    """
    spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:ns)", args={"ns": namespace})
    qualified = f"`{namespace}`.`{name}`"
    source.write.mode("overwrite").format("parquet").saveAsTable(qualified)
    return qualified
