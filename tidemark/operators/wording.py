"""Changes of wording between successive filings of a company."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import terms


def successive_documents(chunks: DataFrame) -> DataFrame:
    """Each dated document with its neighbours among the filings of the same
    ticker and form: previous_name, previous_date and next_name."""
    name = F.col("document_name")
    dated = (chunks.where(F.contains(name, F.lit("_"))).groupBy("document_name")
                   .agg(F.max("document_date").alias("document_date"))
                   .where(F.col("document_date").isNotNull()))
    ticker, form = (F.upper(F.split_part(name, F.lit("_"), F.lit(i))) for i in (1, 2))
    series = Window.partitionBy(ticker, form).orderBy("document_date", "document_name")
    return dated.select("document_name", "document_date",
                        F.lag("document_name").over(series).alias("previous_name"),
                        F.lag("document_date").over(series).alias("previous_date"),
                        F.lead("document_name").over(series).alias("next_name"))


def compare_successive(chunks: DataFrame) -> DataFrame:
    """Cosine of the term counts of each document and its previous one, and
    the number of terms that came and went.

    Each document's counts go to two comparisons, its own and that of the
    next document, so the work grows with the text and not with pairs.
    """
    documents = successive_documents(chunks)
    counts = (chunks.select("document_name", "chunk_id", "chunk_text").distinct()
                    .select("document_name", F.explode(terms(F.col("chunk_text"))).alias("term"))
                    .groupBy("document_name", "term").agg(F.count(F.lit(1)).cast("double").alias("n")))
    uses = F.array(F.struct(F.col("document_name").alias("name"), F.col("n").alias("now"), F.lit(0.0).alias("before")),
                   F.struct(F.col("next_name").alias("name"), F.lit(0.0).alias("now"), F.col("n").alias("before")))
    both = (counts.join(documents.select("document_name", "next_name"), "document_name")
                  .select("term", F.inline(uses)).where(F.col("name").isNotNull())
                  .groupBy("name", "term").agg(F.sum("now").alias("now"), F.sum("before").alias("before")))
    compared = both.groupBy(F.col("name").alias("document_name")).agg(
        F.sum(F.col("now") * F.col("before")).alias("dot"),
        (F.sum(F.col("now") * F.col("now")) * F.sum(F.col("before") * F.col("before"))).alias("squares"),
        F.count_if(F.col("before") == 0).alias("new_terms"),
        F.count_if(F.col("now") == 0).alias("dropped_terms"))
    similarity = F.when(F.col("squares") > 0, F.col("dot") / F.sqrt("squares")).otherwise(0.0)
    return (documents.where(F.col("previous_name").isNotNull()).join(compared, "document_name", "left")
                     .select("document_name", "document_date", "previous_name", "previous_date",
                             F.coalesce(similarity, F.lit(0.0)).alias("similarity"),
                             F.coalesce("new_terms", F.lit(0)).alias("new_terms"),
                             F.coalesce("dropped_terms", F.lit(0)).alias("dropped_terms")))
