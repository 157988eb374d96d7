"""Token counts for every context limit from one exact length histogram.

Documents are counted by encoded length. Sums over the longer lengths then answer, for any limit, how
many documents exceed it, how many tokens all documents hold, and how many are left after truncation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialized

BAND = 1024


def length_histogram(encoded: DataFrame, length: str = "n_tokens") -> DataFrame:
    """The number of rows of each length, as (n_tokens, documents); null lengths count as 0."""
    return (encoded.groupBy(F.coalesce(F.col(length), F.lit(0)).cast("long").alias("n_tokens"))
            .agg(F.count("*").alias("documents")))


def limit_table(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, taken as a context limit: ``documents`` of just that length,
    ``longer_documents``, ``tokens_up_to`` (in documents that fit), ``truncated_tokens`` (all documents
    cut to the limit), ``total_tokens``, and ``quantile``, the share of documents that fit.

    Between two lengths that occur all but the truncated total stay as they are, and that one grows by
    ``longer_documents`` a token. Sums run within bands of lengths; only one row per band is summed as
    a whole.
    """
    histogram = materialized(histogram, "token_counts", "histogram")  # read twice, but counted once
    banded = histogram.withColumn("band", F.floor(F.col("n_tokens") / BAND)).withColumn(
        "tokens", F.col("n_tokens") * F.col("documents"))
    above = Window.orderBy(F.col("band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = banded.groupBy("band").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    bands = sums.select("band", F.coalesce(F.sum("d").over(above), F.lit(0)).alias("documents_above"),
                        F.coalesce(F.sum("t").over(above), F.lit(0)).alias("tokens_above"),
                        F.sum("d").over(everything).alias("all_documents"), F.sum("t").over(everything).alias("total_tokens"))
    longer = Window.partitionBy("band").orderBy(F.col("n_tokens").desc()).rowsBetween(Window.unboundedPreceding, -1)
    summed = banded.join(bands, "band").select(
        "n_tokens", "documents", "all_documents", "total_tokens",
        (F.col("documents_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("longer_documents"),
        (F.col("tokens_above") + F.coalesce(F.sum("tokens").over(longer), F.lit(0))).alias("longer_tokens"))
    fitting = F.col("total_tokens") - F.col("longer_tokens")
    return summed.select("n_tokens", "documents", "longer_documents", fitting.alias("tokens_up_to"),
                         (fitting + F.col("n_tokens") * F.col("longer_documents")).alias("truncated_tokens"), "total_tokens",
                         (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile"))
