"""Named jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm import (bpe, collocations, exact_dedup, line_dedup, mixing, repeats, secrets, simhash, token_counts, toxicity,
                          vectors, whitening)
from tidemark.session import materialized
from tidemark.sources.tables import read_table

TOXIC_FROM = 0.7
#: The mixture tree: collections of sources, their languages, and the sources themselves.
LEVELS = {
    "domain": "CASE WHEN source RLIKE '[0-4]$' THEN 'web' WHEN source RLIKE '[5-7]$' THEN 'books' ELSE 'reference' END",
    "lang": "lang",
    "source": "source",
}
WEIGHTS = {
    "domain": "CASE mix_domain WHEN 'web' THEN 5 WHEN 'books' THEN 3 ELSE 2 END",
    "lang": "CASE mix_lang WHEN 'en' THEN 4 ELSE 2 END",
}


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """The third of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_for_toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return toxicity.score_documents(docs, toxicity.fit(docs, labels))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, and the passages that make it so."""
    scored = scored_for_toxicity(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"), tables_dir)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_passages")


def encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.encoding_digests(read_table(spark, tables_dir, "documents"), vocabulary_path())


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys or tokens."""
    return secrets.secret_report(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that stand elsewhere too."""
    return repeats.repeat_report(read_table(spark, tables_dir, "documents"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of each document, and which one stays."""
    return exact_dedup.copy_groups(read_table(spark, tables_dir, "documents")).drop("text_key")


def mixed_by_tokens(docs: DataFrame, kept: list[str]) -> DataFrame:
    """The training mixture of ``docs``, budgeted in tokens of the vocabulary: the columns ``kept``,
    ``n_tokens`` and ``epoch``. A mixture reads its rows several times, so they are counted once and written."""
    counted = materialized(bpe.count_tokens(docs, vocabulary_path()).select(*kept, "n_tokens"), "mixing", "counted")
    return mixing.mix(counted, LEVELS, WEIGHTS, tokens=F.col("n_tokens"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for the training mixture, once for each epoch, with their tokens."""
    drawn = mixed_by_tokens(read_table(spark, tables_dir, "documents"), ["doc_id", "lang", "source"])
    return drawn.select("doc_id", F.expr(LEVELS["domain"]).alias("domain"), "lang", "source", "epoch", F.col("n_tokens").alias("tokens"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of each document."""
    return simhash.near_copies(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return vectors.nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"))


def context_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens that fit each context limit, by encoded length."""
    counted = bpe.count_tokens(read_table(spark, tables_dir, "documents").select("text"), vocabulary_path())
    return token_counts.limit_table(token_counts.length_histogram(counted))


def word_collocations(spark: SparkSession, tables_dir: str, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words most prefer each other's company."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = collocations.collocations(read_table(spark, tables_dir, "documents")).withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""
    return line_dedup.line_report(read_table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding along the four directions in which embeddings differ most, with equal variance."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
