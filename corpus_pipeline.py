"""From raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` with the documents that the stage before it kept, and
returns a DataFrame; ``run`` writes each result to the shared work folder and reads it back.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, exact_dedup, jobs, simhash
from tidemark.session import materialized
from tidemark.sources.tables import read_table

#: The columns of documents that stages work on.
DOCUMENT = ("doc_id", "text", "lang", "source")


def own_names(stage):
    """The stage on documents whose further columns have names that no operator uses; the result has the given ones."""

    @functools.wraps(stage)
    def renamed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [c if c in DOCUMENT else f"given_{place}" for place, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), sf_dir).select(names).toDF(*docs.columns)

    return renamed


@own_names
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't rejected as toxic."""
    return jobs.scored_for_toxicity(spark, docs, sf_dir).where(F.col("toxicity") < jobs.TOXIC_FROM)


@own_names
def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


@own_names
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return simhash.without_near_copies(docs)


@own_names
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture by target weights of tokens; documents drawn in several epochs appear once for each."""
    return jobs.mixed_by_tokens(docs, docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids instead of texts."""
    encoded = bpe.encode_documents(docs, jobs.vocabulary_path())
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing sources", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), "pipeline", name.replace(" ", "_"))
    return docs
