"""From raw documents to token ids: language, duplicates, near duplicates, benchmark leaks.

Each stage takes the documents that the one before kept, as read back from Parquet, and
returns the documents it keeps with their columns. The last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm import bpe, decontaminate, exact_dedup, language_id, near_dedup
from draftlens.llm.common import sized_join, store
from draftlens.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; documents without an id are kept."""
    ids = store(dropped.select("doc_id").where("doc_id is not null").distinct(), "dropped")
    return sized_join(docs, ids, ["doc_id"], "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language and fill in the language where none was given."""
    # The document stays whole beside its text, apart from the columns that are added.
    rows = docs.select(F.struct("*").alias("document"), "text")
    found = language_id.identify(rows, language_id.train_on_documents(docs))
    kept = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    return kept.select(*[F.coalesce("document.lang", "lang_pred").alias(c) if c == "lang"
                         else F.col(f"document.`{c}`") for c in docs.columns])


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal texts, the one with the largest id."""
    return exact_dedup.distinct_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    return _without(docs, near_dedup.near_duplicates(docs).where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, decontaminate.find_items(docs, read_table(spark, folder, "benchmark")))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with their count and digests."""
    texts = docs.select("doc_id", "lang", "source", "text")
    rows = bpe.encode_documents(texts, "text", bpe.read_definition(), "text")
    return rows.select("doc_id", "lang", "source", "ids",
                       *[c.alias(n) for n, c in bpe.digests("ids", "text").items()])


STAGES = [
    ("identify_language", identify_language),
    ("drop_exact_duplicates", drop_exact_duplicates),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_contaminated", drop_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name)
    return docs
