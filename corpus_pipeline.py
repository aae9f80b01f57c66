"""Prepare a text corpus for training, stage by stage.

Documents that fail the quality rules go first, then all but one of each group
of near-duplicates, then documents that hold benchmark passages.  Personal data
in the rest is replaced by its kind, and the clean texts are encoded as
SentencePiece ids.  Each stage takes the documents its predecessor kept; all but
the last return them with the columns of ``documents``.  Results are written as
Parquet between stages, so a lost executor costs a stage's task at most.

    from corpus_pipeline import run
    run(spark, "hdfs:///corpus").write.parquet("hdfs:///encoded")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.llm.corpus import corpus_table
from shopstream.llm.decontaminate import drop_contaminated
from shopstream.llm.near_duplicates import drop_near_duplicates
from shopstream.llm.pieces import encode_documents, piece_model
from shopstream.llm.pii import redact
from shopstream.llm.quality import keep_good
from shopstream.session import stored
from shopstream.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like prose of their language."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_contaminated(docs, corpus_table(spark, sf_dir, "benchmark", "item_id", "text"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", personal_data),
    ("piece encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
