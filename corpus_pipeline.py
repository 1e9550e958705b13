"""Training corpus from raw documents: clean, remove repeats, redact secrets, pack.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the
last return the columns of ``docs``.  :func:`run` writes every stage's result
below the session's shared folder and reads it back, so a lost executor costs
one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.line_dedup import FILLED, remove_repeated_lines
from tidewater.llm.minhash_dedup import near_duplicates
from tidewater.llm.packing import pack_documents
from tidewater.llm.quality_rules import clean_documents
from tidewater.llm.secret_scan import redact_secrets
from tidewater.session import shared_folder
from tidewater.sources.tables import table_path


def _recount(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has that column, true of the changed text."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without lines that fail the quality rules, and without documents that they reject."""
    return _recount(clean_documents(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without passages that an earlier document has; a document left without any line goes."""
    return _recount(remove_repeated_lines(docs).where(F.col("text").rlike(FILLED)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    surplus = near_duplicates(docs, min_percent=80).where("NOT kept").select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With a mark in place of each secret."""
    return _recount(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every document's tokens in the training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages over ``documents``."""
    folder = shared_folder(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
