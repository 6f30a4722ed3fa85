"""From raw documents to a tokenised training corpus, in five stages.

Documents of poor quality go; of equal texts and of near-duplicates one stays;
sources are mixed to their target weights, in training order; the texts are
encoded, and carry their position in that order. Each stage takes ``(spark, docs, source_dir)`` and sees only what the
stage before it kept; all but the last return the columns of ``documents``.

Rows without text are kept or dropped like an empty text, and rows that repeat
both id and text count as one from the second stage on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import exact_dedup, mixture, near_dedup, piece_tokenizer, quality
from tunestar.llm.queries import GOOD_FROM
from tunestar.operators.staging import Stage


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train_quality(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return quality.score_quality(docs, model).where(F.col("score") >= GOOD_FROM).select("row.*")


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in column ``id`` of ``ids``."""
    return docs.join(ids.select("id"), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")


def drop_equal(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    return _only(docs, exact_dedup.equal_texts(docs).where("kept")).dropDuplicates(["doc_id", "text"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _only(docs, near_dedup.near_duplicates(docs).where(F.col("id").eqNullSafe(F.col("group_id"))))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mixture uses them, in training order."""
    return mixture.in_training_order(mixture.plan_mixture(docs, mixture.word_count(F.col("text"))))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to; sort by ``position`` for the training order."""
    docs = mixture.stored_order(docs.select("doc_id", "text")).select("text", F.struct("doc_id", "position").alias("key"))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return piece_tokenizer.encode_texts(docs, model.read(), "key").select("id.*", "ids", "decoded")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_equal),
    ("near dedup", drop_near_duplicates),
    ("source mixture", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next one reads it."""
    stage = Stage(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, step) in enumerate(STAGES):
        docs = stage.put(step(spark, docs, source_dir), str(number))
    return docs
