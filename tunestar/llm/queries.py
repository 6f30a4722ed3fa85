"""The operations of this subpackage applied to the tables of a source folder.

Every function takes ``(spark, source_dir)`` and reads whole tables from
``<source_dir>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import collocations, context_tree, exact_dedup, mixture, near_dedup, nearest, piece_tokenizer, quality, simhash, toxicity
from tunestar.operators.staging import Stage

#: Scores from which a document counts as good, or as toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.7


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def equal_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    found = exact_dedup.equal_texts(_table(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("sha").alias("text_sha256"))


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much each document gives to the mixture, and when it is first used."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "source", mixture.word_count(F.col("text")).alias("size"))
    docs = Stage(spark, "sizes").put(docs, "documents")  # the texts are read once
    plan = mixture.plan_mixture(docs, F.col("size"))
    return plan.select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"),
        F.try_element_at("times", F.lit(1)).alias("first_used"),
    ).orderBy("first_used", "doc_id")


def token_digests(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of each document's token ids, and digest of the text they decode to."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        found = piece_tokenizer.encode_texts(_table(spark, source_dir, "documents"), model.read())
    return found.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest.nearest(_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; one of three folds is held out from learning."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = toxicity.train_toxicity(docs, _table(spark, source_dir, "labels").where(_fold(3) != 1))
    return toxicity.score_toxicity(docs, model).select(
        "row.doc_id", (F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 3 == 1).alias("held_out"),
        "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document; one of five folds is held out from learning."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    model = quality.train_quality(docs, _table(spark, source_dir, "labels").where(_fold(5) != 0))
    return quality.score_quality(docs, model).select(
        "row.doc_id", (F.crc32(F.col("row.doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out"),
        "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def context_tree_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model score of every document; one of seven folds is held out from training."""
    docs = _table(spark, source_dir, "documents")
    return context_tree.score_texts(docs, _fold(7) != 2).select(
        F.col("id").alias("doc_id"), (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to; alone, it is its own group."""
    found = near_dedup.near_duplicates(_table(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "group_id", (F.col("id") == F.col("group_id")).alias("kept"))


def close_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fingerprint of each document, and the component of documents with close ones."""
    found = simhash.simhash_components(_table(spark, source_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def phrase_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language whose words most belong together."""
    return collocations.collocations(_table(spark, source_dir, "documents"))
