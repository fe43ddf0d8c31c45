"""From raw documents to packed training sequences.

Each stage takes all documents the one before kept, as a stored table, and its
decisions take effect.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.config import limit_batch_bytes
from ledgerline.llm import language, near_duplicates, packing, quality, repeated_text
from ledgerline.llm.storage import stored
from ledgerline.llm.tokens import WORD_VOCABULARY, vocabulary_path

#: Documents reach Python workers in batches of this many bytes.
BATCH_BYTES = 4 << 20
#: Texts whose likeliest language has less than this probability are dropped.
MIN_LANGUAGE_SCORE = 0.5
#: Stands for a text's own replacement characters while halves of cut characters are
#: removed; made of code points that no text holds.
OWN_MARK = "\uffff\ufdd0\uffff"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from ``labels``, rejects."""
    limit_batch_bytes(spark, BATCH_BYTES)
    scored = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")).score(docs)
    return scored.where(F.col("quality_score") >= quality.THRESHOLD).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    limit_batch_bytes(spark, BATCH_BYTES)
    return language.keep_taught(docs, vocabulary_path(None, language.PIECE_VOCABULARY), MIN_LANGUAGE_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    limit_batch_bytes(spark, BATCH_BYTES)
    dropped = near_duplicates.near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand in an earlier document.

    Halves of characters at the cuts go too; documents with nothing left are dropped."""
    limit_batch_bytes(spark, BATCH_BYTES)
    removed = repeated_text.remove_repeats(docs)
    kept = F.replace(F.col("kept").cast("string"), F.lit("\ufffd"), F.lit(OWN_MARK))
    whole = F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit(""))
    whole = F.replace(whole, F.lit(OWN_MARK), F.lit("\ufffd"))
    cut = removed.withColumn("text", F.when(F.col("n_removed") > 0, whole).otherwise(F.col("kept").cast("string")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where(F.col("text") != "").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their place in sequences of 2048 tokens."""
    limit_batch_bytes(spark, BATCH_BYTES)
    pieces = packing.token_pieces(docs, vocabulary_path(None, WORD_VOCABULARY), with_ids=True)
    return packing.pack(stored(pieces, "token-pieces"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
