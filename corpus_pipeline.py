"""From raw documents to training batches, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one
before it kept. Its result is written before the next stage reads it, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracetick.llm import near_dedup, packing, quality
from tracetick.llm.line_dedup import without_repeats
from tracetick.llm.queries import MIN_SCORE, quality_model, read_table
from tracetick.llm.texts import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    scored = quality.quality_scores(docs, quality_model(spark, data_dir, docs))
    return scored.where(F.col("score") >= MIN_SCORE).select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages that an earlier document has; every document stays."""
    return without_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    dropped = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document to a batch of texts with similar numbers of tokens."""
    return packing.token_batches(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("line_dedup", remove_repeated_passages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
