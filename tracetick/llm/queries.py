"""The text operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds
``documents``, ``labels`` and ``pages`` as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracetick.llm import (
    byte_bpe,
    exact_dedup,
    fingerprints,
    html_text,
    language_id,
    license_scan,
    line_dedup,
    near_dedup,
    packing,
    quality,
    source_divergence,
    token_alignment,
    token_counts,
)
from tracetick.session import join


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, and which document stays."""
    found = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each document, where, and the share of its words that say so."""
    found = license_scan.license_matches(read_table(spark, data_dir, "documents"))
    phrases = [label for label, _ in license_scan.PHRASES]
    starts = F.transform(F.filter("matches", lambda m: m["label"].isin(phrases)), lambda m: m["start"])

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    covered = F.aggregate(
        "matches",
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end")),
        lambda done, m: F.struct(
            (done["words"] + F.greatest(m["start"] + m["n_words"] - F.greatest(m["start"], done["end"]), F.lit(0))).alias("words"),
            F.greatest(done["end"], m["start"] + m["n_words"]).alias("end"),
        ),
        lambda done: done["words"],
    )
    labels = F.transform("matches", lambda m: m["label"])
    return found.select(
        "doc_id", "n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(F.filter(labels, lambda x: x.isin(phrases))).alias("base_labels"),
        joined(labels).alias("labels"),
        (covered / F.greatest("n_words", F.lit(1))).alias("score"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeats(docs)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near-duplicate texts, and which document stays."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    encoded = byte_bpe.encode_texts(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), "ids"
    )
    decoded = byte_bpe.decode_ids(encoded)
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's length in tokens, its length bucket and batch."""
    return packing.token_batches(read_table(spark, data_dir, "documents"), keep=["doc_id"])


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, against an edited copy and the next document.

    In the copy, the second half of the text is replaced by as much of the
    beginning of the next document.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", text.alias("text"))
    own = fingerprints.with_chains(docs, "text", "own")
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (
        fingerprints.with_next(own, ["text", "own"])
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn("edited", F.concat(F.left("text", (F.col("n_chars") - half).cast("int")), F.left("next_text", half)))
        .drop("text", "next_text")
    )
    return (
        fingerprints.with_chains(edited, "edited", "changed")
        .select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
            fingerprints.fingerprint("own").alias("fingerprint"),
            fingerprints.fingerprint("changed").alias("edited_fingerprint"),
            fingerprints.likeness("own", "changed").alias("near_edited"),
            fingerprints.likeness("own", "next_own").alias("near_next"),
        )
    )


def held_out() -> Column:
    """A fifth of all documents, chosen by their id, from which no label is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


#: Documents that score less are of bad quality.
MIN_SCORE = 0.3


def quality_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> quality.QualityModel:
    return quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out()))


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.quality_scores(docs, quality_model(spark, data_dir, docs), keep=["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a reader sees of every web page."""
    return html_text.page_texts(read_table(spark, data_dir, "pages"), keep=["page_id", "url"])


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    found = language_id.predicted_languages(docs, language_id.fit_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits", "rejected")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    return token_alignment.token_alignment(read_table(spark, data_dir, "documents"))


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in wording, and their most typical terms."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))
