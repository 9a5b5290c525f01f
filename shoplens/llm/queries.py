"""The corpus operators as jobs over a folder of source tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import fingerprints, languages, main_text, near_documents, near_vectors, packing, pieces, quality, repeated_passages, resampling, surrogates, toxicity


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _remainder(key: str, divisor: int) -> Column:
    """A document's fixed share of the corpus, from the CRC of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def packed_sequences(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's tokens as sequences of power-of-two lengths, with a checksum of each."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    packed = packing.pack(_table(spark, sf_dir, "documents"), vocabulary)
    return packed.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"), "bucket",
    )


def piece_round_trips(spark: SparkSession, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded into sentence pieces and decoded again, as digests."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_texts(_table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id", "n_tokens", F.sha2(F.col("ids").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score, learned from labels outside a held-out third."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder("doc_id", 3) == 1, F.lit(False))
    model = quality.learn(documents, _table(spark, sf_dir, "labels").where(~held_out))
    return quality.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learned from documents outside a held-out fifth."""
    documents = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    filters = languages.learn(documents.where(~held_out))
    return languages.identify(documents, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings of equal label linked at a cosine of 0.93, grouped by links."""
    return near_vectors.near_duplicates(_table(spark, sf_dir, "embeddings"), 0.93)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page with its length in characters."""
    return main_text.extract(_table(spark, sf_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents grouped by 80 % overlap of their runs of four words."""
    return near_documents.near_duplicates(_table(spark, sf_dir, "documents"), size=4)


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses when strings of 400 bytes that occur elsewhere go, and the text that stays.

    ``kept_text`` lacks what is left of characters that were cut in two;
    ``kept_sha256`` is of the exact bytes.
    """
    length = 400
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    texts, places = repeated_passages.repeated_strings(documents, length)
    changed = repeated_passages.without_places(texts, places).select(
        "key", "n_removed", "n_spans", F.sha2("kept", 256).alias("sha"), repeated_passages.as_text(F.col("kept")).alias("kept")
    )
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long")
    # longer texts are stored by key already, so only short ones move with their documents
    whole = documents.select(
        "doc_id", repeated_passages.text_key().alias("key"), size.alias("n_bytes"),
        F.sha2(text.cast("binary"), 256).alias("whole_sha"), F.when(size < length, text).alias("short"),
    )
    none = F.lit(0).cast("long")
    return whole.join(texts, "key", "left").join(changed, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("sha", "whole_sha").alias("kept_sha256"), F.coalesce("kept", "short", "text").alias("kept_text"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it are an edited version and the next document."""
    return fingerprints.compare_edits(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprints.as_text("fingerprint").alias("fingerprint"),
        fingerprints.as_text("edited_fingerprint").alias("edited_fingerprint"),
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )


def surrogate_documents(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its personal data and secrets replaced by surrogates.

    The key comes from the setting ``spark.shoplens.surrogateKey`` unless
    given, and is a fixed public one if neither is set.
    """
    key = key or spark.conf.get("spark.shoplens.surrogateKey", "public key for trials")
    return surrogates.replace_entities(_table(spark, sf_dir, "documents").select("doc_id", "text"), key)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's chance of being toxic, learned from labels outside a held-out fifth."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder("doc_id", 5) == 0, F.lit(False))
    model = toxicity.learn(documents, _table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn with a preference for words that benchmark texts use."""
    documents, benchmark = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark")
    return resampling.resample(documents, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
