"""From raw documents to packed training sequences, one stage after another.

Each stage takes a Spark session, the documents that the stage before has kept
and the folder of source tables. Its result is written before the next one
reads it, so a lost executor costs part of one stage. A new run starts over.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import near_documents, packing, quality, repeated_passages, surrogates
from shoplens.sources.tables import shared_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Somewhat less than fifty words take.
PASSAGE_BYTES = 250


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier finds bad."""
    model = quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.score(docs, model).where("quality_score >= 0.5").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its runs of five words.

    That is the one with the smallest doc_id; of its repeated rows, one.
    """
    docs = docs.select(COLUMNS)
    groups = near_documents.near_duplicates(docs)
    gone = groups.where(~F.col("kept")).select("doc_id").distinct()
    numbered = docs.join(gone, "doc_id", "left_anti")
    return numbered.dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of ``PASSAGE_BYTES`` or more that occur more than once.

    A character that is cut in two goes wholly. Documents that lose all their
    text stay as empty ones.
    """
    docs = docs.select(COLUMNS).withColumn("key", repeated_passages.text_key())
    changed = repeated_passages.remove_repeats(docs, PASSAGE_BYTES).select("key", repeated_passages.as_text(F.col("kept")).alias("kept"))
    text = F.coalesce("kept", "text")
    return docs.join(changed, "key", "left").withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put keyed surrogates in place of personal data and secrets."""
    key = spark.conf.get("spark.shoplens.surrogateKey", "public key for trials")
    done = surrogates.replace_entities(docs.select(COLUMNS), key)
    return done.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into sequences of power-of-two lengths."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the folder's documents through all stages; the packed sequences."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
