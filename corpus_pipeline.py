"""From raw documents to packed training sequences.

Four stages, each over everything its predecessor kept: documents in no known
language go, one document of each near-duplicate group stays, secrets are masked,
and what remains is packed into training sequences. Stages but the last return
the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lantern.llm import language, packing, secrets, simhash
from lantern.llm.batches import tokenizer_path
from lantern.session import run_folder
from lantern.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: null texts and texts without letters."""
    return docs.where(language.detected(language.train(docs))["lang"] != language.UNKNOWN)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id of each near-duplicate group.

    Of rows that repeat an id one stays; rows without an id can't be told apart and go.
    """
    groups = simhash.near_duplicates(docs, words=3, radius=2)
    firsts = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    masked = docs.withColumn("text", secrets.redacted("text"))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("bigint"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document's pieces and their places in 1024-token sequences."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), capacity=1024)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next reads it."""
    folder, docs = run_folder(spark, "corpus-pipeline"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
