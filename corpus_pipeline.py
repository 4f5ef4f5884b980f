"""From raw documents to token ids for training, in five stages.

Each stage takes a session, the documents that the stage before it kept, and the data
folder.  ``run`` writes every stage's result as Parquet and reads it again for the next
one, so that a lost executor never sends the job further back than one stage.

Documents without a doc_id are kept: the first stage gives them one made from their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import jobs, language, mixing, pieces, secrets, simhash
from meterlens.session import fresh_folder


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a text in a known language; those without an id get one from their text."""
    docs = docs.withColumn("doc_id", simhash.own_id())
    return language.keep_identified(docs, language.fit_sample(docs))


def distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_first(docs)


def redacted(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets taken out of their texts."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return mixing.repeated(docs, mixing.mix(jobs.sized(docs, labels)))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; copies of one document are segmented each in its own way."""
    return pieces.encode_documents(docs, pieces.Pieces.load(pieces.default_model()), key=F.xxhash64("doc_id", "copy"))


STAGES = [
    ("language identification", identified),
    ("near-duplicate removal", distinct),
    ("secret redaction", redacted),
    ("source mixing", mixed),
    ("piece encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    folder = fresh_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
