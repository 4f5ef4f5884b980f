"""Queries that apply the corpus operators to whole tables of a data folder.

Each takes a session and the folder's path and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import language, mixing, neighbours, phrases, pieces, quality, secrets, simhash, sketches, substrings, tokens


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document under merge-dropout, and whether they decode to its text."""
    vocabulary = pieces.Pieces.load(pieces.default_model())
    return pieces.encode_documents(_table(spark, data_dir, "documents"), vocabulary)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes: 150% of all words, by source weight."""
    return mixing.mix(sized(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")))


def sized(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Input of the mix: doc_id, source, size in words, and a quality weight from the labels.

    Documents labelled good weigh 2, documents labelled bad 0.5 and all others 1.
    """
    quality = labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    weight = F.when(F.col("label") == 1, 2.0).when(F.col("label") == 0, 0.5).otherwise(1.0)
    slim = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return slim.join(quality, "doc_id", "left").select("doc_id", "source", "size", weight.alias("quality"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document, and the first document of its group of near copies."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def _remainder(parts: int):
    """Share of a document in held-out tests: crc32 of its doc_id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the three quarters that are not held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = _remainder(4) == 2
    model = language.fit_sample(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of the two thirds that are not held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = _remainder(3) == 1
    model = quality.fit_sample(docs, _table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets and false alarms in every document, judged by a forest trained on the clear cases."""
    return secrets.reported(secrets.scan(_table(spark, data_dir, "documents")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def version_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paragraph sketches of every document and an edited version, and how alike they are."""
    return sketches.compare(sketches.with_edits(_table(spark, data_dir, "documents")))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document without the passages that an earlier document has too."""
    kept = substrings.dedup(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of each language whose words occur together far more often than by chance."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    return tokens.document_tokens(_table(spark, data_dir, "documents"), tokens.Merges.load(tokens.default_merges()))
