"""Ready-to-run jobs over a folder of `documents`, `labels`, `benchmark` and `embeddings` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.llm import chat, decontamination, filter_audit, fingerprints, jaccard, language, packing, pii, quality, secrets
from tenurelens.llm import vector_codes, vector_search
from tenurelens.llm.sampling import fold_of
from tenurelens.llm.working import stored

QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 3, 1
GOOD_SCORE = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, similarity of 0.9."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"), jaccard.Similarity(words=3, percent=90))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return pii.pii_digest(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from models of the documents outside the held-out fold."""
    documents = _table(spark, folder, "documents")
    held_out = fold_of(F.col("doc_id"), LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    model = language.fit_languages(documents, documents.where(~held_out).select("doc_id", F.col("lang").alias("label")))
    return language.identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "cross_entropy", "accepted")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document, encoded ones included."""
    return secrets.secrets_digest(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector against all vectors."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector"))
    return vector_search.top_products(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat benchmark items."""
    return decontamination.contamination_digest(
        decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents, packed into sequences of up to 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_path(), with_ids=False)


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    """The quality model of a folder's labels, fitted outside the held-out fold."""
    labels = _table(spark, folder, "labels").where(fold_of(F.col("doc_id"), QUALITY_FOLDS) != QUALITY_HELD_OUT)
    return quality.fit_quality(_table(spark, folder, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    scores = quality.score_quality(_table(spark, folder, "documents"), quality_model(spark, folder))
    return scores.select("doc_id", (fold_of(F.col("doc_id"), QUALITY_FOLDS) == QUALITY_HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def chat_transcripts(turns: DataFrame) -> DataFrame:
    """Sizes and digests of formatted conversations, read back from the transcripts."""
    return chat.transcript_digest(chat.format_conversations(turns))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language, in every order they could run in."""
    return filter_audit.audit_orders(filter_audit.failure_counts(_table(spark, folder, "documents"), _table(spark, folder, "labels")))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen-byte codes of all vectors and what they lose."""
    return vector_codes.compress_vectors(_table(spark, folder, "embeddings"))


def compared_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts, and how alike they are to those of an edited version and of another text.

    `texts` has doc_id, text, edited and next_id, the id of the other text.  Besides that,
    n_near counts the other texts that differ in at most three bits.
    """
    versions = texts.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.explode(F.array(
        F.struct(F.lit(None).cast("string").alias("sha256"), F.col("text").alias("text")),
        F.struct(F.sha2("edited", 256).alias("sha256"), F.col("edited").alias("text")))).alias("v")).select(
        "doc_id", "next_id", "n_chars", F.col("v.sha256").alias("edited_sha256"), F.col("v.text").alias("text"))
    found = stored(fingerprints.fingerprints(versions, ("doc_id", "next_id", "n_chars", "edited_sha256")))
    own = fingerprints.near_counts(found.where("edited_sha256 is null").drop("edited_sha256"))
    edited = found.where("edited_sha256 is not null").select("doc_id", "edited_sha256", F.col("fingerprint").alias("edited_fingerprint"))
    following = own.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return own.join(edited, "doc_id").join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprints.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"), "n_near")
