"""Corpus queries of ``(spark, base_dir)`` over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreflow.llm import (embedding_dedup, filter_audit, line_dedup, ngram_join, packing, pii, quality_classifier, quality_rules, secret_scan,
                           sentencepiece_codec, token_counts, toxicity, whitening)
from shoreflow.sources.tables import read_table


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts, a digest of the pattern spans, and all spans."""
    found = secret_scan.secret_scan(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's word counts, compression ratios and quality verdict."""
    return quality_rules.quality_rules(read_table(spark, base_dir, "documents"))


def document_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's learned quality score; a fifth of the ids is never trained on."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, base_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scores = quality_classifier.quality_scores(docs, quality_classifier.train(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's toxicity category probabilities and verdict."""
    docs = read_table(spark, base_dir, "documents")
    chain = toxicity.train(docs, read_table(spark, base_dir, "labels"))
    return toxicity.toxicity(docs, chain)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document in sequences of at most 4096 tokens, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, base_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's token count as it is and after deleting its repeated lines."""
    trees = token_counts.token_trees(read_table(spark, base_dir, "documents"))
    cleaned = token_counts.recount(trees, token_counts.repeated_line_edits)
    return cleaned.select("doc_id", F.col("n_before").alias("n_tokens"), F.col("n_tokens").alias("n_tokens_cleaned"), "n_encoded")


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives its text back."""
    encoded = sentencepiece_codec.encode(read_table(spark, base_dir, "documents"))
    decoded = sentencepiece_codec.decode(encoded)
    return decoded.select("doc_id", F.size("ids").alias("n_ids"), "ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near copies (word 5-gram Jaccard similarity of 0.8 or more)."""
    return ngram_join.similar_documents(read_table(spark, base_dir, "documents"))


def similar_embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's number of near copies (cosine similarity of 0.95 or more) and its group."""
    return embedding_dedup.similar_embeddings(read_table(spark, base_dir, "embeddings"))


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the pattern spans, and all spans."""
    found = pii.personal_data(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", *(f"n_{kind}" for kind in pii.KINDS),
                        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five document filters remove from each language, in every order, and the good and toxic documents among it."""
    labels = read_table(spark, base_dir, "labels").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    failures = filter_audit.text_failures(read_table(spark, base_dir, "documents"), part="lang")
    return filter_audit.audit(failures.join(labels, "doc_id", "left").fillna(False, ["good", "toxic"]), "ABCDE", losses=("good", "toxic"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector's coordinates on the 16 main directions of all distinct vectors, each with variance one."""
    return whitening.whiten(read_table(spark, base_dir, "embeddings"))


def documents_without_shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's lines, those of them that ten or more documents share, and a digest of the rest."""
    cleaned = line_dedup.drop_shared_lines(read_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
