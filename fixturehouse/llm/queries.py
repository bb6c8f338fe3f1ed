"""The corpus jobs over the tables of one folder, as functions of (spark, data_dir)."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturehouse.llm import (decontamination, jaccard_join, language_id, license_scan, piece_codec, pseudonyms, quality_classifier,
                              quality_rules, repeated_passages, token_counts, web_archive)
from fixturehouse.llm.batches import fold

#: Pseudonyms can be undone with their secret. Without one in the environment, it is
#: new in every process, so only the results of one process stay linked.
SECRET = os.environ.get("PSEUDONYM_SECRET") or secrets.token_hex(32)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _with_fold(result: DataFrame) -> DataFrame:
    first, *rest = result.columns
    return result.select(first, (fold(first) == 1).alias("held_out"), *rest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"]
    return quality_rules.judge(_table(spark, data_dir, "documents")).select(*names)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by the word-end BPE vocabulary."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third is held out from learning."""
    docs = _table(spark, data_dir, "documents")
    return _with_fold(language_id.identify(docs, docs.filter(fold("doc_id") != 1)))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents"), SECRET)


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back, in capture order."""
    return web_archive.archive_round_trip(_table(spark, data_dir, "pages"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third is held out from learning."""
    labels = _table(spark, data_dir, "labels").filter(fold("doc_id") != 1)
    return _with_fold(quality_classifier.classify(_table(spark, data_dir, "documents"), labels))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    pieces = piece_codec.encode_pieces(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return pieces.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 four-word n-grams."""
    return jaccard_join.similar_groups(_table(spark, data_dir, "documents"), n=4, percent=85)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document without passages of 35 words that occur again."""
    kept = repeated_passages.without_repeats(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def license_digest(found: DataFrame) -> DataFrame:
    """Labels, and the number and bounds of the phrases, from the places of license notices."""
    phrases = F.filter("places", lambda p: p["exact"])
    starts = F.transform(phrases, lambda p: p["start"])

    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("places")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda p: p["share"])), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices of every document."""
    return license_digest(license_scan.find_licenses(_table(spark, data_dir, "documents")))
