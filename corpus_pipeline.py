"""From raw documents to training tokens, in stages that are written in between."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fixturehouse.llm import decontamination, jaccard_join, piece_codec, pseudonyms, quality_rules
from fixturehouse.llm.batches import stored
from fixturehouse.llm.queries import SECRET

#: Keys of rows to drop are broadcast up to this number (some 40 bytes each), else shuffled.
BROADCAST_ROWS = 500_000


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key that only repeated rows share, in the order of doc_id."""
    number = F.coalesce(F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.lit("none"))
    return docs.withColumn("row_key", F.concat_ws(":", number, F.hex(F.xxhash64("text"))))


def _without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    gone = stored(gone.select("row_key").distinct())
    return docs.join(F.broadcast(gone) if gone.count() <= BROADCAST_ROWS else gone, "row_key", "left_anti")


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    rows = _keyed(docs)
    return _without(rows, quality_rules.judge(rows, key="row_key").filter("NOT kept")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates
    (four fifths of their five-word n-grams shared), and one of repeated rows."""
    rows = _keyed(docs)
    groups = stored(jaccard_join.similar_groups(rows, n=5, percent=80, key="row_key"))
    kept = _without(rows, groups.filter("row_key <> component_id"))
    repeated = stored(groups.filter("row_key = component_id").groupBy("row_key").count().filter("count > 1").select("row_key"))
    if not repeated.isEmpty():
        once = kept.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
        kept = _without(kept, repeated).unionByName(once)
    return kept.select(docs.columns)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that contain an item of the benchmark."""
    rows = _keyed(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(rows, decontamination.contaminated(rows, benchmark, key="row_key")).select(docs.columns)


def private_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms."""
    return pseudonyms.with_pseudonyms(docs, SECRET).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """SentencePiece ids of every document, with a digest of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_codec.encode_pieces(docs, model).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("pseudonyms", private_documents),
    ("sentencepiece", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
