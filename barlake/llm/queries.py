"""Corpus jobs over the tables of one data folder, each ``(spark, data_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm import decontamination, hard_negatives, host_reputation, line_templates, near_duplicates, packing
from barlake.llm import page_text, token_alignment, token_files, toxicity
from barlake.session import work_dir

#: Tokens of a training sequence.
SEQUENCE = 4096
URL_RULES = [
    host_reputation.Rule("allow", "com", "/"),
    host_reputation.Rule("block", "example.com", "/en/"),
    host_reputation.Rule("allow", "www.example.com", "/en/"),
    host_reputation.Rule("block", "net", "/es/"),
    host_reputation.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how many of their words do."""
    return decontamination.find_benchmark(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of each document in training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), _tokenizer(), end_id=1, capacity=SEQUENCE)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without the lines whose template an earlier document has."""
    cleaned = line_templates.drop_repeated_lines(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "dropped_lines", "text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), size=3, percent=90)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents, write them to token-id files, and read each document's ids back."""
    path = work_dir(spark, "token-ids")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer(), end_id=2)
    return token_files.read_token_files(spark, path)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score(docs, toxicity.fit(docs, _table(spark, folder, "labels").filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow, by url rules and by how good the labelled pages of their host are.

    A page has the labels of the document with its number; low quality or toxicity make it bad.
    """
    labels = _table(spark, folder, "labels")
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    outcomes = labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return host_reputation.judge_urls(_table(spark, folder, "pages"), URL_RULES, outcomes)


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector and its five nearest of the same label, the best rows of other labels.

    Every seventh vector has the next label, so that anchors also meet near vectors that are labelled differently.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.hard_negatives(rows, F.col("id") % 100 == 0)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each page."""
    return page_text.main_text(_table(spark, folder, "pages"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in each document."""
    files = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    return token_alignment.align_tokens(_table(spark, folder, "documents"), *files)
