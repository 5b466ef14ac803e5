"""The corpus jobs as functions of (spark, tables_dir) over stored Parquet tables.

Tokenizer files are taken from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.decontamination import benchmark_overlaps
from frostline.llm.line_dedup import deduplicate_lines
from frostline.llm.main_text import extract_main_text, train_element_model
from frostline.llm.near_duplicates import near_duplicates
from frostline.llm.packing import pack_documents
from frostline.llm.quality_neighbours import score_quality, train_neighbour_vote
from frostline.llm.quality_rules import choose_cutoffs, quality_rules
from frostline.llm.sharding import shard_by_bytes
from frostline.llm.token_files import token_digests, write_token_files
from frostline.llm.url_filter import common_words, judge_addresses, learn_address_model, seed_model
from frostline.llm.whitening import whiten
from frostline.session import work_path

#: Share of documents, by hashed id, that models never see.
HELD_OUT_FOLD = "coalesce(crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0, false)"
GOOD_SCORE = 0.3

#: Hosts and path prefixes that are settled without the word model.
ADDRESS_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Article text of every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, train_element_model())
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from labels outside the held-out fold."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = train_neighbour_vote(docs, labels.where(f"NOT {HELD_OUT_FOLD}"))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id", F.expr(HELD_OUT_FOLD).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of at most 2,048 tokens that hold all documents."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items and the extent."""
    return benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines that no earlier one has."""
    return deduplicate_lines(_table(spark, tables_dir, "documents")).select("doc_id", "text", "removed_lines")


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of all documents, written and read back: place and checksum of each."""
    docs = _table(spark, tables_dir, "documents")
    files = write_token_files(docs, work_path(spark, "token-files"), tokenizer_file("byte_bpe_50k.json"))
    return token_digests(spark, files).withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of similar documents of each document, by four-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"), words_per_shingle=4)


def address_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rules and by words counted over all pages."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    model = learn_address_model(pages, seed_model(common_words(tokenizer_file("word_bpe_49k.json"))))
    return judge_addresses(pages.select("page_id", "url"), ADDRESS_RULES, model).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_rules(docs, choose_cutoffs(docs, _table(spark, tables_dir, "labels"))).select("doc_id", "quality.*")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of equal bytes: shard and slot of each document."""
    docs = _table(spark, tables_dir, "documents")
    digest = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return shard_by_bytes(docs.select("doc_id", "text"), 16).select(
        "doc_id", "size", digest.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen strongest whitened components of every embedding."""
    return whiten(_table(spark, tables_dir, "embeddings"), components=16, scale=64, offset=1_000_000)
