"""From raw documents to packed training sequences, in five stages.

    python corpus_pipeline.py TABLES_DIR

Each stage takes the documents that the one before kept, and its result is stored before the next
one starts, so a lost executor costs no more than part of a stage. All stages but the last return
the columns of the documents table.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm.decontamination import without_leaks
from frostline.llm.line_dedup import deduplicate_lines
from frostline.llm.near_duplicates import near_duplicates
from frostline.llm.packing import pack_documents
from frostline.llm.quality_rules import choose_cutoffs, quality_rules
from frostline.llm.queries import tokenizer_file
from frostline.session import build_session, work_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep, with cutoffs set by the labels table."""
    cutoffs = choose_cutoffs(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules(docs, cutoffs).where("quality.kept").select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those left without text go."""
    left = deduplicate_lines(docs).where(F.col("text").rlike(r"(?U)\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word shingles and a similarity of 0.8."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.expr("doc_id <=> kept_id"), "left_semi")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark table."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of a document in training sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the result of the last."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session("corpus-pipeline"), sys.argv[1]).groupBy().agg(
        F.countDistinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens")
    ).show()
