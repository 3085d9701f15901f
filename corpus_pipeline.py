"""Turn raw documents into training tokens, one stage after another.

Each stage takes (spark, docs, tables_dir) and returns what it keeps; all but
the last return the columns of ``documents``. `run` writes every stage's result to the
shared folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalgrid.llm import decontamination, line_templates, near_duplicates, quality_rules, sentence_pieces
from medalgrid.session import new_run_dir


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.apply_rules(docs).where("kept").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut boilerplate lines; documents that held nothing else go."""
    cut = line_templates.drop_recurring_lines(docs)
    left = cut.where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    copies = near_duplicates.link_near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return decontamination.find_passages(docs, benchmark).where(F.size("item_ids") == 0).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document, an end id last."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentence_pieces.encode_texts(docs.select("doc_id", "lang", "source", "text"), model_path).drop("text")


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_boilerplate),
    ("near dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
