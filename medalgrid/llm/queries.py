"""Corpus jobs of (spark, tables_dir): each runs one operator over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalgrid.llm import decontamination, hard_negatives, language_model, line_templates, near_duplicates, quality_rules, repeated_passages, repeated_strings, sentence_pieces, token_counts, vector_codes, warc
from medalgrid.session import broadcast_if_small, cut_lineage, new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality-rule measurements and verdict of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return quality_rules.apply_rules(docs).drop("text", "lang")


def tokenize_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode every document into piece ids, decode them again, and return digests of both."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = sentence_pieces.encode_texts(docs, model_path).drop("text")
    digests = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "ids",
    )
    return sentence_pieces.decode_ids(digests, model_path).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that are left without passages of earlier documents, as a digest."""
    kept = repeated_passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def remove_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that are left without 50-byte strings of earlier documents, as a digest."""
    kept = repeated_strings.remove_repeated_strings(_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that other documents have too."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_templates.drop_recurring_lines(docs).withColumnRenamed("text", "kept_text")


def link_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by 2-word shingles."""
    return near_duplicates.link_near_duplicates(_table(spark, tables_dir, "documents"), width=2)


def archive_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all pages into compressed archives and report every record as read back from them."""
    archives = warc.write_archives(_table(spark, tables_dir, "pages"), out_dir or new_run_dir(spark, "archives"))
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_ids", (F.size("item_ids") > 0).alias("contaminated"))


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the texts labelled as good."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0")
    return language_model.classify(_table(spark, tables_dir, "documents"), trusted)


def mine_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three hard negatives for each of the five positives of every 50th vector; every 7th label is shifted to stand for mislabelled rows."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(_table(spark, tables_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 50 == 0)


def compress_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-byte code and squared error of every vector, with the error summed by label."""
    vectors = _table(spark, tables_dir, "embeddings")
    codebooks = vector_codes.learn_codebooks(vectors)
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    codes = cut_lineage(vector_codes.encode_vectors(vectors.select("vec_id", "label", "embedding"), codebooks).drop("embedding"))
    by_label = codes.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(broadcast_if_small(by_label), F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda entry: F.lower(F.lpad(F.hex(entry), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"),
    )


def count_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
