"""The corpus pipeline: from collected documents to counted tokens.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps, with
the columns of ``documents``; the last returns the digests of their tokens. Between
stages the documents are written as Parquet, so that a failure repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import byte_bpe, decontaminate, jaccard_join, line_dedup, queries
from skein.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Toxic documents go."""
    judged = queries.judge_documents(docs, queries.read_table(spark, tables_dir, "labels"))
    return judged.where("NOT is_toxic").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Runs of lines that occur earlier go, and documents that consisted of them."""
    shorter = line_dedup.dedup_lines(docs).where("NOT (n_removed_lines > 0 AND trim(text) = '')")
    counted = F.when(F.col("n_removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return shorter.withColumn("n_chars", counted.cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that are nearly the same, the one with the smallest id stays."""
    return jaccard_join.drop_similar(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontaminate.drop_contaminated(docs, queries.read_table(spark, tables_dir, "benchmark"))


def count_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The number of tokens of each document, and hashes of its ids and their decoded bytes."""
    digests = byte_bpe.token_digests(F.col("text"), queries.tokenizer_ranks())
    return docs.select("doc_id", digests.alias("d")).select("doc_id", "d.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", count_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the result of the last."""
    folder = run_folder(spark, "corpus")
    docs = queries.read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
