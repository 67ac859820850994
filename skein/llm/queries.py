"""The operators of this package, applied to the tables of a folder.

Each function takes (spark, tables_dir), reads whole Parquet tables and returns a row
per document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import (
    byte_bpe,
    collocations,
    decontaminate,
    hilbert_shards,
    html_text,
    jaccard_join,
    line_dedup,
    passages,
    personal_data,
    quality_rules,
    toxicity,
    url_rules,
)
from skein.sources import table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with earlier ones, exactly or nearly."""
    return passages.shared_passages(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents: a row per document and item."""
    found = decontaminate.find_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return found.select("doc_id", "item_id", "share")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every document and whether learned rules keep it."""
    documents = read_table(spark, tables_dir, "documents")
    rows, bad = quality_rules.labelled_statistics(documents, read_table(spark, tables_dir, "labels"))
    return quality_rules.filter_by_quality(documents, quality_rules.learn_rules(rows, bad))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(read_table(spark, tables_dir, "pages"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and how many others are like it."""
    found = jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "class_id", "n_links")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with hashes of its ids and of their decoded bytes."""
    digests = byte_bpe.token_digests(F.col("text"), tokenizer_ranks())
    return read_table(spark, tables_dir, "documents").select("doc_id", digests.alias("d")).select("doc_id", "d.*")


def tokenizer_ranks() -> dict[bytes, int]:
    """The ranks of the vocabulary in the folder that TOKENIZER_DIR names on the driver."""
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the runs of lines that occur earlier."""
    return line_dedup.dedup_lines(read_table(spark, tables_dir, "documents"))


def toxicity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is poor and toxic, and whether it is judged toxic."""
    documents = read_table(spark, tables_dir, "documents")
    judged = judge_documents(documents, read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "toxicity.*", "is_toxic")


def judge_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with toxicity verdicts, learned from the marks for quality and toxicity.

    Poor text is predicted first, as its probability helps to tell insults from noise.
    """
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    chain = toxicity.learn_toxicity(documents, marks, ("poor", "toxic"))
    return toxicity.judge_toxicity(documents, chain, "toxic")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    documents = read_table(spark, tables_dir, "documents")
    found = documents.select("doc_id", personal_data.personal_data(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, and by which rule."""
    url = F.col("url")
    return (
        read_table(spark, tables_dir, "pages")
        .select(
            "page_id",
            url_rules.url_host(url).alias("host"),
            url_rules.url_path(url).alias("path"),
            url_rules.judge(url).alias("judged"),
        )
        .select("page_id", "host", "path", "judged.*")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards along a curve through length, language and source.

    ``law`` says that the shards hold equally many rows, to one row.
    """
    documents = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id",
        "lang",
        "source",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = hilbert_shards.shard_rows(rows, ["lang", "source", "size"], 24, "doc_id")
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together most."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
