"""Turns raw documents into a tokenized training corpus, stage by stage.

``run(spark, root)`` applies ``STAGES`` to the table ``documents`` below
``root``.  Each stage takes the documents that the one before it kept, and its
result is written to the shared folder, so a lost executor or a restart costs
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aidledger.llm import byte_pairs, contamination, line_dedup, ngram_join, quality
from aidledger.llm.corpus import keeping_columns, read_table, written


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop junk and toxic documents."""
    labels = read_table(spark, root, "labels")
    return keeping_columns(docs, ["doc_id", "text", "source", "lang"], lambda d: quality.good_documents(d, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first of each group of equal or nearly equal lines; documents left without a line go."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return ngram_join.one_of_each_group(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return contamination.without_benchmark(docs, read_table(spark, root, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each text's token ids."""
    return byte_pairs.encode_texts(docs, byte_pairs.vocabulary_file())


STAGES = [
    ("keep good documents", keep_good),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near copies", drop_near_copies),
    ("drop benchmark text", drop_benchmark_text),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The tokenized corpus made from the documents below ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
