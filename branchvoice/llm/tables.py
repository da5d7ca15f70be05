"""Readers for corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchvoice.operators.partitioning import repartition_small_input
from branchvoice.sources import files

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(
        files.require_path(spark, f"{corpus_dir}/{table}.parquet", f"table {table}")
    )


def documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return repartition_small_input(read(spark, corpus_dir, "documents"), "doc_id")


def held_out() -> Column:
    """Return a predicate for the 20% holdout set, which is reserved for evaluation. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True)
    )


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read(spark, corpus_dir, "labels").filter(~held_out())


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the tokenizer used to pack corpora.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
