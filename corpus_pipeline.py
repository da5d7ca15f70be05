"""Pipeline that turns raw documents into training sequences: filter, deduplicate, sanitise, mix and pack.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All but the last return the
columns of ``documents`` and drop any others. Nulls, duplicate rows and empty tables are handled as defined by the
operators in :mod:`branchvoice.llm`.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchvoice.llm import mixing, packing, privacy, simhash, tables, toxicity
from branchvoice.session import build_session
from branchvoice.sources import files, scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop those predicted toxic. Null and empty texts are kept."""
    model = toxicity.train(docs, tables.read_training_labels(spark, sf_dir))
    return model.keep_clean(docs.select(*tables.DOCUMENT_COLUMNS))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(
        docs.select(*tables.DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it. All rows are kept, and ``n_chars`` is recomputed for masked texts."""
    masked_df = privacy.sanitise(docs.select(*tables.DOCUMENT_COLUMNS))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).drop("spans")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources using cyclic weights of 1, 2 and 3.

    Each document appears zero to three times under its original id. Documents with no words are dropped.
    """
    source_sizes = mixing.measure(docs)
    return mixing.plan_mix(
        source_sizes, mixing.assign_cyclic_weights(source_sizes)
    ).apply(docs.select(*tables.DOCUMENT_COLUMNS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into power-of-two sequences of up to 4,096 token ids with checksums."""
    sequences = packing.pack_sequences(
        docs, tables.get_tokenizer_path(), tables.EOS_TOKEN_ID
    )
    return sequences.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", sanitise),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training sequences for the documents in ``sf_dir``, materialising each stage's output as Parquet."""
    docs = tables.documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = scratch.stored(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus into training sequences, in one folder per length."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = build_session()
    if files.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    packing.write_buckets(run(spark, args.corpus), args.output)


if __name__ == "__main__":
    main()
