"""Queries that apply each corpus operator to a full table, given a Spark session and a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchvoice.llm import (
    embeddings,
    language,
    licenses,
    mixing,
    packing,
    privacy,
    repeats,
    simhash,
    tables,
    toxicity,
)


def pack_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the position in its document, checksum and bucket of each training sequence of up to 4,096 tokens."""
    chunks = packing.tokenize_and_split(
        tables.documents(spark, corpus_dir),
        tables.get_tokenizer_path(),
        tables.EOS_TOKEN_ID,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return packing.assign_length_buckets(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def group_similar_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and the smallest id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 2.
    """
    groups = simhash.near_duplicates(
        tables.documents(spark, corpus_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def scan_licenses(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's highest-coverage license (null if none) and all its notices as license:start:end."""
    scanned = licenses.detect_licenses(tables.documents(spark, corpus_dir))
    max_coverage = F.array_max("notices.coverage")
    return scanned.select(
        "doc_id",
        F.get(
            "notices.license",
            F.array_position("notices.coverage", max_coverage).cast("int") - 1,
        ).alias("license"),
        F.coalesce(max_coverage, F.lit(0.0)).alias("coverage"),
        F.size("notices").cast("long").alias("n_notices"),
        _format_spans(F.col("notices"), "license").alias("spans"),
    )


def group_similar_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and the smallest id in its connected component.

    Vectors are linked when they share a label and have a cosine similarity of at least 0.98.
    """
    return embeddings.find_near_duplicates(
        tables.read(spark, corpus_dir, "embeddings"), threshold=0.98
    )


def mix_sources(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the words sampled per document, with cyclic source weights 1, 2, 3 and at most three epochs per source."""
    sizes = mixing.measure(tables.documents(spark, corpus_dir))
    return mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes)).usage()


def remove_repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more; return per-document counts and a hash of the remaining text."""
    deduplicated = repeats.remove_duplicate_substrings(
        tables.read(spark, corpus_dir, "documents"), min_bytes=100
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def find_personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, a hash of the entity spans, and all entity and term spans."""
    sanitised = privacy.sanitise(
        tables.documents(spark, corpus_dir).select("doc_id", "text")
    )
    entities = F.filter("spans", lambda span: span["kind"].isin(*privacy.ENTITY_KINDS))

    def count_entities(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitised.select(
        "doc_id",
        *map(count_entities, privacy.ENTITY_KINDS),
        F.sha2(_format_spans(entities, "kind"), 256).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind").alias("spans"),
    )


def score_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the labels of the 20% holdout set."""
    docs = tables.documents(spark, corpus_dir)
    model = toxicity.train(docs, tables.read_training_labels(spark, corpus_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", tables.held_out().alias("held_out"), "score", predicted
    )


def identify_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language with profiles trained without the 20% holdout set."""
    docs = tables.documents(spark, corpus_dir)
    profiles = language.train_profiles(docs.filter(~tables.held_out()))
    return profiles.identify(docs).select(
        "doc_id", tables.held_out().alias("held_out"), "lang_pred", "score"
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", span[label_field], span["start"], span["end"]
            ),
        ),
        ",",
    )
