from statistics import mean

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from branchvoice.llm.minhash import MinHash, to_hex
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    make_document,
    with_conflicting_columns,
)


def shingles(text):
    words = text.encode().lower().split()
    return {b" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def estimate_similarities(spark, minhash, pairs):
    pairs_df = spark.createDataFrame(pa.table(list(zip(*pairs)), ["left", "right"]))
    similarity = minhash.likeness(
        minhash.fingerprint(F.col("left")), minhash.fingerprint(F.col("right"))
    )
    return [row[0] for row in pairs_df.select(similarity).collect()]


def test_bins_hold_min_hash_and_densification_fills_empty_bins(spark):
    minhash, text = MinHash(), generate_text(1, 40)
    hashes = [xxhash.xxh64_intdigest(shingle, 42) >> 1 for shingle in shingles(text)]
    binned_df = make_documents_df(spark, [make_document(1, text)]).select(
        minhash._bin_minima(F.col("text")).alias("minima")
    )
    minima, densified = binned_df.select(
        "minima", minhash._densify(F.col("minima"))
    ).first()
    assert minima == [
        min((value for value in hashes if value >> 56 == bin_index), default=None)
        for bin_index in range(128)
    ]
    assert all(
        original in (None, filled) for original, filled in zip(minima, densified)
    )
    assert set(densified) == set(minima) - {None}


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(bins=512, bits=1), MinHash(bins=256, bits=2)]
)
@pytest.mark.parametrize("words", [8, 40, 600])
def test_estimate_is_unbiased_for_short_and_long_texts(spark, minhash, words):
    pairs = [
        (
            generate_text(seed, words),
            f"{generate_text(seed, words * 3 // 4)} {generate_text(1000 + seed, words // 4)}",
        )
        for seed in range(60)
    ]
    exact_jaccard = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    errors = [
        estimate - exact
        for estimate, exact in zip(
            estimate_similarities(spark, minhash, pairs), exact_jaccard
        )
    ]
    assert abs(mean(errors)) < 0.02
    assert mean(map(abs, errors)) < 0.05


def test_similarity_of_unrelated_and_equivalent_texts(spark):
    unrelated = [(f"word{i}", f"other{i}") for i in range(600)] + [
        ("", "word"),
        (generate_text(1, 500), generate_text(2, 500)),
    ]
    assert all(
        0 <= value < 0.07
        for value in estimate_similarities(spark, MinHash(), unrelated)
    )
    assert (
        estimate_similarities(
            spark, MinHash(), [(None, ""), (" \n", ""), ("A  b", "a\tB")]
        )
        == [1.0] * 3
    )


def test_fingerprints_edge_cases_without_python_udf_or_shuffle(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, edge_case_documents())
    ).checkpoint()
    fingerprinted_df = MinHash().add_fingerprints(docs)
    assert fingerprinted_df.columns == docs.columns
    assert not any(
        operator in get_physical_plan(fingerprinted_df)
        for operator in ("Python", "Arrow", "Exchange")
    )
    actual = fingerprinted_df.select("text", to_hex(F.col("fingerprint"))).collect()
    assert [len(hex_fingerprint) for _, hex_fingerprint in actual] == [256] * len(
        edge_case_documents()
    )
    assert len({hex_fingerprint for _, hex_fingerprint in actual}) == len(
        {(text or "").strip() for text, _ in actual}
    )
    assert MinHash().add_fingerprints(make_documents_df(spark, [])).collect() == []
