import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from branchvoice.llm import queries, repeats, suffix_sorting
from branchvoice.llm.suffix_sorting import sort_suffixes
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_records,
    make_document,
    with_conflicting_columns,
)


def reference_remove_repeats(records, length):
    seen = set()
    rows = [(row["doc_id"], (row["text"] or "").encode()) for row in records]
    for doc_id, data in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1])
    ):
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - length + 1):
            if data[offset : offset + length] in seen:
                duplicate_mask[offset : offset + length] = b"x" * length
            seen.add(data[offset : offset + length])
        removed_spans = tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        )
        yield doc_id, len(data), removed_spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def run_repeat_removal(docs, length, **options):
    rows = repeats.remove_duplicate_substrings(docs, length, **options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in rows
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 30, b"a" * 70]), max_size=20
    ),
    st.integers(8, 100),
)
def test_deep_shallow_sort_matches_builtin_sort(parts, depth):
    data = b"".join(parts)
    starts = np.arange(max(0, len(data) - depth + 1))
    order, is_group_start = sort_suffixes(data, starts, starts % 2, depth)
    keys = sorted(
        ((start % 2, data[start : start + depth]), start) for start in starts.tolist()
    )
    assert order.tolist() == [start for _, start in keys]
    assert is_group_start.tolist() == [
        i == 0 or key != keys[i - 1][0] for i, (key, _) in enumerate(keys)
    ]


def test_query_matches_brute_force(spark, medium_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, removed_spans, retained_bytes in reference_remove_repeats(
            read_records(medium_dir), 100
        )
    ]
    assert (
        sorted(
            map(tuple, queries.remove_repeated_passages(spark, medium_dir).collect())
        )
        == expected
    )


@pytest.mark.parametrize("max_bucket", [2048, 3])
def test_edge_cases_boilerplate_and_periodic_text_match_brute_force(
    spark, setting, max_bucket
):
    passage = generate_text(50, 70)
    line = generate_text(51, 9)
    records = [
        *edge_case_documents(),
        *(
            make_document(
                i,
                f"{generate_text(100 + i, i)} {passage if i % 2 else line} {generate_text(200 + i, 20)}",
            )
            for i in range(60)
        ),
        *(make_document(100 + i, passage) for i in range(40)),
        make_document(200, "1" + passage[:99] + "1"),
        make_document(201, "2" + passage[:100] + "2"),
        make_document(202, "é漢" * 400),
        make_document(203, "y" * 100),
        make_document(204, "x" * 101),
        make_document(9100, generate_text(5, 40_000)[60_000:70_000]),
    ]
    with setting("spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = run_repeat_removal(
            with_conflicting_columns(make_documents_df(spark, records)),
            100,
            max_bucket=max_bucket,
        )
    assert actual == Counter(reference_remove_repeats(records, 100))


@pytest.mark.parametrize("length", [8, 13])
def test_short_repeats_over_binary_alphabet_in_small_batches(spark, setting, length):
    rng = random.Random(length)
    records = [
        make_document(i, "".join(rng.choices("ab", k=rng.randint(0, 60))))
        for i in range(80)
    ]
    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert run_repeat_removal(
            make_documents_df(spark, records), length, max_bucket=20
        ) == Counter(reference_remove_repeats(records, length))


def test_anchors_are_independent_of_input_row_order(spark, setting):
    rows = [(i, generate_text(i % 5, 40).encode()) for i in range(30)]

    def collect_anchors(input_rows):
        texts_df = spark.createDataFrame(input_rows, "doc long, data binary").coalesce(
            1
        )
        return sorted(repeats._compute_anchors(texts_df, 100).collect())

    with setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert collect_anchors(rows) == collect_anchors(rows[::-1])


def test_empty_table(spark):
    assert not run_repeat_removal(make_documents_df(spark, []), 100)


def test_trie_is_built_only_for_unsorted_groups_of_three_or_more(monkeypatch):
    trie_calls = []
    build_trie = suffix_sorting._blind_trie
    monkeypatch.setattr(
        suffix_sorting,
        "_blind_trie",
        lambda keys, indices: trie_calls.append(indices) or build_trie(keys, indices),
    )
    endings = {"a": "xxxx", "b": "yx", "c": "xxy", "d": "yxy"}
    windows = [
        (prefix_char * 99 + last_char).encode()
        for prefix_char, last_chars in endings.items()
        for last_char in last_chars
    ]
    order, is_group_start = sort_suffixes(
        b"".join(windows), np.arange(12) * 100, np.zeros(12), 100
    )
    assert order.tolist() == sorted(range(12), key=windows.__getitem__)
    assert np.flatnonzero(is_group_start).tolist() == [0, 4, 5, 6, 8, 9, 10]
    assert trie_calls == [[9, 10, 11]]


def test_short_texts_are_hashed_in_batches_without_changing_segments(monkeypatch):
    texts = [generate_text(i, i).encode() for i in range(60)] + [
        b"x" * size for size in (100, 0, 400, 99, 101, 70_000, 100)
    ]
    unbatched_segments = [
        (*segment[:2], i)
        for i, text in enumerate(texts)
        for segment in zip(*repeats._segments([text], 100))
    ]
    calls, window_hashes = [], repeats._window_hashes
    monkeypatch.setattr(
        repeats,
        "_window_hashes",
        lambda *args: calls.append(args) or window_hashes(*args),
    )
    assert list(zip(*repeats._segments(texts, 100))) == unbatched_segments
    assert len(calls) == 2
