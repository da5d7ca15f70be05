import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from branchvoice.llm import packing, queries, tables
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    read_records,
    make_document,
    with_conflicting_columns,
)


def reference_chunks(records, tokenizer_path, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for row in records:
        token_ids = [
            *tokenizer.encode(row["text"] or "", add_special_tokens=False).ids,
            2,
        ]
        start = 0
        while start < len(token_ids):
            length = min(max_length, 1 << (len(token_ids) - start).bit_length() - 1)
            yield row["doc_id"], start, length, len(token_ids), np.array(
                token_ids[start : start + length], "<u4"
            ).tobytes()
            start += length


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_match_full_text_tokenization(spark, vocabulary):
    edge_case_text = (
        "It's <|endoftext|> x<|endoftext|>, <|ENDOFTEXT|> é \u0301a 12.5,. "
    )
    edge_case_text += "A.,b DON'T. 's. \x1c \x85 a b ...  . Ab, ab ,"
    records = [
        *edge_case_documents(),
        make_document(1, edge_case_text),
        make_document(2, "a " * 255),
        make_document(3, "a " * 256),
    ]
    records.append(
        make_document(
            4, " ".join(f"{chr(code)}a{chr(code)}." for code in range(0x20, 0x250))
        )
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    actual = packing.pack_sequences(
        with_conflicting_columns(make_documents_df(spark, records)),
        tokenizer_path,
        end_id=2,
        max_length=256,
    ).collect()
    assert Counter(
        tuple(row[:4]) + (bytes(row.token_ids),) for row in actual
    ) == Counter(reference_chunks(records, tokenizer_path, 256))
    assert len({row.sequence_id for row in actual}) == len(actual)
    assert all(row.offset == 0 and row.length == 1 << row.bucket for row in actual)
    lengths = [row.length for row in sorted(actual, key=lambda row: row.sequence_id)]
    assert lengths == sorted(lengths)


def test_query_returns_checksum_for_each_chunk(spark, small_dir):
    actual = queries.pack_documents(spark, small_dir).select(
        "doc_id", "start", "length", "doc_tokens", "ids_crc32"
    )
    expected_chunks = reference_chunks(
        read_records(small_dir), tables.get_tokenizer_path(), 4096
    )
    assert sorted(map(tuple, actual.collect())) == sorted(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in expected_chunks
    )


def test_output_is_partitioned_by_length(spark, tmp_path):
    sequences = packing.pack_sequences(
        make_documents_df(spark, [make_document(1, "a b c d"), make_document(2, None)]),
        tables.get_tokenizer_path(),
        2,
    )
    packing.write_buckets(sequences, str(tmp_path / "packed"))
    assert sorted(path.name for path in (tmp_path / "packed").glob("length=*")) == [
        "length=1",
        "length=4",
    ]


def test_handles_empty_table_and_empty_text(spark):
    assert (
        packing.pack_sequences(
            make_documents_df(spark, []), tables.get_tokenizer_path(), 2
        ).count()
        == 0
    )
    (sequence,) = packing.pack_sequences(
        make_documents_df(spark, [make_document(1, "")]), tables.get_tokenizer_path(), 2
    ).collect()
    assert bytes(sequence.token_ids) == b"\x02\0\0\0"


def test_max_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        packing.pack_sequences(
            make_documents_df(spark, []),
            tables.get_tokenizer_path(),
            2,
            max_length=1000,
        )
