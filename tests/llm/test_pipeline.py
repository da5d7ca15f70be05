"""The email address in these tests is fictitious."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from branchvoice.llm import privacy, tables
from branchvoice.sources import scratch
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    read_records,
    make_document,
    with_conflicting_columns,
)


def run_stages(spark, docs, data_dir):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = outputs[name] = scratch.stored(
            stage(spark, with_conflicting_columns(docs), data_dir)
        )
    return outputs


@pytest.fixture(scope="module")
def outputs(spark, medium_dir):
    records = [
        *read_records(medium_dir),
        *edge_case_documents(),
        make_document(8000, "the of ann@example.org"),
    ]
    return run_stages(spark, make_documents_df(spark, records), medium_dir)


def test_all_stages_except_last_return_document_columns(outputs):
    assert [tuple(df.columns) for df in outputs.values()][:-1] == [
        tables.DOCUMENT_COLUMNS
    ] * 4


def test_toxicity_stage_drops_toxic_and_keeps_clean_documents(outputs, medium_dir):
    retained_ids = {
        row.doc_id for row in outputs["toxicity"].select("doc_id").collect()
    }
    outcomes = Counter(
        (row["toxic"], row["doc_id"] in retained_ids)
        for row in read_records(medium_dir, "labels")
    )
    assert (
        outcomes[1, True] <= 0.1 * outcomes[1, False]
        and outcomes[0, False] <= 0.02 * outcomes[0, True]
    )
    assert {9001, 9002, None} <= retained_ids


def test_dedup_stage_removes_duplicate_texts(outputs):
    texts = [
        (row.text or "").strip() for row in outputs["simhash_near_dedup"].collect()
    ]
    assert len(texts) == len(set(texts)) > 0.8 * outputs["toxicity"].count()


def test_pii_stage_redacts_all_entities_and_preserves_row_count(outputs):
    redacted_df = outputs["pii"]
    assert redacted_df.count() == outputs["simhash_near_dedup"].count()
    assert (
        redacted_df.filter(F.size(privacy.find_entities(F.col("text"))) > 0).count()
        == 0
    )
    assert redacted_df.filter("doc_id = 8000").select("text", "n_chars").first() == (
        "the of [EMAIL]",
        14,
    )


def test_packing_preserves_all_tokens_of_each_sampled_copy(outputs):
    mixed_df = outputs["mixing"]
    assert mixed_df.subtract(outputs["pii"]).count() == 0
    copy_counts = dict(
        mixed_df.filter("doc_id BETWEEN 0 AND 8000").groupBy("doc_id").count().collect()
    )
    assert 1 < max(copy_counts.values()) <= 3
    packed_by_doc = (
        outputs["packing"].filter("doc_id BETWEEN 0 AND 8000").groupBy("doc_id")
    )
    assert (
        dict(packed_by_doc.agg(F.sum("length") / F.first("doc_tokens")).collect())
        == copy_counts
    )


def test_cli_writes_buckets_and_refuses_to_overwrite_output(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    output_dir = str(tmp_path / "sequences")
    corpus_pipeline.main([small_dir, output_dir])
    with pytest.raises(SystemExit):
        corpus_pipeline.main([small_dir, output_dir])
    sequences = spark.read.parquet(output_dir).collect()
    assert sequences and all(
        len(row.token_ids) == 4 * row.length == 4 << row.bucket for row in sequences
    )


def test_run_on_empty_corpus(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
