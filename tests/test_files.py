import csv
import itertools
import json
import random
from pathlib import Path

import pytest

from branchvoice import schemas
from branchvoice.operators import exports
from branchvoice.sources import scratch
from branchvoice.sources.export_folder import read_export_folder
from branchvoice.sources.files import MissingInputError
from branchvoice.sources.inputs import InputTables
from branchvoice.sources.snapshots import SnapshotStore
from tests.compare import assert_same_rows
from tests.tables import RUNS, make_listing, make_review, table, write_export


def test_save_overwrites_only_matching_run_and_status_partition(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path), "reviews", "csv")
    snapshots.save(
        table(spark, "raw_reviews", [make_review(1), make_review(2, run_id=RUNS[1])])
    )
    snapshots.save(
        table(spark, "raw_reviews", [make_review(3, run_id=RUNS[1])]), "progress"
    )
    snapshots.save(table(spark, "raw_reviews", [make_review(4, run_id=RUNS[1])]))
    actual_df = (
        snapshots.read(schemas.RAW_REVIEWS)
        .select("review_id", "run_id", "status")
        .orderBy("review_id")
    )
    assert actual_df.collect() == [
        (1, RUNS[0], "final"),
        (3, RUNS[1], "progress"),
        (4, RUNS[1], "final"),
    ]


def test_empty_dataset_writes_no_files(spark, tmp_path):
    SnapshotStore(spark, str(tmp_path), "reviews", "csv").save(
        table(spark, "raw_reviews", [])
    )
    assert list(tmp_path.iterdir()) == []


def test_save_rejects_unknown_status(spark, tmp_path):
    with pytest.raises(ValueError, match="draft"):
        SnapshotStore(spark, str(tmp_path), "reviews", "csv").save(
            table(spark, "raw_reviews", []), "draft"
        )


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_special_character_combinations_round_trip(spark, tmp_path, file_format):
    characters = ['"', ",", "\\", "\n", "\r", " ", "\x00", "\ufeff", "\uffff", "a"]
    texts = [
        "".join(combination)
        for length in range(1, 5)
        for combination in itertools.product(characters, repeat=length)
    ]
    reviews = table(
        spark,
        "raw_reviews",
        [make_review(i, review_text=text) for i, text in enumerate(texts)],
    )
    snapshots = SnapshotStore(spark, str(tmp_path), "reviews", file_format)
    snapshots.save(reviews)
    assert_same_rows(snapshots.read(schemas.RAW_REVIEWS).drop("status"), reviews)


def test_snapshots_are_readable_by_standard_csv_and_json_parsers(spark, tmp_path):
    text = ' Très "bien",\r\nخدمة \\ '
    reviews = table(spark, "raw_reviews", [make_review(1, review_text=text)])
    for file_format in ("csv", "json"):
        SnapshotStore(spark, str(tmp_path), "reviews", file_format).save(reviews)

    with next(tmp_path.rglob("part-*.csv")).open(newline="") as file:
        assert [row["review_text"] for row in csv.DictReader(file)] == [text]
    line = next(tmp_path.rglob("part-*.json")).read_text()
    assert "خدمة" in line
    assert json.loads(line)["review_text"] == text
    assert json.loads(line)["response_from_owner"] is None


def test_reads_export_files_from_folder(spark, tmp_path):
    reviews = [
        make_review(1, review_text='Line one\nline "two", \\'),
        make_review(2, rating=None, reviewer_name=" Zoé "),
    ]
    write_export(tmp_path / "REVIEWS copy+1.csv", schemas.REVIEW_FIELDS, reviews)
    write_export(
        tmp_path / "branches_with_reviews.csv",
        schemas.BRANCH_FIELDS,
        [make_listing(1, review_count="12.0")],
    )
    with (tmp_path / "REVIEWS copy+1.csv").open("a") as file:
        file.write("too,short\n" + "," * 11 + "\n")
    (tmp_path / "phones.csv").write_text("unrelated\n")

    records_df = read_export_folder(spark, str(tmp_path))
    parsed_df = exports.parse_records(records_df, "reviews").select(
        *schemas.REVIEW_FIELDS
    )
    assert_same_rows(
        parsed_df,
        [{name: row[name] for name in schemas.REVIEW_FIELDS} for row in reviews],
    )
    assert exports.parse_branches(records_df).first().review_count == 12
    assert sorted(
        exports.build_file_inventory(records_df)
        .select("file_name", "records", "malformed")
        .collect()
    ) == [
        ("REVIEWS copy+1.csv", 5, 2),
        ("branches_with_reviews.csv", 2, 0),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_folder_and_table_sources_yield_same_valid_and_malformed_records(
    spark, tmp_path, setting, line_end
):
    # Some of these records are deliberately malformed.
    texts = [
        "A,plain,u1,x,4.0,1",
        'A,stray " quote,u2,x,4.0,1',
        'A,"closed" early,u3,x,4.0,1',
        'A,"never closed,u4,x,4.0,1',
        "A,after,u5,x,4.0,1",
        'A,"three\n\r\nlines, ""quoted""",u6,"two\nmore",4.0,1',
        "",
        'A,"last",u7,x,4.0,1',
        'A,"cut off',
    ]
    (tmp_path / "branches [1].csv").write_bytes(line_end.join(texts).encode())
    expected_rows = [
        {"record_id": i, "file_name": "branches [1].csv", "csv_text": text}
        for i, text in enumerate(texts)
    ]
    with setting("spark.sql.files.maxPartitionBytes", 40):
        records_df = scratch.stored(read_export_folder(spark, str(tmp_path)))
    assert_same_rows(records_df, table(spark, "export_records", expected_rows))
    assert sorted(
        row.branch_url for row in exports.parse_branches(records_df).collect()
    ) == ["u1", "u5", "u6", "u7"]
    assert exports.find_malformed_records(records_df, "branches").count() == 5


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw_reviews"):
        InputTables(spark, str(tmp_path)).read("raw_reviews")


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in path
        for path in scratch.stored(spark.range(3)).inputFiles()
    )
    assert str(checkpoint_dir) in spark.sparkContext.getCheckpointDir()


def test_scratch_root_does_not_fall_back_to_local_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.branchvoice.unset")
    with pytest.raises(RuntimeError, match="every executor"):
        scratch.get_scratch_root(spark)
