import json
from pathlib import Path

import pytest

from branchvoice import cli, schemas
from branchvoice.sources.warehouse import Warehouse
from tests.tables import (
    RUNS,
    WORD_LISTS,
    make_df,
    make_listing,
    make_lookup,
    make_review,
    write_export,
    write_tables,
)


def test_catalog_is_updated_when_warehouse_location_changes(spark, warehouse, tmp_path):
    moved_warehouse = Warehouse(spark, str(tmp_path / "it's moved"), warehouse.prefix)
    for row_count, target_warehouse in enumerate((warehouse, moved_warehouse), 1):
        target_warehouse.replace(
            "review_topics",
            make_df(spark, [{"review_id": 1}] * row_count, schemas.REVIEW_TOPICS),
        )
        assert spark.table(warehouse.sql_name("review_topics")).count() == row_count


def test_cli_runs_stages_individually(spark, tmp_path, caplog):
    for name in ("tables", "exports"):
        (tmp_path / name).mkdir()
    reviews = [make_review(n, review_text="slow queues") for n in range(3)]
    input_dir = write_tables(
        tmp_path / "tables",
        {"place_details": [make_lookup(1)], "raw_reviews": reviews, **WORD_LISTS},
    )
    write_export(
        tmp_path / f"exports/final_bank_branches_{RUNS[0]}.csv",
        schemas.BRANCH_FIELDS,
        [make_listing(1)],
    )
    write_export(
        tmp_path / f"exports/final_bank_reviews_{RUNS[0]}.csv",
        schemas.REVIEW_FIELDS,
        reviews,
    )

    input_args = ["--input", input_dir]
    output_args = ["--output", str(tmp_path / "out")]
    run_args = [*output_args, "--run-time", "2025-06-04T12:00"]
    stage_args = [*run_args, "--prefix", "command_line_"]
    cli.main(
        ["clean", *input_args, "--exports", str(tmp_path / "exports"), *output_args]
    )
    for command in (
        ["load", *stage_args],
        ["analyze", *input_args, *stage_args],
        ["model", *stage_args],
        ["check", *run_args],
    ):
        cli.main(command)
    cli.main(["load", *stage_args, "--cleaned-csv", str(tmp_path / "out/cleaned")])
    cli.main(["publish", *run_args])
    cli.main(["merge", *input_args, *output_args])
    cli.main(["stream", "branch_stats", *input_args, *output_args])

    join_sql = "command_line_warehouse.fact_reviews JOIN command_line_warehouse.dim_branch USING (branch_id)"
    city_stats_df = spark.sql(
        f"SELECT city, count(*), max(polarity_score) FROM {join_sql} GROUP BY city"
    )
    assert city_stats_df.collect() == [("Rabat", 3, -0.3)]
    assert "Published 3 rows to warehouse.fact_reviews" in caplog.text
    assert "Published 3 rows to staging.stg_reviews" in caplog.text
    assert caplog.text.count("fact_rows=3") == 2
    assert (
        json.loads(Path(tmp_path, "out/checks/20250604_120000.json").read_text())[
            "fact_rows"
        ]
        == 3
    )
    assert spark.read.parquet(str(tmp_path / "out/history/reviews")).count() == 3
    assert (
        spark.read.parquet(str(tmp_path / "out/streams/branch_stats/branches"))
        .first()
        .review_count
        == 3
    )


def test_cli_lists_queries_and_saves_results(spark, small_dir, tmp_path, capsys):
    cli.main(["queries"])
    assert "dim_bank: The bank dimension" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "check_constraints",
            "--input",
            small_dir,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


def test_cli_reports_missing_tables_and_arguments(spark, tmp_path, capsys):
    path_args = ["--input", str(tmp_path), "--output", str(tmp_path / "out")]
    with pytest.raises(SystemExit, match="No table lexicon"):
        cli.main(["refresh", *path_args])
    with pytest.raises(SystemExit):
        cli.main(["refresh", *path_args, "--resume"])
    assert "--resume needs the --run-time" in capsys.readouterr().err
