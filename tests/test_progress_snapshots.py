import pytest
from branchvoice.queries import pages as queries
from tests import markup_samples as samples
from tests.tables import RUNS, make_page, write_tables

REVIEW_HTML = samples.icon_review("Sam", 3, "Quick and friendly", "a day ago")


@pytest.fixture
def folder(tmp_path) -> str:
    searches = [
        (RUNS[0], None),
        (RUNS[0], "Atlas"),
        (RUNS[0], "Rif"),
        (RUNS[1], "Atlas"),
    ]
    pages = [
        make_page(n, "search", samples.render_card("u1"), run_id=run_id, bank_name=bank)
        for n, (run_id, bank) in enumerate(searches)
    ]
    pages += [make_page(8, "reviews", REVIEW_HTML, bank_name="Atlas")] * 2 + [
        make_page(9, "reviews", REVIEW_HTML, run_id=RUNS[2])
    ]
    return write_tables(
        tmp_path, {"saved_pages": pages, "banks": [{"bank_no": 1, "bank_name": "Rif"}]}
    )


def test_snapshot_counts_accumulate_after_each_bank(spark, folder):
    assert sorted(queries.ingest_with_progress(spark, folder).collect()) == [
        (RUNS[0], 1, "progress", "Rif", 1, 0),
        (RUNS[0], 2, "progress", "Atlas", 2, 1),
        (RUNS[0], 3, "progress", None, 3, 1),
        (RUNS[0], 4, "final", None, 3, 1),
        (RUNS[1], 1, "progress", "Atlas", 1, 0),
        (RUNS[1], 2, "final", None, 1, 0),
    ]


def test_empty_input_produces_no_snapshots(spark, empty_dir):
    assert queries.ingest_with_progress(spark, empty_dir).collect() == []
