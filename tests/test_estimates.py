import pytest

from branchvoice.queries import estimates
from branchvoice.queries.cleaning import HAS_LETTERS_SQL
from branchvoice.queries.topics import TERM_OCCURRENCES_SQL
from tests.compare import to_records, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def by_key(rows, *key_columns: str) -> dict[tuple, dict]:
    return {tuple(row[name] for name in key_columns): row for row in to_records(rows)}


def test_distinct_reviewer_estimates_are_within_tolerance(spark, data_dir):
    sql = """
    SELECT bank_name, run_id, count(*) AS reviews, count(DISTINCT coalesce(reviewer_name, 'Anonymous')) AS reviewers
    FROM raw_reviews WHERE bank_name IS NOT NULL GROUP BY ROLLUP (bank_name, run_id) HAVING reviews > 0
    """
    exact = by_key(run_sql(sql, data_dir), "bank_name", "run_id")
    estimated = by_key(
        estimates.approx_unique_reviewers(spark, data_dir), "bank_name", "run_id"
    )
    assert estimated.keys() == exact.keys()
    for key, expected in exact.items():
        assert estimated[key]["reviews"] == expected["reviews"]
        assert estimated[key]["unique_reviewers"] == pytest.approx(
            expected["reviewers"], rel=0.04
        )


def test_length_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""
    SELECT bank_name, rating::INTEGER AS stars, list(length(review_text)) AS lengths FROM raw_reviews
    WHERE bank_name IS NOT NULL AND rating IN (1, 2, 3, 4, 5) AND {HAS_LETTERS_SQL} GROUP BY ALL
    """
    exact = by_key(run_sql(sql, data_dir), "bank_name", "stars")
    estimated = by_key(
        estimates.approx_review_length_quantiles(spark, data_dir), "bank_name", "stars"
    )
    assert estimated.keys() == exact.keys()
    for key, actual in estimated.items():
        lengths = exact[key]["lengths"]
        assert (actual["reviews"], actual["max_length"]) == (len(lengths), max(lengths))
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert actual[name] in lengths
            assert (
                sum(length < actual[name] for length in lengths) / len(lengths)
                <= quantile + 0.005
            )
            assert (
                sum(length <= actual[name] for length in lengths) / len(lengths)
                >= quantile - 0.005
            )


def test_frequent_terms_have_no_false_negatives(spark, data_dir):
    term_counts = run_sql(
        f"SELECT term, count(*) AS n FROM ({TERM_OCCURRENCES_SQL}) GROUP BY term",
        data_dir,
    )
    exact = {row["term"]: row["n"] for row in to_records(term_counts)}
    total = sum(exact.values())
    estimated = to_records(estimates.approx_frequent_terms(spark, data_dir))
    assert {row["term"] for row in estimated} >= {
        term for term, count in exact.items() if count >= total / 1000
    }
    for row in estimated:
        assert row["total_terms"] == total
        assert exact[row["term"]] >= total / 2000
        assert 0 <= row["occurrences"] - exact[row["term"]] <= total / 3000
