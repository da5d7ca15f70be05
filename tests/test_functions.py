import math
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from branchvoice.functions import dates, numbers, text
from branchvoice.functions.values import first_match_or_last
from tests.compare import to_records
from tests.tables import make_df


def assert_function_cases(
    spark, function, arg_types: list[str], cases: list[tuple]
) -> None:
    """Check ``function`` against ``(*args, expected)`` cases, where ``arg_types`` gives the SQL type of each argument."""
    schema = {f"argument_{i}": data_type for i, data_type in enumerate(arg_types)}
    df = make_df(spark, [dict(zip(schema, case)) for case in cases], schema)
    results = to_records(df.select(function(*map(F.col, schema)).alias("result")))
    assert [(*case[:-1], row["result"]) for case, row in zip(cases, results)] == cases


def test_has_letters_requires_three_ascii_letters(spark):
    rejected = [None, " \n", "!!! ___", "👍👍👍", "ok 12345", "été", "خدمة سيئة"]
    accepted = ["a b c", "\nTrès bien", "None", "!" * 100_000 + "abc"]
    assert_function_cases(
        spark,
        text.has_letters,
        ["string"],
        [(t, False) for t in rejected] + [(t, True) for t in accepted],
    )


def test_has_letters_optionally_accepts_any_unicode_script(spark):
    cases = [("خدمة سيئة", True), ("été", True), ("12 é!", False)]
    assert_function_cases(
        spark,
        lambda value: text.has_letters(value, text.ANY_LETTERS),
        ["string"],
        cases,
    )


def test_strip_space_trims_unicode_whitespace(spark):
    long_inner_whitespace = "a" + " " * 200_000 + "b"
    cases = [
        ("\u00a0\u2003 a b\n\u0085", "a b"),
        ("\x1fa", "\x1fa"),
        (" \t", ""),
        (long_inner_whitespace, long_inner_whitespace),
        (None, None),
    ]
    assert_function_cases(spark, text.strip_space, ["string"], cases)


def test_tokenize_preserves_single_apostrophes_and_hyphens(spark):
    long_hyphenated_token = "a-" * 100_000 + "a"
    cases = [
        ("L'AGENCE, well-run; 2nd", ["l'agence", "well-run", "2nd"]),
        (
            "'quoted' a--b isn’t snake_case",
            ["quoted", "a", "b", "isn", "t", "snake", "case"],
        ),
        ("cafe\u0301 CAFÉ", ["cafe", "café"]),
        ("...", []),
        (long_hyphenated_token, [long_hyphenated_token]),
    ]
    assert_function_cases(spark, text.tokenize, ["string"], cases)


def test_terms_returns_unigrams_and_bigrams(spark):
    cases = [
        ("l'agence well-run", ["agence", "well", "run", "agence well", "well run"]),
        ("queue queue queue", ["queue"] * 3 + ["queue queue"] * 2),
        ("alone", ["alone"]),
        ("", []),
    ]
    assert_function_cases(spark, text.terms, ["string"], cases)


def test_date_from_age_parses_relative_dates(spark):
    morning = datetime(2025, 6, 4, 10)
    after_midnight = datetime(2025, 6, 4, 0, 30)
    unparsed_ages = [
        None,
        "",
        "now",
        "today",
        "30 seconds ago",
        "Edited 2 years ago",
        "il y a 2 ans",
        "2days",
        "yesterday!",
    ]
    cases = [
        *((age, morning, date(2025, 6, 4)) for age in unparsed_ages),
        (" Yesterday\n", morning, date(2025, 6, 3)),
        ("an hour ago", after_midnight, date(2025, 6, 3)),
        ("30 minutes ago", after_midnight, date(2025, 6, 4)),
        ("31 minutes ago", after_midnight + timedelta(seconds=59), date(2025, 6, 3)),
        ("10 hours ago", morning, date(2025, 6, 4)),
        ("3 hours ago", datetime(2025, 3, 9, 3), date(2025, 3, 9)),
        ("5\u00a0days", morning, date(2025, 5, 30)),
        ("0 days ago", morning, date(2025, 6, 4)),
        ("2 weekdays ago", morning, date(2025, 5, 21)),
        ("3 months ago", morning, date(2025, 3, 4)),
        ("a month ago", datetime(2025, 3, 31, 10), date(2025, 2, 28)),
        ("a month ago", datetime(2025, 2, 28, 10), date(2025, 1, 28)),
        ("a year ago", datetime(2024, 2, 29, 10), date(2023, 2, 28)),
        ("2024 years ago", morning, date(1, 6, 4)),
        ("2025 years ago", morning, None),
        ("9" * 400 + " minutes ago", morning, None),
        ("a day ago", None, None),
    ]
    assert_function_cases(
        spark, dates.date_from_age, ["string", "timestamp_ntz"], cases
    )


def test_run_id_encodes_start_timestamp(spark):
    cases = [
        ("20250309_023000", datetime(2025, 3, 9, 2, 30)),
        ("20251301_000000", None),
        ("2025039_023000", None),
    ]
    assert_function_cases(spark, dates.run_start, ["string"], cases)
    assert (
        dates.format_run_id(
            datetime(2025, 6, 4, 13, tzinfo=timezone(timedelta(hours=1)))
        )
        == "20250604_120000"
    )


def test_calendar_attributes(spark):
    def format_attributes(day):
        attributes = dates.calendar_attributes(day)
        names = (
            "date_id",
            "week_of_year",
            "day_of_week",
            "month_name",
            "is_weekend",
            "fiscal_quarter",
            "year_quarter",
        )
        return F.concat_ws("|", *[attributes[name].cast("string") for name in names])

    cases = [
        (date(2021, 1, 1), "20210101|53|5|January  |false|Q1|2021-Q1"),
        (date(2024, 12, 30), "20241230|1|1|December |false|Q4|2024-Q4"),
        (date(2025, 3, 1), "20250301|9|6|March    |true|Q2|2025-Q1"),
        (date(2025, 6, 1), "20250601|22|0|June     |true|Q3|2025-Q2"),
    ]
    assert_function_cases(spark, format_attributes, ["date"], cases)


def test_rounding_is_decimal_half_away_from_zero(spark):
    assert_function_cases(
        spark,
        numbers.round_cents,
        ["double"],
        [(1.005, 1.01), (-1.005, -1.01), (2.674999, 2.67), (None, None)],
    )
    assert_function_cases(
        spark,
        numbers.percentage,
        ["bigint", "bigint"],
        [(1, 800, 0.13), (2, 3, 66.67), (0, 0, None)],
    )


def test_nan_rating_is_treated_as_missing(spark):
    df = make_df(spark, [{"rating": math.nan}], {"rating": "double"})
    assert df.select(
        numbers.nan_to_null(df.rating), numbers.is_star_rating(df.rating)
    ).first() == (None, False)


def test_first_match_or_last_falls_back_to_last_candidate(spark):
    def select_name(candidates):
        return first_match_or_last(
            F.array_remove(F.split(candidates, ","), ""),
            lambda name: name != "More",
            "nobody",
        )

    assert_function_cases(
        spark,
        select_name,
        ["string"],
        [("More,Sam,Lee", "Sam"), ("More", "More"), ("", "nobody")],
    )
