"""Relative date parsing, run timestamps and the reporting calendar, all independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from branchvoice.functions.text import WHITESPACE_PATTERN, strip_space
from branchvoice.functions.values import case_when

# Age units in match order, each mapped to its length as (months, minutes).
AGE_UNITS = {
    "year": (12, 0),
    "month": (1, 0),
    "week": (0, 7 * 24 * 60),
    "day": (0, 24 * 60),
    "hour": (0, 60),
    "minute": (0, 1),
}
MINUTES_PER_DAY = 24 * 60
# Any larger age resolves to a date before year 1, so this cap prevents overflow without changing results.
MAX_AGE_YEARS = 20_000

RUN_ID_PATTERN = "[0-9]{8}_[0-9]{6}"

CALENDAR_START = date(2013, 1, 1)
# Months of each fiscal quarter. The quarters are intentionally uneven.
FISCAL_QUARTERS = {
    "Q1": (1, 2),
    "Q2": (3, 4, 5),
    "Q3": (6, 7, 8),
    "Q4": (9, 10, 11, 12),
}


def _extract_age_prefix(age: Column) -> Column:
    """Extract the leading amount and unit, or an empty string. "yesterday" contains "day", so it parses as one day."""
    return F.regexp_extract(
        F.lower(age),
        rf"\A{WHITESPACE_PATTERN}*+((?:an?|[0-9]++){WHITESPACE_PATTERN}++[a-z]++|yesterday{WHITESPACE_PATTERN}*+\z)",
        1,
    )


def is_parseable_age(age: Column) -> Column:
    """Return whether :func:`date_from_age` can parse ``age`` instead of falling back to the observation date."""
    return _extract_age_prefix(age).rlike("|".join(AGE_UNITS)) | strip_space(
        F.lower(age)
    ).isin("today", "now")


def date_from_age(age: Column, seen_at: Column) -> Column:
    """Convert an age such as ``3 months ago`` to a date, relative to ``seen_at``.

    Years and months use calendar arithmetic, clamped to the last day of the month. Text with no leading age, such as
    ``today`` or ``Edited 2 years ago``, returns the date of ``seen_at``. Dates before year 1 are null.
    """
    age_prefix = _extract_age_prefix(age)
    unit_cases = [
        (age_prefix.contains(unit), lengths) for unit, lengths in AGE_UNITS.items()
    ]
    months_per_unit = case_when(
        [(is_match, months) for is_match, (months, _) in unit_cases], 0
    )
    minutes_per_unit = case_when(
        [(is_match, minutes) for is_match, (_, minutes) in unit_cases], 0
    )
    has_number = F.substring(age_prefix, 1, 1).between("0", "9")
    raw_amount = F.when(
        has_number, F.regexp_extract(age_prefix, "[0-9]++", 0).cast("double")
    ).otherwise(1.0)

    amount = F.least(raw_amount, F.lit(float(MAX_AGE_YEARS * 366 * MINUTES_PER_DAY)))
    months = F.least(amount * months_per_unit, F.lit(MAX_AGE_YEARS * 12))
    minutes_before_midnight = amount * minutes_per_unit - (
        F.hour(seen_at) * 60 + F.minute(seen_at)
    )
    days = F.least(
        F.ceil(minutes_before_midnight / MINUTES_PER_DAY), F.lit(MAX_AGE_YEARS * 366)
    )
    resolved_date = F.date_sub(
        F.add_months(seen_at.cast("date"), -months.cast("int")), days.cast("int")
    )
    return F.when(F.year(resolved_date) >= 1, resolved_date)


def run_start(run_id: Column) -> Column:
    """The time that a run id such as ``20250302_000020`` spells; null if it spells none."""
    timestamp_str = F.regexp_replace(
        run_id, r"(....)(..)(..)_(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return F.when(
        run_id.rlike(rf"\A{RUN_ID_PATTERN}\z"), timestamp_str.try_cast("timestamp_ntz")
    )


def to_utc(run_time: datetime) -> datetime:
    """Convert ``run_time`` to UTC. A naive datetime is assumed to be in UTC already."""
    return run_time.astimezone(UTC) if run_time.tzinfo else run_time.replace(tzinfo=UTC)


def format_run_id(run_time: datetime) -> str:
    return to_utc(run_time).strftime("%Y%m%d_%H%M%S")


def to_timestamp_literal(run_time: datetime) -> Column:
    """Return ``run_time`` as a timestamp literal."""
    return F.lit(to_utc(run_time).isoformat()).cast("timestamp")


def to_timestamp_ntz_literal(run_time: datetime) -> Column:
    """Return ``run_time`` in UTC as a ``timestamp_ntz`` literal."""
    return F.lit(to_utc(run_time).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def calendar_end(run_time: datetime) -> Column:
    """Return the last date of the reporting calendar, one year after the run."""
    return F.add_months(F.lit(to_utc(run_time).date()), 12)


def is_in_calendar(date_col: Column, run_time: datetime) -> Column:
    return date_col.between(F.lit(CALENDAR_START), calendar_end(run_time))


def date_key(date_col: Column) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def fiscal_quarter(date_col: Column) -> Column:
    return case_when(
        (F.month(date_col).isin(*months), quarter)
        for quarter, months in FISCAL_QUARTERS.items()
    )


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the date dimension columns. Weeks are ISO, Sunday is day 0, and full names are padded to 9 characters."""
    return {
        "date_id": date_key(date_col),
        "year": F.year(date_col),
        "quarter": F.quarter(date_col),
        "month": F.month(date_col),
        "week_of_year": F.weekofyear(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "day_of_week": F.dayofweek(date_col) - 1,
        "month_name": F.rpad(F.date_format(date_col, "MMMM"), 9, " "),
        "month_short": F.monthname(date_col),
        "day_name": F.rpad(F.date_format(date_col, "EEEE"), 9, " "),
        "day_short": F.dayname(date_col),
        "is_weekend": F.weekday(date_col) >= 5,
        "fiscal_quarter": fiscal_quarter(date_col),
        "year_month": F.date_format(date_col, "yyyy-MM"),
        "year_quarter": F.date_format(date_col, "yyyy-QQQ"),
    }
