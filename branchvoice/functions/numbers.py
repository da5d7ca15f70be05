"""Numeric expressions for ratings, means and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TYPE = "decimal(28,14)"


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null. Spark orders NaN above all numbers, so apply this before any comparison."""
    return F.nanvl(number, F.lit(None))


def is_star_rating(rating: Column) -> Column:
    """Return whether ``rating`` is between 1 and 5. A rating of 0 marks a missing value."""
    return rating.between(1, 5)


def decimal_mean(rating: Column) -> Column:
    """Average star ratings as decimals, so the result does not depend on row order."""
    return F.avg(rating.cast(DECIMAL_TYPE))


def safe_mean(number: Column) -> Column:
    """Return the aggregate mean as a double, ignoring null and NaN.

    Uses decimal arithmetic, falling back to floating point if any value in the group is infinite or would overflow.
    """
    number = nan_to_null(number)
    as_decimal = number.try_cast(DECIMAL_TYPE)
    return F.when(
        F.count(as_decimal) == F.count(number), F.avg(as_decimal).cast("double")
    ).otherwise(F.avg(number))


def round_cents(number: Column) -> Column:
    """Round to two decimal places, with ties away from zero. Values too large for a decimal are left unrounded."""
    return F.coalesce(
        F.round(number.try_cast("decimal(38,18)"), 2).cast("double"),
        nan_to_null(number.cast("double")),
    )


def percentage(part: Column, whole: Column) -> Column:
    """Return the count ``part`` as a percentage of ``whole``, to two decimal places, or null if ``whole`` is 0."""
    return round_cents(F.try_divide(part.cast("decimal(16,0)") * 100, whole))
