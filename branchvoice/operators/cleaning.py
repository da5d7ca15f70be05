"""Dropping unusable reviews, dating the others, and summing up the result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchvoice.functions.dates import date_from_age
from branchvoice.functions.numbers import nan_to_null
from branchvoice.functions.text import ASCII_LETTERS, has_letters
from branchvoice.operators.enrichment import correct_addresses


def filter_usable_text(reviews: DataFrame, letters: str = ASCII_LETTERS) -> DataFrame:
    """Reviews with at least three ``letters``. The default drops Arabic-only text; ``ANY_LETTERS`` keeps it."""
    return reviews.filter(has_letters(F.col("review_text"), letters))


def with_review_dates(reviews: DataFrame) -> DataFrame:
    """Add the date, year and month that each review's relative age stands for."""
    dated = reviews.withColumn(
        "review_date_normalized",
        date_from_age(F.col("review_date"), F.col("scraped_at")),
    )
    day = F.col("review_date_normalized")
    return dated.withColumns({"review_year": F.year(day), "review_month": F.month(day)})


def clean_reviews(
    reviews: DataFrame, addresses: DataFrame | None = None, letters: str = ASCII_LETTERS
) -> DataFrame:
    """The usable reviews with dates, and with corrected addresses if an address map is given."""
    # Written after the join, the filter still runs before it, but the search for hot URLs need not read any text.
    corrected = reviews if addresses is None else correct_addresses(reviews, addresses)
    return with_review_dates(
        filter_usable_text(corrected, letters).withColumn(
            "rating", nan_to_null(F.col("rating"))
        )
    )


def summarize(cleaned: DataFrame) -> DataFrame:
    """One row of totals, with the counts by year and by rating in descending order.

    One pass counts the values of all four columns. Only the distinct years and ratings are gathered, into the maps.
    """
    columns = ["bank_name", "branch_name", "review_year", "rating"]
    counts = cleaned.groupingSets([[name] for name in columns], *columns).agg(
        F.count("*").alias("reviews"), (F.grouping("rating") == 0).alias("by_rating")
    )
    reviews = F.col("reviews")
    rating = F.col("rating")
    return counts.agg(
        F.coalesce(F.sum(F.when(F.col("by_rating"), reviews)), F.lit(0)).alias(
            "total_reviews"
        ),
        F.count("bank_name").alias("unique_banks"),
        F.count("branch_name").alias("unique_branches"),
        (F.sum(rating * reviews) / F.sum(F.when(rating.isNotNull(), reviews))).alias(
            "avg_rating"
        ),
        _build_frequency_map(F.col("review_year"), reviews).alias("reviews_by_year"),
        _build_frequency_map(rating, reviews).alias("reviews_by_rating"),
    )


def _build_frequency_map(value: Column, count: Column) -> Column:
    entry = F.struct(count.alias("count"), value.alias("value"))
    entries = F.sort_array(F.collect_list(F.when(value.isNotNull(), entry)), asc=False)
    return F.map_from_arrays(entries["value"].cast("array<string>"), entries["count"])
