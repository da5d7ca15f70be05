"""Reports on banks and branches. Each reduces the reviews to one row per group before any window sees them.

Those that take ``facts`` expect them as :func:`branchvoice.operators.star_schema.describe_facts` returns them.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchvoice.functions import dates
from branchvoice.functions.locations import UNKNOWN_CITY
from branchvoice.functions.numbers import decimal_mean, is_star_rating
from branchvoice.operators.rows import top_n_per_key, filter_without_pushdown
from branchvoice.operators.sentiment import NEGATIVE, POSITIVE, count_label

REVIEW_DATE_COLUMN = "review_date_normalized"


def _valid_rating() -> Column:
    return F.when(is_star_rating(F.col("rating")), F.col("rating"))


def _count_facts(label: str | None = None) -> Column:
    """Aggregate: the number of facts, or of those that carry ``label``."""
    weight = F.col("weight")
    return F.sum(
        F.when(F.col("sentiment_label") == label, weight).otherwise(0)
        if label
        else weight
    )


def monthly_trend(labelled: DataFrame) -> DataFrame:
    """Per bank and month: reviews, share of negative ones and mean rating, also over the trailing twelve months."""
    dated = filter_without_pushdown(labelled, F.col(REVIEW_DATE_COLUMN).isNotNull())
    months = dated.groupBy(
        "bank_name", F.trunc(REVIEW_DATE_COLUMN, "month").alias("month_start")
    ).agg(
        F.count("*").alias("reviews"),
        count_label(NEGATIVE).alias("negative"),
        F.sum(_valid_rating()).alias("stars"),
        F.count(_valid_rating()).alias("rated"),
    )
    month_number = F.year("month_start") * 12 + F.month("month_start")
    last_year = (
        Window.partitionBy("bank_name").orderBy(month_number).rangeBetween(-11, 0)
    )
    return months.select(
        "bank_name",
        "month_start",
        "reviews",
        (F.col("negative") / F.col("reviews")).alias("negative_share"),
        F.try_divide("stars", "rated").alias("avg_rating"),
        F.sum("reviews").over(last_year).alias("reviews_12m"),
        F.try_divide(
            F.sum("stars").over(last_year), F.sum("rated").over(last_year)
        ).alias("avg_rating_12m"),
    )


def daily_volume(reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every day of ``calendar`` with the number and mean rating of its reviews, quiet days included."""
    # A key that is never null keeps the join from adding a null check, which would work out every date again.
    days = reviews.groupBy(
        F.coalesce(dates.date_key(F.col(REVIEW_DATE_COLUMN)), F.lit(0)).alias("date_id")
    )
    volume = days.agg(
        F.count("*").alias("reviews"), F.avg(_valid_rating()).alias("avg_rating")
    )
    return calendar.join(volume, "date_id", "left").fillna({"reviews": 0})


def bank_city_cube(facts: DataFrame, run_time: datetime) -> DataFrame:
    """Counts and means for every combination of bank, city and year. ``rollup_level`` says which are left out.

    Facts are first merged per reviewer and cell, so the eight groupings multiply those rows and not the facts.
    """
    year = F.when(
        dates.is_in_calendar(F.col(REVIEW_DATE_COLUMN), run_time),
        F.year(REVIEW_DATE_COLUMN),
    ).alias("review_year")
    per_reviewer = facts.groupBy("bank_name", "city", year, "reviewer_name").agg(
        _count_facts().alias("reviews"),
        F.sum(_valid_rating() * F.col("weight")).alias("stars"),
        F.sum(F.when(_valid_rating().isNotNull(), F.col("weight"))).alias("rated"),
        _count_facts(POSITIVE).alias("positive"),
        _count_facts(NEGATIVE).alias("negative"),
    )
    axes = ["bank_name", "city", "review_year"]
    cube = per_reviewer.cube(*axes).agg(
        F.grouping_id().cast("int").alias("rollup_level"),
        F.sum("reviews").alias("reviews"),
        F.count_distinct("reviewer_name").alias("reviewers"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_rating"),
        F.sum("positive").alias("positive"),
        F.sum("negative").alias("negative"),
    )
    return cube.select(
        "rollup_level",
        *axes,
        "reviews",
        "reviewers",
        "avg_rating",
        "positive",
        "negative"
    )


def fiscal_scorecard(facts: DataFrame, run_time: datetime) -> DataFrame:
    """Per fiscal quarter, the banks ranked by net sentiment, with the change since the year before."""
    day = F.col(REVIEW_DATE_COLUMN)
    dated = filter_without_pushdown(facts, dates.is_in_calendar(day, run_time))
    quarters = dated.groupBy(
        "bank_name",
        F.year(day).alias("year"),
        dates.fiscal_quarter(day).alias("fiscal_quarter"),
    )
    net_sentiment = (_count_facts(POSITIVE) - _count_facts(NEGATIVE)) / _count_facts()
    scores = quarters.agg(
        _count_facts().alias("reviews"), net_sentiment.alias("net_sentiment")
    )
    rivals = Window.partitionBy("year", "fiscal_quarter").orderBy(
        F.desc("net_sentiment")
    )
    year_before = (
        Window.partitionBy("bank_name", "fiscal_quarter")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    change = F.col("net_sentiment") - F.max("net_sentiment").over(year_before)
    return scores.withColumns(
        {"bank_rank": F.rank().over(rivals), "year_change": change}
    )


def rank_branches(
    branch_dimension: DataFrame, top: int = 10, min_reviews: int = 10
) -> DataFrame:
    """The best and the worst rated branches of each city. A branch is represented by its most reviewed listing."""
    weightiest_first = [F.desc("actual_review_count"), "branch_id"]
    reviewed = branch_dimension.filter(F.col("actual_review_count") >= min_reviews)
    branches = top_n_per_key(reviewed, ["bank_name", "branch_url"], weightiest_first, 1)

    entries = branches.dropna(subset="avg_review_rating").withColumn(
        "list_name", F.explode(F.lit(["best", "worst"]))
    )
    merit = F.when(F.col("list_name") == "best", -1).otherwise(1) * F.col(
        "avg_review_rating"
    )
    return top_n_per_key(
        entries, ["city", "list_name"], [merit, *weightiest_first], top
    ).select(
        "city",
        "list_name",
        "place",
        "branch_id",
        "bank_name",
        "branch_name",
        "branch_url",
        "actual_review_count",
        "avg_review_rating",
    )


def rating_declines(
    dated: DataFrame, run_time: datetime, min_reviews: int = 5, min_decline: int = 1
) -> DataFrame:
    """Branches whose mean rating in the year before the run is at least ``min_decline`` below the earlier one."""
    rated = dated.filter(is_star_rating(F.col("rating"))).dropna(
        subset=["bank_name", "branch_url"]
    )
    is_recent = F.col(REVIEW_DATE_COLUMN) > F.add_months(
        F.lit(dates.to_utc(run_time).date()), -12
    )
    earlier = F.when(~is_recent, F.col("rating"))
    recent = F.when(is_recent, F.col("rating"))
    branches = rated.groupBy("bank_name", "branch_url").agg(
        F.count(earlier).alias("earlier_reviews"),
        F.count(recent).alias("recent_reviews"),
        decimal_mean(earlier).alias("earlier_rating"),
        decimal_mean(recent).alias("recent_rating"),
    )
    compared = branches.withColumn(
        "decline", F.col("earlier_rating") - F.col("recent_rating")
    )
    declined = compared.filter(
        (F.least("earlier_reviews", "recent_reviews") >= min_reviews)
        & (F.col("decline") >= min_decline)
    )
    return declined.withColumns(
        {name: F.col(name).cast("double") for name in compared.columns[-3:]}
    )


def bank_scorecard(
    banks: DataFrame, branches: DataFrame, facts: DataFrame
) -> DataFrame:
    """Each bank's main figures, with how many ``branches`` have a known city and how ``facts`` are labelled."""
    located = branches.groupBy("bank_name").agg(
        F.count_if(F.col("city") != UNKNOWN_CITY).alias("located_branches")
    )
    labelled = facts.groupBy("bank_name").agg(
        _count_facts().alias("fact_rows"),
        _count_facts(POSITIVE).alias("positive_rows"),
        _count_facts(NEGATIVE).alias("negative_rows"),
    )
    figures = [
        "bank_name",
        "bank_id",
        "total_branches",
        "unique_locations",
        "total_reviews",
        "avg_review_rating",
    ]
    return (
        banks.select(figures)
        .join(located, "bank_name", "left")
        .join(labelled, "bank_name", "left")
        .fillna(0)
    )
