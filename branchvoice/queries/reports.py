"""Queries that compare banks and branches."""

from pyspark.sql import DataFrame, SparkSession

from branchvoice.operators import cleaning, reports, reviewers, star_schema
from branchvoice.queries.cleaning import DATED_REVIEWS_SQL
from branchvoice.queries.sentiment import LABELLED_REVIEWS_SQL
from branchvoice.queries.staging import STAGED_REVIEWS_SQL
from branchvoice.queries.views import RUN_TIME, DerivedViews
from branchvoice.queries.warehouse import DESCRIBED_FACTS_SQL, DIM_BRANCH_SQL

IN_CALENDAR_SQL = (
    "review_date_normalized BETWEEN DATE '2013-01-01' AND DATE '2026-06-04'"
)
MEAN_STARS_SQL = "avg(rating) FILTER (rating BETWEEN 1 AND 5)"
FISCAL_QUARTER_BY_MONTH_SQL = (
    "['Q1', 'Q1', 'Q2', 'Q2', 'Q2', 'Q3', 'Q3', 'Q3', 'Q4', 'Q4', 'Q4', 'Q4']"
)
NAMED_RATINGS_SQL = "SELECT * FROM raw_reviews WHERE rating BETWEEN 1 AND 5 AND reviewer_name NOT IN ('', 'Anonymous')"


def bank_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank's monthly average rating and negative review share, with a rolling 12-month average rating.

    Reviews are grouped by review date, not scrape date. Months without reviews are omitted.
    """
    return reports.monthly_trend(DerivedViews(spark, data_dir).labelled_reviews())


BANK_MONTHLY_TREND_SQL = f"""
WITH dated AS (
    SELECT *, date_trunc('month', review_date_normalized)::DATE AS month_start
    FROM ({LABELLED_REVIEWS_SQL}) WHERE review_date_normalized IS NOT NULL
), months AS (
    SELECT bank_name, month_start, count(*) AS reviews,
           count(*) FILTER (sentiment_label = 'negative') / count(*) AS negative_share, {MEAN_STARS_SQL} AS avg_rating
    FROM dated GROUP BY ALL
)
SELECT m.*, count(*) AS reviews_12m, {MEAN_STARS_SQL} AS avg_rating_12m
FROM months m JOIN dated d
  ON d.bank_name = m.bank_name AND d.month_start BETWEEN m.month_start - INTERVAL 11 MONTH AND m.month_start
GROUP BY ALL
"""


def review_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily review counts and average ratings, keeping zero-review days for charts."""
    return reports.daily_volume(
        DerivedViews(spark, data_dir).staged_reviews(),
        star_schema.build_dim_date(spark, RUN_TIME),
    )


REVIEW_CALENDAR_SQL = f"""
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_id, d::DATE AS date_actual, year(d)::INTEGER AS year,
       quarter(d)::INTEGER AS quarter, month(d)::INTEGER AS month, week(d)::INTEGER AS week_of_year,
       day(d)::INTEGER AS day_of_month, dayofweek(d)::INTEGER AS day_of_week,
       rpad(monthname(d), 9, ' ') AS month_name, strftime(d, '%b') AS month_short,
       rpad(dayname(d), 9, ' ') AS day_name, strftime(d, '%a') AS day_short, isodow(d) > 5 AS is_weekend,
       {FISCAL_QUARTER_BY_MONTH_SQL}[month(d)] AS fiscal_quarter, strftime(d, '%Y-%m') AS year_month,
       printf('%d-Q%d', year(d), quarter(d)) AS year_quarter,
       count(review_id) AS reviews, {MEAN_STARS_SQL} AS avg_rating
FROM generate_series(DATE '2013-01-01', DATE '2026-06-04', INTERVAL 1 DAY) days(d)
LEFT JOIN ({STAGED_REVIEWS_SQL}) ON review_date_normalized = d
GROUP BY d
"""


def bank_city_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the review facts into a cube over bank, city and year for dashboards.

    ``rollup_level`` is the grouping ID (bank = 4, city = 2, year = 1). It distinguishes a subtotal from a null year.
    """
    return reports.bank_city_cube(
        _build_denormalized_facts(DerivedViews(spark, data_dir)), RUN_TIME
    )


BANK_CITY_CUBE_SQL = f"""
SELECT grouping(bank_name, city, review_year)::INTEGER AS rollup_level, bank_name, city, review_year,
       count(*) AS reviews, count(DISTINCT reviewer_name) AS reviewers, {MEAN_STARS_SQL} AS avg_rating,
       count(*) FILTER (sentiment_label = 'positive') AS positive,
       count(*) FILTER (sentiment_label = 'negative') AS negative
FROM (SELECT * REPLACE (CASE WHEN {IN_CALENDAR_SQL} THEN review_year END AS review_year) FROM ({DESCRIBED_FACTS_SQL}))
GROUP BY CUBE (bank_name, city, review_year) HAVING count(*) > 0
"""


def fiscal_quarter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank banks by net sentiment in each fiscal quarter, with the year-over-year change.

    Net sentiment is the share of positive fact rows minus the share of negative ones. Tied banks share a rank.
    """
    return reports.fiscal_scorecard(
        _build_denormalized_facts(DerivedViews(spark, data_dir)), RUN_TIME
    )


FISCAL_QUARTER_SCORECARD_SQL = f"""
WITH quarters AS (
    SELECT bank_name, review_year AS year, {FISCAL_QUARTER_BY_MONTH_SQL}[review_month] AS fiscal_quarter,
           count(*) AS reviews,
           sum(CASE sentiment_label WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) / count(*)
               AS net_sentiment
    FROM ({DESCRIBED_FACTS_SQL}) WHERE {IN_CALENDAR_SQL} GROUP BY ALL
)
SELECT q.*, (rank() OVER (PARTITION BY q.year, q.fiscal_quarter ORDER BY q.net_sentiment DESC))::INTEGER AS bank_rank,
       q.net_sentiment - p.net_sentiment AS year_change
FROM quarters q
LEFT JOIN quarters p ON p.bank_name = q.bank_name AND p.fiscal_quarter = q.fiscal_quarter AND p.year = q.year - 1
"""


def _build_denormalized_facts(views: DerivedViews) -> DataFrame:
    """Build the equivalent of :func:`branchvoice.plans.model.described_facts` without materializing a warehouse."""
    return star_schema.build_weighted_reviews(
        views.labelled_reviews(), views.staged_branches()
    )


def branch_ranking_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten branches by average rating in each city.

    A branch needs at least ten reviews to be ranked. In a small city it can appear on both lists.
    """
    views = DerivedViews(spark, data_dir)
    return reports.rank_branches(
        star_schema.dim_branch(
            views.staged_branches(), views.staged_reviews(), RUN_TIME
        )
    )


BRANCH_RANKING_BY_CITY_SQL = f"""
WITH branches AS (
    SELECT * FROM ({DIM_BRANCH_SQL})
    QUALIFY row_number() OVER (PARTITION BY bank_name, branch_url ORDER BY actual_review_count DESC, branch_id) = 1
), entries AS (
    SELECT *, 'best' AS list_name, -avg_review_rating AS merit FROM branches
    UNION ALL
    SELECT *, 'worst', avg_review_rating FROM branches
)
SELECT city, list_name,
       (row_number() OVER (PARTITION BY city, list_name ORDER BY merit, actual_review_count DESC, branch_id))::INTEGER
           AS place,
       branch_id, bank_name, branch_name, branch_url, actual_review_count, avg_review_rating
FROM entries WHERE actual_review_count >= 10 AND avg_review_rating IS NOT NULL QUALIFY place <= 10
"""


def branch_rating_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return branches whose average rating over the last year is at least one star below their earlier average.

    Each period needs at least five ratings. Reviews without text are included.
    """
    return reports.rating_declines(
        cleaning.with_review_dates(DerivedViews(spark, data_dir).read("raw_reviews")),
        RUN_TIME,
    )


BRANCH_RATING_DECLINES_SQL = f"""
WITH periods AS (
    SELECT bank_name, branch_url, review_date_normalized > DATE '2024-06-04' AS recent, count(*) AS n,
           sum(rating::DECIMAL(18, 6)) AS stars
    FROM ({DATED_REVIEWS_SQL}) WHERE rating BETWEEN 1 AND 5 GROUP BY ALL HAVING n >= 5
)
SELECT bank_name, branch_url, e.n AS earlier_reviews, r.n AS recent_reviews, e.stars / e.n AS earlier_rating,
       r.stars / r.n AS recent_rating, (e.stars * r.n - r.stars * e.n) / (e.n * r.n) AS decline
FROM periods e JOIN periods r USING (bank_name, branch_url)
WHERE NOT e.recent AND r.recent AND e.stars * r.n - r.stars * e.n >= e.n * r.n
"""


def shared_reviewers_between_banks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of banks using the reviewers who rated both.

    Ratings are first averaged per reviewer and bank. Reviewers are matched by name, so anonymous reviews are
    excluded.
    """
    return reviewers.compare_banks(DerivedViews(spark, data_dir).read("raw_reviews"))


SHARED_REVIEWERS_BETWEEN_BANKS_SQL = f"""
WITH opinions AS (
    SELECT reviewer_name, bank_name, sum(rating::DECIMAL(18, 6)) AS stars, count(*) AS n
    FROM ({NAMED_RATINGS_SQL}) GROUP BY ALL
)
SELECT a.bank_name AS bank_a, b.bank_name AS bank_b, count(*) AS reviewers,
       count(*) FILTER (a.stars * b.n > b.stars * a.n) AS prefer_a,
       count(*) FILTER (a.stars * b.n < b.stars * a.n) AS prefer_b,
       avg(a.stars / a.n) AS avg_rating_a, avg(b.stars / b.n) AS avg_rating_b
FROM opinions a JOIN opinions b ON a.reviewer_name = b.reviewer_name AND a.bank_name < b.bank_name GROUP BY ALL
"""


def reviewer_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's rating adjusted for reviewer bias and small sample sizes.

    Branches with few ratings are shrunk towards the global mean.
    """
    return reviewers.compute_adjusted_ratings(
        DerivedViews(spark, data_dir).read("raw_reviews")
    )
