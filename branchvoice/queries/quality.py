"""Data quality checks for the collection, cleaning and load stages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchvoice.functions.dates import to_timestamp_literal
from branchvoice.operators import cleaning, collection, enrichment, quality, staging
from branchvoice.plans import ingest
from branchvoice.queries.cleaning import (
    ADDRESS_MAP_SQL,
    DEDUP_BRANCHES_SQL,
    HAS_LETTERS_SQL,
    WHITE_SPACE_SQL,
)
from branchvoice.queries.sentiment import ANALYZED_REVIEWS_SQL
from branchvoice.queries.staging import RUN_TIME_SQL, STAGED_REVIEWS_SQL
from branchvoice.queries.views import RUN_TIME, DerivedViews
from branchvoice.queries.warehouse import FACT_COUNT_SQL, LISTINGS_SQL
from branchvoice.sources import scratch


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the branches and reviews collected in each run, per bank and in total, and write a report per run.

    ``is_total`` distinguishes a run's total row from rows with a null bank name.
    """
    tables = DerivedViews(spark, data_dir)
    output_dir = scratch.new_scratch_path(spark, "raw")
    return ingest.report_collection(
        tables.read("raw_branches"), tables.read("raw_reviews"), output_dir
    )


COLLECTION_SUMMARY_SQL = """
WITH collected AS (SELECT * FROM raw_branches UNION ALL BY NAME SELECT * FROM raw_reviews)
SELECT run_id, false AS is_total, bank_name, count(listing_id) AS branches, count(review_id) AS reviews
FROM collected GROUP BY run_id, bank_name
UNION ALL
SELECT run_id, true, NULL, count(listing_id), count(review_id) FROM collected GROUP BY run_id
"""


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each visit's collected review count with the count listed on the site, to find branches to recrawl.

    ``state`` is ``complete``, ``partial`` or ``missed``; ``unknown`` if the listed count is null; or ``unlisted`` if
    there is no matching listing.
    """
    tables = DerivedViews(spark, data_dir)
    return collection.coverage(tables.read("raw_branches"), tables.read("raw_reviews"))


CRAWL_COVERAGE_SQL = f"""
SELECT run_id, bank_name, branch_url, review_count AS listed, count(review_id) AS collected,
       CASE WHEN listed > 0 THEN collected / listed END AS coverage,
       CASE WHEN listing_id IS NULL THEN 'unlisted' WHEN listed IS NULL THEN 'unknown'
            WHEN collected >= listed THEN 'complete' WHEN collected = 0 THEN 'missed' ELSE 'partial' END AS state
FROM ({DEDUP_BRANCHES_SQL}) FULL JOIN raw_reviews USING (run_id, bank_name, branch_url)
WHERE bank_name IS NOT NULL AND branch_url IS NOT NULL
GROUP BY run_id, bank_name, branch_url, listing_id, review_count
"""


def contested_branch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find branch URLs listed under multiple banks, whose reviews count toward each, and flag the likely owner."""
    tables = DerivedViews(spark, data_dir)
    return collection.contested_urls(
        tables.read("raw_branches"), tables.read("raw_reviews")
    )


CONTESTED_BRANCH_URLS_SQL = """
SELECT branch_url, bank_name, count(*) AS listings,
       count(*) FILTER (contains(lower(branch_name), lower(bank_name))) AS named_listings,
       count(*) OVER (PARTITION BY branch_url) AS banks,
       row_number() OVER (PARTITION BY branch_url ORDER BY named_listings DESC, listings DESC, bank_name) = 1
           AS likely_owner,
       (SELECT count(*) FROM raw_reviews r WHERE r.branch_url = b.branch_url AND r.bank_name = b.bank_name) AS reviews
FROM raw_branches b WHERE branch_url IS NOT NULL AND bank_name IS NOT NULL
GROUP BY branch_url, bank_name QUALIFY banks > 1
"""


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each staging table constraint, and report the first violating row's ID.

    One row per table and rule, including rules with no violations. A row can violate multiple rules.
    """
    tables = DerivedViews(spark, data_dir)

    def check_table(
        table_name: str, constraints: staging.Constraints, id_column: str
    ) -> DataFrame:
        violations = quality.count_violations(
            tables.read(table_name), constraints, id_column
        )
        return violations.select(F.lit(table_name).alias("table_name"), "*")

    branch_violations = check_table(
        "raw_branches", staging.BRANCH_CONSTRAINTS, "listing_id"
    )
    return branch_violations.unionByName(
        check_table("raw_reviews", staging.REVIEW_CONSTRAINTS, "review_id")
    )


CHECK_CONSTRAINTS_SQL = """
WITH collected AS (
    SELECT 'raw_branches' AS table_name, listing_id AS id, * FROM raw_branches
    UNION ALL BY NAME
    SELECT 'raw_reviews' AS table_name, review_id AS id, * FROM raw_reviews
), rules AS (
    SELECT unnest(['raw_branches', 'raw_reviews']) AS table_name, rule_name
    FROM unnest(['bank_name_null', 'branch_name_null', 'bank_name_too_long', 'branch_name_too_long']) names(rule_name)
    UNION ALL
    SELECT 'raw_reviews', unnest(['reviewer_name_too_long', 'review_date_too_long'])
), judged AS (
    SELECT table_name, rule_name, id,
           CASE rule_name WHEN 'bank_name_null' THEN bank_name IS NULL
                          WHEN 'branch_name_null' THEN branch_name IS NULL
                          WHEN 'bank_name_too_long' THEN length(bank_name) > 255
                          WHEN 'branch_name_too_long' THEN length(branch_name) > 255
                          WHEN 'reviewer_name_too_long' THEN length(reviewer_name) > 255
                          ELSE length(review_date) > 100 END AS broken
    FROM rules LEFT JOIN collected USING (table_name)
)
SELECT table_name, rule_name, count(id) AS checked_rows, count(id) FILTER (broken) AS violations,
       min(id) FILTER (broken) AS first_id
FROM judged GROUP BY ALL
"""


def text_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews rejected by the text filter in each run, by reason.

    ``other_script`` counts valid text in non-Latin scripts such as Arabic, so it measures data loss rather than noise.
    """
    return quality.rejection_rate(DerivedViews(spark, data_dir).read("raw_reviews"))


TEXT_REJECTION_RATE_SQL = rf"""
SELECT run_id, count(*) AS reviews, count(*) FILTER (NOT usable) AS removed,
       count(*) FILTER (regexp_full_match(coalesce(review_text, ''), '{WHITE_SPACE_SQL}*')) AS blank,
       count(*) FILTER (NOT usable AND len(regexp_extract_all(review_text, '\p{{L}}')) >= 3) AS other_script,
       removed - blank - other_script AS too_few_letters,
       ((20000 * removed + reviews) // (2 * reviews)) / 100 AS removed_percent
FROM (SELECT *, coalesce({HAS_LETTERS_SQL}, false) AS usable FROM raw_reviews) GROUP BY run_id
"""


def unreadable_review_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the relative date formats that cannot be parsed, whose reviews fall back to the scrape date."""
    return quality.unreadable_ages(DerivedViews(spark, data_dir).read("raw_reviews"))


UNREADABLE_REVIEW_AGES_SQL = f"""
SELECT regexp_replace(age, '[0-9]+', '#', 'g') AS wording, count(*) AS reviews, min(review_id) AS example_review_id,
       min(run_id) AS first_run_id, max(run_id) AS last_run_id
FROM (SELECT *, trim(regexp_replace(lower(review_date), '{WHITE_SPACE_SQL}+', ' ', 'g')) AS age FROM raw_reviews)
WHERE age NOT IN ('', 'today', 'now', 'yesterday')
  AND NOT regexp_matches(age, '^(a|an|[0-9]+) [a-z]*(year|month|week|day|hour|minute)')
GROUP BY wording
"""


def address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per bank, the review addresses corrected by the address map and those still missing."""
    tables = DerivedViews(spark, data_dir)
    usable_reviews = cleaning.filter_usable_text(tables.read("raw_reviews"))
    return quality.address_changes(
        enrichment.correct_addresses(usable_reviews, tables.addresses())
    )


ADDRESS_CHANGES_SQL = f"""
SELECT bank_name, count(*) AS reviews, count(address) AS mapped,
       count(address) FILTER (branch_address IS DISTINCT FROM address) AS changed,
       count(*) FILTER (address IS NULL AND coalesce(branch_address, '') = '') AS still_missing
FROM raw_reviews LEFT JOIN (SELECT * FROM ({ADDRESS_MAP_SQL}) WHERE address <> '') USING (branch_url)
WHERE {HAS_LETTERS_SQL} GROUP BY bank_name
"""


def check_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the day's load writes more than 1,000 rows to the fact table.

    Always returns one row. A failed check is reported in ``status`` and does not raise.
    """
    tables = DerivedViews(spark, data_dir)
    fact_counts = quality.facts_per_branch(
        tables.staged_branches(), tables.staged_reviews(), RUN_TIME
    )
    return quality.check_review_count(
        fact_counts.withColumn("loaded_at", to_timestamp_literal(RUN_TIME)),
        RUN_TIME,
        weight="fact_rows",
    )


CHECK_REVIEW_COUNT_SQL = (
    f"SELECT {RUN_TIME_SQL}::DATE AS check_date, * FROM ({FACT_COUNT_SQL})"
)


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of sentiment labels across scored reviews.

    One row per observed label. A sudden shift suggests a broken lexicon or a page layout change.
    """
    return quality.sentiment_distribution(
        DerivedViews(spark, data_dir).analyzed_reviews()
    )


SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT sentiment_label, count(*) AS review_count, ((20000 * count(*) + scored) // (2 * scored)) / 100 AS percentage,
       (row_number() OVER (ORDER BY count(*) DESC, sentiment_label))::INTEGER AS frequency_rank
FROM (SELECT sentiment_label, count(*) OVER () AS scored FROM ({ANALYZED_REVIEWS_SQL})) GROUP BY sentiment_label, scored
"""


def reconcile_fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fact and staging row counts per bank, and count dates not covered by the date dimension.

    Each staged review is either ``matched`` or dropped for one of three reasons. ``extra_rows`` counts join fan-out
    from reviews that match multiple listings.
    """
    tables = DerivedViews(spark, data_dir)
    fact_counts = quality.facts_per_branch(
        tables.staged_branches(), tables.staged_reviews(), RUN_TIME
    )
    return quality.reconcile_facts(fact_counts)


RECONCILE_FACT_REVIEWS_SQL = f"""
WITH listings AS ({LISTINGS_SQL}), judged AS (
    SELECT bank_name, review_date_normalized AS day, count(branch_id) AS facts,
           CASE WHEN bank_name NOT IN (SELECT bank_name FROM listings) THEN 'unknown_bank'
                WHEN branch_url IS NULL THEN 'missing_url' WHEN facts = 0 THEN 'unknown_branch' END AS problem
    FROM ({STAGED_REVIEWS_SQL}) LEFT JOIN listings USING (bank_name, branch_name, branch_url)
    GROUP BY review_id, bank_name, branch_url, day
)
SELECT bank_name, count(*) AS staged, count(*) FILTER (problem = 'unknown_bank') AS unknown_bank,
       count(*) FILTER (problem = 'missing_url') AS missing_url,
       count(*) FILTER (problem = 'unknown_branch') AS unknown_branch, count(*) FILTER (facts > 0) AS matched,
       sum(facts)::BIGINT AS fact_rows, fact_rows - matched AS extra_rows,
       count(*) FILTER (facts > 0 AND day IS NULL) AS undated,
       count(*) FILTER (facts > 0 AND day NOT BETWEEN '2013-01-01' AND '2026-06-04') AS outside_calendar
FROM judged GROUP BY bank_name
"""
