"""Queries that deduplicate, enrich and clean the raw scraped data."""

from pyspark.sql import DataFrame, SparkSession

from branchvoice import schemas
from branchvoice.operators import cleaning, dedup, enrichment, linking, star_schema
from branchvoice.plans import clean
from branchvoice.queries.views import DerivedViews
from branchvoice.sources.cleaned import CleanedFolder

WHITE_SPACE_SQL = r"[\t-\r\x{85}\p{Z}]"
HAS_LETTERS_SQL = "len(regexp_extract_all(review_text, '[a-zA-Z]')) >= 3"
COLLECTED_BRANCHES_SQL = (
    "SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM raw_branches"
)
COLLECTED_REVIEWS_SQL = (
    "SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM raw_reviews"
)

# Adds the three review date columns. The enclosing query must define a CTE named `undated`.
WITH_REVIEW_DATES_SQL = f"""
SELECT * EXCLUDE (age, parts, unit, amount, posted_at),
       CASE WHEN posted_at >= DATE '0001-01-01' THEN posted_at::DATE END AS review_date_normalized,
       year(review_date_normalized)::INTEGER AS review_year, month(review_date_normalized)::INTEGER AS review_month
FROM (
    SELECT *, regexp_replace(lower(review_date), '^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g') AS age,
           regexp_extract(if(age = 'yesterday', 'a day', age), '^(a|an|[0-9]+){WHITE_SPACE_SQL}+([a-z]+)',
                          ['number', 'word']) AS parts,
           [u FOR u IN ['year', 'month', 'week', 'day', 'hour', 'minute'] IF contains(parts['word'], u)][1] AS unit,
           if(parts['number'] IN ('a', 'an'), '1', parts['number']) AS amount,
           if(unit IS NULL, scraped_at, try(scraped_at - (amount || ' ' || unit)::INTERVAL)) AS posted_at
    FROM undated
)
"""
DATED_REVIEWS_SQL = f"WITH undated AS ({COLLECTED_REVIEWS_SQL}) {WITH_REVIEW_DATES_SQL}"


def dedup_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by run, bank and URL, keeping the first row and counting its copies.

    A URL that appears under multiple banks or runs is kept once in each.
    """
    return dedup.first_listings(DerivedViews(spark, data_dir).read("raw_branches"))


DEDUP_BRANCHES_SQL = f"""
SELECT *, count(*) OVER same AS copies FROM ({COLLECTED_BRANCHES_SQL})
WINDOW same AS (PARTITION BY run_id, bank_name, branch_url)
QUALIFY listing_id = min(listing_id) OVER same
"""


def dedup_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews with a rating or text per branch visit, keeping the first row and counting its copies.

    Rows are duplicates if they match on reviewer, rating, relative date and the first 50 characters of text.
    """
    columns = [
        "review_id",
        *dedup.VISIT_KEY,
        "reviewer_name",
        "rating",
        "review_text",
        "review_date",
    ]
    return dedup.first_reviews(
        DerivedViews(spark, data_dir).read("raw_reviews").select(*columns)
    )


DEDUP_REVIEWS_SQL = f"""
SELECT review_id, run_id, bank_name, branch_url, reviewer_name, rating, review_text, review_date,
       count(*) OVER same AS copies
FROM ({COLLECTED_REVIEWS_SQL})
WHERE rating > 0 OR length(review_text) > 5
WINDOW same AS (PARTITION BY run_id, bank_name, branch_url, reviewer_name, rating, review_date,
                             left(coalesce(review_text, ''), 50))
QUALIFY review_id = min(review_id) OVER same
"""


def normalize_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each review's relative date, such as "3 months ago", to a calendar date.

    Offsets are subtracted from ``scraped_at``. Unparseable values fall back to the scrape date.
    """
    dated_reviews = cleaning.with_review_dates(
        DerivedViews(spark, data_dir).read("raw_reviews")
    )
    return dated_reviews.select("review_id", *schemas.REVIEW_DATES)


NORMALIZE_REVIEW_DATES_SQL = f"SELECT review_id, review_date_normalized, review_year, review_month FROM ({DATED_REVIEWS_SQL})"

LAST_LOOKUPS_SQL = """
SELECT * FROM place_details QUALIFY row_number() OVER (PARTITION BY url ORDER BY lookup_id DESC) = 1
"""


def enrich_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each listing with the full address and phone from its place page, and save the result and address map.

    The latest lookup per URL is used even if it failed. The listing's original address is kept in a separate column.
    """
    tables = DerivedViews(spark, data_dir)
    return clean.enrich(
        tables.read("raw_branches"),
        tables.read("place_details"),
        CleanedFolder.in_scratch(spark),
    )


ENRICH_BRANCHES_SQL = f"""
SELECT listing_id, run_id, bank_name, branch_name, branch_url, b.address AS original_address,
       p.address AS enriched_address, phone, rating, review_count
FROM ({COLLECTED_BRANCHES_SQL}) b LEFT JOIN ({LAST_LOOKUPS_SQL}) p ON p.url = b.branch_url
"""


def address_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best available address for each branch URL, after a round trip through JSON.

    Uses the address from the URL's latest lookup, falling back to its latest listing if the lookup has none.
    """
    folder = CleanedFolder.in_scratch(spark)
    folder.save_address_map(DerivedViews(spark, data_dir).addresses())
    return folder.load_address_map()


ADDRESS_MAP_SQL = f"""
SELECT branch_url, CASE WHEN p.address <> '' THEN p.address ELSE b.address END AS address
FROM raw_branches b LEFT JOIN ({LAST_LOOKUPS_SQL}) p ON p.url = b.branch_url
WHERE branch_url IS NOT NULL
QUALIFY listing_id = max(listing_id) OVER (PARTITION BY branch_url)
"""


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return reviews with usable text, corrected addresses and normalized dates.

    Duplicates and undated reviews are kept. The job also writes a CSV export and a JSON summary, and logs row counts.
    """
    tables = DerivedViews(spark, data_dir)
    folder = CleanedFolder.in_scratch(spark)
    reviews = tables.read("raw_reviews")
    folder.save_address_map(tables.addresses())
    clean.clean(reviews, folder)
    return folder.read("reviews")


CLEAN_REVIEWS_SQL = f"""
SELECT r.* REPLACE (CASE WHEN m.address <> '' THEN m.address ELSE r.branch_address END AS branch_address)
FROM ({DATED_REVIEWS_SQL}) r LEFT JOIN ({ADDRESS_MAP_SQL}) m ON m.branch_url = r.branch_url
WHERE {HAS_LETTERS_SQL}
"""


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cleaned reviews (totals, mean rating, counts by year and by rating) and save the result as JSON.

    Always returns one row. Branches are counted by distinct name, so branches with the same name count once.
    """
    summary = cleaning.summarize(
        cleaning.clean_reviews(DerivedViews(spark, data_dir).read("raw_reviews"))
    )
    return CleanedFolder.in_scratch(spark).save_summary(summary)


CLEANING_SUMMARY_SQL = f"""
WITH cleaned AS (SELECT * FROM ({DATED_REVIEWS_SQL}) WHERE {HAS_LETTERS_SQL})
SELECT count(*) AS total_reviews, count(DISTINCT bank_name) AS unique_banks,
       count(DISTINCT branch_name) AS unique_branches, avg(rating) AS avg_rating,
       coalesce(histogram(review_year::VARCHAR), MAP {{}})::MAP(VARCHAR, BIGINT) AS reviews_by_year,
       coalesce(histogram(rating::VARCHAR), MAP {{}})::MAP(VARCHAR, BIGINT) AS reviews_by_rating
FROM cleaned
"""


def pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the branch URLs that still need a lookup and why, so the slow enrichment step can skip the rest.

    ``reason`` is ``never``, ``failed`` or ``no_address``, based only on the latest lookup.
    """
    tables = DerivedViews(spark, data_dir)
    return enrichment.get_pending_lookups(
        tables.read("raw_branches"), tables.read("place_details")
    )


PENDING_LOOKUPS_SQL = f"""
SELECT branch_url,
       CASE WHEN p.url IS NULL THEN 'never' WHEN p.error IS NOT NULL THEN 'failed'
            WHEN coalesce(p.address, '') = '' THEN 'no_address' END AS reason,
       (SELECT count(DISTINCT lookup_id) FROM place_details d WHERE d.url = b.branch_url) AS attempts, last_run_id
FROM (SELECT branch_url, max(run_id) AS last_run_id FROM raw_branches WHERE branch_url IS NOT NULL GROUP BY ALL) b
LEFT JOIN ({LAST_LOOKUPS_SQL}) p ON p.url = b.branch_url
WHERE reason IS NOT NULL
"""


def parse_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the city and postal code from each lookup's address.

    The city defaults to ``Other`` if the address matches none of the eight known cities.
    """
    lookups = (
        DerivedViews(spark, data_dir)
        .read("place_details")
        .select("lookup_id", "address")
        .distinct()
    )
    return star_schema.with_location_columns(lookups)


LOCATION_COLUMNS_SQL = """
CASE WHEN regexp_matches(lower(address), 'casablanca') THEN 'Casablanca'
     WHEN regexp_matches(lower(address), 'rabat') THEN 'Rabat'
     WHEN regexp_matches(lower(address), 'marrakech|marrakesh') THEN 'Marrakech'
     WHEN regexp_matches(lower(address), 'fes|fès|fez') THEN 'Fès'
     WHEN regexp_matches(lower(address), 'tanger|tangier') THEN 'Tanger'
     WHEN regexp_matches(lower(address), 'agadir') THEN 'Agadir'
     WHEN regexp_matches(lower(address), 'meknes|meknès') THEN 'Meknès'
     WHEN regexp_matches(lower(address), 'oujda') THEN 'Oujda'
     ELSE 'Other' END AS city,
nullif(regexp_extract(address, '[0-9]{5}'), '') AS postal_code
"""
PARSE_LOCATIONS_SQL = (
    f"SELECT DISTINCT lookup_id, address, {LOCATION_COLUMNS_SQL} FROM place_details"
)


def link_branch_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs by physical branch, using connected components over shared phone numbers and addresses.

    A relisted branch gets a new URL but keeps its phone or address. Values shared by more than five URLs are ignored.
    """
    return linking.link_urls(DerivedViews(spark, data_dir).read("place_details"))


LINK_BRANCH_URLS_SQL = f"""
WITH RECURSIVE contacts AS (
    SELECT url, 'phone' AS kind, regexp_replace(phone, '[^0-9]', '', 'g') AS value FROM place_details
    UNION
    SELECT url, 'address', regexp_replace(lower(address), '^{WHITE_SPACE_SQL}+|{WHITE_SPACE_SQL}+$', '', 'g')
    FROM place_details
), telling AS (
    SELECT * FROM contacts WHERE url IS NOT NULL AND value <> '' QUALIFY count(*) OVER (PARTITION BY kind, value) <= 5
), links AS (
    SELECT a.url, b.url AS other FROM telling a JOIN telling b USING (kind, value)
), reached AS (
    SELECT url, url AS other FROM place_details WHERE url IS NOT NULL
    UNION
    SELECT reached.url, links.other FROM reached JOIN links ON links.url = reached.other
)
SELECT url, min(other) AS group_url, count(*) AS group_size FROM reached GROUP BY url
"""
