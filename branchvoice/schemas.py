"""Schemas of all job inputs and outputs, as ordered mappings from column name to Spark type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Schema = dict[str, str]

BRANCH_FIELDS: Schema = {
    "bank_name": "string",
    "branch_name": "string",
    "branch_url": "string",
    "address": "string",
    "rating": "double",
    "review_count": "int",
}
REVIEW_FIELDS: Schema = {
    "bank_name": "string",
    "branch_name": "string",
    "branch_address": "string",
    "branch_url": "string",
    "reviewer_name": "string",
    "rating": "double",
    "review_text": "string",
    "review_date": "string",
    "helpful_count": "int",
    "response_from_owner": "string",
    "scraped_at": "timestamp_ntz",
}
REVIEW_DATES: Schema = {
    "review_date_normalized": "date",
    "review_year": "int",
    "review_month": "int",
}

# The key includes the URL because many branches of a bank share the same name.
BRANCH_KEY = ["bank_name", "branch_name", "branch_url"]

# Raw data and word lists.
RAW_BRANCHES: Schema = {"listing_id": "bigint", "run_id": "string", **BRANCH_FIELDS}
RAW_REVIEWS: Schema = {"review_id": "bigint", "run_id": "string", **REVIEW_FIELDS}
PLACE_DETAILS: Schema = {
    "lookup_id": "bigint",
    "url": "string",
    "address": "string",
    "phone": "string",
    "scraped_at": "timestamp_ntz",
    "error": "string",
}
SAVED_PAGES: Schema = {
    "page_id": "bigint",
    "run_id": "string",
    "kind": "string",
    "bank_name": "string",
    "city": "string",
    "url": "string",
    "html": "string",
    "scraped_at": "timestamp_ntz",
}
EXPORT_RECORDS: Schema = {
    "record_id": "bigint",
    "file_name": "string",
    "csv_text": "string",
}
BANKS: Schema = {"bank_no": "bigint", "bank_name": "string"}
CITIES: Schema = {"city_no": "bigint", "city": "string"}
LEXICON: Schema = {
    "word": "string",
    "polarity": "decimal(4,3)",
    "subjectivity": "decimal(4,3)",
    "intensity": "decimal(4,3)",
    "is_negator": "boolean",
}
LEMMAS: Schema = {"form": "string", "lemma": "string"}
STOP_WORDS: Schema = {"word": "string", "lang": "string"}

# Output of the cleaning job.
ENRICHED_BRANCHES: Schema = {
    "listing_id": "bigint",
    "run_id": "string",
    "bank_name": "string",
    "branch_name": "string",
    "branch_url": "string",
    "original_address": "string",
    "enriched_address": "string",
    "phone": "string",
    "rating": "double",
    "review_count": "int",
}
ADDRESS_MAP: Schema = {"branch_url": "string", "address": "string"}
CLEANED_REVIEWS: Schema = {**RAW_REVIEWS, **REVIEW_DATES}

# Staging layer.
STG_BRANCHES: Schema = {
    "id": "bigint",
    "listing_id": "bigint",
    **BRANCH_FIELDS,
    "loaded_at": "timestamp_ntz",
}
STG_REVIEWS: Schema = {
    "id": "bigint",
    "review_id": "bigint",
    "bank_name": "string",
    "branch_name": "string",
    "branch_address": "string",
    "branch_url": "string",
    "reviewer_name": "string",
    "rating": "double",
    "review_text": "string",
    "review_date": "string",
    "scraped_at": "timestamp_ntz",
    **REVIEW_DATES,
    "loaded_at": "timestamp_ntz",
}
REJECTED_BRANCHES: Schema = {**ENRICHED_BRANCHES, "reason": "string"}
REJECTED_REVIEWS: Schema = {**CLEANED_REVIEWS, "reason": "string"}

# Analytics layer.
SENTIMENT_ANALYSIS: Schema = {
    "review_id": "bigint",
    "sentiment_label": "string",
    "polarity_score": "double",
    "subjectivity_score": "double",
}
TOPIC_DESCRIPTION: Schema = {
    "topic_id": "int",
    "top_words": "string",
    "word_weights": "map<string,double>",
}
TOPICS: Schema = {
    "id": "bigint",
    "run_id": "string",
    "sentiment_filter": "string",
    **TOPIC_DESCRIPTION,
    "created_at": "timestamp_ntz",
}
REVIEW_TOPICS: Schema = {
    "review_id": "bigint",
    "primary_topic": "int",
    "topic_score": "double",
}

# Star schema.
DIM_BANK: Schema = {
    "bank_id": "bigint",
    "bank_name": "string",
    "total_branches": "bigint",
    "unique_locations": "bigint",
    "avg_branch_rating": "double",
    "total_reviews": "bigint",
    "avg_review_rating": "double",
    "unique_reviewers": "bigint",
    "created_at": "timestamp",
    "updated_at": "timestamp",
}
DIM_BRANCH: Schema = {
    "branch_id": "bigint",
    "bank_name": "string",
    "branch_name": "string",
    "branch_url": "string",
    "address": "string",
    "city": "string",
    "postal_code": "string",
    "listed_rating": "double",
    "listed_review_count": "int",
    "actual_review_count": "bigint",
    "avg_review_rating": "double",
    "first_review_date": "date",
    "last_review_date": "date",
    "created_at": "timestamp",
    "updated_at": "timestamp",
}
DIM_DATE: Schema = {
    "date_id": "int",
    "date_actual": "date",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "week_of_year": "int",
    "day_of_month": "int",
    "day_of_week": "int",
    "month_name": "string",
    "month_short": "string",
    "day_name": "string",
    "day_short": "string",
    "is_weekend": "boolean",
    "fiscal_quarter": "string",
    "year_month": "string",
    "year_quarter": "string",
}
DIM_SENTIMENT: Schema = {
    "sentiment_id": "bigint",
    "sentiment_label": "string",
    "description": "string",
    "sentiment_score": "int",
    "created_at": "timestamp",
}
FACT_REVIEWS: Schema = {
    "review_id": "bigint",
    "bank_id": "bigint",
    "branch_id": "bigint",
    "date_id": "int",
    "sentiment_id": "bigint",
    "reviewer_name": "string",
    "rating": "double",
    "polarity_score": "double",
    "subjectivity_score": "double",
    "topic_id": "int",
    "topic_score": "double",
    "review_length": "int",
    "review_text": "string",
    "scraped_at": "timestamp_ntz",
    "loaded_at": "timestamp",
}


def to_ddl(schema: Schema) -> str:
    """Format ``schema`` as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def conform(df: DataFrame, schema: Schema) -> DataFrame:
    """Select only the columns in ``schema``, in schema order, and cast them to the declared types."""
    return df.select(
        [F.col(name).cast(data_type) for name, data_type in schema.items()]
    )
