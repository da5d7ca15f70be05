"""Helpers for building small input tables. All banks, people, addresses and phone numbers in tests are fictitious."""

import csv
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from branchvoice import schemas
from branchvoice.sources.inputs import INPUT_SCHEMAS
from branchvoice.sources.word_lists import WordLists

RUN_TIME = datetime(2025, 6, 4, 12)
RUNS = ("20250302_000020", "20250309_000237", "20250316_000454", "20250323_000031")

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(4,3)": pa.decimal128(4, 3),
}


def make_review(review_id: int, **overrides) -> dict:
    return {
        "review_id": review_id,
        "run_id": RUNS[0],
        "bank_name": "Bank A",
        "branch_name": "Centre",
        "branch_address": "1 Rue Atlas",
        "branch_url": "u1",
        "reviewer_name": f"Reviewer {review_id}",
        "rating": 4.0,
        "review_text": "good service at the counter",
        "review_date": "2 days ago",
        "helpful_count": 0,
        "response_from_owner": None,
        "scraped_at": datetime(2025, 3, 3, 10),
        **overrides,
    }


def make_listing(listing_id: int, **overrides) -> dict:
    return {
        "listing_id": listing_id,
        "run_id": RUNS[0],
        "bank_name": "Bank A",
        "branch_name": "Centre",
        "branch_url": "u1",
        "address": "1 Rue Atlas",
        "rating": 4.2,
        "review_count": 10,
        **overrides,
    }


def make_lookup(lookup_id: int, **overrides) -> dict:
    defaults = {
        "url": "u1",
        "address": "1 Rue Atlas, Rabat 10000",
        "phone": None,
        "scraped_at": datetime(2025, 3, 4),
    }
    return {"lookup_id": lookup_id, **defaults, "error": None, **overrides}


def make_page(page_id: int, kind: str, html: str | None, **overrides) -> dict:
    fields = {
        "run_id": RUNS[0],
        "kind": kind,
        "bank_name": "Bank A",
        "city": None,
        "url": "u1",
        "html": html,
    }
    return {
        "page_id": page_id,
        **fields,
        "scraped_at": datetime(2025, 3, 3, 10),
        **overrides,
    }


def word(
    text: str, polarity=None, subjectivity=None, intensity=None, is_negator=False
) -> dict:
    scores = {
        "polarity": polarity,
        "subjectivity": subjectivity,
        "intensity": intensity,
    }
    decimal_scores = {name: value and Decimal(value) for name, value in scores.items()}
    return {"word": text, **decimal_scores, "is_negator": is_negator}


WORD_LISTS = {
    "lexicon": [
        word("good", "0.7", "0.6"),
        word("great", "0.8", "0.75"),
        word("bad", "-0.7", "0.667"),
        word("slow", "-0.3", "0.4"),
        word("fine", "0.1", "0.5"),
        word("fair", "0.2", None),
        word("plain", "0.0", "0.1"),
        word("well-run", "0.5", "0.5"),
        word("génial", "0.9", "0.9"),
        word("pretty", "0.15", "0.325", "1.1"),
        word("very", intensity="1.35"),
        word("slightly", intensity="0.55"),
        word("barely", intensity="0.5", is_negator=True),
        word("not", is_negator=True),
        word("isn't", is_negator=True),
    ],
    "lemmas": [
        {"form": form, "lemma": lemma}
        for form, lemma in {
            "queues": "queue",
            "fees": "fee",
            "mens": "ones",
            "ones": "one",
            "those": "that",
        }.items()
    ],
    "stop_words": [
        *(
            {"word": text, "lang": "english"}
            for text in ("the", "this", "that", "those", "very", "pour")
        ),
        *({"word": text, "lang": "french"} for text in ("pour", "dans", "très")),
    ],
}


def make_arrow_table(rows: list[dict], schema: schemas.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(name, ARROW_TYPES[data_type]) for name, data_type in schema.items()]
        ),
    )


def make_df(spark: SparkSession, rows: list[dict], schema: schemas.Schema) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schemas.to_ddl(schema))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the input table ``name``."""
    return make_df(spark, rows, INPUT_SCHEMAS[name])


def word_lists(spark: SparkSession) -> WordLists:
    return WordLists(*(table(spark, name, rows) for name, rows in WORD_LISTS.items()))


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def append_input_file(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to an input table's directory, simulating an upstream producer."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_unfinished"
    pq.write_table(make_arrow_table(rows, INPUT_SCHEMAS[name]), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_export(path: Path, fields: schemas.Schema, rows: list[dict]) -> None:
    """Write a raw CSV export in the collector's format."""
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(
            file, list(fields), extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(rows)
