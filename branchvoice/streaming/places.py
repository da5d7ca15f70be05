"""Streaming jobs for place page lookups."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchvoice.functions.dates import run_start
from branchvoice.operators.enrichment import get_latest_lookups
from branchvoice.operators.partitioning import Salting, get_shuffle_partitions
from branchvoice.sources import files
from branchvoice.sources.increments import AppendTable, BatchFolder, UpsertTable
from branchvoice.streaming.job import StreamJob, deduplicate_stream, start

MATCH_WINDOW_DAYS = 7


def latest_places(
    lookups: DataFrame, folder: str, every: str | None = None
) -> StreamJob:
    """Maintain the latest lookup and last valid address for each URL, regardless of arrival order."""
    latest_df = get_latest_lookups(lookups)
    table = UpsertTable(
        lookups.sparkSession, f"{folder}/places", dict(latest_df.dtypes), key=("url",)
    )
    return StreamJob(start(latest_df, folder, table.write, "update", every), table.read)


def match_lookups(
    listings: DataFrame,
    lookups: DataFrame,
    known_listings: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamJob:
    """Join each listing to lookups of its URL made within a week after its run started, and append the matches.

    The join state holds each row once, unless its URL was a hot key in ``known_listings`` when the job first started.
    For a hot URL, listings are salted and lookups are replicated to every salt bucket. Each of those listings is
    compared with only two weeks of lookups.
    """
    salting = _load_or_create_salting(known_listings, f"{folder}/checkpoint/hot_urls")

    valid_listings = listings.select(
        "listing_id", "branch_url", run_start(F.col("run_id")).alias("run_start")
    ).dropna()
    first_week = _week_bucket(F.col("run_start"))
    listing_weeks = F.when(
        salting.is_hot(), F.array(first_week, first_week + 1)
    ).otherwise(F.array(F.lit(0)))
    salted_listings = salting.split(valid_listings, ["listing_id"]).withColumn(
        "week", F.explode(listing_weeks)
    )

    projected_lookups = lookups.selectExpr(
        "lookup_id",
        "url AS branch_url",
        "scraped_at AS looked_up_at",
        "address",
        "phone",
    )
    deduped_lookups = deduplicate_stream(
        projected_lookups.dropna(subset=["branch_url", "looked_up_at"]), "lookup_id"
    )
    lookup_week = F.when(
        salting.is_hot(), _week_bucket(F.col("looked_up_at"))
    ).otherwise(0)
    replicated_lookups = salting.replicate(deduped_lookups).withColumn(
        "week", lookup_week
    )

    window_end = F.col("run_start") + F.make_dt_interval(F.lit(MATCH_WINDOW_DAYS))
    is_in_window = (F.col("looked_up_at") >= F.col("run_start")) & (
        F.col("looked_up_at") < window_end
    )
    matched_df = salted_listings.join(
        replicated_lookups, [*salting.join_key, "week"]
    ).filter(is_in_window)
    pairs_df = matched_df.select(
        "listing_id",
        "lookup_id",
        "branch_url",
        "run_start",
        "looked_up_at",
        "address",
        "phone",
    )
    table = AppendTable(listings.sparkSession, f"{folder}/pairs", dict(pairs_df.dtypes))
    return StreamJob(start(pairs_df, folder, table.write, "append", every), table.read)


def _load_or_create_salting(listings: DataFrame, path: str) -> Salting:
    """Load the salting for hot URLs, computing it only on the first run because the join state is partitioned by it."""
    spark = listings.sparkSession
    salting_store = BatchFolder(spark, path)
    if not salting_store.batch_count():
        salt_counts = Salting.measure(
            listings.dropna(subset="branch_url"), ["branch_url"]
        ).slices
        capped_counts = [
            (url_hash, min(count, get_shuffle_partitions(spark)))
            for url_hash, count in salt_counts.items()
        ]
        salting_store.add(
            lambda file_path: files.write_text(
                spark, file_path, json.dumps(capped_counts)
            )
        )
    return Salting(
        ["branch_url"],
        dict(
            json.loads(files.read_text(spark, salting_store.latest("list of hot URLs")))
        ),
    )


def _week_bucket(timestamp: Column) -> Column:
    return F.floor(F.unix_date(timestamp.cast("date")) / MATCH_WINDOW_DAYS)
