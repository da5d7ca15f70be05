"""Registry of entry points that start each streaming job on the tables of an input folder."""

from branchvoice.operators import enrichment, pages
from branchvoice.sources import scratch
from branchvoice.sources.inputs import InputTables
from branchvoice.streaming import monitoring, places, reviews
from branchvoice.streaming.job import StreamJob


def ingest_reviews(
    tables: InputTables, folder: str, every: str | None = None
) -> StreamJob:
    """Start review ingestion, using a static snapshot of the branches in the search pages available at startup."""
    branches = scratch.stored(pages.collect_branches(tables.read("saved_pages")))
    return reviews.ingest_reviews(tables.stream("saved_pages"), branches, folder, every)


def clean_reviews(
    tables: InputTables, folder: str, every: str | None = None
) -> StreamJob:
    """Start review cleaning, using a static snapshot of the addresses available at startup."""
    addresses = scratch.stored(
        enrichment.address_map(
            tables.read("raw_branches"), tables.read("place_details")
        )
    )
    return reviews.clean_reviews(tables.stream("raw_reviews"), addresses, folder, every)


def dedup_reviews(
    tables: InputTables, folder: str, every: str | None = None
) -> StreamJob:
    return reviews.dedup_reviews(tables.stream("raw_reviews"), folder, every)


def latest_places(
    tables: InputTables, folder: str, every: str | None = None
) -> StreamJob:
    return places.latest_places(tables.stream("place_details"), folder, every)


def match_lookups(
    tables: InputTables, folder: str, every: str | None = None
) -> StreamJob:
    listings = tables.stream("raw_branches")
    lookups = tables.stream("place_details")
    return places.match_lookups(
        listings, lookups, tables.read("raw_branches"), folder, every
    )


def branch_stats(
    tables: InputTables, folder: str, every: str | None = None
) -> StreamJob:
    return monitoring.branch_stats(tables.stream("raw_reviews"), folder, every)


def daily_sentiment(
    tables: InputTables, folder: str, every: str | None = None
) -> StreamJob:
    return monitoring.daily_sentiment(
        tables.stream("raw_reviews"), tables.read("lexicon"), folder, every
    )


def low_rating_alerts(
    tables: InputTables, folder: str, every: str | None = None
) -> StreamJob:
    return monitoring.low_rating_alerts(tables.stream("raw_reviews"), folder, every)


STREAMS = {
    start_fn.__name__: start_fn
    for start_fn in (
        ingest_reviews,
        clean_reviews,
        dedup_reviews,
        latest_places,
        match_lookups,
        branch_stats,
        daily_sentiment,
        low_rating_alerts,
    )
}
