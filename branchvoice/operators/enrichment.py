"""Enrich branches and reviews with data from place page lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchvoice import schemas
from branchvoice.functions.numbers import nan_to_null
from branchvoice.functions.text import is_non_empty
from branchvoice.functions.values import case_when
from branchvoice.operators.partitioning import join_lookup


def get_latest_lookups(places: DataFrame) -> DataFrame:
    """Return the latest lookup per ``url``, even if it failed, along with the latest non-empty address."""
    latest_lookup = F.max_by(
        F.struct("lookup_id", "address", "phone", "error"), "lookup_id"
    )
    last_good_address = F.max_by(
        "address", F.when(is_non_empty(F.col("address")), F.col("lookup_id"))
    )
    by_url = places.filter(F.col("url").isNotNull()).groupBy("url")
    return by_url.agg(
        latest_lookup.alias("latest"), last_good_address.alias("last_good_address")
    ).select("url", "latest.*", "last_good_address")


def limit_listings(branches: DataFrame, limit: int | None) -> DataFrame:
    """Return the first ``limit`` listings for a trial run, or all listings if ``limit`` is None or 0."""
    return branches.orderBy("listing_id").limit(limit) if limit else branches


def enrich_branches(branches: DataFrame, places: DataFrame) -> DataFrame:
    """Add the address and phone from the URL's latest lookup to each listing, keeping the original address."""
    contacts = get_latest_lookups(places).selectExpr(
        "url AS branch_url", "address AS enriched_address", "phone"
    )
    enriched = join_lookup(
        branches, contacts, ["branch_url"], "left", row_id=["listing_id"]
    )
    listing_columns = {
        "original_address": F.col("address"),
        "rating": nan_to_null(F.col("rating")),
    }
    return enriched.withColumns(listing_columns).select(*schemas.ENRICHED_BRANCHES)


def address_map(branches: DataFrame, places: DataFrame) -> DataFrame:
    """Map each listed URL to the address from its latest lookup, falling back to its latest listing."""
    by_url = branches.filter(F.col("branch_url").isNotNull()).groupBy("branch_url")
    listings = by_url.agg(F.max_by("address", "listing_id").alias("listed"))
    lookups = places.groupBy(F.col("url").alias("branch_url")).agg(
        F.max_by("address", "lookup_id").alias("found")
    )
    best_address = F.coalesce(F.nullif("found", F.lit("")), "listed")
    return listings.join(lookups, "branch_url", "left").select(
        "branch_url", best_address.alias("address")
    )


def correct_addresses(reviews: DataFrame, addresses: DataFrame) -> DataFrame:
    """Replace ``branch_address`` where a mapping exists, and add ``address_mapped`` and ``address_changed`` flags."""
    is_mapped = F.col("address").isNotNull()
    valid_addresses = addresses.filter(is_non_empty(F.col("address")))
    joined = join_lookup(
        reviews, valid_addresses, ["branch_url"], "left", ["review_id"], wide=True
    )
    corrections = {
        "address_mapped": is_mapped,
        "address_changed": is_mapped
        & ~F.col("address").eqNullSafe(F.col("branch_address")),
        "branch_address": F.coalesce("address", "branch_address"),
    }
    return joined.withColumns(corrections).drop("address")


def get_pending_lookups(branches: DataFrame, places: DataFrame) -> DataFrame:
    """Return the listed URLs that were never looked up, or whose latest lookup failed or found no address."""
    by_url = branches.filter(F.col("branch_url").isNotNull()).groupBy("branch_url")
    problem = case_when(
        [
            (F.col("error").isNotNull(), "failed"),
            (~is_non_empty(F.col("address")), "no_address"),
        ]
    )
    lookups = places.select(
        F.col("url").alias("branch_url"), "lookup_id", problem.alias("problem")
    ).distinct()
    lookup_stats = lookups.groupBy("branch_url").agg(
        F.max_by("problem", "lookup_id").alias("problem"),
        F.count("*").alias("attempts"),
    )
    urls = by_url.agg(F.max("run_id").alias("last_run_id")).join(
        lookup_stats, "branch_url", "left"
    )
    reason = F.when(F.col("attempts").isNull(), "never").otherwise(F.col("problem"))
    pending = urls.select(
        "branch_url", reason.alias("reason"), "attempts", "last_run_id"
    )
    return pending.filter(F.col("reason").isNotNull()).fillna({"attempts": 0})
