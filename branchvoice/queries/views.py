"""Intermediate tables as lazy DataFrames, for queries that do not need to materialize them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from branchvoice.operators import cleaning, enrichment, sentiment, staging, terms
from branchvoice.operators.partitioning import repartition_small_input
from branchvoice.sources.inputs import InputTables

# Queries use a fixed run timestamp so that results are reproducible. The jobs take it as an argument.
RUN_TIME = datetime(2025, 6, 4, 12, tzinfo=UTC)


class DerivedViews(InputTables):
    """Input tables plus lazy views of the tables that the jobs derive from them."""

    def enriched_branches(self) -> DataFrame:
        return enrichment.enrich_branches(
            self.read("raw_branches"), self.read("place_details")
        )

    def addresses(self) -> DataFrame:
        return enrichment.address_map(
            self.read("raw_branches"), self.read("place_details")
        )

    def staged_branches(self) -> DataFrame:
        return staging.filter_valid_branches(self.enriched_branches())

    def reviews_for_text_work(self) -> DataFrame:
        return repartition_small_input(self.read("raw_reviews"), "review_id")

    def staged_reviews(self, for_text_work: bool = False) -> DataFrame:
        """Return staged reviews with their scraped address, skipping an enrichment join that no analysis needs."""
        reviews_df = (
            self.reviews_for_text_work() if for_text_work else self.read("raw_reviews")
        )
        return staging.filter_valid_reviews(cleaning.clean_reviews(reviews_df))

    def analyzed_reviews(self) -> DataFrame:
        return sentiment.analyze(
            self.staged_reviews(for_text_work=True), self.read("lexicon")
        )

    def labelled_reviews(self) -> DataFrame:
        return sentiment.with_sentiment_label(
            self.staged_reviews(for_text_work=True), self.read("lexicon")
        )

    def corpus(self, reviews_df: DataFrame | None = None) -> DataFrame:
        """Return the preprocessed text of ``reviews_df``, which defaults to all staged reviews."""
        reviews_df = (
            self.staged_reviews(for_text_work=True)
            if reviews_df is None
            else reviews_df
        )
        return terms.build_corpus(
            reviews_df, self.read("lemmas"), self.read("stop_words")
        )
