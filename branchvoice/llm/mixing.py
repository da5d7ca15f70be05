"""Source mixing to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

The mix is a sequence of equal-sized blocks of words. Each block is assigned to the source with the highest quotient
``target / (2 * blocks assigned + 1)``, and consecutive blocks form a shard. Every shard therefore has integer quotas,
and training can stop after any shard and still have seen the target mixture. A source fills its blocks from its
documents in a seeded order, and starts a new epoch when they are exhausted.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchvoice.llm.selection import row_key, select_document_copies
from branchvoice.llm.storing import compact_partitions
from branchvoice.llm.words import word_count
from branchvoice.operators.numbering import add_row_number
from branchvoice.operators.partitioning import get_shuffle_partitions
from branchvoice.sources import scratch

MIN_BLOCKS_PER_SOURCE = 500
SLICES_PER_PARTITION = 4
BIDS_PER_BATCH = 4096


@dataclass(frozen=True)
class MixConfig:
    """``budget`` is the size of the mix as a fraction of all words. No word is used more than ``max_epochs`` times.

    Blocks hold ``block_words`` words, or fewer if an average source would otherwise get only a few hundred blocks.
    """

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    blocks_per_shard: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(
                "The budget must not be negative, and epochs, blocks and shards must hold at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """``documents`` holds per-source word offsets in seeded order, and ``blocks`` maps assigned blocks to shards."""

    documents: DataFrame
    blocks: DataFrame
    block_words: int
    max_epochs: int

    def quotas(self) -> DataFrame:
        """Return the number of blocks per shard and source."""
        return self.blocks.groupBy("shard", F.col("origin.source").alias("source")).agg(
            F.count("*").alias("blocks")
        )

    def segments(self) -> DataFrame:
        """Return the spans a data loader reads per shard and seat: ``words`` words from ``first_word`` of doc_id."""
        return self._segments().select(
            "shard",
            "seat",
            "origin.source",
            "row.doc_id",
            "epoch",
            "first_word",
            "words",
        )

    def usage(self) -> DataFrame:
        """Return doc_id, size, source_size, the source's target, the words taken and source for every input row."""
        return self._usage().select(
            "row.doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs`` as many times as the mix uses it. Texts are never truncated.

        At most one document per source is partially used; that copy is included if at least half of its text is used.
        """
        copies = F.round(F.sum(F.col("taken") / F.col("size"))).alias("copies")
        return select_document_copies(
            docs,
            _document_key(),
            self._usage().filter("taken > 0").groupBy("row").agg(copies),
        )

    def _usage(self) -> DataFrame:
        words_used = (
            self._segments().groupBy("row", "offset").agg(F.sum("words").alias("taken"))
        )
        return self.documents.join(words_used, ["row", "offset"], "left").fillna(
            {"taken": 0}
        )

    def _segments(self) -> DataFrame:
        epochs = F.explode(F.sequence(F.lit(0), F.lit(self.max_epochs - 1)))
        doc_epochs = self.documents.filter("size > 0").withColumn("epoch", epochs)
        with_offsets = doc_epochs.withColumn(
            "begin", F.col("epoch") * F.col("source_size") + F.col("offset")
        )
        block_range = F.expr(
            f"sequence(begin DIV {self.block_words}, (begin + size - 1) DIV {self.block_words})"
        )
        doc_blocks = with_offsets.withColumn("block", F.explode(block_range)).join(
            self.blocks, ["origin", "block"]
        )
        block_start = F.col("block") * self.block_words - F.col("begin")
        first_word = F.greatest(block_start, F.lit(0))
        num_words = F.least(block_start + self.block_words, F.col("size")) - first_word
        return doc_blocks.withColumns({"first_word": first_word, "words": num_words})


def measure(docs: DataFrame) -> DataFrame:
    """Compute and materialize the source and word count of every row. This is the only pass over the texts.

    A null text has size 0, and a null source is treated like any other source. Duplicate rows and rows with a null id
    count as separate documents. Columns other than doc_id, text and source are ignored.
    """
    return scratch.stored(
        docs.select(
            _document_key().alias("row"),
            _source_key(),
            word_count("text").alias("size"),
        )
    )


def assign_cyclic_weights(sizes: DataFrame, cycle_length: int = 3) -> DataFrame:
    """Return (source, weight), cycling through 1 to ``cycle_length`` over sources in code point order, nulls last."""
    numbered = add_row_number(sizes.select("origin").distinct(), ["origin"], "number")
    return numbered.select(
        "origin.source", ((F.col("number") - 1) % cycle_length + 1).alias("weight")
    )


def plan_mix(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> MixPlan:
    """Allocate the budget across the sources of ``sizes`` (see :func:`measure`) by ``weights`` (source, weight).

    Sources without a positive weight get nothing, and multiple weights for a source are summed. Ties between quotients
    are broken by source. The mix is empty if there are no words. The result depends on the rows and the config, not on
    the partitioning.
    """
    valid_weights = weights.filter(
        (F.col("weight") > 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    totals = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = _allocate_budget(
        scratch.stored(
            totals.join(source_weights, "origin", "left").fillna({"weight": 0.0})
        ),
        config,
    )

    active_sources = sources.filter("target > 0")
    num_sources, total_words = active_sources.agg(
        F.count("*"), F.coalesce(F.sum("target"), F.lit(0.0))
    ).first()
    block_words = max(
        1,
        min(
            config.block_words,
            round(total_words) // (MIN_BLOCKS_PER_SOURCE * max(num_sources, 1)),
        ),
    )
    seats = apportion(active_sources, round(round(total_words) / block_words))
    # Materialize the blocks, or Spark would estimate their size from the small sources table and broadcast them.
    blocks = compact_partitions(
        seats.withColumn("shard", F.expr(f"seat DIV {config.blocks_per_shard}"))
    )
    return MixPlan(
        compact_partitions(_assign_offsets(sizes, sources, config.seed)),
        blocks,
        block_words,
        config.max_epochs,
    )


def apportion(sources: DataFrame, num_seats: int) -> DataFrame:
    """Allocate seats among (origin, target) by highest quotient. Return seat, origin and per-source block number."""
    num_sources, total_target = sources.agg(F.count("*"), F.sum("target")).first()
    # The method rounds all shares using a common divisor, each by at most 0.5, which bounds the seats per source.
    max_seats = F.ceil(
        F.col("target") * ((num_seats + num_sources / 2) / (total_target or 1))
    )
    batches = sources.withColumn(
        "first", F.explode(F.sequence(F.lit(0), max_seats, F.lit(BIDS_PER_BATCH)))
    )
    block_range = F.sequence(
        "first", F.least(F.col("first") + BIDS_PER_BATCH - 1, max_seats)
    )
    num_partitions = min(
        get_shuffle_partitions(sources.sparkSession), 1 + num_seats // BIDS_PER_BATCH
    )
    candidates = batches.repartition(num_partitions, "origin", "first").withColumn(
        "block", F.explode(block_range)
    )
    ranked = candidates.select(
        "origin", "block", (-F.col("target") / (2 * F.col("block") + 1)).alias("rank")
    )
    numbered = add_row_number(ranked, ["rank", "origin"], "number").filter(
        F.col("number") <= num_seats
    )
    return numbered.select((F.col("number") - 1).alias("seat"), "origin", "block")


def _allocate_budget(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing whatever a source cannot supply within ``max_epochs``."""
    budget = config.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    capacity = F.col("source_size") * config.max_epochs
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = capacity <= F.col("weight") * words_per_weight
        aggregates = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        num_capped, capped_words, uncapped_weight = sources.agg(*aggregates).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target",
                F.least(F.col("weight") * words_per_weight, capacity.cast("double")),
            )
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _assign_offsets(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add ``offset``, the source's word count before each document in seeded order, as a prefix sum over slices."""
    slice_bits = (
        SLICES_PER_PARTITION * get_shuffle_partitions(sizes.sparkSession)
    ).bit_length()
    sort_key = F.xxhash64(F.lit(seed), "row")
    sliced = sizes.withColumn("slice", F.shiftright(sort_key, 64 - slice_bits))
    slice_sizes = sliced.groupBy("origin", "slice").agg(F.sum("size").alias("size"))
    slice_starts = slice_sizes.select(
        "origin", "slice", _preceding_size_sum(["origin"], "slice").alias("start")
    ).join(sources, "origin")
    offset = F.col("start") + _preceding_size_sum(["origin", "slice"], sort_key, "row")
    joined = sliced.join(slice_starts, ["origin", "slice"])
    return joined.select(
        "row", "origin", "size", "source_size", "target", offset.alias("offset")
    )


def _preceding_size_sum(partition_cols: list[str], *order_cols: Column | str) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - F.col("size")


def _document_key() -> Column:
    return row_key("text", "source")


def _source_key() -> Column:
    """Return the source as a non-null join key that sorts the null source last."""
    source = F.col("source").cast("string")
    return F.struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
        "origin"
    )
