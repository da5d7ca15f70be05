"""Topic tracking across weekly runs. Topics are matched by similarity because their IDs change with every fit."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchvoice.functions.values import case_when

MIN_SIMILARITY = 0.5

SLICE_COLUMN = "sentiment_filter"
RUN_KEY = [SLICE_COLUMN, "run_id"]
TOPIC_KEY = [*RUN_KEY, "topic_id"]
MATCH_KEY = ["matched_run_id", "matched_topic_id"]


def find_similar_topics(
    topics: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Pair each topic with earlier topics in its slice whose word weights reach ``min_similarity`` (cosine).

    Only topics that share a word are joined. The table grows by a few rows a week, regardless of review volume.
    """
    l2_norm = F.sqrt(
        F.aggregate(
            F.map_values("word_weights"),
            F.lit(0.0),
            lambda acc, weight: acc + weight**2,
        )
    )
    words = topics.select(
        *TOPIC_KEY,
        l2_norm.alias("length"),
        F.explode("word_weights").alias("word", "weight"),
    )
    later = words.select(
        *TOPIC_KEY, "word", (F.col("weight") / F.col("length")).alias("weight")
    )
    earlier = later.toDF(SLICE_COLUMN, *MATCH_KEY, "word", "matched_weight")
    shared_words = later.join(earlier, [SLICE_COLUMN, "word"]).filter(
        F.col("matched_run_id") < F.col("run_id")
    )
    cosine_similarity = F.least(
        F.sum(F.col("weight") * F.col("matched_weight")), F.lit(1.0)
    )
    similarities = shared_words.groupBy(*TOPIC_KEY, *MATCH_KEY).agg(
        cosine_similarity.alias("similarity")
    )
    return similarities.filter(F.col("similarity") >= min_similarity)


def track_topics(
    topics: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Classify how topics change across runs. ``topics`` holds one model's topics for each slice and ``run_id``.

    A topic's successor is the most similar topic in the next run. Every topic gets its best match and a ``status``:
    ``merged`` if it succeeds several topics, ``continued`` if it succeeds one, ``split`` if it matches a topic in the
    previous run without being a successor, ``returned`` if it only matches an older one, ``new`` otherwise, and
    ``initial`` in the first run. A topic with no successor adds a ``vanished`` row to the next run, with a null
    ``topic_id``. Each slice is tracked independently.
    """
    run_window = Window.partitionBy(SLICE_COLUMN).orderBy("run_id")
    adjacent_run_ids = {
        "previous_run_id": F.lag("run_id").over(run_window),
        "next_run_id": F.lead("run_id").over(run_window),
    }
    runs = topics.select(RUN_KEY).distinct().withColumns(adjacent_run_ids)

    is_previous_run = F.col("matched_run_id") == F.col("previous_run_id")
    similarity_window = Window.partitionBy(*MATCH_KEY, *RUN_KEY).orderBy(
        F.desc("similarity"), "topic_id"
    )
    similar_pairs = find_similar_topics(topics, min_similarity).join(runs, RUN_KEY)
    similar_pairs = similar_pairs.withColumn(
        "is_heir", is_previous_run & (F.row_number().over(similarity_window) == 1)
    )
    matches = similar_pairs.groupBy(*TOPIC_KEY).agg(
        F.max(
            F.struct(is_previous_run.alias("is_recent"), "similarity", *MATCH_KEY)
        ).alias("best"),
        F.count_if("is_heir").alias("predecessors"),
    )

    status_rules = [
        (F.col("previous_run_id").isNull(), "initial"),
        (F.col("predecessors") > 1, "merged"),
        (F.col("predecessors") == 1, "continued"),
        (F.col("best.is_recent"), "split"),
        (F.col("best").isNotNull(), "returned"),
    ]
    topics_with_runs = topics.join(runs, RUN_KEY)
    classified = topics_with_runs.join(matches, TOPIC_KEY, "left").select(
        *TOPIC_KEY,
        case_when(status_rules, "new").alias("status"),
        "top_words",
        *[f"best.{name}" for name in (*MATCH_KEY, "similarity")],
        "predecessors",
    )
    with_next_run = topics_with_runs.filter(F.col("next_run_id").isNotNull()).select(
        "next_run_id", "top_words", *TOPIC_KEY
    )
    vanished = with_next_run.toDF("run_id", "top_words", SLICE_COLUMN, *MATCH_KEY).join(
        similar_pairs, [*RUN_KEY, *MATCH_KEY], "left_anti"
    )
    combined = classified.unionByName(
        vanished.withColumn("status", F.lit("vanished")), allowMissingColumns=True
    )
    return combined.fillna({"predecessors": 0})
