"""Selection of the number of topics by perplexity on held-out reviews."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchvoice.functions.values import nested_literal, create_local_df
from branchvoice.operators import terms, topics
from branchvoice.session import run_concurrently

CANDIDATE_TOPIC_COUNTS = (5, 10, 15, 20)
HOLDOUT_FRACTION = 0.2
# A larger model must improve perplexity by more than this fraction to be preferred over a smaller one.
PERPLEXITY_TOLERANCE = 0.01

COMPARISON_SCHEMA = {
    "topic_count": "int",
    "held_out_terms": "bigint",
    "perplexity": "double",
    "distinct_top_words": "double",
    "recommended": "boolean",
}


def compare_topic_counts(
    corpus: DataFrame, topic_counts: Sequence[int] = CANDIDATE_TOPIC_COUNTS
) -> DataFrame:
    """Return one row per topic count, marking the smallest with near-best perplexity as ``recommended``.

    ``distinct_top_words`` is the fraction of the topics' top words that are distinct; it falls as topics overlap.
    Reviews are split by a hash of their text, so duplicates of a held-out review cannot leak into the training set.
    If there are no terms to train on or to predict, no topic count is recommended.
    """
    spark = corpus.sparkSession
    is_held_out = F.hash("processed_text") < round((HOLDOUT_FRACTION - 0.5) * 2**32)
    training = corpus.filter(~is_held_out)
    held_out = corpus.filter(is_held_out)
    vocabulary = terms.select_vocabulary(training)
    vectors = topics.count_vectors(training, vocabulary)

    def evaluate(topic_count: int) -> dict:
        model = topics.fit_counts(vectors, topic_count, vocabulary)
        top_words = [term for topic in model.heaviest_terms() for term in topic]
        metrics = compute_completion_perplexity(model, held_out).first().asDict()
        return {
            "topic_count": topic_count,
            "distinct_top_words": len(set(top_words)) / max(len(top_words), 1),
            **metrics,
        }

    results = run_concurrently(
        spark, *[partial(evaluate, count) for count in topic_counts]
    )
    perplexities = {
        result["topic_count"]: result["perplexity"]
        for result in results
        if result["perplexity"]
    }
    within_tolerance = [
        count
        for count, value in perplexities.items()
        if value <= min(perplexities.values()) * (1 + PERPLEXITY_TOLERANCE)
    ]
    recommended_count = min(within_tolerance, default=None)
    return create_local_df(
        spark,
        [
            {**row, "recommended": row["topic_count"] == recommended_count}
            for row in results
        ],
        COMPARISON_SCHEMA,
    )


def compute_completion_perplexity(
    model: topics.TopicModel, corpus: DataFrame
) -> DataFrame:
    """Return one row with the document completion perplexity of each review's second half, given its first half.

    Unlike a variational bound, this is comparable across model sizes (Wallach et al., "Evaluation Methods
    for Topic Models", ICML 2009). Lower is better; a uniform distribution scores the vocabulary size.
    """
    half_length = F.ceil(F.col("token_count") / 2).cast("int")
    tokens = F.split("processed_text", " ")
    halves = corpus.select(
        F.array_join(F.slice(tokens, 1, half_length), " ").alias("first_half"),
        F.array_join(F.slice(tokens, half_length + 1, half_length), " ").alias(
            "processed_text"
        ),
    )
    model_input = halves.select(
        "first_half", terms.term_indices(model.vocabulary)
    ).toDF("processed_text", "hidden")

    topic_term_probs = [
        [weight / sum(topic) for weight in topic] for topic in model.term_weights()
    ]
    probs_by_term = nested_literal(list(zip(*topic_term_probs)), "array<array<double>>")
    predictions = model.with_mixture(model_input).select(
        "mixture", F.explode_outer("hidden").alias("term")
    )
    joint_probs = F.zip_with(
        "mixture",
        F.get(probs_by_term, "term"),
        lambda topic_prob, term_prob: topic_prob * term_prob,
    )
    probability = F.aggregate(joint_probs, F.lit(0.0), lambda acc, x: acc + x)
    perplexity = F.exp(-F.avg(F.log(probability)))
    return predictions.agg(
        F.count("term").alias("held_out_terms"), perplexity.alias("perplexity")
    )
