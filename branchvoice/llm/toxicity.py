"""Toxic document detection with a sentence-level string-kernel support vector machine.

A document's score is the maximum over its sentences, so a single insult is not diluted by a long text. Sentence labels
are derived from document labels as in multiple-instance learning (Andrews et al., 2002): all sentences of a clean
document are clean, and the high-scoring sentences of a toxic document are toxic.
"""

import math
import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchvoice.llm.arrays import columns
from branchvoice.llm.memo import cache_per_worker, iter_text_slices
from branchvoice.llm.sentences import split_sentences
from branchvoice.llm.storing import compact_partitions
from branchvoice.llm.string_kernel import LandmarkIndex, SentenceSvm, SubsequenceKernel
from branchvoice.operators.partitioning import estimate_num_partitions
from branchvoice.sources import scratch

MAX_SAMPLE_TASKS = 8
FRAGMENT_LETTERS = (5, 7)
# A cue word is assumed to be this many times rarer in clean documents than a neutral word. Evidence is a log-likelihood ratio.
CUE_RARITY = 10
MIN_EVIDENCE = 14.0
MAX_CUES = 20000
# Maps the margin boundaries to scores of about 0.05 and 0.95.
SIGMOID_SLOPE = 3.0
CANDIDATE_CUTOFFS = np.linspace(0, 2, 21)


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the toxicity classifier.

    At most ``max_documents`` labelled documents per class are sampled by a hash of their id. Each of the ``fits``
    rounds collects up to ``max_sentences`` each of toxic sentences, top-scoring clean sentences (hard negatives) and
    random clean sentences. Later rounds rank sentences with the previous model, and so learn from its errors.
    """

    max_documents: int = 6000
    max_sentences: int = 6000
    landmarks: int = 448
    fits: int = 2
    cost: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()
    seed: int = 42


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity scorer. A text scores 0.5 when its maximum sentence margin equals ``cutoff``.

    Without an ``svm``, every text scores 0.
    """

    svm: SentenceSvm | None = None
    cutoff: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column, which ranges from 0 to 1. Scores of 0.5 or more are toxic.

        Only the text column is read. Null texts and texts without words score 0. No rows are shuffled, added or dropped.
        """
        return docs.withColumn("score", self._score_column(docs))

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, with their columns unchanged."""
        return docs.filter(self._score_column(docs) < threshold)

    def score_texts(self, texts: pa.Array) -> pa.Array:
        max_margins = np.full(len(texts), -np.inf)
        for row_slice in iter_text_slices(texts) if self.svm else ():
            text_indices, sentences = split_sentences(texts[row_slice])
            np.maximum.at(
                max_margins[row_slice],
                text_indices,
                self.svm.margins(sentences).astype(np.float64),
            )
        return pa.array(
            (1 + np.tanh(SIGMOID_SLOPE / 2 * (max_margins - self.cutoff))) / 2
        )

    def _score_column(self, docs: DataFrame) -> Column:
        get_model = cache_per_worker(docs.sparkSession, lambda: self)

        def score(texts: pa.Array) -> pa.Array:
            return get_model().score_texts(texts)

        return F.arrow_udf(score, "double")("text")


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the texts of ``docs`` and on ``labels`` (doc_id, toxic as 0 or 1). Other columns are ignored.

    Rows with a null id, label or text are skipped. Sentences are deduplicated, and a document with conflicting labels
    counts as toxic. If either class has no sentences, the model scores every text 0.
    """
    sentences = compact_partitions(_sample_sentences(docs, labels, config))
    svm, ranked = None, _rank_by_cues(sentences)
    for _ in range(config.fits):
        toxic, clean = _collect_training_examples(compact_partitions(ranked), config)
        if not toxic.num_rows or not clean.num_rows:
            break
        svm = _fit_svm(toxic, clean, config)
        ranked = _rank_by_margin(sentences, svm)
    return ToxicityModel(svm, _select_best_cutoff(ranked)) if svm else ToxicityModel()


def _sample_sentences(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled documents and return their distinct sentences.

    The columns are words, toxic (true if the sentence is in no clean document) and the documents that contain it.
    """

    def explode_sentences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_indices, sentences = split_sentences(batch["text"])
            yield batch.select(["doc_id", "toxic"]).take(text_indices).append_column(
                "words", sentences
            )

    def sample_class(class_labels: DataFrame) -> DataFrame:
        return class_labels.orderBy(F.xxhash64(F.lit(config.seed), "doc_id")).limit(
            config.max_documents
        )

    doc_id = F.col("doc_id").cast("long")
    valid_labels = (
        labels.select(doc_id, F.col("toxic").cast("boolean"))
        .dropna()
        .join(docs.select(doc_id), "doc_id", "semi")
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = sample_class(doc_labels.filter("toxic")).union(
        sample_class(doc_labels.filter("NOT toxic"))
    )
    sampled_docs = docs.select(doc_id, "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sentences = sampled_docs.mapInArrow(
        explode_sentences, "doc_id long, toxic boolean, words array<string>"
    )
    by_sentence = sentences.repartition(
        min(estimate_num_partitions(docs), MAX_SAMPLE_TASKS), "words"
    ).groupBy("words")
    return by_sentence.agg(
        F.min("toxic").alias("toxic"),
        F.collect_set(F.struct("doc_id", "toxic")).alias("documents"),
    )


def _rank_by_cues(sentences: DataFrame) -> DataFrame:
    """Estimate each sentence's initial score (``suspicion``) and most indicative word (``cue``) from document counts.

    A word is a cue if it is associated with toxic documents and the evidence for it, or for one of its character
    n-grams, is significant. If the sample is too small for that, the threshold drops to half the strongest evidence.
    """
    exploded_word = F.explode(F.array_distinct("words")).alias("word")
    occurrences = sentences.select(
        F.xxhash64("words").alias("id"), "toxic", "documents", exploded_word
    )
    by_word = (
        occurrences.select("word", "toxic", F.array_min("documents.doc_id"))
        .distinct()
        .groupBy("word")
    )
    word_counts = compact_partitions(
        by_word.agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("clean"),
        )
    )
    toxic_total, clean_total = (
        1 + (total or 0)
        for total in word_counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_weight = math.log(1 + clean_total / toxic_total * (1 - 1 / CUE_RARITY))
    word_evidence = word_counts.withColumn(
        "evidence",
        toxic_weight * F.col("toxic") - math.log(CUE_RARITY) * F.col("clean"),
    )

    padded = F.concat(F.lit(" "), "word", F.lit(" "))
    ngram_arrays = (
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{n}}}))"), 1)
        for n in FRAGMENT_LETTERS
    )
    ngrams = word_evidence.withColumn(
        "fragment",
        F.explode(F.array_distinct(F.concat(F.array(padded), *ngram_arrays))),
    )
    ngram_totals = ngrams.groupBy("fragment").agg(F.sum("evidence").alias("total"))
    top_ngrams = scratch.stored(
        ngram_totals.orderBy(F.desc("total"), "fragment").limit(MAX_CUES)
    )
    significant_ngrams = top_ngrams.filter(
        F.col("total")
        >= min(MIN_EVIDENCE, (top_ngrams.agg(F.max("total")).first()[0] or 0) / 2)
    )
    cue_candidates = ngrams.filter("evidence > 0").join(
        F.broadcast(significant_ngrams), "fragment", "semi"
    )
    cues = (
        cue_candidates.select("word", "evidence")
        .distinct()
        .orderBy(F.desc("evidence"), "word")
        .limit(MAX_CUES)
    )

    best_cues = (
        occurrences.join(F.broadcast(cues), "word")
        .groupBy("id")
        .agg(F.max(F.struct("evidence", "word")).alias("best"))
    )
    ranked = sentences.withColumn("id", F.xxhash64("words")).join(
        best_cues, "id", "left"
    )
    score = F.coalesce("best.evidence", F.lit(0.0))
    cue = F.coalesce("best.word", F.col("words")[0])
    return ranked.select(*sentences.columns, score.alias("suspicion"), cue.alias("cue"))


def _rank_by_margin(sentences: DataFrame, svm: SentenceSvm) -> DataFrame:
    def compute_contributions(words: pa.Array) -> pa.Array:
        offsets = words.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            offsets - offsets[0], svm.shares(words).astype(np.float64)
        )

    scored = sentences.withColumn(
        "shares", F.arrow_udf(compute_contributions, "array<double>")("words")
    )
    margin = F.aggregate("shares", F.lit(svm.bias), lambda acc, x: acc + x)
    cue = F.array_max(F.arrays_zip("shares", "words"))["words"]
    return scored.select(
        *sentences.columns, margin.alias("suspicion"), cue.alias("cue")
    )


def _collect_training_examples(
    ranked: DataFrame, config: TrainingConfig
) -> tuple[pa.Table, pa.Table]:
    sample_key = F.xxhash64(F.lit(config.seed), "words")
    sample_size = config.max_sentences
    positives = (
        ranked.filter("toxic AND suspicion > 0").orderBy(sample_key).limit(sample_size)
    )
    clean = ranked.filter("NOT toxic")
    negatives = (
        clean.orderBy(F.desc("suspicion"), sample_key)
        .limit(sample_size)
        .union(clean.orderBy(sample_key.desc()).limit(sample_size))
    )
    return (
        positives.select("words", "cue").toArrow(),
        negatives.select("words", "cue").toArrow(),
    )


def _fit_svm(toxic: pa.Table, clean: pa.Table, config: TrainingConfig) -> SentenceSvm:
    """Select landmark words and fit the SVM on the toxic and clean examples.

    Up to two thirds of the landmarks are the most frequent cues of toxic sentences, and the rest are cues of clean
    ones. Each toxic sentence is augmented with a copy that has a random letter inserted into its cue, which widens the
    margin for obfuscated insults.
    """
    toxic_cues = Counter(toxic["cue"].to_pylist()).most_common(
        config.landmarks * 2 // 3
    )
    cues = dict.fromkeys([*(cue for cue, _ in toxic_cues), *clean["cue"].to_pylist()])
    landmarks = LandmarkIndex(config.kernel, list(cues)[: config.landmarks])

    rng = random.Random(config.seed)
    augmented = [
        [
            _insert_random_letter(word, rng) if word == row["cue"] else word
            for word in row["words"]
        ]
        for row in toxic.to_pylist()
    ]
    sentences = [
        *clean["words"].chunks,
        *toxic["words"].chunks,
        pa.array(augmented, toxic["words"].type),
    ]
    is_positive = np.repeat([False, True], [clean.num_rows, 2 * toxic.num_rows])
    return SentenceSvm.fit(
        pa.concat_arrays(sentences), is_positive, landmarks, config.cost
    )


def _insert_random_letter(word: str, rng: random.Random) -> str:
    """Insert a random letter, usually near the middle of the word, where it breaks the most subsequences."""
    position = round(rng.triangular(0, len(word)))
    return word[:position] + rng.choice(ascii_lowercase) + word[position:]


def _select_best_cutoff(ranked: DataFrame) -> float:
    """Return the lowest cutoff that misclassifies the fewest sampled documents.

    The cutoff is higher when cue words also occur in non-toxic contexts.
    """
    max_margins = (
        ranked.select("suspicion", F.inline("documents"))
        .groupBy("doc_id", "toxic")
        .agg(F.max("suspicion"))
    )
    is_toxic, margin = columns(
        max_margins.toDF("doc_id", "toxic", "margin").toArrow(), "toxic", "margin"
    )
    return float(
        min(
            CANDIDATE_CUTOFFS,
            key=lambda cutoff: np.count_nonzero((margin >= cutoff) != is_toxic),
        )
    )
