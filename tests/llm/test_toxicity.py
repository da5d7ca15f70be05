"""The insults in these tests are invented words, and their misspellings are deliberate obfuscations."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from branchvoice.llm import queries, toxicity
from branchvoice.llm.sentences import split_sentences
from branchvoice.llm.string_kernel import LandmarkIndex, SubsequenceKernel
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_records,
    make_document,
    with_conflicting_columns,
)

INSULTS = ["grubwax", "snotbag", "chumzy"]


def reference_kernel(left, right, kernel):
    def subsequence_weights(word):
        weights = Counter()
        for indices in combinations(range(len(word) + 2), 3):
            if (gaps := indices[2] - indices[0] - 2) <= kernel.max_gaps:
                weights["".join(f" {word} "[i] for i in indices)] += kernel.decay**gaps
        return weights

    def dot_product(a, b):
        return sum(
            weight * subsequence_weights(b)[subsequence]
            for subsequence, weight in subsequence_weights(a).items()
        )

    return (
        dot_product(left, right)
        / math.sqrt(dot_product(left, left) * dot_product(right, right))
    ) ** kernel.degree


def make_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    insults = [INSULTS[i % 3] if i % 4 == 0 else "" for i in range(400)]
    records = [
        make_document(
            i, f"{generate_text(i, 40)} {insult} {generate_text(500 + i, 40)}"
        )
        for i, insult in enumerate(insults)
    ]
    labels = [(i, int(bool(insult))) for i, insult in enumerate(insults)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
        (9001, 1),
        (9002, 0),
        (9005, 0),
        (9008, 0),
        (77777, 1),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*records, *edge_case_documents()])
    )
    return toxicity.train(docs, make_labels_df(spark, labels + edge_case_labels))


def test_kernel_matches_reference_implementation():
    kernel = SubsequenceKernel()
    words = ["a", "ab", "banana", "bananna", "bxaxn", "größe", "aaaaaa"]
    actual = LandmarkIndex(kernel, words[1:5]).project(pa.array(words), np.eye(4))
    assert actual == pytest.approx(
        np.array([[reference_kernel(a, b, kernel) for b in words[1:5]] for a in words])
    )


def test_split_sentences_rejoins_separated_letters_and_preserves_all_letters():
    texts = ["You,F.o-o*l! A f o o l, a b\nend", None, "12 ...", "x" * 70, "ab " * 30]
    text_indices, sentences = split_sentences(pa.array(texts))
    assert list(zip(text_indices, sentences.to_pylist())) == [
        (0, ["you", "fool"]),
        (0, ["afoolab"]),
        (0, ["end"]),
        (3, ["x" * 32, "x" * 32, "x" * 6]),
        (4, ["ab"] * 24),
        (4, ["ab"] * 6),
    ]


def test_detects_obfuscated_insults_in_long_unseen_texts(model):
    insult_variants = [
        *INSULTS,
        "GRUBWAX!",
        "g r u b w a x",
        "s.n.o.t.b.a.g",
        "chu*mzy",
        "gruubwax",
        "snotxbag",
        "chumzzy",
    ]
    toxic_texts = [
        f"{generate_text(2000 + i, 3000)} tu {word} tu {generate_text(i, 5)}"
        for i, word in enumerate(insult_variants)
    ]
    clean_texts = [generate_text(3000 + i, 3000) for i in range(20)]
    assert min(model.score_texts(pa.array(toxic_texts)).to_pylist()) >= 0.5
    assert max(model.score_texts(pa.array(clean_texts)).to_pylist()) < 0.5


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*edge_case_documents(), make_document(1, "ka grubwax lo")]
        )
    )
    scored_rows = model.score(docs).collect()
    assert len(scored_rows) == len(edge_case_documents()) + 1
    assert all(
        row.score == 0 if not (row.text or "").strip() else 0 < row.score <= 1
        for row in scored_rows
    )
    clean_df = model.keep_clean(docs)
    assert clean_df.columns == docs.columns
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        row["doc_id"] for row in edge_case_documents()
    )


@pytest.mark.parametrize(
    "records, labels", [([], []), ([make_document(1, "ka lo")], [(1, 1)])]
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, records, labels):
    docs = make_documents_df(spark, records)
    scores = toxicity.train(docs, make_labels_df(spark, labels)).score(docs).collect()
    assert [row.score for row in scores] == [0.0] * len(records)


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_records(data_dir, "labels")}
    scored_rows = queries.score_toxicity(spark, data_dir).collect()
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    # The sample's labels are noisy: about 6% of the documents labelled toxic contain no insult.
    assert (
        confusion_matrix[1, 1]
        >= 0.85 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    ), confusion_matrix
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0], confusion_matrix
