import zlib
from collections import Counter
from functools import reduce

import pytest

from branchvoice.llm import language, queries
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_records,
    make_document,
    with_conflicting_columns,
)

OTHER_SYLLABLES = "zwö sch ung ach te ün ber".split()


def reference_profile(texts, profile_size):
    counts = Counter()
    for text in texts:
        for word in "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split():
            padded = f" {word} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :profile_size
    ]


def reference_detect_language(text, profiles, profile_size):
    text_profile = reference_profile([text or ""], profile_size)
    if not text_profile:
        return "und", 0.0
    distance, lang = min(
        (
            sum(
                abs(rank - profile.index(ngram)) if ngram in profile else profile_size
                for rank, ngram in enumerate(text_profile)
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return lang, pytest.approx(1 - distance / (len(text_profile) * profile_size))


def test_predictions_match_brute_force_on_edge_cases(spark):
    records = [
        *edge_case_documents(),
        *(
            make_document(i, generate_text(i, 3 + i, OTHER_SYLLABLES), lang)
            for i in range(20)
            for lang in ("de", "twin")
        ),
        make_document(50, "123 !? 😀", "digits"),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, records))
    texts_by_lang = {
        lang: [row["text"] or "" for row in records if row["lang"] == lang]
        for lang in ("de", "en", "twin")
    }
    profiles = {
        lang: reference_profile(texts, 60) for lang, texts in texts_by_lang.items()
    }
    actual = language.train_profiles(docs, profile_size=60).identify(docs).collect()
    assert len(actual) == len(records)
    for row in actual:
        assert (row.lang_pred, row.score) == reference_detect_language(
            row.text, profiles, 60
        )


def test_longer_ngrams_do_not_cross_word_boundaries():
    ngrams, counts = language.count_ngrams(["Abc, d"], 5)
    expected = "a|b|c|d| a|ab|bc|c | d|d | ab|abc|bc | d | abc|abc | abc ".split("|")
    expected_codes = [
        reduce(
            lambda acc, char: acc * language.NGRAM_ENCODING_BASE + ord(char), ngram, 0
        )
        % 2**64
        for ngram in expected
    ]
    assert sorted(ngram % 2**64 for ngram in ngrams.tolist()) == sorted(expected_codes)
    assert set(counts) == {1}


def test_held_out_accuracy(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_records(medium_dir)}
    actual = queries.identify_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in actual
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in actual if row.held_out]
    assert len(actual) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct)


def test_language_is_undetermined_without_training_data(spark):
    profiles = language.train_profiles(make_documents_df(spark, []))
    assert profiles.identify(make_documents_df(spark, [])).count() == 0
    assert (
        profiles.identify(make_documents_df(spark, [make_document(1, "ka lo")]))
        .first()
        .lang_pred
        == "und"
    )
