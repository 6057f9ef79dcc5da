"""Test hyperdimensional language profiles against a reference and on held-out data."""

import hashlib
import random
import re
import string
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_rows_equal, frame, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tunnelair.llm import language, queries
from tunnelair.llm.language import NgramVectorSpace, fit_profiles, with_language

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": ("ta", "ri", "mon"),
    "bb": ("szcz", "yk", "ów"),
    "cc": ("ка", "ло", "ми"),
}
TRAINING_ROWS = [
    (generate_text(n, 60, SYLLABLES[lang]), lang)
    for lang in SYLLABLES
    for n in range(5)
]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [
        (None, "dd"),
        ("123", "dd"),
        (generate_text(9, 500, ("zzz", "qq")), None),
    ]
    return fit_profiles(frame(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA))


def reference_profile(texts, space):
    def encode_letter(letter, position):
        letter_id = 0 if letter == " " else ord(letter) + 1
        digest = hashlib.shake_128(f"{space.seed}:{letter_id}".encode()).digest(
            space.dimensions // 8
        )
        return np.roll(
            1 - 2.0 * np.unpackbits(np.frombuffer(digest, np.uint8)), 8 * position
        )

    n = space.gram_letters
    normalised_texts = [re.sub(r"[\W\d_]+", " ", f" {t.lower()} ") for t in texts]
    ngram_counts = Counter(
        text[i : i + n] for text in normalised_texts for i in range(len(text) - n + 1)
    )
    profile_vector = sum(
        round(4 * count**0.5)
        * np.prod([*map(encode_letter, ngram[::-1], range(n))], axis=0)
        for ngram, count in ngram_counts.items()
    )
    return profile_vector / np.linalg.norm(profile_vector)


@pytest.mark.parametrize("gram_letters", [2, 3, 4])
def test_score_is_cosine_similarity_of_ngram_profiles(spark, gram_letters):
    space = NgramVectorSpace(512, gram_letters)
    text = "Tari, MONta 12 rita... ta ta ta"
    prototype = reference_profile(
        [text for text, lang in TRAINING_ROWS if lang == "aa"], space
    )
    fitted_profiles = fit_profiles(frame(spark, TRAINING_ROWS, LABELLED_SCHEMA), space)
    expected = [(0, text, "aa", float(reference_profile([text], space) @ prototype))]
    assert_rows_equal(
        with_language(documents(spark, [text]), fitted_profiles), expected
    )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    assert profiles.languages == ("aa", "bb", "cc")
    predictions_df = with_language(
        with_clashing_columns(documents(spark, EDGE_CASE_TEXTS * 2)), profiles
    )
    rows = collect_tuples(predictions_df.select("text", "lang_pred", "score"))
    assert len(rows) == 2 * len(set(rows)) == 2 * len(EDGE_CASE_TEXTS)
    for text, predicted, score in rows:
        assert (predicted != "und") == any(map(str.isalpha, text or ""))
        assert 0 <= score <= (predicted != "und")


def test_classifies_long_document_using_full_text(spark, profiles):
    text = (
        generate_text(1, 3_000, SYLLABLES["aa"])
        + " "
        + generate_text(2, 300_000, SYLLABLES["cc"])
    )
    assert with_language(documents(spark, [text]), profiles).first().lang_pred == "cc"


def test_ties_empty_tables_and_too_many_labels(spark, profiles, monkeypatch):
    tied_labels_df = frame(
        spark, [("same text", "zz"), ("same text", "mm")], LABELLED_SCHEMA
    )
    docs = documents(spark, ["same"])
    assert with_language(docs, fit_profiles(tied_labels_df)).first().lang_pred == "mm"
    assert_rows_equal(
        with_language(docs, fit_profiles(tied_labels_df.limit(0))),
        [(0, "same", "und", 0.0)],
    )
    assert with_language(docs.limit(0), profiles).isEmpty()
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 labels"):
        fit_profiles(tied_labels_df)


def test_drops_unidentified_texts_and_preserves_other_rows(spark, profiles):
    texts = [
        "Tari.",
        generate_text(7, 80, SYLLABLES["bb"]),
        None,
        "404 !!!",
        "αβγ δεζ ηθι κλμ",
    ]
    docs = with_clashing_columns(documents(spark, texts))
    assert_rows_equal(
        language.drop_unidentified(docs, profiles),
        collect_tuples(docs.filter("doc_id < 2")),
    )


def retention_by_language(docs, profiles):
    retained_counts = Counter(
        row.lang for row in language.drop_unidentified(docs, profiles).collect()
    )
    return {
        lang: retained_counts[lang] / n
        for lang, n in collect_tuples(docs.groupBy("lang").count())
    }


def test_drops_unseen_same_script_language_and_random_letters(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet").select(
        "text", "lang"
    )
    noise_text = "".join(
        random.Random(1).choices(string.ascii_lowercase + "    ", k=2000)
    )
    mixed_df = docs.union(
        frame(spark, [(noise_text, "noise"), ("Avec.", "brief")], LABELLED_SCHEMA)
    )
    retention = retention_by_language(
        mixed_df, fit_profiles(docs.filter("lang != 'de'"))
    )
    assert retention.pop("noise") == 0 and retention.pop("de") < 0.2
    assert min(retention.values()) > 0.97


def test_retention_is_robust_to_duplicate_spam_in_training_data(spark, medium_tables):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet").select(
        "text", "lang"
    )
    spam_df = frame(
        spark, [("Buy cheap watches now! " * 100, "es")] * 500, LABELLED_SCHEMA
    )
    assert (
        min(retention_by_language(docs, fit_profiles(docs.union(spam_df))).values())
        > 0.97
    )


def test_retention_is_robust_when_a_third_of_training_rows_are_duplicate_noise(
    spark, medium_tables
):
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet").select(
        "text", "lang"
    )
    # Synthetic noise with thousands of distinct trigrams.
    noise_text = "".join(
        random.Random(2).choices(string.ascii_lowercase + "    ", k=8000)
    )
    noise_df = frame(spark, [(noise_text, "es")] * (docs.count() // 2), LABELLED_SCHEMA)
    assert (
        min(retention_by_language(docs, fit_profiles(docs.union(noise_df))).values())
        > 0.97
    )


def test_deduplicates_training_texts_per_label(spark, either_scale):
    rows = [*TRAINING_ROWS, (TRAINING_ROWS[0][0], "bb")]
    fitted_profiles = fit_profiles(
        frame(spark, rows + [rows[0], rows[-1], (None, "aa")] * 20, LABELLED_SCHEMA)
    )
    assert fitted_profiles.languages == tuple(SYLLABLES)
    for label, prototype in zip(fitted_profiles.languages, fitted_profiles.prototypes):
        texts = [text for text, lang in rows if lang == label]
        assert prototype == pytest.approx(
            reference_profile(texts, fitted_profiles.space)
        )
    assert np.array_equal(
        fitted_profiles.spectra,
        fit_profiles(frame(spark, rows, LABELLED_SCHEMA)).spectra,
    )


def test_query_is_accurate_on_held_out_documents(spark, large_tables):
    labels = {row["doc_id"]: row["lang"] for row in read_table_rows(large_tables)}
    rows = collect_tuples(queries.document_languages(spark, large_tables))
    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        > 0.99
    )
