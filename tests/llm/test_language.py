"""Language identification tests, using synthetic families of closely related languages in three scripts."""

import itertools
import random
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from casetide.llm import language, queries
from casetide.llm.language import generate_codewords, fit_language_model, with_language
from tests.llm.corpora import frame, make_edge_case_rows, with_conflicting_columns

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
LANGUAGE_FAMILIES = {
    "latin": ("bdfgklmnprst", "aeiouéö", 8),
    "cyrillic": ("бвгдклмнпрст", "аеиоуя", 3),
    "han": ("日月山川", "水火木", 1),
}


def generate_languages() -> dict[str, list[str]]:
    """Return the syllables of each language. Languages in the same family share two thirds of their syllables."""
    rng, languages = random.Random(3), {}
    for family, (consonants, vowels, n_languages) in LANGUAGE_FAMILIES.items():
        syllables = [
            "".join(letters)
            for letters in itertools.product(consonants, vowels, ["", *consonants])
        ]
        shared_syllables = rng.sample(syllables, 20)
        languages |= {
            f"{family} {member}": shared_syllables + rng.sample(syllables, 10)
            for member in range(n_languages)
        }
    return languages


LANGUAGES = generate_languages()


def random_text(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(LANGUAGES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ).capitalize()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    labels = [*LANGUAGES] * 30 + ["latin 0"] * 600
    rows = [
        (n, random_text(rng, lang, rng.randint(5, 200)), lang)
        for n, lang in enumerate(labels)
    ]
    rows += [
        (None, None, "silent"),
        (None, "12 34", "numbers"),
        (None, "unlabelled", None),
        *[rows[1]] * 300,
    ]
    return fit_language_model(
        with_conflicting_columns(frame(spark, rows, LABELLED_SCHEMA)),
        max_examples=400,
        feature_bits=16,
    )


def detect_languages(spark, model, texts):
    return sorted(with_language(frame(spark, list(enumerate(texts))), model).collect())


@pytest.mark.parametrize(
    "n_languages, least_distance",
    [(2, 1), (3, 2), (4, 4), (6, 16), (7, 13), (40, 15), (200, 20)],
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    n_languages, least_distance
):
    codes = generate_codewords(n_languages)
    assert (
        min((a != b).sum() for a, b in itertools.combinations(codes, 2))
        >= least_distance
    )
    assert (np.ptp(codes, axis=0) == 2).all()


def test_distinguishes_closely_related_languages(spark, rng, model):
    assert model.languages == tuple(sorted(LANGUAGES))
    labels = [*LANGUAGES] * 50
    rows = detect_languages(
        spark, model, [random_text(rng, lang, 60) for lang in labels]
    )
    assert (
        np.mean([row.lang_pred == lang for row, lang in zip(rows, labels, strict=True)])
        >= 0.99
    )
    assert np.mean([row.ambiguous for row in rows]) <= 0.02


def test_decode_corrects_bit_errors(rng, model):
    for lang, code in zip(model.languages, model.codes, strict=True):
        margins = 3.0 * code
        margins[rng.sample(range(len(code)), 5)] *= -1
        assert model.decode(margins)[0] == lang


def test_decode_downweights_bits_with_low_accuracy_for_a_language():
    codes = generate_codewords(3)
    margins = np.array([1.0, 1.0, 0.9])
    accuracies = np.ones((3, 3))
    unweighted = language.LanguageModel(
        ("a", "b", "c"), codes, None, None, None, accuracies.copy()
    )
    mismatched_bits = np.flatnonzero(codes[1] < 0)
    accuracies[1, mismatched_bits] = 0.01
    weighted = language.LanguageModel(
        ("a", "b", "c"), codes, None, None, None, accuracies
    )
    margins[mismatched_bits] = 0.5
    assert (unweighted.decode(margins)[0], weighted.decode(margins)[0]) == ("a", "b")


def test_single_letters_and_unknown_scripts_are_ambiguous(spark, model):
    assert all(
        row.ambiguous
        for row in detect_languages(
            spark, model, ["a", "αβγ δεζ ηθι κλμ νξο πρσ " * 20]
        )
    )


def test_long_texts_are_scored_without_truncation(spark, rng, model, monkeypatch):
    text = (
        f"{random_text(rng, 'cyrillic 1', 5000)} {random_text(rng, 'latin 2', 50_000)}"
    )
    assert detect_languages(spark, model, [text])[0].lang_pred == "latin 2"
    margins = model.margins(text[-3000:])
    monkeypatch.setattr(language, "_CHARS_AT_ONCE", 7)
    np.testing.assert_allclose(model.margins(text[-3000:]), margins, atol=1e-3)


def test_edge_case_rows_and_conflicting_columns(spark, rng, model):
    rows = [*make_edge_case_rows(rng), (1, "12, 34! 😀")]
    docs = with_conflicting_columns(frame(spark, rows))
    predictions = with_language(docs, model)
    assert sorted(predictions.columns) == sorted(
        [*docs.columns, "lang_pred", "ambiguous"]
    )
    assert Counter(row[:2] for row in predictions.collect()) == Counter(rows)
    for row in predictions.collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in LANGUAGES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert with_language(docs.limit(0), model).count() == 0


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The text deliberately includes the byte 0xFF, which is never valid in UTF-8.
    docs = spark.sql(
        "SELECT 1L AS doc_id, cast(X'74657874FF' AS string) AS text, 'one' AS lang"
    )
    assert (
        with_language(docs, fit_language_model(docs)).select("lang_pred").first()[0]
        == "one"
    )


def test_save_overwrites_previous_model_and_preserves_predictions(
    spark, rng, model, tmp_path
):
    for model_to_save in (
        fit_language_model(frame(spark, [(1, "a", "one")], LABELLED_SCHEMA)),
        model,
    ):
        language.save_language_model(spark, model_to_save, str(tmp_path))
    loaded = language.load_language_model(spark, str(tmp_path))
    texts = [random_text(rng, lang, 8) for lang in LANGUAGES]
    assert loaded.languages == model.languages
    assert detect_languages(spark, loaded, texts) == detect_languages(
        spark, model, texts
    )


def test_pickled_model_runs_on_executor_without_casetide_installed(model):
    script = "import pickle, sys; sys.modules['casetide'] = None; pickle.load(sys.stdin.buffer).margins('text')"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(model), check=True
    )


def test_single_language_and_empty_training_sets(spark):
    single_language_model = fit_language_model(
        frame(spark, [(1, "a", "one")], LABELLED_SCHEMA)
    )
    assert detect_languages(spark, single_language_model, ["text"])[0][2:] == (
        "one",
        1.0,
        False,
    )
    assert detect_languages(
        spark, fit_language_model(frame(spark, [], LABELLED_SCHEMA)), ["text"]
    )[0][2:] == ("und", 0.0, True)


def test_indistinguishable_languages_tie(spark):
    tied_model = fit_language_model(
        frame(spark, [(1, "same text", "b"), (2, "same text", "a")], LABELLED_SCHEMA)
    )
    assert detect_languages(spark, tied_model, ["same text"])[0][2:] == ("a", 0.5, True)


def test_query_is_accurate_on_held_out_documents(spark, medium_data):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    }
    rows = queries.document_languages(spark, medium_data).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    held_out_correct = [
        row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(held_out_correct) > 150 and np.mean(held_out_correct) >= 0.98
