import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, lit

from casetide.llm import queries, rule_ensemble
from casetide.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    PROSE_RULES,
    assess_quality,
    fit_label_model,
)
from casetide.llm.rule_ensemble import Condition, RuleEnsemble, fit_rule_ensemble
from casetide.llm.text_statistics import text_counts, text_ratios
from tests.llm.corpora import (
    frame,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, label int"


def reference_counts(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_mixed_corpus(rng, n_docs):
    """Generate (doc_id, text) rows where every fifth document is junk and the rest are prose."""
    return [
        (doc_id, (prose if doc_id % 5 else junk)(rng, rng.randint(40, 200)))
        for doc_id in range(n_docs)
    ]


def read_sample_labels(data_dir):
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }


class StubRule:
    """Rule stub that reads a precomputed vote from an array column."""

    def __init__(self, index):
        self.index = index

    def vote(self, counts):
        return counts[self.index]


def test_counts_match_reference_on_edge_cases(spark, rng):
    fragments = [
        "a",
        "a",
        "a",
        "b",
        "É😀",
        "#",
        "<|",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
    ]
    rows = make_edge_case_rows(rng) + [
        (n, "".join(rng.choices(fragments, k=n % 90))) for n in range(400)
    ]
    rows += [(n, " ".join(rng.choices("ab", k=n % 30))) for n in range(400, 600)] + [
        (600, "same " * 50_000)
    ]
    quality_df = assess_quality(with_conflicting_columns(frame(spark, rows)))
    assert Counter(map(tuple, quality_df.select(*BASE_COLUMNS).collect())) == Counter(
        reference_counts(*row) for row in rows
    )
    assert quality_df.filter(
        "kept IS NULL OR (kept AND base_failed) OR NOT probability BETWEEN 0 AND 1"
    ).isEmpty()


def test_ngram_checksum_collisions_are_not_counted_as_repeats(spark):
    assert zlib.crc32(b"plumless") == zlib.crc32(b"buckeroo")
    ngram = "plumless a b c d"
    colliding_ngram = "buckeroo a b c d"
    docs = frame(
        spark,
        [
            (1, f"{ngram} {colliding_ngram}"),
            (2, f"{ngram} x {colliding_ngram} y {ngram}"),
        ],
    )
    assert dict(
        docs.select("doc_id", text_counts("text")["n_repeat_words"]).collect()
    ) == {1: 0, 2: 10}


def test_label_model_recovers_rule_accuracies_without_labels(spark, rng):
    true_accuracies = [
        {GOOD: good, BAD: bad}
        for good, bad in ((0.97, 0.9), (0.9, 0.6), (0.7, 0.85), (0.95, 0.8), (0.5, 0.5))
    ]
    labels = rng.choices([GOOD, BAD], [7, 3], k=20_000)
    votes = [
        (
            [
                (
                    ABSTAIN
                    if rng.random() < 0.2
                    else label if rng.random() < accuracy[label] else -label
                )
                for accuracy in true_accuracies
            ],
        )
        for label in labels
    ]
    model = fit_label_model(
        frame(spark, votes, "counts array<int>"),
        [StubRule(index) for index in range(5)],
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracies == [
        pytest.approx(accuracy, abs=0.03) for accuracy in true_accuracies
    ]
    cases = frame(
        spark, [([1, 1, -1, 1, -1],), ([-1, 0, 1, -1, 1],)], "counts array<int>"
    )
    good_row, bad_row = (
        cases.orderBy(desc("counts")).select(model.probability(col("counts"))).collect()
    )
    assert good_row[0] > 0.9 and bad_row[0] < 0.1


def collect_metrics(docs):
    """Collect each document's word count and text ratios, sorted by doc_id."""
    counts_table = docs.select("doc_id", text_counts("text").alias("counts")).toArrow()
    ratios = [value.alias(name) for name, value in text_ratios(col("counts")).items()]
    return sorted(
        docs.sparkSession.createDataFrame(counts_table)
        .select("doc_id", "counts.n_words", *ratios)
        .collect()
    )


def reference_vote(rule, metrics):
    value = metrics[rule.measure]
    is_usual, is_possible = (
        low <= value <= high for low, high in (rule.usual, rule.possible)
    )
    return (
        ABSTAIN
        if metrics.n_words < rule.min_words
        else GOOD if is_usual else ABSTAIN if is_possible else BAD
    )


def test_posterior_matches_reference_expectation_maximisation(spark, rng):
    mixed_rows = [
        (n, f"{prose(rng, n % 70)} {junk(rng, 1 + n % 9)}") for n in range(200, 400)
    ]
    docs = frame(spark, make_mixed_corpus(rng, 200) + mixed_rows)
    votes = np.array(
        [
            [reference_vote(rule, metrics) for rule in PROSE_RULES]
            for metrics in collect_metrics(docs)
        ]
    )
    good, bad = votes == GOOD, votes == BAD
    prior = 0.8
    good_accuracy = np.full(len(PROSE_RULES), 0.95)
    bad_accuracy = np.full(len(PROSE_RULES), 0.5)
    for _ in range(1000):
        log_ratio = good @ np.log(good_accuracy / (1 - bad_accuracy)).clip(
            min=0
        ) + bad @ np.log((1 - good_accuracy) / bad_accuracy).clip(max=0)
        posterior = 1 / (1 + (1 - prior) / prior * np.exp(-log_ratio))
        prior = (posterior.sum() + 8) / (len(votes) + 10)
        good_accuracy = (posterior @ good + 9.5) / (posterior @ (good | bad) + 10)
        bad_accuracy = ((1 - posterior) @ bad + 5) / (
            (1 - posterior) @ (good | bad) + 10
        )
    actual = sorted(assess_quality(docs).collect())
    assert [row.probability for row in actual] == pytest.approx(posterior, abs=1e-4)
    assert [row.kept for row in actual] == [
        p >= 0.5 and not row.base_failed for row, p in zip(actual, posterior)
    ]


def test_votes_keep_prose_and_drop_junk(spark, rng):
    docs = frame(spark, make_mixed_corpus(rng, 400))
    prose_ids = {doc_id for doc_id in range(400) if doc_id % 5}
    assert {
        row.doc_id for row in assess_quality(docs).filter("kept").collect()
    } == prose_ids
    model = fit_label_model(docs.select(text_counts("text").alias("counts")))
    assert {
        row.doc_id for row in docs.filter(model.keeps("text")).collect()
    } == prose_ids


def test_keeps_all_documents_in_clean_corpus(spark, rng):
    assert (
        assess_quality(frame(spark, [(n, prose(rng, 10 + n)) for n in range(300)]))
        .filter("NOT kept")
        .isEmpty()
    )


def test_assess_quality_handles_empty_table(spark):
    assert assess_quality(frame(spark, [])).count() == 0


def test_vote_query_matches_reference_counts_and_labels(spark, medium_data):
    docs = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    rows = queries.quality_votes(spark, medium_data).collect()
    labels = read_sample_labels(medium_data)
    assert sorted(row[:7] for row in rows) == sorted(
        reference_counts(doc["doc_id"], doc["text"]) for doc in docs
    )
    correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(correct) / len(correct) > 0.95


def test_score_is_sigmoid_of_matching_rule_weights(spark):
    mostly_uppercase = Condition("capital_share", True, 0.5)
    short = Condition("log_words", False, 1.0)
    model = RuleEnsemble(
        2.0, {(mostly_uppercase,): -2.0, (mostly_uppercase, short): -2.0}
    )
    scores = (
        frame(spark, [(1, "calm"), (2, "A LOUD TEXT"), (3, "LOUD")])
        .orderBy("doc_id")
        .select(model.score("text"))
    )
    assert [score for (score,) in scores.collect()] == pytest.approx(
        [0.8808, 0.5, 0.1192], abs=1e-4
    )
    assert "-2.000 if capital_share > 0.5 and log_words <= 1" in str(model)


def test_sparse_ensemble_classifies_unseen_documents_despite_edge_cases(spark, rng):
    docs = with_conflicting_columns(
        frame(spark, make_mixed_corpus(rng, 700) + make_edge_case_rows(rng))
    )
    labels = [(n, int(n % 5 > 0)) for n in range(500)] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 1),
        (9001, 0),
        (123_456, 1),
    ]
    model = fit_rule_ensemble(
        docs, frame(spark, labels, LABELS_SCHEMA), max_examples=400
    )
    assert 0 < len(model.weights) < 40 and max(map(len, model.weights)) in (2, 3)
    scores = docs.select("doc_id", model.score("text")).collect()
    assert all(0 <= score <= 1 for _, score in scores)
    assert (
        sum(
            (score >= 0.5) == (n % 5 > 0) for n, score in scores if n in range(500, 700)
        )
        >= 198
    )
    assert (
        fit_rule_ensemble(
            docs.repartition(5),
            frame(spark, labels[::-1], LABELS_SCHEMA),
            max_examples=400,
        )
        == model
    )


def test_scores_match_reference_and_weights_satisfy_lasso_optimality(spark, rng):
    docs = frame(spark, make_mixed_corpus(rng, 300))
    labels = [int((n % 5 > 0) != (n % 23 == 0)) for n in range(300)]
    model = fit_rule_ensemble(
        docs,
        frame(spark, list(enumerate(labels)), LABELS_SCHEMA),
        n_trees=6,
        lasso=0.01,
    )

    def matches_rule(rule, metrics):
        return all(
            (metrics[condition.measure] > condition.threshold) == condition.above
            for condition in rule
        )

    rule_matches = np.array(
        [
            [matches_rule(rule, metrics) for rule in model.weights]
            for metrics in collect_metrics(docs)
        ]
    )
    weights = np.array(list(model.weights.values()))
    expected = [
        1 / (1 + math.exp(-model.intercept - total)) for total in rule_matches @ weights
    ]
    assert [
        score
        for _, score in sorted(docs.select("doc_id", model.score("text")).collect())
    ] == pytest.approx(expected)
    assert (np.subtract(labels, expected) @ rule_matches) / 300 == pytest.approx(
        0.01 * np.sign(weights), abs=1e-5
    )


def test_fit_warns_on_non_convergence_and_raises_on_unparseable_forest(
    spark, rng, monkeypatch
):
    docs = frame(spark, make_mixed_corpus(rng, 50))
    labels = frame(spark, [(n, int(n % 5 > 0)) for n in range(50)], LABELS_SCHEMA)
    with pytest.warns(RuntimeWarning, match="accuracies were still changing"):
        fit_label_model(
            frame(spark, [([1],), ([-1],)], "counts array<int>"),
            [StubRule(0)],
            max_steps=1,
        )
    with pytest.warns(RuntimeWarning, match="weights were still changing"):
        fit_rule_ensemble(docs, labels, n_trees=2, max_steps=1)
    monkeypatch.setattr(rule_ensemble, "_BRANCH", re.compile("another form"))
    with pytest.raises(RuntimeError, match="outline"):
        fit_rule_ensemble(docs, labels, n_trees=2)


@pytest.mark.parametrize(
    "texts, labels, score",
    [
        ([], [], 0.5),
        (["a", "b"], [], 0.5),
        (["a", "b"], [1, 1], 0.75),
        (["same"] * 6, [0, 0, 0, 0, 0, 1], 0.25),
    ],
)
def test_score_falls_back_to_smoothed_prior_on_degenerate_data(
    spark, texts, labels, score
):
    model = fit_rule_ensemble(
        frame(spark, list(enumerate(texts))),
        frame(spark, list(enumerate(labels)), LABELS_SCHEMA),
    )
    assert spark.range(1).select(model.score(lit("any text"))).first()[
        0
    ] == pytest.approx(score)


def test_held_out_labels_are_excluded_from_training(spark, rng):
    held_out = [
        (n, int(n % 5 > 0)) for n in range(200) if zlib.crc32(str(n).encode()) % 5 == 0
    ]
    labels = frame(spark, held_out, "doc_id bigint, quality int")
    assert queries.train_quality_classifier(
        frame(spark, make_mixed_corpus(rng, 200)), labels
    ) == RuleEnsemble(0.0, {})


def test_score_query_is_accurate_on_held_out_documents(spark, medium_data):
    rows = queries.quality_scores(spark, medium_data).collect()
    labels = read_sample_labels(medium_data)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) / len(correct) > 0.95
