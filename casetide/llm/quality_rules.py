"""Quality filtering by weak supervision, with rule accuracies estimated from the unlabelled corpus.

Each rule is a labelling function that votes good or bad, or abstains. Expectation-maximisation (Dawid
and Skene, 1979) uses the agreement between rules to estimate each rule's accuracy on good and on bad
texts. Documents are then filtered on their posterior probability of being good, so a single noisy rule
cannot reject a document as it would if all rules had to pass.
"""

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, when

from casetide.llm.text import let
from casetide.llm.text_statistics import text_counts, text_ratios
from casetide.storage.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1

# Documents are counted per vote combination, so at most 3 ** MAX_RULES rows are collected to the driver.
MAX_RULES = 12

# Priors for the label model, and their strength as a pseudo-count of documents.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY = {GOOD: 0.95, BAD: 0.5}
PRIOR_DOCUMENTS = 10


@dataclass(frozen=True)
class Rule:
    """Votes good if a `text_ratios` metric is within the ``usual`` range, and bad if it is outside ``possible``.

    Abstains in between, and on texts shorter than ``min_words``, where the metric is unreliable.
    """

    measure: str
    usual: tuple[float, float]
    possible: tuple[float, float]
    min_words: int = 1

    def vote(self, counts: Column) -> Column:
        """Return `GOOD`, `ABSTAIN` or `BAD` for a text, given its `text_counts`."""
        value = text_ratios(counts)[self.measure]
        return (
            when(counts["n_words"] < self.min_words, ABSTAIN)
            .when(value.between(*self.usual), GOOD)
            .when(value.between(*self.possible), ABSTAIN)
            .otherwise(BAD)
        )


PROSE_RULES = (
    Rule("word_length", usual=(3, 10), possible=(2, 14)),
    Rule("symbols_per_word", usual=(0, 0.02), possible=(0, 0.1)),
    Rule("exclamations_per_word", usual=(0, 0.03), possible=(0, 0.2)),
    Rule("capital_share", usual=(0, 0.15), possible=(0, 0.3)),
    Rule("punctuation_share", usual=(0, 0.07), possible=(0, 0.11), min_words=10),
    Rule("repeated_word_share", usual=(0, 0.05), possible=(0, 0.2), min_words=10),
    Rule("echo_share", usual=(0, 0.05), possible=(0, 0.3), min_words=10),
    Rule("repeated_line_share", usual=(0, 0.1), possible=(0, 0.3), min_words=10),
    Rule("vocabulary", usual=(0.8, 1), possible=(0.7, 1), min_words=10),
    Rule("short_word_share", usual=(0.15, 0.6), possible=(0.08, 0.85), min_words=20),
    Rule("stops_per_word", usual=(0.02, 0.3), possible=(0.005, 0.6), min_words=100),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts, and each rule's accuracy on `GOOD` and on `BAD` texts."""

    rules: Sequence[Rule]
    good_share: float
    accuracies: Sequence[Mapping[int, float]]

    def evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio of each vote per rule, or 0 if the rule is no better than chance."""
        return [
            {
                GOOD: max(math.log(accuracy[GOOD] / (1 - accuracy[BAD])), 0.0),
                ABSTAIN: 0.0,
                BAD: min(math.log((1 - accuracy[GOOD]) / accuracy[BAD]), 0.0),
            }
            for accuracy in self.accuracies
        ]

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a text is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def probability(self, counts: Column) -> Column:
        """Return the posterior probability that a text is good, given its `text_counts`."""
        log_odds = lit(self.prior_log_odds)
        for rule, weights in zip(self.rules, self.evidence(), strict=True):
            log_odds += lit([weights[BAD], weights[ABSTAIN], weights[GOOD]])[
                rule.vote(counts) - BAD
            ]
        return 1 / (1 + exp(-log_odds))

    def keeps(self, text: Column | str, min_probability: float = 0.5) -> Column:
        """Return a filter predicate that applies the `assess_quality` criteria to any text column."""

        def passes_filter(counts: Column) -> Column:
            return ~_fails_base_filter(counts) & (
                self.probability(counts) >= min_probability
            )

        return let(text_counts(text), passes_filter)


def fit_label_model(
    doc_stats: DataFrame, rules: Sequence[Rule] = PROSE_RULES, max_steps: int = 200
) -> LabelModel:
    """Fit the label model on all rows of ``doc_stats``, whose ``counts`` column holds `text_counts`.

    A single aggregation counts the documents per vote combination, which is a sufficient statistic for EM.
    Warns if EM has not converged after ``max_steps`` iterations.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"Give 1 to {MAX_RULES} rules")
    votes = array(*(rule.vote(col("counts")) for rule in rules))
    vote_counts = sorted(
        (tuple(combination), n_docs)
        for combination, n_docs in doc_stats.groupBy(votes).count().collect()
    )
    model = LabelModel(rules, PRIOR_GOOD_SHARE, [PRIOR_ACCURACY] * len(rules))
    posteriors = _expectation_step(model, vote_counts)
    for _ in range(max_steps):
        model = _maximization_step(rules, vote_counts, posteriors)
        prev_posteriors, posteriors = posteriors, _expectation_step(model, vote_counts)
        if all(
            abs(old - new) < 1e-6
            for old, new in zip(prev_posteriors, posteriors, strict=True)
        ):
            break
    else:
        warnings.warn(
            f"The rules' accuracies were still changing after {max_steps} steps",
            RuntimeWarning,
            2,
        )
    return model


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, `text_counts` fields, ``base_failed``, ``probability`` and ``kept``.

    ``base_failed`` flags texts with fewer than 10 words, or with over 20% of their words in repeated windows.
    These are always rejected; other texts are kept if their ``probability`` is at least ``min_probability``.

    Null and empty texts have no words and fail the base filter. Very long texts are never truncated. Every
    row is scored and contributes to the fit based only on its text, even if its id is null or duplicated.
    Other columns are ignored, and an empty input yields an empty result.
    """
    doc_stats = materialize(
        docs.select("doc_id", text_counts("text").alias("counts")), "text-counts"
    )
    counts = col("counts")
    probability = (
        fit_label_model(doc_stats, rules).probability(counts).alias("probability")
    )
    scored_docs = doc_stats.select(
        "doc_id",
        "counts.*",
        _fails_base_filter(counts).alias("base_failed"),
        probability,
    )
    return scored_docs.withColumn(
        "kept", ~col("base_failed") & (col("probability") >= min_probability)
    )


def _fails_base_filter(counts: Column) -> Column:
    return (counts["n_words"] < 10) | (
        100 * counts["n_repeat_words"] > 20 * counts["n_words"]
    )


_VoteCounts = Sequence[tuple[Sequence[int], int]]


def _expectation_step(model: LabelModel, vote_counts: _VoteCounts) -> list[float]:
    """Compute the posterior probability of `GOOD` for each vote combination."""
    evidence = model.evidence()
    log_ratios = (
        sum(weights[vote] for weights, vote in zip(evidence, votes, strict=True))
        for votes, _ in vote_counts
    )
    return [
        1 / (1 + math.exp(-model.prior_log_odds - log_ratio))
        for log_ratio in log_ratios
    ]


def _maximization_step(
    rules: Sequence[Rule], vote_counts: _VoteCounts, posteriors: Sequence[float]
) -> LabelModel:
    """Compute the maximum a posteriori (MAP) model, given each vote combination's posterior of `GOOD`."""
    label_probs = {GOOD: posteriors, BAD: [1 - posterior for posterior in posteriors]}
    expected_counts = {
        label: [
            (votes, n_docs * prob)
            for (votes, n_docs), prob in zip(
                vote_counts, label_probs[label], strict=True
            )
        ]
        for label in (GOOD, BAD)
    }

    def smooth_proportion(count: float, total: float, prior: float) -> float:
        return (count + prior * PRIOR_DOCUMENTS) / (total + PRIOR_DOCUMENTS)

    def estimate_accuracy(rule_index: int, label: int) -> float:
        n_correct = sum(
            n_docs
            for votes, n_docs in expected_counts[label]
            if votes[rule_index] == label
        )
        n_voted = sum(
            n_docs
            for votes, n_docs in expected_counts[label]
            if votes[rule_index] != ABSTAIN
        )
        return smooth_proportion(n_correct, n_voted, PRIOR_ACCURACY[label])

    good_share = smooth_proportion(
        sum(n for _, n in expected_counts[GOOD]),
        sum(n for _, n in vote_counts),
        PRIOR_GOOD_SHARE,
    )
    accuracies = [
        {label: estimate_accuracy(i, label) for label in (GOOD, BAD)}
        for i in range(len(rules))
    ]
    return LabelModel(rules, good_share, accuracies)
