"""An interpretable quality classifier built from a short list of weighted rules (Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics. Each path from a root is a conjunction of
threshold conditions, and lasso logistic regression selects a sparse subset of these rules. They compile to a
single column expression, so scoring a corpus is a plain scan with no model object, Python UDF or shuffle.
"""

import math
import operator
import re
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    count_if,
    exp,
    lit,
    xxhash64,
)

from casetide.llm.lasso import fit_lasso
from casetide.llm.text import let
from casetide.llm.text_statistics import text_counts, text_ratios
from casetide.storage.scratch import materialize, scratch_scope

_BRANCH = re.compile(
    r"^( +)(?:If|Else) \(feature ([0-9]+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold test on a `text_ratios` feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model where the log odds of label 1 are the ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1, based only on the full, untruncated text. Null is treated as empty."""

        def predict_probability(counts: Column) -> Column:
            features = text_ratios(counts)
            terms = [
                _rule_indicator(rule, features) * weight
                for rule, weight in self.weights.items()
            ]
            log_odds = aggregate(
                array(lit(self.intercept), *terms),
                lit(0.0),
                lambda acc, term: acc + term,
            )
            return 1 / (1 + exp(-log_odds))

        return let(text_counts(text), predict_probability)

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 24,
    max_conditions: int = 3,
    lasso: float = 0.002,
    seed: int = 42,
    max_steps: int = 100_000,
) -> RuleEnsemble:
    """Fit a rule ensemble that predicts ``labels`` (``doc_id``, ``label`` 0 or 1) from the texts in ``docs``.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their id. A larger
    ``lasso`` penalty selects fewer rules. Warns if the weights have not converged after ``max_steps``.

    Null labels, and labels with a null or unmatched id, are ignored. Duplicate rows count once, and a
    document with both labels is an example of both classes. If no split is possible, as with one class
    or none, the model predicts the smoothed positive rate for every text, which is 0.5 with no examples.
    """
    with scratch_scope(docs.sparkSession):
        examples = _sample_examples(docs, labels, max_examples, seed)
        n_positive, n_examples = examples.agg(
            count_if(col("label") == 1), count("*")
        ).first()
        rules = (
            _extract_forest_rules(examples, n_trees, max_conditions, seed)
            if 0 < n_positive < n_examples
            else []
        )
        if not rules:
            return RuleEnsemble(
                math.log((n_positive + 1) / (n_examples - n_positive + 1)), {}
            )
        pattern_counts = _count_patterns(examples, rules)
    # Rule indicators are not standardized, so low-support rules are subject to the full penalty.
    fitted = fit_lasso(*pattern_counts, lasso, max_steps)
    if not fitted.has_settled:
        warnings.warn(
            f"The rules' weights were still changing after {max_steps} steps",
            RuntimeWarning,
            2,
        )
    weights = zip(rules, fitted.weights.tolist(), strict=True)
    return RuleEnsemble(
        fitted.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Return the ``label`` and features of the sampled examples in a deterministic order."""
    sort_keys = [xxhash64(lit(seed), "doc_id"), "label"]
    valid_labels = labels.select("doc_id", "label").filter(col("label").isin(0, 1))
    matched_labels = valid_labels.distinct().join(
        docs.select("doc_id").distinct(), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(*sort_keys).limit(max_examples)
    texts = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    text_stats = texts.select(
        "doc_id", "label", text_counts("text").alias("counts")
    ).distinct()
    features = [value.alias(name) for name, value in text_ratios(col("counts")).items()]
    sample = (
        text_stats.orderBy(*sort_keys, "counts")
        .limit(max_examples)
        .select(col("label").cast("double"), *features)
    )
    return materialize(sample, "examples").coalesce(1)


def _extract_forest_rules(
    examples: DataFrame, n_trees: int, max_conditions: int, seed: int
) -> list[Rule]:
    """Train a random forest and parse its distinct decision paths from MLlib's ``toDebugString`` output."""
    feature_names = examples.columns[1:]
    forest = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_conditions,
        maxBins=128,
        minInstancesPerNode=2,
        seed=seed,
    )
    model = forest.fit(
        examples.select(
            "label", array_to_vector(array(*feature_names)).alias("features")
        )
    )
    branches = _BRANCH.findall(model.toDebugString)
    if len(branches) != model.totalNumNodes - n_trees:
        raise RuntimeError(
            "MLlib's outline of the forest is not in the form that rules are read from"
        )
    rules, path_at_depth = set(), {}
    for indent, feature_index, comparison, threshold in branches:
        condition = Condition(
            feature_names[int(feature_index)], comparison == ">", float(threshold)
        )
        # A deeper bound on the same feature and direction is always tighter, so it replaces the earlier one.
        parent_path = path_at_depth.get(len(indent) - 1, ())
        inherited = [
            prev
            for prev in parent_path
            if (prev.measure, prev.above) != (condition.measure, condition.above)
        ]
        path_at_depth[len(indent)] = rule = tuple(sorted([*inherited, condition]))
        rules.add(rule)
    return sorted(rules)


def _count_patterns(
    examples: DataFrame, rules: Sequence[Rule]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct rule activation patterns, with the positive and total example counts for each.

    There is at most one pattern per example, and usually far fewer because most texts are similar.
    """
    activations = examples.select(
        "label",
        array(*(_rule_indicator(rule, examples).cast("byte") for rule in rules)).alias(
            "held"
        ),
    )
    counts = (
        activations.groupBy("held")
        .agg(F.sum("label").alias("ones"), count("*").alias("all"))
        .orderBy("held")
        .toArrow()
    )
    patterns = pc.list_flatten(counts["held"]).to_numpy().reshape(-1, len(rules))
    return patterns, counts["ones"].to_numpy(), counts["all"].to_numpy()


def _rule_indicator(rule: Rule, features: Mapping[str, Column] | DataFrame) -> Column:
    """Return 1.0 where all of the rule's conditions are met, otherwise 0.0."""
    predicates = (
        (operator.gt if cond.above else operator.le)(
            features[cond.measure], cond.threshold
        )
        for cond in rule
    )
    return reduce(operator.and_, predicates).cast("double")
