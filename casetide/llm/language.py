"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword of +1/-1 bits, well separated from all others. Each bit splits the
languages into two classes and has its own linear classifier over hashed character n-grams. A text is assigned
the language of the nearest codeword, which tolerates a few misclassified bits. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2010): a bit's loss grows with its classifier's confidence in the opposite sign,
and is weighted by that classifier's accuracy on the language's training examples.

N-gram counts, weights and accuracies are computed in Spark. Only the model, whose size is fixed by the
settings, is collected to the driver and sent to the tasks.
"""

import io
import itertools
import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    lit,
    log1p,
    make_valid_utf8,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from casetide.llm.arrays import limit_arrow_batch_size
from casetide.storage.files import Folder
from casetide.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 4096
MAX_NGRAM_LENGTH = 4
MIN_SCORE = 0.9

_MODEL_FILE = "language.npz"
_RESULT_TYPE = "struct<lang_pred: string, score: double, ambiguous: boolean>"
_SPACE = ord(" ")
# ASCII digits, punctuation and whitespace carry little language signal, so treat them as word separators.
_NON_LETTER_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalpha() else _SPACE for code in range(256)
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHARS_AT_ONCE = 1 << 14
# Relative frequency within a language at which an n-gram is effectively unseen.
_SMOOTHING_FREQUENCY = 1e-6
# The n-gram count at which a text gets half the margin of a long text, and the margin of a typical long text.
_HALF_CONFIDENCE_NGRAMS = 40
_TYPICAL_MARGIN = 3.0
# Half the distance from any codeword to a text for which all classifier margins are zero.
_FAR_DISTANCE = math.log(2) / 2
_NUM_RANDOM_CODES = 64


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier made up of one binary classifier per codeword bit.

    ``codes`` and ``accuracies`` have shape (languages, bits), and ``weights`` has shape (n-gram features, bits).
    Each bit's classifier subtracts its threshold from the text's mean n-gram weight and divides by its scale.
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    scales: np.ndarray
    accuracies: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return each classifier's log odds that its bit is positive."""
        means, n_ngrams = _compute_mean_weights(text, self.weights)
        return (
            _TYPICAL_MARGIN
            * n_ngrams
            / (n_ngrams + _HALF_CONFIDENCE_NGRAMS)
            * (means - self.thresholds)
            / self.scales
        )

    def decode(
        self, margins: np.ndarray, min_score: float = MIN_SCORE
    ) -> tuple[str, float, bool]:
        """Return ``(language, score, ambiguous)`` for the nearest codeword. Ties go to the first language.

        The score is the codeword's likelihood normalized over all codewords. The prediction is ambiguous if the
        score is below ``min_score``, meaning another codeword is about as close, or if the nearest codeword's
        distance exceeds `_FAR_DISTANCE`.
        """
        losses = np.logaddexp(0, -self.codes * margins)
        distances = (self.accuracies * losses).sum(axis=1) / self.accuracies.sum(axis=1)
        nearest = distances.argmin()
        score = 1 / np.exp(len(margins) * (distances[nearest] - distances)).sum()
        return (
            self.languages[nearest],
            score,
            bool(score < min_score or distances[nearest] > _FAR_DISTANCE),
        )


def generate_codewords(n_languages: int) -> np.ndarray:
    """Return a +1/-1 code matrix with one row per language.

    Uses the exhaustive code for up to six languages, and otherwise the best separated of several random codes.
    """
    if n_languages <= 6:
        splits = [
            (1, *rest)
            for rest in itertools.product((-1, 1), repeat=n_languages - 1)
            if -1 in rest
        ]
        return np.array(splits or [(1,)]).T
    n_bits = math.ceil(10 * math.log2(n_languages))
    rng = np.random.default_rng(n_languages)
    balanced_signs = np.tile(np.resize([1.0, -1.0], (n_languages, 1)), n_bits)
    candidates = (
        rng.permuted(balanced_signs, axis=0) for _ in range(_NUM_RANDOM_CODES)
    )
    return min(
        candidates, key=lambda code: np.triu(code @ code.T + n_bits, 1).max()
    ).astype(int)


def fit_language_model(
    docs: DataFrame, max_examples: int = 5000, feature_bits: int = 18
) -> LanguageModel | None:
    """Train a model to predict ``lang`` from ``text``, using n-grams hashed to ``2 ** feature_bits`` features.

    Languages with more than ``max_examples`` rows are downsampled to that many on average, by a hash of id
    and text. Texts are deduplicated but not truncated, and all languages are weighted equally. Rows with a
    null language or no letters are ignored. Returns None if no rows remain.
    """
    labeled_df = docs.select(
        "doc_id", _valid_utf8_text(), col("lang").cast("string").alias("lang")
    ).dropna(subset="lang")
    lang_counts = labeled_df.groupBy("lang").count()
    if lang_counts.count() > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} values of lang")
    sample_bucket = pmod(xxhash64("doc_id", "text"), col("count"))
    sampled_df = labeled_df.join(broadcast(lang_counts), "lang").filter(
        (sample_bucket < max_examples) & _has_letter()
    )
    with scratch_scope(docs.sparkSession), limit_arrow_batch_size(docs.sparkSession):
        examples = materialize(sampled_df.select("lang", "text").distinct(), "examples")
        languages = tuple(
            sorted(lang for (lang,) in examples.select("lang").distinct().collect())
        )
        if not languages:
            return None
        language_index = array_position(lit(list(languages)), col("lang")) - 1
        examples = examples.select(language_index.alias("language"), "text")
        codes = generate_codewords(len(languages))
        weights = _fit_ngram_weights(examples, codes, feature_bits)
        return LanguageModel(
            languages, codes, weights, *_calibrate(examples, codes, weights)
        )


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save the model to a single file in ``folder``, atomically replacing any existing model."""
    buffer = io.BytesIO()
    np.savez_compressed(
        buffer, **vars(model) | {"languages": json.dumps(model.languages)}
    )
    Folder(spark, folder).write_bytes(_MODEL_FILE, buffer.getvalue(), replace=True)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model from ``folder`` for use on an unlabeled corpus. The file contains only arrays, no code."""
    with np.load(io.BytesIO(Folder(spark, folder).read_bytes(_MODEL_FILE))) as arrays:
        return LanguageModel(
            **dict(arrays)
            | {"languages": tuple(json.loads(arrays["languages"].item()))}
        )


def with_language(
    docs: DataFrame, model: LanguageModel | None, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns from `LanguageModel.decode`.

    Very short texts, evenly mixed-language texts and texts in an unknown script tend to be ambiguous.
    Each text is classified independently and in full, in chunks of bounded size. If the text is null or has no
    letters, or ``model`` is None, the result is `UNDETERMINED` with score 0. All rows are preserved, no shuffle
    is needed, and empty input produces empty output.
    """

    def predict_text(text: str | None) -> tuple[str, float, bool]:
        if text is None or model is None:
            return UNDETERMINED, 0.0, True
        return model.decode(model.margins(text), min_score)

    def predict_batch(texts: pa.Array) -> pa.Array:
        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "ambiguous": pa.bool_(),
        }
        return pa.array(
            [predict_text(text.as_py()) for text in texts], pa.struct(fields)
        )

    prediction = arrow_udf(predict_batch, _RESULT_TYPE)(
        when(_has_letter(), _valid_utf8_text())
    )
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def _valid_utf8_text() -> Column:
    return make_valid_utf8("text").alias("text")


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _hash_ngrams(text: str, feature_bits: int) -> Iterator[np.ndarray]:
    """Yield the feature indices of all lowercased n-grams of up to `MAX_NGRAM_LENGTH` characters, chunk by chunk."""
    normalized = f" {text.lower()} ".encode().translate(_NON_LETTER_TO_SPACE).decode()
    chars = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
    keep_mask = np.append(True, (chars[1:] != _SPACE) | (chars[:-1] != _SPACE))
    chars = np.append(chars[keep_mask], np.zeros(MAX_NGRAM_LENGTH - 1, np.uint32))
    for start in range(0, len(chars) - MAX_NGRAM_LENGTH + 1, _CHARS_AT_ONCE):
        chunk_size = min(_CHARS_AT_ONCE, len(chars) - MAX_NGRAM_LENGTH + 1 - start)
        hashes = np.ones((MAX_NGRAM_LENGTH + 1, chunk_size), np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes[offset + 1] = (
                hashes[offset] + chars[start + offset : start + offset + chunk_size]
            ) * _HASH_MULTIPLIER
        yield hashes[1:].ravel() >> (32 - feature_bits)


def _compute_mean_weights(text: str, weights: np.ndarray) -> tuple[np.ndarray, int]:
    """Return the text's mean n-gram weight for each bit, and its n-gram count."""
    sums, n_ngrams = np.zeros(weights.shape[1]), 0
    for features in _hash_ngrams(text, len(weights).bit_length() - 1):
        sums += np.ones(len(features), np.float32) @ weights.take(features, axis=0)
        n_ngrams += len(features)
    return sums / n_ngrams, n_ngrams


def _fit_ngram_weights(
    examples: DataFrame, codes: np.ndarray, feature_bits: int
) -> np.ndarray:
    """Compute a weight for each n-gram and bit.

    The weight is the log ratio of the n-gram's highest relative frequency in a positive-class language to its
    highest in a negative-class language. Pooling the counts of each class instead would let a language family
    outweigh its single member in the opposite class.
    """

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_by_language = defaultdict(list)
            for language, text in zip(
                batch["language"].to_pylist(), batch["text"].to_pylist(), strict=True
            ):
                texts_by_language[language].append(text)
            for language, texts in texts_by_language.items():
                counts = np.zeros(1 << feature_bits, np.int64)
                for features in itertools.chain.from_iterable(
                    _hash_ngrams(text, feature_bits) for text in texts
                ):
                    np.add.at(counts, features, 1)
                seen = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "language": np.full_like(seen, language),
                        "feature": seen,
                        "n": counts[seen],
                    }
                )

    partial_counts = examples.mapInArrow(
        count_ngrams, "language bigint, feature bigint, n bigint"
    )
    counts = materialize(
        partial_counts.groupBy("language", "feature").agg(F.sum("n").alias("n")),
        "ngram-counts",
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    log_frequency = log1p(col("n") / col("total") / _SMOOTHING_FREQUENCY).alias(
        "evidence"
    )
    frequencies_df = counts.join(broadcast(totals), "language").select(
        "language", "feature", log_frequency
    )

    def max_log_frequency(class_mask: np.ndarray) -> Column:
        return F.max(
            when(
                col("language").isin(np.flatnonzero(class_mask).tolist()),
                col("evidence"),
            ).otherwise(0)
        )

    log_ratios = [
        (max_log_frequency(signs > 0) - max_log_frequency(signs < 0)).cast("float")
        for signs in codes.T
    ]
    table = (
        frequencies_df.groupBy("feature")
        .agg(array(*log_ratios).alias("ratios"))
        .toArrow()
    )
    weights = np.zeros((1 << feature_bits, len(log_ratios)), np.float32)
    weights[table["feature"].to_numpy()] = (
        pc.list_flatten(table["ratios"]).to_numpy().reshape(-1, len(log_ratios))
    )
    return weights


def _calibrate(
    examples: DataFrame, codes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each bit's threshold, scale and per-language accuracies.

    The threshold is the midpoint between the closest positive-class and negative-class languages.
    """

    def compute_batch_means(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_mean_weights(text.as_py(), weights)[0] for text in texts],
            pa.list_(pa.float64()),
        )

    outputs = posexplode(arrow_udf(compute_batch_means, "array<double>")("text")).alias(
        "bit", "mean"
    )
    outputs = materialize(examples.select("language", outputs), "bit-outputs")

    def aggregate_by_language_and_bit(agg_expr: Column) -> np.ndarray:
        rows = sorted(outputs.groupBy("language", "bit").agg(agg_expr).collect())
        return np.array([value for *_, value in rows]).reshape(codes.shape)

    means = aggregate_by_language_and_bit(avg("mean"))
    positive = np.ma.masked_where(codes < 0, means)
    negative = np.ma.masked_where(codes > 0, means)
    thresholds = (positive.min(axis=0) + negative.max(axis=0)).filled(0) / 2
    scales = (positive.mean(axis=0) - negative.mean(axis=0)).filled(0) / 2
    predicts_positive = col("mean") > lit(thresholds.tolist())[col("bit")]
    positive_rates = aggregate_by_language_and_bit(
        (count_if(predicts_positive) + 1) / (count("*") + 2)
    )
    return (
        thresholds,
        np.where(scales > 0, scales, 1),
        np.where(codes > 0, positive_rates, 1 - positive_rates),
    )
