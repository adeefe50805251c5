"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casetide.session import create_small_dataframe

SYLLABLES = (
    "th er on an re he in ed nd ha at en es of or nt ea ti to it st é ö ñ".split()
)
FUNCTION_WORDS = "the of and to in a is".split()

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row document version key shard salt score kept removed rate draw copy size start position rank "
    "fingerprint component_id n_words spans quality label features dropped contaminated odd.name"
).split()


def word(rng: random.Random) -> str:
    return (
        rng.choice(FUNCTION_WORDS)
        if rng.random() < 0.25
        else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
    )


def random_sentence(rng: random.Random, n_words: int) -> str:
    return (
        " ".join(word(rng) + "," * (rng.random() < 0.05) for _ in range(n_words))
        .capitalize()
        .rstrip(",")
        + "."
    )


def prose(rng: random.Random, n_words: int) -> str:
    """Generate text of exactly ``n_words`` words, split into sentences and lines."""
    sentences = []
    while n_words > 0:
        length = min(n_words, rng.randint(6, 18))
        sentences.append(random_sentence(rng, length) + rng.choice("   \n"))
        n_words -= length
    return "".join(sentences).strip()


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text by applying one of four corruptions at random."""
    words = prose(rng, n_words).split()
    return rng.choice(
        [
            " ".join(word + rng.choice("#*$%&") * 3 for word in words),
            " ".join(f"{word.upper()}!!" for word in words),
            " | ".join(word for word in words if len(word) > 4),
            " ".join([words[0]] * n_words),
        ]
    )


def make_edge_case_rows(rng: random.Random) -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty and very long texts, duplicates, an id with two texts and unusual characters."""
    duplicate_text = prose(rng, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c \n"),
        (9004, prose(rng, 30_000)),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, prose(rng, 30)),
        (9006, duplicate_text),
        (None, duplicate_text),
        (None, None),
        (
            -7,
            "ÉCOLE École école İ ΣΑΣ 😀😀 漢字 x y\x00z\x1c\x85 it's  two   spaces \n \n end ",
        ),
        (2**62, "x" * 20_000),
    ]


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in docs.columns
        ),
    )
