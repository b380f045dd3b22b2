"""Small test corpora. All words, addresses and numbers are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from floorcast.operators.frames import create_small_dataframe

SYLLABLES = {
    "aa": ("th", "er", "on", "an", "ing", "st", "ea", "wh", "ble", "ou"),
    "bb": ("sch", "ung", "ein", "ü", "ß", "keit", "pf", "ach", "zu", "ver"),
    "cc": ("é", "eau", "oi", "que", "ç", "ment", "elle", "aux", "è", "tre"),
    "dd": ("да", "но", "ск", "ов", "ль", "ый", "пр", "же", "ю", "щи"),
}


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: random.Random, num_words: int, language: str = "aa"
) -> list[str]:
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_lines: int, language: str = "aa") -> str:
    sentences = (
        generate_words(rng, rng.randint(8, 30), language) for _ in range(num_lines)
    )
    return "\n".join(" ".join(words).capitalize() + "." for words in sentences)


def generate_junk_text(rng: random.Random) -> str:
    """Generate low-quality text: a navigation menu, all caps, excess symbols or a repeated word."""
    words = generate_words(rng, rng.randint(20, 120))
    return rng.choice(
        [
            " | ".join(words),
            " ".join(f"{word.upper()}!!" for word in words),
            " ".join(f"{word}###" for word in words),
            " ".join([words[0]] * len(words)),
        ]
    )


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words


def make_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of the texts, with `doc_id` starting at 0."""
    return table(spark, enumerate(texts))


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_small_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's internal columns."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))
