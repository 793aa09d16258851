"""Helpers for building small test corpora. All texts and languages are synthetic."""

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_dataframe, get_physical_plan

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "score size key row kept n_words label count node words x host path target".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "É é\xa0É",
    "😀 \x00 #<>",
    "a " * 8,
]


def generate_text(
    rng: Random, num_words: int, syllables: str = "ka lo mi su te ran vi do pel ush"
) -> str:
    """Generate sentences and lines of random words built from ``syllables``."""
    parts = []
    choices = syllables.split()
    separator = "\n"
    for _ in range(num_words):
        word = "".join(rng.choices(choices, k=rng.randint(1, 4)))
        parts.append(word if separator == " " else word.capitalize())
        parts.append(separator := rng.choices([" ", ". ", ".\n"], [30, 3, 1])[0])
    return "".join(parts)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` plus ``COLLIDING_COLUMNS``."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    extra_cols = dict.fromkeys(COLLIDING_COLUMNS, lit("extra"))
    return (
        make_dataframe(spark, DOCUMENTS_SCHEMA, padded_rows)
        .repartition(3)
        .withColumns(extra_cols)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def assert_jvm_only_plan(df: DataFrame) -> None:
    """Assert that the physical plan runs entirely in the JVM."""
    assert not any(
        name in get_physical_plan(df) for name in ("Python", "Pandas", "Arrow")
    )
