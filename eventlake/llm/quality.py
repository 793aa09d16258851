"""Rejecting texts whose statistics are far from those of their language and source.

Fixed limits suit one kind of text only. Here each language and source sets its own: a robust
estimate of its usual statistics, from which a text may be only so far. It is all built-in
functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)

from eventlake.llm.columns import (
    WHITESPACE_TOKEN_PATTERN,
    ColumnOrName,
    column,
    let,
    null_to_empty,
    window_at,
    window_starts,
    tokenize,
)
from eventlake.llm.mcd import chi_square_quantile, fit_mcd, squared_mahalanobis_distance
from eventlake.operators.skew import LookupTable
from eventlake.runtime import materialize, materialize_job

# The share of words that prose repeats just by being long: 5% at 20,000 words, and never over 10%.
_EXPECTED_REPEATS = "0.1D * n_words / (n_words + 20000)"

# The coordinates of a text, each with a difference that is too small to matter. The logarithm and
# the arcsine root make the spread of a ratio independent of its level.
QUALITY_FEATURES = {
    "ln(word_chars / n_words)": 0.06,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.07,
    "asin(sqrt(n_dup_lines / (n_lines + 1)))": 0.13,
    f"asin(sqrt(greatest(n_repeat_words / n_words - {_EXPECTED_REPEATS}, 0)))": 0.14,
}


def evaluate_quality(
    docs: DataFrame,
    *,
    doc_id: ColumnOrName = "doc_id",
    text: ColumnOrName = "text",
    by: Sequence[ColumnOrName] = ("lang", "source"),
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.6,
    confidence: float = 0.9999,
    min_population: int = 50,
) -> DataFrame:
    """Each row's ``doc_id``, its ``text_statistics``, ``base_failed``, ``kept`` and ``distance``.

    A text fails the base rules if it has fewer than ``min_words`` (a null text has none) or more
    than ``max_repeat_percent`` of them repeat. All other texts, copies counted once, make up the
    populations. One is kept unless its Mahalanobis ``distance`` from the minimum covariance
    determinant estimate of its population lies beyond the ``confidence`` quantile.

    A population has equal values in the columns ``by``; null is a value. With fewer than
    ``min_population`` texts it is judged with all that agree in one column less, and so on up to
    the whole table. If even that is too small, the distance is null and only the base rules apply.
    """
    labels = array(*(column(name).cast("string") for name in by)).cast("array<string>")
    failed = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    point = ", ".join(f"{term} / {unit}D" for term, unit in QUALITY_FEATURES.items())
    measured = materialize(
        docs.select(
            column(doc_id).alias("doc_id"),
            labels.alias("labels"),
            inline(array(text_statistics(text))),
        )
        .withColumn("base_failed", expr(f"n_words = 0 OR {failed}"))
        .withColumn("x", expr(f"if(base_failed, NULL, array({point}))"))
    )
    estimates = materialize_job(
        docs.sparkSession,
        lambda: _fit_population_estimates(measured, support, min_population),
    )
    distance = sqrt(squared_mahalanobis_distance(len(QUALITY_FEATURES)))
    limit = chi_square_quantile(confidence, len(QUALITY_FEATURES)) ** 0.5
    return (
        LookupTable(estimates, ["labels"])
        .join(measured, "left")
        .withColumn("kept", ~col("base_failed") & (zeroifnull(distance) <= limit))
        .withColumn("distance", distance)
        .drop("labels", "x", "mean", "precision")
    )


def text_statistics(text: ColumnOrName) -> Column:
    """A struct of counts for a text whose words are split at ASCII white space.

    ``n_words`` and their code points ``word_chars``; among those, ``n_symbols`` (``#*$%&|<>``),
    ``n_capitals`` and ``n_non_letters``; ``n_lines`` with a word, of which ``n_dup_lines`` equal an
    earlier one; and ``n_repeat_words``, which stand in three words that the text has twice or more.
    """
    text = null_to_empty(text)
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKEN_PATTERN)
    )

    def counts(words: Column, lines: Column) -> Column:
        fields = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(r"[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    return let(
        tokenize(text, WHITESPACE_TOKEN_PATTERN),
        lambda words: let(lines, lambda it: counts(words, it)),
    )


def _count_repeated_words(words: Column, width: int = 3) -> Column:
    """Sorted by their 64-bit hashes, equal windows are neighbours."""

    def hashed(start: Column) -> Column:
        digest = xxhash64(*window_at(words, start, width))
        return struct(digest.alias("hash"), start.alias("at"))

    def covered(windows: Column) -> Column:
        repeated = F.filter(
            windows,
            lambda it, i: (it["hash"] == get(windows, i - 1)["hash"])
            | (it["hash"] == get(windows, i + 1)["hash"]),
        )
        positions = transform(
            repeated, lambda it: array(*(it["at"] + i for i in range(width)))
        )
        return size(array_distinct(flatten(positions)))

    return let(sort_array(transform(window_starts(words, width), hashed)), covered)


def _fit_population_estimates(
    measured: DataFrame, support: float, min_population: int
) -> DataFrame:
    """For each combination of ``labels``, the estimate of its narrowest large population."""
    points = materialize(
        measured.filter("NOT base_failed").select("labels", "x").distinct()
    )
    enclosing = expr(
        "explode(transform(sequence(0, size(labels)), n -> slice(labels, 1, n)))"
    )
    sizes = materialize(
        points.groupBy("labels").count().withColumn("population", enclosing)
    )
    large = sizes.groupBy("population").agg(F.sum("count").alias("total"))
    chosen = materialize(
        LookupTable(large.filter(col("total") >= min_population), ["population"])
        .join(sizes)
        .groupBy("labels")
        .agg(xxhash64(to_json(F.max("population"))).alias("population"))
    )
    members = points.withColumn("population", enclosing).select(
        xxhash64(to_json("population")).alias("population"), "x"
    )
    in_use = LookupTable(chosen.select("population").distinct(), ["population"])
    fitted = fit_mcd(
        materialize(in_use.join(members, "left_semi")), len(QUALITY_FEATURES), support
    )
    return LookupTable(fitted, ["population"]).join(chosen).drop("population")
