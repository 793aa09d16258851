"""A toxicity classifier trained to be invariant to the identity groups that a text mentions.

Abusive text often names its targets, so a naive classifier learns that identity terms are toxic and
flags neutral text containing them. To counter this, each labelled sentence with an identity term is
paired with copies that substitute another term, and the squared differences of their logits are
added to the loss (counterfactual logit pairing; Garg et al., 2019).

The classifier is a sparse logistic regression on binary word and word-prefix features.
"""

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from math import log1p, tanh

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    log,
    when,
    xxhash64,
)

from eventlake.llm.batches import apply_batch_udf, flatten_list_column, encode_utf8
from eventlake.llm.columns import ColumnOrName, column
from eventlake.llm.sampling import sample_per_label
from eventlake.runtime import materialize, scratch_scope

# Identity terms, grouped by attribute. Terms on the same line are substituted for each other.
IDENTITY_TERMS = (
    "woman women man men girl girls boy boys female male transgender trans nonbinary",
    "gay gays lesbian lesbians bisexual queer homosexual heterosexual straight lgbt",
    "muslim muslims jew jews jewish christian christians catholic hindu sikh buddhist atheist",
    "black white asian african arab european hispanic latino indigenous roma",
    "american mexican chinese indian immigrant immigrants refugee refugees",
    "blind deaf disabled autistic elderly teenage",
)

# Word prefixes of these lengths are also features, to cover inflected forms.
_STEM_LENGTHS = (4, 5, 7)
_ASCII_SEPARATORS = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_SEPARATORS = re.compile(
    r"[\xa1\xab\xbb\xbf\u2010-\u205e\u3001-\u3011\uff01-\uff0f\ufffd]"
)
_SENTENCE_END = re.compile(rb"[.!?\n]+")
# Minimum log-likelihood ratio statistic for a candidate feature; roughly p = 0.001.
_MIN_G_STATISTIC = 10.8
_TRAINING_STEPS = 600


@dataclass(frozen=True)
class ToxicityModel:
    """A model whose logit is ``bias`` plus a text's feature ``weights``, minus a length penalty."""

    weights: dict[str, float]
    bias: float
    length_weight: float = 0.0

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the whole text is toxic. Null text is scored as empty."""
        known_features = frozenset(self.weights)

        def predict_probability(content: bytes) -> float:
            words = _extract_words(content)
            logit = self.bias + self.length_weight * _length(words)
            logit += sum(
                self.weights[name]
                for name in sorted(known_features & _extract_features(words))
            )
            return (1 + tanh(logit / 2)) / 2

        return apply_batch_udf(predict_probability, "double", encode_utf8(text))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: ColumnOrName = "text",
    toxic: ColumnOrName = "toxic",
    sample_size: int = 5000,
    max_features: int = 2000,
    fairness: float = 1.0,
    sparsity: float = 0.05,
    dropout: float = 0.1,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit on the deduplicated texts of at most ``sample_size`` ``labels`` per class (0 and 1).

    Only the ``max_features`` most informative features are used. ``fairness`` scales the
    counterfactual penalty and ``sparsity`` the L1 penalty. Each step drops a ``dropout`` fraction
    of the texts' features, so that an insult counts even without those it usually co-occurs with.

    Null labels and IDs are ignored. If either class has no examples, all texts get a constant
    score, which is high only if every example is toxic.
    """
    non_null_labels = labels.select(
        doc_id, column(toxic).cast("int").alias("label")
    ).dropna()
    sampled_labels = sample_per_label(
        non_null_labels.filter("label IN (0, 1)"), sample_size
    )
    texts = docs.select(doc_id, encode_utf8(text).alias("text"))
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            texts.join(broadcast(sampled_labels), doc_id).drop(doc_id).distinct()
        )
        total, positives = examples.agg(count("*"), count_if(col("label") == 1)).first()
        if positives in (0, total):
            return ToxicityModel({}, bias=log1p(total + 1) * (1 if positives else -1))

        feature_names = _select_features(examples, total, positives, max_features)
        encoder = _FeatureEncoder(feature_names, identity_terms)
        sort_key = xxhash64("text", "label").alias("draw")
        encoded = examples.select(
            "label", sort_key, encoder.column(col("text")).alias("row")
        )
        encoded = materialize(encoded.select("label", "draw", "row.*"))
        swaps = (
            encoded.select(inline("swaps"))
            .groupBy("removed", "added")
            .count()
            .toArrow()
        )
        # Sort so that dropout masks the same features on every run.
        train_table = encoded.drop("swaps").toArrow().sort_by("draw")
    params = _minimise_log_loss(
        train_table, swaps, len(feature_names), fairness, sparsity, dropout
    )
    *weights, length_weight, bias = params.tolist()
    return ToxicityModel(
        {name: weight for name, weight in zip(feature_names, weights) if weight},
        bias,
        length_weight,
    )


def _extract_words(content: bytes) -> set[str]:
    text = content.translate(_ASCII_SEPARATORS).decode(errors="replace").lower()
    return set((text if text.isascii() else _OTHER_SEPARATORS.sub(" ", text)).split())


def _extract_features(words: set[str]) -> set[str]:
    return words | {
        word[:n] + "-" for n in _STEM_LENGTHS for word in words if len(word) >= n
    }


def _length(words: set[str]) -> float:
    return log1p(len(words) / 100)


def _select_features(
    examples: DataFrame, total: int, positives: int, limit: int
) -> list[str]:
    """Return the top features overrepresented in toxic texts, ranked by the G-test."""
    features = apply_batch_udf(
        lambda text: list(_extract_features(_extract_words(text))),
        "array<string>",
        col("text"),
    )
    counts = (
        examples.select("label", explode(features).alias("name"))
        .groupBy("name")
        .agg(count("*").alias("texts"), F.sum("label").alias("toxic"))
    )

    def log_likelihood(successes: Column, trials: Column) -> Column:
        outcome_counts = (successes, trials - successes)
        return sum(
            when(n > 0, n * log(n / trials)).otherwise(0) for n in outcome_counts
        )

    toxic_count = col("toxic")
    text_count = col("texts")
    g_statistic = 2 * (
        log_likelihood(toxic_count, text_count)
        + log_likelihood(positives - toxic_count, total - text_count)
        - log_likelihood(lit(positives), lit(total))
    )
    # Very small samples cannot reach the default threshold, so lower it for them.
    threshold = min(_MIN_G_STATISTIC, positives / 2, (total - positives) / 2)
    candidates = counts.filter(
        (toxic_count * total > text_count * positives) & (g_statistic >= threshold)
    )
    return [
        row.name
        for row in candidates.orderBy(g_statistic.desc(), "name").limit(limit).collect()
    ]


class _FeatureEncoder:
    """Encodes a text as feature indices, plus the indices changed by each identity term swap."""

    def __init__(
        self, feature_names: Sequence[str], identity_terms: Sequence[str]
    ) -> None:
        self.numbers = {name: index for index, name in enumerate(feature_names)}
        groups = [line.split() for line in identity_terms]
        self.substitutes = {
            term: sorted(set(group) - {term}) for group in groups for term in group
        }

    def column(self, text: Column) -> Column:
        def encode(content: bytes) -> tuple:
            words = _extract_words(content)
            sentences = (
                _SENTENCE_END.split(content) if words & self.substitutes.keys() else ()
            )
            swaps = {
                swap
                for sentence in sentences
                for swap in self._swaps(_extract_words(sentence))
            }
            return (
                _length(words),
                self._numbered(_extract_features(words)),
                sorted(swaps),
            )

        swap_schema = "struct<removed: array<int>, added: array<int>>"
        return apply_batch_udf(
            encode,
            f"length double, features array<int>, swaps array<{swap_schema}>",
            text,
        )

    def _swaps(self, words: set[str]) -> Iterable[tuple[tuple[int, ...], ...]]:
        for term in words & self.substitutes.keys():
            other_features = _extract_features(words - {term})
            before = _extract_features({term}) - other_features
            for substitute in self.substitutes[term]:
                after = _extract_features({substitute}) - other_features
                yield self._numbered(before - after), self._numbered(after - before)

    def _numbered(self, features: set[str]) -> tuple[int, ...]:
        return tuple(
            sorted(self.numbers[name] for name in features if name in self.numbers)
        )


@dataclass(frozen=True)
class _Indicators:
    """A sparse binary matrix in COO format, with ones at the given ``rows`` and ``columns``."""

    height: int
    width: int
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_lists(cls, table: pa.Table, name: str, width: int) -> "_Indicators":
        rows = np.repeat(
            np.arange(len(table)), pc.list_value_length(table[name]).to_numpy()
        )
        return cls(
            len(table), width, rows, flatten_list_column(table, name).astype(np.intp)
        )

    def without(self, dropout: float, rng: np.random.Generator) -> "_Indicators":
        keep_mask = rng.random(len(self.rows), np.float32) >= dropout
        return replace(self, rows=self.rows[keep_mask], columns=self.columns[keep_mask])

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, vector[self.columns], self.height)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, vector[self.rows], self.width)


def _minimise_log_loss(
    train_table: pa.Table,
    swaps: pa.Table,
    num_features: int,
    fairness: float,
    sparsity: float,
    dropout: float,
) -> np.ndarray:
    """Fit the feature weights, length weight and bias by projected Adam on the penalised log loss.

    Feature weights are non-negative so harmless words can't mask abuse. The length weight is
    non-positive so length alone can't raise a score.
    """
    feature_matrix = _Indicators.of_lists(train_table, "features", num_features)
    removed, added = (
        _Indicators.of_lists(swaps, name, num_features) for name in ("removed", "added")
    )
    labels = train_table["label"].to_numpy()
    lengths = train_table["length"].to_numpy()
    pair_counts = swaps["count"].to_numpy()
    rng = np.random.default_rng(0)

    def compute_gradient(
        weights: np.ndarray, length_weight: float, bias: float
    ) -> np.ndarray:
        masked_features = feature_matrix.without(dropout, rng)
        logits = masked_features.times(weights) + length_weight * lengths + bias
        errors = (1 + np.tanh(logits / 2)) / 2 - labels
        pair_grads = (
            2 * fairness * pair_counts * (removed.times(weights) - added.times(weights))
        )
        penalty_grad = (
            removed.transposed_times(pair_grads)
            - added.transposed_times(pair_grads)
            + sparsity
        )
        length_and_bias_grads = [errors @ lengths + length_weight, errors.sum()]
        return np.append(
            masked_features.transposed_times(errors) + penalty_grad,
            length_and_bias_grads,
        )

    params, first_moment, second_moment = np.zeros((3, num_features + 2))
    for step in range(1, _TRAINING_STEPS + 1):
        grad = compute_gradient(params[:-2], *params[-2:])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        params -= 0.2 * (1 - step / _TRAINING_STEPS) * direction
        params[:-2], params[-2] = np.maximum(params[:-2], 0), min(params[-2], 0)
    return params
