"""Two-stage language identification: predict the language family, then the language within it.

Both stages are one-vs-one ensembles of linear support vector machines (SVMs) on hashed byte n-grams
of the full text. The SVM for two similar languages is trained on only that pair, so its weights
focus on the features that distinguish them.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from eventlake.llm.batches import apply_batch_udf, encode_utf8
from eventlake.llm.columns import ColumnOrName, column
from eventlake.llm.sampling import sample_per_label
from eventlake.runtime import materialize, scratch_scope

UNDETERMINED = "und"

# ISO 639 codes by language family. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "as bn gu hi mr ne or pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "ceb id jv ms su tl",
    "romance": "ca es fr gl it la oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}
LANGUAGE_TO_FAMILY = {
    code: family
    for family, codes in LANGUAGE_FAMILIES.items()
    for code in codes.split()
}

_FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 4
_ASCII_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)
# To handle short texts, each training text is augmented with a chunk of one of these word counts.
_CHUNK_WORD_COUNTS = (2, 4, 8, 16)
# The SVM misclassification penalty (C) and the number of passes over the training examples.
_SVM_COST = 1.0
_EPOCHS = 8
# The logistic slope that maps a margin of 1 to a confidence of 98%.
_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of classes in ``players``, in ``itertools.combinations`` order."""

    players: Sequence[str]
    weights: np.ndarray

    def winner(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the class with the most pairwise votes and its confidence.

        A class's smallest pairwise margin breaks ties and determines the confidence.
        """
        num_classes = len(self.players)
        margins = np.zeros((num_classes, num_classes))
        margins[~np.tri(num_classes, dtype=bool)] = values @ self.weights[indices]
        margins -= margins.T
        np.fill_diagonal(margins, np.inf)
        min_margins = margins.min(axis=1)
        best = np.lexsort((min_margins, (margins > 0).sum(axis=1)))[-1]
        return (
            self.players[best],
            float(1 + np.tanh(_SLOPE * min_margins[best] / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A hierarchical model with a family classifier and one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of ``lang``, ``family`` and a confidence ``score`` from 0 to 1.

        Null texts and texts without letters yield ``und`` with score 0. A model fitted on no
        training data returns that result for every text.
        """

        def identify_language(content: bytes) -> tuple[str, str, float]:
            decoded = content.decode(errors="ignore")
            if not self.languages or not any(map(str.isalpha, decoded)):
                return UNDETERMINED, UNDETERMINED, 0.0
            features = _extract_features(_tokenize(decoded))
            family, family_confidence = self.families.winner(*features)
            language, language_confidence = self.languages[family].winner(*features)
            return language, family, family_confidence * language_confidence

        return apply_batch_udf(
            identify_language,
            "lang string, family string, score double",
            encode_utf8(text),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    text: ColumnOrName = "text",
    lang: ColumnOrName = "lang",
    sample_size: int = 1500,
    family_of: Mapping[str, str] = LANGUAGE_TO_FAMILY,
) -> LanguageModel:
    """Fit a model on up to ``sample_size`` distinct full texts per language, with one task per SVM.

    Rows without a language or without letters are ignored. ``pt-BR`` is in the family of ``pt``.
    The model uses 64 KiB for each pair of families and for each pair of languages in a family.
    """
    labelled_df = docs.select(column(lang).alias("label"), column(text).alias("text"))
    with scratch_scope(docs.sparkSession):
        row_number = F.row_number().over(
            Window.partitionBy("label").orderBy(xxhash64("text"))
        )
        sample_df = sample_per_label(labelled_df, sample_size).filter(
            col("text").rlike(r"\p{L}")
        )
        sample_df = materialize(
            sample_df.withColumns({"place": row_number, "text": encode_utf8("text")})
        )

        labels_by_family = defaultdict(list)
        for (label,) in sorted(sample_df.select("label").distinct().collect()):
            code = re.split("[-_]", label.lower())[0]
            labels_by_family[family_of.get(label, family_of.get(code, code))].append(
                label
            )
        class_groups = [
            list(labels_by_family.values()),
            *([[x] for x in labels] for labels in labels_by_family.values()),
        ]
        class_pairs = [
            pair for classes in class_groups for pair in combinations(classes, 2)
        ]
        svm_weights = iter(_fit_pairwise_classifiers(sample_df, class_pairs))

    def build_classifier(classes: Sequence[str]) -> OneVsOneClassifier:
        weights = np.array(
            [next(svm_weights) for _ in combinations(classes, 2)], np.float32
        )
        return OneVsOneClassifier(
            classes, weights.reshape(-1, 2**_FEATURE_BITS).T.copy()
        )

    family_classifier = build_classifier(list(labels_by_family))
    return LanguageModel(
        family_classifier,
        {
            family: build_classifier(labels)
            for family, labels in labels_by_family.items()
        },
    )


def _fit_pairwise_classifiers(
    sample_df: DataFrame, class_pairs: Sequence[tuple[list[str], ...]]
) -> list[np.ndarray]:
    """Fit one SVM per class pair and return the weights. Each class is a list of languages."""
    if not class_pairs:
        return []
    # Split the sample size across each class's languages, so no task gets more than twice that size.
    sample_size = sample_df.agg(F.max("place")).first()[0]
    assignments = [
        (label, pair_id, sign, ceil(sample_size / len(labels)))
        for pair_id, pair in enumerate(class_pairs)
        for sign, labels in zip((1, -1), pair)
        for label in labels
    ]
    assignments = sample_df.sparkSession.createDataFrame(
        pa.table(list(zip(*assignments)), ["label", "duel", "sign", "places"])
    )
    weights_df = (
        sample_df.join(broadcast(assignments), "label")
        .filter("place <= places")
        .groupBy("duel")
        .applyInArrow(_fit_svm, "duel long, weights array<float>")
    )
    return [
        weights.values.to_numpy()
        for weights in weights_df.toArrow().sort_by("duel")["weights"]
    ]


def _fit_svm(rows: pa.Table) -> pa.Table:
    """Fit a linear SVM with hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    rows = rows.sort_by([("label", "ascending"), ("place", "ascending")])
    rng, examples = np.random.default_rng(0), []
    for content, sign in zip(rows["text"], rows["sign"].to_pylist()):
        words = _tokenize(content.as_py().decode(errors="ignore"))
        length = rng.choice(_CHUNK_WORD_COUNTS)
        start = rng.integers(max(len(words) - length, 0) + 1)
        for indices, values in (
            _extract_features(words),
            _extract_features(words[start : start + length]),
        ):
            examples.append((indices.astype(np.uint16), values * np.float32(sign)))

    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            dual = min(
                max(duals[i] + 1 - float(weights[indices] @ values), 0.0), _SVM_COST
            )
            if dual != duals[i]:
                weights[indices] += (dual - duals[i]) * values
                duals[i] = dual
    return pa.table({"duel": rows["duel"][:1], "weights": [weights]})


def _tokenize(text: str) -> list[bytes]:
    return text.lower().encode().translate(_ASCII_LETTERS_ONLY).split()


def _extract_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector of the square roots of hashed byte n-gram relative frequencies."""
    text_bytes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    ngrams, hashes = text_bytes.astype(np.uint32), []
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes.append(ngrams * np.uint32(2_654_435_761) >> (32 - _FEATURE_BITS))
        ngrams = ngrams[:-1] << 8 | text_bytes[length:]
    counts = np.bincount(np.concatenate(hashes))
    indices = np.flatnonzero(counts != 0)
    nonzero_counts = counts[indices].astype(np.float32)
    return indices, np.sqrt(nonzero_counts / nonzero_counts.sum())
