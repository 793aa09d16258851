"""URL filtering with gradient-boosted trees trained on lexical features of labelled URLs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    replace,
    split,
    substring_index,
    when,
    zeroifnull,
)

from eventlake.llm.columns import ColumnOrName, column, let, null_to_empty
from eventlake.llm.sampling import sample_per_label
from eventlake.llm.url_rules import apply_rules, host_of, path_of
from eventlake.operators.skew import LookupTable
from eventlake.runtime import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

# Keywords found in the hostnames of advertising, gambling, adult and pharmacy sites.
SPAM_WORDS = "ads adult bets betting casino escort pills poker porn slots spam viagra xxx".split()

# Each suffix's block rate is smoothed towards the overall rate, which counts as this many URLs.
_PRIOR_URLS = 20
# Suffix statistics are computed out of fold to avoid target leakage. Otherwise the trees would
# recover a URL's own label from a rare suffix and fail to generalise to new URLs.
_NUM_FOLDS = 5


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees on lexical features. Falls back to ``prior`` if a class had no examples."""

    prior: float
    suffix_statistics: Sequence[LookupTable] = ()
    trees: GBTClassificationModel | None = None

    def with_risk(self, urls: DataFrame) -> DataFrame:
        """Add ``risk``, the probability that a URL should be blocked, to ``parse_urls`` output."""
        if self.trees is None:
            return urls.withColumn("risk", lit(self.prior))
        scored = self.trees.transform(
            _with_features(urls, self.suffix_statistics, self.prior)
        )
        return scored.select(
            *urls.columns, vector_to_array("probability")[1].alias("risk")
        )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    model: UrlModel,
    *,
    page_id: ColumnOrName = "page_id",
    url: ColumnOrName = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model ``risk`` per row.

    A matching rule (see ``apply_rules``) takes precedence over the model's prediction. A null URL
    is treated as empty.
    """
    with_rules = apply_rules(
        parse_urls(pages, url, column(page_id).alias("page_id")), rules
    )
    predicted = when(col("risk") >= 0.5, BLOCK).otherwise(ALLOW)
    verdict = coalesce("verdict", predicted).alias("verdict")
    return model.with_risk(with_rules).select(
        "page_id", "host", "path", "rule", verdict, "risk"
    )


def has_spam_word(url: ColumnOrName) -> Column:
    """Return whether the host contains a spam keyword, as a weak label for unlabelled crawls."""
    return arrays_overlap(split(host_of(url), "[^a-z]+"), lit(SPAM_WORDS))


def parse_urls(df: DataFrame, url: ColumnOrName, *extra_cols: Column) -> DataFrame:
    """Select ``extra_cols`` along with each row's ``url``, ``host`` and ``path``."""
    parts = {"url": null_to_empty(url), "host": host_of(url), "path": path_of(url)}
    return df.select(*extra_cols, *(part.alias(name) for name, part in parts.items()))


def fit_url_model(
    labelled: DataFrame,
    *,
    url: ColumnOrName = "url",
    blocked: ColumnOrName = "blocked",
    sample_size: int = 50_000,
    trees: int = 12,
    depth: int = 4,
) -> UrlModel:
    """Fit a model on the URLs whose ``blocked`` label is not null.

    Suffix statistics use all of these URLs; the trees train on at most ``sample_size`` per class.
    """
    urls = parse_urls(
        labelled, url, column(blocked).cast("int").alias("label")
    ).dropna()
    total, prior = urls.agg(F.count("*"), zeroifnull(avg("label"))).first()
    if prior in (0, 1):
        return UrlModel(prior)

    def out_of_fold_stats(fold: int) -> Column:
        count = count_if(col("fold") != fold)
        blocked_count = count_if((col("fold") != fold) & (col("label") == 1))
        return array(
            prior + (blocked_count - prior * count) / (count + _PRIOR_URLS),
            count / total,
        )

    stats_by_fold = array(*map(out_of_fold_stats, range(_NUM_FOLDS))).alias(
        "statistics"
    )
    with_fold = urls.withColumn("fold", _fold_id())
    statistics = [
        LookupTable(with_fold.groupBy(suffix).agg(stats_by_fold), ["suffix"])
        for suffix in _suffixes()
    ]
    with scratch_scope(urls.sparkSession):
        train_df = materialize(
            _with_features(sample_per_label(urls, sample_size), statistics, prior)
        )
        classifier = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=0)
        return UrlModel(
            prior, statistics, classifier.setCheckpointInterval(-1).fit(train_df)
        )


def lexical_features() -> dict[str, Column]:
    """Return the feature expressions for ``parse_urls`` output, excluding suffix statistics."""

    def count_matches(col_name: str, pattern: str) -> Column:
        return regexp_count(col_name, lit(pattern))

    def digit_ratio(col_name: str) -> Column:
        return count_matches(col_name, "[0-9]") / greatest(length(col_name), lit(1))

    query = regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    return {
        "length": length("url"),
        "host_length": length("host"),
        "path_length": length("path"),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "host_hyphens": count_matches("host", "-"),
        "digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "entropy": let(col("url"), _entropy),
        "host_entropy": let(col("host"), _entropy),
        "parameters": regexp_count(query, lit("[^&;]+")),
        "escapes": count_matches("url", "%[0-9A-Fa-f]{2}"),
    }


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of ``text`` in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        prob = 1 - length(replace(text, character)) / length(text)
        return acc - prob * log2(prob)

    characters = array_remove(array_distinct(split(text, "")), "")
    return aggregate(characters, lit(0.0), add_entropy_term)


def _suffixes() -> list[Column]:
    """Return expressions for the top-level domain, second-level domain and file extension."""
    domains = [substring_index("host", ".", -level) for level in (1, 2)]
    extension = lower(regexp_extract("path", r"\.([^./]{1,8})$", 1))
    return [suffix.alias("suffix") for suffix in (*domains, extension)]


def _fold_id() -> Column:
    return pmod(F.hash("url"), lit(_NUM_FOLDS))


def _with_features(
    urls: DataFrame, statistics: Sequence[LookupTable], prior: float
) -> DataFrame:
    df = urls.withColumn("features", array(*lexical_features().values()))
    suffix_features = coalesce(col("statistics")[_fold_id()], lit([prior, 0.0]))
    for suffix, lookup in zip(_suffixes(), statistics, strict=True):
        df = (
            lookup.join(df.select("*", suffix), "left")
            .withColumn("features", concat("features", suffix_features))
            .drop("suffix", "statistics")
        )
    return df.withColumn("features", array_to_vector("features"))
