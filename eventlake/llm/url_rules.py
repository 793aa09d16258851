"""URL parsing and allow/block rules for hosts and paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    col,
    collect_list,
    concat,
    explode,
    length,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
)

from eventlake.llm.columns import ColumnOrName, lower_ascii, null_to_empty
from eventlake.operators.skew import LookupTable

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def host_of(url: ColumnOrName) -> Column:
    """Extract the lowercased host after the first ``://`` up to ``/``, ``?`` or ``#``, or empty."""
    return lower_ascii(regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def path_of(url: ColumnOrName) -> Column:
    """Extract the path after the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest ``rule`` matching each row's ``host`` and ``path``, and its ``verdict``.

    ``rules`` has the same two columns plus ``verdict``, and may have millions of rows. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. Between otherwise
    identical rules, ``block`` takes precedence. Both new columns are null if no rule matches. Rules
    containing nulls are ignored. All rules for a host and its parent domains are collected into a
    single array.
    """
    rules = rules.select(
        lower_ascii(col("host")).alias("domain"), "path", "verdict"
    ).dropna()
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    rule_name = concat("domain", "path")
    rule = struct(length(rule_name), rule_name.alias("rule"), "verdict", "path").alias(
        "candidate"
    )
    rules_by_domain = LookupTable(rules.select("domain", rule).distinct(), ["domain"])

    domains = array(
        *(substring_index("host", ".", -1 - level) for level in range(max_depth))
    )
    hosts = urls.select("host").distinct()
    rules_by_host = (
        rules_by_domain.join(
            hosts.withColumn("domain", explode(array_distinct(domains)))
        )
        .groupBy("host")
        .agg(collect_list("candidate").alias("candidates"))
    )
    longest_match = array_max(
        F.filter(
            "candidates", lambda candidate: col("path").startswith(candidate["path"])
        )
    )
    matched = (
        LookupTable(rules_by_host, ["host"])
        .join(urls, "left")
        .withColumn("longest", longest_match)
    )
    return matched.select(*urls.columns, "longest.rule", "longest.verdict")
