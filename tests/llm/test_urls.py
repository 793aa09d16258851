"""Tests for URL filter rules and the boosted tree classifier. All URLs are synthetic."""

from math import log2
from random import Random

import pytest
from pyspark.sql.functions import length, lit

from eventlake.llm.queries import URL_RULES, url_verdicts
from eventlake.llm.url_filter import (
    SPAM_WORDS,
    filter_urls,
    fit_url_model,
    lexical_features,
    parse_urls,
)
from tests.compare import assert_same_rows, rows_of
from tests.rows import make_dataframe

PAGES_SCHEMA = "page_id long, url string, host string, verdict string"
RULES_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    rows = [(i % 7 or None, url, "extra", "extra") for i, url in enumerate(urls)]
    return make_dataframe(spark, PAGES_SCHEMA, rows)


def test_applies_longest_matching_rule_for_host_or_parent_domain(spark, either_size):
    expected = {
        "http://a.COM/": ("a.com", "/", "com/", "allow"),
        "http://com/x?y": ("com", "/x", "com/", "allow"),
        "x://m.Example.com/en/1#/z": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://É.net/fr/\n://b": ("É.net", "/fr/\n://b", "net/fr/", "block"),
        "http://a.com": ("a.com", "", None, None),
        "http://a.com?/": ("a.com", "", None, None),
        "http://a.com:80/": ("a.com:80", "/", None, None),
        "http://a.net/es": ("a.net", "/es", None, None),
        f"http://{'a.' * 20_000}org/": (f"{'a.' * 20_000}org", "/", None, None),
        **dict.fromkeys(["a.com/", "", None], ("", "", None, None)),
    }
    urls = pages(spark, [*expected] * 2)
    rules = make_dataframe(spark, RULES_SCHEMA, URL_RULES)
    results = filter_urls(
        urls, rules, fit_url_model(urls, blocked=length("url") > 15, trees=2)
    )
    rule_matches = results.selectExpr(
        "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(rule_matches, [*expected.values()] * 2)
    assert {verdict for (verdict,) in rows_of(results.select("verdict"))} == {
        "allow",
        "block",
    }


def test_extracts_lexical_features(spark):
    features = lexical_features()
    url = "http://a-1.aa/x/%20y.php?p=1&q#r&s"
    (values,) = rows_of(
        parse_urls(pages(spark, [url]), "url").select(*features.values())
    )
    actual = dict(zip(features, values))
    assert actual["length"] == 34
    assert actual["host_depth"] == actual["path_depth"] == actual["parameters"] == 2
    assert actual["digit_ratio"] == 4 / 34
    assert actual["host_entropy"] == pytest.approx(0.5 + log2(6) / 2)


def test_model_generalizes_to_unseen_spam_urls(spark):
    random = Random(1)

    def make_example():
        name = "".join(random.choices("abcdefgh", k=6))
        return random.choice(
            [
                (f"https://{name}.org/news/{name}.html", False),
                (f"https://www.{name}.com/{name}?page={random.randrange(9)}", False),
                (f"https://{name}.top/news/{name}.html", True),
                (f"https://{name}.org/news/{name}x.exe", True),
                (f"https://www.{name}.com/{random.getrandbits(64)}?a=1&b=2&c=3", True),
            ]
        )

    train_rows = [make_example() for _ in range(600)] + [
        (None, True),
        ("https://a.org/", None),
    ]
    model = fit_url_model(
        make_dataframe(spark, "url string, blocked boolean", train_rows),
        sample_size=200,
    )
    urls, blocked = zip(*(make_example() for _ in range(100)))
    held_out = make_dataframe(spark, "page_id long, url string", enumerate(urls))
    results = filter_urls(held_out, make_dataframe(spark, RULES_SCHEMA, []), model)
    assert_same_rows(
        results.selectExpr("page_id", "verdict = 'block'"), enumerate(blocked)
    )


@pytest.mark.parametrize(
    ("urls", "label", "verdicts"),
    [
        ([], True, []),
        (["x"], None, ["allow"]),
        (["://a.com/", None], True, ["allow", "block"]),
    ],
)
def test_empty_or_single_class_labels_yield_constant_prediction(
    spark, urls, label, verdicts
):
    urls = pages(spark, urls)
    rules = make_dataframe(spark, RULES_SCHEMA, [*URL_RULES, (None, "/", "block")])
    results = filter_urls(urls, rules, fit_url_model(urls, blocked=lit(label)))
    assert_same_rows(results.select("verdict"), zip(verdicts))


def test_blocks_only_spam_among_sample_pages_without_matching_rule(spark, data_root):
    results = (
        url_verdicts(spark, str(data_root / "sf0.1")).filter("rule IS NULL").collect()
    )
    outcomes = {
        (any(word in row.host for word in SPAM_WORDS), row.verdict) for row in results
    }
    assert outcomes == {(True, "block"), (False, "allow")}
