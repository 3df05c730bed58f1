"""Test rule-based URL filtering and the model fallback for unmatched URLs. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from pawledger.llm.queries import URL_RULES, classify_urls
from pawledger.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls, train_url_model
from pawledger.sources.tables import literal_table
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    words,
)

CASES = [
    (
        "https://A.Example.NET/en/Page?q=/de/#top",
        "a.example.net",
        "/en/Page",
        "example.net/en/",
        ALLOW,
    ),
    ("https://example.net/en", "example.net", "/en", "net/", BLOCK),
    ("https://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("ftp://net/", "net", "/", "net/", BLOCK),
    ("http://example.net?x=/y", "example.net", "", None, ALLOW),
    ("http://example.net:80/x", "example.net:80", "/x", None, ALLOW),
    ("http://internet/x", "internet", "/x", None, ALLOW),
    ("http://m.example.com/de/1", "m.example.com", "/de/1", "example.com/de/", BLOCK),
    ("http://ÉCOLE.org/fr/a\nb://c", "École.org", "/fr/a\nb://c", "org/fr/", ALLOW),
    ("a/b?c://Host#/d", "host", "", None, ALLOW),
    ("example.net/x", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def make_url_df(spark, urls):
    return literal_table(spark, list(enumerate(urls)), "page_id long, url string")


def make_labelled_url_df(spark, rows):
    return literal_table(spark, rows, "url string, blocked boolean")


def generate_labelled_urls(rng, count):
    """Yield (url, blocked) pairs. Spam keywords are blocked only in the host, and downloads only in the path."""
    for _ in range(count):
        site, page = words(rng, 2)
        spam_keyword = rng.choice(["casino", "pills", "jackpot"])
        yield rng.choice(
            [
                (f"https://{site}-{spam_keyword}.example/{page}", True),
                (f"https://{site}.example/crack/{page}.exe", True),
                (f"https://{site}.example/news/{spam_keyword}-{page}", False),
                (f"https://{site}.example/{page}", False),
            ]
        )


def test_longest_matching_rule_takes_precedence(spark):
    pages_df = with_conflicting_columns(
        make_url_df(spark, [case[0] for case in CASES])
    ).withColumnRenamed("page_id", "n")
    classified_df = judge_urls(
        pages_df.withColumn("Host", pages_df.n), None, URL_RULES
    ).orderBy("n")
    assert (
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
        == CASES
    )
    assert_conflicting_columns_preserved(classified_df.first())


def test_block_rule_wins_ties_and_invalid_verdict_is_rejected(spark):
    rules = [UrlRule(ALLOW, "example"), UrlRule(BLOCK, "example")]
    assert (
        judge_urls(make_url_df(spark, ["http://a.example/"]), None, rules)
        .first()
        .verdict
        == BLOCK
    )
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "example")


def test_model_classifies_unseen_urls(spark):
    # After a session has used an Observation, objects that reference the session can no longer be serialised.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    rng = random.Random(1)
    train_df = make_labelled_url_df(
        spark,
        [
            *generate_labelled_urls(rng, 400),
            (None, False),
            ("https://unlabelled.example/", None),
        ],
    )
    held_out = [
        *generate_labelled_urls(rng, 300),
        ("https://big-casino.org/fr/", False),
        ("https://a.example/" + "b" * 100_000, False),
    ]
    predictions = (
        classify_urls(
            make_url_df(spark, [url for url, _ in held_out] + [None]), train_df
        )
        .orderBy("page_id")
        .collect()
    )
    is_correct = [
        (row.verdict == BLOCK) == blocked
        for row, (_, blocked) in zip(predictions, held_out)
    ]
    assert sum(is_correct) >= 0.98 * len(held_out) and all(is_correct[-2:])
    assert 0 < predictions[-1].block_score < 1


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], ALLOW), ([False], ALLOW), ([True], BLOCK)]
)
def test_training_handles_insufficient_labels(spark, labels, verdict):
    model = train_url_model(
        make_labelled_url_df(spark, [("http://a/", blocked) for blocked in labels])
    )
    assert (
        judge_urls(make_url_df(spark, ["http://b/"]), model).first().verdict == verdict
    )
    assert judge_urls(make_url_df(spark, []), model).collect() == []
