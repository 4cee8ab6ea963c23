"""Tests for URL rules and the fallback boosted-tree classifier. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col

from polypin.llm.boosting import fit_boosted_trees
from polypin.llm.url_filter import Rule, classify_urls, train_url_model
from tests.llm.corpus import assert_rows
from tests.support.frames import frame, get_physical_plan

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        name = "".join(rng.choice("bcdlmnrst") + rng.choice("aeiou") for _ in range(4))
        yield rng.choice(
            [
                (f"https://{name}.example/news/{name}", False),
                (f"https://www.{name}.test/{rng.randrange(99)}?page=2", False),
                (f"https://{name}.invalid/news/{name}", True),
                (f"http://{rng.randrange(10**8)}.example/{name}", True),
                (f"https://www.{name}.test/a?b=1&c=2&d={name}&e=4", True),
            ]
        )


def test_boosted_trees_learn_feature_interaction(spark):
    points = [
        (x / 20, y / 20, 1.0, x > 12 and y < 8) for x in range(20) for y in range(20)
    ]
    train_df = frame(
        spark, "x double, y double, constant double, label boolean", points
    )
    model = fit_boosted_trees(train_df, trees=4, depth=2)
    assert train_df.where((model.probability() > 0.5) != col("label")).isEmpty()


def test_classifies_held_out_urls_without_python_udfs(spark):
    train_rows = [
        *generate_labelled_urls(0, 600),
        (None, False),
        ("https://a.test", None),
    ]
    model = train_url_model(frame(spark, LABELLED_URL_SCHEMA, train_rows), trees=4)
    classified_df = classify_urls(
        frame(spark, LABELLED_URL_SCHEMA, generate_labelled_urls(1, 300)), model
    )
    assert classified_df.where("blocked != (verdict = 'block')").count() <= 3
    assert not re.search("EvalPython|MapIn", get_physical_plan(classified_df))


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        Rule("block", "test"),
        Rule("allow", "Good.test", "/en/"),
        Rule("allow", "test"),
    ]
    expected = [
        (
            "http://A.GOOD.test/en/x?q#f",
            "a.good.test",
            "/en/x",
            "Good.test/en/",
            "allow",
        ),
        ("http://nogood.test/en/", "nogood.test", "/en/", "test/", "block"),
        ("http://good.test/EN/", "good.test", "/EN/", "test/", "block"),
        ("x://test/a://b\n/", "test", "/a://b\n/", "test/", "block"),
        ("http://a.test?x=/y", "a.test", "", None, "allow"),
        ("://É.contest/" + "x" * 9000, "É.contest", "/" + "x" * 9000, None, "allow"),
        *[(url, "", "", None, "allow") for url in ("a.test/", "", None, None)],
    ]
    urls_df = frame(spark, "url string", [row[:1] for row in expected])
    classified_df = classify_urls(
        urls_df, train_url_model(frame(spark, LABELLED_URL_SCHEMA, [])), rules
    )
    assert_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_rule_rejects_unknown_action():
    with pytest.raises(ValueError):
        Rule("ignore", "test")
