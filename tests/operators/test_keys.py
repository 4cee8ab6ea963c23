"""Tests for replacing long keys with hashed surrogate keys."""

import pytest
from pyspark.sql import functions as F

from polypin.operators import keys
from tests.support.compare import assert_same, rows
from tests.support.frames import frame
from tests.support.world import COLLIDING_KEYS


def make_short_key_df(spark, texts):
    df = frame(spark, "text string, key string", [(text, text) for text in texts])
    return keys.with_short_key(df, "key")


@pytest.mark.parametrize(
    "texts, kind",
    [
        ([], "int"),
        ([None], "int"),
        (["a", "a", "A", "", None], "int"),
        ([*COLLIDING_KEYS, None], "bigint"),
    ],
)
def test_distinct_keys_get_unique_hashes(spark, texts, kind):
    result = make_short_key_df(spark, texts)
    assert dict(result.dtypes)["key"] == kind
    actual = rows(result)
    assert len(set(actual)) == len({key for _, key in actual}) == len(set(texts))
    assert [key is None for _, key in actual] == [text is None for text in texts]


def test_keeps_original_keys_when_all_hash_functions_collide(spark, monkeypatch):
    monkeypatch.setattr(keys, "HASHES", [F.hash])
    assert_same(
        rows(make_short_key_df(spark, COLLIDING_KEYS)),
        zip(COLLIDING_KEYS, COLLIDING_KEYS),
    )
