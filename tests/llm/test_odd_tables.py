"""Tests for all operators on empty tables and on columns that collide with internal names."""

import pytest
from pyspark.sql.functions import create_map

from polypin.llm.decontamination import find_contamination
from polypin.llm.fingerprints import fingerprint_texts
from polypin.llm.html_text import extract_text
from polypin.llm.lm_scoring import encode_corpus, score_corpus, train_language_model
from polypin.llm.packing import pack_documents
from polypin.llm.simhash import drop_near_duplicates, near_duplicate_groups
from polypin.llm.substring_dedup import remove_repeated_passages
from polypin.llm.suffix_dedup import remove_repeated_bytes
from polypin.llm.toxicity import score_toxicity, train_toxicity_model
from polypin.llm.unigrams import compute_unigram_scores
from polypin.llm.url_filter import Rule, classify_urls, train_url_model
from tests.support.compare import rows
from tests.support.frames import frame

COLUMNS = "doc_id int, item_id int, text string, url string, html string, toxic int, blocked int"
ROWS = [
    (1, 1, "a b " * 120, "x://a.test/", "<p>a", 1, 1),
    (2, 2, "b a " * 120, "", "", 0, 0),
]
CONFLICTING_COLUMNS = """doc version _doc _version _found _result _features _suffix row score kept n_words Host
    removed fingerprint words term weight task ids hit_words title rule label copies a.b""".split()


def score_by_own_model(table):
    encoded = encode_corpus(table)
    return score_corpus(encoded, train_language_model(encoded, phases=1))


OPERATORS = {
    "packing": pack_documents,
    "urls": lambda table: classify_urls(
        table, train_url_model(table), [Rule("block", "test")]
    ),
    "bytes": remove_repeated_bytes,
    "benchmark": lambda table: find_contamination(table, table),
    "groups": near_duplicate_groups,
    "survivors": drop_near_duplicates,
    "passages": remove_repeated_passages,
    "fingerprints": fingerprint_texts,
    "html": extract_text,
    "toxicity": lambda table: score_toxicity(table, train_toxicity_model(table)),
    "unigrams": lambda table: compute_unigram_scores(table, table),
    "attention": score_by_own_model,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert rows(OPERATORS[name](frame(spark, COLUMNS, []))) == []


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_columns_do_not_affect_results(spark, name):
    input_df = frame(spark, COLUMNS, [*ROWS, (None,) * 7]).coalesce(1)
    expected_df = OPERATORS[name](input_df)
    result_df = OPERATORS[name](
        input_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, create_map()))
    )
    assert sorted(rows(result_df.select(expected_df.columns)), key=repr) == sorted(
        rows(expected_df), key=repr
    )
    if "html" in expected_df.columns:
        assert {name.lower() for name in CONFLICTING_COLUMNS} <= {
            name.lower() for name in result_df.columns
        }
