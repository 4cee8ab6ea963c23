"""Tests for each corpus pipeline stage, with expected results derived from that stage's input."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from polypin.workspace import stage
from tests.llm import corpus
from tests.support.compare import rows

CONFLICTING_COLUMNS = ("score", "row", "kept", "contaminated")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{corpus.sample_database()}/documents.parquet")


@pytest.fixture(scope="module")
def tables(spark, documents):
    """Return the input (with edge-case rows and conflicting columns) and each stage's output."""
    edge_cases_df = corpus.make_documents_df(
        spark, corpus.generate_edge_case_corpus(count=10)
    )
    edge_cases_df = edge_cases_df.withColumn("doc_id", col("doc_id") + 1000)
    input_df = documents.unionByName(edge_cases_df, allowMissingColumns=True)
    results = [input_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("own")))]
    for _, run_stage in corpus_pipeline.STAGES:
        results.append(stage(run_stage(spark, results[-1], corpus.sample_database())))
    return results


def collect_texts(df):
    return rows(df.select("doc_id", "text"))


def test_all_stages_except_last_preserve_columns(tables):
    for df in tables[:-1]:
        assert df.dtypes == tables[0].dtypes
        assert rows(df.select(*CONFLICTING_COLUMNS).distinct()) == [
            ("own",) * len(CONFLICTING_COLUMNS)
        ]


def test_drops_toxic_documents_and_keeps_clean_ones(tables):
    labels = dict(corpus.table("labels", "doc_id", "toxic"))
    retained_texts = dict(collect_texts(tables[1]))
    dropped_labels = [
        toxic for doc_id, toxic in labels.items() if doc_id not in retained_texts
    ]
    assert all(dropped_labels) and len(dropped_labels) > sum(labels.values()) / 2


def test_keeps_one_document_per_near_duplicate_group(tables):
    groups = corpus.hamming_groups(
        [corpus.simhash(text) for _, text in collect_texts(tables[1])], 2
    )
    retained_groups = [
        groups[corpus.simhash(text)] for _, text in collect_texts(tables[2])
    ]
    assert (
        len(retained_groups) == len(set(retained_groups)) == len(set(groups.values()))
    )


def test_removes_repeated_passages(tables):
    input_rows = collect_texts(tables[2])
    expected = []
    for (doc_id, text), removed_positions in zip(
        input_rows, corpus.repeated_words(input_rows, 50)
    ):
        kept_words = [
            word
            for pos, word in enumerate(corpus.split_words(text))
            if pos not in removed_positions
        ]
        expected += (
            [(doc_id, kept_words)] if kept_words or not removed_positions else []
        )
    actual = [
        (doc_id, corpus.split_words(text)) for doc_id, text in collect_texts(tables[3])
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert tables[3].where("n_chars != length(text)").isEmpty()


def test_drops_contaminated_documents(tables):
    benchmark = corpus.table("benchmark", "item_id", "text")

    def is_clean(row):
        count, hits, _ = corpus.benchmark_hits(row[1], benchmark)
        return not hits or 20 * len(hits) < count

    corpus.assert_rows(
        tables[4].select("doc_id", "text"), filter(is_clean, collect_texts(tables[3]))
    )
    assert tables[4].count() < tables[3].count()


def test_packs_all_remaining_documents(tables):
    first_chunks_df = tables[5].where("piece = 0")
    corpus.assert_rows(
        first_chunks_df.select("doc_id"), rows(tables[4].select("doc_id"))
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        df = spark.read.parquet(f"{corpus.sample_database()}/{name}.parquet")
        df.limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
