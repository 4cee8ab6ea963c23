"""Jobs that take ``(spark, database)`` and run a corpus operator over a full table.

Each job reports per-document results, replacing long outputs with digests so that two runs can be
compared cheaply.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, sha2

from polypin.llm.decontamination import find_contamination
from polypin.llm.frames import document_key, words_of
from polypin.llm.html_text import extract_text
from polypin.llm.lm_scoring import encode_corpus, score_corpus, train_language_model
from polypin.llm.packing import pack_documents
from polypin.llm.simhash import near_duplicate_groups
from polypin.llm.substring_dedup import remove_repeated_passages
from polypin.llm.suffix_dedup import remove_repeated_bytes
from polypin.llm.tables import (
    read_corpus_table,
    in_fold,
    read_multi_pass_table,
    read_repartitioned_table,
    build_toxicity_examples,
)
from polypin.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from polypin.llm.unigrams import compute_unigram_scores


def packing_manifest(spark: SparkSession, database: str) -> DataFrame:
    """Report each document chunk's position in 2,048-token sequences and its token id checksum."""
    packed_df = pack_documents(read_corpus_table(spark, database, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def repeated_bytes_report(spark: SparkSession, database: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once."""
    return remove_repeated_bytes(
        read_corpus_table(spark, database, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def contamination_report(spark: SparkSession, database: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and the items it matches."""
    documents = read_corpus_table(spark, database, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, database, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def simhash_groups(spark: SparkSession, database: str) -> DataFrame:
    """Report each document's SimHash of 3-word shingles and its near-duplicate group.

    Groups are connected components of fingerprints linked by a Hamming distance of at most two.
    """
    groups = near_duplicate_groups(
        read_repartitioned_table(spark, database, "documents")
    )
    return groups.withColumn(
        "fingerprint", expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def repeated_passages_report(spark: SparkSession, database: str) -> DataFrame:
    """Summarize each document after removing 50-word passages found in an earlier document."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, database, "documents")
    )
    digest = sha2(array_join(words_of(col("kept")), " "), 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def page_texts(spark: SparkSession, database: str) -> DataFrame:
    """Extract the title and all visible text of each page."""
    return extract_text(read_repartitioned_table(spark, database, "pages")).select(
        "page_id", "title", "text"
    )


def toxicity_report(spark: SparkSession, database: str) -> DataFrame:
    """Report each document's toxicity score and spans, holding out a third of labels for tests."""
    documents = read_corpus_table(spark, database, "documents")
    held_out = in_fold(1, 3)
    labels = read_corpus_table(spark, database, "labels").where(~held_out)
    model = train_toxicity_model(build_toxicity_examples(documents, labels))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = score_toxicity(documents, model)
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "toxic_spans"
    )


def language_model_report(spark: SparkSession, database: str) -> DataFrame:
    """Report each document's log10 probability under the attention model and a unigram baseline.

    One seventh of the documents is held out, and both models are trained on the rest.
    """
    documents = read_multi_pass_table(spark, database, "documents")
    held_out = in_fold(2, 7)
    baseline_df = compute_unigram_scores(documents, documents.where(~held_out))
    corpus = encode_corpus(documents)
    scored_df = score_corpus(corpus, train_language_model(corpus.where(~held_out)))
    return scored_df.join(baseline_df.hint("merge"), list(document_key())).select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "n_subwords"),
    )
