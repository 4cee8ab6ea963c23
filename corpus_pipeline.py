"""From raw documents to packed training sequences.

The pipeline removes toxic documents, near duplicates, repeated passages and benchmark-contaminated
documents, in that order, then packs the rest. Each stage takes ``(spark, docs, sf_dir)``, where
``sf_dir`` is the database containing ``labels`` and ``benchmark``. Every stage except the last
preserves its input columns. Null text is treated as empty, and no stage drops a row because of a
null in any column. Long texts are not truncated, duplicate rows are removed during near
deduplication, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from polypin.llm.decontamination import find_contamination
from polypin.llm.packing import pack_documents
from polypin.llm.simhash import drop_near_duplicates
from polypin.llm.substring_dedup import remove_repeated_passages
from polypin.llm.tables import (
    limit_arrow_batch_size,
    read_corpus_table,
    build_toxicity_examples,
)
from polypin.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from polypin.session import submitted_session
from polypin.workspace import output_folder, save_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and keep documents scoring below 0.7."""
    model = train_toxicity_model(
        build_toxicity_examples(docs, read_corpus_table(spark, sf_dir, "labels"))
    )
    return (
        score_toxicity(_wrap_rows_in_struct(docs), model)
        .where(col("score") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash group, keeping the smallest id. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans seen in an earlier document, dropping documents that lose every word.

    ``n_chars`` is recomputed when the text changes.
    """
    limit_arrow_batch_size(spark)
    cleaned = remove_repeated_passages(_wrap_rows_in_struct(docs)).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    row = col("row").withField("text", col("kept"))
    if "n_chars" in docs.columns:
        length = F.length("kept").cast(docs.schema["n_chars"].dataType)
        changed = col("n_removed") > 0
        row = row.withField(
            "n_chars", when(changed, length).otherwise(col("row.n_chars"))
        )
    return cleaned.select(row.alias("row")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which less than 5% of the words overlap with the benchmark."""
    flagged = find_contamination(
        _wrap_rows_in_struct(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.where("NOT contaminated").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's token ids and position."""
    limit_arrow_batch_size(spark)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks.

    Each stage's result is saved under its name in ``output`` and read back by the next stage.
    """
    output_dir = output_folder(spark, output, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap each row in a struct so that result columns cannot overwrite its original columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "database", help="a catalog database, or a folder of Parquet tables"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    run(submitted_session("corpus pipeline"), arguments.database, arguments.output)
