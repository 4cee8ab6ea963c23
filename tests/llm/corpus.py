"""Small synthetic corpora and plain Python reference implementations of the corpus operators."""

import random
import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import xxhash

from polypin.statements import load_statement
from tests.support.compare import assert_same, rows
from tests.support.frames import frame
from tests.support.samples import sample_database

# Covers null, blank, non-ASCII and repetitive text, control characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "Two\x0bWORDS",
    "É é İ ß no break 漢字 😀 \x00 Ǐ a.b,c.",
    "a" * 700,
    "ab " * 300,
    "<|endoftext|> it's 12,5",
]


def table(name, *columns, database="sf0.001"):
    data = pq.read_table(
        f"{sample_database(database)}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*data.to_pydict().values()))


def make_documents_df(spark, documents, num_partitions=3):
    return frame(spark, "doc_id bigint, text string", documents).repartition(
        num_partitions
    )


def generate_words(rng, count, vocabulary=2000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_edge_case_corpus(seed=0, count=60, vocabulary=2000):
    """Generate (doc_id, text) rows covering deduplication edge cases.

    Includes exact and near duplicates, shared passages, EDGE_CASE_TEXTS, duplicate rows,
    and duplicate and null IDs.
    """
    rng = random.Random(seed)
    texts = [generate_words(rng, 150, vocabulary)]
    passage = generate_words(rng, 70, vocabulary)
    for _ in range(count):
        existing = rng.choice(texts)
        new = generate_words(rng, rng.randrange(200), vocabulary)
        words = list(rng.choice([existing, new]))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + 1] = rng.choice(
                [passage, passage[5:60], ["é"], [], words[:55]]
            )
        texts.append(words)
    joined = [
        rng.choice([" ", " ", "\n", " \t"]).join(words) for words in texts
    ] + EDGE_CASE_TEXTS
    documents = list(zip(rng.sample(range(-50, 5000), len(joined)), joined))
    unique_text = " ".join(generate_words(rng, 90, vocabulary))
    return [
        *documents,
        documents[3],
        (documents[4][0], joined[5]),
        (None, joined[6]),
        (None, unique_text),
    ]


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, size):
    return [tuple(items[i : i + size]) for i in range(len(items) - size + 1)]


def find_contiguous_spans(positions):
    """Return the maximal [start, stop) spans of consecutive positions."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    stops = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "stop": stop} for start, stop in zip(starts, stops)]


def covered_positions(starts, size):
    return {start + offset for start in starts for offset in range(size)}


def repeated_bytes(documents, size):
    """Return each document's byte positions covered by duplicate substrings of `size` bytes."""
    texts = [(text or "").encode() for _, text in documents]
    doc_ngrams = [
        [text[i : i + size] for i in range(len(text) - size + 1)] for text in texts
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    return [
        covered_positions(
            [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1], size
        )
        for ngrams in doc_ngrams
    ]


def repeated_words(documents, size):
    """Return each document's word positions covered by n-grams also found under a lower doc ID."""
    doc_ngrams = [
        sliding_windows(split_words(text), size) if doc_id is not None else []
        for doc_id, text in documents
    ]
    min_doc_id = {}
    for (doc_id, _), ngrams in zip(documents, doc_ngrams):
        for ngram in ngrams:
            min_doc_id[ngram] = min(min_doc_id.get(ngram, doc_id), doc_id)
    return [
        covered_positions(
            [i for i, ngram in enumerate(ngrams) if min_doc_id[ngram] < doc_id], size
        )
        for (doc_id, _), ngrams in zip(documents, doc_ngrams)
    ]


def simhash(text):
    words = split_words(ascii_lower(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_groups(fingerprints, max_distance):
    """Map each unsigned fingerprint to its connected component under a Hamming distance limit."""
    groups = []
    for value in set(fingerprints):
        linked = [
            g
            for g in groups
            if any((value ^ other).bit_count() <= max_distance for other in g)
        ]
        groups = [g for g in groups if g not in linked] + [
            frozenset({value}.union(*linked))
        ]
    return {value: group for group in groups for value in group}


def benchmark_hits(text, benchmark, size=13):
    """Return the text's word count, matched word positions and matching benchmark item IDs."""

    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in benchmark:
        if length := min(size, len(tokenize(item))):
            item_ngrams = set(sliding_windows(tokenize(item), length))
            ngrams = enumerate(sliding_windows(words, length))
            matched = covered_positions(
                [i for i, ngram in ngrams if ngram in item_ngrams], length
            )
            hit_positions |= matched
            item_ids |= {str(item_id)} if matched and item_id is not None else set()
    return len(words), sorted(hit_positions), sorted(item_ids)


def assert_rows(result, expected):
    """Assert that the rows match, ignoring row order. Supports nested values."""
    assert sorted(rows(result), key=repr) == sorted(map(tuple, expected), key=repr)


def assert_job_agrees_with_sql(spark, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_database()}/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(load_statement(job))
        result = job(spark, sample_database())
        assert result.columns == expected.columns
        assert_same(rows(result), expected.fetchall())
