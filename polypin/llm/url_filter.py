"""URL-based page filtering using only built-in DataFrame functions.

Explicit allow/block rules take precedence. Boosted trees classify other URLs by lexical features.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from polypin.llm.boosting import BoostedTrees, fit_boosted_trees
from polypin.llm.frames import ascii_lower, unique_column_name, with_lookup
from polypin.workspace import checkpoint

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

# Pseudo-count for smoothing each suffix's block rate towards the global rate.
_PRIOR_URLS = 20


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(
                f"A rule can 'allow' or 'block', but not {self.verdict!r}."
            )


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, per-suffix training counts and the global block rate.

    ``suffixes`` holds the number of labelled ``urls`` and ``blocked`` URLs per host ``suffix``.
    """

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    Both host and path are empty if the URL is null or has no ``://``.
    """
    return ascii_lower(_extract(url, _HOST_AND_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract(url, _HOST_AND_PATH_PATTERN, 2)


def train_url_model(labelled: DataFrame, **boosting_params: float) -> UrlModel:
    """Train a model on all rows with a ``url`` and a ``blocked`` label, ignoring null labels.

    ``boosting_params`` is forwarded to ``fit_boosted_trees``.
    """
    examples = labelled.select("url", col("blocked").cast("boolean").alias("label"))
    examples = examples.where("label IS NOT NULL")
    by_suffix = examples.groupBy(_suffix(col("url")).alias("suffix"))
    suffix_counts = checkpoint(
        by_suffix.agg(count("*").alias("urls"), count_if("label").alias("blocked"))
    )
    block_rate = (
        suffix_counts.agg(try_divide(F.sum("blocked"), F.sum("urls"))).first()[0] or 0.0
    )
    featurized = _with_features(examples, suffix_counts, block_rate, "features")
    trees = fit_boosted_trees(
        featurized.select("features.*", "label"), **boosting_params
    )
    return UrlModel(trees, suffix_counts, block_rate)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` to rows with a ``url``.

    ``rule`` is the host and path of the longest matching rule, or null if none matches. Ties go to
    the first rule listed. If no rule matches, the verdict is 'block' when the model score exceeds
    ``threshold`` and 'allow' otherwise.

    Returns one row per input row, including duplicates, so empty input gives empty output. Null
    URLs are treated as empty strings, and long URLs are not truncated. Columns with the same names
    are overwritten.
    """
    features_col = unique_column_name(pages, "features")
    scored = _with_features(
        pages, model.suffixes, model.block_rate, features_col
    ).withColumns(
        {
            "host": url_host(col("url")),
            "path": url_path(col("url")),
            "block_score": model.trees.probability(features_col),
        }
    )
    null_rule = lit(None).cast("string")
    model_verdict = when(col("block_score") > threshold, "block").otherwise("allow")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return scored.drop(features_col).withColumns(
        {
            "rule": coalesce(
                *(
                    when(_matches_rule(rule), rule.host + rule.path)
                    for rule in sorted_rules
                ),
                null_rule,
            ),
            "verdict": coalesce(
                *(when(_matches_rule(rule), rule.verdict) for rule in sorted_rules),
                model_verdict,
            ),
        }
    )


def _matches_rule(rule: Rule) -> Column:
    domain = ascii_lower(lit(f".{rule.host}"))
    return concat(lit("."), "host").endswith(domain) & col("path").startswith(rule.path)


def _extract(text: Column, pattern: str, group: int = 1) -> Column:
    return regexp_extract(coalesce(text, lit("")), pattern, group)


def _suffix(url: Column) -> Column:
    """Extract the last label of the host, without the port."""
    return substring_index(substring_index(url_host(url), ".", -1), ":", 1)


def _with_features(
    pages: DataFrame, suffix_counts: DataFrame, block_rate: float, output_col: str
) -> DataFrame:
    """Add all features as a struct column named ``output_col``."""

    def build_features(suffix_stats: Column) -> Column:
        urls, blocked = (
            coalesce(suffix_stats[field], lit(0)) for field in ("urls", "blocked")
        )
        columns = _lexical_features(coalesce("url", lit(""))) | {
            "suffix_urls": urls,
            "suffix_block_rate": (blocked + _PRIOR_URLS * block_rate)
            / (urls + _PRIOR_URLS),
        }
        features = (
            column.cast("double").alias(name) for name, column in columns.items()
        )
        return struct(struct(*features).alias(output_col))

    return with_lookup(
        pages, {"suffix": _suffix(col("url"))}, suffix_counts, build_features
    )


def _lexical_features(url: Column) -> dict[str, Column]:
    host, path, query = url_host(url), url_path(url), _extract(url, r"^[^?#]*\?([^#]*)")
    return {
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "suffix_length": length(_suffix(url)),
        "host_depth": regexp_count(host, lit(r"[^.]+")),
        "path_depth": regexp_count(path, lit(r"[^/]+")),
        "parameters": regexp_count(query, lit(r"[^&]+")),
        "host_hyphens": regexp_count(host, lit("-")),
        "digit_ratio": _share(url, "[0-9]"),
        "host_digit_ratio": _share(host, "[0-9]"),
        "host_vowel_ratio": _share(host, "[aeiou]"),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
    }


def _share(text: Column, char_pattern: str) -> Column:
    return regexp_count(text, lit(char_pattern)) / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits."""

    def compute_entropy(value: Column) -> Column:
        def add_term(acc: Column, char: Column) -> Column:
            prob = 1 - try_divide(length(replace(value, char)), length(value))
            return acc - coalesce(prob * log2(prob), lit(0.0))

        return aggregate(array_distinct(split(value, "")), lit(0.0), add_term)

    # Bind the text to a lambda argument so it is evaluated once instead of once per character.
    return transform(array(text), compute_entropy)[0]
