"""Parsing of stored JSON responses from a gazetteer (place-name lookup) service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    md5,
    posexplode_outer,
    when,
)

from polypin.functions.columns import with_column_no_pushdown
from polypin.functions.coordinates import parse_number

# The service sends numeric fields as either numbers or strings, so all are read as strings. Each
# feature is parsed separately, so a malformed one becomes null without affecting the others.
RESPONSE_SCHEMA = "struct<resultSet: struct<features: array<string>>>"
FEATURE_SCHEMA = """struct<
    geometry: struct<coordinates: array<string>>,
    properties: struct<parsePattern: string, uncertaintyRadiusMeters: string>
>"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STATUS_SQL = """
    CASE WHEN nth IS NOT NULL THEN 'found'
         WHEN readable THEN 'empty'
         ELSE 'unreadable' END"""


def flatten_features(responses: DataFrame) -> DataFrame:
    """Explode each response's ``body`` into one row per feature, with a 1-based ``feature_no``.

    Feature rows have ``status`` 'found'. A response without features produces one row with
    ``feature_no`` 0 and status 'empty', or 'unreadable' if it isn't a JSON object.
    """
    features = from_json("body", RESPONSE_SCHEMA)["resultSet"]["features"]
    exploded_df = (
        with_column_no_pushdown(responses, "readable", _is_json_object(col("body")))
        .select(
            "response_id", "readable", posexplode_outer(when(col("readable"), features))
        )
        .withColumnRenamed("pos", "nth")
    )
    coordinates = col("feature.geometry.coordinates")
    return with_column_no_pushdown(
        exploded_df, "feature", from_json("col", FEATURE_SCHEMA)
    ).select(
        "response_id",
        expr("coalesce(nth + 1, 0) AS feature_no"),
        expr(_STATUS_SQL).alias("status"),
        col("feature.properties.parsePattern").alias("parse_pattern"),
        col("feature.properties.uncertaintyRadiusMeters").alias("radius"),
        parse_number(get(coordinates, 0)).alias("lon"),
        parse_number(get(coordinates, 1)).alias("lat"),
    )


def _is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON object, with no trailing content.

    The parser stops after the first value, so the text is wrapped in an array with its own digest
    as a sentinel. The text cannot contain its digest, so the sentinel is the second element only if
    the text is exactly one value.
    """
    digest = md5(text)
    json_array = concat(lit("["), text, lit(', "'), digest, lit('"]'))
    values = from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS)
    return text.rlike(r"\A\s*\{") & (get(values, 1) == digest)
