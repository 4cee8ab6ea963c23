"""Incremental updates to records and stored geocode results."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, isnull, lit

from polypin.concurrency import run_concurrently
from polypin.operators.containment import PolygonIndex
from polypin.operators.geocoding import distinct_points
from polypin.operators.joins import lookup_join
from polypin.operators.numbering import first_per_group
from polypin.operators.sizing import checkpoint_with_stats
from polypin.plans import inputs
from polypin.registry import job
from polypin.sources.layers import layer_from_wkt
from polypin.sources.stored import DerivedTable, KeyedTable
from polypin.sources.tables import read_table
from polypin.workspace import output_folder, stage

RECORD_KEY = ["occurrence_id"]
VERSION_COLUMNS = ("occurrence_id", "lastinterpreted", "update_id", "is_deleted")

# Order by change time, then update ID. Snapshot rows have a null update_id, which sorts first.
_RECENCY = "struct(lastinterpreted, update_id)"


def snapshot_to_messages(snapshot: DataFrame) -> DataFrame:
    """Convert snapshot records to the change feed's message schema."""
    return snapshot.selectExpr("*", "bigint(NULL) AS update_id", "false AS is_deleted")


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each record."""
    return first_per_group(
        messages, RECORD_KEY, [desc("lastinterpreted"), desc("update_id")]
    )


def filter_newer_messages(
    messages: DataFrame, versions: DataFrame, *extra_cols: str
) -> DataFrame:
    """Keep messages that are newer than their record's current version, or are for a new record.

    ``messages`` should be deduplicated with ``get_latest_messages``. The result also includes
    ``extra_cols`` from the superseded version.
    """
    current_versions = versions.selectExpr(
        *RECORD_KEY, *extra_cols, f"{_RECENCY} AS _known"
    )
    return (
        messages.join(current_versions, RECORD_KEY, "left")
        .where(f"_known IS NULL OR {_RECENCY} > _known")
        .select(*messages.columns, *extra_cols)
    )


class ChangeSet(NamedTuple):
    """The change feed's effect on the records, as ``occurrence_id, lat, lon`` rows."""

    untouched: DataFrame
    before: DataFrame
    after: DataFrame


def build_change_set(spark: SparkSession, database: str) -> ChangeSet:
    """Return records with no messages, and the rest before and after applying the full change feed.

    The untouched records are not shuffled as long as the feed's IDs can be broadcast.
    """
    snapshot = snapshot_to_messages(read_table(spark, database, "occurrences"))
    snapshot = inputs.located(snapshot, *VERSION_COLUMNS)
    feed = inputs.located(
        read_table(spark, database, "occurrence_updates"), *VERSION_COLUMNS
    )
    feed_keys = checkpoint_with_stats(feed.select(*RECORD_KEY).distinct()).hinted
    before = snapshot.join(feed_keys, RECORD_KEY, "left_semi")
    after = get_latest_messages(before.union(feed)).where("NOT is_deleted")
    untouched = snapshot.join(feed_keys, RECORD_KEY, "left_anti")
    columns = (*RECORD_KEY, "lat", "lon")
    return ChangeSet(
        untouched.select(*columns), before.select(*columns), after.select(*columns)
    )


@job
def merge_occurrence_updates(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Upsert the change feed into a stored copy of the occurrences, created on the first run.

    Each merge writes only the changed records, as a new table version. Deleted records are kept as
    tombstones, so that an older, late-arriving message cannot restore them.
    """
    snapshot = snapshot_to_messages(inputs.read_full_records(spark, database))
    path = output_folder(spark, output, "occurrences")
    table = KeyedTable(spark, path, snapshot.schema, RECORD_KEY)
    feed = read_table(spark, database, "occurrence_updates", all_columns=True)
    _, latest = run_concurrently(
        spark,
        lambda: table.create(snapshot),
        lambda: checkpoint_with_stats(get_latest_messages(feed)),
    )
    table.merge(
        table.next_version(), filter_newer_messages(latest.frame, table.lookup(latest))
    )
    active_records = table.read().where("NOT is_deleted")
    return active_records.select(
        "occurrence_id",
        "datasetkey",
        "specieskey",
        "countrycode",
        "decimallatitude",
        "decimallongitude",
        "lastinterpreted",
        "update_id",
    )


@job
def refresh_geocode_new_points(
    spark: SparkSession, database: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored pairs of protected areas and coordinates from the change feed.

    The first run stores the snapshot's pairs. After that, only new coordinates are geocoded.
    Returns all pairs with their ``change``: 'kept', 'added' or 'removed'.
    """
    path = output_folder(spark, output, "geocoded-points")
    table = DerivedTable(spark, path, "lat double, lon double", "area_id bigint")

    def store_snapshot() -> PolygonIndex:
        area_index = PolygonIndex(inputs.protected_layer(spark, database))
        table.create(inputs.points(spark, database), area_index.pairs)
        return area_index

    def stage_current_points() -> DataFrame:
        change_set = build_change_set(spark, database)
        return stage(distinct_points(change_set.untouched.union(change_set.after)))

    area_index, current_points = run_concurrently(
        spark, store_snapshot, stage_current_points
    )
    changes = table.refresh(current_points, area_index.pairs)
    return (
        table.read()
        .join(changes, table.columns, "left_anti")
        .withColumn("change", lit("kept"))
        .unionByName(changes)
        .select("area_id", "lat", "lon", "change")
    )


def is_listed_on(day: str) -> Column:
    """Return whether a protected area is listed as of ``day``."""
    as_of_date = lit(day).cast("date")
    was_listed = isnull("listed_on") | (col("listed_on") <= as_of_date)
    return was_listed & (isnull("delisted_on") | (col("delisted_on") > as_of_date))


@job
def refresh_geocode_layer_edition(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    old_day: str = "2015-01-01",
    new_day: str = "2024-01-01",
) -> DataFrame:
    """Update the stored area-record pairs to the layer edition as of ``new_day``.

    The first run stores the old edition's pairs. After that, only added areas are geocoded. Returns
    the records whose areas changed, with the number of areas gained and lost.
    """
    path = output_folder(spark, output, "geocoded-edition")
    table = DerivedTable(spark, path, "area_id bigint", "occurrence_id bigint")
    areas = inputs.protected_areas(spark, database)
    records = inputs.records(spark, database, *RECORD_KEY)

    def geocode_areas(area_ids: DataFrame) -> DataFrame:
        selected = lookup_join(
            areas.select("area_id", "wkt"), area_ids, ["area_id"], "left_semi"
        )
        return PolygonIndex(layer_from_wkt(selected)).pairs(records)

    table.create(areas.where(is_listed_on(old_day)).select("area_id"), geocode_areas)
    changes = table.refresh(
        areas.where(is_listed_on(new_day)).select("area_id"), geocode_areas
    )
    affected_records = checkpoint_with_stats(
        changes.groupBy(*RECORD_KEY).agg(
            expr("count_if(change = 'added') AS gained"),
            expr("count_if(change = 'removed') AS lost"),
        )
    )
    counts_after = (
        table.read()
        .join(affected_records.hinted, RECORD_KEY, "left_semi")
        .groupBy(*RECORD_KEY)
        .count()
    )
    area_counts = affected_records.frame.join(counts_after, RECORD_KEY, "left").fillna(
        0
    )
    return area_counts.selectExpr(
        *RECORD_KEY,
        "count - gained + lost AS areas_before",
        "count AS areas_after",
        "gained",
        "lost",
    )


@job
def compare_geocode_runs(
    spark: SparkSession, database: str, other: str | None = None, resolution: int = 5
) -> DataFrame:
    """Compare two databases, counting the records that entered, left or moved within each cell.

    If ``other`` is omitted, compares ``database`` before and after applying its change feed.
    """

    def load_change_set() -> ChangeSet:
        if other is None:
            return build_change_set(spark, database)
        baseline = inputs.records(spark, database, *RECORD_KEY)
        return ChangeSet(
            baseline.limit(0), baseline, inputs.records(spark, other, *RECORD_KEY)
        )

    cell_index, change_set = run_concurrently(
        spark, lambda: inputs.grid_index(spark, database, resolution), load_change_set
    )
    before = change_set.before.withColumn("is_new", lit(False))
    record_diffs = (
        cell_index.pairs(before.union(change_set.after.withColumn("is_new", lit(True))))
        .groupBy("cell_id", *RECORD_KEY)
        .agg(
            expr("any(NOT is_new) AS in_first"),
            expr("any(is_new) AS in_second"),
            expr("min(lat) != max(lat) OR min(lon) != max(lon) AS moved"),
        )
    )
    return (
        cell_index.pairs(change_set.untouched)
        .selectExpr(
            "cell_id", "true AS in_first", "true AS in_second", "false AS moved"
        )
        .unionByName(record_diffs.drop(*RECORD_KEY))
        .groupBy("cell_id")
        .agg(
            expr("count_if(in_first) AS records_before"),
            expr("count_if(in_second) AS records_after"),
            expr("count_if(in_second AND NOT in_first) AS entered"),
            expr("count_if(in_first AND NOT in_second) AS departed"),
            expr("count_if(moved) AS moved_within"),
        )
    )
