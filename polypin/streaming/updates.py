"""Streaming jobs that consume the occurrence change feed.

Each job reads ``feed``, a stream with the schema of ``occurrence_updates``, or replays that table
if no feed is given. It processes all available data and returns its stored result. Rerunning with
the same ``output`` resumes from the last checkpoint and picks up new data. Results are independent
of batch size, arrival order and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, unix_micros, window

from polypin.concurrency import run_concurrently
from polypin.functions.coordinates import normalize_point_columns, usable
from polypin.operators.containment import PolygonIndex
from polypin.operators.labelling import Labeller
from polypin.operators.sizing import checkpoint_with_stats
from polypin.plans import inputs
from polypin.plans.layers import centroid_sites, site_index
from polypin.plans.updates import (
    RECORD_KEY,
    VERSION_COLUMNS,
    snapshot_to_messages,
    get_latest_messages,
    filter_newer_messages,
)
from polypin.registry import job
from polypin.sources import parts
from polypin.sources.stored import AppendTable, KeyedTable
from polypin.sources.tables import read_table
from polypin.streaming.feed import (
    process_available_batches,
    deduplicate_messages,
    get_update_feed,
)
from polypin.workspace import checkpoint, output_folder

LATE_AFTER_HOURS = 24

ALERT_WINDOW_DAYS = 7
ALERT_MIN_HITS = 3
ALERT_MIN_SHARE = 0.25


def _filter_located_messages(feed: DataFrame, *columns: str) -> DataFrame:
    """Return the non-delete messages that have valid coordinates."""
    return inputs.located(feed.where("NOT is_deleted"), "update_id", *columns).where(
        usable()
    )


@job
def stream_geocode_updates(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Geocode incoming records against the protected areas and append each match exactly once."""
    folder = output_folder(spark, output, "stream-matches")
    schema = "update_id bigint, area_id bigint, occurrence_id bigint, lastinterpreted timestamp"
    matches = AppendTable(spark, f"{folder}/matches", schema)
    area_index, updates = run_concurrently(
        spark,
        lambda: PolygonIndex(inputs.protected_layer(spark, database)),
        lambda: get_update_feed(spark, database, folder, feed),
    )
    messages = deduplicate_messages(
        _filter_located_messages(updates, "occurrence_id", "lastinterpreted")
    )
    process_available_batches(
        messages,
        lambda batch, version: matches.append(version, area_index.pairs(batch)),
        folder,
    )
    return matches.read()


@job
def stream_new_points(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Maintain a geocoding backlog of coordinates that are not in the snapshot.

    Each point has a message count (``messages``) and earliest publish time (``first_published``).
    """
    folder = output_folder(spark, output, "stream-new-points")
    point_key = ["lat", "lon"]
    known_points = KeyedTable(
        spark, f"{folder}/known", "lat double, lon double", point_key, parts.zone()
    )
    _, updates = run_concurrently(
        spark,
        lambda: known_points.create(inputs.points(spark, database)),
        lambda: get_update_feed(spark, database, folder, feed),
    )
    point_stats = (
        deduplicate_messages(_filter_located_messages(updates, "published_at"))
        .groupBy(*normalize_point_columns())
        .agg(
            count("*").alias("messages"), F.min("published_at").alias("first_published")
        )
    )
    new_points = KeyedTable(spark, f"{folder}/register", point_stats.schema, point_key)

    def upsert_new_points(batch: DataFrame, version: int) -> None:
        existing = known_points.lookup(checkpoint_with_stats(batch.select(*point_key)))
        new_points.merge(version, batch.join(existing, point_key, "left_anti"))

    process_available_batches(point_stats, upsert_new_points, folder)
    return new_points.read()


@job
def stream_hex_daily_counts(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    feed: DataFrame | None = None,
    resolution: int = 5,
) -> DataFrame:
    """Count on-time and late records per grid cell and UTC date of ``lastinterpreted``."""
    folder = output_folder(spark, output, "stream-daily-counts")
    cell_index, updates = run_concurrently(
        spark,
        lambda: inputs.grid_index(spark, database, resolution),
        lambda: get_update_feed(spark, database, folder, feed),
    )
    messages = deduplicate_messages(
        _filter_located_messages(updates, "lastinterpreted", "published_at")
    )
    day = expr(
        "date_from_unix_date(int(floor(unix_seconds(lastinterpreted) / 86400))) AS day"
    )
    delay_micros = unix_micros("published_at") - unix_micros("lastinterpreted")
    is_late = delay_micros > LATE_AFTER_HOURS * 3_600_000_000
    running_counts = (
        cell_index.pairs(messages)
        .groupBy("cell_id", day)
        .agg(count_if(~is_late).alias("on_time"), count_if(is_late).alias("late"))
    )
    counts = KeyedTable(
        spark, f"{folder}/counts", running_counts.schema, ["cell_id", "day"]
    )
    process_available_batches(
        running_counts, lambda batch, version: counts.merge(version, batch), folder
    )
    return counts.read()


@job
def stream_current_country_counts(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Incrementally maintain each record's countries and the per-country totals.

    ``net_change`` is a country's current record count minus its count in the snapshot.
    """
    folder = output_folder(spark, output, "stream-country-counts")
    state, updates = run_concurrently(
        spark,
        lambda: _CountryCountState(spark, database, folder),
        lambda: get_update_feed(spark, database, folder, feed),
    )
    process_available_batches(
        inputs.located(updates, *VERSION_COLUMNS), state.apply, folder
    )
    return state.totals.read()


class _CountryCountState:
    """Persisted geocoded ``records`` and per-country ``totals``, initialized from the snapshot.

    The snapshot is too large to bootstrap a state store, so the records are kept in a table.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self._countries = Labeller(
            inputs.admin_index(spark, database, "country"), "admin_id"
        )
        snapshot = snapshot_to_messages(read_table(spark, database, "occurrences"))
        geocoded = self._geocoded(inputs.located(snapshot, *VERSION_COLUMNS))
        id_partition = parts.id_range_partition("occurrence_id")
        self.records = KeyedTable(
            spark, f"{folder}/records", geocoded.schema, RECORD_KEY, id_partition
        )
        self.records.create(geocoded)

        countries = read_table(spark, database, "admin_areas").where(
            "admin_level = 'country'"
        )
        zero_totals = countries.selectExpr(
            "admin_id", "iso3", "0L AS occurrences", "0L AS net_change"
        )
        increments = self.records.read(before=1).selectExpr("countries", "1 AS step")
        self.totals = KeyedTable(
            spark, f"{folder}/totals", zero_totals.schema, ["admin_id"]
        )
        self.totals.create(
            self._moved(zero_totals, increments).withColumn("net_change", lit(0))
        )

    def apply(self, messages: DataFrame, version: int) -> None:
        """Upsert the messages that supersede the stored records and adjust the country totals."""
        latest = checkpoint_with_stats(get_latest_messages(messages))
        existing = self.records.lookup(latest, before=version)
        existing = existing.withColumnRenamed("countries", "former")
        upserts = checkpoint(
            self._geocoded(filter_newer_messages(latest.frame, existing, "former"))
        )
        increments = upserts.selectExpr("countries", "1 AS step")
        deltas = increments.union(
            upserts.selectExpr("former AS countries", "-1 AS step")
        )
        totals = self._moved(self.totals.read(before=version), deltas)
        run_concurrently(
            messages.sparkSession,
            lambda: self.records.merge(version, upserts),
            lambda: self.totals.replace(version, totals),
        )

    def _geocoded(self, messages: DataFrame) -> DataFrame:
        deletes_masked = messages.withColumn("lat", expr("if(is_deleted, NULL, lat)"))
        return self._countries.label(deletes_masked, "countries").drop("lat", "lon")

    @staticmethod
    def _moved(totals: DataFrame, deltas: DataFrame) -> DataFrame:
        """Return ``totals`` with each delta's ``step`` added to each of its ``countries``."""
        country_deltas = (
            deltas.selectExpr("explode(countries) AS admin_id", "step")
            .groupBy("admin_id")
            .agg(F.sum("step").alias("gain"))
        )
        return totals.join(country_deltas, "admin_id", "left").selectExpr(
            "admin_id",
            "iso3",
            "occurrences + coalesce(gain, 0) AS occurrences",
            "net_change + coalesce(gain, 0) AS net_change",
        )


@job
def stream_centroid_alerts(
    spark: SparkSession,
    database: str,
    output: str | None = None,
    feed: DataFrame | None = None,
) -> DataFrame:
    """Maintain alerts for windows in which many of a dataset's records fall on country centroids.

    Seven-day sliding windows start at every UTC midnight. A window raises an alert if it has at
    least three centroid hits and they make up at least 25% of its messages. The alert is deleted
    if later messages bring the share below that threshold.
    """
    folder = output_folder(spark, output, "stream-alerts")
    alert_key = ["datasetkey", "window_start"]
    buffer_index, updates = run_concurrently(
        spark,
        lambda: site_index(centroid_sites(spark, database)),
        lambda: get_update_feed(spark, database, folder, feed),
    )
    located = _filter_located_messages(updates, "datasetkey", "lastinterpreted")
    # Count each message once in the total and at most once as a hit, however many buffers cover it.
    hits = buffer_index.pairs(located).selectExpr(*located.columns, "true AS is_hit")
    window_counts = (
        deduplicate_messages(
            located.withColumn("is_hit", lit(False)).union(hits), "is_hit"
        )
        .groupBy(
            "datasetkey",
            window("lastinterpreted", f"{ALERT_WINDOW_DAYS} days", "1 day"),
        )
        .agg(expr("count_if(NOT is_hit) AS messages"), count_if("is_hit").alias("hits"))
        .selectExpr("datasetkey", "window.start AS window_start", "messages", "hits")
        .where(col("hits") >= ALERT_MIN_HITS)
    )
    alerts = KeyedTable(spark, f"{folder}/alerts", window_counts.schema, alert_key)
    meets_threshold = col("hits") >= ALERT_MIN_SHARE * col("messages")

    def merge_alerts(batch: DataFrame, version: int) -> None:
        alerts.merge(
            version, batch.where(meets_threshold), deletes=batch.where(~meets_threshold)
        )

    process_available_batches(window_counts, merge_alerts, folder)
    return alerts.read()
