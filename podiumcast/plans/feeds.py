"""Reports computed directly from the raw feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from podiumcast.execution import materialize
from podiumcast.operators import laps as lap_ops
from podiumcast.operators import telemetry as telemetry_ops
from podiumcast.operators.calendar import (
    completed_events,
    distinct_races,
    is_recent,
    race_coverage,
)
from podiumcast.operators.form import fill_cold_start, form_before_race
from podiumcast.operators.profiling import approx_quantiles
from podiumcast.operators.qualifying import identities
from podiumcast.operators.relational import skew_aware_join, aggregate_by
from podiumcast.operators.results import latest_delivery
from podiumcast.schemas import ENTRY_KEYS, RACE_KEYS
from podiumcast.settings import AS_OF
from podiumcast.sources.feeds import read_schedule
from podiumcast.sources.tables import read_table


def lap_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each lap's four durations to seconds and count those that fail to parse."""
    parse_failures_expr = " + ".join(
        f"int({raw_col} IS NOT NULL AND {seconds_col} IS NULL)"
        for seconds_col, raw_col in lap_ops.DURATIONS.items()
    )
    return lap_ops.with_seconds(read_table(spark, data_dir, "quali_laps")).selectExpr(
        *ENTRY_KEYS,
        "lap_number",
        *lap_ops.DURATIONS,
        f"{parse_failures_expr} AS unreadable",
    )


def quick_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return laps strictly under 107% of their session's fastest time, along with that time."""
    quick_laps_df = lap_ops.quick_laps(read_table(spark, data_dir, "quali_laps"))
    return quick_laps_df.selectExpr(
        *ENTRY_KEYS,
        "lap_number",
        "lap_micros / 1e6 AS lap_s",
        "fastest_micros / 1e6 AS fastest_s",
    )


def qualifying_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's best lap time, best sector times and quick lap count."""
    return lap_ops.best_times(
        lap_ops.quick_laps(read_table(spark, data_dir, "quali_laps"))
    )


def top_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-track interval and the top speed within it for each entry with a quick lap."""
    laps = lap_ops.timed_laps(read_table(spark, data_dir, "quali_laps"))
    entries = lap_ops.with_pace(
        materialize(lap_ops.lap_spans(laps, lap_micros="min(lap_micros)"))
    )
    spans = entries.filter("is_quick").select(*ENTRY_KEYS, "span_start", "span_end")
    samples = telemetry_ops.samples_on_track(
        read_table(spark, data_dir, "car_telemetry"), spans
    )
    return spans.join(
        telemetry_ops.top_speeds(samples), list(ENTRY_KEYS), "left"
    ).fillna(0, ["samples"])


def driver_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the entry lists. An ``identities`` count above 1 indicates conflicting records."""
    deduplicated = identities(read_table(spark, data_dir, "quali_results"))
    return skew_aware_join(
        deduplicated,
        aggregate_by(deduplicated, ENTRY_KEYS, identities="count(*)"),
        ENTRY_KEYS,
        "inner",
    )


def _compute_coverage(
    spark: SparkSession, data_dir: str, as_of: date, **tables: str
) -> DataFrame:
    races = distinct_races(completed_events(read_schedule(spark, data_dir), as_of))
    recent_tables = {
        count_col: read_table(spark, data_dir, table, optional=True).filter(
            is_recent(as_of)
        )
        for count_col, table in tables.items()
    }
    return race_coverage(races, recent_tables)


def feed_coverage(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count the rows in each feed and store table for every completed race."""
    coverage = _compute_coverage(
        spark,
        data_dir,
        as_of,
        lap_rows="quali_laps",
        sample_rows="car_telemetry",
        quali_result_rows="quali_results",
        race_result_rows="race_results",
        feature_rows="stored_features",
        label_rows="stored_labels",
    )
    return coverage.drop("event_name", "event_date").selectExpr(
        "*", "lap_rows > 0 AND quali_result_rows > 0 AS usable_qualifying"
    )


def pending_races(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return completed races whose features or labels are missing from the store."""
    coverage = _compute_coverage(
        spark, data_dir, as_of, features="stored_features", labels="stored_labels"
    )
    return coverage.selectExpr(
        *RACE_KEYS,
        "event_name",
        "event_date",
        "features = 0 AS needs_features",
        "labels = 0 AS needs_labels",
    ).filter("needs_features OR needs_labels")


def telemetry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each car's longest gap and its duplicate, missing, out-of-range, late and out-of-interval samples."""
    spans = lap_ops.lap_spans(read_table(spark, data_dir, "quali_laps"))
    return telemetry_ops.telemetry_quality(
        read_table(spark, data_dir, "car_telemetry"), spans
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed quantiles per session. A maximum far above the 99th percentile indicates a sensor spike."""
    quantiles = approx_quantiles(
        read_table(spark, data_dir, "car_telemetry"), RACE_KEYS, "speed", [50, 95, 99]
    )
    return quantiles.withColumnsRenamed(
        {"value_count": "samples", "max_value": "max_speed_kmh"}
    )


def form_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's qualifying pace and season form before each race, without reading the store."""
    pace = qualifying_bests(spark, data_dir).select(*ENTRY_KEYS, "q_best_lap_s")
    results = latest_delivery(read_table(spark, data_dir, "race_results"))
    results_with_pace = skew_aware_join(results, pace, ENTRY_KEYS, "inner")
    return fill_cold_start(form_before_race(results_with_pace, keep=["q_best_lap_s"]))
