"""Jobs over the dock-increments message log (rentals and returns reported per station and day)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostream.operators import flow_reports as reports
from velostream.operators import increments as inc
from velostream.plans.stations import flow_rows
from velostream.session import configure
from velostream.sources.messages import read_messages, table_path


def increment_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return inc.parse(read_messages(spark, table_path(tables_dir, "dock_increments")))


def increments_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increment messages as typed rows with per-field validity."""
    return increment_records(spark, tables_dir).drop("raw_value")


def increments_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Increment records that cannot be added to running totals, with the reason."""
    return inc.rejects(increment_records(spark, tables_dir))


def increment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per (station, day) over the whole log, computed as one batch."""
    return inc.totals(increment_records(spark, tables_dir))


def increments_daily_top_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top five stations by reported rentals per day."""
    return inc.daily_top_stations(increment_totals(spark, tables_dir), 5)


def hub_station_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's share of its day's reported rentals and returns."""
    return inc.station_share(increment_totals(spark, tables_dir))


def station_flow_vs_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot-derived rentals and returns reconciled with reported increments per station and day."""
    daily = reports.daily_by_station(flow_rows(spark, tables_dir))
    return inc.reconcile(daily, increment_totals(spark, tables_dir))
