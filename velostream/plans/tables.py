"""Table maintenance jobs for the hourly flow table: registration, compaction and backfill."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostream.operators import snapshots as snap
from velostream.plans.stations import FLOW_DATABASE, FLOW_TABLE_DDL, flow_rows, write_flow_table
from velostream.session import configure, run_folder, unique_name
from velostream.sinks.tables import (create_external_table, register_partitions, replace_partitions,
                                     table_partitions, write_partitioned)


def station_flow_partition_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow rows written by path under ``ymd=/hh=`` folders become readable through the table.

    The table is created only if absent (a second call changes nothing) and every partition
    folder is registered; ``ymd`` and ``hh`` read back as the folder text ('05' stays '05').
    """
    location = run_folder(spark, "station_flow_partition_register") + "/table"
    write_partitioned(flow_rows(spark, tables_dir).select(*snap.FLOW_COLUMNS), location, ["ymd", "hh"])
    name = f"{FLOW_DATABASE}.{unique_name('flows')}"
    for _ in range(2):
        create_external_table(spark, name, FLOW_TABLE_DDL, location, ["ymd", "hh"])
    register_partitions(spark, name)
    return spark.table(name).select("stt_id", "crt_dttm", "rent_cnt", "return_cnt", "ymd", "hh")


def compact_partitions(spark: SparkSession, name: str, partition_cols: list[str], version_root: str) -> None:
    """Rewrite every partition of table ``name`` as one file, swapping each in atomically.

    The rows are read once, shuffled by the partition columns (one task per partition folder)
    and written to a new version folder; each partition is then re-pointed at its new folder in
    one catalog call, so readers never see a half-compacted partition.
    """
    replace_partitions(spark, name, spark.table(name), partition_cols, version_root, one_file=True)


def station_flow_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the hourly table as many small files, then compact it to one file per hour."""
    configure(spark)
    flows = flow_rows(spark, tables_dir).select(*snap.FLOW_COLUMNS)
    location = run_folder(spark, "station_flow_compaction") + "/table"
    # Writing from tasks split by station (as a stream's micro-batches would) leaves several
    # small files in most hour folders.
    flows.repartition(4, "stt_id").write.mode("append").partitionBy("ymd", "hh").parquet(location)
    name = f"{FLOW_DATABASE}.{unique_name('flows')}"
    create_external_table(spark, name, FLOW_TABLE_DDL, location, ["ymd", "hh"])
    register_partitions(spark, name)
    compact_partitions(spark, name, ["ymd", "hh"], location.rsplit("/", 1)[0] + "/compacted")
    return spark.table(name).select("stt_id", "rent_cnt", "return_cnt", "lst_prk_cnt", "crt_dttm", "ymd", "hh")


def backfill(spark: SparkSession, tables_dir: str, name: str, start: datetime.datetime,
             end: datetime.datetime, version_root: str) -> DataFrame:
    """Recompute flows for ``[start, end)`` and replace exactly those hours of table ``name``.

    Segments and previous levels come from the whole feed, so the first hour of the range still
    compares with earlier readings. Hours in the range without rows are dropped from the table;
    hours outside it are untouched. Running it twice gives the same table.
    """
    lo, hi = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    fresh = flow_rows(spark, tables_dir).filter((F.col("crt_dttm") >= lo) & (F.col("crt_dttm") < hi))
    # Hours are named in the session's time zone, which the Python process need not share.
    first, last = spark.range(1).select(*(F.date_format(
        t + F.expr("INTERVAL '59:59.999999' MINUTE TO SECOND"), "yyyyMMddHH") for t in (lo, hi))).first()
    in_range = [p for p in table_partitions(spark, name) if first <= p["ymd"] + p["hh"] < last]
    replace_partitions(spark, name, fresh.select(*snap.FLOW_COLUMNS), ["ymd", "hh"], version_root, clear=in_range)
    return spark.table(name).filter((F.col("crt_dttm") >= lo) & (F.col("crt_dttm") < hi))


def station_flow_backfill(spark: SparkSession, tables_dir: str, start: datetime.datetime | None = None,
                          end: datetime.datetime | None = None) -> DataFrame:
    """Write the hourly table, then backfill a range of hours twice (it must not duplicate).

    Without a range, the backfill covers the feed's first full day of hours, from the first
    snapshot's hour to 24 hours later.
    """
    configure(spark)
    name = write_flow_table(spark, flow_rows(spark, tables_dir), "station_flow_backfill")
    if start is None or end is None:
        first = spark.table(name).agg(F.date_trunc("hour", F.min("crt_dttm")).alias("t")).collect()[0].t
        start, end = first, first + datetime.timedelta(hours=24)
    root = run_folder(spark, "station_flow_backfill_versions")
    backfill(spark, tables_dir, name, start, end, root)
    return backfill(spark, tables_dir, name, start, end, root)
