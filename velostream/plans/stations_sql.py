"""Reference SQL (DuckDB dialect) stating what the station-feed jobs return.

Each constant is a complete query over the message log registered as the view ``station_feed``.
They spell the rules out row by row with global windows, which is fine for checking results on
small tables; the Spark jobs compute the same answers with bucketed, distributed plans.
"""

# Decoded records: JSON objects only, integer fields only from integer text.
STATION_RECORDS = """
rec0 AS (
  SELECT topic, "partition", "offset", "timestamp", decode(key) AS raw_key, decode(value) AS raw_value
  FROM station_feed),
rec1 AS (
  SELECT *, CASE WHEN json_valid(raw_key) THEN raw_key END AS k1,
            CASE WHEN json_valid(raw_value) THEN raw_value END AS v1
  FROM rec0),
rec AS (
  SELECT topic, "partition", "offset", "timestamp", raw_key, raw_value,
    coalesce(json_type(k1) = 'OBJECT', false) AS key_ok,
    coalesce(json_type(v1) = 'OBJECT', false) AS value_ok,
    json_extract_string(k1, '$.STT_ID') AS stt_id,
    try_strptime(json_extract_string(k1, '$.CRT_DTTM'), '%Y-%m-%d %H:%M:%S') AS crt_dttm,
    json_extract_string(v1, '$.STT_NM') AS stt_nm,
    CASE WHEN regexp_full_match(json_extract_string(v1, '$.TOT_RACK_CNT'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(v1, '$.TOT_RACK_CNT') AS INTEGER) END AS tot_rack_cnt,
    CASE WHEN regexp_full_match(json_extract_string(v1, '$.TOT_PRK_CNT'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(v1, '$.TOT_PRK_CNT') AS INTEGER) END AS tot_prk_cnt,
    json_extract_string(v1, '$.STT_LTTD') AS stt_lttd,
    json_extract_string(v1, '$.STT_LGTD') AS stt_lgtd
  FROM rec1),
readings AS (
  SELECT stt_id, crt_dttm, stt_nm, tot_rack_cnt, tot_prk_cnt, stt_lttd, stt_lgtd, "timestamp" AS arrived
  FROM rec
  WHERE key_ok AND value_ok AND stt_id IS NOT NULL AND crt_dttm IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stt_id, crt_dttm
                             ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1),
times AS (
  SELECT DISTINCT crt_dttm AS ts FROM rec WHERE key_ok AND crt_dttm IS NOT NULL),
gaps AS (
  SELECT ts, CAST(epoch(ts) - epoch(lag(ts) OVER (ORDER BY ts)) AS BIGINT) AS gap_seconds FROM times),
segs AS (
  SELECT ts, gap_seconds,
         CAST(sum(CASE WHEN gap_seconds IS NULL OR gap_seconds > 600 THEN 1 ELSE 0 END)
              OVER (ORDER BY ts) - 1 AS BIGINT) AS seg_no
  FROM gaps),
obs AS (
  SELECT r.*, s.seg_no, s.gap_seconds,
         min(r.crt_dttm) OVER (PARTITION BY s.seg_no) AS seg_first_reading,
         (SELECT min(ts) FROM segs s2 WHERE s2.seg_no = s.seg_no) AS seg_start,
         last_value(r.tot_prk_cnt IGNORE NULLS) OVER (
           PARTITION BY s.seg_no, r.stt_id ORDER BY r.crt_dttm
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_prk_cnt
  FROM readings r JOIN segs s ON r.crt_dttm = s.ts)
"""


def _flow_select(prev: str) -> str:
    return f"""
flow AS (
  SELECT stt_id, stt_nm,
         CAST(coalesce(greatest({prev} - tot_prk_cnt, 0), 0) AS INTEGER) AS rent_cnt,
         CAST(coalesce(greatest(tot_prk_cnt - {prev}, 0), 0) AS INTEGER) AS return_cnt,
         tot_prk_cnt AS lst_prk_cnt, stt_lttd, stt_lgtd, crt_dttm,
         strftime(crt_dttm, '%Y%m%d') AS ymd, strftime(crt_dttm, '%H') AS hh
  FROM obs WHERE crt_dttm > seg_start)"""


_ZERO_FLOW = "WITH " + STATION_RECORDS.strip() + "," + _flow_select("prev_prk_cnt")
# The zero-baseline flow rows as a reusable WITH body ending in the ``flow`` relation.
ZERO_FLOW_WITH = _ZERO_FLOW
_CAPACITY_FLOW = "WITH " + STATION_RECORDS.strip() + "," + _flow_select("coalesce(prev_prk_cnt, tot_rack_cnt)")

STATION_READINGS_SQL = "WITH " + STATION_RECORDS.strip() + "\nSELECT * FROM readings"

STATION_REJECTS_SQL = "WITH " + STATION_RECORDS.strip() + """
SELECT topic, "partition", "offset", reason, raw_key, raw_value FROM (
  SELECT *, CASE
      WHEN NOT (key_ok AND value_ok) THEN 'bad_json'
      WHEN crt_dttm IS NULL THEN 'no_time'
      WHEN stt_id IS NULL THEN 'no_station'
      WHEN row_number() OVER (PARTITION BY stt_id, crt_dttm, (key_ok AND value_ok)
                              ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) > 1
        THEN 'duplicate' END AS reason
  FROM rec) WHERE reason IS NOT NULL"""

FEED_SNAPSHOT_TIMES_SQL = "WITH " + STATION_RECORDS.strip() + """
SELECT crt_dttm, count(*) AS n_records, count(DISTINCT stt_id) AS n_stations
FROM rec WHERE crt_dttm IS NOT NULL GROUP BY crt_dttm"""

FEED_OUTAGE_SEGMENTS_SQL = "WITH " + STATION_RECORDS.strip() + """
SELECT seg_no, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_times,
       (arg_min([gap_seconds], ts))[1] AS gap_before_seconds
FROM segs GROUP BY seg_no"""

STATION_PREVIOUS_LEVEL_SQL = "WITH " + STATION_RECORDS.strip() + """
SELECT stt_id, crt_dttm, tot_prk_cnt, prev_prk_cnt, seg_no, gap_seconds FROM obs"""

STATION_FLOW_SQL = _ZERO_FLOW + "\nSELECT * FROM flow"
STATION_FLOW_CAPACITY_SQL = _CAPACITY_FLOW + "\nSELECT * FROM flow"

STATION_LATEST_LEVEL_SQL = "WITH " + STATION_RECORDS.strip() + """
SELECT stt_id, arg_max(tot_prk_cnt, crt_dttm) AS lst_prk_cnt, max(crt_dttm) AS crt_dttm
FROM readings WHERE tot_prk_cnt IS NOT NULL GROUP BY stt_id"""

STATION_DIRECTORY_SQL = "WITH " + STATION_RECORDS.strip() + """
SELECT stt_id, arg_max(stt_nm, crt_dttm) AS stt_nm, arg_max(stt_lttd, crt_dttm) AS stt_lttd,
       arg_max(stt_lgtd, crt_dttm) AS stt_lgtd,
       (arg_max([tot_rack_cnt], crt_dttm))[1] AS tot_rack_cnt,
       min(crt_dttm) AS first_seen, max(crt_dttm) AS last_seen, count(*) AS n_readings
FROM readings GROUP BY stt_id"""

STATION_FLOW_STATE_SQL = "WITH " + STATION_RECORDS.strip() + """,
last_seg AS (SELECT max(seg_no) AS seg_no, max(ts) AS feed_last_ts FROM segs)
SELECT o.stt_id, arg_max(o.tot_prk_cnt, o.crt_dttm) AS lst_prk_cnt, max(o.crt_dttm) AS lst_dttm,
       any_value(l.feed_last_ts) AS feed_last_ts, any_value(o.seg_start) AS seg_start
FROM obs o JOIN last_seg l ON o.seg_no = l.seg_no
WHERE o.tot_prk_cnt IS NOT NULL GROUP BY o.stt_id"""

STATION_HOURLY_FLOW_SQL = _ZERO_FLOW + """
SELECT stt_id, ymd, hh, CAST(sum(rent_cnt) AS BIGINT) AS rent_cnt,
       CAST(sum(return_cnt) AS BIGINT) AS return_cnt, count(*) AS n_snapshots
FROM flow GROUP BY stt_id, ymd, hh"""

STATION_DAILY_TOP_RENTALS_SQL = _ZERO_FLOW + """
SELECT ymd, CAST(rank AS INTEGER) AS rank, stt_id, rent_cnt FROM (
  SELECT ymd, stt_id, rent_cnt, row_number() OVER (PARTITION BY ymd ORDER BY rent_cnt DESC, stt_id) AS rank
  FROM (SELECT ymd, stt_id, CAST(sum(rent_cnt) AS BIGINT) AS rent_cnt FROM flow GROUP BY ymd, stt_id))
WHERE rank <= 10"""

STATION_NET_IMBALANCE_SQL = _ZERO_FLOW + """
SELECT stt_id, ymd, rentals, returns, returns - rentals AS net,
       CASE WHEN returns - rentals < 0 THEN 'drain' WHEN returns - rentals > 0 THEN 'fill' ELSE 'even' END AS direction
FROM (SELECT stt_id, ymd, CAST(sum(rent_cnt) AS BIGINT) AS rentals, CAST(sum(return_cnt) AS BIGINT) AS returns
      FROM flow GROUP BY stt_id, ymd)"""

NETWORK_DAILY_FLOW_SQL = _ZERO_FLOW + """
SELECT ymd, CAST(sum(rent_cnt) AS BIGINT) AS rentals, CAST(sum(return_cnt) AS BIGINT) AS returns,
       count(DISTINCT stt_id) AS stations, count(DISTINCT crt_dttm) AS snapshots
FROM flow GROUP BY ymd"""

STATION_RENTALS_HOUR_OF_DAY_SQL = _ZERO_FLOW + """
SELECT hh, count(*) AS n_days, avg(r) AS avg_rentals, avg(t) AS avg_returns
FROM (SELECT ymd, hh, sum(rent_cnt) AS r, sum(return_cnt) AS t FROM flow GROUP BY ymd, hh)
GROUP BY hh"""

STATION_OCCUPANCY_HOURLY_SQL = "WITH " + STATION_RECORDS.strip() + """
SELECT stt_id, strftime(crt_dttm, '%Y%m%d') AS ymd, strftime(crt_dttm, '%H') AS hh,
       count(*) AS n_readings, avg(tot_prk_cnt) AS avg_level, avg(tot_prk_cnt / tot_rack_cnt) AS avg_fill
FROM readings WHERE tot_prk_cnt IS NOT NULL AND tot_rack_cnt > 0 GROUP BY ALL"""

STATION_CHANGE_FEED_ROWS_SQL = _CAPACITY_FLOW + """
SELECT stt_id, crt_dttm, rent_cnt, return_cnt, lst_prk_cnt, stt_lttd, stt_lgtd, ymd, hh
FROM flow WHERE rent_cnt > 0 OR return_cnt > 0"""

STATION_FEED_QUALITY_SQL = "WITH " + STATION_RECORDS.strip() + """,
reasons AS (
  SELECT *, CASE
      WHEN NOT (key_ok AND value_ok) THEN 'bad_json'
      WHEN crt_dttm IS NULL THEN 'no_time'
      WHEN stt_id IS NULL THEN 'no_station'
      WHEN row_number() OVER (PARTITION BY stt_id, crt_dttm, (key_ok AND value_ok)
                              ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) > 1
        THEN 'duplicate' END AS reason
  FROM rec)
SELECT date_trunc('hour', "timestamp") AS arrival_hour, count(*) AS n_records,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected,
       count(*) FILTER (WHERE reason IS NULL AND tot_prk_cnt IS NULL) AS n_null_level,
       count(*) FILTER (WHERE reason IS NULL AND epoch("timestamp") - epoch(crt_dttm) > 600) AS n_late
FROM reasons GROUP BY 1"""

STATION_EMPTY_FULL_TIME_SQL = "WITH " + STATION_RECORDS.strip() + """,
held AS (
  SELECT stt_id, crt_dttm AS t0, tot_prk_cnt AS lvl, tot_rack_cnt AS cap,
         lead(crt_dttm) OVER (PARTITION BY stt_id, seg_no ORDER BY crt_dttm) AS t1
  FROM obs WHERE tot_prk_cnt IS NOT NULL),
pieces AS (
  SELECT stt_id, lvl, cap, d, greatest(t0, d) AS s, least(t1, d + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', t0), date_trunc('day', t1 - INTERVAL 1 MICROSECOND),
                                         INTERVAL 1 DAY)) AS d
        FROM held WHERE t1 IS NOT NULL))
SELECT stt_id, strftime(d, '%Y%m%d') AS ymd,
       CAST(sum(CASE WHEN lvl = 0 THEN epoch(e) - epoch(s) ELSE 0 END) AS BIGINT) AS empty_seconds,
       CAST(sum(CASE WHEN cap IS NOT NULL AND lvl >= cap THEN epoch(e) - epoch(s) ELSE 0 END) AS BIGINT) AS full_seconds,
       CAST(sum(epoch(e) - epoch(s)) AS BIGINT) AS observed_seconds
FROM pieces GROUP BY ALL"""

STATION_REBALANCING_CANDIDATES_SQL = _ZERO_FLOW + """,
daily AS (SELECT stt_id, ymd, sum(return_cnt) - sum(rent_cnt) AS net FROM flow GROUP BY ALL),
dir AS (SELECT *, CASE WHEN net < 0 THEN 'drain' ELSE 'fill' END AS direction,
               CAST(strptime(ymd, '%Y%m%d') AS DATE) - DATE '1970-01-01' AS day_no
        FROM daily WHERE net <> 0),
runs AS (SELECT *, day_no - row_number() OVER (PARTITION BY stt_id, direction ORDER BY day_no) AS run FROM dir)
SELECT stt_id, direction, min(ymd) AS first_ymd, max(ymd) AS last_ymd, count(*) AS n_days,
       CAST(sum(net) AS BIGINT) AS net
FROM runs GROUP BY stt_id, direction, run HAVING count(*) >= 2"""

STATION_CAPACITY_CHANGES_SQL = "WITH " + STATION_RECORDS.strip() + """
SELECT stt_id, crt_dttm, old_capacity, tot_rack_cnt AS new_capacity FROM (
  SELECT *, last_value(tot_rack_cnt IGNORE NULLS) OVER (PARTITION BY stt_id ORDER BY crt_dttm
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_capacity
  FROM readings)
WHERE tot_rack_cnt IS NOT NULL AND old_capacity IS NOT NULL AND tot_rack_cnt <> old_capacity"""


NETWORK_AVAILABILITY_SQL = "WITH " + STATION_RECORDS.strip() + """,
known AS (SELECT * FROM obs WHERE tot_prk_cnt IS NOT NULL),
held AS (
  SELECT s.ts, k.stt_id, k.tot_prk_cnt, k.tot_rack_cnt
  FROM segs s JOIN known k ON k.seg_no = s.seg_no AND k.crt_dttm <= s.ts
  QUALIFY row_number() OVER (PARTITION BY s.ts, k.stt_id ORDER BY k.crt_dttm DESC) = 1)
SELECT s.ts AS crt_dttm, count(h.stt_id) AS n_stations, CAST(coalesce(sum(h.tot_prk_cnt), 0) AS BIGINT) AS bikes,
       count(*) FILTER (h.tot_prk_cnt = 0) AS n_empty, count(*) FILTER (h.tot_prk_cnt >= h.tot_rack_cnt) AS n_full
FROM segs s LEFT JOIN held h USING (ts) GROUP BY s.ts"""

# Distances are rounded, since the two engines' trigonometric functions differ in the last digits.
STATION_NEARBY_BIKES_SQL = "WITH " + STATION_RECORDS.strip() + """,
place AS (
  SELECT stt_id, TRY_CAST(arg_max([stt_lttd], crt_dttm)[1] AS DOUBLE) AS lat, TRY_CAST(arg_max([stt_lgtd], crt_dttm)[1] AS DOUBLE) AS lon
  FROM readings GROUP BY stt_id HAVING lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
level AS (SELECT stt_id, arg_max(tot_prk_cnt, crt_dttm) AS bikes FROM readings WHERE tot_prk_cnt IS NOT NULL GROUP BY stt_id),
pair AS (
  SELECT a.stt_id, b.stt_id AS near_stt_id, l.bikes,
         2 * 6371000 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
           + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS distance_m
  FROM place a JOIN place b ON a.stt_id <> b.stt_id JOIN level l ON l.stt_id = b.stt_id AND l.bikes > 0)
SELECT stt_id, CAST(row_number() OVER (PARTITION BY stt_id ORDER BY distance_m, near_stt_id) AS INTEGER) AS rank,
       near_stt_id, round(distance_m, 3) AS distance_m, bikes
FROM pair QUALIFY rank <= 3"""
