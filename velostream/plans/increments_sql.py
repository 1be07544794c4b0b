"""Reference SQL (DuckDB dialect) for the increments jobs, over the view ``dock_increments``."""

INCREMENT_RECORDS = """
r0 AS (SELECT topic, "partition", "offset", decode(value) AS raw_value FROM dock_increments),
r1 AS (SELECT *, CASE WHEN json_valid(raw_value) THEN raw_value END AS v1 FROM r0),
parsed AS (
  SELECT topic, "partition", "offset",
    json_extract_string(v1, '$.STT_ID') AS stt_id, json_extract_string(v1, '$.BASE_DT') AS base_dt,
    CASE WHEN regexp_full_match(json_extract_string(v1, '$.RENT_CNT'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(v1, '$.RENT_CNT') AS INTEGER) END AS rent_cnt,
    CASE WHEN regexp_full_match(json_extract_string(v1, '$.RETURN_CNT'), '-?[0-9]+')
         THEN TRY_CAST(json_extract_string(v1, '$.RETURN_CNT') AS INTEGER) END AS return_cnt,
    coalesce(json_type(v1) = 'OBJECT', false) AS valid_json, raw_value
  FROM r1),
totals AS (
  SELECT stt_id, base_dt, CAST(sum(coalesce(rent_cnt, 0)) AS BIGINT) AS rent_cnt,
         CAST(sum(coalesce(return_cnt, 0)) AS BIGINT) AS return_cnt
  FROM parsed WHERE valid_json AND NOT (stt_id IS NULL AND base_dt IS NULL)
  GROUP BY stt_id, base_dt)
"""

INCREMENTS_PARSED_SQL = "WITH " + INCREMENT_RECORDS.strip() + """
SELECT topic, "partition", "offset", stt_id, base_dt, rent_cnt, return_cnt, valid_json FROM parsed"""

INCREMENTS_REJECTS_SQL = "WITH " + INCREMENT_RECORDS.strip() + """
SELECT topic, "partition", "offset",
       CASE WHEN NOT valid_json THEN 'bad_json' ELSE 'no_key' END AS reason, raw_value
FROM parsed WHERE NOT valid_json OR (stt_id IS NULL AND base_dt IS NULL)"""

STATION_RUNNING_TOTALS_SQL = "WITH " + INCREMENT_RECORDS.strip() + "\nSELECT * FROM totals"

INCREMENTS_DAILY_TOP_STATIONS_SQL = "WITH " + INCREMENT_RECORDS.strip() + """
SELECT base_dt, CAST(rank AS INTEGER) AS rank, stt_id, rent_cnt FROM (
  SELECT *, row_number() OVER (PARTITION BY base_dt ORDER BY rent_cnt DESC, stt_id) AS rank
  FROM totals WHERE stt_id IS NOT NULL AND base_dt IS NOT NULL) WHERE rank <= 5"""

HUB_STATION_SHARE_SQL = "WITH " + INCREMENT_RECORDS.strip() + """
SELECT stt_id, base_dt,
  CASE WHEN sum(rent_cnt) OVER (PARTITION BY base_dt) <> 0
       THEN rent_cnt / sum(rent_cnt) OVER (PARTITION BY base_dt) END AS rent_share,
  CASE WHEN sum(return_cnt) OVER (PARTITION BY base_dt) <> 0
       THEN return_cnt / sum(return_cnt) OVER (PARTITION BY base_dt) END AS return_share
FROM totals WHERE stt_id IS NOT NULL AND base_dt IS NOT NULL"""


def station_flow_vs_increments_sql(flow_sql_body: str) -> str:
    """Reconciliation SQL given the zero-baseline flow query's ``WITH`` body (ending in ``flow``)."""
    return flow_sql_body + "," + INCREMENT_RECORDS.strip() + """,
snap AS (SELECT stt_id, ymd, CAST(sum(rent_cnt) AS BIGINT) AS r, CAST(sum(return_cnt) AS BIGINT) AS t
         FROM flow GROUP BY ALL),
inc AS (SELECT stt_id, base_dt AS ymd, rent_cnt AS r, return_cnt AS t FROM totals
        WHERE stt_id IS NOT NULL AND base_dt IS NOT NULL)
SELECT coalesce(s.stt_id, i.stt_id) AS stt_id, coalesce(s.ymd, i.ymd) AS ymd,
       coalesce(s.r, 0) AS snap_rent, coalesce(s.t, 0) AS snap_return,
       coalesce(i.r, 0) AS inc_rent, coalesce(i.t, 0) AS inc_return,
       coalesce(s.r, 0) - coalesce(i.r, 0) AS diff_rent, coalesce(s.t, 0) - coalesce(i.t, 0) AS diff_return
FROM snap s FULL JOIN inc i ON s.stt_id = i.stt_id AND s.ymd = i.ymd"""
