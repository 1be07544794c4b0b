"""Reference SQL (DuckDB dialect) for the name and sighting jobs (views ``name_feed``, ``people_feed``)."""

_NAME_OCC = """
n0 AS (SELECT topic, "partition", "offset", "timestamp", decode(value) AS raw FROM name_feed),
n1 AS (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS v1 FROM n0),
n2 AS (SELECT *, CASE WHEN json_type(v1) = 'OBJECT' AND json_type(v1, '$.NAME') = 'ARRAY'
                      THEN json_extract_string(v1, '$.NAME[*]') END AS l,
              CASE WHEN json_type(v1) = 'OBJECT' THEN
                try_strptime(json_extract_string(v1, '$.EVN_TS'), '%Y-%m-%d %H:%M:%S') END AS evn_ts
       FROM n1),
occ AS (SELECT topic, "partition", "offset", "timestamp", unnest(range(len(l))) AS pos, unnest(l) AS name, evn_ts
        FROM n2 WHERE l IS NOT NULL AND len(l) > 0)
"""

_PEOPLE_OCC = """
p0 AS (SELECT topic, "partition", "offset", "timestamp", decode(value) AS raw FROM people_feed),
p1 AS (SELECT *, CASE WHEN json_valid(raw) THEN raw END AS v1 FROM p0),
p2 AS (SELECT *, CASE WHEN json_type(v1) = 'OBJECT' AND json_type(v1, '$.PERSON') = 'ARRAY'
                      THEN json_extract(v1, '$.PERSON[*]') END AS l FROM p1),
p3 AS (SELECT topic, "partition", "offset", "timestamp", unnest(range(len(l))) AS pos, unnest(l) AS e
       FROM p2 WHERE l IS NOT NULL AND len(l) > 0),
occ AS (SELECT topic, "partition", "offset", "timestamp", pos,
               json_extract_string(e, '$.NAME') AS name,
               try_strptime(json_extract_string(e, '$.EVN_TS'), '%Y-%m-%d %H:%M:%S') AS evn_ts
        FROM p3)
"""

NAME_EXPLODE_SQL = "WITH " + _NAME_OCC.strip() + """
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, name AS "NAME", evn_ts AS "EVN_TS" FROM occ"""

PEOPLE_EXPLODE_SQL = "WITH " + _PEOPLE_OCC.strip() + """
SELECT "partition", "offset", CAST(pos AS INTEGER) AS pos, name AS "NAME", evn_ts AS "EVN_TS" FROM occ"""

NAME_RUNNING_COUNT_SQL = "WITH " + _NAME_OCC.strip() + """
SELECT name AS "NAME", count(*) AS "count" FROM occ GROUP BY name"""

_WINDOWED = """
SELECT time_bucket(INTERVAL 5 MINUTE, evn_ts) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, evn_ts) + INTERVAL 5 MINUTE AS window_end,
       name AS "NAME", count(*) AS "count"
FROM occ WHERE evn_ts IS NOT NULL GROUP BY ALL"""

NAME_WINDOW_COUNT_SQL = "WITH " + _NAME_OCC.strip() + _WINDOWED
PEOPLE_WINDOW_COUNT_COMPLETE_SQL = "WITH " + _PEOPLE_OCC.strip() + _WINDOWED

NAME_WINDOW_TOP3_SQL = "WITH " + _NAME_OCC.strip() + """,
c AS (""" + _WINDOWED + """)
SELECT window_start, CAST(rank AS INTEGER) AS rank, "NAME", "count" FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY "count" DESC, "NAME") AS rank
  FROM c WHERE "NAME" IS NOT NULL) WHERE rank <= 3"""

NAME_FEED_LATENESS_REPORT_SQL = "WITH " + _NAME_OCC.strip() + """
SELECT date_trunc('hour', "timestamp") AS arrival_hour, count(*) AS n_records,
       max(CAST(epoch("timestamp") - epoch(evn_ts) AS BIGINT)) AS max_lag_seconds,
       count(*) FILTER (WHERE epoch("timestamp") - epoch(evn_ts) > 3600) AS n_over_1h
FROM n2 WHERE evn_ts IS NOT NULL GROUP BY 1"""

_VERDICTS = "WITH " + _PEOPLE_OCC.strip() + """,
recs AS (
  SELECT p0.topic, p0."partition", p0."offset", p0."timestamp",
         (SELECT max(evn_ts) FROM occ o WHERE o.topic = p0.topic AND o."partition" = p0."partition"
                 AND o."offset" = p0."offset") AS rec_max
  FROM p0),
wm AS (
  SELECT *, max(rec_max) OVER (ORDER BY "timestamp", "partition", "offset", topic
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 HOUR AS wm
  FROM recs),
verdict AS (
  SELECT o.name, time_bucket(INTERVAL 5 MINUTE, o.evn_ts) AS window_start,
         coalesce(time_bucket(INTERVAL 5 MINUTE, o.evn_ts) + INTERVAL 5 MINUTE <= w.wm, false) AS dropped
  FROM occ o JOIN wm w USING (topic, "partition", "offset") WHERE o.evn_ts IS NOT NULL)
"""

PEOPLE_WATERMARK_COUNT_SQL = _VERDICTS + """
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, name AS "NAME", count(*) AS "count"
FROM verdict WHERE NOT dropped GROUP BY ALL"""

PEOPLE_WATERMARK_LATE_DROPS_SQL = _VERDICTS + """
SELECT window_start, name AS "NAME", count(*) AS dropped FROM verdict WHERE dropped GROUP BY ALL"""
