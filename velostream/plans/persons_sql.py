"""Reference SQL (DuckDB dialect) for the person jobs, over the view ``person_feed``."""

_PERSONS = """
q0 AS (SELECT topic, "partition", "offset", decode(value) AS raw_value FROM person_feed),
q1 AS (SELECT *, CASE WHEN json_valid(raw_value) THEN raw_value END AS v1 FROM q0),
q2 AS (SELECT *, coalesce(json_type(v1) = 'OBJECT', false) AS valid_json,
              CASE WHEN json_type(v1, '$.address') = 'OBJECT' THEN json_extract(v1, '$.address') END AS a
       FROM q1),
persons AS (
  SELECT topic, "partition", "offset", json_extract_string(v1, '$.name') AS name,
         json_extract_string(a, '$.country') AS country, json_extract_string(a, '$.city') AS city,
         CASE WHEN regexp_full_match(json_extract_string(v1, '$.age'), '-?[0-9]+')
              THEN TRY_CAST(json_extract_string(v1, '$.age') AS INTEGER) END AS age,
         CASE WHEN json_type(v1, '$.age') IN ('UBIGINT', 'BIGINT')
              THEN TRY_CAST(json_extract_string(v1, '$.age') AS INTEGER) END AS strict_age,
         valid_json, raw_value
  FROM q2)
"""

PERSON_JSON_INGEST_SQL = "WITH " + _PERSONS.strip() + """
SELECT topic, "partition", "offset", name, country, city, age FROM persons WHERE valid_json"""

PERSON_PARSE_SCHEMA_SQL = "WITH " + _PERSONS.strip() + """
SELECT topic, "partition", "offset", name, country, city, strict_age AS age FROM persons"""

PERSON_REJECTS_SQL = "WITH " + _PERSONS.strip() + """
SELECT topic, "partition", "offset", raw_value FROM persons WHERE NOT valid_json"""

PERSON_COUNTRY_CITY_COUNTS_SQL = "WITH " + _PERSONS.strip() + """
SELECT country, city, count(*) AS n_persons FROM persons WHERE valid_json GROUP BY ALL"""

PERSON_MICROBATCH_SQL_SQL = "WITH " + _PERSONS.strip() + """
SELECT "offset", "partition", raw_value AS "VALUE", name AS "NAME", country AS "COUNTRY",
       city AS "CITY", age AS "AGE" FROM persons"""
