"""Shared DuckDB SQL fragments stating the parsing rules declaratively.

The query modules compose these into reference SQL for their jobs: tests run
it in DuckDB over the same input tables and compare the result with the
Spark job's.  The fragments restate the rules from the line layouts, not
from the Spark expressions.
"""

# Observation lines with their fields, validity and status.
OBSERVATIONS_CTE = """
parsed AS (
    SELECT source_file, line_offset, value, received_at,
           substring(value, 5, 6) || '-' || substring(value, 11, 5) AS station_id,
           CASE WHEN regexp_full_match(substring(value, 16, 4), '[0-9]{4}')
                THEN CAST(substring(value, 16, 4) AS INTEGER) END AS year,
           CASE WHEN length(value) >= 93 AND regexp_full_match(substring(value, 88, 5), '[+-][0-9]{4}')
                THEN CAST(substring(value, 88, 5) AS INTEGER) END AS temperature,
           substring(value, 93, 1) AS quality
    FROM observation_lines
),
obs AS (
    SELECT *,
           (year IS NOT NULL AND temperature IS NOT NULL AND temperature <> 9999
            AND quality IN ('0', '1', '4', '5', '9')) AS valid,
           CASE WHEN temperature IS NULL OR year IS NULL THEN 'MALFORMED'
                WHEN temperature = 9999 THEN 'MISSING'
                WHEN quality IN ('0', '1', '4', '5', '9') THEN 'VALID'
                ELSE 'BAD_QUALITY' END AS status
    FROM parsed
)"""

# Station lines that name a station, and the last line of each id.
STATIONS_CTE = """
station_rows AS (
    SELECT substring(value, 1, 6) || '-' || substring(value, 8, 5) AS station_id,
           substring(value, 14, 29) AS station_name,
           source_file, line_offset
    FROM station_lines
    WHERE length(value) >= 42 AND regexp_full_match(substring(value, 1, 6), '[+-]?[0-9]+')
),
stations AS (
    SELECT station_id, station_name, source_file, line_offset
    FROM (SELECT *, row_number() OVER (PARTITION BY station_id
                                       ORDER BY source_file DESC, line_offset DESC) AS rn
          FROM station_rows)
    WHERE rn = 1
)"""

# Observation lines long enough to name a station.
OBSERVATION_STATIONS_CTE = """
obs_stations AS (
    SELECT substring(value, 5, 6) || '-' || substring(value, 11, 5) AS station_id, value
    FROM observation_lines
    WHERE length(value) >= 15
)"""

# Display name: the padded name if it has a character above U+0020, else the id.
DISPLAY_NAME = "CASE WHEN regexp_matches(station_name, '[^\\x00-\\x20]') THEN station_name ELSE station_id END"

YEARLY_MAX_SELECT = """
SELECT year, max(temperature) AS max_temperature FROM obs WHERE valid GROUP BY year"""

# All delivered lines, and those of each file's current version.
DELIVERY_VERSIONS_CTE = """
WITH versions AS (
    SELECT *, regexp_replace(source_file, '(\\.resent)+$', '') AS file
    FROM (SELECT * FROM observation_lines UNION SELECT * FROM resent_lines)
),
current_lines AS (
    SELECT * FROM versions QUALIFY length(source_file) = max(length(source_file)) OVER (PARTITION BY file)
)"""
