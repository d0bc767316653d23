"""DuckDB SQL equivalents of the final results of the jobs in :mod:`roughselect.jobs.streams`."""

from roughselect.jobs.datasets import CATEGORIES, READINGS
from roughselect.jobs.datasets_sql import (
    CODED,
    SCORED_CANDIDATES,
    cut_code,
    line_records,
    selection,
)

STREAM_INGEST_LINES = f"""
WITH {line_records("numeric_lines", " ", "82", width=83)} SELECT line_id, reals, label FROM records
"""


def _reading_profile(name: str) -> str:
    return f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({name} IS NULL OR isnan({name})) AS n_missing,
           min({name}) FILTER (isfinite({name})) AS lo, max({name}) FILTER (isfinite({name})) AS hi,
           NULL::BIGINT AS n_values
    FROM inspections"""


def _category_profile(name: str) -> str:
    counts = f"count(*) - count({name}), NULL, NULL, count(DISTINCT {name})"
    return f"SELECT '{name}', {counts} FROM inspections"


STREAM_FEATURE_PROFILE = " UNION ALL ".join(
    [*map(_reading_profile, READINGS), *map(_category_profile, CATEGORIES)]
)

STREAM_ENCODE_ROWS = f"""
SELECT DISTINCT inspection_id, [{", ".join(map(cut_code, READINGS))}] AS codes, label
FROM inspections
"""

STREAM_REDUCTS = f"""
WITH {SCORED_CANDIDATES}
SELECT candidate_id, pos_count,
       rank() OVER (PARTITION BY list_name ORDER BY pos_count DESC, n_features) = 1 AS is_reduct
FROM sets JOIN scores USING (subset)
"""

STREAM_SELECT_FEATURES = f"WITH {CODED}, {selection(n_blocks=6)} SELECT * FROM votes"

STREAM_WEEKLY_DEPENDENCY = f"""
WITH coded AS (
    SELECT DISTINCT inspection_id, alarm, label,
           date_trunc('week', measured_at)::DATE AS week_start,
           [{cut_code("temperature")}, {cut_code("vibration")}, {cut_code("clearance")}] AS codes
    FROM inspections WHERE label IS NOT NULL AND measured_at IS NOT NULL),
classes AS (
    SELECT week_start, codes, alarm, count(*) AS n, count(DISTINCT label) = 1 AS pure
    FROM coded GROUP BY ALL)
SELECT week_start, sum(n)::BIGINT AS n_rows, sum(n * pure::INTEGER)::BIGINT AS pos_count,
       pos_count / n_rows AS gamma
FROM classes GROUP BY week_start
"""

STREAM_CONFLICT_ALERTS = f"""
WITH coded AS (
    SELECT *, [{cut_code("temperature")}, {cut_code("vibration")}] AS codes
    FROM inspections WHERE label IS NOT NULL),
ordered AS (
    SELECT *, first(inspection_id) OVER class AS first_id, first(label) OVER class AS first_label
    FROM coded
    WINDOW class AS (PARTITION BY machine_id, codes, alarm ORDER BY arrived_at, inspection_id))
SELECT first_id, machine_id, first_label, inspection_id AS conflict_id, label AS conflict_label
FROM ordered WHERE label <> first_label
QUALIFY row_number() OVER (PARTITION BY first_id ORDER BY arrived_at, inspection_id) = 1
"""
