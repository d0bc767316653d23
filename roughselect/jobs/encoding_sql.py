"""DuckDB SQL reference queries for :mod:`roughselect.jobs.encoding`."""

from roughselect.jobs.datasets import CATEGORIES
from roughselect.jobs.datasets_sql import ALL_INSPECTIONS, ALL_SPECTRA, binned

_UNPIVOTED_TEXT_COLUMNS = """
    (UNPIVOT inspections ON alarm, material, shift, firmware, lot_code
     INTO NAME column_name VALUE value)"""

_BAND_VALUES = """
    band_values AS (
        SELECT f::INTEGER AS feature, bands[f + 1] AS x FROM spectra, range(50) AS features(f))"""

_FIT_PERIOD_FILTER = "arrived_at < TIMESTAMP '2025-04-01'"

CATEGORY_DOMAINS = f"SELECT column_name, value, count(*) AS n_rows FROM {_UNPIVOTED_TEXT_COLUMNS} GROUP BY ALL"


def _dense_code(column: str, data_type: str = "INTEGER") -> str:
    rank = f"dense_rank() OVER (ORDER BY i.{column} NULLS LAST) - 1"
    return (
        f"CASE WHEN i.{column} IS NULL THEN -1 ELSE {rank} END::{data_type} AS {column}"
    )


ENCODE_CATEGORIES = f"""
SELECT inspection_id, {", ".join(map(_dense_code, CATEGORIES))}, {_dense_code("lot_code", "BIGINT")}
FROM inspections AS i
"""

ENCODE_LABEL = """
SELECT sample_id, label, (dense_rank() OVER (ORDER BY label) - 1)::INTEGER AS label_code
FROM spectra WHERE label IS NOT NULL
"""

FEATURE_RANGES = f"""
WITH {_BAND_VALUES}
SELECT feature, min(x) FILTER (isfinite(x)) AS lo, max(x) FILTER (isfinite(x)) AS hi,
       count(*) FILTER (isfinite(x)) AS n_finite, count(*) FILTER (isinf(x)) AS n_infinite,
       count(*) FILTER (x IS NULL OR isnan(x)) AS n_missing
FROM band_values GROUP BY feature
"""

BIN_EDGES = f"""
WITH {_BAND_VALUES},
edges AS (
    SELECT feature, k::INTEGER AS k, lo + ((hi - lo) / 10) * k AS edge
    FROM ({FEATURE_RANGES}), range(10) AS positions(k) WHERE lo IS NOT NULL)
SELECT feature, k, edge, count(*) FILTER (x > edge AND NOT isnan(x)) AS n_above
FROM edges JOIN band_values USING (feature) GROUP BY ALL
"""

BIN_INTERVALS = """
WITH cells AS (
    UNPIVOT inspections ON temperature, vibration, pressure, clearance INTO NAME reading VALUE x)
SELECT inspection_id, reading,
       coalesce((SELECT max(edge) FROM cut_points AS c
                 WHERE c.reading = cells.reading AND isfinite(edge) AND edge < x), '-inf') AS low,
       coalesce((SELECT min(edge) FROM cut_points AS c
                 WHERE c.reading = cells.reading AND isfinite(edge) AND edge >= x), 'inf') AS high
FROM cells WHERE NOT isnan(x)
"""

DISCRETIZE = (
    f"WITH records AS ({ALL_SPECTRA}), {binned()} SELECT sample_id, codes FROM coded"
)


def _fitted_code(column: str) -> str:
    values = f"SELECT list_sort(list(DISTINCT {column})) FROM inspections WHERE {_FIT_PERIOD_FILTER}"
    position = f"coalesce(list_position(({values}), {column}) - 1, -2)"
    return f"CASE WHEN {column} IS NULL THEN -1 ELSE {position} END"


APPLY_SAVED_ENCODING = f"""
WITH records AS ({ALL_INSPECTIONS}), {binned(fitting=_FIT_PERIOD_FILTER)}
SELECT inspection_id, codes || [{", ".join(map(_fitted_code, CATEGORIES))}]::INTEGER[] AS features
FROM coded WHERE NOT {_FIT_PERIOD_FILTER}
"""

EXTEND_DICTIONARIES = f"""
SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY first_month, value) - 1 AS code
FROM (SELECT column_name, value, date_trunc('month', min(arrived_at))::DATE AS first_month
      FROM {_UNPIVOTED_TEXT_COLUMNS} GROUP BY ALL)
"""
