"""DuckDB SQL reference queries for :mod:`roughselect.jobs.preparation`."""

from roughselect.jobs.datasets_sql import (
    MIXED_RECORDS,
    binned,
    is_number,
    line_records,
    split,
)

SCAN_DELIMITED = f"""
SELECT *, len(fields)::INTEGER AS n_fields FROM ({split("category_lines", "[;|]")})
"""


def _field_profile(table: str, separator: str, is_numeric: str) -> str:
    return f"""(
    WITH lines AS ({split(table, separator)}),
    head AS (SELECT arg_min(len(fields), line_id) AS width FROM lines)
    SELECT '{table}' AS source, i::INTEGER AS field_index,
           CASE WHEN i = width - 1 THEN 'label' WHEN {is_numeric} THEN 'numeric'
                ELSE 'categorical' END AS kind,
           count(*) FILTER (len(fields) <> width) AS n_ragged,
           count(*) FILTER (len(fields) = width AND {is_number("fields[i + 1]")}) AS n_numbers,
           count(*) FILTER (len(fields) = width AND fields[i + 1] = '') AS n_empty
    FROM lines, (SELECT width, unnest(range(width)) AS i FROM head)
    GROUP BY i, width)"""


INFER_LAYOUT = f"""
{_field_profile("mixed_lines", ",", "i < 8")}
UNION ALL {_field_profile("numeric_lines", " ", "true")}
UNION ALL {_field_profile("category_lines", "[;|]", "false")}
"""

SPLIT_ROLES = f"""
WITH {line_records("mixed_lines", ",", "8", width=16)}
SELECT line_id,
       CASE WHEN len(lines.fields) <> 16 THEN 'ragged' WHEN label IS NULL THEN 'bad_number'
            ELSE 'ok' END AS status,
       reals, cats, label
FROM lines LEFT JOIN records USING (line_id)
"""

ASSIGN_ROW_IDS = """
SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS row_id, line FROM mixed_lines
"""

BUILD_DECISION_TABLE = f"""
WITH {MIXED_RECORDS}, {binned()},
cells AS (
    SELECT line_id, i, dense_rank() OVER (PARTITION BY i ORDER BY value) - 1 AS code
    FROM (SELECT line_id, unnest(cats) AS value, generate_subscripts(cats, 1) AS i FROM records)),
categories AS (SELECT line_id, list(code::INTEGER ORDER BY i) AS cat_codes FROM cells GROUP BY ALL)
SELECT line_id, row_number() OVER (ORDER BY line_id) - 1 AS row_id,
       list_concat(codes, cat_codes) AS features,
       (dense_rank() OVER (ORDER BY coded.label) - 1)::INTEGER AS label
FROM coded LEFT JOIN categories USING (line_id)
"""

PROJECT_FEATURES = """
SELECT row_id, list_select(features, [13, 4, 7, 1, 22]) AS features, label FROM coded_rows
"""

PROJECT_BLOCKS = """
SELECT iteration, block, array_to_string([r.features[f + 1] FOR f IN p.features], ',') AS codes,
       label, count(*) AS n_rows
FROM coded_rows AS r, block_plans AS p
GROUP BY ALL
"""
