"""DuckDB SQL equivalents of the jobs in :mod:`roughselect.jobs.rules`."""

from roughselect.jobs.datasets_sql import project_subset


def _format_conditions(subset: str) -> str:
    return f"array_to_string([f || '=' || features[f + 1] FOR f IN {subset}], ',')"


DECISION_RULES = f"""
SELECT conditions, label, support,
       support / sum(support) OVER (PARTITION BY conditions) AS confidence,
       support / sum(support) OVER (PARTITION BY label) AS coverage,
       count(*) OVER (PARTITION BY conditions) = 1 AS certain
FROM (SELECT {_format_conditions("[0, 1, 3, 6, 8, 12]")} AS conditions, label, count(*) AS support
      FROM coded_rows GROUP BY ALL)
"""

MINIMAL_RULES = f"""
WITH sets AS (
    SELECT [f FOR f, i IN [0, 1, 3, 5, 6, 8, 12] IF (mask >> (i - 1)) & 1 = 1] AS subset
    FROM range(1, 128) AS masks(mask)),
certain AS MATERIALIZED (
    SELECT {_format_conditions("subset")} AS conditions, len(subset)::INTEGER AS n_conditions,
           min(r.label) AS label, count(*) AS support
    FROM coded_rows AS r, sets GROUP BY ALL HAVING min(r.label) = max(r.label)),
parts AS (
    SELECT conditions, array_to_string(
               [c FOR c, i IN string_split(conditions, ',') IF (mask >> (i - 1)) & 1 = 1], ','
           ) AS part
    FROM (SELECT conditions, unnest(range(1, (1 << n_conditions) - 1)) AS mask FROM certain))
SELECT * FROM certain
WHERE conditions NOT IN (
    SELECT conditions FROM parts WHERE part IN (SELECT conditions FROM certain))
"""

RULE_CLASSIFIER = f"""
WITH keyed AS (SELECT row_id, label, {project_subset("[0, 1, 3, 5, 6, 8, 12]")} AS key FROM coded_rows),
shares AS (SELECT key, label, count(*) AS n FROM keyed WHERE row_id % 5 <> 0 GROUP BY ALL),
rules AS (
    SELECT key, first(label ORDER BY n DESC, label) AS verdict, count(*) AS n_labels
    FROM shares GROUP BY key),
fallback AS (
    SELECT label AS commonest FROM shares GROUP BY label ORDER BY sum(n) DESC, label LIMIT 1)
SELECT row_id, label, coalesce(verdict, commonest) AS predicted,
       CASE WHEN n_labels = 1 THEN 'certain' WHEN n_labels > 1 THEN 'majority'
            ELSE 'default' END AS basis
FROM keyed LEFT JOIN rules USING (key), fallback WHERE row_id % 5 = 0
"""
