"""DuckDB SQL reference queries for :mod:`roughselect.jobs.measures`."""

from roughselect.jobs.datasets_sql import (
    COMPLEMENT,
    INSPECTIONS,
    SCORED_CANDIDATES,
    VALID_CANDIDATES,
    project_subset,
    text,
)

INDISCERNIBILITY_CLASSES = f"""
SELECT row_id, min(row_id) OVER class AS class_id, count(*) OVER class AS class_size
FROM coded_rows WINDOW class AS (PARTITION BY {project_subset("[0, 3, 6, 12, 20]")})
"""

DECISION_CLASSES = """
SELECT row_id, label, min(row_id) OVER class AS class_id, count(*) OVER class AS class_size
FROM coded_rows WINDOW class AS (PARTITION BY label)
"""

LOWER_APPROXIMATION = f"""
SELECT row_id, label, min(row_id) OVER class AS class_id
FROM coded_rows WINDOW class AS (PARTITION BY {project_subset("[0, 1, 3, 6, 8, 12]")})
QUALIFY min(label) OVER class = max(label) OVER class
"""

DEPENDENCY = f"""
WITH {SCORED_CANDIDATES}
SELECT candidate_id, {text("subset")} AS subset, n_classes, pos_count, pos_count / n_rows AS gamma
FROM sets JOIN scores USING (subset)
"""

_LABEL_COUNTS = f"""
    {VALID_CANDIDATES},
    shares AS (
        SELECT *, sum(n) OVER (PARTITION BY candidate_id, key) AS class_size
        FROM (SELECT candidate_id, {project_subset("subset")} AS key, label, count(*) AS n
              FROM coded_rows, sets GROUP BY ALL))"""

COMPLEMENT_DEPENDENCY = f"""
WITH {SCORED_CANDIDATES}
SELECT candidate_id, {COMPLEMENT} AS complement FROM sets JOIN scores USING (subset)
"""

APPROXIMATION_QUALITY = f"""
WITH {_LABEL_COUNTS}
SELECT candidate_id, label, sum(n * (n = class_size)::INTEGER)::BIGINT AS n_lower,
       sum(class_size)::BIGINT AS n_upper, n_upper - n_lower AS n_boundary,
       n_lower / n_upper AS accuracy
FROM shares GROUP BY candidate_id, label
"""

DISCERNIBILITY_COUNTS = f"""
WITH {_LABEL_COUNTS},
labels AS (SELECT label, count(*) AS n FROM coded_rows GROUP BY label),
everything AS (
    SELECT coalesce(sum(a.n * b.n), 0) AS n_pairs
    FROM labels AS a JOIN labels AS b ON a.label < b.label)
SELECT candidate_id, (n_pairs - sum(n * (class_size - n)) // 2)::DECIMAL(38, 0) AS pairs_discerned,
       (sum(n * (class_size - n)) // 2)::DECIMAL(38, 0) AS pairs_confused
FROM shares, everything GROUP BY candidate_id, n_pairs
"""

CROSS_VALIDATE_CANDIDATES = f"""
WITH {VALID_CANDIDATES},
shares AS (
    SELECT candidate_id, {project_subset("subset")} AS key, ((row_id % 5 + 5) % 5)::INTEGER AS fold, label,
           count(*) AS n
    FROM coded_rows, sets GROUP BY ALL),
judged AS (
    SELECT a.candidate_id, a.key, a.fold, a.label, a.n, count(DISTINCT b.label) = 1 AS covered,
           min(b.label) AS predicted
    FROM shares AS a
    LEFT JOIN shares AS b ON a.candidate_id = b.candidate_id AND a.key = b.key AND a.fold <> b.fold
    GROUP BY ALL)
SELECT candidate_id, fold, sum(n)::BIGINT AS n_rows, sum(n * covered::INTEGER)::BIGINT AS n_covered,
       sum(n * (covered AND predicted = label)::INTEGER)::BIGINT AS n_correct
FROM judged GROUP BY ALL
"""

CONFLICTING_CLASSES = f"""
WITH {INSPECTIONS},
shares AS (
    SELECT features, label, min(inspection_id) AS id, count(*) AS n FROM decisions GROUP BY ALL)
SELECT min(id) AS class_id, sum(n)::BIGINT AS n_rows, count(*)::INTEGER AS n_labels,
       first(label ORDER BY n DESC, label) AS top_label, (sum(n) - max(n))::BIGINT AS n_dissenting
FROM shares GROUP BY features HAVING count(*) > 1
"""

_KEYED_BY_DEPLOYED_FEATURES = (
    f"keyed AS (SELECT *, {project_subset('[0, 1, 3, 4]')} AS key FROM decisions)"
)

ROUGH_MEMBERSHIP = f"""
WITH {INSPECTIONS}, {_KEYED_BY_DEPLOYED_FEATURES}
SELECT DISTINCT inspection_id, label, count(*) OVER (PARTITION BY key) AS class_size,
       count(*) OVER (PARTITION BY key, label) / count(*) OVER (PARTITION BY key) AS membership
FROM keyed
"""

DEPENDENCY_PER_MACHINE = f"""
WITH {INSPECTIONS}, {_KEYED_BY_DEPLOYED_FEATURES}
SELECT machine_id, count(*) AS n_rows, count(*) FILTER (everywhere = 1) AS global_pos,
       count(*) FILTER (here = 1) AS local_pos
FROM (SELECT machine_id, count(DISTINCT label) OVER (PARTITION BY key) AS everywhere,
             count(DISTINCT label) OVER (PARTITION BY key, machine_id) AS here
      FROM keyed)
GROUP BY machine_id
"""

MISSING_VALUE_DEPENDENCY = f"""
WITH shares AS (
    SELECT {", ".join(f"features[{f + 1}] AS f{f}" for f in (0, 2, 3, 6, 10, 12))},
           {project_subset("[0, 2, 3, 6, 10, 12]")} AS key, label, count(*) AS n
    FROM coded_rows GROUP BY ALL),
judged AS (
    SELECT a.key, a.label, a.n, bool_and(a.label = b.label OR a.key <> b.key) AS strictly,
           bool_and(a.label = b.label) AS tolerantly
    FROM shares AS a JOIN shares AS b
      ON {" AND ".join(f"(a.f{f} IN (b.f{f}, -1) OR b.f{f} = -1)" for f in (0, 2, 3, 6, 10, 12))}
    GROUP BY ALL)
SELECT label, sum(n)::BIGINT AS n_rows, sum(n * strictly::INTEGER)::BIGINT AS strict_count,
       sum(n * tolerantly::INTEGER)::BIGINT AS tolerant_count
FROM judged GROUP BY label
"""

NEIGHBORHOOD_DEPENDENCY = """
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS id, temperature, vibration, pressure, clearance, label
    FROM inspections
    WHERE label IS NOT NULL AND isfinite(temperature) AND isfinite(vibration)
      AND isfinite(pressure) AND isfinite(clearance)),
disputed AS (
    SELECT DISTINCT a.id
    FROM points AS a JOIN points AS b
      ON b.temperature BETWEEN a.temperature - 4 AND a.temperature + 4
    WHERE a.label <> b.label
      AND abs(a.temperature - b.temperature) <= 3.25::DOUBLE
      AND abs(a.vibration - b.vibration) <= 0.505::DOUBLE
      AND abs(a.pressure - b.pressure) <= 0.325::DOUBLE
      AND abs(a.clearance - b.clearance) <= 0.0025::DOUBLE)
SELECT label, count(*) AS n_rows, count(*) - count(disputed.id) AS n_certain
FROM points LEFT JOIN disputed ON points.id = disputed.id GROUP BY label
"""
