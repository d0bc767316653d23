"""DuckDB SQL equivalents of the jobs in :mod:`roughselect.jobs.searches`."""

from roughselect.jobs.datasets_sql import (
    CODED,
    COMPLEMENT,
    INSPECTIONS,
    PLANNED_BLOCKS,
    SCORED_CANDIDATES,
    all_subsets,
    binned,
    block_candidates,
    block_search,
    line_records,
    project_subset,
    pick_best_subsets,
    scores,
    selection,
    text,
)

_SUBSET = f"{text('subset')} AS subset"
_PLANNED_SEARCH = f"{CODED}, {PLANNED_BLOCKS}, {block_search()}"

FIND_REDUCTS = f"""
WITH {SCORED_CANDIDATES}
SELECT candidate_id, list_name, {_SUBSET}, n_features, pos_count
FROM sets JOIN scores USING (subset)
QUALIFY rank() OVER (PARTITION BY list_name ORDER BY pos_count DESC, n_features) = 1
"""

FIND_REDUCTS_COMPLEMENT = f"""
WITH {SCORED_CANDIDATES}
SELECT candidate_id, list_name, {_SUBSET}, n_features, complement
FROM (SELECT *, {COMPLEMENT} AS complement FROM sets JOIN scores USING (subset))
QUALIFY rank() OVER (PARTITION BY list_name ORDER BY complement DESC, n_features) = 1
"""

FLOAT_CODED_REDUCTS = f"""
WITH decisions AS (
    SELECT [coalesce(bands[i] + 0, 'NaN'::DOUBLE) FOR i IN range(1, 51)] AS features, label
    FROM spectra WHERE label IS NOT NULL),
sets AS (
    SELECT candidate_id, list_name, list_sort(features) AS subset FROM candidate_lists
    WHERE len(features) = len(list_distinct(features))
      AND list_min(features) >= 0 AND list_max(features) < 50),
{scores("sets")}
SELECT candidate_id, n_classes, pos_count,
       rank() OVER (PARTITION BY list_name ORDER BY pos_count DESC, n_features) = 1 AS is_reduct
FROM sets JOIN scores USING (subset)
"""

SCORE_SUBSETS = f"""
WITH {INSPECTIONS}, {all_subsets(8)}, {scores("sets")}
SELECT {_SUBSET}, n_features, pos_count FROM scores
"""

EXHAUSTIVE_REDUCTS = f"""
WITH records AS (
    SELECT [l_quantity, l_extendedprice, l_discount, l_tax]::DOUBLE[] AS reals,
           [l_linenumber::VARCHAR, l_linestatus] AS cats, l_returnflag AS label
    FROM lineitem WHERE l_returnflag IS NOT NULL),
{binned()}, {all_subsets(6)}, {scores("sets")}
SELECT {_SUBSET}, n_features, pos_count FROM scores
QUALIFY rank() OVER (ORDER BY pos_count DESC, n_features) = 1
"""

IRREDUCIBLE_REDUCTS = f"""
WITH {line_records("category_lines", "[;|]", "0", width=9)},
decisions AS (SELECT cats AS features, label FROM records),
{all_subsets(8, include_full=True)}, {scores("sets")},
lossless AS (
    SELECT * FROM scores WHERE pos_count = (SELECT pos_count FROM scores WHERE n_features = 8))
SELECT {text("a.subset")} AS subset, n_features, pos_count FROM lossless AS a
WHERE NOT EXISTS (
    SELECT 1 FROM lossless AS b
    WHERE b.n_features < a.n_features AND list_has_all(a.subset, b.subset))
"""

NEAR_REDUCTS = f"""
WITH {INSPECTIONS}, {all_subsets(8, include_full=True)}, {scores("sets")}
SELECT target_pct, {_SUBSET}, n_features, pos_count
FROM scores, (VALUES (50), (80), (90), (95), (100)) AS targets(target_pct)
WHERE 100 * pos_count >= target_pct * (SELECT pos_count FROM scores WHERE n_features = 8)
QUALIFY n_features = min(n_features) OVER (PARTITION BY target_pct)
"""

VARIABLE_PRECISION_REDUCTS = f"""
WITH {INSPECTIONS}, {all_subsets(8)},
shares AS (
    SELECT subset, {project_subset("subset")} AS key, label, count(*) AS n FROM decisions, sets GROUP BY ALL),
classes AS (SELECT subset, key, sum(n) AS size, max(n) AS majority FROM shares GROUP BY ALL),
tolerant AS (
    SELECT subset, len(subset)::INTEGER AS n_features,
           sum(size * (10 * majority >= 9 * size)::INTEGER)::BIGINT AS tolerant_count
    FROM classes GROUP BY ALL)
SELECT {_SUBSET}, n_features, tolerant_count,
       rank() OVER (ORDER BY tolerant_count DESC, n_features) = 1 AS is_reduct
FROM tolerant QUALIFY tolerant_count = max(tolerant_count) OVER (PARTITION BY n_features)
"""

REDUCTS_PER_SITE = f"""
WITH {INSPECTIONS}, {all_subsets(8)}, {scores("sets", by="site")}
SELECT site, {_SUBSET}, pos_count, n_rows FROM scores WHERE site IS NOT NULL
QUALIFY rank() OVER (PARTITION BY site ORDER BY pos_count DESC, n_features) = 1
"""

CANDIDATE_SUBSETS = f"""
WITH {_PLANNED_SEARCH}
SELECT iteration, block, {_SUBSET}, n_features, n_classes, pos_count FROM ranked
"""

BEST_SUBSETS = f"""
WITH {_PLANNED_SEARCH}
SELECT iteration, block, {_SUBSET}, n_features, pos_count FROM ranked
QUALIFY pos_count = max(pos_count) OVER (PARTITION BY iteration, block)
"""

BLOCK_REDUCTS = f"""
WITH {_PLANNED_SEARCH}
SELECT iteration, block, {_SUBSET}, pos_count, picked FROM ranked WHERE is_reduct
"""

PICK_REDUCTS = f"""
WITH {CODED}, {selection(n_blocks=6)}
SELECT iteration, block, {_SUBSET}, pos_count,
       (count(*) OVER (PARTITION BY iteration, block))::INTEGER AS n_tied
FROM ranked WHERE is_reduct QUALIFY picked
"""

_SELECT_REDUCT_UNIONS = f"""
SELECT iteration, {text("list(feature) FILTER (feature IS NOT NULL)")} AS selection,
       count(feature)::INTEGER AS n_selected
FROM (SELECT DISTINCT iteration FROM blocks) LEFT JOIN chosen USING (iteration)
GROUP BY iteration
"""

UNION_REDUCTS = f"WITH {_PLANNED_SEARCH} {_SELECT_REDUCT_UNIONS}"

UNION_REDUCTS_COMPLEMENT = f"""
WITH {CODED}, {PLANNED_BLOCKS}, {block_candidates()}, {scores("sets")}, {pick_best_subsets(COMPLEMENT)}
{_SELECT_REDUCT_UNIONS}
"""

INTERSECT_SELECTIONS = f"""
WITH {_PLANNED_SEARCH},
ballots AS (SELECT * FROM (SELECT DISTINCT iteration FROM blocks), range(24) AS features(feature))
SELECT feature::INTEGER AS feature, count(run)::INTEGER AS votes,
       min(iteration) FILTER (run IS NULL) AS first_miss, count(run) = count(*) AS selected
FROM ballots LEFT JOIN chosen USING (iteration, feature) GROUP BY feature
"""
