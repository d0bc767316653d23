"""DuckDB SQL equivalents of the single-step jobs in :mod:`roughselect.jobs.stepwise`."""

from roughselect.jobs.datasets_sql import CODED, SCORED_CANDIDATES, scores, text

FORWARD_CANDIDATES = f"""
WITH {CODED},
sets AS (
    SELECT f::INTEGER AS feature, list_sort(list_distinct([3, 6, 8, f])) AS subset
    FROM range(24) AS features(f)),
{scores("sets")}
SELECT feature, {text("subset")} AS subset, pos_count,
       pos_count - (SELECT pos_count FROM scores WHERE n_features = 3) AS gain
FROM sets JOIN scores USING (subset) WHERE n_features = 4
"""

EXTEND_FROM_POOLS = f"""
WITH {SCORED_CANDIDATES},
extensions AS (
    SELECT candidate_id, iteration, block, feature, pos_count AS own,
           list_sort(list_append(subset, feature)) AS subset
    FROM sets JOIN scores USING (subset),
         (SELECT DISTINCT * FROM (SELECT iteration, block, unnest(features) AS feature
                                  FROM block_plans))
    WHERE NOT list_contains(sets.subset, feature)),
{scores("extensions", name="extended")}
SELECT candidate_id, iteration, block, feature, pos_count, pos_count - own AS gain,
       pos_count = max(pos_count) OVER (PARTITION BY candidate_id, iteration, block) AS best
FROM extensions JOIN extended USING (subset)
"""
