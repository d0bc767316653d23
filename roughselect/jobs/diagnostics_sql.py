"""DuckDB SQL reference queries for :mod:`roughselect.jobs.diagnostics`."""

from roughselect.jobs.datasets_sql import (
    CODED,
    INSPECTION_RECORDS,
    INSPECTIONS,
    PLANNED_BLOCKS,
    SPECTRA,
    all_subsets,
    binned,
    block_search,
    scores,
    seeded_blocks,
    text,
)

FEATURE_BLOCKS = f"""
WITH {CODED}, {seeded_blocks("24", "SELECT 0, 42, 5, 10")},
sets AS (
    SELECT iteration::INTEGER AS iteration, (place // 4)::INTEGER AS block,
           list(f ORDER BY place) AS subset
    FROM shuffles GROUP BY ALL),
{scores("sets")}
SELECT iteration, block, array_to_string(subset, ',') AS members, block < 5 AS searched,
       n_classes, pos_count
FROM sets JOIN scores USING (subset)
"""

SELECTION_INFORMATION_LOSS = f"""
WITH {CODED}, {PLANNED_BLOCKS}, {block_search()},
iterations AS (
    SELECT iteration, row_number() OVER (ORDER BY iteration) AS number
    FROM (SELECT DISTINCT iteration FROM blocks)),
tallied AS (SELECT *, count(*) OVER (PARTITION BY feature ORDER BY iteration) AS votes FROM chosen),
steps AS (
    SELECT iteration,
           coalesce(list(feature ORDER BY feature) FILTER (feature IS NOT NULL), []) AS picked,
           coalesce(list(feature ORDER BY feature) FILTER (votes = number), []) AS surviving
    FROM iterations LEFT JOIN tallied USING (iteration) GROUP BY iteration),
outcomes AS (SELECT unnest([picked, surviving, range(24)]) AS subset FROM steps),
{scores("outcomes", name="outcome_scores")}
SELECT iteration, p.n_features AS n_picked, p.pos_count AS picked_pos,
       s.n_features AS n_surviving, s.pos_count AS surviving_pos,
       (SELECT pos_count FROM outcome_scores WHERE n_features = 24) - s.pos_count AS loss
FROM steps JOIN outcome_scores AS p ON p.subset = picked
JOIN outcome_scores AS s ON s.subset = surviving
"""

BUCKET_COUNT_SWEEP = f"""
WITH {INSPECTION_RECORDS}, {binned(bucket_counts="SELECT unnest([2, 5, 10, 20, 50])")},
{all_subsets(4, include_full=True)}, {scores("sets", by="n_buckets")}
SELECT n_buckets, {text("subset")} AS subset, n_classes, pos_count FROM scores
"""

BLOCK_COUNT_SWEEP = f"""
WITH {CODED}, sweep AS (SELECT unnest([4, 5, 6, 8, 12]) AS run),
{seeded_blocks("24", "SELECT run, 42, run, 10 FROM sweep")}, {block_search()},
outcomes AS (
    SELECT run, coalesce(list(feature ORDER BY feature) FILTER (votes = 10), []) AS subset
    FROM (SELECT run, feature, count(*) AS votes FROM chosen GROUP BY ALL) GROUP BY run),
{scores("outcomes", name="outcome_scores")}
SELECT run AS n_blocks, {text("subset")} AS selection, n_features AS n_selected, pos_count
FROM outcomes JOIN outcome_scores USING (subset)
"""

SELECTION_SEED_STABILITY = f"""
WITH {SPECTRA}, {seeded_blocks("50", "SELECT r, r, 12, 10 FROM range(42, 47) AS seeds(r)")},
{block_search()}
SELECT feature::INTEGER AS feature, coalesce(sum(n), 0)::INTEGER AS votes,
       (count(*) FILTER (n = 10))::INTEGER AS n_seeds
FROM range(50) AS features(feature)
LEFT JOIN (SELECT run, feature, count(*) AS n FROM chosen GROUP BY ALL) USING (feature)
GROUP BY feature
"""


def _leave_one_out(n_features: int) -> str:
    """Build the ``sets`` CTE: each leave-one-out feature subset, then the full feature set."""
    return f"""
    sets AS (SELECT g::INTEGER AS feature, [f FOR f IN range({n_features}) IF f <> g] AS subset
             FROM range({n_features + 1}) AS dropped(g))"""


MONTHLY_FEATURE_DRIFT = f"""
WITH {INSPECTIONS}, {_leave_one_out(8)},
dated AS (
    SELECT features, label, date_trunc('month', measured_at)::DATE AS month_start
    FROM decisions WHERE measured_at IS NOT NULL),
{scores("sets", by="month_start", table="dated")},
losses AS (
    SELECT month_start, feature, n_rows,
           max(pos_count) FILTER (feature = 8) OVER (PARTITION BY month_start) - pos_count AS loss
    FROM sets JOIN scores USING (subset))
SELECT *, (rank() OVER (PARTITION BY month_start ORDER BY loss DESC))::INTEGER AS place
FROM losses WHERE feature < 8
"""

CORE_FEATURES = f"""
WITH {CODED}, {_leave_one_out(24)}, {scores("sets")},
whole AS (SELECT pos_count AS full_count FROM scores WHERE n_features = 24)
SELECT feature, pos_count AS pos_without, full_count - pos_count AS loss, loss > 0 AS in_core
FROM sets JOIN scores USING (subset), whole WHERE feature < 24
"""

FEATURE_PAIR_SYNERGY = f"""
WITH {SPECTRA},
cells AS (
    SELECT *, count(DISTINCT label) OVER (PARTITION BY feature, code) = 1 AS alone
    FROM (SELECT sample_id, label, f::INTEGER AS feature, codes[f + 1] AS code
          FROM decisions, range(50) AS bands(f))),
classes AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.code, b.code,
           a.alone OR b.alone AS alone, count(*) * (min(a.label) = max(a.label))::INTEGER AS certain
    FROM cells AS a JOIN cells AS b ON a.sample_id = b.sample_id AND a.feature < b.feature
    GROUP BY ALL)
SELECT feature_a, feature_b, sum(certain)::BIGINT AS pos_count,
       sum(certain * (NOT alone)::INTEGER)::BIGINT AS joint_only
FROM classes GROUP BY ALL
"""

REDUNDANT_FEATURES = """
WITH given_codes AS (
    SELECT g::INTEGER AS given_feature, t::INTEGER AS target_feature, features[g + 1] AS code,
           count(*) AS n, min(features[t + 1]) = max(features[t + 1]) AS fixed
    FROM coded_rows, range(24) AS given(g), range(24) AS target(t) WHERE g <> t GROUP BY ALL)
SELECT given_feature, target_feature, sum(n * fixed::INTEGER)::BIGINT AS n_determined,
       sum(n * fixed::INTEGER) = sum(n) AS redundant
FROM given_codes GROUP BY ALL
"""
