"""DuckDB SQL reference queries for :mod:`roughselect.jobs.validation`."""

from roughselect.jobs.datasets_sql import (
    INSPECTION_RECORDS,
    SPECTRA,
    all_subsets,
    block_candidates,
    project_subset,
    pick_best_subsets,
    scores,
    seeded_blocks,
    text,
)

INFORMATION_GAIN_BASELINE = f"""
WITH {SPECTRA},
cells AS (
    SELECT f::INTEGER AS feature, codes[f + 1] AS code, label, count(*)::DOUBLE AS n
    FROM decisions, range(50) AS bands(f) GROUP BY ALL),
margins AS (
    SELECT *, sum(n) OVER (PARTITION BY feature) AS total,
           sum(n) OVER (PARTITION BY feature, code) AS of_code,
           sum(n) OVER (PARTITION BY feature, label) AS of_label
    FROM cells),
gains AS (
    SELECT feature, round(sum(n / total * log2(n * total / (of_code * of_label))), 9) AS info_gain
    FROM margins GROUP BY feature),
sets AS (
    SELECT *, list(feature) OVER (ORDER BY info_gain DESC, feature) AS subset FROM gains),
{scores("sets")}
SELECT feature, info_gain, n_features AS place, pos_count,
       n_features <= (SELECT first(n_features ORDER BY pos_count DESC, n_features)
                      FROM scores) AS kept
FROM sets JOIN scores USING (subset)
"""

SHUFFLED_LABEL_CONTROL = f"""
WITH dealt AS (SELECT label, row_number() OVER (ORDER BY row_id) AS i FROM coded_rows),
drawn AS (
    SELECT run, features,
           row_number() OVER (PARTITION BY run ORDER BY md5(concat_ws(':', run, row_id))) AS i
    FROM coded_rows, range(1, 6) AS runs(run)),
decisions AS MATERIALIZED (
    SELECT 0 AS run, features, label FROM coded_rows
    UNION ALL SELECT run, features, label FROM drawn JOIN dealt USING (i)),
{seeded_blocks("24", "SELECT r, 42, 4, 10 FROM range(6) AS numbers(r)")}, {block_candidates()},
scored AS (SELECT subset FROM sets UNION SELECT []), {scores("scored", by="run")}, {pick_best_subsets()},
drops AS (
    SELECT run, feature, pos_count AS picked_pos, [f FOR f IN subset IF f <> feature] AS subset
    FROM (SELECT *, unnest(subset) AS feature FROM ranked WHERE picked)),
losses AS (
    SELECT run, feature, picked_pos - pos_count AS loss FROM drops JOIN scores USING (run, subset))
SELECT run::INTEGER AS run_no, feature::INTEGER AS feature, count(loss)::INTEGER AS votes,
       count(loss) = 10 AS selected, coalesce(sum(loss), 0)::BIGINT AS contribution
FROM (FROM range(6) AS runs(run), range(24) AS features(feature))
LEFT JOIN losses USING (run, feature) GROUP BY run, feature
"""

BACKTEST_MONTHLY_REFITS = f"""
WITH {INSPECTION_RECORDS},
dated AS (SELECT date_trunc('month', arrived_at)::DATE AS arrived, reals, cats, label FROM records),
replayed AS (
    SELECT *, arrived < month_start AS trains
    FROM dated JOIN (SELECT DISTINCT arrived AS month_start FROM dated) ON arrived <= month_start),
ranges AS (
    SELECT month_start, i, min(x) FILTER (isfinite(x)) AS lo, max(x) FILTER (isfinite(x)) AS hi
    FROM (SELECT month_start, unnest(reals) AS x, generate_subscripts(reals, 1) AS i
          FROM replayed WHERE trains)
    GROUP BY ALL),
extremes AS (
    SELECT month_start, list(lo ORDER BY i) AS lo, list(hi ORDER BY i) AS hi
    FROM ranges GROUP BY ALL),
coded AS MATERIALIZED (
    SELECT month_start, trains, label,
           [CASE WHEN x IS NULL OR isnan(x) THEN -1
                 ELSE len([k FOR k IN range(10) IF lo[i] + ((hi[i] - lo[i]) / 10) * k < x]) END
            FOR x, i IN reals]::VARCHAR[] || cats AS features
    FROM replayed JOIN extremes USING (month_start)),
decisions AS (FROM coded WHERE trains), {all_subsets(8)}, {scores("sets", by="month_start")},
models AS (
    SELECT month_start, subset, {text("subset")} AS selection, pos_count AS train_pos FROM scores
    QUALIFY row_number() OVER (
        PARTITION BY month_start
        ORDER BY pos_count DESC, n_features, md5('42:0:0:' || selection)) = 1),
keyed AS (SELECT *, {project_subset("subset")} AS class FROM coded JOIN models USING (month_start)),
certain AS (
    SELECT month_start, class, min(label) AS predicted FROM keyed WHERE trains
    GROUP BY month_start, class HAVING min(label) = max(label))
SELECT month_start, selection, train_pos, count(*) AS n_rows, count(predicted) AS n_covered,
       count(*) FILTER (predicted = label) AS n_correct
FROM keyed LEFT JOIN certain USING (month_start, class) WHERE NOT trains GROUP BY ALL
"""
