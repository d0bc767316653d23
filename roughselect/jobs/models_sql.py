"""DuckDB SQL reference query for the only exact result in :mod:`roughselect.jobs.models`."""

from roughselect.jobs.datasets_sql import (
    ALL_SPECTRA,
    binned,
    block_candidates,
    pick_best_subsets,
    scores,
    seeded_blocks,
    text,
)

_TRAINING_FILTER = "label IS NOT NULL AND sample_id % 5 <> 0"

SELECTOR_MODEL = f"""
WITH records AS ({ALL_SPECTRA}), {binned(fitting=_TRAINING_FILTER)},
training AS (SELECT * FROM decisions WHERE {_TRAINING_FILTER}),
{seeded_blocks("50", "SELECT 0, 42, 10, 10")}, {block_candidates()},
{scores("sets", table="training")}, {pick_best_subsets()},
kept AS (
    SELECT coalesce(list(feature ORDER BY feature), []) AS subset
    FROM (SELECT feature FROM chosen GROUP BY feature HAVING count(*) = 10))
SELECT sample_id, {text("subset")} AS selection, [decisions.codes[f + 1] FOR f IN subset] AS codes
FROM decisions, kept WHERE sample_id % 5 = 0
"""
