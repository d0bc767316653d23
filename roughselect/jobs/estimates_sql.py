"""DuckDB SQL reference query for the only exact result in :mod:`roughselect.jobs.estimates`."""

from roughselect.jobs.datasets_sql import PLANNED_BLOCKS, block_search, scores, text

SAMPLED_REDUCTS = f"""
WITH decisions AS (SELECT * FROM coded_rows WHERE left(md5(row_id::VARCHAR), 1) IN ('0', '1')),
{PLANNED_BLOCKS}, {block_search()},
winners AS (SELECT * FROM ranked WHERE is_reduct),
{scores("winners", table="coded_rows", name="full_scores")}
SELECT iteration, block, {text("subset")} AS subset, winners.n_rows AS sample_rows,
       winners.pos_count AS sample_pos, full_scores.pos_count AS full_pos
FROM winners JOIN full_scores USING (subset)
"""
