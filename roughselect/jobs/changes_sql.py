"""DuckDB reference queries for :mod:`roughselect.jobs.changes`."""

from roughselect.jobs.datasets_sql import SCORED_CANDIDATES, scores

MERGE_CODED_CHANGES = """
WITH winners AS (
    SELECT * FROM coded_changes
    WHERE op = 'delete'
       OR (op = 'upsert' AND label IS NOT NULL AND len(features) = 24 AND list_count(features) = 24)
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT row_id, features, label, change_id FROM winners WHERE op = 'upsert'
UNION ALL
SELECT row_id, features, label, NULL FROM coded_rows ANTI JOIN winners USING (row_id)
"""

RESCORE_AFTER_CHANGES = f"""
WITH {SCORED_CANDIDATES}, merged AS ({MERGE_CODED_CHANGES}),
{scores("sets", table="merged", name="merged_scores")}
SELECT candidate_id, coalesce(scores.pos_count, 0) AS pos_before,
       coalesce(merged_scores.pos_count, 0) AS pos_after
FROM sets LEFT JOIN scores USING (subset) LEFT JOIN merged_scores USING (subset)
"""
