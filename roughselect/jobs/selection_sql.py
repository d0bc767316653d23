"""DuckDB SQL equivalents of the jobs in :mod:`roughselect.jobs.selection`."""

from roughselect.jobs.datasets import INSPECTION_COLUMNS
from roughselect.jobs.datasets_sql import (
    CODED,
    INSPECTIONS,
    MIXED_RECORDS,
    SPECTRA,
    SPECTRA_RECORDS,
    binned,
    block_candidates,
    line_records,
    pick_best_subsets,
    scores,
    seeded_blocks,
    selection,
    text,
)

SELECT_FEATURES = (
    f"WITH {MIXED_RECORDS}, {binned()}, {selection(n_blocks=3)} SELECT * FROM votes"
)

SELECT_FEATURES_NUMERIC = f"""
WITH {line_records("numeric_lines", " ", "len(fields) - 1")}, {binned()}, {selection(n_blocks=20)}
SELECT * FROM votes
"""

SELECT_FEATURES_CATEGORICAL = f"""
WITH {line_records("category_lines", "[;|]", "0")},
decisions AS MATERIALIZED (SELECT cats AS features, label FROM records), {selection(n_blocks=1)}
SELECT * FROM votes
"""

SELECT_FEATURES_NAMED_COLUMNS = f"""
WITH {INSPECTIONS}, {selection(n_blocks=2)}
SELECT feature, {INSPECTION_COLUMNS.features}[feature + 1] AS column_name, votes, selected
FROM votes
"""

SELECT_FEATURES_FULL_BLOCKS = f"""
WITH {CODED}, {selection(n_blocks=5, spread=True, include_full=True)} SELECT * FROM votes
"""

SELECT_FEATURES_RESUMED = f"""
WITH {SPECTRA}, {selection(n_blocks=10)}
SELECT iteration::INTEGER AS iteration, {text("list(feature)")} AS picked,
       {text("list(feature) FILTER (so_far = iteration + 1)")} AS surviving
FROM (SELECT *, count(*) OVER (PARTITION BY feature ORDER BY iteration) AS so_far FROM chosen)
GROUP BY iteration
"""


def _parse_int_argument(column: str, default: int) -> str:
    is_integer = f"regexp_full_match({column}, '[+-]?[0-9]+')"
    return f"coalesce(CASE WHEN {is_integer} THEN try_cast({column} AS INTEGER) END, {default})"


SELECTION_REPORT = f"""
WITH requests AS (
    SELECT request_id, coalesce(nullif({_parse_int_argument("r.n_blocks", 1)}, 0), 1) AS n_blocks,
           {_parse_int_argument("r.n_iterations", 10)} AS n_iterations,
           {_parse_int_argument("r.n_buckets", 10)} AS n_buckets
    FROM run_requests AS r),
accepted AS MATERIALIZED (
    SELECT * FROM requests
    WHERE n_iterations > 0 AND n_buckets > 0 AND 50 // n_blocks BETWEEN 2 AND 12),
{SPECTRA_RECORDS}, {binned(bucket_counts="SELECT DISTINCT n_buckets FROM accepted")},
{seeded_blocks("50", "SELECT request_id, 42, n_blocks, n_iterations FROM accepted")},
{block_candidates()}, {scores("sets", by="n_buckets", name="bucket_scores")},
scores AS (SELECT request_id AS run, s.* FROM bucket_scores AS s JOIN accepted USING (n_buckets)),
{pick_best_subsets()},
selections AS (
    SELECT request_id, {text("list(feature) FILTER (votes = n_iterations)")} AS selection
    FROM accepted
    JOIN (SELECT run, feature, count(*) AS votes FROM chosen GROUP BY ALL) ON run = request_id
    GROUP BY request_id)
SELECT * FROM requests LEFT JOIN selections USING (request_id)
"""

WRITE_REDUCED_FILE = f"""
WITH {MIXED_RECORDS}, {binned()}, {selection(n_blocks=3)},
kept AS (SELECT list(feature ORDER BY feature) AS subset FROM votes WHERE selected)
SELECT line_id,
       array_to_string(list_concat([fields[f + 1] FOR f IN subset], [label]), ',') AS reduced
FROM records, kept
"""
