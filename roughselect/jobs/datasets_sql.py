"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

They implement the definitions by brute force, scoring every subset on every row, and share no logic
with the Spark code. Each fragment is a list of common table expressions (CTEs). Most define or read
``decisions``, a table with a ``features`` list and a ``label``. DuckDB list indices are 1-based.
"""


def is_number(expr: str) -> str:
    """Build a predicate that checks whether ``expr`` is a finite ASCII decimal."""
    decimal_pattern = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
    is_finite = f"coalesce(isfinite(try_cast(trim({expr}) AS DOUBLE)), false)"
    return f"(regexp_full_match({expr}, {decimal_pattern}) AND {is_finite})"


def split(table: str, separator: str) -> str:
    """Build a query that splits each line of ``table`` into ``fields``."""
    return f"""
    SELECT line_id, CASE WHEN line = '' THEN [''] WHEN stripped = '' THEN []
                         ELSE regexp_split_to_array(stripped, '{separator}') END AS fields
    FROM (SELECT *, regexp_replace(line, '({separator})+$', '') AS stripped FROM {table})"""


def line_records(
    table: str, separator: str, n_numeric: str, width: int | None = None
) -> str:
    """Build the ``records`` CTE: valid lines with ``width`` fields (default: the first line's)."""
    return f"""
    lines AS ({split(table, separator)}),
    records AS (
        SELECT line_id, fields, [trim(x)::DOUBLE FOR x IN fields[1:{n_numeric}]] AS reals,
               fields[{n_numeric} + 1:-2] AS cats, fields[-1] AS label
        FROM lines
        WHERE len(fields) = {width or "(SELECT arg_min(len(fields), line_id) FROM lines)"}
          AND len([x FOR x IN fields[1:{n_numeric}] IF NOT {is_number("x")}]) = 0)"""


def binned(fitting: str = "true", bucket_counts: str = "SELECT 10") -> str:
    """Build the ``decisions`` CTE: ``records`` under bins fitted on rows matching ``fitting``."""
    return f"""
    ranges AS (
        SELECT i, min(x) FILTER (isfinite(x)) AS lo, max(x) FILTER (isfinite(x)) AS hi
        FROM (SELECT unnest(reals) AS x, generate_subscripts(reals, 1) AS i
              FROM records WHERE {fitting})
        GROUP BY i),
    extremes AS (SELECT list(lo ORDER BY i) AS lo, list(hi ORDER BY i) AS hi FROM ranges),
    coded AS (
        SELECT records.*, n_buckets,
               [CASE WHEN x IS NULL OR isnan(x) THEN -1
                     ELSE len([k FOR k IN range(n_buckets)
                               IF lo[i] + ((hi[i] - lo[i]) / n_buckets) * k < x]) END
                FOR x, i IN reals]::INTEGER[] AS codes
        FROM records, extremes, ({bucket_counts}) AS counts(n_buckets)),
    decisions AS MATERIALIZED (SELECT *, codes::VARCHAR[] || cats AS features FROM coded)"""


def project_subset(subset: str) -> str:
    """Build an expression that selects a row's features at the indices in ``subset``."""
    return f"list_select(features, [f + 1 FOR f IN {subset}])"


def text(subset: str) -> str:
    """Build an expression that formats a list of indices as a sorted, comma-separated string."""
    return f"coalesce(array_to_string(list_sort({subset}), ','), '')"


def scores(
    sets_table: str, by: str = "", table: str = "decisions", name: str = "scores"
) -> str:
    """Build the ``scores`` CTE: equivalence class count and score per distinct ``subset``."""
    by = f"{by}," if by else ""
    return f"""
    {name} AS MATERIALIZED (
        SELECT {by} subset, len(subset)::INTEGER AS n_features, count(*) AS n_classes,
               sum(n)::BIGINT AS n_rows, sum(n * pure::INTEGER)::BIGINT AS pos_count
        FROM (SELECT {by} subset, count(*) AS n, min(label) = max(label) AS pure
              FROM {table}, (SELECT DISTINCT subset FROM {sets_table})
              GROUP BY {by} subset, {project_subset("subset")})
        GROUP BY ALL)"""


def all_subsets(n_features: int, include_full: bool = False) -> str:
    """Build the ``sets`` CTE: all non-empty proper feature subsets, and optionally the full set."""
    return f"""
    sets AS (SELECT [f FOR f IN range({n_features}) IF (mask >> f) & 1 = 1] AS subset
             FROM range(1, {2**n_features - (not include_full)}) AS masks(mask))"""


def seeded_blocks(n_features: str, runs_query: str, spread: bool = False) -> str:
    """Build the ``blocks`` CTE from seeded shuffles of the features.

    ``runs_query`` must return the run id, seed, block count and iteration count.
    """
    return f"""
    shuffles AS (
        SELECT *, ({n_features}) // n_blocks AS width,
               row_number() OVER (PARTITION BY run, iteration
                                  ORDER BY md5(concat_ws(':', seed, iteration, f))) - 1 AS place
        FROM (SELECT *, unnest(range(n_iterations)) AS iteration
              FROM ({runs_query}) AS runs(run, seed, n_blocks, n_iterations)),
             (SELECT unnest(range(({n_features}))) AS f)),
    blocks AS (
        SELECT run, seed, iteration, list(f ORDER BY f) AS members,
               CASE WHEN place < n_blocks * width THEN place // width
                    ELSE place - n_blocks * width END AS block
        FROM shuffles WHERE {spread} OR place < n_blocks * width
        GROUP BY ALL)"""


def block_candidates(include_full: bool = False) -> str:
    """Build the ``sets`` CTE: the candidate subsets of each block in ``blocks``."""
    return f"""
    sets AS (
        SELECT run, seed, iteration, block,
               [f FOR f, i IN members IF (mask >> (i - 1)) & 1 = 1] AS subset
        FROM (SELECT *, unnest(range(1, (1 << len(members)) - {int(not include_full)})) AS mask
              FROM blocks))"""


def pick_best_subsets(score_expr: str = "pos_count") -> str:
    """Build the ``ranked`` and ``chosen`` CTEs, which select the best subset of each block."""
    return f"""
    ranked AS (
        SELECT *,
               rank() OVER (PARTITION BY run, iteration, block
                            ORDER BY {score_expr} DESC, n_features) = 1 AS is_reduct,
               row_number() OVER (
                   PARTITION BY run, iteration, block
                   ORDER BY {score_expr} DESC, n_features,
                            md5(concat_ws(':', seed, iteration, block, {text("subset")}))
               ) = 1 AS picked
        FROM sets NATURAL JOIN scores),
    chosen AS (SELECT run, iteration, unnest(subset) AS feature FROM ranked WHERE picked)"""


def block_search(include_full: bool = False) -> str:
    """Build the CTEs that derive the ``chosen`` features from ``blocks`` and ``decisions``."""
    return f"{block_candidates(include_full)}, {scores('sets')}, {pick_best_subsets()}"


def selection(n_blocks: int, spread: bool = False, include_full: bool = False) -> str:
    """Build the ``votes`` CTE: feature selection on ``decisions`` with 10 iterations, seed 42."""
    n_features = "SELECT max(len(features)) FROM decisions"
    return f"""
    {seeded_blocks(n_features, f"SELECT 0, 42, {n_blocks}, 10", spread)},
    {block_search(include_full)},
    votes AS (
        SELECT feature::INTEGER AS feature, count(iteration)::INTEGER AS votes,
               count(iteration) = 10 AS selected
        FROM (SELECT unnest(range(({n_features}))) AS feature) LEFT JOIN chosen USING (feature)
        GROUP BY feature)"""


def cut_code(reading: str) -> str:
    """Build an expression that bins an inspection's ``reading`` using ``cut_points``."""
    return f"""
    CASE WHEN {reading} IS NULL OR isnan({reading}) THEN -1
         ELSE (SELECT count(DISTINCT edge) FROM cut_points
               WHERE reading = '{reading}' AND isfinite(edge) AND edge < {reading}) END::INTEGER"""


MIXED_RECORDS = line_records("mixed_lines", ",", "8")

ALL_INSPECTIONS = """
    SELECT *, [temperature, vibration, pressure, clearance] AS reals,
           [alarm, material, shift, firmware] AS cats
    FROM inspections"""

ALL_SPECTRA = """
    SELECT sample_id, label, [bands[i] FOR i IN range(1, 51)] AS reals, []::VARCHAR[] AS cats
    FROM spectra"""

INSPECTION_RECORDS = f"records AS ({ALL_INSPECTIONS} WHERE label IS NOT NULL)"
SPECTRA_RECORDS = f"records AS ({ALL_SPECTRA} WHERE label IS NOT NULL)"
INSPECTIONS = f"{INSPECTION_RECORDS}, {binned()}"
SPECTRA = f"{SPECTRA_RECORDS}, {binned()}"
CODED = "decisions AS (SELECT * FROM coded_rows)"

VALID_CANDIDATES = """
    sets AS (
        SELECT candidate_id, list_name, list_sort(features) AS subset
        FROM candidate_lists
        WHERE len(features) > 0
          AND len(list_distinct([f FOR f IN features IF f BETWEEN 0 AND 23])) = len(features))"""

SCORED_CANDIDATES = f"{CODED}, {VALID_CANDIDATES}, {scores('sets')}"

PLANNED_BLOCKS = """
    blocks AS (
        SELECT 0 AS run, 42 AS seed, iteration, block, list_sort(features) AS members
        FROM block_plans)"""

COMPLEMENT = "(SELECT count(DISTINCT label) * count(*) FROM coded_rows) - pos_count"
