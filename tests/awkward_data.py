"""Extend the smallest dataset with skew, nulls, duplicates and edge-case rows.

All added rows, including the corrupted lines, are synthetic test data.
"""

import math
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

_LARGE_ID_OFFSET = 9 * 10**15
_EDGE_CASE_NUMBERS = [
    ".5",
    "5.",
    "-0",
    " +1e1 ",
    "1d",
    "0x1p3",
    "١",
    "1 2",
    "\t1",
    "e",
    ".",
    "-1e999",
]
_EDGE_CASE_STRINGS = [
    "",
    " ",
    "?",
    "null",
    "é",
    "é",
    "\uffff",
    "😀",
    "a:b",
    '"',
    "\\",
    "x" * 5000,
]


def _add_line_edge_cases(rows, separator):
    fields = (
        min(rows, key=lambda row: row["line_id"])["line"]
        .replace("|", ";")
        .split(separator)
    )
    variants = [
        [],
        [""] * len(fields),
        fields + [""] * 3,
        fields + ["x"],
        fields[:-1] + [""],
    ]
    variants += [[number, *fields[1:]] for number in _EDGE_CASE_NUMBERS]
    variants += [[*fields[:-2], text, fields[-1]] for text in _EDGE_CASE_STRINGS]
    variants += [[*fields[:-1], text] for text in _EDGE_CASE_STRINGS]
    variants += [fields] * (len(rows) // 2)
    return rows + [
        {"line_id": _LARGE_ID_OFFSET + 7 * i, "line": separator.join(variant)}
        for i, variant in enumerate(variants)
    ]


def _inject_nulls(rows, columns, rng):
    return [
        row | {name: None for name in columns if rng.random() < 0.1} for row in rows
    ]


def _add_inspection_edge_cases(rows, rng):
    required_cols = ("inspection_id", "machine_id", "arrived_at")
    nullable_cols = [name for name in rows[0] if name not in required_cols]
    extra_rows = _inject_nulls(rng.sample(rows, 150), nullable_cols, rng)
    base_row = next(row for row in rows if row["label"] and row["measured_at"])
    extra_rows += [
        base_row | {"alarm": text, "label": text, "site": text}
        for text in _EDGE_CASE_STRINGS
    ]
    extra_rows += [base_row | {"material": f"alloy {i}"} for i in range(300)]
    extra_rows += [
        base_row | {"temperature": x}
        for x in (0.0, -0.0, 75.0, math.inf, -math.inf, math.nan)
    ]
    timestamps = (
        datetime(2025, 4, 1),
        datetime(2025, 3, 30, 23, 59, 59),
        datetime(1999, 12, 31),
    )
    extra_rows += [
        base_row | {"measured_at": ts, "arrived_at": ts, "label": "scrap"}
        for ts in timestamps
    ]
    extra_rows = [
        row | {"inspection_id": _LARGE_ID_OFFSET - i}
        for i, row in enumerate(extra_rows)
    ]
    return rows + extra_rows + [base_row] * len(rows)


def _add_spectra_edge_cases(rows, rng):
    base_row = next(
        row for row in rows if row["label"] and len(row["bands"] or []) == 50
    )
    band_variants = [
        None,
        [],
        [1.0],
        [None] * 50,
        [math.nan] * 50,
        [math.inf] * 50,
        [-math.inf] * 50,
    ]
    extra_rows = [
        {"bands": bands, "label": label}
        for bands in band_variants
        for label in ("", "😀", None)
    ]
    extra_rows += [
        base_row | {"label": rng.choice(["\uffff", base_row["label"]])}
        for _ in range(80)
    ]
    return rows + [row | {"sample_id": -i} for i, row in enumerate(extra_rows)]


def _add_coded_row_edge_cases(rows, rng):
    base_row = rows[0]
    extra_rows = [
        base_row | {"label": rng.choice([0, 0, 0, 1])} for _ in range(len(rows) // 2)
    ]
    extra_rows += [
        {"features": [code] * 24, "label": -7} for code in (2**31 - 1, -(2**31), -2)
    ]
    extra_rows += [
        row
        | {"features": [-1 if rng.random() < 0.2 else code for code in row["features"]]}
        for row in rng.sample(rows, 30)
    ]
    return rows + [row | {"row_id": -i} for i, row in enumerate(extra_rows)]


def _add_coded_change_edge_cases(rows, rng):
    upsert = next(
        row
        for row in rows
        if row["op"] == "upsert" and len(row["features"] or []) == 24
    )
    extra_rows = [
        upsert | {"row_id": -1, "op": rng.choice(["upsert", "delete"])}
        for _ in range(70)
    ]
    extra_rows += [
        upsert | {"row_id": -2, "op": op} for op in ("UPSERT", "delete ", "")
    ]
    extra_rows += [
        upsert | {"row_id": -3, "features": codes}
        for codes in ([99] * 24, [1] * 25, [])
    ]
    extra_rows = [
        row | {"change_id": _LARGE_ID_OFFSET + i} for i, row in enumerate(extra_rows)
    ]
    return rows + extra_rows + extra_rows


def _add_request_edge_cases(rows):
    raw_args = [
        ("0012", "+2", "30"),
        ("4", "1", "2147483648"),
        ("3", "1", "2"),
        ("26", "1", "2"),
    ]
    raw_args += [("-0", "1", "2"), ("25", "1\n", "3"), ("2147483647", "1", "1")]
    columns = ("request_id", "n_blocks", "n_iterations", "n_buckets")
    return rows + [
        dict(zip(columns, (-i, *arguments))) for i, arguments in enumerate(raw_args)
    ]


def _add_document_edge_cases(rows, rng):
    extra_rows = [
        rows[0] | {"text": text, "lang": text[:3]} for text in _EDGE_CASE_STRINGS
    ]
    return (
        _inject_nulls(rows, list(rows[0]), rng)
        + extra_rows
        + [rows[1]] * (len(rows) // 2)
    )


def write_edge_case_tables(source_dir, target_dir):
    rng = random.Random(7)
    extra_cut_points = [
        {"reading": "vibration", "edge": x} for x in (math.nan, math.inf, -math.inf)
    ]
    extra_cut_points += [{"reading": "Temperature", "edge": 60.0}]
    extra_cut_points += [{"reading": "temperature", "edge": -0.0}]
    all_features_candidate = {
        "candidate_id": -1,
        "list_name": "",
        "features": list(range(23, -1, -1)),
    }
    extra_blocks = [
        {"iteration": 20, "block": 3, "features": [14, 4, 9]},
        {"iteration": 30, "block": 0, "features": [6]},
    ]
    transforms = {
        "mixed_lines": lambda rows: _add_line_edge_cases(rows, ","),
        "numeric_lines": lambda rows: _add_line_edge_cases(rows, " "),
        "category_lines": lambda rows: _add_line_edge_cases(rows, ";"),
        "inspections": lambda rows: _add_inspection_edge_cases(rows, rng),
        "spectra": lambda rows: _add_spectra_edge_cases(rows, rng),
        "coded_rows": lambda rows: _add_coded_row_edge_cases(rows, rng),
        "coded_changes": lambda rows: _add_coded_change_edge_cases(rows, rng),
        "lineitem": lambda rows: _inject_nulls(rows, list(rows[0])[1:], rng),
        "candidate_lists": lambda rows: [*rows, all_features_candidate],
        "block_plans": lambda rows: rows + extra_blocks,
        "cut_points": lambda rows: rows + extra_cut_points,
        "run_requests": _add_request_edge_cases,
        "documents": lambda rows: _add_document_edge_cases(rows, rng),
    }
    for name, transform in transforms.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = transform(table.to_pylist())
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
