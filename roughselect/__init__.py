"""Rough-set feature selection on Spark: find a small set of columns that determines the label."""

from roughselect.errors import ConflictError, InputError, SettingsError
from roughselect.operators.decision_table import DecisionTable
from roughselect.operators.encoding import Encoding
from roughselect.operators.records import Layout, NamedColumns, TextFormat
from roughselect.operators.selection import Selection, Settings, select
from roughselect.runs.report import RunReport
from roughselect.runs.resumable import ResumableSelection
from roughselect.runs.text_files import reduce_lines, select_from_lines
from roughselect.runs.typed_tables import select_from_columns
from roughselect.sources.lines import read_lines
from roughselect.sources.versions import VersionedTable

__all__ = [
    "ConflictError",
    "DecisionTable",
    "Encoding",
    "InputError",
    "Layout",
    "NamedColumns",
    "ResumableSelection",
    "RunReport",
    "Selection",
    "Settings",
    "SettingsError",
    "TextFormat",
    "VersionedTable",
    "read_lines",
    "reduce_lines",
    "select",
    "select_from_columns",
    "select_from_lines",
]
