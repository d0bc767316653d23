"""Parse user-supplied arguments and run multiple selections on the same records."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

from roughselect.errors import SettingsError
from roughselect.operators.encoding import Encoding
from roughselect.operators.records import Layout, filter_labelled
from roughselect.operators.selection import Selection, Settings, select
from roughselect.plans.parallelism import spread
from roughselect.plans.reuse import map_concurrently
from roughselect.runs.report import RejectedRun

log = logging.getLogger(__name__)

_INTEGER_PATTERN = re.compile(r"([+-]?)0*([0-9]{1,10})")


def parse_int_or_default(text: str | None, default: int | None) -> int | None:
    """Parse ``text`` as a 32-bit integer (optional sign, then digits), or return ``default``."""
    if text is None:
        return default
    match = _INTEGER_PATTERN.fullmatch(text)
    if match and -(2**31) <= (value := int("".join(match.groups()))) < 2**31:
        return value
    log.warning("%r is not an integer; using the default instead", text)
    return default


def parse_settings(
    n_blocks: str | None, n_iterations: str | None, n_buckets: str | None
) -> Settings:
    """Parse settings, using the default for any argument that is missing or not an integer."""
    defaults = Settings()
    return Settings(
        parse_int_or_default(n_blocks, defaults.n_blocks),
        parse_int_or_default(n_iterations, defaults.n_iterations),
        parse_int_or_default(n_buckets, defaults.n_buckets),
    )


def run_requests(
    records_df: DataFrame,
    layout: Layout,
    requests: Iterable[Settings],
    max_width: int | None = None,
) -> dict[Settings, Selection | RejectedRun]:
    """Return the result of each distinct request. All are validated before any is run.

    The encoding is fitted once and shared, since equal-width bins of any count derive from the
    same minimum and maximum. ``max_width`` is the maximum number of features per block.
    """
    results: dict[Settings, Selection | RejectedRun] = {}
    valid_requests = []
    for settings in dict.fromkeys(requests):
        try:
            settings.check(layout.n_features, max_width)
        except SettingsError as error:
            results[settings] = RejectedRun(settings, str(error))
        else:
            valid_requests.append(settings)
    if valid_requests:
        encoding = Encoding.fit(filter_labelled(records_df), layout)
        repartitioned_df = spread(records_df)

        def run_selection(settings: Settings) -> Selection:
            return select(
                encoding.with_buckets(settings.n_buckets).decision_table(
                    repartitioned_df
                ),
                settings,
            )

        results.update(
            zip(
                valid_requests,
                map_concurrently(
                    records_df.sparkSession, run_selection, valid_requests
                ),
            )
        )
    return results
