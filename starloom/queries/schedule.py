"""Load run dates used by the queries."""

from datetime import date, datetime, time

from starloom.sources.extracts import Extracts

FIRST_RUN_DAY = date(2024, 1, 1)
LAST_RUN_DAY = date(2026, 4, 1)
LAST_RUN_CLOCK = datetime.combine(LAST_RUN_DAY, time.min)
NIGHTLY_RUN_DAYS = (FIRST_RUN_DAY, date(2024, 1, 2), date(2024, 2, 1), LAST_RUN_DAY)


def build_two_run_inputs(extracts: Extracts) -> list[tuple[Extracts, date]]:
    """Return (extracts, run date) pairs for two loads: rows as of the first run, then all rows."""
    return [(extracts.up_to(FIRST_RUN_DAY), FIRST_RUN_DAY), (extracts, LAST_RUN_DAY)]
