"""Run metadata, settings and step-level auditing for a load."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from operator import attrgetter

from pyspark.sql import DataFrame

from starloom.errors import LoadOrderError
from starloom.functions.dates import ORDER_CALENDAR, Period
from starloom.functions.money import STANDARD_RATES, Rates
from starloom.model.derived import LOAD_AUDIT
from starloom.sources.rows import create_literal_df
from starloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """Metrics for a completed load step. `rows_read` is None when `count_reads` is disabled."""

    load_run: int
    run_day: date
    step: str
    rows_read: int | None
    rows_written: int
    seconds: float

    @property
    def rows_dropped(self) -> int | None:
        return None if self.rows_read is None else self.rows_read - self.rows_written


# Called after each step. A listener can abort the load by raising an exception.
StepListener = Callable[[Step], None]


@dataclass(frozen=True)
class LoadRun:
    """A load run. New dimension versions take effect on `day`; new facts are tagged with `number`.

    Reporting input row counts to `on_step` requires an extra pass over the data. `Audit` needs
    these counts; disable `count_reads` for listeners that do not.
    """

    number: int
    day: date
    calendar: Period = ORDER_CALENDAR
    rates: Rates = STANDARD_RATES
    on_step: StepListener | None = None
    count_reads: bool = True

    @classmethod
    def start(cls, warehouse: Warehouse, day: date, **settings) -> LoadRun:
        """Start the next run, or resume the last one if it was for the same day."""
        with warehouse.transaction() as transaction:
            run_number, last_run_day = transaction.mark(
                "run_number", 0
            ), transaction.mark("run_day", "")
            if day.isoformat() < last_run_day:
                raise LoadOrderError(
                    f"a run for {day} cannot follow the one for {last_run_day}"
                )
            if day.isoformat() > last_run_day:
                run_number += 1
                transaction.set_mark("run_number", run_number)
                transaction.set_mark("run_day", day.isoformat())
        return cls(run_number, day, **settings)

    def step(self, name: str, action: Callable[[], int], *input_dfs: DataFrame) -> int:
        """Run and time a step.

        `action` returns the number of rows written, and `input_dfs` are its main inputs.
        """
        start_time = time.perf_counter()
        rows_written = action()
        seconds = time.perf_counter() - start_time
        log.info(
            "run %d: %s wrote %d rows in %.1f s",
            self.number,
            name,
            rows_written,
            seconds,
        )
        if self.on_step:
            rows_read = (
                sum(df.count() for df in input_dfs) if self.count_reads else None
            )
            self.on_step(
                Step(self.number, self.day, name, rows_read, rows_written, seconds)
            )
        return rows_written


@dataclass
class Audit:
    """Collects step metrics and appends them to the audit table, even if the load fails.

    with Audit(warehouse) as audit:
        run_staged_load(extracts, warehouse, day, on_step=audit.record)
    """

    warehouse: Warehouse
    steps: list[Step] = field(default_factory=list)

    def record(self, step: Step) -> None:
        self.steps.append(step)

    def __enter__(self) -> Audit:
        return self

    def __exit__(self, exc_type: type | None, *exc_details) -> None:
        *step_columns, _ = LOAD_AUDIT.columns
        rows = [
            [*attrgetter(*step_columns)(step), exc_type is not None]
            for step in self.steps
        ]
        with self.warehouse.transaction() as transaction:
            transaction.append(
                LOAD_AUDIT, create_literal_df(transaction.spark, LOAD_AUDIT, rows)
            )
