"""What a job hands back. Bad inputs never stop a job; they are counted, logged and listed."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, struct

from shardwright.scratch import materialize_measured

_log = logging.getLogger("shardwright")
_EXPECTED_OUTCOMES = {"ok", "ignored", "excluded"}
_ERROR_OUTCOMES = "no_content empty unreadable truncated bad_length bad_data not_example no_label".split()


@dataclass(frozen=True)
class Report:
    """``outcomes`` has a row per input of one step; ``counts`` sums them up by outcome."""

    step: str
    outcomes: DataFrame
    counts: dict[str, int]
    measures: tuple[int, ...] = ()

    @classmethod
    def of(
        cls, step: str, outcomes: DataFrame, counts: dict[str, int] | None = None
    ) -> Report:
        """Count the handful of outcomes and log them, as a warning if any input was faulty."""
        if counts is None:
            counts = dict(outcomes.groupBy("outcome").count().collect())
        report = cls(step, outcomes, dict(sorted(counts.items())))
        _log.log(
            (
                logging.INFO
                if _EXPECTED_OUTCOMES.issuperset(report.counts)
                else logging.WARNING
            ),
            report,
        )
        return report

    @classmethod
    def stored(cls, step: str, outcomes: DataFrame, *measures: Column) -> Report:
        """Materialize the outcomes. The usual ones are counted on the way, which saves a job.

        So are ``measures``, further whole-number aggregates that count as 0 if null.
        """
        usual = [*sorted(_EXPECTED_OUTCOMES), *_ERROR_OUTCOMES]
        tallies = ", ".join(f"count_if(outcome = '{name}')" for name in usual)
        table, ((total, *counts), *measured) = materialize_measured(
            outcomes, struct(expr(f"array(count(*), {tallies})"), *measures)
        )
        found = {name: count for name, count in zip(usual, counts) if count}
        report = cls.of(step, table, found if sum(counts) == total else None)
        return replace(report, measures=tuple(value or 0 for value in measured))

    @property
    def accepted(self) -> DataFrame:
        return self.outcomes.where("outcome = 'ok'").drop("outcome")

    @property
    def n_accepted(self) -> int:
        return self.counts.get("ok", 0)

    @property
    def accepts_most(self) -> bool:
        return 2 * self.n_accepted > sum(self.counts.values())

    @property
    def skipped(self) -> DataFrame:
        return self.outcomes.where("outcome != 'ok'")

    def __str__(self) -> str:
        counts = ", ".join(
            f"{count} {outcome}" for outcome, count in self.counts.items()
        )
        return f"{self.step}: {counts or 'no input'}"


@dataclass(frozen=True)
class JobResult:
    """``written`` has a row per record or file in the output; ``reports`` one entry per step."""

    written: DataFrame
    reports: list[Report]

    @property
    def report(self) -> Report:
        """The report of the last step, which for most jobs is the only one."""
        return self.reports[-1]
