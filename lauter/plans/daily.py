"""Resumable daily job that runs extract, load, build, assert and validate for one run date."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from lauter.errors import JobFailed
from lauter.operators.assertions import Violations
from lauter.operators.expectations import Suite
from lauter.plans.build import build_layers
from lauter.plans.checks import assert_layers, validate_raw
from lauter.plans.extract import extract
from lauter.plans.load import load_raw
from lauter.plans.warehouse import Warehouse
from lauter.sources.api import PageSource
from lauter.sources.tables import NotPublishedError

log = logging.getLogger(__name__)

STAGES = ("extract", "load", "build", "assert", "validate")
_RUN_STATUS = {"assert": "assertions_failed", "validate": "expectations_failed"}


@dataclass(frozen=True)
class StageResult:
    """The outcome of a stage: succeeded, failed or skipped.

    `result_count` is the number of records landed, rows loaded, states summarized or checks failed.
    `raw_version` is the version of the raw table when the stage ended.
    """

    stage_no: int
    stage: str
    status: str
    result_count: int | None
    raw_version: int
    message: str = ""
    reused: bool = False


class StageLog:
    """Checkpoint log for a run date. Each save writes a new file; the latest is authoritative."""

    def __init__(self, warehouse: Warehouse, run_date: date):
        self.spark = warehouse.spark
        self.folder = warehouse.folder(f"runs/{run_date}")

    def load(self) -> list[StageResult]:
        """Return the latest run's stage results in execution order."""
        contents = map(self.folder.read_text, self.folder.names()[-1:])
        return [
            StageResult(**json.loads(line))
            for text in contents
            for line in text.splitlines()
        ]

    def save(self, stages: list[StageResult]) -> None:
        """Write the results of the finished stages to a new checkpoint file."""
        json_lines = "\n".join(json.dumps(asdict(stage)) for stage in stages)
        self.folder.create_text(f"{len(self.folder.names()):06}.json", json_lines)

    def read(self) -> DataFrame:
        """Return the latest run's stage results as a DataFrame."""
        schema = "stage_no int, stage string, status string, result_count bigint, reused boolean"
        paths = [f"{self.folder.path}/{name}" for name in self.folder.names()[-1:]]
        return self.spark.read.schema(schema).json(paths)

    def run_status(self) -> str:
        """Return the latest run's status: `unfinished`, `passed` or a stage-specific failure."""
        stages = self.load()
        failed_stage = next(
            (result.stage for result in stages if result.status == "failed"), None
        )
        if failed_stage:
            return _RUN_STATUS.get(failed_stage, f"{failed_stage}_failed")
        return "passed" if len(stages) == len(STAGES) else "unfinished"


@dataclass(frozen=True)
class DailyRun:
    """The job for one run date. `clock` sets ingestion, processing and run times (default: now).

    The summary is published before validation, and a failed check does not roll it back. To
    validate before publishing, see `lauter.plans.fallback.publish_latest_valid_files`.
    """

    warehouse: Warehouse
    run_date: date
    source: PageSource
    suite: Suite | None = None
    clock: datetime | None = None
    retries: int = 2
    retry_delay_seconds: float = 300
    handwritten: Mapping[str, Violations] | None = None

    @property
    def ledger(self) -> StageLog:
        """The stage log for this run date."""
        return StageLog(self.warehouse, self.run_date)

    def run(self, until: str = STAGES[-1]) -> list[StageResult]:
        """Resume from the first unfinished stage, or start a new run if the date's last run ended.

        A stage is checkpointed only after its output is published. If a stage fails, the remaining
        stages are skipped and `JobFailed` is raised.
        """
        stage_log = self.ledger
        raw_table = self.warehouse.table("raw")
        results = _get_reusable_stages(stage_log.load(), raw_table.version().number)
        requested_stages = STAGES[: STAGES.index(until) + 1]
        for stage in requested_stages[len(results) :]:
            try:
                status, count, message = "succeeded", self._with_retries(stage), ""
            except JobFailed as error:
                status, count, message = "failed", error.count, str(error)
            version = raw_table.version().number
            results.append(
                StageResult(len(results) + 1, stage, status, count, version, message)
            )
            if status == "failed":
                remaining = enumerate(
                    requested_stages[len(results) :], len(results) + 1
                )
                stage_log.save(
                    results
                    + [
                        StageResult(*entry, "skipped", None, version)
                        for entry in remaining
                    ]
                )
                raise JobFailed(message, count)
            stage_log.save(results)
        return results

    def run_stage(self, stage: str) -> int:
        """Run a single stage without retries and return its result count."""
        warehouse = self.warehouse
        run_date = self.run_date
        match stage:
            case "extract":
                return extract(self.source, warehouse, run_date)
            case "load":
                return load_raw(self._snapshot(), warehouse, run_date, self.clock)
            case "build":
                return build_layers(warehouse, self.clock).count()
            case "assert":
                assert_layers(
                    warehouse, run_at=self.clock, handwritten=self.handwritten
                )
            case "validate":
                validate_raw(warehouse, self.suite, self.clock)
            case _:
                raise ValueError(f"Unknown stage {stage!r}; the stages are {STAGES}")
        return 0

    def _snapshot(self) -> DataFrame:
        try:
            return self.warehouse.snapshots().read(self.run_date)
        except NotPublishedError as error:
            raise JobFailed(f"No feed has landed for {self.run_date}") from error

    def _with_retries(self, stage: str) -> int:
        for _ in range(self.retries):
            try:
                return self.run_stage(stage)
            except JobFailed:
                raise
            except Exception:
                log.exception(
                    "%s broke; trying again in %s s", stage, self.retry_delay_seconds
                )
                time.sleep(self.retry_delay_seconds)
        return self.run_stage(stage)


def _get_reusable_stages(
    stages: list[StageResult], raw_version: int
) -> list[StageResult]:
    if len(stages) == len(STAGES):
        return []
    if stages and stages[-1].raw_version != raw_version:
        # Another load has since overwritten the raw table, so only the extract stage is reusable.
        stages = stages[:1]
    return [
        replace(stage, reused=True) for stage in stages if stage.status == "succeeded"
    ]
