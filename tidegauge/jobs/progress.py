"""Progress checkpoints for long-running jobs, so that a restart can skip completed steps."""

import logging
from urllib.parse import quote, unquote

from tidegauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class ProgressTracker:
    """Track the completed steps (days or stages) of a named job run, using one empty marker folder per step."""

    def __init__(self, warehouse: Warehouse, job: str, run_id: str):
        self._name = f"{job} '{run_id}'"
        self._markers = (
            warehouse.folder / "progress" / job / f"run={quote(run_id, safe='')}"
        )

    def finished(self) -> set[str]:
        return set(map(unquote, self._markers.names()))

    def mark(self, *steps: object) -> None:
        for step in steps:
            (self._markers / quote(str(step), safe="")).create()
            log.info("%s: finished %s", self._name, step)
