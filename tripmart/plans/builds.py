"""Versioning, publishing and rollback of one year's clean layer builds."""

import logging

from pyspark.sql import SparkSession

from tripmart.operators.constraints import ConstraintViolation
from tripmart.plans.clean_layer import CleanLayer
from tripmart.plans.raw_layer import RawLayer
from tripmart.sources.journal import Journal

log = logging.getLogger(__name__)


class CleanBuildManager:
    """Manages builds numbered from 1, each in its own folder and namespace.

    Follows write-audit-publish: a build is written and validated alongside the current one, then a single
    journal write publishes all six tables atomically. Readers never see a partial build, even if a job fails.
    """

    def __init__(
        self, spark: SparkSession, folder: str, namespace: str, year: int
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._namespace = namespace
        self._year = year
        self._journal = Journal(spark, f"{folder}/_builds")

    @property
    def current_number(self) -> int:
        """The current published build number, or 0 if no build has been published."""
        return max(self._state()["published"], default=0)

    def current(self) -> CleanLayer:
        """Return the current published build. It remains readable after a newer one is published."""
        return self._layer(self.current_number)

    def begin(self) -> CleanLayer:
        """Reserve the next build number and return its empty layer."""
        state = self._state()
        self._journal.write(
            {
                "published": state["published"],
                "latest": state["latest"] + 1,
                "pending": True,
            }
        )
        return self._layer(state["latest"] + 1)

    def rebuild(self, raw: RawLayer) -> CleanLayer:
        """Create and publish a build. If validation fails, raise ``ConstraintViolation`` without publishing."""
        return self._finish(self.begin(), raw)

    def refresh(self, raw: RawLayer) -> CleanLayer:
        """Resume an interrupted build, or rebuild if a month was reloaded. Otherwise, any rollback stays in effect."""
        state = self._state()
        latest_layer = self._layer(state["latest"])
        if not state["latest"] or not latest_layer.started_from(raw):
            return self.rebuild(raw)
        return self._finish(latest_layer, raw) if state["pending"] else self.current()

    def roll_back(self) -> CleanLayer:
        """Roll back to the previously published build and return it."""
        state = self._state()
        if len(state["published"]) < 2:
            raise ValueError(f"{self._namespace} has no earlier build to go back to")
        self._journal.write(state | {"published": state["published"][:-1]})
        return self.current()

    def _finish(self, layer: CleanLayer, raw: RawLayer) -> CleanLayer:
        state = self._state()
        try:
            layer.refresh(raw)
        except ConstraintViolation as exc:
            log.warning("%s is rejected: %s", layer.namespace, exc)
            self._journal.write(state | {"rejected": str(exc)})
            raise
        self._journal.write(
            state
            | {"published": [*state["published"], state["latest"]], "pending": False}
        )
        return layer

    def _layer(self, build_number: int) -> CleanLayer:
        name = f"build_{build_number}"
        return CleanLayer(
            self._spark,
            f"{self._folder}/{name}",
            f"{self._namespace}_{name}",
            self._year,
        )

    def _state(self) -> dict:
        return self._journal.read() or {"published": [], "latest": 0, "pending": False}
