"""Durable checkpoints for tracking job progress."""

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tripmart.sources import storage


@dataclass(frozen=True)
class Journal:
    """Append-only log of JSON files, versioned from 1. The latest valid version is the current state.

    Files are never modified or deleted, so a crash during a write leaves the previous state intact.
    """

    spark: SparkSession
    folder: str

    def read(self) -> dict:
        """Return the latest valid state, or an empty dict if there is none."""
        for version in range(self._newest(), 0, -1):
            try:
                return json.loads(storage.read_text(self.spark, self._path(version)))
            except json.JSONDecodeError:
                continue
        return {}

    def write(self, state: dict) -> None:
        """Append ``state`` as the latest version."""
        version = self._newest() + 1
        storage.create_text_file(
            self.spark, self._path(version), json.dumps(state, sort_keys=True)
        )

    def _newest(self) -> int:
        return storage.count_matches(self.spark, f"{self.folder}/*.json")

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:08d}.json"
