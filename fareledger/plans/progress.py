"""Stage checkpoints that let an interrupted job resume."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fareledger.sources import files

logger = logging.getLogger(__name__)

StageMetrics = dict[str, Any]


def fingerprint_files(spark: SparkSession, pattern: str) -> str:
    """Fingerprint the matching files from their metadata, without reading their contents.

    The fingerprint changes whenever a file is added, removed or rewritten.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing = reader.load(files.glob_paths(spark, pattern))
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return "{}:{}".format(*listing.agg(F.count("*"), digest).first())


@dataclass(frozen=True)
class CheckpointStore:
    """Stores one JSON checkpoint per stage in `folder`, valid only for the same `inputs`."""

    spark: SparkSession
    folder: str
    inputs: str = ""

    def _note(self, stage: str) -> str:
        return f"{self.folder}/{stage}.json"

    def facts(self, stage: str) -> StageMetrics | None:
        """Return the stage's checkpointed metrics, or None if it has not completed."""
        checkpoint = files.read_json(self.spark, self._note(stage)) or {}
        return (
            checkpoint.get("facts") if checkpoint.get("inputs") == self.inputs else None
        )

    def finished(self) -> dict[str, StageMetrics]:
        """Return the metrics of all completed stages, ordered by stage name."""
        paths = files.glob(self.spark, f"{files.escape_glob(self.folder)}/*.json")
        stages = (files.base_name(path).removesuffix(".json") for path in paths)
        return {
            stage: metrics
            for stage in stages
            if (metrics := self.facts(stage)) is not None
        }

    def withdraw(self, stage: str) -> None:
        """Invalidate a stage's checkpoint."""
        files.write_json(self.spark, self._note(stage), {})

    def run(self, stage: str, action: Callable[[], StageMetrics]) -> StageMetrics:
        """Run and checkpoint a stage, even if it has already completed.

        The old checkpoint is invalidated first, so an interrupted stage is never marked complete.
        """
        self.withdraw(stage)
        metrics = action()
        files.write_json(
            self.spark, self._note(stage), {"inputs": self.inputs, "facts": metrics}
        )
        logger.info("finished %s %s", stage, metrics)
        return metrics

    def run_once(self, stage: str, action: Callable[[], StageMetrics]) -> StageMetrics:
        """Run a stage unless it has already completed, and return its metrics in either case."""
        metrics = self.facts(stage)
        if metrics is None:
            return self.run(stage, action)
        logger.info("skipped %s, which had already finished", stage)
        return metrics
