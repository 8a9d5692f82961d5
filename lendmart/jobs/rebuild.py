"""Run a full warehouse rebuild layer by layer, with support for resuming interrupted runs."""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from lendmart.concurrency import run_concurrently
from lendmart.datasets import DATASETS, Dataset
from lendmart.jobs import layers, loading
from lendmart.operators import quality
from lendmart.sources import storage
from lendmart.sources.warehouse import Warehouse

# The source inputs that each layer depends on, directly or transitively.
LAYER_INPUTS = {
    "raw": ("stat_files",),
    "staging": ("stat_files",),
    "dimensions": ("stat_files",),
    "loan_fact": ("loans", "fx_daily"),
    "marts": ("stat_files", "loans", "fx_daily"),
}

log = logging.getLogger(__name__)


class RebuildProgress:
    """Track completed layers and their input ``versions`` so that an interrupted rebuild can resume.

    A completed layer is invalidated when its inputs change. Progress is reset after a successful run, or when
    ``resume`` is false.
    """

    def __init__(
        self, warehouse: Warehouse, versions: Mapping[str, str], resume: bool = True
    ):
        self._spark = warehouse.spark
        self._marker = f"{warehouse.root}/_rebuild.json"
        self._current = {
            layer: [versions[name] for name in input_names]
            for layer, input_names in LAYER_INPUTS.items()
        }
        self._lock = threading.Lock()
        saved_state = (
            json.loads(storage.read_marker(self._spark, self._marker) or "{}")
            if resume
            else {}
        )
        self._finished = {
            layer: saved_versions
            for layer, saved_versions in saved_state.items()
            if saved_versions == self._current[layer]
        }
        self._save()

    def run(self, layer: str, build: Callable[[], object]) -> None:
        """Build a layer and mark it complete, skipping it if it is already complete."""
        if layer in self._finished:
            log.info("Keeping the finished %s layer", layer)
            return
        log.info("Building the %s layer", layer)
        build()
        with self._lock:
            self._finished[layer] = self._current[layer]
            self._save()

    def complete(self) -> None:
        """Clear the saved progress so that the next run starts from scratch."""
        self._finished = {}
        self._save()

    def _save(self) -> None:
        storage.write_marker(self._spark, self._marker, json.dumps(self._finished))


def rebuild(
    warehouse: Warehouse,
    files: DataFrame,
    loans: DataFrame,
    daily_rates: DataFrame,
    progress: RebuildProgress,
) -> DataFrame:
    """Rebuild every table from the raw layer through the marts and return the table inventory."""

    def read_raw_tables() -> dict[Dataset, DataFrame]:
        return {dataset: warehouse.read(dataset.raw_table) for dataset in DATASETS}

    def build_reconciled_dimensions() -> None:
        with warehouse.transaction() as txn:
            layers.build_dimensions(txn)
            quality.require(
                layers.reconcile_row_counts(txn, read_raw_tables()),
                "staging_lossless AND dim_reconciles",
            )

    def build_statistics() -> None:
        progress.run("raw", lambda: loading.load_deliveries(warehouse, files))
        progress.run(
            "staging", lambda: layers.build_staging(warehouse, read_raw_tables())
        )
        progress.run("dimensions", build_reconciled_dimensions)

    def build_loans() -> None:
        progress.run(
            "loan_fact", lambda: layers.build_loan_fact(warehouse, loans, daily_rates)
        )

    run_concurrently(warehouse.spark, build_statistics, build_loans)
    progress.run("marts", lambda: layers.build_marts(warehouse))
    inventory = layers.build_table_inventory(warehouse)
    progress.complete()
    return inventory
