"""Warehouse storage: plain Parquet tables, with one directory and one catalog namespace per layer.

Data files are immutable. Each write goes to a new directory, and a small marker file lists the directories that
make up a table. Only the marker commit is visible to readers, so they keep seeing the last committed tables if a job
fails or is stopped at any point.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendmart.concurrency import map_concurrently
from lendmart.functions.sql import quote_identifier, literal
from lendmart.sources import storage

# Maps each table name prefix to its layer.
LAYERS = {
    "raw": "raw",
    "stg": "staging",
    "dim": "dimensions",
    "fct": "facts",
    "mart": "marts",
    "rpt": "reports",
}
BATCH_COLUMN = "batch_id"
# Compact this many appended segments of the same generation into one, which keeps write amplification logarithmic.
PARTS_PER_MERGE = 8

_FOLDER_COLUMN = "partition_folder"


class TableSegment(NamedTuple):
    """A table subdirectory, its partition value or last batch ID, and its compaction generation."""

    folder: str
    value: int = -1
    generation: int = -1


class Warehouse:
    """Tables under ``<root>/<layer>/<table>``. Each table supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = storage.to_absolute_path(
            spark,
            str(
                root
                or storage.make_unique_path(storage.get_shared_dir(spark), "lendmart")
            ),
        )

    def path(self, table: str) -> str:
        return f"{self.root}/{_get_layer(table)}/{table}"

    def export_path(self, name: str) -> str:
        return f"{self.root}/exports/{_validate_path_component(name)}"

    def namespace(self, table: str) -> str:
        """Build the catalog namespace from the root's basename, a hash of the root for uniqueness, and the layer."""
        digest = hashlib.sha256(self.root.encode()).hexdigest()[:8]
        return re.sub(
            "[^0-9a-z]+",
            "_",
            f"{self.root.rpartition('/')[2]}_{digest}_{_get_layer(table)}".lower(),
        )

    def sql_name(self, table: str) -> str:
        return f"{self.namespace(table)}.{table}"

    def has(self, *tables: str) -> bool:
        return all(self._marker(table) for table in tables)

    def is_appended(self, table: str) -> bool:
        """Return whether a stream has appended to the table since it was last replaced."""
        return self._marker(table).get("partition_by") == BATCH_COLUMN

    def last_batch(self, stream: str) -> int | None:
        return self._marker(f"stream_{stream}").get("batch_id")

    def record_batch(self, stream: str, batch_id: int) -> None:
        self._switch({f"stream_{stream}": {"batch_id": batch_id}})

    def folders(self, table: str) -> list[str]:
        """Return the directories in the table's current snapshot."""
        return [
            f"{self.path(table)}/{segment.folder}" for segment in self._parts(table)
        ]

    def superseded(self, table: str) -> list[str]:
        """Return unreferenced version directories. They are safe to delete while no job or old reader is running."""
        active_versions = {
            segment.folder.partition("/")[0] for segment in self._parts(table)
        }
        versions = storage.list_names(self.spark, self.path(table))
        return [
            f"{self.path(table)}/{version}"
            for version in versions
            if version not in active_versions
        ]

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions. Later writes do not change the result."""
        marker = self._marker(table)
        if not marker:
            raise FileNotFoundError(
                f"The warehouse at {self.root} has no finished table {table}."
            )
        segments = [
            segment
            for segment in map(TableSegment._make, marker["parts"])
            if partitions is None or segment.value in partitions
        ]
        return self._read_parts(table, marker["schema"], segments)

    @contextmanager
    def transaction(self) -> Iterator[Warehouse]:
        """Yield a transactional view of the warehouse. Its writes commit atomically, and only if the block succeeds."""
        txn = _WarehouseTransaction(self)
        yield txn
        self._switch(txn.changes)

    def publish(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Fully replace a table and return the stored rows. ``partition_by`` names a non-null integer column."""
        return self._set_parts(
            table, df, self._write(table, df, partition_by), partition_by
        )

    def publish_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and publish them in one transaction."""
        with self.transaction() as txn:
            return dict(
                zip(
                    tables,
                    map_concurrently(
                        self.spark, lambda item: txn.publish(*item), tables.items()
                    ),
                )
            )

    def replace_partitions(
        self, table: str, df: DataFrame, partitions: Collection[int]
    ) -> DataFrame:
        """Replace the given partitions with ``df`` and return the table. ``df`` may be derived from the same table."""
        partition_by = self._marker(table)["partition_by"]
        new_segments = self._write(table, df, partition_by)
        if unexpected_partitions := {segment.value for segment in new_segments} - set(
            partitions
        ):
            raise ValueError(
                f"Rows for {table} fall in partitions {sorted(unexpected_partitions)}, which are not being replaced."
            )
        retained_segments = [
            segment for segment in self._parts(table) if segment.value not in partitions
        ]
        return self._set_parts(
            table, self.read(table, ()), retained_segments + new_segments, partition_by
        )

    def append_batch(
        self,
        table: str,
        df: DataFrame,
        batch_id: int,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Append a micro-batch to an unpartitioned table and return the appended rows. Compaction applies ``merge``."""
        new_segment = self._write(table, df)[0]._replace(value=batch_id, generation=0)
        segments = [*self._parts(table), new_segment]
        while [segment.generation for segment in segments[-PARTS_PER_MERGE:]] == [
            segments[-1].generation
        ] * PARTS_PER_MERGE:
            [compacted] = self._write(
                table,
                merge(
                    self._read_parts(
                        table, _get_schema_ddl(df), segments[-PARTS_PER_MERGE:]
                    )
                ),
            )
            segments[-PARTS_PER_MERGE:] = [
                compacted._replace(
                    value=batch_id, generation=segments[-1].generation + 1
                )
            ]
        self._set_parts(table, df, segments, BATCH_COLUMN)
        return self._read_parts(table, _get_schema_ddl(df), [new_segment])

    def retire(self, *tables: str) -> None:
        """Mark the tables as dropped without deleting their files."""
        self._switch({table: {} for table in tables if self.has(table)})

    def register(self, table: str) -> str:
        """Register the table's current snapshot in the catalog and return its SQL name. Required in a new session."""
        marker = self._marker(table)
        name = self.sql_name(table)
        layer_location = literal(f"{self.root}/{_get_layer(table)}")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {self.namespace(table)} LOCATION {layer_location}"
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        if not marker:
            return name
        partition_col = marker["partition_by"]
        schema = marker["schema"]
        locations = {
            value: f"LOCATION {literal(f'{self.path(table)}/{folder}')}"
            for folder, value, _ in marker["parts"]
        }
        if partition_col == BATCH_COLUMN:
            schema += f", {BATCH_COLUMN} bigint"
        storage_clause = (
            f"PARTITIONED BY ({partition_col}) LOCATION {literal(self.path(table))}"
            if partition_col
            else locations.popitem()[1]
        )
        self.spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet {storage_clause}")
        if locations:
            partition_specs = " ".join(
                f"PARTITION ({partition_col} = {value}) {location}"
                for value, location in locations.items()
            )
            self.spark.sql(f"ALTER TABLE {name} ADD {partition_specs}")
        return name

    def _write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> list[TableSegment]:
        version = uuid.uuid4().hex
        version_dir = f"{self.path(table)}/{version}"
        if not partition_by:
            df.write.parquet(version_dir)
            return [TableSegment(version)]
        # Keep the partition column in the data files so directories from different writes can be read as one table.
        df.withColumn(_FOLDER_COLUMN, col(partition_by)).write.parquet(
            version_dir, partitionBy=_FOLDER_COLUMN
        )
        partition_dirs = storage.list_names(
            self.spark, version_dir, f"{_FOLDER_COLUMN}="
        )
        return [
            TableSegment(f"{version}/{name}", int(name.partition("=")[2]))
            for name in partition_dirs
        ]

    def _parts(self, table: str) -> list[TableSegment]:
        return list(map(TableSegment._make, self._marker(table).get("parts", [])))

    def _read_parts(
        self, table: str, schema: str, segments: list[TableSegment]
    ) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path(table)}/{segment.folder}" for segment in segments)
        )

    def _set_parts(
        self,
        table: str,
        schema_df: DataFrame,
        segments: list[TableSegment],
        partition_by: str | None,
    ) -> DataFrame:
        self._switch(
            {
                table: {
                    "schema": _get_schema_ddl(schema_df),
                    "partition_by": partition_by,
                    "parts": segments,
                }
            }
        )
        return self._read_parts(table, _get_schema_ddl(schema_df), segments)

    def _marker(self, name: str) -> dict:
        entry = json.loads(
            storage.read_marker(
                self.spark, f"{self.root}/_tables/{_validate_path_component(name)}.json"
            )
            or "{}"
        )
        return (
            entry
            and entry[
                (
                    "after"
                    if storage.exists(self.spark, f"{self.root}/{entry['commit']}")
                    else "before"
                )
            ]
        )

    def _switch(self, markers: Mapping[str, dict]) -> None:
        """Commit markers atomically: write each one's before and after states, then create a single commit file."""
        if not markers:
            return
        commit_path = storage.make_unique_path("_commits", "commit")
        for name, marker in markers.items():
            entry = {
                "before": self._marker(name),
                "after": marker,
                "commit": commit_path,
            }
            storage.write_marker(
                self.spark, f"{self.root}/_tables/{name}.json", json.dumps(entry)
            )
        storage.write_marker(
            self.spark, f"{self.root}/{commit_path}", json.dumps(list(markers))
        )
        for name in markers:
            if name.partition("_")[0] in LAYERS:
                self.register(name)


class _WarehouseTransaction(Warehouse):
    """Buffers uncommitted markers in memory, where they take precedence over those of the base warehouse."""

    def __init__(self, base: Warehouse):
        self.spark = base.spark
        self.root = base.root
        self._base = base
        self.changes: dict[str, dict] = {}

    def _marker(self, name: str) -> dict:
        return self.changes[name] if name in self.changes else self._base._marker(name)

    def _switch(self, markers: Mapping[str, dict]) -> None:
        self.changes.update(markers)


def _get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in df.dtypes
    )


def _get_layer(table: str) -> str:
    prefix = _validate_path_component(table).partition("_")[0]
    if prefix not in LAYERS:
        raise ValueError(
            f"A table's name starts with one of {sorted(LAYERS)}, unlike {table!r}."
        )
    return LAYERS[prefix]


def _validate_path_component(name: str) -> str:
    """Require lower snake case to prevent path traversal, since names are used as directories."""
    if not re.fullmatch("[a-z][0-9a-z_]*", name):
        raise ValueError(f"Names are lower snake case, unlike {name!r}.")
    return name
