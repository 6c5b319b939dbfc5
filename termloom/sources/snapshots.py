"""Versioned outputs with snapshot isolation for concurrent readers.

A store is a directory of immutable Parquet tables, plus numbered manifests that list
the tables in each snapshot::

    <store>/tables/<name>-<unique id>/part-*.parquet
    <store>/manifests/1.json, 2.json, ...

Writing the next manifest atomically commits all tables of a run. A run that fails before the
commit leaves the latest snapshot unchanged and can be retried. Nothing is deleted, so older
snapshots remain readable. A store supports one writer at a time.
"""

from __future__ import annotations

import bisect
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.plans.scratch import write_table
from termloom.sources.filesystem import Folder

_MAX_UNSUMMED_PARTS = 16
_PARTS_PER_MERGE = 8


@dataclass
class Snapshot:
    """A set of named tables and their metadata (``facts``), committed together."""

    store: SnapshotStore
    number: int
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    def parts(self, name: str) -> list[str]:
        """Return a table's directories relative to the store, or an empty list if the table does not exist."""
        return list(self.tables[name]["parts"]) if name in self.tables else []

    def table(self, name: str) -> DataFrame:
        """Read a table from this snapshot."""
        if name not in self.tables:
            raise ValueError(
                f"{self.store.path} has no table {name!r}; it has {sorted(self.tables)}"
            )
        return self._read(name, self.parts(name))

    def totals(self, name: str, keys: Sequence[str]) -> DataFrame:
        """Sum the increments written by ``Draft.add_to_totals``, grouped by ``keys``."""
        df = self.table(name)
        if len(self.parts(name)) == 1:
            return df
        return df.groupBy(*keys).agg(
            *(
                F.sum(column).alias(column)
                for column in df.columns
                if column not in keys
            )
        )

    def _read(self, name: str, parts: Sequence[str]) -> DataFrame:
        reader = self.store.spark.read.schema(
            StructType.fromJson(self.tables[name]["schema"])
        )
        return reader.parquet(*(f"{self.store.path}/{part}" for part in parts))


class Draft(Snapshot):
    """An uncommitted snapshot, visible only to its writer until ``commit``."""

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored rows."""
        return self._write(name, df, replaces=self.parts(name))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the appended rows as stored.

        Tiered compaction merges every eight parts of the same level into one, so both the part
        count and write amplification grow logarithmically with the number of appends.
        """
        stored, level = self._write(name, df), 0
        while (
            len(
                level_parts := [
                    p
                    for p, part_level in self.tables[name]["parts"].items()
                    if part_level == level
                ]
            )
            >= _PARTS_PER_MERGE
        ):
            level += 1
            self._write(name, self._read(name, level_parts), level_parts, level)
        return stored

    def remove(self, name: str, condition: Column) -> None:
        """Delete rows matching ``condition`` from a table. Only parts containing matching rows are rewritten."""
        for part in self.parts(name):
            df = self._read(name, [part])
            if not df.filter(condition).isEmpty():
                self._write(
                    name,
                    df.filter(~condition.eqNullSafe(True)),
                    [part],
                    self.tables[name]["parts"][part],
                )

    def add_to_totals(
        self, name: str, increments: DataFrame, keys: Sequence[str]
    ) -> None:
        """Append ``increments``, one row per ``keys``, to a table of running totals, compacting it periodically."""
        self._write(name, increments)
        if len(self.parts(name)) > _MAX_UNSUMMED_PARTS:
            self.put(name, self.totals(name, keys))

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table with ``schema``, replacing any existing table of that name."""
        self.tables[name] = {"schema": schema.jsonValue(), "parts": {}}

    def commit(self, **facts: Any) -> Snapshot:
        """Merge ``facts`` into the metadata and publish the draft."""
        self.facts.update(facts)
        self.store.manifests.add_text(
            f"{self.number}.json",
            json.dumps({"tables": self.tables, "facts": self.facts}),
        )
        return Snapshot(self.store, self.number, self.tables, self.facts)

    def _write(
        self, name: str, df: DataFrame, replaces: Sequence[str] = (), level: int = 0
    ) -> DataFrame:
        """Write a new part at compaction level ``level``, superseding the parts in ``replaces``."""
        part = f"tables/{name}-{uuid.uuid4().hex}"
        stored = write_table(df, f"{self.store.path}/{part}")
        retained_parts = {
            p: self.tables[name]["parts"][p]
            for p in self.parts(name)
            if p not in replaces
        }
        self.tables[name] = {
            "schema": stored.schema.jsonValue(),
            "parts": {**retained_parts, part: level},
        }
        return stored


class SnapshotStore:
    """A directory of versioned snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.manifests = Folder(spark, f"{self.path}/manifests")

    def exists(self) -> bool:
        """Return whether any snapshot has been committed."""
        return self._is_published(1)

    def latest(self) -> Snapshot:
        """Return the latest snapshot."""
        version = self._latest_number()
        if not version:
            raise ValueError(f"Nothing was published in {self.path}")
        return self.numbered(version)

    def numbered(self, version: int) -> Snapshot:
        """Load a snapshot by version. Versions start at 1."""
        return Snapshot(
            self, version, **json.loads(self.manifests.read_text(f"{version}.json"))
        )

    def superseded_folders(self, keep: int = 2) -> list[str]:
        """Return table directories not referenced by the last ``keep`` snapshots, for a retention job to delete."""
        all_versions = range(self._latest_number(), 0, -1)

        def get_referenced_paths(versions: range) -> set[str]:
            return {
                f"{self.path}/{part}"
                for s in map(self.numbered, versions)
                for name in s.tables
                for part in s.parts(name)
            }

        return sorted(
            get_referenced_paths(all_versions[keep:])
            - get_referenced_paths(all_versions[:keep])
        )

    def replace(self) -> Draft:
        """Start an empty draft that replaces the current snapshot on commit."""
        return Draft(self, self._latest_number() + 1)

    def update(self) -> Draft:
        """Start a draft that inherits the current snapshot's tables and metadata."""
        current = self.latest()
        return Draft(self, current.number + 1, current.tables, current.facts)

    def publish(self, **tables: DataFrame) -> Snapshot:
        """Commit a new snapshot containing only ``tables``."""
        draft = self.replace()
        for name, df in tables.items():
            draft.put(name, df)
        return draft.commit()

    def _is_published(self, version: int) -> bool:
        return self.manifests.holds(f"{version}.json")

    def _latest_number(self) -> int:
        """Find the latest version by binary search. Versions are contiguous, so no manifest listing is needed."""
        upper_bound = 1
        while self._is_published(upper_bound):
            upper_bound *= 2
        return bisect.bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._is_published(version),
        )
