"""A directory-based table store with atomic multi-table commits.

Each change is written as a new directory of Parquet files, called a *part*. A versioned JSON manifest under
``_commits`` then lists the parts of each table. Readers use the latest manifest, so they never see a partial
load, and a failed load needs no rollback.

A part replaced by a commit is deleted only if the current application wrote it. Parts from earlier applications
are never deleted; ``unused_parts`` lists the candidates for a retention job to clean up.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallystar.operators.latest import upsert
from tallystar.parallel import map_concurrently
from tallystar.schema import Table
from tallystar.sources.files import SharedPath
from tallystar.sources.scratch import create_scratch_location

_PART_NAMES = "[0-9]*-" + 12 * "[0-9a-f]"

# Directories written by this application, keyed by full path. Only these are ever deleted.
_own_folders: dict[str, SharedPath] = {}


class MissingTableError(LookupError):
    """A required table does not exist at the expected location."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. This job's transaction was not applied and can be retried."""


@dataclass(frozen=True)
class PreparedParts:
    """Staged, uncommitted parts keyed by partition value, with a DataFrame of all their rows."""

    table: Table
    parts: dict[int, str]
    rows: DataFrame

    def append_to(self, txn: Transaction, value: int) -> None:
        if value in self.parts:
            txn.append(self.table, self.parts[value])


class TableStore:
    """The tables under ``location`` as of its latest commit. Defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            location.rstrip("/") if location else create_scratch_location(spark)
        )
        self._log = SharedPath(spark, f"{self.location}/_commits")
        latest_commit = self._log.last_name("*.json")
        empty_manifest = {"version": 0, "tables": {}, "marks": {}}
        self._record = (
            json.loads((self._log / latest_commit).read_text())
            if latest_commit
            else empty_manifest
        )

    def mark(self, name: str) -> int | None:
        """Return a progress marker committed with the tables, or None if it is not set."""
        return self._record["marks"].get(name)

    def names(self) -> list[str]:
        return sorted(self._record["tables"])

    def has(self, name: str) -> bool:
        return name in self._record["tables"]

    def require(self, *names: str) -> None:
        if missing := [name for name in names if not self.has(name)]:
            raise MissingTableError(f"{self.location} lacks {', '.join(missing)}")

    def describe(self, name: str) -> Table:
        """Return the last committed table definition, including comments and column constraints."""
        self.require(name)
        entry = self._record["tables"][name]
        return Table(
            name,
            StructType.fromJson(entry["schema"]),
            entry["comment"],
            tuple(entry["key"]),
        )

    def parts(self, name: str) -> list[str]:
        """Return the table's part directories, oldest first."""
        return [
            f"{self.location}/{part}"
            for part in self._record["tables"].get(name, {}).get("parts", [])
        ]

    def read(self, table: Table) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written."""
        if parts := self.parts(table.name):
            return self.spark.read.schema(table.schema).parquet(*parts)
        return (
            self.spark.range(0)
            .select(F.lit(None).alias(table.columns[0]))
            .to(table.schema)
            .limit(0)
        )

    def save(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows."""
        with self.transaction() as txn:
            txn.replace(table, rows)
        return self.read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Collect changes and commit them atomically if the block exits without an exception."""
        txn = Transaction(self)
        yield txn
        self._commit(txn)

    def prepare(
        self, table: Table, rows: DataFrame, partition_col: str
    ) -> PreparedParts:
        """Stage one part per value of an integer partition column, in a single job, for later commits to append."""
        part, part_dir = self._new_part(table)
        schema = StructType([*table.schema, rows.schema[partition_col]])
        rows.to(schema).write.partitionBy(partition_col).parquet(part_dir.location)
        partition_names = [
            name for name in part_dir.names() if name.startswith(f"{partition_col}=")
        ]
        parts = {
            int(name.removeprefix(f"{partition_col}=")): f"{part}/{name}"
            for name in partition_names
        }
        return PreparedParts(
            table, parts, self.spark.read.schema(schema).parquet(part_dir.location)
        )

    def unused_parts(self) -> list[str]:
        """Return part directories that were replaced or never committed. Running jobs may still be using them."""
        root = SharedPath(self.spark, self.location)
        part_dirs = {
            f"{name}/{part}"
            for name in root.names("[!_]*")
            for part in (root / name).names(_PART_NAMES)
        }
        return [
            f"{self.location}/{part_dir}"
            for part_dir in sorted(part_dirs - _folders_of(self._record))
        ]

    def _new_part(self, table: Table) -> tuple[str, SharedPath]:
        """Allocate a unique part name that sorts after those of earlier commits, and return it with its path."""
        part = f"{table.name}/{self._record['version'] + 1:06d}-{uuid.uuid4().hex[:12]}"
        part_dir = _own_folders[f"{self.location}/{part}"] = SharedPath(
            self.spark, f"{self.location}/{part}"
        )
        return part, part_dir

    def _write(self, table: Table, content: DataFrame | str) -> str:
        if isinstance(content, str):
            return content
        part, part_dir = self._new_part(table)
        content.to(table.schema).write.parquet(part_dir.location)
        return part

    def _commit(self, txn: Transaction) -> None:
        new_parts = map_concurrently(
            self.spark, lambda addition: self._write(*addition), txn.additions
        )
        manifest = copy.deepcopy(self._record)
        entries = manifest["tables"]
        for name in txn.dropped:
            entries.pop(name, None)
        for name, table in txn.tables.items():
            entry = entries.setdefault(name, {"parts": []})
            entry.update(
                comment=table.comment, key=table.key, schema=table.schema.jsonValue()
            )
        for (table, _), part in zip(txn.additions, new_parts):
            entries[table.name]["parts"].append(part)
        manifest["marks"].update(txn.marks)
        manifest["version"] += 1
        try:
            (self._log / f"{manifest['version']:012d}.json").create_text(
                json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} was changed by another job"
            ) from error
        replaced_dirs, self._record = (
            _folders_of(self._record) - _folders_of(manifest),
            manifest,
        )
        for part_dir in replaced_dirs:
            if owned_dir := _own_folders.pop(f"{self.location}/{part_dir}", None):
                owned_dir.remove()


def _folders_of(manifest: dict) -> set[str]:
    return {
        "/".join(part.split("/")[:2])
        for entry in manifest["tables"].values()
        for part in entry["parts"]
    }


class Transaction:
    """Pending table changes. Writes are deferred until commit."""

    def __init__(self, store: TableStore):
        self._store = store
        self.tables: dict[str, Table] = {}
        self.dropped: set[str] = set()
        self.additions: list[tuple[Table, DataFrame | str]] = []
        self.marks: dict[str, int | None] = {}

    def drop(self, *names: str) -> None:
        """Drop any previously committed tables with these names."""
        self.dropped.update(names)

    def recreate(self, table: Table) -> None:
        self.drop(table.name)
        self.tables[table.name] = table

    def append(self, table: Table, content: DataFrame | str) -> None:
        """Append a DataFrame or a prepared part to the table."""
        self.tables[table.name] = table
        self.additions.append((table, content))

    def replace(self, table: Table, rows: DataFrame) -> None:
        self.drop(table.name)
        self.append(table, rows)

    def upsert(self, table: Table, updates: DataFrame) -> None:
        """Upsert rows by rewriting the table. ``updates`` must be materialized and unique on the table's key."""
        self.replace(table, upsert(self._store.read(table), updates, table.key))


def save_table(rows: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Save a job's result as a named table, overwriting any previous version, and return the stored rows."""
    return TableStore(rows.sparkSession, location).save(Table(name, rows.schema), rows)
