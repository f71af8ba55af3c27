"""Parquet tables with atomic multi-table commits and idempotent runs.

Plain Parquet cannot be updated in place, and overwriting it leaves a partially written table if a
job fails. A run therefore writes only to new folders and commits by adding one small manifest that
lists the folders of every table. Readers use the latest manifest and never see uncommitted data.

Upserts are merge-on-read: only changed rows are written, and reads filter out the rows they
supersede. Files are never deleted. A store supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field, replace
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changeledger.functions.columns import (
    Key,
    key_names,
    prefix_key_columns,
    null_safe_join_condition,
)
from changeledger.functions.text import sql_literal, sql_name
from changeledger.operators.sieve import (
    split_by_bloom_filter,
    split_by_bloom_filter_sql,
)
from changeledger.runtime import create_scratch_folder, scratch_scope
from changeledger.sources.folders import Folder
from changeledger.sources.keys import KeySet

# A keyed table is compacted into a single part when it has more parts than this.
MAX_PARTS = 16

# Parts sorted by key use small Parquet pages, so selective key lookups can skip most of them.
_PAGE_ROWS = 2_000

_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

# Config key for the minimum table size at which a Bloom filter is applied before a join.
# Smaller tables are just as cheap to shuffle.
LARGE_TABLE_BYTES = "spark.changeledger.largeTableBytes"
_DEFAULT_LARGE_TABLE_BYTES = 4 << 20

_ANNOUNCED_IN = "announced_in"

# Metadata columns of a keyed table: whether the row is data rather than a delete marker, whether
# it supersedes rows with the same key in earlier parts, and the index of its part.
_MARKER_SCHEMA = (
    StructType()
    .add("_visible", "boolean")
    .add("_supersedes", "boolean")
    .add("_part", "integer")
)

# Spark does not push TIMESTAMP_NTZ predicates down to Parquet statistics. Tables with a `dated_by`
# column therefore store a flag for null timestamps, and the flagged rows are sorted last.
_UNDATED = "_undated"


@dataclass(frozen=True)
class _Table:
    schema: dict
    key: list[str] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    dated_by: str | None = None


class Tables:
    """One run's view of a store's tables: the last commit plus the run's own writes.

    Writes execute eagerly and return their rows as read back from storage, so they can be reused
    without recomputation. Different tables may be written from different threads.
    `notes` holds job metadata that is committed with the tables and available to the next run.
    """

    def __init__(self, spark: SparkSession, root: str, commit: dict):
        self.spark = spark
        self.notes: dict[str, Any] = dict(commit["notes"])
        self.written: set[str] = set()
        self._root = root
        self._tables = {
            name: _Table(**table) for name, table in commit["tables"].items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def read(
        self,
        name: str,
        or_empty_like: DataFrame | None = None,
        keys: KeySet | None = None,
        few: Column | None = None,
    ) -> DataFrame:
        """Read the table's current snapshot. Later writes do not affect the returned rows.

        `keys` filters each part before merging, and must be on a key column if the table is keyed.
        `few` is a highly selective predicate, whose result is too small to need a Bloom filter.
        """
        if name not in self and or_empty_like is not None:
            return or_empty_like.limit(0)
        table = self._tables[name]
        df = self._scan(table, table.parts, keys)
        df = df if few is None else df.filter(few)
        if not table.key or len(table.parts) == 1:
            return self._visible(table, df)
        updates_df = self._scan(table, table.parts[1:], keys).filter("_supersedes")
        update_keys_df = updates_df.select(
            prefix_key_columns([*table.key, "_part"], "_later")
        )
        is_superseded = null_safe_join_condition(table.key, "_later") & (
            F.col("_part") < F.col("_later_part")
        )
        if keys is None and few is None and self._is_large(table.parts):
            candidates_df, unmatched_df = split_by_bloom_filter(
                df, updates_df.select(table.key)
            )
            current_df = candidates_df.join(
                update_keys_df, is_superseded, "left_anti"
            ).unionByName(unmatched_df)
        else:
            current_df = df.join(update_keys_df, is_superseded, "left_anti")
        return self._visible(table, current_df)

    def is_null(self, name: str, column: str) -> Column:
        """Build a null predicate for `few` that lets the scan skip pages with no null `column`."""
        if column != self._tables[name].dated_by:
            return F.isnull(column)
        # Parts written without `dated_by` lack the flag and are scanned in full.
        return F.isnull(column) & (F.col(_UNDATED) | F.isnull(_UNDATED))

    def mentions(self, name: str, keys: KeySet) -> DataFrame:
        """Return the rows matching `keys`, which can be on any column. Includes superseded rows."""
        table = self._tables[name]
        return self._visible(table, self._scan(table, table.parts, keys))

    def as_sql(self, name: str, parts_view: str) -> str:
        """Build the SQL equivalent of `read`, over the folders `parts_view` lists at query time."""
        table = self._tables[name]
        columns = ", ".join(
            map(sql_name, StructType.fromJson(table.schema).fieldNames())
        )
        parts_sql = f"""(
            SELECT * FROM parquet.{sql_name(f"{self._root}/{name}")}
            WHERE array_contains((SELECT folders FROM {parts_view}), store_part))"""
        if not table.key:
            return f"SELECT {columns} FROM {parts_sql}"
        join_condition = " AND ".join(
            f"own.{key} <=> later.{key}" for key in map(sql_name, table.key)
        )
        candidates_sql, unmatched_sql = split_by_bloom_filter_sql(
            "_parts",
            "(SELECT * FROM _parts WHERE _supersedes AND _part > 0)",
            table.key,
        )
        # Use a CTE, as each reference to the path triggers a file listing and schema inference job.
        return f"""
            WITH _parts AS {parts_sql}
            SELECT {columns} FROM {unmatched_sql} WHERE _visible
            UNION ALL
            SELECT {columns} FROM {candidates_sql} own
            ANTI JOIN _parts later
                ON {join_condition} AND later._supersedes AND later._part > own._part AND later._part > 0
            WHERE _visible"""

    def is_plain_folder(self, name: str) -> bool:
        """Return whether the table is a single folder that any Parquet reader can read as is."""
        table = self._tables[name]
        return len(table.parts) == 1 and not table.key

    def frozen(self) -> "Tables":
        """Return a snapshot of the tables that is unaffected by later writes."""
        return Tables(self.spark, self._root, self.manifest())

    def locations(self, name: str) -> list[str]:
        return [f"{self._root}/{part}" for part in self._tables[name].parts]

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`."""
        return self._write(name, _Table(df.schema.jsonValue()), df)

    def append(
        self, name: str, df: DataFrame, sort_key: Key = (), dated_by: str | None = None
    ) -> DataFrame:
        """Append `df` to the table. `sort_key` should be the columns used for lookups."""
        return self._write(name, self._table_for(name, df, [], dated_by), df, sort_key)

    def upsert(
        self, name: str, df: DataFrame, key: Key, dated_by: str | None = None
    ) -> DataFrame:
        """Upsert `df`, which must have one row per key, replacing stored rows with the same key.

        Keys are compared with null-safe equality.
        """
        table = self._table_for(name, df, key_names(key), dated_by)
        return self._write(
            name, table, _with_markers(df, visible=True, supersedes=True), key
        )

    def replace_keys(
        self, name: str, df: DataFrame, keys: DataFrame, dated_by: str | None = None
    ) -> DataFrame:
        """Delete all stored rows matching `keys`, which must be distinct, and insert `df`.

        Each key may have zero or more new rows. They are written unsorted, because sorting would
        make every task buffer its entire output.
        """
        inserts_df = _with_markers(df, visible=True, supersedes=False)
        deletes_df = _with_markers(keys, visible=False, supersedes=True)
        changes_df = (
            inserts_df.unionByName(deletes_df, allowMissingColumns=True)
            if name in self
            else inserts_df
        )
        return self._write(
            name, self._table_for(name, df, keys.columns, dated_by), changes_df
        )

    def compact(self, name: str) -> None:
        """Rewrite a table as a single part with the same rows."""
        table, df = self._tables[name], self.read(name)
        if len(table.parts) > 1:
            output_df = (
                _with_markers(df, visible=True, supersedes=False) if table.key else df
            )
            self._write(name, replace(table, parts=[]), output_df, table.key)

    def forget(self, name: str) -> None:
        """Drop a table from the manifest. Its files remain for readers of earlier commits."""
        self._tables.pop(name, None)

    def manifest(self) -> dict:
        tables = {name: asdict(table) for name, table in self._tables.items()}
        return {"notes": self.notes, "tables": tables}

    def _table_for(
        self, name: str, df: DataFrame, key: list[str], dated_by: str | None
    ) -> _Table:
        table = self._tables.get(name, _Table(df.schema.jsonValue(), key))
        expected = (StructType.fromJson(table.schema).simpleString(), table.key)
        actual = (df.schema.simpleString(), key)
        if expected != actual:
            raise ValueError(f"{name} has the schema and key {expected}, not {actual}")
        return replace(table, dated_by=dated_by or table.dated_by)

    def _write(
        self, name: str, table: _Table, df: DataFrame, sort_key: Key = ()
    ) -> DataFrame:
        part = f"{name}/store_part={len(table.parts):06d}-{uuid.uuid4().hex}"
        if table.key:
            df = df.withColumn("_part", F.lit(len(table.parts)))
        undated_flag = {_UNDATED: F.isnull(table.dated_by)} if table.dated_by else {}
        if sort_key := key_names(sort_key):
            df = df.sortWithinPartitions(*undated_flag.values(), *sort_key)
        if undated_flag:
            df = df.withColumns(undated_flag)
        options = {"parquet.page.row.count.limit": _PAGE_ROWS} if sort_key else {}
        df.write.options(**_COMPRESSION, **options).parquet(f"{self._root}/{part}")
        self._tables[name] = replace(table, parts=[*table.parts, part])
        self.written.add(name)
        if table.key and len(table.parts) >= MAX_PARTS:
            self.compact(name)
        return self._visible(table, self._scan(table, [part]))

    def _scan(
        self, table: _Table, parts: list[str], keys: KeySet | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        if table.key:
            schema = StructType([*schema, *_MARKER_SCHEMA])
        if table.dated_by:
            schema = schema.add(_UNDATED, "boolean")
        df = self.spark.read.schema(schema).parquet(
            *(f"{self._root}/{part}" for part in parts)
        )
        return df if keys is None else keys.select(df, sieved=self._is_large(parts))

    def _is_large(self, parts: list[str]) -> bool:
        threshold_bytes = int(
            self.spark.conf.get(LARGE_TABLE_BYTES, str(_DEFAULT_LARGE_TABLE_BYTES))
        )
        sizes = (Folder(self.spark, f"{self._root}/{part}").size() for part in parts)
        return any(total >= threshold_bytes for total in accumulate(sizes))

    @staticmethod
    def _visible(table: _Table, df: DataFrame) -> DataFrame:
        df = df.drop(_UNDATED) if table.dated_by else df
        return (
            df.filter("_visible").drop(*_MARKER_SCHEMA.fieldNames())
            if table.key
            else df
        )


class Store:
    """A folder of tables with a commit log that tracks the last committed run number."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root).path
        self._commits = Folder(spark, f"{self.root}/_commits")

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Store":
        """Open the store at `root` or, if omitted, a temporary one scoped to the application."""
        return cls(
            spark, create_scratch_folder(spark, "store") if root is None else root
        )

    @property
    def last_run(self) -> int:
        return self._last_commit()["run"]

    def tables(self) -> Tables:
        """Return a consistent snapshot of all tables as of the last commit."""
        return Tables(self.spark, self.root, self._last_commit())

    def read(self, name: str) -> DataFrame:
        return self.tables().read(name)

    def apply(
        self, transaction: Callable[[Tables], object], run: int | None = None
    ) -> bool:
        """Execute `transaction` and commit its writes atomically; a failure commits nothing.

        Run numbers are consecutive from 1. An already committed run is skipped and returns False,
        so a scheduler or stream can safely retry it. Without `run`, the transaction always executes.
        """
        last_commit = self._last_commit()
        if run is not None and not 1 <= run <= last_commit["run"] + 1:
            raise ValueError(
                f"the next run of {self.root} is {last_commit['run'] + 1}, not {run}"
            )
        if run is not None and run <= last_commit["run"]:
            self._announce(last_commit)
            return False
        tables = Tables(self.spark, self.root, last_commit)
        with scratch_scope():
            transaction(tables)
        commit = {
            "id": last_commit["id"] + 1,
            "run": run or last_commit["run"],
            **tables.manifest(),
        }
        self._commits.create_text(f"{commit['id']:012d}.json", json.dumps(commit))
        self._announce(commit)
        return True

    def announce_in(self, view: str) -> None:
        """Register `view` as a catalog view of the current folders, refreshed on every commit."""
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view} AS SELECT array('') AS folders"
        )
        last_commit = self._last_commit()
        if view in (views := last_commit["notes"].get(_ANNOUNCED_IN, [])):
            self._announce(last_commit)
        else:
            self.apply(
                lambda tables: tables.notes.update({_ANNOUNCED_IN: [*views, view]})
            )

    def unused_folders(self) -> list[str]:
        """List the part folders of current tables that were replaced or never committed.

        They are safe to delete once no run is in progress and no reader is using an older commit.
        """
        tables = self.tables()
        return [
            path
            for name in tables
            for part in Folder(self.spark, f"{self.root}/{name}").names()
            if (path := f"{self.root}/{name}/{part}") not in tables.locations(name)
        ]

    def _announce(self, commit: dict) -> None:
        parts = (part for table in commit["tables"].values() for part in table["parts"])
        folders = ", ".join(sql_literal(part.rpartition("=")[2]) for part in parts)
        for view in filter(
            self.spark.catalog.tableExists, commit["notes"].get(_ANNOUNCED_IN, [])
        ):
            self.spark.sql(f"ALTER VIEW {view} AS SELECT array({folders}) AS folders")

    def _last_commit(self) -> dict:
        # Commit IDs are consecutive, so an exponential search avoids listing a long commit log.
        latest_id, step = 0, 1
        while step:
            if self._commits.has(f"{latest_id + step:012d}.json"):
                latest_id, step = latest_id + step, step * 2
            else:
                step //= 2
        if not latest_id:
            return {"id": 0, "run": 0, "notes": {}, "tables": {}}
        return json.loads(self._commits.read_text(f"{latest_id:012d}.json"))


def _with_markers(df: DataFrame, visible: bool, supersedes: bool) -> DataFrame:
    return df.withColumns(
        {"_visible": F.lit(visible), "_supersedes": F.lit(supersedes)}
    )
