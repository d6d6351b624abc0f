"""Warehouse storage: versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, and overwriting a folder deletes the existing data before the new
rows are committed. So every write goes to a new folder, and a small manifest that lists the table's
current folders is written last::

    <root>/dw/fato_vendas/load=v<id>/purchase_month=201711/part-*.parquet
    <root>/dw/fato_vendas/load=p<id>/purchase_month=201711/part-*.parquet
    <root>/dw/fato_vendas/_versions/0000000003.json

The second folder is a *patch*: only the rows that an upsert changed or deleted. Patches are merged
on read, with an anti join dropping older rows for those keys, until ``compact`` rewrites the data.

A failed job leaves committed versions intact, and a DataFrame is a snapshot of the version it was
read from. Committed files are never deleted here; ``superseded`` lists what is safe to remove.
"""

from __future__ import annotations

import copy
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, isnotnull, lit, row_number, struct

from tallymart.operators.joins import prefilter_by_keys, drop_existing_keys
from tallymart.schema.tables import FACT, Table
from tallymart.session import (
    ID_COMPRESSION,
    NO_SUCCESS_MARKER,
    WAREHOUSE_DEFAULTS,
    apply_defaults,
    scratch_path,
)
from tallymart.sources.files import Folder, Journal
from tallymart.sources.literals import sql_text

Audit = Callable[[DataFrame], None]
# A table manifest: data folders ("folders"), metadata ("notes") and last patch number ("patches").
Version = dict[str, Any]

# At this count, patches are merged into one, or compacted into the base data if they are large.
MAX_PATCHES = 16
MAX_PATCHED_SHARE = 0.2

_PLAIN, _PATCH = "load=v", "load=p"
_PATCH_COLUMNS = {"patch_number": "int", "is_removal": "boolean"}
# ID columns account for most of the stored bytes.
_WRITE_OPTIONS = {**NO_SUCCESS_MARKER, **ID_COMPRESSION}


class Warehouse:
    """Versioned tables under ``root``. Each layer maps to a SQL schema such as ``<prefix>dw``."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        apply_defaults(spark)
        apply_defaults(spark, WAREHOUSE_DEFAULTS)
        self.spark = spark
        self.root = Folder(spark, root).absolute()
        self.prefix = prefix
        self.progress = Journal(self.root / "_progress")
        # Drafts only: the uncommitted versions, each with its base version number.
        self._drafted: dict[Table, tuple[int, Version]] = {}
        self._new_folders: list[Folder] = []
        self._original: Warehouse | None = None

    @classmethod
    def at(cls, spark: SparkSession, target: str | None) -> Warehouse:
        """Open ``target``, or create a trial warehouse in the shared folder if it is None.

        A trial warehouse uses a schema prefix if a real warehouse already owns the SQL names.
        """
        if target is not None:
            return cls(spark, target)
        trial = cls(spark, scratch_path(spark, "trial"))
        owner = trial._owner(FACT)
        if owner is not None and not re.search(r"/trial_[0-9a-f]{16}$", owner):
            trial.prefix = "trial_"
        return trial

    @contextmanager
    def draft(self) -> Iterator[Warehouse]:
        """Yield an isolated copy whose writes are committed when the block exits successfully.

        Tables are committed in the order they were first written. On error, the folders written
        inside the block are deleted.
        """
        draft = self.fork()
        try:
            yield draft
        except BaseException:
            draft.discard()
            raise
        if self._original:
            self._new_folders += draft._new_folders
        for table, (version_number, version) in draft._drafted.items():
            self._publish(table, version_number, version)

    def fork(self) -> Warehouse:
        """Return an isolated copy whose writes stay uncommitted unless passed to :meth:`adopt`."""
        fork = copy.copy(self)
        fork._drafted, fork._new_folders, fork._original = {}, [], self
        return fork

    def discard(self) -> None:
        """Delete the folders written by this fork."""
        for folder in self._new_folders:
            folder.remove()

    def unpublished(self) -> dict[str, Version]:
        """Return this fork's uncommitted versions as a JSON-serializable dict."""
        return {table.path: version for table, (_, version) in self._drafted.items()}

    def adopt(self, tables: Collection[Table], versions: Mapping[str, Version]) -> None:
        """Commit the versions that a fork wrote for any of ``tables``."""
        for table in tables:
            if table.path in versions:
                self._publish(table, self._latest(table)[0], versions[table.path])

    def folder(self, table: Table) -> Folder:
        return self.root / table.path

    def holds(self, table: Table) -> bool:
        return bool(self._latest(table)[1])

    def has_data(self, table: Table) -> bool:
        """Return whether any data was written to a table since it was created or cleared."""
        return bool(self._latest(table)[1].get("folders"))

    def notes(self, table: Table) -> dict[str, Any]:
        """Return the metadata stored with a table since its last full overwrite.

        The ``generation`` entry uniquely identifies each full overwrite.
        """
        return self._latest(table)[1].get("notes", {})

    def read(
        self,
        table: Table,
        partitions: Collection[int] | None = None,
        hidden: bool = False,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, or only some partitions. ``hidden`` includes its internal columns.

        ``near`` holds column values to prefilter on. Most non-matching rows are dropped right after
        the scan, before the patch merge or downstream joins can shuffle them.
        """
        folders = self._loaded_folders(table)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._current_rows(table, folders, hidden, near)

    def read_where(self, table: Table, condition: Column) -> DataFrame:
        """Read the rows matching a selective condition, without joining patches for other keys."""
        keys_df = None
        if _patch_folders(folders := self._loaded_folders(table)):
            keys_df = (
                self._scan(table, folders, table.columns)
                .filter(condition)
                .select(*table.key)
            )
        return self.read(table, near=keys_df).filter(condition)

    def stored_rows(self, table: Table) -> int:
        """Count the physical rows in a table's files, including superseded rows and tombstones."""
        return self._scan(table, self._loaded_folders(table), table.columns).count()

    def version(self, table: Table) -> Version:
        """Return a table's current version, for later use with :meth:`compare`."""
        return self._latest(table)[1]

    def compare(
        self, table: Table, old_version: Version, columns: Collection[str]
    ) -> DataFrame:
        """Return ``columns`` as ``before`` and ``after`` structs, null where a row is absent.

        The result has one row per key in ``old_version`` or the current version. Keys must be
        unique and non-null. If the table was only patched since, unchanged rows are not shuffled.
        """
        key, payload = list(table.key), struct(*columns)
        before_df = self._current_rows(table, old_version["folders"], hidden=False)
        before_df = before_df.select(*key, payload.alias("before"))
        folders = self._loaded_folders(table)
        old_folders = set(old_version["folders"])
        new_patch_folders = [
            folder for folder in _patch_folders(folders) if folder not in old_folders
        ]
        if old_version["folders"] + new_patch_folders != folders:
            return before_df.join(
                self.read(table).select(*key, payload.alias("after")), key, "full"
            )

        patches_df = self._scan(
            table, new_patch_folders, {**table.columns, **_PATCH_COLUMNS}
        )
        # One patch can delete a row from one partition and insert it into another.
        window = Window.partitionBy(*key).orderBy(desc("patch_number"), "is_removal")
        latest_df = patches_df.withColumn("_age", row_number().over(window)).filter(
            "_age = 1"
        )
        after = expr("if(is_removal, NULL, coalesce(patch, before))")
        affected_df = (
            prefilter_by_keys(before_df, patches_df.select(key))
            .join(
                latest_df.select(*key, payload.alias("patch"), "is_removal"),
                key,
                "full",
            )
            .select(*key, "before", after.alias("after"))
            .filter(isnotnull("before") | isnotnull("after"))
        )
        unchanged_df = prefilter_by_keys(
            before_df, patches_df.select(key), passing=False
        )
        return unchanged_df.withColumn("after", col("before")).unionByName(affected_df)

    def read_around(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows in ``df`` map to."""
        if not table.partition:
            return self.read(table)
        partitions = df.select(table.partition.value()).distinct().collect()
        return self.read(table, {value for (value,) in partitions})

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        *,
        arranged: bool = False,
        audit: Audit | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite a table, or only the given partitions, with ``df``.

        Set ``arranged`` to skip the shuffle if ``df`` is already grouped by partition. ``audit``
        validates the resulting table before the commit and can raise to reject it. The
        ``cluster_by`` entry in ``notes`` names the column that this and later writes sort files by.
        """
        version_number, version = self._latest(table)
        if partitions is None or not version:
            version = _empty_version()
        retained = [
            f for f in version["folders"] if _parse_partition_value(f) not in partitions
        ]
        notes = {**version["notes"], **(notes or {})}
        written = self._write(table, df, _PLAIN, arranged, notes.get("cluster_by"))
        self._publish(
            table,
            version_number,
            {**version, "folders": retained + written, "notes": notes},
            audit,
        )

    def append(
        self,
        table: Table,
        df: DataFrame,
        *,
        audit: Audit | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Append rows without rewriting existing files. Columns missing from ``df`` become null."""
        if _patch_folders(self._latest(table)[1].get("folders", [])):
            raise ValueError(
                f"{table.name} has patches, which could hide appended rows"
            )
        self.replace(table, df, partitions=(), audit=audit, notes=notes)

    def unseen(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in their target partition, using null-safe equality."""
        if not self.has_data(table):
            return df
        return drop_existing_keys(df, self.read_around(table, df), table.key)

    def append_new(self, table: Table, df: DataFrame) -> None:
        """Append only the rows with new keys, so that replays are idempotent."""
        self.append(table, self.unseen(table, df))

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        removing: DataFrame | None = None,
        *,
        arranged: bool = False,
        audit: Audit | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Upsert ``df`` into a table, matching existing rows on key and partition.

        Existing rows that match ``removing`` in the same way are deleted. A row that moves to
        another partition must be listed there. Writing the patch does not read or rewrite existing
        rows. Set ``arranged`` to skip the shuffle if the rows are already grouped by partition.
        """
        if not self.has_data(table):
            self.append(table, df, audit=audit, notes=notes)
            return
        version_number, version = self._latest(table)
        patch_number = version.get("patches", 0) + 1
        notes = {**version["notes"], **(notes or {})}
        patch_df = df.withColumn("is_removal", lit(False))
        if removing is not None:
            tombstones_df = removing.withColumn("is_removal", lit(True))
            patch_df = patch_df.unionByName(tombstones_df, allowMissingColumns=True)
        patch_df = patch_df.withColumn("patch_number", lit(patch_number))
        version = {**version, "notes": notes}
        if written := self._write(
            table, patch_df, _PATCH, arranged, notes.get("cluster_by")
        ):
            version.update(folders=version["folders"] + written, patches=patch_number)
        self._publish(table, version_number, version, audit)
        if written and patch_number % MAX_PATCHES == 0:
            self._merge_patches(table)

    def clear(self, table: Table, notes: Mapping[str, Any] | None = None) -> None:
        """Create an empty table, or truncate an existing one."""
        self._publish(table, self._latest(table)[0], _empty_version(notes))

    def create_missing(self, *tables: Table) -> None:
        for table in tables:
            if not self.holds(table):
                self.clear(table)

    def compact(self, table: Table, partitions: Collection[int] | None = None) -> None:
        """Rewrite a table, or some partitions, to apply patches and merge small files."""
        df = self.read(table, partitions, hidden=True)
        if not table.partition:
            df = df.hint("rebalance")
        self.replace(table, df, partitions, notes=self.notes(table))

    def superseded(self) -> list[str]:
        """List data folders that no table or pending load references. Call with no jobs running."""
        unreferenced = []
        pending_versions = self.progress.latest()[1].get("versions", {})
        for layer in self.root.names():
            for path in (f"{layer}/{name}" for name in (self.root / layer).names()):
                table_dir = self.root / path
                versions = Journal(table_dir / "_versions").latest()[
                    1
                ], pending_versions.get(path, {})
                referenced = {
                    folder
                    for version in versions
                    for folder in version.get("folders", [])
                }
                for load in (
                    name for name in table_dir.names() if name.startswith("load=")
                ):
                    parts = [
                        f"{load}/{n}" for n in (table_dir / load).names() if "=" in n
                    ] or [load]
                    unreferenced += [
                        (table_dir / part).path
                        for part in parts
                        if part not in referenced
                    ]
        return unreferenced

    def sql_name(self, table: Table) -> str:
        return f"{self.prefix}{table.layer}.{table.name}"

    def create_layer(self, layer: str) -> str:
        """Create a layer's catalog schema if it does not exist, and return the schema name."""
        name = f"{self.prefix}{layer}"
        location = sql_text((self.root / layer).path)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")
        return name

    def register(self, table: Table) -> None:
        """Register a table as a catalog view, which is then updated on every commit."""
        folders = self._loaded_folders(table)
        self.create_layer(table.layer)
        self._define_view(table, folders)

    def is_registered(self, table: Table) -> bool:
        return self._owner(table) == self.root.path

    def _versions(self, table: Table) -> Journal:
        return Journal(self.folder(table) / "_versions")

    def _latest(self, table: Table) -> tuple[int, Version]:
        if self._original:
            return self._drafted.get(table) or self._original._latest(table)
        return self._versions(table).latest()

    def _loaded_folders(self, table: Table) -> list[str]:
        if version := self._latest(table)[1]:
            return version["folders"]
        raise FileNotFoundError(f"{self.folder(table).path} has not been loaded")

    def _publish(
        self,
        table: Table,
        base_version_number: int,
        version: Version,
        audit: Audit | None = None,
    ) -> None:
        if version == self._latest(table)[1]:
            return
        if audit:
            audit(self._current_rows(table, version["folders"], hidden=False))
        if self._original:
            self._drafted[table] = base_version_number, version
            return
        self._versions(table).add(base_version_number + 1, version)
        if self.is_registered(table):
            self._define_view(table, version["folders"])

    def _current_rows(
        self,
        table: Table,
        folders: list[str],
        hidden: bool,
        near: DataFrame | None = None,
    ) -> DataFrame:
        columns = {
            **table.columns,
            **(table.hidden if hidden else {}),
            **_partition_column(table),
        }
        df = self._scan(table, [f for f in folders if f.startswith(_PLAIN)], columns)
        if near is not None:
            df = prefilter_by_keys(df, near)
        if _patch_folders(folders):
            patches_df = self._scan(
                table, _patch_folders(folders), {**columns, **_PATCH_COLUMNS}
            )
            # Prefilter on key columns only: a patch's other values may differ from the old row's.
            if near is not None and set(near.columns) <= set(table.key):
                patches_df = prefilter_by_keys(patches_df, near)
            df = self.spark.sql(
                _apply_patches_sql(table, columns), plain=df, patches=patches_df
            )
        return df if hidden else df.selectExpr(*table.columns)

    def _scan(
        self, table: Table, folders: list[str], columns: Mapping[str, str]
    ) -> DataFrame:
        if not folders:
            return self.spark.sql(_empty_result_sql(columns))
        table_dir = self.folder(table)
        reader = self.spark.read.schema(
            ", ".join(f"{c} {t}" for c, t in columns.items())
        )
        if table.partition:
            reader = reader.option("basePath", table_dir.path)
        return reader.parquet(
            *[(table_dir / folder).path for folder in folders]
        ).selectExpr(*columns)

    def _write(
        self,
        table: Table,
        df: DataFrame,
        load_prefix: str,
        arranged: bool,
        cluster_by: str | None,
    ) -> list[str]:
        """Write ``df`` to a new folder and return its data folders, relative to the table root."""
        input_columns = set(df.columns)
        columns = {
            **table.columns,
            **table.hidden,
            **(_PATCH_COLUMNS if load_prefix == _PATCH else {}),
        }
        df = df.selectExpr(
            *[
                f"cast({c if c in input_columns else 'NULL'} AS {t}) AS {c}"
                for c, t in columns.items()
            ]
        )
        partition_columns = list(_partition_column(table))
        if table.partition:
            df = df.withColumn(
                table.partition.name, table.partition.value().cast("int")
            )
        if not arranged and (partition_columns or load_prefix == _PATCH):
            df = df.hint("rebalance", *map(col, partition_columns))
        if cluster_by:
            df = df.sortWithinPartitions(*partition_columns, cluster_by)
        load = load_prefix + uuid.uuid4().hex[:16]
        folder = self.folder(table) / load
        if self._original:
            self._new_folders.append(folder)
        df.write.options(**_WRITE_OPTIONS).partitionBy(*partition_columns).parquet(
            folder.path
        )
        if partition_columns:
            written = [f"{load}/{name}" for name in folder.names() if "=" in name]
        else:
            written = [load] if folder.has_parquet_rows() else []
        if not written:
            folder.remove()
        return written

    def _merge_patches(self, table: Table) -> None:
        version_number, version = self._latest(table)
        patch_folders = _patch_folders(version["folders"])
        columns = {**table.columns, **table.hidden, **_PATCH_COLUMNS}
        patches_df = self._scan(table, patch_folders, columns)
        base_folders = [
            folder for folder in version["folders"] if folder not in patch_folders
        ]
        if (
            patches_df.count()
            > MAX_PATCHED_SHARE * self._scan(table, base_folders, table.columns).count()
        ):
            self.compact(table, set(map(_parse_partition_value, patch_folders)))
        else:
            merged = self._write(
                table, patches_df, _PATCH, False, version["notes"].get("cluster_by")
            )
            self._publish(
                table, version_number, {**version, "folders": base_folders + merged}
            )

    def _owner(self, table: Table) -> str | None:
        """Return the root of the warehouse that owns a table's SQL name, or None if unused."""
        name = self.sql_name(table)
        catalog = self.spark.catalog
        return (
            (catalog.getTable(name).description or "")
            if catalog.tableExists(name)
            else None
        )

    def _define_view(self, table: Table, folders: list[str]) -> None:
        columns = {**table.columns, **_partition_column(table)}
        base_path = self.folder(table).path

        def build_scan_sql(load_prefix: str) -> str:
            matching_folders = [
                folder for folder in folders if folder.startswith(load_prefix)
            ]
            if not matching_folders:
                return f"({_empty_result_sql(columns)})"
            loads = ",".join(
                sorted({folder.partition("/")[0] for folder in matching_folders})
            )
            pattern = (
                f"{base_path}/{{{loads}}}" if "," in loads else f"{base_path}/{loads}"
            )
            scan = f"parquet.`{pattern}` WITH (basePath = {sql_text(base_path)})"
            if not table.partition:
                return scan
            name = table.partition.name
            folder_literals = ", ".join(map(sql_text, matching_folders))
            is_current = (
                f"concat('load=', load, '/{name}=', {name}) IN ({folder_literals})"
            )
            return f"(SELECT * FROM {scan} WHERE {is_current})"

        query = f"SELECT {', '.join(columns)} FROM {build_scan_sql(_PLAIN)}"
        if _patch_folders(folders):
            query = _apply_patches_sql(table, columns).format(
                plain=build_scan_sql(_PLAIN), patches=build_scan_sql(_PATCH)
            )
        owner = sql_text(self.root.path)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.sql_name(table)} COMMENT {owner} AS {query}"
        )


def _apply_patches_sql(table: Table, columns: Collection[str]) -> str:
    """Build the SQL template that applies ``{patches}`` to the base rows in ``{plain}``."""
    select_list = ", ".join(columns)
    key = [*table.key, *_partition_column(table)]
    return f"""
        SELECT {select_list}
        FROM (
            SELECT {select_list}, 0 AS patch_number FROM {{plain}}
            UNION ALL
            SELECT {select_list}, patch_number FROM {{patches}} WHERE NOT is_removal
        ) AS stored
        LEFT ANTI JOIN (
            SELECT {", ".join(key)}, max(patch_number) AS last_patch FROM {{patches}} GROUP BY ALL
        ) AS patched
        ON {" AND ".join(f"stored.{name} <=> patched.{name}" for name in key)}
            AND patch_number < last_patch
    """


def _empty_version(notes: Mapping[str, Any] | None = None) -> Version:
    return {
        "folders": [],
        "notes": {"generation": uuid.uuid4().hex[:16], **(notes or {})},
    }


def _patch_folders(folders: list[str]) -> list[str]:
    return [folder for folder in folders if folder.startswith(_PATCH)]


def _partition_column(table: Table) -> dict[str, str]:
    return {table.partition.name: "int"} if table.partition else {}


def _parse_partition_value(folder: str) -> int | None:
    return int(folder.rpartition("=")[2]) if "/" in folder else None


def _empty_result_sql(columns: Mapping[str, str]) -> str:
    nulls = ", ".join(
        f"cast(NULL AS {dtype}) AS {name}" for name, dtype in columns.items()
    )
    return f"SELECT {nulls} WHERE false"
