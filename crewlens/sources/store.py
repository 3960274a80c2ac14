"""Keyed Parquet tables with atomic multi-table commits.

Each transaction writes to a new version directory and becomes visible with its commit marker::

    store/00000001/tasks/            full snapshot
    store/00000002/tasks.columns/    column overlay: updated columns for all snapshot rows
    store/00000003/tasks.changes/    change set: rows upserted by key
    store/00000004/tasks.folded/     all change sets so far, compacted into one
    store/00000004/_COMMITTED

Files are never renamed, overwritten or deleted, so readers are isolated from writes and a failed
job leaves only an uncommitted directory. A store supports one writer at a time.

Tables with a ``bucket_by`` column use Spark's bucketed layout, except for uncompacted change sets.
This lets column overlays join without a shuffle and key lookups skip unrelated buckets.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crewlens.runtime import files
from crewlens.runtime.scratch import materialize, scratch_path
from crewlens.runtime.skew import prefilter_by_keys
from crewlens.schemas import CORE_TABLES, Table
from crewlens.sources import buckets
from crewlens.sources.tables import read_table

_CLAIMED = "_CLAIMED"
_COMMITTED = "_COMMITTED"
_WHOLE = ""
_COLUMNS = ".columns"
_FOLDED = ".folded"
_CHANGES = ".changes"


def apply_changes(df: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Upsert ``changes`` into ``df`` on the table's key."""
    unchanged = df.join(changes.select(*table.key), list(table.key), "left_anti")
    return table.conform(unchanged).unionByName(table.conform(changes))


def _apply_changes_bucketed(
    df: DataFrame, changes: DataFrame, table: Table, n_buckets: int
) -> DataFrame:
    """Upsert like ``apply_changes``, using a single shuffle to both merge and bucket the rows."""
    existing, incoming = (
        table.conform(side).withColumn("_is_change", F.lit(is_change))
        for side, is_change in ((df, False), (changes, True))
    )
    is_changed = F.max("_is_change").over(Window.partitionBy(*table.key))
    for name in table.key:
        is_changed &= F.col(name).isNotNull()
    bucketed = existing.unionByName(incoming).repartition(n_buckets, table.bucket_by)
    flagged = bucketed.withColumn("_is_current", F.col("_is_change") | ~is_changed)
    return flagged.filter("_is_current").drop("_is_change", "_is_current")


def _get_latest_changes(change_sets: Sequence[DataFrame], table: Table) -> DataFrame:
    if len(change_sets) == 1:
        return change_sets[0]
    versioned = (
        df.withColumn("_age", F.lit(index)) for index, df in enumerate(change_sets)
    )
    # Unlike aggregating entire rows, a window allows column pruning before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*table.key).orderBy(F.desc("_age"))
    )
    ranked = reduce(DataFrame.unionByName, versioned).withColumn("_turn", row_number)
    return table.conform(ranked.filter(F.col("_turn") == 1))


def _overlay_columns(df: DataFrame, overlay: DataFrame, table: Table) -> DataFrame:
    base = df.drop(*set(overlay.columns) - set(table.key))
    return table.conform(base.join(overlay.hint("merge"), list(table.key), "left"))


def _get_max_serial(df: DataFrame, table: Table) -> int:
    return df.agg(F.greatest(F.max(table.serial), F.lit(0))).first()[0]


@dataclass(frozen=True)
class _Layer:
    """One table directory, with metadata in empty sibling files named ``_<dir>-<key>-<value>``."""

    version: str
    table_name: str
    kind: str
    neighbours: Sequence[str] = ()

    @property
    def path(self) -> str:
        return f"{self.version}/{self.table_name}{self.kind}"

    def note(self, key: str, value: object = "") -> str:
        return f"_{self.table_name}{self.kind}-{key}-{value}"

    def noted(self, key: str) -> list[str]:
        prefix = self.note(key)
        return [
            name.removeprefix(prefix)
            for name in self.neighbours
            if name.startswith(prefix)
        ]

    @property
    def n_buckets(self) -> int | None:
        return next(map(int, self.noted("buckets")), None)


class Store:
    """Versioned tables stored under ``root``, which defaults to a new scratch directory.

    Until their first write, tasks, employees and projects are read from ``seed_dir`` if it is set.
    Other unwritten tables are empty. Change sets exceeding ``max_change_sets`` trigger compaction
    into one change set, or into a new snapshot if they reach a quarter of the snapshot's row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        seed_dir: str | None = None,
        max_change_sets: int = 16,
    ):
        self.spark = spark
        self.root = root or scratch_path(spark, "store")
        self.seed_dir = seed_dir
        self.max_change_sets = max_change_sets

    def _versions(self) -> list[str]:
        return sorted(
            name for name in files.list_names(self.spark, self.root) if name.isdigit()
        )

    def _commits(self) -> Iterator[tuple[str, list[str]]]:
        """Yield each committed version's path and directory listing, newest first."""
        for version in reversed(self._versions()):
            names = files.list_names(self.spark, f"{self.root}/{version}")
            if _COMMITTED in names:
                yield f"{self.root}/{version}", names

    def _layers(self, table_name: str) -> list[_Layer]:
        """Return the latest snapshot, its latest overlay if any, then change sets, oldest first."""
        overlays, change_sets = [], []
        for version, names in self._commits():
            layers_by_kind = {
                kind: _Layer(version, table_name, kind, names)
                for kind in (_WHOLE, _COLUMNS, _FOLDED, _CHANGES)
                if table_name + kind in names
            }
            if _WHOLE in layers_by_kind:
                return [layers_by_kind[_WHOLE], *overlays[:1], *change_sets]
            if _COLUMNS in layers_by_kind:
                overlays.append(layers_by_kind[_COLUMNS])
            change_set = layers_by_kind.get(_FOLDED) or layers_by_kind.get(_CHANGES)
            if change_set and not (change_sets and change_sets[0].kind == _FOLDED):
                change_sets.insert(0, change_set)
        return []

    def folders(self, table: Table) -> list[str]:
        """Return the paths of the table's current layers, starting with its latest snapshot."""
        return [layer.path for layer in self._layers(table.name)]

    def superseded_versions(self) -> list[str]:
        """Return version directories older than the latest commit that no table references.

        They can be expired once no running job is reading an older version.
        """
        commits = dict(self._commits())
        tables = {name.split(".")[0] for names in commits.values() for name in names}
        layers = (self._layers(name) for name in tables if not name.startswith("_"))
        in_use = {layer.version for table_layers in layers for layer in table_layers}
        paths = (f"{self.root}/{version}" for version in self._versions())
        return [
            path
            for path in paths
            if path < max(commits, default="") and path not in in_use
        ]

    def is_seeded(self, table: Table) -> bool:
        """Return whether the table's initial data comes from ``seed_dir``."""
        return self.seed_dir is not None and table in CORE_TABLES

    def _load(
        self,
        table: Table,
        layer: _Layer,
        select_buckets: Callable[[int], set[int]] | None = None,
    ) -> DataFrame:
        """Read one layer. ``select_buckets`` maps the bucket count to the bucket IDs to read."""
        schema = (
            table.narrowed(layer.noted("column")) if layer.kind == _COLUMNS else table
        )
        if layer.n_buckets is None:
            return self.spark.read.schema(schema.ddl).parquet(layer.path)
        bucket_ids = select_buckets(layer.n_buckets) if select_buckets else None
        return buckets.read_buckets(
            self.spark,
            layer.path,
            schema.ddl,
            table.bucket_by,
            layer.n_buckets,
            bucket_ids,
        )

    def _read(
        self,
        table: Table,
        select_buckets: Callable[[int], set[int]] | None,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        layers = self._layers(table.name)
        if not layers:
            return prefilter(self._unwritten(table))
        base, *deltas = (
            prefilter(self._load(table, layer, select_buckets)) for layer in layers
        )
        if deltas and layers[1].kind == _COLUMNS:
            base = _overlay_columns(base, deltas.pop(0), table)
        return (
            apply_changes(base, _get_latest_changes(deltas, table), table)
            if deltas
            else base
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table as of the latest commit. Later commits do not affect the result."""
        return self._read(table, None)

    def read_matching(self, table: Table, batch: DataFrame) -> DataFrame:
        """Read rows whose ``bucket_by`` value occurs in the batch, scanning only their buckets."""
        keys = materialize(batch.select(table.bucket_by))
        select_buckets = cache(
            lambda n: buckets.get_bucket_ids(keys, table.bucket_by, n)
        )
        prefiltered = self._read(
            table, select_buckets, lambda df: prefilter_by_keys(df, keys)
        )
        return prefiltered.join(keys.distinct(), table.bucket_by, "left_semi")

    def highest_serial(self, table: Table) -> int:
        """Return the maximum serial ID, or 0. Bucketed tables use metadata to avoid a scan."""
        layers = [layer for layer in self._layers(table.name) if layer.kind != _COLUMNS]
        max_serials = [
            int(value) for layer in layers for value in layer.noted("highest")
        ]
        if layers and len(max_serials) == len(layers):
            return max(max_serials)
        return _get_max_serial(self.read(table), table)

    def _unwritten(self, table: Table) -> DataFrame:
        if self.is_seeded(table):
            return read_table(self.spark, self.seed_dir, table)
        null_columns = {name: F.lit(None) for name in table.types}
        return table.conform(self.spark.range(1).withColumns(null_columns)).limit(0)

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a multi-table transaction that commits atomically if the block succeeds."""
        version = max(map(int, self._versions()), default=0) + 1
        while not files.create_marker(
            self.spark, f"{self.root}/{version:08d}/{_CLAIMED}"
        ):
            version += 1
        version_dir = f"{self.root}/{version:08d}"
        yield Transaction(self, version_dir)
        files.create_marker(self.spark, f"{version_dir}/{_COMMITTED}")

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace one table and return it as stored."""
        with self.transaction() as transaction:
            return transaction.replace(table, df)

    def upsert(self, table: Table, changes: DataFrame) -> DataFrame:
        """Upsert rows into one table and return the changes as stored."""
        with self.transaction() as transaction:
            return transaction.upsert(table, changes)

    def update(self, table: Table, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Update the given columns of one table and return the table as stored."""
        with self.transaction() as transaction:
            transaction.update(table, df, columns)
        return self.read(table)


class Transaction:
    """Uncommitted writes to a store. Each table may be written once per transaction."""

    def __init__(self, store: Store, version_dir: str):
        self._store = store
        self._folder = version_dir

    def _write(
        self, table: Table, kind: str, df: DataFrame, n_buckets: int | None = None
    ) -> DataFrame:
        layer = _Layer(self._folder, table.name, kind)
        markers = []
        if table.bucket_by and kind != _CHANGES:
            n_buckets = n_buckets or buckets.bucket_count(df.count())
            buckets.write_buckets(df, layer.path, table.bucket_by, n_buckets)
            markers.append(layer.note("buckets", n_buckets))
        else:
            df.write.parquet(layer.path)
        if kind == _COLUMNS:
            markers += [layer.note("column", name) for name in df.columns]
        written = self._store._load(
            table, _Layer(self._folder, table.name, kind, markers)
        )
        if table.bucket_by and table.serial and kind != _COLUMNS:
            markers.append(layer.note("highest", _get_max_serial(written, table)))
        for marker in markers:
            files.create_marker(self._store.spark, f"{self._folder}/{marker}")
        return written

    def _change_sets(self, table: Table, layers: Sequence[_Layer]) -> list[DataFrame]:
        return [
            self._store._load(table, layer)
            for layer in layers[1:]
            if layer.kind != _COLUMNS
        ]

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Write a full snapshot of the table and return it as written."""
        return self._write(table, _WHOLE, table.conform(df))

    def _n_buckets(self, table: Table, *changes: DataFrame) -> int | None:
        """Estimate the bucket count for a new snapshot from its inputs, without computing it."""
        sources = reduce(
            DataFrame.unionByName, changes, table.conform(self._store.read(table))
        )
        return buckets.bucket_count(sources.count()) if table.bucket_by else None

    def upsert(self, table: Table, changes: DataFrame) -> DataFrame:
        """Upsert ``changes``, which must have unique keys, and return them as written.

        The cost is proportional to the size of the changes, unless compaction is triggered.
        """
        store = self._store
        layers = store._layers(table.name)
        if not layers and not store.is_seeded(table):
            return self.replace(table, changes)
        written = self._write(table, _CHANGES, table.conform(changes))
        if layers:
            if (
                sum(layer.kind in (_FOLDED, _CHANGES) for layer in layers)
                < store.max_change_sets
            ):
                return written
            compacted = _get_latest_changes(
                [*self._change_sets(table, layers), written], table
            )
            if 4 * compacted.count() < store._load(table, layers[0]).count():
                self._write(table, _FOLDED, compacted)
                return written
        if n_buckets := self._n_buckets(table, written):
            snapshot = _apply_changes_bucketed(
                store.read(table), written, table, n_buckets
            )
        else:
            snapshot = apply_changes(store.read(table), written, table)
        self._write(table, _WHOLE, snapshot, n_buckets)
        return written

    def update(self, table: Table, df: DataFrame, columns: Sequence[str]) -> None:
        """Update ``columns`` from ``df``, which must be the full table with no other changes.

        Only these columns and those from previous updates are written. Other columns are
        rewritten only for rows in change sets, which are compacted in the process.
        """
        if set(columns) - set(table.types) or set(columns) & {*table.key, table.serial}:
            raise ValueError(
                f"{list(columns)} are not all value columns of {table.name}"
            )
        layers = self._store._layers(table.name)
        if not layers:
            self._write(table, _WHOLE, table.conform(df), self._n_buckets(table))
            return
        previous_columns = (name for layer in layers for name in layer.noted("column"))
        overlay = table.narrowed([*columns, *previous_columns]).conform(df)
        written = self._write(table, _COLUMNS, overlay, layers[0].n_buckets)
        if change_sets := self._change_sets(table, layers):
            self._write(
                table,
                _FOLDED,
                _overlay_columns(
                    _get_latest_changes(change_sets, table), written, table
                ),
            )
