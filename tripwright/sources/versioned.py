"""Versioned Parquet tables with idempotent writes, so an interrupted job can be rerun safely.

Each version is a ``version=N`` directory. It is committed by writing a marker file and is immutable
afterwards, so readers see either all of a version or none of it.

A table partitioned by day has ``day=N`` directories inside each version, where N is days since the
Unix epoch. A job then reads only the partitions its batch affects, however long the table's history is.
"""

import operator
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tripwright import settings
from tripwright.functions.expressions import create_literal_df
from tripwright.plans.lookup import salted_join
from tripwright.sources import folders

VERSION_COL = "version"
DAY_COL = "day"

_CLEARED = "cleared"

PartitionsByVersion = Mapping[int, Collection[int | None]]
"""Day partitions keyed by version. For a table not partitioned by day, None denotes the whole version."""


@dataclass(frozen=True)
class AppendTable:
    """An append-only versioned table. If ``by_day`` is set, appended rows must include `DAY_COL`."""

    spark: SparkSession
    path: str
    schema: str
    by_day: bool = False

    @property
    def columns(self) -> list[str]:
        """The column names in the schema."""
        return StructType.fromDDL(self.schema).names

    def _folder(self, version: int | str) -> str:
        return f"{self.path}/{VERSION_COL}={version}"

    def has(self, version: int) -> bool:
        """Return whether a version has been committed."""
        return folders.is_finished(self.spark, self._folder(version))

    def versions(self, up_to: int | None = None) -> list[int]:
        """Return the committed versions in ascending order."""
        marker_paths = folders.glob(
            self.spark, f"{self._folder('*')}/{folders.FINISHED_MARKER}"
        )
        committed = sorted(
            int(re.search(r"=(-?\d+)/[^/]+$", path)[1]) for path in marker_paths
        )
        return [version for version in committed if up_to is None or version <= up_to]

    def days(self, version: int) -> set[int | None]:
        """Return the day partitions of a version; see `PartitionsByVersion`."""
        if not self.by_day:
            return {None}
        return {
            int(path.rpartition("=")[2])
            for path in folders.glob(self.spark, f"{self._folder(version)}/{DAY_COL}=*")
        }

    def append(self, version: int, df: DataFrame, rebalance: bool = True) -> None:
        """Write a version unless it is already committed, overwriting any partial output.

        ``rebalance`` is unnecessary if ``df`` is already partitioned by day.
        """
        if not self.has(version):
            partition_by = [DAY_COL] if self.by_day else []
            output_df = df.select(*self.columns, *partition_by)
            folders.write_table(
                output_df, self._folder(version), *partition_by, rebalance=rebalance
            )
            folders.mark_finished(self.spark, self._folder(version))

    def read_versions(self, versions: Collection[int]) -> DataFrame:
        """Read the given committed versions, including `VERSION_COL` and, if partitioned by day, `DAY_COL`."""
        schema = (
            f"{self.schema}, {VERSION_COL} bigint" + f", {DAY_COL} int" * self.by_day
        )
        if not versions:
            return create_literal_df(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, versions))
        )

    def read_pieces(self, partitions: PartitionsByVersion) -> DataFrame:
        """Read like `read_versions`, but prune the scan to the given partitions."""
        selected = {version: days for version, days in partitions.items() if days}
        if not (selected and self.by_day):
            return self.read_versions(selected)
        predicates = (
            (col(VERSION_COL) == version) & col(DAY_COL).isin(*days)
            for version, days in selected.items()
        )
        return self.read_versions(selected).where(reduce(operator.or_, predicates))

    def read_version(self, version: int) -> DataFrame:
        """Read the rows added by one committed version."""
        return self.read_versions([version]).drop(VERSION_COL, DAY_COL)

    def read(
        self, up_to: int | None = None, days: Collection[int] | None = None
    ) -> DataFrame:
        """Read committed rows, optionally limited to versions through ``up_to`` and to the given days."""
        df = self.read_versions(self.versions(up_to))
        return (df if days is None else df.where(col(DAY_COL).isin(list(days)))).drop(
            VERSION_COL, DAY_COL
        )


class KeyedTable:
    """An upsert table in which each version replaces all rows for a set of keys. Keys must not be null.

    A version stores only the keys it changes, and changes are periodically compacted into a snapshot.
    If ``day``, an expression over the keys, is given, the table is partitioned by day and a snapshot
    rewrites only the changed partitions. Unless keys are ``unique``, skewed keys are salted in joins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        day: Column | None = None,
        unique: bool = False,
    ):
        self.keys = list(keys)
        self._day = day
        self._unique = unique
        self._columns = StructType.fromDDL(schema).names
        self._snapshots, self._changes = (
            AppendTable(
                spark,
                f"{path}/{name}",
                f"{schema}, {_CLEARED} boolean",
                by_day=day is not None,
            )
            for name in ("snapshots", "changes")
        )

    def load(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless it is already committed."""
        self._snapshots.append(0, self._filed(df, cleared=False))

    def is_loaded(self) -> bool:
        """Return whether `load` has completed."""
        return self._snapshots.has(0)

    def has(self, version: int) -> bool:
        """Return whether `replace` has committed a version."""
        return self._changes.has(version)

    def require_next(self, version: int) -> None:
        """Raise ValueError unless ``version`` is greater than every committed version."""
        latest = max(
            self._changes.versions() + self._snapshots.versions(), default=version - 1
        )
        if version <= latest:
            raise ValueError(f"version {version} does not follow version {latest}")

    def replace(
        self, version: int, df: DataFrame, cleared: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows whose keys appear in ``df`` or ``cleared``.

        Versions must be increasing. Repeating a committed version is a no-op.
        """
        if self.has(version):
            return
        self.require_next(version)
        changes_df = self._filed(df, cleared=False)
        if cleared is not None:
            tombstones_df = self._filed(cleared.select(*self.keys), cleared=True)
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._changes.append(version, changes_df)
        _, pending_changes = self._pieces(version)
        if len(pending_changes) >= settings.get_changes_per_snapshot(
            self._changes.spark
        ):
            self._snapshot(version, set().union(*pending_changes.values()))

    def days(self, up_to: int | None = None) -> set[int]:
        """Return the days that may contain rows in a table partitioned by day."""
        return {
            day
            for partitions in self._pieces(up_to)
            for days in partitions.values()
            for day in days
        }

    def read(
        self, up_to: int | None = None, days: Collection[int | None] | None = None
    ) -> DataFrame:
        """Read the table as of version ``up_to`` (latest by default), optionally limited to the given days."""
        snapshot_partitions, change_partitions = self._pieces(up_to, days)
        base_df = self._snapshots.read_pieces(snapshot_partitions)
        changes_df = self._changes.read_pieces(change_partitions)
        num_change_versions = sum(map(bool, change_partitions.values()))
        if num_change_versions and any(snapshot_partitions.values()):
            base_df = self._having(
                base_df, changes_df.select(*self.keys).distinct(), "anti"
            )
        if num_change_versions > 1:
            changes_df = self._having(
                changes_df,
                changes_df.groupBy(*self.keys).agg(
                    F.max(VERSION_COL).alias(VERSION_COL)
                ),
                "semi",
            )
        return (
            base_df.unionByName(changes_df).where(~col(_CLEARED)).select(*self._columns)
        )

    def replaced_by(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows a version removed and the rows it inserted."""
        changes_df = self._changes.read_version(version)
        previous_df = self.read(version - 1, self._changes.days(version))
        removed_df = self._having(
            previous_df, changes_df.select(*self.keys).distinct(), "semi"
        )
        return removed_df.select(*self._columns), changes_df.where(
            ~col(_CLEARED)
        ).select(*self._columns)

    def _filed(self, df: DataFrame, cleared: bool) -> DataFrame:
        return df.withColumns(
            {
                _CLEARED: lit(cleared),
                **({} if self._day is None else {DAY_COL: self._day}),
            }
        )

    def _having(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return (
            df.join(keys, keys.columns, how)
            if self._unique
            else salted_join(df, keys, keys.columns, how)
        )

    def _snapshot(self, version: int, days: set[int | None]) -> None:
        """Snapshot the given days in full. A tombstone per day ensures that empty partitions are written too."""
        tombstones_df = create_literal_df(
            self._changes.spark,
            [(True, day) for day in days],
            f"{_CLEARED} boolean, {DAY_COL} int",
        )
        current_df = self._filed(self.read(version, days), cleared=False)
        self._snapshots.append(
            version, current_df.unionByName(tombstones_df, allowMissingColumns=True)
        )

    def _pieces(
        self, up_to: int | None, days: Collection[int | None] | None = None
    ) -> tuple[PartitionsByVersion, PartitionsByVersion]:
        """Return each day's latest snapshot partition, and the change partitions since the last snapshot."""

        def filter_days(available_days: set[int | None]) -> set[int | None]:
            return available_days if days is None else available_days.intersection(days)

        snapshots, covered_days = {}, set()
        for version in reversed(self._snapshots.versions(up_to)):
            snapshots[version] = (
                filter_days(self._snapshots.days(version)) - covered_days
            )
            covered_days |= snapshots[version]
        pending_versions = [
            version
            for version in self._changes.versions(up_to)
            if all(version > v for v in snapshots)
        ]
        return snapshots, {
            version: filter_days(self._changes.days(version))
            for version in pending_versions
        }
