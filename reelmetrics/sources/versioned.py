"""A versioned Parquet table with atomic commits.

Each version is written to its own folder and becomes visible only when a commit marker of the same
name exists in ``_commits``. A version is a full ``snapshot``, a changeset for some keys
(``changes``), or several changesets compacted into one (``merged``). Commits are idempotent, so a
restarted job can safely replay its last step. Concurrent writers are not supported.

A table may define a ``zone``, a numeric clustering value derived from each row's key, such as its
day. Files are then sorted by zone, so reads that filter by zone skip all other Parquet pages.
"""

import bisect
import posixpath
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, xxhash64
from pyspark.sql.types import StructType

from reelmetrics.operators.relational import build_range_filter, filter_not_null
from reelmetrics.sources import files
from reelmetrics.sources.tables import empty_table

# Merged and snapshot versions sort after the changeset with the same number, which they include.
_CHANGES = "changes"
_MERGED = "merged"
_SNAPSHOT = "snapshot"
_ROWS_PER_PAGE = 2000


class Version(NamedTuple):
    """A single commit. Its ``name`` identifies both its data folder and its commit marker.

    For a merged version, ``label`` is the number of the first version it replaces.
    """

    number: int
    kind: str
    label: str = ""

    @classmethod
    def named(cls, name: str) -> "Version":
        number, *rest = name.split("-", 2)
        return cls(int(number), *rest)

    @property
    def name(self) -> str:
        return "-".join(filter(None, [f"{self.number:010d}", self.kind, self.label]))


class VersionedTable:
    """A merge-on-read table at ``path``, compacted whenever it reaches ``max_changes`` changesets.

    ``versions`` lists, oldest first, the versions found when the table was opened and those
    committed through this instance. Reopen the table to see later commits from other processes.

    If ``null_keys`` is False, changesets are assumed to have no null keys, so existing rows with a
    null in their key are left unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        max_changes: int = 16,
        zone: Column | None = None,
        null_keys: bool = True,
    ):
        markers = files.list_files(spark, files.join_path(path, "_commits"))
        self.versions = sorted(
            Version.named(posixpath.basename(marker.path)) for marker in markers
        )
        self.key = list(key)
        self._spark = spark
        self._path = path
        self._schema = schema
        self._max_changes = max_changes
        self._zone = zone
        self._null_keys = null_keys
        self._own_folders: dict[Version, files.ManagedFolder] = {}

    def next_number(self) -> int:
        return self.versions[-1].number + 1 if self.versions else 0

    def read(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        near: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to version number ``before``.

        ``among`` holds the values to look up for some key columns. It is applied as a semi join
        before versions are merged, so looking up a few keys does not shuffle a large table.
        ``near`` enables data skipping: only the zones of its rows are guaranteed to be read.
        """
        live = self._live_versions(before)
        if not live:
            return empty_table(self._spark, self._schema)
        zone_filter = lit(True)
        if near is not None and self._zone is not None:
            zone_filter = build_range_filter(
                near.select(self._zone.cast("long").alias("_zone"))
            )
        base = self._scan(live[:1], among).filter(zone_filter)
        changesets = live[1:]
        if not changesets:
            return _drop_deleted_rows(base)
        changelog = self._scan(changesets, among).filter(zone_filter)
        if self.key:
            base = self._unchanged(base, changelog)
            changelog = (
                self._newest_per_key(changelog) if len(changesets) > 1 else changelog
            )
        return _drop_deleted_rows(base.union(changelog))

    def replace(self, df: DataFrame, number: int, label: str = "") -> None:
        """Commit ``df`` as a full snapshot. ``label`` can identify the input it ingested."""
        self._commit(self._conform(df), Version(number, _SNAPSHOT, label))

    def upsert(
        self, df: DataFrame, number: int, deleted: DataFrame | None = None
    ) -> DataFrame:
        """Delete the ``deleted`` keys, then upsert ``df``, replacing all rows with matching keys.

        If the table has no key, the rows are appended. Return the upserted rows as stored.
        """
        changes = self._conform(df)
        if deleted is not None:
            tombstones = deleted.select(*self.key, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        version = Version(number, _CHANGES)
        self._commit(changes, version)
        if len(self._live_versions(number + 1)) > self._max_changes:
            self._compact(number)
        return _drop_deleted_rows(self._scan([version]))

    def obsolete_folders(self) -> list[str]:
        """List folders no longer needed for reads or restarts, for a retention job to delete."""
        return [
            self._folder(version) for version in self._obsolete(self.versions, grace=1)
        ]

    def retire(self) -> None:
        """Delete obsolete folders created by this instance, after a grace period for readers."""
        for version in self._obsolete(self._own_folders, grace=self._max_changes):
            self._own_folders.pop(version).remove()

    def _obsolete(self, versions: Iterable[Version], grace: int) -> list[Version]:
        """Return the versions that were not live during the last ``grace`` version numbers."""
        cutoff = self.next_number() - grace
        live = self._live_versions(cutoff)
        return [
            version
            for version in versions
            if version.number < cutoff and version not in live
        ]

    def _unchanged(self, base: DataFrame, changelog: DataFrame) -> DataFrame:
        if self._null_keys:
            join_condition = [
                base[column].eqNullSafe(changelog[column]) for column in self.key
            ]
            return base.join(changelog, join_condition, "left_anti")
        null_key_rows = base.filter(
            " OR ".join(f"{column} IS NULL" for column in self.key)
        )
        return null_key_rows.unionByName(
            filter_not_null(base, *self.key).join(changelog, self.key, "left_anti")
        )

    def _live_versions(self, before: int | None) -> list[Version]:
        """Return the versions that make up the table prior to version ``before``, oldest first."""
        live = []
        for version in self.versions:
            if before is not None and version.number >= before:
                break
            if version.kind == _SNAPSHOT:
                live = []
            elif version.kind == _MERGED:
                live = [v for v in live if v.number < int(version.label)]
            live.append(version)
        return live

    def _compact(self, number: int) -> None:
        """Compact the latest versions, stopping at an older one over twice their combined size.

        A large table is therefore rewritten only when its changesets reach half its size.
        """
        live = self._live_versions(number + 1)
        sizes = [
            files.total_size(self._spark, self._folder(version)) for version in live
        ]
        start = len(live) - 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        if start == 0:
            self.replace(self.read(number + 1), number)
        else:
            changelog = self._scan(live[start:])
            merged = Version(number, _MERGED, label=str(live[start].number))
            self._commit(
                self._newest_per_key(changelog) if self.key else changelog, merged
            )

    def _commit(self, df: DataFrame, version: Version) -> None:
        if version in self.versions:
            return
        marker = files.join_path(self._path, "_commits", version.name)
        if files.exists(self._spark, marker):
            raise RuntimeError(
                f"Another job has committed {marker} since the table was opened."
            )
        versioned = df.withColumn("_number", lit(version.number))
        options = {"compression": "snappy"}
        if self._zone is not None:
            with_zone = versioned.withColumn("_zone", self._zone.cast("long"))
            # Adding a hash to the sort key lets a large zone be split across tasks.
            versioned = with_zone.orderBy("_zone", xxhash64(*self.key or df.columns))
            # With dictionary encoding, reading one page would require loading the whole dictionary.
            options["parquet.enable.dictionary"] = "false"
            options["parquet.page.row.count.limit"] = _ROWS_PER_PAGE
        folder = self._folder(version)
        if not files.exists(self._spark, folder):
            self._own_folders[version] = files.ManagedFolder(self._spark, folder)
        versioned.write.options(**options).parquet(folder, mode="overwrite")
        files.write_text(self._spark, marker, "")
        bisect.insort(self.versions, version)

    def _scan(
        self, versions: list[Version], among: DataFrame | None = None
    ) -> DataFrame:
        schema = f"{self._schema}, _deleted boolean, _number bigint, _zone bigint"
        df = self._spark.read.schema(schema).parquet(*map(self._folder, versions))
        if among is None:
            return df
        return df.join(among, among.columns, "left_semi").select(df.columns)

    def _newest_per_key(self, changelog: DataFrame) -> DataFrame:
        latest = F.max("_number").over(Window.partitionBy(*self.key))
        return (
            changelog.withColumn("_newest", latest)
            .filter("_number = _newest")
            .drop("_newest")
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self._schema))

    def _folder(self, version: Version) -> str:
        return files.join_path(self._path, version.name)


def _drop_deleted_rows(df: DataFrame) -> DataFrame:
    return df.filter(isnull("_deleted")).drop("_deleted", "_number", "_zone")
