"""Versioned tables: Parquet folders plus a small version file that lists the current ones.

Spark writes each change into a new folder, and the version file is created only after
that write succeeds. Commits are therefore atomic: an interrupted job leaves either the old
table or the new one, and a job may read a table while replacing it. Files are never
overwritten or deleted. Each table supports one writer at a time.

Incrementally updated tables are partitioned. Lookups read, and upserts rewrite, only the
partitions of the affected keys. Updates are copy-on-write, so reads are always plain scans.
"""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revspan.operators.relational import join_lookup, build_measured_keys, union_all
from revspan.sources.folders import Folder, materialize, scratch_folder

# Once a partition spans this many folders, the next append compacts it into one.
MAX_FOLDERS = 8
# An upsert compacts the affected partitions once they average this many files, plus one per FILE_BYTES of data.
MAX_FILES = 4
FILE_BYTES = 2**18
# Parquet min/max statistics are written only for id and time types. Hash keys, labels, flags and amounts are
# unordered, so their statistics would not enable data skipping and would cost two comparisons per value written.
_TYPES_WITH_RANGES = ("bigint", "date", "timestamp", "timestamp_ntz")


def partition_by_hash(column: str) -> str:
    """Return a hash partitioning expression. The bucket count is the shuffle partition count at table creation."""
    return f"pmod(xxhash64({column}), {{buckets}})"


def partition_by_id_range(column: str) -> str:
    """Return a partitioning expression that assigns id ranges round-robin, so that recent ids share a few buckets.

    More buckets imply a larger table, so the range size scales with them: 82 million ids at 20,000 buckets.
    """
    return f"pmod({column} DIV (4096L * {{buckets}}), {{buckets}})"


class MissingTableError(LookupError):
    """Raised when a table has no committed version."""


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    # Data folders by partition. An unpartitioned table has the single partition "0".
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def names(self, partitions: Collection[str]) -> list[str]:
        return [
            name for partition in partitions for name in self.folders.get(partition, [])
        ]

    def conformed(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromJson(self.schema).toNullable())


def _version_file(number: int) -> str:
    return f"version-{number:010d}.json"


def _write_parquet(df: DataFrame, path: str) -> None:
    unordered_columns = (
        name for name, data_type in df.dtypes if data_type not in _TYPES_WITH_RANGES
    )
    disabled_options = [
        "parquet.size.statistics.enabled",
        *(f"parquet.column.statistics.enabled#{name}" for name in unordered_columns),
    ]
    df.write.options(**dict.fromkeys(disabled_options, "false")).parquet(path)


class StoredTable:
    """A versioned Parquet table. A write's extra keyword arguments are *notes*, metadata committed with its rows.

    ``partition_by`` is an integer SQL expression over the table's keys. It takes effect when the
    table is created or replaced; until then the table keeps its existing partitioning.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._partition_by = partition_by
        self._folder = Folder(spark, path)
        self._last_seen = 0

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def notes(self) -> dict:
        """Return the commit metadata, such as which batches have been applied."""
        return self._current().notes

    def columns(self) -> list[str]:
        """Return the column names without listing any data files."""
        return StructType.fromJson(self._written().schema).names

    def current_folders(self) -> list[str]:
        """Return the data folders of the current version."""
        version = self._current()
        return [f"{self.path}/{name}" for name in version.names(version.folders)]

    def expired_paths(self, keep: int = 2) -> list[str]:
        """List stale or orphaned paths that the latest ``keep`` versions do not use. Do not call during a write."""
        if keep < 2:
            raise ValueError(
                "keep two versions at least, since a stopped job goes back to the one before the last"
            )
        version_files = self._folder.names("version-*.json")
        referenced = {
            name
            for version in map(self._load, version_files[-keep:])
            for name in version.names(version.folders)
        }
        referenced |= {name.partition("/")[0] for name in referenced}
        partitions = [
            name
            for name in self._folder.names("data-*/_part=*")
            if name.partition("/")[0] in referenced
        ]
        unreferenced = [
            name
            for name in self._folder.names("data-*") + partitions
            if name not in referenced
        ]
        return [f"{self.path}/{name}" for name in version_files[:-keep] + unreferenced]

    def read(self) -> DataFrame:
        """Read a snapshot of the table; later writes do not change the returned DataFrame."""
        version = self._written()
        return self._scan(version, version.folders)

    def lookup(self, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys occur in ``keys_df``, using partition pruning and a null-safe semi join."""
        version = self._written()
        lookup_keys = build_measured_keys(keys_df, keys, version.partition_by)
        return join_lookup(
            self._scan(version, lookup_keys.partitions), lookup_keys.rows, keys, "semi"
        )

    def around(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the partitions that the rows of ``keys_df`` map to."""
        version = self._written()
        partitions = (
            keys_df.selectExpr(f"string({version.partition_by or 0})")
            .distinct()
            .collect()
        )
        return self._scan(version, [partition for (partition,) in partitions])

    def replace(
        self, df: DataFrame, once_by: str | None = None, **notes
    ) -> "StoredTable":
        """Replace all of the table's rows and notes.

        Pass an id column as ``once_by`` to deduplicate identical rows as part of the partitioning shuffle.
        """
        num_buckets = self.spark.conf.get("spark.sql.shuffle.partitions")
        partition_by = (
            self._partition_by
            and f"nvl({self._partition_by.format(buckets=num_buckets)}, 0)"
        )
        version = _TableVersion(
            self._current().number, df.schema.jsonValue(), partition_by
        )
        return self._rewrite(version, (), df, notes, once_by=once_by)

    def append(
        self, df: DataFrame, once_by: str | None = None, **notes
    ) -> "StoredTable":
        """Append rows. ``once_by`` works as in ``replace`` and assumes that the table has no duplicate rows."""
        version = self._current()
        if not version.number:
            return self.replace(df, once_by, **notes)
        partitions_to_compact = {
            partition
            for partition, names in version.folders.items()
            if len(names) >= MAX_FOLDERS
        }
        df = self._scan(version, partitions_to_compact).union(version.conformed(df))
        return self._rewrite(version, partitions_to_compact, df, notes, once_by=once_by)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        removed: DataFrame | None = None,
        added: DataFrame | None = None,
        **notes,
    ) -> "StoredTable":
        """Delete the rows whose keys occur in ``df`` or ``removed``, and insert ``df``. Key matching is null-safe.

        If the keys are small enough to broadcast, unchanged rows in their partitions are copied without a shuffle.
        ``added`` holds insert-only rows, which are written in the same commit without repartitioning.
        """
        version = self._current()
        if not version.number:
            return self.replace(df if added is None else df.unionByName(added), **notes)
        df = materialize(version.conformed(df))
        keys_df = (
            df
            if removed is None
            else df.selectExpr(*keys).union(removed.selectExpr(*keys))
        )
        changed_keys, affected_partitions, is_broadcast = build_measured_keys(
            keys_df, keys, version.partition_by
        )
        existing_df = self._scan(version, affected_partitions)
        unchanged_df = join_lookup(existing_df, changed_keys, keys, "anti")
        insert_dfs = [] if added is None else [version.conformed(added)]
        excess_files = len(existing_df.inputFiles()) - MAX_FILES * len(
            affected_partitions
        )
        is_compact = (
            excess_files < 0
            or excess_files
            < sum(map(self._folder.size, version.names(affected_partitions)))
            // FILE_BYTES
        )
        if version.partition_by and is_broadcast and is_compact:
            return self._rewrite(
                version, affected_partitions, df, notes, [unchanged_df, *insert_dfs]
            )
        return self._rewrite(
            version, affected_partitions, unchanged_df.union(df), notes, insert_dfs
        )

    def undo(self) -> None:
        """Roll back the last write by restoring the previous version's rows and notes."""
        number = self._current().number
        self._commit(replace(self._load(_version_file(number - 1)), number=number), {})

    def single_folder(self) -> str:
        """Return one plain Parquet folder with the whole table for external tools, compacting first if needed."""
        if len(self.current_folders()) != 1:
            StoredTable(self.spark, self.path).replace(self.read(), **self.notes())
        return self.current_folders()[0]

    def _scan(self, version: _TableVersion, partitions: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema).toNullable()
        if not (names := version.names(partitions)):
            return self.spark.range(0).drop("id").to(schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in names)
        )

    def _rewrite(
        self,
        version: _TableVersion,
        replaced_partitions: Collection[str],
        df: DataFrame,
        notes: dict,
        prepartitioned_dfs: Sequence[DataFrame] = (),
        once_by: str | None = None,
    ) -> "StoredTable":
        """Commit a new version that drops ``replaced_partitions`` and adds ``df``.

        ``prepartitioned_dfs`` hold additional rows that are already clustered by partition.
        """
        folders = {
            partition: names
            for partition, names in version.folders.items()
            if partition not in replaced_partitions
        }
        for partition, name in self._write(
            df, version.partition_by, prepartitioned_dfs, once_by
        ).items():
            folders[partition] = [*folders.get(partition, []), name]
        self._commit(replace(version, folders=folders), notes)
        return self

    def _write(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        prepartitioned_dfs: Sequence[DataFrame] = (),
        once_by: str | None = None,
    ) -> dict[str, str]:
        name = f"data-{uuid4().hex}"
        if not partition_by:
            _write_parquet(
                union_all([df.distinct() if once_by else df, *prepartitioned_dfs]),
                f"{self.path}/{name}",
            )
            return {"0": name}
        select_exprs = ("*", f"{partition_by} AS _part")
        # Both range partitioning and rebalancing produce few files per partition and split skewed partitions.
        output_df = df.selectExpr(*select_exprs)
        output_df = (
            output_df.repartitionByRange("_part", once_by).distinct()
            if once_by
            else output_df.hint("rebalance", "_part")
        )
        output_df = union_all(
            [
                *(
                    extra_df.selectExpr(*select_exprs)
                    for extra_df in prepartitioned_dfs
                ),
                output_df,
            ]
        )
        output_df.write.parquet(f"{self.path}/{name}", partitionBy="_part")
        return {
            folder.rpartition("=")[2]: folder
            for folder in self._folder.names(f"{name}/_part=*")
        }

    def _load(self, name: str) -> _TableVersion:
        return _TableVersion(**json.loads(self._folder.read_text(name)))

    def _current(self) -> _TableVersion:
        """Return the latest version, listing the folder only if the cached version number is stale."""
        name = _version_file(self._last_seen)
        if not self._folder.has(name) or self._folder.has(
            _version_file(self._last_seen + 1)
        ):
            name = self._folder.last_name("version-*.json")
        version = self._load(name) if name else _TableVersion()
        self._last_seen = version.number
        return version

    def _written(self) -> _TableVersion:
        if not (version := self._current()).number:
            raise MissingTableError(f"no complete table at {self.path}")
        return version

    def _commit(self, version: _TableVersion, notes: dict) -> None:
        version = replace(
            version, number=version.number + 1, notes=version.notes | notes
        )
        self._folder.create_text(
            _version_file(version.number), json.dumps(asdict(version))
        )
        self._last_seen = version.number


class Warehouse:
    """Tables under ``<location>/<layer>/<name>``. Without a location, they are deleted when the application exits."""

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/") if location else scratch_folder(spark)

    def table(
        self, layer: str, name: str, partition_by: str | None = None
    ) -> StoredTable:
        """Return a handle to the named table, which may not exist yet."""
        return StoredTable(self.spark, f"{self.location}/{layer}/{name}", partition_by)

    def expired_paths(self, keep: int = 2) -> list[str]:
        """List the ``expired_paths`` of all tables, including tables in a layer's subfolders."""
        folder = Folder(self.spark, self.location)
        version_files = folder.names("*/*/version-*.json") + folder.names(
            "*/*/*/version-*.json"
        )
        tables = (
            self.table(*name.rsplit("/", 1))
            for name in sorted({file.rpartition("/")[0] for file in version_files})
        )
        return [path for table in tables for path in table.expired_paths(keep)]
