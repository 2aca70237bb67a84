"""A keyed Parquet table with upsert support, for clusters without a transactional table format."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotbook.operators.keyed import (
    semi_join,
    last_per_key,
    lookup_join,
    split_by_bloom_filter,
)
from lotbook.sources import files

# A compacted ("folded") change set supersedes all change sets between it and the base snapshot ("full").
_FULL = "full"
_CHANGES = "changes"
_FOLDED = "folded"

# Tables of at least this size are Bloom-filtered before a join, so only candidate matches are shuffled.
SIFT_FROM_BYTES = 8 * 2**20
# Maximum bucket count and minimum period length for a table to count as having few partitions.
_FEW_BUCKETS, _LONG_PERIOD_DAYS = 64, 90


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column ``name`` and the SQL ``expression`` for a row's partition number.

    A key must always map to the same partition, and the expression must never be null. If ``few`` is
    set, each task writes directly to the partitions without a shuffle.
    """

    name: str
    expression: str
    few: bool = False


def partition_by_hash(columns: Sequence[str], buckets: int) -> Partitioning:
    """Partition into evenly sized hash buckets. Suits updates that affect few distinct values of ``columns``."""
    bucket_expr = f"pmod(xxhash64({', '.join(columns)}), {buckets})"
    return Partitioning(f"bucket_of_{buckets}", bucket_expr, buckets <= _FEW_BUCKETS)


def partition_by_period(column: str, days: int) -> Partitioning:
    """Partition into periods of ``days`` days. Suits updates that affect only a few periods."""
    period_expr = f"floor(zeroifnull(unix_date(CAST({column} AS date))) / {days})"
    return Partitioning(f"period_of_{days}", period_expr, days >= _LONG_PERIOD_DAYS)


class StoredTable:
    """A merge-on-read table: a base snapshot followed by change sets of upserts and deletes.

    A merge writes only the changed rows, and with a ``partitioning`` lookups prune partitions, so cost
    scales with the size of the change rather than the table. Each write goes to a new numbered directory
    and is committed once Spark marks it successful. A failed write leaves the table unchanged, and files
    that a reader may be using are never overwritten or deleted. Concurrent writers are not supported.

    Every ``max_change_sets`` change sets are compacted into one, or into a new base snapshot once they reach
    a quarter of the current snapshot's row count. A table with a declared ``schema`` reads as empty until
    the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str],
        schema: StructType | None = None,
        partitioning: Partitioning | None = None,
        max_change_sets: int = 32,
    ):
        self.keys = list(keys)
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._partitioning = partitioning
        self._max_change_sets = max_change_sets
        self._folder_bytes: dict[str, int] = {}

    def create_if_absent(
        self, initial_rows: DataFrame | Callable[[], DataFrame]
    ) -> None:
        """Create the table from a DataFrame, or a function returning one, unless it already exists."""
        if not self._live_folders():
            self._write(
                initial_rows() if callable(initial_rows) else initial_rows, 0, _FULL
            )

    def version(self) -> str:
        """Return the current version ID, which can be passed to ``read`` for time travel after later merges."""
        return self._live_folders()[-1]

    def read(self, version: str | None = None) -> DataFrame:
        """Read the latest state of the table, or the given ``version``. Later writes do not affect the result."""
        return self._read(self._live_folders(version), None)

    def read_near(self, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows, pruned to the partitions that the rows of ``lookup_df`` map to."""
        if not self._partitioning:
            return self.read()
        partition_values = (
            lookup_df.selectExpr(self._partitioning.expression).distinct().collect()
        )
        return self._read(
            self._live_folders(),
            {f"{self._partitioning.name}={value}" for (value,) in partition_values},
        )

    def candidates(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the ``matching`` rows without shuffling the table."""
        pruned_df = self.read_near(lookup_df)
        return (
            split_by_bloom_filter(pruned_df, lookup_df)[0]
            if self._is_large(self._live_folders())
            else pruned_df
        )

    def matching(self, lookup_df: DataFrame) -> DataFrame:
        """Semi-join the current rows to ``lookup_df`` on all of its columns."""
        if not self._live_folders():
            return self._read([], None)
        # Force a sort-merge join: keys compress so well that Spark would broadcast millions of them.
        return semi_join(self.candidates(lookup_df), lookup_df.hint("merge"))

    def merge(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Atomically upsert ``df``, which must have one row per key, and return its rows as stored.

        Existing rows that match ``replacing`` on all of its columns are deleted unless their key is
        in ``df``, so whole accounts or symbols can be replaced at once.
        """
        active_dirs = self._live_folders()
        if not active_dirs:
            return self._scan([self._write(df, 0, _FULL)])
        sequence_number = int(active_dirs[-1].partition("-")[0]) + 1
        changes = df.withColumn("_present", F.lit(True))
        if replacing is not None:
            changes = changes.unionByName(
                self.matching(replacing).withColumn("_present", F.lit(False))
            )
        active_dirs.append(
            self._write(
                changes.withColumn("_write", F.lit(sequence_number)),
                sequence_number,
                _CHANGES,
            )
        )
        if len(active_dirs) > self._max_change_sets:
            base = self._scan(active_dirs[:1])
            changes = self._scan(active_dirs[1:])
            if 4 * changes.count() >= base.count():
                self._write(self.read(), sequence_number + 1, _FULL)
            else:
                self._write(self._latest(changes), sequence_number + 1, _FOLDED)
        return self._scan(active_dirs[-1:]).filter("_present").select(*df.columns)

    def superseded_folders(self) -> list[str]:
        """List the directories that new readers no longer use, for cleanup by a retention policy."""
        active_dirs = self._live_folders()
        names = files.list_names(self._spark, self._folder)
        return [
            files.join_path(self._folder, name)
            for name in names
            if active_dirs and name < active_dirs[-1] and name not in active_dirs
        ]

    def _latest(self, changes: DataFrame) -> DataFrame:
        return last_per_key(changes, self.keys, ["_write", "_present"])

    def _read(
        self, active_dirs: Sequence[str], partitions: set[str] | None
    ) -> DataFrame:
        if not active_dirs and self._schema is None:
            raise FileNotFoundError(f"no table has been stored in {self._folder}")
        if not active_dirs:
            return files.create_empty_df(self._spark, self._schema)
        base = self._scan(active_dirs[:1], partitions)
        change_sets = active_dirs[1:]
        if not change_sets:
            return base
        changes = self._scan(change_sets, partitions)
        changed_keys = changes.select(*self.keys)
        candidates, unaffected = (
            split_by_bloom_filter(base, changed_keys)
            if self._is_large(active_dirs[:1])
            else (base, base.limit(0))
        )
        unchanged = unaffected.union(
            lookup_join(
                candidates,
                changed_keys.hint("merge"),
                self.keys,
                "left_anti",
                nulls_match=True,
            )
        )
        if len(change_sets) > 1:
            changes = self._latest(changes)
        return unchanged.unionByName(changes.filter("_present").select(*base.columns))

    def _is_large(self, names: Sequence[str]) -> bool:
        for name in set(names) - set(self._folder_bytes):
            self._folder_bytes[name] = files.get_folder_size(
                self._spark, files.join_path(self._folder, name)
            )
        return sum(self._folder_bytes[name] for name in names) >= SIFT_FROM_BYTES

    def _live_folders(self, version: str | None = None) -> list[str]:
        """Return the directory names of the latest committed base snapshot and its active committed change sets."""
        active_dirs = []
        for name in reversed(files.list_names(self._spark, self._folder)):
            is_superseded = (
                active_dirs
                and active_dirs[0].endswith(_FOLDED)
                and not name.endswith(_FULL)
            )
            if is_superseded or name > (version or name):
                continue
            if files.is_complete(self._spark, files.join_path(self._folder, name)):
                active_dirs.insert(0, name)
                if name.endswith(_FULL):
                    return active_dirs
        return []

    def _write(self, df: DataFrame, number: int, kind: str) -> str:
        name = f"{number:010d}-{uuid4().hex}-{kind}"
        folder = files.join_path(self._folder, name)
        self._schema = self._schema or df.drop("_present", "_write").schema
        if not self._partitioning:
            files.write_new(df, folder)
            return name
        partition_col = self._partitioning.name
        output_df = df.withColumn(partition_col, F.expr(self._partitioning.expression))
        if kind == _FULL:
            # Spark writes no files for empty input, so add a placeholder row to keep the schema. Lookups never read it.
            placeholder = self._spark.range(1, numPartitions=1).select()
            output_df = output_df.unionByName(placeholder, allowMissingColumns=True)
        if not self._partitioning.few:
            output_df = output_df.hint("rebalance", partition_col)
        files.write_new(output_df, folder, [partition_col])
        return name

    def _scan(
        self, names: Sequence[str], partitions: set[str] | None = None
    ) -> DataFrame:
        """Read either snapshot or change set directories, optionally pruned to ``partitions``."""
        paths = [files.join_path(self._folder, name) for name in names]
        if self._schema is None:
            stored_df = self._spark.read.parquet(paths[0], recursiveFileLookup=True)
            self._schema = stored_df.drop("_present", "_write").schema
        schema = StructType(list(self._schema))
        if not names[0].endswith(_FULL):
            schema = StructType(
                [*schema, *StructType.fromDDL("_present boolean, _write int")]
            )
        if self._partitioning:
            paths = [
                files.join_path(path, partition)
                for path in paths
                for partition in self._partitions_in(path, partitions)
            ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else files.create_empty_df(self._spark, schema)
        )

    def _partitions_in(self, folder: str, partitions: set[str] | None) -> list[str]:
        names = [
            name
            for name in files.list_names(self._spark, folder)
            if not name.startswith(("_", "."))
        ]
        if any(not name.startswith(f"{self._partitioning.name}=") for name in names):
            raise ValueError(
                f"{folder} is not partitioned by {self._partitioning.name}; keep a table's settings"
            )
        return [
            name
            for name in names
            if name[-1].isdigit() and (partitions is None or name in partitions)
        ]
