"""Versioned Parquet tables with atomic, idempotent writes.

Each commit is one version folder. A commit may carry a tag, such as a micro-batch ID; writing the
same tag again is a no-op, which makes replays after a failure safe. Concurrent writers are not
supported.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillcast.columns import BLOCK, RECORD_ID
from tillcast.operators.sizing import is_within_broadcast_threshold
from tillcast.operators.stacking import union_all
from tillcast.operators.windows import get_latest_rows
from tillcast.sources import files
from tillcast.sources.tables import create_report_table
from tillcast.sources.versions import Version, VersionedFolders

logger = logging.getLogger(__name__)

# A keyed table partition is compacted into a snapshot after this many deltas, to keep reads fast.
SNAPSHOT_INTERVAL = 16

# Number of hash buckets for a keyed table that is not partitioned by month.
BUCKETS = 16

PART = "part"


def read_folders(
    spark: SparkSession, schema: str, folders: Collection[str]
) -> DataFrame:
    """Read the Parquet files in ``folders``, or return an empty DataFrame if none are given."""
    if not folders:
        return create_report_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*folders)


class _VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.versions = VersionedFolders(spark, root)

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def _read(self, folders: Collection[str]) -> DataFrame:
        return read_folders(self.spark, self.schema, folders)


class AppendTable(_VersionedTable):
    """An append-only table."""

    def append(self, rows: DataFrame, tag: str) -> None:
        if self.versions.has(tag):
            logger.warning("Skipping %s, which is stored already", tag)
            return
        with self.versions.create(tag) as version:
            rows.select(self.columns).write.parquet(f"{version.path}/rows")

    def read(self) -> DataFrame:
        return self._read(
            [f"{version.path}/rows" for version in self.versions.complete()]
        )


class KeyedTable(_VersionedTable):
    """A merge-on-read table with a unique, non-null key. An upsert writes only the changed rows.

    Rows are partitioned by month if that is the first key, otherwise by a hash of the first key.
    Each partition has its own delta chain (a snapshot plus later deltas), so a batch reads and
    rewrites only the partitions that it affects.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str]):
        super().__init__(spark, root, schema)
        self.keys = keys
        self.part = (
            F.col(BLOCK) if keys[0] == BLOCK else F.pmod(F.xxhash64(keys[0]), BUCKETS)
        )

    def parts_of(self, rows: DataFrame) -> list[int]:
        return [
            partition for (partition,) in rows.select(self.part).distinct().collect()
        ]

    def upsert(
        self, rows: DataFrame, tag: str = "", records: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and mark their source feed ``records`` as merged in the same commit."""
        if tag and self.versions.has(tag):
            return
        with self.versions.create(tag) as version:
            self._write(rows, self.columns, f"{version.path}/changes")
            chains = self._chains(None, [*self.versions.complete(), version])
            if long_chains := [
                chain for chain in chains if len(chain) > SNAPSHOT_INTERVAL
            ]:
                self._write(
                    self._resolve(long_chains), self.columns, f"{version.path}/snapshot"
                )
            if records is not None:
                self._write(records, [RECORD_ID], f"{version.path}/records")

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Return the current rows of ``partitions``, or of the whole table by default."""
        return self._resolve(self._chains(partitions, self.versions.complete()))

    def unmerged(self, feed: DataFrame) -> DataFrame:
        """Deduplicate ``feed`` and drop the records that an earlier upsert marked as merged.

        Duplicates share a partition, so only the IDs in the feed's own partitions are read.
        """
        id_folders = self._folders("records", self.versions.complete())
        partitions = self.parts_of(feed) if id_folders else []
        folders = [
            folder for partition, _, folder in id_folders if partition in partitions
        ]
        merged_ids = read_folders(self.spark, f"{RECORD_ID} bigint", folders)
        return feed.dropDuplicates([RECORD_ID]).join(merged_ids, RECORD_ID, "anti")

    def _write(self, rows: DataFrame, columns: list[str], folder: str) -> None:
        # Rebalance first, or every task would write a small file to every partition.
        rebalanced = rows.select(*columns, self.part.alias(PART)).hint(
            "rebalance", PART
        )
        rebalanced.write.partitionBy(PART).parquet(folder)

    def _folders(
        self, kind_glob: str, versions: list[Version]
    ) -> list[tuple[int, str, str]]:
        """List (partition, kind, path) for the matching folders in ``versions``, oldest first."""
        version_numbers = {version.number for version in versions}
        paths = files.glob_paths(
            self.spark, f"{self.versions.prefix}[0-9]*/{kind_glob}/{PART}=*"
        )
        matches = (re.search(rf"-(\d+)/(\w+)/{PART}=(-?\d+)$", path) for path in paths)
        entries = sorted((int(m[1]), m[2], int(m[3]), m.string) for m in matches)
        return [
            (partition, kind, path)
            for number, kind, partition, path in entries
            if number in version_numbers
        ]

    def _chains(
        self, partitions: Collection[int] | None, versions: list[Version]
    ) -> list[list[str]]:
        chains = defaultdict(list)
        for partition, kind, folder in self._folders("{changes,snapshot}", versions):
            if partitions is None or partition in partitions:
                chains[partition] = (
                    [folder] if kind == "snapshot" else [*chains[partition], folder]
                )
        return list(chains.values())

    def _resolve(self, chains: list[list[str]]) -> DataFrame:
        """Merge each chain's base folder with its deltas, keeping the latest row per key."""
        unchanged_rows = self._read([chain[0] for chain in chains if len(chain) == 1])
        if not (changed_chains := [chain for chain in chains if len(chain) > 1]):
            return unchanged_rows
        delta_rows = self._read(
            [folder for chain in changed_chains for folder in chain[1:]]
        )
        delta_keys = delta_rows.select(self.keys)
        if any(len(chain) > 2 for chain in changed_chains):
            version_number = F.regexp_extract(
                "_metadata.file_path", rf"-(\d+)/changes/{PART}=[^=]*$", 1
            )
            versioned_rows = delta_rows.withColumn(
                "_version", version_number.cast("int")
            )
            delta_rows = get_latest_rows(versioned_rows, self.keys, "_version").select(
                self.columns
            )
        base_rows = self._read([chain[0] for chain in changed_chains])
        delta_keys = (
            F.broadcast(delta_keys)
            if is_within_broadcast_threshold(delta_keys)
            else delta_keys
        )
        return union_all(
            [unchanged_rows, delta_rows, base_rows.join(delta_keys, self.keys, "anti")]
        )
