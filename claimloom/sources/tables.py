"""Versioned tables with atomic commits.

Overwriting a folder deletes the old rows before the new ones are written, so an interrupted job
loses the data and no job can read the table it is replacing. Instead, Spark writes each *load* to
its own folder, and a small versioned JSON manifest then lists the folders that make up the table::

    claims_clean/_versions/0000000/0000000002.json
    claims_clean/_loads/load=full-3fa9.../year_month=2024-10/part-...parquet

Readers use the latest version. A table supports one writer at a time. This module never deletes
data; :meth:`Table.unused_folders` lists the folders that a retention job can remove.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import Any, ClassVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, pmod, regexp_substr, shiftright
from pyspark.sql.types import StructType

from claimloom.operators.joins import equi_join
from claimloom.operators.latest import latest_per_key
from claimloom.session import empty_dataframe
from claimloom.sources import files

# Compaction threshold: this many same-level folders in a partition merge into one, a level higher.
MERGE_AFTER = 16

# Ranges of 2 ** ID_RUN_BITS consecutive ids map round-robin to at most ID_PARTITIONS partitions.
ID_RUN_BITS = 22
ID_PARTITIONS = 4_096

PartitionPredicate = Callable[[str | None], bool]


def partition_value(folder: str) -> str | None:
    """Parse the partition value from a table folder path."""
    value = folder.rpartition("=")[2]
    return None if value == files.UNNAMED_PARTITION else unquote(value)


class Table:
    """A Parquet table at ``location``, optionally partitioned by a string column.

    An instance sees the snapshot that was current when it was created, plus its own writes. Each
    write can record commit metadata as ``notes``, such as the streaming batch id.
    """

    file_format: ClassVar[str] = "parquet"
    compression: ClassVar[str] = "zstd"

    def __init__(
        self, spark: SparkSession, location: str, partition_by: str | None = None
    ):
        self.spark = spark
        self.location = location
        self._loads = f"{location}/_loads"
        self._version = self._newest_version()
        self.partition_by = partition_by or self._version.get("partition_by")

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self._version["number"] > 0

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata recorded by the last write."""
        return self._version["notes"]

    @property
    def folders(self) -> list[str]:
        """The data folders of this version, relative to the ``_loads`` folder."""
        return self._version["folders"]

    @property
    def paths(self) -> list[str]:
        """The full paths of this version's data folders, for external readers."""
        return [f"{self._loads}/{folder}" for folder in self.folders]

    def read(self, partition_filter: PartitionPredicate | None = None) -> DataFrame:
        """Read this version as a snapshot that is unaffected by later writes.

        Pruning with ``partition_filter`` instead of a DataFrame filter avoids listing the other
        partitions and gives Spark an accurate size for the scan.
        """
        return self.read_folders(
            self._partitions(partition_filter) if partition_filter else self.folders
        )

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read a subset of :attr:`folders`."""
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self.location}.")
        schema = StructType.fromJson(self._version["schema"])
        if not folders:
            return empty_dataframe(self.spark, schema)
        paths = [f"{self._loads}/{folder}" for folder in folders]
        reader = self.spark.read.options(basePath=self._loads)
        return reader.load(paths, self.file_format, schema).select(*schema.names)

    def last_load(self) -> DataFrame:
        """Return the rows added by the last write."""
        return self.read_folders(
            [f for f in self.folders if f.startswith(self._version["load"])]
        )

    def replace(self, df: DataFrame, **notes: Any) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        self._publish(df, [], notes, "full")
        return self.read()

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append rows, first compacting earlier appends that have reached the threshold."""
        self._merge_appends()
        self._publish(df, self.folders, notes, "0")

    def replace_partitions(
        self, df: DataFrame, should_replace: PartitionPredicate, **notes: Any
    ) -> None:
        """Atomically drop the partitions matching ``should_replace`` and add ``df``."""
        self._publish(
            df, self._partitions(lambda value: not should_replace(value)), notes, "full"
        )

    def compact(self) -> None:
        """Compact only the partitions that span multiple folders into large files."""
        if fragmented_folders := self._crowded(self.folders, 2):
            self._merge(fragmented_folders, "full")

    def unused_folders(self) -> list[str]:
        """Return paths of superseded and uncommitted loads. Call only while no job is writing."""
        active_folders = set(self.folders)
        stored_folders = (
            folder
            for load in files.list_names(self.spark, self._loads)
            for folder in self._folders_of(load)
        )
        return [
            f"{self._loads}/{folder}"
            for folder in stored_folders
            if folder not in active_folders
        ]

    def _newest_version(self) -> dict[str, Any]:
        """Load the latest manifest. Manifests are stored 1,000 per folder to keep listings small."""
        versions_dir = f"{self.location}/_versions"
        for shard in reversed(files.list_names(self.spark, versions_dir)):
            if names := files.list_names(self.spark, f"{versions_dir}/{shard}"):
                return files.read_json(
                    self.spark, f"{versions_dir}/{shard}/{names[-1]}"
                )
        return {"number": 0, "folders": [], "notes": {}}

    def _crowded(self, folders: Sequence[str], min_folders: int) -> list[str]:
        """Filter ``folders`` to the partitions that have at least ``min_folders`` of them."""
        by_partition = defaultdict(list)
        for folder in folders:
            by_partition[folder.partition("/")[2]].append(folder)
        return [
            folder
            for group in by_partition.values()
            if len(group) >= min_folders
            for folder in group
        ]

    def _merge_appends(self, level: int = 0) -> None:
        """Run size-tiered compaction, so that each row is rewritten only O(log n) times."""
        level_folders = [
            folder for folder in self.folders if folder.startswith(f"load={level}-")
        ]
        if folders_to_merge := self._crowded(level_folders, MERGE_AFTER):
            self._merge(folders_to_merge, str(level + 1))
            self._merge_appends(level + 1)

    def _merge(self, folders: list[str], level: str) -> None:
        folders_to_merge = set(folders)
        retained_folders = [
            folder for folder in self.folders if folder not in folders_to_merge
        ]
        self._publish(
            self._merged_rows(self.read_folders(folders)),
            retained_folders,
            self.notes,
            level,
        )

    def _merged_rows(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", *filter(None, [self.partition_by]))

    def _partitions(self, wanted: PartitionPredicate) -> list[str]:
        if not self.partition_by:
            raise ValueError(f"The table at {self.location} is not partitioned.")
        return [folder for folder in self.folders if wanted(partition_value(folder))]

    def _folders_of(self, load: str) -> list[str]:
        if not self.partition_by:
            return [load]
        return [
            f"{load}/{name}"
            for name in files.list_names(self.spark, f"{self._loads}/{load}")
        ]

    def _widened(self, incoming_schema: StructType) -> StructType:
        """Return the table schema with new columns appended. Loads missing a column read null."""
        current_schema = StructType.fromJson(self._version["schema"])
        return StructType(
            [
                *current_schema,
                *(
                    field
                    for field in incoming_schema
                    if field.name not in current_schema.names
                ),
            ]
        )

    def _publish(
        self, df: DataFrame, kept: list[str], notes: dict[str, Any], level: str
    ) -> None:
        load = f"load={level}-{uuid.uuid4().hex}"
        writer = df.write.option("compression", self.compression)
        writer.save(
            f"{self._loads}/{load}", self.file_format, partitionBy=self.partition_by
        )
        version_number = self._version["number"] + 1
        manifest = {
            "number": version_number,
            "load": load,
            "partition_by": self.partition_by,
            "folders": kept + self._folders_of(load),
            "notes": notes,
            "schema": (self._widened(df.schema) if kept else df.schema).jsonValue(),
        }
        path = f"{self.location}/_versions/{version_number // 1_000:07d}/{version_number:010d}.json"
        files.publish_json(self.spark, path, manifest)
        self._version = manifest


class JsonTable(Table):
    """A table stored as JSON Lines, for readers without a Parquet library."""

    file_format = "json"
    compression = "none"


class IdRangeTable(Table):
    """A table partitioned by ranges of the numeric part of ``id_column``, if one is given.

    Ids increase over time and most writes affect recent claims, so a batch touches few partitions.
    """

    def __init__(self, spark: SparkSession, location: str, id_column: str | None):
        super().__init__(spark, location, id_column and "id_run")
        self.id_column = id_column

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        return super().read_folders(folders).drop("id_run")

    def near(self, batch: DataFrame) -> DataFrame:
        """Read all rows in the partitions that a cached or materialised batch's ids map to."""
        batch_partitions = {
            value for (value,) in batch.select(self._id_run()).distinct().collect()
        }
        return self.read_folders(self._partitions(batch_partitions.__contains__))

    def _id_run(self) -> Column:
        id_col = col(self.id_column)
        digits = regexp_substr(id_col.cast("string"), lit(r"\d{1,18}"))
        range_index = shiftright(
            coalesce(id_col.try_cast("long"), digits.cast("long")), ID_RUN_BITS
        )
        return pmod(range_index, lit(ID_PARTITIONS)).cast("string")

    def _merged_rows(self, rows: DataFrame) -> DataFrame:
        return rows

    def _publish(
        self, df: DataFrame, kept: list[str], notes: dict[str, Any], level: str
    ) -> None:
        if self.id_column:
            df = df.withColumn("id_run", self._id_run()).hint("rebalance", "id_run")
        super()._publish(df, kept, notes, level)


class _UpsertLog(IdRangeTable):
    """A log of upserted rows, sequenced by ``upsert_no``. Compaction keeps the latest per key."""

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]):
        super().__init__(spark, location, keys[0] if len(keys) == 1 else None)
        self.keys = keys

    def _merged_rows(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, ["upsert_no"])


class KeyedTable:
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    An upsert writes only the changed rows, and reads return the latest row per key. A single-column
    key is treated as an id and partitions the table as in :class:`IdRangeTable`.
    """

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]):
        self.keys = list(keys)
        self._table = _UpsertLog(spark, location, self.keys)

    @property
    def exists(self) -> bool:
        """Whether any write has been committed."""
        return self._table.exists

    @property
    def notes(self) -> dict[str, Any]:
        """The commit metadata recorded by the last upsert."""
        return self._table.notes

    def history(self) -> DataFrame:
        """Return current rows and superseded rows not yet compacted, with their ``upsert_no``."""
        return self._table.read()

    def last_upsert(self) -> DataFrame:
        """Return the rows inserted or updated by the last upsert."""
        return self._table.last_load().drop("upsert_no")

    def read(self) -> DataFrame:
        """Return the current rows, without sorting the base rows from the last :meth:`replace`."""
        base_folders = [
            folder for folder in self._table.folders if folder.startswith("load=full-")
        ]
        upsert_folders = self._table.folders[len(base_folders) :]
        base_rows, upserts = map(
            self._table.read_folders, (base_folders, upsert_folders)
        )
        unchanged_rows = equi_join(
            base_rows, upserts, self.keys, "left_anti", nulls_match=True
        )
        is_single_load = (
            len({folder.partition("/")[0] for folder in upsert_folders}) < 2
        )
        current_rows = unchanged_rows.unionByName(
            upserts if is_single_load else self._newest(upserts)
        )
        return current_rows.drop("upsert_no")

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the current rows for the given ids, reading only their partitions."""
        return self._newest(self._table.near(keys).join(keys, self.keys, "semi")).drop(
            "upsert_no"
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must have unique keys."""
        self._table.replace(
            df.withColumn("upsert_no", lit(0).cast("long")), upsert_no=0
        )

    def upsert(self, df: DataFrame, **notes: Any) -> None:
        """Insert or replace rows. ``df`` must have unique keys."""
        upsert_no = self.notes.get("upsert_no", 0) + 1
        rows = df.withColumn("upsert_no", lit(upsert_no).cast("long"))
        self._table.append(rows, upsert_no=upsert_no, **notes)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self.keys, ["upsert_no"])
