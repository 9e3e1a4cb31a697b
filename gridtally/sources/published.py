"""Versioned output tables with atomic commits.

Overwriting Parquet in place deletes before it writes, so a failure would lose the table. Instead, each write
goes to a new directory under `data` and is committed by a numbered manifest under `versions` that lists the
table's current directories and files. Nothing is deleted; paths not in the latest manifest may be expired.
"""

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, lit
from pyspark.sql.types import StructType

from gridtally.names import TIME
from gridtally.operators.zone_parts import (
    clear_zone_partitioning,
    get_zone_partition_count,
)
from gridtally.selection import SELECT_ALL, Selection
from gridtally.sources import files, filing

logger = logging.getLogger(__name__)

_CODEC = "zstd"


def _parse_period(path: str) -> str:
    return path.partition("/period=")[2].partition("/")[0]


class PublishedTable:
    """A versioned table under `path`, always read with a single Parquet scan. Concurrent writers are not supported.

    Frequently updated tables set `period`, a date expression to partition by, and are sorted by `order` within
    partitions. An upsert then reads only the affected periods and skips rewriting their unchanged large files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Column | None = None,
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._data = f"{path}/data"
        self._versions = f"{path}/versions"
        self._order = order
        self._period = (
            None
            if period is None
            else coalesce(period.cast("string"), lit(str(date.min)))
        )

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._version() > 0

    def read(self, periods: Collection[date] | None = None) -> DataFrame:
        """Read the latest snapshot, optionally limited to `periods`. Later writes don't affect the result."""
        manifest = self._listing()
        requested_periods = periods and set(map(str, periods))
        if "schema" not in manifest:
            raise FileNotFoundError(
                f"nothing has been published under {self._versions}"
            )
        paths = [
            path
            for path in manifest["paths"]
            if periods is None or _parse_period(path) in requested_periods
        ]
        return self._scan(paths, StructType.fromJson(manifest["schema"]))

    def periods(self) -> list[date]:
        """Return the non-empty periods in ascending order."""
        return sorted(
            {
                date.fromisoformat(_parse_period(path))
                for path in self._listing()["paths"]
            }
        )

    def replace(self, rows: DataFrame, selection: Selection = SELECT_ALL) -> DataFrame:
        """Overwrite the selected series with `rows`, which may be empty, and return them read back from storage.

        Files that contain any selected series are rewritten in full; all other files are retained. Rows partitioned
        with `repartition_by_zone` are read back with the same partitioning.
        """
        selection = (
            selection if "technology" in rows.columns else selection.whole_zones()
        )
        retained_paths = []
        unselected_df = None
        if selection != SELECT_ALL and self.exists():
            existing_df = self.read().withColumn("_file", filing.relative_file_path())
            needs_rewrite = dict(
                selection.mark(existing_df, "_chosen")
                .groupBy("_file")
                .agg(F.max("_chosen"))
                .collect()
            )
            retained_paths = [file for file in needs_rewrite if not needs_rewrite[file]]
            unselected_df = selection.drop(
                self._scan(
                    filter(needs_rewrite.get, needs_rewrite),
                    clear_zone_partitioning(rows).schema,
                )
            )
        if (
            self._period is None
            and get_zone_partition_count(rows)
            and TIME in rows.columns
        ):
            return selection.keep(
                self._write_parts(rows, unselected_df, retained_paths)
            )
        self._write(
            rows if unselected_df is None else rows.union(unselected_df), retained_paths
        )
        return selection.keep(self.read())

    def append(self, rows: DataFrame) -> None:
        """Append rows atomically."""
        self._write(rows, self._listing()["paths"])

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], covered: DataFrame | None = None
    ) -> None:
        """Upsert `rows` by `keys`. If `covered` is given, replace the existing rows that match its keys instead.

        The keys must determine the period. If no period would change, nothing is written.
        """
        if not self.exists():
            return self._write(rows, [])
        covered = rows if covered is None else covered
        affected_periods = covered.agg(collect_set(self._period)).first()[0]
        paths = self._listing()["paths"]
        unaffected_paths = [
            path for path in paths if _parse_period(path) not in affected_periods
        ]
        if unaffected_paths != paths or not rows.isEmpty():
            existing_df = self.read(affected_periods)
            keys_df = covered.select(*keys)
            skipped_files = filing.find_skippable_files(existing_df, keys_df)
            existing_df = existing_df.filter(
                ~filing.relative_file_path().isin(skipped_files)
            )
            if covered is rows and {"zone", TIME} <= set(keys):
                # Interval-level data is large, so merge new and existing rows in the shuffle that the write needs.
                new_df = rows.withColumn(filing.STORED, lit(False))
                old_df = existing_df.withColumn(filing.STORED, lit(True))
                self._write(
                    new_df.unionByName(old_df), unaffected_paths + skipped_files, keys
                )
            else:
                self._write(
                    rows.unionByName(
                        existing_df.join(keys_df, list(keys), "left_anti")
                    ),
                    unaffected_paths + skipped_files,
                )

    def _scan(self, paths: Iterable[str], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *[f"{self._data}/{path}" for path in paths]
        )

    def _version(self) -> int:
        latest_name = files.find_last_matching_name(
            self._spark, f"{self._versions}/*.json"
        )
        return int(latest_name.removesuffix(".json")) if latest_name else 0

    def _listing(self) -> dict:
        if version := self._version():
            return json.loads(
                files.read_text(self._spark, f"{self._versions}/{version:010}.json")
            )
        return {"paths": []}

    def _write_parts(
        self,
        rows: DataFrame,
        unselected_df: DataFrame | None,
        retained_paths: list[str],
    ) -> DataFrame:
        """Write `rows` bucketed by zone, and `unselected_df` to a separate directory to avoid repartitioning it."""
        new_paths = [uuid.uuid4().hex]
        bucketed_df = files.write_bucketed(rows, f"{self._data}/{new_paths[0]}")
        if unselected_df is not None and not unselected_df.isEmpty():
            new_paths.append(uuid.uuid4().hex)
            unselected_df.write.parquet(
                f"{self._data}/{new_paths[1]}", compression=_CODEC
            )
        self._commit(rows, retained_paths + new_paths)
        return bucketed_df

    def _write(
        self, rows: DataFrame, retained_paths: list[str], keys: Sequence[str] = ()
    ) -> None:
        new_paths = [folder := uuid.uuid4().hex]
        if self._period is None:
            if get_zone_partition_count(rows) and TIME not in rows.columns:
                # Summary tables are too small to justify one file per zone partition.
                rows = rows.hint("rebalance", "zone")
            rows.write.parquet(f"{self._data}/{folder}", compression=_CODEC)
        else:
            partitioned_df = filing.repartition_by_period_and_zone(
                rows.withColumn("period", self._period), keys
            )
            sorted_df = partitioned_df.sortWithinPartitions("period", *self._order)
            sorted_df.write.partitionBy("period").parquet(
                f"{self._data}/{folder}", compression=_CODEC
            )
            partition_names = files.list_matching_names(
                self._spark, f"{self._data}/{folder}/period=*"
            )
            new_paths = [f"{folder}/{name}" for name in partition_names]
        self._commit(rows.drop(filing.STORED), retained_paths + new_paths)

    def _commit(self, rows: DataFrame, paths: list[str]) -> None:
        manifest_path = f"{self._versions}/{self._version() + 1:010}.json"
        schema = clear_zone_partitioning(rows).schema
        files.create_text(
            self._spark,
            manifest_path,
            json.dumps({"schema": schema.jsonValue(), "paths": paths}),
        )
        logger.info("published %s", manifest_path)
