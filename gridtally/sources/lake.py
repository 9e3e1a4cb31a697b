"""Append-only data lake of market and weather retrievals.

    market_log.parquet/dataset=.../delivery_date=.../
    weather_log.parquet/delivery_date=.../

Scans can filter by dataset, delivery day and zone. The first two use partition pruning. Within a
partition, files cover disjoint zone ranges and are sorted by zone, so Parquet statistics prune zones
without the millions of small files that partitioning by zone and day would create. A log stored as an
unpartitioned Parquet table is read the same way.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    spark_partition_id,
    struct,
)

from gridtally.functions.columns import isin_filter
from gridtally.functions.market_time import instant, in_day_range
from gridtally.names import DAY, DEADLINE, ISSUED, RETRIEVED, TIME
from gridtally.settings import ALL_DAYS, DayRange
from gridtally.sources import files
from gridtally.sources.published import PublishedTable
from gridtally.sources.schemas import SCHEMAS, create_empty_df
from gridtally.sources.scratch import materialize

logger = logging.getLogger(__name__)

ROWS_PER_WRITER = 10_000_000


@dataclass(frozen=True)
class LogLayout:
    """Storage layout of a log, and the rules for resolving conflicts between responses of the same retrieval.

    Each `slot` key keeps one `source`: the highest ranked by the `precedence` expressions. The `trailing` timestamps
    have a mostly constant offset from the valid time, so they are shuffled as offsets, which compress far better.
    """

    table: str
    provenance: dict[str, str]
    folders: tuple[str, ...]
    order: tuple[str, ...]
    slot: tuple[str, ...]
    source: tuple[str, ...]
    precedence: tuple[str, ...]
    trailing: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        return SCHEMAS[self.table] | self.provenance


MARKET = LogLayout(
    table="market_log",
    provenance={"response_id": "bigint"},
    folders=("dataset", DAY),
    order=("zone", "variable", TIME, RETRIEVED),
    slot=("zone", "dataset", RETRIEVED, TIME),
    source=("response_id",),
    precedence=("response_id",),
)
WEATHER = LogLayout(
    table="weather_log",
    provenance={"response_id": "bigint", DEADLINE: "timestamp_ntz"},
    folders=(DAY,),
    order=("zone", "variable", "site", "model", TIME, RETRIEVED),
    slot=("site", "model", "variable", RETRIEVED, TIME),
    source=("lead_days", "response_id"),
    precedence=("-lead_days", "response_id"),
    trailing=(ISSUED, DEADLINE),
)


class LogTable:
    """A log table in the lake. Data files are immutable. Concurrent writers are not supported.

    Two side tables handle out-of-order responses. `blank` records slot keys whose top-ranked row has a null value.
    `corrections` holds rows that supersede existing ones, so that a single write both hides the old rows
    and exposes the new ones. Only days that have corrections are joined with it.
    """

    def __init__(self, spark: SparkSession, lake_dir: str, layout: LogLayout):
        self._spark = spark
        self._layout = layout
        self._rows_path = f"{lake_dir}/{layout.table}.parquet"
        self._corrections = PublishedTable(
            spark, f"{lake_dir}/{layout.table}_corrections", col(DAY), layout.order
        )
        self._blank_path = f"{lake_dir}/{layout.table}_blank.parquet"

    def scan(
        self,
        *,
        datasets: Sequence[str] | None = None,
        zones: Sequence[str] | None = None,
        days: DayRange = ALL_DAYS,
        optional: bool = False,
    ) -> DataFrame:
        """Read all retrievals that match the filters. Raises if the log doesn't exist, unless `optional`."""
        return self._held(days, optional, blanks=False).filter(
            isin_filter("dataset", datasets) & isin_filter("zone", zones)
        )

    def listing(self) -> DataFrame:
        """List the log's data files, so that incremental jobs can detect what was added since their last run."""
        log_paths = (
            [self._rows_path] if files.exists(self._spark, self._rows_path) else []
        )
        correction_paths = (
            self._corrections.read().inputFiles() if self._corrections.exists() else []
        )
        return files.listing(self._spark, [*log_paths, *map(unquote, correction_paths)])

    def scan_files(self, file_paths: Sequence[str] | None) -> DataFrame:
        """Read the given files from `listing`, or all files if None, with a `correction` flag on each row.

        No other file is opened, so the result includes superseded rows and corrections with null values.
        """
        result_df = create_empty_df(
            self._spark, self._layout.columns | {"correction": "boolean"}
        )
        sources = (
            {False: self._read(self._rows_path)}
            if files.exists(self._spark, self._rows_path)
            else {}
        )
        sources |= (
            {True: self._corrections.read()} if self._corrections.exists() else {}
        )
        for is_correction, df in sources.items():
            df = df.withColumns(
                {"file": col("_metadata.file_path"), "correction": lit(is_correction)}
            )
            result_df = result_df.unionByName(
                df.filter(isin_filter("file", file_paths)).drop("file")
            )
        return result_df

    def append(self, rows: DataFrame) -> None:
        """Append rows without deduplicating them."""
        partition_cols = self._layout.folders
        sort_cols = (*partition_cols, *self._layout.order)
        row_count, partition_count = rows.agg(
            count("*"), count_distinct(*partition_cols)
        ).first()
        logger.info(
            "adding %d rows in %d folders to %s",
            row_count,
            partition_count,
            self._rows_path,
        )
        if not row_count:
            return
        num_writers = max(
            row_count // ROWS_PER_WRITER,
            min(partition_count, self._spark.sparkContext.defaultParallelism),
        )
        df = rows.select(
            *[name for name in self._layout.columns if name in rows.columns]
        )
        offset_cols = [
            name
            for name, dtype in df.dtypes
            if name in self._layout.trailing and dtype == "timestamp_ntz"
        ]
        base_time = coalesce(
            col(TIME).cast("timestamp_ntz"), instant(datetime(1970, 1, 1))
        )
        df = df.withColumns({name: base_time - col(name) for name in offset_cols})
        # Use the input partition ID as the last range key, so that even many identical rows are split across writers.
        partitioned_df = df.repartitionByRange(
            num_writers, *sort_cols, spark_partition_id()
        )
        partitioned_df = partitioned_df.withColumns(
            {name: base_time - col(name) for name in offset_cols}
        )
        files.append_parquet(
            partitioned_df.sortWithinPartitions(*sort_cols),
            self._rows_path,
            partition_cols,
        )

    def land(self, incoming_df: DataFrame) -> None:
        """Write incoming rows that are not already stored and not outranked by an existing response.

        `incoming_df` must have one response per slot key, with a null `value` for a line without values. It is
        read several times. The write is idempotent: a retry, even after a partial failure, neither loses nor
        duplicates rows.
        """
        if any(
            files.exists(self._spark, path)
            for path in (self._rows_path, self._blank_path)
        ):
            resolved_df = self._contest(incoming_df)
            corrections_df = resolved_df.filter("displaces").select(
                *self._layout.columns
            )
            if not corrections_df.isEmpty():
                self._corrections.upsert(corrections_df, self._layout.slot)
            incoming_df = resolved_df.filter("NOT displaces")
        blanks_df = incoming_df.filter(col("value").isNull()).select(
            *self._layout.columns
        )
        if not blanks_df.isEmpty():
            files.append_parquet(blanks_df.hint("rebalance"), self._blank_path)
        self.append(incoming_df.filter(col("value").isNotNull()))

    def _held(self, days: DayRange, optional: bool, blanks: bool) -> DataFrame:
        """Read the rows for `days` with corrections applied. `blanks` includes rows recorded without a value."""
        df = self._read(self._rows_path, optional or self._corrections.exists())
        if blanks:
            df = df.unionByName(self._read(self._blank_path, optional=True))
        df = df.filter(in_day_range(col(DAY), days))
        corrected_days = [
            day
            for day in self._corrections.periods()
            if (days.first or day) <= day <= (days.last or day)
        ]
        if not corrected_days:
            return df
        corrections_df = self._corrections.read(corrected_days)
        is_corrected_day = col(DAY).isin(corrected_days)
        unchanged_df = df.filter(is_corrected_day).join(
            corrections_df, list(self._layout.slot), "left_anti"
        )
        replacements_df = (
            corrections_df if blanks else corrections_df.dropna(subset="value")
        )
        return (
            df.filter(~is_corrected_day)
            .unionByName(unchanged_df)
            .unionByName(replacements_df)
        )

    def _rivals(self, incoming_df: DataFrame) -> DataFrame:
        """Read existing rows, including blanks, within the incoming range of days and retrieval times."""
        first_day, last_day, min_retrieved_at, max_retrieved_at = incoming_df.agg(
            F.min(DAY), F.max(DAY), F.min(RETRIEVED), F.max(RETRIEVED)
        ).first()
        existing_df = self._held(
            DayRange(first_day, last_day), optional=True, blanks=True
        )
        if first_day is None:
            return existing_df.limit(0)
        return existing_df.filter(
            col(RETRIEVED).between(instant(min_retrieved_at), instant(max_retrieved_at))
        )

    def _contest(self, incoming_df: DataFrame) -> DataFrame:
        """Return new rows that rank highest for their slot key. `displaces` flags those superseding existing rows."""
        layout = self._layout
        existing_df = self._rivals(incoming_df).withColumn("stored", lit(True))
        combined_df = existing_df.unionByName(
            incoming_df.select(*layout.columns, lit(False).alias("stored"))
        )
        # Rows appended without a response ID are historical data and always take precedence.
        rank = struct(col("response_id").isNull(), *map(expr, layout.precedence))
        slot_window = Window.partitionBy(*layout.slot)
        duplicate_window = Window.partitionBy(
            *dict.fromkeys([*layout.slot, *layout.source, "variable"])
        )
        flagged_df = combined_df.withColumns(
            {
                "wins": rank == F.max(rank).over(slot_window),
                "displaces": F.max("stored").over(slot_window)
                & (rank != F.min(rank).over(slot_window)),
                "known": F.max("stored").over(duplicate_window),
            }
        )
        return materialize(flagged_df.filter("wins AND NOT known"), "landing")

    def _read(self, path: str, optional: bool = False) -> DataFrame:
        return files.read_parquet(self._spark, path, self._layout.columns, optional)
