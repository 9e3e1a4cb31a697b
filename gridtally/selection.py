"""Select the series a run processes, using short value lists or a key table of any size."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

from gridtally.functions.columns import isin_filter
from gridtally.names import SERIES, TIME
from gridtally.operators.joins import salted_join
from gridtally.sources.scratch import materialize

MAX_BROADCAST_KEYS = 200_000

# Candidate columns for salting a join on zone, preferring those that vary within a zone.
_SALT_COLUMNS = (TIME, "response_id", "site", "zone")


class KeyTable:
    """Materialized, distinct join keys. Small key sets are broadcast; larger ones use a salted join to avoid zone skew.

    An `inverted` table matches every key it does not contain, including null.
    """

    def __init__(self, keys_df: DataFrame, inverted: bool = False):
        self._keys = materialize(keys_df.dropna().distinct(), "selection")
        self._inverted = inverted
        self._few = self._keys.count() <= MAX_BROADCAST_KEYS

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to the matching rows with a semi join, or an anti join if the table is inverted."""
        return self._join(
            df, self._keys, "left_anti" if self._inverted else "left_semi"
        ).select(df.columns)

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean `flag_column` indicating whether each row's key matches."""
        joined_df = self._join(
            df, self._keys.withColumn(flag_column, lit(True)), "left"
        )
        return joined_df.select(
            *df.columns,
            (col(flag_column).isNull() == self._inverted).alias(flag_column),
        )

    def _join(self, df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        if self._few:
            return df.join(broadcast(keys_df), self._keys.columns, how)
        salt_column = next(column for column in _SALT_COLUMNS if column in df.columns)
        return salted_join(df, keys_df, self._keys.columns, how, salt_column)


@dataclass(frozen=True)
class Selection:
    """A filter on series by both zone and technology. None matches all values. For long lists, use `from_table`."""

    zones: Sequence[str] | None = None
    technologies: Sequence[str] | None = None
    zone_table: KeyTable | None = None
    series_table: KeyTable | None = None
    zone_limits: tuple[KeyTable, ...] = ()

    @classmethod
    def from_table(
        cls,
        keys_df: DataFrame,
        zones: Sequence[str] | None = None,
        technologies: Sequence[str] | None = None,
    ) -> "Selection":
        """Select the zones in `keys_df`, or only its series if it has a `technology` column. The lists filter further.

        The keys are materialized once, so every step of a run sees the same selection. They are never collected.
        """
        series_table = (
            KeyTable(keys_df.select(*SERIES))
            if "technology" in keys_df.columns
            else None
        )
        return cls(zones, technologies, KeyTable(keys_df.select("zone")), series_table)

    def inside(self, zones_df: DataFrame) -> "Selection":
        """Return a selection restricted to series whose `zone` is in `zones_df`."""
        return replace(
            self, zone_limits=(*self.zone_limits, KeyTable(zones_df.select("zone")))
        )

    def outside(self, zones_df: DataFrame) -> "Selection":
        """Return a selection that excludes series whose `zone` is in `zones_df`."""
        return replace(
            self,
            zone_limits=(
                *self.zone_limits,
                KeyTable(zones_df.select("zone"), inverted=True),
            ),
        )

    def whole_zones(self) -> "Selection":
        """Return a selection with only the zone filters, so it also applies to rows without a technology."""
        return Selection(
            self.zones, zone_table=self.zone_table, zone_limits=self.zone_limits
        )

    def within_zones(self) -> "Selection":
        """Return a selection with only the technology and series filters, to apply after `whole_zones`."""
        return Selection(technologies=self.technologies, series_table=self.series_table)

    def keep(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of the selected series. The list filters are pushed down to the scan."""
        df = df.filter(self._listed())
        for key_table in self._tables():
            df = key_table.keep(df)
        return df

    def drop(self, df: DataFrame) -> DataFrame:
        """Filter out the rows of the selected series."""
        return self.mark(df, "_chosen").filter("NOT _chosen").drop("_chosen")

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean `flag_column` indicating whether each row's series is selected."""
        df = df.withColumn(flag_column, self._listed())
        for key_table in self._tables():
            df = (
                key_table.mark(df, "_keyed")
                .withColumn(flag_column, col(flag_column) & col("_keyed"))
                .drop("_keyed")
            )
        return df

    def _tables(self) -> list[KeyTable]:
        return [
            key_table
            for key_table in (self.series_table or self.zone_table, *self.zone_limits)
            if key_table
        ]

    def _listed(self) -> Column:
        return isin_filter("zone", self.zones) & isin_filter(
            "technology", self.technologies
        )


SELECT_ALL = Selection()
