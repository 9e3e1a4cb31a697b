"""Pack a day of values into one row, so a log's wide keys are hashed, sorted and shuffled once per 24 values.

A packed row has one slot for its `START` and one for each of the next 23 hours. The `FILLED` bitmask marks the slots
that had input rows. Sub-hourly timestamps go into rows with an offset start, so a day of 15-minute data takes four rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    explode,
    expr,
    floor,
    from_utc_timestamp,
    get,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
    unix_timestamp,
)

from gridtally.functions.columns import alias_columns
from gridtally.functions.market_time import from_epoch_offset, with_epoch_offsets
from gridtally.names import TIME

START, FILLED = "_start", "_filled"

_SLOTS_PER_DAY = 24


def build_slot_array(template: str) -> Column:
    """Build an array by formatting a SQL `template` for each `{slot}`.

    A single SQL string is much faster to construct than one Column per slot.
    """
    return expr(
        f"array({', '.join(template.format(slot=slot) for slot in range(_SLOTS_PER_DAY))})"
    )


def _slot_index(timezone: str | None) -> Column:
    seconds = unix_timestamp(TIME)
    if timezone:
        seconds = unix_seconds(from_utc_timestamp(timestamp_seconds(seconds), timezone))
    return coalesce(
        pmod(floor(seconds / 3600), lit(_SLOTS_PER_DAY)).cast("int"), lit(0)
    )


def _slot_offset() -> Column:
    return expr("slot * INTERVAL 1 HOUR")


def with_slot(df: DataFrame, timezone: str | None = None) -> DataFrame:
    """Add the `slot` and `START` columns. Days begin at midnight in `timezone`, or in UTC by default."""
    return df.withColumn("slot", _slot_index(timezone)).withColumn(
        START, col(TIME) - _slot_offset()
    )


def pack_days(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    timezone: str | None = None,
) -> DataFrame:
    """Aggregate rows by `keys` and `START`. The `aggregates` can read each row's slot index from the `slot` column.

    Days begin at midnight in `timezone`, or in UTC by default.
    """
    slotted = with_epoch_offsets(df, _elapsed=TIME).withColumn(
        "slot", _slot_index(timezone)
    )
    grouped = slotted.withColumn(START, col("_elapsed") - _slot_offset()).groupBy(
        *keys, START
    )
    packed = grouped.agg(
        expr("bit_or(shiftleft(1, slot))").alias(FILLED), *alias_columns(aggregates)
    )
    return packed.withColumn(START, from_epoch_offset(col(START)))


def aggregate_per_slot(function: str, column: str) -> Column:
    """Build an array aggregate for `pack_days` that applies the SQL aggregate `function` to `column` for each slot."""
    return build_slot_array(f"{function}({column}) FILTER (WHERE slot = {{slot}})")


def deduplicate_slots(
    packed: DataFrame, keys: Sequence[str], *order_by: Column
) -> DataFrame:
    """Deduplicate slots per `keys` and `START`, keeping each `FILLED` bit only in the first row by `order_by` that has it."""
    preceding_rows = (
        Window.partitionBy(*keys, START)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unfilled_mask = bitwise_not(coalesce(bit_or(FILLED).over(preceding_rows), lit(0)))
    return packed.withColumn(FILLED, col(FILLED).bitwiseAND(unfilled_mask))


def explode_slots(packed: DataFrame, *array_columns: str) -> DataFrame:
    """Explode to one row per filled `slot`, replacing each of the `array_columns` with that slot's element."""
    exploded = packed.withColumn("slot", explode(build_slot_array("{slot}"))).filter(
        f"getbit({FILLED}, slot) = 1"
    )
    return exploded.withColumns(
        {name: get(name, "slot") for name in array_columns}
    ).drop(FILLED)


def slot_time() -> Column:
    """Compute a row's valid time from its `START` and `slot`."""
    return col(START) + _slot_offset()


def explode_days(packed: DataFrame, *array_columns: str) -> DataFrame:
    """Explode to one row per filled slot, with its valid time and its element of each array column. Retains `START`."""
    return (
        explode_slots(packed, *array_columns).withColumn(TIME, slot_time()).drop("slot")
    )
