"""Aggregate outage notices. Totals and rankings count each notice in full; the timeline accounts for dates and overlaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    row_number,
    sha2,
    unhex,
)

from gridtally.functions.columns import MW_PER_GW
from gridtally.functions.parsing import parse_number
from gridtally.operators.overlay import FROM, TO, aggregate_overlapping_spans

# Labels for the business-type codes that notices use in place of a description.
OUTAGE_KINDS = {"A53": "Planned maintenance", "A54": "Unplanned outage"}
UNKNOWN_KIND = "Unspecified"
LARGEST_OUTAGES = 12

_FLEET_KEY = ("zone", "plant_type")


def normalise_outages(notices: DataFrame) -> DataFrame:
    """Add a readable `kind` label and `lost_mw`, which is null unless nominal and available capacity are both numeric."""
    lost_mw = parse_number(col("nominal_power")) - parse_number(col("avail_qty"))
    enriched_notices = notices.withColumns(
        {"kind": coalesce("businesstype", lit(UNKNOWN_KIND)), "lost_mw": lost_mw}
    )
    return enriched_notices.replace(OUTAGE_KINDS, subset="kind")


def outage_by_type(notices: DataFrame) -> DataFrame:
    """Sum lost capacity by zone, plant type and outage kind, filling each zone's missing combinations with zero."""
    group_keys = ["zone", "plant_type", "kind"]
    outage_totals = (
        normalise_outages(notices)
        .dropna(subset=["lost_mw", "plant_type"])
        .groupBy(*group_keys)
        .agg(
            count("*").alias("notices"), (F.sum("lost_mw") / MW_PER_GW).alias("lost_gw")
        )
    )
    plant_totals = outage_totals.groupBy("zone", "plant_type").agg(
        F.sum("lost_gw").alias("plant_total_gw")
    )
    kinds = outage_totals.select("zone", "kind").distinct()
    all_combinations = plant_totals.join(kinds, "zone").join(
        outage_totals, group_keys, "left"
    )
    return all_combinations.select(
        *group_keys, "notices", "lost_gw", "plant_total_gw"
    ).fillna({"notices": 0, "lost_gw": 0.0})


def outage_timeline(notices: DataFrame) -> DataFrame:
    """Compute unavailable capacity per zone and plant type for each segment between consecutive notice boundaries.

    Notices for the same unit often overlap. To avoid double counting, `lost_mw` uses each unit's largest active
    notice, whereas `notice_sum_mw` sums all of them. A notice without a unit name is treated as a separate unit.
    Notices with a null end are open-ended, and those that do not end after their start are dropped.
    """
    valid_notices = normalise_outages(notices).dropna(subset=["lost_mw", "plant_type"])
    # Unit names can be kilobytes long, so shuffle only a hash. It is longer than any notice ID, so the two cannot collide.
    unit_key = coalesce(
        unhex(sha2("production_resource_name", 256)), unhex(F.hex("notice_id"))
    )
    spans = (
        valid_notices.filter("end_utc IS NULL OR end_utc > start_utc")
        .withColumnsRenamed({"start_utc": FROM, "end_utc": TO})
        .withColumns(
            {"unit": unit_key, "notices": lit(1), "notice_sum_mw": col("lost_mw")}
        )
    )
    unit_segments = aggregate_overlapping_spans(
        spans,
        [*_FLEET_KEY, "unit"],
        {"notices": F.sum, "lost_mw": F.max, "notice_sum_mw": F.sum},
    )
    fleet_measures = dict.fromkeys(
        ["notices", "units", "lost_mw", "notice_sum_mw"], F.sum
    )
    return aggregate_overlapping_spans(
        unit_segments.withColumn("units", lit(1)), _FLEET_KEY, fleet_measures
    )


def largest_outages(notices: DataFrame, top_n: int = LARGEST_OUTAGES) -> DataFrame:
    """Return the `top_n` notices with the most lost capacity in each zone."""
    rank = row_number().over(
        Window.partitionBy("zone").orderBy(desc_nulls_last("lost_mw"), "notice_id")
    )
    detail_columns = (
        "notice_id",
        "start_utc",
        "end_utc",
        "plant_type",
        "production_resource_name",
        "kind",
        "lost_mw",
    )
    ranked = normalise_outages(notices).select(
        "zone", rank.alias("outage_rank"), *detail_columns
    )
    return ranked.filter(col("outage_rank") <= top_n)
