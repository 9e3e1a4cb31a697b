"""Check that block-partitioned windows match a row-by-row reference, regardless of block boundaries."""

import operator
from datetime import timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from gridtally.operators.timeline import (
    with_lookback_columns,
    with_row_offsets,
    with_running_aggregate,
)
from tests.support import HOUR, at, make_df, collect_sorted


@pytest.fixture(scope="module")
def series():
    """Return time series covering dense ranges, blocks with one or two rows, empty blocks and null values."""
    rng = Random(3)

    def generate_series(num_rows, gap_hours):
        timestamps = accumulate(
            (rng.choice(gap_hours) * HOUR for _ in range(num_rows - 1)),
            initial=at("2025-01-01"),
        )
        return [(ts, rng.choice([None, *range(9)])) for ts in timestamps]

    return {
        "dense": generate_series(900, [1, 1, 2, 5]),
        "mixed": generate_series(200, [1, 2, 24, 900]),
        "sparse": generate_series(30, [500, 2000]),
        "lone": generate_series(1, [1]),
    }


@pytest.fixture(scope="module")
def rows(spark, series):
    records = [(key, *point) for key, points in series.items() for point in points]
    Random(4).shuffle(records)
    return make_df(
        spark, "key string, valid_time_utc timestamp_ntz, value bigint", records
    )


def test_row_offsets_match_reference(rows, series):
    offsets = (-3, -1, 2)
    expected = [
        (
            key,
            *points[i],
            *[
                points[i + offset][1] if 0 <= i + offset < len(points) else None
                for offset in offsets
            ],
        )
        for key, points in sorted(series.items())
        for i in range(len(points))
    ]
    assert (
        collect_sorted(
            with_row_offsets(
                rows,
                ["key"],
                {f"at{offset + 3}": ("value", offset) for offset in offsets},
            )
        )
        == expected
    )


@pytest.mark.parametrize("reach", [timedelta(hours=24), timedelta(days=90)])
def test_lookback_columns_match_reference(rows, series, reach):
    def build_columns(lookback):
        return {
            "oldest": F.max("value").over(lookback.exactly(reach)),
            "total": lookback.sum_between(col("value"), reach, 2 * HOUR),
        }

    expected = [
        (
            key,
            current_ts,
            value,
            dict(points).get(current_ts - reach),
            sum(v or 0 for ts, v in points if 2 * HOUR <= current_ts - ts <= reach),
        )
        for key, points in sorted(series.items())
        for current_ts, value in points
    ]
    assert (
        collect_sorted(with_lookback_columns(rows, ["key"], reach, build_columns))
        == expected
    )


@pytest.mark.parametrize(
    ("aggregate", "combine", "plain"),
    [(F.sum, operator.add, sum), (F.max, greatest, max)],
)
def test_running_aggregates_match_reference(rows, series, aggregate, combine, plain):
    expected = []
    for key, points in sorted(series.items()):
        for current_ts, value in points:
            window_values = [
                v for ts, v in points if ts <= current_ts and v is not None
            ]
            expected.append(
                (
                    key,
                    current_ts,
                    value,
                    plain(window_values) if window_values else None,
                )
            )
    assert (
        collect_sorted(
            with_running_aggregate(rows, ["key"], "so_far", "value", aggregate, combine)
        )
        == expected
    )
