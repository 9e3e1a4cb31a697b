import shutil
from datetime import date

import pytest

from gridtally import DayRange, Settings
from gridtally.cli import main, parse_arguments
from gridtally.jobs.outputs import OutputStore
from gridtally.names import SERIES
from gridtally.plans.settlement_sql import REPORT_KPI, TSO_COST_BY_DAY
from tests.support import assert_same_rows, collect_sorted, run_sql

PATH_ARGS = ["--lake", "lake", "--output", "out"]


def test_parses_options_into_settings_and_day_ranges():
    options = [
        "--horizon",
        "day_ahead",
        "--no-cost-weighted",
        "--train-window-days",
        "expanding",
    ]
    assert parse_arguments(["build-marts", *PATH_ARGS]).settings == Settings()
    assert parse_arguments(["build-marts", *PATH_ARGS, *options]).settings == Settings(
        horizon="day_ahead", cost_weighted=False, train_window_days=None
    )
    assert parse_arguments(
        ["scan", "--lake", "lake", "--last-day", "2026-01-15"]
    ).days == DayRange(last=date(2026, 1, 15))


def test_rejects_conflicting_options(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["build-marts", *PATH_ARGS, "--train-window-days", "30"])
    assert "can never hold" in capsys.readouterr().err


def test_settle_then_report(spark, tmp_path, odd_dir, capsys):
    with pytest.raises(SystemExit, match="nothing has been published"):
        main(["report", "--output", str(tmp_path)])
    main(["settle", "--input", odd_dir, "--lake", odd_dir, "--output", str(tmp_path)])
    main(["report", "--output", str(tmp_path)])
    assert "saved_eur" in capsys.readouterr().out
    assert_same_rows(
        OutputStore(spark, str(tmp_path)).read("report_kpi"),
        run_sql(REPORT_KPI, odd_dir),
    )


def test_settling_selected_series_preserves_other_published_series(
    spark, tmp_path, odd_dir
):
    settle_args = [
        "settle",
        "--input",
        odd_dir,
        "--lake",
        odd_dir,
        "--output",
        str(tmp_path),
    ]
    outputs = OutputStore(spark, str(tmp_path))
    main([*settle_args, "--zones", "A", "--technologies", "Wind Offshore"])
    first_run_df = outputs.read("imbalance_settlement")
    assert collect_sorted(first_run_df.select("zone", "technology").distinct()) == [
        ("A", "Wind Offshore")
    ]
    main([*settle_args, "--technologies", "Solar"])
    assert_same_rows(
        outputs.read("imbalance_settlement").filter("technology != 'Solar'"),
        first_run_df,
    )


def test_settle_reads_series_from_screening_output(spark, tmp_path, odd_dir):
    path_args = ["--lake", odd_dir, "--output", str(tmp_path)]
    outputs = OutputStore(spark, str(tmp_path))
    main(["screen", *path_args, "--zones", "A"])
    main(
        [
            "settle",
            *path_args,
            "--input",
            odd_dir,
            "--series-from",
            f"{tmp_path}/target_screening",
        ]
    )
    screened, settled = (
        collect_sorted(outputs.read(name), *SERIES)
        for name in ("target_screening", "settlement_summary")
    )
    assert settled == screened and {zone for zone, _ in settled} == {"A"}


def test_query_saves_result(spark, tmp_path, odd_dir):
    main(["query", "tso_cost_by_day", "--input", odd_dir, "--save", str(tmp_path)])
    assert_same_rows(
        OutputStore(spark, str(tmp_path)).read("tso_cost_by_day"),
        run_sql(TSO_COST_BY_DAY, odd_dir),
    )


def test_backfill_then_scan(spark, tmp_path, odd_dir, capsys):
    main(
        [
            "backfill",
            "--input",
            odd_dir,
            "--lake",
            str(tmp_path),
            "--first-day",
            "2026-10-26",
        ]
    )
    assert (
        "2026-10-26" in (stdout := capsys.readouterr().out)
        and "2026-10-25" not in stdout
    )
    main(["scan", "--lake", str(tmp_path), "--zones", "A", "elsewhere"])
    assert "|elsewhere|0" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "arriving", "target_option", "written"),
    [
        ("ingest-market", "market_responses", "--lake", "market_log.parquet"),
        ("ingest-weather", "weather_responses", "--lake", "weather_log.parquet"),
        ("follow-values", "market_log", "--output", "current_values"),
        ("follow-cost", "market_log", "--output", "tso_cost_by_day"),
    ],
)
def test_streaming_commands(
    spark, tmp_path, odd_dir, command, arriving, target_option, written
):
    landing_dir = tmp_path / "landing"
    target_dir = tmp_path / "target"
    for directory, table_name in (
        (landing_dir, arriving),
        (target_dir, "weather_sites"),
    ):
        directory.mkdir()
        shutil.copy(f"{odd_dir}/{table_name}.parquet", directory)
    main(
        [
            command,
            "--landing",
            str(landing_dir),
            "--checkpoint",
            f"{tmp_path}/checkpoint",
            target_option,
            str(target_dir),
        ]
    )
    assert (
        spark.read.parquet(*map(str, (target_dir / written).rglob("part-*"))).count()
        > 0
    )
