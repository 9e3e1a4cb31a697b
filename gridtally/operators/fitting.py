"""Parallel model fitting for backtests. Each fit runs in a single task, with the same learner at any scale.

A fit loads one series' training window, so its size depends on the window length and the resolution, not on
the number of series.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, pmod, when

from gridtally.names import DAY, DEADLINE, INTERVAL, PRICES, SERIES, SERIES_DAY
from gridtally.operators import boosting
from gridtally.operators.objective import cost_weights
from gridtally.operators.walk_forward import (
    FIT_KEY,
    is_in_training_window,
    training_days,
)
from gridtally.operators.zone_parts import (
    repartition_by_zone,
    clear_zone_partitioning,
    get_zone_partition_count,
)
from gridtally.settings import Learner

# Pickle by value so that workers only need numpy and pyarrow installed, not this package.
cloudpickle.register_pickle_by_value(boosting)

# A model is identified by its fit key, target quantile and training config index (`recipe`).
MODEL_KEY = (*FIT_KEY, "tau", "recipe")

_CONTEXT_COLUMNS = (*INTERVAL, DAY, "actual_mw", "tso_forecast_mw", *PRICES)
_PASSTHROUGH_COLUMNS = (*_CONTEXT_COLUMNS, "variant", "fit_date", "tau")
_TASKS_PER_CORE = 4
# Small fits that share a training config are batched, up to roughly this many rows.
_ROWS_PER_FIT_BATCH = 30_000


@dataclass(frozen=True)
class TrainingConfig:
    """A model's training options, excluding its data and target quantile. `inputs` holds feature array indices."""

    inputs: tuple[int, ...]
    cost_weighted: bool
    learner: Learner


def pack_features(features: DataFrame) -> DataFrame:
    """Select the columns a backtest needs. Features are kept only as `inputs`, which is null for incomplete rows."""
    return features.select(
        *_CONTEXT_COLUMNS,
        DEADLINE,
        "complete",
        when(col("complete"), col("inputs")).alias("inputs"),
    )


def prune_unused_inputs(packed_df: DataFrame, min_train_days: int) -> DataFrame:
    """Set `inputs` to null for series that span fewer than `min_train_days`, since no model reads them."""
    series_window = Window.partitionBy(*SERIES)
    # Rows with a null date count as one extra day of history.
    history_days = (
        datediff(F.max(DAY).over(series_window), F.min(DAY).over(series_window)) + 2
    )
    return packed_df.withColumn(
        "inputs", when(history_days >= min_train_days, col("inputs"))
    )


def _repartition_for_fitting(df: DataFrame, models: DataFrame) -> DataFrame:
    """Distribute the models' rows across tasks, keeping any existing zone partitioning unless it is skewed."""
    spark = df.sparkSession
    num_partitions = get_zone_partition_count(df)
    model_counts = models.groupBy(
        pmod(F.hash("zone"), lit(num_partitions or 1))
    ).count()
    total_models, max_models = (
        count or 0 for count in model_counts.agg(F.sum("count"), F.max("count")).first()
    )
    cores = spark.sparkContext.defaultParallelism
    if num_partitions and max_models * cores <= total_models:
        return repartition_by_zone(df, num_partitions)
    # Fits are compute-heavy relative to their data size, so base the task count on the number of models.
    max_tasks = max(
        _TASKS_PER_CORE * cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(max(1, min(2 * total_models, max_tasks)), *FIT_KEY, "recipe")


def fit_and_predict(
    packed_df: DataFrame,
    prediction_days: DataFrame,
    configs: Sequence[TrainingConfig],
    stored_models: DataFrame | None = None,
) -> DataFrame:
    """Compute `predicted_mw` for the complete rows of `prediction_days`, fitting each distinct model once.

    `prediction_days` has one row per series, delivery day and `variant`, with the `MODEL_KEY` columns. If
    `stored_models` has a `model` for a series and `fit_date`, it is loaded instead of refitted. Each model is
    also returned, in a row with a null variant.
    """
    models = prediction_days.select(*MODEL_KEY).distinct()
    fit_options = [
        {
            "columns": list(config.inputs),
            "weighted": config.cost_weighted,
            **asdict(config.learner),
        }
        for config in configs
    ]

    def process_groups(
        groups: list[pa.Table], options: dict
    ) -> Iterator[pa.RecordBatch]:
        train_sets = [group.filter(group["variant"].is_null()) for group in groups]
        fitted_models = iter(
            boosting.fit_models(
                [rows for rows in train_sets if not rows["model"][0].is_valid],
                **options,
            )
        )
        for group, train_set in zip(groups, train_sets):
            model, rows = train_set["model"][0].as_py() or next(
                fitted_models
            ), group.filter(group["variant"].is_valid())
            predicted = boosting.predict_rows(model, rows, options["columns"])
            predictions = rows.select(_PASSTHROUGH_COLUMNS).append_column(
                "predicted_mw", predicted
            )
            model_row = (
                train_set[:1]
                .select(_PASSTHROUGH_COLUMNS)
                .append_column("model", [[model]])
            )
            yield from pa.concat_tables(
                [predictions, model_row], promote_options="default"
            ).combine_chunks().to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for groups in boosting.iter_complete_groups(
            batches, list(MODEL_KEY), _ROWS_PER_FIT_BATCH * len(fit_options)
        ):
            for index, options in enumerate(fit_options):
                yield from process_groups(
                    [group for group in groups if group["recipe"][0].as_py() == index],
                    options,
                )

    # Read each model's training rows (null variant) and prediction rows in a single scan.
    model_days = prediction_days.select(*MODEL_KEY, DAY, "variant").unionByName(
        training_days(models), allowMissingColumns=True
    )
    df = packed_df.filter("complete").join(
        model_days.hint("shuffle_hash"), list(SERIES_DAY)
    )
    df = df.filter(col("variant").isNotNull() | is_in_training_window()).withColumn(
        "model", lit(None).cast("binary")
    )
    if stored_models is not None and not stored_models.isEmpty():
        loaded_models = models.join(
            stored_models.select(*SERIES, "fit_date", "model"), [*SERIES, "fit_date"]
        )
        df = clear_zone_partitioning(
            df.unionByName(loaded_models, allowMissingColumns=True)
        )
    partitioned_df = _repartition_for_fitting(df, models)
    schema = partitioned_df.select(
        *_PASSTHROUGH_COLUMNS, lit(None).cast("double").alias("predicted_mw"), "model"
    ).schema
    if any(config.cost_weighted for config in configs):
        partitioned_df = cost_weights(partitioned_df, [*MODEL_KEY, "variant"]).drop(
            "abs_spread"
        )
    # Drop unused columns, because Spark serializes every column to the Python worker.
    return (
        partitioned_df.drop(DEADLINE, "complete")
        .sortWithinPartitions(*MODEL_KEY)
        .mapInArrow(process_partition, schema)
    )
