"""General-purpose column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    covar_pop,
    expr,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

MW_PER_GW = 1000

# Floating-point sums depend on the order of addition, so differences below this tolerance are treated as noise.
ROUNDING_DIGITS = 9
FLOAT_TOLERANCE = 10.0**-ROUNDING_DIGITS


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the given columns are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names) or "true")


def isin_filter(col_name: str, values: Iterable[str] | None) -> Column:
    """Return an IN predicate that can be pushed down to the scan. If `values` is None, all rows match."""
    if values is None:
        return lit(True)
    # One SQL string is much faster to build than a literal per value, and hex encoding avoids escaping.
    in_list = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in values
    )
    return expr(
        f"`{col_name}` IS NOT NULL AND `{col_name}` IN ({in_list})"
        if in_list
        else "false"
    )


def unpivot_cases(label_col: str, cases: Mapping[str, Mapping[str, Column]]) -> Column:
    """Return a generator expression with one row per case: its name in `label_col`, followed by its columns.

    The columns may be aggregates. All cases are then aggregated in a single pass, so cases
    with identical inputs get exactly equal totals.
    """
    structs = [
        struct(lit(name).alias(label_col), *alias_columns(columns))
        for name, columns in cases.items()
    ]
    return inline(array(*structs))


def sum_or_zero(column: Column | str) -> Column:
    """Aggregate: return the sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(column), lit(0.0))


def fraction_where(condition: Column) -> Column:
    """Aggregate: return the fraction of rows that satisfy `condition`, ignoring rows where it is null."""
    return avg(condition.cast("double"))


def mean_absolute_error(schedule_col: str) -> Column:
    """Aggregate: return the mean absolute error of `schedule_col` against `actual_mw`."""
    return avg(F.abs(col("actual_mw") - col(schedule_col)))


def correlation(left: Column, right: Column) -> Column:
    """Aggregate: return the Pearson correlation over rows with both values, or null if either column is constant."""
    left, right = when(right.isNotNull(), left), when(left.isNotNull(), right)
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return when(
        both_vary,
        try_divide(covar_pop(left, right), stddev_pop(left) * stddev_pop(right)),
    )


def round_for_sorting(column: Column) -> Column:
    """Return a rounded sort key, so totals that differ only by floating-point error tie."""
    return F.round(column, ROUNDING_DIGITS)
