"""Small helpers for naming and combining columns."""

import operator
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return F.expr("`" + name.replace("`", "``") + "`")


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to a lowercase temporary column name until it collides with no column in the DataFrames."""
    existing_names = {col_name.lower() for df in dfs for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _reduce_balanced(
    conditions: list[Column], op: Callable[[Column, Column], Column]
) -> Column:
    """Combine conditions into a balanced tree, because a chain of a thousand causes a stack overflow in Spark."""
    if len(conditions) == 1:
        return conditions[0]
    mid = len(conditions) // 2
    return op(
        _reduce_balanced(conditions[:mid], op), _reduce_balanced(conditions[mid:], op)
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return _reduce_balanced(list(conditions) or [F.lit(True)], operator.and_)


def any_of(conditions: Iterable[Column]) -> Column:
    return _reduce_balanced(list(conditions) or [F.lit(False)], operator.or_)


def all_not_null(names: Iterable[str]) -> Column:
    """Return true if none of the columns is null. NaN and empty strings count as non-null."""
    return all_of(column(name).isNotNull() for name in names)


def first_match(cases: Mapping[str, Column], otherwise: str | None = None) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def concat_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as a comma-separated string, in alphabetical order."""
    return F.concat_ws(",", *(F.when(cases[label], label) for label in sorted(cases)))


def is_finite(number: Column) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
