"""DataFrame reshaping operators that need no shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def unpivot_measures(
    df: DataFrame,
    id_cols: Sequence[str],
    label: str = "vehicle_type",
    value: str = "vehicle_count",
) -> DataFrame:
    """Unpivot every column not in `id_cols` into (name, value) rows, keeping nulls.

    The unpivoted columns must share one type. Spark would otherwise silently widen int to double,
    letting an unrelated column end up among the counts.
    """
    measure_types = {
        name: sql_type for name, sql_type in df.dtypes if name not in id_cols
    }
    if len(set(measure_types.values())) != 1:
        raise ValueError(
            f"the columns to unpivot must share exactly one type, got {measure_types}"
        )
    return df.unpivot(list(id_cols), list(measure_types), label, value)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns that are expensive to compute, evaluating each only once per row.

    Catalyst inlines a column's expression into every filter that references it, but does not push
    those filters through a generator.
    """
    struct_col = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(struct_col)))
