"""Group totals, rankings and calendars that avoid a window over an entire group.

A window partitioned by chain would send all of a chain's venues to one task. These helpers
pre-aggregate instead and join the small result back. Spark can then broadcast that result
if its runtime size allows, or split skewed partitions otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    negate,
    row_number,
    spark_partition_id,
    struct,
)

from routelens.plans.scratch import materialize


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate grouped by the join keys, allowing Spark's skew join optimization to apply.

    The optimization requires both sides to come directly from a shuffle, but Spark would reuse the aggregate's
    partitioning. Passing the aggregate through a generator hides that partitioning, at no cost if it is broadcast.
    """
    return df.join(agg_df.selectExpr("inline(array(struct(*)))"), list(join_keys), how)


def with_group_total(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    output_col: str = "group_total",
) -> DataFrame:
    """Add the sum of `value_col` over each row's group. `df` is read twice, so materialize it if it is expensive."""
    totals_df = df.groupBy(*group_cols).agg(F.sum(value_col).alias(output_col))
    return skew_join_aggregate(df, totals_df, group_cols).select(
        *df.columns, output_col
    )


def most_common(label_col: str, count_col: str) -> Column:
    """Return an aggregate expression for the label with the highest count, breaking ties by the lowest label."""
    return F.min(struct(negate(count_col), label_col))[label_col]


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows of each group, ranked from 1.

    Spark applies the limit within each task before the shuffle, so a large group is never shuffled in full.
    """
    ranked_df = df.withColumn(
        output_col,
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked_df.filter(col(output_col) <= limit)


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within groups of any size. `order_by` must define a total order.

    A distributed sort splits the groups into sorted runs. Its output is materialized because the range
    boundaries are sampled and would change on recomputation.
    """
    sorted_df = df.orderBy(*group_cols, *order_by).withColumn(
        "_run", spark_partition_id()
    )
    return with_presorted_row_number(sorted_df, group_cols, ["_run"], output_col).drop(
        "_run"
    )


def with_presorted_row_number(
    df: DataFrame, group_cols: Sequence[str], run_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add row numbers to already sorted rows. A run is a contiguous range of a group's rows within one partition.

    A row's number is its position in its run plus the total length of the preceding runs. The per-run offsets are
    also materialized, so that Spark knows they are small before it would shuffle the rows for the join.
    """
    indexed_df = materialize(df.withColumn("_place", monotonically_increasing_id()))
    runs_df = indexed_df.groupBy(*group_cols, *run_cols).agg(
        count("*").alias("length"), F.max("_place").alias("last_place")
    )
    cumulative_count = F.sum("length").over(
        Window.partitionBy(*group_cols).orderBy(*run_cols)
    )
    offsets_df = materialize(
        runs_df.select(
            *group_cols,
            *run_cols,
            (cumulative_count - col("last_place")).alias("_shift"),
        )
    )
    return indexed_df.join(offsets_df, [*group_cols, *run_cols]).select(
        *df.columns, expr("_place + _shift").alias(output_col)
    )


def get_loaded_days(rollup_df: DataFrame) -> DataFrame:
    """Return each chain's distinct dates with a 1-based index (`day_no`) and their total count (`day_count`)."""
    chain_window = Window.partitionBy("chain_id")
    day_cols = {
        "day_no": row_number().over(chain_window.orderBy("date")),
        "day_count": count("*").over(chain_window),
    }
    return rollup_df.select("chain_id", "date").distinct().withColumns(day_cols)
