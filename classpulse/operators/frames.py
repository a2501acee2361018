"""Generic DataFrame utilities with no domain-specific logic."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from classpulse.schemas import ColumnTypes

SortOrder = Sequence[Column | str]

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def empty_frame(spark: SparkSession, columns: ColumnTypes) -> DataFrame:
    """Create an empty DataFrame with the given columns."""
    return conform_to_schema(spark.range(0).select(), columns).limit(0)


def conform_to_schema(df: DataFrame, columns: ColumnTypes) -> DataFrame:
    """Select and cast exactly the given columns, filling missing ones with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({name if name in existing_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
    )


def union(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(
    dfs_by_label: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union DataFrames, prepending a column with each row's source label."""
    return union(
        *(
            df.select(F.lit(label).alias(label_column), "*")
            for label, df in dfs_by_label.items()
        )
    )


def with_reusable_shuffle(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition so `df` is computed once for all plan branches, even in an uncacheable stream.

    Spark reuses a shuffle exchange that is identical in all branches. Packing the columns keeps
    it identical by preventing per-branch column pruning.
    """
    packed = df.selectExpr(partition_column, "array(struct(*)) AS packed")
    return packed.repartition(partition_column).selectExpr("inline(packed)")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality, so null keys match, and keep the left side's join keys."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    num_salts: int = 32,
) -> DataFrame:
    """Run an inner `null_safe_join`, salting keys against skew and replicating the small side."""
    salted = large_df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    replicated = small_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return null_safe_join(salted, replicated, [*keys, "_salt"], "inner").drop("_salt")


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and sum every other column, preserving column names."""
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys)
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows per key with a `rank`. Spark applies the limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {n}")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key when sorted by `order_by` ascending, with nulls first."""
    return top_n_per_key(df, keys, [F.desc(name) for name in order_by], 1).drop("rank")


def top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top `n` rows with a `rank`. Only those rows reach the unpartitioned window."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def get_max_timestamp(df: DataFrame, column: str) -> datetime | None:
    """Collect a column's maximum timestamp as a Python value that allows predicate pushdown."""
    micros = df.selectExpr(f"unix_micros(max({column}))").first()[0]
    return None if micros is None else EPOCH + timedelta(microseconds=micros)
