"""Ordered window operations that stay parallel under key skew.

A standard window sends all rows of a key to one task. Here, hot keys are first range-partitioned
into evenly sized slices. The window runs within each slice, and each slice's partial aggregate is
carried into the following slices. Results are exact, and non-hot keys are not sliced.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse.operators.frames import SortOrder, null_safe_join, union
from classpulse.session import checkpoint_frame, get_shuffle_partitions

# Session config: keys with fewer rows than this threshold are not worth slicing.
MIN_HOT_KEY_ROWS_CONF = "spark.classpulse.minHotKeyRows"
_DEFAULT_MIN_HOT_KEY_ROWS = 10_000
# Expected number of sampled rows for a key at that threshold.
_SAMPLES_PER_HOT_KEY = 100

_SLICE_COLUMN = "_slice"
_WHOLE_COLUMN = "_whole"

# Maps each aggregation name to its aggregate function and a function merging two partial results.
_AGGREGATORS = {
    "sum": (F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys too large for one shuffle partition (at most one per partition), or None.

    Row counts are estimated from a sample. This only affects partitioning: every row is
    processed, and results are the same whichever keys are selected.
    """
    spark = df.sparkSession
    min_rows = max(
        1, int(spark.conf.get(MIN_HOT_KEY_ROWS_CONF, str(_DEFAULT_MIN_HOT_KEY_ROWS)))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    sampled_keys = df.select(*keys).sample(fraction, seed=0)
    num_partitions = get_shuffle_partitions(spark)
    # Compute the grand total (sorted first) and the largest keys in a single pass.
    counts = sampled_keys.groupingSets([keys, []], *keys).agg(
        F.expr("grouping_id() AS _is_total"), F.expr("count(*) AS _rows")
    )
    top_counts = (
        counts.orderBy(F.desc("_is_total"), F.desc("_rows"))
        .limit(num_partitions + 1)
        .toArrow()
    )
    row_counts = top_counts["_rows"].to_numpy()
    threshold = max(min_rows * fraction, row_counts[:1].sum() / num_partitions)
    hot_keys = top_counts.slice(1, (row_counts[1:] > threshold).sum()).select(
        list(keys)
    )
    return F.broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None


def _split(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split into (normal-key rows, hot-key rows), with None for a side known to be empty."""
    if not keys:
        return None, df.withColumn(_WHOLE_COLUMN, F.lit(True))
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df, None
    return null_safe_join(df, hot_keys, keys, "anti"), null_safe_join(
        df, hot_keys, keys, "semi"
    )


def _repartition_by_slice(
    normal_rows: DataFrame | None, sliced_rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Send slice n to partition n to avoid hash collisions. Each normal key hashes to one slice."""
    num_partitions = get_shuffle_partitions(sliced_rows.sparkSession)
    if normal_rows is not None:
        sliced_rows = union(
            normal_rows.withColumn(
                _SLICE_COLUMN, F.pmod(F.hash(*keys), F.lit(num_partitions))
            ),
            sliced_rows,
        )
    return sliced_rows.repartitionById(num_partitions, _SLICE_COLUMN)


class SkewAwareWindow:
    """An ordered window per key that handles skew. Without keys, it acts as a global window.

    `sort_order` must have no ties within a key, except between exact duplicates. Range
    partitioning can't separate duplicates, so set `merge_copies` if they occur: every row then
    gets a weight in `copies`, and duplicates of hot keys (or all duplicates, if there are no
    keys) are collapsed into one row.

    `rows` holds the prepared DataFrame, `slices` lists the columns that identify a slice, and
    `window` is the ordered window spec over one slice.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        sort_order: SortOrder,
        merge_copies: bool = False,
    ):
        self._keys = list(keys) or [_WHOLE_COLUMN]
        normal_rows, hot_rows = _split(df, keys)
        if merge_copies and normal_rows is not None:
            normal_rows = normal_rows.withColumn("copies", F.expr("1L"))
        if hot_rows is None:
            self.rows, self.slices = normal_rows, self._keys
        else:
            if merge_copies:
                hot_rows = hot_rows.groupBy(*hot_rows.columns).agg(
                    F.expr("count(*) AS copies")
                )
            # Hot keys use all partitions. A global window may be small, so Spark picks the count.
            range_args = (
                (get_shuffle_partitions(df.sparkSession), *keys, *sort_order)
                if keys
                else sort_order
            )
            hot_rows = hot_rows.repartitionByRange(*range_args)
            # Checkpoint because the slices are read twice and the range boundaries must not change.
            hot_rows = checkpoint_frame(
                hot_rows.withColumn(_SLICE_COLUMN, F.spark_partition_id())
            )
            self.rows, self.slices = _repartition_by_slice(
                normal_rows, hot_rows, keys
            ), [*self._keys, _SLICE_COLUMN]
        self._heavy = hot_rows
        self.window = Window.partitionBy(*self.slices).orderBy(*sort_order)

    def fold_earlier(self, agg_name: str, **exprs: Column) -> DataFrame:
        """Add a column per named expression with its sum, min or max over the key's preceding rows.

        With no preceding rows, sum is 0 and min and max are null. The max of a struct that starts
        with the sort columns is the previous row, which supports lags, forward fills and as-of joins.
        """
        agg_fn, merge_fn = _AGGREGATORS[agg_name]
        preceding_rows = self.window.rowsBetween(Window.unboundedPreceding, -1)
        running_aggs = self.rows.withColumns(
            {name: agg_fn(expr).over(preceding_rows) for name, expr in exprs.items()}
        )
        if self._heavy is None:
            return running_aggs.withColumns(
                {name: merge_fn(name, F.lit(None)) for name in exprs}
            )

        carry_columns = {name: f"_carried_{name}" for name in exprs}
        preceding_slices = (
            Window.partitionBy(*self._keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = (
            self._heavy.groupBy(*self.slices)
            .agg(
                *(
                    agg_fn(expr).alias(carry_columns[name])
                    for name, expr in exprs.items()
                )
            )
            .withColumns(
                {
                    name: agg_fn(name).over(preceding_slices)
                    for name in carry_columns.values()
                }
            )
        )
        # Safe to broadcast: one row per hot key plus one per range boundary, so at most twice the
        # number of shuffle partitions.
        return (
            null_safe_join(running_aggs, F.broadcast(prefix_aggs), self.slices, "left")
            .withColumns({name: merge_fn(name, carry_columns[name]) for name in exprs})
            .drop(_SLICE_COLUMN, _WHOLE_COLUMN, *carry_columns.values())
        )

    def numbered(self, name: str, data_type: str = "bigint") -> DataFrame:
        """Add a 1-based row number within each key."""
        running_counts = self.fold_earlier("sum", **{name: F.lit(1)})
        return running_counts.withColumn(
            name, F.expr(f"CAST({name} + 1 AS {data_type})")
        )
