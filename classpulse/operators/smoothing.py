"""Exponential moving averages as window functions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Total decay factor over one block: small enough to be negligible in a double-precision sum,
# but far from underflow.
_DECAY_PER_BLOCK = 1e-100


def with_moving_average(
    df: DataFrame,
    keys: Sequence[str],
    order_column: str,
    weight: float,
    **ema_columns: str,
) -> DataFrame:
    """Add an exponential moving average (EMA) for each output=source column pair in `ema_columns`.

    The EMA is seeded with a key's first value and uses `weight` as its smoothing factor. The
    recurrence unrolls to a running sum of values scaled by increasing powers. These would overflow
    over a long history, so they reset in blocks, each continuing from the previous block's last EMA.

    All rows of a key go to one task, so pass per-window or daily aggregates, not raw events.
    """
    if not 0 < weight < 1:
        raise ValueError("weight must lie strictly between 0 and 1.")
    decay_factor = 1 - weight
    block_size = math.ceil(math.log(_DECAY_PER_BLOCK) / math.log(decay_factor))
    key_window = Window.partitionBy(*keys).orderBy(order_column)
    preceding_rows = key_window.rowsBetween(Window.unboundedPreceding, -1)
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_column)
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    indexed = df.withColumn("_place", F.row_number().over(key_window) - 1).selectExpr(
        "*",
        f"_place div {block_size} AS _block",
        f"power({decay_factor}D, _place % {block_size} + 1) AS _fade",
    )
    scale = F.expr(f"IF(_place = 0, 1D, {weight}D) / _fade")
    decay = F.col("_fade")
    is_block_end = F.expr(f"_place % {block_size} = {block_size - 1}")
    block_emas = {
        name: F.sum(F.col(source) * scale).over(block_window) * decay
        for name, source in ema_columns.items()
    }

    def add_carryover(block_ema: Column) -> Column:
        previous_block_ema = F.last(
            F.when(is_block_end, block_ema), ignorenulls=True
        ).over(preceding_rows)
        return block_ema + decay * F.zeroifnull(previous_block_ema)

    return (
        indexed.withColumns(block_emas)
        .withColumns({name: add_carryover(F.col(name)) for name in ema_columns})
        .drop("_place", "_block", "_fade")
    )
