"""Filtering, deduplication and aggregation of stored results."""

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions.times import (
    MICROS_PER_SECOND,
    period_number,
    interval_seconds,
)
from classpulse.operators.frames import last_per_key, get_max_timestamp, union
from classpulse.operators.sequences import SkewAwareWindow

STORED_ORDER = ("created_at", "insight_id")
RISK_LOOKBACK_SECONDS = 60


def scan(
    insights: DataFrame,
    filters: Mapping[str, object] | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> DataFrame:
    """Filter insights by column equality and by `created_at` from `since` to `until`, inclusive.

    All predicates are pushed down to the Parquet scan, and prune partitions in an `InsightTable`.
    """
    filters = filters or {}
    is_partitioned = "result_type" in insights.columns
    for name, value in filters.items():
        insights = insights.filter(F.col(name) == value)
    if is_partitioned and filters.get("type") in schemas.RESULT_FIELDS_BY_TYPE:
        insights = insights.filter(F.col("result_type") == filters["type"])
    if since:
        insights = insights.filter(F.col("created_at") >= since)
    if since and is_partitioned:
        insights = insights.filter(F.col("date") >= since.astimezone(UTC).date())
    if until:
        insights = insights.filter(F.col("created_at") <= until)
    if until and is_partitioned:
        insights = insights.filter(F.col("date") <= until.astimezone(UTC).date())
    return insights


def filter_by_type(
    insights: DataFrame, result_type: str, key: str | None = None
) -> DataFrame:
    """Return insights of one type, dropping rows where the optional `key` column is null."""
    filtered = scan(insights, {"type": result_type})
    return filtered.filter(f"{key} IS NOT NULL") if key else filtered


def get_latest_per_key(
    insights: DataFrame, result_type: str, key: str, *columns: str
) -> DataFrame:
    """Return the id, timestamp and `columns` of the latest `result_type` row per non-null key."""
    projected = filter_by_type(insights, result_type, key).selectExpr(
        key, "insight_id", "created_at", *columns
    )
    return last_per_key(projected, [key], STORED_ORDER)


def entity_id() -> Column:
    """Return a result's entity id: its section, department, mentor or user, depending on type."""
    return F.expr(f"""CASE type WHEN '{schemas.SECTION}' THEN section_id
                      WHEN '{schemas.DEPARTMENT}' THEN department
                      WHEN '{schemas.MENTOR_ALERT}' THEN mentor_id
                      ELSE user_id END""")


def newest_per_entity(insights: DataFrame) -> DataFrame:
    """Return the latest row for each type and `entity_id` in a single pass."""
    keyed = insights.withColumn("entity_id", entity_id())
    return last_per_key(keyed, ["type", "entity_id"], STORED_ORDER).drop("entity_id")


def get_latest_per_period(insights: DataFrame, key: str, length: int) -> DataFrame:
    """Return the latest row per key in each `period` of `length` seconds."""
    with_period = insights.withColumn("period", period_number("created_at", length))
    return last_per_key(with_period, [key, "period"], STORED_ORDER)


def select_kpi_inputs(insights: DataFrame) -> DataFrame:
    """Project each insight to the columns needed to compute the KPIs."""
    return insights.selectExpr(
        "created_at",
        f"IF(type = '{schemas.STUDENT}', user_id, NULL) AS student",
        f"IF(type = '{schemas.DEPARTMENT}', focus_index, NULL) AS department_index",
        "coalesce(is_at_risk, false) AS is_at_risk",
    )


def compute_global_kpis(
    insights: DataFrame,
    as_of: datetime | None = None,
    lookback_seconds: int = RISK_LOOKBACK_SECONDS,
) -> DataFrame:
    """Return one row: all-time distinct students, mean department index and recent at-risk count.

    `as_of` is the reference time and defaults to the latest insight's timestamp. The at-risk KPI
    counts results in the last `lookback_seconds`, so a student can be counted more than once.
    """
    as_of = as_of or get_max_timestamp(insights, "created_at")
    as_of_ts = F.lit(as_of).cast("timestamp")
    is_recent = F.col("created_at") >= as_of_ts - interval_seconds(lookback_seconds)
    return select_kpi_inputs(scan(insights, until=as_of)).agg(
        as_of_ts.alias("as_of"),
        F.expr("count(DISTINCT student) AS total_active"),
        F.expr("coalesce(avg(department_index), 0D) AS global_focus_index"),
        F.count_if(F.col("is_at_risk") & is_recent).alias("at_risk_count"),
    )


def compute_kpi_history(insights: DataFrame) -> DataFrame:
    """Compute the KPIs as of the end of each minute that has stored insights.

    Students are counted from the minute they first appear, which turns the distinct count into
    a running sum over minutes.
    """
    kpi_inputs = select_kpi_inputs(insights).selectExpr(
        "*", f"pmod(-unix_micros(created_at), {60 * MICROS_PER_SECOND}) AS micros_left"
    )
    kpi_inputs = kpi_inputs.selectExpr(
        "*", "timestamp_micros(unix_micros(created_at) + micros_left) AS as_of"
    )
    minute_totals = kpi_inputs.groupBy("as_of").agg(
        F.expr("count(*) AS stored"),
        F.expr("sum(department_index) AS index_sum"),
        F.expr("count(department_index) AS index_count"),
        F.expr("count_if(is_at_risk) AS at_risk_count"),
    )
    # A result stored exactly on a minute boundary is still within the next minute's lookback.
    at_risk_carryover = kpi_inputs.filter("is_at_risk AND micros_left = 0").select(
        (F.col("as_of") + interval_seconds(60)).alias("as_of"),
        F.expr("1L AS at_risk_count"),
    )
    new_students = (
        kpi_inputs.filter("student IS NOT NULL")
        .groupBy("student")
        .agg(F.expr("min(as_of) AS as_of"))
        .selectExpr("as_of", "1L AS students")
    )
    cumulative_columns = ("students", "index_sum", "index_count")
    sum_exprs = (
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("stored", "at_risk_count", *cumulative_columns)
    )
    deltas = (
        union(minute_totals, at_risk_carryover, new_students)
        .groupBy("as_of")
        .agg(*map(F.expr, sum_exprs))
    )
    running_totals = SkewAwareWindow(
        deltas.filter("stored > 0"), [], ["as_of"]
    ).fold_earlier(
        "sum", **{f"earlier_{name}": F.col(name) for name in cumulative_columns}
    )
    mean_index = (
        "try_divide(earlier_index_sum + index_sum, earlier_index_count + index_count)"
    )
    return running_totals.selectExpr(
        "as_of",
        "earlier_students + students AS total_active",
        f"coalesce({mean_index}, 0D) AS global_focus_index",
        "at_risk_count",
    )


def deduplicate_redeliveries(insights: DataFrame, gap_seconds: int = 5) -> DataFrame:
    """Keep the first row of each run of redelivered results, with the run's row count in `copies`.

    Rows are duplicates if they differ only in id and timestamp, and form a run while consecutive
    rows are less than `gap_seconds` apart. Duplicates in one period of that length always share a
    run, so they are pre-aggregated before the shuffle, reducing a burst to one row per period.
    """
    content_columns = [
        name for name in insights.columns if name in (*schemas.RESULT, *schemas.WINDOW)
    ]
    # Put the hash first so sorts compare one number instead of twenty columns.
    dedup_keys = ["fingerprint", "content"]
    preaggregated = (
        insights.selectExpr(
            *STORED_ORDER, f"struct({', '.join(content_columns)}) AS content"
        )
        .withColumn("fingerprint", F.xxhash64("content"))
        .groupBy(
            "fingerprint",
            period_number("created_at", gap_seconds).alias("period"),
            "content",
        )
        .agg(
            F.expr("min(struct(created_at, insight_id)) AS first_row"),
            F.expr("max(created_at) AS last_at"),
            F.expr("count(*) AS copies"),
        )
    )
    window_spec = Window.partitionBy(*dedup_keys).orderBy("period")
    run_cutoff = F.lag("last_at").over(window_spec) + interval_seconds(gap_seconds)
    continues_run = F.col("first_row.created_at") < run_cutoff
    return (
        preaggregated.withColumn("opens", F.when(continues_run, 0).otherwise(1))
        .withColumn("chain", F.sum("opens").over(window_spec))
        .groupBy(*dedup_keys, "chain")
        .agg(F.expr("min(first_row) AS first_row"), F.expr("sum(copies) AS copies"))
        .selectExpr(
            "first_row.insight_id", "first_row.created_at", "content.*", "copies"
        )
    )
