"""Match each section alert to the students who were at risk shortly before it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions import ids
from classpulse.functions.times import MICROS_PER_SECOND, period_number
from classpulse.operators.frames import union
from classpulse.operators.insights import RISK_LOOKBACK_SECONDS


def extract_alerts_and_risks(insights: DataFrame) -> DataFrame:
    """Return one row per alert (alert_id, mentor_id) and per at-risk student (user_id) and timestamp.

    On a watermarked stream, rows are emitted only once the watermark passes their timestamp.
    """
    is_alert = f"type = '{schemas.MENTOR_ALERT}'"
    section = F.when(F.expr(is_alert), F.col("section")).otherwise(
        ids.student_section()
    )
    return (
        insights.filter(f"{is_alert} OR (type = '{schemas.STUDENT}' AND is_at_risk)")
        .withColumn("section", section)
        .filter("section IS NOT NULL")
        .groupBy(
            "created_at",
            "section",
            F.expr(f"IF({is_alert}, insight_id, NULL) AS alert_id"),
            F.expr(f"IF({is_alert}, mentor_id, NULL) AS mentor_id"),
            F.expr(f"IF({is_alert}, NULL, user_id) AS user_id"),
        )
        .agg(
            F.expr("count(*) AS risk_rows"), F.expr("min(focus_score) AS lowest_score")
        )
    )


def match_alerts_to_students(
    df: DataFrame, lookback_seconds: int = RISK_LOOKBACK_SECONDS
) -> DataFrame:
    """Return the count and minimum score of at-risk results in the lookback, per alert and student.

    `df` is the output of `extract_alerts_and_risks`. A range join would pair every alert with every
    matching result. Instead, time is bucketed into periods of the lookback length, so each lookback
    covers the head of the alert's period and the tail of the previous one. Both are running
    aggregates (heads forwards, tails backwards), so the cost scales only with input and output size.
    """
    df = df.withColumns(
        {
            "period": period_number("created_at", lookback_seconds),
            "at": F.unix_micros("created_at"),
        }
    )
    # In both the head and the tail, a result matches an alert if its `reach` is at most the alert's.
    alerts = df.filter("alert_id IS NOT NULL").selectExpr(
        "section",
        "alert_id",
        "mentor_id",
        "stack(2, 'head', period, at, 'tail', period - 1, -at) AS (part, period, reach)",
    )
    risks = df.filter("alert_id IS NULL").selectExpr(
        "section",
        "user_id",
        "risk_rows",
        "lowest_score",
        "period",
        f"stack(2, 'head', at, 'tail', -at - {lookback_seconds * MICROS_PER_SECOND}) AS (part, reach)",
    )
    bucket_keys = ["section", "period", "part"]
    at_risk_students = risks.groupBy(*bucket_keys, "user_id").agg(
        F.expr("min(reach) AS nearest")
    )
    matches = (
        alerts.join(at_risk_students, bucket_keys)
        .filter("nearest <= reach")
        .drop("nearest")
    )
    running_window = Window.partitionBy(*bucket_keys, "user_id").orderBy("reach")
    return (
        union(risks, matches)
        .withColumns(
            {
                "risk_rows": F.sum("risk_rows").over(running_window),
                "lowest_score": F.min("lowest_score").over(running_window),
            }
        )
        .filter("alert_id IS NOT NULL")
        .groupBy("alert_id", "user_id", "mentor_id", "section")
        .agg(
            F.expr("sum(risk_rows) AS risk_rows"),
            F.expr("min(lowest_score) AS lowest_score"),
        )
    )
