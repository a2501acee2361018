"""Student, quiz and section predictions, each evaluated on the archive's last week.

Features are built from daily aggregates of earlier days. This prevents target leakage and bounds
the row count per student or topic by the number of calendar days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classpulse.functions.times import utc_day
from classpulse.models.holdout import (
    HOLDOUT_DAYS,
    EvaluationResult,
    evaluate,
    fit_classifier,
    holdout_start,
    log_odds,
)
from classpulse.operators.focus import SECTION_KEYS
from classpulse.operators.frames import null_safe_join, salted_join
from classpulse.operators.learning import select_quiz_results
from classpulse.operators.smoothing import with_moving_average
from classpulse.rules import FOCUS_RULES, FocusRules
from classpulse.session import checkpoint_frame

# Weight of the latest day in the moving average of a student's recent performance.
_EWMA_ALPHA = 0.4
# The dropout model trains on weeks that start this many days before the holdout week.
_TRAINING_OFFSETS = (7, 10, 14)


def _aggregate_daily(df: DataFrame, correct_col: str, *keys: str) -> DataFrame:
    return df.groupBy(*keys, utc_day("ts").alias("day")).agg(
        F.expr("count(*) AS events"), F.expr(f"count_if({correct_col}) AS correct")
    )


def _with_historical_log_odds(
    daily_df: DataFrame, output_col: str, *keys: str
) -> DataFrame:
    prior_days = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_df.withColumn(
        output_col,
        log_odds(F.sum("correct").over(prior_days), F.sum("events").over(prior_days)),
    )


def predict_low_focus_days(
    events: DataFrame, rules: FocusRules = FOCUS_RULES
) -> EvaluationResult:
    """Predict low accuracy on each student's next active day from overall and recent performance."""
    cutoff = holdout_start(events)
    daily_df = _aggregate_daily(
        events.filter("user_id IS NOT NULL"), "correct", "user_id"
    )
    daily_df = with_moving_average(
        daily_df,
        ["user_id"],
        "day",
        _EWMA_ALPHA,
        form_events="events",
        form_correct="correct",
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    prev_avg_events = F.lag("form_events").over(user_window)
    all_days = checkpoint_frame(
        _with_historical_log_odds(daily_df, "record", "user_id").select(
            "user_id",
            "day",
            F.expr(f"correct / events < {rules.low_accuracy}D AS is_low"),
            "record",
            log_odds(F.lag("form_correct").over(user_window), prev_avg_events).alias(
                "form"
            ),
            F.log(prev_avg_events).alias("volume"),
        )
    )
    features_df = all_days.filter("volume IS NOT NULL")
    model = fit_classifier(
        features_df.filter(F.col("day") < cutoff),
        ["record", "form", "volume"],
        "is_low",
    )
    # A student's first day has no history to train on, but still counts towards the base rate.
    low_day_rate = (
        all_days.filter(F.col("day") < cutoff).selectExpr("avg(int(is_low))").first()[0]
    )
    model = model if low_day_rate is None else model._replace(base_rate=low_day_rate)
    return evaluate(
        model, features_df.filter(F.col("day") >= cutoff), "is_low", "user_id", "day"
    )


def predict_quiz_outcomes(events: DataFrame) -> EvaluationResult:
    """Predict quiz correctness from the history of the learner, topic and learner-topic pair."""
    cutoff = holdout_start(events)
    attempts = select_quiz_results(events).distinct()
    daily_pair_totals = checkpoint_frame(
        _aggregate_daily(attempts, "is_correct", "user_id", "topic")
    )

    def build_history_feature(output_col: str, key: str) -> DataFrame:
        daily_df = daily_pair_totals.groupBy(key, "day").agg(
            F.expr("sum(events) AS events"), F.expr("sum(correct) AS correct")
        )
        return _with_historical_log_odds(daily_df, output_col, key).select(
            key, "day", output_col
        )

    features_df = _with_historical_log_odds(
        daily_pair_totals, "pair_record", "user_id", "topic"
    )
    features_df = features_df.join(
        build_history_feature("learner_record", "user_id"), ["user_id", "day"]
    )
    topic_history = build_history_feature("topic_record", "topic")
    features_df = checkpoint_frame(
        salted_join(features_df, topic_history, ["topic", "day"], "user_id")
    )
    train_df = features_df.filter(F.col("day") < cutoff).selectExpr(
        "*", "stack(2, true, correct, false, events - correct) AS (is_correct, weight)"
    )
    feature_cols = ["learner_record", "topic_record", "pair_record"]
    model = fit_classifier(train_df.filter("weight > 0"), feature_cols, "is_correct")
    holdout_df = attempts.withColumn("day", utc_day("ts")).filter(
        F.col("day") >= cutoff
    )
    holdout_df = checkpoint_frame(
        null_safe_join(holdout_df, features_df, ["user_id", "topic", "day"], "inner")
    )
    return evaluate(model, holdout_df, "is_correct", "seq", "user_id", "topic")


def predict_dropouts(events: DataFrame) -> EvaluationResult:
    """Predict a week of inactivity for each learner from their activity recency and frequency."""
    offsets = F.lit([0, *_TRAINING_OFFSETS])
    features_df = checkpoint_frame(
        events.filter("user_id IS NOT NULL")
        .select("user_id", utc_day("ts").alias("day"))
        .distinct()
        .withColumn("days_early", F.explode(offsets))
        .withColumn(
            "age", F.datediff(F.lit(holdout_start(events)), "day") - F.col("days_early")
        )
        .groupBy("user_id", "days_early")
        .agg(
            F.expr("count_if(age > 0) AS active_days"),
            F.expr("min(IF(age > 0, age, NULL)) AS last_age"),
            F.expr("max(age) AS first_age"),
            F.expr(f"count_if(age BETWEEN {1 - HOLDOUT_DAYS} AND 0) = 0 AS dropped"),
        )
        .filter("active_days > 0")
        .selectExpr(
            "*",
            "ln(last_age) AS absence",
            "active_days / (first_age - last_age + 3) AS habit",
            "ln(1 + (last_age - 1) * habit) AS missed_days",
        )
    )
    feature_cols = ["absence", "habit", "missed_days"]
    model = fit_classifier(
        features_df.filter("days_early > 0"), feature_cols, "dropped"
    )
    return evaluate(
        model, features_df.filter("days_early = 0"), "dropped", "user_id", "active_days"
    )


def forecast_section_accuracy(
    events: DataFrame, half_life_days: float = 14, prior_answers: float = 10
) -> EvaluationResult:
    """Forecast each section's accuracy for every day of the holdout week.

    The forecast is the section's historical accuracy with exponential time decay, shrunk towards
    the college-wide accuracy with a pseudo-count of `prior_answers`.
    """
    cutoff = F.lit(holdout_start(events))
    daily_df = _aggregate_daily(
        events.dropna(subset=list(SECTION_KEYS)), "correct", *SECTION_KEYS
    )
    daily_df = checkpoint_frame(daily_df)
    train_df = daily_df.filter(F.col("day") < cutoff)
    weighted_totals = (
        train_df.withColumn(
            "weight", F.pow(0.5, F.datediff(cutoff, "day") / half_life_days)
        )
        .groupBy(*SECTION_KEYS)
        .agg(
            F.expr("sum(weight * correct) AS right"),
            F.expr("sum(weight * events) AS answers"),
        )
        .withColumn(
            "baseline", train_df.selectExpr("sum(correct) / sum(events)").scalar()
        )
        .withColumn(
            "day", F.explode(F.sequence(cutoff, F.date_add(cutoff, HOLDOUT_DAYS - 1)))
        )
    )
    forecasts = weighted_totals.join(
        daily_df, [*SECTION_KEYS, "day"], "left"
    ).selectExpr(
        *SECTION_KEYS,
        "day",
        "coalesce(events, 0) AS events",
        "correct / events AS actual",
        f"(right + {prior_answers} * baseline) / (answers + {prior_answers}) AS forecast",
        "baseline",
    )
    metrics = forecasts.selectExpr(
        "count(actual) AS section_days",
        "try_divide(sum(events * abs(forecast - actual)), sum(events)) AS error",
        "try_divide(sum(events * abs(baseline - actual)), sum(events)) AS baseline_error",
    )
    return EvaluationResult(forecasts.drop("baseline"), metrics.first().asDict())
