"""Segment students with k-means so that mentors can tailor their support to each segment."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.functions.times import utc_day
from classpulse.rules import FOCUS_RULES, FocusRules
from classpulse.session import checkpoint_frame

_FEATURE_COLUMNS = ("accuracy", "engagement", "active_days")
# A standard deviation below this is floating-point noise in a constant feature.
_SPREAD_EPSILON = 1e-12


def student_segments(
    events: DataFrame,
    num_segments: int = 5,
    min_answers: int = 10,
    rules: FocusRules = FOCUS_RULES,
) -> DataFrame:
    """Cluster students with at least `min_answers` answers by accuracy, engagement and active days."""
    time_cap = rules.full_engagement_time
    students = checkpoint_frame(
        events.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS answers"),
            F.expr("count_if(correct) / count(*) AS accuracy"),
            F.expr(
                f"avg(least({time_cap}, greatest(0, time_spent))) / {time_cap} AS engagement"
            ),
            F.count_distinct(utc_day("ts")).alias("active_days"),
        )
        .filter(f"answers >= {min_answers}")
        .drop("answers")
    )
    stddevs = students.selectExpr(
        *(f"stddev_pop({name}) AS {name}" for name in _FEATURE_COLUMNS)
    ).first()
    non_constant_cols = [
        name for name in _FEATURE_COLUMNS if (stddevs[name] or 0) > _SPREAD_EPSILON
    ]
    if not non_constant_cols:
        return students.withColumn("segment", F.lit(0))
    scaled_features = F.array(
        *(F.col(name) / stddevs[name] for name in non_constant_cols)
    )
    features_df = students.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(
        k=num_segments, predictionCol="segment", maxIter=100, tol=0.01, seed=1
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def summarize_segments(students: DataFrame) -> DataFrame:
    """Return the student count and feature means for each segment."""
    means = (F.expr(f"avg({name}) AS {name}") for name in _FEATURE_COLUMNS)
    return students.groupBy("segment").agg(F.expr("count(*) AS students"), *means)
