"""Recommend new topics based on what learners with the same favourite topics study.

Learners who share a favourite form a peer group, and each group ranks the topics its members study.
This avoids pairwise comparison of learners or topics, so the cost scales only with history size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.functions.times import utc_day
from classpulse.models.holdout import EvaluationResult, holdout_start
from classpulse.operators.frames import salted_join, top_n_per_key, union
from classpulse.operators.sequences import SkewAwareWindow
from classpulse.session import checkpoint_frame


def _candidates(history: DataFrame, top_k: int, num_favourites: int) -> DataFrame:
    """Generate unseen candidate topics per learner, with peer `affinity` and popularity (`reach`).

    For a learner who has studied n topics, a group's `top_k` best unseen topics are within its
    first n + `top_k` ranks, so the ranking can safely be truncated there.
    """
    most_studied = top_n_per_key(
        history, ["user_id"], [F.desc("actions"), "topic"], num_favourites
    )
    members = most_studied.selectExpr("user_id", "topic AS favourite")
    # Every learner also belongs to a global group (null favourite) that covers all topics.
    learner_counts = (
        union(members.join(history, "user_id"), history)
        .groupBy("favourite", "topic")
        .count()
    )
    rankings = SkewAwareWindow(
        checkpoint_frame(learner_counts), ["favourite"], [F.desc("count"), "topic"]
    )
    rankings = rankings.numbered("place")
    group_sizes = rankings.filter("place = 1").selectExpr("favourite", "count AS peers")

    seen_counts = history.groupBy("user_id").agg(F.expr("count(*) AS known"))
    candidate_ranks = union(
        members.join(group_sizes, "favourite").join(seen_counts, "user_id"), seen_counts
    ).selectExpr(
        "user_id",
        "favourite",
        "peers",
        f"explode(sequence(1, known + {top_k})) AS place",
    )
    return (
        salted_join(candidate_ranks, rankings, ["favourite", "place"], "user_id")
        .groupBy("user_id", "topic")
        .agg(
            F.expr("max(count / peers) AS affinity"),
            F.expr("max(IF(favourite IS NULL, count, NULL)) AS reach"),
        )
        .join(history, ["user_id", "topic"], "anti")
    )


def recommend_topics(
    events: DataFrame, top_k: int = 3, num_favourites: int = 3
) -> EvaluationResult:
    """Rank the top unseen topics for each learner and count learners with a hit in the holdout week.

    The popularity baseline recommends the unseen topics with the most learners.
    """
    is_before_holdout = utc_day("ts") < holdout_start(events)
    interactions = checkpoint_frame(
        events.dropna(subset=["user_id", "topic"])
        .groupBy("user_id", "topic")
        .agg(F.count_if(is_before_holdout).alias("actions"))
    )
    history = interactions.filter("actions > 0")
    holdout_df = interactions.filter("actions = 0")
    candidates = checkpoint_frame(_candidates(history, top_k, num_favourites))
    popularity_order = [F.desc("reach"), "topic"]
    recommendations = top_n_per_key(
        candidates, ["user_id"], [F.desc("affinity"), *popularity_order], top_k
    )
    baseline = top_n_per_key(candidates, ["user_id"], popularity_order, top_k)

    metric_dfs = {
        "testable": holdout_df.join(history, "user_id", "semi"),
        "hits": holdout_df.join(recommendations, ["user_id", "topic"], "semi"),
        "baseline_hits": holdout_df.join(baseline, ["user_id", "topic"], "semi"),
    }
    learners = union(
        *(df.selectExpr(f"user_id AS {name}") for name, df in metric_dfs.items())
    )
    metrics = learners.selectExpr(
        *(f"count(DISTINCT {name}) AS {name}" for name in metric_dfs)
    )
    return EvaluationResult(
        recommendations.select("user_id", "rank", "topic"), metrics.first().asDict()
    )
