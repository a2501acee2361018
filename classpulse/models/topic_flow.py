"""PageRank over learners' topic-to-topic transitions.

Each iteration propagates every topic's score along its outgoing edges and distributes the remainder
uniformly as the teleport term. Once no score changes by more than the tolerance times that term,
the relative error of every score is approximately bounded by the tolerance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.functions.times import interval_seconds
from classpulse.operators.frames import sum_by_key, union
from classpulse.operators.learning_reports import SESSION_GAP_SECONDS
from classpulse.operators.sequences import SkewAwareWindow
from classpulse.session import Workspace, written

_TOLERANCE = 5e-5
_CHECKPOINT_INTERVAL = 6


def _count_transitions(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Count transitions from each `origin` to each topic. A null origin means no transition."""
    topic_events = events.dropna(subset=["user_id", "topic"]).select(
        "user_id", "ts", "seq", "topic"
    )
    histories = SkewAwareWindow(
        topic_events, ["user_id"], ["ts", "seq"], merge_copies=True
    )
    is_same_session = F.col("ts") <= F.col("previous.ts") + interval_seconds(
        gap_seconds
    )
    is_transition = is_same_session & F.expr("previous.topic != topic")
    return (
        histories.fold_earlier("max", previous=F.expr("struct(ts, seq, topic)"))
        .groupBy(
            F.when(is_transition, F.col("previous.topic")).alias("origin"), "topic"
        )
        .agg(F.count_if(is_transition).alias("moves"))
    )


def _compute_pagerank(
    topics: DataFrame, edges: DataFrame, damping: float, workspace: Workspace
) -> DataFrame:
    num_topics, num_non_dangling = topics.selectExpr(
        "count(*)", "count_if(moves_out > 0)"
    ).first()
    scores = topics.withColumn("score", F.lit(1 / max(num_topics, 1)))
    non_dangling_mass = num_non_dangling / max(num_topics, 1)
    stale_checkpoints = []

    def compute_contributions(current_scores: DataFrame) -> DataFrame:
        joined = edges.join(
            current_scores.selectExpr("topic AS origin", "score"), "origin"
        )
        return joined.selectExpr("topic", "pull * score AS score")

    while num_topics:
        teleport = (1 - damping * non_dangling_mass) / num_topics
        teleport_scores = topics.select("topic", F.lit(teleport).alias("score"))
        for _ in range(_CHECKPOINT_INTERVAL - 1):
            scores = sum_by_key(
                teleport_scores.union(compute_contributions(scores)), "topic"
            )
        prev_scores = scores.selectExpr("topic", "score AS previous")
        scores, (max_delta, non_dangling_mass, total_score) = (
            workspace.write_and_measure(
                sum_by_key(
                    union(
                        topics,
                        teleport_scores,
                        compute_contributions(scores),
                        prev_scores,
                    ),
                    "topic",
                ),
                "max(abs(score - previous))",
                "sum(IF(moves_out > 0, score, 0)) / sum(score)",
                "sum(score)",
            )
        )
        workspace.drop(*stale_checkpoints)
        stale_checkpoints = [scores]
        scores = scores.drop("previous").withColumn(
            "score", F.col("score") / total_score
        )
        if max_delta <= _TOLERANCE * teleport:
            break
    return scores


def compute_topic_flow(
    events: DataFrame, damping: float = 0.85, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return each topic's incoming and outgoing transition counts and its PageRank score."""
    with Workspace(events.sparkSession) as workspace:
        incoming_counts = workspace.write(_count_transitions(events, gap_seconds))
        transitions = incoming_counts.filter("origin IS NOT NULL")
        endpoints = union(
            incoming_counts.selectExpr("topic", "moves AS moves_in", "0L AS moves_out"),
            transitions.selectExpr(
                "origin AS topic", "0L AS moves_in", "moves AS moves_out"
            ),
        )
        topics = workspace.write(sum_by_key(endpoints, "topic"))
        edges = transitions.join(
            topics.selectExpr("topic AS origin", "moves_out"), "origin"
        ).selectExpr("origin", "topic", f"{damping}D * moves / moves_out AS pull")
        return written(
            _compute_pagerank(topics, workspace.write(edges), damping, workspace)
        )
