"""Jointly estimate learner ability and topic difficulty with a Rasch model.

The probability of a correct answer is 1 / (1 + exp(difficulty - ability)). The ratings minimise
the negative log-likelihood plus an L2 penalty of half their sum of squares. This loss is 1-strongly
convex, so the gradient norm bounds the error of every rating and serves as the stopping criterion.

Learners and topics are the nodes of a bipartite graph and are optimised with Newton's method. Each
step is solved by conjugate gradients, where a Hessian-vector product is one join and one
aggregation. All vectors are DataFrames; only a few sums are collected per pass. Joins are salted
for skewed nodes whose edges would overload a task, such as a topic that every learner takes.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.operators.frames import sum_by_key, union
from classpulse.operators.learning import select_quiz_results
from classpulse.session import Workspace, get_shuffle_partitions, written

_TOLERANCE = 1.5e-3


class _LossState(NamedTuple):
    """The loss and its derivatives at a given set of ratings.

    `nodes` holds the negative gradient (`descent`) and the Hessian diagonal (`curvature`), `arcs`
    holds the negated off-diagonal Hessian entries, and `steepness` is the gradient norm.
    """

    nodes: DataFrame
    arcs: DataFrame
    loss: float
    steepness: float


def assign_shards(
    edges: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes with their shard counts, and the edges with a shard for each endpoint."""
    endpoints = edges.selectExpr(
        "explode(array(learner, topic)) AS node", "quizzes", "1L AS cells"
    )
    edges_per_task = edges.count() // get_shuffle_partitions(edges.sparkSession) + 1
    nodes = workspace.write(
        sum_by_key(endpoints, "node").withColumn(
            "shards", F.ceil(F.col("cells") / edges_per_task)
        )
    )
    # Safe to broadcast: each edge has two endpoints, so there are fewer than two skewed nodes per
    # shuffle partition.
    skewed_nodes = nodes.filter("shards > 1").select("node", "shards")
    for key, other_key in (("learner", "topic"), ("topic", "learner")):
        shard = F.expr(f"pmod(xxhash64({other_key}), coalesce(shards, 1))")
        edges = edges.join(F.broadcast(skewed_nodes.toDF(key, "shards")), key, "left")
        edges = edges.withColumn(f"{key}_shard", shard).drop("shards")
    return nodes, workspace.write(edges)


def _join_node_value(
    df: DataFrame, key: str, nodes: DataFrame, value_sql: str
) -> DataFrame:
    """Join a node value onto `df` by `key` and shard, replicating each node across its shards."""
    shard_sql = f"explode(sequence(0L, shards - 1)) AS {key}_shard"
    return df.join(
        nodes.selectExpr(f"node AS {key}", shard_sql, value_sql), [key, f"{key}_shard"]
    )


def _evaluate_loss(
    edges: DataFrame, ratings: DataFrame, workspace: Workspace
) -> _LossState:
    directed_arcs_sql = """inline(array(
        struct(learner AS node, topic AS other, topic_shard AS other_shard, surprise AS descent),
        struct(topic AS node, learner AS other, learner_shard AS other_shard, -surprise AS descent)
    ))"""
    log_loss_sql = (
        "quizzes * (greatest(edge, 0) + log1p(exp(-abs(edge)))) - correct * edge"
    )
    edges = _join_node_value(edges, "learner", ratings, "rating AS ability")
    arcs = workspace.write(
        _join_node_value(edges, "topic", ratings, "rating AS difficulty")
        .selectExpr(
            "*", "ability - difficulty AS edge", "0.5 + 0.5 * tanh(edge / 2) AS chance"
        )
        .selectExpr("*", "correct - quizzes * chance AS surprise")
        .selectExpr(
            directed_arcs_sql,
            "quizzes * chance * (1 - chance) AS curvature",
            f"{log_loss_sql} AS loss",
        )
    )
    # Each edge's loss is counted at both endpoints, so the penalty is doubled to match.
    penalty = ratings.selectExpr(
        "*", "-rating AS descent", "1D AS curvature", "rating * rating AS loss"
    )
    nodes, (loss, gradient_norm_sq) = workspace.write_and_measure(
        sum_by_key(union(penalty, arcs.drop("other", "other_shard")), "node"),
        "sum(loss) / 2",
        "sum(descent * descent)",
    )
    return _LossState(nodes, arcs, loss or 0, math.sqrt(gradient_norm_sq or 0))


def _newton_step(
    loss_state: _LossState, tolerance: float, workspace: Workspace
) -> DataFrame:
    """Solve for each node's Newton `step` until the residual (`descent`) norm is within `tolerance`.

    This conjugate gradient variant needs one pass per iteration (Chronopoulos and Gear, 1989).
    Shifting all ratings leaves the probabilities unchanged and the penalty is minimal at zero mean,
    so the steps preserve that mean.
    """
    state = loss_state.nodes.drop("loss").selectExpr(
        "*", "0D AS step", "0D AS way", "0D AS bent_way"
    )
    stale_checkpoints: list[DataFrame] = []
    prev_gamma, alpha = math.inf, 1.0
    while True:
        joined_arcs = _join_node_value(
            loss_state.arcs, "other", state, "descent / curvature AS trial"
        )
        off_diagonal_terms = joined_arcs.selectExpr(
            "node", "-curvature * trial AS bent"
        )
        state, (residual_norm_sq, gamma, delta, mean_shift) = (
            workspace.write_and_measure(
                sum_by_key(
                    union(state.selectExpr("*", "descent AS bent"), off_diagonal_terms),
                    "node",
                ),
                "sum(descent * descent)",
                "sum(descent * descent / curvature)",
                "sum(bent * descent / curvature) - pow(sum(descent / curvature), 2) / count(*)",
                "avg(descent / curvature)",
            )
        )
        workspace.drop(*stale_checkpoints)
        stale_checkpoints = [state]
        beta = gamma / prev_gamma
        prev_gamma = gamma
        alpha = gamma and gamma / (delta - beta * gamma / alpha)
        direction = F.expr("descent / curvature") - mean_shift + beta * F.col("way")
        hessian_product = F.col("bent") - mean_shift + beta * F.col("bent_way")
        state = state.withColumns(
            {
                "way": direction,
                "bent_way": hessian_product,
                "step": F.col("step") + alpha * direction,
                "descent": F.col("descent") - alpha * hessian_product,
            }
        ).drop("bent")
        if residual_norm_sq <= tolerance**2:
            return state


def _minimise_loss(
    edges: DataFrame, initial_ratings: DataFrame, workspace: Workspace
) -> DataFrame:
    current = _evaluate_loss(edges, initial_ratings, workspace)
    initial_gradient_norm = current.steepness
    while current.steepness > _TOLERANCE:
        # Far from the minimum, an inexact Newton step works as well as an exact one.
        step_tolerance = (
            min(0.3, current.steepness / initial_gradient_norm) * current.steepness
        )
        steps = _newton_step(current, max(step_tolerance, _TOLERANCE / 2), workspace)
        previous, step_size = current, 1.0
        while (
            current.loss >= previous.loss and current.steepness > previous.steepness / 2
        ):
            updated_rating = (F.col("rating") + step_size * F.col("step")).alias(
                "rating"
            )
            current = _evaluate_loss(
                edges, steps.select("node", "shards", updated_rating), workspace
            )
            step_size /= 2
        workspace.drop(previous.nodes, previous.arcs)
    return current.nodes


def fit_ratings(events: DataFrame) -> DataFrame:
    """Fit the model and return `strength`, exp(rating), for each learner and topic with a quiz."""
    with Workspace(events.sparkSession) as workspace:
        edges = workspace.write(
            select_quiz_results(events)
            .filter("topic IS NOT NULL")
            .drop("ts")
            .distinct()
            .groupBy(
                F.expr("'L' || user_id AS learner"), F.expr("'T' || topic AS topic")
            )
            .agg(
                F.expr("count(*) AS quizzes"), F.expr("count_if(is_correct) AS correct")
            )
        )
        nodes, edges = assign_shards(edges, workspace)
        ratings = _minimise_loss(
            edges, nodes.selectExpr("node", "shards", "0D AS rating"), workspace
        )
        return written(
            ratings.join(nodes, "node").selectExpr(
                "IF(startswith(node, 'L'), 'learner', 'topic') AS kind",
                "substring(node, 2) AS name",
                "quizzes",
                "exp(rating) AS strength",
            )
        )
