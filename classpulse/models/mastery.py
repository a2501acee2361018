"""Bayesian knowledge tracing (Corbett and Anderson, 1995), with forgetting.

Each quiz multiplies the (mastered, not mastered) state vector by a 2x2 matrix. Matrix
multiplication is associative, so a history of any length is aggregated by block, then by slice,
then by key. No single row or task has to hold all quizzes of a highly active learner.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse.operators.learning import select_quiz_results
from classpulse.operators.sequences import SkewAwareWindow

_QUIZZES_PER_BLOCK = 4096

# Ordered product of a group's matrices. Rescaling at each step prevents underflow.
_MATRIX_PRODUCT_SQL = """aggregate(
    sort_array(collect_list(struct(first_quiz, step))).step,
    struct(1D AS a, 0D AS b, 0D AS c, 1D AS d),
    (m, s) -> struct((s.a * m.a + s.b * m.c) / (m.a + m.d) AS a,
                     (s.a * m.b + s.b * m.d) / (m.a + m.d) AS b,
                     (s.c * m.a + s.d * m.c) / (m.a + m.d) AS c,
                     (s.c * m.b + s.d * m.d) / (m.a + m.d) AS d))"""


@dataclass(frozen=True)
class KnowledgeTracingModel:
    """Probabilities of initial mastery, slipping, guessing, and learning or forgetting per quiz."""

    start: float = 0.3
    slip: float = 0.1
    guess: float = 0.2
    learn: float = 0.1
    forget: float = 0.02

    def step(self, is_correct: bool) -> str:
        """Return SQL for an answer's update matrix: likelihood, then the learn/forget transition."""
        mastered_likelihood = 1 - self.slip if is_correct else self.slip
        unmastered_likelihood = self.guess if is_correct else 1 - self.guess
        return f"""struct({mastered_likelihood * (1 - self.forget)}D AS a, {unmastered_likelihood * self.learn}D AS b,
                          {mastered_likelihood * self.forget}D AS c, {unmastered_likelihood * (1 - self.learn)}D AS d)"""


def topic_mastery(
    events: DataFrame, model: KnowledgeTracingModel = KnowledgeTracingModel()
) -> DataFrame:
    """Estimate the mastery probability for each learner and topic after their latest quiz on it."""
    keys = ["user_id", "topic"]
    attempts = select_quiz_results(events).filter("topic IS NOT NULL")
    histories = SkewAwareWindow(attempts, keys, ["ts", "seq"], merge_copies=True)
    window = histories.window
    numbered_attempts = histories.rows.withColumns(
        {"place": F.row_number().over(window), "last_seq": F.lag("seq").over(window)}
    )
    matrices = numbered_attempts.filter("seq IS DISTINCT FROM last_seq").selectExpr(
        *histories.slices,
        f"place div {_QUIZZES_PER_BLOCK} AS block",
        "struct(ts, seq) AS first_quiz",
        "ts AS last_quiz_at",
        "1L AS quizzes",
        f"IF(is_correct, {model.step(True)}, {model.step(False)}) AS step",
    )
    group_cols = [*histories.slices, "block"]
    for depth in range(len(group_cols), len(keys) - 1, -1):
        matrices = matrices.groupBy(*group_cols[:depth]).agg(
            F.expr("min(first_quiz) AS first_quiz"),
            F.expr("max(last_quiz_at) AS last_quiz_at"),
            F.expr("sum(quizzes) AS quizzes"),
            F.expr(f"{_MATRIX_PRODUCT_SQL} AS step"),
        )
    mastered_sql = f"step.a * {model.start}D + step.b * {1 - model.start}D"
    unmastered_sql = f"step.c * {model.start}D + step.d * {1 - model.start}D"
    return matrices.selectExpr(
        *keys,
        "quizzes",
        "last_quiz_at",
        f"({mastered_sql}) / ({mastered_sql} + {unmastered_sql}) AS mastery",
    )
