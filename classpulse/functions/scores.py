"""Scoring formulas and labels for focus and learning results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from classpulse.rules import FocusRules, LearningRules

STATUSES = ("HIGH_FOCUS", "MEDIUM_FOCUS", "LOW_FOCUS")

# Message template for each recommendation code; %s is a placeholder for the weak topic.
RECOMMENDATION_TEXTS = {
    "START": "Keep learning to unlock personalized recommendations!",
    "REVIEW": "We noticed you're struggling with %s. Consider reviewing beginner materials.",
    "ENGAGE": "Your engagement is low. Try a short, interactive quiz to get back on track!",
    "ADVANCE": "Great job! You are performing well. Try advanced challenges to earn more points!",
}
UNNAMED_TOPIC = "recent topics"


def overflow_safe_sum(column: str) -> Column:
    """Sum an integer column as a double, without overflow or dependence on row order.

    The high and low bits are summed separately, which keeps both sums exact at a fraction of
    the cost of a decimal sum.
    """
    low_bits = f"{column} % {2**20}"
    return F.expr(f"sum(CAST({column} - {low_bits} AS double)) + sum({low_bits})")


def percent_correct() -> Column:
    """Return correct / events as a whole percent, rounded half up. Integer math keeps ties exact."""
    return F.expr("(200 * correct + events) div (2 * events)")


def fraction_correct() -> Column:
    """Return correct / events, rounded half up to two decimal places."""
    return percent_correct() / 100.0


def round_half_up(value: Column) -> Column:
    """Round to the nearest integer, with ties toward positive infinity."""
    floored = F.floor(value)
    return F.try_add(floored, (value - floored >= 0.5).cast("bigint"))


def focus_score(rules: FocusRules) -> Column:
    """Compute the focus score from the events, correct and time_spent aggregates.

    The score is truncated, so reordering these floating-point operations can change the result.
    """
    engagement = f"least(1D, time_spent / events / {rules.full_engagement_time})"
    raw_score = f"correct / events * {rules.accuracy_weight} + {engagement} * {rules.engagement_weight}"
    return F.expr(
        f"CAST(greatest({rules.min_score}, least({rules.max_score}, {raw_score})) AS int)"
    )


def focus_status(rules: FocusRules) -> Column:
    """Classify focus_score as high, medium or low focus."""
    high, medium, low = STATUSES
    return F.expr(f"""CASE WHEN focus_score >= {rules.high_score} THEN '{high}'
                 WHEN focus_score >= {rules.medium_score} THEN '{medium}'
                 ELSE '{low}' END""")


def status_label() -> Column:
    """Format the status for display, e.g. HIGH FOCUS."""
    return F.translate("status", "_", " ")


def trend(current: str, previous: str) -> Column:
    """Return a metric's trend direction, or STABLE if there is no previous value."""
    return F.expr(f"""CASE WHEN {current} > {previous} THEN 'IMPROVING'
                 WHEN {current} < {previous} THEN 'DECLINING'
                 ELSE 'STABLE' END""")


def section_alert_reasons(rules: FocusRules) -> Column:
    """Return an array of alert reasons from a section's focus_index and trend; empty if none apply."""
    return F.expr(
        f"""concat(IF(focus_index < {rules.concern_index}D, array('Low Focus Index'), array()),
                   IF(trend = 'DECLINING', array('Performance Declining'), array()))"""
    )


def needs_alert(rules: FocusRules) -> Column:
    """Check whether a section's focus is low or declining."""
    return F.expr(f"focus_index < {rules.alert_index}D OR trend = 'DECLINING'")


def alert_severity(rules: FocusRules) -> Column:
    """Return the severity of a section alert: CRITICAL or WARNING."""
    return F.expr(f"IF(focus_index < {rules.critical_index}D, 'CRITICAL', 'WARNING')")


def alert_message() -> Column:
    """Build the mentor alert message. The floating-point percentage is truncated, so 0.29 shows as 28%."""
    return F.expr(
        """concat('Section ', section_id, ' focus index is ', CAST(focus_index * 100 AS int),
                  '% with ', trend, ' trend.')"""
    )


def quiz_accuracy() -> Column:
    """Return correct / quizzes as a percentage, or 0 if there are no quizzes."""
    return F.expr("coalesce(try_divide(correct, quizzes) * 100, 0D)")


def engagement_score(rules: LearningRules) -> Column:
    """Compute the engagement score from the event count and full minutes of time_spent."""
    return F.expr(
        f"events * {rules.points_per_event} + time_spent div {rules.seconds_per_point}"
    )


def weak_topic(rules: LearningRules) -> Column:
    """Return the latest topic if quiz accuracy is below the review threshold, else an empty string."""
    needs_review = f"correct * 100 < quizzes * {rules.review_accuracy}"
    return F.expr(f"IF({needs_review}, coalesce(last_named.topic, ''), '')")


def recommendation_code(rules: LearningRules) -> Column:
    """Map accuracy and engagement_score to a recommendation code. Nulls never fall below a threshold."""
    return F.expr(f"""CASE WHEN accuracy < {rules.review_accuracy} THEN 'REVIEW'
                 WHEN engagement_score < {rules.engage_score} THEN 'ENGAGE'
                 ELSE 'ADVANCE' END""")


def recommendation_text() -> Column:
    """Render the message for `code`, substituting weak_topic into the REVIEW template."""
    templates = F.create_map(
        *(F.lit(part) for pair in RECOMMENDATION_TEXTS.items() for part in pair)
    )
    topic = F.expr(f"coalesce(nullif(weak_topic, ''), '{UNNAMED_TOPIC}')")
    return F.replace(templates[F.col("code")], F.lit("%s"), topic)
