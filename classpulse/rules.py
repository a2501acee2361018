"""Window durations, weights and thresholds for scores, flags and recommendations."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FocusRules:
    """Parameters for deriving focus scores, risk flags and mentor alerts from answers."""

    window_seconds: int = 10

    # The focus score is a weighted sum of accuracy and engagement.
    # Engagement saturates when the mean answer time reaches `full_engagement_time`.
    accuracy_weight: int = 70
    engagement_weight: int = 30
    full_engagement_time: int = 120
    min_score: int = 20
    max_score: int = 100
    high_score: int = 70
    medium_score: int = 40

    # A student is at risk after `risk_streak` consecutive windows below `low_accuracy`.
    high_accuracy: float = 0.7
    low_accuracy: float = 0.4
    risk_streak: int = 2

    # Focus index thresholds below which a section raises a concern, an alert or a critical alert.
    concern_index: float = 0.5
    alert_index: float = 0.4
    critical_index: float = 0.3


@dataclass(frozen=True)
class LearningRules:
    """Parameters for deriving summaries, alerts and recommendations from learning activity."""

    summary_seconds: int = 300
    points_per_event: int = 10
    seconds_per_point: int = 60

    # A non-empty sliding window with fewer than `min_events` events raises an alert.
    alert_seconds: int = 120
    alert_slide_seconds: int = 30
    min_events: int = 2

    # Recommend review below `review_accuracy` (percent) and more engagement below `engage_score`.
    review_accuracy: int = 50
    engage_score: int = 30


FOCUS_RULES = FocusRules()
LEARNING_RULES = LearningRules()
