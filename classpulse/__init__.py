"""Batch and streaming student-engagement analytics on Spark."""

from classpulse.rules import FocusRules, LearningRules
from classpulse.session import build_session

__all__ = ["FocusRules", "LearningRules", "build_session"]
