"""Build and parse IDs that encode the college hierarchy: student AERO_2_A_7 is in section AERO-2-A."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def section_id() -> Column:
    """Build the section ID from the department, year and section columns."""
    return F.expr("concat_ws('-', department, CAST(year AS string), section)")


def student_department() -> Column:
    """Return the part of user_id before the first underscore, or the full ID if it has none."""
    return F.expr("substring_index(user_id, '_', 1)")


def student_prefix() -> Column:
    """Return the part of user_id before the last underscore, or null if it has none."""
    suffix_length = "length(substring_index(user_id, '_', -1))"
    return F.expr(
        f"IF(contains(user_id, '_'), left(user_id, length(user_id) - {suffix_length} - 1), NULL)"
    )


def section_clustering_key() -> Column:
    """Return a clustering key that co-locates students from the same section in storage."""
    return F.coalesce(student_prefix(), F.col("user_id"))


def student_section() -> Column:
    """Return the section ID encoded in user_id, or null if user_id has no underscore."""
    return F.translate(student_prefix(), "_", "-")


def section_prefix(section: Column | str) -> Column:
    """Convert a section ID to the prefix of its student IDs."""
    return F.translate(section, "-", "_")
