"""Route raw messages to tables by validation result and message type."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.operators import messages
from classpulse.operators.frames import union_with_label
from classpulse.session import cached, run_concurrently
from classpulse.sources.tables import Table, overwrite_and_read


def split_messages(messages_by_source: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Write validated messages partitioned by `verdict`, `source` and `reason`.

    Accepted and quarantined messages are written in a single pass, so every message is parsed
    once and lands in exactly one partition. Returns the written rows.
    """
    verdict_expr = "IF(reason IS NULL, 'accepted', 'quarantined') AS verdict"
    messages_df = union_with_label(messages_by_source, "source")
    table = Table(
        messages_df.sparkSession, path, partition_by=["verdict", "source", "reason"]
    )
    table.replace(
        messages_df.selectExpr("source", *schemas.REJECTED_MESSAGE, verdict_expr)
    )
    return table.read()


def route_results(results: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Parse raw results into one table per focus result type and return the tables by route."""
    parsed_df = messages.parse_focus_results(results)

    def write_route(route: str) -> DataFrame:
        result_type = messages.ROUTES[route]
        route_df = parsed_df.filter(F.col("type") == result_type)
        fields = schemas.RESULT_FIELDS_BY_TYPE[result_type]
        return overwrite_and_read(
            route_df.selectExpr("seq", "ts", *fields), f"{output_dir}/{route}"
        )

    with cached(parsed_df):
        parsed_df.count()
        writes = (partial(write_route, route) for route in messages.ROUTES)
        return dict(
            zip(messages.ROUTES, run_concurrently(parsed_df.sparkSession, *writes))
        )
