"""Materialized views maintained incrementally by streaming jobs.

No view needs a watermark: merging a batch into the stored rows is order-independent, so late rows
are always included. Every view has `job` to maintain it and `read` to query it, even while the
job is running.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classpulse import schemas
from classpulse.functions import ids, scores
from classpulse.functions.times import interval_seconds
from classpulse.operators import dashboard, focus, learning
from classpulse.operators.frames import (
    last_per_key,
    get_max_timestamp,
    top_n_per_key,
    union,
)
from classpulse.operators.insights import (
    RISK_LOOKBACK_SECONDS,
    STORED_ORDER,
    select_kpi_inputs,
    filter_by_type,
)
from classpulse.operators.messages import conform_insights
from classpulse.rules import FOCUS_RULES, LEARNING_RULES, FocusRules, LearningRules
from classpulse.session import cached, run_concurrently
from classpulse.sources.tables import Batch, KeyedTable, Table
from classpulse.streaming.job import Source, StreamJob, StreamSettings

_WINDOW_TYPE = "struct<start:timestamp,end:timestamp>"


class View(ABC):
    """Base class for persisted views that are updated one micro-batch at a time."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def job(self, source: Source, settings: StreamSettings) -> StreamJob:
        """Build the streaming job that maintains the view from `source`."""
        job = StreamJob(self.spark, settings)
        job.each_batch("view", job.read(source), self.update, cache=False)
        return job

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view's current rows."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        """Merge a micro-batch into the view idempotently: replaying a batch has no effect."""


class LiveViews(View):
    """Latest result per student, section and department, plus recent alerts, from raw results."""

    def __init__(self, spark: SparkSession, path: str, feed_length: int = 10):
        super().__init__(spark)
        self.feed_length = feed_length
        self.alerts = Table(spark, f"{path}/alerts", schemas.INSIGHT)
        make_latest_table = partial(
            KeyedTable, spark, columns=schemas.INSIGHT, newest_by=STORED_ORDER
        )
        students = make_latest_table(
            f"{path}/students", keys=["user_id"], locality=ids.section_clustering_key()
        )
        self.latest = {
            schemas.STUDENT: students,
            schemas.SECTION: make_latest_table(f"{path}/sections", keys=["section_id"]),
            schemas.DEPARTMENT: make_latest_table(
                f"{path}/departments", keys=["department"]
            ),
        }

    def read(self) -> DataFrame:
        """Return the insights from all four views, each tagged with its `entity_id`."""
        views = {view.keys[0]: view for view in self.latest.values()} | {
            "section": self.alerts
        }
        view_dfs = (
            view.read().withColumn("entity_id", F.col(key))
            for key, view in views.items()
        )
        return union(*view_dfs)

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(conform_insights(batch_df)) as insights:
            if insights.count():
                self.merge(insights, batch)

    def merge(self, insights: DataFrame, batch: Batch) -> None:
        """Like `update`, for results that are already parsed and cached."""

        def update_latest(result_type: str) -> None:
            view = self.latest[result_type]
            results = filter_by_type(insights, result_type, *view.keys)
            view.upsert(last_per_key(results, view.keys, STORED_ORDER), batch)

        def update_feed() -> None:
            feed = dashboard.recent_alerts(
                union(self.alerts.read(), insights), self.feed_length
            )
            self.alerts.replace(feed, batch)

        updates = (partial(update_latest, result_type) for result_type in self.latest)
        run_concurrently(self.spark, update_feed, *updates)


class LiveKpis(View):
    """KPIs derived from insights, maintained as running totals instead of being recomputed."""

    _TOTALS = {
        "as_of": "timestamp",
        "rows_seen": "bigint",
        "total_active": "bigint",
        "index_sum": "double",
        "index_count": "bigint",
        "at_risk_count": "bigint",
    }

    def __init__(
        self, spark: SparkSession, path: str, lookback: int = RISK_LOOKBACK_SECONDS
    ):
        super().__init__(spark)
        self.lookback = lookback
        self._totals = Table(spark, f"{path}/totals", self._TOTALS)
        self._students = KeyedTable(
            spark, f"{path}/students", {"student": "string"}, ["student"]
        )
        risk_schema = {"created_at": "timestamp", "at_risk_count": "bigint"}
        self._recent_risk = Table(spark, f"{path}/recent_risk", risk_schema)

    def read(self) -> DataFrame:
        """Return the KPIs as a single row, even if no insights have arrived yet."""
        return self._added_up(self._totals.read()).selectExpr(
            "as_of",
            "rows_seen",
            "total_active",
            "coalesce(try_divide(index_sum, index_count), 0D) AS global_focus_index",
            "at_risk_count",
        )

    def _added_up(self, partial_totals: DataFrame) -> DataFrame:
        sum_exprs = (
            f"coalesce(sum({name}), 0) AS {name}"
            for name in self._TOTALS
            if name != "as_of"
        )
        return partial_totals.selectExpr("max(as_of) AS as_of", *sum_exprs)

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        batch_totals = (
            select_kpi_inputs(batch_df)
            .groupBy(
                "student", F.expr("IF(is_at_risk, created_at, NULL) AS at_risk_at")
            )
            .agg(
                F.expr("max(created_at) AS as_of"),
                F.expr("count(*) AS rows_seen"),
                F.expr("sum(department_index) AS index_sum"),
                F.expr("count(department_index) AS index_count"),
            )
        )
        with cached(batch_totals):
            self._add(batch_totals, batch)

    def _add(self, batch_totals: DataFrame, batch: Batch) -> None:
        combined = union(self._totals.read().drop("at_risk_count"), batch_totals)
        recent_risk = (
            batch_totals.filter("at_risk_at IS NOT NULL")
            .selectExpr("at_risk_at AS created_at", "rows_seen AS at_risk_count")
            .unionByName(self._recent_risk.read())
            .filter(
                F.col("created_at") + interval_seconds(self.lookback)
                >= get_max_timestamp(combined, "as_of")
            )
            .groupBy("created_at")
            .agg(F.expr("sum(at_risk_count) AS at_risk_count"))
        )
        students = (
            batch_totals.filter("student IS NOT NULL").select("student").distinct()
        )
        new_students = students.join(self._students.lookup(students), "student", "anti")
        with cached(new_students):
            partial_totals = union(
                combined, recent_risk, new_students.selectExpr("1L AS total_active")
            )
            # Write totals first: a replay must compute them from the other tables' previous state.
            self._totals.replace(self._added_up(partial_totals), batch)
            self._recent_risk.replace(recent_risk, batch)
            self._students.upsert(new_students, batch)


class LiveFrontPage(View):
    """Dashboard front page, built from live views and KPIs over raw results."""

    def __init__(self, spark: SparkSession, path: str, departments: DataFrame):
        super().__init__(spark)
        self.views = LiveViews(spark, f"{path}/views")
        self.kpis = LiveKpis(spark, f"{path}/kpis")
        self._departments = departments
        self._page = Table(spark, f"{path}/page")

    def _build(self) -> DataFrame:
        return dashboard.front_page(
            self.kpis.read(), self.views.read(), self._departments
        )

    def read(self) -> DataFrame:
        """Return the published page, or a blank page if no results have arrived yet."""
        return self._page.read() if self._page.exists() else self._build()

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        with cached(conform_insights(batch_df)) as insights:
            if insights.count() and not self._page.includes(batch):
                run_concurrently(
                    self.spark,
                    partial(self.views.merge, insights, batch),
                    partial(self.kpis.update, insights, batch),
                )
                self._page.replace(self._build(), batch)


def _upsert_latest_window(
    table: KeyedTable,
    totals: DataFrame,
    aggregate: Callable[..., DataFrame],
    batch: Batch,
) -> None:
    """Upsert each user's latest window totals, merging the same window or replacing an older one."""
    updates = last_per_key(totals, table.keys, ["window.start"])
    if table.exists():
        merged = aggregate(union(updates, table.lookup(totals)), *table.keys, "window")
        updates = last_per_key(merged, table.keys, ["window.start"])
    table.upsert(updates, batch)


class DepartmentLeaders(View):
    """Top students per department by the score in their latest window, from typed answers.

    Every student's latest window is stored, because anyone can move up when a leader's score
    drops. Each batch reads and ranks only the departments that appear in it.
    """

    _TALLY = {
        "department": "string",
        "user_id": "string",
        "window": _WINDOW_TYPE,
        "events": "bigint",
        "correct": "bigint",
        "time_spent": "double",
    }
    _LEADER = {
        "department": "string",
        "rank": "int",
        "user_id": "string",
        "focus_score": "int",
        "window_end": "timestamp",
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        count: int = 5,
        rules: FocusRules = FOCUS_RULES,
    ):
        super().__init__(spark)
        self.count = count
        self.rules = rules
        keys = ["department", "user_id"]
        self._students = KeyedTable(spark, f"{path}/students", self._TALLY, keys)
        self._leaders = Table(spark, f"{path}/leaders", self._LEADER)

    def read(self) -> DataFrame:
        """Return each department's top students with their rank."""
        return self._leaders.read()

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        totals = focus.add_up(
            focus.to_windowed_answer_counts(batch_df, self.rules), "user_id", "window"
        )
        with cached(
            totals.withColumn("department", ids.student_department())
        ) as totals:
            _upsert_latest_window(self._students, totals, focus.add_up, batch)
            affected_departments = totals.select("department").distinct()
            students = focus.score_students(
                self._students.lookup(affected_departments), self.rules
            )
            students = students.withColumn("department", ids.student_department())
            leaders = top_n_per_key(
                students, ["department"], dashboard.student_rank_order(), self.count
            )
            unchanged_leaders = self._leaders.read().join(
                affected_departments, "department", "anti"
            )
            self._leaders.replace(union(unchanged_leaders, leaders), batch)


class LiveRecommendations(View):
    """Recommendation per learner based on their latest summary window, from typed activity."""

    _TALLY = {
        "user_id": "string",
        "window": _WINDOW_TYPE,
        **dict.fromkeys(learning.COUNT_COLUMNS, "bigint"),
        "last_named": "struct<ts:timestamp,seq:bigint,topic:string>",
    }

    def __init__(
        self, spark: SparkSession, path: str, rules: LearningRules = LEARNING_RULES
    ):
        super().__init__(spark)
        self.rules = rules
        self._learners = KeyedTable(spark, path, self._TALLY, ["user_id"])

    def read(self) -> DataFrame:
        """Return each learner's recommendation `code` and its underlying metrics."""
        output_columns = (
            "quizzes",
            "correct",
            "engagement_score",
            "weak_topic",
            "code",
        )
        return (
            learning.with_summary_metrics(self._learners.read(), self.rules)
            .withColumn("code", scores.recommendation_code(self.rules))
            .selectExpr("user_id", "window.end AS window_end", *output_columns)
        )

    def update(self, batch_df: DataFrame, batch: Batch) -> None:
        totals = learning.aggregate_learner_windows(batch_df, self.rules)
        _upsert_latest_window(self._learners, totals, learning.add_up, batch)
