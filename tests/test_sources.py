"""Tests for tables, snapshots, topics and the shared directory."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from classpulse.functions.ids import section_clustering_key
from classpulse.session import (
    Workspace,
    default_settings,
    new_scratch_path,
    get_shared_dir,
    written,
)
from classpulse.sources.files import AtomicFolder
from classpulse.sources.tables import (
    Batch,
    AutoCompactingTable,
    KeyedTable,
    SnapshotStore,
    Table,
)
from classpulse.sources.topics import (
    FolderTopic,
    JsonLinesTopic,
    KafkaTopic,
    from_kafka_records,
    topic_at,
)
from tests.rows import make_dataframe, texts_to_messages, collect_sorted_tuples


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    for batch in (Batch("a", 0), Batch("a", 1), Batch("a", 1), Batch("b", 0)):
        Table(spark, str(tmp_path)).append(spark.range(1), batch)
    assert Table(spark, str(tmp_path)).read().count() == 3


def test_replace_accepts_rows_derived_from_same_table(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(4))
    original_df = table.read()
    table.replace(
        original_df.filter("id < 2").selectExpr("id - 10 AS id"), where="id < 2"
    )
    assert collect_sorted_tuples(table.read()) == [(-10,), (-9,), (2,), (3,)]
    table.compact()
    assert collect_sorted_tuples(table.read()) == [(-10,), (-9,), (2,), (3,)]
    assert collect_sorted_tuples(original_df) == [(0,), (1,), (2,), (3,)]


def test_compaction_does_not_overwrite_concurrent_writes(spark, tmp_path):
    class ConcurrentlyWrittenTable(Table):
        def _save(self, df, folder):
            super()._save(df, folder)
            concurrent_write(spark.range(10, 11))

    table = Table(spark, str(tmp_path))
    table.append(spark.range(2))
    concurrent_write = table.append
    ConcurrentlyWrittenTable(spark, str(tmp_path)).compact()
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (10,)]

    concurrent_write = table.replace
    with pytest.raises(RuntimeError, match="Another job"):
        ConcurrentlyWrittenTable(spark, str(tmp_path)).compact()
    assert collect_sorted_tuples(table.read()) == [(10,)]


def test_auto_compaction_merges_only_similarly_sized_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(AutoCompactingTable, "max_writes", 3)
    files_by_batch = {}
    for batch_id in [*range(9), 8, *range(9, 14)]:
        table = AutoCompactingTable(spark, str(tmp_path))
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            Batch("stream", batch_id),
        )
        files_by_batch[batch_id] = set(table.read().inputFiles())
    folder_counts = [
        len({path.split("/")[-2] for path in paths})
        for paths in files_by_batch.values()
    ]
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3, 4]
    assert files_by_batch[8] <= files_by_batch[13]
    assert collect_sorted_tuples(Table(spark, str(tmp_path)).read()) == [
        (batch_id,) for batch_id in range(14)
    ]


def test_auto_compaction_tolerates_concurrent_compaction(spark, tmp_path):
    class ConcurrentlyCompactedTable(AutoCompactingTable):
        max_writes = 2

        def _rows(self, version, parts):
            table.compact()
            return super()._rows(version, parts)

    table = Table(spark, str(tmp_path))
    for row_id in range(2):
        ConcurrentlyCompactedTable(spark, str(tmp_path)).append(
            spark.range(row_id, row_id + 1)
        )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_reading_missing_table_raises_unless_schema_is_given(spark, tmp_path):
    assert Table(spark, str(tmp_path), {"id": "int"}).read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_upsert_keeps_latest_row_across_compactions(spark, tmp_path):
    schema = {"key": "string", "version": "int"}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], ["version"], max_writes=2)
    for key, version in [("'a'", 2), ("NULL", 1), ("'a'", 1), ("NULL", 3), ("'a'", 0)]:
        table.upsert(spark.sql(f"SELECT {key} AS key, {version} AS version"))
    assert collect_sorted_tuples(table.read()) == [(None, 3), ("a", 2)]
    assert collect_sorted_tuples(table.lookup(spark.sql("SELECT NULL AS key"))) == [
        (None, 3)
    ]


def test_writer_deletes_only_its_own_unreferenced_folders(spark, tmp_path):
    Table(spark, str(tmp_path)).append(spark.range(1))
    table = Table(spark, str(tmp_path))
    table.keep_seconds = 0
    for _ in range(3):
        table.replace(spark.range(2))
    versions = sorted(int(path.name[9:19]) for path in tmp_path.glob("write_id=*"))
    assert (
        versions
        == sorted(int(path.stem) for path in tmp_path.glob("*/*.json"))
        == [1, 3, 4]
    )
    assert table.read().count() == 2


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = AtomicFolder(spark, str(tmp_path))
    folder.write_text("note", "first é")
    with pytest.raises(FileExistsError):
        folder.write_text("note", "second")
    assert folder.read_text("note") == "first é"


def test_failed_publish_preserves_previous_snapshot(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    snapshots.publish({"one": spark.range(1), "two": spark.range(1)})
    with pytest.raises(PySparkException):
        snapshots.publish(
            {"one": spark.range(5), "two": spark.range(1).selectExpr("1 / id AS id")}
        )
    assert snapshots.read("one").count() == 1


@pytest.mark.parametrize("kind", [FolderTopic, JsonLinesTopic])
def test_publish_is_idempotent_per_delivery_id(spark, tmp_path, kind):
    topic = kind(str(tmp_path / "topic"))
    assert topic.read(spark).count() == 0
    message_df = make_dataframe(
        spark, "result_messages", texts_to_messages(['{"a":\r\n"é\\n"}'])
    )
    for delivery_id in ("first", "first", "second"):
        topic.publish(message_df, delivery_id)
    assert (
        collect_sorted_tuples(topic.read(spark), "get_json_object(value, '$.a') AS a")
        == [("é\n",)] * 2
    )


def test_topic_at_parses_uris():
    # The broker addresses are made up for the test.
    kafka_topic = topic_at(
        "kafka://one.example:9092,two.example:9092/answers", batch_limit=500
    )
    assert kafka_topic.stream_options() == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "answers",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    earliest_offset_topic = KafkaTopic(
        "one.example:9092", "answers", options={"startingOffsets": "earliest"}
    )
    assert earliest_offset_topic.stream_options()["startingOffsets"] == "earliest"
    assert topic_at("hdfs:///results.jsonl/") == JsonLinesTopic(
        "hdfs:///results.jsonl/"
    )
    assert topic_at("/data/results") == FolderTopic("/data/results")


def test_kafka_records_convert_to_messages_with_unique_seq(spark):
    records_df = spark.range(4).selectExpr(
        "int(id % 2) AS partition",
        "id div 2 AS offset",
        "timestamp_seconds(id) AS timestamp",
        "encode('é', 'UTF-8') AS value",
    )
    rows = collect_sorted_tuples(from_kafka_records(records_df), "ts", "seq", "value")
    assert [seq for _, seq, _ in rows] == sorted({seq for _, seq, _ in rows})
    assert {value for *_, value in rows} == {"é"}


def test_shared_dir_must_be_configured_on_cluster():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session({}))
    configured_session = make_fake_session(
        {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    assert new_scratch_path(configured_session, "job").startswith(
        "hdfs://cluster/shared/classpulse/job-"
    )


def test_materialization_bounds_size_estimates_across_joins(spark, capsys):
    df = spark.range(10)
    for _ in range(4):
        df = written(df.join(df, "id"))
    df.explain("cost")
    assert re.search(r"sizeInBytes=[\d.]+ (B|KiB)", capsys.readouterr().out)
    assert df.count() == 10


def test_default_settings_apply_temporarily_to_unset_keys_only(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "999", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "5",
        )
    assert spark.conf.get(unset_key, None) is None


def test_workspace_deletes_files_on_exit(spark):
    with Workspace(spark) as workspace:
        folder = AtomicFolder(
            spark, workspace.write(spark.range(3)).inputFiles()[0].rsplit("/", 2)[0]
        )
        assert folder.exists()
    assert not folder.exists()


def test_single_section_batch_reads_and_rewrites_only_its_bucket(spark, tmp_path):
    path = str(tmp_path)
    schema = {"user_id": "string", "streak": "int"}
    table = KeyedTable(
        spark,
        path,
        schema,
        ["user_id"],
        max_writes=2,
        locality=section_clustering_key(),
    )
    students_df = spark.range(1_000_000).selectExpr(
        "concat('IT_1_', id div 50, '_', id) AS user_id"
    )
    table.upsert(students_df)
    section_df = students_df.filter("user_id LIKE 'IT!_1!_7!_%' ESCAPE '!'")
    original_df = table.read()
    assert len(original_df.inputFiles()) >= len(table.parts()) > 1
    scanned_files = set(table.lookup(section_df).inputFiles())
    assert len({path.split("/")[-2] for path in scanned_files}) == 1
    for streak in (1, 2):
        table.upsert(section_df.selectExpr("user_id", f"{streak} AS streak"))
    assert (
        set(original_df.inputFiles()) - set(table.read().inputFiles()) == scanned_files
    )
    assert collect_sorted_tuples(table.read().groupBy("streak").count()) == [
        (None, 999_950),
        (2, 50),
    ]


def test_json_lines_topic_preserves_order_and_timestamps(spark, tmp_path):
    topic = JsonLinesTopic(str(tmp_path / "topic"))
    messages = texts_to_messages(
        ["{}", "{ }", '{"a":1}', '{"a":1}', '{"_seq":9,"_ts":9}', '{"cut']
    )
    topic.publish(make_dataframe(spark, "result_messages", messages))
    assert collect_sorted_tuples(topic.read(spark)) == [
        (m["seq"], m["seq"], m["value"]) for m in messages
    ]


def test_external_producer_lines_get_unique_seq_in_file_order(spark, tmp_path):
    lines = ['{"correct":true}'] * 9 + ["ping", '{"correct":false}']
    (tmp_path / "sent.jsonl").write_text("\r\n".join(lines) + "\n")
    rows = collect_sorted_tuples(
        JsonLinesTopic(str(tmp_path)).read(spark), "seq", "value"
    )
    assert [value for _, value in rows] == lines and len(dict(rows)) == len(lines)
