"""The speed layer over a folder topic: exactly-once totals across batches and restarts."""

import uuid

from pyspark.sql import types as T

from squadstats.operators import events, merge
from squadstats.plans import jobs
from squadstats.plans.published import PublishedView
from squadstats.schemas import MESSAGE_SCHEMA
from squadstats.streaming import topic
from squadstats.streaming.speed_layer import SpeedLayer


def _message(i, club, year, flag=True):
    return (
        i, None,
        '{"team_year":"%s!%d","european":%s,"potential":"%d","overall":"60","pace":"50","defending":"50",'
        '"shooting":"50","passing":"50","dribbling":"50","physical":"50","wages":"%d","country":"9"}'
        % (club, year, "true" if flag else "false", 40 + i % 7, i % 5),
    )


def _publish(spark, path, batch):
    topic.append_to_folder_topic(spark.createDataFrame(batch, MESSAGE_SCHEMA).coalesce(1), path)


def _expected(spark, batches):
    msgs = spark.createDataFrame([m for b in batches for m in b], MESSAGE_SCHEMA)
    return sorted(tuple(r) for r in events.stream_totals(events.event_deltas(events.valid_events(events.decode_messages(msgs)))).collect())


# Invented topic contents: a hot club, a club containing '!', and one broken message.
BATCHES = [
    [_message(i, "Hot FC", 2010 + i % 3) for i in range(0, 40)],
    [_message(i, "Go!Ahead", 2012, flag=i % 2 == 0) for i in range(40, 50)] + [(50, None, '{"team_year":')],
    [_message(i, "Hot FC", 2021) for i in range(51, 60)],
]


def test_batches_and_restart_count_each_message_once(spark, tmp_path):
    topic_path = str(tmp_path / "topic")
    for b in BATCHES[:2]:
        _publish(spark, topic_path, b)
    layer = SpeedLayer(spark, str(tmp_path / "state"))
    layer.run_available(layer.folder_source(topic_path, max_files_per_trigger=1), status_lines=0)
    assert sorted(tuple(r) for r in layer.totals().collect()) == _expected(spark, BATCHES[:2])
    # Restart on the same checkpoint after more messages arrive: only the new file is read.
    _publish(spark, topic_path, BATCHES[2])
    layer.run_available(layer.folder_source(topic_path, max_files_per_trigger=1), status_lines=0)
    assert sorted(tuple(r) for r in layer.totals().collect()) == _expected(spark, BATCHES)
    # Restarting with nothing new changes nothing.
    layer.run_available(layer.folder_source(topic_path), status_lines=0)
    assert sorted(tuple(r) for r in layer.totals().collect()) == _expected(spark, BATCHES)
    assert [tuple(r) for r in layer.rejects().select("msg_offset", "reason").collect()] == [(50, "json")]
    # Only messages after a refresh point.
    after = sorted(tuple(r) for r in layer.totals(after_offset=45).collect())
    msgs = [m for b in BATCHES for m in b if m[0] > 45]
    assert after == _expected(spark, [msgs])


def test_equal_offsets_in_two_partitions(spark, small, tmp_path):
    """Offsets are unique only within a partition, so a refresh cuts each partition by its own."""
    schema = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("topic_partition", T.IntegerType())])
    batches = [  # invented messages; the third partition begins late
        [(*_message(i, "Hot FC", 2010 + p), p) for p in (0, 1) for i in range(5)],
        [(*_message(i, "Hot FC", 2010 + p), p) for p in (0, 1) for i in range(5, 8)] + [(*_message(0, "New FC", 2012), 2)],
    ]
    layer = SpeedLayer(spark, str(tmp_path / "state"))
    for batch_id, batch in enumerate(batches):
        layer._apply_batch(spark.createDataFrame(batch, schema), batch_id, False)
    counted = {0: 6, 1: 2}
    later = [m[:3] for b in batches for m in b if m[0] > counted.get(m[3], -1)]
    assert sorted(tuple(r) for r in layer.totals(after_offset=counted).collect()) == _expected(spark, [later])

    def rows(df):
        return sorted(map(repr, df.collect()))

    serving, increments = jobs._serving(spark, small), layer.increments()
    everything = rows(merge.merge_totals(serving, increments))
    view = PublishedView(spark, str(tmp_path / "view"))
    view.publish(serving, None)
    for through in (counted, {1: 4}, {0: 5, 2: 0}, {0: 7, 1: 7}):
        view.absorb(increments, through)
        assert rows(view.serve(increments)) == everything
    assert [view.applied_offset(p) for p in range(4)] == [7, 7, 0, None]
    assert rows(view.rows()) == everything


def test_rerun_batch_is_applied_once(spark, tmp_path):
    layer = SpeedLayer(spark, str(tmp_path / "state"))
    batch = spark.createDataFrame(BATCHES[0], MESSAGE_SCHEMA)
    layer._apply_batch(batch, 0, 0)
    layer._apply_batch(batch, 0, 0)  # Spark re-running the same batch id after a failure
    assert sorted(tuple(r) for r in layer.totals().collect()) == _expected(spark, BATCHES[:1])


def test_uncommitted_increments_are_hidden(spark, tmp_path):
    layer = SpeedLayer(spark, str(tmp_path / "state"))
    batch = spark.createDataFrame(BATCHES[0], MESSAGE_SCHEMA)
    # Increments written without a commit marker, as when a batch dies mid-way.
    events.event_deltas(events.valid_events(events.decode_messages(batch))).write.parquet(f"{layer.increments_path}/batch=0")
    assert layer.increments().count() == 0
    layer._apply_batch(spark.createDataFrame(BATCHES[2], MESSAGE_SCHEMA), 1, 0)
    assert layer.increments().count() == len(BATCHES[2])


def test_replay_into_fresh_state_matches(spark, tmp_path):
    topic_path = str(tmp_path / "topic")
    for b in BATCHES:
        _publish(spark, topic_path, b)
    totals = []
    for _ in range(2):
        layer = SpeedLayer(spark, str(tmp_path / f"replay-{uuid.uuid4().hex}"))
        layer.run_available(layer.folder_source(topic_path), status_lines=0)
        totals.append(sorted(tuple(r) for r in layer.totals().collect()))
    assert totals[0] == totals[1] == _expected(spark, BATCHES)


def test_from_latest_skips_the_backlog(spark, tmp_path):
    topic_path = str(tmp_path / "topic")
    _publish(spark, topic_path, BATCHES[0])
    layer = SpeedLayer(spark, str(tmp_path / "state"))
    source = layer.folder_source(topic_path, from_latest=True)
    _publish(spark, topic_path, BATCHES[2])
    layer.run_available(source, status_lines=0)
    assert sorted(tuple(r) for r in layer.totals().collect()) == _expected(spark, BATCHES[2:])


def test_status_lines(spark):
    msgs = spark.createDataFrame(BATCHES[1], MESSAGE_SCHEMA)
    lines = events.status_lines(events.decode_messages(msgs)).orderBy("msg_offset").collect()
    assert len(lines) == 10
    assert lines[0]["line"] == "Updated speed layer for flight from Go!Ahead!2012"


def test_state_registry_switches_without_deleting(spark, tmp_path):
    from squadstats.streaming.speed_layer import StateRegistry

    registry = StateRegistry(spark, str(tmp_path / "states"))
    assert registry.current() is None
    registry.switch("/state/one")
    registry.switch("/state/two")
    assert registry.current() == "/state/two"
    assert len(list((tmp_path / "states").iterdir())) == 2


def test_replay_serves_the_merged_totals(spark, small):
    merged = sorted(tuple(r) for r in jobs.merged_team_totals(spark, small).collect())
    assert merged == sorted(tuple(r) for r in jobs.stream_replay_rebuild(spark, small).collect())


def test_compaction_keeps_totals_and_later_batches(spark, tmp_path):
    layer = SpeedLayer(spark, str(tmp_path / "state"))
    for batch_id, batch in enumerate(BATCHES[:2]):
        layer._apply_batch(spark.createDataFrame(batch, MESSAGE_SCHEMA), batch_id, 0)
    assert layer.compact() == 1
    assert sorted(tuple(r) for r in layer.totals().collect()) == _expected(spark, BATCHES[:2])
    layer._apply_batch(spark.createDataFrame(BATCHES[2], MESSAGE_SCHEMA), 2, 0)
    assert sorted(tuple(r) for r in layer.totals().collect()) == _expected(spark, BATCHES)
    assert layer.compact() == 2
    assert layer.compact() == 2  # nothing new to fold
    assert sorted(tuple(r) for r in layer.totals().collect()) == _expected(spark, BATCHES)
    after = sorted(tuple(r) for r in layer.totals(after_offset=45).collect())
    assert after == _expected(spark, [[m for b in BATCHES for m in b if m[0] > 45]])
    # A compaction that never recorded itself is invisible to readers.
    layer.key_totals().write.parquet(f"{layer.compacted_path}/generation=1")
    assert sorted(tuple(r) for r in layer.totals().collect()) == _expected(spark, BATCHES)


def test_running_query_applies_files_as_they_land(spark, tmp_path):
    topic_path = str(tmp_path / "topic")
    _publish(spark, topic_path, BATCHES[0])
    layer = SpeedLayer(spark, str(tmp_path / "state"))
    query = layer.start(layer.folder_source(topic_path), trigger="1 second", status_lines=0)
    try:
        query.processAllAvailable()
        for batch in BATCHES[1:]:
            _publish(spark, topic_path, batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(tuple(r) for r in layer.totals().collect()) == _expected(spark, BATCHES)
