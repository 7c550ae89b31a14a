"""Watches over the new-player form and topic, fed in several parts and out of order, with restarts."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from squadstats.operators import events, merge
from squadstats.operators.totals import serving_rows
from squadstats.plans import jobs
from squadstats.streaming.batches import stored_stream
from squadstats.streaming.resent import ResentPlayers
from squadstats.streaming.submissions import DeliveryWatch, SubmissionBursts

START = datetime(2021, 3, 1)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def in_parts(df, folder, parts=4):
    """``df`` as files that arrive one after the other, in no useful order."""
    shuffled = df.withColumn("part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for part in range(parts):
        shuffled.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(str(folder))
        yield str(folder)


def expected_bursts(submissions, valid, gap):
    once = {s["submission_id"]: s for s in submissions if s["team"]}
    times = defaultdict(list)
    for number, s in once.items():
        times[s["team"]].append((s["submitted_at"], number))
    for team, own in times.items():
        bursts = []
        for when, number in sorted(own):
            if not bursts or when - bursts[-1][-1][0] >= gap:
                bursts.append([])
            bursts[-1].append((when, number))
        for b in bursts:
            yield team, b[0][0], b[-1][0], len(b), sum(number in valid for _, number in b)


@pytest.mark.parametrize("table, gap", [("sf0.001", 600), ("odd", 7200)])
def test_bursts_do_not_depend_on_arrival(spark, data_dir, tmp_path, table, gap):
    submissions = spark.read.parquet(str(data_dir / table / "form_submissions.parquet"))
    encoded = events.encode_submissions(submissions).withColumnRenamed("submission_id", "msg_offset")
    valid = {r["msg_offset"] for r in events.valid_events(events.decode_messages(encoded)).collect()}
    watch = SubmissionBursts(spark, str(tmp_path / "watch"), gap)
    for path in in_parts(submissions, tmp_path / "form"):
        # A new query goes on where the last one stopped.
        SubmissionBursts(spark, str(tmp_path / "watch"), gap).start(stored_stream(spark, path, max_files=1)).awaitTermination()
    assert rows(watch.bursts()) == Counter(expected_bursts(submissions.collect(), valid, timedelta(seconds=gap)))


def test_a_late_submission_joins_two_bursts(spark, tmp_path):
    # Made-up submissions: minutes after the start.
    form = str(tmp_path / "form")

    def submit(*minutes):
        frame = spark.createDataFrame([(m, START + timedelta(minutes=m), "A") for m in minutes], "submission_id long, submitted_at timestamp, team string")
        text = ["year", *events.EVENT_FLAGS, *events.EVENT_MEASURES]
        frame.select("*", *[F.lit(None).cast("string").alias(c) for c in text]).coalesce(1).write.mode("append").parquet(form)
        watch.start(stored_stream(spark, form)).awaitTermination()
        return sorted((int((b["burst_start"] - START).total_seconds()) // 60, b["num_submissions"]) for b in watch.bursts().collect())

    watch = SubmissionBursts(spark, str(tmp_path / "watch"))
    assert watch.bursts().isEmpty()
    assert submit(0, 5, 18, 28) == [(0, 2), (18, 1), (28, 1)]
    assert submit(11, 5) == [(0, 4), (28, 1)]
    assert submit(27) == [(0, 6)]


def test_ids_can_be_forgotten(spark, tmp_path):
    columns = "submission_id long, submitted_at timestamp, team string, " + ", ".join(f"{c} string" for c in ["year", *events.EVENT_FLAGS, *events.EVENT_MEASURES])
    watch = SubmissionBursts(spark, str(tmp_path / "watch"), remember="1 hour")
    for minutes in (0, 0, 600, 600, 0):  # the last comes long after its id was forgotten
        row = (minutes, START + timedelta(minutes=minutes), "A", *[None] * 17)
        spark.createDataFrame([row], columns).write.mode("append").parquet(str(tmp_path / "form"))
        watch.start(stored_stream(spark, str(tmp_path / "form"), max_files=1)).awaitTermination()
    assert sorted(b["num_submissions"] for b in watch.bursts().collect()) == [1, 1]


def test_undelivered_submissions(spark, small, tmp_path):
    submissions = spark.read.parquet(f"{small}/form_submissions.parquet")
    late = {0: 0, 1: 3600, 2: 3601, 3: -1, 4: 60}  # seconds; every sixth never arrives
    messages, answered = [], set()
    sent = [r for r in events.encode_submissions(submissions).orderBy("submission_id").collect()]
    for r in sent:
        kind = r["submission_id"] % 6
        if kind in late:
            content = json.loads(r["value"])
            if kind == 4:  # the same content, written in another way
                content = {"note": 1, **{k: v for k, v in reversed(content.items()) if v is not False}}
            messages.append((len(messages), r["submitted_at"] + timedelta(seconds=late[kind]), json.dumps(content, indent=kind)))
    made = spark.createDataFrame(messages, "msg_offset long, created_at timestamp, value string")
    same = defaultdict(list)
    for offset, created, value in messages:
        content = {k: v for k, v in json.loads(value).items() if v is not False and k != "note"}
        same[json.dumps(content, sort_keys=True)].append(created)
    for r in sent:
        content = {k: v for k, v in json.loads(r["value"]).items() if v is not False}
        if any(timedelta(0) <= created - r["submitted_at"] <= timedelta(hours=1) for created in same[json.dumps(content, sort_keys=True)]):
            answered.add(r["submission_id"])
    expected = Counter({(s["submission_id"], s["submitted_at"], s["team"], s["year"]) for s in submissions.collect() if s["submission_id"] not in answered})
    assert len(answered) > 100 < len(expected)
    watch = DeliveryWatch(spark, str(tmp_path / "watch"))
    assert watch.undelivered().isEmpty()
    for form, topic in zip(in_parts(submissions, tmp_path / "form"), in_parts(made, tmp_path / "topic")):
        for query in watch.start(stored_stream(spark, form), stored_stream(spark, topic)):
            query.awaitTermination()
    assert rows(watch.undelivered()) == expected
    # Nothing is reported before its limit has passed.
    first = min(s["submitted_at"] for s in submissions.collect())
    assert watch.undelivered(F.lit(first + timedelta(hours=1))).isEmpty()


def test_contents_are_not_moved_whole(spark, tmp_path):
    # Made-up submissions, one logged twice, and made-up messages: an answer that comes twice at the same time.
    columns = "submission_id long, submitted_at timestamp, team string, " + ", ".join(f"{c} string" for c in ["year", *events.EVENT_FLAGS, *events.EVENT_MEASURES])
    form = spark.createDataFrame([(i, START, team, *[None] * 17) for i, team in enumerate(["A", "A", None, "", "B"])], columns)
    form = form.unionByName(form.where("submission_id = 4"))
    none = dict.fromkeys(events.EVENT_FLAGS, False)
    topic = spark.createDataFrame([(i, START, text) for i, text in enumerate([json.dumps(none)] * 2 + ["", None])], "msg_offset long, created_at timestamp, value string")
    form.withColumn("year", F.when(F.col("team") != "", F.lit("2020"))).write.parquet(str(tmp_path / "form"))
    topic.write.parquet(str(tmp_path / "topic"))
    watch = DeliveryWatch(spark, str(tmp_path / "watch"))
    for query in watch.start(stored_stream(spark, str(tmp_path / "form")), stored_stream(spark, str(tmp_path / "topic"))):
        query.awaitTermination()
    found = watch.undelivered()
    assert sorted(r["submission_id"] for r in found.collect()) == [0, 1, 4]
    # The text is read only to take its digest.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "sha2(" in plan


def test_resent_players_count_once(spark, data_dir, tmp_path):
    folder = str(data_dir / "odd")
    messages = spark.read.parquet(f"{folder}/player_messages.parquet")
    resent = ResentPlayers(spark, str(tmp_path / "watch"))
    for path in in_parts(messages, tmp_path / "topic"):
        resent.start(stored_stream(spark, path)).awaitTermination()
    valid = jobs.event_decode(spark, folder)
    once = valid.dropDuplicates([c for c in valid.columns if c != "msg_offset"])
    counted = lambda df: {tuple(r)[:3]: tuple(r)[3:] for r in events.stream_totals(df).collect()}
    every, single = counted(events.event_deltas(valid)), counted(events.event_deltas(once))
    expected = {k: tuple(b - a for a, b in zip(every[k], single[k])) for k in every if every[k] != single[k]}
    assert expected and {tuple(r)[:3]: tuple(r)[3:] for r in resent.corrections().collect()} == expected
    # Readers merge the corrections with the messages' own increments.
    serving = serving_rows(jobs.team_totals(spark, folder), keep_club=True)
    served = merge.merge_totals(serving, events.summed_deltas(events.event_deltas(valid)).unionByName(resent.increments()))
    assert rows(served) == rows(merge.merge_totals(serving, events.event_deltas(once)))

