"""Jobs whose rows no SQL states, checked against plain-Python readings of the rules."""

import json

import duckdb
import pyarrow.parquet as pq
from compare import difference

from squadstats.operators import events
from squadstats.plans import jobs

FLAGS = ("european", "african", "namerican", "samerican", "asian", "oceania")
MEASURES = ("potential", "overall", "pace", "defending", "shooting", "passing", "dribbling", "physical", "wages", "country")


def test_new_player_publish_follows_the_form_rules(spark, small):
    forms = {}
    for row in pq.read_table(f"{small}/form_submissions.parquet").to_pylist():
        forms.setdefault(row["submission_id"], row)
    published = {r["submission_id"]: json.loads(r["value"]) for r in jobs.new_player_publish(spark, small).collect()}
    assert set(published) == set(forms)
    for sid, form in forms.items():
        message = published[sid]
        expected = {}
        if form["team"] is not None and form["year"] is not None:
            expected["team_year"] = f"{form['team']}!{form['year']}"
        for f in FLAGS:
            expected[f] = form[f] is not None and form[f] != ""
        for m in MEASURES:
            if form[m] is not None:
                expected[m] = form[m]
        assert message == expected, sid


def test_from_latest_applies_only_what_arrives_after_start(spark, small):
    got = jobs.speed_layer_from_latest(spark, small)
    encoded = events.encode_submissions(spark.read.parquet(f"{small}/form_submissions.parquet"))
    expected = events.stream_totals(events.event_deltas(events.valid_events(events.decode_messages(
        encoded.withColumnRenamed("submission_id", "msg_offset")))))
    assert difference([tuple(r) for r in got.collect()], [tuple(r) for r in expected.collect()]) is None
