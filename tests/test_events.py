"""Message validation: each invented message below probes one rule."""

import json

from squadstats.operators import events

MEASURES = '"potential":"70","overall":"66","pace":"50","defending":"50","shooting":"50","passing":"50","dribbling":"50","physical":"50","wages":"3","country":"12"'

# Invented messages, one rule each, with the reason expected (None = valid).
CASES = [
    ('{"team_year":"A!2010",' + MEASURES + "}", None),
    ('{"team_year":"Go!Ahead Tessel!2012","extra":1,' + MEASURES + "}", None),
    ('{"team_year":"F\\u00fatbol!2009",' + MEASURES + "}", None),
    ('{"team_year":"A!2010","european":null,"asian":true,' + MEASURES + "}", None),
    ('{"team_year":"A!2010","european":"true",' + MEASURES + "}", "number"),
    ('{"team_year":"A!2010",' + MEASURES.replace('"overall":"66"', '"overall":66') + "}", "number"),
    ('{"team_year":"A!2010",' + MEASURES.replace('"overall":"66"', '"overall":" 66"') + "}", "number"),
    ('{"team_year":"A!2010",' + MEASURES.replace('"overall":"66"', '"overall":""') + "}", "number"),
    ('{"team_year":"A!2010",' + MEASURES.replace('"overall":"66",', "") + "}", "number"),
    ('{"team_year":"A!2010",' + MEASURES.replace('"overall":"66"', '"overall":null') + "}", "number"),
    ('{"team_year":"A!2010",' + MEASURES.replace('"overall":"66"', '"overall":"99999999999999999999"') + "}", "number"),
    ('{"team_year":"A!2010",' + MEASURES.replace('"overall":"66"', '"overall":"-5"') + "}", None),
    ('{"team_year":"A2010",' + MEASURES + "}", "key"),
    ('{"team_year":"!2010",' + MEASURES + "}", "key"),
    ('{"team_year":"A!20x0",' + MEASURES + "}", "key"),
    ('{"team_year":"A!20100",' + MEASURES + "}", "key"),
    ('{"team_year":null,' + MEASURES + "}", "key"),
    ('{"team_year":2010,' + MEASURES + "}", "key"),
    ("{" + MEASURES + "}", "key"),
    ('{"team_year":"A!2010",' + MEASURES + "} trailing", "json"),
    ('{"team_year":"A!2010",', "json"),
    ('{"note":1,"note":{"a":1,"a":2},"team_year":"A!2010",' + MEASURES + "}", None),
    ('{"team_year":"A","team_year":"A!2010",' + MEASURES + "}", None),
    ('{"team_year":"A!2010",' + MEASURES + '},"more":{}', "json"),
    ("{'team_year':'A!2010'}", "json"),
    ("[1, 2]", "json"),
    ("null", "json"),
    ("", "json"),
]


def test_reasons(spark):
    msgs = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "msg_offset long, value string")
    decoded = {r["msg_offset"]: r for r in events.decode_messages(msgs).collect()}
    for i, (value, reason) in enumerate(CASES):
        assert decoded[i]["reason"] == reason, value


def test_valid_fields(spark):
    msgs = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "msg_offset long, value string")
    valid = {r["msg_offset"]: r for r in events.valid_events(events.decode_messages(msgs)).collect()}
    assert sorted(valid) == [0, 1, 2, 3, 11, 21, 22]
    assert (valid[1]["club"], valid[1]["year"]) == ("Go!Ahead Tessel", 2012)
    assert valid[2]["club"] == "Fútbol"
    assert (valid[3]["european"], valid[3]["asian"], valid[3]["african"]) == (False, True, False)
    assert valid[11]["overall"] == -5 and valid[0]["wages"] == 3


def test_encode_then_decode_round_trip(spark):
    # Invented submissions; every measure is a plain integer, so all are valid.
    schema = (
        "submission_id long, submitted_at timestamp, team string, year string, european string, african string, "
        "namerican string, samerican string, asian string, oceania string, potential string, overall string, "
        "pace string, defending string, shooting string, passing string, dribbling string, physical string, "
        "wages string, country string"
    )
    rows = [
        (i, None, f"Club {i} & Sons, \"Ltd\"!", str(2000 + i), "on" if i % 2 else None, None, "", "x", None, "on",
         str(40 + i), str(50 + i), "1", "2", "3", "4", "5", "6", str(i), "+7")
        for i in range(20)
    ]
    encoded = events.encode_submissions(spark.createDataFrame(rows, schema)).withColumnRenamed("submission_id", "msg_offset")
    decoded = {r["msg_offset"]: r for r in events.decode_messages(encoded).collect()}
    for i, row in enumerate(rows):
        got = decoded[i]
        assert got["reason"] is None
        assert got["club"] == row[2] and got["year"] == 2000 + i
        assert (got["european"], got["african"], got["namerican"], got["samerican"], got["asian"], got["oceania"]) == (
            bool(i % 2), False, False, True, False, True)
        assert (got["potential"], got["overall"], got["wages"], got["country"]) == (40 + i, 50 + i, i, 7)
    assert all(isinstance(json.loads(r["value"]), dict) for r in encoded.collect())


def test_measures_are_strings_of_digits(spark):
    # Invented messages: one measure written in several ways, and a message without text.
    written = {'"\\u0036"': 6, '"+6"': 6, '"007"': 7, '"6\\n"': None, '"\\"6\\""': None, '"٦"': None, '"6.0"': None, "true": None, '["6"]': None}
    texts = ['{"team_year":"A!2010",' + MEASURES.replace('"overall":"66"', f'"overall":{w}') + "}" for w in written]
    msgs = spark.createDataFrame([*enumerate(texts), (len(texts), None)], "msg_offset long, value string")
    decoded = events.decode_messages(msgs).orderBy("msg_offset").collect()
    assert [r["overall"] for r in decoded] == [*written.values(), None]
    assert [r["reason"] for r in decoded] == [*(None if n else "number" for n in written.values()), "json"]


def test_choosing_valid_messages_reads_no_field_again(spark):
    msgs = spark.createDataFrame([(0, CASES[0][0])], "msg_offset long, value string")
    plan = events.valid_events(events.decode_messages(msgs))._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter " in line]
    assert filters and not any("variant" in line.lower() for line in filters)
