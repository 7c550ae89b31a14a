"""Properties checked on generated inputs, one Spark job per generated batch."""

import random
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from squadstats.functions.numbers import parse_decimal, parse_integer
from squadstats.measures import EVENT_FLAGS, EVENT_MEASURES
from squadstats.operators import events

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet=" +-.0123456789e\t", max_size=8) | st.integers(-(2**40), 2**40).map(str)


def python_integer(text):
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t):
        v = int(t)
        return v if -(2**31) <= v < 2**31 else None
    return None


def python_decimal(text):
    t = text.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        v = Decimal(t).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        return v if abs(v) < Decimal(10) ** 14 else None
    return None


@SETTINGS
@given(values=st.lists(TEXT, min_size=1, max_size=40))
def test_number_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [tuple(r) for r in df.select(parse_integer("s"), parse_decimal("s")).collect()]
    assert got == [(python_integer(v), python_decimal(v)) for v in values]


def _message(i, rnd):
    club = rnd.choice(["Hot FC", "Go!Ahead", "Étoile", "A"])
    year = rnd.choice([2006, 2010, 2021])
    fields = ",".join(f'"{m}":"{rnd.randint(-5, 99)}"' for m in EVENT_MEASURES)
    flags = ",".join(f'"{f}":{rnd.choice(["true", "false", "null"])}' for f in EVENT_FLAGS if rnd.random() < 0.7)
    body = f'{{"team_year":"{club}!{year}",{fields}' + (f",{flags}" if flags else "") + "}"
    return (i, body if rnd.random() > 0.1 else body[:-3])


@SETTINGS
@given(seed=st.integers(0, 10**6), cut=st.integers(0, 60))
def test_totals_ignore_order_and_batch_split(spark, seed, cut):
    rnd = random.Random(seed)
    messages = [_message(i, rnd) for i in range(60)]
    shuffled = messages[:]
    rnd.shuffle(shuffled)

    def deltas(rows):
        df = spark.createDataFrame(rows or [(0, "")], "msg_offset long, value string")
        return events.event_deltas(events.valid_events(events.decode_messages(df)))

    whole = sorted(tuple(r) for r in events.stream_totals(deltas(messages)).collect())
    split = deltas(shuffled[:cut]).unionByName(deltas(shuffled[cut:]))
    assert sorted(tuple(r) for r in events.stream_totals(split).collect()) == whole
