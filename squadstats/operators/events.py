"""New-player messages: encoding form submissions, decoding and validating messages,
and turning valid ones into counter increments.

Decoding runs on the JVM: ``from_json`` gives each field as a variant and
``schema_of_variant`` tells a JSON string from a number, boolean or null, so the
checks need no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import team_year
from ..measures import EVENT_FLAGS, EVENT_MEASURES, RATINGS, REGIONS

# A serving key in a message: at least one character, the last '!', four digits.
MESSAGE_KEY = r"(?s)\A(.+)!([0-9]{4})\z"
# A measure as JSON text: a string, which JSON puts in quotes, of a sign and digits without padding.
QUOTED_INTEGER = r'\A"([+-]?[0-9]+)"\z'
STATUS_PREFIX = "Updated speed layer for flight from "

DELTA_COLUMNS = (
    "msg_offset", "club", "year", "num_players", "wages_money",
    *(r.total for r in RATINGS), *(r.total for r in REGIONS), "country_ratings",
)


def encode_submissions(submissions: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One JSON message per distinct submission: ``submission_id``, ``submitted_at``,
    ``value``, and the columns named in ``keep``.

    ``team_year`` is present only when team and year are both given.  A checkbox is
    true when it holds any non-empty text.  Measures are sent as the submitted text,
    and left out when null (``to_json`` omits null fields).
    """
    team, year = F.col("team"), F.col("year")
    key = F.when(team.isNotNull() & year.isNotNull(), F.concat(team, F.lit("!"), year))
    flags = [(F.col(f).isNotNull() & (F.length(f) > 0)).alias(f) for f in EVENT_FLAGS]
    record = F.struct(key.alias("team_year"), *flags, *[F.col(m).cast("string").alias(m) for m in EVENT_MEASURES])
    return (
        submissions.dropDuplicates(["submission_id"])
        .select("submission_id", "submitted_at", F.to_json(record).alias("value"), *keep)
    )


FIELDS = ("team_year", *EVENT_FLAGS, *EVENT_MEASURES)
#: Only what the JSON standard allows.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``msg_offset``, ``value``, the columns named in ``keep``, ``is_object`` (whether the text is
    exactly one JSON object), and each known field as a variant ``v_<field>``.

    Unknown fields are skipped, and of a repeated field the last counts.  The text is parsed once per
    message: ``inline`` over a one-element array turns the parsed document into a plain column, so
    the optimizer cannot copy the parse into every field check or filter.
    """
    # The parser stops after the first value.  Only text that is exactly one value is read both as
    # the one field of an object and as the one element of an array.
    fields = ", ".join(f"{f} variant" for f in FIELDS)
    framed = F.from_json(F.concat(F.lit('{"d":'), "value", F.lit("}")), f"d struct<{fields}>", STRICT_JSON)
    listed = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), "array<struct<d string>>", STRICT_JSON)
    once = F.inline(F.array(F.struct(framed["d"].alias("doc"), listed.isNotNull().alias("one_value"))))
    return messages.select("msg_offset", "value", *keep, once).select(
        "msg_offset", "value", *keep,
        F.coalesce(F.col("one_value") & F.col("doc").isNotNull(), F.lit(False)).alias("is_object"),
        *[F.col(f"doc.{f}").alias(f"v_{f}") for f in FIELDS])


def _kinds() -> dict[str, Column]:
    return {f: F.schema_of_variant(F.col(f"v_{f}")) for f in FIELDS}


def _text(field: str) -> Column:
    return F.try_variant_get(F.col(f"v_{field}"), "$", "string")


def message_contents(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``msg_offset``, ``content`` and the columns named in ``keep``: ``content`` is the message that
    :func:`encode_submissions` writes for the same values, however this one is written, and null if
    it writes none such.
    """
    kinds = _kinds()
    encoded = F.lit(True)
    for f in FIELDS:
        encoded &= kinds[f].isNull() | kinds[f].isin("VOID", "BOOLEAN" if f in EVENT_FLAGS else "STRING")
    flags = [F.coalesce(F.try_variant_get(F.col(f"v_{f}"), "$", "boolean"), F.lit(False)).alias(f) for f in EVENT_FLAGS]
    record = F.struct(_text("team_year").alias("team_year"), *flags, *[_text(m).alias(m) for m in EVENT_MEASURES])
    return parse_messages(messages, keep).select("msg_offset", F.when(F.col("is_object") & encoded, F.to_json(record)).alias("content"), *keep)


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each message and give the first reason it cannot be applied.

    Output: ``msg_offset``, ``value``, ``reason`` (null for valid messages, else
    ``json``, ``key`` or ``number``), ``team_year_text``, the typed fields, and the
    input columns named in ``keep`` unchanged.
    """
    parts = parse_messages(messages, keep)
    kinds = _kinds()
    key_text = F.when(kinds["team_year"] == "STRING", _text("team_year"))

    def measure(name: str) -> Column:
        return F.regexp_extract(F.to_json(F.col(f"v_{name}")), QUOTED_INTEGER, 1).try_cast("bigint")

    typed = parts.select(
        "msg_offset", "value", *keep,
        "is_object",
        key_text.alias("team_year_text"),
        *[F.coalesce(kinds[f].isin("BOOLEAN", "VOID"), F.lit(True)).alias(f"ok_{f}") for f in EVENT_FLAGS],
        *[F.coalesce(F.try_variant_get(F.col(f"v_{f}"), "$", "boolean"), F.lit(False)).alias(f) for f in EVENT_FLAGS],
        *[measure(m).alias(m) for m in EVENT_MEASURES],
    )
    numbers_ok = F.lit(True)
    for m in EVENT_MEASURES:
        numbers_ok = numbers_ok & F.col(m).isNotNull()
    for f in EVENT_FLAGS:
        numbers_ok = numbers_ok & F.col(f"ok_{f}")
    key_ok = F.coalesce(F.col("team_year_text").rlike(MESSAGE_KEY), F.lit(False))
    reason = (
        F.when(~F.col("is_object"), F.lit("json"))
        .when(~key_ok, F.lit("key"))
        .when(~numbers_ok, F.lit("number"))
    )
    # As in parse_messages, a generated column: a filter by reason then doesn't read every field again.
    checked = typed.select("*", F.explode(F.array(reason)).alias("reason"))
    return checked.select(
        "msg_offset",
        "value",
        "reason",
        "team_year_text",
        F.regexp_extract("team_year_text", MESSAGE_KEY, 1).alias("club"),
        F.regexp_extract("team_year_text", MESSAGE_KEY, 2).try_cast("int").alias("year"),
        *EVENT_FLAGS,
        *EVENT_MEASURES,
        *keep,
    )


def valid_events(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed records of the messages that can be applied, and the columns named in ``keep``."""
    return decoded.filter(F.col("reason").isNull()).select(
        "msg_offset", "club", "year", *EVENT_FLAGS, *EVENT_MEASURES, *keep
    )


def rejected_messages(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages that cannot be applied, unchanged, with the first reason found and the columns named in ``keep``."""
    return decoded.filter(F.col("reason").isNotNull()).select("msg_offset", "value", "reason", *keep)


def status_lines(decoded: DataFrame) -> DataFrame:
    """The status line printed for each applied message."""
    return decoded.filter(F.col("reason").isNull()).select(
        "msg_offset", F.concat(F.lit(STATUS_PREFIX), F.col("team_year_text")).alias("line")
    )


def event_deltas(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Counter increments of each valid message: one player, one per set flag, and the
    ten measures added to their sums.  Flags are independent of each other.  Columns named in
    ``keep`` follow unchanged.
    """
    by_field = {r.event_field: r.total for r in RATINGS}
    return events.select(
        "msg_offset", "club", "year",
        F.lit(1).cast("long").alias("num_players"),
        F.col("wages").alias("wages_money"),
        *[F.col(field).alias(total) for field, total in by_field.items()],
        *[F.col(r.event_flag).cast("long").alias(r.total) for r in REGIONS],
        F.col("country").alias("country_ratings"),
        *keep,
    ).select(*DELTA_COLUMNS, *keep)


def stream_totals(deltas: DataFrame) -> DataFrame:
    """Sum of increments per (club, year), keyed like the serving rows.  A sum beyond BIGINT is null."""
    sums = summed_deltas(deltas)
    counters = [c for c in DELTA_COLUMNS if c not in ("msg_offset", "club", "year")]
    return sums.select(team_year("club", "year").alias("team_year"), "club", "year", *[F.col(c).try_cast("bigint").alias(c) for c in counters])


def summed_deltas(deltas: DataFrame) -> DataFrame:
    """Sums of increments per (club, year) as decimals, which hold any sum of messages."""
    counters = [c for c in DELTA_COLUMNS if c not in ("msg_offset", "club", "year")]
    return deltas.groupBy("club", "year").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in counters])


def stream_only_keys(events: DataFrame, serving: DataFrame) -> DataFrame:
    """Club-years seen only in messages, with how many valid messages each."""
    keys = (
        events.groupBy("club", "year").count().withColumnRenamed("count", "num_events")
        .withColumn("team_year", team_year("club", "year"))
    )
    return keys.join(serving.select("team_year"), "team_year", "left_anti").select(
        "team_year", "club", "year", "num_events"
    )
