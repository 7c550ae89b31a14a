"""Jobs follow the tables they are given, published views keep their offset, and odd messages and totals are harmless."""

from collections import Counter
from pathlib import Path

import pytest
from squadstats.operators import events, merge
from squadstats.plans import jobs
from squadstats.plans.published import PublishedView
from squadstats.schemas import MESSAGE_SCHEMA


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", ["merged_team_totals", "speed_layer_stream", "stream_only_keys", "batch_refresh_merge", "cells_pivot"])
def test_a_replaced_table_is_followed(spark, small, data_dir, tmp_path, name):
    # Tables are links into the given folders, so that a replaced one needs no write access to them.
    folder, other = tmp_path / "tables", tmp_path / "other"
    replaced = ("player_messages", "scraped_players", "ranking_releases")
    for target in (folder, other):
        target.mkdir()
        for table in Path(small).glob("*.parquet"):
            source = data_dir / "odd" / table.name if target == other and table.stem in replaced else table
            (target / table.name).symlink_to(source)
    job = getattr(jobs, name)
    job(spark, str(folder)).collect()
    for table in replaced:
        (folder / f"{table}.parquet").unlink()
        (folder / f"{table}.parquet").symlink_to(data_dir / "odd" / f"{table}.parquet")
    spark.catalog.clearCache()
    assert rows(job(spark, str(folder))) == rows(job(spark, str(other)))


def test_views_are_published_whole_with_their_offset(spark, small, tmp_path):
    serving, increments = jobs._serving(spark, small).cache(), jobs.event_deltas(spark, small).cache()
    merged = rows(merge.merge_totals(serving, increments))
    view = PublishedView(spark, str(tmp_path / "view"))
    view.publish(serving, None)
    before = view.rows()
    assert rows(view.serve(increments)) == merged
    offsets = sorted(r[0] for r in increments.select("msg_offset").collect())
    for through in (offsets[len(offsets) // 3], offsets[len(offsets) // 2], offsets[len(offsets) // 2], offsets[-1]):
        view.absorb(increments, through)
        # Another reader, as in a later application, finds the version and its offset.
        assert PublishedView(spark, str(tmp_path / "view")).applied_offset() == through
        assert rows(view.serve(increments)) == merged
    assert rows(view.rows()) == merged
    assert before.count() == serving.count()
    view.publish(serving, offsets[0])
    later = merge.merge_totals(serving, increments.where(f"msg_offset > {offsets[0]}"))
    assert rows(view.serve(increments)) == rows(view.serve(increments)) == rows(later)


# Invented messages.
GOOD = ('{"team_year":"A!2010","potential":"1","overall":"2","pace":"3","defending":"4","shooting":"5","passing":"6","dribbling":"7","physical":"8",'
        '"wages":"%d","country":"9"}')


def test_a_message_is_exactly_one_object(spark):
    one = GOOD % 1
    texts = {one: None, f" \t{one}\n": None, one + one: "json", one + "garbage}": "json", f"{one},{one}": "json", one + "]": "json", f"[{one}]": "json",
             one + "}": "json", f"{one}],[{one}": "json", f'{one}}},"x":{{"d":{one}': "json", "": "json", "null": "json"}
    messages = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], MESSAGE_SCHEMA)
    assert [r["reason"] for r in events.decode_messages(messages).orderBy("msg_offset").collect()] == list(texts.values())


def test_numbers_end_where_their_text_ends(spark):
    from squadstats.functions.numbers import parse_decimal, parse_integer

    got = spark.createDataFrame([("12\n",), (" 12 ",), ("1.5\n",)], "t string").select(parse_integer("t"), parse_decimal("t").cast("string"))
    assert [tuple(r) for r in got.collect()] == [(None, None), (12, "12.0000"), (None, None)]
