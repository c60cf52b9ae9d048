"""The shuffle paths behind each broadcast size check give the same answers as the broadcast paths."""

from __future__ import annotations

import datetime as dt

from hrlake.operators import history as H
from hrlake.operators import keys as K
from hrlake.plans import incremental as I
from hrlake.sources import generator as GEN
from hrlake.sources.tables import read_name_lists, read_staff_records

RUN_TS = dt.datetime(2026, 5, 3, 6, 0, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_generator_without_broadcast(spark, data_dir, monkeypatch):
    vocab = read_name_lists(spark, str(data_dir / "sf0.001"))
    broadcast = rows(GEN.generate_employees(spark, vocab, 500, RUN_TS))
    monkeypatch.setattr(GEN, "BROADCAST_VOCABULARY_ROWS", 0)
    assert rows(GEN.generate_employees(spark, vocab, 500, RUN_TS)) == broadcast


def test_merges_and_history_without_broadcast(spark, data_dir, tmp_path, monkeypatch):
    from hrlake.sinks.lake import Lake

    records = read_staff_records(spark, str(data_dir / "sf0.001"))
    first, second = records.filter("record_id % 2 = 0"), records.filter("record_id % 2 = 1")
    expected = rows(H.build_history(records, hot_rows=50))
    monkeypatch.setattr(K, "BROADCAST_BYTES", 0)
    lake = Lake(spark, str(tmp_path / "lake"), "fallback_" + tmp_path.name[-6:].lower())
    for part in (second, first):
        I.merge_history(lake, part, hot_rows=50)
        I.merge_current(lake, part, with_silver=False)
    assert rows(lake.read(I.HISTORY)) == expected
    assert rows(lake.read(I.CURRENT)) == rows(H.latest_records(records))


def test_size_counts_text_and_nested_values(spark):
    df = spark.createDataFrame([("a" * 1000, (1, "b" * 500)), (None, None)], "k string, s struct<n: long, t: string>")
    assert 1500 < K.size_in_bytes(df) < 1800
    assert K.size_in_bytes(df.limit(0)) == 0
