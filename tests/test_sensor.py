"""Parsing, validation, quarantine and gateway rules on hand-built messages.

All messages below are made up for the tests, including the deliberately corrupted ones."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from ironwatch.sources import sensor

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
GOOD = '{"machineId":5,"cycle":3,"pressure":642.33,"temperature":1595.57,"speed":1414.88,"eventTime":1772414927733}'

MESSAGES = [
    (1, "socket", GOOD),
    (2, "socket", ' \t{"machineId":"5","cycle":"3","pressure":"3.50","temperature":"80","speed":"1",'
                  '"eventTime":"1772414927733"}\r\n'),
    (3, "socket", '{"machineId":5,"cycle":3,"pressure":NaN,"temperature":1,"speed":1,"eventTime":1}'),
    (4, "socket", '{"machineId":5,"cycle":3,"pressure":"Infinity","temperature":1,"speed":1,"eventTime":1}'),
    (5, "producer", "{bad"),
    (6, "producer", "null"),
    (7, "producer", "[1]"),
    (8, "socket", ""),
    (9, "socket", "   "),
    (10, "producer", '{"machineId":1.0,"cycle":3,"pressure":1,"temperature":1,"speed":1,"eventTime":1}'),
    (11, "producer", '{"machineId":"M-12","cycle":3,"pressure":1,"temperature":1,"speed":1,"eventTime":1}'),
    (12, "producer", '{"machineId":0,"cycle":3,"pressure":1,"temperature":1,"speed":1,"eventTime":1}'),
    (13, "producer", '{"machineId":2,"cycle":-1,"pressure":1,"temperature":1,"speed":1,"eventTime":1}'),
    (14, "producer", '{"machineId":2,"cycle":1,"pressure":1,"temperature":1,"speed":1,"eventTime":"2026-03-02"}'),
    (15, "socket", '{"machineId":2,"cycle":1,"pressure":5000,"temperature":-100,"eventTime":1}'),
    (16, "socket", '{"machineId":2,"cycle":1,"pressure":5000.1,"temperature":1,"speed":1,"eventTime":1}'),
    (17, "socket", '{"machineId":2,"pressure":1,"temperature":1,"speed":1,"eventTime":1,"extra":"x"' + " " * 262_200
     + "}"),
    (18, "producer", '{"speed":7.5,"eventTime":9,"temperature":2,"pressure":1,"cycle":0,"machineId":3,"x":[1]}'),
    (19, "producer", '{"machineId":2,"cycle":1,"pressure":"1d","temperature":1,"speed":1,"eventTime":1}'),
]


def _feed(spark):
    rows = [(rid, T0 + dt.timedelta(seconds=rid), ch, v) for rid, ch, v in MESSAGES]
    return spark.createDataFrame(rows, "record_id bigint, arrival_ts timestamp, channel string, value string")


def test_parse_values(spark):
    got = {r["record_id"]: r for r in sensor.parse_sensor(_feed(spark)).collect()}
    assert got[1]["pressure"] == 642.33 and got[1]["event_time"] == 1772414927733
    assert got[2]["machine_id"] == 5 and got[2]["pressure"] == 3.5          # quoted numbers count
    assert math.isnan(got[3]["pressure"])                                    # bare NaN
    assert got[4]["pressure"] == float("inf")                               # quoted Infinity
    for rid in (5, 6, 7, 8, 9):
        assert all(got[rid][c] is None for c in ("machine_id", "cycle", "pressure", "event_time"))
    assert got[10]["machine_id"] is None                                     # not a whole number
    assert got[11]["machine_id"] is None
    assert got[14]["event_time"] is None                                     # ISO text
    assert got[18]["speed"] == 7.5 and got[18]["machine_id"] == 3            # other key order, extra keys
    assert got[19]["pressure"] is None                                       # Java-only numeric suffix
    assert len(got) == len(MESSAGES)


def test_valid_and_quarantine_partition_the_feed(spark):
    feed = _feed(spark)
    valid = {r["record_id"] for r in sensor.valid_readings(feed).collect()}
    bad = {r["record_id"]: r["value"] for r in sensor.quarantine(feed).collect()}
    assert valid == {1, 2, 16, 18}          # 16: out of gateway range but strictly valid; 17: no cycle
    assert valid.isdisjoint(bad) and valid | set(bad) == {m[0] for m in MESSAGES}
    assert bad[9] == "   "                                                   # raw text kept byte for byte


def test_gateway_rules(spark):
    got = {r["record_id"]: r for r in sensor.gateway_line_check(_feed(spark)).collect()}
    assert set(got) == {m[0] for m in MESSAGES if m[1] == "socket"}
    assert got[15]["status"] == "accepted"          # bounds included, missing speed not checked
    assert got[16]["status"] == "invalid"           # pressure over 5000
    assert got[3]["status"] == "invalid"            # NaN pressure
    assert got[8]["status"] == "skipped" and got[9]["status"] == "skipped"
    assert got[17]["status"] == "skipped"           # longer than 262 144 characters
    counters = {r["machine_key"]: r for r in sensor.gateway_counters(sensor.gateway_line_check(_feed(spark)))
                .collect()}
    total = sum(r["accepted"] + r["invalid"] for r in counters.values())
    assert total == sum(1 for r in got.values() if r["status"] != "skipped")


def test_text_after_the_object_and_line_ends_in_numbers(spark):
    """Made-up messages: only an object that fills the whole text is a reading."""
    from ironwatch.sources.sensor import parse_readings
    good = '{"machineId":3,"cycle":5,"pressure":1.5,"temperature":2,"speed":3,"eventTime":9}'
    texts = [good, good + ' {"x":1}', good + " junk}", good + "," + good, good.replace('"cycle":5', '"cycle":"5\\n"')]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, value string")
    rows = {r.id: (r.machine_id, r.cycle) for r in parse_readings(frame).collect()}
    assert rows == {0: (3, 5), 1: (None, None), 2: (None, None), 3: (None, None), 4: (3, None)}


def test_counting_gateway_lines_parses_each_line_once(spark):
    feed = spark.createDataFrame([(1, "socket", '{"machineId":7,"pressure":1,"temperature":2}'), (2, "socket", "x"), (3, "socket", " ")],
                                 "record_id long, channel string, value string")
    counts = sensor.gateway_counters(sensor.gateway_line_check(feed))
    plan = counts._jdf.queryExecution().optimizedPlan().toString().split("\n")
    assert not [line for line in plan if "Filter" in line and "from_json" in line]
    assert sorted(map(tuple, counts.collect()), key=str) == [("7", 1, 0), (None, 0, 1)]


def test_readings_are_parsed_once(spark):
    feed = spark.createDataFrame([(1, dt.datetime(2026, 1, 1), "socket", '{"machineId":7}'), (2, None, "socket", '{} {"machineId":7}')],
                                 "record_id long, arrival_ts timestamp, channel string, value string")
    parsed = sensor.parse_sensor(feed)
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert {r["record_id"]: r["machine_id"] for r in parsed.collect()} == {1: 7, 2: None}
