"""Dead letters judged again under another limit. All messages are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from civicflow.operators import ingest as G
from civicflow.plans import ingest
from civicflow.streaming.feeds import record_id

AT = dt.datetime(2025, 3, 1, 12)
TRICKY = '{"aqi": 501,  "sensor_id":"A\\u00e9\\"","note":",\\"original_topic\\":\\"x\\",\\"error_reasons\\":[]","gone":null,\n"n":1.50}'


def messages(spark, values):
    rows = [(i, topic, value, AT) for i, (topic, value) in enumerate(values)]
    return spark.createDataFrame(rows, "record_id bigint, topic string, value string, received_at timestamp")


VALUES = [
    ("air_quality", TRICKY),
    ("air_quality", '{"sensor_id":"B","aqi":999}'),
    ("air_quality", '{"sensor_id":"C","aqi":999.5}'),
    ("air_quality", '{"sensor_id":"D","aqi":-1}'),
    ("air_quality", '{"sensor_id":null}'),
    ("air_quality", '{"sensor_id":"E","aqi":12}'),
    ("bus_gps", '{"route_id":"R","lat":0,"lon":0}'),
    ("smart_meters", '{"ward_id":"W"} and more'),
    ("parking_bays", "{bad \"text\""),
    ("air_quality", '{"sensor_id":"B","aqi":999}'),
]


def test_replay_publishes_what_passes_now_once(spark, tmp_path):
    feeds, replayed = str(tmp_path / "feeds"), str(tmp_path / "replayed")
    G.publish_routed(G.route_records(messages(spark, VALUES)), feeds)
    for limit, passing in ((500.0, set()), (999.0, {0, 1, 9}), (999.0, {0, 1, 9}), (1000.0, {0, 1, 2, 9})):
        got = {r.record_id: r for r in G.replay_dead_letters(spark, feeds, replayed, limit).collect()}
        assert set(got) == {0, 1, 2, 3, 4, 6, 7, 8, 9}
        assert {i for i, r in got.items() if r.destination != "dlq"} == passing
        assert all((r.destination, r.error_reasons) == (r.original_topic, []) for i, r in got.items() if i in passing)
        sent = G.read_routed(spark, replayed).collect()
        assert sorted(r.record_id for r in sent) == sorted(passing)
        assert all((r.value, r.destination) == (VALUES[r.record_id][1], "air_quality") for r in sent)
    assert got[0].msg_key == json.loads(TRICKY)["sensor_id"]
    assert got[4].msg_key == "UNKNOWN" and got[4].error_reasons == ["MISSING_AQI_VALUE"]
    assert got[8].error_reasons == got[7].error_reasons == ["MALFORMED_JSON"]


def test_payloads_come_back_unchanged(spark):
    routed = G.routed_frame(G.route_records(messages(spark, VALUES))).where("destination = 'dlq'")
    for r in routed.select("record_id", "value", G.dead_letter_payload(F.col("value")).alias("payload")).collect():
        assert r.payload == VALUES[r.record_id][1]
        json.loads(r.value)


def test_stored_dead_letters_keep_their_reasons_under_the_old_limit(spark, sf_dir):
    letters = {r.record_id: r for r in ingest.dead_letters(spark, sf_dir).collect()}
    same = ingest.dead_letter_replay(spark, sf_dir, 500.0).collect()
    assert len(same) == len(letters)
    assert all((r.destination, r.error_reasons, r.msg_key) == ("dlq", letters[r.record_id].error_reasons, letters[r.record_id].msg_key) for r in same)
    raised = ingest.dead_letter_replay(spark, sf_dir).collect()
    assert {r.original_topic for r in raised if r.destination != "dlq"} == {"air_quality"}


def test_text_after_an_object_is_malformed(spark):
    texts = ['{"aqi":5}', ' {"aqi":5} ', '{"aqi":5},{}] trailing', '{"aqi":5},{"_end":"1"}]', '{"aqi":5},{}', '{"aqi":5}]', '{"aqi":5} x', "[]", "5", "null", ""]
    got = G.parse_envelope(messages(spark, [("air_quality", t) for t in texts])).orderBy("record_id").collect()
    assert [r.is_object for r in got] == [True, True] + [False] * 9


def test_record_ids_of_different_partitions_differ(spark):
    places = spark.createDataFrame([(t, p, o) for t in ("bus_gps", "air_quality", "smart_meters") for p in (0, 1, 2000) for o in (0, 1, 1 << 39)], "t string, p int, o bigint")
    rows = places.select("*", record_id(F.col("t"), F.col("p"), F.col("o")).alias("id")).collect()
    assert len({r.id for r in rows}) == len(rows)
    for a in rows:
        assert a.id >= 0 and all(a.id < b.id for b in rows if (a.t, a.p) == (b.t, b.p) and a.o < b.o)
