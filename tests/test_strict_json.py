"""Messages count as decoded only when they are exactly one JSON object; text members only when they hold text."""

import pytest

from camtrail.operators.decode import decode_messages
from camtrail.operators.store import decode_payload

# Deliberately broken texts, made up for the test.
NOT_ONE_OBJECT = ['{"frame_id": 3} trailing', '{"frame_id": 3}}', '{"frame_id": 3}, {"frame_id": 4}', "{'frame_id': 3}",
                  '{"frame_id": 3', "[]", "3", "null", "", '"{"', None]


@pytest.mark.parametrize("decode,flag,expected", [(decode_messages, "corrupt", True), (decode_payload, "payload_ok", False)])
def test_only_one_whole_object_decodes(spark, decode, flag, expected):
    bad = spark.createDataFrame([(v,) for v in NOT_ONE_OBJECT], "value string")
    assert [r[flag] for r in decode(bad).collect()] == [expected] * len(NOT_ONE_OBJECT)
    good = spark.createDataFrame([("{}",), (' {"frame_id": "x", "other": {"a": [1]}} ',)], "value string")
    assert [r[flag] for r in decode(good).collect()] == [not expected] * 2


def test_text_members_hold_text(spark):
    values = ['{"frame_id": 1, "source_id": 12, "detections": [{"x_min": NaN, "class_name": 5}, null, {"class_name": "car"}]}',
              '{"frame_id": 2, "source_id": {"a": 1}, "detections": [{"x_min": 1.5, "class_name": ["car"]}]}',
              '{"frame_id": 3, "source_id": "12", "detections": [{"class_name": null}]}',
              '{"frame_id": 4, "source_id": "C", "vehicles": "2", "detections": 7}']
    rows = decode_messages(spark.createDataFrame([(v,) for v in values], "value string")).orderBy("frame_id").collect()
    assert [r.camera for r in rows] == [None, None, "12", "C"]
    assert [r.detections and [d and d.class_name for d in r.detections] for r in rows] == [[None, None, "car"], [None], [None], None]
    assert rows[1].detections[0].x_min == 1.5
    assert not any(r.corrupt for r in rows)
