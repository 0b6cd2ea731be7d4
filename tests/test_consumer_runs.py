"""The consumer's output: exact CSV text, and nothing lost when a run starts with a new checkpoint."""

import datetime as dt

import pytest

from camtrail.schemas import FLAT_DETECTION
from camtrail.streaming import consumer

ODD_TEXTS = [" both ends ", "", None, 'a "quoted" part', "back\\slash", '\\"', "two\nlines", "a,b", '""', "é",
             "a\rb", "\r", "\r\n", "end\r", "\\N", "\\\\N", "x\\N", "\\N\n", "null"]


def test_csv_gives_back_every_text(spark, tmp_path):
    rows = [tuple(text if f.name == "camera" else str(i) if f.name == "class_name" else None for f in FLAT_DETECTION.fields)
            for i, text in enumerate(ODD_TEXTS)]
    flat = spark.createDataFrame(rows, FLAT_DETECTION)
    consumer.csv_rows(flat).write.options(**consumer.CSV_OPTIONS).csv(str(tmp_path / "csv"))
    back = consumer.read_detection_csv(spark, str(tmp_path / "csv")).collect()
    assert {int(r.class_name): r.camera for r in back} == dict(enumerate(ODD_TEXTS))


def _message(second):
    return ('{"timestamp": "2025-05-24T00:00:%02d", "vehicles": 1, "frame_id": 1, "elapsed_time_sec": 0.0, "source_id": "C1",'
            ' "detections": [{"x_min": 0.0, "y_min": 0.0, "x_max": 1.0, "y_max": 1.0, "track_id": 1.0, "conf": 1.0,'
            ' "class_name": "car"}]}' % second)
