"""Program that runs the live consumer until it is stopped or fails.

    python -m camtrail.streaming.consume --servers broker:9092 --topic frames \\
        --csv s3a://lake/csv --store s3a://lake/kv-log --checkpoint hdfs:///checkpoints/consumer

``--folder`` reads recorded records instead of a topic, and ``--once`` stops
when all that is there has been read.
"""

from __future__ import annotations

import argparse

from camtrail.session import build_session
from camtrail.streaming import consumer
from camtrail.streaming.sources import frame_source


def arguments() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description="Flat detections from frame records, to CSV and a key-value log.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka bootstrap servers")
    source.add_argument("--folder", help="folder of recorded records (Parquet)")
    parser.add_argument("--topic", default="frames")
    parser.add_argument("--csv", required=True, help="folder of the CSV output")
    parser.add_argument("--store", help="folder of the key-value log")
    parser.add_argument("--progress", help="folder of one row of counts per micro-batch")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--date", default="2025-05-24", help="recording date written to every row")
    parser.add_argument("--period", default="period1", help="recording period written to every row")
    parser.add_argument("--every", default="5 seconds", help="time between micro-batches")
    parser.add_argument("--once", action="store_true", help="read what is there, then stop")
    parser.add_argument("--console", action="store_true", help="print the first rows of every micro-batch")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = arguments().parse_args(argv)
    spark = build_session("camtrail-consumer")
    source = ({"kind": "folder", "path": args.folder} if args.folder
              else {"kind": "kafka", "servers": args.servers, "topic": args.topic})
    query = consumer.start_consumer(
        spark, frame_source(spark, source), args.csv, consumer.LogStore(args.store) if args.store else None,
        args.checkpoint, {"availableNow": True} if args.once else {"processingTime": args.every},
        args.date, args.period, args.progress, args.console)
    consumer.run_until_any_stops([query])


if __name__ == "__main__":
    main()
