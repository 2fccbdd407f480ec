"""Command-line entry points for the scheduled batch job and the streaming ingest.

    python -m postlens.cli daily-batch --topics s3a://bucket/topics --prefix posts --out s3a://bucket/cleaned
    python -m postlens.cli ingest --records s3a://bucket/stream_records --out s3a://bucket/tables

The daily batch replaces the three cleaned tables, so the scheduler may
retry it freely.  The ingest starts the three per-entity queries and runs
until stopped (or, with ``--available-now``, until the records present are
processed).
"""

from __future__ import annotations

import argparse

from postlens.plans.batch_jobs import run_daily_topic_batch
from postlens.plans.stream_jobs import TABLE_NAMES
from postlens.schemas import STREAM_NAMES
from postlens.session import build_session
from postlens.streaming.ingest import start_ingest_all, wait_for_all
from postlens.streaming.records import read_kafka_record_stream, read_record_stream


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="postlens")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-batch", help="clean the landed topics and replace the cleaned tables")
    daily.add_argument("--topics", required=True)
    daily.add_argument("--prefix", required=True)
    daily.add_argument("--out", required=True)
    ingest = sub.add_parser("ingest", help="stream records into the three cleaned tables")
    ingest.add_argument("--records", help="folder of landed record files")
    ingest.add_argument("--kafka-servers", help="bootstrap servers; reads Kafka topics instead of files")
    ingest.add_argument("--kafka-topics", "--streams", default=",".join(STREAM_NAMES.values()), help="names of the post, geolocation and user stream or topic")
    ingest.add_argument("--max-records", type=int, default=5_000_000, help="records of a topic in one micro-batch")
    ingest.add_argument("--out", required=True)
    ingest.add_argument("--available-now", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session("postlens-" + args.command)
    if args.command == "daily-batch":
        for entity, path in run_daily_topic_batch(spark, args.topics, args.prefix, args.out).items():
            print(f"{entity}: {path}")
        return

    topics = dict(zip(("pin", "geo", "user"), args.kafka_topics.split(","), strict=True))

    def records_for(entity):
        if args.kafka_servers:
            return read_kafka_record_stream(spark, args.kafka_servers, topics[entity], args.max_records)
        return read_record_stream(spark, args.records)

    queries = start_ingest_all(records_for, args.out, TABLE_NAMES, args.available_now, topics)
    wait_for_all(queries.values())


if __name__ == "__main__":
    main()
