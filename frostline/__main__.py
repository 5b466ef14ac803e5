"""Command line: run a named query, the nightly chain, or a live job.

    python -m frostline query spoilage_arbitrage --tables /data/tables --out /data/out/arbitrage
    python -m frostline nightly --tables /data/tables --root /shared/nightly \\
        --kafka-servers broker:9092 --topic sensor_data
    python -m frostline nightly --tables /data/tables --root /shared/nightly --topic-folder /landing/topic
    python -m frostline board --tables /data/tables --root /shared/board --topic-folder /landing/topic --zone +08:00
    python -m frostline alerts --tables /data/tables --root /shared/alerts --topic-folder /landing/topic
    python -m frostline publish --readings /data/tables/raw_readings --root /shared/publish --topic-folder /landing/topic

Without ``--out`` a query prints its first rows. ``board``, ``alerts`` and
``publish`` run until they are stopped and go on from there the next time; with ``--until-caught-up`` they end
when they have dealt with everything there is so far. Spark settings come from the usual
``spark-submit`` configuration; ``--master`` is only needed outside ``spark-submit``.
"""

from __future__ import annotations

import argparse
import os
import sys

from frostline import queries
from frostline.plans import jobs
from frostline.schemas import READING
from frostline.session import build_session
from frostline.sources.messages import read_topic
from frostline.sources.tables import read_table
from frostline.streaming.board import DEVICE_ZONE, run_board
from frostline.streaming.excursions import start_excursion_alerts
from frostline.streaming.publish import start_publishing, start_publishing_to_broker
from frostline.streaming.sources import topic_mirror_stream


def _query_names() -> list[str]:
    return sorted(
        n
        for n in dir(queries)
        if not n.startswith("_")
        and callable(getattr(queries, n))
        and getattr(getattr(queries, n), "__module__", "") == queries.__name__
    )


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="frostline", description=__doc__.split("\n")[0])
    p.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    sub = p.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run one named query")
    q.add_argument("name", choices=_query_names())
    q.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    q.add_argument("--out", default=None, help="write the result here as Parquet (overwrite)")
    n = sub.add_parser("nightly", help="ingest the topic, rebuild marts, test, refresh scores")
    n.add_argument("--tables", required=True, help="folder holding the dimension tables")
    n.add_argument("--root", required=True, help="shared folder for landed data and outputs")
    _add_topic(n)
    b = sub.add_parser("board", help="consume the topic and keep the operations board current")
    a = sub.add_parser("alerts", help="notify when temperature excursions open and close")
    for live in (b, a):
        live.add_argument("--tables", required=True, help="folder holding the dimension tables")
        live.add_argument("--zone", default=DEVICE_ZONE, help="zone of device clock texts that name none (default %(default)s)")
    w = sub.add_parser("publish", help="publish readings to the topic as they are stored")
    w.add_argument("--readings", required=True, help="folder of the table that readings are added to")
    for live in (b, a, w):
        live.add_argument("--root", required=True, help="shared folder for results and progress")
        live.add_argument("--interval", default="10 seconds", help="time between updates (default %(default)s)")
        live.add_argument("--until-caught-up", action="store_true", help="stop once everything so far is done")
        _add_topic(live)
    return p


def _add_topic(p: argparse.ArgumentParser) -> None:
    p.add_argument("--kafka-servers", default=None)
    p.add_argument("--topic", default=None)
    p.add_argument("--topic-folder", default=None, help="folder of topic record files")


def _records(spark, args):
    """The stream of topic records that the options name; None if they name none."""
    if args.topic_folder:
        return topic_mirror_stream(spark, args.topic_folder)
    if args.kafka_servers and args.topic:
        return read_topic(spark, args.kafka_servers, args.topic)
    return None


def _run_live(spark, args) -> int:
    progress = os.path.join(args.root, "checkpoint")
    if args.command == "publish":
        readings = spark.readStream.schema(READING).parquet(args.readings)
        timing = {"available_now": args.until_caught_up, "interval": args.interval}
        if args.topic_folder:
            start_publishing(readings, args.topic_folder, progress, **timing).awaitTermination()
        elif args.kafka_servers and args.topic:
            start_publishing_to_broker(readings, args.kafka_servers, args.topic, progress, **timing).awaitTermination()
        else:
            return _no_topic(args)
        return 0
    records = _records(spark, args)
    if records is None:
        return _no_topic(args)
    rules = read_table(spark, args.tables, "spoilage_reference")
    if args.command == "alerts":
        sent = os.path.join(args.root, "sent")
        start_excursion_alerts(records, rules, sent, progress, args.zone, args.until_caught_up, args.interval).awaitTermination()
        return 0
    registry, markets = (read_table(spark, args.tables, name) for name in ("container_metadata", "market_price_data"))
    run_board(spark, records, args.root, rules, registry, markets, args.zone, args.until_caught_up, args.interval)
    return 0


def _no_topic(args) -> int:
    print(f"{args.command} needs --topic-folder, or --kafka-servers with --topic", file=sys.stderr)
    return 2


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session("frostline", master=args.master)
    if args.command == "query":
        df = getattr(queries, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(20, truncate=False)
        return 0
    if args.command != "nightly":
        return _run_live(spark, args)
    records = _records(spark, args)
    if records is None:
        return _no_topic(args)
    r = args.root
    paths = jobs.NightlyPaths(
        topic_checkpoint=os.path.join(r, "checkpoints", "topic_ingest"),
        raw=os.path.join(r, "raw_readings_landed"),
        rejects=os.path.join(r, "rejected_messages"),
        marts=os.path.join(r, "marts"),
        state=os.path.join(r, "int_container_latest_state"),
        spoilage=os.path.join(r, "time_to_spoilage"),
        arbitrage=os.path.join(r, "spoilage_arbitrage"),
    )
    t = args.tables
    report = jobs.nightly_refresh(
        spark,
        records,
        read_table(spark, t, "raw_readings"),
        read_table(spark, t, "commodity_prices"),
        read_table(spark, t, "spoilage_reference"),
        read_table(spark, t, "container_metadata"),
        read_table(spark, t, "market_price_data"),
        paths,
    )
    report.show(truncate=False)
    return 0 if all(row.status == "ok" for row in report.collect()) else 1


if __name__ == "__main__":
    sys.exit(main())
