"""Load, transform, model and stream motor-racing timing data on Spark."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chicane import tables
from chicane.functions.conditions import Condition
from chicane.ingest import bootstrap, incremental, profile, telemetry
from chicane.ingest import queries as ingest_queries
from chicane.ingest.ledger import SESSION_ENDPOINTS
from chicane.ml import experiments, neural, serving
from chicane.ml import queries as ml_queries
from chicane.ml.network import Settings
from chicane.ml.splits import SEED
from chicane.ml.training import build_training_set
from chicane.plans import features, marts, refresh
from chicane.plans import queries as plan_queries
from chicane.session import build_session
from chicane.sources.api import ENDPOINTS, Api, RecordedApi
from chicane.sources.database import Database, DatabaseTables
from chicane.sources.exports import Exports, Tables
from chicane.sources.live_api import LiveApi
from chicane.sources.store import Store
from chicane.sources.topics import FolderTopics, KafkaTopics, Topics
from chicane.streaming import enrichment, publishing, runner
from chicane.streaming import queries as streaming_queries
from chicane.streaming.messages import CAR_FEED, POSITION_FEED

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the built-in queries that run on an exports directory, keyed by name."""
    modules = (ingest_queries, plan_queries, ml_queries, streaming_queries)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store, args.exports)


@contextmanager
def _open_api(spark: SparkSession, args: Namespace) -> Iterator[Api]:
    """Yield the API client for one run. If the run fails, the next run reuses the responses already landed."""
    if args.api_url:
        api = LiveApi(
            spark,
            args.api_url,
            args.connections,
            Store(spark, args.store) if args.store else None,
        )
    else:
        api = RecordedApi.from_exports(spark, args.recorded)
    yield api
    api.finish()


def _open_topics(spark: SparkSession, args: Namespace) -> Topics:
    if args.kafka:
        return KafkaTopics(spark, args.kafka, pause_seconds=args.pause)
    return FolderTopics(spark, args.topic_folder)


def _parse_conditions(terms: Sequence[Sequence[str]]) -> dict[str, list[Condition]]:
    """Group ``endpoint field comparison value`` terms by endpoint, parsing numbers and timestamps where possible."""
    conditions = defaultdict(list)
    for endpoint, name, comparison, text in terms:
        for parse in (int, float, datetime.fromisoformat, str):
            with suppress(ValueError):
                value = parse(text)
                break
        conditions[endpoint].append(Condition(name, comparison, value))
    return conditions


def _open_database(spark: SparkSession, settings_file: str) -> DatabaseTables:
    settings = json.loads(Path(settings_file).read_text(encoding="utf-8"))
    table_names = settings.pop("tables", {})
    return DatabaseTables(Database(spark, **settings), table_names)


def _open_source(spark: SparkSession, args: Namespace) -> Tables:
    return (
        _open_database(spark, args.from_database)
        if args.from_database
        else _open_store(spark, args)
    )


def _bootstrap(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the store's tables and populate them from exports."""
    return bootstrap.bootstrap(
        Store(spark, args.store),
        Exports(spark, args.exports),
        args.catalog,
        args.drop_first,
    )


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch recent meetings, their sessions, and any session tables not yet recorded in the ledger."""
    with _open_api(spark, args) as api:
        report_df = incremental.load_new_sessions(
            api, _open_store(spark, args), args.tables
        )
    return (
        report_df.groupBy("table_name", "outcome")
        .sum("fetched", "rejected", "inserted")
        .sort("table_name", "outcome")
    )


def _load_series(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch a high-volume table for race drivers who have no rows in it."""
    chunk_duration = timedelta(minutes=args.chunk_minutes) or None
    with _open_api(spark, args) as api:
        result = telemetry.load_race_series(
            api, _open_store(spark, args), args.table, chunk_duration, args.repair
        )
    return result.batch.answers.groupBy("outcome").count()


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refetch the chunks where a race driver's stored time series has gaps."""
    chunk_duration = timedelta(minutes=args.chunk_minutes)
    max_gap = timedelta(seconds=args.hole_seconds)
    with _open_api(spark, args) as api:
        result = telemetry.repair_gaps(
            api, _open_store(spark, args), args.table, chunk_duration, max_gap
        )
    return result.batch.answers.groupBy("outcome").count()


def _update(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load new data and refresh the features and marts for changed sessions."""
    with _open_api(spark, args) as api:
        return refresh.update_after_weekend(api, _open_store(spark, args))


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refetch one table for the given sessions, ignoring the ledger."""
    with _open_api(spark, args) as api:
        result = incremental.backfill(
            api, _open_store(spark, args), args.table, args.sessions
        )
    return result.new_rows(args.table).groupBy("session_key").count()


def _profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Infer each endpoint's schema from the records matching its filters, and write CREATE TABLE statements."""
    conditions = (
        {} if args.all_records else profile.DISCOVERY_CONDITIONS
    ) | _parse_conditions(args.where)
    with _open_api(spark, args) as api:
        return profile.profile_matching(
            profile.fetch_matching(api, args.tables, conditions),
            conditions,
            args.output,
        )


def _features(spark: SparkSession, args: Namespace) -> None:
    """Compute features for new laps and add them to the features table."""
    store = _open_store(spark, args)
    session_filter = F.col("session_key").isin(args.sessions) if args.sessions else None
    features.build_features(_open_source(spark, args), store, session_filter)
    if args.to_database:
        _open_database(spark, args.to_database).insert_new(
            tables.FEATURES, store.read(tables.FEATURES)
        )


def _marts(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboard's data marts."""
    store = _open_store(spark, args)
    marts.build_roster(store)
    marts.refresh_best_laps(store, store.scan(tables.LAPS))
    marts.build_speed_traces(store)
    marts.build_circuit_points(store, store.read(tables.LOCATION))


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train models on the features table and report their errors on held-out laps."""
    laps_df = _open_source(spark, args).read(tables.FEATURES)
    match args.experiment:
        case "compare":
            return experiments.compare_to_naive_baselines(
                experiments.compare_models(laps_df, args.seed)
            )
        case "ensemble":
            return experiments.compare_to_naive_baselines(
                experiments.train_holdout_ensemble(laps_df, args.holdout, args.seed)
            )
        case "folds":
            return experiments.cross_validate(laps_df, seed=args.seed)
        case "boosting":
            return experiments.compute_boosting_curve(laps_df, args.seed)
    return neural.build_history_table(
        spark,
        neural.train_and_forecast(
            laps_df, args.holdout, args.seed, args.replicas
        ).history,
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the ensemble, or a linear model of next-lap or current-lap time."""
    if args.target == "ensemble":
        if experiments.train_stored_ensemble(
            _open_source(spark, args), args.model, args.holdout, args.seed
        ).isEmpty():
            raise SystemExit(
                "the features table has no laps to train on, or none to hold out"
            )
        return
    laps_df = _open_source(spark, args).read(tables.FEATURES)
    if args.target == "current-lap":
        model = experiments.current_lap_baseline(laps_df, args.model, args.seed).model
    else:
        model = serving.save_next_lap_model(build_training_set(laps_df), args.model)
    if model is None:
        raise SystemExit("the features table has no laps to train on")


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score every lap in the features table with a saved model and store the predictions."""
    serving.score_history(
        _open_source(spark, args).read(tables.FEATURES),
        args.model,
        _open_store(spark, args),
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Replay stored positions and telemetry to their topics in 30-second slices."""
    publishing.publish_history(
        _open_source(spark, args), _open_topics(spark, args), period=args.period
    )


def _live(spark: SparkSession, args: Namespace) -> None:
    """Enrich each live position update with the car's speed in the same second."""
    feeds = replace(POSITION_FEED, topic=args.position_topic), replace(
        CAR_FEED, topic=args.car_topic
    )
    topic_names = [feed.topic for feed in feeds]
    message_log = FolderTopics(spark, args.topic_folder or f"{args.checkpoint}/log")
    if args.kafka:
        kafka_df = KafkaTopics(spark, args.kafka, batch_messages=None).subscribe(
            *topic_names
        )
        publishing.relay(kafka_df, message_log, f"{args.checkpoint}/relay", args.every)
    output = (
        _open_database(spark, args.to_database)
        if args.to_database
        else _open_store(spark, args)
    )
    sink = runner.insert_into(output, tables.POSITION_SPEED)
    allowed_lateness = timedelta(seconds=args.slack)
    enrichment.run_position_speed(
        message_log.subscribe(*topic_names),
        sink,
        f"{args.checkpoint}/match",
        args.every,
        allowed_lateness,
        feeds,
    )
    if args.every:
        spark.streams.awaitAnyTermination()


def _query(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Run a built-in query on an exports directory."""
    result_df = named_queries()[args.name](spark, args.exports)
    return result_df.write.parquet(args.output) if args.output else result_df


def _build_parser() -> ArgumentParser:
    store, api, source, sink, topics, model = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    store.add_argument("--store", required=True, help="the store's root folder")
    store.add_argument(
        "--exports",
        help="a folder of exports that the store holds without copying them",
    )
    group = api.add_mutually_exclusive_group(required=True)
    group.add_argument("--api-url", help="the base URL of the live timing API")
    group.add_argument(
        "--recorded", help="a folder whose api_responses.parquet stands in for the API"
    )
    api.add_argument(
        "--connections", type=int, default=4, help="the most requests open at once"
    )
    source.add_argument(
        "--from-database",
        metavar="FILE",
        help="read the database that this JSON file describes",
    )
    sink.add_argument(
        "--to-database",
        metavar="FILE",
        help="write to the database that this JSON file describes",
    )
    group = topics.add_mutually_exclusive_group(required=True)
    group.add_argument("--kafka", metavar="SERVERS", help="Kafka's bootstrap servers")
    group.add_argument("--topic-folder", help="a folder that stands in for the topics")
    model.add_argument("--model", required=True, help="the saved model's folder")

    parser = ArgumentParser(prog="chicane", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *parents: ArgumentParser) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("bootstrap", _bootstrap)
    add_arg("--store", required=True, help="the store's root folder")
    add_arg("--exports", required=True, help="the folder of exports to copy in")
    add_arg(
        "--catalog", metavar="PREFIX", help="also declare the tables in Spark's catalog"
    )
    add_arg("--drop-first", action="store_true", help="drop the existing tables first")

    add_arg = add_command("load", _load, store, api)
    add_arg(
        "--tables",
        nargs="+",
        choices=ENDPOINTS,
        default=SESSION_ENDPOINTS,
        metavar="TABLE",
    )

    add_arg = add_command("load-series", _load_series, store, api)
    add_arg("table", choices=("intervals", "car_data", "location"))
    add_arg(
        "--chunk-minutes",
        type=float,
        default=10,
        help="the time that one request spans; 0 for all of it",
    )
    add_arg(
        "--repair",
        action="store_true",
        help="fetch the empty chunks of the drivers who have some rows",
    )

    add_arg = add_command("repair", _repair, store, api)
    add_arg("table", choices=("car_data", "location"))
    add_arg(
        "--chunk-minutes",
        type=float,
        default=10,
        help="the time that one request spans",
    )
    add_arg(
        "--hole-seconds",
        type=float,
        default=30,
        help="the longest silence that needs no repair",
    )
    add_command("update", _update, store, api)

    add_arg = add_command("backfill", _backfill, store, api)
    add_arg("table", choices=ENDPOINTS, metavar="table")
    add_arg("sessions", nargs="+", type=int)

    add_arg = add_command("profile", _profile, api)
    add_arg("--tables", nargs="+", default=list(ENDPOINTS), metavar="TABLE")
    add_arg("--output", required=True, help="a new folder for the statements")
    metavars = ("TABLE", "FIELD", "COMPARISON", "VALUE")
    add_arg(
        "--where",
        nargs=4,
        action="append",
        default=[],
        metavar=metavars,
        help="replaces a table's usual conditions",
    )
    add_arg("--all-records", action="store_true", help="drop the usual conditions")
    add_arg(
        "--store",
        help="a store in which to land the answers, so that an interrupted run can resume",
    )

    add_arg = add_command("features", _features, store, source, sink)
    add_arg(
        "--sessions",
        nargs="+",
        type=int,
        metavar="KEY",
        help="compute only these sessions",
    )
    add_command("marts", _marts, store)

    add_arg = add_command("evaluate", _evaluate, store, source)
    add_arg(
        "experiment", choices=("compare", "ensemble", "folds", "boosting", "network")
    )
    add_arg(
        "--holdout",
        help="the session that the ensemble or network is tested on; by default the latest race",
    )
    add_arg("--seed", type=int, default=SEED)
    add_arg(
        "--replicas",
        type=int,
        default=Settings.replicas,
        help="the copies of the network that train side by side",
    )

    add_arg = add_command("train", _train, store, source, model)
    add_arg(
        "--target", choices=("next-lap", "current-lap", "ensemble"), default="next-lap"
    )
    add_arg(
        "--holdout",
        help="the session that the ensemble is tested on; by default the latest race",
    )
    add_arg("--seed", type=int, default=SEED)
    add_command("score", _score, store, source, model)

    add_arg = add_command("publish", _publish, store, source, topics)
    add_arg(
        "--period",
        nargs=2,
        type=datetime.fromisoformat,
        metavar=("AFTER", "UNTIL"),
        help="the slices to send",
    )
    add_arg(
        "--pause",
        type=float,
        default=0,
        help="seconds to wait after each slice sent to Kafka",
    )

    add_arg = add_command("live", _live, store, topics, sink)
    add_arg("--checkpoint", required=True, help="the folder in which progress is saved")
    add_arg(
        "--every", help="keep running, with a batch this often, such as '2 seconds'"
    )
    add_arg(
        "--slack",
        type=float,
        default=0,
        help="seconds by which a topic's partitions may be read out of step",
    )
    add_arg("--position-topic", default=POSITION_FEED.topic)
    add_arg("--car-topic", default=CAR_FEED.topic)

    add_arg = add_command("query", _query)
    add_arg(
        "name",
        choices=sorted(named_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    add_arg("--exports", required=True, help="the folder of exports")
    add_arg(
        "--output", help="a new folder for the result, which is otherwise previewed"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("chicane").setLevel(logging.INFO)
    report_df = args.run(build_session(), args)
    if report_df is not None:
        report_df.show(50, truncate=60)
