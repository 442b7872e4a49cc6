"""Mine web logs, evaluate recommenders and tune classifiers on Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallymill.classify.comparison import read_parameters
from tallymill.classify.models import MODEL_FAMILIES
from tallymill.classify.tuning import SAMPLE_FRACTION
from tallymill.functions.access_log import VIDEO_EXTENSION
from tallymill.functions.hashing import DEFAULT_SEED
from tallymill.jobs.classification import run_classification, run_comparison, run_tuning
from tallymill.jobs.incremental import DailyMediaCounts, RatingStore
from tallymill.jobs.log_mining import run_log_mining
from tallymill.jobs.recommendation import RecommendationSettings, run_recommendation
from tallymill.plans import classifiers, ingest, ratings, recommenders, streams, weblog
from tallymill.session import build_session
from tallymill.sources import tables
from tallymill.sources.inputs import InputError, follow_lines, load_lines, load_ratings
from tallymill.sources.outputs import publish
from tallymill.streaming.ingest import (
    AccessLogTable,
    ChallengeTable,
    RatingTable,
    TagTable,
)
from tallymill.streaming.ratings import (
    LatestRatings,
    MovieTopTags,
    RatingDrift,
    UserActivity,
)
from tallymill.streaming.scoring import ClassifierScores
from tallymill.streaming.weblog import DailyTraffic, MediaTopBottom, WeekdayExtremes
from tallymill.weblog.media import DEFAULT_TOP_K

MAX_DISPLAY_ROWS = 50

# Streaming tables and their Parquet input schemas. None means the input is text lines.
LIVE_TABLES = {
    "parsed-log": (AccessLogTable, None),
    "parsed-ratings": (RatingTable, None),
    "parsed-tags": (TagTable, None),
    "parsed-challenges": (ChallengeTable, None),
    "daily-traffic": (DailyTraffic, None),
    "weekday-extremes": (WeekdayExtremes, None),
    "media-top-bottom": (MediaTopBottom, None),
    "rating-drift": (RatingDrift, None),
    "latest-ratings": (LatestRatings, tables.RATINGS_SCHEMA),
    "user-activity": (UserActivity, tables.RATINGS_SCHEMA),
    "movie-top-tags": (MovieTopTags, tables.TAGS_SCHEMA),
    "classifier-scores": (ClassifierScores, tables.CHALLENGES_SCHEMA),
}
TABLES_REQUIRING_HISTORY = ("rating-drift", "classifier-scores")


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``tallymill.plans``, keyed by name."""
    return {
        name: function
        for module in (weblog, ratings, recommenders, classifiers, ingest, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _log_mining(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the maximum and minimum daily traffic per weekday, and the most and least requested videos."""
    return (
        run_log_mining(spark, args.log, args.output, args.extension, args.top)
        .summary()
        .sort("report", "position")
    )


def _recommendation(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cross-validate two recommenders by user cohort, and describe the largest movie clusters by their tags."""
    configs = {
        name: replace(config, seed=args.seed)
        for name, config in RecommendationSettings().configs.items()
    }
    settings = RecommendationSettings(
        configs, args.folds, args.cohort_fraction, args.clusters, seed=args.seed
    )
    return (
        run_recommendation(spark, args.ratings, args.tags, args.output, settings)
        .summary()
        .sort("split")
    )


def _classification(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune classifiers on a sample, refit the best models on all training rows, and compare them on the test set."""
    families = [family for family in MODEL_FAMILIES if family.name in args.models]
    options = families, args.sample_fraction, args.features, args.seed
    return (
        run_classification(spark, args.train, args.test, args.output, *options)
        .summary()
        .sort("model")
    )


def _tune(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run only hyperparameter tuning on a sample, and save the result as best_parameters."""
    return run_tuning(spark, args.train, args.test, args.output).sort("model")


def _compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit the classifiers on all training rows with saved or default parameters and compare them, without tuning."""
    params = (
        read_parameters(spark.read.parquet(args.parameters))
        if args.parameters
        else None
    )
    return run_comparison(spark, args.train, args.test, args.output, params).sort(
        "model"
    )


def _upsert_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert incoming rating files into a store that keeps the latest rating per user and movie."""
    store = RatingStore(spark, args.store)
    if args.start_from:
        store.start_from(load_ratings(spark, args.start_from))
    store.upsert(load_lines(spark, args.deliveries))


def _count_media(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the stored request counts per day and video from unprocessed log files."""
    DailyMediaCounts(spark, args.store, args.extension).catch_up(args.log)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a streaming table from new files in the input directory."""
    table_cls, schema = LIVE_TABLES[args.table]
    history_args = (
        [spark.read.parquet(args.history)]
        if args.table in TABLES_REQUIRING_HISTORY
        else []
    )
    stream_df = (
        tables.stream_parquet(spark, args.input, schema)
        if schema
        else follow_lines(spark, args.input)
    )
    table_cls(spark, args.output, *history_args).start(
        stream_df, args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query over a data directory."""
    query = named_queries()[args.name]
    options = (
        {"output": args.output}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(spark, args.data_dir, **options)
    return publish(result_df, args.save) if args.save else result_df


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, **path_args: str
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        sub.set_defaults(run=handler)
        for arg_name, help_text in path_args.items():
            sub.add_argument(arg_name, help=help_text)
        return sub

    log_help = "plain or gzip log files, or a Parquet table of lines"
    output_help = "folder for the results; give it again to resume after a stop"
    store_help = "folder of the stored table"

    sub = add_command("log-mining", _log_mining, log=log_help, output=output_help)
    sub.add_argument(
        "--extension", default=VIDEO_EXTENSION, help="what counts as a video"
    )
    sub.add_argument(
        "--top", type=int, default=DEFAULT_TOP_K, help="length of both video lists"
    )

    csv_help = "CSV files with headers, or a Parquet table"
    defaults = RecommendationSettings()
    sub = add_command(
        "recommendation",
        _recommendation,
        ratings=csv_help,
        tags=csv_help,
        output=output_help,
    )
    sub.add_argument(
        "--folds", type=int, default=defaults.n_folds, help="cross-validation folds"
    )
    sub.add_argument(
        "--cohort-fraction",
        type=float,
        default=defaults.cohort_fraction,
        help="users in each cohort",
    )
    sub.add_argument(
        "--clusters",
        type=int,
        default=defaults.n_clusters,
        help="number of movie clusters",
    )
    sub.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of the folds and models"
    )

    examples_help = (
        "headerless CSV files with the label last, or a Parquet table with row_id"
    )
    model_names = [family.name for family in MODEL_FAMILIES]
    sub = add_command(
        "classification",
        _classification,
        train=examples_help,
        test=examples_help,
        output=output_help,
    )
    sub.add_argument(
        "--models",
        nargs="+",
        choices=model_names,
        default=model_names,
        help="classifiers to tune",
    )
    sub.add_argument(
        "--sample-fraction",
        type=float,
        default=SAMPLE_FRACTION,
        help="share of rows used for tuning",
    )
    sub.add_argument(
        "--features",
        type=int,
        help="features per CSV line, if not those of most training lines",
    )
    sub.add_argument(
        "--seed",
        type=int,
        default=DEFAULT_SEED,
        help="seed of the samples, folds and models",
    )

    add_command(
        "tune", _tune, train=examples_help, test=examples_help, output=output_help
    )

    sub = add_command(
        "compare", _compare, train=examples_help, test=examples_help, output=output_help
    )
    sub.add_argument(
        "--parameters",
        metavar="PATH",
        help="the table best_parameters that 'tune' wrote",
    )

    sub = add_command(
        "upsert-ratings",
        _upsert_ratings,
        deliveries="CSV files, or a Parquet table of lines",
        store=store_help,
    )
    sub.add_argument("--start-from", help=f"ratings that fill a new store: {csv_help}")

    sub = add_command("count-media", _count_media, log=log_help, store=store_help)
    sub.add_argument(
        "--extension", default=VIDEO_EXTENSION, help="what counts as a video"
    )

    sub = add_command("follow", _follow)
    sub.add_argument("table", choices=LIVE_TABLES)
    sub.add_argument("input", help="folder in which files arrive")
    sub.add_argument("output", help=store_help)
    sub.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and poll this often, such as '1 minute'",
    )
    sub.add_argument(
        "--history",
        help=f"Parquet table of past ratings or training rows, for {', '.join(TABLES_REQUIRING_HISTORY)}",
    )

    sub = add_command("query", _query)
    sub.add_argument(
        "name",
        choices=named_queries(),
        metavar="name",
        help="see the command 'queries'",
    )
    sub.add_argument("data_dir", help="folder with the input tables")
    sub.add_argument(
        "--output", help="folder for the tables and models that the query stores"
    )
    sub.add_argument(
        "--save", metavar="PATH", help="new folder to write the returned rows to"
    )

    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in named_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    if (
        args.command == "follow"
        and args.table in TABLES_REQUIRING_HISTORY
        and not args.history
    ):
        parser.error(f"{args.table} needs --history")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    try:
        result_df = args.run(spark or build_session(f"tallymill {args.command}"), args)
    except (FileExistsError, InputError) as exc:
        parser.exit(1, f"{exc}\n")
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)
