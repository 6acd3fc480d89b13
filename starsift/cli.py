"""Reports, statistics and models for business-review data."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.exploration import run_exploration_job
from starsift.jobs.loading import check_dump_fields
from starsift.jobs.month_end import run_month_end
from starsift.jobs.reports import ReportInputs, run_report_job
from starsift.jobs.training import run_recommender_job, run_sentiment_job
from starsift.models.text_features import TextFeatures, stop_list
from starsift.operators.split import DEFAULT_SPLIT, Split
from starsift.plans import (
    classifier,
    places,
    recommending,
    reports,
    trends,
    upkeep,
    users,
    vocabulary,
)
from starsift.session import build_session
from starsift.sources.schemas import ENTITIES
from starsift.sources.tables import Tables, read_stop_words
from starsift.streaming import deliveries, reviews
from starsift.streaming.job import read_landing_stream

_PLAN_MODULES = (
    reports,
    places,
    trends,
    users,
    vocabulary,
    classifier,
    recommending,
    upkeep,
)

# Stream name -> (job class, tables read from --data, CLI options passed after the tables).
_STREAMS = {
    "ingest": (deliveries.IngestStream, (), ()),
    "user-details": (deliveries.UserDetailsStream, ("user_profiles",), ("as_of",)),
    "checkin-peaks": (deliveries.CheckinPeakStream, ("checkins",), ()),
    "sentiment": (deliveries.SentimentStream, (), ("model",)),
    "trending": (reviews.TrendingStream, ("businesses", "checkins"), ("as_of",)),
    "word-counts": (reviews.WordCountStream, ("stop_words",), ()),
    "daily-balance": (reviews.DailyBalanceStream, (), ()),
    "business-ratings": (reviews.BusinessRatingStream, (), ()),
}


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions in :mod:`starsift.plans`, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command and show the first rows of its result, or save the full result as Parquet."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    result = options.run(spark or build_session(f"starsift {options.command}"), options)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=40)


def _reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the nine CSV reports from the four entities as JSON lines."""
    return run_report_job(
        spark,
        _get_dump_paths(options),
        options.output,
        as_of=options.as_of,
        stop_words=read_stop_words(spark, options.stop_words),
        field_names=dict(options.field),
        single_file=options.single_file,
        resume=options.resume,
    )


def _check_dump(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the records that hold each field, and tell whether the jobs would refuse the dump."""
    return check_dump_fields(spark, _get_dump_paths(options), dict(options.field))


def _month_end(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Merge the deliveries into the tables, write the reports anew and show what has changed."""
    tables = Tables(spark, options.data)
    inputs = ReportInputs(*map(tables.entity, ENTITIES), tables.stop_words)
    paths = options.earlier_reports, options.output
    return run_month_end(
        inputs, tables.delivery_lines, *paths, options.as_of, options.resume
    )


def _explore(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the numbers behind every chart from the nine reports."""
    return run_exploration_job(spark, options.reports, options.output)


def _sentiment(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train, save and judge the sentiment classifier."""
    stop_words = stop_list(read_stop_words(spark)) if options.remove_stop_words else ()
    split = Split(seed=options.seed, train_share=options.train_share)
    features = TextFeatures(stop_words=stop_words)
    paths = options.review, options.model
    return run_sentiment_job(spark, *paths, features, split, dict(options.field))


def _recommender(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Train, save and judge the rating model."""
    split = Split(seed=options.seed, train_share=options.train_share)
    paths = options.review, options.model
    return run_recommender_job(
        spark, *paths, split=split, field_names=dict(options.field)
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query over a folder of Parquet tables."""
    query = get_named_queries()[options.name]
    kwargs = {
        name: value for name in ("output", "as_of") if (value := getattr(options, name))
    }
    for name in kwargs.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} takes no {_to_cli_flag(name)}")
    return query(spark, options.data, **kwargs)


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Keep a result current from the Parquet files that land in a folder."""
    job_class, table_names, option_names = _STREAMS[options.name]
    for name in (*option_names, "data") if table_names else option_names:
        if getattr(options, name) is None:
            raise SystemExit(f"{options.name} needs {_to_cli_flag(name)}")
    job = job_class(
        spark,
        options.output,
        *(getattr(Tables(spark, options.data), table) for table in table_names),
        *(getattr(options, name) for name in option_names),
    )
    stream = read_landing_stream(
        spark, options.landing, job.input_schema, options.files_per_batch
    )
    job.start(stream, options.every).awaitTermination()
    return job.result()


def _get_dump_paths(options: argparse.Namespace) -> dict[str, str]:
    return {entity.name: getattr(options, entity.name) for entity in ENTITIES}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsift", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    as_of_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    field_kwargs = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("COLUMN", "FIELD"),
        "help": "read a column from a JSON field of another name",
    }

    def add_command(name: str, run: Callable, **kwargs) -> Callable:
        subparser = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, **kwargs
        )
        subparser.set_defaults(run=run)
        subparser.add_argument(
            "--rows", type=int, default=30, help="how many result rows to show"
        )
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
        return subparser.add_argument

    def add_dump_command(name: str, run: Callable) -> Callable:
        add_arg = add_command(name, run)
        for entity in ENTITIES:
            add_arg(
                f"--{entity.name}",
                required=True,
                help=f"JSON lines of {entity.name} records",
            )
        add_arg("--field", **field_kwargs)
        return add_arg

    add_dump_command("check-dump", _check_dump)

    add_arg = add_dump_command("reports", _reports)
    add_arg("--output", required=True, help="the folder for the nine reports")
    add_arg(
        "--as-of",
        **as_of_kwargs,
        help="the day that ages are counted to (default: today)",
    )
    add_arg(
        "--stop-words",
        help="a file with one word per line (default: Spark's English list)",
    )
    add_arg("--single-file", action="store_true", help="write each report as one file")
    add_arg(
        "--resume",
        action="store_true",
        help="keep complete reports and write the others",
    )

    add_arg = add_command("month-end", _month_end)
    add_arg(
        "--data",
        required=True,
        help="the folder of Parquet tables, with the deliveries",
    )
    add_arg(
        "--earlier-reports",
        required=True,
        help="the folder of the reports to compare with",
    )
    add_arg(
        "--output", required=True, help="the folder for the tables, reports and changes"
    )
    add_arg(
        "--as-of",
        **as_of_kwargs,
        required=True,
        help="the day that ages are counted to",
    )
    add_arg("--resume", action="store_true", help="go on with a run that was stopped")

    add_arg = add_command("explore", _explore)
    add_arg("--reports", required=True, help="the folder that holds the nine reports")
    add_arg("--output", required=True, help="the folder for the data sets")

    for name, run in (("sentiment", _sentiment), ("recommender", _recommender)):
        add_arg = add_command(name, run)
        add_arg("--review", required=True, help="JSON lines of review records")
        add_arg("--model", required=True, help="the folder to save the model in")
        add_arg("--field", **field_kwargs)
        add_arg(
            "--seed", type=int, default=DEFAULT_SPLIT.seed, help="the seed of the split"
        )
        add_arg(
            "--train-share",
            type=float,
            default=DEFAULT_SPLIT.train_share,
            help="from 0 to 1",
        )
        if run is _sentiment:
            add_arg(
                "--remove-stop-words",
                action="store_true",
                help="drop them before hashing",
            )

    query_help = "\n".join(
        f"  {name:28} {query.__doc__}" for name, query in get_named_queries().items()
    )
    add_arg = add_command(
        "query",
        _query,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add_arg(
        "name",
        choices=get_named_queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    add_arg("--data", required=True, help="the folder of Parquet tables")
    add_arg(
        "--output",
        help="where a query that stores reports, tables or a model puts them",
    )
    add_arg(
        "--as-of",
        **as_of_kwargs,
        help="the day that ages are counted to (default: the dump's day)",
    )

    add_arg = add_command("stream", _stream)
    add_arg("name", choices=_STREAMS)
    add_arg("--landing", required=True, help="the folder in which input files arrive")
    add_arg(
        "--output", required=True, help="the folder for the job's tables and checkpoint"
    )
    add_arg("--data", help="the folder of Parquet tables that the job starts from")
    add_arg("--model", help="the folder of the saved classifier")
    add_arg("--as-of", **as_of_kwargs, help="the day that ages are counted to")
    add_arg("--every", help="keep running, with a batch this often, such as '1 minute'")
    add_arg("--files-per-batch", type=int, help="the most files to take in one batch")
    return parser
