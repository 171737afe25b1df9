"""Command-line interface. The master and all other Spark settings come from the launcher."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom import catalog
from fitloom.functions.splits import Split
from fitloom.jobs.classify import classify_messages
from fitloom.jobs.cluster import cluster_listings
from fitloom.jobs.regress import regress_fuel_tests
from fitloom.jobs.run import JobRun
from fitloom.operators import forest, kmeans, ridge, tuning
from fitloom.plans.inputs import FUEL_SPLIT, MESSAGE_SPLIT
from fitloom.sources.datasets import (
    AUTO_MPG,
    AUTO_SPECS,
    DEFAULT_HORSEPOWER,
    TWEETS,
    Dataset,
)
from fitloom.sources.tables import read_path

# Query-specific options of the query command, mapped to the parameter names they can set.
_QUERY_PARAMETERS = {"folder": ("output_dir", "job_dir"), "strict": ("strict",)}

# Additional query-specific options, each with the same name as the parameter it sets.
_QUERY_SETTINGS = {
    "csv_path": {"help": "delivered CSV files to read in place of the csv_lines table"},
    "max_training_rows": {
        "type": int,
        "help": "the most labelled messages that a forest learns from",
    },
    "seed": {"type": int, "help": "which folds and forests to draw"},
    "num_folds": {"type": int, "help": "the number of folds"},
    "seeds": {"type": int, "nargs": "+", "help": "which splits to draw"},
    "train_percent": {"type": int, "help": "the share of ids that train"},
    "period_days": {
        "type": int,
        "help": "how long a forest serves before it is retrained",
    },
    "window": {"type": int, "help": "how many earlier periods a forest learns from"},
}


def build_parser() -> argparse.ArgumentParser:
    job = argparse.ArgumentParser(add_help=False)
    job.add_argument("input", help="a file or a folder of files")
    job.add_argument(
        "output", help="a new folder for predictions, rejected rows and the report"
    )
    job.add_argument(
        "--format",
        choices=["csv", "parquet"],
        default="csv",
        help="default: %(default)s",
    )
    job.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad row instead of setting it aside",
    )

    parser = argparse.ArgumentParser(
        prog="fitloom", description="Prepare data, and train and evaluate models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    classify = subparsers.add_parser(
        "classify", parents=[job], help="tune a sentiment forest on messages"
    )
    for name, values in tuning.CANDIDATES.items():
        classify.add_argument(
            _format_flag(name),
            type=int,
            nargs="+",
            default=values,
            help="default: %(default)s",
        )
    classify.add_argument("--seed", type=int, default=forest.DEFAULT_SEED)
    classify.add_argument(
        "--positive-label",
        help="the one sentiment that is positive; default: all that contain 1",
    )
    classify.add_argument(
        "--num-folds", default=MESSAGE_SPLIT.n_folds, **_QUERY_SETTINGS["num_folds"]
    )
    max_rows_kwargs = _QUERY_SETTINGS["max_training_rows"]
    classify.add_argument(
        "--max-training-rows", default=forest.MAX_TRAINING_ROWS, **max_rows_kwargs
    )
    _add_split_options(classify, MESSAGE_SPLIT)
    classify.set_defaults(command=_classify)

    cluster = subparsers.add_parser(
        "cluster", parents=[job], help="divide car listings into segments"
    )
    cluster.add_argument(
        "--k", type=int, default=kmeans.DEFAULT_K, help="the number of segments"
    )
    cluster.add_argument("--seed", type=int, default=kmeans.DEFAULT_SEED)
    cluster.set_defaults(command=_cluster)

    regress = subparsers.add_parser(
        "regress", parents=[job], help="model miles per gallon from fuel tests"
    )
    regress.add_argument(
        "--reg-param",
        type=float,
        default=ridge.DEFAULT_REG_PARAM,
        help="the ridge penalty",
    )
    regress.add_argument(
        "--unknown-horsepower",
        type=float,
        default=DEFAULT_HORSEPOWER,
        help="the value of a '?'",
    )
    _add_split_options(regress, FUEL_SPLIT)
    regress.set_defaults(command=_regress)

    subparsers.add_parser("list", help="name and describe every query").set_defaults(
        command=_list
    )

    query = subparsers.add_parser(
        "query", help="run one query, or let a stream catch up"
    )
    query.add_argument(
        "name",
        choices=catalog.QUERIES,
        metavar="name",
        help="as given by 'fitloom list'",
    )
    query.add_argument("data_dir", help="the folder that holds the input tables")
    query.add_argument(
        "--output",
        help="a new Parquet table for the result; without it, the first rows are shown",
    )
    query.add_argument(
        "--folder",
        help="where the query keeps its tables and models; a stream resumes from it",
    )
    query.add_argument(
        "--strict",
        action="store_true",
        default=None,
        help="make input_validate fail on a fault",
    )
    for name, kwargs in _QUERY_SETTINGS.items():
        query.add_argument(_format_flag(name), **kwargs)
    query.set_defaults(command=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s\n")
    logging.getLogger("fitloom").setLevel(logging.INFO)
    options.command(options)


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_split_options(parser: argparse.ArgumentParser, default_split: Split) -> None:
    parser.add_argument(
        "--train-percent",
        default=default_split.train_percent,
        **_QUERY_SETTINGS["train_percent"],
    )
    parser.add_argument(
        "--split-seed",
        type=int,
        help="draw another split; without it, every run has the same",
    )


def _classify(options: argparse.Namespace) -> None:
    param_grid = tuning.setting_grid(
        options.num_features, options.num_trees, options.max_depth
    )
    split = Split(options.train_percent, options.num_folds, options.split_seed)
    run, raw_df = _start_job(options, TWEETS)
    classify_messages(
        run,
        raw_df,
        param_grid,
        options.seed,
        options.positive_label,
        split,
        options.max_training_rows,
    )


def _cluster(options: argparse.Namespace) -> None:
    cluster_listings(*_start_job(options, AUTO_SPECS), options.k, options.seed)


def _regress(options: argparse.Namespace) -> None:
    split = Split(options.train_percent, seed=options.split_seed)
    regress_fuel_tests(
        *_start_job(options, AUTO_MPG),
        options.reg_param,
        options.unknown_horsepower,
        split,
    )


def _list(_: argparse.Namespace) -> None:
    width = max(map(len, catalog.QUERIES))
    for topic, queries in catalog.QUERIES_BY_TOPIC.items():
        print(topic)
        for query in queries:
            print(f"  {query.__name__:{width}}  {catalog.get_description(query)}")


def _query(options: argparse.Namespace) -> None:
    query = catalog.QUERIES[options.name]
    kwargs = {}
    for option in (*_QUERY_PARAMETERS, *_QUERY_SETTINGS):
        if (value := getattr(options, option)) is not None:
            parameter = catalog.find_first_parameter(
                query, _QUERY_PARAMETERS.get(option, [option])
            )
            if parameter is None:
                raise SystemExit(f"{options.name} takes no {_format_flag(option)}.")
            kwargs[parameter] = value
    result = query(_get_spark_session(options.name), options.data_dir, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _start_job(
    options: argparse.Namespace, dataset: Dataset
) -> tuple[JobRun, DataFrame]:
    spark = _get_spark_session(dataset.name)
    return JobRun(spark, options.output, options.strict), read_path(
        spark, options.input, dataset, options.format
    )


def _get_spark_session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"fitloom {name}").getOrCreate()
