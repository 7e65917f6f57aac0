"""Command-line interface: ``python -m statloom <command>``. Options are derived from function signatures."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from statloom.plans import (
    cities,
    connections,
    cover,
    experiment,
    explanations,
    faculty,
    listings,
    networks,
    properties,
    shoppers,
    treatment,
    vision,
    weather,
)
from statloom.session import build_session
from statloom.sources.outputs import publish_table
from statloom.sources.tables import query_tables
from statloom.streaming.aggregates import DailySearchMeans, PeriodChanges
from statloom.streaming.anomalies import AnomalyScores
from statloom.streaming.latest import CurrentProfiles, DailyMaxima
from statloom.streaming.listings import ListingMatches
from statloom.streaming.shoppers import ShopperFeatures

JOB_MODULES = (
    cities,
    connections,
    cover,
    experiment,
    explanations,
    faculty,
    listings,
    networks,
    properties,
    shoppers,
    treatment,
    vision,
    weather,
)
STREAMS = {
    "daily-search-means": DailySearchMeans,
    "period-changes": PeriodChanges,
    "daily-maxima": DailyMaxima,
    "current-profiles": CurrentProfiles,
    "shopper-features": ShopperFeatures,
    "listing-matches": ListingMatches,
    "anomaly-scores": AnomalyScores,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def query(
    spark: SparkSession, query_name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query over a directory of Parquet tables."""
    result_df = discover_queries()[query_name](spark, data_dir)
    return publish_table(result_df, output) if output else result_df


def stream(
    spark: SparkSession,
    stream_name: str,
    input_path: str,
    output: str,
    every: str | None = None,
    files_per_batch: int | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Run or resume a streaming job on a directory of Parquet files, until caught up or on a trigger interval.

    Only anomaly-scores accepts a model, which is saved by detect-anomalies.
    """
    job = STREAMS[stream_name](
        spark, output, **({"model_path": model_path} if model_path else {})
    )
    job.start(input_path, files_per_batch, every).awaitTermination()
    return job.result()


COMMANDS = {
    "query": query,
    "sql": query_tables,
    "stream": stream,
    "load-readings": weather.load_readings,
    "weather-report": weather.run_report,
    "load-properties": properties.load_report,
    "load-search-log": experiment.load_search_log,
    "load-connection-logs": connections.load_logs,
    "detect-anomalies": connections.detect_anomalies,
    "treatment-effects": treatment.run_study,
    "match-catalogues": listings.match_catalogues,
    "load-edges": networks.load_edges,
    "predict-populations": cities.predict_populations,
    "train-cover-models": cover.train_models,
    "explain-cover-models": explanations.explain_models,
    "predict-purchases": shoppers.predict_purchases,
    "predict-labels": shoppers.predict_labels,
    "label-images": vision.label_images,
    "extract-staff": faculty.extract_staff,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per entry in ``COMMANDS``."""
    parser = argparse.ArgumentParser(
        prog="statloom", description="Everyday data-science jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    choices = {"query_name": sorted(discover_queries()), "stream_name": list(STREAMS)}
    for name, function in COMMANDS.items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            arg_kwargs = _argument_type_kwargs(parameter.annotation)
            if parameter.name in choices:
                arg_kwargs["choices"] = choices[parameter.name]
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_kwargs)
            elif dataclasses.is_dataclass(parameter.default):
                for field in dataclasses.fields(parameter.default):
                    _add_option(
                        subparser,
                        field.name,
                        getattr(parameter.default, field.name),
                        _argument_type_kwargs(field.type),
                    )
            else:
                _add_option(subparser, parameter.name, parameter.default, arg_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command with logging enabled and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("statloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    function = COMMANDS[options.pop("command")]
    for name, parameter in inspect.signature(function).parameters.items():
        if dataclasses.is_dataclass(parameter.default):
            fields = dataclasses.fields(parameter.default)
            options[name] = type(parameter.default)(
                **{field.name: options.pop(field.name) for field in fields}
            )
    function(spark, **options).show(truncate=40)


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: object, arg_kwargs: dict
) -> None:
    parser.add_argument(
        "--" + name.replace("_", "-"),
        default=default,
        help="default: %(default)s",
        **arg_kwargs
    )


def _argument_type_kwargs(annotation: object) -> dict:
    if get_origin(annotation) is UnionType:
        return _argument_type_kwargs(get_args(annotation)[0])
    if get_origin(annotation) is Sequence:
        return _argument_type_kwargs(get_args(annotation)[0]) | {"nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {"type": date.fromisoformat if annotation is date else annotation}
