"""Command-line interface for running a scheduled job on a store or a query on a directory of input tables."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stationcast.plans import (
    backfill,
    compare,
    daily,
    live,
    outlook,
    publish,
    service,
    train,
)
from stationcast.queries import (
    datasets,
    feeds,
    models,
    reports,
    sensors,
    streams,
    tables,
    training,
)
from stationcast.runtime import build_session
from stationcast.schemas import BASELINE_VARIANT
from stationcast.settings import FORECAST_DAYS, HINDCAST_DAYS
from stationcast.sources.inputs import Inputs
from stationcast.store.definitions import LABELS_V1, LABELS_V2, TRAINING_VIEW
from stationcast.store.root import Store

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (sensors, feeds, tables, datasets, training, models, reports, streams)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}


@dataclass(frozen=True)
class Jobs:
    """Scheduled jobs. Raw data is read from ``inputs``; tables and models are read from and written to ``store``."""

    inputs: Inputs
    store: Store
    today: dt.date
    now: dt.datetime
    allowed: Sequence[str] | None = None
    back: int = HINDCAST_DAYS
    ahead: int = FORECAST_DAYS
    time_formats: Sequence[str] = ()

    def seed(self) -> None:
        """Seed an empty store with the stored tables and saved models from the inputs."""
        backfill.seed_tables(
            self.store, self.inputs["stored_features"], self.inputs["stored_labels"]
        )
        train.seed_models(self.store, self.inputs["saved_models"])

    def backfill(self) -> DataFrame:
        """Backfill daily features and labels from hourly API responses and sensor files."""
        return backfill.backfill(self.store, *self._raw_inputs(), self.time_formats)

    def ingest(self) -> DataFrame:
        """Ingest the daily run's weather forecasts and spot observations."""
        daily.ingest(self.store, self.inputs["stations"], self.inputs["daily_payloads"])
        return daily.version_1_days(self.store)

    def promote(self) -> DataFrame:
        """Build a merged label table, falling back to spot observations for days with no daily mean."""
        daily_means = self.store.table(LABELS_V2).read()
        spot_labels = self.store.table(LABELS_V1).read()
        return daily.promote_spot_labels(
            self.store, self.inputs["stations"], daily_means, spot_labels
        )

    def catch_up(self) -> None:
        """Stream landed hourly responses and sensor records into the store, and promote the spot observations."""
        live.catch_up(self.store, self.inputs)

    def train(self) -> DataFrame:
        """Train a baseline model for each station."""
        return train.train_baselines(
            self.store, self._labels(), self._features(), self.allowed
        )

    def train_from_view(self) -> DataFrame:
        """Train a baseline model for each station on data from the feature view."""
        return train.train_from_view(self.store, TRAINING_VIEW, allowed=self.allowed)

    def retrain(self) -> DataFrame:
        """Retrain only the baseline models that are missing, incompatible or stale."""
        return train.retrain_stale(self.store, self._labels(), self._features())

    def compare(self) -> DataFrame:
        """Train a lag model for each baseline and report which performs better."""
        baselines = self.store.models.load(BASELINE_VARIANT)
        return compare.compare_with_lags(
            self.store, self._labels(), self._features(), baselines, self.allowed
        )

    def tune(self) -> DataFrame:
        """Tune each station's lags and forest hyperparameters, and save the best model."""
        return train.tune(self.store, self._labels(), self._features())

    def pool(self) -> DataFrame:
        """Train one pooled model across all stations."""
        return train.train_pooled(
            self.store,
            self.inputs["stations"],
            self._labels(),
            self._features(),
            self.today,
        )

    def forecast(self) -> DataFrame:
        """Score the hindcast and forecast windows, and publish the prediction files."""
        stations = self.inputs["stations"]
        return service.forecast_from_store(
            self.store, stations, self.today, self.back, self.ahead, self.allowed
        )

    def forecast_best(self) -> DataFrame:
        """Publish each station's 7-day forecast using the better of its baseline and lag models."""
        return outlook.forecast_with_best_models(
            self.store, *self._current_tables(), self.today
        )

    def forecast_network(self) -> DataFrame:
        """Publish each station's 7-day forecast using its tuned model, falling back to the pooled model."""
        return outlook.forecast_whole_network(
            self.store, *self._current_tables(), self.today
        )

    def dashboard(self) -> DataFrame:
        """Build one dashboard card per station from the published prediction files."""
        stations = self.inputs["stations"]
        files = self.store.predictions.files(stations)
        return publish.refresh_dashboard(
            self.store, stations, files, self.today, self.now
        )

    def service(self) -> DataFrame:
        """Run backfill, train, forecast and dashboard in sequence."""
        options = {
            "back": self.back,
            "ahead": self.ahead,
            "time_formats": self.time_formats,
        }
        return service.run_service(
            self.store, *self._raw_inputs(), self.today, self.now, **options
        ).cards

    def superseded(self) -> DataFrame:
        """List the store directories that can be deleted once all running jobs have finished."""
        return self.store.spark.createDataFrame(
            [(path,) for path in self.store.superseded()], "path STRING"
        )

    def _raw_inputs(self) -> list[DataFrame]:
        return [
            self.inputs[name]
            for name in ("stations", "sensor_files", "hourly_payloads")
        ]

    def _current_tables(self) -> list[DataFrame]:
        """Return the stations, the features that match each station's current city, and the labels."""
        stations = self.inputs["stations"]
        return [
            stations,
            self._features().join(stations, ["city", "station_id"], "left_semi"),
            self._labels(),
        ]

    def _labels(self) -> DataFrame:
        return live.freshest_labels(self.store)

    def _features(self) -> DataFrame:
        return live.freshest_features(self.store)


JOBS = {
    name: job
    for name, job in vars(Jobs).items()
    if inspect.isfunction(job) and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then write its result to ``--out`` or show its first rows."""
    args = _build_parser().parse_args(argv)
    spark = build_session(f"stationcast {args.name}")
    store = Store(spark, args.store) if args.store else None
    now = args.now or dt.datetime.now(dt.UTC)
    today = args.today or now.date()
    window_args = {
        name: getattr(args, name)
        for name in ("back", "ahead")
        if getattr(args, name) is not None
    }
    kwargs = {
        "store": store,
        "today": today,
        "now": now,
        "allowed": args.stations,
        **window_args,
    }
    try:
        if args.kind == "job":
            result = JOBS[args.name](
                Jobs(
                    Inputs(spark, args.inputs), time_formats=args.time_formats, **kwargs
                )
            )
        else:
            query_params = (
                kwargs.keys() & inspect.signature(QUERIES[args.name]).parameters.keys()
            )
            result = QUERIES[args.name](
                spark, args.inputs, **{name: kwargs[name] for name in query_params}
            )
    except (train.NoTrainingRows, FileNotFoundError) as error:
        raise SystemExit(str(error)) from error
    if result is None:
        return
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationcast", description=__doc__)
    kind_parsers = parser.add_subparsers(dest="kind", required=True)
    for kind, commands in (("job", JOBS), ("query", QUERIES)):
        command_parsers = kind_parsers.add_parser(kind).add_subparsers(
            dest="name", required=True, metavar="NAME"
        )
        for name, function in commands.items():
            command = command_parsers.add_parser(
                name, help=function.__doc__, description=function.__doc__
            )
            command.add_argument(
                "--inputs", required=True, help="the folder of input tables"
            )
            command.add_argument(
                "--store",
                required=kind == "job",
                help="the folder of tables, models and reports",
            )
            command.add_argument(
                "--now", type=_instant, help="an ISO time, UTC unless it has an offset"
            )
            command.add_argument(
                "--today",
                type=dt.date.fromisoformat,
                help="defaults to the day of --now",
            )
            command.add_argument(
                "--stations",
                nargs="*",
                help="train, compare or forecast only these station ids",
            )
            command.add_argument(
                "--back",
                type=int,
                help="the days of hindcast, or of history to request",
            )
            command.add_argument("--ahead", type=int, help="the days of forecast")
            command.add_argument(
                "--time-formats",
                nargs="*",
                default=(),
                help="further patterns of sensor times",
            )
            command.add_argument(
                "--out", help="a new folder for the whole result, as Parquet"
            )
    return parser


def _instant(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.UTC)
