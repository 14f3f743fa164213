"""Input loaders shared by the query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stationcast.forests.catalog import filter_by_variant
from stationcast.operators.training_data import build_labelled_days
from stationcast.schemas import BASELINE_VARIANT, LAG_VARIANT
from stationcast.sources.inputs import Inputs
from stationcast.store.definitions import FEATURES_V2, LABELS_V2


def load_labelled_days(inputs: Inputs) -> DataFrame:
    """Load the stored station-days that have a label and a complete set of features."""
    return build_labelled_days(inputs["stored_labels"], inputs["stored_features"])


def load_stored_tables(inputs: Inputs) -> dict[str, DataFrame]:
    """Load the stored label and feature tables, keyed by the table names that feature views use."""
    return {
        LABELS_V2.name: inputs["stored_labels"],
        FEATURES_V2.name: inputs["stored_features"],
    }


def load_stations_with_sensor(inputs: Inputs) -> DataFrame:
    """Load the feature view's allow-list: the IDs of registered stations with a sensor file configured."""
    return inputs["stations"].dropna(subset=["sensor_csv"]).select("station_id")


def load_baseline_models(inputs: Inputs) -> DataFrame:
    """Load the saved baseline models, which use no lag features."""
    return filter_by_variant(inputs["saved_models"], BASELINE_VARIANT)


def load_lag_models(inputs: Inputs) -> DataFrame:
    """Load the saved models that also use the three previous labels as lag features."""
    return filter_by_variant(inputs["saved_models"], LAG_VARIANT)
