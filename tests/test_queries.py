"""Compare deterministic queries with their reference SQL, and approximate queries with exact values."""

import bisect
import importlib

import pytest
from stationcast.queries import reports_sql, sensors_sql
from tests.support import run_sql


def assert_quantiles(estimates, exact, count_column, quantiles, tolerance):
    group_keys = exact.column_names[:-1]
    values_by_group = {
        tuple(row[key] for key in group_keys): row["sorted_values"]
        for row in exact.to_pylist()
    }
    assert len(estimates) == len(values_by_group)
    for row in estimates.to_pylist():
        values = values_by_group[tuple(row[key] for key in group_keys)]
        assert row[count_column] == len(values)
        for column, quantile in quantiles.items():
            min_rank = bisect.bisect_left(values, row[column]) + 1
            max_rank = bisect.bisect_right(values, row[column])
            rank_tolerance = tolerance * len(values) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


@pytest.mark.parametrize("name", ["approx_reading_quantiles"])
def test_approx_reading_quantiles_are_within_rank_tolerance(outcome, data_dir):
    exact = run_sql(sensors_sql.SORTED_READINGS, data_dir)
    assert_quantiles(
        outcome.rows,
        exact,
        "readings",
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
        tolerance=0.005,
    )


@pytest.mark.parametrize("name", ["approx_error_quantiles"])
def test_approx_error_quantiles_are_within_rank_tolerance(outcome, data_dir):
    exact = run_sql(reports_sql.SORTED_ERRORS, data_dir)
    quantiles = {"error_p10": 0.1, "error_p50": 0.5, "error_p90": 0.9}
    assert_quantiles(outcome.rows, exact, "verified", quantiles, tolerance=0.01)


@pytest.mark.parametrize("name", ["approx_reporting_stations"])
def test_approx_station_counts_are_close_to_exact_counts(outcome, data_dir):
    estimates = outcome.rows.sort_by("date").to_pydict()
    exact = (
        run_sql(sensors_sql.EXACT_REPORTING_STATIONS, data_dir)
        .sort_by("date")
        .to_pydict()
    )
    assert estimates.pop("date") == exact.pop("date")
    assert estimates == {
        name: pytest.approx(counts, rel=0.05, abs=2) for name, counts in exact.items()
    }
