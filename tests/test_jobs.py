"""End-to-end job tests against a persistent store: reruns, restarts, reports, error messages and the CLI."""

import dataclasses
from pathlib import Path

import pytest

from stationcast import cli
from stationcast.queries import feeds_sql, tables, tables_sql
from stationcast.sources.inputs import Inputs
from stationcast.store.commits import CommitLog
from stationcast.store.definitions import FEATURES_V2, LABELS_V2
from stationcast.store.root import Store
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


def test_backfill_is_idempotent_and_reports_failed_requests(
    spark, odd_dir, store, capsys
):
    for _ in range(2):
        tables.backfill_feature_store(spark, odd_dir, store)
    assert_same_rows(
        store.table(FEATURES_V2).read().toArrow(),
        run_sql(tables_sql.BACKFILL_DAILY_FEATURES, odd_dir),
    )
    expected_labels = run_sql(tables_sql.BACKFILL_DAILY_LABELS, odd_dir).drop_columns(
        "change"
    )
    assert_same_rows(store.table(LABELS_V2).read().toArrow(), expected_labels)
    for spec in (FEATURES_V2, LABELS_V2):
        store.table(spec).read().explain()
        assert "Exchange" not in capsys.readouterr().out

    failed_requests_sql = f"""
        SELECT station_id, request_id, count(attempt) FILTER (feed = 'air') = 0 AS air_failed,
            count(attempt) FILTER (feed = 'wx') = 0 AS wx_failed
        FROM ({feeds_sql.FIRST_USABLE_PAYLOAD}) GROUP BY ALL HAVING air_failed OR wx_failed"""
    assert_same_rows(
        store.report("failed_requests").read().toArrow(),
        run_sql(failed_requests_sql, odd_dir),
    )


def test_cli_runs_jobs_in_sequence(spark, sample_dir, tmp_path):
    common_args = [
        "--inputs",
        sample_dir,
        "--store",
        str(tmp_path / "store"),
        "--now",
        "2024-11-05T18:20",
    ]
    for job in ("seed", "forecast"):
        cli.main(["job", job, *common_args])
    predictions_dir = Path(Store(spark, str(tmp_path / "store")).predictions.path())
    before = {
        file.name: file.read_text("utf-8") for file in predictions_dir.glob("*.csv")
    }
    largest_file = max(before, key=lambda name: len(before[name]))
    cli.main(
        [
            "job",
            "forecast",
            *common_args,
            "--back",
            "2",
            "--stations",
            largest_file.removesuffix("_predictions.csv"),
        ]
    )
    after = {
        file.name: file.read_text("utf-8") for file in predictions_dir.glob("*.csv")
    }
    expected_lines = [
        line for line in before.pop(largest_file).splitlines() if line > "2024-11-03"
    ]
    assert after.pop(largest_file).splitlines() == expected_lines
    assert after == before

    cli.main(["job", "dashboard", *common_args, "--out", str(tmp_path / "cards")])
    cards_df = spark.read.parquet(str(tmp_path / "cards"))
    assert cards_df.count() == Inputs(spark, sample_dir)["stations"].count()
    assert (
        cards_df.filter(
            "has_file AND tmr > 0 AND updated_at = '2024-11-05T18:20:00Z'"
        ).count()
        > cards_df.count() / 2
    )


def test_cli_runs_query_and_reports_errors(odd_dir, tmp_path, capsys):
    cli.main(["query", "data_checks", "--inputs", odd_dir, "--today", "2030-01-01"])
    assert "empty_window" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="share no station and day"):
        cli.main(["job", "train", "--inputs", odd_dir, "--store", str(tmp_path)])
