"""Generate the ten input tables for a small station network, covering every kind of bad data the library must handle.

All data is synthetic, including the corrupted files and the providers' error responses.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math
import random
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from stationcast.forests.trees import Trees
from stationcast.queries.snapshot import NOW
from stationcast.schemas import (
    DAILY_VARIABLES,
    FEATURES,
    HOURLY_FEEDS,
    INPUT_SCHEMAS,
    LAG_COLUMNS,
)
from tests.support import create_arrow_table, date_from_today

REGISTERED_STATION_IDS = (
    *(
        "mill",
        "MILL",
        "mill ",
        "",
        "café",
        "cafe\u0301",
        "a/b=c%20*",
        'say "hi", all',
        "_hidden",
        "null",
    ),
    *("\U0001f32b", "～", "007", "very-long-" * 30, "quay", "park", "ridge", "depot"),
)
STATION_IDS = (*REGISTERED_STATION_IDS, "stranger")
CITIES = ("Northport", "Old, Town", ' "Bay" 湾 ', "", "NaN", "back\\slash")
TIMEZONES = (
    "Asia/Shanghai",
    "America/Los_Angeles",
    "Pacific/Kiritimati",
    "Asia/Kathmandu",
    "Asia/Kolkata",
    "Mars/Base",
)

# Two provider IDs that would collide if cast to DOUBLE, plus a few ordinary ones.
API_IDS = (2**63 - 1, 2**63 - 2, 1, 2, 3, 4, 5, 6, None)

EDGE_CASE_TIMESTAMPS = (
    *(
        "",
        " ",
        "n/a",
        "2024-02-30",
        "2024-11-03 24:00",
        "2024-11-03 7:00",
        "24-11-03",
        "2024-11",
        "0000-01-01",
    ),
    *(
        "2024-11-03Z",
        "2024-11-03T10:00+18:01",
        "2024-11-03 10:00:60",
        "2024-11-03 10:00:00.5",
        "\t2024-11-03",
    ),
    *(
        "２０２４-11-03",
        " 2024/11-3 ",
        "2024-02-29T23:59:59-18:00",
        "2024-11-03T00:10-00:30",
        "1582-10-10",
        "0001-01-02",
    ),
    *("1899-12-31 23:00", "9999-12-30 12:00"),
)
EDGE_CASE_NUMBERS = (
    *(
        "",
        " ",
        "-",
        "NaN",
        "Infinity",
        "1d",
        "2f",
        "0x1p3",
        "<5",
        "1e999",
        "1e",
        ".",
        "1_0",
        "\t7",
        "７",
    ),
    *("5.", ".5", " +12 ", "-999", "1E2", "1e-999", "007"),
)
EDGE_CASE_BODIES = (
    *(
        None,
        "",
        " ",
        "null",
        "[]",
        "7",
        '"hourly"',
        "{}",
        "<html>hourly</html>",
        "{'hourly': {}}",
        '{"hourly": {}} x',
    ),
    *(
        '{"hourly": {}}{}',
        '[{"hourly": {}, "daily": {}, "status": "ok"}]',
        '{"limits": {"hourly": {"time": []}}}',
    ),
    *(
        '{"hourly": [], "daily": [], "status": ["ok"]}',
        '{"hourly": "", "daily": "", "status": "ok", "data": ""}',
    ),
    *(
        '{"hourly": null, "daily": 3, "status": "OK"}',
        '{"Hourly": {}, "DAILY": {}, "Status": "ok"}',
    ),
    *(
        '{"hourly": {}, "daily": {}, "status": "ok"}',
        '{"hourly": {"time": "2024-11-01"}, "daily": {"time": null}}',
    ),
    *(
        '{"status": "error", "data": "Over quota"}',
        '{"status": "ok", "data": {"time": [], "iaqi": 4}}',
    ),
)
EDGE_CASE_ELEMENTS = (None, None, "12", "NaN", "", True, [1], {"v": 1}, 10**25, -0.0)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write the ten input tables as Parquet files with shuffled rows."""
    generator = _RowGenerator(seed)
    for name, schema in INPUT_SCHEMAS.items():
        rows = list(getattr(generator, name)())
        generator.shuffle(rows)
        pq.write_table(create_arrow_table(schema, rows), output_dir / f"{name}.parquet")


class _RowGenerator(random.Random):
    """Seeded row generator with one method per input table, named after that table."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self.home = {station: self.choice(CITIES) for station in STATION_IDS}
        self.history = dict(
            zip(STATION_IDS, itertools.cycle((70, 45, 60, 50, 22, 40, 35, 19, 2)))
        )

    def stations(self) -> Iterator[tuple]:
        for index, station in enumerate(REGISTERED_STATION_IDS):
            path = self.mostly(
                f"sensors/{index}.csv",
                (None, "sensors/0.csv", "sensors/gone.csv"),
                0.25,
            )
            name = self.mostly(station.title(), (None, "<b>, ü"))
            yield station, self.home[station], name, 1.0, 2.0, self.choice(
                TIMEZONES
            ), self.choice(API_IDS), path

    def sensor_files(self) -> Iterator[tuple]:
        invalid_contents = [
            None,
            b"",
            b"\xef\xbb\xbf\r\n\n",
            b"date,pm25",
            b"date;pm25\n2024-11-01;4",
            b" \ndate,pm25\n",
        ]
        for index in range(len(REGISTERED_STATION_IDS) + 2):
            column_generators = {
                self.choice(("date", " Time ", '"TIMESTAMP"', "日期")): self.time_text,
                self.choice(("pm25", " PM2.5", "PM₂.₅", '"pm 2.5"')): self.number_text,
                '"note, ""free"""': lambda: self.choice(
                    ("", '"a,b"', '"""x"",y"', '5" pipe', "�")
                ),
                self.choice(("datetime", "pm2_5", "pm10")): self.number_text,
            }
            header = [
                *self.sample(list(column_generators)[:3], 3),
                list(column_generators)[3],
            ]
            content = self.csv(
                header,
                ([column_generators[name]() for name in header] for _ in range(120)),
            ).encode()
            for _ in range(12):
                offset = self.randrange(len(content))
                content = (
                    content[:offset]
                    + self.choice((b"\xff", b"\xc3", b"\xe2\x82", b"\xed\xa0\x80"))
                    + content[offset:]
                )
            yield f"sensors/{index}.csv", (
                invalid_contents.pop() if index % 3 == 2 else content
            )

    def sensor_readings(self) -> Iterator[tuple]:
        for _ in range(3_000):
            station = self.mostly(self.choice(STATION_IDS), ("mill", "mill", None), 0.4)
            raw_fields = self.mostly(self.time_text(), [None], 0.02), self.mostly(
                self.number_text(), [None], 0.02
            )
            yield from self.copies(self.new_id(), station, *raw_fields, self.instant())

    def hourly_payloads(self) -> Iterator[tuple]:
        feeds = {**HOURLY_FEEDS, "pollen": ("pm10",)}
        for station, request_id, feed in itertools.product(
            STATION_IDS[:-2] + STATION_IDS[-1:], "abc", feeds
        ):
            for _ in range(
                self.choice((0, 1, 1, 2, 3))
                if feed in HOURLY_FEEDS
                else self.random() < 0.1
            ):
                start = dt.datetime(2024, 11, self.choice((2, 3, 3, 4)))
                hours = [
                    start + dt.timedelta(hours=hour)
                    for hour in range(self.choice((30, 72, 96)))
                ]
                times = [
                    f"{hour:%Y-%m-%dT%H:%M}"
                    for hour in hours
                    for _ in range(self.mostly(1, (0, 2), 0.02))
                ]
                body = self.body(
                    {
                        "hourly": self.series(
                            times, (*feeds[feed], "ozone", "visibility")
                        )
                    }
                )
                yield from self.copies(
                    self.new_id(),
                    request_id,
                    station,
                    feed,
                    self.randint(1, 4),
                    self.instant(),
                    body,
                )

    def daily_payloads(self) -> Iterator[tuple]:
        for station, _ in itertools.product((*STATION_IDS, None), range(8)):
            start_offset = self.randint(-12, -1)
            forecast = {
                "daily": self.series(
                    [str(date_from_today(start_offset + n % 9)) for n in range(10)],
                    DAILY_VARIABLES,
                )
            }
            feed = self.mostly("daily", ["Daily"])
            yield from self.copies(
                self.new_id(), station, None, feed, self.instant(), self.body(forecast)
            )
        for api_id, _ in itertools.product((*API_IDS, 99), range(30)):
            reading = self.mostly(
                self.randint(0, 300), (self.number_text(), *EDGE_CASE_ELEMENTS), 0.3
            )
            data = {
                "iaqi": {"pm25": {"v": reading}},
                "time": {"s": self.mostly(self.time_text(), EDGE_CASE_ELEMENTS)},
            }
            body = self.body(
                {"status": self.mostly("ok", ("error", "ok ", None)), "data": data}
            )
            station = self.choice((None, "mill"))
            yield from self.copies(
                self.new_id(), station, api_id, "observation", self.instant(), body
            )

    def stored_features(self) -> Iterator[tuple]:
        for city, station, offset in self.stored_keys(ahead=12):
            values = [
                self.level(station, offset),
                7.0,
                *(float(self.randint(-3, 9)) for _ in FEATURES[2:]),
            ]
            values = [self.mostly(value, (None, math.nan), 0.006) for value in values]
            for _ in self.copies():
                yield self.new_id(), city, station, date_from_today(offset), *values

    def stored_labels(self) -> Iterator[tuple]:
        for city, station, offset in self.stored_keys(ahead=3):
            label = (
                0.1
                if station == "null"
                else self.level(station, offset) + self.randint(-4, 4)
            )
            for _ in self.copies():
                yield self.new_id(), city, station, date_from_today(
                    offset
                ), self.mostly(label, (None, math.nan))

    def saved_models(self) -> Iterator[tuple]:
        variants = {
            "rf": FEATURES,
            "rf_lag123": (*FEATURES, *LAG_COLUMNS),
            "RF": FEATURES,
        }
        for station, variant in itertools.product(STATION_IDS, variants):
            features = self.sample(
                variants[variant], self.choice((3, len(variants[variant])))
            )
            invalid_features = (
                None,
                [],
                [*features, "pollen"],
                [*features, None],
                [*features, features[0]],
                [features[0].upper(), *features[1:]],
            )
            training_metadata = self.mostly(20, [None]), self.mostly(
                date_from_today(-self.randint(1, 14)), [None]
            )
            forest = self.forest(self.choice((1, 3, 10, 11)), len(features))
            uses_lag = self.mostly(variant != "rf", [None])
            if self.random() < 0.9:
                yield station, variant, self.mostly(
                    features, invalid_features, 0.25
                ), uses_lag, *training_metadata, forest

    def prediction_files(self) -> Iterator[tuple]:
        paths = [
            f"outputs/{station}_predictions.csv"
            for station in (*STATION_IDS[:-3], "RIDGE", "stranger")
        ]
        for path in (*paths, "Outputs/depot_predictions.csv", "outputs/notes.csv"):
            header = self.sample(
                [
                    "date",
                    "pm2_5_pred",
                    self.mostly("pm2_5_true", ("x", "date"), 0.2),
                    "city",
                ],
                4,
            )
            rows = (
                [
                    self.time_text() if name == "date" else self.number_text()
                    for name in header
                ]
                for _ in range(50)
            )
            content = self.csv(
                [
                    self.mostly(name, (name.upper(), f" {name}", f'"{name}"'))
                    for name in header
                ],
                rows,
            )
            yield path, self.mostly(content, (None, "", "date,pm2_5_pred\n"), 0.15)

    def prediction_log(self) -> Iterator[tuple]:
        edge_values = (
            None,
            math.nan,
            -1.0,
            0.0,
            50.0,
            100.0,
            500.0,
            500.5,
            1e-7,
            1e7 / 3,
        )
        for station in STATION_IDS:
            for issue_offset in self.sample(range(-10, 0), 7):
                city = self.mostly(self.home[station], CITIES)
                has_actuals = self.random() < 0.8
                for lead_days in self.sample(range(-17, 10), self.choice((3, 20, 27))):
                    level = self.level(station, issue_offset + lead_days)
                    predicted = self.mostly(
                        level + self.randint(-9, 9), edge_values, 0.2
                    )
                    actual = self.mostly(level, edge_values) if has_actuals else None
                    yield from self.copies(
                        station,
                        city,
                        date_from_today(issue_offset),
                        date_from_today(issue_offset + lead_days),
                        predicted,
                        actual,
                    )

    def mostly(
        self, default: Any, alternatives: Sequence[Any], probability: float = 0.08
    ) -> Any:
        return self.choice(alternatives) if self.random() < probability else default

    def copies(self, *row: Any) -> list[tuple]:
        return [row] * self.mostly(1, (2, 3))

    def new_id(self) -> int:
        return self.randrange(-(2**63), 2**63)

    def instant(self) -> dt.datetime:
        return NOW - dt.timedelta(hours=self.choice((0, 0, 19, 43, 100)))

    def level(self, station: str, offset: int) -> float:
        return float(round(90 + 85 * math.sin(offset * 0.9 + len(station))))

    def time_text(self) -> str:
        timestamp = dt.datetime(2024, 11, 9) - dt.timedelta(
            hours=self.randrange(24 * 20)
        )
        formats = (
            "%Y-%m-%d",
            "%Y/%m/%d %H:%M",
            "%Y-%m-%dT%H:%M:%SZ",
            "%Y-%m-%d %H:%M:%S+08:00",
            "%Y-%m-%dT%H:%M-09:30",
        )
        return self.mostly(
            timestamp.strftime(self.choice(formats)), EDGE_CASE_TIMESTAMPS, 0.1
        )

    def number_text(self) -> str:
        return self.mostly(str(self.randint(0, 1_500) / 10), EDGE_CASE_NUMBERS, 0.15)

    def csv(self, header: list[str], rows: Iterator[list[str]]) -> str:
        def format_row(fields: list[str]) -> str:
            quoted = [
                field if '"' in field else self.mostly(field, [f'"{field}"'])
                for field in fields
            ]
            return ",".join(
                self.mostly(quoted, ([], quoted[:1], [*quoted, "extra"], header))
            )

        prefix = self.choice(("", "\ufeff", "\n", "\ufeff\r\n"))
        line_ending = self.choice(("\n", "\r\n"))
        return (
            prefix
            + line_ending.join([",".join(header), *map(format_row, rows)])
            + self.choice(("", line_ending))
        )

    def series(self, times: list[str], variables: Sequence[str]) -> dict[str, Any]:
        corruption_rate = self.choice((0, 0, 0.05))
        arrays = {
            "time": [
                self.mostly(
                    time, (*EDGE_CASE_TIMESTAMPS, *EDGE_CASE_ELEMENTS), corruption_rate
                )
                for time in times
            ]
        }
        for name in variables:
            values = [
                self.mostly(
                    self.choice((0, 90, 180, 270, 350, 10.5)),
                    EDGE_CASE_ELEMENTS[:-2],
                    corruption_rate,
                )
                for _ in times
            ]
            arrays[name] = self.mostly(
                values, (None, 5, [], values[:7], [*values, 1], [None] * len(values))
            )
        return {name: array for name, array in arrays.items() if self.random() < 0.97}

    def body(self, payload: dict[str, Any]) -> str | None:
        text = json.dumps(payload, indent=self.choice((None, None, 1)))
        return self.mostly(
            text,
            (
                *EDGE_CASE_BODIES,
                text[:-1],
                text[: len(text) // 2],
                text + "}",
                f" {text}\n",
            ),
            0.25,
        )

    def stored_keys(self, ahead: int) -> Iterator[tuple[str, str, int]]:
        for station in STATION_IDS:
            city_override_rate = 0.5 if station == "mill" else 0.03
            for offset in range(
                -self.history[station],
                self.choice((-16, 3, ahead, ahead, ahead, ahead)),
            ):
                for _ in range(self.mostly(1, (0, 0, 2, 3), 0.2)):
                    yield self.mostly(
                        self.home[station], CITIES[:1], city_override_rate
                    ), station, offset

    def forest(self, num_trees: int, num_features: int) -> dict[str, list]:
        nodes = []

        def build_subtree(depth: int) -> int:
            if depth == 0 or self.random() < 0.2:
                value = self.choice(
                    (0.1, 49.9, 50.0, 100.0, 160.0, 510.0, self.uniform(0, 99))
                )
                nodes.append((-1, 0.0, -1, -1, value))
            else:
                children = build_subtree(depth - 1), build_subtree(depth - 1)
                nodes.append(
                    (
                        self.randrange(num_features),
                        self.choice((0.0, 3.0, 7.0, 80.5)),
                        *children,
                        9e9,
                    )
                )
            return len(nodes) - 1

        roots = [build_subtree(self.randint(0, 6)) for _ in range(num_trees)]
        return Trees(roots, *zip(*nodes))._asdict()
