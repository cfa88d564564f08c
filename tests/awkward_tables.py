"""Generate a small dataset in which nearly every row is malformed or an edge case.

All data is synthetic, including the malformed text.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from milepost.schemas import MEASURES, REPORT_COLUMNS, TABLES

DEFAULT_CSV_HEADER = (
    "ID,Severity,Start_Time,End_Time,Start_Lat,Start_Lng,Distance(mi),Description,Street,City,State,Country,"
    "Timezone,Temperature(F),Humidity(%),Visibility(mi),Wind_Speed(mph),Weather_Condition"
)

# Timestamps near midnight, year ends, DST transitions, a leap day and the Unix epoch.
_BOUNDARY_TIMESTAMPS = [
    datetime(1969, 12, 31, 23),
    datetime(2020, 2, 29, 22),
    datetime(2022, 3, 13, 1),
    datetime(2022, 11, 6, 0),
    datetime(2022, 12, 30, 23),
    datetime(2022, 12, 31, 23),
    datetime(2023, 3, 12, 1),
    datetime(2023, 6, 20, 22),
]
_BAD_TIMES = [
    "",
    "unknown",
    "2023-02-30 08:15:00",
    "31/12/22 5pm",
    "0000-00-00 00:00:00",
    "2023-01-01 24:00:00",
    "2023",
]
_BAD_NUMBERS = [
    "",
    " ",
    "calm",
    "80%",
    "0.4 mi",
    "38,5",
    "61F",
    "1d",
    "--",
    "0x10",
    "٣",
]
# A city, both sides of the antimeridian, a pole, the origin, and a grid cell boundary prone to float rounding.
_COORDINATES = [
    (40.0, -75.0),
    (-16.5, 179.995),
    (-16.5, -179.995),
    (89.995, 10.0),
    (89.995, -170.0),
    (0.0, 0.0),
    (0.58, 1.14),
]
_CITIES = ["Vorquellin"] * 6 + [
    "vorquellin",
    "Vorquellin ",
    "Élan",
    "Élan",
    "Zed",
    "Ａber",
    "🚧 Works",
    "",
    None,
]
_UNKNOWN_ZONES = ["america/chicago", "UTC", "A/B", None]
_ZONES = ["America/New_York"] * 5 + [
    "America/Chicago",
    "Asia/Kathmandu",
    "Etc/GMT+5",
    *_UNKNOWN_ZONES,
]
_CONDITIONS = ["Clear"] * 4 + [
    "clear",
    "Clear ",
    "Hail, Small",
    'So-called "fog"',
    "Névé",
    "",
    None,
]
_EDGE_CASE_SEVERITY_TEXTS = [
    "2.7",
    " 3 ",
    "-0.5",
    "+4",
    "007",
    "2147483647.9",
    "2147483648",
    "high",
    None,
]
_SEVERITY_TEXTS = ["1", "2", "2", "3", "4", *_EDGE_CASE_SEVERITY_TEXTS]
_DESCRIPTIONS = [
    'say "hi", twice',
    "N\\S ramp\\",
    '"',
    " padded ",
    "#1",
    "",
    "🚧 long, " * 2000,
]
_INVALID_FILE_NAMES = [
    "30-02-2024.csv",
    "2024-01-09.csv",
    "6-1-2024.csv",
    "06-01-2024.CSV",
    "06-01-2024 (1).csv",
    "notes.txt",
]
_ROUTES = [
    "/severity-by-city-weather",
    "/accidents-hourly-state",
    "/weather-impact-severity",
    "/temporal-analysis",
]


class _RowGenerator(random.Random):
    def id(self) -> str | None:
        return self.choices(
            [f"A-{self.randrange(500)}", "hot", "a-1", "", None], [80, 8, 2, 2, 4]
        )[0]

    def time_text(self, timestamp: datetime) -> str:
        text = f"{timestamp:%Y-%m-%d %H:%M:%S}"
        return self.choices(
            [text, f"{text}.999999999", f"  {text}.5 ", self.choice(_BAD_TIMES)],
            [14, 2, 2, 2],
        )[0]

    def number_text(self, value: float) -> str:
        return self.choices(
            [f"{value:.3f}", f" {value:+.3f} ", self.choice(_BAD_NUMBERS)], [17, 2, 1]
        )[0]

    def double(self, low: int, high: int) -> float | None:
        edge_value = self.choice(
            [
                None,
                None,
                None,
                -0.0,
                0.0,
                1e6,
                float("nan"),
                float("inf"),
                float("-inf"),
            ]
        )
        return (
            edge_value
            if self.random() < 0.06
            else self.randrange(low * 2, high * 2) / 2
        )

    def accident(self) -> dict:
        start = self.choice(_BOUNDARY_TIMESTAMPS) + timedelta(
            seconds=self.randrange(8) * 1800 + self.choice([0, 0, 1, 900])
        )
        end = start + timedelta(
            seconds=self.choice(
                [-600, 0, 59, 1800, 1800, 3600, 86_400, 86_401, 3_000_000]
            )
        )
        lat, lng = (
            degrees + self.choice([0, 0, 0.005, -0.005, 0.012, -0.02, 0.05])
            for degrees in self.choice(_COORDINATES)
        )
        return {
            "id": self.id(),
            "severity": self.choice(
                [1, 2, 2, 2, 2, 3, 3, 4, 0, -7, 2_147_483_647, None]
            ),
            "start_time": self.time_text(start),
            "end_time": self.time_text(end),
            "start_lat": self.number_text(lat),
            "start_lng": self.number_text(lng),
            "city": (
                self.choice(_CITIES)
                if self.random() < 0.6
                else f"Town {self.randrange(150)}"
            ),
            "state": self.choice(["JF", "JF", "JF", "JF", "jf", "QB", "QB", "", None]),
            "country": self.choice(["XA"] * 15 + [None]),
            "timezone": self.choice(_ZONES),
            "distance_mi_": self.double(-1, 9),
            "event_date": self.choices(
                [start.date(), start.date() + timedelta(7), None], [18, 1, 1]
            )[0],
        }

    def reading(self) -> dict:
        measures = {name: self.double(-12, 30) for name in MEASURES}
        reading_date = self.choice(
            [None, *(timestamp.date() for timestamp in _BOUNDARY_TIMESTAMPS)]
        )
        return {
            "id": self.id(),
            "start_time": reading_date,
            **measures,
            "weather_condition": self.choice(_CONDITIONS),
        }

    def report(self) -> dict:
        raw_fields = {
            **self.accident(),
            **{
                name: self.number_text(self.randrange(-24, 60) / 2)
                for name in ("distance_mi_", *MEASURES)
            },
            "severity": self.choice(_SEVERITY_TEXTS),
            "description": self.choice(_DESCRIPTIONS),
            "street": self.choice(["Main St", "Main St", "Ørm Rd", '"A"', ""]),
            "weather_condition": self.choice(_CONDITIONS),
        }
        situation_date = date(2023, 9, 28) + timedelta(self.choice([0, 1, 2, 3, 40]))
        fields_with_nulls = {
            name: None if self.random() < 0.04 else raw_fields[name]
            for name in REPORT_COLUMNS
        }
        return {**fields_with_nulls, "situation_date": situation_date}

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        self.shuffle(rows)
        return rows

    def lines(self, header: str, columns: tuple[str, ...]) -> list[str]:
        lines = []
        for _ in range(25):
            report, buffer = self.report(), io.StringIO()
            fields = [report.get(name, "further") for name in columns]
            fields = self.choices(
                [fields, fields[:-3], [*fields, "surplus"]], [8, 1, 1]
            )[0]
            quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
            lines.append(buffer.getvalue())
        return ["", *lines, "   ", header, lines[0], ",,,"]

    def drops(self) -> dict[str, tuple[str, list[str]]]:
        header_fields = DEFAULT_CSV_HEADER.split(",")
        layouts = {
            "29-09-2023.csv": (DEFAULT_CSV_HEADER, REPORT_COLUMNS),
            "31-12-2023.csv": (",".join(reversed(header_fields)), REPORT_COLUMNS[::-1]),
            "01-01-2024.csv": (
                ",".join(f'"{name.upper()}"' for name in header_fields),
                REPORT_COLUMNS,
            ),
            "02-01-2024.csv": (
                DEFAULT_CSV_HEADER.replace("_", " ").replace("City", "[City]:"),
                REPORT_COLUMNS,
            ),
            "03-01-2024.csv": (",".join(header_fields[1:-1]), REPORT_COLUMNS[1:-1]),
            "04-01-2024.csv": (
                f'"A,""b""",{DEFAULT_CSV_HEADER},Émoi;{{x}},Situation Date',
                ("", *REPORT_COLUMNS, "", ""),
            ),
            "05-01-2024.csv": (f"{DEFAULT_CSV_HEADER},", (*REPORT_COLUMNS, "")),
            "01-03-2024.csv": (
                f"{DEFAULT_CSV_HEADER},start.time",
                (*REPORT_COLUMNS, ""),
            ),
        }
        layouts |= dict.fromkeys(
            _INVALID_FILE_NAMES, (DEFAULT_CSV_HEADER, REPORT_COLUMNS)
        )
        files = {
            name: (header, self.lines(header, columns))
            for name, (header, columns) in layouts.items()
        }
        empty_files = {
            "30-09-2023.csv": (DEFAULT_CSV_HEADER, [" "]),
            "29-02-2024.csv": ("ID,Only Here", []),
            "07-01-2024.csv": ("", []),
        }
        return files | empty_files

    def request(self, request_id: int) -> dict:
        invalid_values = ["", "-1", "+1", " 1", "1\n", "1.0", "ten", "٣", "9" * 19]
        return {
            "request_id": request_id,
            "requested_at": datetime(2024, 1, 1),
            "route": self.choice([*_ROUTES * 3, "/Temporal-Analysis", ""]),
            "offset_text": self.choice(
                [
                    None,
                    None,
                    "0",
                    "007",
                    "95",
                    "500",
                    "9" * 18,
                    self.choice(invalid_values),
                ]
            ),
            "limit_text": self.choice(
                [
                    None,
                    None,
                    "0",
                    "1",
                    "0100",
                    "101",
                    "9" * 18,
                    self.choice(invalid_values),
                ]
            ),
        }


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all six tables, keyed by table name."""
    generator = _RowGenerator(seed)
    files = generator.drops()
    lines = [
        (name, line) for name, (_, file_lines) in files.items() for line in file_lines
    ]
    redelivered_report = {
        "id": None,
        "start_time": "2023-06-20 08:00:00",
        "temperature_f_": "0",
        "humidity_pct_": "50.00",
    }
    existing_reading = {
        "id": None,
        "start_time": date(2023, 6, 20),
        "temperature_f_": -0.0,
        "humidity_pct_": 50.0,
    }
    return {
        "drop_files": [
            {
                "file_name": name,
                "header_line": header,
                "arrived_at": datetime(2024, 1, generator.randrange(1, 9)),
            }
            for name, (header, _) in files.items()
        ],
        "drop_lines": [
            {"line_id": 3 * index, "file_name": name, "line_text": line}
            for index, (name, line) in reversed(list(enumerate(lines)))
        ],
        "bronze_accidents": generator.with_repeats(
            [
                *(generator.report() for _ in range(700)),
                {**redelivered_report, "situation_date": date(2023, 10, 1)},
            ]
        ),
        "silver_accidents": generator.with_repeats(
            [generator.accident() for _ in range(800)]
        ),
        "silver_weather": generator.with_repeats(
            [*(generator.reading() for _ in range(600)), existing_reading]
        ),
        "page_requests": [generator.request(request_id) for request_id in range(400)],
    }


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir`` as Parquet; tables missing from ``rows_by_table`` are empty."""
    for name, schema in TABLES.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        # Parquet statistics exclude NaN, so readers that rely on them can return wrong results.
        pq.write_table(table, data_dir / f"{name}.parquet", write_statistics=False)
    return str(data_dir)
