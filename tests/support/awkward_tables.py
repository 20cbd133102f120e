"""Small input tables that cover edge cases. All rows, names and malformed strings are synthetic.

Timestamps fall on or within one microsecond of window boundaries and span the epoch. A third of the rows share one
hot key, ``seq`` values tie across feeds, and null, NaN and infinite values appear in every column that allows them.
Rows are written in random order.
"""

import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from millrace.sources.tables import SCHEMAS, table_path

SECOND = 1_000_000
NAN, INF = float("nan"), float("inf")

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "SMALLINT": pa.int16(),
    "FLOAT": pa.float32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_LOG_LENGTH = 1500
_WORDS = [
    "a",
    "a",
    "a",
    "b",
    "B",
    "",
    "",
    "stop",
    "tab\there",
    "no\u00a0break",
    "café",
    "cafe\u0301",
    "水",
]


def arrow_schema(table: str) -> pa.Schema:
    """Return the declared schema of an input table as an Arrow schema."""
    return pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, SCHEMAS[table].split(","))
    )


def write_input(data_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Write an input table as Parquet. Omitted columns are null, and timestamps are epoch microseconds."""
    pq.write_table(
        pa.Table.from_pylist(list(rows), arrow_schema(table)),
        table_path(str(data_dir), table),
    )


def write_edge_case_tables(
    data_dir: Path, seed: int, *, steady_log_clock: bool = True
) -> Path:
    """Write all input tables to ``data_dir``. If ``steady_log_clock`` is false, ``arrived_at`` is also out of order."""
    generator = _TableGenerator(seed, steady_log_clock)
    for table in SCHEMAS:
        rows = getattr(generator, table)()
        generator.random.shuffle(rows)
        write_input(data_dir, table, rows)
    return data_dir


class _TableGenerator:
    def __init__(self, seed: int, steady_log_clock: bool):
        self.random = random.Random(seed)
        self.arrivals, clock = [], -9000 * SECOND
        for _ in range(_LOG_LENGTH):
            clock += (
                self.random.choices([0, 5, 10, 60, 600], [60, 25, 8, 5, 2])[0] * SECOND
            )
            self.arrivals.append(
                clock
                if steady_log_clock
                else clock - self.mostly(0, [5, 300, 7200], 0.2) * SECOND
            )

    def mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.08
    ) -> object:
        return (
            self.random.choice(edge_cases)
            if self.random.random() < edge_case_rate
            else default
        )

    def feed(
        self, num_rows: int, make_fields: Callable[[int, int], dict]
    ) -> list[dict]:
        offsets = self.random.sample(range(_LOG_LENGTH), num_rows)
        return [
            {
                "seq": offset * 7 - 100,
                "arrived_at": self.arrivals[offset],
                **make_fields(offset, self.arrivals[offset]),
            }
            for offset in offsets
        ]

    def event_time(self, arrived_at: int) -> int | None:
        lag = self.mostly(
            self.random.choice([0, 0, 5]),
            [-5, 10, 20, 25, 60, 65, 600, 665, 1800, 2405, 9000],
            0.3,
        )
        return self.mostly(
            arrived_at - lag * SECOND + self.mostly(0, [-1, 1, 500_000], 0.15),
            [None],
            0.03,
        )

    def key(self) -> int | None:
        return self.random.choice([7, 7, 7, 1, 2, -3, 0, 2**62 + 1, None])

    def ride_id(self, offset: int) -> int:
        return self.mostly(
            offset // 6 - self.mostly(self.random.randrange(3), [30, 120], 0.2),
            [500],
            0.25,
        )

    def money(self) -> float | None:
        return self.mostly(
            self.random.choice([0.0, 0.125, 1.005, 2.5, 2.5, 17.3, -0.125]),
            [None, NAN, INF, 1.5e-4],
        )

    def position(self, prefix: str) -> dict:
        lon = self.mostly(self.random.uniform(-74.05, -73.7), [-73.875, -73.99], 0.4)
        lat = self.mostly(self.random.uniform(40.5, 41.0), [40.75, 40.5, 41.0], 0.4)
        return {
            f"{prefix}_lon": self.mostly(
                lon, [None, NAN, -INF, 0.0, 73.9, -74.05, -73.7, -180.0, 3e38]
            ),
            f"{prefix}_lat": self.mostly(
                lat, [None, NAN, INF, 0.0, -40.7, 41.00001, 90.0]
            ),
        }

    def taxi_rides(self) -> list[dict]:
        return self.feed(
            800,
            lambda offset, arrived_at: {
                "ride_id": self.ride_id(offset),
                "is_start": self.random.random() < 0.55,
                "event_time": self.event_time(arrived_at),
                **self.position("start"),
                **self.position("end"),
                "passenger_cnt": self.mostly(
                    self.random.choice([1, 1, 2, 4, 5]), [None, 0, -2, 130]
                ),
                "taxi_id": self.key(),
                "driver_id": self.key(),
            },
        )

    def taxi_fares(self) -> list[dict]:
        return self.feed(
            500,
            lambda offset, arrived_at: {
                "ride_id": self.ride_id(offset),
                "taxi_id": self.key(),
                "driver_id": self.key(),
                "start_time": self.event_time(arrived_at),
                "payment_type": self.mostly(
                    self.random.choice(["CARD", "CASH"]),
                    [None, "", "card", "CARD ", "A,B"],
                ),
                "tip": self.money(),
                "tolls": self.mostly(self.money(), [2147483648.0, 1e7, -0.0]),
                "total_fare": self.money(),
            },
        )

    def card_transactions(self) -> list[dict]:
        typical = [0.5, 0.995, -20.0, 1.0, 25.0, 120.0, 500.0, 500.005, 900.0]
        edge_cases = [None, NAN, INF, -INF, 0.0, 1e13]
        return self.feed(
            900,
            lambda offset, arrived_at: {
                "account_id": self.key(),
                "event_time": self.event_time(arrived_at),
                "amount": self.mostly(self.random.choice(typical), edge_cases),
            },
        )

    def account_profiles(self) -> list[dict]:
        versions = self.feed(
            150,
            lambda offset, arrived_at: {
                "account_id": self.random.choice([7, 7, 1, -3, 0]),
                "event_time": self.event_time(arrived_at),
                "full_name": self.mostly(f"Holder {offset}", [None], 0.2),
                "tier": self.random.choice(["basic", "Gold", None]),
            },
        )
        return versions + versions[:20]

    def sensor_readings(self) -> list[dict]:
        typical = [5.0, 5.5, 45.0, 50.0, 55.0, 55.1, 60.0, 60.1, 65.0, 70.0, 71.3]
        edge_cases = [None, NAN, INF, -999.0]
        return self.feed(
            1200,
            lambda offset, arrived_at: {
                "sensor_id": self.random.choice(["s1", "s1", "S1", "s1 ", "", None]),
                "kind": self.mostly(
                    self.random.choice(["temperature"] * 2 + ["smoke"]),
                    ["battery", "SMOKE", None],
                ),
                "event_time": self.event_time(arrived_at),
                "reading": self.mostly(self.random.choice(typical), edge_cases),
            },
        )

    def text_lines(self) -> list[dict]:
        def make_line() -> str | None:
            return self.mostly(
                " ".join(self.random.choices(_WORDS, k=6)),
                [None, "", " ", "   ", "a\n", " a"],
                0.2,
            )

        return self.feed(200, lambda offset, arrived_at: {"line": make_line()})

    def control_words(self) -> list[dict]:
        def make_word(offset: int) -> str | None:
            return self.mostly(
                ["stop", "b", "", "café"][offset * 4 // _LOG_LENGTH],
                [None, "a ", "a b"],
                0.5,
            )

        return self.feed(300, lambda offset, arrived_at: {"word": make_word(offset)})

    def feed_lines(self) -> list[dict]:
        valid_lines = {
            "rides": "1,START,2024-02-29T07:05:00Z,-73.98765,40.7,-74,40.75,2,40000000001,-5",
            "fares": "1,40000000001,-5,2024-02-29T07:05:00.25Z,CARD,3.3,0,16.50",
        }
        edge_cases = [
            "",
            " 1",
            "+1",
            "1.",
            ".5",
            "1e3",
            "NaN",
            '"1"',
            "007",
            "-0",
            "32768",
            "9" * 19,
            "9" * 40,
            "1,5",
        ]
        edge_cases += [
            "end",
            "END",
            "١",
            "1\u2028",
            "2023-02-29T00:00:00Z",
            "2024-02-29T24:00:00Z",
            "2024-02-29T23:59:60Z",
        ]
        edge_cases += [
            "1969-12-31T23:59:59.999999Z",
            "2024-02-29T00:00:00.1234567Z",
            "1\r2",
            "1\r\n",
            "\n",
            "1\r",
        ]
        rows = []
        for line_id in range(900):
            feed = self.random.choice(list(valid_lines))
            fields = [
                self.mostly(field, edge_cases, 0.1)
                for field in valid_lines[feed].split(",")
            ]
            file_name = f"{feed}-{line_id % 4}" + self.mostly(
                ".csv", [".csv.tmp", ".CSV"]
            )
            line = ("\ufeff" if line_id % 10 == 0 else "") + self.mostly(
                ",".join(fields), edge_cases
            )
            rows.append({"line_id": line_id, "file_name": file_name, "line": line})
        return rows

    def persons(self) -> list[dict]:
        names = [None, "", " Ada ", "Zoë", "null"]
        ages = [None, -1, 17, 18, 999]
        return [{"full_name": name, "age": age} for name in names for age in ages] * 2

    def alert_rules(self) -> list[dict]:
        bounds = [None, NAN, -INF, INF, 0.5, 1.0, 120.0, 500.0]
        return [
            {
                "revision_id": revision_id,
                "rule_id": self.random.randrange(4),
                "valid_from": self.arrivals[self.random.randrange(1, 12) * 120],
                "min_amount": self.random.choice(bounds),
                "max_amount": self.random.choice(bounds),
                "is_enabled": self.random.random() < 0.8,
            }
            for revision_id in range(40)
        ]

    def grid_zones(self) -> list[dict]:
        coordinates = self.random.sample(
            [(x, y) for x in range(25) for y in range(41)], 800
        )
        districts = ["North", "north", "South", None]
        return [
            {
                "zone_id": zone_id,
                "zone_x": x,
                "zone_y": y,
                "zone_name": f"Zone {x}",
                "district": districts[zone_id % 4],
            }
            for zone_id, (x, y) in enumerate(coordinates)
        ]
