"""Small edge-case source tables with nulls, ties, duplicates, skewed keys and malformed text.

All values are synthetic, including the malformed IDs, names, files and API responses.
"""

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lakeloom import schemas
from tests.support import utc_timestamp

TABLE_SCHEMAS = {
    "checkins": schemas.CHECKINS_SCHEMA,
    "tickets": schemas.TICKETS_SCHEMA,
    "tickets_snapshot": schemas.TICKETS_SCHEMA,
    "weather": schemas.WEATHER_SCHEMA,
    "checkin_files": schemas.CHECKIN_FILES_SCHEMA,
    "weather_responses": schemas.WEATHER_RESPONSES_SCHEMA,
    "flight_delays": schemas.FLIGHT_DELAYS_SCHEMA,
    "control_log": schemas.WATERMARKS_SCHEMA,
}

BAD_IDS = [
    None,
    None,
    None,
    "",
    "007",
    "7.0",
    " 7 ",
    "00",
    "N/A",
    "9999999999",
    "-3",
    "7\n",
    "٧",
    "0" + "9" * 30,
]
NAMES = [
    None,
    "",
    " ",
    "Ana Ruiz",
    "ANA  RUIZ",
    "Ruiz, Ana",
    "Ana Riuz",
    "José Paz",
    "Jose\u0301 Paz",
    "Σοφία",
    "𝒜 B",
]
FLIGHTS = [None, "", "fl1", "FL1 ", "7", *[f"FL{number}" for number in range(2, 12)]]
AIRPORTS = [None, "", "hub", "AAA", "BBB", "CCC", "DDD"]
CONDITIONS = [None, "", "clear", "rain", "RAIN", "storm ", "ÉCLAIRS", "fog, then sun"]
REMARKS = [
    None,
    None,
    "a\0b",
    "",
    " padded ",
    'said "no", twice',
    "two\nlines",
    "two\r\nlines",
    "back\\",
    "#1",
    "null",
]
UNPARSEABLE_TIMES = [
    None,
    "",
    "  ",
    "now",
    "12:30",
    "05/01/2024",
    "2024-02-30",
    "2024-01-05 24:00:00",
]
BAD_TIMES = [*UNPARSEABLE_TIMES, "1970-01-01", "1969-12-31"]
PRICES = [
    None,
    "0.00",
    "-5.00",
    "99.99",
    "100.00",
    "100.00",
    "250.50",
    "731.07",
    "99999999.99",
]

HEADER = ",".join(schemas.CHECKIN_HEADER)
FILE_CONTENTS = [
    "",
    "\ufeff\r\n\n",
    HEADER,
    f"{HEADER}\n1,Ana,FL1,AAA,BBB,2024-01-05\n",
    f"{HEADER}\n1,Ana,FL1,AAA,BBB,2024-01-05\n",
    f'\ufeff\n{HEADER},remarks,gate\r\n2,"Paz, ""Jo""",FL2,"",, 2024-01-06 10:00:00 , ok ,A1\r\n\r\n3,Short\r\n',
    'created_at,"name",passenger_id,flight_id,origin,destination\n2024-01-07,Eva,4,FL3,AAA,BBB,surplus\nsoon,Ida,5,,,',
    'name,name,created_at\nFirst,Second,2024-01-08T23:30:00-05:00\n"""",,2024-01-09\n,,1970-01-01',
    f"{HEADER.upper()}\n6,Leo,FL4,AAA,BBB,2024-01-09\n",
]
RESPONSE_BODIES = [
    None,
    "",
    "[]",
    " [ ]\n",
    "null",
    "<html>busy</html>",
    '{"flight_id": "FL1", "updated_at": "2024-02-01"}',
    '[{"flight_id": "FL1", "updated_at": "2024-02-01"}, {"flight_id": "FL',
    '[{"flight_id": "FL1", "updated_at": "2024-02-01"}] and more',
    '[{"flight_id": "FL1", "updated_at": "2024-02-01"}]]',
    '[{"flight_id": "FL1", "updated_at": "2024-02-01"}][]',
    '[{"flight_id": "FL1", "updated_at": "2024-02-01"}, null]',
    '[{"flight_id": "FL1", "updated_at": "2024-02-01"}, 3]',
    '[{"flight_id": "FL1", "updated_at": "2024-02-01"}, ""]',
    '[[{"flight_id": "FL1", "updated_at": "2024-02-01"}]]',
    "[{'flight_id': 'FL1'}]",
    '[{"flight_id": "FL\\u0", "updated_at": "2024-02-01"}]',
    '[{}, {"flight_id": null, "updated_at": null, "Flight_Id": "7", "": 1.5, "nested": {"flight_id": "x"}}]',
    '[{"updated_\\u0061t": "2024-03-02", "flight_id": 7, "weather_conditions": "\\"wet\\" \\\\", "forecast": true}]',
]


class _RandomDataGenerator(Random):
    def mostly(self, hot_value: object, other_values: list) -> object:
        """Simulate skew by returning ``hot_value`` 35% of the time and one of ``other_values`` otherwise."""
        return hot_value if self.random() < 0.35 else self.choice(other_values)

    def moment(self):
        """Return a timestamp from January to early April, often tied with others or on or near a cutoff."""
        days = [
            "01-03",
            "01-20",
            "02-01",
            "02-15",
            "02-27",
            "03-01",
            "03-10",
            "03-12",
            "03-25",
            "04-01",
        ]
        offsets = [
            timedelta(0),
            timedelta(microseconds=1),
            timedelta(hours=1),
            timedelta(hours=6),
            timedelta(days=3),
        ]
        return utc_timestamp(f"2024-{self.choice(days)}") + self.choice(
            [-1, 1]
        ) * self.choice(offsets)

    def delivery(self, event_time):
        return event_time + timedelta(hours=self.choice([-1, 0, 0, 1, 2, 3, 80, 700]))

    def spelling(self, timestamp) -> str | None:
        if self.random() < 0.15:
            return self.choice(BAD_TIMES)
        local_time = timestamp - timedelta(hours=3, minutes=30)
        return self.choice(
            [
                f"{timestamp:%F %T.%f}",
                f" {timestamp:%FT%T.%f}Z ",
                f"{local_time:%FT%T.%f}-03:30",
            ]
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return self.sample(
            rows + self.sample(rows, len(rows) // 10), len(rows) + len(rows) // 10
        )


def _make_checkin(rng: _RandomDataGenerator) -> dict:
    event_time = rng.moment()
    return {
        "passenger_id": rng.mostly(
            "1", BAD_IDS + [str(number) for number in range(30)]
        ),
        "name": rng.choice(NAMES),
        "flight_id": rng.mostly("FL1", FLIGHTS),
        "origin": rng.mostly("HUB", AIRPORTS),
        "destination": rng.mostly("HUB", AIRPORTS + ["END"]),
        "created_at": rng.spelling(event_time),
        "channel": rng.choice([None, "web", "desk"]),
        "document_no": rng.mostly(None, ["", *[f"D{number}" for number in range(900)]]),
        "remarks": rng.choice(REMARKS),
        "delivered_at": rng.delivery(event_time),
    }


def _make_ticket(rng: _RandomDataGenerator, version_id: int) -> dict:
    event_time = rng.moment()
    price = rng.choice(PRICES)
    return {
        "version_id": version_id,
        "ticket_id": rng.mostly(1, list(range(90))),
        "passenger_id": rng.choice(
            [None, None, -3, 1, 1, 1, 9999999999, *range(0, 40, 2), 7]
        ),
        "name": rng.choice(NAMES),
        "flight_id": rng.mostly("FL1", FLIGHTS + ["FL98"]),
        "ticket_price": price and Decimal(price),
        "fecha_actualizacion": rng.choice(
            [None, utc_timestamp("1970-01-01"), *[event_time] * 14]
        ),
        "status": rng.choice(
            [None, "issued", "issued", "changed", "cancelled", "CANCELLED"]
        ),
        "fare_class": rng.choice([None, "basic", "flex", "business"]),
        "replaces_ticket_id": rng.mostly(None, [1] * 30 + list(range(100))),
        "delivered_at": rng.delivery(event_time),
    }


def _make_snapshot(rng: _RandomDataGenerator, tickets: list[dict]) -> list[dict]:
    """Return a tickets snapshot with deletes, in-place updates, dropped duplicates and inserts applied."""
    updates = [
        {"name": None},
        {"status": "void"},
        {"passenger_id": 3},
        {"passenger_id": None},
        {"flight_id": "FL9"},
    ]
    updates_by_version = {
        version_id: rng.choice([*updates, *[{}] * 30]) for version_id in range(200)
    }
    retained_rows = [
        row
        for row in tickets
        if row["passenger_id"] != 4
        and row["ticket_id"] % 20 != 7
        and rng.random() < 0.9
    ]
    return [row | updates_by_version[row["version_id"]] for row in retained_rows] + [
        _make_ticket(rng, version_id) for version_id in range(200, 205)
    ]


def _make_weather_update(rng: _RandomDataGenerator) -> dict:
    event_time = rng.moment()
    return {
        "flight_id": rng.choice(FLIGHTS[:-3] + ["FL1", "FL1", "FL99"]),
        "weather_conditions": rng.choice(CONDITIONS),
        "updated_at": rng.spelling(event_time),
        "readings": rng.choice(
            [None, {"wind_knots": None, "visibility_m": 900}, {"wind_knots": 12.5}]
        ),
        "alerts": rng.choice([None, [], ["ICE"], ["ICE", "WIND", "ICE", None]]),
        "delivered_at": rng.delivery(event_time),
    }


def _make_responses(rng: _RandomDataGenerator) -> list[dict]:
    responses = [(200, body, rng.moment()) for body in RESPONSE_BODIES]
    for status in [None, 401, 500, *[200] * 15]:
        page = [_make_weather_update(rng) for _ in range(3)]
        delivered_at = max([update.pop("delivered_at") for update in page])
        responses.append(
            (status, json.dumps(page, indent=rng.choice([None, 1])), delivered_at)
        )
    return [
        dict(zip(schemas.WEATHER_RESPONSES_SCHEMA.names, (i, *response)))
        for i, response in enumerate(responses)
    ]


def _make_delay(rng: _RandomDataGenerator) -> dict:
    return {
        "flight_id": rng.mostly(
            "FL1", FLIGHTS + [f"FL{number}" for number in range(80, 100)]
        ),
        "delay_minutes": rng.choice([None, -10, 0, 15, 16, 45, 2**31 - 1]),
        "reported_at": rng.choice([None, *[rng.moment()] * 5]),
    }


def build_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows for every source table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    future_checkin = {
        **_make_checkin(rng),
        "created_at": "2042-01-01",
        "delivered_at": utc_timestamp("2024-04-02"),
    }
    watermarks = [
        ("csv", utc_timestamp("2024-01-20")),
        ("csv", utc_timestamp("2024-01-03")),
        ("csv", None),
        ("sql", utc_timestamp("2024-02-01")),
    ]
    invalid_watermarks = [
        ("CSV", utc_timestamp("2024-03-01")),
        ("api ", utc_timestamp("2024-03-01")),
        ("api", None),
        (None, utc_timestamp("2024-03-01")),
    ]
    tables = {
        "checkins": rng.with_repeats(
            [future_checkin, *[_make_checkin(rng) for _ in range(300)]]
        ),
        "tickets": rng.with_repeats(
            [_make_ticket(rng, version_id) for version_id in range(200)]
        ),
        "weather": rng.with_repeats([_make_weather_update(rng) for _ in range(50)]),
        "checkin_files": [
            {
                "file_name": f"{99 - i}.csv",
                "content": content,
                "delivered_at": rng.moment(),
            }
            for i, content in enumerate(FILE_CONTENTS)
        ],
        "weather_responses": _make_responses(rng),
        "flight_delays": rng.with_repeats([_make_delay(rng) for _ in range(80)]),
        "control_log": [
            dict(zip(schemas.WATERMARKS_SCHEMA.names, row))
            for row in watermarks + invalid_watermarks
        ],
    }
    return tables | {"tickets_snapshot": _make_snapshot(rng, tables["tickets"])}


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``folder`` as Parquet. Omitted tables are empty and omitted values are null."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)
