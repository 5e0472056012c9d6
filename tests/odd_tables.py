"""Small input tables covering the edge cases the source data may contain.

All data is synthetic, including the names, places and deliberately malformed response bodies.
The tables contain nulls in every nullable column, duplicate rows, ties and boundary values.
Each table is skewed, with one hot key accounting for about a third of the rows.
"""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwind.sources.tables import SCHEMAS

# The last two sort differently by code point and by UTF-16 code unit.
ARTICLES = [
    "Bun",
    "bun",
    "Bun ",
    "",
    'a,"b"\nc',
    "Café",
    "Café",
    "x" * 300,
    "Ａ",
    "\U0001f950",
]

MALFORMED_BODIES = [
    None,
    "",
    "null",
    "[]",
    "7",
    "{}",
    "<html>busy</html>",
    '{"cod":500,"message":null}',
    '{"list":null}',
    '{"list":[]}',
    '{"list":[null]}',
    '{"result":{"limit":5}}',
    '{"result":{"records":[]}}',
    "{'list':[]}",
]

# 02:30 on this date falls in the DST gap of the tests' session time zone.
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow, which embeds the rows in the plan so no Python worker is needed."""
    return spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_table(
    data_dir: Path, table_name: str, rows: list[tuple], file_name: str | None = None
) -> None:
    """Write rows as a Parquet input table, or as an additional part file if `file_name` is given."""
    path = data_dir / f"{table_name}.parquet" / (file_name or "")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    locations = _generate_locations(rng)
    return {
        "bakery_sales": _generate_sales(rng),
        **_generate_star_schema(rng),
        "death_responses": _generate_register(rng),
        "postal_locations": locations,
        **{
            f"{feed}_responses": _generate_weather(rng, locations, feed)
            for feed in ("current", "forecast", "history")
        },
    }


def to_epoch_seconds(timestamp: datetime) -> int:
    """Convert a datetime, interpreted as UTC, to epoch seconds."""
    return int(timestamp.replace(tzinfo=UTC).timestamp())


def make_weather_reading(
    timestamp: datetime,
    kelvin: float = 280.0,
    weather: str = "Clear",
    **overrides: object,
) -> dict:
    """Build a complete weather reading, with `overrides` adding or replacing top-level fields."""
    return {
        "dt": to_epoch_seconds(timestamp),
        "weather": [
            {"main": weather, "description": weather.lower()},
            {"main": "Haze"},
        ],
        "main": {
            "temp": kelvin,
            "feels_like": 273.145,
            "temp_min": 273.155,
            "temp_max": 300,
            "humidity": 50,
        },
        "wind": {"speed": 3},
        "clouds": {"all": 10},
        **overrides,
    }


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def _inject_nulls_and_duplicates(
    rng: random.Random, rows: list[tuple], keep: int = 0, repeat: bool = True
) -> list[tuple]:
    """Return shuffled rows with random nulls after the first `keep` columns, plus duplicates if `repeat` is set."""
    rows = [
        (*row[:keep], *[None if rng.random() < 0.03 else value for value in row[keep:]])
        for row in rows
    ]
    rows += rng.sample(rows, len(rows) // 10) if repeat else []
    rng.shuffle(rows)
    return rows


def _generate_sales(rng: random.Random) -> list[tuple]:
    start_times = [
        datetime(2021, 7, 30),
        datetime(2021, 11, 28),
        datetime(2021, 12, 28),
        datetime(2022, 7, 1),
        DST_GAP_TIMESTAMP,
    ]
    rare_articles = [f"Special {i}" for i in range(30)]
    rows = []
    for ticket in range(500):
        timestamp = rng.choice(start_times) + timedelta(
            days=rng.randrange(9), hours=rng.randrange(3)
        )
        timestamp += timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        sale_time = rng.choice(
            [f"{timestamp:%H:%M:%S}"] * 20
            + ["24:00:00", "7:00:00", "07:00:00\n", "", "12:00:00"]
        )
        articles = rng.choices(
            ["Traditional Baguette"] * 5 + ARTICLES, k=rng.choice([1, 2, 3, 9])
        )
        for article in articles + (
            rare_articles[: 30 if ticket == 0 else 6] if ticket < 7 else []
        ):
            quantity = rng.choice([1] * 12 + [2, 2, 3, 0, -1, -1, -2, 40])
            price = Decimal(rng.choice(["1.10"] * 6 + ["1.25", "1.25", "0", "-1.10"]))
            rows.append(
                (
                    timestamp,
                    timestamp.date(),
                    sale_time,
                    ticket if ticket % 3 else 0,
                    article,
                    quantity,
                    price,
                )
            )
    boundary_rows = [
        (*rows[0][:4], "Bun", quantity, Decimal("99999999.99"))
        for quantity in (2**31 - 1, -(2**31))
    ]
    return _inject_nulls_and_duplicates(rng, rows) + boundary_rows + [rows[40]] * 600


def _generate_star_schema(rng: random.Random) -> dict[str, list[tuple]]:
    days = [date(2023, 10, 20) + timedelta(offset) for offset in range(85)]

    def sample_date_key(day: date) -> int:
        return rng.choice(
            [int(f"{day:%Y%m%d}")] * 15 + [19000101, int(f"{rng.choice(days):%Y%m%d}")]
        )

    def sample_customer_key() -> int:
        return rng.choice([1, rng.randrange(2, 66), rng.randrange(2, 66)])

    orders = []
    for i in range(400):
        customer_key, day = sample_customer_key(), rng.choice(days)
        order_number = 1000 if customer_key == 1 else rng.choice([i] * 12 + [i - 1])
        price = Decimal(rng.choice(["10.50", "20", "-10.50"]))
        discount = Decimal(rng.choice([0, 0, 2]))
        price_paid = rng.choice([price - discount] * 9 + [price])
        orders.append(
            (
                order_number,
                customer_key,
                rng.randrange(1, 11),
                sample_date_key(day),
                day,
                price,
                discount,
                price_paid,
            )
        )
    conversions = []
    for i in range(150):
        order_number, customer_key, product_key, _, day, *_ = rng.choice(orders)
        if order_number == 1000 and i % 20:
            order_number = 5
        day = days[30] if customer_key == 1 and i % 2 else day
        channel = rng.choice(["email", "Email", "email ", "search"])
        order_number = rng.choice([order_number] * 9 + [9999])
        conversions.append(
            (
                10**10 - i,
                customer_key,
                product_key,
                sample_date_key(day),
                day,
                "activation",
                channel,
                order_number,
            )
        )
    max_amount = Decimal("9999999999999999.99")
    customers = [(i, 500 + (i if i % 9 else 1), "Zoë ", "漪") for i in range(1, 61)]
    return {
        "date_dimension": [
            (
                int(f"{day:%Y%m%d}"),
                day,
                f"{day.year}-W{(day.timetuple().tm_yday + 6) // 7:02d}",
            )
            for day in days
        ],
        "product_dimension": [
            (i, [None, "Box", "Box", f"Kit {i}"][i % 4]) for i in range(1, 10)
        ],
        "customer_dimension": _inject_nulls_and_duplicates(
            rng, customers, keep=1, repeat=False
        )
        + [(i, None, "", None) for i in (61, 62)],
        "conversions": _inject_nulls_and_duplicates(
            rng, conversions, keep=1, repeat=False
        ),
        "order_facts": _inject_nulls_and_duplicates(rng, orders)
        + [
            (
                777,
                2,
                1,
                20231225,
                date(2023, 12, 25),
                max_amount,
                -max_amount,
                max_amount,
            )
        ]
        * 11,
    }


def _generate_register(rng: random.Random) -> list[tuple]:
    def generate_record() -> dict:
        year = rng.choice([1940, 1941, *range(1944, 1956), 1958])
        fields = {
            "_id": rng.choice([2**40, rng.randrange(900), rng.randrange(900)]),
            "Year/Année": rng.choice(
                [str(year)] * 30 + [f" {year} ", f"{year}\n", "19x5", "19450", "", "١"]
            ),
            "Month/Mois": rng.choice(
                ["May/Mai", "April/Avril", "December/Décembre"] * 5
                + ["May", "may/mai", "/x"]
            ),
            "Place/Lieu": rng.choice(["Northby", "Northby", "northby", "Île-Est"]),
            "Totals / Totaux": rng.choice([0, 1, 2, 7]),
        }
        return {
            name: None if rng.random() < 0.02 else value
            for name, value in fields.items()
            if rng.random() > 0.02
        }

    pages = [
        [generate_record() for _ in range(size)]
        for size in (600, *[rng.choice([39, 40, 41]) for _ in range(30)])
    ]
    pages.append(
        [
            None,
            {"Year/Année": "1957", "Totals / Totaux": 2**40},
            {"Year/Année": "7", "Month/Mois": "May"},
        ]
    )
    offsets = [
        5,
        None,
        -1,
        0,
        100,
        100,
        *[560 + 39 * i + 50 * (i // 8) for i in range(len(pages) - 6)],
    ]
    results = [
        {"offset": offset, "limit": 40, "records": page}
        for offset, page in zip(offsets, pages, strict=True)
    ]
    bodies = [
        _encode_json(rng, {"success": True, "result": result}) for result in results
    ]
    bodies += [
        *MALFORMED_BODIES,
        bodies[1],
        bodies[2][:-1],
        bodies[2] + "}",
        bodies[2] * 2,
        f"[{bodies[2]}]",
    ]
    rng.shuffle(bodies)
    return [
        (900 - i, DST_GAP_TIMESTAMP + timedelta(seconds=i), body)
        for i, body in enumerate(bodies)
    ]


def _generate_locations(rng: random.Random) -> list[tuple]:
    def sample_cluster(
        latitude: float, longitude: float, stddev: float, count: int
    ) -> list[tuple[float, float]]:
        return [
            (rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
            for _ in range(count)
        ]

    coordinates = [
        *sample_cluster(46, -71, 0.0004, 90),
        *sample_cluster(46.0197, -71, 0.0004, 70),
        *sample_cluster(46.2, -71.1, 0.05, 20),
        *[(50 + step * 0.0179, 0) for step in range(12)],
        (0, 179.995),
        (0, -179.995),
        (0, 180),
        (0, -180),
        (90, 10),
        (89.99, -170),
        (-0.0000001, -0.1),
        (95, 0),
    ]
    cities = ["Northby"] * 4 + [
        "northby",
        "c" * 30,
        "c" * 30 + " ",
        "\U0001f3d9" * 16,
        "\U0001f3d9" * 15,
        "",
    ]
    rows = [
        (
            rng.choice(
                [f"K{i:05d}", f"K{i:05d}", "HOT000" if i < 90 else f"k {i:05d}"]
            ),
            Decimal(f"{longitude:.7f}"),
            Decimal(f"{latitude:.7f}"),
            rng.choice(cities),
            rng.choice(["East", "Île"]),
        )
        for i, (latitude, longitude) in enumerate(coordinates)
    ]
    return _inject_nulls_and_duplicates(rng, rows)


def _generate_weather(
    rng: random.Random, locations: list[tuple], feed: str
) -> list[tuple]:
    def generate_reading(timestamp: datetime) -> dict:
        kelvin = rng.choice(
            [
                273.15,
                273.145,
                273.155,
                276.15,
                270.15,
                280,
                round(rng.uniform(260, 290), 3),
            ]
        )
        reading = make_weather_reading(
            timestamp,
            kelvin,
            rng.choice(["Clear", "Rain", "Snow"] * 5 + ["rain", "\U0001f327" * 51]),
        )
        reading["wind"] = rng.choice(
            [{"speed": rng.randrange(90) / 10}, {"speed": 2, "gust": 4.5}]
        )
        for precipitation_type in rng.sample(["rain", "snow"], rng.randrange(3)):
            reading[precipitation_type] = rng.choice(
                [{"1h": 0.25}, {"1h": 1, "3h": 2.5}, {"3h": 1}, {"1h": 0}, {}, None]
            )
        if rng.random() < 0.1:
            fields = rng.choice(
                [
                    reading,
                    reading,
                    reading["main"],
                    reading["weather"][0],
                    reading["wind"],
                    reading["clouds"],
                ]
            )
            fields[rng.choice(list(fields))] = None
        return reading | rng.choice(
            [{}] * 30 + [{"weather": []}, {"visibility": 900}, {"nöte": {"dt": 0}}]
        )

    poll_times = [
        DST_GAP_TIMESTAMP + timedelta(minutes=30),
        DST_GAP_TIMESTAMP,
        DST_GAP_TIMESTAMP + timedelta(hours=9.5, microseconds=1),
    ]
    responses = []
    for poll_time in poll_times:
        poll_hour = poll_time.replace(minute=0, microsecond=0)
        polled_locations = (
            locations
            if feed == "current"
            else locations[:16] + [row for row in locations if "HOT000" in row][:8]
        )
        for location in polled_locations[rng.randrange(3) :] + polled_locations[:2]:
            if feed == "current":
                payload = generate_reading(
                    poll_time
                    + timedelta(seconds=rng.choice([0, 0, -7200, -7201, 200, -1900]))
                )
            else:
                hour_offsets = [
                    offset
                    for offset in range(-1, 28)
                    for _ in range(rng.choice([1] * 8 + [0, 2]))
                ]
                step = timedelta(hours=1 if feed == "forecast" else -1)
                timestamps = [poll_hour + offset * step for offset in hour_offsets] + [
                    poll_hour - timedelta(minutes=90)
                ]
                payload = {
                    "cod": 200,
                    "list": [generate_reading(timestamp) for timestamp in timestamps],
                }
            body = _encode_json(rng, payload)
            if rng.random() < 0.12:
                body = rng.choice(
                    [
                        *MALFORMED_BODIES,
                        body[:-1],
                        body[:90],
                        body + " x",
                        body * 2,
                        f"[{body}]",
                    ]
                )
            responses.append((poll_time, *location, body))
    rng.shuffle(responses)
    return [(2**33 + i, *response) for i, response in enumerate(responses)]


def _encode_json(rng: random.Random, payload: dict) -> str:
    return json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )
