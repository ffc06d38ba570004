"""Build small car market datasets for tests. All rows, including malformed ones, are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lotworth.sources.tables import CAR_COLUMNS, CAR_TYPES, SCHEMAS, create_small_df

HEADER = ",".join(CAR_COLUMNS)
START = datetime(2025, 1, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}
_EDGE_CASE_UNITS = (
    "",
    "bhp",
    ".",
    "1.2.3",
    "approx. 18",
    "1,142 CC",
    "-76",
    "7.6e+01",
    ".8 L",
    "１８ km",
)
# The last two values sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_TEXTS = (
    "",
    " ",
    "Diesel ",
    "DIESEL",
    "café",
    "cafe\u0301",
    "Ａ",
    "\U0001f697",
)
_EDGE_CASE_INTEGERS = (
    "5.0",
    "41000.7",
    "41,000",
    " 7 ",
    "+8",
    "unknown",
    "3000000000",
    "５",
    "1e3",
    " ",
)


def timestamp_at(**offset) -> datetime:
    return START + timedelta(**offset)


def make_car(**values) -> dict:
    """Return a complete raw car record, with ``values`` overriding or extending the defaults."""
    defaults = (
        "Corvid Wren",
        2018,
        500_000,
        60_000,
        "Diesel",
        "Private",
        "Manual",
        "First",
    )
    return {
        **dict(zip(CAR_COLUMNS, (*defaults, "19.5 kmpl", "1200 CC", "80 bhp", 5))),
        **values,
    }


def create_cars_df(spark, *rows: dict):
    """Create a DataFrame from raw car records."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in CAR_TYPES.items())
    return create_small_df(
        spark, [[row[name] for name in CAR_COLUMNS] for row in rows], schema
    )


def model(model_id: int, saved_at: datetime, **values) -> dict:
    return {
        "model_id": model_id,
        "saved_at": saved_at,
        "intercept": -40_000_000.25 + 1000 * model_id,
        "coefficients": [
            20_000.0,
            -0.5,
            300.0,
            40.0,
            2_500.0,
            0.0,
            900.0,
            70.0,
            5.0,
            -8_000.0,
        ],
        "fuel_labels": ["Diesel", "Petrol", "café"][:: 1 if model_id % 2 else -1],
        "seller_type_labels": ["Private", ""],
        "transmission_labels": [],
        "owner_labels": ["Second", "First", 'it\'s "quoted" \\'],
        **values,
    }


def make_random_car(rng: random.Random, damage: float = 0.0) -> dict:
    """Generate a car priced by its features; ``damage`` is the per-field null or edge case rate."""
    year = rng.randint(2005, 2024)
    km = rng.randint(0, 250_000)
    power = rng.uniform(40, 200)
    price = (
        90_000 + 20_000 * (year - 2005) - km / 3 + 2_500 * power + rng.gauss(0, 30_000)
    )
    rare_names = [
        f"Heron {rng.randint(1, 200)}",
        'Kite, 17" rims',
        "#1 \\ deal",
        "Swift " * 900,
    ]
    names = ["Corvid Wren", "Corvid Rook", *rare_names]
    values = make_car(
        car_name=rng.choices(names, [33, 15, 40, 9, 2, 1])[0],
        year=year,
        selling_price=round(price),
        km_driven=km,
        fuel=rng.choices(["Diesel", "Petrol", "Gas"], [5, 4, 1])[0],
        seller_type=rng.choice(["Private", "Dealer"]),
        transmission=rng.choice(["Manual", "Automatic"]),
        owner=rng.choice(["First", "Second", "Third"]),
        mileage=f"{rng.uniform(9, 28):.2f} kmpl",
        engine=f"{rng.randint(8, 30) * 100} CC",
        max_power=f"{power:.1f} bhp",
        seats=rng.choice([2, 4, 5, 5, 7]),
    )
    edge_cases = {
        "year": (1900,),
        "selling_price": (0, -5, 2**31 - 1 if rng.random() < 0.1 else 9_000_000),
        "km_driven": (-1, 999_999),
        "seats": (0,),
        **dict.fromkeys(("mileage", "engine", "max_power"), _EDGE_CASE_UNITS),
    }
    for name in CAR_COLUMNS:
        if rng.random() < damage:
            values[name] = rng.choice(
                [None, rng.choice(edge_cases.get(name, _EDGE_CASE_TEXTS))]
            )
    return values


def make_listings(
    count: int, damage: float = 0.0, seed: int = 1, **overrides
) -> list[dict]:
    rng = random.Random(seed)
    return [
        {
            "listing_id": n,
            "listed_at": timestamp_at(hours=2 * n),
            **make_random_car(rng, damage),
            **overrides,
        }
        for n in range(count)
    ]


def csv_line(values: dict, columns=CAR_COLUMNS) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        [values.get(name) for name in columns]
    )
    return buffer.getvalue()


def make_export_rows(lines_by_file: dict[int, list[str]]) -> list[dict]:
    """Build bulk export rows from each file's data lines, prepending a header per file."""
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate([HEADER, *lines], start=1)
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build tables with nulls, duplicates, ties, malformed text and hot keys (a third of rows)."""
    rng = random.Random(7)

    def sample_skewed_key(hot_key: int, other_keys: range) -> int:
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    def sample_timestamp(null_rate: float = 0.0) -> datetime | None:
        return (
            None
            if rng.random() < null_rate
            else timestamp_at(days=rng.randint(0, 99), hours=2)
        )

    def simulate_redelivery(rows: list[dict]) -> list[dict]:
        rows = [{**row, "received_at": sample_timestamp()} for row in rows]
        rows += rng.sample(rows, 20) + [rows[0]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    def make_dirty_line(columns=CAR_COLUMNS) -> str:
        values = make_random_car(rng, 0.03)
        if rng.random() < 0.1:
            edge_case_integer = rng.choice(_EDGE_CASE_INTEGERS)
            values[rng.choice(["selling_price", "km_driven", "seats"])] = (
                edge_case_integer
            )
        line = csv_line(values, columns)
        truncated = csv_line(values, columns[:5])
        variants = [line, truncated, line + ",", line + ",x,y", "", "  ", '"",,""']
        return rng.choices(variants, [88, 2, 2, 2, 2, 2, 2])[0]

    def make_dirty_upload() -> str | None:
        columns = rng.choice(
            [
                CAR_COLUMNS,
                CAR_COLUMNS[::-1],
                CAR_COLUMNS[:-1],
                ("Year", " seats", "", *CAR_COLUMNS[2:7], "Year"),
                (*CAR_COLUMNS, "paint", "fuel"),
            ]
        )
        lines = [
            ",".join(columns),
            *(make_dirty_line(columns) for _ in range(rng.choice([0, 1, 12]))),
        ]
        text = rng.choice(["", "\ufeff", " \n"]) + rng.choice(["\n", "\r\n"]).join(
            [*lines, ""]
        )
        return rng.choices(
            [text, text.replace(",", ";"), None, "", "\ufeff"], [16, 1, 1, 1, 1]
        )[0]

    changes = [
        {
            "change_id": n,
            "listing_id": sample_skewed_key(5, range(1400, 1600)),
            "change_type": rng.choice(
                ["insert", "update", "update", "delete", "DELETE"]
            ),
            "changed_at": timestamp_at(days=rng.randint(0, 3)),
            **make_random_car(rng, 0.05),
        }
        for n in range(400)
    ]
    requests = [
        {
            "request_id": n,
            "requested_at": sample_timestamp(null_rate=0.05),
            "asking_price": rng.choice(
                [None, float("nan"), float("-inf"), *[450_000.5 + n] * 5]
            ),
            **make_random_car(rng, 0.08 if n else 0.0),
        }
        for n in range(300)
    ]
    deals = [
        {
            "deal_id": n,
            "request_id": None if n % 25 == 1 else sample_skewed_key(0, range(320)),
            "closed_at": sample_timestamp(null_rate=0.05),
            "selling_price": make_random_car(rng, 0.1)["selling_price"],
        }
        for n in range(500)
    ]
    uploads = [
        {
            "upload_id": n,
            "dealer_id": sample_skewed_key(1, range(2, 40)),
            "uploaded_at": timestamp_at(days=rng.randint(0, 3)),
            "csv_text": make_dirty_upload(),
        }
        for n in range(120)
    ]
    duplicate_lines = [csv_line(make_car())] * 400
    listings = make_listings(1500, damage=0.04)
    return {
        "car_listings": [{**row, "listed_at": None} for row in listings[:30]]
        + listings[30:],
        "listing_csv_lines": make_export_rows(
            {
                3: [make_dirty_line() for _ in range(800)] + duplicate_lines,
                -1: [HEADER, make_dirty_line()],
                9: [],
            }
        ),
        "dealer_uploads": uploads,
        "listing_changes": simulate_redelivery(changes),
        "price_requests": simulate_redelivery(requests),
        "closed_deals": simulate_redelivery(deals),
        "price_models": [
            model(model_id, timestamp_at(days=day, hours=2))
            for model_id, day in ((7, 10), (2, 30), (3, 30), (9, 50), (1, 80), (4, 80))
        ],
    }


def append(folder, table_name: str, rows: list[dict]) -> None:
    """Append the rows to a table as one new Parquet file."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, schema), table_dir / f"part-{part_number}.parquet"
    )


def write(folder, **tables: list[dict]) -> str:
    """Write each table as three files. Omitted tables are empty, except for one default model."""
    tables.setdefault("price_models", [model(1, START)])
    for table_name in SCHEMAS:
        for offset in range(3):
            append(folder, table_name, tables.get(table_name, [])[offset::3])
    return str(folder)
