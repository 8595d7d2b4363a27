"""Generate a small synthetic warehouse with a high density of edge cases.

Values are drawn from small pools, so nulls, ties, duplicates, overlaps and boundary timestamps are
common. Tables are skewed so that one key holds about a third of the rows, and one row is duplicated
many times. Some CSV records are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from stockhouse.schemas import OPEN_END_DATE
from tests.support import day, write_rows

PRODUCTS = ["007", "7", *(f"P{number}" for number in range(14))]
WAREHOUSES = ["W0", "W1", "W2", "W3", "W4"]
PRODUCT_NAMES = [
    None,
    "",
    " ",
    "Kettle",
    "kettle ",
    "Organic Tea 500 ml",
    "Organic  Tea 500 ml",
    'Pan 12", "100%"',
    "หม้อ 🔥",
    "Café\nÉlite",
    "Compact\r\n\nMug",
    "Shampoo\\",
    "￮",
    "😀",
    *(f"{number} Kettles" for number in range(25)),
]
WAREHOUSE_NAMES = [None, "", "North", "North", "South, Dock B", "คลัง", "East", "West"]
LEVELS = [None, -3, 0, 0, 5, 9, 9, 10, 10, 15, 19, 20, 21, 25, 25, 30, 60, 4000]
ERRORS = [
    None,
    "",
    " \nlate",
    'timeout after 31 s "db-4"\n at 7',
    "timeout after 5 s \\",
    "ก🔥" * 250,
    "x" * 501,
]
BOUNDARY_TIMES = [
    datetime(2023, 11, 2),
    datetime(2023, 11, 5, 1, 30),
    day(-24),
    day(1),
    day(1.5),
    day(10),
    day(20),
    day(32),
]


class _RandomDataGenerator(random.Random):
    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def maybe(self, value, missing: float = 0.08):
        return None if self.random() < missing else value

    def time(self, first_day: int = -70, last_day: int = 33) -> datetime:
        base_time = (
            self.choice(BOUNDARY_TIMES)
            if self.random() < 0.4
            else day(self.randint(first_day, last_day))
        )
        return base_time + timedelta(
            microseconds=self.choice([0, 0, 0, 1, -1, 61e6, 1800e6, 3600e6, -3600e6])
        )

    def pair(self) -> tuple:
        if self.random() < 1 / 3:
            return PRODUCTS[0], WAREHOUSES[0]
        return self.choice([*PRODUCTS, None, " p1", "gone"]), self.choice(
            [*WAREHOUSES, *WAREHOUSES, None, "w1 "]
        )

    def product(self) -> tuple:
        return (
            self.choice(PRODUCT_NAMES),
            self.choice([None, "Kitchen", "Toys, Games"]),
            self.choice([None, "Acme"]),
        )

    def member(self) -> tuple:
        user_id = self.skewed([1, None, *range(2, 25)])
        name = self.choice(
            [None, "", f"Member {user_id}", f" member  {self.randint(1, 60)}"]
        )
        tier = self.choice([None, " ", "gold", " Gold", "silver"])
        return (
            user_id,
            name,
            self.choice([None, "F"]),
            tier,
            self.maybe(date(1990, 1, 1)),
        )

    def with_copies(self, rows: list) -> list:
        duplicates = self.choices(rows, k=len(rows) // 10)
        non_null_row = self.choice([row for row in rows if None not in row])
        rows = rows + duplicates + [non_null_row] * 40
        self.shuffle(rows)
        return rows


def _format_csv_cell(dice: _RandomDataGenerator, value) -> str:
    if value is None:
        return dice.choice(["", "NA", "N/A", '"NULL"', "null", "NaN", '""'])
    text = str(value)
    needs_quotes = any(char in text for char in ',"\r\n') or dice.random() < 0.1
    return '"' + text.replace('"', '""') + '"' if needs_quotes else text


def _feed(
    dice: _RandomDataGenerator,
    headers: list[str],
    generate_records,
    malformed_lines: list[str],
) -> list:
    rows = []
    for batch_index, header in enumerate(headers):
        lines = [
            ",".join(
                _format_csv_cell(dice, record.get(name)) for name in header.split(",")
            )
            for record in generate_records(batch_index)
        ]
        lines += dice.choices(lines, k=5) + (
            malformed_lines if batch_index == 1 else []
        )
        dice.shuffle(lines)
        modified_at = day(25 + batch_index) + timedelta(
            microseconds=120 * (batch_index % 2)
        )
        rows += [
            (1000 * (len(headers) - batch_index) + 3 * index, modified_at, header, line)
            for index, line in enumerate(lines)
        ]
    return rows


def _make_product_feed(dice: _RandomDataGenerator) -> list:
    default_header = "product_id,product_name,category,brand,base_price,update_at"

    def generate_records(batch_index: int):
        for _ in range(30):
            price = dice.choice(["10", "10.00", "12", "10.75", "-0.5", "0"])
            cells = (
                dice.maybe(dice.skewed([*PRODUCTS[:12], "new"])),
                *dice.product(),
                price,
                dice.maybe(day(dice.randint(1, 3))),
            )
            yield dict(zip(default_header.split(","), cells, strict=True)) | {
                "unit": batch_index
            }

    malformed_lines = [
        'P1,"never closed,Kitchen,Acme,1,',
        'P2,stray",Kitchen,Acme,1,',
        'P3,"closed"early,,,1,',
        "P4,a,b,c,1,,surplus",
        "P5,a,b,c,1e3,",
        "P5,a,b,c, 1,nonsense",
        "P6,a,b,c,1,2023-02-29 00:00:00",
        "P6,a,b,c,1,2024-01-01T00:00:00",
        "P6,a,b,c,1,2024-01-01 24:00:00",
        'P7,a,b,c,"1\n",',
        "P8,a,b,c,1234567890123456,",
        "P12,short",
        "",
    ]
    reordered_header = "update_at,unit,base_price,product_name,product_id"
    return _feed(
        dice,
        [
            reordered_header,
            default_header,
            "product_id,category,update_at",
            default_header,
        ],
        generate_records,
        malformed_lines,
    )


def _make_inventory_feed(dice: _RandomDataGenerator) -> list:
    default_header = (
        "product_id,warehouse_id,warehouse_name,stock_level,last_stock_check,update_at"
    )

    def generate_records(batch_index: int):
        for _ in range(12):
            timestamps = (
                dice.maybe(day(dice.choice([-24, 1, 10]))),
                dice.maybe(day(batch_index + dice.randint(1, 9)), 0.3),
            )
            cells = (
                *dice.pair(),
                dice.choice(WAREHOUSE_NAMES),
                dice.choice(LEVELS),
                *timestamps,
            )
            yield dict(zip(default_header.split(","), cells, strict=True))

    malformed_lines = [
        "P1,W1,North,5.0,,",
        "P1,W1,North,5,yesterday,",
        "P1,W1,North,5,,2024-01-01 00:00:60",
        'P1,W1,"North',
    ]
    return _feed(
        dice,
        [
            "stock_level,last_stock_check,warehouse_id,product_id",
            default_header,
            default_header,
        ],
        generate_records,
        malformed_lines,
    )


def _make_product_history(dice: _RandomDataGenerator) -> list:
    product_ids = [PRODUCTS[0]] * 200 + [dice.choice(PRODUCTS[1:]) for _ in range(40)]
    surrogate_keys = dice.sample(range(1, 400), len(product_ids))
    rows = []
    for key, product_id in zip(surrogate_keys, product_ids, strict=True):
        name, *attributes = dice.product()
        name = dice.choice(PRODUCT_NAMES[:5]) if product_id == PRODUCTS[0] else name
        start = dice.time()
        end = dice.choice(
            [
                start,
                dice.time(),
                start + timedelta(days=2),
                start + timedelta(days=20),
                None,
                None,
            ]
        )
        rows.append(
            (
                key,
                product_id,
                name,
                *attributes,
                dice.choice([0, 10, 10, 12]),
                start,
                end,
                dice.random() < 0.5,
            )
        )
    return rows


def _make_warehouse_version(dice: _RandomDataGenerator, surrogate_key: int) -> tuple:
    id_and_name = dice.choice(WAREHOUSES), dice.choice(WAREHOUSE_NAMES)
    return (
        surrogate_key,
        *id_and_name,
        dice.time(-90, 0),
        dice.choice([OPEN_END_DATE, dice.time()]),
        dice.random() < 0.7,
    )


def _make_staged_product(dice: _RandomDataGenerator) -> tuple:
    product_id = dice.maybe(dice.skewed(PRODUCTS))
    attributes = dice.skewed([("Kettle", None, None), dice.product()])
    return (
        product_id,
        *attributes,
        dice.choice([None, 10.0, 10.0, 10.75]),
        dice.maybe(day(dice.randint(-20, 2))),
    )


def _make_staged_count(dice: _RandomDataGenerator) -> tuple:
    stock_fields = *dice.pair(), dice.choice(WAREHOUSE_NAMES), dice.choice(LEVELS)
    return *stock_fields, dice.maybe(dice.time()), dice.maybe(dice.time())


def _make_upload(dice: _RandomDataGenerator) -> tuple:
    return *dice.member(), dice.maybe(dice.time(5, 25)), dice.time(5, 25)


def _make_user_version(dice: _RandomDataGenerator) -> tuple:
    return (
        *dice.member(),
        dice.time(-400, 20),
        dice.choice([OPEN_END_DATE, dice.time(), dice.time()]),
        dice.random() < 0.4,
    )


def _make_cdc_row(dice: _RandomDataGenerator, index: int) -> tuple:
    return 7 * index, *dice.pair(), dice.choice(LEVELS), dice.time()


def _make_fact_row(dice: _RandomDataGenerator, product_keys: list) -> tuple:
    foreign_keys = dice.skewed(product_keys), dice.maybe(
        dice.skewed(list(range(1, 15)))
    )
    stock_level = dice.choice(LEVELS)
    is_current = dice.maybe(dice.random() < 0.7)
    return (
        *foreign_keys,
        stock_level,
        is_current,
        dice.maybe(dice.time()),
        dice.maybe(dice.time(), 0.5),
    )


def _make_alert(dice: _RandomDataGenerator) -> tuple:
    names = dice.skewed(PRODUCT_NAMES[3:] + PRODUCT_NAMES[:3]), dice.choice(
        WAREHOUSE_NAMES
    )
    return *names, 1, dice.maybe(dice.time(), 0.3)


def _make_run_event(dice: _RandomDataGenerator) -> tuple:
    run_number = dice.skewed(list(range(90)))
    status = dice.choice(
        ["STARTED", "STARTED", "SUCCESS", "FAILURE", "FAILURE", "CANCELED", "failure"]
    )
    minutes = 20 * run_number + dice.choice([0, 0, 10, 10, 30, 600])
    event_time = day(28.5) + timedelta(
        minutes=minutes, microseconds=dice.choice([0, 0, 1])
    )
    job = dice.choice(["load", "load", "load", "check"])
    return f"run-{run_number:03d}-made-up", job, status, dice.choice(ERRORS), event_time


def _make_search(dice: _RandomDataGenerator, search_id: int) -> tuple:
    words = dice.choices(
        [
            "KETTLE",
            "ettl",
            "tea",
            "organic",
            "organics",
            "5",
            "หม้",
            "élite",
            "elite",
            "%",
            "_",
            "\xa0",
        ],
        k=dice.randint(1, 3),
    )
    text = dice.choice(
        [dice.skewed(PRODUCT_NAMES), dice.choice([" ", "\t\n"]).join(words)]
    )
    return search_id, dice.time(), text, dice.maybe(dice.pair()[0], missing=0.3)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    """Write all source tables as ``NAME.parquet``."""
    dice = _RandomDataGenerator(seed)
    products = _make_product_history(dice)
    product_keys = [row[0] for row in products[-55:]] + [None, 400, 401]

    def generate_rows(count: int, row_factory, *args) -> list:
        return dice.with_copies([row_factory(dice, *args) for _ in range(count)])

    tables = {
        "dim_products_history": products,
        "dim_warehouses": [_make_warehouse_version(dice, key) for key in range(1, 13)],
        "product_feed": _make_product_feed(dice),
        "inventory_feed": _make_inventory_feed(dice),
        "stg_products": generate_rows(150, _make_staged_product),
        "stg_inventory": generate_rows(150, _make_staged_count),
        "stg_userprofile": generate_rows(300, _make_upload),
        "dim_user_history": generate_rows(300, _make_user_version),
        "brz_inventory_cdc": dice.with_copies(
            [_make_cdc_row(dice, index) for index in range(1200)]
        ),
        "fct_inventory_history": generate_rows(300, _make_fact_row, product_keys),
        "alert_history": generate_rows(150, _make_alert),
        "run_events": generate_rows(400, _make_run_event),
        "product_searches": [_make_search(dice, search_id) for search_id in range(200)],
    }
    for name, rows in tables.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
