"""Generate a small archive of edge-case rows. All values, including the corrupt ones, are synthetic.

IDs are sampled from small pools to produce multiple versions, conflicts, late-arriving rows and ties.
"""

import random
from pathlib import Path

from tests.support import write_archive
from tillhouse.sources.catalog import ORDER_TIMESTAMP_COLUMNS, PRODUCT_NUMERIC_COLUMNS

MISSING_VALUES = [None, "", "NA", "null", "#N/A N/A", "-1.#IND"]
PADDING = [" ", "\t", "\xa0", "\n", "\r\n", "\u3000", "\u2028 "]
CITIES = [
    "porto novo",
    "PORTO  NOVO",
    "vila d'ém-KA 2a",
    "sa\u0303o joão",
    'a "quoted", town',
    "back\\slash\\",
    "two\nlines",
    "car\rriage",
    "#hash",
    '"',
    "👍 city",
    "   ",
    "x" * 3000,
]
STATES = ["SP", "sp", "RJ", "RJ", "mg", "é👍", "S", "SPA", "  "]
STATUSES = ["delivered"] * 5 + ["DELIVERED", "shipped", "canceled", " "]
CATEGORIES = ["garden_tools", "3d_print_GEAR ", "_café_", "unknown", "  "]
INTEGERS = [
    "1",
    "2",
    "3",
    "01",
    "2.0",
    "+3",
    "1e0",
    "-4",
    "0",
    "1.5",
    "A1",
    "2147483647",
    "2147483648",
]
AMOUNTS = [
    "10",
    "19.90",
    "19.90",
    "250.5",
    "0",
    "-0",
    "0.125",
    "1.015",
    ".5",
    "5.",
    "1.2e+02",
    "99999999.99",
    "99999999.995",
    "1e999",
    "-0.001",
    "-3",
    "12,50",
    "$5",
    "inf",
    "1d",
    "٣",
    " ",
]
EDGE_CASE_TIMESTAMPS = [
    "2024-02-29",
    "2024-09-30T23:59:59.999999999",
    "2017-10-15 00:30:00",
    "2024-07-01",
    "2024-10-01",
    "2023-02-29 10:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 10:00:60",
    "0000-01-01",
    "2024-1-5",
    "2024-01-01 10:00",
    "2024-01-01 10:00:00Z",
    "2024-01-01.5",
    "pending",
    " ",
]
CUSTOMER_FILES = {
    "plain.csv": [
        "",
        "  ",
        "\ufeffcustomer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state",
        'c1,u1,007," a, ""b"" ",sp',
        'c1,u2,NA,"NA", rj ,surplus',
        "",
        "new1,u1,1.0,back\\,SP",
        "new1,u1,1.0,back\\,SP",
        "short,u9",
        ",,,,",
        "\t",
    ],
    "reordered.csv": [
        '"customer_state",note,customer_id,customer_id,"customer_unique_id"',
        'MG,"x,y",c2,ignored,""""',
        "MGX,,new2,ignored,u3",
        'MG,"",new3,ignored,u3',
    ],
    "shouting.csv": ["CUSTOMER_ID,customer_unique_id,customer_state", "c3,u3,SP"],
    "stateless.csv": ["customer_id,customer_unique_id", "c4,u4", ",u5"],
    "header_only.csv": ["customer_id,customer_unique_id,customer_state"],
    "blank.csv": [" "],
}


def write_edge_case_archive(output_dir: Path, seed: int = 7) -> str:
    """Write the edge-case archive. The output is deterministic for a given seed."""
    rng = random.Random(seed)

    def sample_value(choices: list[str]) -> str | None:
        value, roll = rng.choice(choices), rng.random()
        if roll < 0.04:
            return rng.choice(MISSING_VALUES)
        return (
            rng.choice(PADDING) + value + rng.choice(PADDING) if roll < 0.12 else value
        )

    def sample_id(prefix: str, count: int) -> str | None:
        return sample_value(
            [f"{prefix}{n}" for n in range(count)]
            + [f"{prefix.upper()}1", "  ", "\uffee", "👍"]
        )

    def sample_timestamp(month: int) -> str | None:
        day, hour = rng.randint(1, 28), rng.randint(0, 23)
        valid_timestamp = (
            f"2024-{month:02d}-{day:02d} {hour:02d}:{rng.choice(['00:00', '07:12'])}"
        )
        return sample_value(
            EDGE_CASE_TIMESTAMPS if rng.random() < 0.15 else [valid_timestamp]
        )

    def generate_rows(count: int, row_factory) -> list[dict]:
        row_ids = rng.sample(range(-5, 10**7), count)
        rows = [
            {"row_id": n, "batch_no": rng.choice([1, 9, 9, 21, 22, 24])}
            for n in row_ids
        ]
        rows = [{**row, **row_factory(row["batch_no"])} for row in rows]
        return rows + [
            {**row, "row_id": row["row_id"] + 2 * 10**7} for row in rows[::9]
        ]

    def make_order(batch_no: int) -> dict:
        month = rng.randint(5, 9 if batch_no <= 21 else 12)
        return {
            "order_id": sample_id("o", 90),
            "customer_id": sample_id("c", 34),
            "order_status": sample_value(STATUSES),
            **{name: sample_timestamp(month) for name in ORDER_TIMESTAMP_COLUMNS},
        }

    def make_item(_: int) -> dict:
        return {
            "order_id": sample_id("o", rng.choice([3, 100, 100])),
            "order_item_id": sample_value(INTEGERS + [str(rng.randint(1, 60))] * 9),
            "product_id": sample_id("p", 28),
            "seller_id": sample_id("s", 18),
            "shipping_limit_date": sample_timestamp(6),
            "price": sample_value(AMOUNTS + ["10"] * 20),
            "freight_value": sample_value(AMOUNTS + ["1"] * 40),
        }

    def make_address(prefix: str) -> dict:
        return {
            f"{prefix}_zip_code_prefix": sample_value(INTEGERS),
            f"{prefix}_city": sample_value(CITIES),
            f"{prefix}_state": sample_value(STATES),
        }

    def make_customer(_: int) -> dict:
        ids = {
            "customer_id": sample_id("c", 30),
            "customer_unique_id": sample_id("u", 150),
        }
        return {**ids, **make_address("customer")}

    def make_product(_: int) -> dict:
        numeric_fields = {
            name: sample_value(INTEGERS) for name in PRODUCT_NUMERIC_COLUMNS
        }
        return {
            "product_id": sample_id("p", 25),
            "product_category_name": sample_value(CATEGORIES),
            **numeric_fields,
        }

    def make_payment(_: int) -> dict:
        return {
            "order_id": sample_id("o", 100),
            "payment_sequential": sample_value(INTEGERS[:4]),
            "payment_type": sample_value(["voucher", "VOUCHER"]),
            "payment_installments": sample_value(["1", "x"]),
            "payment_value": sample_value(AMOUNTS + ["11"] * 20),
        }

    def make_review(_: int) -> dict:
        return {
            "review_id": sample_id("r", 5),
            "order_id": sample_id("o", 100),
            "review_score": sample_value([*INTEGERS, "5", "6"]),
            "review_comment": sample_value(CITIES),
            "review_created_at": None,
        }

    return write_archive(
        output_dir,
        CUSTOMER_FILES,
        customers=generate_rows(130, make_customer),
        products=generate_rows(60, make_product),
        sellers=generate_rows(
            70, lambda _: {"seller_id": sample_id("s", 16), **make_address("seller")}
        ),
        orders=generate_rows(220, make_order),
        items=generate_rows(900, make_item),
        payments=generate_rows(150, make_payment),
        reviews=generate_rows(120, make_review),
    )
