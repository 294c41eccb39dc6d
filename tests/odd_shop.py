"""Generate a small edge-case dataset. All data, including the corrupted payloads, is synthetic.

Keys are skewed: a third of the rows share one order ID, customer and product. Timestamps include
window boundaries and ties, and every nullable column contains some nulls.
"""

import csv
import io
import json
import random
import unicodedata
from datetime import timedelta, timezone
from pathlib import Path

from ordertide import schemas
from tests.builders import INFINITY, NAN, at, make_message, write_parquet

SCHEMAS = {
    "order_messages": schemas.MESSAGE_SCHEMA,
    "bronze_orders": schemas.BRONZE_SCHEMA,
    "order_updates": schemas.BRONZE_SCHEMA,
    "order_history": schemas.SILVER_SCHEMA,
    "order_requests": schemas.ORDER_REQUEST_SCHEMA,
    "archive_lines": schemas.TEXT_LINE_SCHEMA,
    "dim_customers": schemas.CUSTOMER_DIMENSION_SCHEMA,
    "dim_products": schemas.PRODUCT_DIMENSION_SCHEMA,
    "customer_csv": schemas.TEXT_LINE_SCHEMA,
    "product_csv": schemas.TEXT_LINE_SCHEMA,
}
REGIONS = ["north", "north", "south", "North", ""]
PROVINCES = [
    "Hà Nội",
    "Hà Nội",
    unicodedata.normalize("NFD", "Hà Nội"),
    " HÀ NỘI ",
    "Ha Noi",
    "Cần Thơ",
    "😀",
    "",
]
STATUSES = [
    "pending",
    "delivered",
    "delivered",
    "cancelled",
    " Returned ",
    "DELIVERED",
    None,
]
NON_OBJECT_PAYLOADS = ["[]", '[{"order_id": "o1"}]', '"text"', "17", "null", "{}"]
INVALID_JSON_PAYLOADS = [
    None,
    b"",
    b" ",
    b"not json",
    b'{"order_id": "o1"',
    b'{"order_id": "o1"} {}',
    b'{"order_id": "\xff"}',
]
ARCHIVE_FILES = [
    "orders_20240101_005959_0a0a0a0a.jsonl",
    "orders_20240101_000000_ffffffff.jsonl",
    "orders_20240101_010000_1b1b1b1b.jsonl",
    "orders_20240230_010000_2c2c2c2c.jsonl",
    "notes.jsonl",
]


def write_empty_dataset(folder: Path) -> str:
    """Write an empty Parquet table for each schema and return the folder path."""
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, [])
    return str(folder)


def write_edge_case_dataset(folder: Path, seed: int = 1) -> str:
    """Write the edge-case tables and return the folder path. Rows are deterministic for a given seed."""
    generator = _EdgeCaseRowGenerator(seed)
    for name, schema in SCHEMAS.items():
        write_parquet(folder / f"{name}.parquet", schema, getattr(generator, name)())
    return str(folder)


class _EdgeCaseRowGenerator(random.Random):
    def order_messages(self) -> list[dict]:
        return [
            make_message(
                offset,
                (
                    self.choice(INVALID_JSON_PAYLOADS)
                    if self.random() < 0.1
                    else self._payload(self.choice([None, 1])).encode()
                ),
                msg_partition=self.choice([0, 0, 3]),
                broker_time=at(self.randrange(0, 240, 20)),
            )
            for offset in self.sample([*range(250), *range(65_500, 65_600), 2**33], 300)
        ]

    def bronze_orders(self) -> list[dict]:
        rows = [
            self._arrival(seq, at(seq * 20)) | self._sent_order()
            for seq in self.sample(range(500), 400)
        ]
        for row in self.sample(rows, 6):
            row["price"] = self.choice([NAN, INFINITY])
        return rows

    def order_updates(self) -> list[dict]:
        statuses = [
            *STATUSES,
            "pending",
            "pending",
            " Pending",
            "shipping",
            "SHIPPING ",
            "",
        ]
        rows = []
        for seq in self.sample(range(600), 500):
            ingested_at = at(minutes=seq // 4 * 30, days=seq // 250 * 8)
            update = {
                "order_id": self._id(f"u{seq // 60}-", 12),
                "delivery_status": self.choice(statuses),
            }
            if self.random() < 0.7:
                clock_skew = timedelta(
                    seconds=self.choice([-4000, -1, 0, 600, 600.001, 10**6])
                )
                update["timestamp"] = (ingested_at + clock_skew).isoformat()
            rows.append(self._arrival(seq, ingested_at) | self._sent_order() | update)
        for row in self.sample(rows, 20):
            row["price"] = self.choice([NAN, INFINITY, 1e30])
        return rows

    def order_history(self) -> list[dict]:
        rows = []
        for seq in self.sample(range(900), 700):
            day = self.choice([0, 1, 6, 7, 8, 14, 21, 22, 28])
            event_time = self._instant() + timedelta(
                days=day, minutes=self.choice([0, 0, 0, 30, 60, 1437])
            )
            ingested_at = event_time.replace(microsecond=0) + timedelta(
                minutes=self.choice([0] * 9 + [-1, 2, 3, 20, 8640])
            )
            price = self.choice([1000.0] * 4 + [800.0, 2.5, 0.0, -500.0])
            quantity = self.choice([1, 1, 2, 3, 0, -1])
            silver_fields = {
                "order_id": self.choice([f"o{seq}"] * 9 + [None, "o0"]),
                "timestamp": self.choice([event_time] * 19 + [None]),
                "price": price,
                "quantity": quantity,
                "total_amount": price * quantity,
                "region": self.choice(REGIONS),
                "city_province": self.choice(PROVINCES),
            }
            rows.append(
                self._arrival(seq, ingested_at) | self._sent_order() | silver_fields
            )
        for row, amount in zip(rows, [NAN, INFINITY, -INFINITY]):
            row.update(price=amount, total_amount=amount)
        return rows

    def order_requests(self) -> list[dict]:
        rows = [
            self._sent_order() | {"order_id": f"r{i}", "timestamp": self._instant()}
            for i in range(150)
        ]
        return rows + self.sample(rows, 20) + [rows[0]] * 80

    def archive_lines(self) -> list[dict]:
        lines = [self._payload() for _ in range(100)]
        return [
            (file_name, line_no, self.choice(lines))
            for file_name in ARCHIVE_FILES
            for line_no in range(1, 30)
        ]

    def dim_customers(self) -> list[dict]:
        return [
            {"line_no": line_no} | self._customer()
            for line_no in self.sample(range(99), 60)
        ]

    def dim_products(self) -> list[dict]:
        prices = [1000, 1000, 800, 0, None, 2**62]
        return [
            {"line_no": line_no} | self._product(prices)
            for line_no in self.sample(range(99), 30)
        ]

    def customer_csv(self) -> list[tuple]:
        latitudes = [21.5, 21.5, "-.5", None, "north", "NaN", "1e999"]
        return self._export(
            [self._customer() | {"latitude": self.choice(latitudes)} for _ in range(60)]
        )

    def product_csv(self) -> list[tuple]:
        prices = [
            1000,
            1000,
            "800.99",
            "-0.5",
            None,
            "1,250,000",
            2**63,
            2**63 - 1,
            "1e3",
        ]
        return self._export([self._product(prices) for _ in range(60)])

    def _id(self, prefix: str, cardinality: int) -> str | None:
        random_id = f"{prefix}{self.randrange(cardinality)}"
        return self.choices(
            [random_id, f"{prefix}0", random_id.upper(), "", None], [55, 33, 3, 3, 6]
        )[0]

    def _instant(self):
        return at(
            self.randrange(0, 420, 15) + self.choice([0, 0, 0.000001, 14.999999, 0.12])
        )

    def _arrival(self, seq: int, ingested_at) -> dict:
        return {"ingest_seq": seq, "ingested_at": ingested_at}

    def _sent_order(self) -> dict:
        event_time = self._instant()
        timestamps = [event_time.isoformat()] * 8 + [
            event_time.astimezone(timezone(timedelta(hours=7))).isoformat(),
            event_time.isoformat().replace("+00:00", "Z"),
            str(event_time.replace(tzinfo=None)),
            self.choice(
                ["2024-02-30T00:00:00+00:00", "03/03/2025 09:15", "2024", "", None]
            ),
        ]
        return {
            "order_id": self._id("o", 600),
            "timestamp": self.choice(timestamps),
            "customer_id": self._id("c", 40),
            "product_id": self._id("p", 20),
            "category": self.choice(["phones", "laptops", "", None]),
            "price": self.choice([1000, 1000, 800, 2.5, 0, -500, None]),
            "quantity": self.choice([1, 1, 2, 3, 0, -1, None]),
            "total_amount": self.choice([1000, 2000, None]),
            "payment_method": self.choice(["cash", "Cash ", "card", "x" * 1200, None]),
            "region": self.choice([*REGIONS, None]),
            "city_province": self.choice([*PROVINCES, None]),
            "latitude": self.choice([21.5, 10.25, None]),
            "longitude": self.choice([105.5, -0.5, None]),
            "delivery_status": self.choice(STATUSES),
        }

    def _payload(self, indent: int | None = None) -> str:
        if self.random() < 0.06:
            return self.choice(NON_OBJECT_PAYLOADS)
        overrides = [
            {"price": "1500.5"},
            {"price": True, "quantity": "2"},
            {"price": "7", "product_id": 7},
            {"quantity": 2.0},
            {"quantity": 1.5},
            {"quantity": 2**31},
            {"order_id": 17, "timestamp": 1704067200},
            {"category": ["a", {"b": None}], "latitude": {"deg": 1}},
            {"region": None, "Region": "north"},
            {
                "region": None,
                "latitude": "x",
                "location": {"region": "south", "latitude": 9.5},
            },
            {'say "hi"': "a\nb\\"},
        ]
        payload = self._sent_order() | (
            self.choice(overrides) if self.random() < 0.3 else {}
        )
        return json.dumps(payload, indent=indent, ensure_ascii=self.random() < 0.5)

    def _customer(self) -> dict:
        emails = [
            f"u{self.randrange(30)}@example.com",
            f" U{self.randrange(30)}@Example.com",
        ]
        return {
            "customer_id": self._id("c", 45),
            "name": self.choice(["An", ' Bình "Bé", Jr ', None]),
            "email": self.choice([*emails, " Gone@Mail.invalid ", " ", None]),
            "phone": self.choice(
                [f"09{self.randrange(30)}", f"(09) {self.randrange(30)}", "n/a", None]
            ),
            "region": self.choice([*REGIONS, None]),
            "city_province": self.choice([*PROVINCES, None]),
            "latitude": self.choice([21.5, None]),
            "longitude": 105.5,
        }

    def _product(self, prices: list) -> dict:
        return {
            "product_id": self._id("p", 24),
            "product_name": self.choice(["Phone", 'Screen 24", black', None]),
            "category": self.choice(["phones", "laptops", None]),
            "price": self.choice(prices),
        }

    def _export(self, rows: list[dict]) -> list[tuple]:
        buffer = io.StringIO()
        csv.writer(buffer).writerows(row.values() for row in rows)
        header = ",".join(rows[0])
        data_lines = buffer.getvalue().splitlines()
        lines = [
            header,
            *data_lines[:30],
            "",
            data_lines[0] + ",more",
            data_lines[1] + ",",
            "too,few",
            header,
            *data_lines[30:],
        ]
        return [(f"part-{i // 35}.csv", 2 * i, line) for i, line in enumerate(lines)]
