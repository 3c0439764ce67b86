"""Generate small, low-cardinality tables with frequent ties, duplicates and reverted changes.

All names, addresses and malformed values are synthetic test data.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from ordermill.schemas import CUSTOMER, ORDER
from tests.support import nightly_timestamp

NULL_MARKERS = [None, "", "Null", "null", "NULL"]
# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    " ",
    "\t",
    "nULL",
    " Null",
    "a,b",
    'say "hi"',
    "back\\",
    "\\n",
    "x" * 1500,
    "￮",
    "😀",
]
LINE_BREAKS = ["two\nlines", "cr\r", "crlf\r\nend"]

NAMES = [
    "Ana Vel",
    "ana vel",
    " Ana Vel ",
    "Anna Vel",
    "Ana Vél",
    "Ana Ve",
    "Bo O'KEEF-li",
    "Éli  Roo",
]
EMAILS = [f"{letter}@example.test" for letter in "abcdefghijklmnop"] + [
    " A@Example.test ",
    "none",
]
REGIONS = ["North", "South", "north"]
ITEMS = ["Kettle", "Whisk, small", 'Lamp 14"', "Étui", "Easel", "Trowel"]
PRICES = [
    Decimal(text)
    for text in ("0.01", "2.00", "9.99", "10.00", "10.00", "50.00", "50.01")
]
EDGE_CASE_PRICES = [None, Decimal("0.00"), Decimal("-10.00"), Decimal("99999999.99")]
EDGE_CASE_QUANTITIES = [None, 0, -1, 2**31 - 1, -(2**31)]
VALID_DATES = [
    *(
        "2023-01-31",
        "2023-02-01",
        "2023-03-01",
        "2023-03-02",
        "2023-10-31",
        "2023-11-01",
    ),
    *(
        "2023-12-31",
        "2024-02-29",
        "2024-03-31",
        "2024-04-01",
        "2024-06-30",
        "2024-07-01",
    ),
]
MALFORMED_DATES = [
    "2023-02-29",
    "2024-3-5",
    " 2024-03-05",
    "2024-03-05T10",
    "05/03/2024",
    "٢٠٢٤-٠٣-٠٥",
]
EXTREME_DATES = ["0001-01-01", "1582-10-10", "9999-12-31"]

_ONE_MICROSECOND = timedelta(microseconds=1)
_APRIL = datetime(2024, 4, 1, tzinfo=UTC)
_JUNE = datetime(2024, 6, 1, tzinfo=UTC)
DROP_TIMES = [
    nightly_timestamp(0),
    nightly_timestamp(1),
    nightly_timestamp(7),
    nightly_timestamp(8) + _ONE_MICROSECOND,
    _APRIL - _ONE_MICROSECOND,
    _APRIL,
    nightly_timestamp(95),
    _JUNE,
]
VERSION_TIMES = [
    datetime(2023, 1, 31, 23, tzinfo=UTC),
    datetime(2023, 2, 1, tzinfo=UTC),
    datetime(2023, 4, 1, tzinfo=UTC) + _ONE_MICROSECOND,
    datetime(2023, 6, 20, 23, tzinfo=UTC),
    datetime(2023, 12, 1, tzinfo=UTC),
    datetime(2023, 12, 15, tzinfo=UTC),
    datetime(2024, 1, 1, tzinfo=UTC),
    nightly_timestamp(1),
    nightly_timestamp(7.5),
]

NUMERIC_STRINGS = [
    *(
        "+3",
        "-0",
        "007",
        "1.005",
        "-1.005",
        "1.",
        ".5",
        "1e3",
        " 4",
        "4 ",
        "ten",
        "٣",
        "1,5",
    ),
    *(
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "99999999.994",
        "99999999.995",
        "9" * 60,
    ),
]


class _RandomDataGenerator(random.Random):
    def mostly(
        self,
        typical_values: Sequence,
        edge_cases: Sequence,
        edge_case_rate: float = 0.06,
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else typical_values
        )

    def text(self, typical_values: Sequence[str]):
        return self.mostly(
            typical_values, [*NULL_MARKERS, *EDGE_CASE_STRINGS, *LINE_BREAKS], 0.12
        )

    def number(self, upper_bound: int):
        return self.mostly(range(1, upper_bound), [None, 0, -1, 2**40])

    def cust_id(self, n_customers: int = 30) -> str:
        return f"C{self.mostly(range(n_customers), [1], 0.33)}"

    def customer(self) -> tuple:
        return self.text(NAMES), self.text(EMAILS), self.text(REGIONS)

    def line(self) -> tuple:
        order_date = self.mostly(
            VALID_DATES,
            [*NULL_MARKERS, *MALFORMED_DATES, *EXTREME_DATES, "2024-03-05\n"],
            0.15,
        )
        price = self.mostly(PRICES, EDGE_CASE_PRICES)
        quantity = self.mostly([1, 2], EDGE_CASE_QUANTITIES)
        return self.text(ITEMS), price, quantity, order_date

    def with_resends(self, rows: list[tuple], times: Sequence) -> list[tuple]:
        return [
            (*row, self.choice(times)) for row in rows + self.choices(rows, k=len(rows))
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomDataGenerator(seed)
    june_dates = [date(2024, 6, day) for day in (1, 15, 16, 28, 29, 30)]

    def maybe_corrupt_id(valid_id: str):
        return rng.mostly([valid_id], [*NULL_MARKERS, valid_id.lower(), f" {valid_id}"])

    customer_master = [
        (rng.number(30), rng.text(NAMES), rng.text(NAMES)) for _ in range(50)
    ]
    order_entries = [
        (rng.number(150), rng.number(35), rng.text(ITEMS)) for _ in range(200)
    ]
    customers = [(maybe_corrupt_id(rng.cust_id()), *rng.customer()) for _ in range(50)]
    orders = []
    for _ in range(130):
        order_id, cust_id = f"O{rng.randrange(120)}", rng.cust_id(34)
        lines = range(rng.choice([1, 1, 2, 4]))
        orders += [
            (maybe_corrupt_id(order_id), *rng.line(), maybe_corrupt_id(cust_id))
            for _ in lines
        ]

    non_null_customers = {row[0]: row for row in customers if None not in row}
    snapshot = {
        f"C{n}": (f"C{n}", rng.choice(NAMES), f"{n}@example.test", "North")
        for n in range(45)
    }
    snapshot |= dict(
        rng.sample(sorted(non_null_customers.items()), len(non_null_customers) // 2)
    )
    files, lines = _generate_uploads(rng)
    return {
        "customer_master": rng.with_resends(customer_master, june_dates),
        "order_entries": rng.with_resends(order_entries, june_dates),
        "customer_drops": rng.with_resends(customers, DROP_TIMES),
        "order_drops": rng.with_resends(orders, DROP_TIMES),
        "customer_snapshot": [
            (*row, rng.choice([nightly_timestamp(-1), nightly_timestamp(7)]))
            for row in list(snapshot.values())[3:]
        ],
        "order_summary": _generate_corrupt_history(rng, orders, non_null_customers),
        "landing_files": files,
        "landing_lines": lines,
        "customer_corrections": _corrections(
            rng, customer_master, lambda: (rng.number(60), *rng.customer()[:2])
        ),
        "order_corrections": _corrections(
            rng, order_entries, lambda: (rng.number(300), 1, rng.text(ITEMS))
        ),
        "order_line_drops": rng.with_resends(
            [(o, rng.number(4), *rest) for o, *rest in orders], DROP_TIMES
        ),
    }


def _corrections(
    rng: _RandomDataGenerator,
    rows: list[tuple],
    make_corrected_row: Callable[[], tuple],
) -> list[tuple]:
    dates = [date(2024, 7, day) for day in (1, 7, 8, 14)]
    target_rows = rng.choices(rows, k=len(rows) * 3 // 2)
    return [
        (correction_id, *row, *make_corrected_row(), rng.choice(dates))
        for correction_id, row in enumerate(target_rows)
    ]


def _generate_corrupt_history(
    rng: _RandomDataGenerator, orders: list[tuple], customers: dict[str, tuple]
) -> list[tuple]:
    versions = {}
    for order_id, *source_line, cust_id in rng.sample(orders, len(orders) // 2):
        key = cust_id or "C99", order_id or "O999"
        for start in rng.sample(VERSION_TIMES, rng.choice([1, 2, 3])):
            source_attrs = customers.get(cust_id, (None, *rng.customer()))[1:]
            customer_attrs = rng.choice([source_attrs, rng.customer()])
            order_line = rng.choice([source_line, rng.line()])
            is_active = rng.random() < 0.6
            typical_ends, invalid_ends = (
                ([None], VERSION_TIMES) if is_active else (VERSION_TIMES, [None])
            )
            period = (
                start,
                rng.mostly(typical_ends, invalid_ends),
                rng.mostly([start], [None]),
            )
            versions[*key, start] = (
                key[0],
                *customer_attrs,
                key[1],
                *order_line,
                is_active,
                *period,
            )
    return list(versions.values())


def _generate_uploads(rng: _RandomDataGenerator) -> tuple[list[tuple], list[tuple]]:
    def format_csv_field(value) -> str:
        # Strip line breaks because each record must fit on a single line of the file.
        text = "" if value is None else "".join(str(value).splitlines())
        if "," in text or rng.random() < 0.2:
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return text

    def generate_csv_record(feed_name: str) -> str:
        if feed_name == CUSTOMER.name:
            values = [rng.cust_id(), *rng.customer()]
        else:
            item, *numbers, order_date = rng.line()
            numbers = [rng.mostly([number], NUMERIC_STRINGS, 0.2) for number in numbers]
            values = [f"O{rng.randrange(9)}", item, *numbers, order_date, rng.cust_id()]
        return ",".join(
            map(
                format_csv_field,
                rng.mostly([values], [values[:-1], [*values, ""], [], [" "]], 0.15),
            )
        )

    files = []
    lines = [(999, 1, ORDER.header_line), (999, 2, generate_csv_record(ORDER.name))]
    for file_id in range(48):
        feed = rng.choice([CUSTOMER, ORDER, ORDER])
        header, suffix = feed.header_line, rng.mostly(
            [".csv"], [".CSV", ".csv.tmp", ""], 0.15
        )
        files.append(
            (
                file_id,
                rng.mostly([feed.name], ["other"]),
                f"a b{suffix}",
                rng.choice(DROP_TIMES),
            )
        )
        malformed_headers = [
            *(
                header.upper(),
                f"{header} ",
                f"{header},CustId",
                header.replace(",", ";"),
                "",
            ),
            *(
                ",".join(reversed(feed.header)),
                '"CustId",Qty',
                generate_csv_record(feed.name),
                None,
            ),
        ]
        file_lines = [rng.mostly([header], malformed_headers, 0.4)]
        file_lines += [
            rng.mostly([generate_csv_record(feed.name)], [header])
            for _ in range(rng.choice([0, 1, 2, 25]))
        ]
        lines += [
            (file_id, line_number, text)
            for line_number, text in enumerate(file_lines, 1)
            if text is not None
        ]
    return files, lines
