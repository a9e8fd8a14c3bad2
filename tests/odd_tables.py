"""Small edge-case versions of all input tables. All data is synthetic.

Values are sampled from short lists so that ties, duplicates, conflicts and nulls are common.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product

from tillbook.schemas import SCHEMAS

STORES = [1, 2, 3, 7, -4, 2**40]
DEPARTMENTS = [1, 2, 5, 0, -3, 300, 2**62]
# Weekly dates spanning two year boundaries, including misdated Thursdays and multi-week gaps.
DATES = [
    date(2020, 12, 11) + timedelta(days=days)
    for days in (0, 7, 14, 20, 21, 28, 49, 90, 91, 364, 371, 378, 385, 392)
]
TYPES = ["A", "B", "C", " a ", "b", "D", "", "  ", "A\t", "C\xa0", "straße 店", None]
SIZES = [100, 100, 2500, 0, -1, 2_000_000_000, None]
AMOUNTS = [
    "100.00",
    "100.00",
    "0.01",
    "0.00",
    "-50.25",
    "2500.00",
    "999.50",
    "9999999.99",
    None,
]
TEMPERATURES = ["-10.00", "-0.50", "9.99", "70.00", "99.99", "100.00", "123.40", None]
PRICES = ["3.125", "3.135", "2.999", None]
MARKDOWNS = [
    "0.00",
    "0.07",
    "-12.34",
    "2500.00",
    "999600.00",
    "1500000000.00",
    None,
    None,
]
INDEXES = ["211.4000000", "211.4000001", "130.0000000", None, None, None]
FLAGS = ["N", "N", "N", "Y", " true", "1", "t\t", "yes", ""]
# The second run time falls in New York's daylight saving time (DST) gap.
RUN_TIMES = [
    datetime(2021, 10, 25, 5),
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 6, 1),
    datetime(2022, 8, 15, 0, 0, 0, 1),
    datetime(2022, 9, 26, 5, 7, 24, 500000),
]
OPEN_END_DATE = datetime(9999, 12, 31)
ARRIVAL_TIMES = [
    datetime(2023, 3, 4, 2, 30) + timedelta(hours=hours)
    for hours in (0, 3.5, 192, 384.5, 700, 900)
]

BAD_FIELDS = [
    " 1",
    "1 ",
    "+1",
    "1.",
    ".5",
    "1e3",
    "1.23456789",
    "١٢",
    '"1,204.50"',
    "na",
    "n/a",
]
BAD_FIELDS += [
    "9" * 19,
    "2023-02-30",
    "2023-1-6",
    "maybe",
    '1"',
    '"1',
    '"1"x',
    "1\n",
    "\r1",
]
EDGE_CASE_FILENAMES = ["a b+c.csv", "100%:x*[1].csv", "sub/../dir~7E.csv", "é=店.CSV"]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    return {
        "raw_stores": generator.with_copies([generator.store() for _ in range(7)]),
        "raw_sales": generator.with_copies([generator.sale() for _ in range(700)]),
        "raw_features": generator.with_copies([generator.feature() for _ in range(70)]),
        "landing_lines": generator.landing_lines(),
        "mart_date_dim": [
            (_to_date_key(day), day, generator(FLAGS), *generator.audit())
            for day in DATES[1:]
        ],
        "mart_store_dim": [
            (
                store,
                dept,
                generator(TYPES[:3] * 4 + [None, ""]),
                generator(SIZES),
                *generator.audit(),
            )
            for store, dept in generator.most_of(product(STORES, DEPARTMENTS))
        ],
        "mart_fact_history": generator.history(),
        "sales_feed": generator.feed(
            lambda: generator.sale(DEPARTMENTS[:2], DATES[:3]), 90
        ),
        "feature_feed": generator.feed(lambda: generator.feature(DATES[1:4]), 25),
        "store_feed": generator.feed(generator.store, 20),
    }


def _to_date_key(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def __call__(self, values):
        return self._random.choice(values)

    def chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def or_null(self, values):
        return None if self.chance(0.06) else self(values)

    def most_of(self, values) -> list:
        return [value for value in values if self.chance(0.85)]

    def with_copies(self, records: list) -> list:
        return records + [record for record in records if self.chance(0.2)]

    def audit(self) -> tuple:
        return self(RUN_TIMES), self(RUN_TIMES)

    def store(self) -> tuple:
        return self.or_null(STORES), self(TYPES), self(SIZES)

    def sale(self, departments=DEPARTMENTS, dates=DATES) -> tuple:
        key = self.or_null(STORES), self.or_null(departments), self.or_null(dates)
        return *key, self(AMOUNTS), self([False] * 60 + [True, None])

    def feature(self, dates=DATES) -> tuple:
        key = self.or_null(STORES), self.or_null(dates)
        markdowns = [self(MARKDOWNS) for _ in range(5)]
        indicators = self(INDEXES), self(PRICES)
        return (
            *key,
            self(TEMPERATURES),
            self(PRICES),
            *markdowns,
            *indicators,
            self.chance(0.1),
        )

    def history(self) -> list[tuple]:
        versions = []
        for store, day in self.most_of(product(STORES, DATES)):
            default_conditions = self._conditions()
            for dept in self.most_of(DEPARTMENTS):
                starts = sorted(self._random.sample(RUN_TIMES, self([1, 1, 2, 4])))
                for start, next_start in zip(
                    starts, [*starts[1:], OPEN_END_DATE], strict=True
                ):
                    size, *conditions = (
                        default_conditions if self.chance(0.9) else self._conditions()
                    )
                    end = (
                        next_start
                        if self.chance(0.8)
                        else self([*RUN_TIMES, OPEN_END_DATE, OPEN_END_DATE])
                    )
                    values = size, self(AMOUNTS), *conditions
                    versions.append(
                        (
                            store,
                            dept,
                            _to_date_key(day),
                            *values,
                            *self.audit(),
                            start,
                            end,
                        )
                    )
        return versions

    def feed(self, make_row, count: int) -> list[tuple]:
        messages = []
        for message_id in self._random.sample(range(-5, 1000), count):
            arrival_time = self(ARRIVAL_TIMES[:2] * 6 + ARRIVAL_TIMES)
            event_time = arrival_time - timedelta(
                hours=self([0, 0, -1, 24, 24.001, 192])
            )
            messages.append((message_id, *make_row(), event_time, arrival_time))
        return self.with_copies(messages)

    def landing_lines(self) -> list[tuple]:
        lines = [("notes.txt", 1, "store,type,size")]
        row_factories = {
            "stores": self.store,
            "sales": self.sale,
            "features": self.feature,
        }
        for dataset, make_row in row_factories.items():
            header = ",".join(SCHEMAS[f"raw_{dataset}"].names)
            first_lines = dict.fromkeys(EDGE_CASE_FILENAMES, header.title())
            first_lines |= {"wide.csv": f"{header},x", "null.csv": None}
            first_lines["marked.csv"] = "\N{BYTE ORDER MARK}" + header
            for filename, first_line in first_lines.items():
                body = [
                    self._line(make_row())
                    for _ in range(2 if dataset == "stores" else 30)
                ]
                file_lines = [first_line, *body, header, "", None]
                lines += [
                    (f"{dataset}_{filename}", n, text)
                    for n, text in enumerate(file_lines, start=1)
                ]
            lines.append((f"{dataset}_header_only.csv", 1, header))
            lines.append((f"{dataset}_no_first_line.csv", 2, header))
            lines.append((f"{dataset}_no_first_line.csv", 9, self._line(make_row())))
        return self._random.sample(lines, len(lines))

    def _conditions(self) -> tuple:
        indicators = self(PRICES), self(TEMPERATURES), self(PRICES), self(INDEXES)
        return self(SIZES), *indicators, *(self(MARKDOWNS) for _ in range(5))

    def _line(self, record: tuple) -> str:
        fields = [self(["", "NA"]) if value is None else str(value) for value in record]
        fields = [f'"{field}"' if self.chance(0.2) else field for field in fields]
        if self.chance(0.3):
            fields[self._random.randrange(len(fields))] = self(BAD_FIELDS)
        return ",".join(self([fields] * 10 + [fields[:-1], [*fields, ""]]))
