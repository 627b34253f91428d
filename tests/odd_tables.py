"""Small synthetic input tables full of edge cases that are rare in real data.

They contain nulls, ties, duplicates, negative ids, malformed text, receipts that span months and
customers, and key skew: one card id, market and exported id holds a third of the rows.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from patronlens.schema import (
    CAMPAIGN_COLUMNS,
    CUSTOMER_SCHEMA,
    PURCHASES_BY_CHANNEL,
    SPEND_BY_CATEGORY,
    SPEND_COLUMNS,
    TABLE_SCHEMAS,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
IDS = [*range(-20, 180), 2**40, 2**40 + 1]
EDGE_CASE_STRINGS = {
    "income": [
        " 12 ",
        "+7.",
        ".5e4",
        "-1",
        "1e999",
        "NaN",
        "",
        "52,000",
        "12d",
        "４２",
        "9 9",
    ],
    "dt_customer": [
        "1-1-0001",
        "31-02-2023",
        "01-01-0000",
        "",
        "2021-08-12",
        "9-9-2019 ",
    ],
    "market": ["North", "North", "NORTH ", " Élan", "élan", "", "  ", "South", "Solo"],
    "education": ["", 'say "hi", twice', "école", "ID,"],
    "marital_status": ["未婚", "x" * 3000, "\\", " "],
}
MALFORMED_CSV_LINES = [
    "",
    "ID,Year_Birth",
    "\N{ZERO WIDTH NO-BREAK SPACE}ID,",
    "ID",
    '"',
    "," * 24,
    "7,x",
]


def write_edge_case_tables(output_dir, seed=1):
    rng = random.Random(seed)

    def maybe_null(value):
        return None if rng.random() < 0.02 else value

    def pick_card_id():
        return 7 if rng.random() < 1 / 3 else rng.choice([*IDS, 900, 901, 902])

    def pick_timestamp():
        return datetime(2024, rng.choice([1, 2, 4]), 28, 23) + timedelta(
            hours=rng.randrange(60)
        )

    def make_customer(customer_id):
        values = {name: rng.randrange(-1, 6) for name in CUSTOMER_SCHEMA}
        values |= {name: rng.choice([0, 0, 0, 1, 2]) for name in CAMPAIGN_COLUMNS}
        has_spend = rng.random() > 0.05
        values |= {name: has_spend * rng.randrange(-10, 300) for name in SPEND_COLUMNS}
        values |= {name: rng.choice(texts) for name, texts in EDGE_CASE_STRINGS.items()}
        values |= {
            "recency": rng.randrange(41),
            "year_birth": rng.randrange(1900, 2025),
        }
        if rng.random() < 0.8:
            values["income"] = str(rng.randrange(20) * 5000)
            day = rng.randint(1, 28)
            month = rng.randint(1, 3)
            year = rng.randint(2020, 2022)
            values["dt_customer"] = f"{day}-{month}-{year}"
        return [customer_id, *map(maybe_null, list(values.values())[1:])]

    def make_csv_line():
        fields = make_customer(maybe_null(pick_card_id()))
        if rng.random() < 0.1:
            fields[rng.randrange(25)] = rng.choice(["1.0", " 1", "+007", 2**63, "many"])
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        line = buffer.getvalue().removesuffix("\r\n")
        return rng.choice(
            [line] * 12 + [line[:40], line + ",", rng.choice(MALFORMED_CSV_LINES)]
        )

    def pick_noisy_label(labels):
        label = rng.choice([*labels, "other"])
        return maybe_null(
            rng.choice([label, label, label.upper(), f" {label.title()} "])
        )

    def make_event_log(num_events, make_fields):
        rows = [(event_id, *make_fields()) for event_id in range(num_events)]
        return rng.sample(rows + rows[:20] + rows[:1] * 50, num_events + 70)

    def make_purchase():
        labels = pick_noisy_label(PURCHASES_BY_CHANNEL), pick_noisy_label(
            SPEND_BY_CATEGORY
        )
        cents = maybe_null(rng.randrange(-3000, 9000))
        return (
            rng.randrange(150),
            maybe_null(pick_card_id()),
            pick_timestamp(),
            pick_timestamp(),
            *labels,
            cents,
        )

    def make_offer():
        return (
            rng.randrange(8),
            maybe_null(pick_card_id()),
            pick_timestamp(),
            rng.choice([None, None, pick_timestamp()]),
        )

    tables = {
        "customer_profiles": [
            make_customer(customer_id) for customer_id in rng.sample(IDS, len(IDS))
        ],
        "export_lines": [
            (rng.choice(["a", "a.1", "_é/"]), 3 * n + 1, make_csv_line())
            for n in range(400)
        ],
        "profile_updates": make_event_log(
            200,
            lambda: (
                pick_timestamp(),
                pick_timestamp(),
                rng.random() < 0.2,
                *make_customer(pick_card_id()),
            ),
        ),
        "purchase_lines": make_event_log(900, make_purchase),
        "web_visits": make_event_log(
            300,
            lambda: (
                maybe_null(pick_card_id()),
                pick_timestamp(),
                pick_timestamp(),
                None,
            ),
        ),
        "campaign_offers": make_event_log(400, make_offer),
        "campaigns": [
            (n, n % 6, "name", date(2024, 1, 1), date(2024, 1, 2)) for n in range(1, 8)
        ],
    }
    for name, rows in tables.items():
        schema = pa.schema(
            (column, ARROW_TYPES[dtype])
            for column, dtype in TABLE_SCHEMAS[name].items()
        )
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=schema),
            output_dir / f"{name}.parquet",
        )
