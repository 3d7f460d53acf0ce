"""Small versions of the standard tables that cover edge cases.

All data is synthetic, including the deliberately malformed export lines.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from patronage.sources.tables import COMPONENT_COLUMNS, MEASURE_COLUMNS

FIRST_TIMESTAMP = datetime(2023, 10, 31, 7, 30)
LAST_TIMESTAMP = datetime(2024, 3, 31, 2, 30)
HOT_CUSTOMER_NO = 1
NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)

MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    "Customer_no",
    ' "Customer_no" ,Transaction_date,Basket_id,item_net_amount',
    "customer_no,Transaction_date,Basket_id,item_net_amount",
    ",,,",
    "7,2024-01-05,9",
    '",2024-01-05,9,1',
    '"",2024-01-05,9,1',
    '" 7 ",2024-01-05,9,1',
    '""7"",2024-01-05,9,1',
    ' "007" , "2024-01-05T23:59:59" , 09 , "-0.5" ',
    "null,2024-01-05,9,1",
    "-7,2024-01-05,9,1",
    "+7,2024-01-05,9,1",
    "٧,2024-01-05,9,1",
    "7\t,2024-01-05,9,1",
    "999999999999999999,2024-01-05,9,9999999999.99",
    "1000000000000000000,2024-01-05,9,1",
    "7,NA,9,1",
    "7,05/01/2024,9,1",
    "7,2023-02-29,9,1",
    "7,2024-02-29,9,NaN",
    "7,2024-1-5,9,1",
    "7,0000-01-05,9,1",
    "7,0001-01-01,9,1",
    "7,1582-10-10,9,1",
    "7,9999-12-31 23:59:59,9,NULL",
    "7,2024-03-10 02:30:00,9,1",
    "7,2024-01-05 24:00:00,9,1",
    "7,2024-01-05 23:59:60,9,1",
    "7,2024-01-05 10:00,9,1",
    "7,2024-01-05 10:00:00Z,9,1",
    "7,2024-01-05 10:00:00.5,9,1",
    "7,2024-01-05,NULL,1",
    "7,2024-01-05,VOID-9,1",
    "7,2024-01-05,9,",
    "7,2024-01-05,9,nan",
    "7,2024-01-05,9,1.",
    "7,2024-01-05,9,.5",
    "7,2024-01-05,9,1.234",
    "7,2024-01-05,9,1e3",
    "7,2024-01-05,9,12345678901",
    "7,2024-01-05,9,1 ",
    '7,2024-01-05,9,"1,50"',
    "7,2024-01-05,9,€1.50",
    '7,2024-01-05,9,1,50,"more, columns",here',
    "GUEST,31/01/2024,VOID,€1",
]


def _generate_line_rows(rng: random.Random) -> list[tuple]:
    """Generate transaction lines as (customer, timestamp, basket ID, amount in cents) tuples."""
    span_seconds = int((LAST_TIMESTAMP - FIRST_TIMESTAMP).total_seconds())
    basket_ids = iter(rng.sample(range(1000, 9000), 3000))
    rows = []

    def add_basket(customer, time, *amounts):
        basket_id = next(basket_ids)
        amounts = amounts or [rng.randint(-200, 3000) for _ in range(rng.randint(1, 3))]
        rows.extend((customer, time, basket_id, cents) for cents in amounts)

    def random_timestamp():
        time = FIRST_TIMESTAMP + timedelta(seconds=rng.randint(86400, span_seconds))
        return time.replace(hour=0, minute=0, second=0) if rng.random() < 0.3 else time

    for _ in range(400):
        add_basket(HOT_CUSTOMER_NO, random_timestamp())
    for _ in range(60):
        add_basket(HOT_CUSTOMER_NO, datetime(2024, 1, 15), 500)
    for customer in range(10, 50):
        for _ in range(rng.choice([1, 2, 5, 6, 7, 12, 18, 25])):
            add_basket(customer, random_timestamp())

    microsecond = timedelta(microseconds=1)
    boundaries = [
        datetime(2023, 11, 30, 7, 30),
        datetime(2024, 1, 31, 2, 30),
        datetime(2024, 2, 29, 2, 30),
        datetime(2024, 3, 10, 2, 30),
    ]
    for boundary in boundaries:
        for time in (
            boundary - microsecond,
            boundary,
            boundary + microsecond,
            boundary + timedelta(days=1),
        ):
            add_basket(2, time)
    add_basket(2, FIRST_TIMESTAMP)
    add_basket(2, LAST_TIMESTAMP)
    for week in range(20):
        add_basket(3, LAST_TIMESTAMP - timedelta(days=14 + 7 * week), 10, 20)
        add_basket(
            4,
            LAST_TIMESTAMP
            - timedelta(days=14 * (1 + week % 10))
            + microsecond * (week % 2),
            None,
        )
        add_basket(
            5,
            random_timestamp(),
            *rng.choice([[999_999_999_999] * 2, [1], [-999_999_999_999]]),
        )
    for fortnight in range(8):
        add_basket(6, FIRST_TIMESTAMP + timedelta(days=14 * fortnight), 30)
    add_basket(-8, datetime(2024, 3, 20), -250)

    tied_time = datetime(2023, 11, 10, 12)
    rows += [
        (12, tied_time, 1, 100),
        (11, tied_time, 1, 200),
        (13, tied_time + timedelta(days=100), 1, 300),
    ]
    rows += [(7, tied_time + timedelta(days=30), 1, 50)]
    rows += [(14, random_timestamp(), 2, 5), (14, random_timestamp(), 2, 5)]
    rows += [
        (None, LAST_TIMESTAMP + timedelta(days=9), 3, 1),
        (15, None, 4, 1),
        (16, FIRST_TIMESTAMP - microsecond, None, 1),
    ]
    return rows + rng.sample(rows, 40)


def _transaction_lines(rng: random.Random) -> pa.Table:
    rows = [
        (
            *line,
            (line[1] or FIRST_TIMESTAMP)
            + timedelta(days=rng.choice([0] * 9 + [3, 45])),
        )
        for line in _generate_line_rows(rng)
    ]
    customers, times, basket_ids, cents, load_times = zip(
        *sorted(rows, key=lambda row: row[-1])
    )
    amounts = [None if value is None else Decimal(value) / 100 for value in cents]
    stores = [rng.choice(["north", "north", "North", "north ", "", None]) for _ in rows]
    return pa.table(
        {
            "customer_no": customers,
            "transaction_date": times,
            "basket_id": basket_ids,
            "item_net_amount": pa.array(amounts, pa.decimal128(12, 2)),
            "store_code": ["single", *stores[1:]],
            "item_text": ["tea"] * len(rows),
            "loaded_at": [
                min(time, LAST_TIMESTAMP + timedelta(days=2)) for time in load_times
            ],
        }
    )


def _transaction_export() -> pa.Table:
    header = "Customer_no,Transaction_date,Basket_id,item_net_amount,item_text"
    files = {
        "till 1+ü%.csv": [header, *MALFORMED_LINES, header],
        "_copy.csv": [header, *MALFORMED_LINES[10:30]],
        "only_header.csv": [header],
    }
    return pa.Table.from_pylist(
        [
            {"file_name": name, "line_no": line_no, "raw_line": line}
            for name, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ]
    )


def _maybe_corrupt(
    rng: random.Random, value: float, probability: float
) -> float | None:
    return rng.choice(NON_FINITE_VALUES) if rng.random() < probability else value


def _customer_frame(rng: random.Random) -> pa.Table:
    rows = []
    for customer in range(240):
        factor = rng.gauss(0, 1)
        values = [
            (factor * (i % 4) + rng.gauss(0, 1)) * 10 ** (i % 5 - 1) for i in range(30)
        ]
        values[0] = 0.1
        values[2], values[3] = values[1], -values[1]
        values[4] += 1e6
        rows.append(
            {
                "customer_no": customer // 2 if customer < 40 else customer,
                "set_name": ["train", "predict", "train", "Train"][customer % 4],
                **{
                    name: _maybe_corrupt(rng, value, 0.008)
                    for name, value in zip(MEASURE_COLUMNS, values)
                },
                "churn": rng.choice([int(factor > -0.5)] * 8 + [0, 1, 2, None]),
                "clv": _maybe_corrupt(rng, 100 + 30 * factor, 0.1),
            }
        )
    table = pa.Table.from_pylist(rows)
    return table.set_column(32, "churn", table["churn"].cast(pa.int32()))


def _model_datasets(rng: random.Random) -> pa.Table:
    rows = []

    def add_row(target, split, label, complete=True):
        features = (
            [0.0] * 8
            if rng.random() < 0.15
            else [round(rng.gauss(0, 2), 1) for _ in range(8)]
        )
        if target == "churn" and label == 0 and any(features):
            features[0] -= 2
        if not complete:
            features[rng.randrange(8)] = rng.choice(NON_FINITE_VALUES)
        rows.append(
            {"target_name": target, "split_name": split, "label_value": label}
            | dict(zip(COMPONENT_COLUMNS, features))
        )

    # Class sizes with a common divisor of 6 in train and of 10 in val.
    for split, num_lapsed, num_active in (
        ("train", 24, 54),
        ("val", 10, 10),
        ("test", 11, 20),
    ):
        for label in [0.0] * num_lapsed + [1.0] * num_active + [None, math.nan, 2.0]:
            add_row("churn", split, label)
            add_row("clv", split, _maybe_corrupt(rng, rng.uniform(-20, 300), 0.1))
        add_row("churn", split, 0.0, complete=False)
        add_row("clv", split, 5.0, complete=False)
    for _ in range(130):
        add_row("churn", "pred", None, complete=rng.random() > 0.05)
        add_row("clv", "pred", None, complete=rng.random() > 0.05)
    add_row("Churn", "train", 1.0)
    add_row("clv", "spare", 1.0)
    customers = rng.sample(range(10_000), len(rows) // 2)
    return pa.Table.from_pylist(
        [{"customer_no": customers[i // 2]} | row for i, row in enumerate(rows)]
    )


def _prediction_log(rng: random.Random) -> pa.Table:
    scorers = {
        "plain": lambda outcome: min(1.0, rng.random() * 0.8 + 0.3 * outcome),
        "Plain": lambda outcome: 1 - (rng.random() + outcome) / 2,
        "on thresholds": lambda outcome: rng.randint(0, 199) / 199,
        "tied": lambda outcome: rng.choice([0.0, -0.0, 0.5, 1.0]),
        "narrow": lambda outcome: 0.7 + (rng.random() + outcome / 2) * 1e-12,
    }
    rows = []
    for name, scorer in scorers.items():
        for _ in range(150):
            outcome = float(rng.random() < 0.7)
            rows.append(
                (name, "churn", _maybe_corrupt(rng, scorer(outcome), 0.05), outcome)
            )
    rows += [("one class", "churn", 0.9, 1.0), ("no positives", "churn", 0.2, 0.0)] * 2
    rows += [("plain", "churn", -1.0, 1.0), ("plain", "churn", 0.5, 9.0)]
    rows += [("mute", "churn", 0.5, None)]
    for _ in range(40):
        rows.append(
            (
                "spend",
                "clv",
                *(_maybe_corrupt(rng, rng.uniform(-5, 90), 0.1) for _ in range(2)),
            )
        )
    names, targets, scores, outcomes = zip(*rows)
    return pa.table(
        {
            "customer_no": [rng.randrange(50) for _ in rows],
            "model_name": names,
            "target_name": targets,
            "scored_at": [
                datetime(2023, 12, 24) + timedelta(hours=rng.randrange(400))
                for _ in rows
            ],
            "score": scores,
            "outcome": outcomes,
        }
    )


RELEASES = date(2024, 1, 2), date(2024, 2, 1), date(2024, 3, 1)


def _saved_scorers(rng: random.Random) -> pa.Table:
    # The latest release has no pairwise ranker, and the previous one has an unused model kind.
    release_kinds = [
        (0, "pointwise"),
        (0, "pairwise"),
        (0, "retired"),
        (1, "pointwise"),
    ]
    return pa.Table.from_pylist(
        [
            {
                "release_date": RELEASES[release],
                "model_kind": kind,
                "bias": rng.gauss(0, 1),
            }
            | {f"w_{feature_no}": rng.gauss(0, 0.4) for feature_no in range(1, 9)}
            for release, kind in release_kinds
        ]
    )


def _saved_trees(rng: random.Random) -> pa.Table:
    rows = []

    def add_subtree(release, tree, node):
        if node > 1 and rng.random() < 0.1:
            return
        if node >= 16 or rng.random() < 0.25:
            rows.append(
                (release, tree, node, rng.choice([0, 0, 9, -1]), rng.uniform(-3, 6))
            )
            return
        rows.append(
            (release, tree, node, rng.randint(1, 8), rng.choice([0.0, 0.5, -1.0]))
        )
        add_subtree(release, tree, 2 * node)
        add_subtree(release, tree, 2 * node + 1)

    for release in RELEASES:
        rows.append((release, 0, 1, 0, 100.0))
        for tree in (1, 2, 5, 6, 7):
            add_subtree(release, tree, 1)
    # These 101 rootless trees have no effect, so early stopping triggers before a final improvement.
    rows += [(RELEASES[0], tree, 2, 0, 1.0) for tree in range(10, 111)]
    rows.append((RELEASES[0], 200, 1, 0, 5.0))
    releases, trees, nodes, features, values = zip(*rng.sample(rows, len(rows)))
    return pa.table(
        {
            "release_date": releases,
            "tree_no": trees,
            "node_no": nodes,
            "feature_no": pa.array(features, pa.int32()),
            "node_value": values,
        }
    )


def _run_settings() -> pa.Table:
    int_columns = {
        "months_to_predict": [1, 2, 12, 1],
        "lag_months": [1, 2, 1, 1],
        "churn_days": [14, 30, 60, 14],
        "pca_components": [3, None, 2, 30],
    }
    return pa.table(
        {"setting_name": ["standard", "two months/ü=1", "too long", "too wide"]}
        | {name: pa.array(values, pa.int32()) for name, values in int_columns.items()}
    )


def build_tables() -> dict[str, pa.Table]:
    """Build all test tables deterministically, keyed by name."""
    return {
        "transaction_lines": _transaction_lines(random.Random(1)),
        "transaction_export": _transaction_export(),
        "customer_frame": _customer_frame(random.Random(2)),
        "model_datasets": _model_datasets(random.Random(3)),
        "prediction_log": _prediction_log(random.Random(4)),
        "saved_scorers": _saved_scorers(random.Random(5)),
        "saved_trees": _saved_trees(random.Random(6)),
        "run_settings": _run_settings(),
    }


def write_tables(folder: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to ``folder`` as a Parquet file and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
