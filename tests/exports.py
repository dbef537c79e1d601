"""Build export tables for tests. All names, tax ids, addresses and corrupt values are synthetic."""

import csv
import datetime as dt
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlift.entities import (
    BACKUP_FILES,
    CSV_HEADERS,
    ENTITIES,
    INVOICES,
    Entity,
    ColumnType,
)
from tests.compare import parse_table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
}
_TABLE_SCHEMAS = {
    **{entity.name: entity.landed_columns for entity in ENTITIES},
    "invoice_feed": {**INVOICES.landed_columns, "exported_at": "timestamp"},
    "companies": {"company_id": "bigint", "company_name": "string"},
    "export_files": {
        "file_id": "bigint",
        "company_id": "bigint",
        "member_path": "string",
        "received_at": "timestamp",
        "file_text": "string",
    },
}


def parse_rows(table_text: str, **defaults: object) -> list[dict]:
    """Parse a pipe-delimited table into row dicts, filling missing values from ``defaults``."""
    columns, *rows = parse_table(table_text)
    return [
        defaults
        | {k: int(v) if k.endswith("_id") else v for k, v in zip(columns, row) if v}
        for row in rows
    ]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of ``table`` to Parquet, defaulting to company 1 and sequential row/file ids."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in _TABLE_SCHEMAS[table].items()}
    )
    records = [
        {"row_id": position, "file_id": position, "company_id": 1, **row}
        for position, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_export(folder: Path, **tables: list[dict]) -> str:
    """Write all landing tables to ``folder``; those omitted from ``tables`` are written empty."""
    for table in _TABLE_SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


_BLANKS = [None, "", " \t", "\N{NO-BREAK SPACE}"]
_PARTIES = [
    "Ash & Elm",
    " Ash & Elm\n",
    "ash & elm",
    "Birch <B>",
    'Cédar "C"',
    "Sales",
    "Bank",
]
_ACCOUNTS = [
    "Sales",
    "Rent",
    "Round Off",
    "Output IGST",
    "Cash-in-Hand",
    "Till\x07",
    "Ash & Elm",
]
_NUMBERS = [
    "0.00",
    "0.01",
    "5",
    " 5.00 ",
    "10",
    "1e1",
    "-5",
    "2.505",
    "1,234.50",
    "nan",
    "1e30",
]
_DATES = [
    "2024-01-05",
    "05/01/2024",
    "31/12/2024 23:59:59",
    "2025-03-01",
    "2024-02-30",
    "45381",
]
_TAX_IDS = ["44ABCDE1234F1Z5", "45abcde1234f1z5", "45ABCDE1234F1Z5", "4x", "44"]
_TEXTS = [
    "NA",
    "a\r\nb\tc",
    "x ]]> y\x0b z",
    "माल 😀",
    "\N{REPLACEMENT CHARACTER}",
    "back\\slash",
]

# Candidate values for text columns, keyed by column name suffix.
_CHOICES = {
    ("display_name", "customer_name", "vendor_name", "company_name"): _PARTIES,
    ("account_name", "parent_account"): [
        *_ACCOUNTS,
        *(f"Level {depth}" for depth in range(9)),
    ],
    ("account", "deposit_to", "paid_through"): [*_ACCOUNTS, "Rant", "sales"],
    ("account_type",): [
        "Bank",
        "Cash",
        "Income",
        "Expense",
        "Account Payable",
        "IGST",
        "bank",
    ],
    ("gstin", "registration_number"): _TAX_IDS,
    ("gst_treatment",): ["Regular", "Consumer", "SEZ", "regular", "overseas"],
    ("of_supply", "of_contact"): ["44-North", "45 - South", "45", "-Nowhere", "North"],
    ("_number",): [
        "1",
        "01",
        " 1",
        "A-1",
        "a-1",
        "B&2",
        "3",
        "4",
        "5",
        "6",
        "😀",
        "\x01",
    ],
    ("email_id",): [
        "none",
        *(f"{user}@example.test" for user in "aAbcdefghijklmnopqrstuvw"),
    ],
    ("mobile_phone",): ["555-0100", *(f"+00 555 01{line:02d}" for line in range(30))],
}


def _random_cell(rng: random.Random, column: str, dtype: ColumnType) -> object:
    is_sparse = column in (
        "gstin",
        "first_name",
        "last_name",
        "round_off",
        "adjustment",
    )
    if rng.random() < (0.6 if is_sparse else 0.15):
        return None if dtype is ColumnType.ID else rng.choice(_BLANKS)
    match dtype:
        case ColumnType.ID:
            return rng.choice([1, rng.randrange(25), rng.randrange(25)])
        case ColumnType.NUMBER | ColumnType.QUANTITY:
            return rng.choice(_NUMBERS)
        case ColumnType.DATE:
            return rng.choice(_DATES)
        case ColumnType.CODE:
            return rng.choice(["00120", " 400001.0 ", "1.00", "A.0"])
    choices = (
        values for suffixes, values in _CHOICES.items() if column.endswith(suffixes)
    )
    return rng.choice(next(choices, _TEXTS))


def _rows(rng: random.Random, entity: Entity, count: int) -> list[dict]:
    """Generate unordered rows with widely spaced row ids, so that documents span many blocks."""
    return [
        {
            "row_id": row_id,
            "company_id": rng.choice([1, 1, 2, rng.randrange(3, 9)]),
            **{
                column: _random_cell(rng, column, dtype)
                for column, dtype in entity.columns.items()
            },
        }
        for row_id in rng.sample(range(-200_000, 400_000), count)
    ]


def _random_csv_text(rng: random.Random, entity: Entity) -> str | None:
    columns = [
        column
        for column in entity.columns
        if rng.random() < (0.995 if column in entity.required else 0.7)
    ]
    rng.shuffle(columns)
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n", "\n\n"]))
    headers = [
        CSV_HEADERS.get(column, column.replace("_", " ").title()) for column in columns
    ]
    writer.writerow([*headers, "Extra, unknown", headers[0].upper()])
    for row in _rows(rng, entity, rng.choice([0, 8, 8, 20, 20])):
        cells = [*(row[column] for column in columns), "x", "y", "z"]
        writer.writerow(cells[: len(cells) - rng.choice([0, 1, 1, 1, 1, 4])])
    text = buffer.getvalue()
    return rng.choice(
        [*[text] * 12, f"\N{BYTE ORDER MARK}{text}", f'{text}"cut', "", None]
    )


def _random_backup_files(rng: random.Random) -> list[dict]:
    entities_by_file = {entity.file_name: entity for entity in ENTITIES}
    files = []
    for company_id, root in enumerate(
        ["", "Ash & Elm/", "a\\b c+%20\\", "x/"], start=1
    ):
        paths = [
            root + name
            for name in BACKUP_FILES
            if company_id == 2 or rng.random() < 0.9
        ]
        paths += [f"{root}read me.txt", f"{root}Draft_Invoice.csv"]
        if company_id == 4:
            paths += ["x/Bill.csv", "y/Invoice.csv", "y/Item.csv"]
        for path in paths:
            entity = entities_by_file.get(path.replace("\\", "/").rsplit("/")[-1])
            files.append(
                {
                    "company_id": company_id,
                    "member_path": path,
                    "received_at": dt.datetime(2025, 4, rng.randrange(1, 30)),
                    "file_text": (
                        _random_csv_text(rng, entity) if entity else "a,b\n1,2\n"
                    ),
                }
            )
    rng.shuffle(files)
    return [*files, {**files[0], "company_id": 5, "member_path": "stray"}]


def write_fuzzed_export(folder: Path, seed: int) -> str:
    """Write a random export of low-cardinality values, so names, ids and numbers often collide."""
    rng = random.Random(seed)
    tables = {
        entity.name: _rows(rng, entity, 200 if entity.date_column else 70)
        for entity in ENTITIES
    }
    feed_rows = [
        {**row, "exported_at": dt.datetime(2025, 4, rng.choice([1, 8, 15]))}
        for row in _rows(rng, INVOICES, 200)
    ]
    unchanged_rows = [
        {
            **row,
            "row_id": row["row_id"] + 1_000_000,
            "exported_at": dt.datetime(2025, 3, 31),
        }
        for row in tables[INVOICES.name]
        if row["company_id"] == 2
    ]
    names = [" ASH  & elm", "a", "x", "X ", None, ""]
    return write_export(
        folder,
        **tables,
        invoice_feed=feed_rows + unchanged_rows + feed_rows[:40],
        export_files=_random_backup_files(rng),
        companies=[
            {"company_id": n, "company_name": name} for n, name in enumerate(names)
        ],
    )
