"""A small shop dataset in which nearly every row is an edge case. All names and messages are synthetic."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallymill.operators.schemas import as_struct
from tallymill.sources.tables import SCHEMAS

HIGHEST, LOWEST = 2**63 - 1, -(2**63)
ORDER_HEADER = "orderId,customerId,amount"

TEXT_FILES = {
    "a.txt": [
        "",
        "   ",
        " a b ",
        "a  b",
        "a\tb c",
        "\t",
        "\x01\x1f",
        "\xa0",
        "Été, DATA!",
        "A-b a\xa0b",
        "a b",
    ],
    "b b.txt": [
        "İ K é",
        "x\x0by\x0cz",
        "a b\x85",
        "... --",
        "🙂 7up",
        "w" * 3000,
        "a b",
    ],
}

# Deliberately corrupted exports.
ORDER_FILES = {
    "sound.csv": [
        ORDER_HEADER,
        "1,7,60.5",
        "1,7,60.5",
        ORDER_HEADER,
        " 2 ,\t007\x01, +1e2 ",
        '"3","7",70,gift wrap',
        "4,,80.",
        "5,8,.5,",
        f"6,{HIGHEST},51",
        f"7,{HIGHEST - 1},52",
        f"8,{HIGHEST + 1},53",
        "9,9,NaN",
        "10,10,-Infinity",
        "11,7.0,54",
    ],
    "broken #1%.csv": [
        ORDER_HEADER,
        "1,7,99",
        "2,7",
        "",
        "  ",
        "3,7,",
        '4,7,"75"',
        "5,7,1.5d",
        "6,7,0x1p3",
        "7,7,inf",
        "8,11,n/a",
        '"9,9",8,65',
        "10,7,٥",
    ],
    "only-header.csv": [ORDER_HEADER],
}

STAFF_FILES = {
    "1": [
        "dept,name,salary",
        "Tech,Ana,90000",
        'Tech,"Bo, Jr.", 1e3 ',
        '"Returns, Repairs","Cy ""C"" Dø",40000.5,on leave',
        "",
        "Tech ,Di,tbd",
        ",Ed,",
        '"",Fay',
        "Sales,Gus\\,NaN",
    ],
    "01": ["dept,name,salary", "Tech,Hal,3000000000", " ", "tech,Ivy,-5"],
}

PAYMENT_FILES = {
    "p.csv": [
        "9007199254740993,1.5,NA",
        "9007199254740993,1.5,NA",
        '+2," 2e1 ", us',
        ' 3,"1,204.50","Vrélou, Isle of"',
        f"{HIGHEST + 1},NaN,DE,retry",
        "P-5,-Infinity,",
        "",
        "6",
        "7.0,1f,FR",
        ",,",
    ]
}


def _build_line_rows(files: Mapping[str, Sequence[str]]) -> list[tuple]:
    """Build ``(file_name, line_no, line)`` rows in reverse, so that code under test cannot rely on row order."""
    return [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ][::-1]


def _at(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


TABLES = {
    "shop_orders": [
        (1, 7, 1, 2, 100.0, date(2024, 1, 1), "2024-01-03", 0),
        (1, 7, 1, 2, 100.0, date(2024, 1, 1), "2024-01-03", 0),
        (1, None, 1, 4, None, date(2024, 1, 1), " 2024-2-9\t", 1),
        (2, 7, 2, 0, 50.0, date(2024, 3, 1), "2024-02-30", 1),
        (3, 7, 7, -1, 50.000001, date(2024, 3, 11), "05/03/2024", None),
        (4, 8, 2, 3, nan, None, "2024-02-29T23:10:00-08:00", 2),
        (5, 9, None, None, 75.0, date(2024, 10, 1), "2024-12-31 late\nevening", 0),
        (6, 10, 3, 25_003, inf, date(2024, 9, 30), "", 1),
        (7, 404, 404, 6, -12.345, date(2024, 12, 31), None, 0),
        (8, None, None, 1, 60.0, None, "2024", 1),
        (9, 11, 3, None, None, None, "2024-03-05x", 0),
        (10, 12, 4, 1, 0.0, date(2024, 5, 5), "2024-03-05\tnoon", 0),
        (HIGHEST, HIGHEST, HIGHEST, 1, 70.0, date(2024, 1, 1), "12024-03-05", 0),
        (LOWEST, LOWEST, HIGHEST, 1, 80.0, date(2024, 1, 2), "0000-01-01", 1),
    ],
    "shop_customers": [
        (7, "US"),
        (7, "US"),
        (7, "us"),
        (8, "NA"),
        (9, None),
        (10, ""),
        (13, "DE"),
        (HIGHEST, " US"),
        (LOWEST, None),
    ],
    "products": [
        (1, 1, 50.0),
        (2, 2, None),
        (3, None, 0.0),
        (5, 1, 9.99),
        (7, 404, 1.0),
        (HIGHEST, 3, nan),
    ],
    "categories": [
        (1, "Toys", "Play"),
        (2, "Toys", None),
        (3, "Café, Tea", "Food"),
        (4, "Unsold", "Food"),
    ],
    "product_reviews": [
        (
            1,
            1,
            7,
            1,
            "Größe XL",
            4.0,
            'So "good"\r\nGOOD',
            _at(2024, 1, 1, 23, 59, 59, 999999),
        ),
        (2, 1, 7, 1, "Größe XL", 4.0, 'so "GOOD"\r\ngood', _at(2024, 10, 1)),
        (3, 2, 8, None, "İ K!", nan, "", _at(1969, 12, 31, 23, 59, 58, 1)),
        (4, None, None, 404, "…", 3.5, None, _at(2024, 9, 30, 23, 59, 59)),
        (5, None, 9, 5, None, None, "bad 🙂", None),
        (6, 404, 404, 7, "", 5.0, "x" * 70_000, _at(2025, 1, 1)),
    ],
    "regional_sales": [
        ("US", "Toys", 10.0),
        ("US", "Toys", 10.0),
        ("US", "", -1.0),
        ("US", None, 1e15),
        ("US", "Café, Tea", None),
        ("US", "toys", nan),
        ("US ", "Toys", 1.0),
        ("us", "Toys", None),
        (None, "Toys", 2.0),
        ("EU", "Unknown", 3.0),
        ("APAC", "Toys", inf),
    ],
    "order_topic": [
        ("orders", 0, 1, _at(2024, 5, 1), b"7", b"1,7,60.5"),
        ("orders", 0, 5, _at(2024, 4, 20), b"7", b"1,7,60.5"),
        ("orders", 1, 1, _at(2024, 5, 1), None, b' "2" ,,\t-1e2,extra'),
        ("orders", 1, 2, _at(2024, 5, 1), b"", b""),
        ("orders", 1, 3, _at(2024, 5, 1), b"\xff\x00", None),
        ("orders", 1, 4, _at(2024, 5, 1), b"8", "é,008,NaN".encode()),
        ("refunds", 1, 4, _at(2024, 5, 1), b"8", ORDER_HEADER.encode()),
    ],
    "text_lines": _build_line_rows(TEXT_FILES),
    "order_csv_lines": _build_line_rows(ORDER_FILES),
    "payment_csv_lines": _build_line_rows(PAYMENT_FILES),
    "employee_csv_lines": _build_line_rows(STAFF_FILES),
    "lineitem": [
        (1, 1, 9.5, 7),
        (1, 1, 9.5, 7),
        (1, 2, nan, 8),
        (2, None, None, 9),
        (3, 1, 1.0, 404),
        (4, 1, 2.0),
    ],
    "supplier": [(7, "Seven", 1), (8, None, 404), (9, "Nine", None), (10, "Unused", 2)],
    "nation": [(1, "One"), (2, "Two")],
    "documents": [
        (1, "Café,\r\ncaf\rCAF\n\nx　y"),
        (2, None),
        (3, " \n "),
        (4, "x y"),
        (5, "x y"),
    ],
    "embeddings": [
        (1, [1.0] + [0.0] * 63, -5),
        (2, [1.0] + [0.0] * 63, None),
        (3, [0.0] * 63 + [1.0], 1_000_000),
        (4, [0.0] * 63 + [1.0], 1_000_000),
        (5, [0.0] * 63 + [1.0], 3),
        (6, [0.0] * 63, 3),
        (7, [0.0] * 63 + [nan], 3),
        (8, [0.0] * 63 + [None], 3),
        (9, [0.0] * 64 + [inf], 3),
        (10, None, 3),
    ],
}


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    """Write rows as one Parquet file with the named table's schema; missing trailing values are null."""
    schema = to_arrow_schema(as_struct(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, path, write_page_index=True)


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the given tables to a data directory and return its path."""
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)
