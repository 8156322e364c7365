"""Small test tables of edge-case values. All names, tickets and texts are synthetic."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.sources import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
}
TABLES = schemas.BY_TABLE | {
    "documents": {"doc_id": "bigint", "text": "string"},
    "part": {"p_partkey": "bigint", "p_brand": "string", "p_retailprice": "double"},
}
NAMES = ["TBA"] * 7 + [
    "",
    " ",
    "Ash, B.",
    'Jo "J" K.',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "é",
    "é",
    "～",
    "😀",
    "#1",
]
FARE_LINES = [
    "Ticket,Fare",
    "",
    "A1,30",
    "A1,30.5",
    '"B,2","31"',
    '"say ""hi""",-4.25',
    ",",
    '"",""',
    " pad ,99",
    "007,",
    '"open,5',
    'mid"quote,5',
    "1,2,3",
    "alone",
    "A,1e3",
    "A,.5",
    "A,5.",
    "A, 5",
    "A,٣٤",
    '"two\nlines",40',
    "A,40\n",
    '"' + 'x""' * 3000 + '",77',
]
TEXTS = ["", "a b a", "A a\tb\x1cb", "b c\u0085c  c\r\n", "zero​width a.", "😀 😀"]
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]


def _random_value(rng: random.Random, column: str, dtype: str) -> object:
    choices = {
        "survived": [0, 1, 1, 9],
        "pclass": [1, 2, 2, 3, 4],
        "voyage_id": [1, 1, 2, 2**40],
        "department_id": [1, 1, 1, *range(2, 400, 9)],
        "department_name": ["Deck", "deck", "Deck ", 'Galley, "aft"', ""],
        "gender": ["F", "I", "M", "f", "U", "a.b"],
        "embarked": ["C", "Q", "S", "S", "s", ""],
        "series": ["normal", "uniform", "Normal", ""],
        "crop_class": [0, 0, 0, 1, 2, 5],
        "line": FARE_LINES,
        "text": TEXTS,
    }
    if rng.random() < (0.004 if dtype == "float" else 0.03):
        return (
            rng.choice([None, *NON_FINITE_VALUES])
            if dtype in ("float", "double")
            else None
        )
    if column in choices:
        return rng.choice(choices[column])
    if column in schemas.SCAN_READING_COLUMNS:
        return rng.choice([0, 1, 2] * 20 + [3, 4])
    if column in ("age", "fare", "value") and dtype == "double":
        return rng.choice(
            [round(rng.gauss(28, 9), 1)] * 12
            + [-2.5, -0.5, 0.5, 20.0, 64.9, 65.0, 512.0]
        )
    if dtype in ("float", "double"):
        return 0.1 if column == "f12" else rng.randrange(2000) / 1000
    return rng.choice(NAMES) if dtype == "string" else rng.randrange(1, 20)


def write_edge_case_tables(output_dir: Path, rows: int) -> str:
    """Write each table as Parquet with ``rows`` rows, a third of which duplicate one record under new IDs."""
    for table, schema in TABLES.items():
        rng = random.Random(table)
        records = [
            {
                column: _random_value(rng, column, dtype)
                for column, dtype in schema.items()
            }
            for _ in range(rows)
        ]
        records = [
            dict(records[0] if i % 3 == 0 else record)
            for i, record in enumerate(records)
        ]
        if table != "company":
            for record, key in zip(records, rng.sample(range(-5, 3 * rows), rows)):
                record[next(iter(schema))] = key if key < 9 else key + 2**33
        arrow_schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in schema.items()]
        )
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema),
            output_dir / f"{table}.parquet",
            row_group_size=50,
        )
    return str(output_dir)
