"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ren tas vel or in su dé ña qui bar es the ung".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` random pseudo-words, split into sentences and lines."""
    rng = random.Random(seed)
    parts, starts_sentence = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
        starts_sentence = "." in separator
    return "".join(parts).strip()


# Nulls; empty, blank and very long texts; a duplicate row; a duplicate id; special characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, generate_text(1, 30)),
    (None, None),
    (-5, generate_text(2, 40)),
    (-5, generate_text(2, 40)),
    (6, generate_text(3, 25)),
    (6, generate_text(4, 25)),
    (7, "One"),
    (8, "ÄB\N{NO-BREAK SPACE}c\x0bd\x1ce\x00f 😀 माल é J̌ it's <|endoftext|>x İΣ"),
    (2**40, generate_text(5, 40_000)),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc key bits found spans score row salt statistics token_ids held_out lot a.b".split()


def make_docs_df(spark, rows, clashing: bool = False):
    """Build a 3-partition (doc_id, text) DataFrame; ``clashing`` adds ``CONFLICTING_COLUMNS``."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMNS if clashing else ():
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as a list of tuples."""
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))
