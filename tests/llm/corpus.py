"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ONE two",
    "É é\u00a0x \x00 🚲",
    "a a a a a a a",
]

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "id stamp doc size group rows row of origin _origin _plan _salt _number _content _task _site "
    "words count draw weight label alpha page"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from tuples and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_clashing_columns(frame):
    """Add every column in ``CONFLICTING_COLUMNS``, with its own name as the value."""
    return frame.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def words_of(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def generate_random_words(rng: random.Random, count):
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def read_sample_table(data_dir, name):
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


def sql_rows(query, data_dir):
    """Run a DuckDB query against the corpus in ``data_dir`` and return the sorted rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.register(name, read_sample_table(data_dir, name))
        return sorted(conn.sql(query).fetchall())
