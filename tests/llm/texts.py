"""Synthetic documents and reference word splitters for the corpus tests."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.compare import assert_same_table
from tollbook.definitions import load_reference_sql

# Column names that the operators also use, included to catch name collisions.
CONFLICTING_COLUMNS = (
    "edition row score label fingerprint spans start length offset words blocks pool ids kept "
    "keep_id component_id n_words anchor body chunk threshold count order"
).split()


def generate_text(seed, n_words, vocab_size=5000):
    """Generate random words separated by a mix of spaces, newlines and tabs."""
    rng = random.Random(seed)
    words = (f"w{rng.randrange(vocab_size)}" for _ in range(n_words))
    return "".join(word + rng.choice("      \n\t") for word in words).strip()


def make_edge_case_rows(first_id=900):
    """Return rows with null, empty, blank, short, non-ASCII and very long texts, plus a null ID."""
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "one",
        "Two WORDS",
        "ÉCOLE école İK 中文 😀 no\u00a0break \x00nul\x1f",
        "x" * 70_000,
        generate_text("long", 30_000),
    ]
    return [*enumerate(texts, start=first_id), (None, "no id")]


def make_documents_df(spark, rows, partitions=3):
    """Build a (doc_id, text) DataFrame with null ``lang`` and ``source``, plus conflicting columns."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    df = spark.createDataFrame(table).repartition(partitions)
    return df.selectExpr(
        "*", "string(NULL) AS lang", "string(NULL) AS source", *extra_columns
    )


def normalize_rows(rows):
    """Drop rows with a null ID and replace null texts with empty strings, as the operators do."""
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def lower_ascii(text):
    return text.encode().lower().decode()


def blank_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))


def write_corpus(data_dir, **tables):
    """Write lists of rows as the corpus Parquet tables and return the directory path."""
    schemas = {
        "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
        "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    }
    for name, fields in schemas.items():
        rows = [dict(zip(fields, row, strict=False)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, pa.schema(fields))
        pq.write_table(table, Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def assert_query_matches_sql(spark, query, data_dir):
    """Assert that a query's result matches the reference SQL of the same name run in DuckDB."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(load_reference_sql(query.__name__)))
    assert_same_table(query(spark, data_dir).toArrow(), expected)
