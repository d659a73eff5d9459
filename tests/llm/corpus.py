"""Synthetic documents and pages for the tests."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from tallyhouse.expected_sql import expected_sql
from tests.support import to_multiset

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """
    a.b all checksum copies count cut digest epochs hash host ids keep_id kept key lane n_pieces n_words node one path
    payload pivot removed root rule run score shard size spelling start target trusted verdict words
""".split()

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubdgklmnprst", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def generate_text(seed: int, num_sentences: int, length: int = 10) -> str:
    words = generate_words(seed, num_sentences * length)
    return " ".join(
        " ".join(words[i : i + length]).capitalize() + "."
        for i in range(0, len(words), length)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "  two  spaces,\ta tab\x0band\r\nbreaks \n",
    "no\u00a0break \u00a0 wide\u3000 \u3000space \u2028 \x85 \x1c end",
    "Ünïcödé İ 日本語 🙂 \u0000 e\u0301",
    "it's 12 345 <s> a  <|endoftext|> b",
    "y" * 20_000,
    generate_text(0, 3_000),
]

# All edge-case texts, plus a duplicate row, two texts sharing an ID, the min and max int64 IDs, and a null ID.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, "twice"),
    (20, "twice"),
    (21, "one text"),
    (21, "another text"),
]
EDGE_CASE_ROWS += [(-(2**63), "lowest"), (2**63 - 1, "highest"), (None, "nameless")]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def table(spark, rows, schema: pa.Schema = DOCUMENT_SCHEMA, partitions: int = 3):
    """Create a DataFrame with an extra column for each of `CLASHING_NAMES`. Rows may omit trailing columns."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    df = spark.createDataFrame(arrow_table).repartition(partitions)
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def query_expected_rows(data_dir: str, query_name: str):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return to_multiset(connection.sql(expected_sql(query_name)).fetchall())


def uses_python_udf(plan: str) -> bool:
    return bool(re.search("Python|Pandas|Arrow", plan))
