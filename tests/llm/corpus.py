"""Helpers for building small edge-case corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from demandloom.cross_checks import load_sql
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE\n",
    "o n e",
    "one two three four",
    "one two three four five",
    "É é\xa0x  y\x1cz",
    "é é\xa0x  y\x1cz",
    "𠮷野家 🙂 \x00 <|endoftext|>",
    "12 345 !!!",
    "same " * 40,
    "x" * 20_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "before block content count domain draw epoch hash ids keep_id length n_tokens part rank row "
    "score size _slice"
).split()


def random_words(seed, n_words):
    """Return ``n_words`` random words generated from ``seed``."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(n_words)
    ]


def documents(spark, texts):
    """Build a multi-partition DataFrame with one document per text and IDs starting at 0."""
    rows = [(doc_id, text, "en", "src0") for doc_id, text in enumerate(texts)]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def make_edge_case_rows():
    """Return rows with unusual, very long and duplicate texts, extreme IDs and null attributes."""
    base = random_words(0, 60)
    near_duplicates = [
        " ".join([*base[:n], "edit", *base[n + 1 :]]) for n in range(0, 60, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        " ".join(random_words(1, 60_000)),
        *[" ".join(base)] * 30,
        *near_duplicates,
    ]
    random.Random(0).shuffle(texts)
    ids = [2**63 - 1, -(2**63), *range(-7, 7 * len(texts), 7)]
    langs = ["en", "de", None]
    sources = ["src0", "src0", "src12", "elsewhere", None]
    return [
        (ids[n], text, langs[n % 3], sources[n % 5]) for n, text in enumerate(texts)
    ]


def make_dirty_rows(df, id_col="doc_id"):
    """Add a duplicate and a null-ID copy of each row, plus columns with conflicting names."""
    df = df.union(df).union(df.withColumn(id_col, lit(None).cast("long")))
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )


def read(data_dir, table_name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_reference_sql(data_dir, query_name):
    """Run one of the package's reference queries in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(Path(data_dir, "documents.parquet"))
        )
        return connection.sql(load_sql(query_name)).to_arrow_table()
