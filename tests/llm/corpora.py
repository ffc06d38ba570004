"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re
from itertools import product

import duckdb

from lotworth.sources.tables import create_small_df

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "vo", "ré", "zü", "pa", "di", "go"]
VOCABULARY = [
    "".join(parts) for n in (1, 2, 3) for parts in product(SYLLABLES, repeat=n)
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c",
    "\x00",
    "a b",
    "😀 字 é",
    "one",
]
# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "row key doc line lines words kept place position group block bucket shard slot n_words "
    "component_id digest matches rank _salt a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = rng.choice(VOCABULARY) + "x"
    return " ".join(words)


def create_documents_df(spark, rows, num_partitions: int = 3):
    """Create a DataFrame from (doc_id, text) rows."""
    return create_small_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CLASHING_NAMES])


def assert_clashing_columns_survive(rows, replaced=()):
    for row in rows:
        assert len(row.__fields__) == len(set(row.__fields__))
        assert {name for name in CLASHING_NAMES if row[name] != "mine"} == set(replaced)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, sql: str):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return conn.sql(sql).to_arrow_table()
