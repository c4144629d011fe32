"""Builders for small test corpora. All texts, labels and addresses in these tests are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoplake.frames import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "12345 !!! ###",
    "no\xa0break\x85space\u2028and\x1cseparators\0too",
    "İstanbul ǅ ß ﬁ Kelvin\u212a ſ e\u0301 😀👩‍👩‍👧 漢字かな नमस्ते \U00031350",
    "it's we'RE   spaced \n\n out  ",
]

_SYLLABLES = {
    "en": "th he in er an re on ing tion ly ed st".split(),
    "de": "sch ein ung ich keit ver ge ä ü ß pf tz".split(),
    "fr": "eau que é è ment ier eux ou ç ai elle oi".split(),
}


def generate_text(seed, num_words, lang="en"):
    """Generate sentences of pseudo-words built from syllables typical of ``lang``."""
    rng = random.Random(f"{seed} {lang}")
    return "".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0]
        for _ in range(num_words)
    ).strip()


def table(spark, rows, schema):
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def create_texts_df(spark, texts):
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def add_conflicting_columns(df, *names):
    """Add the named columns, plus mixed-case and special-character names and a map column."""
    extra_cols = dict.fromkeys([*names, "Result", "SALT", "a.b`c"], F.lit("mine"))
    return df.withColumns(extra_cols | {"notes": F.create_map(F.lit("k"), F.lit(1))})


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def read_parquet_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def assert_columns_match_sql(rows, sql, data_dir):
    """Assert that the collected rows match DuckDB's result on the columns that ``sql`` selects."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(sql)
        actual = [tuple(row[name] for name in expected.columns) for row in rows]
        assert sorted(actual) == sorted(expected.fetchall())
