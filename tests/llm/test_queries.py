"""Test every corpus query on empty tables and synthetic nulls, duplicates and column conflicts."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest
from pyspark.sql.types import StructType

from hoplake.llm import queries
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, generate_text
from tests.rows import write_parquet

TEXTS = [*EDGE_CASE_TEXTS, generate_text(0, 70), generate_text(0, 70), "x" * 50_000]
DOCUMENTS = [
    (n, text, ["en", None][n % 2], ["a", None][n // 6], 1)
    for n, text in enumerate(TEXTS)
]
TABLES = {
    "documents": (DOCUMENT_SCHEMA, DOCUMENTS),
    "labels": (
        "doc_id long, quality int, toxic int",
        [(0, 1, 1), (3, 0, 1), (9, 1, 0)],
    ),
    "pages": (
        "page_id long, url string, html string",
        [(1, "a://b.com/", "<h1>one"), (2, "", "")],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(0, [1, 0]), (1, [1, 0]), (20, None)],
    ),
}
CONFLICTING_COLUMN_NAMES = "score size count label held_out fingerprint kept host rule vector n_words weight".split()
# Each table gets an extra all-null row, and then every row is duplicated.
DOCUMENT_ROW_COUNT = 2 * (len(DOCUMENTS) + 1)
EXPECTED_ROW_COUNTS = {
    "secret_spans": DOCUMENT_ROW_COUNT,
    "predicted_languages": DOCUMENT_ROW_COUNT,
    "token_round_trip": DOCUMENT_ROW_COUNT,
    "simhash_components": DOCUMENT_ROW_COUNT,
    "source_mix": DOCUMENT_ROW_COUNT,
    "quality_verdicts": DOCUMENT_ROW_COUNT,
    "toxicity_scores": DOCUMENT_ROW_COUNT,
    "nearest_vectors": 1,
    "url_verdicts": 6,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per case. Cases run concurrently because one alone leaves most cores idle."""
    data_dirs = {copies: tmp_path_factory.mktemp("corpus") for copies in (0, 2)}
    for (copies, data_dir), (table_name, (ddl, rows)) in product(
        data_dirs.items(), TABLES.items()
    ):
        schema = StructType.fromDDL(
            ", ".join(
                [ddl, *(f"{column} string" for column in CONFLICTING_COLUMN_NAMES)]
            )
        )
        records = [
            dict.fromkeys(CONFLICTING_COLUMN_NAMES, "mine")
            | dict(zip(schema.names, row))
            for row in rows
        ]
        write_parquet(
            data_dir / f"{table_name}.parquet", [*records, {}] * copies, schema
        )

    def run_query(query_name, copies):
        return getattr(queries, query_name)(
            spark.newSession(), str(data_dirs[copies])
        ).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {
            case: pool.submit(run_query, *case)
            for case in product(EXPECTED_ROW_COUNTS, data_dirs)
        }


@pytest.mark.parametrize("name", EXPECTED_ROW_COUNTS)
def test_query_handles_edge_case_rows_and_empty_input(results, name):
    result = results[name, 2].result()
    empty_result = results[name, 0].result()
    assert (len(result), len(empty_result)) == (EXPECTED_ROW_COUNTS[name], 0)
    assert result.schema.types == empty_result.schema.types
    assert "mine" not in str(result.to_pylist())
    nullable_columns = {"doc_id", "page_id", "rule", "reason"}
    assert {
        column for column in result.column_names if result[column].null_count
    } <= nullable_columns
