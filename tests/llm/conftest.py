from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column and variable names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row",
    "row_key",
    "_salt",
    "_slice",
    "digest",
    "size",
    "group",
    "node",
    "key",
    "spans",
    "value",
    "at",
    "host",
    "chance",
    "kept",
    "matches",
    "n_tokens",
    "fingerprint",
    "place",
    "odd name.with `marks`",
)


@pytest.fixture(scope="session")
def corpus(frame):
    """Return a factory that builds a documents DataFrame from texts or (id, text, source) rows.

    Extra columns are added to expose collisions with the operators' internal names.
    """

    def build_corpus(rows: list) -> DataFrame:
        rows = [
            row if isinstance(row, tuple) else (i, row, "web")
            for i, row in enumerate(rows)
        ]
        df = frame(rows, "doc_id bigint, text string, source string")
        return df.withColumns(
            {name: F.lit("extra") for name in ("lang", *INTERNAL_COLUMN_NAMES)}
        )

    return build_corpus


@pytest.fixture(scope="session")
def sample_texts(data_dir) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
