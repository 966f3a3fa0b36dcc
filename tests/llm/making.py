"""Builders for synthetic corpus data. The generated text is meaningless."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from rentlake.llm.tables import SCHEMAS

SYLLABLES = {
    "xa": "ba ko mi tu ra ne li so".split(),
    "xb": "schw örn ück tz äh pf ung ei".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "x",
    "It's we'll 'LL ''s  two   spaces \n\n end  ",
    "no\xa0break\u2028line\x1c\x1d \x1fseparators \x85 \u3000wide\x00nul",
    "Çà et là, 東京 123４５ ½ 🌿🌿 e\u0301 İ ǅ",
    "before<|endoftext|>after <|endoftext|> <|endoftext|><|endoftext|> <|endoftext",
    "\U000323b0's a letter that only newer Unicode tables have",
    "a" * 5000,
    " " * 3000 + "x",
]


def make_prose(seed: int, num_words: int, language: str = "xa") -> str:
    """Generate text from random pseudowords, twelve per line."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if index % 12 == 11 else " ") for index, word in enumerate(words)
    ).rstrip()


def make_noisy_text(seed: int, num_words: int, language: str = "xa") -> str:
    """Generate low-quality text by inserting symbols between words."""
    return make_prose(seed, num_words, language).replace(" ", "### ")


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), DataType.fromDDL(schema)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return frame(spark, SCHEMAS["documents"], enumerate(texts))


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_column_by_key(data_dir: str, table: str, column: str) -> dict:
    """Read a Parquet column into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
