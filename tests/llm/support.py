"""Synthetic corpora and brute-force reference implementations of the operators."""

import re
from collections.abc import Iterable
from itertools import combinations
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagtide.llm.tables import SCHEMAS
from tagtide.sources.catalog import table_path
from tagtide.standard_sql import get_reference_sql

DOCS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo".split()
WORDS = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "ré")]

# Synthetic texts covering edge cases in tokenization, letter case and encoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's  they'LL\n\n  x \n",
    "no break space\x1c\x85\x00end",
    "ÉCOLE école école ́ İSTANBUL ΟΔΟΣ",
    "日本語のテキスト 😀👩‍👩‍👧 ٣٤5²",
    "<|endoftext|> </s>[INST] ok [/INST]",
    "a" * 20_000,
    "ab cd " * 30_000,
]


def random_prose(rng: Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = rng.choices(WORDS, k=num_words)
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return " ".join(sentences)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables. Omitted tables are empty, and omitted trailing columns are null."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(folder), name)
        )
    return str(folder)


def run_reference_sql(query, data_dir: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return conn.sql(get_reference_sql(query)).to_arrow_table()


def shingle_set(text: str | None, shingle_size: int = 5) -> set[tuple[str, ...]]:
    """Return a text's shingles as tuples of words."""
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
    } - {()}


def find_jaccard_pairs(
    sets: dict[int, set], threshold_percent: int = 80
) -> list[tuple[int, int]]:
    """Return the id pairs whose Jaccard similarity meets the threshold, comparing all pairs."""
    return [
        (a, b)
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    components = {vertex: {vertex} for vertex in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {vertex: min(component) for vertex, component in components.items()}
