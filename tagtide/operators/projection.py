"""Projections that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtide.functions.json_values import (
    DOCUMENT_TYPE,
    parse_with_sentinel,
    unwrap_parsed,
)


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add `columns`, evaluated once per row regardless of how many downstream filters use them.

    With `withColumn`, filter pushdown copies the expression into each predicate, so a JSON
    payload would be parsed once per predicate. These filters cannot be pushed below a generator.
    A generator also starts a new codegen method, keeping each small enough for the JVM to compile.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def with_parsed_json(
    rows: DataFrame, output_col: str, text: Column, data_type: str
) -> DataFrame:
    """Parse `text` once per row into `output_col`; null unless it is a single `data_type` value."""
    parsed = rows.withColumn("_json", text).withColumn(
        "_json", parse_with_sentinel("_json")
    )
    return with_computed(
        parsed, **{output_col: unwrap_parsed(F.col("_json"), data_type)}
    ).drop("_json")


def with_parsed_payload(messages: DataFrame) -> DataFrame:
    """Parse each `payload` into `document` for use with the `json_values` accessors."""
    return with_parsed_json(messages, "document", F.col("payload"), DOCUMENT_TYPE)
