"""Unicode normalization, implemented as a UDF because Spark SQL has no built-in for it."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_nfc(text: Column | str) -> Column:
    """Normalize `text` to Unicode NFC using an Arrow UDF."""

    # Nested functions are pickled by value, so executors do not need to import this package.
    @F.arrow_udf("string")
    def nfc(texts: pa.Array) -> pa.Array:
        normalized = [
            value and unicodedata.normalize("NFC", value) for value in texts.to_pylist()
        ]
        return pa.array(normalized, texts.type)

    return nfc(text)
