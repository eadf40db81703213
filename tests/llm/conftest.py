import pytest
from pyspark.sql import functions as F


@pytest.fixture
def texts(spark):
    """``texts(rows)``: documents with ids from 0, given as texts or ``(text, source)``."""

    def build(rows):
        full = [(i, *(r if isinstance(r, tuple) else (r, "site"))) for i, r in enumerate(rows)]
        return spark.createDataFrame(full, "doc_id long, text string, source string").withColumns(
            {"lang": F.lit(None).cast("string"), "n_chars": F.length("text").cast("long")}
        )

    return build
