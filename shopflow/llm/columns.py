"""Columns that Python computes from whole texts, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# So many texts of a batch are taken out of Arrow at once.
_TEXTS = 200

# Takes the UTF-8 bytes of some texts (null: empty), returns one tuple of field values for each.
Scorer = Callable[[list[bytes]], list[tuple]]


def from_text(text: Column, fields: str, prepare: Callable[[], Scorer]) -> Column:
    """A struct of ``fields`` (a DDL string) computed from each text.

    ``prepare`` runs once per task and returns the function that maps a batch
    of texts to their values.  The column is marked non-deterministic so that
    Spark never computes it twice for one row."""
    kind = DataType.fromDDL(f"struct<{fields}>")

    @F.arrow_udf(kind)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow = to_arrow_type(kind)
        score = prepare()
        for texts in batches:
            raw = texts.cast(pa.binary())
            rows = [row for at in range(0, len(raw), _TEXTS) for row in score(raw.slice(at, _TEXTS).to_pylist())]
            values = zip(*rows, strict=True) if rows else ([] for _ in arrow)
            yield pa.StructArray.from_arrays(
                [pa.array(column, field.type) for column, field in zip(values, arrow, strict=True)],
                fields=list(arrow),
            )

    return compute.asNondeterministic()(F.coalesce(text.cast("string"), F.lit("")))

