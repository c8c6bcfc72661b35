"""Groups of rows read in order, one row after the other.

A group may be larger than the memory of a task: its rows are sorted by Spark, which
spills to disk, and pass through Python a batch at a time."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# So many rows leave Python at once.
_ROWS = 500
# Joined parts of a digest are cut into pieces of about so many characters.
_PIECE = 1 << 16

# Takes a key and the group's rows without it, in order; yields result rows.
Fold = Callable[[object, Iterator[tuple]], Iterable[tuple]]


def _folded(fold: Fold, schema: StructType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found = (out for key, group in groupby(rows, itemgetter(0)) for out in fold(key, (row[1:] for row in group)))
        for some in batched(found, _ROWS):
            columns = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return run


def fold_groups(df: DataFrame, order: list[str | Column], fold: Fold, schema: StructType) -> DataFrame:
    """The rows that ``fold`` makes of each group.  The first column of ``df`` is the key,
    a null key being a group of its own; rows come sorted by ``order``.  The results of a
    group follow one another in one partition."""
    key = df.columns[0]
    return fold_runs(df.repartition(key).sortWithinPartitions(key, *order), fold, schema)


def fold_runs(df: DataFrame, fold: Fold, schema: StructType) -> DataFrame:
    """Like ``fold_groups`` for rows that already follow one another in their groups."""
    return df.mapInArrow(_folded(fold, schema), schema)


def digest_runs(parts: DataFrame, separator: str) -> DataFrame:
    """(key, sha256): the lower-case digest of each group's texts in UTF-8, joined by
    ``separator``.  ``parts`` has the key and the text, its groups in runs as ``fold_groups``
    leaves them."""

    def digest(key: object, texts: Iterator[tuple]) -> Iterable[tuple]:
        found, between = hashlib.sha256(), b""
        for (text,) in texts:
            found.update(between + text.encode())
            between = separator.encode()
        return [(key, found.hexdigest())]

    schema = StructType([parts.schema[0]]).add("sha256", "string")
    return fold_runs(parts, digest, schema)


def digest_numbers(rows: DataFrame) -> DataFrame:
    """(key, sha256): the digest of each group's numbers in decimal, ascending and joined by
    commas.  ``rows`` has the key and the number.

    Neighbouring numbers are first joined into pieces wherever they lie, so that one task
    reads few rows even of a group that holds a large part of them all."""
    key, number = rows.columns

    def join(_: object, numbers: Iterator[tuple]) -> Iterable[tuple]:
        for some in batched(numbers, _PIECE >> 3):
            yield _, some[0][0], ",".join(str(n) for (n,) in some)

    schema = StructType([rows.schema[0]]).add("first", "long").add("piece", "string")
    sorted_rows = rows.repartitionByRange(key, number).sortWithinPartitions(key, number)
    pieces = fold_runs(sorted_rows, join, schema)
    return digest_runs(pieces.repartition(key).sortWithinPartitions(key, F.col("first")).select(key, "piece"), ",")
