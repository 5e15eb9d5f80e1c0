"""Column functions over texts that run in Arrow batches, with state per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

SLICE = 256


def text_function(kind: DataType, start: Callable[[], Callable],
                  binary: bool = False) -> Callable[[Column], Column]:
    """A column function whose values come from ``start()(text)``, one text at a time.

    ``start`` runs once per task and returns the function of one text; models and
    caches live there.  A null text arrives as an empty one.  With ``binary`` the
    function gets UTF-8 bytes.  For a struct ``kind`` it returns a tuple.  Only
    the text column travels to Python, so a table's other columns, whatever
    their names, pass by untouched.
    """
    arrow = to_arrow_type(kind)
    names = kind.names if isinstance(kind, StructType) else None
    source, empty = (pa.binary(), b"") if binary else (pa.string(), "")

    def convert(values: list) -> pa.Array:
        if names is None:
            return pa.array(values, arrow)
        columns = list(zip(*values, strict=True)) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, arrow.field(i).type) for i, c in enumerate(columns)],
                                          fields=list(arrow))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        one = start()
        for batch in batches:
            # A few texts at a time exist as Python objects, however many a batch has.
            parts = [convert([one(text or empty) for text in batch.slice(at, SLICE).cast(source).to_pylist()])
                     for at in range(0, len(batch) or 1, SLICE)]
            yield parts[0] if len(parts) == 1 else pa.concat_arrays(parts)

    # Nondeterministic to the optimizer, so that it never evaluates a text twice.
    return F.arrow_udf(apply, kind).asNondeterministic()


def held_out(key: str, parts: int, part: int) -> Column:
    """True where crc32 of the key as text leaves remainder ``part``; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % parts == part, F.lit(False))


def unused(documents: DataFrame, name: str) -> str:
    """``name``, with more underscores as long as the documents have such a column."""
    taken = {column.lower() for column in documents.columns}
    while name in taken:
        name += "_"
    return name


def excerpt(text: str, longest: int, seed: int) -> Column:
    """Up to ``longest`` characters of a text, from a random place where it is longer."""
    spare = F.greatest(F.length(text) - longest, F.lit(0))
    return F.substring(text, (F.rand(seed) * (spare + 1)).cast("int") + 1, F.lit(longest))
