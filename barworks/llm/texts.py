"""Run array code over the texts of a table, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of text handed to one call.  A longer text is handed over alone.
SLICE_BYTES = 2 << 20

# Takes texts as UTF-8 bytes (null becomes b"") and returns one list or array per new column.
TextFunction = Callable[[list[bytes]], list]


def slices(texts: list[bytes], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive (first, end) row ranges that hold at most ``limit`` bytes, or one row."""
    first = held = 0
    for i, text in enumerate(texts):
        if i > first and held + len(text) > limit:
            yield first, i
            first, held = i, 0
        held += len(text)
    if first < len(texts):
        yield first, len(texts)


def free_names(docs: DataFrame, *names: str) -> list[str]:
    """``names``, with underscores in front of those that ``docs`` has as columns."""
    taken = {c.lower() for c in docs.columns}
    return [next(n for n in ("_" * i + name for i in range(len(taken) + 1)) if n.lower() not in taken) for name in names]


def add_text_columns(
    docs: DataFrame, start: Callable[[], TextFunction], columns: str, text: str = "text"
) -> DataFrame:
    """``docs`` with new columns computed from its text column.

    ``start`` is called once in each task and returns the function that
    handles a slice of texts; ``columns`` is the schema of what it adds.  An
    input column with the name of a new one is replaced.  Rows keep their
    other columns, and no rows are moved.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    new = StructType.fromDDL(columns)
    kept = [f for f in docs.schema.fields if f.name not in new.names]
    schema = StructType(kept + new.fields)
    names, types = [f.name for f in kept], list(to_arrow_schema(new).types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            texts = [t or b"" for t in batch.column(batch.num_columns - 1).to_pylist()]
            for first, end in slices(texts):
                part = batch.slice(first, end - first)
                added = [pa.array(values, type=kind) for values, kind in zip(function(texts[first:end]), types)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(i) for i in range(len(names))] + added, names=[*names, *new.names]
                )

    return docs.select(*[docs[f"`{n}`"] for n in names], docs[text].cast("binary").alias("_text_bytes")).mapInArrow(run, schema)
