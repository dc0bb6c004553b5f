"""Run a Python function over one column of a DataFrame in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Rows are handed on in slices of about this many characters, so that a batch of very
# long texts needs no more memory than one of short texts.
SLICE_CHARS = 2_000_000

Worker = Callable[[list], Iterable[tuple]]


def map_texts(
    df: DataFrame, make_worker: Callable[[], Worker], schema: str, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """The ``keep`` columns of every row plus the columns of ``schema`` computed from its text.

    ``make_worker`` is called once per task and returns a function from a list of texts
    (strings or bytes; nulls are None) to one tuple of result values per text.  A kept column
    that has the name of a result column is replaced by it.  ``keep`` defaults to all columns.
    """
    result = T._parse_datatype_string(schema)
    taken = {name.lower() for name in result.names}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text_col}`").alias("__text"))
    out_schema = T.StructType([*source.schema.fields[:-1], *result.fields])
    arrow_types = to_arrow_schema(result).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make_worker()
        for batch in batches:
            for part in _slices(batch):
                values = list(zip(*work(part.column(part.num_columns - 1).to_pylist()), strict=True))
                arrays = [pa.array(v, t) for v, t in zip(values, arrow_types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *arrays], names=out_schema.names)

    return source.mapInArrow(run, out_schema)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows = max(1, min(batch.num_rows, batch.num_rows * SLICE_CHARS // max(1, batch.nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
