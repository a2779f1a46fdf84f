"""Add columns computed from a text column, leaving the other columns alone."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_from_text(rows: DataFrame, compute: Callable[[pa.Array], Sequence[pa.Array]], added: str,
                  text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """``rows`` packed in a struct column ``row``, beside the columns ``added`` (a DDL string).

    ``compute`` turns an Arrow array of texts into one array per added column.
    Packing keeps the caller's columns apart from the added ones whatever
    their names are; ``select("row.*")`` gives the rows back unchanged. With
    ``carry`` the struct holds only those columns.
    """
    packed = rows.select(F.struct(*(F.col(f"`{c}`") for c in carry or rows.columns)).alias("row"),
                         F.col(text).cast("string").alias("text"))
    schema = T.StructType([packed.schema["row"], *T.StructType.fromDDL(added)])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column("row"), *compute(batch.column("text"))], names=schema.names)

    return packed.mapInArrow(extend, schema)
