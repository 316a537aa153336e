"""Shared steps of the text operators: running Python over texts, storing tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tracetick.session import fresh_dir

#: Rows handed back to Spark at a time, so that long results stay small in memory.
ROWS_AT_A_TIME = 500


def map_texts(
    table: DataFrame,
    added: str,
    make: Callable[[], Callable[[str], tuple]],
    keep: Sequence[str] | None = None,
    text: str = "text",
) -> DataFrame:
    """The ``keep`` columns (default: all) of a table with columns computed from each text.

    ``make`` is called once per task and returns the function that turns one
    whole text into the values of the ``added`` columns (a DDL string). A NULL
    text counts as empty. An added column replaces a kept one of its name.
    """
    new = StructType.fromDDL(added)
    names = [c for c in (table.columns if keep is None else keep) if c not in new.names]
    # A kept text travels to Python once.
    at = names.index(text) if text in names else len(names)
    given = [] if text in names else [table[text].alias("".join(names) + "_text")]
    source = table.select(*[table[c] for c in names], *given)
    schema = StructType([*source.schema.fields[: len(names)], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, types = make(), to_arrow_schema(schema)
        for whole in batches:
            for k in range(0, whole.num_rows, ROWS_AT_A_TIME):
                batch = whole.slice(k, ROWS_AT_A_TIME)
                values = zip(*(compute(t.as_py() or "") for t in batch.column(at)))
                columns = [pa.array(v, types.field(len(names) + i).type) for i, v in enumerate(values)]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], *columns], schema=types)

    return source.mapInArrow(run, schema)


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table written to the shared checkpoint folder and read back.

    Later steps start from these files, so a lost executor costs no earlier
    work, and expensive columns are computed once.
    """
    path = fresh_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
