"""Reads Parquet files whose column types differ from file to file.

A writer that takes the types from the values at hand leaves a column without a
type where all its values are null, a list without an element type where all
lists are empty, and whole numbers where a column usually has fractions.  Such
files can't be read under one schema; here each one is brought to it by itself.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def _typed(column: pa.Array, wanted: pa.DataType) -> pa.Array:
    """A column under its declared type; what had no type is null, or an empty list in a list column."""
    if pa.types.is_list(wanted):
        if pa.types.is_null(column.type) or pa.types.is_null(column.type.value_type):
            return pa.array([[]] * len(column), wanted)
        values = _typed(column.flatten(), wanted.value_type)
        sizes = column.value_lengths()
        ends = pa.compute.cumulative_sum(pa.compute.fill_null(sizes, 0))
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())])
        return pa.ListArray.from_arrays(offsets, values, type=wanted, mask=column.is_null())
    if pa.types.is_struct(wanted):
        had = {field.name for field in column.type}
        fields = [_typed(pa.compute.struct_field(column, f.name), f.type) if f.name in had else pa.nulls(len(column), f.type) for f in wanted]
        return pa.StructArray.from_arrays(fields, fields=list(wanted), mask=column.is_null())
    return column.cast(wanted)


def _read(content: bytes, schema: pa.Schema) -> pa.RecordBatch:
    file = pq.ParquetFile(pa.BufferReader(content)).read()
    columns = []
    for field in schema:
        found = file.column(field.name).combine_chunks() if field.name in file.column_names else pa.nulls(len(file))
        columns.append(_typed(found, field.type))
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def read_mixed_types(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All rows of the Parquet files anywhere below ``folder`` under the declared types.

    Columns are found by name: one that a file lacks is null there, one that
    ``schema`` lacks is left out.  A value that doesn't fit its declared type
    stops the job rather than be lost.  A task holds the files of one scan
    partition, so small files are read by the dozen and a large one alone.
    """
    wanted = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                yield _read(content.as_py(), wanted)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder)
    return files.select("content").mapInArrow(run, schema)
