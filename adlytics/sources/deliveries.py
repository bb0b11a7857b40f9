"""Event files as publishers deliver them: many, small, some damaged, with differing fields.

The files arrive as rows of (file_name, content), so Spark deals them over its tasks
and the number of jobs does not depend on the number of files. A task decodes a file
to its end before it hands on any row, so a damaged file gives none. A run's rows and
its report are written together and count once the run is complete; later runs leave
out the files that have been loaded. A file has to fit into the memory of a task; for
large files there is `sources.landing`.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from adlytics import schemas
from adlytics.sources import landing, store

#: Rows decoded at once.
ROWS_AT_ONCE = 4096
#: Event rows have no `loaded_rows` and no `problem`; each file has one row more, with either of them.
DECODED = StructType().add("file_name", StringType()).add("loaded_rows", LongType()).add("problem", StringType())
for _field in schemas.EVENT.fields:
    DECODED = DECODED.add(_field)
_OFFSET = r"[T ].*(Z|[+-]\d{2}(:?\d{2})?)$"


def _to_time(texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """ISO-8601 text as times; text without an offset is UTC, digits beyond microseconds are cut."""
    texts = pc.replace_substring_regex(texts, r"(\.\d{6})\d+", r"\1")
    with_offset = pc.if_else(pc.match_substring_regex(texts, _OFFSET), texts, pc.binary_join_element_wise(texts, "Z", ""))
    return with_offset.cast(kind)


def _to_decimal(numbers: pa.Array, kind: pa.DataType) -> pa.Array:
    """Floating numbers as decimals, rounded half up; those that are not finite are NULL."""
    distinct = numbers.dictionary_encode()
    unit = Decimal(1).scaleb(-kind.scale)
    exact = [Decimal(repr(value)).quantize(unit, ROUND_HALF_UP) if np.isfinite(value) else None
             for value in distinct.dictionary.cast(pa.float64()).to_pylist()]
    return pa.array(exact, kind).take(distinct.indices)


def conform_array(array: pa.Array, kind: pa.DataType) -> pa.Array:
    """Convert an array to another type, with fields matched by name at every depth.

    Missing fields are NULL, unknown ones are dropped. A value that does not fit is an error.
    """
    if array.type == kind:
        return array
    if pa.types.is_struct(kind):
        have = {field.name for field in array.type}
        children = [conform_array(array.field(field.name), field.type) if field.name in have
                    else pa.nulls(len(array), field.type) for field in kind]
        return pa.StructArray.from_arrays(children, fields=list(kind), mask=array.is_null())
    if pa.types.is_list(kind):
        ends = np.cumsum(pc.list_value_length(array).fill_null(0).to_numpy(zero_copy_only=False))
        missing = array.is_null().to_numpy(zero_copy_only=False)
        offsets = pa.array(np.r_[0, ends].astype(np.int32), pa.int32(), mask=np.r_[missing, False])
        return pa.ListArray.from_arrays(offsets, conform_array(array.flatten(), kind.value_type), type=kind)
    if pa.types.is_timestamp(kind) and (pa.types.is_string(array.type) or pa.types.is_large_string(array.type)):
        return _to_time(array, kind)
    if pa.types.is_decimal(kind) and pa.types.is_floating(array.type):
        return _to_decimal(array, kind)
    return array.cast(kind, safe=not pa.types.is_timestamp(array.type))


def _events_of(content: bytes, schema: pa.Schema) -> Iterator[list[pa.Array]]:
    """The event columns of a Parquet file, some rows at a time. All columns are read, as any may be damaged."""
    for batch in pq.ParquetFile(io.BytesIO(content)).iter_batches(ROWS_AT_ONCE):
        yield [conform_array(batch.column(field.name), field.type) if field.name in batch.schema.names
               else pa.nulls(len(batch), field.type) for field in schema]


def decode_files(files: DataFrame) -> DataFrame:
    """Rows of event files given as (file_name, content), and one row more for each file; see DECODED."""
    events = to_arrow_schema(schemas.EVENT)
    decoded = to_arrow_schema(DECODED)

    def reported(name: str, rows: int | None, problem: str | None) -> pa.RecordBatch:
        columns = [[name], [rows], [problem], *([None] for _ in events)]
        return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, decoded)], schema=decoded)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                name, content = name.as_py(), content.as_py() or b""
                try:
                    n_rows = sum(len(columns[0]) for columns in _events_of(content, events))
                except (pa.ArrowException, OSError, ValueError, ArithmeticError) as problem:
                    yield reported(name, None, f"{type(problem).__name__}: {problem}"[:500])
                    continue
                for columns in _events_of(content, events):
                    n = len(columns[0])
                    own = [pa.array([name] * n, pa.string()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.string())]
                    yield pa.RecordBatch.from_arrays([*own, *columns], schema=decoded)
                yield reported(name, n_rows, None)

    return files.select("file_name", "content").mapInArrow(run, DECODED)


def delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """The event files directly in a folder, as (file_name, content).

    Spark takes names with a leading underscore for its own and cannot open
    them, so such a file is an error; rename it or pass its content as a row.
    """
    paths = landing.list_event_files(spark, folder)
    hidden = [path for path in paths if path.rsplit("/", 1)[-1].startswith("_")]
    if hidden:
        raise ValueError(f"event files that Spark cannot open by name: {hidden[:5]}")
    if not paths:
        return spark.createDataFrame([], "file_name string, content binary")
    read = spark.read.format("binaryFile").load(paths)
    return read.select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")


def _runs(spark: SparkSession, table: str) -> DataFrame:
    folders = [f"{table}/run={n}" for n in store.committed_runs(spark, table)]
    return store.read_partitions(spark, folders, DECODED)


def load_deliveries(files: DataFrame, table: str) -> DataFrame:
    """Load the files that have not been loaded before; return all events loaded so far, with their file_name.

    Only names that end in `.parquet`, do not start with a dot and lie in no
    subfolder count. Damaged files are tried again by the next run.
    """
    spark = files.sparkSession
    name = F.col("file_name")
    counted = files.where(name.endswith(".parquet") & ~name.startswith(".") & ~name.contains("/"))
    loaded = _runs(spark, table).where("loaded_rows IS NOT NULL").select("file_name").distinct()
    new = counted.join(loaded, "file_name", "left_anti")
    started = [int(entry[4:]) for entry in store.list_names(spark, table) if entry.startswith("run=")]
    decode_files(new).write.parquet(f"{table}/run={max(started, default=0) + 1}")
    return _runs(spark, table).where("loaded_rows IS NULL AND problem IS NULL").drop("loaded_rows", "problem")


def delivery_report(spark: SparkSession, table: str) -> DataFrame:
    """Each file that has been tried: (file_name, status, rows, problem); status is loaded or skipped."""
    tried = _runs(spark, table).where("loaded_rows IS NOT NULL OR problem IS NOT NULL")
    latest = tried.groupBy("file_name").agg(F.max("loaded_rows").alias("rows"), F.max("problem").alias("problem"))
    skipped = F.col("rows").isNull()
    return latest.select("file_name", F.when(skipped, "skipped").otherwise("loaded").alias("status"),
                         F.coalesce("rows", F.lit(0)).alias("rows"), F.when(skipped, F.col("problem")).alias("problem"))
