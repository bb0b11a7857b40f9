"""Typed reads of the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from adlytics import schemas


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in declared order, cast to declared types.

    Under ANSI mode a value that does not fit its type fails the job rather
    than turning into NULL. A column the input lacks becomes a typed NULL.
    """
    present = {f.name for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform(col: Column, source: DataType, target: DataType) -> Column:
    """`col` of type `source` converted to `target`, struct fields matched by
    name at every depth (Spark's own struct cast matches by position).

    A field the source lacks becomes NULL, a NULL struct stays NULL, array
    elements are converted one by one, and JSON text in place of a struct
    or array is parsed. Leaf values are cast, so under ANSI mode a value
    that does not fit its type fails the job.
    """
    if source == target:
        return col
    if isinstance(target, StructType) and isinstance(source, StructType):
        have = {f.name: f.dataType for f in source.fields}
        fields = [conform(col[f.name], have[f.name], f.dataType).alias(f.name) if f.name in have
                  else F.lit(None).cast(f.dataType).alias(f.name) for f in target.fields]
        return F.when(col.isNotNull(), F.struct(*fields))
    if isinstance(target, ArrayType) and isinstance(source, ArrayType):
        return F.transform(col, lambda e: conform(e, source.elementType, target.elementType))
    if isinstance(target, (StructType, ArrayType)) and isinstance(source, StringType):
        return F.from_json(col, target)
    return col.cast(target)


def conform_frame(df: DataFrame, schema: StructType, *extra: Column) -> DataFrame:
    """The columns of `schema`, in its order, converted from df by name,
    followed by any `extra` columns."""
    have = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        conform(F.col(f.name), have[f.name], f.dataType).alias(f.name) if f.name in have
        else F.lit(None).cast(f.dataType).alias(f.name)
        for f in schema.fields], *extra)


def read_parquet_typed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return enforce_schema(spark.read.parquet(path), schema)


def read_seed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Headed CSV with declared types; a value that does not parse fails the load.

    Empty cells are NULL and booleans may be written TRUE/FALSE in any case.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .csv(path)
    )


def parse_seed_records(lines: DataFrame, folder: str, schema: StructType) -> DataFrame:
    """Typed rows of the CSV records (source_file, record) of one folder's files.

    A record is one CSV record, which may hold line breaks in quotes. Each
    file's header must name the declared columns in their order. Empty cells
    are NULL, other text stays as it is. A value that does not fit its type, a
    record with another number of cells or another header fails the load.
    """
    header = ",".join(schema.fieldNames())
    is_row = (F.when(~F.col("record").startswith("id,"), True)
              .when(F.regexp_replace("record", '["\\r\\n]', "") == header, False)
              .otherwise(F.raise_error(F.concat(F.lit("unexpected header: "), "record")).cast("boolean")))
    options = {"mode": "FAILFAST", "escape": '"', "multiLine": "true", "dateFormat": "yyyy-MM-dd"}
    row = F.from_csv("record", schema.simpleString()[len("struct<"):-1].replace(":", " "), options)
    return lines.where(F.col("source_file").startswith(folder)).where(is_row).select(F.inline(F.array(row)))


def read_products(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return read_seed_csv(spark, path, schemas.PRODUCT_SEED)
    return read_parquet_typed(spark, path, schemas.PRODUCT_SEED)


def read_campaigns(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".csv"):
        return read_seed_csv(spark, path, schemas.CAMPAIGN_SEED)
    return read_parquet_typed(spark, path, schemas.CAMPAIGN_SEED)


def read_brands(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_typed(spark, path, schemas.BRAND)
