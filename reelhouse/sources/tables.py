"""Reading the stored tables with their declared schemas."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas


class SchemaMismatch(ValueError):
    """Stored columns differ from the declared ones."""


def _differences(found: T.StructType, declared: T.StructType) -> list[str]:
    found_types = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in found_types:
            problems.append(f"missing column {f.name}")
        elif found_types[f.name] != f.dataType:
            problems.append(f"{f.name} is {found_types[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    declared_names = {f.name for f in declared.fields}
    problems += [f"unexpected column {name}" for name in found_types if name not in declared_names]
    return problems


def _one_per_schema(spark: SparkSession, path: str) -> list[str]:
    """One file for each different schema that the table's footers hold; the table itself when it has one file or none."""
    stored = spark.read.parquet(path).inputFiles()
    if len(stored) < 2:
        return [path]
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    parquet, hadoop_path = jvm.org.apache.parquet.hadoop, jvm.org.apache.hadoop.fs.Path

    def written_schema(file: str) -> str:
        reader = parquet.ParquetFileReader.open(parquet.util.HadoopInputFile.fromPath(hadoop_path(jvm.java.net.URI(file)), conf))
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    with ThreadPool(16) as pool:
        return list(dict(zip(pool.map(written_schema, stored), stored)).values())


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with ``schema``; stored names or types that differ in any file fail the read.

    Only footers are inspected for the check; the scan itself is lazy and keeps
    column pruning and filter pushdown.
    """
    for file in _one_per_schema(spark, path):
        problems = _differences(spark.read.parquet(file).schema, schema)
        if problems:
            raise SchemaMismatch(f"{file}: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.SALES)


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.WAREHOUSE)


def read_fetch_log(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.FETCH_LOG)


def read_film_register(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.FILM_REGISTER)


def read_quarantined(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.QUARANTINED)


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df``'s columns to ``schema``, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
