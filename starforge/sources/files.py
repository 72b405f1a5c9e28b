"""File sources and sinks: JSON-lines folders, typed CSV landing, Parquet stars."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starforge.session import materialize

CORRUPT = "_corrupt_record"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def read_json_datasets(
    spark: SparkSession, folder: str, prefix: str, schemas: Mapping[str, StructType] | None = None
) -> dict[str, DataFrame]:
    """Read every ``<prefix><name>.json`` entry of ``folder`` as dataset ``name``.

    Entries may be single JSON-lines files or folders of part files.  With
    a schema for ``name`` the records are read with it (no inference pass);
    otherwise the schema is inferred.  Each dataset is also registered as a
    temporary view under its name.
    """
    fs, root = _fs(spark, folder)
    out = {}
    for st in fs.listStatus(root):
        file_name = st.getPath().getName()
        if not (file_name.startswith(prefix) and file_name.endswith(".json")):
            continue
        name = file_name[len(prefix):-len(".json")]
        reader = spark.read
        if schemas and name in schemas:
            reader = reader.schema(schemas[name])
        df = reader.json(st.getPath().toString())
        df.createOrReplaceTempView(name)
        out[name] = df
    return out


def load_stage_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS",
) -> tuple[DataFrame, DataFrame]:
    """Land headed CSV files into typed rows and quarantined rows.

    Returns ``(typed, rejected)``: rows whose every field converts to the
    declared type, and rows with a field that does not, as their raw text.
    Empty fields read as NULL.
    """
    with_raw = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    rows = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .schema(with_raw)
        .csv(path)
        .withColumn("__source", F.input_file_name())
    )
    # Parse once; both outputs read the checkpointed rows.
    rows = materialize(rows)
    typed = rows.filter(F.col(CORRUPT).isNull()).drop(CORRUPT, "__source")
    rejected = rows.filter(F.col(CORRUPT).isNotNull()).select(
        F.col("__source").alias("source_file"), F.col(CORRUPT).alias("raw_text")
    )
    return typed, rejected


def write_parquet_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write each table as ``<root>/<name>`` (replacing it) and return them as stored."""
    out = {}
    for name, df in tables.items():
        path = "{}/{}".format(root.rstrip("/"), name)
        df.write.mode("overwrite").parquet(path)
        out[name] = df.sparkSession.read.parquet(path)
    return out
