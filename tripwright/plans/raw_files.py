"""Delivered files read from their raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.operators.clean import normalize_null_tokens
from tripwright.operators.quality import validate_delivery_headers
from tripwright.schemas import RAW_FIELDS
from tripwright.session import scratch_dir
from tripwright.sources import tables
from tripwright.sources.quoted import number_records, read_records, split_fields


def read_blocks(spark: SparkSession, blocks: DataFrame, scratch: str) -> tuple[DataFrame, DataFrame]:
    """(lines, rejected) of files whose text is given in blocks (file_id, block_no, block_id, text).

    lines: file_id, line_no and the raw fields, bound by the names in each
    file's header, with missing-value markers as NULL. rejected: file_id and reason of
    the files left out: missing_header, bad_columns, open_quote or too_many_fields.
    scratch: a folder for the records, which are read more than once.
    """
    pieces = blocks.select(F.col("file_id").alias("file"), F.col("block_no").alias("place"), "text")
    numbered = number_records(read_records(pieces)).withColumn("fields", split_fields("text")).drop("text")
    numbered.write.parquet(f"{scratch}/records")
    records = spark.read.schema(numbered.schema).parquet(f"{scratch}/records")

    names = F.transform("fields", lambda x: F.coalesce(x, F.lit("")))
    heads = records.where("line = 0").select("file", names.alias("names"))
    files = blocks.select(F.col("file_id").alias("file")).distinct().join(heads, "file", "left")
    checked = validate_delivery_headers(files.select(F.col("file").alias("delivery_id"), F.array_join("names", ",").alias("header"))).select(
        F.col("delivery_id").alias("file"), "reason")
    widest = records.groupBy("file").agg(F.max(F.size("fields")).alias("widest"), F.bool_and("closed").alias("closed"))
    judged = files.join(checked, "file").join(widest, "file", "left").select("file", "names", F.coalesce(
        "reason", F.when(~F.col("closed"), "open_quote").when(F.col("widest") > F.size("names"), "too_many_fields")).alias("reason"))
    judged.write.parquet(f"{scratch}/files")
    judged = spark.read.schema(judged.schema).parquet(f"{scratch}/files")

    places = [F.array_position("names", f).cast("int").alias(f"_{f}") for f in RAW_FIELDS]
    accepted = judged.where("reason IS NULL").select("file", *places)
    bound = records.where("line > 0").join(accepted, "file").select(
        F.col("file").alias("file_id"), F.col("line").cast("bigint").alias("line_no"), *[F.try_element_at("fields", F.col(f"_{f}")).alias(f) for f in RAW_FIELDS])
    return normalize_null_tokens(bound), judged.where("reason IS NOT NULL").select(F.col("file").alias("file_id"), "reason")


def read_raw_files(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The lines of all files in file_blocks; the files left out are listed in the table rejected_files under `root`."""
    root = root or scratch_dir(spark, "raw-files")
    lines, rejected = read_blocks(spark, spark.read.parquet(tables.table_path(base_dir, "file_blocks")), root)
    rejected.write.mode("overwrite").parquet(f"{root}/rejected_files")
    return lines
