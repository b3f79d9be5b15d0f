"""Write an extract partitioned by time slice, with a manifest of expected row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.catalog import TableSpec
from tideline.errors import VerificationError
from tideline.functions.columns import row_hash
from tideline.operators.extract import filter_after_cursor
from tideline.plans.slices import TimeSlices, build_slice_manifest
from tideline.session import get_shuffle_partitions


def cluster_by(df: DataFrame, column: str) -> DataFrame:
    """Repartition by range for a partitioned write, so a small partition goes to one task and a large one to many."""
    return df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), column, row_hash(df.columns)
    )


def write_slices(
    df: DataFrame, spec: TableSpec, slices: TimeSlices, output_dir: str
) -> DataFrame:
    """Write the rows after ``slices.origin`` to ``<output_dir>/rows/partition_id=<n>`` and return the manifest.

    The manifest's row counts are computed from the source, written to ``<output_dir>/manifest`` and
    reconciled against the written rows.
    """
    spark = df.sparkSession
    pending_df = filter_after_cursor(df, spec, slices.origin)
    planned_df = build_slice_manifest(pending_df, spec, slices)
    sliced_df = pending_df.withColumn(
        "partition_id", slices.number(spec.marker(pending_df))
    )
    planned_df.hint("rebalance").write.parquet(f"{output_dir}/manifest")
    cluster_by(sliced_df, "partition_id").write.partitionBy("partition_id").parquet(
        f"{output_dir}/rows"
    )

    manifest_df = spark.read.schema(planned_df.schema).parquet(f"{output_dir}/manifest")
    written_df = spark.read.schema(sliced_df.schema).parquet(f"{output_dir}/rows")
    deltas_df = manifest_df.select("partition_id", "expected_records").union(
        written_df.selectExpr("partition_id", "-1L")
    )
    mismatch_count = (
        deltas_df.groupBy("partition_id")
        .agg(F.sum("expected_records").alias("short"))
        .filter("short != 0")
        .count()
    )
    if mismatch_count:
        raise VerificationError(
            f"{mismatch_count} slices of {spec.id} do not hold the rows that the manifest expects"
        )
    return manifest_df
