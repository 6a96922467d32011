from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from twinslot.jobs import maintenance
from twinslot.queries import merges
from twinslot.sources.inputs import SCHEMAS


def write_lines(spark, output_dir, table_name, id_range, **overrides):
    key_values = {
        "site_id": 1,
        "bukrs": "1000",
        "belnr": F.col("id"),
        "gjahr": 2026,
        "buzei": 1,
    }
    values = {**key_values, "row_id": F.col("id"), "extract_id": 1, **overrides}
    columns = (
        F.lit(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(SCHEMAS[table_name])
    )
    spark.range(*id_range).select(*columns).write.parquet(
        f"{output_dir}/{table_name}.parquet"
    )


def test_buckets_stay_small_for_highly_compressible_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(maintenance, "BUCKET_MEMORY_BYTES", 100_000)
    num_cores = spark.sparkContext.defaultParallelism
    text = "x" * 1000
    row_count = 100 * num_cores
    write_lines(spark, tmp_path, "bseg", (0, row_count), slot="blue", sgtxt=text)
    write_lines(
        spark,
        tmp_path,
        "bseg_feed",
        (row_count, 2 * row_count),
        origin="core",
        sgtxt=text,
    )
    merged_df = merges.merge_bucketed(spark, str(tmp_path))
    assert merged_df.count() == 2 * row_count
    assert len(merged_df.inputFiles()) >= 2 * num_cores


def test_empty_table_gets_one_bucket_per_core(spark):
    assert (
        maintenance.estimate_bucket_count(spark.range(0))
        == spark.sparkContext.defaultParallelism
    )
