import pytest

from twinslot.session import (
    map_concurrently,
    materialize,
    materialize_result,
    scratch_scope,
    new_work_dir,
)


def count_entries(directory):
    return len(list(directory.iterdir()))


def test_scope_cleans_up_only_its_own_scratch_dirs(spark, shared):
    (shared / "foreign").mkdir()
    existing_df = materialize(spark.range(1))
    with scratch_scope(spark):
        output_dir = new_work_dir(spark, "output")
        materialize(spark.range(2)).write.parquet(output_dir)
        assert count_entries(shared) == 4
    assert count_entries(shared) == 3 and (shared / "foreign").is_dir()
    assert (existing_df.count(), spark.read.parquet(output_dir).count()) == (1, 2)


def test_failed_job_cleans_up_scratch_dirs_from_concurrent_actions(spark, shared):
    with pytest.raises(LookupError), scratch_scope(spark):
        map_concurrently(spark, lambda size: materialize(spark.range(size)), [1, 2])
        assert count_entries(shared) == 2
        raise LookupError
    assert count_entries(shared) == 0


def test_materialize_result_drops_intermediates_and_keeps_result_until_scope_exit(
    spark, shared
):
    with scratch_scope(spark):
        result_df = materialize_result(
            spark, lambda: materialize(spark.range(5)).where("id > 1")
        )
        assert (result_df.count(), count_entries(shared)) == (3, 1)
    assert count_entries(shared) == 0
