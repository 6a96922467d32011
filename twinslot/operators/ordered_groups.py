"""Window functions over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from twinslot.functions.expressions import or_zero

MIN_BLOCK_ROWS_SETTING = "spark.twinslot.minBlockRows"
MIN_BLOCK_ROWS = 20_000
SAMPLES_PER_BLOCK = 32

_BLOCK = "_block"
_CARRY = "_carry"
_EXACT_TIMES = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


class OrderedGroups:
    """Row numbers, lags and running aggregates per ``group_cols``, ascending by ``order_cols``.

    A plain window sends each group to one task. This class range-partitions large groups into
    blocks, using boundaries sampled from ``rows``. The window runs per block, and each block's
    partial aggregate is carried into the later blocks. The boundaries only affect load balancing:
    results are exact for ``rows`` and for any other DataFrame with the same columns.
    """

    def __init__(
        self, rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
    ):
        self._group = list(group_cols)
        self._order = list(order_cols)
        self._in_large_group = F.lit(False)
        self._block_number: Column | None = None

        conf = rows.sparkSession.conf
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        min_block_rows = int(conf.get(MIN_BLOCK_ROWS_SETTING, str(MIN_BLOCK_ROWS)))
        row_count = rows.count()
        if row_count > min_block_rows:
            self._cut(
                rows.select(*group_cols, *order_cols),
                max(min_block_rows, row_count // (4 * num_partitions)),
            )

    @property
    def is_split(self) -> bool:
        """Whether any group is split into blocks. If so, each method reads those groups twice."""
        return self._block_number is not None

    def row_number(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add the 1-based row number within each group."""
        return self.running_count(rows, output_col, F.lit(True))

    def running_count(
        self, rows: DataFrame, output_col: str, condition: Column
    ) -> DataFrame:
        """Add a per-group running count of rows matching ``condition``, including the current row."""
        count = F.count_if(condition)
        return self._scan(
            rows,
            output_col,
            local=lambda window: count.over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            summary=count,
            fold=F.sum,
            combine=lambda local_count, offset: local_count + or_zero(offset),
        )

    def previous(
        self, rows: DataFrame, output_col: str, columns: Sequence[str]
    ) -> DataFrame:
        """Add a struct of the previous row's order columns and ``columns``; null for the first row."""
        row = F.struct(*self._order, *columns)
        return self._scan(
            rows,
            output_col,
            local=F.lag(row).over,
            summary=F.max(row),
            fold=F.max,
            combine=F.coalesce,
        )

    def earlier_max(self, rows: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the maximum ``value`` over the preceding rows in the group."""
        return self._scan(
            rows,
            output_col,
            local=lambda window: F.max(value).over(_preceding_rows(window)),
            summary=F.max(value),
            fold=F.max,
            combine=F.greatest,
        )

    def _scan(
        self,
        rows: DataFrame,
        output_col: str,
        *,
        local: Callable[[WindowSpec], Column],
        summary: Column,
        fold: Callable[[str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        if not self.is_split:
            window = Window.partitionBy(*self._group).orderBy(*self._order)
            return rows.withColumn(output_col, local(window))

        block_key = [*self._group, _BLOCK]
        with_blocks = rows.withColumn(_BLOCK, self._block_number)
        preceding_blocks = _preceding_rows(
            Window.partitionBy(*self._group).orderBy(_BLOCK)
        )
        prefix_aggregates = (
            with_blocks.where(self._in_large_group)
            .groupBy(*block_key)
            .agg(summary.alias(_CARRY))
            .select(
                F.struct(*block_key).alias("_of"),
                fold(_CARRY).over(preceding_blocks).alias(_CARRY),
            )
        )
        # Safe to broadcast: at most two rows per boundary, about four boundaries per shuffle partition.
        return (
            with_blocks.withColumn(
                output_col, local(Window.partitionBy(*block_key).orderBy(*self._order))
            )
            .join(
                F.broadcast(prefix_aggregates),
                F.struct(*block_key) == F.col("_of"),
                "left",
            )
            .withColumn(output_col, combine(F.col(output_col), F.col(_CARRY)))
            .drop(_BLOCK, _CARRY, "_of")
        )

    def _cut(self, sort_keys: DataFrame, block_rows: int) -> None:
        """Set a block boundary about every ``block_rows`` rows per group; small groups stay unsplit."""
        step = min(SAMPLES_PER_BLOCK, block_rows)
        sort_key = F.struct(*sort_keys.columns)
        group_hash = F.xxhash64(*self._group)
        sample_number = F.row_number().over(
            Window.partitionBy(*self._group).orderBy(*self._order)
        )
        boundary_count, boundaries_json, large_group_hashes = (
            sort_keys.sample(step / block_rows, seed=0)
            .withColumn("_number", sample_number)
            .where(F.col("_number") % step == 0)
            .agg(
                F.count("*"),
                F.to_json(F.collect_list(sort_key), _EXACT_TIMES),
                F.collect_set(group_hash),
            )
            .first()
        )
        if not boundary_count:
            return
        # Embed the boundaries as a literal so they stay the same across uses and task retries.
        boundaries = F.from_json(
            F.lit(boundaries_json), ArrayType(sort_keys.schema), _EXACT_TIMES
        )
        self._in_large_group = group_hash.isin(large_group_hashes)
        self._block_number = F.when(
            self._in_large_group,
            _count_below(F.sort_array(boundaries), boundary_count, sort_key),
        ).otherwise(0)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the array elements that are less than ``value``, using binary search."""
    strides = [1 << bit for bit in reversed(range(length.bit_length()))]
    return F.aggregate(
        F.lit(strides),
        F.lit(0),
        lambda acc, stride: F.when(
            F.get(sorted_array, acc + stride - 1) < value, acc + stride
        ).otherwise(acc),
    )
