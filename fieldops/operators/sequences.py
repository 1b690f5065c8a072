"""Window functions over groups of any size."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    isnotnull,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from fieldops.functions import ColumnOrName
from fieldops.operators.skew import (
    estimate_salt_counts,
    key_hash,
    get_shuffle_partitions,
)
from fieldops.sources.scratch import materialize, shared_root

# Enough range partitions to balance the tasks. More would only produce small files.
_RANGES_PER_TASK = 4
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def running_total(
    count: ColumnOrName, by: Sequence[str], order: Sequence[str]
) -> Column:
    """Return the cumulative sum of a count, ordered nulls first. Intended for aggregated rows."""
    return F.sum(count).over(Window.partitionBy(*by).orderBy(*order))


def latest(rows: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Return the row with the highest version for each key.

    Uses an aggregate so that partial aggregation reduces the data before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in key]
    latest_record = max_by(struct(*value_columns), struct(*version))
    return (
        rows.groupBy(*key).agg(latest_record.alias("newest")).select(*key, "newest.*")
    )


def add_bucketed_row_numbers(
    rows: DataFrame, key: str, bucket_exprs: Mapping[str, Column], within: str
) -> DataFrame:
    """Add 1-based row numbers per key, for orderings that divide into buckets of bounded size.

    ``bucket_exprs`` maps each output column to a non-null bucket expression. Rows are ordered by
    bucket, then by ``within``. Each bucket is sorted independently and offset by the sizes of the
    preceding buckets, which splits hot keys without skew detection. Null keys get a null number.
    """
    bucket_columns = {name: f"_{name}_bucket" for name in bucket_exprs}
    numbered = bucketed = rows.withColumns(
        {bucket_columns[name]: bucket_exprs[name] for name in bucket_exprs}
    )
    for name, bucket in bucket_columns.items():
        bucket_row_number = F.row_number().over(
            Window.partitionBy(key, bucket).orderBy(within)
        )
        offset = running_total("count", [key], [bucket]) - col("count")
        bucket_offsets = (
            bucketed.groupBy(key, bucket)
            .count()
            .select(key, bucket, offset.alias("_before"))
            .filter(col("_before") > 0)
        )
        row_number = when(isnotnull(key), coalesce("_before", lit(0)) + col(name))
        numbered = (
            numbered.withColumn(name, bucket_row_number)
            .join(bucket_offsets, [key, bucket], "left")
            .withColumn(name, row_number)
            .drop("_before", bucket)
        )
    return numbered


def top_n_per_group(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], limit: int, name: str
) -> DataFrame:
    """Return the first ``limit`` rows per group in ascending order, with their rank in ``name``.

    Up to the window group limit threshold, Spark applies the limit in each task before the
    shuffle, so even a hot group shuffles few rows. Above the threshold, hot groups are split.
    """
    if limit <= int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranked = rows.withColumn(
            name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
    else:
        ranked = OrderedGroups.of(rows, by, order).with_count(name).rows
    return ranked.filter(col(name) <= limit).withColumn(name, col(name).cast("bigint"))


@dataclass(frozen=True)
class OrderedGroups:
    """Window operations over ordered groups that may be heavily skewed.

    A standard window sorts each group in a single task. This class range-partitions hot groups
    into consecutive runs that are sorted independently. A one-row summary of each run carries
    state forward to later runs. The results are identical to those of a standard window.
    """

    _rows: DataFrame
    _by: Sequence[str]
    _order: Sequence[str]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        probe: DataFrame | None = None,
    ) -> Self:
        """Group the rows. The ``order`` columns sort ascending and must have no ties in a group.

        ``probe`` is a cheaper DataFrame to sample for hot groups, with the same grouping and
        ordering columns.
        """
        # Require shared storage even without skew, so that a job cannot start failing as data grows.
        shared_root(rows.sparkSession)
        salt_counts = estimate_salt_counts(
            rows if probe is None else probe, by, row_id=[*by, *order]
        )
        if salt_counts:
            is_hot = key_hash(by).isin(*salt_counts)
            num_partitions = min(
                sum(salt_counts.values()),
                _RANGES_PER_TASK * get_shuffle_partitions(rows),
            )
            hot_rows = rows.filter(is_hot).repartitionByRange(
                num_partitions, *by, *order
            )
            # Materialize because Spark would pick different range boundaries on each recomputation.
            runs = materialize(hot_rows.withColumn("_run", spark_partition_id()))
            rows = rows.filter(~is_hot).unionByName(runs, allowMissingColumns=True)
        return cls(rows, by, order)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_run")

    def with_count(self, name: str, where: Column | None = None) -> Self:
        """Add a running row count per group, counting only rows that match ``where`` if given."""
        count_expr = F.count("*") if where is None else count_if(where)
        running_count = count_expr.over(
            self._window().rowsBetween(Window.unboundedPreceding, 0)
        )
        return self._with(
            name,
            within_run=running_count,
            run_summary=count_expr,
            carried=lambda window: F.sum("_summary").over(window) - col("_summary"),
            combined=col(name) + coalesce("_carried", lit(0)),
        )

    def with_previous(self, name: str, *columns: str) -> Self:
        """Add a struct of the preceding row's columns, null for the first row of a group."""
        values = struct(*columns)
        return self._with(
            name,
            within_run=lag(values).over(self._window()),
            run_summary=max_by(values, struct(*self._order)),
            carried=lambda window: lag("_summary").over(window),
            combined=coalesce(name, "_carried"),
        )

    def _is_cut(self) -> bool:
        return "_run" in self._rows.columns

    def _window(self) -> WindowSpec:
        partition_columns = [*self._by, "_run"] if self._is_cut() else self._by
        return Window.partitionBy(*partition_columns).orderBy(*self._order)

    def _with(
        self,
        name: str,
        within_run: Column,
        run_summary: Column,
        carried: Callable[[WindowSpec], Column],
        combined: Column,
    ) -> Self:
        rows = self._rows.withColumn(name, within_run)
        if not self._is_cut():
            return replace(self, _rows=rows)
        run_key = struct(*self._by, "_run")
        # One row per run. Safe to broadcast because hot groups and their salt counts are bounded.
        carried_state = (
            self._rows.filter(col("_run").isNotNull())
            .groupBy(*self._by, "_run")
            .agg(run_summary.alias("_summary"))
            .withColumn(
                "_carried", carried(Window.partitionBy(*self._by).orderBy("_run"))
            )
            .select(run_key.alias("_of"), "_carried")
        )
        rows = rows.join(broadcast(carried_state), run_key == col("_of"), "left")
        return replace(
            self, _rows=rows.withColumn(name, combined).drop("_of", "_carried")
        )
