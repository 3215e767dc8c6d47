"""Running aggregates, ranks and as-of joins that stay parallel under heavy key skew.

A Spark window sends all rows of a key to one task, and a global rank sends every row to one task. A
``Timeline`` gives the same results, but first range-partitions each hot key into slices of consecutive rows:

1. Slice boundaries are sampled by hash, so slices are balanced regardless of the distribution over time.
   The number of boundaries scales with the cluster, not with the data, so they can be broadcast.
2. The window is evaluated within each slice.
3. Each slice is also reduced to a partial aggregate. The partial aggregates of the preceding slices
   are merged into its rows through another broadcast join.

The rows themselves are shuffled once. Without a hot key this is an ordinary window.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from ledgerloom.functions import decimals
from ledgerloom.functions.columns import ColumnOrName, to_column, coalesce_zero
from ledgerloom.operators.frames import first_per_key, materialize, union_by_name
from ledgerloom.session import parallelism, task_rows

SLICES_PER_TASK = 16
# A key is hot if it has at least this many slice boundaries, i.e. a quarter of the target rows per task.
HOT_KEY_CUTS = 4
# Above this many boundaries in total, Spark picks the join strategy for boundaries and partial aggregates.
MAX_BROADCAST_CUTS = 1_000_000
# Broadcast threshold for a series, in multiples of rows per task: 2 million rows, or 64 MB of prices, by default.
BROADCAST_SERIES_TASKS = 8
# Spark disables whole-stage codegen for operators with over 100 fields, including nested fields.
MAX_COMPILED_COLUMNS = 50


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate: ``fold`` aggregates values, and ``merge`` combines two partial results."""

    value: Column
    fold: Callable[[str], Column]
    merge: Callable[[Column, Column, DataType], Column]
    depends_on_order: bool = False

    def continued(self, left: Column, right: Column, dtype: DataType) -> Column:
        """Merge two consecutive partial results, either of which may be null."""
        return F.coalesce(self.merge(left, right, dtype), right, left)


def total(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum that is exact for decimals."""

    def merge(left: Column, right: Column, dtype: DataType) -> Column:
        if isinstance(dtype, DecimalType):
            return decimals.add(left, right, dtype.scale).cast(dtype)
        return left + right

    return RunningAggregate(to_column(value), F.sum, merge)


def tally(condition: Column | None = None) -> RunningAggregate:
    """Build a running count of all rows, or of those that match ``condition``."""
    return total(F.lit(1) if condition is None else F.when(condition, 1).otherwise(0))


def lowest(value: ColumnOrName) -> RunningAggregate:
    """Build a running minimum."""
    return RunningAggregate(
        to_column(value), F.min, lambda left, right, _: F.least(left, right)
    )


def highest(value: ColumnOrName) -> RunningAggregate:
    """Build a running maximum."""
    return RunningAggregate(
        to_column(value), F.max, lambda left, right, _: F.greatest(left, right)
    )


def toggled(value: ColumnOrName) -> RunningAggregate:
    """Build a running bitwise XOR of integers, in which a value that occurs twice cancels out."""
    return RunningAggregate(
        to_column(value), F.bit_xor, lambda left, right, _: left.bitwiseXOR(right)
    )


def last_seen(value: ColumnOrName) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null value."""
    return RunningAggregate(
        to_column(value),
        lambda name: F.last(name, True),
        lambda _, right, __: right,
        depends_on_order=True,
    )


class Timeline:
    """Rows partitioned by ``keys`` and sorted ascending by ``order_by``, nulls first. The ordering must have no ties.

    Hot key detection eagerly scans the key and sort columns. Materialize rows that are expensive to
    compute, or pass a cheaper DataFrame with a similar key distribution as ``like``; the rows are then
    materialized only if a key is hot. Slice boundaries affect load balancing, never the result.
    Set ``whole`` to skip detection when the rows are known to have no hot key.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
        whole: bool = False,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        boundary_info = (
            (None, 0, 0) if whole else self._find_cuts(rows if like is None else like)
        )
        self._cuts, self._cut_count, max_boundaries = boundary_info
        if self.is_sliced:
            sliced = self._with_slice(rows, max_boundaries)
            rows = sliced if like is None else materialize(sliced)
        self._rows = rows

    @property
    def is_sliced(self) -> bool:
        return self._cut_count > 0

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_hot", "_slice") if self.is_sliced else self._rows

    def hot_and_others(self) -> tuple[DataFrame | None, DataFrame]:
        """Split into rows with hot keys (``None`` if no key is hot) and all remaining rows."""
        if not self.is_sliced:
            return None, self.rows
        return (
            self._continue(self._rows.filter("_hot")).rows,
            self._continue(self._rows.filter("not _hot")).rows,
        )

    def derive(self, **columns: Column) -> Timeline:
        """Add derived columns for use in subsequent running aggregates."""
        return self._continue(self._rows.withColumns(columns))

    def reorder(self, order_by: Sequence[str], keep: Sequence[str]) -> Timeline:
        """Change the sort order, selecting the key, sort and ``keep`` columns. Reshuffles only if sliced."""
        rows = self._rows.select(*self._keys, *order_by, *keep)
        if self.is_sliced:
            return Timeline(materialize(rows), self._keys, order_by)
        timeline = self._continue(rows)
        timeline._order = list(order_by)
        return timeline

    def running(
        self,
        *,
        before: bool = False,
        backwards: bool = False,
        **aggregates: RunningAggregate,
    ) -> Timeline:
        """Add one column per aggregate, computed over the current row and all preceding rows.

        ``before`` excludes the current row, and ``backwards`` reverses the sort order.
        """
        inputs = self._rows.withColumns(
            {name: agg.value for name, agg in aggregates.items()}
        )
        window = self._in_slice(self._order, backwards).rowsBetween(
            Window.unboundedPreceding, -1 if before else 0
        )
        rows = inputs.withColumns(
            {name: agg.fold(name).over(window) for name, agg in aggregates.items()}
        )
        if not self.is_sliced:
            return self._continue(rows)

        partial_aggs = []
        prefix_aggs = []
        merged_cols = {}
        prefix_window = self._across_slices(backwards).rowsBetween(
            Window.unboundedPreceding, -1
        )
        has_input = F.lit(False)
        for name, agg in aggregates.items():
            prefix = F.col("_carried")[name]
            current = F.col(name)
            has_input |= current.isNotNull()
            sort_key = F.when(current.isNotNull(), F.struct(*self._order))
            last_value = (
                F.min_by(name, sort_key) if backwards else F.max_by(name, sort_key)
            )
            partial_aggs.append(
                (last_value if agg.depends_on_order else agg.fold(name)).alias(name)
            )
            prefix_aggs.append(agg.fold(name).over(prefix_window).alias(name))
            merged_cols[name] = agg.continued(
                prefix, current, rows.schema[name].dataType
            )
        slices = (
            union_by_name(inputs.filter(F.col("_hot") & has_input), self._slices)
            .groupBy(*self._groups)
            .agg(*partial_aggs)
        )
        return self._carry(
            rows, slices.withColumn("_carried", F.struct(*prefix_aggs)), merged_cols
        )

    def balances(self, prior_min_col: str, **deltas: ColumnOrName) -> Timeline:
        """Add a running sum for each of ``deltas``, and the minimum of the first sum over all preceding rows.

        Equivalent to two calls to ``running``, but aggregates each slice once instead of twice.
        """
        balance_col = next(iter(deltas))
        slice_window = self._in_slice(self._order)
        running_window, prior_window = (
            slice_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
        )
        running_sums = self._rows.withColumns(
            {name: F.sum(delta).over(running_window) for name, delta in deltas.items()}
        )
        rows = running_sums.withColumn(
            prior_min_col, F.min(balance_col).over(prior_window)
        )
        if not self.is_sliced:
            return self._continue(rows)

        def add_offset(name: str, offset: Column) -> Column:
            return total(name).continued(
                offset, F.col(name), rows.schema[name].dataType
            )

        prefix_window = self._across_slices().rowsBetween(Window.unboundedPreceding, -1)
        slices = (
            running_sums.filter("_hot")
            .groupBy(*self._groups)
            .agg(
                F.min(balance_col).alias(prior_min_col),
                *(F.sum(delta).alias(name) for name, delta in deltas.items()),
            )
            .withColumns({name: F.sum(name).over(prefix_window) for name in deltas})
            .withColumn(
                prior_min_col,
                F.min(add_offset(prior_min_col, F.col(balance_col))).over(
                    prefix_window
                ),
            )
            .withColumn("_carried", F.struct(*deltas, prior_min_col))
        )
        prefix = F.col("_carried")
        merged_cols = {name: add_offset(name, prefix[name]) for name in deltas}
        merged_cols[prior_min_col] = F.least(
            prefix[prior_min_col], add_offset(prior_min_col, prefix[balance_col])
        )
        return self._carry(rows, slices, merged_cols)

    def recent(self, name: str, value: Column, count: int) -> Timeline:
        """Add an array of the last ``count`` non-null values before each row, most recent first."""

        def collect_lags(window: WindowSpec) -> Column:
            lags = (
                F.expr(f"lag({name}, {offset}) ignore nulls").over(window)
                for offset in range(1, count + 1)
            )
            return F.array_compact(F.array(*lags))

        inputs = self._rows.withColumn(name, value)
        rows = inputs.withColumn(name, collect_lags(self._in_slice(self._order)))
        if not self.is_sliced:
            return self._continue(rows)

        candidates = inputs.filter(F.col("_hot") & F.col(name).isNotNull())
        slice_tails = first_per_key(
            candidates,
            self._groups,
            [F.desc(sort_col) for sort_col in self._order],
            count,
        )
        combined = union_by_name(
            self._slices.withColumn("_is_end", F.lit(False)),
            slice_tails.withColumn("_is_end", F.lit(True)),
        )
        cross_slice_window = self._across_slices().orderBy(
            "_slice", "_is_end", *self._order
        )
        slices = combined.withColumn(
            "_carried", collect_lags(cross_slice_window)
        ).filter("not _is_end")
        return self._carry(
            rows,
            slices,
            {name: F.coalesce(F.slice(F.concat(name, "_carried"), 1, count), name)},
        )

    def dense_rank(self, name: str) -> Timeline:
        """Add the dense rank within each key, by the first sort column in descending order."""
        value = self._order[0]
        rows = self._rows.withColumn(
            name, F.dense_rank().over(self._in_slice([value], backwards=True))
        )
        if not self.is_sliced:
            return self._continue(rows)

        slices = (
            self._rows.filter("_hot")
            .groupBy(*self._groups)
            .agg(
                F.count_distinct(value).alias("values"),
                F.min(value).alias("least"),
                F.max(value).alias("most"),
            )
        )
        desc_window = self._across_slices(backwards=True)
        has_boundary_tie = coalesce_zero(
            (F.lag("least").over(desc_window) == F.col("most")).cast("int")
        )
        slices = slices.withColumn("new_values", F.col("values") - has_boundary_tie)
        slices = slices.withColumn(
            "_carried", F.sum("new_values").over(desc_window) - F.col("values")
        )
        return self._carry(
            rows, slices, {name: (F.col(name) + coalesce_zero("_carried")).cast("int")}
        )

    @property
    def _groups(self) -> list[str]:
        return [*self._keys, "_hot", "_slice"] if self.is_sliced else self._keys

    @property
    def _slices(self) -> DataFrame:
        """One row per slice of each hot key, including empty slices."""
        return self._cuts.selectExpr(
            *self._keys, "true as _hot", "explode(sequence(0, size(_cuts))) as _slice"
        )

    def _in_slice(self, order_by: Sequence[str], backwards: bool = False) -> WindowSpec:
        """Build the per-slice window. Wide decimals compare slowly, so sort as doubles and break ties on the exact value."""
        sort_keys = []
        for name in order_by:
            if isinstance(self._rows.schema[name].dataType, DecimalType):
                sort_keys.append(F.col(name).cast("double"))
            sort_keys.append(F.col(name))
        return Window.partitionBy(*self._groups).orderBy(
            *map(F.desc if backwards else F.asc, sort_keys)
        )

    def _across_slices(self, backwards: bool = False) -> WindowSpec:
        return Window.partitionBy(*self._keys, "_hot").orderBy(
            F.desc("_slice") if backwards else F.asc("_slice")
        )

    def _continue(self, rows: DataFrame) -> Timeline:
        timeline = copy.copy(self)
        timeline._rows = rows
        return timeline

    def _carry(
        self, rows: DataFrame, slices: DataFrame, merged_cols: dict[str, Column]
    ) -> Timeline:
        """Join each row to its slice's prefix aggregate (``_carried``), and compute ``merged_cols`` from it."""
        slice_id = F.struct(*self._keys, "_slice")
        prefixes = self._broadcast_if_few(
            materialize(slices.select(slice_id.alias("_into"), "_carried"))
        )
        joined = rows.join(prefixes, slice_id == F.col("_into"), "left")
        return self._continue(joined.withColumns(merged_cols).drop("_into", "_carried"))

    def _broadcast_if_few(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self._cut_count <= MAX_BROADCAST_CUTS else df

    def _find_cuts(self, rows: DataFrame) -> tuple[DataFrame | None, int, int]:
        """Return the sorted slice boundaries of each hot key, their total count, and the maximum count per key."""
        spark, row_count = rows.sparkSession, rows.count()
        if row_count <= task_rows(spark):
            return None, 0, 0
        rows_per_task = max(task_rows(spark), row_count // parallelism(spark))
        rows_per_slice = -(-rows_per_task // SLICES_PER_TASK)
        boundaries = materialize(
            rows.filter(F.xxhash64(*self._keys, *self._order) % rows_per_slice == 0)
            .groupBy(*self._keys)
            .agg(F.sort_array(F.collect_set(F.struct(*self._order))).alias("_cuts"))
            .filter(F.size("_cuts") >= HOT_KEY_CUTS)
        )
        return (
            boundaries,
            *boundaries.agg(
                coalesce_zero(F.sum(F.size("_cuts"))),
                coalesce_zero(F.max(F.size("_cuts"))),
            ).first(),
        )

    def _with_slice(self, rows: DataFrame, max_boundaries: int) -> DataFrame:
        """Assign each row a slice index by binary search over the boundaries of its key."""
        if self._keys:
            boundaries = self._broadcast_if_few(
                self._cuts.select(F.struct(*self._keys).alias("_key"), "_cuts")
            )
            rows = rows.join(boundaries, F.struct(*self._keys) == F.col("_key"), "left")
        else:
            rows = rows.withColumn("_cuts", self._cuts.scalar())
        rows = rows.withColumns(
            {"_hot": F.col("_cuts").isNotNull(), "_place": F.struct(*self._order)}
        )
        return _with_binary_search(
            rows, "_slice", "_cuts", "_place", max_boundaries
        ).drop("_key", "_cuts", "_place")


def _with_binary_search(
    rows: DataFrame, name: str, sorted_array: str, value: str, longest: int
) -> DataFrame:
    """Add the count of elements <= ``value`` in a sorted array of at most ``longest`` elements; 0 if either is null.

    The binary search is unrolled into projections, which Spark compiles into one loop body. Never
    let a filter reach the result: predicate pushdown would triple its expression size at each projection.
    """
    input_cols = [f"`{column}`" for column in rows.columns]
    rows = rows.withColumn(name, F.lit(0))
    for power in reversed(range(longest.bit_length())):
        probe_index = f"{name} + {2**power}"
        should_advance = f"try_element_at({sorted_array}, {probe_index}) <= {value}"
        rows = rows.selectExpr(
            *input_cols, f"if({should_advance}, {probe_index}, {name}) as {name}"
        )
    return rows


def with_dense_rank(
    rows: DataFrame,
    value: str,
    unique: str,
    name: str = "rank",
    within: Sequence[str] = (),
    longest: int | None = None,
) -> DataFrame:
    """Add the dense rank by descending ``value``, globally or ``within`` groups.

    ``unique`` orders rows of equal value, so that a large tie can span several slices. Hot key detection
    is skipped if ``longest``, the maximum group size, is below the hot key threshold.
    """
    whole = (
        longest is not None
        and longest < HOT_KEY_CUTS * task_rows(rows.sparkSession) / SLICES_PER_TASK
    )
    return Timeline(rows, within, [value, unique], whole=whole).dense_rank(name).rows


def as_of_join(
    events: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    at: ColumnOrName,
    series_at: str,
    unique: str,
) -> DataFrame:
    """Left join each event to the latest ``series`` row with the same key at or before ``at``.

    Both inputs are unioned into one timeline, so this costs a sort rather than a per-key cross join.
    ``series`` must have one row per key and timestamp, and ``unique`` breaks ties between simultaneous events.
    """
    payload = F.struct(*(name for name in series.columns if name not in keys))
    combined = union_by_name(
        events.withColumns({"_at": to_column(at), "_is_event": F.lit(True)}),
        series.select(*keys, F.col(series_at).alias("_at"), payload.alias("_entry")),
    )
    timeline = Timeline(combined, keys, ["_at", "_is_event", unique]).running(
        _entry=last_seen("_entry")
    )
    return timeline.rows.filter("_is_event").select(*events.columns, "_entry.*")


def as_of_lookup(
    events: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    at: ColumnOrName,
    series_at: str,
    unique: str,
) -> DataFrame:
    """Run an as-of join optimized for a series much smaller than the events, falling back to ``as_of_join``.

    If its row count is small enough, the series is broadcast as one sorted array per key and each event is
    matched by binary search. The events are then neither shuffled nor sorted, so key skew does not matter.
    """
    spark = series.sparkSession
    series_count = series.count()
    # The arrays are read in place only with whole-stage codegen; otherwise they are copied for each event.
    is_narrow = len(events.columns) <= MAX_COMPILED_COLUMNS
    uses_codegen = (
        is_narrow and spark.conf.get("spark.sql.codegen.wholeStage") == "true"
    )
    if series_count > BROADCAST_SERIES_TASKS * task_rows(spark) or not uses_codegen:
        return as_of_join(events, series, keys, at, series_at, unique)

    payload_cols = [name for name in series.columns if name not in keys]
    sorted_entries = F.sort_array(
        F.collect_list(
            F.struct(series_at, *(name for name in payload_cols if name != series_at))
        )
    )
    arrays = series.groupBy(*keys).agg(
        *(sorted_entries[name].alias(f"_all_{name}") for name in payload_cols)
    )
    joined = events.withColumn("_at", to_column(at)).join(
        F.broadcast(arrays), list(keys), "left"
    )
    matched_row = F.struct(
        *(
            F.get(f"_all_{name}", F.col("_found") - 1).alias(name)
            for name in payload_cols
        )
    )
    # Emit the matched row through a generator to block predicate pushdown into the binary search.
    return _with_binary_search(
        joined, "_found", f"_all_{series_at}", "_at", series_count
    ).select(*events.columns, F.inline(F.array(matched_row)))
