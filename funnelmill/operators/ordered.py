"""Skew-resistant ordered window functions.

A regular window sorts each group in a single task, which stalls when a catch-all contact accounts
for a third of an event log. `OrderedGroups` detects such hot groups by sampling. Other groups use a
regular window. A hot group is range-partitioned into slices that are windowed in parallel, and one
summary row per slice then carries over the contribution of the other slices. The sample only
determines the slice boundaries, so results are always exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from funnelmill.operators.dedupe import group_window
from funnelmill.operators.hot_keys import HotKeys
from funnelmill.operators.joins import skew_join
from funnelmill.storage.scratch import pin

_SAMPLES_PER_SLICE = 16

_PLACE = "_place"
_SLICE = "_slice"
_COPY = "_copy"
_CUTS = "_cuts"


@dataclass(frozen=True)
class Scan:
    """A window function, decomposed so that it can be evaluated per slice.

    Attributes:
        within: Evaluates the function over the ordered rows of one slice or a whole group.
        summary: Aggregates a slice to a single value, given the rows' sort key.
        across: Computes the contribution of the other slices from their ordered summaries.
        merge: Combines `within` and `across` into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column] = F.coalesce


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def position() -> Scan:
    """Return a scan for the 1-based row number within the group."""
    return Scan(
        within=lambda w: F.row_number().over(w).cast("long"),
        summary=F.count,
        across=lambda row_count, w: F.sum(row_count).over(_preceding_window(w)),
        merge=lambda row_number, offset: row_number + F.coalesce(offset, F.lit(0)),
    )


def previous_row(*columns: str) -> Scan:
    """Return a scan for a struct of the previous row's `columns`, null for the first row."""
    row = F.struct(*columns)
    return Scan(
        within=lambda w: F.lag(row).over(w),
        summary=lambda sort_key: F.max_by(row, sort_key),
        across=lambda last, w: F.lag(last).over(w),
    )


def next_row(*columns: str) -> Scan:
    """Return a scan for a struct of the next row's `columns`, null for the last row."""
    row = F.struct(*columns)
    return Scan(
        within=lambda w: F.lead(row).over(w),
        summary=lambda sort_key: F.min_by(row, sort_key),
        across=lambda first, w: F.lead(first).over(w),
    )


def latest(column: str) -> Scan:
    """Return a scan that forward-fills `column` with its last non-null value."""
    return Scan(
        within=lambda w: F.last(column, ignorenulls=True).over(_cumulative_window(w)),
        summary=lambda sort_key: F.max_by(
            column, F.when(F.col(column).isNotNull(), sort_key)
        ),
        across=lambda last, w: F.last(last, ignorenulls=True).over(
            _preceding_window(w)
        ),
    )


def running_max(column: str) -> Scan:
    """Return a scan for the maximum value up to and including the current row."""
    return Scan(
        within=lambda w: F.max(column).over(_cumulative_window(w)),
        summary=lambda _: F.max(column),
        across=lambda slice_max, w: F.max(slice_max).over(_preceding_window(w)),
        merge=F.greatest,
    )


class OrderedGroups:
    """Evaluates window functions partitioned by `key`, splitting groups too large for one task.

    The constructor runs one small job on the key column of `df`. Pass the cheapest DataFrame that
    contains all rows to be scanned, typically the raw table, or pass `hot_keys` if already known.
    """

    def __init__(self, df: DataFrame, key: str, hot_keys: HotKeys | None = None):
        self._key = key
        self._hot = hot_keys or HotKeys(df, key)

    def scan(
        self,
        df: DataFrame,
        order: Sequence[str],
        scans: Mapping[str, Scan],
        distinct: bool = False,
    ) -> DataFrame:
        """Add one column to `df` for each entry in `scans`.

        Args:
            df: Rows of the event log. Null is treated as a regular key.
            order: The sort columns within a group, ascending with nulls first. Ties are broken
                arbitrarily.
            scans: The window functions to evaluate, by output column name.
            distinct: Whether to deduplicate rows. If true, only duplicates may tie on `order`.
        """
        if not self._hot.sizes:
            return self._scan_whole(df, order, scans, distinct)
        is_hot = self._hot.is_hot()
        hot_df = df.filter(is_hot).distinct() if distinct else df.filter(is_hot)
        cold_result = self._scan_whole(df.filter(~is_hot), order, scans, distinct)
        return cold_result.unionByName(self._scan_sliced(hot_df, order, scans))

    def _scan_whole(
        self,
        df: DataFrame,
        order: Sequence[str],
        scans: Mapping[str, Scan],
        distinct: bool,
    ) -> DataFrame:
        hashed, window = group_window(df.repartition(self._key), [self._key], order)
        if distinct:
            is_duplicate = F.row_number().over(window) > F.rank().over(window)
            hashed = hashed.withColumn(_COPY, is_duplicate).filter(~F.col(_COPY))
        return hashed.select(
            *df.columns,
            *(scan.within(window).alias(name) for name, scan in scans.items()),
        )

    def _scan_sliced(
        self, df: DataFrame, order: Sequence[str], scans: Mapping[str, Scan]
    ) -> DataFrame:
        # Row IDs let a slice boundary fall between duplicate rows. They are materialized so that
        # the summaries and the windows see the same slices even if tasks are retried.
        with_ids = pin(df.withColumn(_COPY, F.monotonically_increasing_id()))
        sliced = self._with_slice(with_ids.withColumn(_PLACE, F.struct(*order, _COPY)))

        window = Window.partitionBy(self._key).orderBy(_SLICE)
        summaries = sliced.groupBy(self._key, _SLICE).agg(
            *(scan.summary(F.col(_PLACE)).alias(name) for name, scan in scans.items())
        )
        carryover = summaries.select(
            self._key,
            _SLICE,
            *(
                scan.across(F.col(name), window).alias(f"_{name}")
                for name, scan in scans.items()
            ),
        )

        row_window = Window.partitionBy(_SLICE, self._key).orderBy(*order, _COPY)
        local = sliced.withColumns(
            {name: scan.within(row_window) for name, scan in scans.items()}
        )
        # Safe to broadcast: one row per slice, and at most 2 * MAX_PARTS slices.
        joined = skew_join(
            local, F.broadcast(carryover), [self._key, _SLICE], nulls_match=True
        )
        return joined.select(
            *df.columns,
            *(
                scan.merge(F.col(name), F.col(f"_{name}")).alias(name)
                for name, scan in scans.items()
            ),
        )

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice index by binary search over its group's slice boundaries."""
        boundaries = F.broadcast(self._cut_points(df))
        sliced = skew_join(df, boundaries, self._key, "left", nulls_match=True)
        sliced = sliced.withColumn(_SLICE, F.lit(0))
        for bit in reversed(range(self._hot.parts.bit_length())):
            probe = F.col(_SLICE) + 2**bit
            at_or_after = F.get(_CUTS, probe - 1) <= F.col(_PLACE)
            sliced = sliced.withColumn(
                _SLICE, F.when(at_or_after, probe).otherwise(F.col(_SLICE))
            )
        return sliced.drop(_CUTS)

    def _cut_points(self, df: DataFrame) -> DataFrame:
        """Return the sorted slice lower bounds for each hot group, at most `MAX_PARTS` in total."""
        fraction = min(
            1.0, self._hot.parts * _SAMPLES_PER_SLICE / sum(self._hot.sizes.values())
        )
        rank = F.row_number().over(Window.partitionBy(self._key).orderBy(_PLACE))
        return pin(
            df.select(self._key, _PLACE)
            .sample(fraction, seed=0)
            .withColumn("_rank", rank)
            .filter(F.col("_rank") % _SAMPLES_PER_SLICE == 0)
            .orderBy(F.xxhash64(_PLACE))
            .limit(self._hot.parts)
            .groupBy(self._key)
            .agg(F.sort_array(F.collect_list(_PLACE)).alias(_CUTS))
        )
