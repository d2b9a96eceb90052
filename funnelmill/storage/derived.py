"""Incremental refresh of a derived table from its upstream table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from funnelmill.operators.hot_keys import salted_join
from funnelmill.storage.scratch import pinned_briefly
from funnelmill.storage.tables import Batch, Table

_FEED = "upstream"


class Backlog:
    """Writes to `upstream` that have not yet been applied to `derived`.

    The derived table records the last processed upstream version in the same commit as its rows.
    A failure between the two tables' writes therefore loses no data: the changes remain pending.
    """

    def __init__(self, upstream: Table, derived: Table):
        self._upstream = upstream
        self.since = derived.progress(_FEED)
        self.batch = Batch(_FEED, upstream.version())

    def __bool__(self) -> bool:
        return self.batch.number > self.since

    def rows(self) -> DataFrame:
        """Return the rows written upstream since the last processed version."""
        return self._upstream.written_since(self.since)


def recompute_keys(
    log: Table, derived: Table, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Recompute each key of `derived` that has new rows in `log`, using the key's full history."""
    backlog = Backlog(log, derived)
    if not backlog:
        return
    if not derived.exists():
        derived.replace(transform(log.read()), backlog.batch)
        return
    (key,) = derived.key
    changed_keys = backlog.rows().select(key).distinct()
    with pinned_briefly(
        salted_join(log.read(near=changed_keys), changed_keys, key)
    ) as history:
        derived.upsert(transform(history), backlog.batch, retire=changed_keys)
