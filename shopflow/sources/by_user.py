"""Events stored in the order of their users.

Parquet keeps the smallest and largest user id of every row group, so a reader who asks for one
user (``user_id = 'U0000017'``) skips all row groups but the few that can hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame

ORDER = ("user_id", "timestamp", "transaction_id")


def write_by_user(events: DataFrame, path: str) -> None:
    """Write the events to ``path`` by user, time and id.  They are cut into even pieces along this
    order, so a user with very many events fills several files instead of one task."""
    events.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).write.mode("overwrite").parquet(path)
