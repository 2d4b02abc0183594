"""How many tasks a table needs, so that one task's memory stays the same however long the table grows.

The session's number of shuffle partitions is fixed, so each holds more rows as
tables grow.  Steps that keep a hash table or a sort buffer per task deal their
rows to ``tasks_for`` tasks instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame, fan_out: int = 1) -> int:
    """Tasks for about ``ROWS_PER_TASK`` rows each, when every row of ``rows`` becomes ``fan_out`` rows."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() * fan_out // ROWS_PER_TASK))
