"""Size estimation for derived tables, so only small ones are broadcast or sorted in one task."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from foldcast.functions.schema import named
from foldcast.storage.scratch import materialize_with_metrics

BROADCAST_SETTING = "spark.foldcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20

# Maximum size of a single-task sort, as a fraction of the broadcast threshold.
_SINGLE_TASK_FRACTION = 1 / 4

_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)
_BYTES_PER_FIELD = 16


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df``."""
    row_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += F.coalesce(
                F.octet_length(named(field.name).cast("string")), F.lit(0)
            )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


@dataclass(frozen=True)
class SizedTable:
    """A ``table`` that is cheap to re-read and takes at most ``size`` bytes in memory."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, table: DataFrame | Self) -> Self:
        """Materialize a table and estimate its size in one pass, unless it is already sized."""
        if isinstance(table, SizedTable):
            return table
        return cls(*materialize_with_metrics(table, size_in_bytes(table)))

    @property
    def can_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast to every executor."""
        return self.size <= self._limit()

    @property
    def fits_one_task(self) -> bool:
        """Whether the table is small enough that a single-task sort beats a distributed sort."""
        return self.size <= self._limit() * _SINGLE_TASK_FRACTION

    def _limit(self) -> int:
        conf = self.table.sparkSession.conf
        return int(conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))
