"""Input split sizing, to limit how much data each task reads."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# A billing line takes about 25 bytes in Parquet, but its aggregation group takes about 600 bytes of task memory.
SPLIT_BYTES = 32 * 2**20

_lock, _holders = Lock(), Counter()


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that partial aggregates fit in task memory for any source size.

    An explicitly configured split size is left unchanged. The override is reference-counted and thread-safe.
    """
    with _lock:
        if (
            is_overridden := _holders[spark] > 0
            or spark.conf.get(SPLIT_SETTING, None) is None
        ):
            spark.conf.set(SPLIT_SETTING, SPLIT_BYTES)
            _holders[spark] += 1
    try:
        yield
    finally:
        with _lock:
            if is_overridden:
                _holders[spark] -= 1
                if not _holders[spark]:
                    del _holders[spark]
                    spark.conf.unset(SPLIT_SETTING)
