"""Control expression evaluation and task sizing in the scan stage, before any shuffle."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import session_setting

SMALL_TASK_BYTES_KEY = "spark.tillhouse.scan.smallTaskBytes"
_DEFAULT_SMALL_TASK_BYTES = 16 * 2**20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_SMALL_OPEN_COST = "64k"


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent Catalyst from inlining or re-evaluating them downstream.

    The columns are produced by a single-row generator, which acts as an optimization barrier.
    """
    struct_column = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(
        *[name for name in df.columns if name not in columns],
        F.inline(F.array(struct_column))
    )


def size_scan_tasks_by_bytes(spark: SparkSession) -> AbstractContextManager:
    """Size scan tasks by bytes within this context by lowering the file open cost, unless the user has set it.

    Spark counts each file as at least 4 MB when it plans tasks. If one day's data is huge and the others
    are small, the huge day ends up in a single task, which becomes a straggler if no shuffle follows.
    """
    return session_setting(
        spark, _OPEN_COST_KEY, spark.conf.get(_OPEN_COST_KEY, _SMALL_OPEN_COST)
    )


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`size_scan_tasks_by_bytes` and cap the size of scan tasks that sort or group all rows in memory.

    Rows are 10 to 20 times larger in memory than in Parquet, so a task of the default 128 MB would need
    gigabytes. These tasks read at most ``spark.tillhouse.scan.smallTaskBytes``, rounded to whole row groups.
    """
    with size_scan_tasks_by_bytes(spark), _cap_partition_bytes(
        spark, _MAX_PARTITION_BYTES_KEY
    ):
        yield


@contextmanager
def small_rebalanced_tasks(spark: SparkSession) -> Iterator[None]:
    """Extend :func:`small_tasks` to tasks that buffer their rows in memory after a rebalance.

    Spark also sizes those tasks by compressed bytes, which may be a tenth of the in-memory size. It never
    splits one scan task's shuffle output for a single key, so the scan tasks are kept small as well.
    """
    with small_tasks(spark), _cap_partition_bytes(spark, _ADVISORY_PARTITION_BYTES_KEY):
        yield


def _cap_partition_bytes(
    spark: SparkSession, config_key: str
) -> AbstractContextManager:
    current_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(config_key)
        )
    )
    max_bytes = int(
        spark.conf.get(SMALL_TASK_BYTES_KEY, str(_DEFAULT_SMALL_TASK_BYTES))
    )
    return session_setting(spark, config_key, min(current_bytes, max_bytes))
