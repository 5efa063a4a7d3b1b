"""Write to the warehouse with a given principal's permissions rather than the owner's."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.model import FACT_SALES, STAGED_SALES, get_layer
from tillhouse.operators.grants import get_writers
from tillhouse.warehouse import build
from tillhouse.warehouse.catalog import Warehouse
from tillhouse.warehouse.reader import AccessDenied


class Writer:
    """Warehouse writer that checks the stored grants for ``JOB_USER`` and ``WRITER`` on each target's layer.

    An unauthorized write raises :class:`AccessDenied` before modifying any data.
    """

    def __init__(self, warehouse: Warehouse, principal: str):
        self._warehouse = warehouse
        self.principal = principal

    def load_delivery(self, lines_df: DataFrame, *, strict: bool = False) -> None:
        """Overwrite the staging table with the delivery files that pass validation."""
        self._require(STAGED_SALES)
        build.load_delivery(self._warehouse, lines_df, strict=strict)

    def load_detected(
        self,
        lines_df: DataFrame,
        partition_by: str,
        cluster_by: Sequence[str],
        table: str = STAGED_SALES,
    ) -> None:
        """Overwrite a table with a delivery, auto-detecting its schema."""
        self._require(table)
        build.load_detected(self._warehouse, lines_df, partition_by, cluster_by, table)

    def build_fact(self) -> None:
        """Rebuild the fact table from staging, applying the principal's grants and row policies on read."""
        self._require(FACT_SALES)
        build.build_fact(
            self._warehouse,
            staged=self._warehouse.reader(self.principal).table(STAGED_SALES),
        )

    def _require(self, table: str) -> None:
        grants_df = self._warehouse.grants().filter(
            F.col("principal") == self.principal
        )
        if get_writers(grants_df, get_layer(table)).isEmpty():
            raise AccessDenied(f"{self.principal} may not write {table}")
