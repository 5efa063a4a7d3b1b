"""Per-principal table extracts for consumers who must not have direct access to the warehouse."""

from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.folders import Folder, Journal, folder_name
from tillhouse.sources.inputs import empty_frame
from tillhouse.warehouse.reader import AccessDenied, Reader


class ExtractStore:
    """Stores one Parquet folder per principal, at a path that is stable across releases::

        <location>/current/for-<principal>   the only folder to share with that principal
        <location>/withdrawn/...             archived releases, for the owner only

    Each release archives all existing extracts before publishing the new ones. No stale rows
    remain readable, even for principals that are now denied or omitted.
    """

    def __init__(self, spark: SparkSession, location: str, schema: StructType):
        self._spark, self._schema = spark, schema
        self._root = Folder(spark, location)
        self._current, self._releases = self._root / "current", Journal(
            self._root / "releases"
        )

    def release(self, readers: Sequence[Reader], table_name: str) -> None:
        """Publish an extract of ``table_name`` for each reader, with its row policies pushed down to the scan.

        Extracts are written to a draft folder first, so a failed write leaves the previous release intact.
        """
        release_number, _ = self._releases.latest()
        draft_folder = (self._root / f"drafts/{uuid4().hex}").create()
        allowed = []
        denied = []
        for reader in readers:
            try:
                visible_df = reader.table(table_name)
            except AccessDenied:
                denied.append(reader.principal)
                continue
            visible_df.select(*self._schema.names).write.parquet(
                (draft_folder / folder_name(reader.principal)).path
            )
            allowed.append(reader.principal)
        if self._current.exists():
            self._current.rename((self._root / "withdrawn").create() / uuid4().hex)
        draft_folder.rename(self._current)
        self._releases.publish(
            release_number + 1, {"allowed": allowed, "refused": denied}
        )

    def folders(self) -> dict[str, str]:
        """Return the extract path for each allowed principal."""
        return {
            principal: (self._current / folder_name(principal)).path
            for principal in self._latest()["allowed"]
        }

    def refused(self) -> list[str]:
        """Return the principals that received no extract because they lacked the required grants."""
        return self._latest()["refused"]

    def retired_folders(self) -> list[str]:
        """Return the paths of archived or failed releases, which the owner may delete."""
        parents = (self._root / "withdrawn", self._root / "drafts")
        return [(parent / name).path for parent in parents for name in parent.names()]

    def read(self) -> DataFrame:
        """Return the union of all current extracts, with a ``principal`` column identifying each row's recipient."""
        dfs = {"": empty_frame(self._spark, self._schema)}
        dfs |= {
            name: self._spark.read.schema(self._schema).parquet(path)
            for name, path in self.folders().items()
        }
        labelled_dfs = [
            df.select(F.lit(name).alias("principal"), "*") for name, df in dfs.items()
        ]
        return reduce(DataFrame.union, labelled_dfs)

    def _latest(self) -> dict:
        return self._releases.latest()[1] or {"allowed": [], "refused": []}
