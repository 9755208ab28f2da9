"""Replication of a store's readings or anomalies to a relational database for use by dashboards."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fenceline.sources.database import Database
from fenceline.sources.files import Folder
from fenceline.streaming.job import Batch, StreamJob


class DatabaseMirror(StreamJob):
    """Replicates a stream to `table` in `database`. Rows are upserted by id, so retries are idempotent."""

    def __init__(
        self, database: Database, table: str, schema: StructType, folder: Folder
    ) -> None:
        super().__init__(folder)
        self.database = database
        self.table = table
        self.layout = schema

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Select the target table's columns."""
        return stream.select(*self.layout.names)

    def process(self, batch: Batch) -> None:
        """Upsert the batch in a single transaction."""
        self.database.create(self.table, self.layout, unique=[["id"]])
        self.database.replace_by_id(self.table, batch.rows)
