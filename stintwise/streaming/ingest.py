"""Streaming ingestion of the timing feed into a typed lap table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.laps.fields import duration_columns, typed_columns, unreadable_field
from stintwise.schemas import INT, LANDED_LAPS, LAP_DETAILS, STRING, schema
from stintwise.streaming.live import RECORD_COLUMNS, LiveTable, deduplicate_records

TYPED_LAPS = schema(
    *schema(*RECORD_COLUMNS, driver=STRING, lap_number=INT), *LAP_DETAILS
)
QUARANTINE = schema(*LANDED_LAPS, unreadable_field=STRING)


class LapIngest(LiveTable):
    """Deduplicated, typed lap records. Records with an unparseable number or boolean are quarantined unchanged."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.laps = self._table("laps", TYPED_LAPS)
        self.quarantine = self._table("quarantine", QUARANTINE)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return deduplicate_records(feed).withColumn(
            "unreadable_field", unreadable_field()
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        valid_records = batch.filter(F.isnull("unreadable_field")).withColumns(
            typed_columns() | duration_columns()
        )
        self.quarantine.merge(batch_id, batch.filter(F.isnotnull("unreadable_field")))
        self.laps.merge(batch_id, valid_records)

    def read(self) -> DataFrame:
        return self.laps.read()
