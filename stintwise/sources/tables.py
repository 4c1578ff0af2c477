"""Input tables, read with explicit schemas. Each is a file or folder named ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stintwise import schemas
from stintwise.files import Location
from stintwise.functions.racing import KNOWN_CIRCUITS
from stintwise.laps.selections import complete_laps
from stintwise.workspace import literal_table


@dataclass(frozen=True)
class Tables:
    """Accessors for the input tables in a data folder."""

    spark: SparkSession
    folder: str

    def location(self, name: str) -> Location:
        """Return the storage location of the named table."""
        return Location(self.spark, str(self.folder)) / f"{name}.parquet"

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.location(name).path)

    @property
    def event_schedule(self) -> DataFrame:
        """The event schedule, with one row per season and event."""
        return self._read("event_schedule", schemas.EVENT_SCHEDULE)

    @property
    def track_types(self) -> DataFrame:
        """The circuit lookup table from the data folder, falling back to the built-in lookup."""
        if self.location("track_types").exists():
            return self._read("track_types", schemas.TRACK_TYPES)
        return literal_table(self.spark, KNOWN_CIRCUITS.items(), schemas.TRACK_TYPES)

    @property
    def landed_laps(self) -> DataFrame:
        """The unfiltered timing feed, one row per delivered record."""
        return self._read("landed_laps", schemas.LANDED_LAPS)

    @property
    def race_laps(self) -> DataFrame:
        """The raw export of race laps."""
        return self._read("race_laps", schemas.RAW_LAPS)

    @property
    def quali_laps(self) -> DataFrame:
        """The raw export of qualifying laps."""
        return self._read("quali_laps", schemas.RAW_LAPS)

    @property
    def raw_laps(self) -> DataFrame:
        """The union of the raw race and qualifying exports."""
        return self.race_laps.unionByName(self.quali_laps)

    @property
    def lap_facts(self) -> DataFrame:
        """The cleaned lap fact table used by the reports."""
        return self._read("lap_facts", schemas.LAP_FACTS)

    @property
    def complete_laps(self) -> DataFrame:
        """The lap facts that have all fields required to compute metrics."""
        return complete_laps(self.lap_facts)

    @property
    def export_lines(self) -> DataFrame:
        """Raw CSV exports as numbered lines of text."""
        return self._read("export_lines", schemas.EXPORT_LINES)
