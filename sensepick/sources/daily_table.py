"""A date-partitioned table with atomic partition overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensepick.sources.commits import CommitFolder


class DailyTable:
    """A Parquet table partitioned by `date_col`."""

    def __init__(
        self, spark: SparkSession, location: str, schema: str, date_col: str
    ) -> None:
        self._folder = CommitFolder(spark, location)
        self._schema = StructType.fromDDL(schema)
        self._date = date_col

    def read(self) -> DataFrame:
        """Read the table as of the latest commit. Date filters benefit from partition pruning."""
        return self._folder.read_parts(
            self._days.values(), self._schema, partitioned=True
        )

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in `df` in a single commit."""
        new_parts = self._folder.write_partitions(
            df.selectExpr(*self._schema.names), self._date
        )
        self._folder.commit(days=self._days | new_parts)

    @property
    def _days(self) -> dict[str, str]:
        return self._folder.state.get("days", {})
