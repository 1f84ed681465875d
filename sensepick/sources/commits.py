"""Atomic commits for output directories on any file system.

Data is always written to a new subdirectory of `data/`. It becomes visible only once a versioned
JSON file in `commits/` references it, and readers use the highest version. A job that fails midway
therefore leaves the last commit intact, and nothing is ever overwritten or deleted.
"""

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensepick.sources.files import Folder


class CommitFolder:
    """An output directory with a commit log. `state` holds the latest commit, or is empty if none.

    Only one job may write to a location at a time. If another job has committed since this
    object was created, `commit` fails to prevent a lost update.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._commits = Folder(spark, f"{self.location}/commits")
        latest_file = self._commits.last_name("*.json")
        self._number = int(latest_file.removesuffix(".json")) if latest_file else 0
        self.state: dict = (
            json.loads(self._commits.read_text(latest_file)) if latest_file else {}
        )

    def require_unused(self) -> None:
        if self.state:
            raise FileExistsError(f"{self.location} already holds a finished output")

    def require_finished(self) -> None:
        if not self.state:
            raise FileNotFoundError(f"{self.location} holds no finished output")

    def new_part(self, prefix: str) -> str:
        """Generate a unique relative path for a new data directory."""
        return f"data/{prefix}-{uuid.uuid4().hex}"

    def path(self, part: str) -> str:
        return f"{self.location}/{part}"

    def write_table(
        self, df: DataFrame, prefix: str, partition_by: str | None = None
    ) -> dict:
        """Write a Parquet table and return the metadata entry needed to commit it."""
        part = self.new_part(prefix)
        df.write.parquet(self.path(part), partitionBy=partition_by)
        return {"part": part, "schema": df.schema.jsonValue()}

    def write_partitions(self, df: DataFrame, column: str) -> dict[str, str]:
        """Write Parquet partitioned by `column` in one pass and return part paths by value."""
        run_dir = f"data/run={uuid.uuid4()}"
        # Rebalance to write a few evenly sized files per partition and split skewed partitions.
        df.hint("rebalance", column).write.parquet(
            self.path(run_dir), partitionBy=column
        )
        names = Folder(self.spark, self.path(run_dir)).names(f"{column}=*")
        return {name.removeprefix(f"{column}="): f"{run_dir}/{name}" for name in names}

    def read_table(self, name: str) -> DataFrame | None:
        """Read the table committed under `name`, or return None if it does not exist."""
        entry = self.state.get(name)
        return entry and self.read_parts(
            [entry["part"]], StructType.fromJson(entry["schema"])
        )

    def read_parts(
        self, parts: Iterable[str], schema: StructType, partitioned: bool = False
    ) -> DataFrame:
        """Read the parts as a single DataFrame.

        If `partitioned` is set, restore the partition column used by `write_partitions`.
        """
        paths = [self.path(part) for part in parts]
        if not paths:
            return self.spark.range(0).select().to(schema)
        options = {"basePath": self.path("data")} if partitioned else {}
        df = self.spark.read.schema(schema).options(**options).parquet(*paths)
        return df.selectExpr(*schema.names)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write and commit a table, then read it back."""
        self.commit(**{name: self.write_table(df, name)})
        return self.read_table(name)

    def commit(self, **changes: object) -> None:
        """Commit a new version of the state with `changes` applied."""
        state = self.state | changes
        self._commits.create_text(
            f"{self._number + 1:010d}.json", json.dumps(state, indent=1)
        )
        self._number, self.state = self._number + 1, state
