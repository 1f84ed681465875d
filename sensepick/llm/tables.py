"""Training corpus tables, each stored as `<name>.parquet` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from sensepick.operators.partitioning import repartition_small_scan
from sensepick.sources.tables import TableSpec

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    required=("doc_id",),
)
LABELS = TableSpec(
    "labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"}, ("doc_id",)
)
CONVERSATIONS = TableSpec(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
    required=("conv_id",),
)


def read_table(spark: SparkSession, data_dir: str, table: TableSpec) -> DataFrame:
    return table.read(spark, f"{str(data_dir).rstrip('/')}/{table.name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if it has too few row groups to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, DOCUMENTS), "doc_id")
