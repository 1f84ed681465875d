"""Small test corpora. All text, names and numbers are synthetic."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket cell chat copies copy count draw key label length message n_tokens place rank "
    "root row score set_id shard size table target vector"
).split()


def table(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )
    extra_columns = {
        name: F.lit(f"extra {name}")
        for name in CONFLICTING_COLUMNS
        if name not in struct_type.names
    }
    return df.coalesce(2).withColumns(extra_columns)


def generate_words(
    n_words: int, seed: int, alphabet: str = "abcdefghiklmnoprstu"
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(n_words)]


def generate_text(vocabulary: Sequence[str], n_words: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))
