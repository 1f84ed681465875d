"""Input table schemas and the readers that enforce them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Stop words are inlined in a column expression, so the list size must be bounded.
MAX_STOP_WORDS = 100_000


class SchemaError(ValueError):
    """Raised when an input's columns, types or values do not match its table specification."""


@dataclass(frozen=True)
class TableSpec:
    """Specification of a Parquet input: column names, data types and non-nullable columns."""

    name: str
    columns: dict[str, str]
    required: tuple[str, ...]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the table with the declared schema, skipping schema inference and validation."""
        return spark.read.schema(self.schema).parquet(location)

    def read_checked(self, spark: SparkSession, location: str) -> DataFrame:
        """Read and validate the table, raising `SchemaError` if it does not match the spec."""
        return self.check(spark.read.parquet(location))

    def read_stream(
        self, spark: SparkSession, location: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a folder as a streaming file source."""
        reader = spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(location)

    def check(self, df: DataFrame) -> DataFrame:
        """Validate `df` and select the declared columns. Raises `SchemaError` on violations."""
        actual_types = dict(df.dtypes)
        errors = [
            f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
            for name, expected_type in self.columns.items()
            if actual_types.get(name) != expected_type
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        # For valid files, Parquet null count statistics let this check skip reading the rows.
        if not df.where(
            " OR ".join(f"{name} IS NULL" for name in self.required)
        ).isEmpty():
            raise SchemaError(f"{self.name}: null in one of {', '.join(self.required)}")
        return df.selectExpr(*self.columns)


ARTICLES = TableSpec(
    "articles",
    {
        "doc_id": "bigint",
        "source_file": "string",
        "file_pos": "bigint",
        "text": "string",
    },
    required=("doc_id", "source_file", "file_pos"),
)
ARTICLE_EDITS = TableSpec(
    "article_edits",
    {
        "edit_id": "bigint",
        "doc_id": "bigint",
        "edit_kind": "string",
        "text": "string",
        "edited_at": "timestamp",
        "received_at": "timestamp",
    },
    required=("edit_id", "doc_id", "edit_kind", "edited_at", "received_at"),
)
SEARCH_REQUESTS = TableSpec(
    "search_requests",
    {"query_id": "bigint", "keyword": "string", "category": "string"},
    required=("query_id",),
)
SEARCH_LOG = TableSpec(
    "search_log",
    {
        "log_id": "bigint",
        "visitor_id": "bigint",
        "user_input": "string",
        "submitted_at": "timestamp",
        "received_at": "timestamp",
    },
    required=("log_id", "submitted_at", "received_at"),
)
TOPIC_LABELS = TableSpec(
    "topic_labels", {"doc_id": "bigint", "topic": "int"}, required=("doc_id",)
)
RELEVANCE_VOTES = TableSpec(
    "relevance_votes",
    {
        "vote_id": "bigint",
        "query_id": "bigint",
        "doc_id": "bigint",
        "relevant": "boolean",
    },
    required=("vote_id", "query_id", "doc_id"),
)
STOP_WORDS = TableSpec("stop_words", {"word": "string"}, required=("word",))
DOCUMENTS = TableSpec(
    "documents", {"doc_id": "bigint", "text": "string"}, required=("doc_id",)
)
EMBEDDINGS = TableSpec(
    "embeddings",
    {"vec_id": "bigint", "embedding": "array<float>"},
    required=("vec_id",),
)


def read_stop_words(spark: SparkSession, location: str) -> list[str]:
    """Collect a stop word table into a list, rejecting nulls and oversized tables."""
    rows = STOP_WORDS.read(spark, location).take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise SchemaError(f"{STOP_WORDS.name}: more than {MAX_STOP_WORDS} words")
    if any(row.word is None for row in rows):
        raise SchemaError(f"{STOP_WORDS.name}: word is missing or null")
    return [row.word for row in rows]
