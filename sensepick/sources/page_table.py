"""A persisted table with one row per page, updated incrementally from batches of edits."""

from pyspark.sql import DataFrame, SparkSession

from sensepick.operators.edits import deciding
from sensepick.sources.batch_table import BatchTable
from sensepick.sources.commits import CommitFolder


class PageTable:
    """A merge-on-read table that combines a dump snapshot with the latest change per page.

    The snapshot is written once. Each batch appends only its own changes, so its cost is
    independent of the corpus size.

    Attributes:
        changes: The change log that batches are written to, with `doc_id`, `edited_at`,
            `edit_id`, `is_deleted` and the content columns.
    """

    def __init__(
        self, spark: SparkSession, location: str, content: dict[str, str]
    ) -> None:
        self._content = list(content)
        self._dump = CommitFolder(spark, f"{location}/dump")
        content_ddl = ", ".join(f"{name} {dtype}" for name, dtype in content.items())
        schema = f"doc_id bigint, edited_at timestamp, edit_id bigint, is_deleted boolean, {content_ddl}"
        self.changes = BatchTable(spark, f"{location}/changes", schema, merge=deciding)

    def start_from(self, pages: DataFrame) -> None:
        """Write the initial dump snapshot, unless a previous run already committed it."""
        if not self._dump.state:
            self._dump.publish("pages", pages.select("doc_id", *self._content))

    def read(self) -> DataFrame:
        """Return the current pages: `doc_id`, content and latest `edit_id` (null if unedited)."""
        self._dump.require_finished()
        changes = self.changes.read()
        unedited = self._dump.read_table("pages").join(
            changes.select("doc_id"), "doc_id", "anti"
        )
        edited = changes.where("NOT is_deleted").selectExpr(
            "doc_id", *self._content, "edit_id"
        )
        return edited.unionByName(unedited, allowMissingColumns=True)
