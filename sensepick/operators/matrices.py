"""Distributed training and inference for models with one parameter row per sparse feature.

Documents are partitioned once into cached blocks of bounded size, and features into shards. Each
iteration takes two shuffles: blocks send statistics for their features to the shards, and shards
update the parameters and return only those each block needs. Statistics are pre-aggregated per
block, so frequent features do not become hot keys. No process has to hold the full model, so its
size is not limited by one process's memory. Each iteration materializes the model, then deletes its
shuffle files and the previous model, so disk usage does not grow with the number of iterations.

A *matrix* is a DataFrame with `doc_id` and the non-empty arrays `features` and `weights`.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensepick.functions.kernels import SparseRows, to_lists
from sensepick.functions.learners import (
    Learner,
    EvidenceWithState,
    build_message,
    decode_replies,
    decompress_matrix,
    compress_matrix,
)
from sensepick.sources.scratch import (
    cached,
    populate_cache,
    iterate_materialized,
    materialize,
    transient_shuffles,
)

# Block size limit, in entries times parameters per feature. Bounds the model slice a block needs.
BLOCK_CELLS = 3 << 26
# Maximum number of values a shard may need for an update. A document's statistics can fan out to
# every shard, so use only as many shards as this limit and the core count require.
SHARD_CELLS = 1 << 27
# Minimum number of entries that justifies a separate task.
_MIN_BLOCK_ENTRIES = 40_000
# Arrays are serialized to binary, so the JVM copies them in bulk instead of element by element.
_MESSAGES_SCHEMA = "block int, shard int, content binary"
# `content` holds a shard's features and parameters; `wanted`, each block's feature mask and state.
_SHARDS_SCHEMA = "shard int, content binary, wanted binary"

# Maps a block's rows, their feature parameters and the model summary to one value per row.
BlockFunction = Callable[[SparseRows, np.ndarray, np.ndarray], pa.Array]


class Model(NamedTuple):
    """A learner with a table of each `feature` and its `parameters`."""

    learner: Learner
    table: DataFrame

    def summary(self) -> np.ndarray:
        """Aggregate the learner's summary over all features."""
        learner = self.learner
        initial = learner.summarize(np.zeros((0, learner.width)))

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            arrays = (batch["parameters"].flatten().to_numpy() for batch in batches)
            cells = sum(
                (learner.summarize(x.reshape(-1, learner.width)) for x in arrays),
                initial,
            )
            yield pa.record_batch(
                {"cell": np.arange(cells.size), "value": cells.ravel()}
            )

        partials = self.table.select("parameters").mapInArrow(
            summarize, "cell long, value double"
        )
        cells, values = partials.groupBy("cell").sum("value").toArrow().columns
        return initial + np.bincount(cells, values, initial.size).reshape(initial.shape)

    def apply(
        self, matrix: DataFrame, column_ddl: str, block_fn: BlockFunction
    ) -> DataFrame:
        """Replace `features` and `weights` with a computed column, declared as "name type".

        For the training matrix, use `Progress.per_document` to avoid shuffling it again.
        """
        width = self.learner.width
        summary = self.summary()
        passthrough_schema = matrix.drop("features", "weights").schema.toNullable()
        schema = StructType([*passthrough_schema, *StructType.fromDDL(column_ddl)])
        df, n_blocks = _assign_blocks(matrix, width)
        block_features = df.selectExpr(
            "block", "explode(features) AS feature"
        ).distinct()
        # Each feature appears at most once per block, which limits join skew.
        params_df = block_features.join(self.table.hint("merge"), "feature")

        def compute_block(rows: pa.Table, param_table: pa.Table) -> pa.Table:
            parameters = param_table["parameters"].combine_chunks().flatten().to_numpy()
            block = SparseRows.of_lists(
                rows["features"], rows["weights"], param_table["feature"]
            )
            result = block_fn(block, parameters.reshape(-1, width), summary)
            columns = [*rows.select(passthrough_schema.names).columns, result]
            return pa.table(columns, schema.names).cast(to_arrow_schema(schema))

        params_df = params_df.select(
            F.col("block").alias("wanted_by"), "feature", "parameters"
        )
        grouped = _partition_by_id(df, n_blocks, "block").groupBy("block")
        grouped = grouped.cogroup(
            _partition_by_id(params_df, n_blocks, "wanted_by").groupBy("wanted_by")
        )
        return grouped.applyInArrow(compute_block, schema)


class Progress(NamedTuple):
    """Training state: the cached document blocks and the materialized model shards."""

    learner: Learner
    blocks: DataFrame
    n_blocks: int
    n_shards: int
    shards: DataFrame | None = None

    def advance(self, iterations: int) -> "Progress":
        """Run more training iterations and return the new state, leaving this one unchanged."""

        def run_step(shards: DataFrame | None) -> DataFrame:
            messages = _compute_block_messages(
                self.blocks, self.n_blocks, shards, self.learner
            )
            return _update_shards(
                messages, self.n_shards, self.learner, is_first=shards is None
            )

        # The first step only initializes the shards with their features.
        n_steps = iterations + (self.shards is None)
        if n_steps < 1:
            return self
        shards = iterate_materialized(
            run_step(self.shards), run_step, n_steps - 1, "shards"
        )
        return self._replace(shards=shards)

    def model(self) -> Model:
        return Model(self.learner, _build_parameter_table(self.shards, self.learner))

    def per_document(self, column_ddl: str, block_fn: BlockFunction) -> DataFrame:
        """Materialize each training `doc_id` with a computed column, declared as "name type".

        The column is computed from the shards' replies, without shuffling the cached blocks.
        """
        schema = StructType.fromDDL(f"doc_id bigint, {column_ddl}")

        def compute_block(packed: pa.Table, replies: pa.Table) -> pa.Table:
            doc_ids, rows, _, _ = cloudpickle.loads(packed["content"][0].as_buffer())
            result = block_fn(rows, *decode_replies(replies))
            return pa.table([doc_ids, result], schema.names).cast(
                to_arrow_schema(schema)
            )

        cogrouped = _cogroup_with_replies(
            self.blocks, self.n_blocks, self.shards, self.learner
        )
        with transient_shuffles(self.blocks.sparkSession):
            return materialize(
                cogrouped.applyInArrow(compute_block, schema), "documents"
            )


def vectors_to_matrix(df: DataFrame) -> DataFrame:
    """Convert rows with a non-empty `vector` to a matrix, preserving the existing columns."""
    return df.where("vector.norm2 > 0").select("*", "vector.features", "vector.weights")


@contextmanager
def fitting(matrix: DataFrame, n_features: int, learner: Learner) -> Iterator[Progress]:
    """Yield the initial training state. `n_features` sizes the shards and may be an estimate."""
    df, n_blocks = _assign_blocks(
        matrix.select("doc_id", "features", "weights"), learner.width
    )
    n_shards = math.ceil(n_features * learner.update_width / SHARD_CELLS)
    n_shards = max(
        n_shards, min(n_blocks, matrix.sparkSession.sparkContext.defaultParallelism)
    )
    with cached(_pack_blocks(df, n_blocks, n_shards)) as blocks:
        # Spark only recognizes the partitioning and skips the shuffle once the cache is populated.
        populate_cache(blocks)
        yield Progress(learner, blocks, n_blocks, n_shards)


def _assign_blocks(matrix: DataFrame, width: int) -> tuple[DataFrame, int]:
    """Return the matrix with a `block` column, and the block count, which scales with the input."""
    with transient_shuffles(matrix.sparkSession):
        n_entries = matrix.selectExpr("sum(size(features))").first()[0] or 0
    n_cores = matrix.sparkSession.sparkContext.defaultParallelism
    n_blocks = min(n_cores, n_entries // _MIN_BLOCK_ENTRIES + 1)
    n_blocks = max(n_blocks, math.ceil(n_entries * width / BLOCK_CELLS))
    return (
        matrix.selectExpr("*", f"int(pmod(xxhash64(doc_id), {n_blocks})) AS block"),
        n_blocks,
    )


def _partition_by_id(df: DataFrame, count: int, number: str) -> DataFrame:
    """Give each block or shard its own partition. Hashing so few keys would cause skew."""
    return df.repartitionById(count, F.col(number))


def _pack_blocks(df: DataFrame, n_blocks: int, n_shards: int) -> DataFrame:
    """Serialize each block to one row: documents, features sorted by shard, and shard slices."""

    def serialize_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id")
        features = np.unique(rows["features"].combine_chunks().flatten())
        features = features[np.argsort(features % n_shards, kind="stable")]
        bounds = np.searchsorted(features % n_shards, np.arange(n_shards + 1))
        shard_slices = list(itertools.starmap(slice, itertools.pairwise(bounds)))
        block = SparseRows.of_lists(rows["features"], rows["weights"], features)
        content = cloudpickle.dumps(
            (rows["doc_id"].to_numpy(), block, features, shard_slices)
        )
        return pa.table({"block": rows["block"][:1], "content": [content]})

    grouped = _partition_by_id(df, n_blocks, "block").groupBy("block")
    packed = grouped.applyInArrow(serialize_block, "block int, content binary")
    return _partition_by_id(packed, n_blocks, "block").sortWithinPartitions("block")


def _compute_block_messages(
    blocks: DataFrame, n_blocks: int, shards: DataFrame | None, learner: Learner
) -> DataFrame:
    """Build one message per block and shard, with their shared features and the block's stats."""

    def emit_messages(packed: pa.Table, replies: pa.Table | None) -> pa.Table:
        _, rows, features, shard_slices = cloudpickle.loads(
            packed["content"][0].as_buffer()
        )
        stats = itertools.repeat(None)
        if replies is not None:
            parameters, summary, *state = decode_replies(replies)
            stats = learner.observe(rows, parameters, summary, shard_slices, *state)
        block = packed["block"][0].as_py()
        payloads = zip((features[x] for x in shard_slices), stats)
        return pa.Table.from_batches(
            build_message(block, *item) for item in enumerate(payloads)
        )

    def emit_initial_messages(packed: pa.Table) -> pa.Table:
        return emit_messages(packed, None)

    if shards is None:
        return blocks.groupBy("block").applyInArrow(
            emit_initial_messages, _MESSAGES_SCHEMA
        )
    return _cogroup_with_replies(blocks, n_blocks, shards, learner).applyInArrow(
        emit_messages, _MESSAGES_SCHEMA
    )


def _cogroup_with_replies(
    blocks: DataFrame, n_blocks: int, shards: DataFrame, learner: Learner
) -> PandasCogroupedOps:
    """Cogroup each block with the shards' replies: requested parameters, summary and state."""

    def emit_replies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, content, requests in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            features, parameters = cloudpickle.loads(content.as_buffer())
            parameters = decompress_matrix(parameters)
            summary = learner.summarize(parameters)
            for block, (mask, state) in cloudpickle.loads(requests.as_buffer()).items():
                indices = np.flatnonzero(np.unpackbits(mask))
                block_params = parameters[indices[np.argsort(features[indices])]]
                yield build_message(
                    block,
                    shard.as_py(),
                    (compress_matrix(block_params), summary, state),
                )

    replies = _partition_by_id(
        shards.mapInArrow(emit_replies, _MESSAGES_SCHEMA), n_blocks, "block"
    )
    return blocks.groupBy("block").cogroup(replies.groupBy("block"))


def _update_shards(
    messages: DataFrame, n_shards: int, learner: Learner, is_first: bool
) -> DataFrame:
    """Return one row per shard of the updated model. Each shard streams its incoming messages."""

    def update_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard, features, requests = (
            first_batch["shard"][0].as_py(),
            pd.Index([], np.int64),
            {},
        )

        def iter_stats() -> Iterator[tuple[np.ndarray, object]]:
            """Yield each block's feature indices within this shard, along with its statistics."""
            nonlocal features
            for batch in itertools.chain([first_batch], batches):
                for block, content in zip(batch["block"], batch["content"]):
                    block_features, stats = cloudpickle.loads(content.as_buffer())
                    if len(
                        new_features := block_features[
                            features.get_indexer(block_features) < 0
                        ]
                    ):
                        features = pd.Index(np.append(features, new_features))
                    indices = features.get_indexer(block_features)
                    stats, *state = (
                        stats if isinstance(stats, EvidenceWithState) else [stats]
                    )
                    requests[block.as_py()] = (
                        np.packbits(np.bincount(indices) > 0),
                        state,
                    )
                    yield indices, stats

        if is_first:
            for _ in iter_stats():
                pass
        parameters = (
            learner.start(features.to_numpy())
            if is_first
            else learner.update(iter_stats())
        )
        content = cloudpickle.dumps((features.to_numpy(), compress_matrix(parameters)))
        yield pa.record_batch(
            [first_batch["shard"][:1], [content], [cloudpickle.dumps(requests)]],
            ["shard", "content", "wanted"],
        )

    return _partition_by_id(messages, n_shards, "shard").mapInArrow(
        update_shard, _SHARDS_SCHEMA
    )


def _build_parameter_table(shards: DataFrame, learner: Learner) -> DataFrame:
    def deserialize_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for content in itertools.chain.from_iterable(
            batch["content"] for batch in batches
        ):
            features, parameters = cloudpickle.loads(content.as_buffer())
            parameters = to_lists(decompress_matrix(parameters))
            yield pa.record_batch({"feature": features, "parameters": parameters})

    element_type = (
        "float" if learner.start(np.zeros(0, int)).dtype == np.float32 else "double"
    )
    return shards.select("content").mapInArrow(
        deserialize_shards, f"feature bigint, parameters array<{element_type}>"
    )
