"""Pack documents into training sequences of several allowed lengths using best-fit decreasing.

Pieces are placed longest first, each into the open sequence with the tightest fit, regardless of
that sequence's length. If none has enough space, a new sequence is opened at the length with the
lowest cost per token. Finally, each sequence is downsized to the cheapest length that fits its
contents (Crainic, Perboli, Rei and Tadei, 2011). Only lengths are shuffled, never text.
"""

import bisect
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensepick.operators.partitioning import salted_join
from sensepick.sources.scratch import materialize

# Bit offset of the shard number within a sequence_id.
_SHARD_SHIFT = 32
# Duplicate rows are numbered in batches of this size so that no single task explodes them all.
_COPIES_AT_ONCE = 4096


def compute_sequence_costs(
    lengths: Sequence[int] = (512, 1024, 2048, 4096, 8192),
    overhead: float = 128,
    attention_span: float = 32_768,
) -> dict[int, float]:
    """Return the training cost of each sequence length, in tokens.

    The cost is the token count plus a fixed `overhead` and a quadratic attention term, which
    equals the token count when the length is `attention_span`.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


def pack_documents(
    sizes: DataFrame,
    costs: Mapping[int, float] | None = None,
    shard_pieces: int = 1 << 15,
) -> DataFrame:
    """Assign every token of the documents (doc_id, n_tokens) to exactly one sequence.

    Returns one row per piece: doc_id, n_tokens, copy, start and length (of the piece within the
    document), sequence_id, capacity (the sequence's length) and offset (of the piece within it).
    Only documents that exceed the maximum sequence length are split.

    Duplicate rows are all packed and are distinguished by `copy`. A document with null or
    non-positive n_tokens produces one unassigned row of length 0. Null ids are packed normally,
    length ties are broken by id, and other columns are ignored. Empty input gives an empty result.

    Args:
        costs: Cost of each allowed sequence length. Defaults to `compute_sequence_costs()`.
        shard_pieces: Target number of pieces packed together in a shard. Pieces are assigned to
            shards by a deterministic hash, and only each shard's last few sequences are underfull.
    """
    costs = dict(compute_sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1:
        raise ValueError("costs must name at least one length, and only positive ones")
    max_length = max(costs)
    docs = sizes.selectExpr("doc_id", "greatest(bigint(n_tokens), 0) AS n_tokens")
    counts = materialize(docs.groupBy("doc_id", "n_tokens").count(), "lengths")
    n_pieces = counts.selectExpr(
        f"sum(count * (n_tokens div {max_length} + 1))"
    ).first()[0]
    n_shards = math.ceil((n_pieces or 1) / shard_pieces)

    batches = counts.selectExpr(
        "*", f"explode(sequence(0, count - 1, {_COPIES_AT_ONCE})) AS first"
    )
    copies = batches.repartition("doc_id", "n_tokens", "first").selectExpr(
        "doc_id",
        "n_tokens",
        f"explode(sequence(first, least(first + {_COPIES_AT_ONCE}, count) - 1)) AS copy",
    )
    start_expr = (
        f"explode(sequence(0, greatest(n_tokens - 1, 0), {max_length})) AS start"
    )
    pieces = copies.selectExpr("*", start_expr).selectExpr(
        "*", f"int(least(n_tokens - start, {max_length})) AS length"
    )
    shard = F.pmod(F.xxhash64(*pieces.columns), F.lit(n_shards))
    schema = f"{pieces.schema.toNullable().toDDL()}, sequence_id long, capacity int, offset int"

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_shard(costs, group)

    return (
        pieces.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(pack_group, schema)
    )


def fill_sequences(pieces: DataFrame, tokenized: DataFrame) -> DataFrame:
    """Build token sequences from the `pack_documents` output and the documents (doc_id, tokens).

    Returns sequence_id, capacity, unpadded `tokens`, and the `doc_ids` and `offsets` of the pieces.
    Documents are deduplicated by doc_id and length, keeping the lexicographically smallest tokens.
    """
    key = F.struct("doc_id", "n_tokens").alias("key")
    docs = tokenized.select(
        "doc_id", "tokens", F.size("tokens").cast("long").alias("n_tokens")
    )
    unique_docs = docs.groupBy(key).agg(F.min("tokens").alias("tokens"))
    assigned_pieces = materialize(
        pieces.where("length > 0").withColumn("key", key), "pieces"
    )
    parts = salted_join(assigned_pieces, unique_docs, "key", left_id="copy").selectExpr(
        "sequence_id",
        "capacity",
        "struct(offset, doc_id, slice(tokens, int(start) + 1, length) AS tokens) AS part",
    )
    sorted_parts = F.array_sort(F.collect_list("part")).alias("parts")
    return (
        parts.groupBy("sequence_id", "capacity")
        .agg(sorted_parts)
        .selectExpr(
            "sequence_id",
            "capacity",
            "flatten(parts.tokens) AS tokens",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces in input order; return their sequence ids, offsets and sequence capacities."""
    by_unit_cost = sorted(costs, key=lambda size: (costs[size] / size, -size))
    by_cost = sorted(costs, key=lambda size: (costs[size], size))
    open_bins: list[tuple[int, int]] = []
    seq_ids, offsets, loads = [], [], []
    for length in lengths:
        best_idx = bisect.bisect_left(open_bins, (length, 0))
        if best_idx < len(open_bins):
            free_space, seq_id = open_bins.pop(best_idx)
        else:
            free_space = next(size for size in by_unit_cost if size >= length)
            seq_id = len(loads)
            loads.append(0)
        seq_ids.append(seq_id)
        offsets.append(loads[seq_id])
        loads[seq_id] += length
        if free_space > length:
            bisect.insort(open_bins, (free_space - length, seq_id))
    return (
        seq_ids,
        offsets,
        [next(size for size in by_cost if size >= load) for load in loads],
    )


def _pack_shard(costs: Mapping[int, float], pieces: pa.Table) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("doc_id", "n_tokens", "copy", "start")
    ]
    pieces = pieces.sort_by([("length", "descending"), *tie_breakers])
    lengths = [length for length in pieces["length"].to_pylist() if length]
    seq_ids, offsets, capacities = (
        np.array(values, int) for values in best_fit(lengths, costs)
    )
    placement = {
        "sequence_id": pa.array(pieces["shard"][0].as_py() << _SHARD_SHIFT | seq_ids),
        "capacity": pa.array(capacities[seq_ids], pa.int32()),
        "offset": pa.array(offsets, pa.int32()),
    }
    for name, column in placement.items():
        null_padding = pa.nulls(len(pieces) - len(column), column.type)
        pieces = pieces.append_column(name, pa.concat_arrays([column, null_padding]))
    return pieces.drop_columns("shard")
