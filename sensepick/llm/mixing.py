"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target determines the expected number of copies of each of its documents, e.g. 1.4.
Rounding each document independently would let the source's total drift. Instead, pairs of documents
randomly exchange fractional word mass, without bias, until one has an integer copy count. The other
carries the residual up a reduction tree, which preserves the total. Everything runs in the JVM.
"""

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensepick.llm.text import word_count
from sensepick.operators.ordering import number_rows
from sensepick.operators.partitioning import lookup_join
from sensepick.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Nominal word count for empty documents, so they are also sampled at their source's rate.
_EMPTY_DOC_SIZE = 1e-6


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    fan_in: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document (doc_id, text, source) to include in the mix.

    Returns doc_id, source, size (in words), source_size, target and copies. Each source's sampled
    word count differs from its target by at most half the size of its longest document. The result
    is deterministic for the given rows and seed.

    Null or blank text has size 0, and a null source is treated as a regular source. Rows with the
    same doc_id and source, including null ids, are merged into one document by summing their sizes.
    Other columns are ignored, and empty input produces an empty plan.

    Args:
        weights: A mapping from source to weight, where missing sources default to 0, or a sequence
            of weights cycled over the sources in code point order, nulls last.
        share: Word count of the mix as a fraction of the total input word count.
        max_copies: Caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight.
        fan_in: Number of documents or residuals combined per reduction tree node.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or share < 0 or max_copies < 1 or fan_in < 2:
        raise ValueError(
            "needs weights >= 0, share >= 0, max_copies >= 1 and fan_in >= 2"
        )
    # Wrap the source in a struct to make the join key null-safe.
    sizes = docs.select(
        "doc_id", F.struct("source").alias("key"), word_count().alias("size")
    )
    sizes = materialize(
        sizes.groupBy("doc_id", "key").agg(F.sum("size").alias("size")), "sizes"
    )
    sources = sizes.groupBy("key").agg(
        F.expr("sum(size) source_size"), F.expr("count(*) n_docs")
    )
    sources = _with_weights(materialize(sources, "sources"), weights)
    total_words, max_docs = sources.selectExpr(
        "sum(source_size)", "max(n_docs)"
    ).first()
    sources = _with_targets(sources, share * (total_words or 0), max_copies)

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    capacity = F.greatest(F.col("size").cast("double"), F.lit(_EMPTY_DOC_SIZE))
    # Expected word count contributed by the document's fractional copy.
    mass = rate % 1 * capacity
    residuals = lookup_join(sizes, sources, "key", row_id="doc_id").select(
        F.struct(
            "key.source", "source_size", "target", F.floor(rate).alias("sure")
        ).alias("pool"),
        F.pmod(
            F.xxhash64("doc_id", F.lit(seed)), F.ceil(F.col("n_docs") / fan_in)
        ).alias("node"),
        F.struct("doc_id", "size", capacity.alias("room"), mass.alias("mass")).alias(
            "doc"
        ),
    )
    rounded = _reduce_residuals(residuals, max_docs or 0, fan_in, seed)
    return rounded.selectExpr(
        "doc.doc_id",
        "pool.source",
        "doc.size",
        "pool.source_size",
        "pool.target",
        "int(pool.sure + int(2 * doc.mass >= doc.room)) AS copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document row by its planned number of copies, preserving all columns."""
    key = F.struct("doc_id", "source").alias("key")
    copy_counts = materialize(plan.where("copies > 0").select(key, "copies"), "mix")
    keyed_docs = docs.select(key, F.struct("*").alias("row"))
    joined = lookup_join(keyed_docs, copy_counts, "key", row_id="row.text")
    return joined.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source_col = F.col("key.source")
    if isinstance(weights, Mapping):
        weight = F.when(F.lit(False), 0.0)
        for source, value in weights.items():
            weight = weight.when(source_col.eqNullSafe(source), float(value))
        return sources.withColumn("weight", weight.otherwise(0.0))
    numbered = number_rows(sources, [source_col.asc_nulls_last()], "number")
    cycle = F.lit([float(value) for value in weights])
    return numbered.withColumn("weight", cycle[F.col("number") % len(weights)]).drop(
        "number"
    )


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weighted water-filling, redistributing any excess over a cap."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        capped_words, uncapped_weight = sources.select(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = next_level


def _reduce_residuals(
    residuals: DataFrame, max_docs: int, fan_in: int, seed: int
) -> DataFrame:
    """Return (pool, doc) rows where all but one document per pool has zero or full mass."""
    rounded_dfs = []
    while max_docs > fan_in ** len(rounded_dfs):
        sorted_docs = F.array_sort(F.collect_list("doc")).alias("docs")
        nodes = residuals.groupBy("pool", "node").agg(sorted_docs)
        outcome = _pivotal_sample(F.col("docs"), F.lit(f"{seed}/{len(rounded_dfs)}"))
        level = materialize(
            nodes.select("pool", "node", outcome.alias("outcome")), "level"
        )
        rounded_dfs.append(level.selectExpr("pool", "explode(outcome.settled) AS doc"))
        residuals = level.selectExpr(
            "pool", f"node div {fan_in} AS node", "outcome.open AS doc"
        )
    return functools.reduce(DataFrame.union, rounded_dfs, residuals.drop("node"))


def _pivotal_sample(docs: Column, salt: Column) -> Column:
    """Round documents pairwise, returning the residual (`open`) and rounded ones (`settled`)."""

    def transfer_mass(state: Column, recipient: Column, donor: Column) -> Column:
        total_mass = recipient["mass"] + donor["mass"]

        def build_next_state(
            doc: Column, rounded_mass: Column, residual: Column
        ) -> Column:
            rounded_doc = doc.withField("mass", rounded_mass)
            return F.struct(
                residual.withField("mass", total_mass - rounded_mass).alias("open"),
                F.array_append(state["settled"], rounded_doc).alias("settled"),
            )

        rounded_up = build_next_state(recipient, recipient["room"], donor)
        rounded_down = build_next_state(donor, F.lit(0.0), recipient)
        return F.when(total_mass >= recipient["room"], rounded_up).otherwise(
            rounded_down
        )

    def round_pair(acc: Column, doc: Column) -> Column:
        prev = acc["open"]
        gain = F.least(doc["room"] - doc["mass"], prev["mass"])
        loss = F.least(prev["room"] - prev["mass"], doc["mass"])
        draw = F.shiftrightunsigned(F.xxhash64(doc["doc_id"], salt), 11) / float(
            1 << 53
        )
        # Gaining with probability loss / (gain + loss) preserves the expected mass.
        gains = draw * (gain + loss) < loss
        return F.when(gains, transfer_mass(acc, doc, prev)).otherwise(
            transfer_mass(acc, prev, doc)
        )

    initial_state = F.struct(
        docs[0].alias("open"), F.slice(docs, 1, 0).alias("settled")
    )
    return F.aggregate(F.slice(docs, 2, F.size(docs)), initial_state, round_pair)
