"""Tests for sequence packing: best-fit placement and a lossless token round trip."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensepick.llm import packing
from sensepick.llm.text import word_count, extract_words
from tests.llm.corpora import TEXT_SCHEMA, generate_words, generate_text, table
from tests.support import collect_sorted_rows

COSTS = {8: 12.0, 16: 18.0, 32: 40.0}


def test_best_fit_opens_cheapest_bin_per_token_and_downsizes():
    # 20 needs the largest bin. 13 and the second 12 open the cheapest per token; 3 fills 13's bin.
    assert packing.best_fit([20, 13, 12, 12, 5, 3], COSTS) == (
        [0, 1, 0, 2, 3, 1],
        [0, 0, 20, 0, 0, 13],
        [32, 16, 16, 8],
    )


def test_packing_round_trip_preserves_all_tokens(spark, monkeypatch):
    monkeypatch.setattr(packing, "_COPIES_AT_ONCE", 7)
    vocabulary = generate_words(500, 0)
    rng = random.Random(0)
    rows = [
        (n, generate_text(vocabulary, int(rng.expovariate(0.1)), n)) for n in range(400)
    ]
    rows += [
        (400, generate_text(vocabulary, 5000, 0)),
        (401, None),
        (None, "no id"),
        (0, "x " * 64),
    ]
    rows += [(402, "the same row")] * 200
    docs = table(spark, TEXT_SCHEMA, rows).withColumn("n_tokens", word_count())
    packed_df = packing.pack_documents(docs, COSTS, shard_pieces=300)
    sequences = packing.fill_sequences(
        packed_df, docs.withColumn("tokens", extract_words())
    ).collect()
    sequences_by_id = {sequence.sequence_id: sequence for sequence in sequences}

    reconstructed = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        doc_tokens = reconstructed[piece.doc_id, piece.n_tokens, piece.copy]
        assert (piece.sequence_id is None) == (piece.n_tokens == 0)
        assert piece.length == piece.n_tokens or piece.n_tokens > max(COSTS)
        if piece.length:
            sequence = sequences_by_id[piece.sequence_id]
            assert (piece.doc_id, piece.offset) in zip(
                sequence.doc_ids, sequence.offsets
            )
            doc_tokens += sequence.tokens[piece.offset : piece.offset + piece.length]
    expected = Counter((doc_id, *(text or "").split()) for doc_id, text in rows)
    assert (
        Counter((key[0], *tokens) for key, tokens in reconstructed.items()) == expected
    )

    lengths = [len(sequence.tokens) for sequence in sequences]
    capacities = [sequence.capacity for sequence in sequences]
    assert capacities == [
        min(size for size in COSTS if size >= length) for length in lengths
    ]
    assert (
        sum(lengths) == sum(map(len, reconstructed.values())) > 0.98 * sum(capacities)
    )
    assert collect_sorted_rows(
        packing.pack_documents(docs.orderBy(F.desc("text")), COSTS, 300)
    ) == collect_sorted_rows(packed_df)


def test_packing_requires_at_least_one_sequence_length(spark):
    with pytest.raises(ValueError):
        packing.pack_documents(table(spark, "doc_id long, n_tokens long", []), {})
