"""End-to-end pipeline tests on a corpus of known cases. The toxic word and PII are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from sensepick.llm.tables import DOCUMENTS, LABELS
from sensepick.operators import partitioning
from sensepick.sources.scratch import materialize
from tests.llm.corpora import generate_words, generate_text, table

WORDS = generate_words(2000, seed=0)
CLEAN_DOCS = {doc_id: generate_text(WORDS, 80, doc_id) for doc_id in range(120)}
TOXIC_DOCS = {
    doc_id: f"{generate_text(WORDS, 80, doc_id)} zwonk" for doc_id in range(120, 150)
}
DUPLICATE_DOCS = {
    200: CLEAN_DOCS[1],
    201: CLEAN_DOCS[2].upper(),
    202: f"{CLEAN_DOCS[3]} and more",
}
EDGE_CASE_DOCS = {
    300: None,
    301: "",
    302: "",
    303: generate_text(WORDS, 20_000, 0),
    304: "mail jo@example.org",
}


def write_input_tables(spark, folder, texts: dict) -> list[tuple]:
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_DOCS)) for doc_id in texts if doc_id < 140
    ]
    for table_spec, table_rows in ((DOCUMENTS, rows), (LABELS, labels)):
        df = table(spark, table_spec.schema, table_rows).select(*table_spec.columns)
        df.write.parquet(f"{folder}/{table_spec.name}.parquet")
    return rows


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict[str, list]:
    """Run the pipeline with broadcast joins disabled and return each stage's rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = write_input_tables(
        spark, folder, CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | EDGE_CASE_DOCS
    )
    docs = table(spark, DOCUMENTS.schema, [*rows, rows[5]])
    results = {"input": docs.collect()}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
        for name, stage in corpus_pipeline.STAGES:
            docs = materialize(stage(spark, docs, folder), name)
            results[name] = docs.collect()
    return results


def ids(rows: list) -> list[int]:
    return sorted(row.doc_id for row in rows)


def test_removes_toxic_documents_and_near_duplicates(stages):
    assert ids(stages["toxicity"]) == sorted(
        [*CLEAN_DOCS, 5, *DUPLICATE_DOCS, *EDGE_CASE_DOCS]
    )
    assert ids(stages["near_duplicates"]) == [*CLEAN_DOCS, *EDGE_CASE_DOCS]
    assert set(stages["near_duplicates"]) <= set(stages["input"])


def test_masking_changes_only_documents_with_pii(stages):
    (changed,) = set(stages["pii"]) - set(stages["near_duplicates"])
    assert (changed.doc_id, changed.text, changed.n_chars) == (304, "mail [EMAIL]", 12)
    assert ids(stages["pii"]) == ids(stages["near_duplicates"])


def test_packs_every_copy_from_mixing_stage(stages):
    assert set(stages["mixing"]) < set(stages["pii"])
    assert max(Counter(stages["mixing"]).values()) in (2, 3)
    packed_counts = Counter()
    expected_counts = Counter()
    for piece in stages["packing"]:
        packed_counts[piece.doc_id] += piece.length
    for row in stages["mixing"]:
        expected_counts[row.doc_id] += len((row.text or "").split())
    assert dict(packed_counts) == dict(expected_counts)


def test_empty_corpus_passes_through_every_stage(spark, tmp_path):
    write_input_tables(spark, tmp_path, {})
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
