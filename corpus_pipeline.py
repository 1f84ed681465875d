"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, and all accept an empty table. See the
operator docstrings in `sensepick.llm` for details on edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensepick.llm import mixing, packing, pii, toxicity
from sensepick.llm.jaccard_join import JaccardJoin
from sensepick.llm.queries import SOURCE_WEIGHTS, toxicity_model
from sensepick.llm.tables import read_documents
from sensepick.llm.text import word_count
from sensepick.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`.

    Each row is classified on its full text only. Null and empty texts are treated as non-toxic.
    """
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest doc_id per connected component.

    Documents are linked at a Jaccard threshold of 0.8 on 5-word shingles. Documents with no words
    or a null id belong to no component and are always kept.
    """
    return JaccardJoin(docs, n_words=5, threshold=0.8).one_per_component()


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type. Keeps all rows and updates n_chars if the text changed."""
    masked_text = pii.mask_pii(pii.fit_span_model(docs)).alias("text")
    masked_df = docs.select(F.struct("*").alias("row"), masked_text)
    n_chars = F.expr("if(text != row.text, length(text), row.n_chars)")
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return masked_df.select(updated_row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each document zero to three times to match the target source weights.

    Copies keep their doc_id. A null source is its own group, and a null text has zero words.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of every row, including copies, into sequences. Returns one row per chunk.

    A document with no words yields one zero-length chunk that is not assigned to a sequence.
    """
    return packing.pack_documents(docs.select("doc_id", word_count().alias("n_tokens")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
