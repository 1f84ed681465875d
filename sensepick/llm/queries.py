"""Predefined queries, each applying one operator to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensepick.llm import language, mixing, packing, pii, quality, toxicity
from sensepick.llm.jaccard_join import JaccardJoin
from sensepick.llm.multiprobe import MultiprobeIndex
from sensepick.llm.pii_labelers import RULE_BASED_KINDS
from sensepick.llm.tables import LABELS, read_documents, read_table
from sensepick.llm.text import word_count
from sensepick.llm.voronoi import find_exact_neighbours
from sensepick.sources.tables import EMBEDDINGS

# Mixing weights, assigned cyclically to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)
# Flagged documents are graded mild, moderate or severe.
N_TOXIC_GRADES = 3

# DuckDB reference query for `near_duplicate_components`. Not designed to scale.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), overlap AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT a, b FROM overlap JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n + y.n - common)
), reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reach JOIN sizes USING (doc_id) GROUP BY 1, 2
"""

# DuckDB reference query for `top_inner_products`. Not designed to scale.
TOP_INNER_PRODUCTS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER best_first)::INTEGER AS rank, vec_id, score
FROM scored WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= 20
"""


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicates into connected components (Jaccard >= 0.9 on 3-word shingles)."""
    return JaccardJoin(
        read_documents(spark, sf_dir), n_words=3, threshold=0.9
    ).components()


def approximate_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the approximate top 5 cosine neighbours of every 50th embedding with multi-probe LSH."""
    embeddings = read_table(spark, sf_dir, EMBEDDINGS)
    return MultiprobeIndex(embeddings, k=5).search(embeddings.where("vec_id % 50 = 0"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences of 512 to 8,192 words and return their placements."""
    docs = read_documents(spark, sf_dir)
    return packing.pack_documents(docs.select("doc_id", word_count().alias("n_tokens")))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the rule-based spans."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_documents(spark, sf_dir)
    detected = docs.select(
        "doc_id", pii.detect_pii_spans(pii.fit_span_model(docs)).alias("found")
    )
    return detected.selectExpr(
        "*", "filter(found, s -> s.by_rule) AS ruled"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(ruled, s -> s.kind = '{kind}'))) n_{kind}"
            for kind in RULE_BASED_KINDS
        ),
        f"sha2({format_spans_sql('ruled')}, 256) AS base_sha256",
        f"{format_spans_sql('found')} AS spans",
    )


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the exact top 20 inner products for every 20th embedding, after quantising to 1/64."""
    embeddings = read_table(spark, sf_dir, EMBEDDINGS)
    # Non-finite components become null, which excludes their vectors from the search.
    quantise_sql = "if(abs(x) < double('inf'), floor(64 * double(x)), NULL)"
    quantised = embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> {quantise_sql}) AS embedding"
    )
    return find_exact_neighbours(quantised.where("vec_id % 20 = 0"), quantised, k=20)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = read_documents(spark, sf_dir)
    held_out = _assign_fold(3) == 1
    model = quality.fit_quality_model(
        docs, read_table(spark, sf_dir, LABELS).where(~held_out)
    )
    score = quality.quality_score(model).alias("score")
    scored = docs.select("doc_id", held_out.alias("held_out"), score)
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter when fitting the prototypes."""
    docs = read_documents(spark, sf_dir)
    held_out = _assign_fold(4) == 2
    best_match = language.identify_language(
        language.fit_language_model(docs.where(~held_out))
    )
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), best_match.alias("best")
    )
    return predictions.selectExpr(
        "doc_id", "held_out", "best.lang AS lang_pred", "best.score"
    )


def toxicity_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3), grade and toxicity flag."""
    prediction = toxicity.predict_severity(toxicity_model(spark, sf_dir)).alias("found")
    graded = read_documents(spark, sf_dir).select("doc_id", prediction)
    return graded.selectExpr("doc_id", "found.*", "found.grade > 0 AS toxic")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    plan = mixing.plan_mix(read_documents(spark, sf_dir), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.OrdinalModel:
    """Fit a severity model on a dataset that has only binary toxicity labels."""
    labels = read_table(spark, sf_dir, LABELS).selectExpr("doc_id", "toxic AS grade")
    return toxicity.fit_severity_model(
        read_documents(spark, sf_dir), labels, N_TOXIC_GRADES
    )


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
