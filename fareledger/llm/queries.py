"""Named queries that apply each corpus operator to a full table in a data directory.

Queries that can be expressed in SQL have a matching `_SQL` constant: a reference implementation in
plain DuckDB SQL that is not designed to scale. The tests check that both give the same result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareledger.llm import (
    decontamination,
    minhash,
    mixing,
    page_differencing,
    repeated_units,
    secret_scan,
    similar_lines,
    tables,
    top_k,
    toxicity,
    warc,
)
from fareledger.workspace import new_scratch_path


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing menus, adverts and other boilerplate."""
    return page_differencing.extract_main_text(tables.pages(spark, data_dir))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of the matches and all secret spans."""
    scan_results = secret_scan.find_secrets(tables.documents(spark, data_dir))
    kinds = F.col("spans.kind")
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in secret_scan.PATTERNS
    ]
    matches = F.filter("spans", lambda span: span["kind"] != secret_scan.INFERRED)
    return scan_results.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.format_spans(matches), 256).alias("base_sha256"),
        secret_scan.format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document with the benchmark items it leaks."""
    docs = tables.documents(spark, data_dir)
    items = decontamination.split_question_answer(tables.benchmark(spark, data_dir))
    leaks = decontamination.find_leaks(docs, items)
    return decontamination.flag_leaks(docs.select("doc_id"), leaks)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose two-word shingles have a Jaccard similarity of at least 0.8."""
    docs = tables.documents(spark, data_dir)
    return minhash.cluster_near_duplicates(docs, shingle_words=2, threshold=0.8)


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS list
    FROM documents
), placed AS (
    SELECT doc_id, len(list) AS n, unnest(list) AS word, unnest(list[2:]) AS next_word FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM placed WHERE next_word IS NOT NULL OR n = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id, min(member) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours of every hundredth embedding by quantized inner product."""
    vectors = top_k.quantize_embeddings(tables.embeddings(spark, data_dir), scale=1024)
    return top_k.top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_VECTORS_SQL = """
WITH components AS (
    SELECT vec_id, unnest(range(len(embedding))) AS axis, unnest(embedding)::DOUBLE AS x
    FROM embeddings
), usable AS (
    SELECT vec_id, axis, floor(1024 * x) AS x FROM components
    WHERE vec_id NOT IN (SELECT vec_id FROM components WHERE x IS NULL OR NOT isfinite(x))
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM usable q JOIN usable c USING (axis)
    WHERE q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id GROUP BY 1, 2
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives with payload deduplication and read the records back."""
    archives = warc.write_warc(
        tables.pages(spark, data_dir), out_dir or new_scratch_path(spark, "warc")
    )
    records = warc.resolve_revisits(warc.read_warc(archives, with_payload=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and 50-word passages, keeping the earliest and reporting removed offsets."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return repeated_units.drop_repeated_units(docs, unit="line", passage_words=50)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document for round-robin source weights 1, 2, 3 and up to 3 epochs."""
    docs = tables.documents(spark, data_dir)
    return (
        mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs))
        .ledger()
        .drop("budget")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line from each document."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return similar_lines.drop_similar_lines(docs)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels that are not `held_out`."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    held_out = toxicity.is_held_out().alias("held_out")
    model = toxicity.fit_toxicity(
        docs, tables.labels(spark, data_dir).filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out, "score", "predicted", "evidence"
    )
