"""Reports that each apply one corpus operator to a directory of Parquet tables.

The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark``. Each ``*_SQL`` constant is the DuckDB
reference query for the function above it; the tests compare their results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tablewright.llm.decontamination import Decontamination
from tablewright.llm.expressions import split_words
from tablewright.llm.html_extraction import BlockLabeller
from tablewright.llm.near_duplicates import NearDuplicates
from tablewright.llm.packing import LengthBuckets
from tablewright.llm.quality import assess_quality
from tablewright.llm.repeats import RepeatedPassages
from tablewright.llm.secret_scan import GENERIC_RULES, find_secrets
from tablewright.llm.token_files import TokenFileWriter, read_token_files
from tablewright.llm.tokenizing import Vocabulary, count_tokens
from tablewright.llm.toxicity import Toxicity
from tablewright.llm.warc_reader import read_warc
from tablewright.llm.warc_writer import WarcWriter
from tablewright.runtime import scratch_path, repartition_small_scan
from tablewright.sources.parquet import load_table

TOXIC_THRESHOLD = 0.3
END_OF_DOCUMENT = 2


def word_vocabulary() -> Vocabulary:
    """Load the tokenizer used by the reports from ``TOKENIZER_DIR``."""
    return Vocabulary.from_file("word_bpe_49k.json", drops_white_space=True)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        load_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length bucket, batch and slot of every document chunk."""
    return LengthBuckets().plan(
        count_tokens(_load_documents(spark, data_dir), word_vocabulary())
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using four-word shingles and a Jaccard threshold of 0.8."""
    return NearDuplicates(shingle_words=4).classify(_load_documents(spark, data_dir))


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT src, dst FROM shared JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON other = src)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages. Training excludes the ``held_out`` quarter's labels."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _load_documents(spark, data_dir)
    scored = (
        Toxicity()
        .fit(docs, load_table(spark, data_dir, "labels").filter(~held_out))
        .score(docs)
    )
    predicted = (col("score") >= TOXIC_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the generic rule matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives to the shared scratch directory, then read back each record's metadata."""
    output_dir = scratch_path(spark, "archives")
    WarcWriter().write(
        repartition_small_scan(load_table(spark, data_dir, "pages")), output_dir
    )
    return read_warc(spark, output_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
linked AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS original,
           strlen(payload) >= 1000 AND page_id IS DISTINCT FROM original AS revisits
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, original, NULL) AS refers_to
FROM linked
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts and quality result. ``base_failed`` flags too short or repetitive texts."""
    base_failed = arrays_overlap("failed", lit(["word_count", "repeated_word_share"]))
    return assess_quality(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        array_join("failed", ",").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35+ words; return each document's word counts and a digest of the remaining words."""
    deduplicated = RepeatedPassages(window=35).remove(_load_documents(spark, data_dir))
    digest = sha2(concat_ws(" ", split_words(col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w
    FROM documents),
windows AS (
    SELECT n, unnest(range(1, len(w) - 33)) AS i,
           unnest([array_to_string(w[j:j + 34], ' ') FOR j IN range(1, len(w) - 33)]) AS wording
    FROM texts),
repeated AS (SELECT n, i FROM windows QUALIFY count(*) OVER (PARTITION BY wording) > 1),
removed AS (SELECT DISTINCT n, unnest(range(i, i + 35)) AS place FROM repeated),
kept AS (
    SELECT n, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT n, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts) ANTI JOIN removed USING (n, place)
    GROUP BY n)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (n)
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document contains a benchmark item, verbatim or with different numbers, names and units."""
    contamination = Decontamination().inspect(
        _load_documents(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return contamination.withColumn(
        "items", array_join(col("items").cast("array<string>"), ",")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files to the shared scratch directory, then read back offsets and checksums."""
    output_dir = scratch_path(spark, "tokens")
    TokenFileWriter(word_vocabulary(), END_OF_DOCUMENT).write(
        load_table(spark, data_dir, "documents"), output_dir
    )
    tokens = read_token_files(spark, output_dir, packed=True)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of every page, using a block labeller trained on a sample of the same pages."""
    pages = load_table(spark, data_dir, "pages")
    return BlockLabeller().fit(pages).extract(repartition_small_scan(pages))
