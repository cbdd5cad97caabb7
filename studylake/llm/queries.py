"""Queries that run each operator on a full table, with the signature `(spark, data_dir)`.

Results contain counts and digests instead of raw text so that runs are easy to compare. Where SQL
can express all or part of a result, the query has DuckDB reference SQL that the tests check against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    sha1,
    size,
)

from studylake.llm import warc
from studylake.llm.decontamination import find_contamination
from studylake.llm.exact_dedup import DedupIndex
from studylake.llm.language_id import identify_languages, learn_languages
from studylake.llm.language_model import score_texts, train_language_model
from studylake.llm.licenses import distinct_labels, scan_licenses
from studylake.llm.packing import pack_documents
from studylake.llm.sharding import assign_shards
from studylake.llm.simhash import near_duplicates
from studylake.llm.tables import stage, text_or_empty
from studylake.operators.joins import lookup
from studylake.sources.scratch import workspace
from studylake.sources.tables import scan_parquet

SHARDS = 24

# The four most common notices. The license report includes their match count and positions.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment's position and token id checksum."""
    segments = pack_documents(scan_parquet(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, colocating identical texts. Shard sizes differ by at most one row."""
    text = text_or_empty("text")
    return assign_shards(
        scan_parquet(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document retained by exact deduplication."""
    return DedupIndex(spark, f"{data_dir}/documents.parquet").ingest().decisions()


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and connected component, linking fingerprints within Hamming distance 3."""
    groups = near_duplicates(scan_parquet(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, the positions of the most common notices, and its restriction `score`."""
    scanned = scan_licenses(scan_parquet(spark, data_dir, "documents"))
    base_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*BASE_PHRASES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings["word"]).alias("first_word"),
        array_max(base_findings["word"]).alias("last_word"),
        array_join(distinct_labels(base_findings), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 6/7 of the corpus and return each document's log10 probability alongside a unigram baseline."""
    docs = scan_parquet(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 2/3 of the corpus."""
    docs = scan_parquet(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and closest match."""
    docs = scan_parquet(spark, data_dir, "documents")
    benchmark = scan_parquet(spark, data_dir, "benchmark")
    contamination = find_contamination(docs.select("doc_id", "text"), benchmark)
    closest_match = get(
        F.filter("leaks", lambda leak: leak["edits"] == array_min("leaks.edits")), 0
    )
    summary = contamination.withColumns(
        {"n_items": size("leaks").cast("long"), "closest": closest_match}
    )
    return summary.select("doc_id", "contaminated", "n_items", "closest.*")


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       sha1(payload) AS payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < original THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN original END AS refers_to
FROM payloads
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through WARC archives and list the records, resolving revisits to their original payloads."""
    with workspace(spark, "archives") as scratch_dir:
        warc.write_archives(
            scan_parquet(spark, data_dir, "pages"), scratch_dir / "pages"
        )
        records = warc.records(warc.scan_archives(spark, scratch_dir / "pages")).select(
            warc.header(warc.PAGE_ID_FIELD).cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("payload_bytes"),
            sha1("payload").alias("payload_digest"),
            "record_type",
            coalesce("refers_to", "record_id").alias("response_id"),
        )
        records = stage(records, "archived-pages")
    responses = records.filter("record_type = 'response'")
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = lookup(revisits, originals, "response_id")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _in_fold(fold: int, of: int) -> Column:
    """Return a predicate for rows whose `doc_id` hashes to `fold`, given `of` folds. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
