"""Predefined queries that run each corpus operator on a full table in a data directory.

Each query takes ``(spark, data_dir)``. Tokenizer files are loaded from ``TOKENIZER_DIR``, and
output files are written to a new directory in shared scratch storage. Where a result can be
expressed in SQL, the constant next to the query holds the DuckDB reference query for the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    octet_length,
    regexp_extract,
    sha2,
    when,
)

from fieldtally.llm.documents import sanitize_text
from fieldtally.llm.exact_dedup import find_exact_duplicates, remove_whitespace
from fieldtally.llm.line_dedup import remove_repeated_lines
from fieldtally.llm.mixing import SourceMixer, cyclic_weights
from fieldtally.llm.near_dedup import LshForestConfig, find_near_duplicates
from fieldtally.llm.packing import pack_documents
from fieldtally.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from fieldtally.llm.quality_rules import apply_quality_rules
from fieldtally.llm.token_counts import count_tokens
from fieldtally.llm.token_files import read_token_files, write_token_files
from fieldtally.llm.tokenizer import tokenizer_path
from fieldtally.llm.warc import read_warc, write_warc
from fieldtally.scaling.partitioning import ensure_parallelism
from fieldtally.sinks.scratch import new_scratch_path
from fieldtally.sources.tables import read_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SOURCE_WEIGHTS = (1, 2, 3)
TOKEN_LIMIT = 2048


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with a third of the labels held out."""
    docs = _read_documents(spark, data_dir)
    scored = score_quality(docs, train_quality_model(docs, data_dir))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Simple-8b token files, read them back and return document locations and checksums."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, tokenizer_path(BYTE_TOKENIZER), END_ID)
    return with_checksum(read_token_files(spark, output_dir)).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text metrics and flag which documents to keep using the rules' weighted votes."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = apply_quality_rules(_read_documents(spark, data_dir))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "probability")


TEXT_MEASURES_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2 and 3, and return the sampled word count per document."""
    counts = SourceMixer(
        _read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    ).counts()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


SOURCE_SIZES_SQL = r"""
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM (
    SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify each group's canonical document."""
    digest = sha2(remove_whitespace(col("text")), 256)
    docs = _read_documents(spark, data_dir).withColumn("text_sha256", digest)
    return find_exact_duplicates(docs, carry=["text_sha256"])


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, first_value(doc_id) OVER copies AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER copies = 1 AS kept, sha256(content) AS text_sha256
FROM (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_replace(body, '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
WINDOW copies AS (PARTITION BY content ORDER BY length(body) DESC, doc_id)
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at an 85% similarity threshold on five-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), LshForestConfig(min_percent=85)
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to Zstandard WARC archives, read them back and return record metadata."""
    output_dir = new_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    headers = col("headers")
    content_length = regexp_extract("http_head", r"Content-Length: (\d+)", 1).cast(
        "long"
    )
    payload_length = when(headers["warc-type"] == "response", length("payload"))
    return read_warc(spark, output_dir).select(
        headers["warc-page-id"].cast("long").alias("page_id"),
        coalesce(payload_length, content_length).alias("payload_bytes"),
        col("payload_sha1").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-refers-to-page-id"].cast("long").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN original <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload, strlen(payload) AS payload_bytes,
           if(payload_bytes >= 1000, max(page_id) OVER (PARTITION BY html), NULL) AS original
    FROM pages
)
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_repeated_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 4096-token sequences and return the position of each document chunk."""
    return packed_sequences(read_table(spark, data_dir, "documents")).drop("ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed 2048 tokens."""
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(WORD_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.where(~_is_held_out()))


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Return the packed document chunks with their token ids and a checksum of the ids."""
    chunks = with_checksum(pack_documents(docs, tokenizer_path(WORD_TOKENIZER), END_ID))
    position_cols = "sequence_id", "offset", "copy"
    return chunks.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", *position_cols, "ids"
    )


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Add the CRC-32 of the binary column ``ids``."""
    return tokens.withColumn("ids_crc32", crc32("ids"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "documents"), "doc_id")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
