"""Word frequency queries over the uploaded text files and the document collection."""

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import words
from fieldtally.plans import sql_fragments as sql
from fieldtally.sinks.reports import read_report, format_report_line, write_report
from fieldtally.sinks.scratch import new_scratch_path
from fieldtally.sources.batches import split_into_batches
from fieldtally.sources.tables import read_table
from fieldtally.streaming.files import WordCountStream


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in the text files with its file id, line number and position."""
    return words.tokenize(_read_txt_lines(spark, data_dir), keep=["file_id", "line_no"])


TOKENIZE_SQL = """
SELECT file_id, line_no, unnest(range(len(t)))::INT AS position, unnest(t) AS word
FROM (SELECT *, string_split(line, ' ') AS t FROM txt_lines)
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word in the documents, which may contain multiline text."""
    return words.word_count(
        read_table(spark, data_dir, "documents"), "text", multiline=True
    )


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(regexp_replace(text, '\r\n|\r|\n', ' ', 'g'), ' ')) AS word
      FROM documents)
GROUP BY word
"""


def word_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a plain-text report of word counts across all text files and read it back."""
    report_dir = new_scratch_path(spark, "word-report")
    counts = words.word_count(_read_txt_lines(spark, data_dir))
    write_report(counts.select(format_report_line("word", "n")), report_dir)
    return read_report(spark, report_dir)


WORD_COUNT_REPORT_SQL = f"""
WITH {sql.LINE_TOKENS} SELECT word || ': ' || count(*) AS report_line FROM tokens GROUP BY word
"""


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across all text files incrementally by streaming their lines in batches."""
    store_dir = new_scratch_path(spark, "word-stream")
    stream = WordCountStream(spark, f"{store_dir}/inbox", store_dir)
    return stream.backfill(
        txt_lines=split_into_batches(_read_txt_lines(spark, data_dir), "line_no")
    )


LINE_WORD_COUNTS_SQL = f"""
WITH {sql.LINE_TOKENS} SELECT word, count(*) AS n FROM tokens GROUP BY word
"""


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each text file."""
    return words.top_words(_read_txt_lines(spark, data_dir))


TOP_WORDS_PER_FILE_SQL = f"""
WITH {sql.LINE_TOKENS}
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY n DESC, word)::INT AS place,
       word, n, n / sum(n) OVER (PARTITION BY file_id) AS share
FROM (SELECT file_id, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY ALL)
QUALIFY place <= 10
"""


def vocabulary_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency, with the cumulative token coverage at each rank."""
    return words.rank_vocabulary(_read_txt_lines(spark, data_dir))


VOCABULARY_RANKING_SQL = f"""
WITH {sql.LINE_TOKENS}
SELECT *, row_number() OVER ranking AS place, sum(n) OVER ranking / sum(n) OVER () AS coverage
FROM (SELECT word, count(*) AS n, count(DISTINCT file_id) AS n_files
      FROM tokens WHERE word <> '' GROUP BY word)
WINDOW ranking AS (ORDER BY n DESC, word)
"""


def vocabulary_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vocabulary size and uniqueness across document sources."""
    return words.compare_vocabularies(
        read_table(spark, data_dir, "documents"), "text", "source"
    )


VOCABULARY_BY_SOURCE_SQL = r"""
WITH tokens AS (
    SELECT source, unnest(string_split(regexp_replace(text, '[\r\n]', ' ', 'g'), ' ')) AS word
    FROM documents
),
counts AS (
    SELECT source, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_sources
    FROM tokens WHERE word <> '' GROUP BY source, word
)
SELECT d.source, n_documents, coalesce(sum(n), 0)::BIGINT AS n_tokens, count(n) AS n_words,
       count(*) FILTER (n = 1) AS n_once, count(*) FILTER (n_sources = 1) AS n_exclusive
FROM (SELECT source, count(*) AS n_documents FROM documents GROUP BY source) d
LEFT JOIN counts ON d.source IS NOT DISTINCT FROM counts.source
GROUP BY d.source, n_documents
"""


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the text without counting the full vocabulary."""
    return words.find_frequent_words(_read_txt_lines(spark, data_dir))


def _read_txt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txt_lines")
