"""Remove exact and near-duplicate lines across a corpus.

Lines are normalised by lowercasing and collapsing ASCII punctuation and whitespace to single
spaces. Exact duplicates are collapsed first, so later stages see a footer on a billion pages as
one line. The distinct lines are fingerprinted by SimHash over their words, and a pigeonhole join
groups close fingerprints into families. Within a family, lines are linked by edit similarity. One
changed word can push a short line's fingerprint past the distance threshold, so a second
pigeonhole join, on line halves, adds those links. Lines with more differences, or only a few words,
are matched by character n-grams. Only the first occurrence in each connected component is kept.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fieldtally.llm import simhash
from fieldtally.llm.documents import (
    pushdown_barrier,
    select_id_and_text,
    deduplicate_by_id,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from fieldtally.llm.edit_distance import is_similar
from fieldtally.llm.families import find_linked_components, find_family_components
from fieldtally.llm.gram_search import SKETCH_SCHEMA, GramSearch, with_sketches
from fieldtally.llm.hashing import Words
from fieldtally.llm.ragged import RaggedArray
from fieldtally.llm.word_variants import (
    HALF_KEYS,
    PrefixSuffixHasher,
    link_one_word_variants,
    find_candidate_lines,
)
from fieldtally.llm.workers import Batches, split_batches_by_size, map_batches
from fieldtally.scaling.joins import Lookup
from fieldtally.sinks.scratch import stage, temporary_scratch

_HASH_COLUMNS = ("fingerprint", "digest", "n_words", *HALF_KEYS)
_OCCURRENCES_SCHEMA = "doc_id LONG, line_no INT, " + ", ".join(
    f"{name} LONG" for name in _HASH_COLUMNS
)
_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity thresholds and per-task size limits for line matching."""

    max_distance: int = 3
    min_percent: int = 80
    bucket_size: int = 2048
    # Target size of a family block, in characters or (for short lines) in lines.
    block_characters: int = 2**18
    block_lines: int = 256


def remove_repeated_lines(
    docs: DataFrame, matching: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Remove duplicate lines from ``text`` and list their 0-based indices in ``removed_lines``.

    Lines are split on LF. Two lines are linked if their edit similarity is at least
    ``min_percent``. The search always finds identical normalised lines, lines with fingerprints
    within ``max_distance`` bits, and lines of eight or more words with one word replaced or
    removed, provided ``min_percent`` of the line remains. Other pairs may be missed, as the search
    for them is probabilistic and tuned for 80% similarity. Each group keeps only the occurrence
    with the smallest ``doc_id`` and line number, so duplicates within a document are removed too.

    Blank lines and lines of only ASCII punctuation are always kept, so null or empty text is
    unchanged. Rows with the same id are deduplicated, keeping the greatest text. Rows with a null
    id are excluded from matching and left unchanged. Other columns pass through, except that an
    existing ``removed_lines`` is overwritten. Empty input returns an empty result.
    """
    docs = deduplicate_by_id(docs)
    texts = select_id_and_text(docs).where(col("doc_id").isNotNull())
    with temporary_scratch(docs.sparkSession):
        removals = Lookup(_find_lines_to_remove(texts, matching), "doc_id")
    rows = removals.attach(wrap_rows(docs, doc_id=col("doc_id")), how="left")

    has_removals = col("removed").isNotNull()
    lines = col("lines")
    rows = rows.withColumn(
        "lines", when(has_removals, _lines(sanitize_text("row.text")))
    )
    retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), "removed")
    deduplicated_text = array_join(
        transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    text = pushdown_barrier(
        when(has_removals, deduplicated_text).otherwise(col("row.text"))
    )
    return unwrap_rows(
        rows.withColumn("text", text),
        text=col("text"),
        removed_lines=coalesce("removed", array().cast("array<int>")),
    )


def line_fingerprints(
    lines: pa.Array, min_percent: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the SimHash of each line's set of normalised words, and its word hashes in order.

    Boilerplate varies mostly in dates and counters. Numeric tokens are therefore excluded from the
    fingerprint when the line would still meet the similarity threshold with all of them changed.
    """
    words = _normalised_words(lines)
    hashes = words.hashes()
    word_lengths = words.map(pc.utf8_length)
    is_number = words.map(pc.ascii_is_decimal).values
    num_digits = word_lengths.where(is_number).reduce(np.add, np.int64)
    num_chars = word_lengths.reduce(np.add, np.int64) + word_lengths.lengths - 1
    ignore_numbers = np.repeat(
        100 * num_digits <= (100 - min_percent) * num_chars, word_lengths.lengths
    )
    return (
        simhash.compute_simhashes(
            hashes.where(~(is_number & ignore_numbers)).counted()[0]
        ),
        hashes,
    )


def _find_lines_to_remove(texts: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the duplicate line numbers of each affected document as ``removed``."""
    with temporary_scratch(texts.sparkSession):
        candidates = Lookup(_mark_duplicate_candidates(texts, matching), "doc_id")
    lines = _fetch_line_contents(
        candidates.attach(texts, how="left"), matching.min_percent
    )
    lines = stage(lines.withColumn("member", monotonically_increasing_id()))
    exact_duplicates = candidates.rows.select(
        "doc_id", explode("copies").alias("line_no")
    )
    duplicates = exact_duplicates.unionByName(_find_similar_lines(lines, matching))
    return duplicates.groupBy("doc_id").agg(
        sort_array(collect_list("line_no")).alias("removed")
    )


def _mark_duplicate_candidates(
    texts: DataFrame, matching: LineMatchConfig
) -> DataFrame:
    """Collect exact duplicates (``copies``) and candidates (``relatives``) per affected document."""
    line_key = struct("fingerprint", "digest").alias("line")
    occurrences = stage(
        map_batches(
            texts, partial(_hash_line_occurrences, matching), _OCCURRENCES_SCHEMA
        )
    )
    occurrence_aggs = F.min(_line_position()).alias("first"), count("*").alias("n")
    distinct_lines = stage(
        occurrences.groupBy(*_HASH_COLUMNS).agg(*occurrence_aggs)
    ).withColumn("line", line_key)

    first_occurrences = Lookup(
        distinct_lines.where(col("n") > 1).select("line", "first"), "line"
    )
    repeated_lines = first_occurrences.attach(
        occurrences.select(line_key, _line_position()), "place"
    )
    exact_duplicates = repeated_lines.where(col("place") != col("first")).select(
        "place.*"
    )
    candidate = struct(
        "first.line_no", "family", "sharing", col("n").alias("centrality")
    )
    candidates = _find_candidates(distinct_lines, matching).select(
        "first.doc_id", candidate.alias("relation")
    )
    doc_aggs = collect_list("line_no").alias("copies"), collect_list("relation").alias(
        "relatives"
    )
    return (
        exact_duplicates.unionByName(candidates, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*doc_aggs)
    )


def _find_similar_lines(lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return the ``doc_id`` and ``line_no`` of each distinct line connected to an earlier one."""
    variant_links = link_one_word_variants(
        lines.where(col("sharing").isNotNull()), matching.min_percent
    )
    search = GramSearch(lines, matching.min_percent, matching.block_lines)
    known_links = variant_links.unionByName(search.central_links())

    min_weight = lit(max(1, matching.block_characters // matching.block_lines))
    members = lines.where(col("family").isNotNull())
    weight = greatest("length", min_weight).alias("weight")
    members = members.select("family", "member", "centrality", "content", weight)
    link_tile = partial(_link_lines, matching.min_percent)
    components = find_family_components(
        members, link_tile, matching.block_characters, known_links=known_links
    )
    links = components.union(search.links_between(components))
    merged_components = Lookup(
        find_linked_components(links).toDF("member", "component"), "member"
    )
    linked = merged_components.attach(lines.select("member", _line_position()))
    first_occurrences = Lookup(
        linked.groupBy("component").agg(F.min("place").alias("first")), "component"
    )
    return (
        first_occurrences.attach(linked, "member")
        .where(col("place") != col("first"))
        .select("place.*")
    )


def _find_candidates(distinct_lines: DataFrame, matching: LineMatchConfig) -> DataFrame:
    """Return lines with a close fingerprint (``family``) or a matching half (``sharing``)."""
    counts = stage(distinct_lines.groupBy("fingerprint").count())
    clusters = simhash.cluster_fingerprints(
        counts, matching.max_distance, matching.bucket_size
    )
    shared_fingerprints = counts.where(col("count") > 1).select("fingerprint")
    family = coalesce("family", "fingerprint").alias("family")
    families = clusters.join(shared_fingerprints, "fingerprint", "full").select(
        "fingerprint", family
    )

    lines = Lookup(families, "fingerprint").attach(
        distinct_lines.drop(*HALF_KEYS), "digest", "left"
    )
    lines = Lookup(find_candidate_lines(distinct_lines), "line").attach(
        lines, how="left"
    )
    return lines.where(col("family").isNotNull() | col("sharing").isNotNull())


def _fetch_line_contents(marked_docs: DataFrame, min_percent: int) -> DataFrame:
    """Return the normalised ``content`` and sketches of each distinct line's first occurrence."""

    def build_non_candidate(line_no: Column) -> Column:
        null_fields = (
            lit(None).alias(name) for name in ("family", "sharing", "centrality")
        )
        return struct(line_no.alias("line_no"), *null_fields)

    def with_text(entry: Column) -> Column:
        return entry.withField("raw", get("lines", entry["line_no"]))

    exact_duplicates, candidates = (
        coalesce(name, array()) for name in ("copies", "relatives")
    )
    all_line_nos = sequence(lit(0), size("lines") - 1)
    other_line_nos = array_except(
        all_line_nos, concat(exact_duplicates, candidates["line_no"])
    )
    # Extract the line text before exploding, or every row would carry a copy of its document.
    entries = transform(
        concat(candidates, transform(other_line_nos, build_non_candidate)), with_text
    )
    members = marked_docs.withColumn("lines", _lines(col("text"))).select(
        "doc_id", inline(entries)
    )
    schema_ddl = members.withColumnRenamed("raw", "content").schema.toDDL()
    return map_batches(
        members,
        partial(_normalise_lines, min_percent),
        f"{schema_ddl}, {SKETCH_SCHEMA}",
    )


def _line_position() -> Column:
    return struct("doc_id", "line_no").alias("place")


def _lines(text: Column) -> Column:
    return split(text, "\n")


def _normalised_words(lines: pa.Array) -> Words:
    lowercased = RaggedArray.from_arrow(pc.utf8_lower(lines))
    cleaned_bytes = np.frombuffer(
        lowercased.values.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    return Words.of(lowercased.with_values(cleaned_bytes).to_arrow().view(pa.string()))


def _normalise_lines(min_percent: int, batches: Batches) -> Batches:
    for batch in split_batches_by_size(batches, "raw"):
        content = _normalised_words(batch["raw"]).joined()
        lines = batch.drop_columns("raw").append_column("content", content)
        yield with_sketches(lines.filter(pc.not_equal(content, "")), min_percent)


def _hash_line_occurrences(matching: LineMatchConfig, batches: Batches) -> Batches:
    """Yield each line's position and hashes. Fingerprint and digest form the exact-match key."""
    for docs in split_batches_by_size(batches):
        lines = pc.split_pattern(docs["text"], "\n")
        doc_indices = lines.value_parent_indices().to_numpy()
        fingerprints, hashes = line_fingerprints(lines.flatten(), matching.min_percent)
        hasher = PrefixSuffixHasher(hashes)
        occurrences = {
            "doc_id": docs["doc_id"].take(doc_indices),
            "line_no": np.arange(len(doc_indices), dtype=np.int32)
            - lines.offsets.to_numpy()[doc_indices],
            "fingerprint": fingerprints,
            "digest": hasher.head(hashes.lengths),
            "n_words": hashes.lengths,
            **hasher.halves(),
        }
        yield pa.record_batch(occurrences).filter(hashes.lengths > 0)


def _link_lines(
    min_percent: int, contents: pa.Array, connected: np.ndarray
) -> np.ndarray:
    """Cluster lines incrementally by single linkage, stopping at the first match in each group."""
    lines = contents.to_pylist()
    groups = [np.flatnonzero(connected).tolist()] if connected.any() else []
    for i in np.flatnonzero(~connected).tolist():
        merged_group, unmatched_groups = [], []
        for group in groups:
            if any(is_similar(lines[i], lines[j], min_percent) for j in group):
                merged_group += group
            else:
                unmatched_groups.append(group)
        groups = [*unmatched_groups, [*merged_group, i]]
    roots = np.empty(len(lines), np.int64)
    for group in groups:
        roots[group] = min(group)
    return roots
