"""Weakly supervised quality rules, implemented with built-in Spark expressions only.

A document does not have to pass every rule. Each rule votes good or bad, or abstains, and
expectation-maximisation estimates each rule's accuracy from their agreement across the corpus.
The result is the posterior probability of good quality.

Texts are scanned once and never shuffled. Fitting needs only the document count for each vote
pattern, and there are at most ``3 ** len(rules)`` patterns.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    concat_ws,
    exp,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from fieldtally.llm.documents import WORD, pushdown_barrier, sanitize_text, words
from fieldtally.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from fieldtally.sinks.scratch import stage

_REPEAT_WINDOW_WORDS = 3
_MAX_SHORT_WORD_LENGTH = 3
_MAX_RULES = 12


class Rule(NamedTuple):
    """SQL predicates on the :func:`measure_texts` metrics. The rule abstains if neither matches."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule(
        "symbols_per_word", "n_symbols > 0.25 * n_words", "n_symbols < 0.05 * n_words"
    ),
    Rule(
        "symbol_share", "n_symbols > 0.08 * word_chars", "n_symbols < 0.02 * word_chars"
    ),
    Rule("plain_words", "n_odd_words > 0.4 * n_words", "n_odd_words < 0.2 * n_words"),
    Rule("capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"),
    Rule(
        "function_words",
        "n_short_words < 0.05 * n_words",
        "n_short_words > 0.12 * n_words",
    ),
    Rule(
        "repeated_runs",
        "n_repeat_words > 0.5 * n_words",
        "n_repeat_words < 0.2 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines > 0.5 * n_lines", "n_dup_lines < 0.2 * n_lines"
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 2 * n_words AND 14 * n_words",
        "word_chars > 3 * n_words AND word_chars < 10 * n_words",
    ),
)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and full-text metrics, which are all 0 for null or empty text.

    ``n_words`` and ``word_chars`` count words and their code points. ``n_short_words`` counts words
    of up to three letters, a proxy for function words in most languages. ``n_odd_words`` counts
    tokens that are not a word or number with ordinary punctuation. ``n_symbols`` counts
    ``#*$%&|<>``, and ``n_capitals`` counts upper-case letters. ``n_lines`` counts non-blank lines,
    and ``n_dup_lines`` counts those that duplicate an earlier line. ``n_repeat_words`` counts the
    words covered by any trigram that occurs more than once.
    """
    text = col("text")
    tokens = col("words")
    lines = col("lines")
    tokenized = docs.select("doc_id", sanitize_text().alias("text")).withColumns(
        {"words": words(text), "lines": F.filter(split(text, "\n"), _has_word)}
    )
    tokenized = _with_repeats(tokenized)
    plain_word_pattern = r"^[\p{Pi}\p{Ps}\"'¿¡]?[\p{L}\p{N}][\p{L}\p{M}\p{N}\p{Pd}\p{Pe}\p{Pf}\"'.,:;/]*\p{P}?$"
    counts = {
        "n_words": size(tokens),
        "word_chars": length(concat_ws("", tokens)),
        "n_short_words": size(F.filter(tokens, _is_short_word)),
        "n_odd_words": size(
            F.filter(tokens, lambda word: ~word.rlike(plain_word_pattern))
        ),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(col("repeats")),
    }
    metrics = pushdown_barrier(
        struct(*(n.cast("long").alias(name) for name, n in counts.items()))
    )
    return tokenized.select("doc_id", metrics.alias("measures")).select(
        "doc_id", "measures.*"
    )


def fit_rules(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate rule accuracies from their votes on all documents in ``metrics``."""
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"there must be between 1 and {_MAX_RULES} rules")
    vote_counts = metrics.groupBy(*(rule.vote() for rule in rules)).count().collect()
    return fit_label_model({tuple(votes): n for *votes, n in vote_counts}, len(rules))


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return per-row metrics with ``base_failed``, the good-quality ``probability`` and ``kept``.

    Texts with too few words (including null and empty texts) or too many words in repeated
    trigrams fail regardless of the votes. Other texts are kept if they reach ``min_probability``.
    Every row is scored and used for fitting, including duplicates and rows with a null id. Extra
    columns are ignored, and empty input produces an empty result.
    """
    metrics = stage(measure_texts(docs))
    model = fit_rules(metrics, rules)
    evidence = (
        lit(model.evidence(index))[rule.vote()] for index, rule in enumerate(rules)
    )
    probability = 1 / (1 + exp(-sum(evidence, lit(model.prior_log_odds))))
    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    is_kept = ~failed & (probability >= min_probability)
    return metrics.withColumns(
        {"base_failed": failed, "probability": probability, "kept": is_kept}
    )


def _has_word(line: Column) -> Column:
    return line.rlike(WORD)


def _is_short_word(word: Column) -> Column:
    return (length(word) <= _MAX_SHORT_WORD_LENGTH) & word.rlike(r"^\p{L}+$")


def _with_repeats(tokenized: DataFrame) -> DataFrame:
    """Add ``repeats``, the sorted start positions of n-grams that occur more than once in ``words``.

    Sorting 64-bit keys (32-bit hash, 32-bit position) finds a small set of candidates. Sorting those
    by text rules out hash collisions. Each step is stored in its own column because the next step
    references it repeatedly; otherwise Spark would recompute it for every array element.
    """
    tokens = col("words")

    def get_ngram(pos: Column) -> list[Column]:
        return [get(tokens, pos + offset) for offset in range(_REPEAT_WINDOW_WORDS)]

    def pack_key(_: Column, pos: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(pos)), 32) + pos

    def resolve_ngram(packed_key: Column) -> Column:
        pos = packed_key.bitwiseAND(2**32 - 1).cast("int")
        return struct(concat_ws(" ", *get_ngram(pos)).alias("text"), pos.alias("place"))

    start_tokens = F.slice(
        tokens, 1, greatest(size(tokens) - (_REPEAT_WINDOW_WORDS - 1), lit(0))
    )
    candidates = _filter_adjacent_duplicates(
        col("numbers"), lambda key: shiftright(key, 32)
    )
    repeats = _filter_adjacent_duplicates(
        col("windows"), lambda candidate: candidate["text"]
    )
    return (
        tokenized.withColumn("numbers", sort_array(transform(start_tokens, pack_key)))
        .withColumn("windows", sort_array(transform(candidates, resolve_ngram)))
        .withColumn("repeats", sort_array(repeats["place"]))
    )


def _filter_adjacent_duplicates(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    def has_adjacent_match(item: Column, i: Column) -> Column:
        return (key(item) == key(get(items, i - 1))) | (
            key(item) == key(get(items, i + 1))
        )

    return F.filter(items, has_adjacent_match)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by n-grams at the sorted ``starts``, counting overlaps once."""
    increments = transform(
        starts, lambda p, i: least(p - get(starts, i - 1), lit(_REPEAT_WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
