"""Count tokens using vectorized byte-pair encoding (BPE).

A batch of pre-tokens is stored as one ragged array of symbols. Each iteration merges the
lowest-ranked adjacent pair in every pre-token at once. Pre-tokens with no mergeable pair leave the
active set, and their remaining symbols are the tokens. The ``tokenizers`` library is used only for
normalization and pre-tokenization, to match its handling of letters and case; its merge
implementation is not used.
"""

import json
import re
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fieldtally.llm.documents import sanitize_text
from fieldtally.llm.ragged import RaggedArray, lengths_to_offsets
from fieldtally.llm.tokenizer import (
    TOKEN_ID_DTYPE,
    ChunkEncoder,
    read_tokenizer_json,
    supports_chunked_encoding,
)
from fieldtally.llm.workers import map_texts


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text under a byte-level BPE tokenizer.

    No special tokens are added; one that appears literally in a text counts as one token. Rows are
    counted independently, including duplicates, with no shuffle. Null or empty texts have 0 tokens.
    An existing ``n_tokens`` column is replaced, and other columns pass through.
    """
    definition = read_tokenizer_json(tokenizer_file)
    _check_supported(json.loads(definition))
    counts = map_texts(
        sanitize_text(), partial(_count_batch_tokens, definition), "long"
    )
    return docs.withColumn("n_tokens", counts)


class BpeMerger:
    """Applies a vocabulary's BPE merge rules to a batch of symbol id sequences."""

    def __init__(self, merges: np.ndarray):
        """``merges`` has one (left id, right id, merged id) row per rule, in rank order."""
        left, right, self._merged = merges.T
        self._pairs = pd.Index(left << 32 | right)
        self._no_rank = len(merges)
        max_creation_rank = np.full(merges.max(initial=0) + 1, -1)
        np.maximum.at(max_creation_rank, self._merged, np.arange(len(merges)))
        # A merge can create a lower-ranked pair only if that pair uses a symbol from a later rule.
        self._ranks_only_rise = (
            max_creation_rank[merges[:, :2]].max(1) < np.arange(len(merges))
        ).all()

    def merge(self, sequences: RaggedArray) -> RaggedArray:
        """Apply merges until no mergeable pair remains. Each sequence must be non-empty."""
        symbols = sequences.values.astype(np.int64)
        output_mask = np.ones(len(symbols), bool)
        positions, lengths = np.arange(len(symbols)), sequences.lengths
        is_last = np.zeros(len(symbols), bool)
        is_last[sequences.offsets[1:] - 1] = True
        # The rank of the pair that each symbol forms with the next.
        ranks = np.full(len(symbols), self._no_rank)
        is_stale = ~is_last

        while len(positions):
            stale_idx = np.flatnonzero(is_stale)
            ranks[stale_idx] = self._rank(
                symbols[positions[stale_idx]], symbols[positions[stale_idx + 1]]
            )
            seq_ids = np.repeat(np.arange(len(lengths)), lengths)
            min_ranks = np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1])
            can_merge = min_ranks < self._no_rank
            is_active = can_merge[seq_ids]
            left_idx = self._disjoint(
                np.flatnonzero(is_active & (ranks == min_ranks[seq_ids])), seq_ids
            )

            symbols[positions[left_idx]] = self._merged[ranks[left_idx]]
            output_mask[positions[left_idx + 1]] = is_active[left_idx + 1] = False
            is_last[left_idx], ranks[left_idx] = is_last[left_idx + 1], self._no_rank
            is_merged = np.zeros(len(positions), bool)
            is_merged[left_idx] = True

            lengths = (
                lengths - np.bincount(seq_ids[left_idx], minlength=len(lengths))
            )[can_merge]
            positions, ranks, is_last, is_merged = (
                a[is_active] for a in (positions, ranks, is_last, is_merged)
            )
            is_stale = (is_merged | np.roll(is_merged, -1)) & ~is_last
        return sequences.with_values(symbols.astype(TOKEN_ID_DTYPE)).where(output_mask)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self._no_rank, ranks)

    def _disjoint(self, left_idx: np.ndarray, seq_ids: np.ndarray) -> np.ndarray:
        """Select the pairs that can merge in this iteration, keeping the leftmost on overlap."""
        if not self._ranks_only_rise:
            return left_idx[np.diff(seq_ids[left_idx], prepend=-1) > 0]
        run_starts = np.maximum.accumulate(
            np.where(np.diff(left_idx, prepend=-2) > 1, left_idx, 0)
        )
        return left_idx[(left_idx - run_starts) % 2 == 0]


class _BytePreTokenizer:
    """Splits texts into pre-tokens, each encoded as a sequence of single-byte token ids."""

    def __init__(self, definition: str, config: dict):
        tokenizer = Tokenizer.from_str(definition)
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        vocabulary = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        alphabet = [char for char in vocabulary if len(char) == 1]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        # Represent each special token as one placeholder character outside the alphabet.
        placeholder_start = max(map(ord, alphabet)) + 1
        self._stand_ins = {
            text: chr(placeholder_start + n) for n, text in enumerate(special_tokens)
        }
        special_pattern = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._specials = re.compile(f"({special_pattern or '(?!)'})")
        self._inner, self._final = np.zeros(
            (2, placeholder_start + len(special_tokens)), np.int64
        )
        for char in alphabet:
            self._inner[ord(char)] = vocabulary[char]
            self._final[ord(char)] = vocabulary[char + suffix]
        self._inner[placeholder_start:] = self._final[placeholder_start:] = list(
            special_tokens.values()
        )

    def spell(self, texts: list[str]) -> tuple[RaggedArray, np.ndarray]:
        """Return the symbol ids of all pre-tokens, and each text's offset into the pre-tokens."""
        pre_tokens, text_offsets = [], [0]
        for text in texts:
            for part in self._specials.split(text):
                if part in self._stand_ins:
                    pre_tokens.append(self._stand_ins[part])
                else:
                    pre_tokens.extend(
                        pre_token for pre_token, _ in self._split(self._normalize(part))
                    )
            text_offsets.append(len(pre_tokens))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        symbols = self._inner[code_points]
        symbols[offsets[1:] - 1] = self._final[code_points[offsets[1:] - 1]]
        return RaggedArray(symbols, offsets), np.array(text_offsets)


@lru_cache(maxsize=1)
def merging_encoder(definition: str) -> ChunkEncoder:
    """Build an encoder that uses vectorized BPE. Each Python worker caches it across tasks."""
    config = json.loads(definition)
    vocabulary = config["model"]["vocab"]
    pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
    merger = BpeMerger(np.array(merges, np.int64).reshape(-1, 3))
    pre_tokenizer = _BytePreTokenizer(definition, config)

    def encode(chunks: list[str]) -> RaggedArray:
        pre_tokens, offsets = pre_tokenizer.spell(chunks)
        return merger.merge(pre_tokens).join_rows(offsets)

    return ChunkEncoder(encode, cut=supports_chunked_encoding(config))


def _count_batch_tokens(definition: str, texts: pa.Array) -> pa.Array:
    return pa.array(merging_encoder(definition).encode(texts).lengths)


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError(
            "only byte-level BPE tokenizers can be counted by array merging"
        )
    unsupported = [
        o
        for o in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(o)
    ]
    for token in config["added_tokens"]:
        unsupported += [o for o in ("single_word", "lstrip", "rstrip") if token[o]]
        unsupported += (
            ["normalized"] if token["normalized"] and config["normalizer"] else []
        )
    if unsupported:
        raise ValueError(
            f"unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )
