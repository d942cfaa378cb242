"""Encode batches of texts as token ids, tokenizing each distinct word only once.

In most tokenizers, a token never spans the end of a word and the whitespace after it. Texts can
then be split into chunks at those boundaries. Chunks repeat so often that nearly all are cache hits.
"""

import json
import os
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from fieldtally.llm.ragged import RaggedArray

# Token ids are stored as little-endian unsigned 32-bit integers in arrays and binary columns.
TOKEN_ID_DTYPE = "<u4"

_CACHED_CHUNKS = 650_000
_WORDS_PER_CALL = 256
_PUNCTUATION = '.,;:!?#$%&*)"'
_IS_PUNCTUATION = bytes(chr(byte) in _PUNCTUATION for byte in range(256))
# The character that represents a space in byte-level vocabularies.
_BYTE_LEVEL_SPACE = "Ġ"
# Letters below this code point never combine with the previous one or have context-dependent casing.
_LATIN_END = 0x250

# Tokenizer pipeline steps known to give the same output for a full text as for its chunks.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_CHUNK_SAFE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON. It is serialized with the tasks, so executors don't need the file."""
    return Path(path).read_text(encoding="utf-8")


class ChunkEncoder:
    """Encodes full texts by applying an encoding function to their distinct chunks."""

    def __init__(self, encode_chunks: Callable[[list[str]], RaggedArray], cut: bool):
        self._encode_chunks = encode_chunks
        self._cut = cut
        self._chunks = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if not self._cut:
            return self._encode_chunks(texts.to_pylist())
        text_bytes = RaggedArray.from_arrow(texts)
        boundaries = _find_chunk_boundaries(text_bytes)
        chunks = (
            RaggedArray(text_bytes.values, boundaries).to_arrow().dictionary_encode()
        )
        ids = self._look_up(chunks.dictionary.cast(pa.large_binary())).take(
            chunks.indices
        )
        return RaggedArray.from_arrow(ids, TOKEN_ID_DTYPE).join_rows(
            np.searchsorted(boundaries, text_bytes.offsets)
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        # A sequential scan of the whole cache is faster than random access into a hash table of it.
        query_idx = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_idx >= 0)
        result_idx = np.full(len(chunks), -1)
        result_idx[query_idx[hits]] = np.arange(len(hits))
        results = self._ids.take(hits)
        misses = np.flatnonzero(result_idx < 0)
        if len(misses):
            uncached_chunks = chunks.take(misses)
            texts = (
                uncached_chunks.cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = self._encode_chunks(texts).to_arrow(pa.large_binary())
            result_idx[misses] = len(hits) + np.arange(len(misses))
            results = pa.concat_arrays([results, ids])
            self._remember(uncached_chunks, ids)
        return results.take(result_idx)

    def _remember(self, chunks: pa.Array, ids: pa.Array) -> None:
        n_retained = len(self._chunks)
        is_cacheable = pc.less_equal(pc.binary_length(chunks), 32)
        if n_retained + len(chunks) > _CACHED_CHUNKS:
            # Frequent words tend to be cached first, so evict the newer half.
            n_retained //= 2
        self._chunks = pa.concat_arrays(
            [self._chunks[:n_retained], chunks.filter(is_cacheable)]
        )
        self._ids = pa.concat_arrays([self._ids[:n_retained], ids.filter(is_cacheable)])


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> ChunkEncoder:
    """Build a ``tokenizers``-backed encoder that does not add special tokens, truncate or pad.

    Each Python worker reuses the encoder, and therefore its chunk cache, across tasks.
    """
    config = json.loads(definition)
    use_chunks = supports_chunked_encoding(config)
    tokenizer = (
        _LatinWordTokenizer
        if use_chunks and _drops_leading_whitespace(config)
        else _BatchTokenizer
    )(definition)
    return ChunkEncoder(
        tokenizer.encode_chunks if use_chunks else tokenizer.encode_each, use_chunks
    )


class _BatchTokenizer:
    """Joins words into a few long texts, which the library encodes much faster than many short ones."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A vocabulary marks word boundaries on either the last or the first token of each word.
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._marked = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, id_ in vocabulary.items():
            self._marked[id_] = (
                token.endswith(self._suffix)
                if self._suffix
                else token[0] == _BYTE_LEVEL_SPACE
            )

    def encode_each(self, texts: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return RaggedArray.from_lengths(
            np.fromiter(chain(*ids), TOKEN_ID_DTYPE), list(map(len, ids))
        )

    def encode_chunks(self, chunks: list[str]) -> RaggedArray:
        is_word = np.array(
            [chunk[0] == " " and chunk[1:].isalpha() for chunk in chunks], bool
        )
        words, non_words = (
            list(compress(chunks, mask)) for mask in (is_word, ~is_word)
        )
        return _interleave(
            is_word, self._encode_words(words), self.encode_each(non_words)
        )

    def _encode_words(self, words: list[str]) -> RaggedArray:
        """Encode concatenated alphabetic words, then split the ids at each word's boundary token."""
        starts = range(0, len(words) + 1, _WORDS_PER_CALL)
        texts = ["".join(words[start : start + _WORDS_PER_CALL]) for start in starts]
        ids = np.concatenate([self.encode_each([text]).values for text in texts])
        boundaries = np.flatnonzero(self._marked[ids])
        if len(boundaries) != len(words):
            return self.encode_each(words)
        return RaggedArray(
            ids,
            (
                np.append(0, boundaries + 1)
                if self._suffix
                else np.append(boundaries, len(ids))
            ),
        )


class _LatinWordTokenizer(_BatchTokenizer):
    """Normalizes and pre-tokenizes each Latin letter once, then passes words directly to the model."""

    def __init__(self, definition: str):
        super().__init__(definition)
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        char_map = [""] * (_LATIN_END + 1)
        for letter in filter(str.isalpha, map(chr, range(_LATIN_END))):
            normalized = normalizer.normalize_str(letter) if normalizer else letter
            if normalized.isalpha():
                ((char_map[ord(letter)], _),) = pre_tokenizer.pre_tokenize_str(
                    normalized
                )
        self._is_letter = np.array(list(map(bool, char_map)))
        char_map[ord(" ")] = char_map[ord("\n")] = " "
        self._spellings = pa.array(char_map, pa.large_binary())
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()

    def encode_chunks(self, chunks: list[str]) -> RaggedArray:
        code_points = np.frombuffer("".join(chunks).encode("utf-32-le"), "<u4")
        chars = RaggedArray.from_lengths(
            np.minimum(code_points, _LATIN_END), list(map(len, chunks))
        )
        n_non_letters = chars.where(~self._is_letter.take(chars.values)).lengths
        is_word = (n_non_letters == 1) & (chars.lengths > 1)
        is_word &= np.isin(code_points[chars.offsets[:-1]], [ord(" "), ord("\n")])
        words = self._spell(chars.values[np.repeat(is_word, chars.lengths)])
        if len(words) != is_word.sum():
            return super().encode_chunks(chunks)
        return _interleave(
            is_word, words, super().encode_chunks(list(compress(chunks, ~is_word)))
        )

    def _spell(self, code_points: np.ndarray) -> RaggedArray:
        """Return the token ids of each word. Every word must begin with whitespace."""
        starts = np.flatnonzero(code_points <= ord(" "))[::_WORDS_PER_CALL]
        mapped_chars = RaggedArray.from_arrow(self._spellings.take(code_points))
        texts = mapped_chars.join_rows(np.append(starts, len(code_points))).to_arrow(
            pa.large_string()
        )
        encode = partial(self._model.encode_batch_fast, add_special_tokens=False)
        parts = [
            np.array(encode([text])[0].ids, TOKEN_ID_DTYPE)
            for text in texts.to_pylist() or [""]
        ]
        ids = np.concatenate(parts)
        return RaggedArray(ids, np.append(0, np.flatnonzero(self._marked[ids]) + 1))


def supports_chunked_encoding(config: dict) -> bool:
    """Return whether the tokenizer is known to give the same ids for a text as for its chunks."""
    steps = [
        *_flatten_steps(config["normalizer"]),
        *_flatten_steps(config["pre_tokenizer"]),
    ]
    return (
        any(_matches_any(step, _WORD_PRE_TOKENIZERS) for step in steps)
        and all(
            _matches_any(step, _WORD_PRE_TOKENIZERS + _CHUNK_SAFE_STEPS)
            for step in steps
        )
        and not any(map(_can_span_chunks, config["added_tokens"]))
    )


def _drops_leading_whitespace(config: dict) -> bool:
    """Return whether a run of letters is passed to the model unsplit, without leading whitespace."""
    byte_level, regex_split = _WORD_PRE_TOKENIZERS
    first_step, *remaining_steps = _flatten_steps(config["pre_tokenizer"])
    added_tokens = (token["content"] for token in config["added_tokens"])
    return (
        bool(config["model"].get("end_of_word_suffix"))
        and _matches_any(first_step, (regex_split,))
        and len(remaining_steps) <= 1
        and not any(_matches_any(step, (byte_level,)) for step in remaining_steps)
        and all(
            any(c.isascii() and not c.isalpha() for c in content)
            for content in added_tokens
        )
    )


def _matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )


def _interleave(
    is_word: np.ndarray, words: RaggedArray, non_words: RaggedArray
) -> RaggedArray:
    indices = (
        np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
    )
    return RaggedArray.from_arrow(
        RaggedArray.concatenate([words, non_words]).to_arrow().take(indices),
        TOKEN_ID_DTYPE,
    )


def _flatten_steps(step: dict | None) -> list[dict]:
    if step is None:
        return []
    children = step.get("normalizers", step.get("pretokenizers"))
    return (
        [step]
        if children is None
        else [leaf for child in children for leaf in _flatten_steps(child)]
    )


def _can_span_chunks(token: dict) -> bool:
    is_context_sensitive = token["single_word"] or token["lstrip"] or token["rstrip"]
    return is_context_sensitive or any(
        char in token["content"] for char in f" \n{_PUNCTUATION}"
    )


def _find_chunk_boundaries(texts: RaggedArray) -> np.ndarray:
    """Return the offsets of text boundaries and of word ends before a space, newline or punctuation."""
    padded = np.concatenate(
        [np.zeros(3, np.uint8), texts.values, np.zeros(1, np.uint8)]
    )
    byte, previous = padded[3:], padded[2:-1]
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1, E2 or E3.
    after_word = (
        (previous > 0x20) & (padded[1:-2] != 0xC2) & (padded[:-3] - np.uint8(0xE1) > 2)
    )
    after_letter = (previous | np.uint8(0x20)) - np.uint8(ord("a")) < 26
    is_boundary = after_word & ((byte == ord(" ")) | (byte == ord("\n")))
    is_boundary |= after_letter & np.frombuffer(
        byte.tobytes().translate(_IS_PUNCTUATION), bool
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
