"""Simple-8b encoding of 32-bit ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top 4 bits of each 64-bit word hold a selector that sets how the other 60 bits are split into
equal-width slots. An all-ones slot is an escape marker: its id is the next entry in a separate
array. Token ids are mostly small with occasional large outliers, and escaping an outlier avoids
widening the neighbouring slots.

Words never span blocks of ``BLOCK_IDS`` ids, and each block's word and escape offsets are stored.
Blocks can therefore be encoded in parallel and decoded independently.
"""

from typing import NamedTuple

import numpy as np

from fieldtally.llm.ragged import lengths_to_offsets

BLOCK_IDS = 1024

# Ids per word and bits per id, indexed by selector. A bit width of 0 encodes a run of zeros.
SLOT_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
SLOT_BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_SELECTOR_SHIFT = np.uint64(60)
_WORD_BYTES, _ESCAPE_BYTES = 8, 4
_COUNTS = np.array(SLOT_COUNTS)
_ESCAPE_MARKERS = np.array([(1 << max(bits, 1)) - 1 for bits in SLOT_BITS], np.uint64)


class EncodedBlocks(NamedTuple):
    """Encoded ids. Each offset array has one entry per block, plus a final end offset."""

    words: np.ndarray
    escapes: np.ndarray
    word_offsets: np.ndarray
    escape_offsets: np.ndarray


def encode(ids: np.ndarray) -> EncodedBlocks:
    """Encode unsigned 32-bit ids, choosing each word's selector to minimise bytes per id."""
    best_selectors = _best_selectors(ids)
    starts = _word_starts(best_selectors)
    selectors = best_selectors[starts]
    escape_markers = np.repeat(_ESCAPE_MARKERS[selectors], _COUNTS[selectors])
    escaped = np.flatnonzero(ids >= escape_markers)
    slots = np.minimum(ids, escape_markers)

    words = selectors.astype(np.uint64) << _SELECTOR_SHIFT
    for indices, count, bits in _group_by_selector(selectors):
        id_offsets = starts[indices]
        payloads = words[indices]
        for slot in range(count):
            payloads |= slots[slot:][id_offsets] << np.uint64(slot * bits)
        words[indices] = payloads

    bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    return EncodedBlocks(
        words, ids[escaped], starts.searchsorted(bounds), escaped.searchsorted(bounds)
    )


def decode(
    encoded: EncodedBlocks, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Decode the ids in ``[start, stop)``, reading only the blocks that contain them."""
    start_block = start // BLOCK_IDS
    end_block = -1 if stop is None else -(-stop // BLOCK_IDS)
    words = encoded.words[
        encoded.word_offsets[start_block] : encoded.word_offsets[end_block]
    ]
    selectors = (words >> _SELECTOR_SHIFT).astype(np.uint8)
    starts = lengths_to_offsets(_COUNTS[selectors])

    ids = np.zeros(starts[-1], "<u4")
    is_escaped = np.zeros(starts[-1], bool)
    for indices, count, bits in _group_by_selector(selectors):
        id_offsets = starts[indices]
        payloads = words[indices]
        mask = np.uint64((1 << bits) - 1)
        for slot in range(count):
            values = payloads >> np.uint64(slot * bits) & mask
            ids[slot:][id_offsets] = values
            is_escaped[slot:][id_offsets[values == mask]] = True
    ids[is_escaped] = encoded.escapes[
        encoded.escape_offsets[start_block] : encoded.escape_offsets[end_block]
    ]
    return ids[start - start_block * BLOCK_IDS :][
        : None if stop is None else stop - start
    ]


def _best_selectors(ids: np.ndarray) -> np.ndarray:
    """Return the lowest-cost selector for a word starting at each position."""
    remaining_in_block = np.resize(
        np.arange(BLOCK_IDS, 0, -1, dtype=np.int16), len(ids)
    )
    tail_length = len(ids) % BLOCK_IDS
    remaining_in_block[len(ids) - tail_length :] = np.arange(tail_length, 0, -1)

    best_selectors = np.full(len(ids), len(SLOT_COUNTS) - 1, np.uint8)
    # Costs are bytes per id, scaled by the LCM of the slot counts to keep them integers.
    scale = np.lcm.reduce(SLOT_COUNTS)
    min_cost = np.full(len(ids), scale * _WORD_BYTES, np.uint16)
    for selector in reversed(range(len(SLOT_COUNTS) - 1)):
        count = SLOT_COUNTS[selector]
        n_escapes = _window_sums(ids >= int(_ESCAPE_MARKERS[selector]), count)
        cost = (n_escapes * np.uint16(_ESCAPE_BYTES) + _WORD_BYTES) * np.uint16(
            scale // count
        )
        is_better = (cost < min_cost) & (remaining_in_block >= count)
        if not SLOT_BITS[selector]:
            is_better &= n_escapes == 0
        best_selectors -= (best_selectors - selector) * is_better
        min_cost -= (min_cost - cost) * is_better
    return best_selectors


def _window_sums(flags: np.ndarray, width: int) -> np.ndarray:
    """Count set flags in a forward sliding window of size ``width``, using window doubling."""
    window = np.concatenate([flags.view(np.uint8), np.zeros(2 * width, np.uint8)])
    sums, offset = np.zeros(len(flags), np.uint8), 0
    for size in (1 << bit for bit in range(width.bit_length())):
        if width & size:
            sums += window[offset : offset + len(flags)]
            offset += size
        window = window[:-size] + window[size:]
    return sums


def _word_starts(best_selectors: np.ndarray) -> np.ndarray:
    """Find each word's start position by advancing through all blocks in parallel, word by word."""
    is_start = np.zeros(len(best_selectors), bool)
    cursors = np.arange(0, len(best_selectors), BLOCK_IDS)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + _COUNTS[best_selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_IDS > 0) & (cursors < len(best_selectors))]
    return np.flatnonzero(is_start)


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, slot count, bit width) for each used selector with a non-zero width."""
    used = [s for s in np.flatnonzero(np.bincount(selectors)) if SLOT_BITS[s]]
    return [
        (np.flatnonzero(selectors == s), SLOT_COUNTS[s], SLOT_BITS[s]) for s in used
    ]
