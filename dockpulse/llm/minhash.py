"""Compute shingle sets and SuperMinHash signatures for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dockpulse.llm.batches import splitmix64

_GOLDEN_RATIO = 0x9E3779B97F4A7C15
_FRACTION_BITS = 48
_EMPTY_SLOT = np.iinfo(np.uint64).max
_SHUFFLED_ELEMENTS = 1 << 15


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes per text, concatenated into one flat array."""

    elements: np.ndarray
    sizes: np.ndarray

    def each(self) -> list[np.ndarray]:
        return np.split(self.elements, np.cumsum(self.sizes)[:-1])


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, and the word count of each text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = token_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), "u8"
    )
    text_ids = token_lists.value_parent_indices().to_numpy()[is_word]
    return hashes[encoded.indices.to_numpy()[is_word]], np.bincount(
        text_ids, minlength=len(texts)
    )


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the hashes of each text's distinct ``width``-word shingles.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    word_hashes, word_counts = _word_hashes(texts)
    # Zero-pad after each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(word_hashes) + width * (len(texts) + 1), np.uint64)
    padded[
        np.arange(len(word_hashes))
        + width * np.repeat(np.arange(len(texts)), word_counts)
    ] = word_hashes
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles = shingles * np.uint64(_GOLDEN_RATIO) + padded[offset : offset - width]
    starts = np.cumsum(word_counts + width) - word_counts - width
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sets = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        hashes = np.sort(shingles[start:end])
        sets.append(np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]))
    return ShingleSets(np.concatenate(sets), np.array([len(hashes) for hashes in sets]))


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update the signatures of ``set_ids`` in place with the per-slot minimum over ``elements``."""
    slots = signatures.shape[1]
    chunk_signatures = signatures[set_ids[0] : set_ids[-1] + 1]
    set_ids = set_ids - set_ids[0]
    active_sets = np.arange(len(chunk_signatures))
    permutations = np.tile(
        np.arange(slots, dtype=np.min_scalar_type(slots - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * slots
    for rank in range(slots):
        random_bits = splitmix64(
            elements + np.uint64(_GOLDEN_RATIO * (rank + 1) % 2**64)
        )
        # One step of each element's Fisher-Yates shuffle selects the slot that gets this rank.
        swap_indices = (
            offsets
            + rank
            + ((random_bits >> 32) * np.uint64(slots - rank) >> 32).astype(np.int64)
        )
        slot = permutations[swap_indices]
        permutations[swap_indices] = permutations[offsets + rank]
        value = np.uint64(rank << _FRACTION_BITS) | splitmix64(random_bits) >> (
            64 - _FRACTION_BITS
        )
        np.minimum.at(chunk_signatures.reshape(-1), set_ids * slots + slot, value)

        is_active = np.zeros(len(chunk_signatures), bool)
        is_active[active_sets] = (
            chunk_signatures[active_sets].max(axis=1) >> _FRACTION_BITS > rank
        )
        element_mask = is_active[set_ids]
        active_sets = np.flatnonzero(is_active)
        elements = elements[element_mask]
        set_ids = set_ids[element_mask]
        offsets = offsets[element_mask]
        if not len(elements):
            break


def super_minhash(sets: ShingleSets, slots: int) -> np.ndarray:
    """Compute one SuperMinHash signature per set.

    Two signatures match at a slot with probability equal to the Jaccard similarity of their sets.

    Each element uses its own permutation to assign every slot a distinct rank plus a random
    fraction, and each slot keeps the minimum (Ertl, "SuperMinHash", 2017). An element that is the
    minimum in one slot is thus less likely to be so in another, which reduces variance. Ranks are
    processed in ascending order, stopping early for a set once none of its slots can decrease.
    """
    signatures = np.full((len(sets.sizes), slots), _EMPTY_SLOT)
    set_ids = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    for start in range(0, len(set_ids), _SHUFFLED_ELEMENTS):
        chunk = slice(start, start + _SHUFFLED_ELEMENTS)
        _update_signatures(signatures, sets.elements[chunk], set_ids[chunk])
    return signatures


def band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return an LSH bucket key per signature and band, hashing the band number and its slots."""
    keys = np.tile(
        splitmix64(np.arange(1, bands + 1, dtype=np.uint64)), (len(signatures), 1)
    )
    for start in range(0, signatures.shape[1], bands):
        keys = splitmix64(keys + signatures[:, start : start + bands])
    return keys
