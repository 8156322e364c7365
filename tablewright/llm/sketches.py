"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tablewright.blocks import hash_keys
from tablewright.llm.words import ASCII_LOWERCASE_TABLE, TokenizedTexts, window_hashes

EMPTY = np.iinfo(np.uint64).max
_FRACTION_BITS = 40


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes, ignoring ASCII case.

    A text with fewer words yields a single shingle of all its words, and a text without words yields none.
    """
    words = TokenizedTexts.split(texts, ASCII_LOWERCASE_TABLE)
    shingle_hashes = window_hashes(words.hashes, width)
    sets = []
    for start, end in pairwise(words.firsts.tolist()):
        if end - start < width:
            sets.append(window_hashes(words.hashes[start:end], end - start))
        else:
            shingles = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(
                shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
            )
    return sets


def compute_similarity_sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Return a sketch of ``size`` coordinates per set.

    Two sketches match in a coordinate with probability equal to the sets' Jaccard similarity. Each of the first
    ``size`` rounds hashes every element into a bin; each of the next ``size`` assigns all elements to one fixed bin, so
    no coordinate of a non-empty set stays ``EMPTY``. A bin keeps the minimum value from the earliest round that fills
    it, so a set is finished once all its bins are filled, which takes a single round for a large set. The number of
    matching coordinates obeys the same Chernoff bounds as ``size`` independent MinHashes.
    """
    sketches = np.full((len(sets), size), EMPTY)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    elements = np.concatenate(sets)
    unfinished = np.ones(len(sets), bool)
    for round_index in range(2 * size):
        if not len(elements):
            break
        hashes = hash_keys(elements, round_index)
        hashed_bins = ((hashes >> _FRACTION_BITS).astype(np.int64) * size) >> (
            64 - _FRACTION_BITS
        )
        bins = hashed_bins if round_index < size else round_index - size
        values = (round_index << _FRACTION_BITS) | (
            hashes & ((1 << _FRACTION_BITS) - 1)
        )
        np.minimum.at(sketches.reshape(-1), set_indices * size + bins, values)
        unfinished[unfinished] = (sketches[unfinished] == EMPTY).any(axis=1)
        is_active = unfinished[set_indices]
        set_indices = set_indices[is_active]
        elements = elements[is_active]
    return sketches


def compute_lsh_buckets(
    sets: list[np.ndarray], bands: int, band_rows: int
) -> np.ndarray:
    """Return ``bands`` LSH bucket keys per set. Sets share a bucket if their sketches match across that entire band."""
    coordinates = compute_similarity_sketches(sets, bands * band_rows).reshape(
        len(sets), band_rows, bands
    )
    keys = hash_keys(np.arange(bands), 0)
    for row in range(band_rows):
        keys = hash_keys(keys ^ coordinates[:, row], row)
    return keys.view(np.int64)
