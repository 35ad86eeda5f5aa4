"""Arithmetic on bit-sliced numbers (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001).

A bit-sliced number is a list of bitmaps, least significant first. A bitmap is an array of 64-bit words along
its last axis, with one bit per row, so each operation works on 64 rows at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

import numpy as np

Slices = Sequence[np.ndarray]
_ZERO_WORD = np.uint64(0)


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, padded with zeros."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def to_flags(bitmap: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmap.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_slices(values: np.ndarray) -> np.ndarray:
    """Convert non-negative integers to bit slices. The last axis indexes the rows."""
    bit_width = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack(
        [to_bitmap((values >> bit & 1).astype(bool)) for bit in range(bit_width)]
    )


def add(left: Slices, right: Slices, bit_width: int | None = None) -> list[np.ndarray]:
    """Add two bit-sliced numbers by ripple carry. If given, ``bit_width`` must be enough slices to hold the sum."""
    total, carry = [], _ZERO_WORD
    for left_slice, right_slice in zip_longest(left, right, fillvalue=_ZERO_WORD):
        half_sum = left_slice ^ right_slice
        total.append(half_sum ^ carry)
        carry = left_slice & right_slice | half_sum & carry
    return [*total, carry][:bit_width]


def _subset_sums(attributes: np.ndarray) -> list[np.ndarray]:
    """Return the sum of every subset of up to eight attributes, indexed by the subset's bitmask."""
    bit_width, num_attributes, num_words = attributes.shape
    sums = [np.zeros((1, num_words), np.uint64)] * (bit_width + 3)
    for attribute in range(num_attributes):
        sums_with_attribute = add(sums, attributes[:, attribute], len(sums))
        sums = [np.concatenate(halves) for halves in zip(sums, sums_with_attribute)]
    return sums


def weighted_sums(
    attributes: np.ndarray, weights: np.ndarray
) -> tuple[list[np.ndarray], int]:
    """Compute each row's weighted attribute sum per set of signed weights, plus a bias to keep it non-negative.

    ``attributes`` has shape (slices, attributes, words) and ``weights`` has shape (sets, attributes). Returns
    slices of shape (sets, words) and the bias. For each weight bit, the attributes whose weight has that bit
    set are summed, eight at a time from a lookup table. These partial sums are then shifted and added, with
    the sign bit's partial sum complemented.
    """
    bit_width = len(attributes) + weights.shape[1].bit_length()
    sign_bit = int(np.abs(weights).max(initial=0)).bit_length()
    weight_bits = weights >> np.arange(sign_bit + 1)[:, None, None] & 1
    subset_masks = np.packbits(weight_bits.astype(bool), axis=-1, bitorder="little")

    partial_sums: list[np.ndarray] = []
    for group in range(subset_masks.shape[-1]):
        lookup_table = _subset_sums(attributes[:, 8 * group : 8 * group + 8])
        partial_sums = add(
            partial_sums,
            [bitmaps[subset_masks[..., group]] for bitmaps in lookup_table],
            bit_width,
        )

    total: list[np.ndarray] = []
    for bit in range(sign_bit + 1):
        addend = [
            ~bitmaps[bit] if bit == sign_bit else bitmaps[bit]
            for bitmaps in partial_sums
        ]
        total[bit:] = add(total[bit:], addend)
    return total, (2 ** len(partial_sums) - 1) << sign_bit


def top_rows(
    numbers: Slices, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the set and row indices of the ``k`` largest eligible numbers in each set.

    Scans from the most significant slice, tracking the rows confirmed in the top k and those still tied at the
    cutoff. Rows tied after the last slice are exactly equal, and ties are broken by lowest row index.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in reversed(numbers):
        candidates = selected | tied & bitmap
        exceeds_k = np.bitwise_count(candidates).sum(axis=-1, keepdims=True) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)
    remaining_slots = k - np.bitwise_count(selected).sum(
        axis=-1, keepdims=True, dtype=np.int32
    )
    is_tied = to_flags(tied)
    return np.nonzero(
        to_flags(selected)
        | is_tied & (np.cumsum(is_tied, axis=-1, dtype=np.int32) <= remaining_slots)
    )


def values_at(
    numbers: Slices, set_indices: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Return the numbers at the given set and row indices, modulo 2 ** 64."""
    word_indices = row_indices // 64
    shifts = (row_indices % 64).astype(np.uint64)
    return sum(
        (bitmap[set_indices, word_indices] >> shifts & 1) << bit
        for bit, bitmap in enumerate(numbers[:64])
    )
