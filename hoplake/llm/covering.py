"""A covering code over all 64-bit words, whose codewords serve as anchors for a Hamming join.

Every word has one nearest anchor, its home, within the covering radius. Two words that differ in
at most ``distance`` bits share a join key if each is replicated to the anchors within the radius
plus that distance
(Afrati et al., "Anchor-points algorithms for Hamming and edit distances using MapReduce", 2014).

The code is a direct sum of perfect codes, each covering its own block of bits. The blocks share
the distance budget: a word is replicated to an anchor if its excess over each block's radius sums
to at most ``distance``. No other anchor can be the nearest anchor of a neighbour.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np

from hoplake.llm.batches import positions_within_runs


class PerfectCode(NamedTuple):
    """A cyclic code in which each word lies within ``radius`` bits of exactly one codeword."""

    length: int
    generator: int
    radius: int

    @property
    def check_bits(self) -> int:
        return self.generator.bit_length() - 1

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Return each word's lowest ``length`` bits modulo the generator polynomial."""
        remainders = words & ((1 << self.length) - 1)
        for shift in reversed(range(self.length - self.check_bits)):
            remainders ^= (remainders >> (shift + self.check_bits)) * (
                self.generator << shift
            )
        return remainders


GOLAY = PerfectCode(23, 0b110001110101, 3)
HAMMING = PerfectCode(15, 0b10011, 1)
REPETITION = PerfectCode(3, 0b111, 1)

# 2 ** 36 anchors, so even tens of billions of fingerprints average about one per anchor.
BLOCK_CODES = (GOLAY, GOLAY, HAMMING, REPETITION)


class _SyndromeTable:
    """Maps each syndrome of one block to its error patterns, by ascending Hamming weight."""

    def __init__(self, code: PerfectCode, shift: int, distance: int) -> None:
        bit_masks = [1 << position for position in range(code.length)]
        weights = range(code.radius + distance + 1)
        error_patterns = np.array(
            [
                sum(masks)
                for weight in weights
                for masks in combinations(bit_masks, weight)
            ]
        )
        syndromes = code.syndromes(error_patterns)
        excess = np.maximum(
            np.bitwise_count(error_patterns).astype(np.int8) - code.radius, 0
        )
        counts = np.zeros((2**code.check_bits, distance + 1), np.int64)
        np.add.at(counts, (syndromes, excess), 1)
        order = np.argsort(syndromes, kind="stable")

        self.code, self.shift = code, shift
        self.flips = error_patterns[order] << shift
        self.excess = excess[order]
        self.affordable = counts.cumsum(1)
        self.first = np.searchsorted(syndromes[order], np.arange(len(counts)))


class Anchors:
    """Computes anchors of signed 64-bit words, for neighbours up to ``distance`` bits apart."""

    def __init__(
        self, distance: int, codes: Sequence[PerfectCode] = BLOCK_CODES
    ) -> None:
        shifts = np.cumsum([0, *(code.length for code in codes)])
        self.distance = distance
        self._blocks = [
            _SyndromeTable(code, int(shift), distance)
            for code, shift in zip(codes, shifts)
        ]

    def homes(self, words: np.ndarray) -> np.ndarray:
        """Return the nearest anchor of each word."""
        return self._within(words, 0)[1]

    def around(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word indices and the anchors that may be nearest to a neighbour."""
        return self._within(words, self.distance)

    def _within(
        self, words: np.ndarray, distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        word_indices = np.arange(len(words))
        anchors = words
        budgets = np.full(len(words), distance)
        for block in self._blocks:
            syndromes = block.code.syndromes(words >> block.shift)[word_indices]
            counts = block.affordable[syndromes, budgets]
            pattern_indices = np.repeat(
                block.first[syndromes], counts
            ) + positions_within_runs(counts)
            word_indices = np.repeat(word_indices, counts)
            anchors = np.repeat(anchors, counts) ^ block.flips[pattern_indices]
            budgets = np.repeat(budgets, counts) - block.excess[pattern_indices]
        return word_indices, anchors
