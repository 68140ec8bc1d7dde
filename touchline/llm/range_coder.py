"""An adaptive context-mixing range coder for token ids.

Ids are encoded in blocks. Each block starts from an empty model and has its own checksum, so it can be decoded
independently. A block is split into lanes, each with its own range coder. The lanes advance in lockstep, so each step
is vectorized across them with NumPy. All lanes share one model, which both the encoder and the decoder refit on the
full history whenever it has grown fourfold. Only integer arithmetic is used, so decoding is deterministic across
machines.
"""

import zlib
from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np

from touchline.llm.buffers import sizes_to_offsets, sum_by_row
from touchline.llm.files import CorruptDataError

BLOCK_TOKENS = 2**22
ID_BITS = 21
MAX_ALPHABET = 2**ID_BITS

_EPOCH_GROWTH_FACTOR = 4
_STEPS_PER_BATCH = 8
_MAX_BOOST = 2**26
_WORD_MODULUS = 2**32
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
# Column indices into _ContextMixingModel.table.
_LOW, _HIGH, _CONTEXT, _ID, _BASE, _TOTAL, _MARK, _BOOST = range(8)


class EncodedBlock(NamedTuple):
    """A block of encoded ids, all below ``alphabet``. ``words`` concatenates the 32-bit words of all lanes."""

    tokens: int
    alphabet: int
    checksum: int
    lane_words: np.ndarray
    words: np.ndarray


def _pack_ngram_keys(steps: np.ndarray, length: int) -> np.ndarray:
    """Pack each n-gram of ``length`` ids within a lane into a single integer key."""
    keys = steps[: 1 - length].astype(np.int64)
    for offset in range(1, length):
        keys <<= ID_BITS
        keys |= steps[offset : offset + len(keys)]
    return keys


def _split_ngram_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split packed n-gram keys into their prefixes and last ids."""
    return keys >> ID_BITS, keys & MAX_ALPHABET - 1


def _find_run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate([sorted_keys[:1] >= 0, sorted_keys[1:] != sorted_keys[:-1]])
    )


class _KeyIndex:
    """A hash index of distinct keys. On a collision, the most frequent key gets the slot and others use binary search."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys = np.append(keys, 2**62)
        self.shift = 62 - len(keys).bit_length()
        self.places = np.full(2 ** (64 - self.shift), -1, np.int32)
        frequency_order = np.argsort(counts)
        self.places[self._slots(keys[frequency_order])] = frequency_order
        self.overflows = np.bincount(self._slots(keys), minlength=len(self.places)) > 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * _GOLDEN_RATIO >> self.shift).view(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the sorted keys, or -1 if it is missing."""
        slots = self._slots(keys)
        indices = self.places.take(slots)
        misses = np.flatnonzero(self.keys.take(indices) != keys)
        indices.put(misses, -1)
        collisions = misses[self.overflows.take(slots.take(misses))]
        candidates = np.searchsorted(self.keys, keys.take(collisions))
        indices.put(
            collisions,
            np.where(
                self.keys.take(candidates) == keys.take(collisions), candidates, -1
            ),
        )
        return indices


class _ContextMixingModel:
    """Order-0, order-1 and order-2 predictions, estimated from ``history`` (steps x lanes) and mixed into one table.

    Each id's range is divided among its observed successors by their discounted order-1 counts. The discounted mass is
    redistributed by order-0 frequency, and the remainder forms an escape interval for unseen successors, which are
    encoded with order 0 alone. Order 2 widens the interval of the most frequent successor of the last two ids by the
    amount that the lower orders underestimate it.

    Row i of ``table`` is the escape after id i, and the remaining rows are the observed bigrams. Each row stores its
    own interval and, because it also represents the last one or two ids as a context, the prediction for the next id.
    """

    def __init__(self, history: np.ndarray, alphabet_size: int):
        trigrams = _pack_ngram_keys(history, 3).ravel()
        trigrams.sort()
        run_starts = _find_run_starts(trigrams)
        trigrams, trigram_counts = trigrams[run_starts], np.diff(
            run_starts, append=len(trigrams)
        )
        bigram_starts = _find_run_starts(trigrams >> ID_BITS)
        self.pairs = trigrams[bigram_starts] >> ID_BITS
        bigram_counts = np.add.reduceat(trigram_counts, bigram_starts)
        self.alphabet, self.counts, (first_ids, second_ids) = (
            alphabet_size,
            bigram_counts,
            _split_ngram_keys(self.pairs),
        )
        unigram_weights = np.ones(alphabet_size, np.int64)
        np.add.at(unigram_weights, second_ids, 4 * bigram_counts)
        self.order0 = sizes_to_offsets(unigram_weights)

        n_successors = np.bincount(first_ids, minlength=alphabet_size)
        context_offsets = sizes_to_offsets(n_successors)
        backoff_mass = (
            n_successors[first_ids] * unigram_weights[second_ids] // self.order0[-1]
        )
        widths = np.concatenate(
            [
                n_successors + 1 - sum_by_row(backoff_mass, context_offsets),
                2 * bigram_counts - 1 + backoff_mass,
            ]
        )
        row_order = np.insert(
            np.arange(alphabet_size, len(widths), dtype=np.int32),
            context_offsets[:-1],
            np.arange(alphabet_size),
        )
        self.row_at = np.repeat(row_order, widths[row_order])
        starts = np.empty_like(widths)
        starts[row_order] = sizes_to_offsets(widths[row_order])[:-1]
        bases = starts[:alphabet_size]
        totals = np.diff(starts[:alphabet_size], append=len(self.row_at))
        contexts, last_ids = (
            np.concatenate([np.arange(alphabet_size), ids])
            for ids in (first_ids, second_ids)
        )
        lows = starts - bases[contexts]

        top_counts, top_ids = _split_ngram_keys(
            np.maximum.reduceat(
                trigram_counts << ID_BITS | _split_ngram_keys(trigrams)[1],
                bigram_starts,
            )
        )
        eligible = np.flatnonzero(top_counts > 1)
        predicted_rows = alphabet_size + np.searchsorted(
            self.pairs[:-1], second_ids[eligible] << ID_BITS | top_ids[eligible]
        )
        excess = (top_counts[eligible] - 1) * totals[second_ids[eligible]] - (
            bigram_counts[eligible] + 1
        ) * widths[predicted_rows]
        boost_offsets, boosts = np.zeros((2, len(widths)), np.int64)
        boost_offsets[alphabet_size + eligible] = lows[predicted_rows]
        boosts[alphabet_size + eligible] = np.clip(
            excess // (bigram_counts[eligible] - top_counts[eligible] + 3),
            0,
            _MAX_BOOST,
        )
        columns = (
            lows,
            lows + widths,
            contexts,
            last_ids,
            bases[last_ids],
            totals[last_ids] + boosts,
            boost_offsets,
            boosts,
        )
        self.table = np.array(columns, np.int32).T.copy()

    def pair_rows(self, steps: np.ndarray) -> np.ndarray:
        """Return the table row index of each (previous id, id) bigram. Unseen bigrams map below ``alphabet``."""
        key_index = _KeyIndex(self.pairs, self.counts)
        row_indices = np.empty(steps[1:].shape, np.int32)
        for start in range(0, len(row_indices), _STEPS_PER_BATCH):
            bigrams = _pack_ngram_keys(steps[start : start + _STEPS_PER_BATCH + 1], 2)
            row_indices[start : start + _STEPS_PER_BATCH] = (
                key_index.find(bigrams) + self.alphabet
            )
        return row_indices

    def read(self, row_indices: np.ndarray) -> np.ndarray:
        return self.table.take(row_indices, axis=0)


def _compute_boosted_bounds(
    rows: np.ndarray, boost_offsets: np.ndarray, boosts: np.ndarray
) -> np.ndarray:
    """Return each row's interval bounds, adding the order-2 boost to any bound above the boost offset."""
    bounds = rows.T[: _HIGH + 1].copy()
    return bounds + (boosts & boost_offsets - bounds >> 31)


class _RangeEncoder:
    """One range encoder per lane. Carries are recorded with the word that overflowed and propagated in ``finish``."""

    def __init__(self, n_lanes: int):
        self.spans = np.full(n_lanes, 2**64 - 1, np.uint64)
        self.lows = np.zeros(n_lanes, np.uint64)
        self.carries = np.zeros(n_lanes, bool)
        self.emitted: list[tuple[np.ndarray, ...]] = []

    def put(self, bounds: np.ndarray, totals: np.ndarray) -> None:
        """Narrow each lane's range to the interval given by ``bounds`` relative to ``totals``."""
        low, high = bounds.astype(np.uint64) * (self.spans // totals.astype(np.uint64))
        self.spans = high - low
        self.lows += low
        self.carries |= self.lows < low
        self._shift(np.flatnonzero(self.spans < _WORD_MODULUS))

    def _shift(self, lanes: np.ndarray) -> None:
        lows = self.lows.take(lanes)
        self.emitted.append(
            (
                lanes.astype(np.uint16),
                (lows >> 32).astype(np.uint32),
                self.carries.take(lanes),
            )
        )
        self.lows[lanes], self.spans[lanes], self.carries[lanes] = (
            lows << 32,
            self.spans.take(lanes) << 32,
            False,
        )

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return the word count per lane and the concatenated words."""
        for _ in range(2):
            self._shift(np.arange(len(self.spans)))
        lanes, words, carries = map(np.concatenate, zip(*self.emitted))
        order = np.argsort(lanes, kind="stable")
        words = words[order]
        carry_indices = np.flatnonzero(carries[order])
        while len(carry_indices := carry_indices - 1):
            words[carry_indices] += 1
            carry_indices = carry_indices[words[carry_indices] == 0]
        return np.bincount(lanes).astype(np.uint32), words


class _RangeDecoder:
    def __init__(self, block: EncodedBlock):
        self.words = block.words
        self.cursors = sizes_to_offsets(block.lane_words)[:-1] + 2
        self.codes = (
            self.words[self.cursors - 2].astype(np.uint64) << 32
            | self.words[self.cursors - 1]
        )
        self.spans = np.full(len(self.cursors), 2**64 - 1, np.uint64)

    def points(self, totals: np.ndarray) -> np.ndarray:
        """Scale each lane's code to a cumulative frequency relative to ``totals``."""
        self.units = self.spans // totals.astype(np.uint64)
        return (self.codes // self.units).astype(np.int32)

    def take(self, bounds: np.ndarray) -> None:
        """Narrow each lane's range to ``bounds``, which must contain the result of the last ``points`` call."""
        low, high = bounds.astype(np.uint64) * self.units
        self.codes -= low
        self.spans = high - low
        refill_lanes = np.flatnonzero(self.spans < _WORD_MODULUS)
        cursors = self.cursors.take(refill_lanes)
        self.codes[refill_lanes] = self.codes.take(
            refill_lanes
        ) << 32 | self.words.take(cursors, mode="clip")
        self.spans[refill_lanes], self.cursors[refill_lanes] = (
            self.spans.take(refill_lanes) << 32,
            cursors + 1,
        )


def _iter_epochs(
    grid: np.ndarray, alphabet_size: int
) -> Iterator[tuple[_ContextMixingModel, np.ndarray]]:
    """Yield each epoch's model and steps, prefixed with the preceding step. Step 0 of ``grid`` is context only."""
    start = 1
    while start < len(grid):
        end = min(start * _EPOCH_GROWTH_FACTOR, len(grid))
        end = len(grid) if len(grid) - end < start else end
        yield _ContextMixingModel(grid[:start], alphabet_size), grid[start - 1 : end]
        start = end


def _encode_epoch(
    encoder: _RangeEncoder, model: _ContextMixingModel, steps: np.ndarray
) -> None:
    """Encode all steps except the first, which is context only.

    Escaped ids are encoded first, distributed evenly across the lanes. Lane 0 stores the number of steps they occupy.
    """
    row_indices = model.pair_rows(steps)
    n_lanes = steps.shape[1]
    escape_indices = np.flatnonzero(row_indices < model.alphabet)
    escaped_ids = np.resize(
        steps[1:].take(escape_indices), (-(-len(escape_indices) // n_lanes), n_lanes)
    )
    is_first_lane = np.arange(n_lanes) == 0
    encoder.put(
        len(escaped_ids) * is_first_lane + [[0], [1]],
        len(row_indices) * is_first_lane + 1,
    )
    for ids in escaped_ids:
        encoder.put(model.order0.take([ids, ids + 1]), model.order0[-1:])

    row_indices.put(escape_indices, steps.take(escape_indices))
    state = model.read(steps[0])
    step_ends = np.searchsorted(
        escape_indices, n_lanes * np.arange(1, len(row_indices))
    )
    for step, step_rows, escaped_lanes in zip(
        steps[1:], row_indices, np.split(escape_indices % n_lanes, step_ends)
    ):
        (totals, boost_offsets, boosts), state = state.T[_TOTAL:].copy(), model.read(
            step_rows
        )
        encoder.put(_compute_boosted_bounds(state, boost_offsets, boosts), totals)
        state[escaped_lanes] = model.read(step.take(escaped_lanes))


def _decode_epoch(
    decoder: _RangeDecoder, model: _ContextMixingModel, steps: np.ndarray
) -> None:
    """Decode into ``steps[1:]`` in place, using the first step as context."""
    is_first_lane = np.arange(steps.shape[1]) == 0
    n_escape_steps = decoder.points((len(steps) - 1) * is_first_lane + 1)
    decoder.take(n_escape_steps + [[0], [1]])
    id_lookup = np.repeat(
        np.arange(model.alphabet, dtype=np.int32), np.diff(model.order0)
    )
    escaped_ids = np.zeros(
        (n_escape_steps[0] % len(steps) + 1, steps.shape[1]), np.int32
    )
    for ids in escaped_ids[:-1]:
        ids[:] = id_lookup.take(decoder.points(model.order0[-1:]), mode="clip")
        decoder.take(model.order0.take([ids, ids + 1]))

    state, n_consumed = model.read(steps[0]), 0
    for step in steps[1:]:
        bases, totals, boost_offsets, boosts = state.T[_BASE:].copy()
        points = decoder.points(totals)
        row_indices = model.row_at.take(
            bases + np.minimum(points, np.maximum(boost_offsets, points - boosts)),
            mode="clip",
        )
        state = model.read(row_indices)
        escaped_lanes = np.flatnonzero(row_indices < model.alphabet)
        decoder.take(_compute_boosted_bounds(state, boost_offsets, boosts))
        state[escaped_lanes] = model.read(
            escaped_ids.take(
                np.arange(n_consumed, n_consumed := n_consumed + len(escaped_lanes)),
                mode="clip",
            )
        )
        step[:] = state[:, _ID]


def encode_block(ids: np.ndarray) -> EncodedBlock:
    """Encode between 1 and ``BLOCK_TOKENS`` unsigned 32-bit ids, each below ``MAX_ALPHABET``."""
    alphabet_size = int(ids.max()) + 1
    n_lanes = min(2 * isqrt(len(ids)), len(ids) // 256 + 1)
    if alphabet_size > MAX_ALPHABET or len(ids) > BLOCK_TOKENS:
        raise ValueError(
            f"A block holds at most {BLOCK_TOKENS} ids below {MAX_ALPHABET}."
        )
    grid = np.zeros((-(-len(ids) // n_lanes) + 1, n_lanes), np.uint32)
    grid[1:] = (
        np.pad(ids, (0, grid[1:].size - len(ids)), mode="edge").reshape(n_lanes, -1).T
    )

    encoder = _RangeEncoder(n_lanes)
    for model, steps in _iter_epochs(grid, alphabet_size):
        _encode_epoch(encoder, model, steps)
    return EncodedBlock(len(ids), alphabet_size, zlib.crc32(ids), *encoder.finish())


def decode_block(block: EncodedBlock) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptDataError`` on a checksum mismatch."""
    decoder = _RangeDecoder(block)
    n_lanes = len(block.lane_words)
    grid = np.zeros((-(-block.tokens // n_lanes) + 1, n_lanes), np.uint32)
    for model, steps in _iter_epochs(grid, block.alphabet):
        _decode_epoch(decoder, model, steps)
    ids = grid[1:].T.ravel()[: block.tokens]
    if zlib.crc32(ids) != block.checksum:
        raise CorruptDataError("A block does not match its checksum.")
    return ids
