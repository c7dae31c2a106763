"""Build the suffix array and longest common prefix (LCP) array of one shard by external-memory induced sorting.

Implements SA-IS (Nong, Zhang and Chan, 2009) with priority queues in place of random access, as proposed by
Bingmann, Fischer and Osipov (2013). An *LMS* (leftmost S-type) position is one where the symbols stop
decreasing and next increase. Once the LMS suffixes are sorted, two scans induce the order of all others: each
suffix popped from the queue enqueues the one that starts a position earlier. The LMS suffixes themselves are
sorted by recursing on a reduced text with one name for each LMS substring.

A suffix is stored as a tuple of its key, its position, its preceding symbols, and its LCP with the adjacent
suffix. LCP values are propagated with range minimum queries. Random access to the text is only needed when a
tuple exhausts its cached symbols, falls within its inducer's block, or has no neighbour from that block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from featureloom.functions.draws import splitmix64
from featureloom.llm.batches import stable_argsort
from featureloom.llm.external_memory import RadixQueue, SpillWorkspace

# Column indices of a suffix tuple. The key is twice the first symbol, plus one if the suffix seeds the scan.
# While naming LMS substrings, the value is a 64-bit fingerprint of the substring instead of an LCP.
KEY, PLACE, VALUE, BEFORE = range(4)
UNKNOWN = -1
MAX_SYMBOLS_CARRIED = 6

# A queue partitions a level's suffixes into at least this many ranges, unless the ranges would be too small.
MIN_RANGES = 8
MIN_RANGE_ROWS = 2048


@dataclass(frozen=True)
class _RecursionLevel:
    """The text at one level of the SA-IS recursion.

    ``symbols`` are ``bits`` bits wide, and less than one block of them lies between two ``splitters`` in sorted
    order. ``origins`` maps them to positions in the shard, whose ``prefixes`` are compared up to their width.
    """

    symbols: np.ndarray
    bits: int
    splitters: np.ndarray
    origins: np.ndarray | None
    prefixes: np.ndarray
    workspace: SpillWorkspace

    @property
    def mask(self) -> int:
        return (1 << self.bits) - 1

    def origin(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions
            if self.origins is None
            else self.origins[positions].astype(np.int64)
        )

    def queue(self, xor_mask: int) -> RadixQueue:
        """Create the queue for a scan. ``xor_mask`` is 0 for ascending order and ``self.mask`` for descending."""
        keys = 2 * (self.splitters ^ xor_mask)
        return RadixQueue(
            np.unique(
                np.concatenate([[0, 2 * self.mask + 2], keys, keys + 1, keys + 2])
            ),
            self.workspace,
        )

    def valleys(self) -> Iterator[np.ndarray]:
        run_starts = np.empty(0, np.int64)
        is_descent = np.empty(0, bool)
        for start in range(1, len(self.symbols), self.workspace.block_rows):
            block = self.symbols[start - 1 : start + self.workspace.block_rows]
            changes = np.flatnonzero(block[1:] != block[:-1])
            run_starts = np.append(run_starts[-1:], start + changes)
            is_descent = np.append(is_descent[-1:], block[1:][changes] < block[changes])
            yield run_starts[:-1][is_descent[:-1] & ~is_descent[1:]]

    def seeds(
        self, positions: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Build the seed tuples for a scan. ``values`` defaults to the fingerprint of each first symbol."""
        positions = positions.astype(np.int64)
        keys = 2 * self.symbols[positions].astype(np.int64) + 1
        return np.column_stack(
            [
                keys,
                positions,
                _fingerprint(keys) if values is None else values,
                self._before(positions),
            ]
        )

    def keys_before(self, tuples: np.ndarray, xor_mask: int) -> np.ndarray:
        """Return the key of the suffix one position earlier, or -1 if this scan does not induce it."""
        keys = tuples[:, BEFORE] & self.mask
        keys ^= xor_mask
        keys <<= 1
        keys |= -((keys < tuples[:, KEY]) | (tuples[:, PLACE] == 0)).view(np.int8)
        return keys

    def step_back(
        self,
        block: np.ndarray,
        row_indices: np.ndarray,
        keys: np.ndarray,
        xor_mask: int,
        naming: bool,
    ) -> np.ndarray:
        """Return the tuples induced by the rows of ``block`` at ``row_indices``."""
        induced = block.take(row_indices, axis=0)
        induced[:, KEY] = keys = keys[row_indices]
        induced[:, PLACE] -= 1
        induced[:, VALUE] = (
            induced[:, VALUE] + _fingerprint(keys, xor_mask) if naming else UNKNOWN
        )
        induced[:, BEFORE] >>= self.bits
        if len(exhausted := np.flatnonzero(induced[:, BEFORE] == 1)):
            induced[exhausted, BEFORE] = self._before(induced[exhausted, PLACE])
        return induced

    def chains(
        self,
        tuples: np.ndarray,
        max_steps: int,
        key_limit: int,
        xor_mask: int,
        naming: bool,
    ) -> tuple[np.ndarray, ...]:
        """Induce up to ``max_steps`` suffixes per tuple below ``key_limit``; return the flattened chains and their lengths."""
        positions = tuples[:, PLACE, None] - np.arange(1, max_steps + 1)
        keys = (
            self.symbols.take(positions, mode="clip").astype(np.int64) ^ xor_mask
        ) << 1
        is_induced = (
            (np.diff(keys, prepend=tuples[:, KEY, None]) >= 0)
            & (keys < key_limit)
            & (positions >= 0)
        )
        in_chain = np.logical_and.accumulate(is_induced, axis=1)
        values = np.full(keys.shape, UNKNOWN)
        if naming:
            values = tuples[:, VALUE, None] + _fingerprint(keys, xor_mask).cumsum(
                axis=1
            )
        positions = positions[in_chain]
        return np.column_stack(
            [keys[in_chain], positions, values[in_chain], self._before(positions)]
        ), in_chain.sum(axis=1)

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the LCP of each pair of suffixes by comparing them directly in the shard."""
        left, right, (size, width) = (
            self.origin(left),
            self.origin(right),
            self.prefixes.shape,
        )
        mismatches = self.prefixes[left] != self.prefixes[right]
        first_diff = mismatches.argmax(axis=1)
        return np.minimum(
            np.where(
                mismatches[np.arange(len(first_diff)), first_diff], first_diff, width
            ),
            size - np.maximum(left, right),
        )

    def _before(self, positions: np.ndarray) -> np.ndarray:
        """Pack the symbols before each position into one integer: nearest in the low bits, sentinel bit on top."""
        packed = np.ones(len(positions), np.int64)
        for distance in range(min(62 // self.bits, MAX_SYMBOLS_CARRIED), 0, -1):
            packed <<= self.bits
            packed |= self.symbols.take(positions - distance, mode="clip")
        return packed


def _fingerprint(keys: np.ndarray, xor_mask: int = 0) -> np.ndarray:
    """Hash keys per scan direction. An LMS substring descends then ascends, so the sum over both parts identifies it."""
    return splitmix64((~keys if xor_mask else keys).view(np.uint64)).view(np.int64)


def _blocks(values: np.ndarray, workspace: SpillWorkspace) -> Iterator[np.ndarray]:
    return (
        values[start : start + workspace.block_rows]
        for start in range(0, len(values), workspace.block_rows)
    )


def _index_type(limit: int) -> type:
    return np.uint32 if limit < 1 << 32 else np.int64


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values[start:stop]`` for each range, using a sparse table."""
    powers = np.frexp((stops - starts).astype(np.float32))[1].astype(np.intp) - 1
    table = np.empty((powers.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for power, (row, next_row) in enumerate(zip(table, table[1:])):
        np.minimum(row[: -1 << power], row[1 << power :], out=next_row[: -1 << power])
    row_offsets = powers * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << powers)),
    )


def _induction_order(
    keys: np.ndarray, inducers: np.ndarray, n_popped: int
) -> np.ndarray:
    """Return the sort order of popped and induced tuples: by key, then popped first, then by inducer order.

    Ties are resolved by pointer doubling along the inducer chains.
    """
    order = stable_argsort(keys)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    slots = np.flatnonzero(order >= n_popped)
    induced = order[slots]
    labels = keys[induced]
    while not (is_first := np.append(True, labels[1:] != labels[:-1])).all():
        ranks[induced] = np.maximum.accumulate(slots * is_first)
        labels = ranks[induced] * len(keys) + ranks[inducers[induced]]
        inducers[induced] = inducers[inducers[induced]]
        label_order = np.argsort(labels, kind="stable")
        induced = induced[label_order]
        labels = labels[label_order]
    order[slots] = induced
    return order


def _induce_within_block(
    level: _RecursionLevel,
    popped: np.ndarray,
    key_limit: int,
    xor_mask: int,
    naming: bool,
) -> tuple[np.ndarray, ...]:
    """Return a popped block merged with the tuples it induces below ``key_limit``, and the keys still to be induced."""
    blocks = [popped]
    keys = [level.keys_before(popped, xor_mask)]
    inducers = [np.arange(len(popped))]
    size = len(popped)
    capacity = level.workspace.block_rows
    while size <= capacity and len(
        active := np.flatnonzero((keys[-1] >= 0) & (keys[-1] < key_limit))
    ):
        # Grow the step count exponentially so that a long run of one symbol takes few iterations.
        max_steps = min(2 * 4 ** (len(blocks) - 1), capacity // len(active))
        induced, lengths = level.chains(
            blocks[-1][active], max_steps, key_limit, xor_mask, naming
        )
        ends = np.cumsum(lengths)
        chain_inducers = size - 1 + np.arange(len(induced))
        chain_inducers[ends - lengths] = size - len(blocks[-1]) + active
        keys[-1][active] = -1
        keys.append(np.full(len(induced), -1))
        keys[-1][ends - 1] = level.keys_before(induced[ends - 1], xor_mask)
        blocks.append(induced)
        inducers.append(chain_inducers)
        size += len(induced)
    if len(blocks) == 1:
        return popped, keys[0]
    tuples = np.concatenate(blocks)
    order = _induction_order(tuples[:, KEY], np.concatenate(inducers), len(popped))
    return tuples.take(order, axis=0), np.concatenate(keys)[order]


def _compute_lcp(
    level: _RecursionLevel, block: np.ndarray, prev_position: np.ndarray
) -> np.ndarray:
    """Compute each suffix's LCP with the previously scanned one. Induced suffixes add the length of their first symbol."""
    keys = block[:, KEY]
    positions = block[:, PLACE]
    inherited_lcp = block[:, VALUE]
    width = level.prefixes.shape[1]
    is_bucket_start = np.append(True, keys[1:] != keys[:-1])
    starts = np.flatnonzero(is_bucket_start)
    symbol_lengths = (
        level.origin(positions[starts] + 1) - level.origin(positions[starts])
    ) * (~keys[starts] & 1)
    lcp = np.minimum(
        inherited_lcp + np.repeat(symbol_lengths, np.diff(starts, append=len(keys))),
        width,
    )
    unknown = np.flatnonzero(is_bucket_start | (inherited_lcp == UNKNOWN))
    lcp[0], predecessors = 0, np.append(prev_position, positions[unknown[1:] - 1])
    unknown = unknown[1 - len(prev_position) :]
    lcp[unknown] = level.compare(positions[unknown], predecessors)
    return lcp.astype(np.min_scalar_type(width))


def _scan(
    level: _RecursionLevel, queue: RadixQueue, xor_mask: int, naming: bool
) -> Iterator[np.ndarray]:
    """Drain the queue, yielding its tuples and all tuples they induce as sorted blocks."""
    prev_position = np.empty(0, np.int64)
    while queue:
        block, keys = _induce_within_block(level, *queue.pop(), xor_mask, naming)
        row_indices = np.flatnonzero(keys >= 0)
        row_indices = row_indices[stable_argsort(keys[row_indices])]
        induced = level.step_back(block, row_indices, keys, xor_mask, naming)
        if not naming:
            block[:, VALUE] = lcp = _compute_lcp(level, block, prev_position)
            pairs = np.flatnonzero(induced[1:, KEY] == induced[:-1, KEY])
            induced[1:, VALUE][pairs] = _range_minima(
                lcp[1:], row_indices[pairs], row_indices[1:][pairs]
            )
            prev_position = block[-1:, PLACE].copy()
        queue.push(induced)
        yield block


def _shift_lcp_to_next(lcp: np.ndarray) -> np.ndarray:
    """Convert LCPs with the previous suffix into LCPs with the next suffix."""
    return np.append(lcp, UNKNOWN)[1:]


def _induce(
    level: _RecursionLevel, seeds: Iterable[np.ndarray], naming: bool
) -> Iterator[np.ndarray]:
    """Induce all suffixes in descending order from LMS seeds in ascending order."""
    asc_queue = level.queue(0)
    desc_queue = level.queue(level.mask)
    last_suffix = level.seeds(np.array([len(level.symbols) - 1]), np.array([UNKNOWN]))
    last_suffix[:, KEY] -= 1
    for block in chain([last_suffix], seeds):
        asc_queue.push(block)
    for block in _scan(level, asc_queue, 0, naming):
        induced = block.take(np.flatnonzero(block[:, KEY] & 1 == 0)[::-1], axis=0)
        induced[:, KEY] ^= 2 * level.mask + 1
        if naming:
            induced = induced.compress(
                level.keys_before(induced, level.mask) >= 0, axis=0
            )
        else:
            induced[::-1, VALUE] = _shift_lcp_to_next(induced[::-1, VALUE])
        desc_queue.push(induced, ahead=True)
    return _scan(level, desc_queue, level.mask, naming)


def _reduce_level(level: _RecursionLevel, lms_positions: np.ndarray) -> _RecursionLevel:
    """Build the next recursion level by naming each LMS substring with its rank."""
    workspace, n_names, n_seen = level.workspace, 0, 0
    stride = min(
        workspace.block_rows, max(len(lms_positions) // MIN_RANGES, MIN_RANGE_ROWS)
    )
    by_position = RadixQueue.of_places(len(level.symbols), workspace)
    splitters = []
    prev_fingerprint = None
    for block in _induce(
        level, map(level.seeds, _blocks(lms_positions, workspace)), naming=True
    ):
        is_lms = (
            (level.keys_before(block, level.mask) < 0)
            & (block[:, KEY] & 1 == 0)
            & (block[:, PLACE] > 0)
        )
        if len(lms_rows := block.compress(is_lms, axis=0)):
            fingerprints = lms_rows[:, VALUE]
            desc_ranks = n_names + np.cumsum(
                np.append(
                    fingerprints[0] != prev_fingerprint,
                    fingerprints[1:] != fingerprints[:-1],
                )
            )
            by_position.push(np.column_stack([lms_rows[:, PLACE], desc_ranks]))
            splitters += desc_ranks[-n_seen % stride :: stride].tolist()
            n_names, n_seen, prev_fingerprint = (
                int(desc_ranks[-1]),
                n_seen + len(lms_rows),
                fingerprints[-1],
            )

    positions = chain(
        _blocks(lms_positions, workspace), [np.array([len(level.symbols)])]
    )
    return replace(
        level,
        symbols=workspace.array(
            (n_names - rows[:, 1] for rows in by_position.drain()), _index_type(n_names)
        ),
        bits=n_names.bit_length(),
        splitters=n_names - np.array(splitters),
        origins=workspace.array(
            map(level.origin, positions), _index_type(len(level.prefixes))
        ),
    )


def _sort_lms_suffixes(level: _RecursionLevel) -> Iterator[np.ndarray]:
    """Yield seed tuples for the LMS suffixes in ascending order, with the LCP values from the recursion."""
    lms_positions = level.workspace.array(
        level.valleys(), _index_type(len(level.symbols))
    )
    if not (rank := len(lms_positions)):
        return
    by_index, by_rank = (RadixQueue.of_places(rank, level.workspace) for _ in range(2))
    for block in _sort_level_suffixes(_reduce_level(level, lms_positions)):
        ranks, rank = rank - 1 - np.arange(len(block)), rank - len(block)
        by_index.push(
            np.column_stack(
                [block[:, PLACE], ranks, _shift_lcp_to_next(block[:, VALUE])]
            )
        )
    for indices, ranks, lcp in map(np.transpose, by_index.drain()):
        by_rank.push(np.column_stack([ranks, level.seeds(lms_positions[indices], lcp)]))
    yield from (np.ascontiguousarray(rows[:, 1:]) for rows in by_rank.drain())


def _sort_level_suffixes(level: _RecursionLevel) -> Iterator[np.ndarray]:
    return _induce(level, _sort_lms_suffixes(level), naming=False)


def sorted_suffixes(
    padded_text: np.ndarray, alphabet_size: int, max_lcp: int, workspace: SpillWorkspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of suffix positions in descending suffix order, and each suffix's LCP with the previous one.

    The text must be followed by ``max_lcp - 1`` padding symbols, and all symbols must be less than
    ``alphabet_size``. Suffixes are sorted on their full length; only the LCP values are capped at ``max_lcp``.
    """
    if len(padded_text) >= max_lcp:
        prefixes = sliding_window_view(padded_text, max_lcp)
        level = _RecursionLevel(
            padded_text[: len(prefixes)],
            alphabet_size.bit_length(),
            np.arange(alphabet_size),
            None,
            prefixes,
            workspace,
        )
        yield from (
            (block[:, PLACE], block[:, VALUE]) for block in _sort_level_suffixes(level)
        )
