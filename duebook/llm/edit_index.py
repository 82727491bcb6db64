"""An index for finding passages within a small edit distance of any item in a bounded list.

Edits insert, delete or replace whole words. The embedding of Chakraborty, Goldenberg and Koucký (CGK, 2016) is a
random walk over a sequence: each step emits the current word, and a hash bit of the step and the word decides whether
to advance. Walks misaligned by an edit tend to resynchronize, so a small edit distance becomes a small Hamming
distance between the emitted sequences. Sampling a few of their steps gives a locality-sensitive hash (LSH) key.

An item is walked from its first word to its end. A text is walked from every word, and a prefix of each walk is the
embedding of the item-sized window that starts there, regardless of item length. Walks that converge stay identical, so
they are merged, and the cost per word grows only with the square root of the walk length. Long items are split into
chunks; by the pigeonhole principle, at least one chunk has no more than its proportional share of the edits.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from duebook.llm.words import HashIndex, generate_odd_constants, run_start_mask

# Appended to every text. Its hash bit is always 0, so walks never advance past it and it pads their embeddings.
_END_SENTINEL = np.uint64(0)
_BLOCK_STEPS = 12
_KEY_STEPS = 4
_KEYS_PER_BLOCK = 4
_MIN_KEY_WORDS = 3
_MIN_EMBEDDED_WORDS = 12
_PART_WORDS = 96
_WALK_BATCH_SIZE = 1 << 15
_MAX_CELLS_PER_BATCH = 1 << 18


class EditIndex:
    """An LSH index over ``items``, each an array of word hashes, using ``embeddings`` independent CGK embeddings.

    An item with a key always matches its exact copies. Items too short for keys fall back to exhaustive search:
    ``k`` edits leave at least one of any ``k + 1`` words intact, so every occurrence of the first ``k + 1`` words in
    ``rarity_order`` is checked.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        rarity_order: Sequence[np.ndarray],
        edit_rate: float,
        embeddings: int,
        seed: int,
    ):
        self._lengths = np.array([len(item) for item in items])
        self.max_edits = np.floor(self._lengths * edit_rate + 1e-9).astype(np.int64)
        self._symbols, self._starts = _append_end_sentinels(
            np.concatenate(items), self._lengths
        )
        num_blocks = -(-2 * min(int(self._lengths.max()), _PART_WORDS) // _BLOCK_STEPS)
        self._walks = [
            _CGKEmbedding(num_blocks, seed, embedding_id)
            for embedding_id in range(embeddings)
        ]

        chunk_starts = np.concatenate(
            [
                start + np.arange(0, n, _PART_WORDS)
                for start, n in zip(self._starts, self._lengths)
            ]
        )
        keys, positions = [], []
        for walk in self._walks:
            for sampled_keys, steps, paths in walk.keys(self._symbols, chunk_starts):
                advances = (np.diff(paths[steps], axis=0) > 0).sum(axis=0)
                is_selective = (advances + 1 >= _MIN_KEY_WORDS) & (
                    self._symbols[paths[steps[-1]]] != _END_SENTINEL
                )
                keys.append(sampled_keys[is_selective])
                positions.append(paths[steps[0]][is_selective])
        self._keys = HashIndex(np.concatenate(keys))
        self._key_places = np.concatenate(positions)

        has_key = np.bincount(self._item_at(self._key_places), minlength=len(items)) > 0
        fallback_items = np.flatnonzero(
            ~has_key | (self._lengths < _MIN_EMBEDDED_WORDS)
        )
        anchors = [
            self._starts[item] + pos
            for item in fallback_items
            for pos in rarity_order[item][: self.max_edits[item] + 1]
        ]
        self._anchor_places = np.array(anchors, np.int64)
        self._anchors = HashIndex(self._symbols[self._anchor_places])

    def search(
        self, hashes: np.ndarray, counts: np.ndarray
    ) -> list[dict[int, tuple[int, int, int]]]:
        """Return, per text, a dict from item index to the closest passage found, as (edits, start, exclusive end)."""
        symbols, starts = _append_end_sentinels(hashes, counts)
        matches = [{} for _ in counts]
        for windows in self._windows(symbols, starts):
            for text, item, *passage in self._confirm(windows, symbols, starts, counts):
                matches[text][item] = min(
                    tuple(passage), matches[text].get(item, tuple(passage))
                )
        return matches

    def recall(self, variants: Sequence[np.ndarray], source_items: np.ndarray) -> float:
        """Return the fraction of ``variants`` that have a candidate window aligned with their source item."""
        counts = np.array([len(variant) for variant in variants])
        texts, items, offsets = np.concatenate(
            list(
                self._windows(*_append_end_sentinels(np.concatenate(variants), counts))
            )
        ).T
        is_aligned = (items == source_items[texts]) & (
            np.abs(offsets) <= self.max_edits[items] + 1
        )
        return len(np.unique(texts[is_aligned])) / len(variants)

    def _windows(self, symbols: np.ndarray, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of (text, item, start offset) candidates. Offsets are rounded down to deduplicate nearby hits."""
        for low in range(0, len(symbols), 8 * _WALK_BATCH_SIZE):
            hits = list(
                self._hits(symbols, low, min(low + 8 * _WALK_BATCH_SIZE, len(symbols)))
            )
            text_positions, item_positions = (
                np.concatenate(arrays) for arrays in zip(*hits)
            )
            texts = np.searchsorted(starts, text_positions, "right") - 1
            items = self._item_at(item_positions)
            offsets = (
                text_positions - starts[texts] - (item_positions - self._starts[items])
            )
            yield np.unique(
                np.c_[texts, items, offsets - offsets % (self.max_edits[items] + 1)],
                axis=0,
            )

    def _item_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, positions, "right") - 1

    def _hits(
        self, symbols: np.ndarray, low: int, high: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of anchor and key matches, for windows starting in ``[low, high)``."""
        positions, entries = self._anchors.find(symbols[low:high])
        yield low + positions, self._anchor_places[entries]
        for batch_start in range(low, high, _WALK_BATCH_SIZE):
            walk_starts = np.arange(
                batch_start, min(batch_start + _WALK_BATCH_SIZE, high)
            )
            for walk in self._walks:
                for keys, steps, paths in walk.keys(symbols, walk_starts):
                    path_indices, entries = self._keys.find(keys)
                    yield paths[steps[0], path_indices], self._key_places[entries]

    def _confirm(
        self,
        windows: np.ndarray,
        symbols: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> Iterator:
        """Align each candidate window's item with the surrounding text and yield the matches within ``max_edits``."""
        windows = windows[
            counts[windows[:, 0]] >= (self._lengths - self.max_edits)[windows[:, 1]]
        ]
        lengths = self._lengths[windows[:, 1]]
        for length in np.unique(lengths):
            group = windows[lengths == length]
            max_edits = self.max_edits[group[0, 1]]
            for batch in np.array_split(
                group, min(len(group), 1 + len(group) * length // _MAX_CELLS_PER_BATCH)
            ):
                texts, items, offsets = batch.T
                positions = offsets[:, None] + np.arange(
                    -max_edits, length + 2 * max_edits
                )
                ends = counts[texts, None]
                regions = symbols[
                    starts[texts, None]
                    + np.where((positions < 0) | (positions > ends), ends, positions)
                ]
                patterns = self._symbols[self._starts[items, None] + np.arange(length)]
                # An edit changes at most three word trigrams, so this filter cheaply prunes most candidates.
                fuzzy_rows = []
                for row in np.flatnonzero(
                    _count_missing_trigrams(patterns, regions) <= 3 * max_edits
                ):
                    text = int(texts[row])
                    item = int(items[row])
                    start = starts[texts[row]]
                    match_start = _find_nearby_exact_match(
                        patterns[row],
                        symbols[start : start + counts[text]],
                        int(offsets[row]),
                    )
                    if match_start is None:
                        fuzzy_rows.append(row)
                    else:
                        yield text, item, 0, match_start, match_start + int(length)
                if fuzzy_rows:
                    edits, match_start, match_end = find_closest_passages(
                        patterns[fuzzy_rows], regions[fuzzy_rows]
                    )
                    spans = np.clip(
                        positions[fuzzy_rows, :1] + np.c_[match_start, match_end],
                        0,
                        ends[fuzzy_rows],
                    )
                    yield from np.c_[
                        texts[fuzzy_rows], items[fuzzy_rows], edits, spans
                    ][edits <= max_edits].tolist()


class _CGKEmbedding:
    """A single CGK embedding and its LSH keys. Each key samples one step from every stride in a block of steps."""

    def __init__(self, num_blocks: int, *key: object):
        shape = (num_blocks, _KEYS_PER_BLOCK, _KEY_STEPS)
        stride = _BLOCK_STEPS // _KEY_STEPS
        self._coins = generate_odd_constants(
            num_blocks * _BLOCK_STEPS, "coin", *key
        ).reshape(num_blocks, _BLOCK_STEPS)
        self._factors = generate_odd_constants(np.prod(shape), "factor", *key).reshape(
            shape
        )
        draws = (
            (generate_odd_constants(np.prod(shape), "step", *key) >> 32)
            .astype(np.int64)
            .reshape(shape)
        )
        self._steps = draws % stride + stride * np.arange(_KEY_STEPS)

    def keys(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Walk from the sorted ``positions``, yielding the LSH keys, the sampled steps and the positions at each step."""
        for multipliers, sampled_steps, factors in zip(
            self._coins, self._steps, self._factors
        ):
            positions = positions[run_start_mask(positions)]
            paths = np.empty((_BLOCK_STEPS + 1, len(positions)), np.int64)
            paths[0], emitted = positions, []
            for step, multiplier in enumerate(multipliers):
                emitted.append(symbols.take(paths[step]))
                np.add(
                    paths[step],
                    ((emitted[step] * multiplier) >> 63).view(np.int64),
                    out=paths[step + 1],
                )
            for steps, weights in zip(sampled_steps, factors):
                keys = emitted[steps[0]] * weights[0]
                for step, weight in zip(steps[1:], weights[1:]):
                    keys += emitted[step] * weight
                yield keys, steps, paths
            positions = paths[-1]


def _append_end_sentinels(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes with ``_END_SENTINEL`` after each text, and each text's new start offset."""
    ends = np.cumsum(counts)
    return np.insert(hashes, ends, _END_SENTINEL), ends - counts + np.arange(
        len(counts)
    )


def _count_missing_trigrams(items: np.ndarray, regions: np.ndarray) -> np.ndarray:
    """Return, per row, a lower bound on the number of the item's word trigrams missing from its region."""
    num_bins = 6 * regions.shape[1]

    def count_trigrams(rows: np.ndarray) -> np.ndarray:
        trigram_bins = (
            (5 * rows[:, :-2] + 3 * rows[:, 1:-1] + rows[:, 2:]) % num_bins
        ).astype(np.int64)
        flat_bins = trigram_bins + num_bins * np.arange(len(rows))[:, None]
        return np.bincount(flat_bins.ravel(), minlength=num_bins * len(rows)).reshape(
            len(rows), num_bins
        )

    return np.maximum(count_trigrams(items) - count_trigrams(regions), 0).sum(axis=1)


def _find_nearby_exact_match(
    item: np.ndarray, text: np.ndarray, offset: int
) -> int | None:
    """Return the first exact match within one item length of ``offset``, or None. Cost is independent of text length."""
    low = max(offset - len(item), 0)
    position, misaligned = divmod(
        text[low : offset + 2 * len(item)].tobytes().find(item.tobytes()), text.itemsize
    )
    return None if misaligned else low + position


def find_closest_passages(
    items: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per row, the exact minimum edit distance from the item to any span of its region, and the span's bounds."""
    edit_cost = 1 << 32
    # Each dynamic programming cell packs the edit count into the high 32 bits and the passage start into the low 32.
    positions = np.arange(regions.shape[1] + 1)
    cells = np.tile(positions, (len(regions), 1))
    for word in items.T:
        next_cells = cells + edit_cost
        np.minimum(
            next_cells[:, 1:],
            cells[:, :-1] + edit_cost * (regions != word[:, None]),
            out=next_cells[:, 1:],
        )
        cells = (
            np.minimum.accumulate(next_cells - edit_cost * positions, axis=1)
            + edit_cost * positions
        )
    best = cells.min(axis=1)
    return best // edit_cost, best % edit_cost, cells.argmin(axis=1)
