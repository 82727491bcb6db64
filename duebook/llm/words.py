"""Vectorized word tokenization and hashing with NumPy over Arrow buffers. These helpers run inside Spark tasks."""

import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from duebook.llm.columns import sanitize_utf8

_CHUNK_BYTES = 1 << 20
_LONG_WORD_BYTES = 48
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables that lowercase A-Z and map word delimiters to spaces.
_WHITESPACE_SPLIT_TABLE = bytes(
    _SPACE if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
_PUNCTUATION_SPLIT_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
# Scripts without spaces, in which each character counts as a word.
_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA")


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit permutation in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def generate_odd_constants(count: int, *key: object) -> np.ndarray:
    """Generate pseudorandom odd 64-bit integers, determined entirely by ``key``."""
    seed = np.uint64(xxhash.xxh64_intdigest("/".join(map(str, key)).encode()))
    return splitmix64_mix(
        seed + np.arange(count, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    ) | np.uint64(1)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=mask[1:])
    return mask


class Words:
    """Flattened words of a batch of texts. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``; nulls have no words."""

    def __init__(self, content: bytes, offsets: np.ndarray):
        self._bytes = content + b" " * 8
        edges = np.flatnonzero(
            np.diff(np.frombuffer(self._bytes, np.uint8) != _SPACE, prepend=False)
        )
        self._starts = edges[::2].copy()
        self.lengths = edges[1::2] - self._starts
        self.bounds = np.searchsorted(self._starts, offsets)
        self.counts = np.diff(self.bounds)

    @classmethod
    def spaced(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing A-Z."""
        return cls(*_translate_and_concat(texts, _WHITESPACE_SPLIT_TABLE))

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenize into runs of letters and digits in any script, ignoring case and punctuation."""
        casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        return cls(
            *_normalize_non_ascii(
                *_translate_and_concat(casefolded, _PUNCTUATION_SPLIT_TABLE)
            )
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, truncated to its first ``stem_bytes`` bytes if given."""
        lengths = (
            self.lengths if stem_bytes is None else np.minimum(self.lengths, stem_bytes)
        )
        uint64_view = np.ndarray(len(self._bytes) - 7, "<u8", self._bytes, strides=(1,))

        def mix_block(
            state: np.ndarray, starts: np.ndarray, remaining: np.ndarray
        ) -> np.ndarray:
            return splitmix64_mix(
                state
                ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            )

        hashes = mix_block(
            lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15),
            self._starts,
            lengths,
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            hashes[pending] = mix_block(
                hashes[pending],
                self._starts[pending] + offset,
                lengths[pending] - offset,
            )
            pending = pending[lengths[pending] > offset + 8]
        for word_index in pending:
            start = self._starts[word_index]
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self._bytes[start : start + lengths[word_index]]
            )
        return hashes

    def shingle_sets(self, width: int) -> list[np.ndarray]:
        """Return each text's sorted, distinct hashes of ``width``-word shingles. A shorter text is one shingle."""
        padding = width - 1
        padded = np.zeros(
            len(self.lengths) + padding * (len(self.counts) + 1), np.uint64
        )
        padded[np.arange(len(self.lengths)) + padding * self.owners()] = self.hashes()
        shingles = np.zeros(len(padded) - padding, np.uint64)
        for offset, multiplier in enumerate(generate_odd_constants(width, "shingle")):
            shingles += padded[offset : offset + len(shingles)] * multiplier
        shingles = splitmix64_mix(shingles)
        sets = []
        for text_index, (first_word, count) in enumerate(
            zip(self.bounds.tolist(), self.counts.tolist())
        ):
            start = first_word + padding * text_index
            sorted_shingles = np.sort(
                shingles[start : start + max(count - padding, min(count, 1))]
            )
            sets.append(sorted_shingles[run_start_mask(sorted_shingles)])
        return sets


def _translate_and_concat(texts: pa.Array, table: bytes) -> tuple[bytes, np.ndarray]:
    """Return the concatenated, space-terminated texts translated through ``table``, and their byte offsets."""
    empty = pa.scalar("", pa.large_string())
    space = pa.scalar(" ", pa.large_string())
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.large_string()).fill_null(empty), empty, space
    )
    offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
    return terminated.buffers()[2][: offsets[-1]].to_pybytes().translate(table), offsets


def _normalize_non_ascii(
    content: bytes, offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Replace non-ASCII characters other than letters, digits and marks with spaces, and space out CJK characters."""
    data = np.frombuffer(content + b"   ", np.uint8).copy()
    char_starts = np.flatnonzero(data >= 0xC2)
    widths = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
    uint32_view = np.ndarray(len(content), "<u4", data, strides=(1,))
    unique_codes, inverse = np.unique(
        uint32_view[char_starts] & _LOW_BYTE_MASKS[widths], return_inverse=True
    )
    chars = [
        code.to_bytes(4, "little").decode(errors="replace")[0]
        for code in unique_codes.tolist()
    ]
    is_delimiter = np.array(
        [unicodedata.category(char)[0] not in "LNM" for char in chars], bool
    )[inverse]
    is_unspaced = np.array(
        [unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS) for char in chars],
        bool,
    )[inverse]
    for byte_index in range(4):
        data[char_starts[is_delimiter & (widths > byte_index)] + byte_index] = _SPACE
    if not is_unspaced.any():
        return data.tobytes(), offsets
    split_points = np.union1d(
        char_starts[is_unspaced], char_starts[is_unspaced] + widths[is_unspaced]
    )
    return np.insert(data, split_points, _SPACE).tobytes(), offsets + np.searchsorted(
        split_points, offsets
    )


class HashIndex:
    """A lookup index over a fixed array of 64-bit hashes, optimized for lookups that mostly miss."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes, kind="stable")
        self._sorted = hashes[self._order]
        bits = min(max(len(hashes).bit_length() + 6, 12), 26)
        self._shift = 64 - bits
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of every match in ``values`` and in the indexed array, ordered by the former."""
        candidates = np.flatnonzero(
            self._occupied.take((values >> self._shift).view(np.int64))
        )
        starts = np.searchsorted(self._sorted, values[candidates], "left")
        counts = np.searchsorted(self._sorted, values[candidates], "right") - starts
        entries = np.repeat(starts + counts - np.cumsum(counts), counts) + np.arange(
            counts.sum()
        )
        return np.repeat(candidates, counts), self._order[entries]


def chunk_texts(texts: pa.Array) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about 1 MB, to bound the size of intermediate arrays."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    bounds = [
        *np.flatnonzero(
            run_start_mask((np.cumsum(sizes) - sizes) // _CHUNK_BYTES)
        ).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def apply_text_udf(
    func: Callable[..., Sequence], result_type: str, text_col: str, *other_cols: str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives chunks of the named columns and must return one value per row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_chunks(*batch: pa.Array) -> pa.Array:
        results = [
            pa.array(func(*[column[chunk] for column in batch]), arrow_type)
            for chunk in chunk_texts(batch[0])
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # The UDF is deterministic, but the flag stops Spark from evaluating it once for a filter and again for the output.
    return arrow_udf(apply_in_chunks, spark_type).asNondeterministic()(
        sanitize_utf8(text_col), *other_cols
    )
