"""The words of a slice of texts as arrays, for work inside a task."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillwise.llm.arrays import counts_to_offsets, segment_sums


class Words:
    """All words of some texts, in order.

    ``codes`` are positions in ``vocabulary``, so work per word is done once per distinct word.
    Text ``i`` has ``counts[i]`` words, which start at ``bounds[i]``.
    """

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        split = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = split.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.counts = split.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        self.bounds = counts_to_offsets(self.counts)

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def codes_by_text(self) -> np.ndarray:
        """For each word, a number that only the same word in the same text shares."""
        return self.owners() << 32 | self.codes

    def hashes(self) -> np.ndarray:
        """For each word, a 64-bit hash that is the same in every task."""
        return hash_strings(self.vocabulary)[self.codes]

    def totals(self, per_word: np.ndarray) -> np.ndarray:
        """For each text, the sum of its words' values."""
        return segment_sums(per_word, self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """The positions from which ``width`` words lie in one text."""
        text_ends = np.repeat(self.bounds[1:], self.counts)
        return np.flatnonzero(np.arange(len(self.codes)) + width <= text_ends)


class Characters:
    """All code points of some strings, in order; those of string ``i`` start at ``bounds[i]``."""

    def __init__(self, strings: pa.Array):
        self.points = np.frombuffer(
            join_as_bytes(strings, "").decode().encode("utf-32-le"), "<u4"
        )
        self.counts = pc.utf8_length(strings).to_numpy().astype(np.int64)
        self.bounds = counts_to_offsets(self.counts)

    def classify(self, kind: Callable[[str], int]) -> np.ndarray:
        """For each character, its ``kind``, which is asked once per distinct character."""
        table = np.bincount(self.points)
        present = np.flatnonzero(table)
        table[present] = [kind(chr(point)) for point in present]
        return table[self.points]

    def count(self, test: Callable[[str], bool]) -> np.ndarray:
        """For each string, how many of its characters pass ``test``."""
        return segment_sums(self.classify(test), self.bounds)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def join_as_bytes(strings: pa.Array, separator: str) -> bytes:
    """All strings as one, in UTF-8."""
    as_list = pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.binary()))
    return pc.binary_join(as_list, separator.encode())[0].as_py()
