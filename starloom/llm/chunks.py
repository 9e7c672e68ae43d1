"""Cache tokenizer results so that each distinct word is processed once.

In both byte-level BPE and SentencePiece BPE, a space after a visible character starts a new token.
Splitting a text at those spaces and tokenizing the *chunks* independently gives the same tokens as
tokenizing the whole text. In byte-level BPE, a delimiter (see `marks`) after a letter and a letter
after a single newline also start a new token.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.words import counts_to_bounds

_BYTES_PER_ENTRY = 150


class ChunkCache:
    """Applies a function to text chunks, caching up to roughly `memory` bytes of results.

    The function takes a list of chunks and returns, for each, the bytes of an array of `dtype`.
    `marks` lists non-letter ASCII characters that act as additional delimiters after words.
    """

    def __init__(
        self,
        function: Callable[[list[str]], list[bytes]],
        dtype: str,
        memory: int = 96 << 20,
        marks: str = "",
    ):
        self._function = function
        self._dtype = np.dtype(dtype)
        self._memory = memory
        self._marks = marks
        self._known: dict[str, bytes] = {}
        self._used = 0

    def __call__(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of results for all texts, and each text's offsets into it."""
        chunks, bounds = _split_into_chunks(texts, self._marks)
        encoded = chunks.dictionary_encode()
        distinct_results = self._results(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        results = pa.array(distinct_results, pa.large_binary()).take(encoded.indices)
        offsets = (
            counts_to_bounds(pc.binary_length(results).to_numpy())[bounds]
            // self._dtype.itemsize
        )
        return (
            np.frombuffer(results.buffers()[2] or b"", self._dtype, offsets[-1]),
            offsets,
        )

    def _results(self, chunks: list[str]) -> list[bytes]:
        if self._used > self._memory:
            self._known, self._used = {}, 0
        cache_misses = [chunk for chunk in chunks if chunk not in self._known]
        results = self._function(cache_misses)
        self._known.update(zip(cache_misses, results, strict=True))
        self._used += (
            _BYTES_PER_ENTRY * len(cache_misses)
            + sum(map(len, cache_misses))
            + sum(map(len, results))
        )
        return [self._known[chunk] for chunk in chunks]


def _split_into_chunks(
    texts: pa.StringArray, marks: str
) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Split texts into chunks that share one buffer. Return the chunks and each text's bounds."""
    texts = pa.concat_arrays([texts]).cast(pa.large_string())
    offsets = counts_to_bounds(pc.binary_length(texts).to_numpy())
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8, offsets[-1])
    space_positions = np.flatnonzero(data[2:] == 0x20) + 2
    prev_byte = data[space_positions - 1]
    lead_byte = data[space_positions - 2]
    # Match printable ASCII or a two-byte character from U+00C0 up; none of these is whitespace.
    follows_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[follows_visible]] = is_boundary[offsets] = True
    if marks:
        is_boundary[_find_word_boundaries(data, marks)] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(chunk_offsets, offsets)


def _find_word_boundaries(data: np.ndarray, marks: str) -> np.ndarray:
    """Return offsets of delimiters after an ASCII letter and ASCII letters after a single newline."""

    def is_letter(codes: np.ndarray) -> np.ndarray:
        return (codes | 0x20 >= ord("a")) & (codes | 0x20 <= ord("z"))

    is_delimiter = (
        data[1:].tobytes().translate(bytes(chr(code) in marks for code in range(256)))
    )
    positions = np.flatnonzero(np.frombuffer(is_delimiter, bool)) + 1
    prev_byte = data[positions - 1]
    next_byte = data.take(positions + 1, mode="clip")
    starts_line = (
        (data[positions] == 0x0A)
        & (prev_byte > 0x20)
        & (prev_byte < 0x7F)
        & is_letter(next_byte)
    )
    return np.append(positions[is_letter(prev_byte)], positions[starts_line] + 1)
