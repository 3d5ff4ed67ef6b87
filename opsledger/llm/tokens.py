"""Byte-level BPE token ids of whole texts, through the ``tokenizers`` library.

Such a tokenizer always starts a new piece at a single space or line end that stands between
visible characters. So a text with no other white space can be cut there and each distinct
word encoded once, which is several times faster than encoding running text and gives the
same ids. Arrow cuts the texts and numbers their words. Other texts are encoded as they are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Distinct words that are encoded in one call.
WORDS_AT_ONCE = 100_000
# Texts are encoded in groups of about this many bytes.
GROUP_BYTES = 48_000_000
# Marks that never share a token with a letter before them.
CLOSING = ".,;:!?"
# White space other than one space or line end between visible characters.
IRREGULAR_SPACE = (
    r"\A[ \n]|[ \n]\z|[ \n][ \n]|[\t\x0B-\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def default_tokenizer() -> str:
    """Path of the byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file; a Python worker keeps it from task to task."""
    return WordEncoder(path)


def grouped(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of a string array, each of about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(at, end - at)
        at = end


class WordEncoder:
    """Encodes texts to little-endian unsigned integers of type ``dtype``, without special
    tokens. Missing and empty texts have no ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # The narrowest of 16 and 32 bits that holds every id.
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.width = np.dtype(self.dtype).itemsize
        # Spaces and line ends are spelled with the characters 256 further on.
        self.starts_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.starts_word[[i for token, i in self.tokenizer.get_vocab().items() if token[0] in "\u0120\u010a"]] = True
        self.closing = pa.array([self._ids(mark).tobytes() for mark in ("", *CLOSING)], pa.large_binary())

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        texts = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
        for group in grouped(texts):
            yield from self._encode_group(pc.fill_null(group, ""))

    def _encode_group(self, texts: pa.Array) -> Iterator[bytes]:
        whole = pc.or_(pc.equal(texts, ""), pc.match_substring_regex(texts, IRREGULAR_SPACE))
        # A line end put before the text makes its first word like any other; its id is dropped.
        lines = pc.binary_join_element_wise("", pc.replace_substring(texts.filter(pc.invert(whole)), "\n", " \n"), "\n")
        cut = pc.split_pattern(lines, " ")
        words = cut.flatten().dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        _, starts, data = ids.buffers()
        starts = np.frombuffer(starts, np.int64, len(ids) + 1) if len(ids) else np.zeros(1, np.int64)
        ends = starts[np.cumsum(pc.list_value_length(cut).to_numpy())].tolist()
        data, start, nth = memoryview(data or b""), 0, 0
        for i, irregular in enumerate(whole.to_pylist()):
            if irregular:
                yield self._ids(texts[i].as_py()).tobytes()
            else:
                yield bytes(data[start + self.width : ends[nth]])
                start, nth = ends[nth], nth + 1

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """The ids of distinct words that follow a space, or begin with the line end that they
        follow. A closing mark after a Latin letter is a token of its own, so such words are
        encoded without it."""
        stems = pc.replace_substring_regex(words, rf"([A-Za-z\x{{C0}}-\x{{21F}}])[{CLOSING}]\z", r"\1")
        marks = pc.fill_null(pc.index_in(pc.utf8_slice_codeunits(words, -1), pa.array(list(CLOSING))), -1).to_numpy() + 1
        marks[pc.equal(stems, words).to_numpy(zero_copy_only=False)] = 0
        distinct = stems.dictionary_encode()
        parts = [self._encode_stems(distinct.dictionary.slice(i, WORDS_AT_ONCE)) for i in range(0, len(distinct.dictionary), WORDS_AT_ONCE)]
        ids = pa.concat_arrays(parts) if parts else pa.array([], pa.large_binary())
        return pc.binary_join_element_wise(ids.take(distinct.indices), self.closing.take(pa.array(marks)), pa.scalar(b"", pa.large_binary()))

    def _encode_stems(self, stems: pa.Array) -> pa.Array:
        """Encode the words as one text and part their ids at spaces and line ends."""
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(stems)], stems), " ")[0].as_py()
        ids = self._ids(f" {joined}".replace(" \n", "\n"))
        starts = np.append(np.flatnonzero(self.starts_word[ids]), len(ids)) * self.width
        buffers = [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(ids.tobytes())]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(stems), buffers)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
