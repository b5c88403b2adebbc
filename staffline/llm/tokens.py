"""Turning whole texts into token ids with a tokenizers-library vocabulary.

White space only separates words for these vocabularies, so a text's ids are
its words' ids in order.  Each Python worker remembers the words it has seen
and asks the library once per new word, which is several times faster than
encoding every text from scratch and gives the same ids.
"""

from __future__ import annotations

import array
import os
import re
from collections.abc import Callable

import pyarrow as pa

WORD_VOCABULARY = "word_bpe_49k.json"
#: Remembered words per Python worker; later words are encoded each time.
MEMORY_WORDS = 600_000

# Letters of one case and script block, then plain punctuation: the vocabulary's
# own word pattern always splits between the two.
_PLAIN = re.compile("([a-zß-öø-ÿ]+)([.,!?;:|$%&*#]*)")


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


class WordEncoder(dict):
    """Maps a text's words to their ids, as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # How the byte-level step spells each Latin letter.
        self.spelling = {c: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))[0][0]
                         for c in range(0xDF, 0x100) if chr(c).isalpha()}

    def _library(self, chunk: str) -> bytes:
        return array.array("I", self.tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        plain = _PLAIN.fullmatch(chunk)
        if plain is None:
            ids = self._library(chunk)
            if len(self) < MEMORY_WORDS:
                self[chunk] = ids
            return ids
        word, marks = plain.groups()  # remembered apart, so more words fit
        ids = self.get(word)
        if ids is None:
            spelled = word if word.isascii() else word.translate(self.spelling)
            ids = array.array("I", [t.id for t in self.model.tokenize(spelled)]).tobytes()
            if len(self) < MEMORY_WORDS:
                self[word] = ids
        return ids + self[marks] if marks else ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text has none."""
        if not text:
            return b""
        if "<|" not in text:  # a special token counts only as written
            try:
                text.encode("latin-1")
                text = text.lower()  # the vocabulary is lower case: fewer words to remember
            except UnicodeEncodeError:
                pass
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_held: dict[str, object] = {}


def held_by_worker(key: str, build: Callable[[], object]) -> object:
    """What ``build`` makes, kept by the Python worker from task to task until
    something else is asked for: models with large tables don't pile up when one
    worker serves several steps."""
    if key not in _held:
        _held.clear()
        _held[key] = build()
    return _held[key]


def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for one vocabulary."""
    return held_by_worker(path, lambda: WordEncoder(path))


def ids_column(encoded: list[bytes]) -> pa.Array:
    """Arrow ``list<int32>`` of the ids in each byte string."""
    offsets = [0]
    for ids in encoded:
        offsets.append(offsets[-1] + len(ids) // 4)
    values = pa.Array.from_buffers(pa.int32(), offsets[-1], [None, pa.py_buffer(b"".join(encoded))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def id_bytes(column: pa.ListArray) -> list[memoryview]:
    """The ids of each row as little-endian 32-bit bytes, without copying them."""
    offsets = column.offsets.to_pylist()
    values = column.values
    raw = memoryview(values.buffers()[1] or b"").cast("B")
    at = values.offset
    return [raw[4 * (at + a):4 * (at + b)] for a, b in zip(offsets, offsets[1:])]
