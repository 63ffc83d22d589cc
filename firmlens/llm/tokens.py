"""Token ids of whole text columns by a public word-level BPE tokenizer.

The tokenizer never merges across white space, so each distinct word is encoded
once and its ids are reused. The results equal encoding each text as a whole.
"""

from __future__ import annotations

import os
import unicodedata
from array import array
from functools import cache

import numpy as np
import pyarrow as pa

from firmlens.llm.text_arrays import span_hashes, texts_of, words_of

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words remembered by one worker before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 600_000
_TAIL = ".,!|%&*$#"

_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_OTHERS = (b for b in range(256) if b not in _PRINTABLE)
#: The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, the rest from 256 on.
_BYTE_CHARACTERS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(_OTHERS)}


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, or in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes text columns, remembering the ids of words."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._forget()

    def _forget(self) -> None:
        self._places: dict[int, int] = {}
        self._pieces: dict[str, bytes] = {}
        self._pool, self._used = np.zeros(1 << 20, np.uint32), 0

    def _piece(self, piece: str) -> bytes:
        """Ids of a word or part of one. Composed Latin letters need no normalising but lower case, so only the merges run."""
        if piece.isalpha() and (piece.isascii() or max(piece) < "\u0130" and unicodedata.is_normalized("NFC", piece)):
            if not piece.isascii():
                piece = piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
            return array("I", [token.id for token in self._model.tokenize(piece)]).tobytes()
        return array("I", self._tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        """Encode words not seen before; letters and closing punctuation never share a token."""
        pieces, found = self._pieces, []
        for word in words:
            core = word.rstrip(_TAIL)
            if core.isalpha() and (core.isascii() or max(core) < "\u0130"):
                tail, core = word[len(core) :], core.lower()
            else:
                tail, core = "", word
            ids = pieces.get(core)
            if ids is None:
                ids = pieces[core] = self._piece(core)
            if tail:
                more = pieces.get(tail)
                if more is None:
                    more = pieces[tail] = self._piece(tail)
                ids += more
            found.append(ids)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        new = np.frombuffer(b"".join(found), np.uint32)
        places = (self._used + np.cumsum(sizes) - sizes) << 24 | sizes
        self._places.update(zip(hashes, places.tolist()))
        while self._used + len(new) > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros_like(self._pool)])
        self._pool[self._used : self._used + len(new)] = new
        self._used += len(new)

    def encode(self, column: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts behind each other, each closed by the id ``end``, and their limits."""
        if len(self._places) > REMEMBERED_WORDS:
            self._forget()
        texts = texts_of(column)
        starts, ends, first = words_of(texts)
        codes, where, word = np.unique(span_hashes(texts.hash_sums(), starts, ends), return_index=True, return_inverse=True)
        keys = codes.tolist()
        missing = [i for i, code in enumerate(keys) if code not in self._places]
        if missing:
            data, at = texts.data.tobytes(), where[missing]
            self._learn([keys[i] for i in missing], [data[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        places = np.fromiter(map(self._places.__getitem__, keys), np.int64, len(keys))[word]
        sizes = places & 0xFFFFFF
        # One slot behind each text's words takes the closing id.
        sizes = np.insert(sizes, first[1:], 1)
        begins = np.insert(places >> 24, first[1:], 0)
        outs = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._pool[np.repeat(begins - outs[:-1], sizes) + np.arange(outs[-1])]
        limits = outs[np.concatenate([[0], first[1:] + np.arange(1, len(first))])]
        ids[limits[1:] - 1] = end
        return ids, limits


@cache
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)
