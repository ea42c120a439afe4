"""Fast batch encoding with public tokenizers."""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from tessera.llm.textscan import RangeHasher, word_bytes

#: Distinct pieces of text whose ids a worker remembers.
CACHE_PIECES = 1_000_000
#: From so many bytes on, regular patterns of two letters can share a polynomial hash; such pieces get a digest.
LONG_PIECE = 512

_PLAIN_WORD = re.compile(" ?[A-Za-z]+")
_OTHER_SPACE = re.compile(r"[^\S \n]")
#: Bytes at which pieces can be cut, and those with which white space other than spaces and line feeds can begin in UTF-8.
_LETTER = ~word_bytes(bytes(b for b in range(128) if chr(b).isalpha()))
_PUNCTUATION = ~word_bytes(b".,;:!?")
_MAYBE_SPACE = ~word_bytes(b"\t\v\f\r\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer in ``folder``, by default that of the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str):
    """Broadcast a tokenizer's definition; executors need not see the file."""
    with open(path, encoding="utf-8") as source:
        return spark.sparkContext.broadcast(source.read())


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> BatchEncoder:
    """The encoder of this Python worker; what it remembers serves all tasks that run here."""
    return BatchEncoder(definition)


class IdStore:
    """The ids of many pieces of text, one after another in one array that grows."""

    def __init__(self):
        self.count = 0
        self.begin = np.zeros(1 << 12, np.int64)
        self.ids = np.zeros(1 << 14, np.uint32)

    def add(self, coded: list[list[int]]) -> None:
        n = self.count
        ends = self.begin[n] + np.cumsum([len(x) for x in coded])
        while len(self.begin) <= n + len(coded):
            self.begin = np.concatenate([self.begin, np.zeros_like(self.begin)])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.begin[n]:ends[-1]] = np.fromiter(chain.from_iterable(coded), np.uint32)
        self.begin[n + 1:n + 1 + len(coded)] = ends
        self.count += len(coded)

    def take(self, pieces: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``pieces``, and where those of the texts begin whose pieces begin at ``offsets``."""
        begin = self.begin[pieces]
        size = self.begin[pieces + 1] - begin
        before = np.zeros(len(pieces) + 1, np.int64)
        np.cumsum(size, out=before[1:])
        return self.ids[np.repeat(begin - before[:-1], size) + np.arange(before[-1])], before[offsets]


class BatchEncoder:
    """Encodes texts piece by piece and remembers the ids of pieces seen before.

    A piece is a word with the white space before it; a line feed between two
    words and the punctuation after a letter are pieces of their own.  The
    tokenizers used here never join characters across these borders, so the ids
    of a text are those of its pieces.  A text with white space other than
    spaces and line feeds is one piece.  Pieces are told apart by 64-bit hashes.

    The names of special tokens in a text become those tokens, as the tokenizer
    itself does, or plain text with ``special_as_text``.
    """

    def __init__(self, definition: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = special_as_text
        self.plain_form = self._find_plain_form()
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.store = IdStore()

    def _find_plain_form(self) -> tuple[str, bool] | None:
        """What the tokenizer makes of a space before an ASCII word, and whether it lowers the word.

        Such words can go to the tokenizer's model directly, which takes a third of the time.
        """
        parts = self.tokenizer
        probe = parts.normalizer.normalize_str(" Ab") if parts.normalizer else " Ab"
        forms = [form for form, _ in parts.pre_tokenizer.pre_tokenize_str(probe)]
        if len(forms) == 1 and forms[0][-2:] in ("Ab", "ab"):
            return forms[0][:-2], forms[0][-2:] == "ab"
        return None

    def _ids(self, pieces: list[str]) -> list[list[int]]:
        coded: list[list[int] | None] = [None] * len(pieces)
        if self.plain_form:
            space, lower = self.plain_form
            model = self.tokenizer.model
            for i, piece in enumerate(pieces):
                if _PLAIN_WORD.fullmatch(piece):
                    form = space + piece[1:] if piece[0] == " " else piece
                    coded[i] = [t.id for t in model.tokenize(form.lower() if lower else form)]
        rest = [i for i, ids in enumerate(coded) if ids is None]
        for i, code in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest],
                                                                  add_special_tokens=False)):
            coded[i] = code.ids
        return coded

    def _learn(self, pieces: list[str]) -> None:
        self.store.add(self._ids(pieces))

    def _pieces(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where the pieces of all texts begin."""
        blank = (data == 32) | (data == 10)
        begins = blank.copy()
        begins[1:] &= ~blank[:-1]
        begins[1:] |= _PUNCTUATION[data[1:]] & _LETTER[data[:-1]]
        begins[2:] |= ~blank[2:] & (data[1:-1] == 10) & ~blank[:-2]
        suspects = np.searchsorted(offsets, np.flatnonzero(_MAYBE_SPACE[data]), "right") - 1
        for row in np.unique(suspects):
            a, b = offsets[row], offsets[row + 1]
            if _OTHER_SPACE.search(data[a:b].tobytes().decode("utf-8", "replace")):
                begins[a:b] = False
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        return np.flatnonzero(begins)

    def _known_pieces(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number under which each piece of all texts is stored, and the ``n + 1`` offsets of the texts in them."""
        if len(self.known) > CACHE_PIECES:
            self._forget()
        start = self._pieces(data, offsets)
        end = np.append(start[1:], len(data))
        hashes = RangeHasher(data)(start, end) if len(start) else start
        for i in np.flatnonzero(end - start >= LONG_PIECE) if len(start) else ():
            digest = hashlib.blake2b(data[start[i]:end[i]], digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
        which, kinds = pd.factorize(hashes)
        example = np.zeros(len(kinds), np.int64)
        example[which[::-1]] = np.arange(len(start))[::-1]
        kinds = kinds.tolist()
        if new := [i for i, kind in enumerate(kinds) if kind not in self.known]:
            raw = data.tobytes()
            self._learn([raw[start[e]:end[e]].decode("utf-8", "replace") for e in example[new]])
            self.known.update(zip([kinds[i] for i in new], range(len(self.known), len(self.known) + len(new))))
        known = np.fromiter(map(self.known.__getitem__, kinds), np.int64, len(kinds))[which]
        return known, np.searchsorted(start, offsets)

    def encode(self, data: np.ndarray, offsets: np.ndarray,
               end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and the ``n + 1`` offsets of the texts in it.

        ``data`` and ``offsets`` are the texts' bytes as in ``textscan.blocks``.
        ``end_id`` is added after each text, empty ones included.
        """
        # Looking pieces up can replace the store.
        pieces, offsets = self._known_pieces(data, offsets)
        ids, offsets = self.store.take(pieces, offsets)
        if end_id is not None:
            ids = np.insert(ids, offsets[1:], np.uint32(end_id))
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets
