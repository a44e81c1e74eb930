"""Token ids of whole texts by a tokenizer file, quickly and exactly.

A tokenizer never joins text across the start of a word's own leading space, nor
letters with marks. So a text is cut there, and each different piece is encoded
once per worker. Names of special tokens, such as an end of text, are found
first, as the tokenizer does; they have ids of their own. Where white space has
no ids, many texts are cut into words at once and only new words are encoded.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as Unicode defines it, which is what tokenizer patterns split at.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters and marks that fill most texts. Between a run of one and a run of the
# other no token goes on; an apostrophe is no such mark, as it may start "'s". Nor
# is U+0130 such a letter: in lower case it ends in a mark that joins what follows.
_LETTERS, _MARKS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f", r"""!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~"""
_PIECES = re.compile(
    f" ?[{_LETTERS}]++(?![^{_SPACE}{_MARKS}'])|[{_MARKS}]++(?=[{_SPACE}{_LETTERS}]|\\Z)"
    f"| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

#: Pieces in each of a worker's two generations, and the length beyond which
#: none is remembered.
REMEMBERED, LONGEST = 400_000, 64

#: How byte-level vocabularies write each byte: printable Latin-1 characters
#: stand for themselves, all other bytes for characters from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_NAMES = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

#: Words that a worker remembers from one group of texts to the next.
KNOWN_WORDS = 600_000

_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
# 1 for the letters and 2 for the marks of ASCII, so that only such neighbours differ by 3.
_KINDS = bytes(1 if chr(b).isalpha() else 2 if 32 < b < 127 and not chr(b).isdigit() and b != ord("'") else 0
               for b in range(128)) + bytes(128)


class _CharacterNames(dict):
    """Maps code points to their names in byte-level vocabularies."""

    def __missing__(self, point: int) -> str:
        name = self[point] = "".join(chr(_BYTE_NAMES.get(b, b)) for b in chr(point).encode())
        return name


_NAMES = _CharacterNames()


class PieceEncoder(dict):
    """Maps pieces of text to their ids as little-endian 32-bit integers."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = {token.content: pack("<I", i) for i, token in self.tokenizer.get_added_tokens_decoder().items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_names = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        self.with_space = self._encode(" a") != self._encode("a")
        # White space only parts words, and no special name holds any or lies within a word of letters.
        self.only_words = not (self.with_space or self._encode(" \n ")
                               or any(name.isalpha() or re.search(r"\s", name) for name in self.special))
        self.words, self.word_ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def _encode(self, piece: str) -> list[int]:
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _encode_word(self, word: str) -> list[int]:
        """Ids of letters after at most one space: the vocabulary's model
        alone suffices where nothing is left to split."""
        if self.normalizer:
            if word.isascii() or max(word) <= "\u024f" and "\u0130" not in word:  # Latin letters, composed already
                word = word.lower()
            else:
                word = self.normalizer.normalize_str(word)
                if not word.strip(" ").isalpha():  # a letter that became several characters
                    return self._encode(word)
        if not self.with_space:
            word = word.lstrip(" ")
        return [token.id for token in self.model.tokenize(word.translate(_NAMES))]

    def _encode_piece(self, piece: str) -> bytes:
        ids = self._encode_word(piece) if piece[piece[0] == " ":].isalpha() else self._encode(piece)
        return pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        if (ids := self.older.get(piece)) is None:
            ids = self._encode_piece(piece)
        if len(piece) <= LONGEST:
            if len(self) >= REMEMBERED:  # what is used again moves on from the older generation
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def ids(self, text: str | None, end_id: int | None = None) -> np.ndarray:
        """Ids of a whole text (none for null), then ``end_id`` if given."""
        text = text or ""
        if any(name in text for name in self.special):
            found = b"".join(self.special.get(part) or b"".join(map(self.__getitem__, _PIECES.findall(part)))
                             for part in self.special_names.split(text))
        else:
            found = b"".join(map(self.__getitem__, _PIECES.findall(text)))
        if end_id is not None:
            found += np.array([end_id], "<u4").tobytes()
        return np.frombuffer(found, "<u4")

    def ids_of_all(self, texts: pa.StringArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many whole texts, each followed by ``end_id``, and where
        each text's ids start, with the end of the last."""
        if self.only_words:
            ids, starts = self._ids_by_words(texts)
            return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
        found = [self.ids(text, end_id) for text in texts.to_pylist()]
        return np.concatenate(found), np.cumsum([0, *map(len, found)])

    def _ids_by_words(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Look every different word up once, and encode those not known yet."""
        split = pc.split_pattern(self._spaced(texts), " ")
        coded = split.flatten().dictionary_encode()
        at = pc.index_in(coded.dictionary, value_set=self.words)
        new = coded.dictionary.filter(at.is_null())
        new_ids = [self._encode_piece(word) if word.isalpha() else self.ids(word).tobytes() for word in new.to_pylist()]
        places = pa.array(np.arange(len(self.words), len(self.words) + len(new), dtype="i4"))
        at = pc.replace_with_mask(at, at.is_null(), places)
        words = pa.concat_arrays([self.words, new])
        ids = pa.concat_arrays([self.word_ids, pa.array(new_ids, pa.large_binary())])
        found = ids.take(at)
        if len(words) > KNOWN_WORDS:  # go on with the words of these texts
            words, ids = coded.dictionary, found
        short = pc.less_equal(pc.binary_length(words), LONGEST)
        self.words, self.word_ids = words.filter(short), ids.filter(short)

        _, ends, data = (in_order := found.take(coded.indices)).buffers()
        starts = np.frombuffer(ends, "i8", len(in_order) + 1)[split.offsets.to_numpy()] // 4
        return np.frombuffer(data or b"", "<u4", starts[-1]), starts

    def _spaced(self, texts: pa.StringArray) -> pa.StringArray:
        """The texts with spaces for other ASCII white space and between
        letters and marks, unless a special token's name would be cut."""
        texts = texts.fill_null("")
        _, starts, data = texts.buffers()
        starts = np.frombuffer(starts, "i4")[texts.offset:texts.offset + len(texts) + 1]
        data, starts = data[starts[0]:starts[-1]].to_pybytes().translate(_TO_SPACES), starts - starts[0]
        if not any(name.encode() in data for name in self.special):
            kinds = np.frombuffer(data.translate(_KINDS), "u1")
            cuts = np.flatnonzero(kinds[1:] ^ kinds[:-1] == 3) + 1
            data = np.insert(np.frombuffer(data, "u1"), cuts, 32)
            starts = starts + np.searchsorted(cuts, starts)
        return pa.StringArray.from_buffers(len(texts), pa.py_buffer(starts.astype("i4")), pa.py_buffer(data))


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a tokenizer file."""
    return PieceEncoder(path)
