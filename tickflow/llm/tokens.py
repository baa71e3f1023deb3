"""Token ids of whole texts from a public tokenizer file.

A tokenizer spends most of its time on words it has seen before.  Neither kind
of BPE file used here lets a token reach from a word into the white space after
it, so a text can be cut before each run of white space, and its ids are those
of the pieces in a row.  Tasks look up the pieces they know; only new ones are
split into pre-tokens, and only new pre-tokens are merged by the library.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from tickflow.llm.texts import flat_bytes

#: Bytes that a table of known pieces may take; older ones are computed again, which changes no result.
REMEMBERED_BYTES = 48 << 20
#: What an entry takes in a table besides the characters of its piece.
ENTRY_BYTES = 170

# kinds of bytes: white space, ASCII letters and digits, other ASCII characters
_WHITE, _ALNUM, _MARK = 1, 2, 3
_KINDS = bytes(_WHITE if b == 0x20 or 0x09 <= b <= 0x0D else _ALNUM if chr(b).isalnum() else _MARK
               for b in range(128)) + bytes(128)
# UTF-8 ends of the white-space characters outside ASCII
_WIDE_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_WIDE_ENDS = np.array([int.from_bytes(chr(c).encode()[-2:], "big") for c in _WIDE_SPACES])
# the split pattern that byte-level BPE files imply without naming it
_BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_BEYOND_LATIN = re.compile("[^\0-\u024F]").search


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a file, read once per process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class Remembered:
    """Values computed for keys; those not asked for lately are forgotten."""

    def __init__(self, compute: Callable):
        self.compute, self.fresh, self.old, self.size = compute, {}, {}, 0

    def look_up(self, keys: list[bytes]) -> list:
        """The value of each key."""
        values = list(map(self.fresh.get, keys))
        for i, value in enumerate(values):
            if value is None:
                key = keys[i]
                value = self.old.get(key)
                values[i] = self.fresh[key] = self.compute(key) if value is None else value
                self.size += 3 * len(key) + ENTRY_BYTES
                if self.size * 2 >= REMEMBERED_BYTES:
                    self.old, self.fresh, self.size = self.fresh, {}, 0
        return values


class BytePairs:
    """Encodes pieces of text with a tokenizer file.

    The split pattern runs here for Latin letters, whose classes every Unicode
    version agrees on, and the library merges the pre-tokens.  It encodes pieces
    with other characters, or with a special token's string, as a whole.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        split = json.loads(self.tokenizer.pre_tokenizer.__getstate__())
        patterns = [p["pattern"]["Regex"] for p in split.get("pretokenizers", []) if "pattern" in p]
        self.find = regex.compile(patterns[0] if patterns else _BYTE_LEVEL).findall
        self.lower, self.merge = self.tokenizer.normalizer is not None, self.tokenizer.model.tokenize
        self.lead = self.find(" a")[0][:-1]  # whether a space belongs to the word behind it
        self.special = special_strings(path)
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        spelled = {b: chr(b) for b in printable}
        spelled |= {b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in printable)}
        latin = "".join(map(chr, range(0x250)))
        # each character, also where lower case leads out of Latin, as the vocabulary spells its bytes
        self.alphabet = {ord(c): "".join(spelled[b] for b in c.encode()) for c in latin + latin.lower()}

    def pre_tokens(self, text: str) -> list[str] | None:
        """The pre-tokens of a piece as the vocabulary spells them; None where the library has to split it."""
        plain = text.isascii()
        if not plain and _BEYOND_LATIN(text) or "<" in text and any(s in text for s in self.special):
            return None
        text = text.lower() if self.lower else text
        # most pieces are a space and a word of letters only
        words = [self.lead + text[1:]] if text[0] == " " and text[1:].isalpha() else self.find(text)
        return [w if plain and w.isalnum() else w.translate(self.alphabet) for w in words]

    def ids(self, piece: bytes) -> bytes:
        """Ids of a piece, as 32-bit integers."""
        text = piece.decode()
        words = self.pre_tokens(text)
        if words is None:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", [t.id for w in words for t in self.merge(w)]).tobytes()


@lru_cache(maxsize=4)
def special_strings(path: str) -> list[str]:
    """Strings that the tokenizer of a file takes for special tokens."""
    return [t.content for t in load_tokenizer(path).get_added_tokens_decoder().values()]


@lru_cache(maxsize=4)
def _piece_ids(path: str) -> Remembered:
    return Remembered(BytePairs(path).ids)


def split_pieces(texts: pa.Array, special: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Cut texts into pieces that are encoded alike wherever they stand.

    Cuts come before each run of white space and, unless one of the ``special``
    strings occurs, between an ASCII letter or digit and an ASCII mark.  Returns
    the coded pieces and each text's bounds among them.
    """
    whole, bounds = flat_bytes(texts)
    data = np.frombuffer(whole, np.uint8)
    kinds = np.frombuffer(whole.translate(_KINDS), np.uint8)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = (kinds[1:] == _WHITE) & (kinds[:-1] != _WHITE)
    wide = np.flatnonzero(cut[2:-1] & (data[1:-1] >= 0x80)) + 2  # is a wider space before it part of the run?
    cut[wide[np.isin(data[wide - 2].astype(np.int64) << 8 | data[wide - 1], _WIDE_ENDS)]] = False
    if not any(s.encode() in whole for s in special):
        cut[1:-1] |= (kinds[1:] == _MARK) & (kinds[:-1] == _ALNUM)
    cut[bounds] = True
    starts = np.flatnonzero(cut)
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(whole)])
    return pieces.dictionary_encode(), np.searchsorted(starts, bounds)


def encode_texts(texts: pa.Array, path: str, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array and the bounds of each text's ids.

    A null text counts as empty.  With ``end_id``, every text ends with that id.
    """
    coded, bounds = split_pieces(texts, special_strings(path))
    ids_of = _piece_ids(path).look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
    codes = coded.indices.to_numpy()
    if end_id is not None:
        codes = np.insert(codes, bounds[1:], len(ids_of))
        ids_of.append(array("I", [end_id]).tobytes())
        bounds = bounds + np.arange(len(bounds))
    _, offsets, ids = pa.array(ids_of, pa.large_binary()).take(pa.array(codes)).buffers()
    ends = np.frombuffer(offsets, np.int64)[bounds] // 4 if len(codes) else bounds
    return np.frombuffer(ids or b"", np.uint32)[:ends[-1]], ends
