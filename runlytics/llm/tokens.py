"""Fast exact tokenization: every distinct piece of text is encoded once per worker.

Byte-level and word-level BPE tokenizers never merge across the start of a space-led word, so a
text can be cut there and the ids of its pieces joined. Frequent pieces come from a cache, and
only new ones go through the tokenizers library.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_PIECES = 700_000
ENCODE_AT_ONCE = 2_000
TRIED_WORDS = ["a", " a", "Word", " Größe", " мир", "日本語", " ǅungla"]
SPACES = r"\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


class PieceEncoder:
    """Encodes texts exactly as ``tokenizer.encode(text, add_special_tokens=False)`` does.

    Special tokens written out inside a text are recognised as the library does by default.
    The cache keeps the first ``CACHED_PIECES`` pieces of a worker process; further ones are
    encoded each time they occur.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache: dict[str, bytes] = {}
        self.symbols = _byte_symbols()
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")
        self.lead = found[0][0][:-1] if found else ""
        self.by_word = self._encode_words(TRIED_WORDS) == self._encode_any(TRIED_WORDS)

    def _encode_any(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(pieces, add_special_tokens=False)]

    def _encode_words(self, pieces: list[str]) -> list[list[int]]:
        """Encode pieces that are one word of letters, perhaps led by a space.

        Such a piece is one unit for byte-level models, so it can skip the library's slow
        general splitting and go to the merges directly.
        """
        words = " ".join(piece.removeprefix(" ") for piece in pieces)
        if self.tokenizer.normalizer:
            words = self.tokenizer.normalizer.normalize_str(words)
        return [
            self._merge(self.lead * (piece[0] == " ") + word.encode().decode("latin-1").translate(self.symbols))
            if word.isalpha()  # lower-casing may add marks that are no letters
            else self._encode_any([piece])[0]
            for piece, word in zip(pieces, words.split(" "), strict=True)
        ]

    def _merge(self, word: str) -> list[int]:
        return [token.id for token in self.tokenizer.model.tokenize(word)]

    def cut(self, texts: pa.StringArray) -> tuple[np.ndarray, pa.StringArray, np.ndarray]:
        """Cut texts into pieces that can be encoded one by one.

        A cut lies before each space that a visible character follows, around each lone line
        feed, and between a letter and a comma or full stop. Texts with runs of white space only get the first kind, because a run is a
        token of its own, and texts that spell out an added token stay whole. Returns the codes
        of all pieces in a row, the distinct pieces, and the end of each text in that row.
        """
        mark = next(c for c in map(chr, range(0xE000, 0xF8FF)) if not _any(texts, c))
        runs = pc.match_substring_regex(texts, f"[{SPACES}][{SPACES}]")
        marked = pc.replace_substring(texts, " ", f"{mark} ")
        marked = pc.replace_substring(marked, "\n", f"{mark}\n{mark}")
        marked = pc.replace_substring_regex(marked, r"([a-z])([,.])", f"\\1{mark}\\2")
        if pc.any(runs).as_py():
            careful = pc.replace_substring_regex(
                pc.if_else(runs, texts, ""), f" ([^{SPACES}])", f"{mark} \\1"
            )
            marked = pc.if_else(runs, careful, marked)
        for added in self.added:
            if _any(texts, added):
                marked = pc.if_else(pc.match_substring(texts, added), texts, marked)
        pieces = pc.split_pattern(marked, mark)
        coded = pieces.flatten().dictionary_encode()
        ends = np.cumsum(pc.list_value_length(pieces).to_numpy())
        return coded.indices.to_numpy(), coded.dictionary, ends

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        found = list(map(self.cache.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for start in range(0, len(missing), ENCODE_AT_ONCE):
            some = missing[start : start + ENCODE_AT_ONCE]
            keep = len(self.cache) < CACHED_PIECES
            words = [i for i in some if self.by_word and pieces[i].removeprefix(" ").isalpha()]
            others = sorted({*some}.difference(words))
            for encode, group in ((self._encode_words, words), (self._encode_any, others)):
                for i, ids in zip(group, encode([pieces[i] for i in group]) if group else (), strict=True):
                    found[i] = array("I", ids).tobytes()
                    if keep:
                        self.cache[pieces[i]] = found[i]
        return found

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text in it."""
        codes, pieces, ends = self.cut(texts)
        encoded = self.encode_pieces(pieces.to_pylist())
        table = np.frombuffer(b"".join(encoded), "<u4")
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        starts = np.cumsum(sizes) - sizes
        lengths = sizes[codes]
        stops = np.concatenate([[0], np.cumsum(lengths)])
        where = np.arange(stops[-1]) + np.repeat(starts[codes] - stops[:-1], lengths)
        return table[where], np.concatenate([[0], stops[ends]])


def _byte_symbols() -> dict[int, str]:
    """The characters that stand for bytes in byte-level vocabularies.

    Bytes that are visible Latin-1 characters stand for themselves, and the others take the
    remaining characters of the alphabet in order.
    """
    from tokenizers.pre_tokenizers import ByteLevel

    alphabet = sorted(ByteLevel.alphabet())
    rest = iter([c for c in alphabet if ord(c) > 255])
    return {byte: chr(byte) if chr(byte) in alphabet else next(rest) for byte in range(256)}


def _any(texts: pa.StringArray, pattern: str) -> bool:
    return bool(pc.any(pc.match_substring(texts, pattern)).as_py())


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, kept with its cache for as long as the worker lives."""
    return PieceEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
