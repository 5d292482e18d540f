"""Token ids of whole texts by a ``tokenizers`` file, fast on repeated words."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

DEFAULT_FILE = "byte_bpe_50k.json"
PIECE_CHARS = 1 << 20

_WORD_END = re.compile(r"(?<=\S)[ \n\r\t]")
_SPACE_RUN = re.compile(r"\s ")
# Words of Latin letters, full stops and commas, with single line breaks inside: here the
# parts that a byte-level tokenizer encodes on their own are plain to see.
_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
_PLAIN_WORD = re.compile(rf"[{_LETTER}.,]+(?:\n[{_LETTER}.,]+)*\n?")
_PLAIN_PART = re.compile(rf" ?[{_LETTER}]+| ?[.,]+|\n")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: visible Latin-1
    characters stand for themselves, the others follow from code point 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: chr(byte) for byte in visible} | {byte: chr(256 + k) for k, byte in enumerate(hidden)}


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the default file in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, cut only before a white-space
    character that follows a word, where a byte-level tokenizer always starts a new
    token. Text without such a place stays in one piece."""
    start = 0
    while len(text) - start > size:
        end = _WORD_END.search(text, start + size)
        if end is None:
            break
        yield text[start:end.start()]
        start = end.start()
    yield text[start:] if start else text


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids.

    As a dictionary it maps a word to the ids of a space and that word. Where a text
    has single spaces only, each space starts a new token, so the ids of its words
    joined together are the ids of the text; other texts go to the tokenizer whole.
    It keeps the last ``remembered`` new words and those before them, so frequent words stay, and
    no word twice: these tables are most of what a Python worker holds.
    """

    def __init__(self, path: str | None = None, remembered: int = 250_000):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file(path))
        self.model = self.tokenizer.model
        self.remembered, self.older, self.parts, self.characters = remembered, {}, {}, byte_characters()
        split, added = self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        self.by_word = (
            isinstance(split, ByteLevel) and not split.add_prefix_space and split.use_regex
            and self.tokenizer.normalizer is None
            and not any(t.lstrip or t.rstrip or t.single_word or re.search(r"\s", t.content)
                        or _PLAIN_WORD.fullmatch(t.content) for t in added))

    @property
    def id_type(self) -> str:
        """The smallest of two NumPy types that holds every id."""
        return "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_letters(self, letters: str) -> bytes:
        return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()

    def _encode_part(self, part: str) -> bytes:
        return self._encode_letters(part.encode("utf-8").decode("latin-1").translate(self.characters))

    def _encode_later_part(self, part: str) -> bytes:
        ids = self.parts[part] = self._encode_part(part)
        return ids

    def __missing__(self, word: str) -> bytes:
        ids = self.older.pop(word, None)
        if ids is None:
            if word.isascii() and word.isalpha():
                ids = self._encode_letters(self.characters[32] + word)
            elif _PLAIN_WORD.fullmatch(word):
                first, *later = _PLAIN_PART.findall(f" {word}")
                if later:
                    known = self.parts
                    ids = self[first[1:]] + b"".join([known.get(part) or self._encode_later_part(part) for part in later])
                else:
                    ids = self._encode_part(first)
            else:
                ids = self._encode(f" {word}")
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; none for a null or empty one."""
        if not text:
            return b""
        if not self.by_word:
            return self._encode(text)
        found = []
        for piece in pieces(text):
            if len(self) > self.remembered:
                self.older, self.parts = dict(self), {}
                self.clear()
            if _SPACE_RUN.search(piece):
                found.append(self._encode(piece))
            else:
                first, *words = piece.split(" ")
                found.append(self._encode(first) if first else b"")
                found.extend(map(self.__getitem__, words))
        return b"".join(found)


_kept: dict[tuple, object] = {}


def make_room() -> None:
    """Drop what this Python worker keeps. Workers outlive their tasks, and the words that one stage
    remembers would still fill an executor's memory in all later ones."""
    _kept.clear()


def kept(make: Callable, *arguments):
    """``make(*arguments)``, made once and kept by this Python worker until a task needs something else."""
    key = (make, *arguments)
    if key not in _kept:
        make_room()
        _kept[key] = make(*arguments)
    return _kept[key]


def text_encoder(path: str | None = None) -> TextEncoder:
    """One encoder for each Python worker."""
    return kept(TextEncoder, path)
