"""Byte-level BPE of whole texts through a memory of their space-led segments.

The byte-level tokenizers split a text before they merge: a space that is
followed by a visible character always starts a new pre-token. The text
between two such places (a segment: one word, with its punctuation) is
therefore encoded alike wherever it stands, and each distinct segment needs
the tokenizer only once per task.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable

#: Segments remembered by one task before its memory starts afresh.
MEMORY_ENTRIES = 600_000
#: Longer segments are encoded each time, so that the memory's size stays bounded.
MEMORY_LENGTH = 64

_BOUNDARY = re.compile(r" (?=\S)")
_ODD = re.compile(r" (?=\s|$)")
# One word with punctuation after it, and perhaps a second one on the next line.
_WORD, _MARKS = r"([A-Za-zÀ-ÖØ-öø-ÿ]+)", r"([^\w\s'<\u0300-\U0010ffff]*)"
PLAIN = re.compile(rf"{_WORD}{_MARKS}(?:(\n){_WORD}{_MARKS})?")


def segments(text: str) -> list[str]:
    """The segments of ``text``; all but the first follow a space that is left out here.

    ``" ".join(segments(text)) == text``, and no segment after the first is
    empty or starts with white space.
    """
    return _BOUNDARY.split(text) if _ODD.search(text) else text.split(" ")


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(0x100 + i) for i, b in enumerate(hidden)}


class SegmentMemory(dict):
    """Maps a segment that follows a space to ``value(ids)``, where ids are its token ids."""

    def __init__(self, tokenizer_json: str, value: Callable[[list[int]], object], entries: int = MEMORY_ENTRIES):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.value, self.entries = value, entries
        self.marks: dict[str, list[int]] = {"": []}

    def merged(self, pre_token: str, lead: str = "") -> list[int]:
        """The ids of ``lead`` and one pre-token, by the tokenizer's merges alone."""
        if not (pre_token.isascii() and pre_token.isalpha()):
            pre_token = pre_token.encode().decode("latin-1").translate(self.letters)
        return [token.id for token in self.model.tokenize(lead + pre_token)]

    def marks_ids(self, marks: str) -> list[int]:
        if marks not in self.marks:
            if len(self.marks) >= self.entries:
                self.marks = {"": []}
            self.marks[marks] = self.merged(marks)
        return self.marks[marks]

    def alone(self, segment: str) -> object:
        """The value of a text's first segment, which follows no space."""
        return self.value(self.tokenizer.encode(segment, add_special_tokens=False).ids)

    def __missing__(self, segment: str) -> object:
        if plain := PLAIN.fullmatch(segment):
            word, marks, line, word2, marks2 = plain.groups()
            ids = self.merged(word, self.letters[0x20]) + self.marks_ids(marks)
            if line:
                ids += self.marks_ids(line) + self.merged(word2) + self.marks_ids(marks2)
            value = self.value(ids)
        else:
            value = self.alone(" " + segment)
        if len(segment) <= MEMORY_LENGTH:
            if len(self) >= self.entries:
                self.clear()
            self[segment] = value
        return value


def packed(ids: list[int]) -> bytes:
    """Token ids as native (little-endian) unsigned 32-bit integers."""
    return array("I", ids).tobytes()


def token_bytes(text: str, memory: SegmentMemory) -> bytes:
    """The token ids of ``text``, packed; ``memory`` was made with ``packed``."""
    first, *rest = segments(text)
    return memory.alone(first) + b"".join([memory[s] for s in rest])
