"""Byte-level BPE vocabulary files (the ``tokenizers`` JSON format) and a memo of text chunks.

A byte-level vocabulary writes each byte as one printable character. Its word
splitter never joins text across a space that is followed by something solid,
so a text can be cut before every such space and each chunk be encoded on its
own. Chunks repeat a lot in any corpus, which makes a memo of them worthwhile.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable

import regex
from tokenizers import Tokenizer

DEFAULT_FILE = "byte_bpe_50k.json"
#: Chunks a worker remembers before it starts afresh; bounds its memory.
MEMO_CHUNKS = 700_000

#: What the byte-level splitter takes as words: contractions, letters, digits, other signs, white space.
_WORD = regex.compile(r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters that every version of Unicode classes alike; others are left to the library's own splitter.
_SETTLED = regex.compile(r"[\x00-\u024F]*")
_LOOSE = re.compile(r" (?:\s|$)")
_CUT = regex.compile(r" (?=\S)")


def default_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is visible Latin-1, else the next one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class Vocabulary:
    """Symbols, merges, special strings and the word splitter of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if any(t[flag] for t in spec["added_tokens"] for flag in ("single_word", "lstrip", "rstrip")):
            raise ValueError(f"{path}: special strings that take in their surroundings are not supported")
        self.ids: dict[str, int] = spec["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        #: (left id, right id) -> (rank, id of the joined symbol)
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.special: dict[str, int] = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        #: The symbol of each byte.
        self.bytes = [self.ids[char] for char in byte_characters()]
        self._split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str

    def words(self, chunk: str) -> list[str]:
        """The chunk's pre-tokens, which are merged one by one."""
        if _SETTLED.fullmatch(chunk):
            return _WORD.findall(chunk)
        return [chunk[start:end] for _, (start, end) in self._split(chunk)]

    def parts(self, text: str) -> Iterable[str]:
        """The text cut at special strings, which are parts of their own."""
        if self._special is None or not any(s in text for s in self.special):
            return (text,)
        return [part for part in self._special.split(text) if part]


def chunks(text: str) -> list[str]:
    """The text cut at every space that something solid follows; all chunks but the first have lost that space."""
    return _CUT.split(text) if _LOOSE.search(text) else text.split(" ")


class Memo(dict):
    """Text -> its value, worked out by ``encode`` when first met; emptied when full."""

    def __init__(self, encode: Callable[[str], object], most: int = MEMO_CHUNKS):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, text: str):
        value = self.encode(text)
        if len(self) >= self.most:
            self.clear()
        self[text] = value
        return value
