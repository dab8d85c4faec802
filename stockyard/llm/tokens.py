"""Tokenise texts with a tokenizer file, fast on corpora whose words repeat.

Byte-level BPE never merges across the start of a word, so a text's ids are those of its
words, one after the other, and a word's ids those of its runs of letters, digits and other
characters. Each Python worker remembers the words and runs it has met, from task to task,
and asks the vocabulary's merge rules only for new ones.
"""
from __future__ import annotations

import os
import re
import struct
from functools import cache

import regex
from tokenizers import Tokenizer

REMEMBERED = 500_000   # words, and as many runs, per worker: about 150 MB
_TWO_SPACES = re.compile(r"\s\s")
_BEFORE_WORD = re.compile(r"(?= \S)")
# The runs that byte-level BPE merges within.
_RUNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words_of(text: str) -> list[str]:
    """Cut a text where byte-level BPE cuts it too: before a blank that starts a word, and around single line feeds."""
    if _TWO_SPACES.search(text):
        return _BEFORE_WORD.split(text)
    return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0") if "\0" not in text else [text]


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class _Remembered(dict):
    """Ids by string, made on first use. Forgets everything when it is full."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.make(key)
        return value


class WordTokenizer:
    """Ids of texts as little-endian unsigned 32-bit integers, without special tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.letters = self.tokenizer.model, _byte_letters()
        self.packed = [struct.pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        # Letters and digits of later scripts differ between Unicode versions. Words with these,
        # or with what may begin an added token, are left to the tokenizer.
        added = {t.content[0] for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.plain = re.compile(f"[^{re.escape(''.join(sorted(added)))}\u0530-\U0010FFFF]*")
        self.runs, self.words = _Remembered(self._run), _Remembered(self._word)

    def _run(self, run: str) -> bytes:
        spelt = run.replace(" ", "Ġ") if run.isascii() and run.isprintable() else run.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.packed[t.id] for t in self.model.tokenize(spelt)])

    def _word(self, word: str) -> bytes:
        if not self.plain.fullmatch(word):
            return b"".join([self.packed[i] for i in self.tokenizer.encode(word, add_special_tokens=False).ids])
        runs = _RUNS.findall(word)
        return self._run(word) if len(runs) == 1 else b"".join(map(self.runs.__getitem__, runs))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """One byte string per text; a null text has no ids."""
        return [b"".join(map(self.words.__getitem__, words_of(text))) if text else b"" for text in texts]


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, shared by all tasks of a Python worker."""
    return WordTokenizer(path)
