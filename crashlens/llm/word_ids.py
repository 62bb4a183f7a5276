"""Token ids of whole texts, with every distinct word given to the tokenizer once."""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Sequence
from functools import cache

import numpy as np

# Latin words without digits, apostrophes or special tokens: the tokenizer lower-cases them and
# parts letters from other characters, which is cheaper to do here.
_PLAIN = re.compile(r"[!-&(-/:;=-~¡-±´-¸º»¿-įı-ſ]+")
_PARTS = re.compile(r"[^\W_]+|[\W_]+")


def _byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


@cache
def _tokenizer(tokenizer_file: str):
    """The tokenizer of a file, loaded once in each Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


class WordIds:
    """Encodes texts with a lower-casing, byte-level tokenizer whose tokens never reach across white space.

    The ids of a text are then those of its words in a row, so they are looked up by word.
    No more than about ``max_words`` words are remembered at a time. They can take more than
    100 MB, and Python workers outlive their tasks: use a new encoder in each task, so that its
    memory is free for the next one.
    """

    def __init__(self, tokenizer, max_words: int = 600_000):
        self.tokenizer = tokenizer
        self.max_words = max_words
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.characters = _byte_characters()

    @staticmethod
    def of(tokenizer_file: str) -> WordIds:
        """A new encoder with the tokenizer of a file."""
        return WordIds(_tokenizer(tokenizer_file))

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """For each UTF-8 text, its ids as little-endian unsigned 32-bit numbers."""
        if len(self.known) > self.max_words:
            self.known.clear()
        if len(self.parts) > self.max_words:
            self.parts.clear()
        split = [t.split() for t in texts]
        rest = []
        for word in {w for words in split for w in words if w not in self.known}:
            text = word.decode("utf-8", "replace")
            if _PLAIN.fullmatch(text) and unicodedata.is_normalized("NFC", text):
                self.known[word] = b"".join([self.parts.get(p) or self._part(p) for p in _PARTS.findall(text.lower())])
            else:
                rest.append((word, text))
        for i in range(0, len(rest), 10_000):
            part = rest[i : i + 10_000]
            found = self.tokenizer.encode_batch_fast([text for _, text in part], add_special_tokens=False)
            self.known.update((word, np.array(e.ids, dtype="<u4").tobytes()) for (word, _), e in zip(part, found, strict=True))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def _part(self, part: str) -> bytes:
        """Ids of letters, or of other characters, that stand together."""
        spelled = part if part.isascii() else "".join(map(self.characters.__getitem__, part.encode()))
        tokens = self.tokenizer.model.tokenize(spelled)
        self.parts[part] = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        return self.parts[part]
