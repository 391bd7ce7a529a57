"""Fast exact encoding with a tokenizer file."""

from __future__ import annotations

import os
import re
import struct
from functools import cache

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode white space
_CHUNK = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_RARE = re.compile(f"[\0{_SPACE.replace(' ', '', 1)}]".replace("\t-\r", "\t\x0b-\r"))
KNOWN_CHUNKS = 1_000_000  # memory bound of the look-up table, without effect on results


def _chunks(text: str) -> list[str]:
    """Pieces of white space followed by a word."""
    if _RARE.search(text) or any(run in text for run in ("  ", "\n\n", " \n", "\n ")):
        return _CHUNK.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")  # single spaces and line ends only


class ChunkEncoder(dict):
    """Encodes texts word by word and remembers each word's ids.

    Byte-level and word-level pre-tokenizers never join a character to white
    space that follows it, so the ids of a text are those of its chunks
    (white space, then a word) in a row.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a text can't contain control tokens

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        chunks = _chunks(text or "")
        if new := list({c for c in chunks if c not in self}):
            if len(self) + len(new) > KNOWN_CHUNKS:
                self.clear()
                new = list(set(chunks))
            for chunk, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                ids = found.ids
                self[chunk] = struct.pack(f"<{len(ids)}I", *ids)
        return b"".join(map(self.__getitem__, chunks))


@cache
def encoder(path: str) -> ChunkEncoder:
    """One encoder per Python worker and file."""
    return ChunkEncoder(path)
