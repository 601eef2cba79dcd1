"""Cut texts where no token of a byte-level BPE can cross.

The split pattern of these vocabularies lets a token start with one space but
never continue over one, except in runs of white space. A text cut before its
single spaces therefore has the tokens of its chunks, and few distinct chunks
make up most of a corpus: each is encoded once and remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable

SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A space inside a run of white space: there, a cut could split a token.
_SPACE_RUN = re.compile(r" (?<=\s )(?:\s|$)")
_CUT = re.compile(r"(?<=\S)(?= )|(?<=\s)(?= \S)")


def _keys(text: str) -> list[str | bytes]:
    """The text's chunks in order. A string stands for a space and what follows it, bytes for any other chunk."""
    if _SPACE_RUN.search(text):
        return [c[1:] if c.startswith(" ") else c.encode() for c in _CUT.split(text)]
    keys = text.split(" ")
    keys[0] = keys[0].encode()
    return keys


def _chunk(key: str | bytes) -> str:
    return " " + key if isinstance(key, str) else key.decode()


def chunks(text: str) -> list[str]:
    """The text in order, cut only where token boundaries are certain."""
    return list(map(_chunk, _keys(text)))


class ChunkEncoder:
    """Encodes texts through a bounded memory of encoded chunks.

    ``encode`` maps a list of distinct chunks to their token ids as bytes of one
    integer type, so that the ids of a text are the joined bytes of its chunks.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], remembered: int = 500_000,
                 longest: int = 64):
        self.encode, self.remembered, self.longest = encode, remembered, longest
        self.known: dict[str | bytes, bytes] = {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = list(map(_keys, texts))
        found = [list(map(self.known.get, keys)) for keys in cut]
        # An empty chunk has no ids, so it counts as unknown here and is found again below.
        partial = {i for i, ids in enumerate(found) if not all(ids)}
        new = list({key for i in partial for key, ids in zip(cut[i], found[i], strict=True) if ids is None})
        fresh = dict(zip(new, self.encode(list(map(_chunk, new))), strict=True))
        for i in partial:
            found[i] = [fresh[key] if ids is None else ids for key, ids in zip(cut[i], found[i], strict=True)]
        if len(self.known) + len(fresh) > self.remembered:
            self.known.clear()
        self.known.update((key, ids) for key, ids in fresh.items() if len(key) < self.longest)
        return list(map(b"".join, found))
