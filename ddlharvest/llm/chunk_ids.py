"""Token ids of the words of a text, remembered inside a task.

Byte-pair encoders treat the words of a text one by one, so a text's ids are its
words' ids in a row wherever no token can reach over the cut. Each distinct word is
encoded once, and many short ones are encoded as one line, which costs the encoder
far less than a call for each; the bytes that each token stands for tell where a
word of the line ends.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain, islice

import numpy as np

MAX_ENTRIES = 1_000_000
KEPT_ENTRIES = 600_000  # when full, the words met first stay: they are the frequent ones
MAX_LENGTH = 64
LINE = 400  # words encoded as one line


class ChunkIds:
    """Packed little-endian 32-bit ids by chunk; short chunks are kept up to a bound.

    A text is a list of chunks. The first one starts with a mark, a space that is not
    part of the text; each other one lacks the space that it starts with in the text.
    `sizes` has the number of bytes of each token.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], sizes: np.ndarray):
        self._encode, self._sizes = encode, sizes
        self._known: dict[str, bytes] = {}

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its list of chunks."""
        chunks = list(chain.from_iterable(texts))
        ids = list(map(self._known.get, chunks))
        gaps = [i for i, packed in enumerate(ids) if packed is None]
        if gaps:
            new = self._pack({chunks[i] for i in gaps})
            for i in gaps:
                ids[i] = new[chunks[i]]
            if len(self._known) + len(new) > MAX_ENTRIES:
                self._known = dict(islice(self._known.items(), KEPT_ENTRIES))
            room = MAX_ENTRIES - len(self._known)
            self._known.update(islice(((c, packed) for c, packed in new.items() if len(c) <= MAX_LENGTH), room))
        rest = iter(ids)
        return [b"".join(islice(rest, len(text))) for text in texts]

    def _pack(self, chunks: set[str]) -> dict[str, bytes]:
        """The ids of chunks not met before."""
        # White space at the end of a text could join that of the next word in a line.
        short = [c for c in chunks if 0 < len(c) <= MAX_LENGTH and c == c.strip()]
        alone = list(chunks.difference(short))
        found = self._encode([c[1:] if c.startswith(" ") else f" {c}" for c in alone])
        packed = {c: np.array(ids, "<u4").tobytes() for c, ids in zip(alone, found, strict=True)}
        lines = self._encode([" " + " ".join(short[i : i + LINE]) for i in range(0, len(short), LINE)])
        ids = np.fromiter(chain.from_iterable(lines), "<u4")
        last = np.cumsum([len(c.encode()) + 1 for c in short])
        ends = (4 * np.searchsorted(np.cumsum(self._sizes[ids]), last, side="right")).tolist()
        line = ids.tobytes()
        packed.update(zip(short, [line[a:b] for a, b in zip([0, *ends], ends, strict=False)], strict=True))
        return packed
