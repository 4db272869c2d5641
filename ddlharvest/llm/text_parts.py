"""Runs of documents that a task works on, or hands back, at one time.

Spark gives a task thousands of documents in a batch. What is derived from them takes
many times the room of their texts, so it is made for a part of the batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

PART_BYTES = 1 << 20


def text_parts(sizes: Iterable[int | None]) -> Iterator[tuple[int, int]]:
    """First row and number of rows of each part, given the size of each row's text.

    A part ends with the text that brings it to PART_BYTES. There is always one, even of no rows.
    """
    start = end = held = 0
    for size in sizes:
        if held >= PART_BYTES:
            yield start, end - start
            start, held = end, 0
        end += 1
        held += size or 0
    yield start, end - start
