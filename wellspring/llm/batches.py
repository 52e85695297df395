"""Working through the texts of an Arrow batch in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

SLICE_BYTES = 4 << 20


def slices(texts: Sequence[bytes], limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of ``texts`` with ``limit`` bytes or a single text each."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if len(texts):
        yield slice(start, len(texts))
