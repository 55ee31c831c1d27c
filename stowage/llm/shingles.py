"""Sets of hashed word shingles for whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BATCH_BYTES = 4 << 20
_MULTIPLIER = 0x100000001B3


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z taken as a-z, and the number of words of each text.

    Words are runs of bytes other than space, tab, line feed, vertical tab, form feed
    and carriage return.
    """
    data = np.frombuffer(b"".join(t + b" " for t in texts), np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint64)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], space]).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2]
    if len(begins) == 0:
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    lengths = ends - begins
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(lengths.max() + 1, _MULTIPLIER, np.uint64))
        places = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        hashed = np.add.reduceat((data[~space] + np.uint64(1)) * powers[places], np.cumsum(lengths) - lengths)
    last = np.cumsum([len(t) + 1 for t in texts])
    counts = np.bincount(np.searchsorted(last, begins, "right"), minlength=len(texts))
    return mix(hashed + lengths.astype(np.uint64)), counts


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words is one run; null and wordless texts have none.
    """
    waiting: list[bytes] = []
    held = 0
    for text in texts:
        waiting.append((text or "").encode("utf-8", "replace"))
        held += len(waiting[-1])
        if held >= BATCH_BYTES:
            yield from _batch(waiting, size)
            waiting, held = [], 0
    if waiting:
        yield from _batch(waiting, size)


def _batch(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    words, counts = word_hashes(texts)
    runs = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(size):
            runs = mix(runs * np.uint64(3) + words[k:k + len(runs)])
        ends = np.cumsum(counts)
        for end, count in zip(ends, counts, strict=True):
            if count >= size:
                yield np.unique(runs[end - count:end - size + 1])
            elif count:
                whole = np.full(1, count, np.uint64)
                for word in words[end - count:end]:
                    whole = mix(whole * np.uint64(5) + word)
                yield whole
            else:
                yield np.zeros(0, np.uint64)
