"""Terms of whole texts for the quality model: neighbouring character pairs,
counted from the bytes, and words that directly repeat the word before."""

from __future__ import annotations

from operator import eq
from typing import Iterable

import numpy as np

KINDS = 48
TERMS = KINDS * KINDS + 1


def _kinds() -> np.ndarray:
    """Kind of each byte: one each for lower case, capitals, digits, the parts
    of longer characters, control bytes, and every mark of ASCII."""
    kind = np.zeros(256, dtype=np.int32)
    kind[ord("a") : ord("z") + 1] = 1
    kind[ord("A") : ord("Z") + 1] = 2
    kind[ord("0") : ord("9") + 1] = 3
    kind[0x80:0xC0] = 4
    kind[0xC0:] = 5
    marks = [9, 10, 13, *(b for b in range(32, 127) if not chr(b).isalnum())]
    kind[marks] = np.arange(6, 6 + len(marks))
    return kind


_KIND = _kinds()
_STEP = 1 << 20


def pair_counts(texts: Iterable[str]) -> np.ndarray:
    """One row per text: how often each pair of kinds occurs side by side, and
    in the last place how many words repeat the one before."""
    texts = list(texts)
    out = np.zeros((len(texts), TERMS), dtype=np.float32)
    for row, text in enumerate(texts):
        data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        for at in range(0, len(data), _STEP):
            kind = _KIND[data[at : at + _STEP + 1]]
            out[row] += np.bincount(kind[:-1] * KINDS + kind[1:], minlength=TERMS)
        words = text.split()
        out[row, -1] = sum(map(eq, words, words[1:]))
    return out
