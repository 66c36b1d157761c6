"""Token ids of texts by way of their words.

The tokenizers used here never merge across white space, so the ids of a text
are the ids of its pieces in order, and a piece that was seen before need not
be encoded again.  Each cache is bounded: it is emptied when full.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from unicodedata import is_normalized

#: Unicode white space, as the tokenizers' own patterns see it.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word with the one blank before it; a run of white space up to its last
#: character; that last character.
LEADING_BLANK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
BARE = re.compile(f"[^{SPACE}]+")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The printable stand-in of each byte in byte-level vocabularies: itself
    where it is printable Latin-1, else the next letter from U+0100 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


BYTE_LETTERS = _byte_letters()


class Pieces(dict):
    """Piece -> its ids as little-endian unsigned 32-bit numbers.

    A new piece is first reduced to known ones where the tokenizer is sure to
    split or fold: a full stop or comma after a letter stands alone, and a
    lower-casing vocabulary does not see capitals.  A piece of letters only
    goes straight to the merge model; everything else takes the tokenizer's
    full path.
    """

    def __init__(self, tokenizer, lower: bool, limit: int = 500_000):
        super().__init__()
        self.tokenizer, self.lower, self.limit = tokenizer, lower, limit

    def __missing__(self, piece: str) -> bytes:
        word = piece[1:] if piece[0] == " " else piece
        if len(word) > 1 and word[-1] in ".," and word[-2].isalpha():
            ids = self[piece[:-1]] + self[piece[-1]]
        elif (
            len(word) < 64
            and (folded := word.lower() if self.lower else piece).lstrip(" ").isalpha()
            and "\u03a3" not in word
            and is_normalized("NFC", word)
        ):
            spelled = "".join(map(BYTE_LETTERS.__getitem__, folded.encode()))
            ids = array("I", [t.id for t in self.tokenizer.model.tokenize(spelled)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(piece) <= 64:
            if len(self) >= self.limit:
                self.clear()
            self[piece] = ids
        return ids


def bare_words(text: str) -> list[str]:
    """The words between white space.  ``str.split`` also splits at four
    control characters that are not white space to the tokenizers."""
    if "\x1c" in text or "\x1d" in text or "\x1e" in text or "\x1f" in text:
        return BARE.findall(text)
    return text.split()


@lru_cache(maxsize=4)
def load(path: str) -> tuple[Pieces, re.Pattern | None]:
    """The piece cache of a vocabulary file and a pattern for its special
    strings, which are cut out of a text before anything else."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
    lower = tokenizer.normalizer is not None and tokenizer.normalizer.normalize_str("A") == "a"
    return Pieces(tokenizer, lower), pattern
