"""Restore disguised words by a noisy-channel model.

Writers hide words by swapping letters for look-alikes (``1d10t``), spacing them
out (``i d i o t``) or repeating letters (``idiooot``).  Every disguised word is a
lattice of the letters it may stand for; the Viterbi path under a character model
of the whole collection gives the word that was most likely meant.  Letters that
stand alone may spell several words, so their lattice also has gaps between words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOK_ALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "<": "c", "€": "e", "£": "l", "¡": "i",
}
SWAPPED, REPEATED, DROPPED = np.log([0.3, 0.2, 0.1]).tolist()
ORDER, SYMBOLS = 4, 28  # letters a to z, any other letter, and the gap between words

_CODES = bytes(b - 64 if 65 <= b <= 90 else b - 96 if 97 <= b <= 122 else 27 if b >= 128 else 0 for b in range(256))
_LETTER = r"[^\W\d_]"
_SIGN = "[" + re.escape("".join(LOOK_ALIKES)) + "]"
_WORD = re.compile(f"{_LETTER}+")
# A look-alike next to letters, a letter three times in a row, or letters with dots between.
# From the third mark on, trailing marks are decoration.
_DISGUISED = re.compile(
    rf"{_LETTER}{_SIGN}{{1,3}}{_LETTER}|^{_SIGN}{{1,2}}{_LETTER}|{_LETTER}{_SIGN}{{1,2}}$|({_LETTER})\1\1|^(\w[.*_-]){{3,}}\w"
)
# Four signs with no letter between them are a number or decoration, not letters.
# A sign between punctuation and a letter begins the next word.
_BEGINS = rf"(?<=[^\w{_SIGN[1:-1]}]){_SIGN}{_LETTER}"
_NUMBER = re.compile(rf"(?:(?!{_BEGINS}){_SIGN}(?:(?!{_SIGN})[\W\d_])*+){{4,}}+")
_TRIPLE = re.compile(r"(.)\1\1")
_STOPS = ".,;:!?"
_SINGLE = frozenset("abcdefghijklmnopqrstuvwxyz") | frozenset(LOOK_ALIKES)
LONGEST_WORD = 40  # letters; a longer row is always several words
SPACED = 4  # letters in a row that stand alone
REMEMBERED = 100  # characters of a token that may come again


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SYMBOLS**ORDER, dtype=np.int64)
    gap = " " * (ORDER - 1)
    for batch in batches:
        for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
            text = gap + gap.join(t or "" for t in part.column("text").to_pylist()) + gap
            codes = np.frombuffer(text.encode("utf-8", "surrogatepass").translate(_CODES), dtype=np.uint8).astype(np.int32)
            place = codes[ORDER - 1 :].copy()
            for back in range(1, ORDER):
                place += codes[ORDER - 1 - back : -back] * SYMBOLS**back
            total += np.bincount(place, minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["place", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each character after the three before it, counted over every whole text.

    The counts that reach the driver are bounded by the alphabet (28 to the
    fourth), not by the collection.  Rare contexts lean on shorter ones.
    """
    counts = docs.select("text").mapInArrow(_count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(SYMBOLS**ORDER)
    total[counts.column("place").to_numpy()] = counts.column("n").to_numpy()
    total = total.reshape((SYMBOLS,) * ORDER)
    model = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(ORDER):
        seen = total.sum(axis=tuple(range(ORDER - 1 - order)))
        model = (seen + 5 * model) / (seen.sum(axis=-1, keepdims=True) + 5)
    return np.log(model).astype(np.float32)


def _repeats(text: str) -> bool:
    """True when a byte stands three times in a row, as any repeated ASCII letter does."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    return bool(((raw[2:] == raw[1:-1]) & (raw[1:-1] == raw[:-2]) & (raw[2:] >= 65)).any())


def _spelled(path: tuple) -> str:
    """The text of a path, which holds the path before its last letter and that letter."""
    letters = []
    while path:
        path, letter = path
        letters.append(letter)
    return "".join(reversed(letters))


class Restorer(dict):
    """The words of each token it is asked for, disguised ones decoded by Viterbi; remembers what it has seen."""

    def __init__(self, model: np.ndarray) -> None:
        self.model = model

    def __missing__(self, token: str) -> tuple[str, ...]:
        if len(self) > 300_000:
            self.clear()
        if token[-1] in _STOPS and token[:-1].isalpha() and not _TRIPLE.search(token):
            return (token[:-1],)
        found = _WORD.findall(token)
        if _DISGUISED.search(token):
            # A mark is decoration (i.d.i.o.t) or parts two words (1d10t,clown).
            marked = any(not c.isalpha() and c not in LOOK_ALIKES for c in token[1:-1])
            found = self._meant(token, "none", "marks") if marked else self._meant(token, "none")
        words = tuple(dict.fromkeys(found))
        if len(token) <= REMEMBERED:
            self[token] = words
        return words

    def _meant(self, letters: str, *gaps: str) -> list[str]:
        """The words between the numbers of ``letters``, read with each kind of gaps."""
        parts = [part for part in _NUMBER.split(letters) if part]
        return [word for part in parts for kind in gaps for word in _WORD.findall(self.decode(part, kind))]

    def _readings(self, token: str, i: int) -> list[tuple[str, float]]:
        """What the sign at ``i`` may stand for, with the cost of each reading."""
        c = token[i]
        again = [("", REPEATED)] if i and token[i - 1] == c else []
        if c.isalpha():
            return [(c, 0.0), *again]
        if c in LOOK_ALIKES:
            return [(x, SWAPPED) for x in LOOK_ALIKES[c]] + (again or [("", DROPPED)])
        return [("", 0.0)]

    def decode(self, token: str, gaps: str = "none") -> str:
        """The most likely word behind a token in lower case; with ``gaps``, words wherever the letters suggest them.

        Gaps can stand before every letter (``all``) or where the token has ``marks``.
        """
        paths: dict[tuple[int, int, int], tuple[float, tuple]] = {(0, 0, 0): (0.0, ())}
        for i in range(len(token)):
            if gaps == "all" or gaps == "marks" and not token[i].isalpha() and token[i] not in LOOK_ALIKES:
                for (a, b, c), (score, text) in list(paths.items()):
                    total = score + float(self.model[a, b, c, 0])
                    if c and ((b, c, 0) not in paths or total > paths[b, c, 0][0]):
                        paths[b, c, 0] = (total, (text, " "))
            after: dict[tuple[int, int, int], tuple[float, tuple]] = {}
            readings = self._readings(token, i)
            for (a, b, c), (score, text) in paths.items():
                for letter, cost in readings:
                    state, total = (a, b, c), score + cost
                    if letter:
                        code = ord(letter) - 96 if "a" <= letter <= "z" else 27
                        total += float(self.model[a, b, c, code])
                        state = (b, c, code)
                    if state not in after or total > after[state][0]:
                        after[state] = (total, (text, letter) if letter else text)
            paths = after
        ends = [(score + float(self.model[*state, 0]), text) for state, (score, text) in paths.items()]
        best = max(score for score, _ in ends)
        return max(_spelled(text) for score, text in ends if score == best)

    def words(self, text: str | None) -> set[str]:
        """The distinct words of a whole text in lower case, as they were meant."""
        text = (text or "").lower()
        tokens = text.split()
        distinct = set(tokens)
        # Most tokens are plain words.
        found = set() if _repeats(text) else {t for t in distinct if t.isalpha()}
        found.update(*map(self.__getitem__, distinct - found))
        row: list[str] = []
        for token in [*tokens, ""] if len(_SINGLE & distinct) > 1 else ():
            if len(token) == 1:
                row.append(token)
            else:
                if len(row) >= SPACED:
                    # Several words, or one that the collection hardly knows.
                    found.update(self._meant("".join(row), "all", *["none"] * (len(row) <= LONGEST_WORD)))
                row = []
        return found
