"""Noisy-channel reading of disguised words: leetspeak, letters set apart, and drawn-out letters.

A disguised word is read as a lattice: every written character stands for
itself, for the letters it resembles, or for nothing (separators and repeats).
Viterbi decoding picks the reading that a character trigram model of ordinary
words finds most likely.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Letters that a written symbol may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
SEPARATORS = ".-_*"

#: Costs in nats of a lookalike, of a dropped symbol and of a dropped repeat.
LOOKALIKE_COST, DROPPED_SYMBOL_COST, DROPPED_REPEAT_COST = 0.5, 4.0, 0.5

#: Character codes: 0 is the edge of a word, 1 to 26 are a to z, 27 is any other letter.
CODES = 28

_CODE = np.zeros(256, np.int64)
_CODE[97:123] = np.arange(1, 27)
_CODE[128:] = 27
_LETTER = _CODE > 0
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in LOOKALIKES])
_JOINER = np.isin(np.arange(256), [ord(c) for c in SEPARATORS])
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) < 58)


def trigram_counts(data: np.ndarray) -> np.ndarray:
    """Counts of all character trigrams of lower-case text, as a flat array of ``CODES ** 3``."""
    code = _CODE[data]
    return np.bincount(code[:-2] * CODES * CODES + code[1:-1] * CODES + code[2:], minlength=CODES ** 3) if len(code) > 2 \
        else np.zeros(CODES ** 3, np.int64)


def disguised_spans(data: np.ndarray) -> np.ndarray:
    """Rows of (start, stop) of the words in lower-case text that need decoding, in order and apart."""
    padded = np.concatenate([[32] * 6, data, [32] * 6]).astype(np.uint8)

    def at(shift: int) -> np.ndarray:
        return padded[6 + shift:6 + shift + len(data)]

    letter, symbol = _LETTER[data], _SYMBOL[data]
    before, after = _LETTER[at(-1)], _LETTER[at(1)]
    odd = symbol & (after | (_DIGIT[data] & before))
    odd |= letter & (data < 128) & (data == at(1)) & (data == at(2))
    sign = [_LETTER[at(s)] | _SYMBOL[at(s)] for s in range(-1, 6)]
    apart = sign[1] & ~sign[0] & ~sign[2] & sign[3] & ~sign[4] & sign[5] & ~sign[6]
    inside = letter | symbol | _JOINER[data]
    # Letters set apart: the characters from the first to the last of the run belong to one word.
    for shift in range(5):
        inside[shift:] |= apart[:len(data) - shift] if shift else apart
    edge = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8)))
    starts, stops = edge[::2], edge[1::2]
    marked = np.unique(np.searchsorted(starts, np.flatnonzero(odd | apart), "right") - 1)
    return np.stack([starts[marked], stops[marked]], axis=1)


class Decoder:
    """Reads disguised words under a character trigram model given as counts."""

    def __init__(self, counts: np.ndarray) -> None:
        counts = counts.reshape(CODES, CODES, CODES).astype(np.float64)
        pairs = counts.sum(axis=0) + 0.5
        backoff = pairs / pairs.sum(axis=1, keepdims=True)
        cost = -np.log((counts + 2.0 * backoff[None, :, :]) / (counts.sum(axis=2, keepdims=True) + 2.0))
        self._cost = cost.tolist()
        self.decode = lru_cache(maxsize=200_000)(self._decode)

    def _decode(self, written: str) -> str:
        """The likeliest reading of one written word."""
        beams = {(0, 0): (0.0, "")}
        last = ""
        for char in written:
            if "a" <= char <= "z" or char >= "\x80":
                readings = [(char, 0.0)] + ([("", DROPPED_REPEAT_COST)] if char == last else [])
            elif char in LOOKALIKES:
                readings = [(c, LOOKALIKE_COST) for c in LOOKALIKES[char]] + [("", DROPPED_SYMBOL_COST)]
            else:
                readings = [("", 0.0)]
            grown: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (cost, text) in beams.items():
                for letter, extra in readings:
                    if letter:
                        code = ord(letter) - 96 if letter < "\x80" else 27
                        key, total = (b, code), cost + extra + self._cost[a][b][code]
                    else:
                        key, total = (a, b), cost + extra
                    if key not in grown or total < grown[key][0]:
                        grown[key] = (total, text + letter)
            beams, last = grown, char
        return min((cost + self._cost[a][b][0], text) for (a, b), (cost, text) in beams.items())[1]

    def restore(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower-case texts with every disguised word replaced by its reading; returns new bytes and offsets."""
        spans = disguised_spans(data)
        if not len(spans):
            return data, offsets
        # A span never reaches over the end of a text.
        owner = np.searchsorted(offsets, spans[:, 0], "right") - 1
        spans[:, 1] = np.minimum(spans[:, 1], offsets[owner + 1])
        raw, pieces, grown, done = data.tobytes(), [], np.zeros(len(offsets), np.int64), 0
        for (start, stop), text in zip(spans.tolist(), (owner + 1).tolist()):
            read = self.decode(raw[start:stop].decode("utf-8", "ignore")).encode()
            pieces += [raw[done:start], read]
            grown[text] += len(read) - (stop - start)
            done = stop
        pieces.append(raw[done:])
        return np.frombuffer(b"".join(pieces), np.uint8), offsets + np.cumsum(grown)

