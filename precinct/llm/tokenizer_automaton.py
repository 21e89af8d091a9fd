"""Byte-pair tokenizers compiled to transducers that emit token counts.

Two deterministic transducers work one after the other. The first cuts text into
pieces (words with their leading space, numbers, punctuation, white space); its
states are few, so each chunk of text yields a map from every entry state to an
exit state, and a parallel prefix scan composes the maps into the true entry
state of each chunk. The second walks all pieces of a block in step. Its state is
what can still matter of a piece's beginning: the longest ending that some token
continues, with the last token and count at each place where such a token may
have begun. Each transition is annotated with the change in the number of tokens.
States are compiled when text first reaches them, and forgotten beyond a limit.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np

CHUNK = 64
# States kept. Text of four languages reaches about 220,000 in 80 MB and few more after that;
# a state's transitions take 512 bytes while the text has at most 128 different bytes.
MOST_STATES = 400_000
# A transition holds the next state and, in its lowest bits, the change in tokens plus SHIFT; 0 is not compiled.
BITS, SHIFT = 6, 32

LETTER, NUMBER, OTHER, SHORT, LONG, JOIN, LAST, BLANK, EDGE = range(9)
_LETTERS, _NUMBERS, _OTHERS, _PENDING, _BLANKS, _CLOSED, _ONE, _TWO = range(8)


def _piece_table() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece begins, by state and symbol.

    A single space joins what follows; an apostrophe that opens a piece takes the
    one or two letters of a contraction with it; of a run of white space before
    other text, the last character stands alone or joins.
    """
    to, begins = np.zeros((8, 9), np.uint8), np.ones((8, 9), bool)
    to[:] = [_LETTERS, _NUMBERS, _OTHERS, _ONE, _TWO, _PENDING, _CLOSED, _BLANKS, _CLOSED]
    for state, after in ((_LETTERS, _LETTERS), (_PENDING, _LETTERS), (_ONE, _CLOSED), (_TWO, _ONE)):
        to[state, LETTER], begins[state, LETTER] = after, False
    begins[[_NUMBERS, _PENDING], NUMBER] = False
    for state in (_OTHERS, _PENDING):
        to[state, OTHER:LONG + 1], begins[state, OTHER:LONG + 1] = _OTHERS, False
    begins[_BLANKS, BLANK] = False
    begins[:, EDGE] = False
    return to, begins


def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    out[[*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANK
    return out


def entry_states(symbols: np.ndarray, to: np.ndarray) -> np.ndarray:
    """Entry state of each row of symbols, composing the rows' state maps by a prefix scan."""
    flat, width = to.ravel(), to.shape[1]
    maps = np.broadcast_to(np.arange(len(to), dtype=np.uint8), (len(symbols), len(to))).copy()
    for k in range(symbols.shape[1]):
        maps = flat[maps * np.uint8(width) + symbols[:, k, None]]
    step = 1
    while step < len(maps):
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step], 1)
        step *= 2
    return np.concatenate([[_CLOSED], maps[:-1, _CLOSED]]).astype(np.uint8)


class TokenCounter:
    """Counts tokens as the tokenizer in a byte-level BPE ``.json`` file gives them."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        # Bytes that print stand for themselves in the vocabulary, the others for characters from 256.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        letter = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        raw = lambda token: bytes(letter[c] for c in token)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self._rank = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        self._special = [t["content"].encode() for t in spec.get("added_tokens", [])]
        self._tokens = {raw(t) for t in spec["model"]["vocab"] if all(c in letter for c in t)}
        self._tokens -= set(self._special)
        self._prefixes = {t[:k] for t in self._tokens for k in range(1, len(t))}
        self._kind = _classes()
        self._to, self._begins = _piece_table()
        self._forget()

    def _forget(self) -> None:
        self._stays: dict = {}
        self._number = {(): 0}
        self._states = [()]
        self._column = np.zeros(256, np.int32)  # of a byte in the table; 0 for bytes not met
        self._table = np.zeros((MOST_STATES // 2, 128), np.int32)  # memory is taken as rows are used

    def _merged(self, text: bytes) -> list[bytes]:
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self._rank.get(pair, len(self._rank)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self._rank):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _neighbours(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens stay apart when they meet."""
        known = self._stays.get((left, right))
        if known is None:
            known = self._stays[left, right] = self._merged(left + right) == [left, right]
        return known

    def _compile(self, state: int, byte: int) -> None:
        """Add a transition. A state lists open places: (text since, last token there, tokens less than now)."""
        places = self._states[state] or ((b"", None, 0),)
        letter = bytes([byte])
        grown = [(since + letter, last, less) for since, last, less in places]
        last, change = next((since, less + 1) for since, before, less in grown
                            if since in self._tokens and (before is None or self._neighbours(before, since)))
        key = (*((since, before, less - change) for since, before, less in grown if since in self._prefixes),
               (b"", last, 0))
        number = self._number.get(key)
        if number is None:
            number = self._number[key] = len(self._states)
            self._states.append(key)
            if number == len(self._table):
                self._table = np.concatenate([self._table, np.zeros_like(self._table)])
        self._table[state, self._column[byte]] = number << BITS | change + SHIFT

    def _columns(self, data: np.ndarray) -> None:
        """Give every byte of ``data`` a column."""
        met = np.flatnonzero(np.bincount(data, minlength=256))
        new = met[self._column[met] == 0]
        last = int(self._column.max())
        if last + len(new) >= self._table.shape[1]:
            self._table = np.concatenate([self._table, np.zeros((len(self._table), 129), np.int32)], 1)
        self._column[new] = np.arange(last + 1, last + 1 + len(new))

    def _symbols(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and first byte of each character; ``edges`` marks bytes outside any piece."""
        at = np.flatnonzero((data & 0xC0) != 0x80)
        letters = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
        symbol = self._kind[letters]
        edge = edges[at]
        one, two = np.append(letters[1:], 0), np.append(letters[2:], [0, 0])[:len(letters)]
        quote = letters == 39
        symbol[quote & np.isin(one, [ord(c) for c in "stmd"])] = SHORT
        for a, b in ("re", "ve", "ll"):
            symbol[quote & (one == ord(a)) & (two == ord(b))] = LONG
        blank = symbol == BLANK
        closes = blank & ~np.append(blank[1:] | edge[1:], True)
        symbol[closes] = np.where(letters[closes] == 32, JOIN, LAST)
        symbol[edge] = EDGE
        return symbol, at

    def pieces(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and length of each piece."""
        symbol, at = self._symbols(data, edges)
        rows = np.full(-(-len(symbol) // CHUNK) * CHUNK, EDGE, np.uint8)
        rows[:len(symbol)] = symbol
        rows = rows.reshape(-1, CHUNK)
        state = entry_states(rows, self._to)
        begins = np.empty(rows.shape, bool)
        for k in range(CHUNK):
            begins[:, k] = self._begins[state, rows[:, k]]
            state = self._to[state, rows[:, k]]
        begins = begins.ravel()[:len(symbol)]
        cut = np.flatnonzero(begins | (symbol == EDGE))
        sizes = np.diff(np.append(at[cut], len(data)))
        return at[cut][begins[cut]], sizes[begins[cut]]

    def count(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Tokens of each text in a block whose texts begin at ``starts`` and end one byte before the next."""
        edges = np.zeros(len(data), bool)
        edges[starts[1:] - 1] = True
        whole = data.tobytes()
        total = np.zeros(len(starts) - 1, np.int64)
        for special in self._special:  # they count as one token and part the text around them
            at = whole.find(special)
            while at >= 0:
                edges[at:at + len(special)] = True
                total[np.searchsorted(starts, at, side="right") - 1] += 1
                at = whole.find(special, at + len(special))
        if len(self._states) > MOST_STATES:
            self._forget()
        begin, size = self.pieces(data, edges)
        order = np.argsort(-size.astype(np.int32), kind="stable")
        begin, size = begin[order], size[order]
        longest = int(size[0]) if len(size) else 0
        live = np.searchsorted(-size, -np.arange(longest), side="left")
        self._columns(data)
        column, width = self._column[data], self._table.shape[1]
        state, tokens = np.zeros(len(begin), np.int64), np.zeros(len(begin), np.int32)
        for j in range(longest):
            n = live[j]
            where = begin[:n] + j
            place = state[:n] * width + column[where]
            step = self._table.ravel()[place]
            missing = np.flatnonzero(step == 0)
            if len(missing):
                _, one = np.unique(place[missing], return_index=True)
                for i in missing[one].tolist():
                    self._compile(int(state[i]), int(data[where[i]]))
                step = self._table.ravel()[place]
            tokens[:n] += (step & (1 << BITS) - 1) - SHIFT
            state[:n] = step >> BITS
        np.add.at(total, np.searchsorted(starts, begin, side="right") - 1, tokens)
        return total
