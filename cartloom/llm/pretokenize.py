r"""Vectorized pre-tokenization: split texts into the slices (pre-tokens) that byte-level BPE encodes independently.

The slices are the matches of the standard split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

With the lookahead encoded in each character's class, the pattern is an eight-state DFA and each
character is a state transition function. Function composition is associative, so a parallel
prefix scan (Hillis and Steele, 1986) computes the state at every character at once.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from cartloom.llm.batches import SPACE, Texts
from cartloom.llm.unicode import has_property

# Suffixes that form a separate slice together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# LAST_SPACE and LAST_BLANK end a non-trailing whitespace run. QUOTE_n starts an n-letter contraction.
CLASSES = LETTER, NUMBER, OTHER, BLANK, LAST_SPACE, LAST_BLANK, QUOTE_1, QUOTE_2 = (
    range(8)
)
STATES = (
    IN_LETTERS,
    IN_NUMBER,
    IN_OTHER,
    IN_BLANKS,
    AFTER_SPACE,
    BETWEEN,
    OWES_1,
    OWES_2,
) = range(8)
_START_STATE_BY_CLASS = dict(zip(CLASSES, STATES))

CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 140


class PreTokenizer:
    """DFA-based pre-tokenizer. Its character class and transition tables (about 1 MB) are built once."""

    def __init__(self) -> None:
        properties = [has_property("L"), has_property("N"), has_property("White_Space")]
        self._classes = np.select(properties, [LETTER, NUMBER, BLANK], OTHER).astype(
            np.uint8
        )
        transitions = [
            [_transition(state, char_class) for state in STATES]
            for char_class in CLASSES
        ]
        by_class = [tuple(next_state for next_state, _ in row) for row in transitions]
        # List the constant functions first so that each one's index equals its target state.
        functions = [(state,) * len(STATES) for state in STATES] + [tuple(STATES)]
        for first in functions:
            functions.extend(
                {_compose_transitions(first, second) for second in by_class}.difference(
                    functions
                )
            )
        self._function = np.array(
            [functions.index(function) for function in by_class], np.uint8
        )
        self._composed = _build_byte_table(
            [
                [functions.index(_compose_transitions(a, b)) for b in functions]
                for a in functions
            ]
        )
        self._begins = _build_byte_table(
            [[starts_slice for _, starts_slice in row] for row in transitions]
        ).astype(bool)

    def slice_starts(self, texts: Texts) -> np.ndarray:
        """Return the starting byte offset of each slice. Texts must be valid UTF-8; slices never span texts."""
        code_points, offsets = texts.code_points()
        is_text_start = np.zeros(len(code_points) + 2, bool)
        is_text_start[np.searchsorted(offsets, texts.bounds)] = True
        text_starts = np.flatnonzero(is_text_start[: len(code_points)])
        char_classes = self._kinds(code_points, is_text_start)

        functions = self._function.take(char_classes)
        stride = 1
        functions[text_starts] = _look_up(
            self._composed, np.full(len(text_starts), BETWEEN), functions[text_starts]
        )
        while functions.max(initial=0) >= len(STATES):
            functions[stride:] = _look_up(
                self._composed, functions[:-stride], functions[stride:]
            )
            stride *= 2
        starts_slice = _look_up(self._begins, char_classes, np.roll(functions, 1))
        starts_slice[text_starts] = True
        return offsets[starts_slice]

    def _kinds(self, code_points: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
        """Classify each character, looking ahead up to two characters within the same text."""
        char_classes = self._classes.take(code_points)
        is_whitespace = char_classes == BLANK
        run_ends = np.flatnonzero(
            is_whitespace[:-1]
            & ~is_whitespace[1:]
            & ~is_text_start[1 : len(code_points)]
        )
        char_classes[run_ends] = np.where(
            code_points[run_ends] == SPACE, LAST_SPACE, LAST_BLANK
        )
        quotes = np.flatnonzero(code_points == ord("'"))
        for suffix in CONTRACTIONS:
            matches = quotes
            for lookahead, letter in enumerate(suffix, start=1):
                matches = matches[~is_text_start[matches + lookahead]]
                matches = matches[code_points[matches + lookahead] == ord(letter)]
            char_classes[matches] = QUOTE_1 if len(suffix) == 1 else QUOTE_2
        return char_classes


class SliceCache:
    """Per-task cache of token ids by slice, cleared once it exceeds ``max_bytes``.

    ``encode`` handles cache misses and returns each slice's token ids as little-endian uint32 values.
    """

    def __init__(
        self, encode: Callable[[list[bytes]], list[bytes]], max_bytes: int = CACHE_BYTES
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def ids(
        self, texts: Texts, slice_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        slices = (
            Texts(texts.data, np.append(slice_starts, len(texts.data)))
            .to_arrow()
            .dictionary_encode()
        )
        distinct = slices.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._bytes > self._max_bytes:
            self._known, self._bytes = {}, 0
        misses = [text for text in distinct if text not in self._known]
        encoded = self._encode(misses)
        self._known.update(zip(misses, encoded))
        self._bytes += (
            sum(map(len, misses))
            + sum(map(len, encoded))
            + _CACHE_ENTRY_BYTES * len(misses)
        )
        ids = Texts.of(
            pa.array(list(map(self._known.get, distinct)), pa.large_binary()).take(
                slices.indices
            )
        )
        return (
            ids.data.view("<u4"),
            ids.bounds[np.searchsorted(slice_starts, texts.bounds)] // 4,
        )


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character class and whether the character starts a new slice."""
    if char_class == LETTER and state in (OWES_1, OWES_2):
        return (OWES_1 if state == OWES_2 else BETWEEN), False
    if char_class in (QUOTE_1, QUOTE_2) and state in (IN_OTHER, AFTER_SPACE):
        return IN_OTHER, False
    continues = char_class in (LETTER, NUMBER, OTHER, BLANK) and state in (
        _START_STATE_BY_CLASS[char_class],
        AFTER_SPACE,
    )
    return _START_STATE_BY_CLASS[char_class], not continues


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _build_byte_table(rows: list[list[int]]) -> np.ndarray:
    """Build a flattened uint8 lookup table for ``_look_up``."""
    table = np.zeros((len(rows), 256), np.uint8)
    table[:, : len(rows[0])] = rows
    return table.ravel()


def _look_up(table: np.ndarray, row: np.ndarray, column: np.ndarray) -> np.ndarray:
    return table.take(row.astype(np.uint16) << 8 | column)
