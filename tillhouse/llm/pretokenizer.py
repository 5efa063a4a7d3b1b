r"""Vectorized pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of the standard GPT-2 split pattern, computed without a regex engine::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is assigned a class that also encodes the pattern's lookahead. Each class defines a transition
function of a small finite automaton. Function composition is associative, so a parallel prefix scan computes
the state at every character in a few passes over the whole slice.
"""

from functools import cache

import numpy as np

from tillhouse.llm.texts import LETTER, OTHER, WHITE, Characters, character_classes

# Lookahead classes: a space or other whitespace before non-whitespace, and the apostrophe in e.g. 's or 're.
_LAST_SPACE, _LAST_WHITE, _SHORT_ENDING, _LONG_ENDING = range(4, 8)
_CLASSES = range(8)
# States 0-3 mean the automaton is inside a run of the character class with the same number.
_BETWEEN, _AFTER_SPACE, _ONE_TO_GO, _TWO_TO_GO = range(4, 8)
_STATES = range(8)

# Suffixes that form a single piece with a preceding apostrophe.
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a character of ``char_class``, and whether that character starts a piece."""
    if char_class in (_LAST_SPACE, _LAST_WHITE):
        return (_AFTER_SPACE if char_class == _LAST_SPACE else _BETWEEN), True
    if char_class in (_SHORT_ENDING, _LONG_ENDING):
        if state in (OTHER, _AFTER_SPACE):
            return OTHER, False
        return (_ONE_TO_GO if char_class == _SHORT_ENDING else _TWO_TO_GO), True
    if char_class == LETTER and state in (_ONE_TO_GO, _TWO_TO_GO):
        return (_BETWEEN if state == _ONE_TO_GO else _ONE_TO_GO), False
    return char_class, state not in (char_class, _AFTER_SPACE)


class _Automaton:
    """Assigns an ID to every reachable transition function, so that composing two is a table lookup.

    The input alphabet is the character classes, followed by a second copy for the first character of a text.
    """

    def __init__(self):
        transitions = [
            [_transition(state, char_class) for state in _STATES]
            for char_class in _CLASSES
        ]
        transitions += [
            [_transition(_BETWEEN, char_class)] * len(_STATES)
            for char_class in _CLASSES
        ]
        symbol_functions = [tuple(state for state, _ in row) for row in transitions]

        def compose(first: tuple, second: tuple) -> tuple:
            return tuple(second[state] for state in first)

        functions = list(dict.fromkeys(symbol_functions))
        for function in functions:
            functions += sorted(
                {
                    compose(function, symbol_fn) for symbol_fn in symbol_functions
                }.difference(functions)
            )
        # Put constant functions first so that each one's ID equals its target state.
        functions = list(
            dict.fromkeys([(state,) * len(_STATES) for state in _STATES] + functions)
        )
        function_ids = {function: index for index, function in enumerate(functions)}

        self._singles = np.array(
            [function_ids[symbol_fn] for symbol_fn in symbol_functions], np.uint16
        )
        self._composed = np.array(
            [[function_ids[compose(a, b)] for b in functions] for a in functions],
            np.uint16,
        )
        self._starts = np.array(
            [[is_start for _, is_start in row] for row in transitions]
        )

    def piece_starts(self, symbols: np.ndarray) -> np.ndarray:
        scanned, stride = self._singles.take(symbols), 1
        # A constant function is independent of earlier input, so the scan can stop once all are constant.
        while scanned.max(initial=0) >= len(_STATES):
            scanned[stride:] = self._composed.take(
                scanned[:-stride] * len(self._composed) + scanned[stride:]
            )
            stride *= 2
        return np.flatnonzero(
            self._starts.take(symbols * len(_STATES) + np.roll(scanned, 1))
        )


_automaton = cache(_Automaton)


def _symbols(characters: Characters) -> np.ndarray:
    code_points = characters.points
    classes = character_classes().take(code_points)
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[characters.bounds] = True

    is_whitespace = classes == WHITE
    whitespace_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:-1]
    )
    classes[whitespace_ends] = np.where(
        code_points[whitespace_ends] == ord(" "), _LAST_SPACE, _LAST_WHITE
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = _SHORT_ENDING if len(suffix) == 1 else _LONG_ENDING

    classes[is_text_start[:-1]] += len(_CLASSES)
    return classes


def find_piece_offsets(characters: Characters) -> np.ndarray:
    """Return the byte offset of each piece, followed by the end offset. Pieces cover each text without gaps."""
    return characters.offsets[
        np.append(_automaton().piece_starts(_symbols(characters)), -1)
    ]
