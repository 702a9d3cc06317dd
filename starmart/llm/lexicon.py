"""Fuzzy term matching using a trie and a Levenshtein automaton for each word.

An automaton state is a position in the word and the number of edits used to reach it. The product
with the trie pairs each state with a node, and only reachable pairs are materialized. All words in
a batch are processed together, one edit distance at a time.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    from_binaries,
    offsets_from_row_numbers,
    offsets_from_lengths,
    concat_ranges,
)

STEM_MARK = "*"

_CHARACTERS_PER_EDIT = 4
_WORD_BATCH_SIZE = 4096
_END, _FOREIGN = 0, 1


class Lexicon:
    """Matches words against a list of terms within a bounded edit distance.

    A term that ends in `STEM_MARK` is matched as a prefix. A term allows one edit
    (an insertion, deletion or substitution) per four characters, up to ``max_edits``.
    """

    def __init__(self, terms: Sequence[str], max_edits: int):
        stripped_terms = [term.removesuffix(STEM_MARK) for term in terms]
        alphabet = sorted(
            {ord(char) for stripped_term in stripped_terms for char in stripped_term}
        )
        self._symbol_of = np.full(max(alphabet, default=0) + 2, _FOREIGN, np.int32)
        self._symbol_of[alphabet] = np.arange(2, len(alphabet) + 2)
        edges, terminal_nodes = {}, []
        for stripped_term in stripped_terms:
            node = 0
            for char in stripped_term:
                node = edges.setdefault(
                    (node, self._symbol_of[ord(char)]), len(edges) + 1
                )
            terminal_nodes.append(node)
        # No edge leads to the root, so 0 doubles as the sentinel for a missing edge.
        self._next = np.zeros((len(edges) + 1, len(alphabet) + 2), np.int32)
        for edge, child in edges.items():
            self._next[edge] = child
        parents, symbols = np.nonzero(self._next)
        self._children = self._next[parents, symbols]
        self._child_offsets = offsets_from_row_numbers(parents, len(self._next))
        # Term accepted at each node: column 0 if the word continues, column 1 if it ends there.
        self._accepts = np.full((len(self._next), 2), -1, np.int32)
        for i in reversed(range(len(terms))):
            self._accepts[
                terminal_nodes[i], int(not terms[i].endswith(STEM_MARK)) :
            ] = i
        self._allowed = np.array(
            [len(term) // _CHARACTERS_PER_EDIT for term in stripped_terms], int
        )
        self._max_edits = min(max_edits, self._allowed.max(initial=0))

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's matching term index (-1 if none) and edit distance.

        The term with the smallest edit distance is chosen, with ties going to the first listed.
        """
        best = np.full(len(words), np.iinfo(np.int64).max)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            for word_indices, term_indices, edits in self._accepted(
                words[start : start + _WORD_BATCH_SIZE]
            ):
                np.minimum.at(
                    best,
                    start + word_indices,
                    edits << 32 | term_indices.astype(np.int64),
                )
        return best.astype(np.int32), best >> 32

    def _accepted(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        chars = from_binaries(words)[0].tobytes().decode()
        code_points = np.frombuffer(chars.encode("utf-32-le"), "<u4")
        lengths = pc.utf8_length(words).to_numpy()
        symbols = np.insert(
            self._symbol_of.take(code_points, mode="clip"), np.cumsum(lengths), _END
        )
        starts = offsets_from_lengths(lengths + 1)[:-1]
        cursor = starts
        node = np.zeros(len(words), np.int32)
        for edits in range(self._max_edits + 1):
            if edits:
                cursor, node = self._after_an_edit(symbols, cursor, node)
            cursor, node = self._along_matches(symbols, cursor, node)
            final_states = np.flatnonzero(self._accepts[:, 1][node] >= 0)
            term_indices = self._accepts[
                node[final_states],
                (symbols[cursor[final_states]] == _END).view(np.int8),
            ]
            is_accepted = (term_indices >= 0) & (self._allowed[term_indices] >= edits)
            word_indices = (
                np.searchsorted(starts, cursor[final_states[is_accepted]], "right") - 1
            )
            yield word_indices, term_indices[is_accepted], edits

    def _along_matches(
        self, symbols: np.ndarray, cursor: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the given states and all states reachable from them without an edit."""
        cursors, nodes = [cursor], [node]
        while len(cursor):
            child = self._next[node, symbols[cursor]]
            active = np.flatnonzero(child > 0)
            cursor, node = cursor[active] + 1, child[active]
            cursors.append(cursor)
            nodes.append(node)
        return np.concatenate(cursors), np.concatenate(nodes)

    def _after_an_edit(
        self, symbols: np.ndarray, cursor: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the states reached by one insertion, deletion or substitution."""
        next_cursor = cursor + (symbols[cursor] != _END)
        degrees = np.diff(self._child_offsets)[node]
        children = self._children[concat_ranges(self._child_offsets[node], degrees)]
        return (
            np.concatenate(
                [
                    next_cursor,
                    np.repeat(cursor, degrees),
                    np.repeat(next_cursor, degrees),
                ]
            ),
            np.concatenate([node, children, children]),
        )
