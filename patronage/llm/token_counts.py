"""Count greedy WordPiece tokens in linear time (LinMaxMatch; Song et al., 2021).

The vocabulary is stored as a trie. When the next byte has no edge, a failure link points to the
node for the suffix that remains after popping the longest matching pieces, and a stored count gives
the number of pieces popped. Each byte is read once, and the pieces are never materialised.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from patronage.llm.steps import make_arrow_udf, text_bytes

MAX_VOCABULARY_BYTES = 8 << 20
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 64

_WORD_ROOT, _REST_ROOT, _NO_LINK = 0, 1, -1


class Vocabulary(NamedTuple):
    """A vocabulary of word-initial and continuation pieces.

    An empty word-initial piece represents a token that only marks the start of a word.
    """

    opening: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def of_word_pieces(cls, pieces: Iterable[str]) -> Vocabulary:
        """Build a vocabulary from WordPiece entries, where ``##`` marks a continuation piece."""
        encoded = {piece.encode() for piece in pieces if piece}
        prefixed = {piece for piece in encoded if piece.startswith(b"##") and piece[2:]}
        return cls(
            frozenset(encoded - prefixed), frozenset(piece[2:] for piece in prefixed)
        )

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a WordPiece or ``.tiktoken`` vocabulary file.

        In a ``.tiktoken`` file, a leading space marks a word-initial piece.
        """
        lines = Path(path).read_bytes().splitlines()
        if Path(path).suffix != ".tiktoken":
            return cls.of_word_pieces(line.decode() for line in lines)
        pieces = {base64.b64decode(line.split(b" ")[0]) for line in lines} - {b""}
        prefixed = {piece for piece in pieces if piece.startswith(b" ")}
        return cls(
            frozenset(piece[1:] for piece in prefixed), frozenset(pieces - prefixed)
        )


class PieceAutomaton:
    """A vocabulary trie with a failure link and a count of popped pieces per node."""

    def __init__(self, vocabulary: Vocabulary):
        if (
            sum(len(piece) for pieces in vocabulary for piece in pieces)
            > MAX_VOCABULARY_BYTES
        ):
            raise ValueError(
                f"a vocabulary may hold at most {MAX_VOCABULARY_BYTES} bytes"
            )
        self.edges: list[dict[int, int]] = [{}, {}]
        terminals = {
            self._insert(_WORD_ROOT, piece) for piece in sorted(vocabulary.opening)
        }
        terminals |= {
            self._insert(_REST_ROOT, piece) for piece in sorted(vocabulary.continuing)
        }
        terminals.discard(_REST_ROOT)
        nodes = range(len(self.edges))
        self.links = [_REST_ROOT if node in terminals else _NO_LINK for node in nodes]
        self.pops = [int(node in terminals) for node in nodes]
        # All failure links point into the continuation trie, so its links are built first.
        self._link(_REST_ROOT, terminals)
        self._link(_WORD_ROOT, terminals)

    def _insert(self, node: int, piece: bytes) -> int:
        for byte in piece:
            if byte not in self.edges[node]:
                self.edges[node][byte] = len(self.edges)
                self.edges.append({})
            node = self.edges[node][byte]
        return node

    def _link(self, root: int, terminals: set[int]) -> None:
        """Build failure links for the non-terminal nodes below ``root``, breadth first."""
        queue = deque([root])
        while queue:
            parent = queue.popleft()
            for byte, child in self.edges[parent].items():
                queue.append(child)
                if child in terminals:
                    continue
                node = self.links[parent]
                pop_count = self.pops[parent]
                while node != _NO_LINK and byte not in self.edges[node]:
                    node, pop_count = self.links[node], pop_count + self.pops[node]
                if node != _NO_LINK:
                    self.links[child], self.pops[child] = (
                        self.edges[node][byte],
                        pop_count,
                    )

    def pieces(self, word: bytes) -> int:
        """Count a word's pieces by greedy longest match. Return 0 if it cannot be tokenised."""
        edges = self.edges
        links = self.links
        pops = self.pops
        node, count = _WORD_ROOT, 0
        for byte in word:
            while byte not in edges[node]:
                node, count = links[node], count + pops[node]
                if node == _NO_LINK:
                    return 0
            node = edges[node][byte]
        while node != _REST_ROOT:
            node, count = links[node], count + pops[node]
            if node == _NO_LINK:
                return 0
        return count


class _PieceCountCache(dict):
    """A cache of piece counts for recent short words, since most words in a corpus repeat."""

    def __init__(self, automaton: PieceAutomaton):
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        count = self.automaton.pieces(word)
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if len(word) <= MAX_CACHED_WORD_BYTES:
            self[word] = count
        return count


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``n_words``, ``n_tokens`` and ``n_unknown``, computed over the full ``text``.

    Words are split on ASCII whitespace and may be of any length. A word that cannot be tokenised
    counts as a single unknown token. All rows are kept; null or empty text gets zero counts.
    """
    count_cache = _PieceCountCache(PieceAutomaton(vocabulary))
    output_columns = "n_words", "n_tokens", "n_unknown"

    def count_text_tokens(text: bytes) -> tuple[int, int, int]:
        piece_counts = list(map(count_cache.__getitem__, text.split()))
        n_unknown = piece_counts.count(0)
        return len(piece_counts), sum(piece_counts) + n_unknown, n_unknown

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        struct_type = pa.struct([(name, pa.int64()) for name in output_columns])
        return pa.array(
            [count_text_tokens(text.as_py()) for text in texts], struct_type
        )

    schema = ", ".join(f"{name} long" for name in output_columns)
    counts = make_arrow_udf(count_batch_tokens, schema)(text_bytes(col("text")))
    return docs.withColumns({name: counts[name] for name in output_columns})
