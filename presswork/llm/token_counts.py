"""Count greedy word pieces without building them.

A trie of the vocabulary gets failure links: where a text leaves the trie, the
link leads to the state that the rest of the current string would have reached,
and a precomputed number says how many longest-match pieces were completed on
the way.  So each byte is read once, however often greedy matching would go
back.  All distinct words of a slice advance through the automaton together.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from presswork.llm.words import PRINTED, per_document, split_words, text_slices


def read_ranks(path: str) -> list[bytes]:
    """Pieces of a rank file: a base64 piece and a number on each line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


class PieceCounter:
    """Longest-match automaton over a vocabulary that contains every single byte."""

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        final = [False]
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    final.append(False)
                node = children[node][byte]
            final[node] = True
        if len(children[0]) < 256 or not all(final[n] for n in children[0].values()):
            raise ValueError("the vocabulary must contain every single byte")
        link, popped = [0] * len(children), [0] * len(children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if final[node]:
                    popped[node] = 1  # the piece itself, and matching starts anew
                    continue
                at, n = link[parent], popped[parent]
                while byte not in children[at]:
                    n += popped[at]
                    at = link[at]
                link[node], popped[node] = children[at][byte], n
        edges = sorted((node * 256 + byte, to) for node, c in enumerate(children) for byte, to in c.items())
        self.edge, self.to = (np.array(x, np.int64) for x in zip(*edges))
        self.link, self.popped = np.array(link), np.array(popped)

    def count(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, prefix: bytes = b" ") -> np.ndarray:
        """Number of pieces of ``prefix`` and each word ``data[start:end]``."""
        order = np.argsort(start - end, kind="stable")  # longest first, so the live words lead
        start, size = start[order], (end - start)[order]
        state, n = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        for byte in prefix:
            self._step(state, n, np.full(len(start), byte))
        live = len(start)
        for i in range(int(size.max(initial=0))):
            while size[live - 1] <= i:
                live -= 1
            self._step(state[:live], n[:live], data[start[:live] + i])
        while state.any():
            n += self.popped[state]
            state = self.link[state]
        out = np.empty_like(n)
        out[order] = n
        return out

    def _step(self, state: np.ndarray, n: np.ndarray, byte: np.ndarray) -> None:
        left = np.arange(len(state))
        while len(left):
            key = state[left] * 256 + byte[left]
            at = np.minimum(np.searchsorted(self.edge, key), len(self.edge) - 1)
            there = self.edge[at] == key
            state[left[there]] = self.to[at[there]]
            left = left[~there]
            n[left] += self.popped[state[left]]
            state[left] = self.link[state[left]]


def count_tokens(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """``doc_id, n_bytes, n_words, n_tokens`` for each row of ``docs``.

    Words are runs of anything but ASCII white space, each matched with one
    leading space.  Null and blank texts have no tokens.  The automaton is sent
    to the executors; its size depends on the vocabulary alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(PieceCounter(pieces))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch):
                words = split_words(data, offsets, PRINTED)
                _, one, place = np.unique(words.hashes, return_index=True, return_inverse=True)
                n = sent.value.count(data, words.start[one], words.end[one])[place]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), *[pa.array(x, pa.int64()) for x in (
                        np.diff(offsets), np.diff(words.first), per_document(n, words.first))]],
                    ["doc_id", "n_bytes", "n_words", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_words long, n_tokens long")
