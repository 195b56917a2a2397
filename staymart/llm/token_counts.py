"""Greedy longest-match token counts in time linear in the text.

The vocabulary becomes one trie of bytes. Each node has a failure link, the
node where matching goes on when no child fits, and the number of pieces that
are complete once the link is taken. Counting a word therefore reads each of
its bytes once and builds no pieces.
"""

from __future__ import annotations

import base64
import re
from collections import deque
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from staymart.llm import batches

WORD = re.compile(r"\w+|[^\w\s]")
CACHED_WORDS = 500_000


class PieceCounter(dict):
    """Pieces per word, remembering words already counted.

    Words are matched with a leading space, as the vocabulary writes the start
    of a word. A word that the vocabulary cannot spell counts as one piece.
    """

    def __init__(self, vocabulary: Iterable[bytes]) -> None:
        super().__init__()
        self.child: dict[int, int] = {}
        token, parent, last = [False], [0], [0]
        for piece in vocabulary:
            node = 0
            for byte in piece:
                following = self.child.get(node << 8 | byte)
                if following is None:
                    following = self.child[node << 8 | byte] = len(token)
                    token.append(False)
                    parent.append(node)
                    last.append(byte)
                node = following
            token[node] = node > 0
        below: list[list[int]] = [[] for _ in token]
        for node in range(1, len(token)):
            below[parent[node]].append(node)
        self.link, self.done = [-1] * len(token), [0] * len(token)
        queue = deque(below[0])
        while queue:
            node = queue.popleft()
            queue.extend(below[node])
            if token[node]:
                self.link[node], self.done[node] = 0, 1
                continue
            back, done = self.link[parent[node]], self.done[parent[node]]
            while back >= 0 and (back << 8 | last[node]) not in self.child:
                done += self.done[back]
                back = self.link[back]
            if back >= 0:
                self.link[node], self.done[node] = self.child[back << 8 | last[node]], done

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = pieces = self.count(b" " + word.encode("utf-8", "surrogatepass"))
        return pieces

    def count(self, word: bytes) -> int:
        node = pieces = 0
        for byte in word:
            while (following := self.child.get(node << 8 | byte)) is None:
                pieces += self.done[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = following
        while node > 0:
            pieces += self.done[node]
            node = self.link[node]
        return pieces if node == 0 else 1


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def count_tokens(docs: DataFrame, vocabulary: Iterable[bytes], keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with n_words and n_tokens of each row's whole text.

    A word is a run of letters, digits and underscores, or one other visible
    character. Null and empty texts have none. Only the vocabulary's trie is
    broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))

    def work(texts: list[str]) -> list:
        pieces = shared.value.__getitem__
        words = [WORD.findall(t) for t in texts]
        return [np.array([len(w) for w in words], np.int64), np.array([sum(map(pieces, w)) for w in words], np.int64)]

    fields = [StructField("n_words", LongType()), StructField("n_tokens", LongType())]
    return batches.map_texts(docs, keep, text, fields, work)
