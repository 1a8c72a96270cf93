"""Token counts by longest match, in time linear in the text.

The automaton is a trie of the vocabulary. Where the next byte leaves the trie,
a failure link leads to the state that greedy longest matching would be in after
giving out its next pieces, and carries the number of those pieces. No piece is
built and no byte is read twice.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordsmith.llm.text import raw_texts

REMEMBERED_WORDS = 1 << 17


class Automaton(NamedTuple):
    """State 0 is the root; `step` maps 256 * state + byte to the next state."""

    step: dict[int, int]
    fail: list[int]  # -1 where no piece fits
    popped: list[int]  # pieces given out on the way along the failure link
    final: list[int]  # pieces still to give out where a word ends; -1 where none fit


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank per line."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def automaton(pieces: Iterable[bytes]) -> Automaton:
    """Build the trie, then its failure links from the root downwards."""
    step: dict[int, int] = {}
    whole, parent = [False], [(0, 0)]
    for piece in pieces:
        state = 0
        for byte in piece:
            key = 256 * state + byte
            if key not in step:
                step[key] = len(whole)
                whole.append(False)
                parent.append((state, byte))
            state = step[key]
        whole[state] = bool(piece)
    fail, popped, final = [-1] * len(whole), [0] * len(whole), [0] * len(whole)
    below: list[list[int]] = [[] for _ in whole]
    for state in range(1, len(whole)):
        below[parent[state][0]].append(state)
    queue = deque(below[0])
    while queue:
        state = queue.popleft()
        queue.extend(below[state])
        if whole[state]:
            fail[state], popped[state] = 0, 1
        else:
            above, byte = parent[state]
            at, count = fail[above], popped[above]
            while at >= 0 and 256 * at + byte not in step:
                at, count = fail[at], count + popped[at]
            if at >= 0:
                fail[state], popped[state] = step[256 * at + byte], count
        # A failure link leads to a shorter string, whose own count is known already.
        rest = final[fail[state]] if fail[state] >= 0 else -1
        final[state] = popped[state] + rest if rest >= 0 else -1
    return Automaton(step, fail, popped, final)


def piece_count(word: bytes, machine: Automaton) -> int:
    """Pieces that greedy longest matching divides a word into; 1, for an unknown word, where it finds none."""
    step, fail, popped, final = machine
    state = count = 0
    for byte in word:
        while (after := step.get(256 * state + byte)) is None:
            count += popped[state]
            state = fail[state]
            if state < 0:
                return 1
        state = after
    return count + final[state] if final[state] >= 0 else 1


def token_counts(text: Column, pieces: list[bytes], df: DataFrame) -> Column:
    """A struct (n_words, n_tokens) for each whole text of `df`; null and empty texts have none.

    Every word is matched with a space before it, as vocabularies of byte pairs
    write the beginning of a word.
    """
    shared = df.sparkSession.sparkContext.broadcast(automaton(pieces))

    @F.arrow_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = shared.value
        count = lru_cache(REMEMBERED_WORDS)(lambda word: piece_count(b" " + word, machine))
        for texts in batches:
            words, tokens = [], []
            for raw in raw_texts(texts):
                found = raw.split()
                words.append(len(found))
                tokens.append(sum(map(count, found)))
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             names=["n_words", "n_tokens"])
    return counted(text)
