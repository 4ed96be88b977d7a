"""Token counts of texts of any length.

A tokenizer needs many times a text's size in memory, so a huge text is encoded in
overlapping chunks. Two neighbouring chunks are spliced where both begin a word of the
tokenizer at the same character. Tokenizers cut a text into words from left to right
and never merge tokens of two words, so from a common word start on, both chunks give
the tokens of the whole text. If an overlap holds no common start, it is widened.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9
CHUNKS_AT_ONCE = 8
#: Words whose token counts a task remembers.
MOST_WORDS = 600_000


class Encoded:
    """The tokens of ``text[start:end]``: where each one begins, and where words begin."""

    def __init__(self, encoding, text: str, start: int, end: int):
        self.start, self.end = start, end
        tokens = np.array(encoding.offsets, np.int64).reshape(-1, 2)[:, 0] + start
        words = np.array([-1 if w is None else w for w in encoding.word_ids], np.int64)
        self.tokens = np.maximum.accumulate(tokens) if len(tokens) else tokens
        self.words = [p for p in np.unique(self.tokens[np.flatnonzero(np.diff(words, prepend=-1))]).tolist() if _apart(text, p)]

    def count(self, low: int, high: int) -> int:
        """Tokens that begin from ``low`` to before ``high``."""
        return int(np.searchsorted(self.tokens, high) - np.searchsorted(self.tokens, low))


def _apart(text: str, at: int) -> bool:
    """Whether the character at ``at`` can't be composed with the one before it."""
    return at == 0 or text[at - 1].isspace() or text[at].isascii()


def common_start(left: Encoded, right: Encoded, margin: int) -> int | None:
    """A place where both chunks begin a word that the cut ends of the chunks can't have moved."""
    starts = set(right.words)
    for p in left.words[bisect_left(left.words, right.start + 1) :]:
        if p > left.end - margin:
            return None
        if p in starts:
            return p
    return None


def count_in_chunks(tokenizer, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
    """The number of tokens of ``text``, as if encoded whole."""
    longest_special = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)
    margin = longest_special + 16
    overlap = min(max(overlap, 2 * margin), chunk // 2)
    starts = range(0, max(1, len(text) - overlap), chunk - overlap)

    def encode(spans):
        parts = tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
        return [Encoded(e, text, a, b) for e, (a, b) in zip(parts, spans, strict=True)]

    def chunks():
        for at in range(0, len(starts), CHUNKS_AT_ONCE):
            yield from encode([(a, min(len(text), a + chunk)) for a in starts[at : at + CHUNKS_AT_ONCE]])

    rest = chunks()
    left, total, cut = next(rest), 0, 0
    for right in rest:
        wider = overlap
        while (place := common_start(left, right, margin)) is None and left.end < right.end:
            wider *= 2
            left = encode([(cut, min(len(text), right.start + wider))])[0]
        if place is not None:
            total += left.count(cut, place)
            left, cut = right, place
    return total + left.count(cut, len(text) + 1)


class Counter:
    """Counts tokens of texts, remembering those of frequent words.

    A tokenizer that gives no token for white space reads the words between it one by
    one, so each word needs to be encoded only once. Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        specials = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
        self.by_word = not self._encode([" \t\n\x0b\x0c\r "])[0] and not any(c.isspace() for c in "".join(specials))
        self.known: dict[bytes, int] = {}

    def _encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, text: str) -> int:
        if len(text) > CHUNK_CHARS:
            return count_in_chunks(self.tokenizer, text)
        if not self.by_word:
            return self._encode([text])[0]
        words = text.encode().split()
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        new = list(set(words).difference(self.known))
        if new:
            self.known.update(zip(new, self._encode([w.decode() for w in new]), strict=True))
        return sum(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _counter(tokenizer: str) -> Counter:
    """The counter of a tokenizer in JSON, kept for the next tasks of a Python worker."""
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Counter(Tokenizer.from_str(tokenizer))


def token_count(docs: DataFrame, tokenizer_path: str, text_col: str = "text") -> Column:
    """The number of tokens (long) of each text of ``docs``, without begin, end or other added tokens.

    ``tokenizer_path`` names a tokenizer stored as JSON, which the driver reads. Null
    and empty texts have no tokens. Special strings inside a text count as the
    tokenizer treats them by default. Texts above ``CHUNK_CHARS`` characters are
    encoded in overlapping chunks; a tokenizer without word borders encodes them whole.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(shared.value)
        return pa.array([counter.count(text.as_py() or "") for text in texts], pa.int64())

    return count(F.col(text_col))
