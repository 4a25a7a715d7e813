"""Exact token counts of every prefix of a text, for byte-level BPE tokenizers.

Two dynamic programmes over prefixes do the work. A text is cut into units (a word with the space before
it, or white space) that the tokenizer treats apart, so the tokens up to a unit are those up to the unit
before it plus its own. Within a unit, each prefix ends with exactly one token that can follow the encoding
of the shorter prefix before it, so its count is one more than that prefix's. With the counts of all
prefixes known, truncation and budget questions need no second encoding.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from siteflow.llm.batches import sliced

#: Unicode white space, as the tokenizers' own split pattern has it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNITS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_BLANK = re.compile(f"[{_SPACE}]+")
_CONTRACTION = re.compile("'[a-z]+")
#: Units, prefixes and token pairs that a worker remembers before it starts afresh.
REMEMBERED = 700_000
#: Characters in the longest units and words that are remembered; longer ones are counted each time.
LONGEST = 64


class _Memory(dict):
    """Results of `work` by argument; it forgets all of them when it holds `REMEMBERED`."""

    def __init__(self, work):
        super().__init__()
        self.work = work

    def __missing__(self, key):
        if len(key) > LONGEST:
            return self.work(key)
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.work(key)
        return value


class PrefixCounter:
    """Token counts for the byte-level BPE tokenizer stored at `path` (a `tokenizers` JSON file).

    Counts are those of the library without added begin or end tokens; special strings inside a text
    count as their one token, as is its default.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._vocabulary = frozenset(self._tokenizer.get_vocab(with_added_tokens=False))
        self._endings = frozenset(token[at:] for token in self._vocabulary for at in range(len(token)))
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special)) if special else None
        self._model, self._split = self._tokenizer.model, self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._follows = _Memory(self._check_pair)
        self._stored = {"": (0, "")}
        self._units = _Memory(lambda unit: sum([self._count_word(word) for word, _ in self._split(unit)]))

    def _check_pair(self, pair: tuple[str, str]) -> bool:
        """Whether the encoding of the two tokens' joined text is just these tokens."""
        found = [t.value for t in self._model.tokenize(pair[0] + pair[1])]
        return found == [p for p in pair if p]

    def _count_word(self, word: str) -> int:
        """Tokens of `word`, a piece that no token crosses, spelt in the byte alphabet.

        Counts and last tokens of all its prefixes are stored, so words that start alike share them. That takes
        memory by the square of the length, so long words are counted on their own.
        """
        if len(word) > LONGEST:
            return self._prefixes(word)[-1]
        if len(self._stored) > REMEMBERED:
            self._stored = {"": (0, "")}
        stored, known = self._stored, len(word)
        while word[:known] not in stored:
            known -= 1
        for end in range(known + 1, len(word) + 1):
            for start in range(end - 1, -1, -1):
                token = word[start:end]
                if token in self._vocabulary:
                    count, last = stored[word[:start]]
                    if self._follows[last, token]:
                        stored[word[:end]] = count + 1, token
                        break
                elif token not in self._endings:
                    break
        return stored[word][0]

    def _prefixes(self, word: str) -> list[int]:
        """Tokens of each prefix of `word`."""
        counts, last = [0] * (len(word) + 1), [""] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(end - 1, -1, -1):
                token = word[start:end]
                if token in self._vocabulary:
                    if self._follows[last[start], token]:
                        counts[end], last[end] = counts[start] + 1, token
                        break
                elif token not in self._endings:
                    break
        return counts

    def _parts(self, text: str) -> list[str]:
        """`text` between its special strings."""
        return self._special.split(text) if self._special else [text]

    def count(self, text: str) -> int:
        """Number of tokens of `text`."""
        parts = self._parts(text)
        return len(parts) - 1 + sum(sum(map(self._units.__getitem__, _UNITS.findall(p))) for p in parts)

    def prefix_counts(self, text: str) -> list[int]:
        """Number of tokens of text[:n], for each n from 0 to its length."""
        if self._special and self._special.search(text):
            return [self.count(text[:n]) for n in range(len(text) + 1)]
        counts, before, last = [0], 0, ""
        for unit in _UNITS.findall(text):
            counts += [before + c for c in self._inside(unit)]
            if _BLANK.fullmatch(last + unit[0]) and last:  # at a text's end, white space is one unit
                counts[-len(unit)] = before - self._units[last] + self._units[last + unit[0]]
            before, last = before + self._units[unit], unit
        return counts

    def _inside(self, unit: str) -> list[int]:
        """Tokens of the prefixes of a unit, the empty one left out."""
        by_byte = [0]
        for word, _ in self._split(unit):
            if _CONTRACTION.fullmatch(word):  # one piece only when it is complete
                counts = [self._units[word[:n]] for n in range(len(word) + 1)]
            else:
                counts = self._prefixes(word)
            by_byte += [by_byte[-1] + c for c in counts[1:]]
        return [by_byte[n] for n in accumulate(len(c.encode()) for c in unit)]

    def fitting(self, text: str, budget: int) -> int:
        """Length in characters of the longest prefix of `text` with at most `budget` tokens."""
        passed = 0
        while special := self._special and self._special.search(text):
            before = self.count(text[: special.end()])
            if before > budget:
                text = text[: special.end() - 1]  # an incomplete special string is plain text
                break
            passed, text, budget = passed + special.end(), text[special.end() :], budget - before
        units = _UNITS.findall(text)
        ends = [0, *accumulate(map(self._units.__getitem__, units))]
        at = bisect_right(ends, budget) - 1  # units before this one fit
        at -= at > 0 and bool(_BLANK.fullmatch(units[at - 1]))  # how white space counts depends on what follows
        tail = self.prefix_counts("".join(units[at : at + 3]))
        return passed + sum(map(len, units[:at])) + max(n for n, c in enumerate(tail) if ends[at] + c <= budget)


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter for the tokenizer at `path`, one for each worker process."""
    return PrefixCounter(path)


def count_tokens(
    docs: DataFrame, tokenizer: str, budget: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """`doc_id`, `n_bytes` (UTF-8), `n_tokens` and `fitting_chars` for each row of `docs`.

    `fitting_chars` is the length of the longest prefix within `budget` tokens: where to cut the text. Null
    counts as empty. `tokenizer` is the path of a byte-level BPE file that every machine has. A document's
    whole text is read, however long; rows are independent of each other.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)
        for batch in sliced(batches, 1):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            n_tokens = [counter.count(t) for t in texts]
            fitting = [len(t) if n <= budget else counter.fitting(t, budget) for t, n in zip(texts, n_tokens)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(n_tokens, pa.int64()),
                    pa.array(fitting, pa.int64()),
                ],
                names=["doc_id", "n_bytes", "n_tokens", "fitting_chars"],
            )

    rows = docs.select(docs[doc_id].cast("bigint").alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(counted, "doc_id BIGINT, n_bytes BIGINT, n_tokens BIGINT, fitting_chars BIGINT")
