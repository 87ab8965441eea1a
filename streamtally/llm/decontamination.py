"""Benchmark items that leaked into training texts.

The items are indexed by their words, and every passage of every training text is
a query against them.  An item counts as leaked if a stretch of twice its length holds
nearly all five-word shingles of both its question and its answer.  So few words may be missing
then that the passage's BM25 score can't fall below a share of what the item scores
against itself; scores are given as multiples of that share.  Block-max WAND
retrieves all items with a score of 1 or more and skips those that can't reach it,
and the shingles of what it retrieves are compared.

Items with no more words than a shingle must occur whole and in order instead.  In
scripts without spaces between words, each character counts as a word.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamtally.llm.text_batches import text_blocks, texts_of

SHINGLE_WORDS = 5
MIN_OVERLAP = 0.8
K1, B = 1.2, 0.75
BLOCK = 32
#: Part of the threshold that the words which are not looked for first may reach.
COMMON_WORDS = 0.75
_LEAST = 1 - 1e-9
#: Text of items that one index holds; more items make more indexes, one after the other.
INDEX_BYTES = 16 << 20

_MARKS = string.punctuation + "«»“”„‘’…–—¿¡·。、，．：；？！・「」『』（）《》〈〉【】～｡､｢｣･"
#: Thai, Lao, Burmese, Khmer, Japanese kana and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")


def words_of(text: str) -> list[str]:
    """Words in lower case, without the punctuation around them; single characters of unspaced scripts."""
    if not text.isascii():
        text = _UNSPACED.sub(r" \g<0> ", text)
    return [word for part in text.lower().split() if (word := part.strip(_MARKS))]


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words of an item's question and of its answer, which is the last sentence.

    An item of one sentence counts its last quarter as the answer.
    """
    sentences = [words for words in map(words_of, re.split(r"[.?!]+\s|[。？！｡]+|\n", text)) if words]
    if len(sentences) > 1:
        return sum(sentences[:-1], []), sentences[-1]
    words = sum(sentences, [])
    cut = len(words) - len(words) // 4
    return words[:cut], words[cut:]


def shingles(words: list[str], size: int) -> set[tuple[str, ...]]:
    """All runs of ``size`` words; the whole sequence if it is shorter."""
    return set(zip(*(words[i:] for i in range(size)))) or ({tuple(words)} if words else set())


def best_overlaps(words: list[str], parts: list[list[str]]) -> tuple[float, ...]:
    """Share of each part's shingles in the stretch that holds most, twice as long as the parts together."""
    length = 2 * sum(map(len, parts))
    sizes = [min(SHINGLE_WORDS, len(part)) for part in parts]
    wanted = [shingles(part, size) for part, size in zip(parts, sizes)]
    held: list[Counter] = [Counter() for _ in parts]
    best = (0.0,) * len(parts)
    for end in range(1, len(words) + 1):
        left = end - length - 1
        for size, own, counts in zip(sizes, wanted, held):
            if end >= size and (run := tuple(words[end - size : end])) in own:
                counts[run] += 1
            if left >= 0 and (run := tuple(words[left : left + size])) in own:
                counts[run] -= 1
                if not counts[run]:
                    del counts[run]
        shares = tuple(len(counts) / len(own) for own, counts in zip(wanted, held))
        best = max(best, shares, key=lambda s: (min(s), s))
    return best


def may_be_missing(part: list[str]) -> int:
    """How many words of a part a passage can lack and still hold enough of its shingles."""
    # Each missing word takes at least one shingle with it.
    return int((1 - MIN_OVERLAP) * len(shingles(part, min(SHINGLE_WORDS, len(part)))) + 1e-9)


class _Postings:
    """Items that hold a word, in order, with the word's part of each item's score."""

    def __init__(self, items: list[int], parts: list[float]):
        self.items, self.parts = items, parts
        self.most = max(parts)
        self.block_most = [max(parts[i : i + BLOCK]) for i in range(0, len(parts), BLOCK)]


class ItemIndex:
    """Inverted index of benchmark items; those of up to ``SHINGLE_WORDS`` words are kept whole."""

    def __init__(self, items: list[tuple[int, str]]):
        split = [(item_id, *question_and_answer(text)) for item_id, text in items]
        self.items = [(item_id, q, a) for item_id, q, a in split if len(q) + len(a) > SHINGLE_WORDS]
        self.short: dict[tuple[str, ...], list[int]] = defaultdict(list)
        #: Lengths of the short items that start with a word.
        self.short_from: dict[str, set[int]] = defaultdict(set)
        for item_id, q, a in split:
            if 0 < len(q) + len(a) <= SHINGLE_WORDS:
                self.short[(*q, *a)].append(item_id)
                self.short_from[(q + a)[0]].add(len(q) + len(a))
        counts = [Counter(q + a) for _, q, a in self.items]
        self.longest = max((c.total() for c in counts), default=1)
        average = sum(c.total() for c in counts) / max(len(counts), 1)
        holding = Counter(word for c in counts for word in c)
        postings: dict[str, tuple[list[int], list[float]]] = defaultdict(lambda: ([], []))
        for number, c in enumerate(counts):
            length = K1 * (1 - B + B * c.total() / average)
            parts = {w: log(1 + (len(counts) - holding[w] + 0.5) / (holding[w] + 0.5)) * n * (K1 + 1) / (n + length) for w, n in c.items()}
            missing = sum(map(may_be_missing, self.items[number][1:]))
            needed = sum(sorted(parts.values())[: max(len(parts) - missing, 1)])
            for word, part in parts.items():
                postings[word][0].append(number)
                postings[word][1].append(part / needed)
        self.postings = {word: _Postings(*lists) for word, lists in postings.items()}
        self.look_for_rare(holding)

    def look_for_rare(self, frequency: Counter) -> None:
        """Choose the words to look for first, with the most that each can add to a score.

        The most frequent words are left out for as long as they alone bring no item
        beyond ``COMMON_WORDS``, so the others must make up the rest.  The choice
        only affects speed, never what is found.
        """
        left_out = np.zeros(len(self.items))
        self.telling = {}
        for word in sorted(self.postings, key=lambda w: (-frequency[w], len(w), w)):
            p = self.postings[word]
            if (left_out[p.items] + p.parts < COMMON_WORDS).all():
                left_out[p.items] += p.parts
            else:
                self.telling[word] = p.most

    def may_reach(self, rare: set[str]) -> bool:
        """Whether some item gets from these telling words what the others leave open."""
        if sum(map(self.telling.__getitem__, rare)) < _LEAST - COMMON_WORDS:
            return False
        scores = np.zeros(len(self.items))
        for word in rare:
            scores[self.postings[word].items] += self.postings[word].parts
        return scores.max() >= _LEAST - COMMON_WORDS

    def above(self, words: set[str]) -> Iterator[tuple[int, float]]:
        """All items whose score for these words reaches the threshold, by block-max WAND."""
        # A cursor is [item it points at, position in its postings, postings].
        cursors = [[p.items[0], 0, p] for word in words if (p := self.postings.get(word))]

        def move(cursor: list, item: int) -> None:
            at = bisect_left(cursor[2].items, item, cursor[1])
            cursor[0], cursor[1] = (cursor[2].items[at] if at < len(cursor[2].items) else len(self.items)), at

        while True:
            cursors = sorted((c for c in cursors if c[0] < len(self.items)), key=lambda c: c[0])
            bound, pivot = 0.0, None
            for cursor in cursors:
                bound += cursor[2].most
                if bound >= _LEAST:
                    pivot = cursor[0]
                    break
            if pivot is None:
                return
            ahead = [c for c in cursors if c[0] <= pivot]
            for cursor in ahead:
                move(cursor, pivot)
            blocks = [(c, c[1] // BLOCK) for c in ahead if c[0] < len(self.items)]
            if sum(c[2].block_most[b] for c, b in blocks) < _LEAST:
                # No item can reach the threshold before one of these blocks ends or another word joins.
                ends = [c[2].items[min((b + 1) * BLOCK, len(c[2].items)) - 1] + 1 for c, b in blocks]
                after = min([*ends, *(c[0] for c in cursors if c[0] > pivot and c not in ahead)])
                for cursor in ahead:
                    move(cursor, max(after, pivot + 1))
                continue
            on = [c for c in ahead if c[0] == pivot]
            score = sum(c[2].parts[c[1]] for c in on)
            if score >= _LEAST:
                yield pivot, score
            for cursor in on:
                move(cursor, pivot + 1)

    def short_items(self, words: list[str]) -> set[int]:
        """Short items that occur whole and in order."""
        starts = [i for i, word in enumerate(words) if word in self.short_from] if self.short else []
        runs = {tuple(words[i : i + size]) for i in starts for size in self.short_from[words[i]]}
        return {item_id for run in runs & self.short.keys() for item_id in self.short[run]}

    def leaks(self, text: str) -> dict[int, tuple[float, float, float]]:
        """Score and overlap of question and answer for each item that the text holds.

        Passages are four times as long as the longest item and overlap by half, so
        that the stretch which is compared with an item lies whole within one.
        """
        words = words_of(text)
        step, telling = 2 * self.longest, self.telling
        seen: dict[int, set[str]] = defaultdict(set)
        for i in [i for i, word in enumerate(words) if word in telling]:
            for place in {i // step, max(0, i // step - 1)}:
                seen[place].add(words[i])
        found = dict.fromkeys(self.short_items(words), (1.0, 1.0, 1.0))
        for place, rare in seen.items():
            if not self.may_reach(rare):
                continue
            passage = words[place * step : (place + 2) * step]
            held: dict[int, set] = {}
            for number, score in self.above(set(passage)):
                item_id, *parts = self.items[number]
                overlaps = []
                for part in parts:
                    size = min(SHINGLE_WORDS, len(part))
                    if size not in held:
                        held[size] = shingles(passage, size)
                    wanted = shingles(part, size)
                    overlaps.append(len(wanted & held[size]) / len(wanted) if wanted else 1.0)
                if min(overlaps) >= MIN_OVERLAP and min(overlaps := best_overlaps(passage, parts)) >= MIN_OVERLAP:
                    found[item_id] = max(found.get(item_id, (0.0, 0.0, 0.0)), (score, *overlaps))
        return found


def find_leaks(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item (item_id, text) that it holds.

    Returns doc_id, item_id, ``score`` and the overlaps.  Every whole text is searched;
    null texts hold nothing.  An item of a few common words is found wherever they
    stand together.  A repeated document is reported each time, a repeated item once.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = size // INDEX_BYTES + 1
    source = documents.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))

    def searched(number: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(slices)) == number)
        index = ItemIndex([(r.item_id, r.text) for r in own.orderBy("item_id", "text").collect()])

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for number, block in enumerate(text_blocks(batches, "text")):
                if number == 0:
                    index.look_for_rare(Counter(words_of(" ".join(texts_of(block, "text")))))
                ids = block.column("doc_id").to_pylist()
                rows = [(i, item, *leak) for i, t in zip(ids, texts_of(block, "text")) for item, leak in index.leaks(t).items()]
                columns = list(zip(*rows)) or [()] * 5
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        return source.mapInArrow(search, "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double")

    return reduce(DataFrame.unionByName, map(searched, range(slices)))
