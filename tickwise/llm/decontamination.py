"""Finds benchmark phrases in training documents with a positional index.

The index is partitioned by document, like the shards of a search engine: each
block of documents gets its own postings (term, position). A benchmark phrase
starts from the postings of its rarest term in that block, shifts them by the
term's place in the phrase, and intersects them with the shifted postings of
the next rarest terms. Nothing is shuffled. Benchmark items reach the tasks in
blocks of bounded size, one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.blocks import WORD, block_bounds, hashed_words

WINDOW = 10
SLOP = 1  # places that a word of a near match may be off, as beside an inserted word
ITEM_BLOCK_BYTES = 4 << 20
_CANDIDATES = 1 << 21  # phrase starts that are held at a time
_SPAN = pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("length", pa.int32()), ("exact", pa.bool_())]))
_SPAN_SQL = "array<struct<item_id:string, start:int, length:int, exact:boolean>>"


class PhraseMatcher:
    """The windows of some benchmark items, ready to be looked up in documents."""

    def __init__(self, item_ids: list[str], texts: list[bytes | None], window: int, slop: int):
        words, begins = hashed_words(texts, WORD)
        self.item_ids, self.window, self.slop = item_ids, window, slop
        self.vocabulary, self.words = np.unique(words, return_inverse=True)
        sizes = np.diff(begins)
        self.groups = []  # (phrase length, first word and item of each phrase)
        for length in range(1, window + 1):
            items = np.flatnonzero(sizes >= window if length == window else sizes == length)
            if len(items):
                starts = [np.arange(begins[i], begins[i] + max(1, sizes[i] - window + 1)) for i in items]
                self.groups.append((length, np.concatenate(starts), np.repeat(items, [len(s) for s in starts])))

    def matches(self, texts: list[bytes | None]) -> tuple[np.ndarray, list[tuple[int, str, int, int, bool]]]:
        """Word counts of ``texts``, and (text, item_id, start, length, exact) of what was found.

        Overlapping and adjoining windows of one item form one match. A match
        that is not exact has each word within ``slop`` places of its own.
        """
        words, begins = hashed_words(texts, WORD)
        counts, found = np.diff(begins), []
        if not len(self.vocabulary) or not len(words):
            return counts, found
        gap = self.window + 2 * self.slop + 1
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == words)
        places = np.arange(len(words)) + gap * (1 + np.repeat(np.arange(len(texts)), counts))
        reach = len(words) + gap * (len(texts) + 2)
        postings = np.append(np.sort(at[known] * reach + places[known]), np.iinfo(np.int64).max)
        terms = np.bincount(at[known], minlength=len(self.vocabulary))
        first = np.concatenate([[0], np.cumsum(terms)])
        text_begins = begins[:-1] + gap * (1 + np.arange(len(texts)))
        for length, starts, items in self.groups:
            phrases = self.words[starts[:, None] + np.arange(length)]
            there = np.flatnonzero((terms[phrases] > 0).all(axis=1))
            phrases, owners = phrases[there], items[there]
            order = np.argsort(terms[phrases], axis=1, kind="stable")
            rarest = phrases[np.arange(len(phrases)), order[:, 0]]
            for a, b in _chunks(terms[rarest]):
                size = terms[rarest[a:b]]
                phrase = np.repeat(np.arange(a, b), size)
                posting = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first[rarest[a:b]], size)
                start = postings[posting] - rarest[phrase] * reach - order[phrase, 0]
                exact = np.ones(len(start), bool)
                for k in range(1, length):
                    place = order[phrase, k]
                    wanted = phrases[phrase, place] * reach + start + place
                    exact &= postings[np.searchsorted(postings, wanted)] == wanted
                    near = exact if not self.slop else exact | (
                        postings[np.searchsorted(postings, wanted - self.slop)] <= wanted + self.slop)
                    phrase, start, exact = phrase[near], start[near], exact[near]
                found += self._merged(start, owners[phrase], exact, length, text_begins, counts)
        return counts, found

    def _merged(self, start, item, exact, length, text_begins, counts) -> Iterator[tuple[int, str, int, int, bool]]:
        order = np.lexsort((start, item, exact))
        start, item, exact = start[order], item[order], exact[order]
        new = np.ones(len(start), bool)
        new[1:] = (np.diff(start) > length) | (np.diff(item) != 0) | (exact[1:] != exact[:-1])
        heads = np.flatnonzero(new)
        ends = start[np.append(heads[1:], len(start))[: len(heads)] - 1] + length
        text = np.searchsorted(text_begins, start[heads] + self.slop, side="right") - 1
        # With slop, a match can seem to reach beyond its text.
        first, ends = np.maximum(start[heads] - text_begins[text], 0), np.minimum(ends - text_begins[text], counts[text])
        for i, head in enumerate(heads):
            yield int(text[i]), self.item_ids[item[head]], int(first[i]), int(ends[i] - first[i]), bool(exact[head])


def _chunks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of phrases with a bounded number of candidates, one phrase at least."""
    total, start = np.cumsum(sizes), 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + _CANDIDATES)))
        yield start, end
        start = end


def phrase_matchers(items: DataFrame, window: int = WINDOW, slop: int = 0, block_bytes: int = ITEM_BLOCK_BYTES) -> Iterator[PhraseMatcher]:
    """Matchers for all ``items`` (item_id, text), each for about ``block_bytes`` of text."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    named = items.where(F.col("text").isNotNull()).select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    for k in range(blocks):
        rows = named.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        yield PhraseMatcher([r.item_id for r in rows], [r.text.encode() for r in rows], window, slop)


def benchmark_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0, block_bytes: int = ITEM_BLOCK_BYTES) -> DataFrame:
    """Where benchmark items occur in documents: doc_id, n_words and matches.

    Words are runs of lower-cased letters, digits and non-ASCII characters. A
    phrase is any ``window`` consecutive words of an item, or a shorter item as
    a whole. ``matches`` lists item_id (as text), first word, number of words
    and whether the match is exact; with ``slop`` above 0 it also lists places
    where every word lies at most ``slop`` words off. Null and empty texts have
    no words. Items with a null item_id are listed under an empty one. Repeated
    rows are searched one by one.
    """
    found = docs.select("doc_id", "text", F.lit(0).alias("n_words"), F.array().cast(_SPAN_SQL).alias("matches"))
    # One at a time, so that the benchmark is never held as a whole. Without items, words are still counted.
    matchers = phrase_matchers(items, window, slop, block_bytes)
    for matcher in chain([next(matchers, None) or PhraseMatcher([], [], window, slop)], matchers):
        found = found.mapInArrow(_searcher(matcher), found.schema)
    return found.select("doc_id", "n_words", "matches")


def _searcher(matcher: PhraseMatcher):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column(1).cast(pa.binary()).to_pylist(), batch.column(3).to_pylist()
            counts = []
            for a, b in block_bounds(texts):
                n, found = matcher.matches(texts[a:b])
                counts.append(n)
                for text, item, start, length, exact in found:
                    lists[a + text].append({"item_id": item, "start": start, "length": length, "exact": exact})
            words = pa.array(np.concatenate(counts) if counts else [], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), words, pa.array(lists, _SPAN)], batch.schema.names)

    return search


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Per document, how many of its words lie in benchmark phrases, and of which items.

    items_sha256 is the digest of the item_ids, sorted as text and joined by commas.
    Only exact phrases count. near lists the places (item_id, start, length) where
    all words of a phrase occur, but some lie up to ``slop`` places off.
    """
    found = benchmark_matches(docs, items, window, slop).select(
        "doc_id", "n_words", F.filter("matches", lambda m: m["exact"]).alias("matches"),
        F.transform(F.filter("matches", lambda m: ~m["exact"]), lambda m: m.dropFields("exact")).alias("near"),
    ).select(
        "doc_id", "near", F.col("n_words").cast("long").alias("n_words"),
        F.size(F.array_distinct(F.flatten(F.transform(
            "matches", lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"]))).alias("items"),
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "near")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, with all their columns, in which no benchmark phrase occurs."""
    at = docs.columns.index("text")

    def cleaner(matcher: PhraseMatcher):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, keep = batch.column(at).cast(pa.binary()).to_pylist(), np.ones(batch.num_rows, bool)
                for a, b in block_bounds(texts):
                    keep[[a + m[0] for m in matcher.matches(texts[a:b])[1]]] = False
                yield batch.filter(pa.array(keep))

        return clean

    for matcher in phrase_matchers(items, window):
        docs = docs.mapInArrow(cleaner(matcher), docs.schema)
    return docs
