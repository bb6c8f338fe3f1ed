"""Removes passages that occur more than once in a corpus, within a document or
across documents.

Every window of ``window`` words is represented by an anchor, a symbol that
recompression makes of words inside it (see ``recompression``). Windows are equal
only if their anchors are, so anchors that occur once are done with. Neighbouring
windows with the same anchor form a stretch; a stretch that occurs twice as a whole
is repeated in all its windows. Only where stretches of one anchor differ, at the
ends of repeated passages, are windows compared one by one."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fixturehouse.llm.batches import map_texts, slices, stored
from fixturehouse.llm.recompression import Spans, anchors
from fixturehouse.llm.word_hashes import mix, word_hashes

#: Span lists of up to this many texts are broadcast, if they hold at most four
#: times as many spans (8 bytes each); more are shuffled.
BROADCAST_ROWS = 500_000


def once_each(numbers: np.ndarray, key: np.ndarray, span: np.ndarray) -> tuple[np.ndarray, ...]:
    """(number, row of its key, span, known): every number once, and besides, under
    a number of their own, the spans of all that occur several times here. Those are
    known to be repeated, so a hot passage leaves a task as one row."""
    _, first, inverse, count = np.unique(numbers, return_index=True, return_inverse=True, return_counts=True)
    again = np.flatnonzero(count[inverse] > 1)
    begin, end = span[again] >> 32, span[again] & 0xFFFFFFFF
    new = np.ones(len(again), bool)  # spans that follow one another become one
    new[1:] = (key[again[1:]] != key[again[:-1]]) | (begin[1:] != end[:-1] + 1)
    at = np.flatnonzero(new)
    joined = begin[at] << 32 | end[np.append(at[1:], len(again))[:len(at)] - 1]
    own = mix((key[again[at]].astype(np.uint64) << np.uint64(32)) + joined.astype(np.uint64) + numbers[again[at]])
    return (np.concatenate([first, again[at]]), np.concatenate([numbers[first], own]), np.concatenate([span[first], joined]),
            np.arange(len(first) + len(at)) >= len(first))


def stretches(keys, texts: list[str | None], window: int):
    """(name, whole, key, span, known) of each stretch: the anchor, a number for all
    words of the stretch, the first and last window as one number, and whether it is
    known to be repeated."""
    words, sizes = word_hashes([(t or "").encode() for t in texts])
    text = np.repeat(np.arange(len(sizes)), sizes)
    spans = Spans(words)
    start, name, place = anchors(words, text, window, spans)
    new = np.ones(len(start), bool)
    new[1:] = (place[1:] != place[:-1]) | (name[1:] != name[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[:len(first)] - 1
    begin, end = start[first], start[last]
    owner = text[begin]
    before = (np.cumsum(sizes) - sizes)[owner]
    row, whole, span, known = once_each(spans(begin, end + window), owner, (begin - before) << 32 | (end - before))
    name = np.where(known, whole, name[first][row])
    return [name.view(np.int64), whole.view(np.int64), keys.take(pa.array(owner[row])), span, known]


def compared_windows(texts: DataFrame, window: int) -> DataFrame:
    """(hash, key, span, known) of every single window in the ``spans`` of the texts.
    Copies of a text that one task meets count once."""
    def run(batches):
        seen = set()
        for part in slices(batches):
            fresh = [i for i, k in enumerate(part.column(0).to_pylist()) if not (k in seen or seen.add(k))]
            part = part.take(pa.array(fresh, pa.int64()))
            words, sizes = word_hashes([t.encode() for t in part.column(1).to_pylist()])
            lists = part.column(2)
            packed = lists.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(sizes)), lists.value_lengths().to_numpy(zero_copy_only=False))
            first, count = packed >> 32, (packed & 0xFFFFFFFF) - (packed >> 32) + 1
            owner, nth = np.repeat(owner, count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            start = np.repeat(first, count) + nth
            at = start + (np.cumsum(sizes) - sizes)[owner]
            row, number, span, known = once_each(Spans(words)(at, at + window), owner, start << 32 | start)
            yield pa.RecordBatch.from_arrays(
                [pa.array(number.view(np.int64)), part.column(0).take(pa.array(owner[row])), pa.array(span), pa.array(known)],
                names=["hash", "key", "span", "known"])

    return texts.select("key", "text", "spans").mapInArrow(run, "hash long, key long, span long, known boolean")


def merged(spans: np.ndarray, window: int) -> np.ndarray:
    """The words that spans of windows cover, as few spans of words."""
    spans = np.sort(spans)
    first, end = spans >> 32, np.maximum.accumulate((spans & 0xFFFFFFFF) + window)
    new = np.append(True, first[1:] > end[:-1])
    return first[new] << 32 | end[np.append(np.flatnonzero(new)[1:], len(end)) - 1]


def covered_words(repeated: DataFrame, window: int) -> DataFrame:
    """(key, spans): for each text, the words in repeated windows."""
    def run(batches):
        for batch in batches:
            lists = [merged(x.values.to_numpy(), window) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(pa.int64()))], names=["key", "spans"])

    return stored(repeated.groupBy("key").agg(F.collect_set("span").alias("spans")).mapInArrow(run, "key long, spans array<long>"))


def _with_spans(docs: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    rows, total = spans.agg(F.count("*"), F.sum(F.size("spans"))).first()
    small = rows <= BROADCAST_ROWS and (total or 0) <= 4 * BROADCAST_ROWS
    return docs.join(F.broadcast(spans) if small else spans, "key", how)


def without_repeats(docs: DataFrame, window: int = 35, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, ``n_words``, ``n_removed`` and ``text``, the
    words that stay joined by one space.

    A word goes if it lies in a window of ``window`` words that also starts anywhere
    else, in the same text or another; all occurrences go. Words are runs of
    anything but ASCII white space, taken as they are. Texts shorter than a window
    stay whole; a null text has no words. Repeated rows repeat each other's text."""
    docs = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text")).withColumn("key", F.xxhash64("text"))
    anchor, by_words = Window.partitionBy("name"), Window.partitionBy("name").orderBy("whole")
    rows = (map_texts(docs, ["key", "text"], lambda k, t: stretches(k, t, window), "name long, whole long, key long, span long, known boolean")
            .withColumn("again", F.lag("whole").over(by_words) == F.col("whole"))
            .withColumn("follows", F.lead("whole").over(by_words) == F.col("whole"))
            .withColumn("differ", F.min("whole").over(anchor) < F.max("whole").over(anchor)))
    again, follows = F.coalesce("again", F.lit(False)), F.coalesce("follows", F.lit(False))
    # of equal stretches, one stands for all when single windows are compared
    marks = stored(rows.select("key", "span", (F.col("known") | again | follows).alias("repeated"), (F.col("differ") & ~again).alias("compare"))
                   .filter("repeated OR compare"))
    open_ = stored(marks.filter("compare").groupBy("key").agg(F.collect_set("span").alias("spans")))
    same = Window.partitionBy("hash")
    windows = (compared_windows(_with_spans(docs, open_, "inner"), window)
               .withColumn("n", F.count("*").over(same)).filter("known OR n > 1").select("key", "span"))
    covered = covered_words(marks.filter("repeated").select("key", "span").union(windows), window)

    def remove(batches):
        for part in slices(batches):
            total, gone, kept = [], [], []
            for raw, spans in zip(part.column(1).to_pylist(), part.column(2)):
                words = (raw or "").encode().split()
                total.append(len(words))
                for span in reversed(spans.as_py() or []):
                    del words[span >> 32:span & 0xFFFFFFFF]
                gone.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(total), pa.array(gone), pa.array(kept)], names=[key, "n_words", "n_removed", "text"])

    kind = docs.schema["id"].dataType.simpleString()
    return _with_spans(docs, covered, "left").select("id", "text", "spans").mapInArrow(remove, f"`{key}` {kind}, n_words long, n_removed long, text string")
