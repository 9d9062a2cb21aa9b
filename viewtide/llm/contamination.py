"""Finding benchmark passages in training text by winnowing.

Each window of consecutive words is represented by the smallest hash of the shorter word grams in
it (Schleimer et al., "Winnowing: local algorithms for document fingerprinting", 2003). Neighbouring
windows mostly choose the same gram, so few fingerprints are kept, yet a window that two texts share
always gives them a common one. Fingerprints of documents are joined with those of the benchmark.
Each hit is extended to the windows that chose it, which are compared word for word.

The corpus is read once and no document is shuffled. A bitmap of fixed size holds back nearly all
fingerprints that cannot match; a larger benchmark lets more through and changes no result.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
)

from viewtide.llm.batches import places_in, with_computed
from viewtide.llm.columns import text_digest, unused_name
from viewtide.llm.lookups import join_lookup
from viewtide.llm.words import Words, gram_hashes, scramble
from viewtide.sources.storage import broadcast_if_small, written

BITMAP_BITS = 2**27

_SLICING = {"keep_inputs": False, "slice_bytes": 512 * 1024}
_MARKS = "array<struct<fingerprint:bigint,start:bigint,length:int,passage:string>>"
_MARK = pa.struct(
    {
        "fingerprint": pa.int64(),
        "start": pa.int64(),
        "length": pa.int32(),
        "passage": pa.string(),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_words: int = 13,
    min_percent: float = 5,
) -> DataFrame:
    """Tell for each row of `docs` which words lie in a window of the `benchmark` (item_id, text).

    An item with fewer than `window_words` words, but not none, is one window. The result has the
    id, `n_words`, `n_hit`, the hit `spans` (word numbers from 0, without the end), the `item_ids`
    as sorted strings, and `contaminated`: some words are hit, and at least `min_percent` of all.

    Null and empty texts have no words. Each row is judged by its own text, whether its id is null
    or repeated. An item id is listed once; an item without one hits words but is not listed. With
    an empty benchmark nothing is hit. Other columns of both tables are ignored.
    """
    texts = docs.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    )
    report = _report(texts, benchmark, window_words, min_percent)
    return report.drop("digest").withColumnRenamed("id", id_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    window_words: int = 13,
    min_percent: float = 5,
) -> DataFrame:
    """Keep the rows that `find_contamination` does not call contaminated, with all columns."""
    text = col(text_col).cast("string")
    report = _report(
        docs.select(text.alias("text")), benchmark, window_words, min_percent
    )
    digest = unused_name(docs, "digest")
    unwanted = (
        report.where("contaminated").select(col("digest").alias(digest)).distinct()
    )
    return join_lookup(docs, text_digest(text), unwanted, "left_anti")


def winnow(
    hashes: np.ndarray, window_starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Choose the smallest gram of each window of `length` words, the leftmost on a tie.

    Returns each chosen gram's fingerprint, and the first and last window that chose it.
    """
    gram_words = length // 2 + 1
    choices = length - gram_words + 1
    place_bits = choices.bit_length()
    grams = gram_hashes(hashes, gram_words) << place_bits
    count = max(len(grams) - choices + 1, 0)
    smallest = grams[:count].copy()
    for place in range(1, choices):
        np.minimum(smallest, grams[place : place + count] + place, out=smallest)

    smallest = smallest[window_starts]
    chosen = window_starts + (smallest & (2**place_bits - 1)).view(np.int64)
    is_first = np.diff(chosen, prepend=-1) != 0
    is_last = np.diff(chosen, append=-1) != 0
    fingerprints = scramble((smallest[is_first] >> place_bits) + length).view(np.int64)
    return fingerprints, window_starts[is_first], window_starts[is_last]


def _report(
    texts: DataFrame, benchmark: DataFrame, window_words: int, min_percent: float
) -> DataFrame:
    item_marks = written(_item_marks(benchmark, window_words))
    scanned = written(
        _scan(texts.withColumn("digest", text_digest("text")), item_marks)
    )

    item_fingerprints = broadcast_if_small(item_marks.select("fingerprint").distinct())
    marks = scanned.select("digest", inline("marks")).distinct()
    hits = marks.join(item_fingerprints, "fingerprint")
    item_windows = _extend(item_marks).select("window", "item_id").distinct()
    shared = _extend(hits).join(broadcast_if_small(item_windows), "window")
    found = _spans_and_items(written(shared.drop("window"))).withColumnRenamed(
        "digest", "hit"
    )

    spans, item_ids = (coalesce(name, array()) for name in ("spans", "item_ids"))
    zero = lit(0).cast("bigint")
    n_hit = aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )
    counted = scanned.drop("marks")
    return join_lookup(counted, col("digest"), found).select(
        *counted.columns,
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        item_ids.alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def _item_marks(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return a row for each fingerprint of each item."""

    def mark(texts: pa.Array) -> list[pa.Array]:
        words = Words.of(texts)
        lengths = np.minimum(words.counts, window_words)
        wanted = ((length, lengths == length) for length in set(lengths.tolist()) - {0})
        return [_marks(words, wanted)]

    items = benchmark.select(col("item_id").cast("string"), "text")
    marked = with_computed(items, ["text"], {"marks": _MARKS}, mark, **_SLICING)
    return marked.select("item_id", inline("marks"))


def _scan(texts: DataFrame, item_marks: DataFrame) -> DataFrame:
    """Replace each text by `n_words` and the `marks` that may match, for every window length."""
    lengths = [row.length for row in item_marks.select("length").distinct().collect()]
    bitmap = texts.sparkSession.sparkContext.broadcast(_bitmap(item_marks))

    def scan(slice_texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        words = Words.of(slice_texts)
        wanted = ((length, words.counts >= length) for length in lengths)
        return words.counts, _marks(words, wanted, bitmap.value)

    return with_computed(
        texts, ["text"], {"n_words": "bigint", "marks": _MARKS}, scan, **_SLICING
    )


def _bitmap(marks: DataFrame) -> np.ndarray:
    """Set one of `BITMAP_BITS` bits for each fingerprint."""
    cell = shiftright(pmod("fingerprint", lit(BITMAP_BITS)), 6)
    bit = expr("shiftleft(1L, int(fingerprint & 63))")
    cells = marks.groupBy(cell.alias("cell")).agg(bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap


def _marks(
    words: Words,
    wanted: Iterable[tuple[int, np.ndarray]],
    bitmap: np.ndarray | None = None,
) -> pa.Array:
    """List each text's fingerprints, with the passage that the windows which chose them cover.

    `wanted` pairs each window length with a mask of the texts to winnow at that length.
    """
    hashes = words.hashes()
    lists: list[list[tuple]] = [[] for _ in words.counts]
    for length, mask in wanted:
        for owner, fingerprint, first, last in _chosen(
            words, hashes, length, mask, bitmap
        ):
            start = first - words.bounds[owner]
            lists[owner].append(
                (fingerprint, start, length, words.passage(first, last + length))
            )
    return pa.array(lists, pa.list_(_MARK))


def _chosen(
    words: Words,
    hashes: np.ndarray,
    length: int,
    mask: np.ndarray,
    bitmap: np.ndarray | None,
) -> Iterator[list[int]]:
    window_counts = np.where(mask, words.counts - length + 1, 0)
    starts = np.repeat(words.bounds[:-1], window_counts) + places_in(window_counts)
    chosen = np.array(winnow(hashes, starts, length))
    if bitmap is not None:
        bits = chosen[0] & (BITMAP_BITS - 1)
        chosen = chosen[:, bitmap[bits >> 6] >> (bits & 63) & 1 == 1]
    owners = np.searchsorted(words.bounds, chosen[1], "right") - 1
    return iter(np.vstack([owners, chosen]).T.tolist())


def _extend(marks: DataFrame) -> DataFrame:
    """Turn each mark into the windows of its passage, with their `start` and `end`."""
    words = col("words")
    shift = col("shift")
    length = col("length")
    split = marks.withColumn("words", F.split("passage", " "))
    shifted = split.withColumn("shift", explode(sequence(lit(0), size(words) - length)))
    return shifted.select(
        *marks.drop(*_MARK.names).columns,
        array_join(F.slice(words, shift + 1, length), " ").alias("window"),
        (col("start") + shift).alias("start"),
        (col("start") + shift + length).alias("end"),
    )


def _spans_and_items(shared: DataFrame) -> DataFrame:
    """Merge each text's touching windows into `spans`, and list its `item_ids`."""
    in_order = Window.partitionBy("digest").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    windows = shared.select("digest", "start", "end").distinct()
    windows = windows.withColumn("follows_gap", col("start") > reached)
    numbered = windows.withColumn("number", count_if("follows_gap").over(in_order))
    span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    merged = numbered.groupBy("digest", "number").agg(span.alias("span"))
    spans = merged.groupBy("digest").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    items = shared.groupBy("digest").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return spans.join(items, "digest")
