"""Near-duplicate documents by MinHash and exact confirmation.

Two documents are linked when the sets of their five-word shingles have a
Jaccard similarity of at least 0.75.  One pass over each text gives a
one-permutation MinHash with optimal densification: the hash space is cut into
bins, each bin keeps its smallest hash, and an empty bin borrows from the first
filled one in an order of its own.  Groups of bins (bands) name buckets.  In a
bucket every text is compared with one hub only, the most central text, so a
bucket of n texts gives n - 1 candidate pairs.  Texts of a bucket that end up in
different groups are compared once more, where they share one of their rarest
shingles, as texts of that similarity must.  Every link is confirmed on full
shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cxlens.llm.words import shingles, word_blocks
from cxlens.operators.graph import component_stars
from cxlens.session import shared_dir

SHINGLE_WORDS = 5
PERCENT = 75
#: Texts at the threshold share no band with a chance of (1 - 0.75 ** ROWS) ** BANDS, about 5 in a million.
BANDS, ROWS = 45, 5
BINS = BANDS * ROWS
#: Counters for the rarity of shingles; shingles that share one only share their place in the order.
SLOTS = 1 << 18

_rng = np.random.default_rng(11)
_BORROW = _rng.permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
_MIXERS = _rng.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def min_hashes(distinct: np.ndarray) -> np.ndarray:
    """The densified one-permutation MinHash of a sorted, non-empty set of hashes."""
    bins = ((distinct >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    first = np.flatnonzero(np.diff(bins, prepend=np.uint64(BINS)))
    out, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    filled = bins[first].astype(np.intp)
    out[filled], full[filled] = distinct[first], True
    empty = np.flatnonzero(~full)
    if len(empty):
        order = _BORROW[empty]
        out[empty] = out[order[np.arange(len(empty)), full[order].argmax(axis=1)]]
    return out


def band_hashes(distinct: np.ndarray) -> np.ndarray:
    """One bucket name per band."""
    return (min_hashes(distinct).reshape(BANDS, ROWS) * _MIXERS).sum(axis=1, dtype=np.uint64).view(np.int64)


def _shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    for _, offsets, hashes in word_blocks(texts):
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield np.unique(shingles(hashes[a:b], SHINGLE_WORDS))


def _set_key(distinct: np.ndarray) -> bytes:
    return hashlib.blake2b(distinct.tobytes(), digest_size=16).digest()


SKETCH = "n_shingles long, set_key binary, bands array<long>"
SET = "set_key binary, shingles array<long>"


def sketch(texts: pd.Series) -> pd.DataFrame:
    """Size and digest of a text's shingle set, and its bucket names (none for a text without words)."""
    rows = [(len(s), _set_key(s), band_hashes(s) if len(s) else None) for s in _shingle_sets(texts.tolist())]
    return pd.DataFrame(rows, columns=["n_shingles", "set_key", "bands"])


def shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's shingle set and its digest, in small batches, as sets take more room than texts."""
    for texts in (b["text"].tolist() for b in batches):
        for k in range(0, len(texts), 256):
            yield pd.DataFrame([(_set_key(s), s.view(np.int64)) for s in _shingle_sets(texts[k:k + 256])],
                               columns=["set_key", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    left = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("_b"))
    right = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("_a"))
    both = F.size("_a") + F.size("_b")
    common = F.size(F.array_intersect("_a", "_b"))
    # 100 * common >= 75 * (both - common)
    return (pairs.join(left, "b").join(right, "a")
            .where(common * (100 + PERCENT) >= both * PERCENT).select("a", "b"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _hub_pairs(buckets: DataFrame) -> DataFrame:
    """(a, b): the most central text of a bucket with each other text in it."""
    hubs = buckets.groupBy("band").agg(F.min(F.struct(-F.col("central"), F.col("set_key").alias("a"))).alias("h"))
    return _ordered(buckets.join(hubs.select("band", "h.a"), "band").where("a != set_key")
                    .select("a", F.col("set_key").alias("b")))


def _rare_part(counts: np.ndarray):
    """The rarest shingles of a set, one of which every similar enough set shares."""
    def rare(sets: pd.Series) -> pd.Series:
        out = []
        for s in sets:
            least_common = -(-PERCENT * len(s) // 100)
            out.append(s[np.lexsort((s, counts[s & (SLOTS - 1)]))][:len(s) - least_common + 1])
        return pd.Series(out)
    rare.__annotations__ = {"sets": pd.Series, "return": pd.Series}
    return F.pandas_udf(rare, "array<long>")


def _rest_pairs(buckets: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """(a, b): texts of different groups that met in a bucket and share a rare shingle."""
    grouped = (buckets.join(groups, "set_key", "left")
               .select("band", "set_key", F.coalesce("component", "set_key").alias("grp")))
    mixed = grouped.groupBy("band").agg(F.min("grp").alias("lo"), F.max("grp").alias("hi")).where("lo != hi")
    apart = sets.join(grouped.join(mixed, "band").select("set_key", "grp").distinct(), "set_key").checkpoint()
    slots = (apart.select(F.explode("shingles").alias("s")).groupBy(F.col("s").bitwiseAND(SLOTS - 1).alias("slot"))
             .count().toPandas())  # at most SLOTS rows
    counts = np.zeros(SLOTS, np.int32)
    counts[slots["slot"]] = slots["count"]
    rare = apart.select(F.col("set_key").alias("a"), "grp", F.size("shingles").alias("n"),
                        F.posexplode(_rare_part(counts)("shingles")).alias("at", "s"))
    # After their first common shingle, both sets must still have room for all that they must share.  The smaller
    # set of a pair has to share more of itself, so fewer of its shingles can come first: texts that have a template
    # in common, but too little for a link, do not meet on the template's shingles.
    smaller = rare.where(f"{100 + PERCENT} * (n - at) >= {PERCENT} * 2 * n").toDF("b", "_grp", "_n", "_at", "s")
    room = f"{100 + PERCENT} * least(n - at, _n - _at) >= {PERCENT} * (n + _n)"
    return _ordered(rare.join(smaller, "s").where("grp != _grp and _n <= n").where(room).select("a", "b"))


def _sets_of(docs: DataFrame, rows: DataFrame, keys: DataFrame) -> DataFrame:
    """(set_key, shingles) of the given keys, each read from one document that has it."""
    one = rows.join(keys, "set_key", "left_semi").groupBy("set_key").agg(F.min("doc_id").alias("_id"))
    texts = docs.join(one, docs["doc_id"].eqNullSafe(one["_id"]), "left_semi")
    return (texts.select("text").mapInPandas(shingle_sets, SET).join(keys, "set_key", "left_semi")
            .dropDuplicates(["set_key"]).checkpoint())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near-duplicates of every document.

    Returns, for each input row, (doc_id, n_shingles, component_id, kept,
    set_key): the size of its shingle set, the smallest id that links of
    similarity 0.75 or more reach from it (itself included), whether that is its
    own, and the digest of its set.  A document of one to four words counts as
    one shingle; a null, empty or blank text has none and is linked with
    nothing.  Repeated rows give repeated rows.  A null id never names a group
    that holds another id; ``kept`` is then true only where no other exists.
    """
    shared_dir(docs.sparkSession)
    rows = (docs.select(F.col(id_col).alias("doc_id"), F.pandas_udf(sketch, SKETCH)(text_col).alias("s"))
            .select("doc_id", "s.*").checkpoint())
    worded = rows.where("n_shingles > 0")
    classes = worded.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"))
    spread = classes.select("set_key", F.explode("bands").alias("band"))
    shared = spread.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    buckets = spread.join(shared, "band")
    # the text that agrees most with all others makes the best hub
    central = buckets.groupBy("set_key").agg(F.sum("n").alias("central"))
    buckets = buckets.join(central, "set_key").select("band", "set_key", "central").checkpoint()
    sets = _sets_of(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), rows,
                    buckets.select("set_key").distinct())

    links = _confirmed(_hub_pairs(buckets), sets)
    groups = component_stars(links.toDF("src", "dst")).withColumnRenamed("id", "set_key")
    more = _confirmed(_rest_pairs(buckets, groups, sets), sets)
    groups = component_stars(groups.union(more).toDF("src", "dst")).withColumnRenamed("id", "set_key")

    first = (classes.select("set_key", "first_id").join(groups, "set_key", "left")
             .withColumn("component", F.coalesce("component", "set_key")))
    least = first.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = first.join(least, "component").select("set_key", "component_id")
    return (rows.join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "set_key")
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "set_key"))


def _keys(texts: pd.Series) -> pd.Series:
    return pd.Series([_set_key(s) for s in _shingle_sets(texts.tolist())])


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one of each group of near-duplicates left, that with the smallest id.

    All columns stay.  Documents without words stay; of rows that repeat id and
    words, one stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col)
    away = groups.where("not kept").select(F.col("doc_id").alias("_near_id"), F.col("set_key").alias("_near_set"))
    keyed = docs.withColumn("_near_key", F.pandas_udf(_keys, "binary")(text_col))
    left = keyed.join(away.distinct(), keyed[id_col].eqNullSafe(F.col("_near_id"))
                      & (keyed["_near_key"] == F.col("_near_set")), "left_anti")
    repeated = groups.where("kept").groupBy("doc_id", "set_key").count().where("count > 1").limit(1).count()
    return (left.dropDuplicates([id_col, "_near_key"]) if repeated else left).drop("_near_key")
