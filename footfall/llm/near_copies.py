"""Near duplicates: MinHash bands find candidates, sequential Bayesian tests verify them.

Documents whose signatures agree in a whole band are candidates of each other.
Candidates that hang together, however loosely, form a family, and each family is
verified on its texts: signatures are compared batch by batch, a pair is dropped
as soon as the posterior chance that it is similar enough falls below the chosen
miss probability, and the pairs that remain are compared on their full sets.

A pair inside one component needs no test, so most members of a large group of
copies are compared with a few others only.  Families beyond ``block_size`` are
split into blocks that share a few pivots.  What the pivots leave apart is then
compared with its family or, where that is much, with whatever shares a band with
it, two blocks at a time, so no task holds a whole family.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.components import checkpointed, connected, stored
from footfall.llm.textarrays import mixed, pieces, shingle_hashes, word_hashes, words_of

BANDS, ROWS = 32, 4       # two documents of similarity 0.75 miss every band once in 190,000 pairs
BATCH = 32                # signature values compared at a time
MISS = 1e-6               # chance of dropping a pair that is similar enough
PIVOTS = 8                # members of a split family that every block compares with
SHINGLE = 5


@lru_cache(1)
def _multipliers() -> np.ndarray:
    return np.random.default_rng(11).integers(0, 2**32, (2, BANDS * ROWS, 1), np.uint32, endpoint=False) | np.uint32(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the shingles under each of 128 hash functions."""
    scale, shift = _multipliers()
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    small = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(small), 2048):
        np.minimum(least, (small[at:at + 2048] * scale + shift).min(axis=1), out=least)
    return least


@lru_cache(8)
def fewest_matches(similar: int) -> tuple[int, ...]:
    """After each batch, the matches below which a pair is dropped.

    With any similarity equally likely beforehand and m of n values equal, the
    chance of at least ``similar`` percent is that of m or fewer hits in n + 1 trials.
    """
    t = similar / 100

    def chance(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * t**k * (1 - t)**(n + 1 - k) for k in range(m + 1))

    return tuple(next(m for m in range(n + 1) if chance(m, n) >= MISS)
                 for n in range(BATCH, BANDS * ROWS + 1, BATCH))


def similar_enough(a: np.ndarray, b: np.ndarray, similar: int) -> bool:
    """Whether two sorted sets of shingles share at least ``similar`` percent of their union."""
    if 100 * min(len(a), len(b)) < similar * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= similar * (len(both) - shared)


def verified_labels(sets: list[np.ndarray], labels: np.ndarray, sides: np.ndarray, similar: int) -> np.ndarray:
    """Join the labels of all members linked by a similar pair.

    Pairs with equal labels are skipped, and pairs on the same side other than 0:
    they meet in another block.
    """
    labels = labels.copy()
    signatures = np.array([signature(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    limits = fewest_matches(similar)
    for i in range(1, len(sets)):
        others = np.flatnonzero((labels[:i] != labels[i]) & ((sides[i] == 0) | (sides[:i] != sides[i]))
                                & (100 * np.minimum(sizes[:i], sizes[i]) >= similar * np.maximum(sizes[:i], sizes[i])))
        matches = np.zeros(len(others), np.int64)
        for turn, limit in enumerate(limits):
            part = slice(turn * BATCH, (turn + 1) * BATCH)
            matches += (signatures[others, part] == signatures[i, part]).sum(axis=1)
            likely = matches >= limit
            others, matches = others[likely], matches[likely]
            if not len(others):
                break
        for j in others[np.argsort(-matches, kind="stable")]:
            if labels[j] != labels[i] and similar_enough(sets[i], sets[j], similar):
                low, high = sorted((labels[i], labels[j]))
                labels[labels == high] = low
    return labels


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    words = words_of(texts)
    return list(shingle_hashes(words, word_hashes(words, fold_case=True), SHINGLE))


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole set (``set_a, set_b``) and a hash per band."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = mixed(np.arange(BANDS, dtype=np.uint64))
        scale = mixed(np.arange(7, 7 + ROWS, dtype=np.uint64)) | np.uint64(1)
        for batch in pieces(batches):
            sets = shingle_sets(batch["text"])
            rows = np.array([signature(s) for s in sets]).reshape(len(sets), BANDS, ROWS).astype(np.uint64)
            bands = mixed((mixed(rows) * scale).sum(axis=2, dtype=np.uint64) + salt).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(map(len, sets), pa.int64()),
                pa.array([int(s.sum(dtype=np.uint64)) for s in sets], pa.uint64()).view(pa.int64()),
                pa.array([int(mixed(s).sum(dtype=np.uint64)) for s in sets], pa.uint64()).view(pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(bands.ravel())),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def verify(members: DataFrame, similar: int) -> DataFrame:
    """``member`` and ``label`` after comparing the texts that share ``family`` and ``block``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in pieces(batches) for row in zip(
            zip(batch["family"].to_pylist(), batch["block"].to_pylist()), batch["member"].to_pylist(),
            batch["label"].to_pylist(), batch["side"].to_pylist(), shingle_sets(batch["text"])))
        for _, block in groupby(rows, key=lambda row: row[0]):
            _, ids, labels, sides, sets = zip(*block)
            found = verified_labels(list(sets), np.array(labels), np.array(sides), similar)
            yield pa.RecordBatch.from_pydict({"member": pa.array(ids, pa.int64()), "label": found})

    return (members.repartition("family", "block").sortWithinPartitions("family", "block", "side", "member")
            .select("family", "block", "member", "label", "side", "text")
            .mapInArrow(compare, "member long, label long"))


def counted(found: DataFrame, group: str) -> DataFrame:
    """Each group's most frequent label ``main``, its members ``n_main`` and those with other labels, ``n_others``."""
    most = F.max(F.struct("n", "label"))
    return (found.groupBy(group, "label").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(group).agg(most["label"].alias("main"), most["n"].alias("n_main"),
                                (F.sum("n") - most["n"]).alias("n_others")))


def left_apart(state: DataFrame, bands: DataFrame, block_size: int) -> DataFrame:
    """Members with different labels that may be similar, in pairs of blocks for ``verify``.

    ``state`` has ``family, member, label, text``, ``bands`` a row per ``member`` and ``band``.
    Members with a group's most frequent label need not meet each other, so they
    are copied only to the blocks of the others.  Groups are whole families, or
    single bands where a family has more than ``BANDS`` blocks of others.
    """
    half = max(1, block_size // 2)
    # Counts of families and groups are few and stored, so that joins on them can leave the members in place.
    sizes = stored(counted(state, "family").select("family", "n_others"), "near_copies")
    labels = state.select("family", "member", "label").join(sizes, "family")
    few = F.col("n_others") <= BANDS * half
    found = labels.where(few).select(F.col("family").alias("group"), "member", "label").union(
        bands.join(labels.where(~few), "member").select(F.col("band").alias("group"), "member", "label"))
    groups = stored(counted(found, "group").where("n_others > 0").select(
        "group", "main", F.ceil(F.col("n_others") / half).alias("others"), F.ceil(F.col("n_main") / half).alias("mains")), "near_copies")
    place, blocks = F.xxhash64("member", "group"), F.col("others") + F.col("mains")
    home = F.when(F.col("label") != F.col("main"), F.pmod(place, F.col("others"))).otherwise(
        F.col("others") + F.pmod(place, F.col("mains")))
    meets = F.when(F.col("home") < F.col("others"), blocks).otherwise(F.col("others"))
    pairs = (found.join(groups, "group").withColumn("home", home)
             .withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), meets - 1))))
    side = F.when(F.col("home") == F.col("met"), 0).when(F.col("home") < F.col("met"), 1).otherwise(2)
    return pairs.select(
        F.col("group").alias("family"), (F.least("home", "met") * blocks + F.greatest("home", "met")).alias("block"),
        "member", "label", side.alias("side")).join(state.select("member", "text"), "member")


def near_copies(docs: DataFrame, similar: int = 75, block_size: int = 1024) -> DataFrame:
    """Groups of documents linked by sharing ``similar`` percent of their five-word shingles.

    Takes ``doc_id`` (unique) and ``text``.  Words are compared with A-Z
    lower-cased; a text of fewer than five words is one shingle.  Returns per
    document ``doc_id``, its distinct shingles ``n_shingles``, ``component_id``,
    the smallest ``doc_id`` that links reach, and ``kept``, true for that one.
    Null texts and texts without words have no shingles and link with nothing.
    Equal sets always link.  Other columns are ignored; an empty input gives an
    empty result.  Links are confirmed on full sets; a pair of exactly the limit
    is overlooked about once in 190,000 such pairs, closer pairs more rarely.
    """
    rows = checkpointed(sketches(docs))
    same = ["n_shingles", "set_a", "set_b"]
    first = rows.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    rows = rows.join(first, same, "left")
    distinct = rows.where("doc_id = first").select("doc_id", F.explode("bands").alias("band"))
    shared = distinct.groupBy("band").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    families = connected(distinct.join(shared, "band").select(F.col("doc_id").alias("a"), F.col("least").alias("b")))

    # Only families that must be split need their size: a few rows, so that no family's members move to one task for it.
    large = stored(families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / block_size).alias("blocks")).where("blocks > 1"),
                   "near_copies")
    members = families.join(large, "component", "left").select(
        F.col("component").alias("family"), F.col("node").alias("member"), F.coalesce("blocks", F.lit(1)).alias("blocks"))
    texts = docs.select(F.col("doc_id").alias("member"), "text")
    # Texts of candidates are looked up once and stored; a split family reads them again.
    members = stored(members.withColumn("home", F.pmod(F.xxhash64("member"), F.col("blocks"))).join(texts, "member"),
                     "near_copies")
    # The pivots of a split family have the smallest hashes in it; each visits all other blocks.
    split = members.where("blocks > 1")
    order = F.struct(F.xxhash64("member", F.lit("pivot")), "member")
    chosen = (split.groupBy("family", F.pmod(F.xxhash64("member", F.lit("group")), F.lit(PIVOTS)).alias("group"))
              .agg(F.min(order)["member"].alias("member")).select("member", F.lit(True).alias("pivot")))
    at_home = members.select("family", F.col("home").alias("block"), "member", F.col("member").alias("label"),
                             F.lit(0).alias("side"), "text")
    pivots = (split.join(chosen, "member").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .where("block <> home")
              .select("family", "block", "member", F.col("member").alias("label"), F.lit(1).alias("side"), "text"))
    labels = checkpointed(verify(at_home.union(pivots), similar))
    if not split.isEmpty():
        labels = connected(labels.select(F.col("member").alias("a"), F.col("label").alias("b")))
        labels = checkpointed(labels.select(F.col("node").alias("member"), F.col("component").alias("label")))
        state = split.join(labels, "member", "left").withColumn("label", F.coalesce("label", "member"))
        more = verify(left_apart(state, distinct.withColumnRenamed("doc_id", "member"), block_size), similar)
        labels = connected(labels.union(more).select(F.col("member").alias("a"), F.col("label").alias("b")))
        labels = labels.select(F.col("node").alias("member"), F.col("component").alias("label"))
    found = labels.select(F.col("member").alias("first"), F.col("label"))
    component = F.coalesce("label", "first", "doc_id")
    return (rows.join(found, "first", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")))
