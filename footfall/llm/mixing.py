"""Mix sources to target weights in blocks of fixed length.

The words of each source form one stream, cut into blocks.  Each output shard
draws how many blocks it takes from each source (multinomial by the targets still
open).  The k-th block taken from a source is found by a pseudorandom permutation
of its block indices, a new one for each pass over the source, and joined by index.
So every block of a source is taken once before any is taken twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.textarrays import mixed, pieces, words_of

WORD = r"[^\x20\x09-\x0D]+"
_U64 = np.uint64


def cycled_weights(sources: list[str | None], cycle: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights in turn to the sources in code point order, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: cycle[i % len(cycle)] for i, source in enumerate(ordered)}


def share_out(sizes: np.ndarray, weights: np.ndarray, max_repeats: float) -> np.ndarray:
    """Share the total size by weight; what exceeds ``max_repeats`` times a size goes to the others."""
    targets, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        left = sizes.sum() - targets[~open_].sum()
        targets[open_] = left * weights[open_] / weights[open_].sum()
        over = open_ & (targets > max_repeats * sizes)
        if not over.any():
            break
        targets[over] = max_repeats * sizes[over]
        open_ &= ~over
    return targets


def shard_draws(wanted: np.ndarray, per_shard: int, seed: int) -> Iterator[np.ndarray]:
    """Blocks from each source for one output shard after the other, ``wanted`` in total."""
    rng, left = np.random.default_rng(seed), wanted.astype(np.int64)
    while left.sum():
        drawn = np.zeros_like(left)
        room = min(per_shard, int(left.sum()))
        while room:
            spare = left - drawn
            drawn += np.minimum(rng.multinomial(room, spare / spare.sum()), spare)
            room = min(per_shard, int(left.sum())) - int(drawn.sum())
        left -= drawn
        yield drawn


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Where a pseudorandom permutation of ``range(size)`` sends each index.

    Four Feistel rounds permute the next power of four; results past the end
    are permuted again until they fall inside.
    """
    half = _U64(max(1, (int(size - 1).bit_length() + 1) // 2))
    low = (_U64(1) << half) - _U64(1)
    out = index.astype(_U64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for turn in range(4):
            salt = mixed(np.array([key * 4 + turn], _U64))
            left, right = right, left ^ (mixed(right + salt) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= _U64(size)]
    return out.astype(np.int64)


def blocks_taken(draws: DataFrame, tasks: int, seed: int) -> DataFrame:
    """How often each block is taken: ``source_no, block, times``.

    ``draws`` has a row per shard and source: its ``first`` slot in the source's
    sequence, their number ``slots`` and the source's number of ``blocks``.
    """
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                slot = np.arange(row["first"], row["first"] + row["slots"])
                turn, place = np.divmod(slot, row["blocks"])
                for t in np.unique(turn):
                    block = permuted(place[turn == t], row["blocks"], seed + 1000 * row["source_no"] + int(t))
                    yield pa.RecordBatch.from_pydict(
                        {"source_no": pa.array([row["source_no"]] * len(block), pa.int32()), "block": block})

    slots = draws.repartition(tasks, "shard", "source_no").mapInArrow(look_up, "source_no int, block long")
    return slots.groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times"))


def mixture(docs: DataFrame, weigh: Callable[[list], dict] = cycled_weights, max_repeats: int = 3,
            block_words: int = 64, shard_blocks: int = 1 << 14, seed: int = 7) -> DataFrame:
    """What a mix as large as ``docs`` takes from each document.

    Takes ``doc_id``, ``text`` and ``source``.  ``weigh`` gives each source its
    weight; its target is that share of all words, but at most ``max_repeats``
    times its own words.  Returns one row per document: ``doc_id``, its words
    ``size``, ``source_size``, the source's ``target``, and ``parts``, the
    document's blocks in order as ``(first, words, times)``: from which word, how
    many, and how often the mix takes them.

    Null is a source of its own; texts without words have size 0 and no parts.
    The mix depends on ids, sources and sizes alone, so reruns agree.  Repeated
    rows are placed one after the other; other columns are ignored; an empty
    input gives an empty result.  The driver holds a few numbers per source and
    per shard of ``block_words * shard_blocks`` words.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                        .cast("long").alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).collect()
    weights = weigh([row.source for row in totals])
    totals.sort(key=lambda row: (row.source is None, row.source or ""))
    sizes = np.array([row.size for row in totals], np.int64)
    targets = share_out(sizes, np.array([weights[row.source] for row in totals], float), max_repeats)
    blocks = -(-sizes // block_words)
    # The last block of a source is mostly shorter, which counts in small sources.
    mean_words = sizes / np.maximum(blocks, 1)
    wanted = np.minimum(np.rint(targets / np.maximum(mean_words, 1)).astype(np.int64), max_repeats * blocks)

    first, draws = np.zeros_like(wanted), []
    for shard, drawn in enumerate(shard_draws(wanted, shard_blocks, seed)):
        draws += [(shard, int(s), int(first[s]), int(drawn[s]), int(blocks[s])) for s in np.flatnonzero(drawn)]
        first += drawn
    taken = blocks_taken(spark.createDataFrame(
        draws, "shard int, source_no int, first long, slots long, blocks long"), 1 + int(wanted.sum()) // 200_000, seed)

    sources = spark.createDataFrame(
        [(i, row.source, row.size, float(targets[i]), 1 + row.docs // 2_000) for i, row in enumerate(totals)],
        "source_no int, source string, source_size long, target double, groups long")
    # A document's place in its source's stream: offset of its group of documents, then offset within it.
    placed = (sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"]))
              .drop("source").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("groups"))))
    offsets = placed.groupBy("source_no", "part").agg(F.sum("size").alias("part_size")).withColumn(
        "offset", F.sum("part_size").over(Window.partitionBy("source_no").orderBy("part")) - F.col("part_size"))
    within = Window.partitionBy("source_no", "part").orderBy("doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    placed = (placed.withColumns({"start": F.sum("size").over(within) - F.col("size"),
                                  "row": F.count(F.lit(1)).over(within)})
              .join(offsets, ["source_no", "part"])
              .withColumn("start", F.col("start") + F.col("offset")))
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    cut = placed.withColumn("block", F.explode_outer(F.when(
        F.col("size") > 0, F.sequence(F.floor(F.col("start") / block_words), last))))
    begin = F.greatest(F.col("block") * block_words, F.col("start"))
    end = F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size"))
    part = F.struct((begin - F.col("start")).alias("first"), (end - begin).alias("words"),
                    F.coalesce("times", F.lit(0)).cast("long").alias("times"))
    # The table of blocks grows with the input, so it is never broadcast.
    return (cut.join(taken.hint("merge"), ["source_no", "block"], "left")
            .groupBy("doc_id", "row", "size", "source_size", "target", "source_no", "part")
            .agg(F.sort_array(F.collect_list(F.when(F.col("block").isNotNull(), part))).alias("parts"))
            .select("doc_id", "size", "source_size", "target", "parts"))


def words_taken(parts: str = "parts") -> F.Column:
    """The words the mix takes from a document, repeats counted."""
    return F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total + p["words"] * p["times"])


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself, as rows with the columns of ``docs``.

    A document gives one row for each time the mix takes any of it, with the
    words of the blocks taken that often; a whole document keeps its text as it
    is.  ``settings`` are those of :func:`mixture`.  ``doc_id`` must be unique.
    An ``n_chars`` column follows the new text.
    """
    counts_characters = "n_chars" in docs.columns
    plan_column = "parts" + "_" * max(map(len, docs.columns))     # longer than any name in docs

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = words_of(batch["text"])
            rows, texts = [], []
            for i, parts in enumerate(batch[plan_column].to_pylist()):
                for turn in range(1, 1 + max((p["times"] for p in parts), default=0)):
                    runs: list[list[int]] = []
                    for p in (p for p in parts if p["times"] >= turn):
                        if runs and runs[-1][1] == p["first"]:
                            runs[-1][1] += p["words"]
                        else:
                            runs.append([p["first"], p["first"] + p["words"]])
                    at, size = words.of_text[i], words.of_text[i + 1] - words.of_text[i]
                    spans = [(words.starts[at + a] if a else words.bounds[i],
                              words.ends[at + b - 1] if b < size else words.bounds[i + 1]) for a, b in runs]
                    rows.append(i)
                    texts.append(b"\n".join(words.data[a:b].tobytes() for a, b in spans).decode())
            out = batch.take(pa.array(rows, pa.int64())).drop_columns([plan_column])
            out = out.set_column(out.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))
            if counts_characters:
                out = out.set_column(out.schema.get_field_index("n_chars"), "n_chars",
                                     pa.array(map(len, texts), batch["n_chars"].type))
            yield out

    plan = mixture(docs, **settings).select("doc_id", F.col("parts").alias(plan_column))
    return docs.join(plan, "doc_id").select(*docs.columns, plan_column).mapInArrow(cut, docs.schema)
