"""Mix sources to target shares of words, dealing blocks of documents to output shards.

Each source is cut into blocks of randomly chosen documents. How many blocks of each source a shard gets is
drawn down a splitting tree: every node divides its exact quotas between its halves as if it drew blocks
blindly (multivariate hypergeometric). Shards then take consecutive runs of each source's permuted blocks,
so no two get the same draw, and shuffle their own documents. A text that is long for its source is a block of
its own, which is passed over where it does not fit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.storage import stored, whole_row

LONG = 16  # a text above this part of its source, or above the mean of its blocks, is a block of its own


@dataclass(frozen=True)
class Mixture:
    """What to mix: source weights by code point order (null last), repeating; the mix's size as a share of
    all words; how often a document may be taken; the least number of shards and of blocks; and a seed.

    Larger mixes have more shards, so that none holds much more than `shard_words`, and `shard_blocks` for each."""

    weights: Sequence[float] = (5.0, 2.0, 1.0)
    share: float = 1.5
    most: int = 2
    shards: int = 64
    shard_words: int = 200_000_000
    blocks: int = 4096
    shard_blocks: int = 16
    block_docs: int = 64  # at least so many documents in a block, on average
    seed: int = 7

    def parts(self, words: int) -> tuple[int, int]:
        """How many shards and about how many blocks, given the words of all sources."""
        shards = max(self.shards, math.ceil(self.share * words / self.shard_words))
        return shards, max(self.blocks, self.shard_blocks * shards)


def targets(sizes: Sequence[int], mixture: Mixture) -> list[float]:
    """Words wanted of each source: by weight, at most `most` times its size, the excess shared anew."""
    weight = [mixture.weights[i % len(mixture.weights)] for i in range(len(sizes))]
    out = [0.0] * len(sizes)
    left, open_ = mixture.share * sum(sizes), list(range(len(sizes)))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        over = [i for i in open_ if unit * weight[i] > mixture.most * sizes[i]]
        for i in over or open_:
            out[i] = float(mixture.most * sizes[i]) if over else unit * weight[i]
        if not over:
            break
        left -= sum(out[i] for i in over)
        open_ = [i for i in open_ if i not in set(over)]
    return out


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); each column sums to its quota."""
    out = np.zeros((shards, len(quotas)), dtype=np.int64)
    nodes = [(0, shards, quotas)]
    while nodes:
        low, high, own = nodes.pop()
        if high - low == 1:
            out[low] = own
            continue
        middle = (low + high) // 2
        rng = np.random.Generator(np.random.PCG64([seed, low, high]))
        size = int(own.sum()) * (middle - low) // (high - low)
        left = rng.multivariate_hypergeometric(own, size, method="marginals")
        nodes += [(low, middle, left), (middle, high, own - left)]
    return out


def _row_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def _fill(rest: str):
    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        """Documents of a block, largest first, as long as they fit what its source still needs."""
        rows = rows.sort_values(["size", "row_key"], ascending=[False, True])
        left, chosen = float(rows[rest].iloc[0]), []
        for size in rows["size"]:
            chosen.append(0 < size <= left + 0.5)
            left -= size * chosen[-1]
        return rows.loc[chosen, ["row_key"]]
    return choose


def take_documents(docs: DataFrame, mixture: Mixture = Mixture(), *, doc_id: str = "doc_id",
                   text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: how often the mix takes it and into which shards.

    Returns doc_id, row_key, size (words), source_size, target (both of its source), copies and shards
    (array, one per copy). Null texts have no words and are not taken, nor are empty ones; null
    sources form one source; rows repeated as a whole are taken alike. The totals of the sources and of
    their blocks pass through the driver, documents do not.
    """
    sized = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).cast("string").alias("source"),
        _row_key(doc_id, text).alias("row_key"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size")), "document-sizes")
    spark = docs.sparkSession
    totals = sorted(sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect(),
                    key=lambda r: (r.source is None, r.source or ""))
    wanted = targets([r.size for r in totals], mixture)
    everything = max(1, sum(r.size for r in totals))
    n_shards, n_blocks = mixture.parts(everything)
    counts = [max(1, min(round(n_blocks * r.size / everything), r.n // mixture.block_docs)) for r in totals]
    by_source = spark.createDataFrame(
        [(r.source, i, n, r.size, t) for i, (r, n, t) in enumerate(zip(totals, counts, wanted))],
        "name string, no int, n_blocks int, source_size long, target double")
    # both tables were made here, so their sizes are known
    small = F.broadcast if len(totals) + n_blocks <= 100_000 else lambda table: table
    placed = (sized.join(small(by_source), F.col("source").eqNullSafe(F.col("name")))
              .withColumn("block", F.when(F.col("size") * F.greatest("n_blocks", F.lit(LONG)) > F.col("source_size"), F.col("row_key"))
                          .otherwise(F.pmod(F.xxhash64("row_key", F.lit(mixture.seed)), "n_blocks"))))
    blocks: list[dict[int, int]] = [{} for _ in totals]
    for r in placed.groupBy("no", "block").agg(F.sum("size").alias("size")).collect():
        blocks[r.no][r.block] = r.size

    draws = [list(_draws(own, n, i, target, mixture)) for i, (own, n, target) in enumerate(zip(blocks, counts, wanted))]
    quotas = split_quotas(np.array([len(d) for d in draws], dtype=np.int64), n_shards, mixture.seed)
    dealt: dict[tuple[int, int], tuple[list[int], list[tuple[int, float]]]] = {}
    for i, own in enumerate(draws):
        order = np.random.Generator(np.random.PCG64([mixture.seed, i, mixture.most])).permutation(len(own))
        for shard, at in zip(np.repeat(np.arange(n_shards), quotas[:, i]).tolist(), order.tolist()):
            block, rest = own[at]
            whole, part = dealt.setdefault((i, block), ([], []))
            whole.append(shard) if rest is None else part.append((shard, rest))
    plan = spark.createDataFrame(
        [(i, b, whole, *(part[0] if part else (None, None))) for (i, b), (whole, part) in dealt.items()],
        "no int, block long, whole array<int>, part int, rest double")
    placed = placed.join(small(plan), ["no", "block"], "left")
    chosen = (placed.where("rest is not null").groupBy("no", "row_key")
              .agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
              .groupBy("no").applyInPandas(_fill("rest"), "row_key long")
              .select("row_key", F.lit(True).alias("chosen")))
    shards = F.when(F.col("size") == 0, F.array().cast("array<int>")).otherwise(F.concat(
        F.coalesce("whole", F.array().cast("array<int>")),
        F.when(F.col("chosen"), F.array("part")).otherwise(F.array().cast("array<int>"))))
    return (placed.join(chosen, "row_key", "left").withColumn("shards", shards)
            .select("doc_id", "row_key", "size", "source_size", "target",
                    F.size("shards").cast("long").alias("copies"), "shards"))


def _draws(sizes: dict[int, int], n_blocks: int, no: int, target: float, mixture: Mixture) -> Iterator[tuple[int, float | None]]:
    """Blocks in the order in which a source gives them, anew in each pass; the last with the words still needed.

    Numbers from `n_blocks` on, and negative ones, are single long texts: taken as a whole or not at all. What
    the other blocks can't give comes from these first, so that the others can always fill what is left.
    """
    long = sorted((block for block in sizes if not 0 <= block < n_blocks), key=lambda block: (-sizes[block], block))
    others = mixture.most * (sum(sizes.values()) - sum(sizes[block] for block in long))
    left, gone = target, set()
    for turn in range(mixture.most):
        for block in long:
            if left > others and sizes[block] <= left + 0.5:
                yield block, None
                left -= sizes[block]
                gone.add((turn, block))
    for turn in range(mixture.most):
        order = np.random.Generator(np.random.PCG64([mixture.seed, no, turn])).permutation(sorted(sizes))
        for block in order.tolist():
            if left < 0.5:
                return
            if (turn, block) in gone:
                continue
            if sizes[block] <= left + 0.5:
                yield block, None
                left -= sizes[block]
            elif 0 <= block < n_blocks:
                yield block, left
                return


def mixed_documents(docs: DataFrame, mixture: Mixture = Mixture(), *, doc_id: str = "doc_id",
                    text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: the documents with all their columns, as often as taken, shuffled within shards."""
    taken = stored(take_documents(docs, mixture, doc_id=doc_id, text=text, source=source).where("copies > 0")
                   .groupBy("row_key").agg(F.first("shards").alias("shards")), "taken-documents")
    n_shards = 1 + (taken.agg(F.max(F.array_max("shards"))).first()[0] or 0)
    return (docs.select(whole_row(docs), _row_key(doc_id, text).alias("row_key")).join(taken, "row_key")
            .select("row", "row_key", F.posexplode("shards").alias("turn", "shard"))
            .repartitionById(n_shards, "shard")
            .sortWithinPartitions("shard", F.xxhash64("row_key", "turn", F.lit(mixture.seed)))
            .select("row.*"))
