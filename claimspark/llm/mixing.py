"""Mixing the sources of a corpus to target weights, as blocks drawn without bias.

The documents of each source form one long line, which is cut into blocks
where documents begin. The mix is a number of output shards; how many blocks
of each source a shard gets is a multinomial draw, conditioned on each
source's total so that the targets are met. The draws of a source come in
passes over its blocks. In every pass a pseudorandom permutation of the single
blocks says which one is drawn next, so a block recurs only after all others of
its source, and no list of drawn blocks is ever shuffled or kept. Another
permutation mixes the blocks of all sources within their shard. Documents stay
whole, but for the one where a source's last pass meets its target.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimspark.llm.common import mix64, stored
from claimspark.session import ship_package

#: Stretch of a source's line whose documents make a block: those that begin there, with all their words.
BLOCK_WORDS = 256
MOST_PASSES = 3
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Words of an output shard, about 400 MB of text.
SHARD_WORDS = 1 << 26
#: Neighbouring draws that are laid out together, or written by one task.
DRAWS_TOGETHER = 1 << 13
#: Parts into which the line of each source is dealt, so that a large source isn't laid out by one task.
STRETCHES = 1024


def share_targets(sizes: Sequence[int], weights: Sequence[float], most: float = MOST_PASSES) -> list[float]:
    """Words to take of each source: all sizes together, shared by weight, none above ``most`` times its size.

    What a source can't give is shared among the others by weight, again
    and again until none is above its limit.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] / total > most * sizes[i]} if total else set()
        if not over:
            for i in free:
                targets[i] = left * weights[i] / total if total else 0.0
            break
        for i in over:
            targets[i] = float(most * sizes[i])
        left -= sum(targets[i] for i in over)
        free -= over
    return targets


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A pseudorandom permutation of the numbers below ``size``: a Feistel network, repeated while out of range."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix64(np.uint64(seed) + np.arange(1, 5, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    value = index.astype(np.uint64)
    out = np.arange(len(value))
    while len(out):
        left, right = value[out] >> half, value[out] & mask
        for key in keys:
            left, right = right, left ^ (mix64(right ^ key) & mask)
        value[out] = left << half | right
        out = out[value[out] >= size]
    return value.astype(np.int64)


def deal_shards(blocks: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (column) in each shard (row): random draws whose columns add up to ``blocks``."""
    rng = np.random.default_rng(seed)
    left, rows = np.array(blocks, np.int64), []
    for shard in range(shards, 1, -1):
        want = int(left.sum()) // shard
        # Binomial for binomial: each source's part of this shard given what is left of it.
        row, rest, need = np.zeros_like(left), int(left.sum()), want
        for i, n in enumerate(left):
            if need and n:
                others = rest - int(n)
                row[i] = min(need, int(n), max(need - others, rng.binomial(need, n / rest)))
                need -= int(row[i])
            rest -= int(n)
        rows.append(row)
        left = left - row
    return np.array([*rows, left])


def lay_out(counts: Sequence[int], n_blocks: int, name: str, seed: int, first: int = 0, last: int | None = None) -> np.ndarray:
    """The draws of a source from ``first`` to before ``last``: rows of ``(shard, turn, block, 1)``, each a single block.

    ``counts`` says how many draws each shard gets. Every turn is a pass over
    all blocks in an order of its own.
    """
    ends = np.cumsum(np.asarray(counts, np.int64))
    draws = np.arange(first, ends[-1] if last is None else last)
    turns, block = draws // n_blocks, draws % n_blocks
    for turn in np.unique(turns):
        some = turns == turn
        block[some] = permuted(block[some], n_blocks, xxhash.xxh3_64_intdigest(f"{name}/{turn}", seed))
    return np.column_stack([np.searchsorted(ends, draws, side="right"), turns, block, np.ones_like(draws)])


def words_before(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` and the words ``before`` each in its source, in the order of their ``stretch`` and then of ``order``."""
    earlier = Window.partitionBy("source_no").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("source_no", "stretch").agg(F.sum("size").alias("words")) \
        .select("source_no", "stretch", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("source_no", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0))).join(bases, ["source_no", "stretch"]) \
        .withColumn("before", F.col("base") + F.col("within")).drop("base", "within")


class Mix:
    """A planned mix of ``docs``: where each document lies in its source, and which blocks are drawn.

    ``weights`` maps sources to weights; by default the sources in code
    point order, null last, weigh 1, 2, 3 and so on in turn. ``shards`` is
    one for every 64 million words unless given. Sources are few enough to
    list. Null and empty texts have size 0 and are never drawn. Rows that
    repeat an id are separate documents.
    """

    def __init__(self, docs: DataFrame, weights: dict[str | None, float] | None = None, doc_id: str = "doc_id",
                 text: str = "text", source: str = "source", block_words: int = BLOCK_WORDS, shards: int | None = None,
                 seed: int = 0) -> None:
        self.spark, self.docs, self.names, self.seed = docs.sparkSession, docs, (doc_id, text, source), seed
        ship_package(self.spark)
        sized = stored(docs.select(
            F.col(doc_id).alias("id"), F.col(source).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(text).alias("print"))
            .withColumn("stretch", F.pmod(F.xxhash64("id"), F.lit(STRETCHES))), "sizes")
        totals = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
        self.sources = sorted(totals, key=lambda s: (s is None, s or ""))
        given = [1 + i % 3 if weights is None else weights.get(s, 0) for i, s in enumerate(self.sources)]
        sizes = [totals[s] for s in self.sources]
        targets = share_targets(sizes, given)
        self.block_words, self.blocks = block_words, [-(-n // block_words) for n in sizes]
        self.n_shards = shards or -(-sum(sizes) // SHARD_WORDS)
        about = self.spark.createDataFrame(
            list(zip(range(len(sizes)), self.sources, sizes, targets, strict=True)),
            "source_no int, source string, source_size long, target double")
        self.places = self._places(sized, about)
        # Whole passes, and a partial one that ends in the block where the target is met.
        passes = [divmod(round(target), size) if size else (0, 0) for target, size in zip(targets, sizes, strict=True)]
        self.ends = self._ends(passes)
        draws = [self.ends[i][0] + 1 if i in self.ends else whole * blocks
                 for i, ((whole, _), blocks) in enumerate(zip(passes, self.blocks, strict=True))]
        self.dealt = deal_shards(draws, self.n_shards, seed) if self.n_shards else np.empty((0, len(sizes)), np.int64)

    def _places(self, sized: DataFrame, about: DataFrame) -> DataFrame:
        """Each document's first word in the line of its source, and its block."""
        about = about.withColumnRenamed("source", "name")
        numbered = sized.join(F.broadcast(about), sized["source"].eqNullSafe(about["name"])).drop("source", "name")
        return stored(words_before(numbered, "id", "size", "print").select(
            "id", "size", "print", "source_no", "source_size", "target", F.col("before").alias("start"),
            F.floor(F.col("before") / self.block_words).alias("block")), "places")

    def _ends(self, passes: list[tuple[int, int]]) -> dict[int, tuple[int, int]]:
        """For each source with a partial pass, its last draw and the word of the source's line where that block is cut."""
        wanted = {i: (turn * blocks, (turn + 1) * blocks, rest)
                  for i, ((turn, rest), blocks) in enumerate(zip(passes, self.blocks, strict=True)) if rest}
        if not wanted:
            return {}
        sizes = self.places.filter("size > 0").groupBy("source_no", "block").agg(F.sum("size").alias("size"), F.min("start").alias("begin"))
        all_once = np.array([[wanted[i][1] if i in wanted else 0 for i in range(len(passes))]])
        placed = self._draws(all_once, {i: w[:2] for i, w in wanted.items()}).join(sizes, ["source_no", "block"]) \
            .withColumn("stretch", F.expr(f"draw div {DRAWS_TOGETHER}"))
        rest = self.spark.createDataFrame([(i, w[2]) for i, w in wanted.items()], "source_no int, rest long")
        found = words_before(placed, "draw").join(F.broadcast(rest), "source_no").filter("before < rest AND rest <= before + size")
        return {r["source_no"]: (r["draw"], r["end"]) for r in found.selectExpr("source_no", "draw", "begin + rest - before AS end").collect()}

    def _draws(self, dealt: np.ndarray, ranges: dict[int, tuple[int, int]]) -> DataFrame:
        """``(source_no, draw, shard, turn, block, slot)`` of a range of draws of each source; ``slot`` is the place in the shard."""
        blocks, n_shards, seed = self.blocks, self.n_shards, self.seed
        slots, before = dealt.sum(axis=1), np.cumsum(dealt, axis=1) - dealt
        starts = np.cumsum(dealt, axis=0) - dealt

        def lay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i, first, last in batch.itertuples(index=False):
                    # Another number of shards is another mix, with permutations of its own.
                    shard, turn, block, _ = lay_out(dealt[:, i], blocks[i], f"{i}/{n_shards}", seed, first, last).T
                    slot = np.arange(first, last) - starts[shard, i] + before[shard, i]
                    for s in np.unique(shard):
                        slot[shard == s] = permuted(slot[shard == s], int(slots[s]), xxhash.xxh3_64_intdigest(f"shard {s}", seed))
                    yield pd.DataFrame({"source_no": i, "draw": np.arange(first, last), "shard": shard, "turn": turn, "block": block, "slot": slot})

        rows = [(i, at, min(at + DRAWS_TOGETHER, last)) for i, (first, last) in ranges.items() for at in range(first, last, DRAWS_TOGETHER)]
        return self.spark.createDataFrame(rows, "source_no int, first long, last long") \
            .mapInPandas(lay, "source_no int, draw long, shard int, turn int, block long, slot long")

    def drawn(self) -> DataFrame:
        """``(source_no, draw, shard, turn, block, slot, end)``: every block of the mix; ``end`` is the word where it is cut, if it is."""
        ends = self.spark.createDataFrame([(i, *end) for i, end in self.ends.items()], "source_no int, draw long, end long")
        totals = self.dealt.sum(axis=0).tolist()
        return self._draws(self.dealt, {i: (0, n) for i, n in enumerate(totals)}).join(F.broadcast(ends), ["source_no", "draw"], "left")

    def taken(self) -> DataFrame:
        """``(doc_id, size, source_size, target, taken)``: the words that the mix takes of each document."""
        used = self._parts().groupBy("source_no", "start").agg(F.sum("words").alias("taken")).withColumn("some", F.lit(True))
        places = self.places.withColumn("some", F.col("size") > 0)
        return places.join(used, ["source_no", "start", "some"], "left").select(
            F.col("id").alias(self.names[0]), "size", "source_size", "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))

    def _parts(self) -> DataFrame:
        """Each document once for every time that its block is drawn, with the words that a cut leaves of it."""
        return self.places.filter("size > 0").join(self.drawn(), ["source_no", "block"]) \
            .withColumn("words", F.least("size", F.col("end") - F.col("start"))).filter("words > 0")

    def shards(self) -> DataFrame:
        """The mix itself: ``(shard, place)`` and the columns of ``docs``, one row for each time that a document is drawn.

        Rows are written in the order of their place within a shard, and the
        documents of a block in that of their source.
        """
        doc_id, text, _ = self.names
        drawn = self._parts().select("id", "print", "shard", "slot", "start", "words", (F.col("words") < F.col("size")).alias("cut"))
        # Rows that repeat an id and its text are one row here, and match the draws of each of them.
        keyed = self.docs.withColumn("_print", F.xxhash64(text)).dropDuplicates([doc_id, "_print"])
        rows = keyed.join(drawn, (keyed[doc_id] == drawn["id"]) & (keyed["_print"] == drawn["print"]))
        begun = F.when(F.col("cut"), first_words(F.when(F.col("cut"), F.col(text)), F.col("words"))).otherwise(F.col(text))
        return (rows.select(F.col("shard").alias("_shard"), F.col("slot").alias("_place"), F.col("start").alias("_start"),
                            *(begun.alias(c) if c == text else keyed[c] for c in self.docs.columns))
                .repartition("_shard", F.expr(f"_place div {DRAWS_TOGETHER}")).sortWithinPartitions("_shard", "_place", "_start").drop("_start"))

    def texts(self) -> DataFrame:
        """The rows of ``shards`` in the columns of ``docs`` alone."""
        return self.shards().drop("_shard", "_place")


def first_words(text: Column, words: Column) -> Column:
    """The beginning of a text up to the end of so many words; null for a null text."""
    import re

    word = re.compile(WORD_PATTERN)

    @F.pandas_udf("string")
    def begin(texts: pd.Series, counts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else t[:next(islice(word.finditer(t), n - 1, None)).end()]
                          for t, n in zip(texts, counts, strict=True)], dtype=object)

    return begin(text, words)
