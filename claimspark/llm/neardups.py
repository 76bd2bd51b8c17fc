"""Near-duplicate documents by weighted minwise hashing (BagMinHash), banding and exact verification.

A document is the multiset of its five-word runs. The similarity of two
multisets is the sum of the smaller counts over the sum of the larger ones.

Signature. Each run's weight axis is cut into bands [0,1), [1,2), [2,4),
[4,8) ...; every band carries its own Poisson process whose points have a
random time, slot and height. A point below the run's count is a hit, and a
slot keeps the time of its first hit. Two documents agree in a slot with a
probability equal to their similarity. Times are drawn only up to a bound
by which all slots of a document are likely to be hit; if one isn't, the
bound is raised.

Candidates. Documents that agree in all slots of a band of the signature
meet in a bucket. Pairs within a bucket are never listed. First, every member
is compared with the bucket's centre, the one that meets most others in all
buckets. That settles most buckets: their members are of one class. In the
others, members outside of the largest class are compared with all others
within tasks, in blocks of a bounded number of word runs: first by their
signatures, and then, if those are alike, by the runs of their whole texts.
A task returns only links that join two classes, so there are fewer links
than members, and none between classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimspark.llm.common import forget_words, mix64, shingle_counts, stored, with_group
from claimspark.session import ship_package

WORDS, SIMILARITY = 5, 0.8
BANDS, BAND_SLOTS = 25, 5
#: Runs of the members that are compared within a task, each text counting as so many more.
BLOCK_RUNS, TEXT_RUNS = 400_000, 400
#: Slots of two signatures that are compared at a time.
SLOTS_AT_ONCE = 1 << 24
#: Distinct runs whose documents are signed together.
TOGETHER = 100_000
BLOCK = ["band", "row", "col"]
SIGNED = ["id", "k1", "k2", "size", "slots", "bands"]


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def bag_signatures(bags: list[tuple[np.ndarray, np.ndarray]], slots: int = BANDS * BAND_SLOTS) -> np.ndarray:
    """Time of the first hit of each slot, one row for each bag: hashes and their counts, none of them empty."""
    sizes = np.array([counts.sum() for _, counts in bags])
    seeds, counts = (np.concatenate(column) for column in zip(*bags, strict=True))
    owner = np.repeat(np.arange(len(bags)), [len(hashes) for hashes, _ in bags])
    first, bounds, missed = np.full((len(bags), slots), np.inf), (np.log(slots) + 3) / sizes, np.ones(len(bags), bool)
    while missed.any():
        again = missed[owner]
        seed, count, home = seeds[again], counts[again], owner[again]
        _strike(first, seed, count, home, bounds, 0, 1)
        level = 1
        while (more := count > level).any():
            seed, count, home = seed[more], count[more], home[more]
            _strike(first, mix64(seed + np.uint64(level)), count, home, bounds, level, level)
            level *= 2
        missed = ~np.isfinite(first).all(axis=1)
        bounds = bounds * 2
    return first


def _strike(first: np.ndarray, seed: np.ndarray, count: np.ndarray, owner: np.ndarray, bounds: np.ndarray,
            floor: int, span: int) -> None:
    """Note the hits of one band of the weight axis, from ``floor`` up by ``span``, in ``first``."""
    slots, times = first.shape[1], first.reshape(-1)
    home, bound, time = owner * slots, bounds[owner], np.zeros(len(seed))
    while len(seed):
        seed = mix64(seed + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(_uniform(seed)) / (slots * span)
        early = np.flatnonzero(time < bound)
        seed, time, home, bound, count = (column[early] for column in (seed, time, home, bound, count))
        draw = mix64(seed ^ np.uint64(0xD6E8FEB86659FD93))
        slot, at = home + ((draw >> np.uint64(32)) % np.uint64(slots)).astype(np.int64), time
        if floor:
            hit = floor + span * _uniform(draw << np.uint64(32)) < count
            slot, at = slot[hit], time[hit]
        np.minimum.at(times, slot, at)


def band_keys(signatures: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One key for each band of each signature; equal keys mean that all slots of the band agree."""
    parts = signatures.view(np.uint64).reshape(len(signatures), bands, -1)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), 1))
    for i in range(parts.shape[2]):
        keys = mix64(keys ^ parts[:, :, i]) * np.uint64(0x9E3779B97F4A7C15)
    return keys.view(np.int64)


def overlap(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller counts over the sum of the larger ones; 0 if either multiset is empty."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(a[1][i], b[1][j]).sum())
    return shared / max(1, int(a[1].sum() + b[1].sum()) - shared)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        plain, docs, bags, size = [], [], [], 0
        for doc, text in zip(batch["id"], batch["text"], strict=True):
            if text is None:
                plain.append((doc, doc, 0, 0, b"", []))
                continue
            runs, counts = shingle_counts(text, WORDS)
            if not len(runs):
                plain.append((doc, *_digest(text.encode("utf-8", "replace")), 0, b"", []))
                continue
            docs.append((doc, *_digest(runs.tobytes() + counts.tobytes()), counts.sum()))
            bags.append((runs, counts))
            size += len(runs)
            if size >= TOGETHER:
                yield _signed(docs, bags)
                docs, bags, size = [], [], 0
        if docs:
            yield _signed(docs, bags)
        yield pd.DataFrame(plain, columns=SIGNED)
    forget_words()


def _digest(content: bytes) -> np.ndarray:
    return np.frombuffer(xxhash.xxh3_128_digest(content), np.int64)


def _signed(docs: list[tuple], bags: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    signatures = bag_signatures(bags)
    out = pd.DataFrame(docs, columns=SIGNED[:4])
    out["slots"] = [row.tobytes() for row in mix64(signatures.view(np.uint64)).astype(np.uint8)]
    out["bands"] = list(band_keys(signatures))
    return out


def slots_needed(similarity: float, slots: int = BANDS * BAND_SLOTS) -> int:
    """Slots in which two signatures agree at least if their documents are ``similarity`` alike.

    The number is 4.5 standard deviations below the expected one; about one pair in 100,000 has fewer.
    """
    return int(slots * similarity - 4.5 * (slots * similarity * (1 - similarity)) ** 0.5)


def _compare_signatures(needed: int):
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[side]), np.uint8).reshape(len(batch), -1) for side in ("slots_a", "slots_b"))
            yield batch.loc[(a == b).sum(axis=1) >= needed, ["a", "b"]]

    return check


def numbered(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One hash for each occurrence, so that multisets overlap as these sets do."""
    parts, turn = [hashes], 1
    while (more := counts > turn).any():
        hashes, counts = hashes[more], counts[more]
        parts.append(mix64(hashes + np.uint64(turn)))
        turn += 1
    return np.concatenate(parts)


def _number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        runs = [numbered(*shingle_counts(text, WORDS)).view(np.int64) for text in batch["text"]]
        yield pd.DataFrame({"id": batch["id"], "runs": runs})
    forget_words()


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of each group of equal keys, from rows that are sorted by them."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = rows[keys].to_numpy()
        ends = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        for first, end in zip([0, *ends[:-1]], ends, strict=False):
            yield rows.iloc[first:end]
        rest = rows.iloc[ends[-1] if len(ends) else 0:]
    if rest is not None and len(rest):
        yield rest


def _alike_by_signature(needed: int):
    """The members of each block that may be linked to one of another class."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bands, ids = [], []
        for block in whole_groups(batches, BLOCK):
            inner, slots = block["inner"].to_numpy(), np.frombuffer(b"".join(block["slots"]), np.uint8).reshape(len(block), -1)
            classes, members = block["class_id"].to_numpy(), block["id"].to_numpy()
            few, all_others = np.flatnonzero(inner), np.flatnonzero(~inner)
            found = np.zeros(len(block), bool)
            step = max(1, SLOTS_AT_ONCE // max(1, slots[all_others].size))
            for at in range(0, len(few), step):
                some = few[at:at + step]
                alike = (slots[some][:, None] == slots[all_others]).sum(axis=2) >= needed
                alike &= classes[some][:, None] != classes[all_others]
                found[some] |= alike.any(axis=1)
                found[all_others] |= alike.any(axis=0)
            ids.append(members[found])
            bands.append(np.full(found.sum(), block["band"].iat[0]))
            if len(ids) >= 10_000:
                yield pd.DataFrame({"band": np.concatenate(bands), "id": np.concatenate(ids)})
                bands, ids = [], []
        if ids:
            yield pd.DataFrame({"band": np.concatenate(bands), "id": np.concatenate(ids)})

    return check


def shared_runs(runs: np.ndarray, others: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    """How many ``runs`` each of ``size`` texts has; ``others`` holds the sorted runs of all of them, and ``owner`` whose they are."""
    first, end = np.searchsorted(others, runs, "left"), np.searchsorted(others, runs, "right")
    counts = end - first
    places = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts) + np.repeat(first, counts)
    return np.bincount(owner[places], minlength=size)


def _links_between(similarity: float):
    """Links that join the classes of each block; none if other links join them already."""

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_groups(batches, BLOCK):
            few, others = block[block["inner"]], block[~block["inner"]]
            if few.empty or others.empty:
                continue
            runs, ids = np.concatenate(others["runs"].to_list()), others["id"].to_numpy()
            sizes, order = others["runs"].map(len).to_numpy(), np.argsort(runs, kind="stable")
            runs, owner = runs[order], np.repeat(np.arange(len(others)), sizes)[order]
            classes, links = others["class_id"].to_numpy().copy(), []
            own = dict(zip(few["id"], few["class_id"], strict=True))
            for member, mine in zip(few["id"], few["runs"], strict=True):
                shared = shared_runs(mine, runs, owner, len(others))
                alike = shared >= similarity * (len(mine) + sizes - shared)
                for i in np.flatnonzero(alike & (classes != own[member])).tolist():
                    old, new = classes[i], own[member]
                    if old != new:
                        links.append((member, ids[i]))
                        classes[classes == old] = new
                        own = {k: new if c == old else c for k, c in own.items()}
            yield pd.DataFrame(links, columns=["a", "b"])

    return check


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    similarity: float = SIMILARITY) -> DataFrame:
    """The class of every document: ``(doc_id, class_id)``, one row for each id.

    Documents are linked if the multisets of their five-word runs are
    ``similarity`` alike or more; a class is what links connect, named by its
    smallest id. Texts with the same runs share a class, so case and
    punctuation don't matter; texts without any word do if they are equal. A
    null text is alike to none. Rows that repeat an id count as one document.
    Ids are whole numbers.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(rows.mapInPandas(_sign, "id long, k1 long, k2 long, size long, slots binary, bands array<long>"), "signatures")
    same = signed.groupBy("k1", "k2").agg(F.min("id").alias("first"))
    entries = signed.join(same.select(F.col("first").alias("id")).distinct(), "id", "left_semi") \
        .select("id", "size", F.explode("bands").alias("band"))
    busy = entries.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    classes = bucket_classes(rows, signed, stored(entries.join(busy, "band"), "buckets"), similarity)
    return (signed.select("id", "k1", "k2").join(same, ["k1", "k2"])
            .join(classes.withColumnRenamed("id", "first"), "first", "left")
            .groupBy("id").agg(F.min(F.coalesce("class_id", "first")).alias("class_id"))
            .withColumnRenamed("id", doc_id))


def bucket_classes(rows: DataFrame, signed: DataFrame, met: DataFrame, similarity: float) -> DataFrame:
    """``(id, class_id)`` of the ids with links, from the buckets ``met(id, size, band, n)``."""
    slots = signed.select("id", "slots")
    # Stored, so that the texts needn't move to be joined with a short list.
    ids = stored(met.select("id").distinct(), "members")
    runs = stored(rows.join(ids, "id", "left_semi").mapInPandas(_number, "id long, runs array<long>"), "runs")
    pairs = stored(_with_centres(met, similarity)
                   .join(slots.select(F.col("id").alias("a"), F.col("slots").alias("slots_a")), "a")
                   .join(slots.select(F.col("id").alias("b"), F.col("slots").alias("slots_b")), "b")
                   .mapInPandas(_compare_signatures(slots_needed(similarity)), "a long, b long"), "pairs")
    links = stored(_linked(pairs, runs, similarity), "links")
    classes = connected(links)
    unsettled = stored(_unsettled(met, classes), "buckets")
    near = stored(_in_blocks(unsettled.join(slots, "id")).mapInPandas(
        _alike_by_signature(slots_needed(similarity)), "band long, id long").distinct(), "near")
    found = stored(_in_blocks(_unsettled(unsettled.join(near, ["band", "id"], "left_semi"), None).join(runs, "id"))
                   .mapInPandas(_links_between(similarity), "a long, b long"), "links")
    return classes if found.isEmpty() else connected(found.union(classes))


def _with_centres(met: DataFrame, similarity: float) -> DataFrame:
    """Each bucket's centre ``a`` and its other members ``b``, without those whose sizes rule a link out."""
    meetings = met.groupBy("id").agg(F.sum("n").alias("meetings"))
    first = F.max(F.struct("meetings", -F.col("id"), F.col("id").alias("centre"), F.col("size").alias("centre_size")))
    centres = stored(met.join(meetings, "id").groupBy("band").agg(first.alias("c"), F.count("*").alias("members"))
                     .select("band", "c.centre", "c.centre_size", "members"), "centres")
    return (with_group(met, centres, "band", "members", "id").filter("id <> centre")
            .filter(F.least("size", "centre_size") >= F.lit(similarity) * F.greatest("size", "centre_size"))
            .select(F.col("centre").alias("a"), F.col("id").alias("b")).distinct())


def _linked(pairs: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose whole texts are alike."""
    centres = stored(pairs.groupBy("a").agg(F.count("*").alias("n"))
                     .join(runs.select(F.col("id").alias("a"), F.col("runs").alias("runs_a")), "a"), "centres")
    shared = F.size(F.array_intersect("runs_a", "runs"))
    return (with_group(pairs.join(runs.withColumnRenamed("id", "b"), "b"), centres, "a", "n", "b")
            .filter(shared >= F.lit(similarity) * (F.size("runs_a") + F.size("runs") - shared)).select("a", "b"))


def _unsettled(met: DataFrame, classes: DataFrame | None) -> DataFrame:
    """The buckets with members of several classes, and whether each member is of the largest one."""
    if classes is not None:
        met = met.join(classes, "id", "left").withColumn("class_id", F.coalesce("class_id", "id"))
    met = met.select("id", "size", "band", "class_id")
    weight = F.sum(F.col("size") + TEXT_RUNS)
    kin = met.groupBy("band", "class_id").agg(F.count("*").alias("kin"), weight.alias("weight"))
    several = kin.groupBy("band").agg(F.max(F.struct("weight", "class_id")).alias("top"), F.sum("weight").alias("all"),
                                      F.sum("kin").alias("members"), F.count("*").alias("classes")).filter("classes > 1")
    blocks = [F.ceil(w / BLOCK_RUNS).cast("int") for w in (F.col("all") - F.col("top.weight"), F.col("all"))]
    about = several.select("band", F.col("top.class_id").alias("largest"), "members", blocks[0].alias("few"), blocks[1].alias("many"))
    return with_group(met, stored(about, "buckets"), "band", "members", "id") \
        .select("id", "size", "band", "class_id", "few", "many", (F.col("class_id") != F.col("largest")).alias("minor"))


def _in_blocks(members: DataFrame) -> DataFrame:
    """Every block of the smaller classes beside every block of the whole bucket, sorted for ``whole_groups``."""
    place, last = F.xxhash64("id"), F.lit(1)
    inner = members.filter("minor").withColumns({
        "inner": F.lit(True), "row": F.pmod(place, "few").cast("int"), "col": F.explode(F.sequence(F.lit(0), F.col("many") - last))})
    others = members.withColumns({
        "inner": F.lit(False), "col": F.pmod(place, "many").cast("int"), "row": F.explode(F.sequence(F.lit(0), F.col("few") - last))})
    kept = [c for c in members.columns if c in ("id", "class_id", "slots", "runs")]
    return inner.select(*BLOCK, "inner", *kept).union(others.select(*BLOCK, "inner", *kept)) \
        .repartition(*BLOCK).sortWithinPartitions(*BLOCK)


def connected(links: DataFrame) -> DataFrame:
    """``(id, class_id)`` for every id in ``links(a, b)``: the smallest id that it is connected to.

    Every node points its larger neighbours, then its smaller ones, to the
    smallest of them, until each class is a star. A node's neighbours are
    never gathered; only their smallest is computed.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")).distinct()
    while True:
        both = edges.union(edges.select("low", "id"))
        least = both.groupBy("id").agg(F.min("low").alias("least"))
        large = both.join(least, "id").filter("low > id") \
            .select(F.col("low").alias("id"), F.least("least", "id").alias("low")).distinct()
        large = stored(large, "stars")
        least = large.groupBy("id").agg(F.min("low").alias("least"))
        small = large.join(least, "id").filter("low <> least").select(F.col("low").alias("id"), F.col("least").alias("low"))
        edges = stored(small.union(least.select("id", F.col("least").alias("low"))).distinct(), "stars")
        ends = edges.select("id", F.lit(1).alias("up"), F.lit(0).alias("down")) \
            .union(edges.select("low", F.lit(0), F.lit(1)))
        linked = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if linked.filter("up > 1 or up = 1 and down = 1").isEmpty():
            return edges.withColumnRenamed("low", "class_id")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without near duplicates: of each class the row with the smallest id stays, all columns kept."""
    classes = near_duplicates(docs, doc_id, text, similarity)
    others = classes.filter(F.col(doc_id) != F.col("class_id")).select(F.col(doc_id))
    return docs.join(others, doc_id, "left_anti")
