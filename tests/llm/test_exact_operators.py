"""Exact duplicates, ranked search and vector codes against plain computations on rows made up for each test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from claimspark.llm import queries
from claimspark.llm.codes import PARTS, assign, codebooks_digest, compressed, grow
from claimspark.llm.ranking import RANGE, Shard, ranked_documents
from claimspark.llm.recipes import LONGEST, chunks, exact_duplicates, identifier

DOCS = "doc_id long, text string, id string, recipe string"


@pytest.fixture(scope="module")
def docs(spark):
    """Short, long, null, empty and repeated texts, long ones that differ in one place, and columns whose names operators use."""
    rng = random.Random(5)

    def words(n: int) -> str:
        return " ".join(rng.choices(["claim", "Claim", "paid", "für", "código", "x-ray", "MRI", "a", "the", "9", "é"], k=n))

    long = words(30_000)
    texts = [words(rng.randint(1, 60)) for _ in range(80)] + [long, long[:-1] + "!", "?" + long, long, None, "", "", " ", "a", "A"]
    texts += texts[:10]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3])]
    return spark.createDataFrame([(i, t, "other", None) for i, t in rows], DOCS)


def test_exact_duplicates_are_equal_texts(spark, docs):
    rows = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    size, keep = Counter(t for _, t in rows), {}
    for i, t in rows:
        keep[t] = max(i, keep.get(t, i))
    want = Counter((i, keep[t], size[t], keep[t] == i, hashlib.sha256(t.encode()).hexdigest()) for i, t in rows)
    assert Counter(map(tuple, exact_duplicates(docs).collect())) == want
    assert exact_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_shared_identifiers_are_noticed(docs):
    def poor(chunk: bytes, attempt: int) -> bytes:
        return identifier(chunk, attempt)[:1] if attempt == 0 else identifier(chunk, attempt)

    assert Counter(exact_duplicates(docs, identify=poor).collect()) == Counter(exact_duplicates(docs).collect())


def test_chunks_are_the_text_and_recur_after_an_edit():
    content = random.Random(2).randbytes(2_500_000)
    parts = chunks(content)
    assert b"".join(parts) == content and max(map(len, parts)) <= LONGEST
    edited = chunks(content[:1_000_000] + b"new" + content[1_000_000:])
    assert len(set(parts) - set(edited)) <= 3
    assert chunks(b"") == [] and chunks(b"\0" * 200_000) == [b"\0" * LONGEST] * 3 + [b"\0" * (200_000 - 3 * LONGEST)]


def plain_ranking(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    def terms(text: str | None) -> Counter:
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found)

    counted = [(i, terms(t)) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = set()
    for item, text in items:
        scores = []
        for doc, c in counted:
            m = 75 + 25 * c.total() * n_docs // max(1, n_terms)
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, times in terms(text).items() if c[t])
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_ranking_is_that_of_all_scores(spark, docs):
    items = [(1, "the MRI of the claim"), (2, "código"), (3, "unknown"), (4, None), (5, ""), (None, "x-ray 9 9"), (2, "código")]
    asked = spark.createDataFrame([(*r, 0) for r in items], "item_id int, text string, rank int")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    for k in (3, 500):
        assert set(map(tuple, ranked_documents(docs, asked, k).collect())) == plain_ranking(rows, items, k)
    none = spark.createDataFrame([], DOCS)
    assert ranked_documents(none, asked).count() == 0 and ranked_documents(docs, asked.limit(0)).count() == 0


def test_skipping_ranges_of_documents_loses_none():
    rng = np.random.default_rng(4)
    size, terms = 5 * RANGE + 7, 12
    counts = rng.poisson(np.linspace(0.01, 2, terms), (size, terms)) * rng.integers(1, 9, (size, 1))
    counts[RANGE:3 * RANGE] = np.minimum(counts[RANGE:3 * RANGE], 1)
    ids, lengths = rng.permutation(size), counts.sum(axis=1) + 5
    term, doc = np.nonzero(counts.T)
    shard = Shard(ids, lengths, (counts > 0).sum(axis=0), doc, counts[doc, term], size, int(lengths.sum()))
    norm = 75 + 25 * lengths * size // lengths.sum()
    points = np.where(counts > 0, 10 ** 9 * counts // (1000 * counts + 12 * norm[:, None]), 0)
    for _ in range(30):
        query = [(int(t), int(rng.integers(0, 3000))) for t in rng.choice(terms, rng.integers(1, terms), replace=False)]
        total = sum(points[:, t] * w for t, w in query)
        want = sorted((-s, i) for s, i in zip(total.tolist(), ids.tolist(), strict=True) if s)[:20]
        places, scores = shard.search(query, 20)
        assert sorted(zip((-scores).tolist(), ids[places].tolist(), strict=True)) == want


def plain_codes(vectors: np.ndarray, entries: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = np.stack(np.split(vectors, PARTS, axis=1))
    books = parts[:, :entries].copy()
    for turn in range(rounds + 1):
        gaps = ((parts[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        codes = gaps.argmin(axis=2)
        if turn < rounds:
            for p in range(PARTS):
                for e in range(books.shape[1]):
                    if (codes[p] == e).any():
                        books[p, e] = parts[p][codes[p] == e].sum(axis=0) // (codes[p] == e).sum()
    return codes.T, gaps.min(axis=2).sum(axis=0), books


@pytest.mark.parametrize("size", [3, 700])
def test_codes_are_those_of_plain_rounds(spark, size):
    rng = np.random.default_rng(size)
    # Few different values make ties, equal parts and entries that nothing is nearest to.
    vectors = np.where(rng.random((size, 1)) < 0.3, rng.integers(-2, 3, (size, 24)), rng.integers(-3000, 3000, (size, 24)))
    rows = [(i, v.tolist(), None if i % 3 else "a") for i, v in enumerate(vectors)]
    odd = [(-1, None, "b"), (-2, [], "b"), (size, [1] * 23, "b"), (size, [1] * 32, "b")]
    made = spark.createDataFrame(rows + odd, "id long, vector array<long>, code_of string").repartition(5)
    codes, books = compressed(made)
    want_codes, want_errors, want_books = plain_codes(vectors, 16, 6)
    assert np.array_equal(books, want_books)
    got = {r["id"]: (r["code"], r["error"], r["code_of"]) for r in codes.collect()}
    assert got == {i: ("".join(f"{c:02x}" for c in want_codes[i]), want_errors[i], rows[i][2]) for i in range(size)}
    assert codebooks_digest(books) == hashlib.sha256(",".join(str(x) for x in want_books.ravel()).encode()).hexdigest()


def test_no_vectors_have_no_codes(spark):
    codes, books = compressed(spark.createDataFrame([], "id long, vector array<long>"))
    assert codes.count() == 0 and books.size == 0


def test_far_balls_are_owned_as_a_whole():
    rng = np.random.default_rng(1)
    parts = np.concatenate([rng.integers(0, 50, (500, 4)), rng.integers(9000, 9050, (500, 4))])
    tree = grow(parts)
    assert sorted(tree.place.tolist()) == list(range(1000)) and np.array_equal(tree.sums[0], parts.sum(axis=0))
    balls, owners, single, _ = assign(tree, np.array([[0, 0, 0, 0], [9000, 9000, 9000, 9000]]))
    assert len(single) == 0 and len(balls) < 10 and {0, 1} == set(owners.tolist())


def test_errors_add_up_over_equal_labels(spark, odd_dir):
    labels = {r["vec_id"]: r["label"] for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()}
    rows = queries.vector_codes(spark, odd_dir).collect()
    total = Counter()
    for r in rows:
        total[labels[r["vec_id"]]] += r["error"]
    assert rows and all(r["label_error"] == total[labels[r["vec_id"]]] for r in rows)


def test_benchmark_ranking_is_that_of_all_scores(spark, odd_dir):
    docs, items = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    want = plain_ranking([(r["doc_id"], r["text"]) for r in docs.collect()], [(r["item_id"], r["text"]) for r in items.collect()], 20)
    assert set(map(tuple, queries.ranked_for_benchmark(spark, odd_dir).collect())) == want
