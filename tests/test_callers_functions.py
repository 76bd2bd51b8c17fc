"""Jobs that call functions of the caller: text extractors, embedders and generators."""

from __future__ import annotations

import datetime as dt
import json
import zlib

import pytest

from claimspark.operators.retrieval import persistent
from claimspark.streaming.policy_index import read_policy_index, sync_policy_index

FILES = "path string, modificationTime timestamp, length bigint, content binary"


def arrive(spark, folder: str, *files: tuple[str, list[str], int]) -> None:
    """Land files in a binary format made up for the test: compressed JSON lists of pages."""
    rows = [(path, dt.datetime(2025, 1, day), 0, zlib.compress(json.dumps(pages).encode())) for path, pages, day in files]
    spark.createDataFrame(rows, FILES).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def sync(spark, tmp_path):
    def unpack(content: bytes) -> list[str]:
        return json.loads(zlib.decompress(content))

    def run(embedder, **kwargs) -> dict:
        files = spark.readStream.schema(FILES).parquet(f"{tmp_path}/landing")
        try:
            sync_policy_index(files, f"{tmp_path}/index", f"{tmp_path}/checkpoint", unpack, embedder, **kwargs)
        finally:
            rows = read_policy_index(spark, f"{tmp_path}/index").collect()
            run.index = {(r["path"], r["chunk_id"]): (r["text"], r["embedding"]) for r in rows}
            assert len(run.index) == len(rows)
        return run.index

    return run


def test_policy_index_follows_files_across_restarts(spark, tmp_path, sync):
    def lengths(texts: list[str]) -> list[list[float]]:
        return [[len(t)] for t in texts]

    landing, long = f"{tmp_path}/landing", " ".join(["word"] * 250)
    arrive(spark, landing, ("/a_v1.txt", ["one", "", "two"], 1), ("/b.txt", [long], 2), ("/b.txt", ["older"], 1), ("/c.md", ["no policy"], 1))
    first = sync(lengths)
    assert first[("/a_v1.txt", 0)] == ("one two", [7.0]) and len(first) == 4
    assert sync(lengths) == first
    # Files that arrive again replace all their chunks, also by none.
    arrive(spark, landing, ("/b.txt", ["short"], 3), ("/a_v1.txt", [], 3), ("/d.txt", ["new"], 3))
    assert sync(lengths) == {("/b.txt", 0): ("short", [5.0]), ("/d.txt", 0): ("new", [3.0])}


def test_failing_embedder_leaves_nothing_of_new_files(spark, tmp_path, sync):
    def broken(texts: list[str]) -> list[list[float]]:
        raise ConnectionError("made up for the test")

    def ones(texts: list[str]) -> list[list[float]]:
        return [[1.0] for _ in texts]

    arrive(spark, f"{tmp_path}/landing", ("/a.txt", ["one"], 1))
    before = sync(ones)
    arrive(spark, f"{tmp_path}/landing", ("/a.txt", ["two"], 2), ("/b.txt", ["three"], 2))
    with pytest.raises(Exception, match="made up for the test"):
        sync(broken, wait=0.0)
    assert sync.index == before
    assert sync(ones) == {("/a.txt", 0): ("two", [1.0]), ("/b.txt", 0): ("three", [1.0])}


def test_embedder_gets_three_attempts():
    calls = []

    def fails(times: int):
        def embed(texts: list[str]) -> list[list[float]]:
            calls.append(texts)
            if len(calls) <= times:
                raise ConnectionError
            return [[0.0]]

        return persistent(embed, wait=0.0)

    assert fails(2)(["x"]) == [[0.0]] and len(calls) == 3
    calls.clear()
    with pytest.raises(ConnectionError):
        fails(3)(["x"])
    assert len(calls) == 3
