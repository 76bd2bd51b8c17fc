"""Corpus operators against plain computations on rows made up for each test."""

from __future__ import annotations

import datetime as dt
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimspark.llm import archive, fingerprints, licences, mixing, neardups, packing, pseudonyms, queries, topk, toxicity
from claimspark.llm.common import shingle_counts
from claimspark.llm.maintext import main_text

DOCS = "doc_id long, text string, source string, size string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with copies, edits, a very long one, nulls, blanks, repeated rows and a column whose name operators use."""
    rng = random.Random(1)
    base = [words(rng, rng.randint(5, 400)) for _ in range(60)]
    rows = [(i, " ".join(w), f"s{i % 3}") for i, w in enumerate(base)]
    for i in range(12):
        edited = list(base[0]) + words(rng, 40)
        edited[rng.randrange(len(edited))] = "edited"
        rows.append((100 + i, " ".join(edited), "s0"))
    rows += [(200, None, None), (201, "", "s1"), (202, " \n ", "s1"), (203, " ".join(words(rng, 30_000)), "s2"),
             (204, rows[5][1].upper() + "!", "s1"), (7, rows[7][1], "s1"), (205, "one", None)]
    return spark.createDataFrame([(*r, "other") for r in rows], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_are_those_of_all_pairs(docs, none):
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    runs = {i: shingle_counts(t) for i, t in rows.items() if t is not None}
    parent = {i: i for i in rows}

    def top(i: int) -> int:
        return i if parent[i] == i else top(parent[i])

    for i in runs:
        for j in runs:
            alike = neardups.overlap(runs[i], runs[j]) >= 0.8 or rows[i] == rows[j]
            if i < j and alike and top(i) != top(j):
                parent[max(top(i), top(j))] = min(top(i), top(j))
    got = {r["doc_id"]: r["class_id"] for r in neardups.near_duplicates(docs).collect()}
    assert got == {i: top(i) for i in rows}
    assert got[204] == 5 and got[200] == 200
    kept = neardups.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(got.values())
    assert neardups.near_duplicates(none).count() == 0


def test_links_between_members_that_are_no_centres_are_found(spark):
    rng = random.Random(8)
    texts = [words(rng, 100) for _ in range(40)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(40, " ".join(texts[30] + ["more"])), (41, " ".join(texts[39] + ["more"]))]
    made = spark.createDataFrame(rows, "id long, text string")
    signed = made.mapInPandas(neardups._sign, "id long, k1 long, k2 long, size long, slots binary, bands array<long>").checkpoint()
    bucket = signed.select("id", "size", F.lit(1).cast("long").alias("band"), F.lit(42).cast("long").alias("n"))
    got = {r["id"]: r["class_id"] for r in neardups.bucket_classes(made, signed, bucket, 0.8).collect()}
    assert got == {30: 30, 40: 30, 39: 39, 41: 39} or got == {40: 30, 41: 39}


def test_signatures_agree_as_often_as_multisets_overlap():
    rng = np.random.default_rng(3)
    share = []
    for _ in range(40):
        items = rng.integers(0, 2 ** 63, 60).astype(np.uint64)
        a, b = (np.sort(items[:45]), rng.integers(1, 9, 45)), (np.sort(items[15:]), rng.integers(1, 9, 45))
        same = np.equal(*neardups.bag_signatures([a, b], 500)).mean()
        share.append(same - neardups.overlap(a, b))
    assert abs(np.mean(share)) < 0.01


def test_connected_follows_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100)], "a long, b long")
    got = {r["id"]: r["class_id"] for r in neardups.connected(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_pseudonyms_keep_formats_and_links():
    key = b"made up for the test"
    # All values are made up.
    text = "4111 1111 1111 1111, ann.b@mail.example.org, +1 (212) 555-0123, 10.1.2.3, 2020-02-29, 123-45-6789, GB82WEST12345698765432"
    new, n = pseudonyms.pseudonymise(text, key)
    card, mail, phone, ip, day, ssn, account = new.split(", ")
    assert n == 7 and not set(new.split(", ")) & set(text.split(", "))
    digits = card.replace(" ", "")
    assert pseudonyms.luhn_digit(digits[:-1]) == digits[-1] and card[4] == " "
    assert mail.endswith(".org") and phone.startswith("+1 (") and max(map(int, ip.split("."))) < 256
    assert dt.date.fromisoformat(day) and len(ssn) == 11 and account[2:4] == pseudonyms._account_check("GB", account[4:])
    assert pseudonyms.pseudonymise(f"x {text}", key)[0] == f"x {new}"
    for clean in (None, "", "version 4.0 of 1,000", "4111 1111 1111 1112", "2021-02-29", "a = b: 12"):
        assert pseudonyms.pseudonymise(clean, key) == (clean, 0)


def test_phone_numbers_of_any_area_get_pseudonyms():
    # All numbers are made up.
    for number in ("+1 (017) 555-7713", "(117) 555-7713", "017-555-7713"):
        new, n = pseudonyms.pseudonymise(f"call {number}%%", b"made up for the test")
        assert n == 1 and number not in new and len(new) == len(number) + 7


def test_values_are_found_before_further_digits():
    # All values are made up.
    for value, after in (("4111 1111 1111 1111", " 12/27"), ("4111111111111111", " 123"), ("4111-1111-1111-1111", "-2027-12"),
                         ("BE68 5390 0754 7034", " EUR 20"), ("+1 (212) 555-0123", " 2024")):
        new, n = pseudonyms.pseudonymise(value + after, b"made up for the test")
        assert n == 1 and new.endswith(after) and value not in new
        assert new == pseudonyms.pseudonymise(value, b"made up for the test")[0] + after


def test_permutation_is_one_to_one():
    assert sorted(pseudonyms.permute(i, 1000, b"k", "t") for i in range(1000)) == list(range(1000))
    assert sorted(mixing.permuted(np.arange(777), 777, 5).tolist()) == list(range(777))


def test_mix_meets_targets(docs, none):
    mix = mixing.Mix(docs, block_words=64)
    rows = mix.taken().collect()
    sizes = Counter()
    for r in docs.collect():
        sizes[r["source"]] += len((r["text"] or "").split())
    assert len(rows) == docs.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    by_target = Counter()
    for r in rows:
        by_target[r["target"], r["source_size"]] += r["taken"]
    assert sum(t for t, _ in by_target) == pytest.approx(sum(sizes.values()))
    for (target, size), taken in by_target.items():
        assert abs(taken - target) <= max(0.05 * target, size / 32 * 2, 3)
    texts = mix.texts()
    assert texts.columns == docs.columns
    assert sum(len(r["text"].split()) for r in texts.collect()) == sum(r["taken"] for r in rows)
    assert mixing.Mix(none).taken().count() == 0
    assert mixing.share_targets([100, 10, 10], [1, 2, 3]) == pytest.approx([60, 30, 30])


def test_mix_keeps_documents_whole(spark):
    rng = random.Random(9)
    texts = {i: " ".join(words(rng, 50 if i % 2 else 700)) + "\n" for i in range(60)}
    made = spark.createDataFrame([(i, t, "small" if i < 6 else "large") for i, t in texts.items()], "doc_id long, text string, source string")
    alone = mixing.Mix(made.filter("source = 'large'")).texts().collect()
    assert {r["doc_id"]: r["text"] for r in alone} == {i: t for i, t in texts.items() if i >= 6} and len(alone) == 54
    # Between its sources the mix takes passes in part; each has a beginning and an end, which may cut a document.
    mixed = mixing.Mix(made, {"small": 1, "large": 30}).texts().collect()
    assert {r["source"] for r in mixed} == {"small", "large"}
    assert sum(r["text"] != texts[r["doc_id"]] for r in mixed) <= 4 and all(r["text"] in texts[r["doc_id"]] for r in mixed)


def test_shards_and_permutation_decide_what_is_drawn(spark):
    rng = random.Random(3)
    texts = {i: " ".join(words(rng, 300)) for i in range(80)}
    made = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in texts.items()] + [(0, texts[1], "a"), (0, texts[0], "a")],
                                 "doc_id long, text string, source string")
    mix = mixing.Mix(made, {"a": 1, "b": 3}, shards=8)
    rows = mix.shards().collect()
    by_shard = Counter((r["_shard"], r["source"]) for r in rows)
    assert {shard for shard, _ in by_shard} == set(range(8))
    drawn = Counter({(r["shard"], r["source_no"]): r["n"] for r in mix.drawn().groupBy("shard", "source_no").count().toDF("shard", "source_no", "n").collect()})
    assert drawn == Counter({(i, j): int(n) for (i, j), n in np.ndenumerate(mix.dealt) if n})
    # Both texts of the repeated id are themselves.
    assert all(r["text"] in (texts[r["doc_id"]], texts[1]) or r["text"] in texts[r["doc_id"]] or r["text"] in texts[1] for r in rows)
    taken = [{(r["doc_id"], r["size"]): r["taken"] for r in m.taken().collect()} for m in (mix, mixing.Mix(made, {"a": 1, "b": 3}, shards=1))]
    assert taken[0] != taken[1] and sum(taken[0].values()) > 0
    whole = sum(r["text"] in (texts[r["doc_id"]], texts[1]) for r in rows)
    assert whole > 0.6 * len(rows)


@pytest.mark.parametrize(("counts", "blocks"), [([3, 0, 4, 2], 5), ([1], 9), ([5, 5], 5), ([0, 7], 3), ([0], 4), ([2, 2, 2], 100)])
def test_passes_repeat_no_block(counts, blocks):
    found = mixing.lay_out(counts, blocks, "x", 1)
    seen = Counter((turn, b) for _, turn, first, n in found for b in range(first, first + n))
    assert all(n == 1 for n in seen.values()) and all(0 <= b < blocks for _, b in seen)
    assert Counter({shard: 0 for shard in range(len(counts))} | dict(Counter(s for s, _, _, n in found for _ in range(n)))) == Counter(dict(enumerate(counts)))
    full = sum(counts) // blocks
    assert all((turn, b) in seen for turn in range(full) for b in range(blocks))


def test_single_blocks_are_permuted(spark):
    found = mixing.lay_out([40, 25], 50, "x", 1)
    assert all(n == 1 for *_, n in found) and sum(abs(a[2] - b[2]) == 1 for a, b in zip(found, found[1:])) < 10
    assert mixing.lay_out([40, 25], 50, "x", 1, 30, 60).tolist() == found[30:60].tolist()
    # A pass in part takes documents from all over its source, not one stretch of neighbours.
    rng = random.Random(4)
    made = spark.createDataFrame([(i, " ".join(words(rng, 300)), "a" if i < 100 else "b") for i in range(200)], "doc_id long, text string, source string")
    mix = mixing.Mix(made, {"a": 1, "b": 3}, shards=1)
    taken = {r["doc_id"]: r["taken"] for r in mix.taken().collect()}
    line = [taken[r["id"]] for r in mix.places.filter("source_no = 0").orderBy("start").collect()]
    assert sum(line) == 15000 and sum(n not in (0, 300) for n in line) <= 1
    assert sum((a > 0) != (b > 0) for a, b in zip(line, line[1:])) > 20
    # Within a shard, the sources are mixed too.
    order = [r["source"] for r in mix.shards().orderBy("_place").collect()]
    assert sum(a != b for a, b in zip(order, order[1:])) > 30


def test_packing_is_gapless_and_keeps_tokens(docs, none):
    folder = os.environ["TOKENIZER_DIR"]
    rows = packing.pack_documents(docs.filter("doc_id <> 7"), folder).collect()
    tokens = packing.Tokens(folder)
    for r in docs.filter("doc_id <> 7").collect():
        pieces = sorted((p for p in rows if p["doc_id"] == r["doc_id"]), key=lambda p: p["piece"])
        ids = [i for p in pieces for i in p["ids"]]
        assert ids == [*tokens.tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        assert all(p["length"] == 2048 for p in pieces[1:])
        assert pieces[0]["ids_crc32"] == zlib.crc32(np.array(pieces[0]["ids"], "<u4").tobytes())
    ends = Counter()
    for p in sorted(rows, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends[p["sequence_id"]]
        ends[p["sequence_id"]] += p["length"]
    assert max(ends.values()) <= 2048
    assert packing.pack_documents(none, folder).count() == 0


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(2)
    lengths = [rng.randint(1, 50) for _ in range(300)]
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms[rooms.index(min(fits))] -= n
        else:
            rooms.append(50 - n)
    assert packing.best_fit(lengths, 50)[2] == len(rooms)


@pytest.mark.parametrize("text", ["it's 5_x __ a  b\n\n c ", "naïve café² ½ — “x”…", "日本語 テスト", "a\x85b\xa0c \x1c", "<|endoftext|> 'S 's!!'s"])
def test_words_have_the_tokens_of_the_whole_text(text):
    tokens = packing.Tokens(os.environ["TOKENIZER_DIR"])
    assert tokens.of(text) == tokens.whole(text)


def test_top_products_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(0, 1, 6).round(1)]) for i in range(300)]
    rows += [(400, None), (401, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (402, [float("nan")] * 6), (50, rows[50][1]), (403, [1.0])]
    made = spark.createDataFrame(rows, "id long, v array<float>").select("id", topk.whole_numbers(F.col("v")).alias("vector"))
    got = topk.top_inner_products(made.filter("id % 50 = 0"), made, 5).collect()
    whole = [(r["id"], np.array(r["vector"])) for r in made.filter("size(vector) = 6").collect()]
    for q, v in {i: v for i, v in whole if i % 50 == 0}.items():
        best = sorted((-int(v @ w), i) for i, w in whole if i != q)[:5]
        assert [(-r["score"], r["id"]) for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == best


def test_fingerprints_follow_order_and_edits(spark, docs, none):
    rng = random.Random(5)
    a = words(rng, 600)
    rows = [(1, " ".join(a)), (2, " ".join(a)), (3, " ".join(a[:590] + ["new"] + a[590:])), (4, " ".join(a[300:] + a[:300])),
            (5, " ".join(words(rng, 600))), (6, ""), (7, None)]
    got = spark.createDataFrame(rows, "i long, t string").select("i", fingerprints.slots(F.col("t")).alias("f"))
    first = got.filter("i = 1").select(F.col("f").alias("g"))
    like = {r["i"]: r["n"] for r in got.crossJoin(first).select("i", fingerprints.likeness(F.col("f"), F.col("g")).alias("n")).collect()}
    assert like[2] == 1 and like[3] > 0.8 and 0.2 < like[4] < 0.9 and like[5] < 0.1 and like[6] == like[7] < 0.1
    assert fingerprints.edit_sensitivity(docs).count() == docs.count() and fingerprints.edit_sensitivity(none).count() == 0


def test_main_text_leaves_out_what_stands_aside():
    page = """<body class="has-sidebar"><header>Site</header><div id="cookie-notice">We use cookies, many, of them.</div>
        <div class=content><h1>Title</h1><p>One, two &amp; three<p>Four <a href=x>five</a>,<br>six.</div>
        <div class="sidebar"><p>Read, this, too.</div><section id=comments><p>I, a reader, say.</section>
        <script>"</p>"</script><footer>End</footer>"""
    assert main_text(page) == "Title\nOne, two & three\nFour five, six."
    assert [main_text(t) for t in (None, "", "plain", "<!-- x", "<div class=ad>x</div>")] == ["", "", "plain", "", ""]


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'>{}{}</div>",
    "<div class='elementor-widget-container'>{}</div><div class='elementor-widget-container'>{}</div><p>End</p>",
    "<form id=aspnetForm>{}{}</form>",
    "<div><p><span class='widget-text'>{}{}</span></div>",
    "<div class='has-comments'><h1>Title</h1>{}{}<div class=comments>" + "<p>I, a reader, say this, too." * 90 + "</div></div>",
])
def test_main_text_is_found_in_elements_with_misleading_names(page):
    first, second = "One, two, three and more words. " * 9, "Four, five, six and more words. " * 9
    marked = (first, second) if "span" in page else (f"<p>{first}</p>", f"<p>{second}</p>")
    got = main_text("<body><div class=sidebar><p>Read this.</div>" + page.format(*marked))
    assert first.strip() in got and second.strip() in got and "reader" not in got


@pytest.mark.parametrize("page", ["<article>{}</article>", "<div class=post>{}</div>", "{}"])
def test_main_text_keeps_short_sections_beside_a_long_one(page):
    long = "".join(f"<p>Paragraph {i}, with some, more, words, and, commas, in, it. {'Text ' * 60}" for i in range(20))
    rest = "<section><p>Closing words.<p>The end.</section><table><tr><td>Cell</table><blockquote>Quote</blockquote><pre>code</pre><h4>Head</h4>"
    links = "<ul><li><a href=x>Another page</a><li><a href=y>One more page</a></ul>"
    got = main_text("<body>" + page.format(f"<section>{long}</section>{rest}") + links).split("\n")
    assert got[20:] == ["Closing words.", "The end.", "Cell", "Quote", "code", "Head"]


def test_archive_round_trip(spark, tmp_path):
    same = "<p>" + "é" * 100
    trap = "WARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9
    rows = [(3, "http://www.a.example/x y", same), (1, "http://b.example/", same), (2, None, "short"), (4, "http://c.example", "short"),
            (5, "http://a.example/x y", trap), (6, "http://[bad", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    made = archive.write_archive(pages, str(tmp_path / "archive"))
    got = {r["page_id"]: r for r in archive.captures(spark, made).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {i: ("revisit", 1) if i == 3 else ("response", None) for i in range(1, 7)}
    assert all(got[i]["payload_bytes"] == len((html or "").encode()) for i, _, html in rows)
    assert archive.read_payload(spark, made, archive.find_captures(spark, made, "http://b.example")[0]).decode() == same


def test_revisits_are_resolved_through_many_blocks(spark, tmp_path):
    """Repeated ids and addresses, no address, an address longer than a key, and blocks of three captures."""
    rng = random.Random(4)
    texts = [" ".join(words(rng, 10 + i)) + "é" * 60 for i in range(12)]
    urls = [None, "", "http://a.example/" + "x" * 3000, *(f"http://www.h{i}.example/p" for i in range(9))]
    rows = [(i, rng.choice(urls), rng.choice(texts)) for i in range(150)] + [(7, urls[3], "other " * 30), (7, urls[3], "other " * 30)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    made = archive.write_archive(pages, str(tmp_path / "archive"), block_lines=3)
    assert spark.read.parquet(made.directory).count() > 40
    least = {t: min(i for i, _, u in rows if u == t) for _, _, t in rows}
    want = sorted((i, archive.url_key(u), len(t.encode()), -1 if least[t] == i else least[t]) for i, u, t in rows)
    got = archive.captures(spark, made).collect()
    assert sorted((r["page_id"], r["key"], r["payload_bytes"], -1 if r["refers_to"] is None else r["refers_to"]) for r in got) == want
    for url in urls[2:5]:
        assert [c["page_id"] for c in archive.find_captures(spark, made, url)] == sorted(i for i, u, _ in rows if u == url)


def test_empty_tables_give_an_archive_without_captures(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive.captures(spark, archive.write_archive(pages, str(tmp_path / "archive"))).count() == 0


def test_notices_are_found_where_they_stand():
    known = licences.Notices(licences.NOTICES)
    text = "Intro words. Released under the MIT License.\nMore text and Licensed under the Apache License, Version 2.0. Released under the MIT License."
    hits = known.find(text, 0.85)
    assert [h[0] for h in hits] == ["MIT", "Apache-2.0", "MIT"]
    assert text[hits[1][2]:hits[1][3]] == "Licensed under the Apache License, Version 2.0"
    assert [known.find(t, 0.85) for t in (None, "", "the license of a version under apache skies")] == [[], [], []]
    values = random.Random(6).sample(range(100), 40)
    chain = [values[i] for i in licences.longest_increasing(values)]
    assert chain == sorted(chain)


@pytest.mark.parametrize(("text", "name"), [
    ("licensed under the GNU General Public License, version 2", "GPL-2.0"),
    ("licensed under the GNU General Public License, version 3", "GPL-3.0"),
    ("licensed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1"),
    ("under the GNU Lesser General Public License v3.0", "LGPL-3.0"),
    ("under the GNU Affero General Public License, version 3", "AGPL-3.0"),
    ("Creative Commons Attribution-ShareAlike 4.0 International", "CC-BY-SA-4.0"),
    ("Licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
    ("Licensed under CC BY-ND 3.0", "CC-BY-ND-3.0"),
    ("released under the BSD 3-Clause License", "BSD-3-Clause"),
    ("subject to the Mozilla Public License, Version 2.0", "MPL-2.0"),
    ("licensed under the Apache License, Version 1.1", None),
])
def test_versions_and_variants_of_licences_are_told_apart(text, name):
    hits = licences.Notices(licences.known_notices()).find(f"This work is {text}. More words follow.", 0.85)
    assert [h[0] for h in hits] == ([name] if name else [])


def test_whole_licences_are_covered():
    known = licences.Notices(licences.known_notices())
    for path in licences.TEXTS.glob("*.txt"):
        whole = path.read_text()
        name, coverage, start, end = max(known.find(f"Some words before. {whole} And some after.", 0.85), key=lambda h: h[3] - h[2])
        assert (name, coverage) == (path.stem, 1) and end - start > 0.95 * len(whole)
    # The licence with an additional restriction in its title is another one.
    other = (licences.TEXTS / "GPL-3.0.txt").read_text().replace("GNU GENERAL", "GNU AFFERO GENERAL", 1)
    assert "GPL-3.0" not in {h[0] for h in known.find(other, 0.85)}


def test_severity_on_held_out_documents(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        grade = i % 3
        text = words(rng, 80) + [rng.choice(["vileness", "vilely", "vilest"]) for _ in range((0, 1, 8)[grade])]
        rng.shuffle(text)
        rows.append((i, " ".join(text), grade))
    made = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.fit_severity(made, made.filter("doc_id < 400").select("doc_id", "grade"))
    assert model.thresholds == sorted(model.thresholds) and len(model.thresholds) == 2
    held = made.filter("doc_id >= 400").select("grade", toxicity.severity(model, F.col("text")).alias("s")).collect()
    assert sum(r["grade"] == r["s"]["grade"] for r in held) > 0.9 * len(held)
    assert model.score(None) == model.score("") == 0
    assert toxicity.fit_severity(made, made.limit(0).select("doc_id", "grade")).thresholds == [1.0]


@pytest.mark.parametrize(("part", "kept"), [
    ("<header><h1>Title</h1><p>Standfirst</p></header>", "Title\nStandfirst"),
    ("<h2 id=search>Search</h2>", "Search"),
    ("<section id=share-prices><p>Prices rose.</p></section>", "Prices rose."),
    ("<ul class=social-policy><li>Housing</ul><p class=byline>By A. Writer</p>", "Housing\nBy A. Writer"),
    ("<p>Press the <span class=menu-item>File</span> key", "Press the File key"),
    ("<section id=discussion><p>We discuss.</p></section>", "We discuss."),
    ("<div class='site-ad'>Buy</div><div hidden>No</div><nav>Menu</nav>", ""),
])
def test_main_text_keeps_all_parts_of_an_article(part, kept):
    long = "A long paragraph, with some commas, tells the story. " * 3
    readers = "".join(f"<p>{long}{i}</p>" for i in range(20))
    page = f"<header>Site</header><article>{part}<p>{long}</p></article><div id=discussion>{readers}</div><footer>End</footer>"
    assert main_text(page) == f"{kept}\n{long}".strip()


def test_deeply_nested_pages_take_no_longer_than_flat_ones():
    start = time.process_time()
    text = main_text("<div>deep, " * 8000 + "</b></section>" * 8000)
    assert text.count("deep,") == 8000 and time.process_time() - start < 2


def test_small_partitions_are_packed_together(spark):
    made = spark.createDataFrame([(i, "word " * 100) for i in range(200)], "doc_id long, text string")
    found = [packing.pack_documents(made.repartition(n), os.environ["TOKENIZER_DIR"]).select("sequence_id").distinct().count() for n in (1, 50)]
    assert found[0] == found[1]


def test_pseudonym_key_is_random_and_kept(spark):
    key = queries.pseudonym_key(spark)
    assert len(key) == 64 and queries.pseudonym_key(spark) == key
    spark.conf.set("spark.claimspark.pseudonymKey", "made up for the test")
    try:
        assert queries.pseudonym_key(spark) == b"made up for the test"
    finally:
        spark.conf.unset("spark.claimspark.pseudonymKey")


def test_pipeline_keeps_clean_documents_and_packs_what_it_keeps(spark, sf001):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    seen = [docs]
    for name, stage in pipeline.STAGES:
        seen.append(stage(spark, seen[-1], sf001).checkpoint())
        if name != "sequences":
            assert seen[-1].columns == docs.columns
    toxic = {r["doc_id"] for r in spark.read.parquet(f"{sf001}/labels.parquet").filter("toxic = 1").collect()}
    clean, single, safe, mixed, packed = ([r["doc_id"] for r in df.select("doc_id").collect()] for df in seen[1:])
    assert not toxic & set(clean) and len(clean) > 0.8 * (docs.count() - len(toxic))
    assert set(single) < set(clean) and sorted(safe) == sorted(single) and set(packed) == set(mixed) <= set(safe)
