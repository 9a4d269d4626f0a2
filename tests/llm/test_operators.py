"""Every operator against a brute-force version on small, odd rows. All texts and secrets are made up for the tests."""

import decimal
import json
import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
import tokenizers
import xxhash
from pyspark.sql import functions as F

from caretrail.llm import (
    bytepair, components, contamination, credentials, fertility, licenses, sharding, simhash, tokenfiles, toxicity)
from caretrail.llm.toolcalls import canonical_json, chat_messages
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, white space only, one word, very long, repeated and nearly equal texts."""
    rng = random.Random(5)
    base = words(rng, 400).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (10, 200, 399)]
    return [None, "", " \n\t", "one", "one", words(rng, 30_000), " ".join(base), " ".join(base).upper(), *near,
            "é à ü\x85x\xa0y", "İstanbul ΟΔΟΣ. ½a²", *(words(rng, 50) for _ in range(30))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(
        [(i, t, "en" if i % 3 else None, f"s{i % 2}", len(t or ""), "kept") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text.encode().lower().decode())
    shingles = [" ".join(found[i:i + 3]) for i in range(len(found) - 2)] or ([" ".join(found)] if found else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest reachable node of each, by plain search."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_near_duplicates_match_all_pairs(docs, texts, nothing):
    prints = [plain_fingerprint(t or "") for t in texts]
    close = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in found.items()} == dict(enumerate(prints))
    assert {i: r["component_id"] for i, r in found.items()} == groups(range(len(texts)), close)
    assert simhash.near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("radius", [0, 2, 3, 4])
def test_bit_sliced_links_connect_what_all_pairs_connect(radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(-2**63, 2**63 - 1, 12)
    flips = np.uint64(1) << rng.integers(0, 64, (12, 90, 2), np.uint64)
    alone = rng.integers(-2**63, 2**63 - 1, 30)
    prints = rng.permutation(np.unique(np.concatenate([
        (centres[:, None] ^ (flips[..., 0] ^ flips[..., 1]).view(np.int64)).ravel(), alone, alone ^ (-2**63 + 1)])))
    unit = np.sort(rng.integers(0, 3, len(prints)))
    near = [(i, j) for i in range(len(prints)) for j in range(i)
            if unit[i] == unit[j] and ((int(prints[i]) ^ int(prints[j])) % (1 << 64)).bit_count() <= radius]
    at = {int(p): i for i, p in enumerate(prints)}
    a, b = simhash.spanning_links(unit, prints, radius)
    assert groups(at.values(), [(at[int(x)], at[int(y)]) for x, y in zip(a, b)]) == groups(at.values(), near)


def test_hot_buckets_are_cut_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    rng = random.Random(1)
    bits = [*range(25, 64), 0]
    prints = [p - (p >> 63 << 64) for p in {(1 << rng.choice(bits)) | (1 << rng.choice(bits)) for _ in range(120)}]
    near = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3]
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    assert groups(prints, map(tuple, links.collect())) == groups(prints, near)


def test_connected_components_of_a_long_chain_and_a_star(spark):
    order = random.Random(2).sample(range(200), 200)
    edges = list(zip(order, order[1:])) + [(500, i) for i in range(501, 600)] + [(7, 7)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    nodes = {n for e in edges for n in e}
    assert {r["node"]: r["root"] for r in found.collect() if r["node"] != r["root"]} == {
        n: r for n, r in groups(nodes, edges).items() if n != r}


def test_licence_notices(spark, nothing):
    cases = {
        "Released under the GNU Lesser General Public License, version 2.1": ({"gpl", "lgpl-2.1"}, {"gpl"}),
        "MIT License. mit license!": ({"mit"}, {"mit"}),
        "SPDX-License-Identifier: Apache-2.0": ({"apache-2.0"}, set()),
        "// SPDX-License-Identifier: MIT": ({"mit"}, set()), "# SPDX-License-Identifier: ISC": ({"isc"}, set()),
        "SPDX-License-Identifier: Zlib": ({"zlib"}, set()), "SPDX-License-Identifier: Unlicense": ({"unlicense"}, set()),
        "SPDX-License-Identifier: BSD-3-Clause": ({"bsd-3-clause"}, set()), "Licence: GPLv3": ({"gpl-3.0"}, set()),
        "GPLv2+ or LGPLv2.1": ({"gpl-2.0", "lgpl-2.1"}, set()), "CC BY-SA 4.0": ({"cc-by-sa-4.0"}, set()),
        "under the Mozilla Public License, v. 2.0": ({"mpl-2.0"}, set()), "served by apache2 and php 8": (set(), set()),
        "submit licensed general publication": (set(), set()), "": (set(), set()), None: (set(), set()),
    }
    rows = spark.createDataFrame([(t, "own") for t in cases], "text string, licences string")
    for row in licenses.with_licences(rows).collect():
        found = row["licences"]
        assert (set(found["labels"]), set(found["plain_labels"])) == cases[row["text"]], row["text"]
        assert 0 <= found["score"] <= 1
    twice = licenses.LicenceScanner().scan("MIT License. mit license!")
    assert twice[0] == 4 and [n.first for n in twice[1]] == [0, 2]
    assert len(licenses.signature_rules()) > 200 and licenses.with_licences(nothing).count() == 0


def test_word_positions_of_dense_notices_in_a_long_text():
    text = "MIT License, or the GNU General Public License version 2. " * 30_000
    began = time.monotonic()
    n_words, plain, notices = licenses.LicenceScanner().scan(text)
    assert time.monotonic() - began < 60
    assert n_words == 300_000 and len(plain) == 60_000
    assert {(n.label, n.first % 10, n.end - n.first) for n in notices} == {("mit", 0, 2), ("gpl-2.0", 4, 6)}
    assert [n.first for n in plain if n.label == "mit"] == list(range(0, 300_000, 10))


def test_contained_notices_are_suppressed_like_by_comparing_all():
    rng = random.Random(3)
    for _ in range(200):
        found = [licenses.Notice("abc"[rng.randrange(3)], s := rng.randrange(12), s + rng.randrange(1, 6), rng.choice((0.3, 0.7)))
                 for _ in range(8)]
        kept = []
        for n in sorted(found, key=lambda n: (-n.priority, n.first - n.end, n.first, n.label)):
            if not any(k.first <= n.first and n.end <= k.end or n.first <= k.first and k.end <= n.end for k in kept):
                kept.append(n)
        assert licenses.without_contained(found) == sorted(kept, key=lambda n: n.first)


def test_quality_rejects_short_repetitive_and_symbol_laden_texts(spark, nothing):
    rng = random.Random(4)
    common = "the and house water people time year work school country because after before small large".split()
    clean = [" ".join(rng.choice(common) for _ in range(120)) for _ in range(150)]
    junk = " ".join(w + "%%%$$$###" for w in clean[0].split())
    rows = [*clean, junk, "too short", None, "same words again " * 40]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate(rows)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in fertility.judged_quality(df, vocabulary("piece_bpe_32k.model")).collect()}
    assert [found[i]["kept"] for i in range(len(rows))] == [True] * 150 + [False] * 4
    assert [found[i]["base_failed"] for i in range(150, 154)] == [False, True, True, True]
    assert fertility.judged_quality(nothing, vocabulary("piece_bpe_32k.model")).count() == 0
    columns = fertility.judged_quality(df, vocabulary("piece_bpe_32k.model")).columns
    assert columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    # A language of few documents is judged much like all others, and repeated rows alike.
    few = df.where("doc_id < 150").select("doc_id", "text", F.when(F.col("doc_id") < 3, "xx").otherwise("en").alias("lang"))
    judged = fertility.judged_quality(few.union(few.limit(5)), vocabulary("piece_bpe_32k.model"))
    assert judged.where("kept").count() == 155
    assert fertility.repeated_window_words(b"a b c d e f g h x a b c d e f g h".split()) == 16
    assert fertility.text_counts("a\n\n\na\n a #\n")[1:4] == (4, 1, 1)


def test_quality_separates_labelled_junk_at_any_length(spark):
    folder = data_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    clean = docs.join(labels.where("quality = 1"), "doc_id").where("lang = 'en'").select("text").distinct()
    long = " ".join(" ".join(r["text"] for r in clean.collect()).split()[:100_000])
    assert long.count(" ") == 99_999
    judged = fertility.judged_quality(docs.union(spark.createDataFrame([(-1, long, "en")], docs.schema)),
                                      vocabulary("piece_bpe_32k.model")).where("not base_failed").cache()
    assert judged.where("doc_id = -1 and kept").count() == 1
    kept = {r["quality"]: r["share"] for r in judged.join(labels, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[0] < 0.02 and kept[1] > 0.98


def test_shards_have_equal_bytes_and_gapless_slots(spark, docs, texts, nothing, monkeypatch, scratch):
    monkeypatch.setattr(sharding, "SLOT_ROWS", 100)
    rows = spark.range(2000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, "hot").alias("source"), (F.col("id") % 5).alias("n_chars"))
    placed = sharding.with_shards(rows, 5, ["source", "n_chars"]).collect()
    total = sum(r["size"] for r in placed)
    for shard in range(5):
        own = [r for r in placed if r["shard"] == shard]
        assert abs(sum(r["size"] for r in own) - total / 5) <= 200
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    odd = sharding.with_shards(docs, 8, ["lang", "source", "n_chars"])
    assert {r["doc_id"]: r["size"] for r in odd.collect()} == {i: len((t or "").encode()) + 1 for i, t in enumerate(texts)}
    assert sharding.with_shards(nothing, 8, ["lang"]).count() == 0
    sharding.write_shards(docs, odd, scratch + "/shards")
    assert spark.read.parquet(scratch + "/shards").count() == len(texts)


def test_contained_items_match_exact_containment(spark, docs, nothing):
    rng = random.Random(6)
    items = [words(rng, n, 5000) for n in (8, 9, 20, 45, 90)] + [None, "", "four words are few"]
    host = words(rng, 3000, 5000).split()
    changed = items[3].split()
    changed[5] = "other"
    rows = [(0, " ".join(host[:1500]) + " " + items[2].upper().replace(" ", ", ") + " " + " ".join(host[1500:])),
            (1, " ".join(changed)), (2, " ".join(items[4].split()[:50] + host + items[4].split()[50:])),
            (3, None), (4, ""), (5, items[0] + " " + items[1]), (6, "four words are few"), (7, " ".join(host))]
    def shingles(text, size):
        found = (text or "").lower().replace(",", "").split()
        return {tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if size else set()
    expected = {(i, j) for i, t in rows for j, item in enumerate(items)
                if (own := shingles(item, n := min(5, len((item or "").split())))) and len(own & shingles(t, n)) >= 0.8 * len(own)}
    assert (6, 7) in expected
    df = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contamination.contained_items(df, bench).collect()} == expected
    assert {r["doc_id"] for r in contamination.decontaminate(df, bench).collect()} == set(range(8)) - {i for i, _ in expected}
    assert contamination.contained_items(nothing, bench).count() == 0
    assert contamination.decontaminate(docs, bench.limit(0)).count() == docs.count()


def test_items_scattered_over_long_documents_are_found(spark):
    rng = random.Random(7)
    items = [words(rng, 90, 9000) for _ in range(40)]
    rows, expected = [], set()
    for i in range(120):
        # Five pieces that hold from 70 to 90 % of the item's shingles, far apart.
        own, length = items[i % 40].split(), rng.randrange(16, 20)
        pieces = [own[k * 18:k * 18 + length] for k in range(5)]
        text = " ".join(words(rng, 400, 9000) + " " + " ".join(piece) for piece in pieces)
        rows.append((i, text, "kept"))
        found = text.split()
        there = {tuple(found[k:k + 5]) for k in range(len(found) - 4)}
        wanted = {tuple(own[k:k + 5]) for k in range(86)}
        if len(there & wanted) >= 0.8 * len(wanted):
            expected.add((i, i % 40))
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, keys string")
    bench = spark.createDataFrame(list(enumerate(items)) + [(0, items[0])], "item_id long, text string")
    found = contamination.contained_items(docs, bench).select("doc_id", "item_id").collect()
    assert 20 < len(expected) < 120 and sorted(map(tuple, found)) == sorted(expected)


def test_token_files_round_trip(spark, docs, texts, nothing, scratch):
    path = vocabulary("word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    files = tokenfiles.write_token_files(docs, scratch + "/ids", path, end_id=2).orderBy("part").collect()
    parts = [tokenfiles.TokenFile(scratch + "/ids", f["part"], f["width"]) for f in files]
    stored = [(int(i), part[k].tolist()) for part in parts for k, i in enumerate(part.doc_ids)]
    assert stored == [(i, tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in enumerate(texts)]
    listed = tokenfiles.read_token_files(spark, scratch + "/ids").orderBy("doc_id").collect()
    assert [r["start"] for r in listed] == np.cumsum([0] + [len(ids) for _, ids in stored])[:-1].tolist()
    tokenfiles.write_token_files(nothing, scratch + "/none", path, end_id=2)
    assert tokenfiles.read_token_files(spark, scratch + "/none").count() == 0


def test_secret_spans_and_redaction(spark, nothing):
    key, bare = "AKIA" + "Z9" * 8, "Ab1/" * 10  # made-up credentials
    rows = {
        f"é {key} then {bare}": ["access", "bare_key"], f"only {bare} here": [], "see https://host.example/a": [],
        "password = hunter22 at https://host.example/a user: anna": ["assign", "endpoint", "account"],
        "secret=token: abcdefgh": [], "Token:\n": [], "x " * 300 + "0123456789abcdef" * 2: ["hex"], "": [], None: [],
    }
    df = spark.createDataFrame([(t, "own") for t in rows], "text string, secrets string")
    for row in credentials.with_secrets(df).collect():
        assert [s["kind"] for s in row["secrets"]] == rows[row["text"]], row["text"]
        for s in row["secrets"]:
            if s["kind"] == "access":
                assert row["text"][s["start"]:s["end"]] == key
    clean = [r["text"] for r in credentials.redacted(df).collect()]
    assert f"é {credentials.MASK} then {credentials.MASK}" in clean and None in clean and f"only {bare} here" in clean
    assert credentials.redacted(nothing).count() == 0


def plain_secrets(text, scope):
    """Spans and masked text, by comparing every candidate with every part."""
    found = {part.kind: [(m.start(), i, part.kind, m.end(), part.role) for m in re.finditer(part.pattern, text, re.ASCII)
                         if len(m[part.group]) >= part.least] for i, part in enumerate(credentials.SURE + credentials.CANDIDATES)}
    sure = [s for part in credentials.SURE for s in found[part.kind]]
    every = [s for spans in found.values() for s in spans]
    kept = sorted(sure + [
        c for part in credentials.CANDIDATES for c in found[part.kind]
        if not any(s[0] <= c[0] and s[3] >= c[3] for s in sure)
        and any(p[4] in credentials.COMPLETED_BY[c[4]] and p[0] <= c[3] + scope and p[3] >= c[0] - scope for p in every)])
    out, at = "", 0
    for start, _, _, end, _ in kept:
        if start >= at:
            out += text[at:start] + credentials.MASK
        at = max(at, end)
    return [(s[0], s[2], s[3]) for s in kept], out + text[at:]


def test_secrets_match_comparing_all_parts(spark):
    rng = random.Random(9)
    # Made-up parts of credentials.
    pieces = ["AKIA" + "Q7" * 9, "Zz9+" * 10, "user: bob", "client_id=ab12", "https://host.example/x", "token=abcdef12",
              "0123456789abcdef" * 2, "password: 'https://x.example/secret'", "api_key=short", "é\n", "😀", "filler words here"]
    texts = [" ".join(rng.choice(pieces[-3:] * rng.randrange(1, 9) + pieces) for _ in range(n)) for n in [3, 10, 30, 90] * 12 + [1500]]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    expected = {i: plain_secrets(t, 40) for i, t in enumerate(texts)}
    spans = credentials.with_secrets(df, scope_chars=40).collect()
    assert {r["id"]: [(s["start"], s["kind"], s["end"]) for s in r["secrets"]] for r in spans} == {i: e[0] for i, e in expected.items()}
    assert {r["id"]: r["text"] for r in credentials.redacted(df, scope_chars=40).collect()} == {i: e[1] for i, e in expected.items()}


def test_secrets_in_a_long_dense_text(spark):
    line = "user: anna https://host.example/a password=hunter22 "  # made-up credentials
    df = spark.createDataFrame([(line * 20_000,)], "text string")
    began = time.monotonic()
    clean = credentials.redacted(df).first()["text"]
    assert clean == f"{credentials.MASK} {credentials.MASK} {credentials.MASK} " * 20_000
    assert time.monotonic() - began < 60


def test_toxicity_finds_held_out_examples(spark, docs, nothing):
    rng = random.Random(8)
    rude = ["grumblish", "snarkled", "vexpot"]  # made-up insults
    def text(toxic):
        return words(rng, 80) + (" " + " ".join(rng.sample(rude, 2)) if toxic else "")
    seen = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    df = spark.createDataFrame(seen, "doc_id long, text string, toxic int")
    model = toxicity.train(df.drop("toxic"), df.drop("text"))
    score = model.scorer()
    assert all((score(text(toxic)) >= 0.5) == toxic for toxic in [True, False] * 50)
    scored = toxicity.with_toxicity(docs, model)
    assert scored.where("score between 0 and 1").count() == docs.count()
    blank = toxicity.train(nothing, df.drop("text").limit(0))
    assert toxicity.with_toxicity(docs, blank).where("score < 0.5").count() == docs.count()


def test_byte_pair_encoding_equals_the_library(docs, texts, nothing):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    own = bytepair.ByteBpe.from_file(path)
    library = tiktoken.Encoding("own", pat_str=bytepair.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    assert all(own.whole.get(token) == rank for token, rank in own.ranks.items())
    assert own.whole.get(b"no such entry, surely") is None
    for row in bytepair.with_token_ids(docs, path).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert row["decoded"] == text.encode()
    assert bytepair.with_token_ids(nothing, path).count() == 0


def test_chat_messages_link_order_and_validate(spark):
    calls = spark.createDataFrame([
        ("c", "b", "a", 3, "search", '{"limit": 2, "query": "x"}'), ("c", "a", None, 1, "search", '{"query": 5}'),
        ("c", "a", None, 9, "search", '{"query": "sent again"}'), ("c", "l1", "l2", 4, "search", "{broken"),
        ("c", "l2", "l1", 5, "none", "{}"), ("c", None, None, 6, "search", "{}"), ("d", "b", "gone", 1, "search", None),
    ], "conv_id string, call_id string, parent_id string, turn int, name string, arguments string")
    results = spark.createDataFrame([("c", "b", 4, "found"), ("c", "a", 2, None), ("d", "zz", 7, "lost")],
                                    "conv_id string, call_id string, turn int, content string")
    tools = spark.createDataFrame([("search", "query", "string", True), ("search", "limit", "integer", False)],
                                  "name string, parameter string, type string, required boolean")
    rows = {(r["conv_id"], r["call_id"], r["role"]): r for r in chat_messages(calls, results, tools).collect()}
    order = sorted((r["step"], k[1], k[2]) for k, r in rows.items() if k[0] == "c" and r["step"] is not None)
    assert [o[1:] for o in order] == [("a", "assistant"), ("a", "tool"), ("b", "assistant"), ("b", "tool")]
    assert rows["c", "b", "assistant"]["message"] == (
        '{"arguments":{"limit":2,"query":"x"},"id":"b","name":"search","role":"assistant"}')
    problems = {k[:2]: set(r["problems"]) for k, r in rows.items() if k[2] == "assistant"}
    assert problems == {("c", "b"): set(), ("c", "a"): {"mistyped query"}, ("c", None): {"no id", "missing query"},
                        ("c", "l1"): {"cyclic parents", "no result", "invalid json"},
                        ("c", "l2"): {"cyclic parents", "no result", "unknown tool"},
                        ("d", "b"): {"unknown parent", "no result", "invalid json"}}
    assert rows["d", "zz", "tool"]["problems"] == ["no call"]
    assert chat_messages(calls.limit(0), results.limit(0), tools.limit(0)).count() == 0
    # Made-up opening turns.
    others = spark.createDataFrame([("c", 0, "system", "Be brief."), ("c", 0, "user", "Where?")],
                                   "conv_id string, turn int, role string, content string")
    plain = chat_messages(calls, results, tools, others).where("step = -1").collect()
    assert {r["message"] for r in plain} == {'{"content":"Be brief.","role":"system"}', '{"content":"Where?","role":"user"}'}


def test_equal_numbers_are_written_alike(spark):
    same = [["100", "1e2", "100.0", "1.0E+2", "10000e-2"], ["0.00015", "1.5e-4", "15E-5"], ["-12.5", "-1.25e1", "-12.50"],
            ["0", "-0", "0.0", "-0e3"], ["1" + "0" * 45, "1e45"], ["123456789012345678901234567890"], ["1234567.25", "1.23456725e6"]]
    text = 'say \\"1.0E5, 2.0\\" or \\\\'
    rows = [(g, f'{{"z": [{n}, {{"b":{n}}}, true], "a 1.0": "{text}", "k": {n}}}') for g, group in enumerate(same) for n in group]
    found = spark.createDataFrame(rows, "g int, value string").select("g", canonical_json(F.col("value")).alias("json")).collect()
    assert len({tuple(r) for r in found}) == len(same)
    for r in found:
        value = json.loads(r["json"], parse_float=decimal.Decimal)
        assert value["k"] == value["z"][0] == decimal.Decimal(same[r["g"]][0])
        assert value["a 1.0"] == json.loads(f'"{text}"') and r["json"].startswith('{"a 1.0":') and "E" not in r["json"].split('"k":')[1]


def test_messages_follow_their_turns_and_what_they_build_on(spark):
    rng = random.Random(11)
    order = list(range(40))
    rng.shuffle(order)  # turns that partly contradict the chains
    calls = [("c", f"n{i}", f"n{i - 3}" if i >= 3 else None, order[i] if i % 4 == 0 else 2 * i, "t", "{}") for i in range(40)]
    results = [("c", f"n{i}", 2 * i + 1, "made up") for i in range(40)]
    others = [("c", i, "user", f"made-up question {i}") for i in range(0, 80, 7)]
    found = chat_messages(
        spark.createDataFrame(calls, "conv_id string, call_id string, parent_id string, turn int, name string, arguments string"),
        spark.createDataFrame(results, "conv_id string, call_id string, turn int, content string"),
        spark.createDataFrame([("t", "p", "string", False)], "name string, parameter string, type string, required boolean"),
        spark.createDataFrame(others, "conv_id string, turn int, role string, content string")).collect()
    found.sort(key=lambda r: (r["ready"], r["step"], r["turn"], r["call_id"] or ""))
    place = {(r["call_id"], r["role"]): i for i, r in enumerate(found)}
    for _, call, parent, *_ in calls:
        assert place[call, "assistant"] < place[call, "tool"]
        assert parent is None or place[parent, "tool"] < place[call, "assistant"]
    done = {}
    for i, (_, call, parent, turn, *_) in enumerate(calls):
        ready = max(turn, done[parent][1]) if parent else turn
        done[call] = (ready, max(ready, 2 * i + 1))
    assert {r["call_id"]: r["ready"] for r in found if r["role"] == "assistant"} == {c: d[0] for c, d in done.items()}
    assert [r["ready"] for r in found if r["role"] == "user"] == list(range(0, 80, 7))
