"""Corpus operators against direct computations, on small documents made up for the tests."""

import base64
import collections
import json
import re
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from transitlake.llm import jobs, language, mixing, neighbours, packing, quality, reputation, scoring, secrets, sharding, similar
from transitlake.llm.frames import staged, word_count
from transitlake.llm.trie import SimilarityTree

WORDS = [a + b for a in ("ta", "re", "mi", "so", "lu", "ken") for b in ("ra", "no", "vi", "sta", "pel", "dor", "x")]
WORD = re.compile("[^\x20\x09-\x0D]+")


def texts(n=120, seed=1):
    """Random texts with copies, near copies, and odd ones: null, empty, blank, one word, other scripts."""
    rng = np.random.default_rng(seed)
    out = [" ".join(rng.choice(WORDS, rng.integers(1, 200))) for _ in range(n)]
    long = " ".join(rng.choice(WORDS, 150)).split()
    near = [" ".join(long[:k] + ["Changed"] + long[k + 1:]) for k in range(0, 150, 10)]
    return [*out, *near, *out[:10], None, "", " \n ", "one", "ONE", "日本 語の 文章 です", "é\tÉ\x0bß", "!!! ..."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "extra") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(5)


def words(text):
    return WORD.findall(text or "")


def lower(text):
    return (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def test_mix_reaches_targets_and_repeats_alike(docs):
    weights = mixing.cycled_weights(docs, [1.0, 2.0, 30.0])
    rows = mixing.mix_sources(docs, weights, word_count("text")).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs, weights, word_count("text")).collect()))
    by = collections.defaultdict(list)
    for r in rows:
        assert r["size"] == len(words(r.text)) and 0 <= r.taken <= 3 * r["size"]
        by[r.source].append(r)
    total = sum(r["size"] for r in rows)
    for group in by.values():
        assert abs(sum(r.taken for r in group) - group[0].target) <= 0.5
        assert group[0].target <= 3 * group[0].source_size == 3 * sum(r["size"] for r in group)
    assert sum(g[0].target for g in by.values()) == pytest.approx(total)
    assert by["s2"][0].target == 3 * by["s2"][0].source_size  # the heaviest is at its limit
    mixed = mixing.repeat_documents(mixing.mix_sources(docs, weights, word_count("text")))
    assert mixed.agg(F.sum(word_count("text"))).first()[0] == sum(r.taken for r in rows)


def test_mixed_documents_stay_whole(docs):
    rows = docs.select("doc_id", "text", "source", F.lit(0).alias("n_chars"))
    given = {r.doc_id: r.text for r in rows.collect()}
    mixed = corpus_pipeline.mix_by_weight(docs.sparkSession, rows, "").collect()
    assert mixed and all(r.text == given[r.doc_id] for r in mixed)


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40), max_size=12))
def test_best_fit_equals_packing_one_by_one(counts):
    capacity, rooms = 50, []
    for length in sorted((x for x, n in counts.items() for _ in range(n)), reverse=True):
        fits = [i for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits, key=lambda i: rooms[i])] -= length
        else:
            rooms.append(capacity - length)
    plan = packing.best_fit(counts, capacity)
    assert plan.sequences == len(rooms)
    used = np.zeros((plan.sequences, capacity), int)
    for length, n in counts.items():
        for sequence, offset in zip(*plan.find(np.full(n, length), np.arange(n))):
            used[sequence, offset:offset + length] += 1
    assert used.max(initial=0) <= 1 and sorted(capacity - used.sum(1)) == sorted(rooms)


def test_packed_tokens_are_those_of_the_tokenizer(docs):
    import os

    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = collections.defaultdict(dict)
    for r in jobs.pack_texts(docs, capacity=64).collect():
        pieces[r.doc_id][r.piece] = r
    for doc, text in docs.select("doc_id", "text").collect():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        cuts = [ids[at:at + 64] for at in range(0, len(ids), 64)]
        assert [zlib.crc32(np.array(c, "<u4").tobytes()) for c in cuts] == [pieces[doc][k].ids_crc32 for k in range(len(cuts))]


def test_quality_counts(docs):
    odd = docs.sparkSession.createDataFrame(
        [(1000, "a b\na b\n\n \n" + "x # $ y z k l m n o " * 5, None, None), (1001, "spam ham " * 4000, None, None)], docs.schema)
    for r in quality.screen(docs.union(odd)).collect():
        text, w = r.text or "", words(r.text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        runs = collections.defaultdict(list)
        for i in range(len(w) - 7):
            runs[tuple(w[i:i + 8])].append(i)
        repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(8)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w)) and not (r.base_failed and r.kept)


def test_compression_bands():
    import zstandard
    packer = zstandard.ZstdCompressor(level=quality.LEVEL)
    noise = base64.b64encode(np.random.default_rng(1).bytes(30_000))
    assert not quality.compression(noise, packer)[2] and not quality.compression(b"again and " * 5000, packer)[2]
    assert quality.compression(" ".join(np.random.default_rng(2).choice(WORDS, 60)).encode(), packer)[2]


def test_encoded_data_of_any_length_is_dropped(spark):
    rng = np.random.default_rng(5)
    lines = lambda size: "\n".join(re.findall(".{1,76}", base64.b64encode(rng.bytes(size * 3 // 4)).decode()))
    prose = lambda size: " ".join("".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(size // 6))
    dense = " ".join("".join(map(chr, 0x4E00 + np.minimum(rng.zipf(1.3, 30), 3000))) for _ in range(30))
    texts = [lines(1600), lines(2000), lines(8000), lines(20_000), prose(60_000) + "\n" + lines(120_000), prose(2000), prose(60_000), dense]
    kept = quality.screen(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", "kept").collect()
    assert dict(kept) == {i: i > 4 for i in range(8)}


def _der(tag, body):
    return bytes([tag]) + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")) + body


def test_secrets_need_structure():
    """The keys and tokens are invented: right in form, of no use."""
    number = _der(2, b"\x01" * 40)
    key = base64.b64encode(_der(0x30, _der(2, b"\0") + number * 8)).decode()
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'me'})}.c2ln"
    armour = f"-----BEGIN RSA PRIVATE KEY-----\n{key[:64]}\n{key[64:]}\n-----END RSA PRIVATE KEY-----"
    assert secrets.find_secrets(f"é {token} x") == [("jwt", 2, 2 + len(token))]
    assert ("key", 1, 1 + len(key.rstrip("=")) + key.count("=")) in secrets.find_secrets(" " + key)
    assert ("armour", 0, len(armour)) in secrets.find_secrets(armour)
    assert secrets.find_secrets(base64.b64encode(bytes(range(200))).decode()) == []
    assert secrets.find_secrets(f"{part({'no': 1})}.{part({'sub': 1})}.c2ln") == []
    assert secrets.find_secrets("password=ab token: 'abcdef1' AKIA" + "Z" * 15) == [("assign", 12, 27)]
    assert secrets.find_secrets("AKIA" + "Z" * 16 + " " + "0a" * 12) == [("access", 0, 20), ("hex", 21, 45)]


def test_keys_in_string_literals():
    """The key is invented: right in form, of no use."""
    key = base64.b64encode(_der(0x30, _der(2, b"\0") + _der(2, b"\x7b\xff\xef" * 13) * 8)).decode()
    lines = ["-----BEGIN PRIVATE KEY-----", *re.findall(".{1,64}", key), "-----END PRIVATE KEY-----"]
    plain = "\n".join(lines) + "\n"
    headed = plain.replace("-----\n", "-----\nProc-Type: 4,ENCRYPTED\n\n", 1)
    once = json.dumps({"private_key": plain})
    for text in (once, json.dumps(once), json.dumps(headed), once.replace("/", "\\/").replace("=", "\\u003d"), json.dumps(plain.replace("\n", "\r\n")),
                 " +\n".join(json.dumps(x + "\n") for x in lines), "\n".join(json.dumps(x + "\n") for x in lines)):
        start, end = text.index("-----BEGIN"), text.index("KEY-----", text.index("-----END")) + 8
        assert ("armour", start, end) in secrets.find_secrets(text), text


def test_masking(spark):
    rows = spark.createDataFrame([(1, "é password=abcdef01 and 🎉 secret: xyzxyz."), (2, None), (3, "")], "doc_id long, text string")
    out = secrets.scan(rows).select("doc_id", secrets.masked(F.col("text"), F.col("secrets")).alias("t")).collect()
    assert dict(out) == {1: "é [SECRET] and 🎉 [SECRET]", 2: None, 3: ""}


def test_shards_keep_groups_and_balance(docs):
    rows = staged(docs.select("doc_id", F.col("text").alias("group"), F.spark_partition_id().alias("part")), "rows")
    out = sharding.shard_rows(rows, F.col("group"), F.coalesce(F.length("group"), F.lit(0)) + 16, 4, ["doc_id"]).collect()
    where, slots, loads = {}, collections.defaultdict(list), collections.Counter()
    for r in out:
        assert where.setdefault(r.group, r.shard) == r.shard
        slots[r.shard].append(r.slot)
        loads[r.shard] += len(r.group or "") + 16
    assert len(out) == docs.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(loads.values()) - min(loads.values()) < 200


def test_urls(spark):
    pages = [(1, "https://WWW.Example.com/en/1?q"), (2, "http://example.com/en/"), (3, "http://a.net/es/x"), (4, "http://a.net/de/"), (5, None),
             (6, "no host"), (7, "http://x.com"), (8, "ftp://bad.org/a#b"), *[(100 + i, f"http://bad.org/{i}") for i in range(50)], *[(200 + i, f"http://good.org/{i}") for i in range(50)]]
    rows = spark.createDataFrame([(i, u, (100 <= i < 200) if i >= 100 else None, "x") for i, u in pages], "page_id long, url string, bad boolean, host string")
    out = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in reputation.judge_urls(rows, jobs.URL_RULES).collect()}
    assert out[1] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert out[2][2:] == ("example.com/en/", "block") and out[3][2:] == ("net/es/", "block") and out[4][2:] == (None, "allow")
    assert out[5] == out[6] == ("", "", None, "allow") and out[7] == ("x.com", "", None, "allow")
    assert out[8] == ("bad.org", "/a", None, "block") and out[200][3] == "allow"


def test_similar_documents(docs, monkeypatch):
    def shingles(text):
        w = words(lower(text))
        return frozenset(tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))) if w else frozenset()

    sets = {d: shingles(t) for d, t in docs.select("doc_id", "text").collect()}
    label = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 90 * len(x | y) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    want = {d: (len(s), label[d]) for d, s in sets.items()}
    assert len(set(label.values())) < len(sets) - 10
    for block in (similar.BLOCK_ELEMENTS, 400):  # also with groups split into blocks
        monkeypatch.setattr(similar, "BLOCK_ELEMENTS", block)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in similar.link_similar(docs).collect()} == want


def test_similar_documents_in_repeated_rows(docs):
    once = similar.link_similar(docs).collect()
    assert sorted(similar.link_similar(docs.union(docs)).collect()) == sorted(once * 2)


def test_large_groups_without_links(spark, monkeypatch):
    """Documents that share a passage or a template and are mostly not similar, in blocks that stay small."""
    rng = np.random.default_rng(7)
    new = lambda n: ["".join(rng.choice(WORDS, 4)) for _ in range(n)]
    slots, out = [[new(10), new(10)] for _ in range(8)], []
    for passage in (new(10) for _ in range(3)):
        out += [sum((slot[rng.integers(2)] for slot in slots), passage) for _ in range(120)]
    template = new(100)
    out += [template + new(rng.integers(3, 13)) for _ in range(60)]
    sets = [{tuple(w[i:i + 3]) for i in range(len(w) - 2)} for w in out]
    label = list(range(len(out)))
    for a, b in ((a, b) for a in label[:] for b in range(a) if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])):
        label = [min(label[a], label[b]) if x in (label[a], label[b]) else x for x in label]
    most, join = [], similar._join_blocks

    def watched(sets, members, percent):
        held = members.join(sets.select("doc_id", "size"), "doc_id").groupBy(*(c for c in members.columns if c in ("component", "block", "chunk")))
        most.append(held.agg(F.sum("size").alias("n")).agg(F.max("n")).first()[0])
        return join(sets, members, percent)

    monkeypatch.setattr(similar, "_join_blocks", watched)
    monkeypatch.setattr(similar, "BLOCK_ELEMENTS", 1600)
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(out)], "doc_id long, text string")
    assert [r.component_id for r in similar.link_similar(rows).orderBy("doc_id").collect()] == label
    assert len(most) == 2 and max(most) <= 3 * 1600, most


def test_copies_with_a_footer_are_dropped(spark):
    rng = np.random.default_rng(6)
    text, other = (" ".join("".join(rng.choice(WORDS, 3)) for _ in range(200)) for _ in range(2))
    footer = " ".join("".join(rng.choice(WORDS, 3)) for _ in range(35))
    rows = spark.createDataFrame([(1, text), (2, text + " " + footer), (3, other), (4, None)], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_similar(spark, rows, "").collect()) == [1, 3, 4]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sets(st.integers(0, 12), min_size=1), max_size=12), st.sampled_from([50, 75, 90]))
def test_prefix_tree_connects_what_is_linked(sets, percent):
    tree = SimilarityTree([np.array(sorted(s), np.uint64) for s in sets], percent)
    links = tree.links()
    similar_pair = lambda a, b: 100 * len(a & b) >= percent * len(a | b)
    assert all(similar_pair(sets[a], sets[b]) for a, b in links)
    assert all(tree.find(a) == tree.find(b) for a in range(len(sets)) for b in range(a) if similar_pair(sets[a], sets[b]))


def test_scores(docs):
    training = docs.where("doc_id % 5 != 1")
    tokens = {d: [*words(lower(t)), None] for d, t in docs.select("doc_id", "text").collect()}
    counts = collections.Counter(w for d, ws in tokens.items() if d % 5 != 1 for w in ws)
    n, v = sum(counts.values()), len(counts)
    for r in scoring.score_texts(docs, training).collect():
        ws = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in ws))
        assert r.score < 0


def test_scores_use_all_pairs_wherever_they_are_kept(docs, monkeypatch):
    pairs, single = collections.Counter(), collections.Counter()
    tokens = {d: [*words(lower(t)), None] for d, t in docs.select("doc_id", "text").collect()}
    for d, ws in tokens.items():
        if d % 5 != 1:
            single.update(ws)
            pairs.update(zip([None, *ws], ws))
    stored = {p: 2 ** (n.bit_length() - 1) for p, n in pairs.items()}
    followed = collections.Counter()
    for (before, _), n in stored.items():
        followed[before] += n
    scale = sum(single.values()) + 0.5 * (len(single) + 1)
    want = {d: sum(np.log10((stored.get((a, b), 0) + 20 * (single[b] + 0.5) / scale) / (followed[a] + 20)) for a, b in zip([None, *ws], ws)) for d, ws in tokens.items()}
    # all sent; most words joined; pairs asked for in stored blocks; both; the same with common pairs sent
    for frequent, blocks, often in ((1 << 20, 256, 1000), (20, 256, 1000), (1 << 20, 0, 1000), (20, 0, 1000), (20, 0, 3), (1 << 20, 256, 3)):
        monkeypatch.setattr(scoring, "OFTEN", often)
        monkeypatch.setattr(scoring, "FREQUENT", frequent)
        monkeypatch.setattr(scoring, "MOST_BLOCKS", blocks)
        assert {r.doc_id: r.score for r in scoring.score_texts(docs, docs.where("doc_id % 5 != 1"), prior=20.0).collect()} == pytest.approx(want)


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(3)
    parts = {"aa": ["ka", "ti", "mo", "ru"], "bb": ["sch", "ein", "ung", "er"], "cc": ["é", "eau", "oi", "que"]}
    rows = [(i, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(30)), lang) for i, lang in enumerate(list(parts) * 40)]
    known = spark.createDataFrame(rows[:90] + [(500, None, "aa"), (501, "x", None)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(i, t, "zz") for i, t, _ in rows[90:]] + [(600, None, "aa"), (601, "12 !? 🎉", "aa"), (602, "", "aa")], "doc_id long, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(asked, language.learn(known)).collect()}
    assert [found[i][0] for i, _, _ in rows[90:]] == [lang for _, _, lang in rows[90:]]
    assert found[600] == found[601] == found[602] == ("und", 0.0) and all(0 <= s <= 1 for _, s in found.values())


def test_neighbours_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_PART", 300)
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((12, 8))[rng.integers(0, 12, 2400)] + 0.4 * rng.standard_normal((2400, 8))
    vectors[100:400] = vectors[100]  # a common vector
    rows = [(i, v) for i, v in enumerate(vectors.tolist())] + [(9000, None), (9001, [0.0] * 8), (9002, [float("nan")] * 8), (9003, [None] * 8)]
    out = neighbours.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).collect()
    found, hits = collections.defaultdict(dict), 0
    for r in out:
        found[r.query_id][r["rank"]] = r.vec_id
        assert r.score == pytest.approx(vectors[r.query_id] @ vectors[r.vec_id])
    assert sorted(found) == list(range(0, 2400, 20)) and all(sorted(x) == list(range(1, 11)) for x in found.values())
    for q, near in found.items():
        score = (vectors * vectors[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(2400), -score)) if i != q][:10]
        hits += len(set(best) & set(near.values()))
    assert hits >= 0.9 * 10 * len(found)


@pytest.mark.parametrize("name", ["mix_documents", "score_documents", "find_document_secrets", "shard_documents", "pack_documents",
                                  "predict_languages", "link_similar_documents", "screen_documents", "judge_pages", "search_embeddings"])
def test_empty_tables(spark, scratch, name):
    schemas = {"documents": "doc_id long, text string, lang string, source string", "pages": "page_id long, url string, html string",
               "labels": "doc_id long, quality int, toxic int", "embeddings": "vec_id long, embedding array<float>"}
    for table, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{table}.parquet")
    assert getattr(jobs, name)(spark, scratch).count() == 0
