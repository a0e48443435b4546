"""Page extraction, the prefix tree and token alignment against direct computations, on inputs made up for the tests."""

import collections
import hashlib
import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from transitlake.llm import alignment, extraction, jobs, prefixes


# Pages

def page(body, head="<title>x</title>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


def text(html):
    return extraction.article(html, [])


@pytest.mark.parametrize("html, want", [
    (page("<nav><a href='/'>Home</a></nav><article><h1>T &amp; U</h1><p>One\n  two<br>three<p>Four</article><footer>End</footer>"), "T & U\nOne two three\nFour"),
    (page("<article><p>A<b>b</b>c &lt;p&gt; &#233;&nbsp;x<script>var t = '</p>';</script></p></article>"), "Abc <p> é x"),
    (page("<article><p>Kept</p><div class='ad-slot'>Buy</div><aside>See</aside><form>Name</form><ul id='post-comments'><li>First!</li></ul><!-- <p>no</p> --></article>"), "Kept"),
    (page("<header><h1>Site</h1></header><main class='has-sidebar'><h1>Title</h1><p>Long enough text</p></main>"), "Title\nLong enough text"),
    ("<article><p>Cut off <b>here", "Cut off here"),
    ("no markup at all", "no markup at all"), ("<p title='a>b'>1 < 2</p>", "1 < 2"), ("", ""), ("<nav>Only a menu</nav>", ""),
])
def test_article_text(html, want):
    assert text(html) == want


def test_hosts_agree_on_a_container(spark):
    """Full pages show where the text is; a page with more text in its box of links follows them."""
    full = page("<div class='box-1'>Hi</div><div class='post-7'><h2>T</h2><p>" + "long text " * 50 + "</p></div>")
    short = page("<div class='box-2'>" + "Something unrelated " * 9 + "</div><div class='post-8'><p>Brief</p></div>")
    rows = [(i, "http://A.example/x", full) for i in range(5)] + [(5, "https://a.example", short), (6, None, short), (7, "http://a.example", None)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows + rows[5:6]], "page_id long, url string, html string, path string")
    found = sorted(tuple(r) for r in extraction.extract_text(pages).where("page_id > 4").fillna("").collect())
    assert [(r[0], r[2]) for r in found] == [(5, "Brief"), (5, "Brief"), (6, ("Something unrelated " * 9).strip()), (7, "")]
    assert all(len(r[2]) == r[3] for r in found)


def test_long_and_broken_pages_take_linear_time():
    for part in ("<p>word", "<a title=\"", "<!-", "</p", "<div class='x'>", "<script", "&amp"):
        extraction.read_lines(part * (2000 if part.startswith("<div") else 20_000))


# Conversations

def tree(turns, bare=()):
    """All nodes by listing every beginning of every conversation."""
    order = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", hashlib.md5((t[3] or "").encode()).digest())
    told = collections.defaultdict(list, {c: [] for c in bare})
    for t in sorted(turns, key=order):
        told[t[0]].append((t[2] or "", t[3] or ""))
    members = collections.defaultdict(list)
    for c, said in told.items():
        for d in range(len(said) + 1):
            members[tuple(said[:d])].append(c)
    out = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        ends = ",".join(str(c) for c in sorted(ids) if len(told[c]) == len(node))
        out.append((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), len(children),
                    sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in below) for n in below),
                    sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out)


def test_prefix_tree(spark, monkeypatch):
    said = {1: "aab", 2: "aab", 3: "aa", 4: "ab", 5: "b", 6: "aabbbbbbbbbbbbb", 7: "aabbbbbbbbbbbbbc", 8: "aabbbbbbbbbbbbb"}
    turns = [(c, i, "user", x * (i + 1)) for c, texts in said.items() for i, x in enumerate(texts)]
    turns += [(9, None, None, None), (9, 0, "user", "a"), (10, 0, "user", "a"), (10, 0, "user", "a")]  # null turns, equal rows
    df = spark.createDataFrame([(*t, "clash") for t in turns], "conv_id long, turn long, role string, text string, depth string").repartition(4)
    bare = spark.createDataFrame([(11,), (1,)], "conv_id long")
    for levels, deep in ((8, 1_000_000), (2, 1_000_000), (2, 0)):  # peeled in tasks below level 8 or 2, or nowhere
        monkeypatch.setattr(prefixes, "LEVELS", levels)
        monkeypatch.setattr(prefixes, "DEEP_TURNS", deep)
        assert sorted(tuple(r) for r in prefixes.prefix_nodes(df, bare).fillna(-1).collect()) == tree(turns, [11])
    assert prefixes.prefix_nodes(df.limit(0)).collect() == []


def test_ids_of_one_node_are_hashed_in_order_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "PIECE", 7)
    df = spark.range(3000).selectExpr("id AS conv_id", "0L AS turn", "'user' AS role", "'same' AS text")
    ends = hashlib.sha256(",".join(map(str, range(3000))).encode()).hexdigest()
    assert {(r.depth, r.n_convs, r.saved_tokens) for r in prefixes.prefix_nodes(df).collect() if r.ends_sha256 == ends} == {(1, 3000, 2999 * 4)}


# Tokens

def tokenizer_files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


class Direct:
    """Aligns whole texts, without cutting them into words."""

    def __init__(self):
        definition, model = tokenizer_files()
        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        self.byte = alignment.byte_values()

    def align(self, text):
        ids = self.a.encode(" " + text, add_special_tokens=False).ids, self.b.encode(text)
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
        parts = [bytes(self.byte[c] for c in self.a.id_to_token(i)) for i in ids[0]], [piece(i) for i in ids[1]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            return 0, 0, [], ""
        ends = [{sum(map(len, p[: i + 1])): i + 1 for i in range(len(p))} for p in parts]
        groups, links, before = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            now = ends[0][end], ends[1][end]
            groups.append("|".join(",".join(map(str, x[i:j])) for x, i, j in zip(ids, before, now)))
            links.append((ids[0][now[0] - 1], ids[1][now[1] - 1]))
            before = now
        return len(ids[0]), len(ids[1]), links, ";".join(groups)


@pytest.fixture(scope="module")
def direct():
    return Direct()


@pytest.fixture(scope="module")
def by_words():
    return alignment.WordAligner(*tokenizer_files())


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab Zé1'.,\n\t  ▁日ß\x00<|>"), max_size=30))
def test_words_align_like_whole_texts(direct, by_words, text):
    n_a, n_b, links, groups = direct.align(text)
    found = by_words.align([text, "other words", text])
    assert found[0] == found[2] and (found[0][0], found[0][1], found[0][3]) == (n_a, n_b, groups)
    assert len(found[0][2]) == by_words.link_type.itemsize * len(links)


@pytest.mark.parametrize("block", [alignment.BLOCK_PAIRS, 5])
def test_counts_weigh_copies(spark, direct, monkeypatch, block):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", block)
    texts = ["the cat sat", "the cat sat", "The cat, unbelievably", "a ▁ b", None, "", "<|endoftext|>", "x" * 3000 + " y"] * 2
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, copies int").repartition(3)
    each = [direct.align(t or "") for t in texts]
    count = collections.Counter(link for _, _, links, _ in each for link in links)
    most = collections.Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    want = [(i, a, b, len(links), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links), hashlib.sha256(g.encode()).hexdigest() if a else "")
            for i, (a, b, links, g) in enumerate(each)]
    assert sorted(tuple(r) for r in alignment.align_texts(df, *tokenizer_files()).collect()) == want


def test_jobs_on_empty_tables(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    assert jobs.align_documents(spark, scratch).collect() == jobs.extract_pages(spark, scratch).collect() == []


def test_words_that_recur_are_aligned_once(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 4)
    aligner, learned = alignment.WordAligner(*tokenizer_files()), []
    learn = aligner._learn
    monkeypatch.setattr(aligner, "_learn", lambda words: (learned.extend(words), learn(words)))
    texts = ["to be", "to go", "to see us", "to do"]
    found = [aligner.align([text])[0] for text in texts]
    assert learned.count("to") == 1
    assert found == [alignment.WordAligner(*tokenizer_files()).align([text])[0] for text in texts]
