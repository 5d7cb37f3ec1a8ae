"""Main text of pages, repair of conversations and hard negatives.

All pages, chat turns and vectors here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitestats.llm.conversation_repair import Repair, repair, report
from sitestats.llm.hard_negatives import SplitTree, mine
from sitestats.llm.main_text import extract_text, main_text
from sitestats.llm.queries import page_texts

LONG = "This paragraph has enough words to stand out from everything around it, and then some more."
PAGES = {
    "nothing": ("", ""),
    "plain text": ("just  text\n here", "just text here"),
    "marked article": (
        f"<nav><a>Home</a></nav><div class='ad'>{LONG}</div><article><h1>Title</h1><p>Of.</p><p>{LONG}</p><p>End</p></article>"
        f"<section id=comments><p>{LONG}</p></section><footer>{LONG}</footer>", f"Title\nOf.\n{LONG}\nEnd"),
    "unmarked article": (
        "<body class='has-sidebar'><div id='menu'><ul><li><a>Home</a><li><a>Shop</a></ul></div>"
        f"<div class='cookie-notice'>{LONG}</div><div id='text'><h2>Title</h2><p>{LONG}</p><p>Short.</p>"
        f"<div class='advert'>{LONG}</div><p>Last &amp; <b>lea</b>st</p></div><div class='sidebar'>{LONG}</div></body>",
        f"Title\n{LONG}\nShort.\nLast & least"),
    "unknown parts fall below the article": (
        f"<div><div>Welcome, guest</div></div><div><div><p>{LONG}</p><p>{LONG}</p></div></div><div><div>Made in a hurry</div></div>",
        f"{LONG}\n{LONG}"),
    "unclosed paragraphs": (f"<p class=notice>Closed on Monday<p>{LONG}<p>More", f"{LONG}\nMore"),
    "scripts and comments": ("<script>var a='</p><p>no</p>'</script><!-- <p>no</p> --><p>yes<br>and&nbsp;no</p><style>p{}", "yes and no"),
    "cut off inside a tag": ("<article><p>Text</p><a href='x", "Text"),
    "lone signs": ("<p>1 < 2 &lt; 3 && so on", "1 < 2 < 3 && so on"),
    "form around the page": ("<form><main><p>Text</p><form><label>Name</label></form></main></form>", "Text"),
}


@pytest.mark.parametrize("page, text", PAGES.values(), ids=PAGES)
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("piece", ["<", "<!--", "<a ", "<a href='", "<p>", "<div>", "<b><p>", "</div>", "&", "<script>", "<li>"])
def test_broken_pages_take_time_in_proportion(piece):
    main_text(piece * 20_000)


def test_pages_keep_their_columns(spark):
    rows = [(1, "u", None), (1, None, "<p>a</p>"), (None, "u", "<p>b</p>" * 3)]
    pages = spark.createDataFrame(rows, "page_id long, row string, html string")
    found = sorted(map(tuple, extract_text(pages).collect()), key=str)
    assert found == sorted([(1, "u", ""), (1, None, "a"), (None, "u", "b\nb\nb")], key=str)
    assert extract_text(pages.limit(0)).collect() == []


def test_page_query(spark, sf0001):
    html = {row.page_id: row.html for row in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    rows = page_texts(spark, sf0001).collect()
    assert len(rows) == len(html)
    for row in rows:
        article = re.search("(?s)<article>(.*)</article>", html[row.page_id])[1]
        words = re.sub("<[^>]*>", " ", article).replace("&amp;", "&").replace("&quot;", '"').split()
        assert row.text.split() == words and row.n_chars == len(row.text)


GOOD = re.compile("(s?(ua)+)?")


def cheapest(rows):
    """Try all edits: (cost, letters, roles) of the best ones."""
    inserts = [("", 0), ("u", 5), ("a", 5), ("ua", 10), ("au", 10)]
    best = None
    choices = []
    for role, fault in rows:
        extra = 5 if fault == "truncated" else 0
        kept = [] if fault in ("blank", "duplicate") else [("K", role[:1], extra), ("R", "u", 1 + extra), ("R", "a", 1 + extra)]
        choices.append([("D", "", 2), *kept])
    for edits in itertools.product(*choices):
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            cost = sum(e[2] for e in edits) + sum(a[1] for a in added)
            if best and cost > best[0]:
                continue
            roles = added[0][0] + "".join(e[1] + a[0] for e, a in zip(edits, added[1:]))
            if GOOD.fullmatch(roles):
                letters = "I" * len(added[0][0]) + "".join(e[0] + "I" * len(a[0]) for e, a in zip(edits, added[1:]))
                best = min(best or (99, "", ""), (cost, letters, roles))
    return best


def test_repair_is_the_cheapest():
    rng = random.Random(3)
    for _ in range(250):
        rows = [(rng.choice(["user", "assistant", "user", "assistant", "system", " "]),
                 rng.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(rng.randint(0, 4))]
        work = Repair()
        edits = [edit for i, (role, fault) in enumerate(rows) for edit in work.add(i, role, "", fault)] + list(work.end())
        assert (sum(e[1] for e in edits), "".join(e[0] for e in edits),
                "".join(e[5][0] for e in edits if e[5])) == cheapest(rows), rows


def test_repair_holds_only_what_is_undecided():
    work = Repair()
    for i in range(2000):
        list(work.add(i, ("user", "assistant")[i % 2], "x", None))
        step, depth = next(iter(work.paths.values()))[2], 0
        while step is not work.root:
            step, depth = step.before, depth + 1
        assert depth < 10


def test_repair_of_odd_conversations(spark):
    rows = [(1, 0, "user", "Hi.", 0), (1, 0, "user", "Hi.", 0), (1, 2, "assistant", "Yes!", 0),
            (2, None, None, None, 0), (2, 5, "system", "Be kind.", 0),
            (3, 1, "user", "Why?", 0), (3, 2, "user", "Tell me.", 0), (None, 1, "assistant", "cut off", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int")
    edits = repair(turns)
    assert {(r.conv_id, r.role, r.text) for r in edits.where("edit != 'D'").collect()} == {
        (1, "user", "Hi."), (1, "assistant", "Yes!"), (3, "user", "Why?"), (3, "assistant", "Tell me.")}
    found = {r[0]: tuple(r)[1:8] for r in report(edits).collect()}
    assert found == {1: (1, 0, 1, 0, 1, 2, "KDK"), 2: (0, 1, 0, 0, 1, 4, "DD"), 3: (0, 0, 0, 0, 1, 1, "KR"),
                     None: (0, 0, 0, 1, 0, 2, "D")}
    assert report(repair(turns.limit(0))).collect() == []


def brute_negatives(rows, is_anchor):
    usable = {}
    for key, label, vector in sorted((r for r in rows if None not in r and None not in r[2] and np.isfinite(r[2]).all()), key=str):
        usable.setdefault(key, (label, np.floor(256 * np.array(vector, float)).astype(int)))
    out = []
    for key, (label, vector) in usable.items():
        if is_anchor(key):
            scores = sorted((-int(vector @ other), i, kind) for i, (kind, other) in usable.items() if i != key)
            for score, positive, _ in [s for s in scores if s[2] == label][:5]:
                fits = [s for s in scores if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
                out += [(key, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:3], 1)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("sitestats.llm.hard_negatives.SAMPLE_ROWS", 100)
    monkeypatch.setattr("sitestats.llm.hard_negatives.BLOCK_ROWS", 40)
    monkeypatch.setattr("sitestats.llm.hard_negatives.BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=8) * 0.2).tolist()) for i in range(400)]
    rows += [(1000 + i, i % 2, centres[0].tolist()) for i in range(90)]             # one vector in many copies
    rows += [(2000, None, [1.0] * 8), (2001, 1, None), (2002, 1, [None] * 8), (2003, 1, [float("nan")] * 8),
             (None, 1, [1.0] * 8), (2004, 0, [0.0] * 8), (2005, 1, []), (2006, 2, [-1.0] * 8)]
    vectors = spark.createDataFrame(rows, "id long, label int, vector array<double>")
    found = mine(vectors.withColumn("leaf", F.lit("clash")), F.col("id") % 10 == 0)
    padded = [(i, label, vector if vector != [] else [0.0] * 8) for i, label, vector in rows]
    assert sorted(map(tuple, found.collect())) == brute_negatives(padded, lambda i: i % 10 == 0)
    assert mine(vectors.limit(0), F.col("id") % 10 == 0).collect() == []


def test_split_tree_leaves_out_far_subtrees():
    rng = np.random.default_rng(2)
    vectors = np.floor(np.repeat(rng.normal(size=(20, 8)) * 1000, 50, axis=0) + rng.normal(size=(1000, 8)) * 10)
    tree = SplitTree(vectors[::3])
    tree.set_ranges(list(tree.measure(vectors)))
    leaves = tree.place(vectors)[0]
    visited = 0
    for anchor in vectors[::50]:
        scores = vectors @ anchor
        low = np.array([np.sort(scores)[-20]])
        reached = tree.leaves_within(anchor, low, np.array([np.inf]))
        assert set(leaves[scores >= low]) <= reached
        visited += len(reached)
    assert visited < 0.3 * 20 * tree.n_leaves
