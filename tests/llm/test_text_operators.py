"""Text operators against plain Python versions, over small rows with odd ones among them."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from sitestats.llm import line_dedup, quality_rules, source_mix, token_codec, token_counts
from sitestats.llm.byte_pairs import SPLIT_PATTERN, tokenizer_file

WORD = r"[^\x20\x09-\x0D]+"
# Invented texts: null, empty, blanks only, repeats, one long unbroken run, other scripts.
TEXTS = [None, "", " \t\n", "a b c a b c a b c", "der Hund und die Katze\n" * 9, "x" * 4000 + " y", "é's ... 字字 \x1c\x85 z",
         "<|endoftext|>one<|endoftext|>", "The Same Line here\nother words\n  the same line HERE \t", "the same line here",
         " ".join(f"w{i % 97}" for i in range(900)), "the same line here"]


@pytest.fixture(scope="module")
def docs(spark):
    """Ids, texts and sources, with columns named like the operators' own."""
    rows = [(i, text, None if i == 3 else f"s{i % 3}", "n", 7) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string, size int")


def empty(docs):
    return docs.where("doc_id < 0")


def test_quality_counts(docs):
    for row in quality_rules.judge(docs).collect():
        text = TEXTS[row["row"]["doc_id"]] or ""
        words = re.findall(WORD, text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert not (row["kept"] and row["base_failed"])
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.keep_good(empty(docs)).count() == 0


def test_quality_keeps_prose_and_drops_symbols(spark):
    prose = " ".join(f"the road{i} of town{i * 7} was long" for i in range(20))
    noise = " ".join(f"word{i}### and{i}$$$" for i in range(60))
    rows = spark.createDataFrame([(1, prose), (2, noise)], "doc_id long, text string")
    assert [row.doc_id for row in quality_rules.keep_good(rows).collect()] == [1]


def test_mix_meets_targets(spark):
    rows = [(i, "word " * (i % 9 + 1), ["a", "b", "c", None][i % 4 if i % 3 else 0]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mix.mix(docs).selectExpr("row.source", "size", "source_size", "target", "copies").toPandas()
    by_source = found.assign(taken=found["size"] * found["copies"]).groupby("source", dropna=False).agg(
        {"size": "sum", "source_size": "first", "target": "first", "taken": "sum"})
    assert (by_source["size"] == by_source["source_size"]).all()
    assert (abs(by_source["taken"] - by_source["target"]) <= 9).all()
    assert abs(by_source["target"].sum() - found["size"].sum()) < 1e-6
    assert found["copies"].max() <= 3


def test_targets_stop_at_the_cap(spark):
    sources = spark.createDataFrame([("a", 10), ("b", 1000), (None, 0), ("c", 990)], "source string, source_size long")
    targets = {row.source: row.target for row in source_mix.source_targets(sources, (5, 2, 1), 3).collect()}
    # 'a' stops at 30; the other 1970 words go 2 to 1; a source without words takes none.
    assert targets == pytest.approx({"a": 30, "b": 1970 * 2 / 3, "c": 1970 / 3, None: 0})


def test_mix_of_odd_rows(docs):
    assert source_mix.take_mix(docs).columns == docs.columns
    assert source_mix.take_mix(empty(docs)).count() == 0


def test_wordless_documents_are_not_repeated_too_often(spark):
    rows = [(i, "word " * (i % 3), "small" if i % 50 else "large") for i in range(600)]
    rows += [(1000 + i, "many words here " * 40, "large") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert source_mix.mix(docs, (1, 5), 3).agg({"copies": "max"}).first()[0] == 3


def test_lines_against_one_pass(docs):
    owner, expected = {}, {}
    for doc_id, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        keys = [line.strip(" \t\n\x0b\x0c\r").lower() for line in lines]
        for key in keys:
            owner.setdefault(key, doc_id)
        expected[doc_id] = "\n".join(
            line for line, key in zip(lines, keys) if len(key) < 10 or owner[key] == doc_id)
    for batches in (1, 6):  # six batches also merge a full level of runs
        cleaned = line_dedup.dedupe_lines(docs, batches=batches).selectExpr("row.doc_id", "kept").collect()
        assert {row.doc_id: row.kept for row in cleaned} == expected
    assert line_dedup.drop_repeated_lines(empty(docs)).count() == 0


def test_runs_merge_only_for_a_later_batch(spark, monkeypatch):
    docs = spark.range(60).selectExpr("id as doc_id", "concat('a line of its own ', id) as text")
    made = []

    class Watched(line_dedup.LineRuns):
        def __init__(self):
            super().__init__()
            made.append(self)

    monkeypatch.setattr(line_dedup, "LineRuns", Watched)
    for batch_docs, levels in ((60, [1]), (15, [4]), (12, [1, 1])):
        line_dedup.dedupe_lines(docs, batch_docs=batch_docs)
        assert [len(level) for level in made[-1].levels] == levels


def test_small_corpora_meet_merged_runs_too(spark, monkeypatch):
    docs = spark.range(60).selectExpr("id as doc_id", "concat('a line of its own ', id % 50) as text")
    met = []

    class Watched(line_dedup.LineRuns):
        def unseen(self, keys):
            rest = super().unseen(keys)
            met.append([len(level) for level in self.levels])
            return rest

    monkeypatch.setattr(line_dedup, "LineRuns", Watched)
    cleaned = line_dedup.dedupe_lines(docs).where("n_dropped = 1").selectExpr("row.doc_id").collect()
    assert met == [[0], [1], [2], [3], [0, 1], [1, 1]]
    assert sorted(row.doc_id for row in cleaned) == list(range(50, 60))


def test_token_counts_equal_the_library(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for row in token_counts.count_tokens(docs, path).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
        assert row.n_bytes == len(text.encode())


@pytest.mark.parametrize("gap", ["\n\n", "\n \n", "\t\t", "   ", " \u2003 "])
def test_white_space_at_a_chunk_border(spark, gap):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=token_codec.load_ranks(path), special_tokens={})
    texts = ["one two " * 11 + "x" * shift + gap + "three four" * 9 for shift in range(14)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in token_codec.encode(docs, path, chunk=100, overlap=20).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])


def test_ids_equal_the_library_for_any_chunks(docs):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=token_codec.load_ranks(path), special_tokens={})
    twice = docs.union(docs.where("doc_id = 10"))  # a repeated long row comes back twice
    for chunk, overlap in ((100, 20), (token_codec.CHUNK, token_codec.OVERLAP)):
        rows = token_codec.decode(token_codec.encode(twice, path, chunk=chunk, overlap=overlap), path).collect()
        assert len(rows) == len(TEXTS) + 1
        for row in rows:
            text = TEXTS[row.doc_id] or ""
            assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
            assert bytes(row.data).decode() == text
