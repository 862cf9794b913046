"""URL lists, mixing, packing, token attribution and toxicity on small rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from halftime.llm import toxicity
from halftime.llm.mixing import mix_documents, take_copies
from halftime.llm.packing import pack_documents, pack_lengths
from halftime.llm.token_counts import byte_encoder, count_section_tokens
from halftime.llm.toxicity import TermTrie, fit_model, quotation, score_texts
from halftime.llm.url_filter import EXAMPLE_RULES, filter_urls

DOCUMENTS = "doc_id long, text string, source string, size string"
TEXTS = [None, "", " ", "one", "It's a Test.\nOf lines,\n\nand Été!", "x " * 9000, "<|endoftext|> ok", "İstanbul ΣΣ"]


def test_urls(spark):
    urls = [
        ("http://A.Example.NET/en/1?x", "a.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://example.net/de", "example.net", "/de", "net/", "block"),
        ("ftp://notexample.com/de/x#y", "notexample.com", "/de/x", None, "allow"),
        ("http://w.example.com/de/x", "w.example.com", "/de/x", "example.com/de/", "block"),
        ("http://some.net", "some.net", "", None, "allow"),
        ("no host/net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    frame = spark.createDataFrame([(i, u[0], "k") for i, u in enumerate(urls)] + [(0, urls[0][0], "k")], "page_id long, url string, key string")
    rules = spark.createDataFrame(EXAMPLE_RULES, "rule string, verdict string")
    got = sorted(map(tuple, filter_urls(frame, rules).collect()), key=lambda r: r[0])
    assert got == [(0, *urls[0][1:])] + [(i, *u[1:]) for i, u in enumerate(urls)]
    # A filter of one block lets everything through to the exact join.
    assert sorted(map(tuple, filter_urls(frame, rules, max_blocks=1).collect()), key=lambda r: r[0]) == got
    assert filter_urls(frame.limit(0), rules).collect() == []
    assert {r.verdict for r in filter_urls(frame, rules.limit(0)).collect()} == {"allow"}


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 7), [None, "a", "b", "c"][i % 4], "s") for i in range(4000)] + [(5000, None, "a", None)]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    got = mix_documents(frame).collect()
    assert len(got) == len(rows) and all(r.taken == r.copies * r.size and 0 <= r.copies <= 2 for r in got)
    sizes, targets, taken = {}, {}, {}
    for r in got:
        sizes[r.source], targets[r.source] = r.source_size, r.target
        taken[r.source] = taken.get(r.source, 0) + r.taken
    # Weights 5, 2, 1 and again 5 for null: two sources reach twice their size, the rest is shared 2 to 1.
    rest = 1.5 * sum(sizes.values()) - 2 * sizes["a"] - 2 * sizes[None]
    assert targets == pytest.approx({"a": 2 * sizes["a"], None: 2 * sizes[None], "b": rest * 2 / 3, "c": rest / 3})
    assert all(abs(taken[s] - targets[s]) <= 7 for s in sizes)
    assert take_copies(frame).count() == sum(r.copies for r in got)
    assert mix_documents(frame.limit(0)).collect() == []


@pytest.mark.parametrize("counts", [{10: 3}, {4: 9, 6: 7, 3: 5, 1: 2}, {7: 2, 5: 5, 2: 11}, {1: 25}, {}])
def test_pack_plan_is_gapless(counts):
    filled, seen = {}, {length: set() for length in counts}
    for length, first, count, sequence, offset in pack_lengths(counts, 10):
        seen[length].update(range(first, first + count))
        for i in range(count):
            filled.setdefault(sequence + i, []).append((offset, length))
    assert {k: len(v) for k, v in seen.items()} == counts
    for parts in filled.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert ends[-1] <= 10 and [o for o, _ in sorted(parts)] == [0, *ends[:-1]]


def test_packed_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    frame = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(TEXTS)], DOCUMENTS)
    expected = []
    for i, text in enumerate(TEXTS):
        ids = np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        expected += [(i, k, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())) for k, at in enumerate(range(0, len(ids), 4096))]
    got = pack_documents(frame, path)
    assert sorted(map(tuple, got.select("doc_id", "piece", "start", "length", "ids_crc32").collect())) == expected
    assert pack_documents(frame.limit(0), path).collect() == []


def test_section_tokens_add_up(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding: tiktoken.Encoding = byte_encoder(path)[0]
    frame = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(TEXTS)], DOCUMENTS)
    sums = {}
    for r in count_section_tokens(frame, path).collect():
        sums[r.doc_id] = sums.get(r.doc_id, 0) + r.n_tokens
    assert sums == {i: len(encoding.encode_ordinary(t or "")) for i, t in enumerate(TEXTS)}


def test_misspelt_terms():
    trie = TermTrie({"villain": 0, "cad": 1})
    found = {w: trie.find(w) for w in ("villain", "vilain", "villlain", "vi1lain", "villai", "xillain", "cat", "cad")}
    assert found == {"villain": {0: 0}, "vilain": {0: 1}, "villlain": {0: 1}, "vi1lain": {0: 1}, "villai": {0: 1}, "xillain": {}, "cat": {}, "cad": {1: 0}}
    assert quotation('they said "you villain" twice'.split(), 3) and not quotation("you villain".split(), 1)


def test_quotations_are_sought_near_marks_only(monkeypatch):
    # Made up for the test.
    words = ('plain ' * 30 + 'he said: you cad and "you villain" went ' + 'plain ' * 30 + 'cad” “so they wrote, cad cad cad cad').split()
    looked = []
    monkeypatch.setattr(toxicity, "quotation", lambda words, at: looked.append(at) or quotation(words, at))
    found = toxicity.quotations(words)
    assert found == {at for at in range(len(words)) if quotation(words, at)} and found
    assert len(looked) < len(words) / 2
    looked.clear()
    lexicon = toxicity.Lexicon([("villain", ("villain",)), ("cad*", ("cad",))])
    assert toxicity.text_features(lexicon, "a vilain and a cad, a cad", 2).keys() >= {0, 1, 3, 4} and not looked


def test_toxicity_learns_terms(spark):
    # Made-up insults stand for the learned terms.
    rows = [(i, f"word{i % 17} other{i % 13} " + ("blorp you snarkle" if i % 4 == 0 else "kind you friend"), None, None) for i in range(400)]
    frame = spark.createDataFrame(rows + [(900, None, None, None), (901, "you snarkel blorp", None, None)], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(5, None)], "doc_id long, toxic int")
    scored = {r.doc_id: r.toxicity for r in score_texts(frame, *fit_model(frame, labels)).collect()}
    assert all((scored[i] >= 0.5) == (i % 4 == 0) for i in range(400)) and scored[900] < 0.5 <= scored[901]
    unlabelled = fit_model(frame, labels.limit(0))
    assert all(0 <= r.toxicity <= 1 for r in score_texts(frame, *unlabelled).collect())


def test_misspelt_terms_alone_are_toxic(spark):
    # Made-up insults, misspelt on purpose for this test; no text holds one as it was learned.
    misspelt = ["you snrkle blrp", "you snarkkle blorrp", "you sn*rkle bl*rp"]
    rows = [(i, f"word{i % 17} other{i % 13} " + ("blorp you snarkle" if i % 4 == 0 else "kind you friend"), None, None) for i in range(300)]
    frame = spark.createDataFrame(rows + [(900 + i, text, None, None) for i, text in enumerate(misspelt)], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    scored = score_texts(frame, *fit_model(frame, labels)).where("doc_id >= 900").collect()
    assert len(scored) == 3 and all(r.toxicity >= 0.5 for r in scored)
