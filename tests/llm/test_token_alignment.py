"""Token alignment against a plain walk over every pair of tokens, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from precinct.llm import token_alignment as ta

from .conftest import frame


@pytest.fixture(scope="module")
def files():
    for library in ("tiktoken", "sentencepiece"):
        pytest.importorskip(library)
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
    return open(path("byte_bpe_50k.json"), encoding="utf-8").read(), open(path("piece_bpe_32k.model"), "rb").read()


def _plain_links(aligner: ta.Aligner, text: str) -> tuple[list, list, str]:
    """Links, groups and the groups' notation of one text."""
    ids = [own.tolist() for own, _ in aligner.encode([text.encode()])]
    spans = []
    for own, tokens in zip(aligner.tokens, ids):
        ends = np.cumsum([len(own[i]) for i in tokens]).tolist()
        spans.append([(i, a, b) for i, a, b in zip(tokens, [0, *ends], ends)])
    first, second = spans
    links = [(i, j) for i, a, b in first for j, c, d in second if a < d and c < b]
    cuts = sorted({b for *_, b in first} & {b for *_, b in second})
    groups = [[[i for i, _, b in side if a < b <= c] for side in spans] for a, c in zip([0, *cuts], cuts)]
    return links, groups, ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)


def test_alignment_equals_a_walk_over_all_pairs_of_tokens(spark, texts, files):
    draw = random.Random(2)
    parts = ["a", "The", "ing", " ", "  ", "\n", "123", "é", "日本", "<|endoftext|>", "</s>", "😀", "don't", "\r\n", "\t"]
    odd = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 25))) for _ in range(60)]
    some = [*texts[:70], *texts[-13:-1], *odd, "a ▁ mark that one tokenizer reads as a space"]
    aligner = ta.Aligner(*files)
    links, groups, shown = zip(*(_plain_links(aligner, t or "") for t in some))
    count = Counter(link for own in links for link in own)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    rows = ta.align_tokens(frame(spark, some, 3), *files).collect()
    assert len(rows) == len(some)
    for r in rows:
        own, text = links[r.doc_id], shown[r.doc_id]
        n_a, n_b = (sum(len(g[k]) for g in groups[r.doc_id]) for k in (0, 1))
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups[r.doc_id]), len(own))
        assert r.groups_sha256 == (hashlib.sha256(text.encode()).hexdigest() if text else "")
        assert (r.n_best, r.count_sum) == (sum(count[x] == most[x[1]] for x in own), sum(count[x] for x in own))
    assert rows and [r.n_a for r in rows if r.doc_id == len(some) - 1] == [0]


def test_ids_equal_those_of_the_file_s_own_library(texts, files):
    tokenizers = pytest.importorskip("tokenizers")
    library = tokenizers.Tokenizer.from_str(files[0])
    library.encode_special_tokens = True
    some = [t for t in texts if t] + ["<|endoftext|> don't  \u2003x\u0085 １２ ½ \r\n"]
    aligner = ta.Aligner(*files)
    for text in some:
        assert aligner.encode([text.encode()])[0][0].tolist() == library.encode(" " + text, add_special_tokens=False).ids
    with pytest.raises(ValueError, match="byte-level"):
        ta._byte_level_tokens(files[0].replace('"normalizer":null', '"normalizer":{"type":"NFC"}').replace('"normalizer": null', '"normalizer": {"type": "NFC"}'))


def test_pairs_count_documents_and_links_over_many_containers(spark, texts, files):
    some = [t for t in texts if t][:60] * 2  # repeated rows count repeatedly
    aligner = ta.Aligner(*files)
    per_text = [_plain_links(aligner, t)[0] for t in some]
    links, docs = Counter(x for own in per_text for x in own), Counter(x for own in per_text for x in set(own))
    pairs = ta.count_pairs(ta.index_links(frame(spark, some, 4), *files)).collect()
    assert {(r.a, r.b): (r.n_docs, r.n_links) for r in pairs} == {x: (docs[x], n) for x, n in links.items()}
    assert len(pairs) == len(links)


def test_bitmaps_return_what_they_were_given():
    draw = np.random.default_rng(4)
    for size in (1, 9, 300):
        pairs = np.unique(np.stack([draw.integers(0, 6, 400) ** 2, draw.integers(0, size, 400)], 1), axis=0)
        keys, packed, bitmaps = ta._bitmaps(pairs[:, 0], pairs[:, 1], size)
        row, slot = ta._slots(bitmaps, packed)
        assert sorted(map(list, zip(keys[row].tolist(), slot.tolist()))) == pairs.tolist()


def test_nothing_aligns_where_there_is_no_text(spark, no_docs, files):
    assert ta.align_tokens(no_docs, *files).count() == 0
    rows = ta.align_tokens(frame(spark, [None, ""]), *files).select(F.struct("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").alias("x"))
    assert [tuple(r.x) for r in rows.collect()] == [(0,) * 6 + ("",)] * 2
