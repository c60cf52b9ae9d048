"""Token alignment, source mixing and ranked search against plain versions. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hrlake.llm import lexical_search, source_mix, token_alignment

ODD = [None, "", " \n\t", "a", "Ab", "é" * 300, "x" * 5000, "  two  spaces  ", "0\x001", "a▁b", "<s> </s> <|endoftext|>", "日本語 ½ ﬁ \U0001F600", "1 1 1 1"]
SCHEMA = "doc_id long, text string, source string, size string, pair string, item_id string, n long, block string"


@pytest.fixture(scope="module", autouse=True)
def importable(spark):
    """Python workers find the library where this process did."""
    spark.sparkContext.environment["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def made_up(n: int = 80) -> list[str | None]:
    draw = random.Random(5)
    words = ["the", "of", "naïve", "Haus", "tokenizer", "42", "re-run", "it's", "señor,", "x_y", "\n", "Überzug"]
    return [" ".join(draw.choices(words, k=draw.choice([1, 5, 40, 200]))) for _ in range(n)] + ODD


def frame(spark, rows):
    """(doc_id, text, source) with more columns, whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "k", "n", "y", 1, "b") for i, t, s in rows], SCHEMA)


def brute_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte_of = token_alignment._printable_bytes()
    docs, counts = [], Counter()
    for text in texts:
        whole = (" " + text) if text else ""
        ids_a = a.encode(whole, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        groups = []
        if b"".join(bytes_a) == b"".join(bytes_b) == whole.encode() and text:
            ends = [np.cumsum([len(x) for x in found]).tolist() for found in (bytes_a, bytes_b)]
            lo = [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                hi = [ends[0].index(end) + 1, ends[1].index(end) + 1]
                groups.append((ids_a[lo[0] : hi[0]], ids_b[lo[1] : hi[1]]))
                lo = hi
        links = [(x, y) for left, right in groups for x in left for y in right]
        counts.update(set(links))
        docs.append((groups, links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = []
    for groups, links in docs:
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links), sum(counts[p] == best[p[0]] for p in links),
                    sum(counts[p] for p in links), hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return out


@pytest.mark.parametrize("small", [False, True])
def test_aligned_tokens_equal_a_plain_version(spark, monkeypatch, small):
    texts = made_up()
    if small:  # many blocks of documents
        texts = texts[-40:]
        real = token_alignment.aligned_blocks
        monkeypatch.setattr(token_alignment, "aligned_blocks", lambda docs, *files: real(docs.repartition(7), *files))
    found = token_alignment.align_tokenizers(frame(spark, [(i, t, None) for i, t in enumerate(texts)])).sort("doc_id").collect()
    names = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    assert [tuple(r[c] for c in names) for r in found] == brute_alignment(texts)
    assert found[texts.index("a▁b")]["n_a"] == 0


def test_common_ends_are_found_across_merge_pieces():
    draw = np.random.default_rng(2)
    for _ in range(60):
        a, b = (np.unique(draw.integers(0, draw.integers(2, 3000), draw.integers(0, 2000))) for _ in range(2))
        at, to = token_alignment.common_ends(a, b)
        assert a[at].tolist() == b[to].tolist() == np.intersect1d(a, b).tolist()


def test_empty_tables_give_no_rows(spark):
    docs = frame(spark, [])
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert token_alignment.align_tokenizers(docs).count() == 0
    assert source_mix.mix_sources(docs, source_mix.cycled_weights(docs, (3, 1))).count() == 0
    assert lexical_search.best_documents(docs, items).count() == 0
    assert lexical_search.best_documents(frame(spark, [(1, "some", None)]), items.limit(0)).count() == 0


def brute_targets(sizes: dict, weights: dict, share: float, most: int) -> dict:
    """Deal the words out again and again until no source gets more than it can give."""
    full, left = {}, share * sum(sizes.values())
    while True:
        open_ = {s: w for s, w in weights.items() if s not in full}
        targets = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = {s for s, t in targets.items() if t > most * sizes[s]}
        if not over:
            return full | targets
        for s in over:
            full[s] = most * sizes[s]
            left -= full[s]


def test_every_source_comes_near_its_target(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "STEP_BITS", 6)  # several depths
    draw = random.Random(4)
    sources = ["a"] * 2500 + ["b"] * 60 + ["é"] * 900 + ["Z"] * 700 + [None] * 800 + ["tiny"]
    rows = [(i, " \n".join(["w"] * draw.randint(0, 30)) + " ", s) for i, s in enumerate(sources)] + [(-1, None, "a"), (-2, "", "none"), (7, "same text", "b"), (7, "same text", "b")]
    docs = frame(spark, rows)
    mix = source_mix.mix_sources(docs, source_mix.cycled_weights(docs, (3, 1, 2)), percent=150, most=2).collect()
    again = source_mix.mix_sources(docs.repartition(5), source_mix.cycled_weights(docs, (3, 1, 2)), percent=150, most=2).collect()
    assert sorted(map(str, mix)) == sorted(map(str, again))
    assert sorted((r.doc_id, r.size) for r in mix) == sorted((i, len((t or "").split())) for i, t, _ in rows)
    names = sorted({s for s in sources if s} | {"none"}) + [None]
    sizes, taken, targets = Counter(), Counter(), {}
    for r in mix:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 2
    assert all(r.source_size == sizes[r.source] for r in mix)
    expected = brute_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}, 1.5, 2)
    for s in names:
        assert math.isclose(targets[s], expected[s], abs_tol=1e-6)
        assert abs(taken[s] - targets[s]) <= 15  # half of the longest document


def test_a_larger_mix_holds_the_smaller_one(spark):
    docs = frame(spark, [(i, "w " * (i % 9), "ab"[i % 2]) for i in range(600)])
    weights = source_mix.cycled_weights(docs, (3, 1))
    small, large = ({r.doc_id: r.copies for r in source_mix.mix_sources(docs, weights, percent=p).collect()} for p in (40, 70))
    assert all(small[i] <= large[i] for i in small) and sum(small.values()) < sum(large.values())


def brute_ranking(docs, items, top):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counted = [(i, Counter(terms(t))) for i, t, _ in docs]
    n_docs, n_words = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = set()
    for item, text in items:
        found = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score and i is not None:
                found.append((-score, i))
        out |= {(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(found)[:top])}
    return out


@pytest.mark.parametrize("block_values", [200, 2_000_000])
def test_ranking_equals_a_plain_version(spark, monkeypatch, block_values):
    monkeypatch.setattr(lexical_search, "BLOCK_VALUES", block_values)
    draw = random.Random(6)
    words = [f"W{i}" for i in range(40)] + ["é", "naïve", "ß", "日本"]
    phrase = " ".join(words[:9])
    docs = [(i, "-".join(draw.choices(words, k=draw.choice([1, 3, 30]))), None) for i in range(300)] + [(400 + i, t, None) for i, t in enumerate(ODD)]
    docs += [(None, phrase, None), (500, phrase, None), (499, phrase, None), (501, phrase * 2, None)]
    items = [(i, phrase + " " + " ".join(draw.choices(words, k=i))) for i in range(12)] + [(50, None), (51, ""), (52, "unknown"), (53, "w1 w1 w1 W1"), (None, "w2")]
    found = lexical_search.best_documents(frame(spark, docs).repartition(3), spark.createDataFrame([*items, items[3]], "item_id long, text string"), top=7)
    assert {tuple(r) for r in found.collect()} == brute_ranking(docs, items, 7) and found.count() == len(brute_ranking(docs, items, 7))


def test_items_share_sums():
    items = [[1, 2, 3, 4, 9], [1, 2, 3, 4, 8], [1, 2, 3, 4], [7, 7, 7], [7, 7]]
    levels, entries = lexical_search.shared_sums(items, 10)
    values = {i: Counter([i]) for i in range(10)}
    for level in levels:
        for a, b in level.tolist():
            values[len(values)] = values[a] + values[b]
    assert [sum((values[e] for e in row), Counter()) for row in entries] == [Counter(row) for row in items]
    assert [len(row) for row in entries] == [2, 2, 1, 2, 1]


def test_items_searched_in_turns_give_the_same(spark, monkeypatch):
    docs = frame(spark, [(i, f"a{i % 7} b{i % 5}", None) for i in range(60)])
    items = spark.createDataFrame([(i, f"a{i} b{i}") for i in range(9)], "item_id long, text string")
    whole = sorted(map(tuple, lexical_search.best_documents(docs, items, top=3).collect()))
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 20)
    assert sorted(map(tuple, lexical_search.best_documents(docs, items, top=3).collect())) == whole
