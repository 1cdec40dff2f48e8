"""Periodic runs, aligned tokenizers and MinHash groups against brute-force versions.

All texts in this file are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_leaks, keep_one_of_near_duplicates
from gridlens.llm.linking import rows_with_ids
from gridlens.llm.minhash_groups import minhash_groups, signatures
from gridlens.llm.parity_join import near_duplicate_groups
from gridlens.llm.periodic_runs import CommonExtensions, collapse_runs
from gridlens.llm.token_alignment import WordTable, align_tokens, count_links, merge_ends

SYLLABLES = [a + b for a in "ba ke li mo nu pra sto vi".split() for b in "dan fel gor hum jis kol mer nat pos rit".split()]
FILES = [f"{os.environ.get('TOKENIZER_DIR', '')}/{name}" for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"row": F.lit("x"), "links": F.lit(1), "component": F.lit(2)})


def plain_runs(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_common_extensions_equal_direct_comparison():
    rng = np.random.default_rng(3)
    unit = rng.integers(0, 3, 50)
    items = np.concatenate((np.tile(unit, 6), rng.integers(0, 2, 200), np.tile(unit, 4)[7:], np.zeros(90, np.int64)))
    one, other = rng.integers(0, len(items), (2, 4000))
    one, other = one[one != other], other[one != other]
    want = []
    for a, b in zip(one, other, strict=True):
        k = 0
        while max(a, b) + k < len(items) and items[a + k] == items[b + k]:
            k += 1
        want.append(k)
    assert CommonExtensions(items)(one, other).tolist() == want


def test_runs_equal_brute_force(spark):
    rng, rows = random.Random(8), [(1, None), (2, ""), (3, " \n"), (4, "no no " * 6), (5, "No no " * 6), (None, "ha " * 12), (7, "x\x0by\x1cz \x0c" * 9), (7, "ha\n" * 11)]
    for doc_id in range(10, 160):
        words = rng.choices(SYLLABLES[:rng.choice([1, 2, 4, 30])], k=rng.choice([12, 40, 150, 700]))
        start, period = rng.randrange(len(words)), rng.randint(1, 60)
        rows.append((doc_id, "  ".join(words[k] if k < start else words[start + (k - start) % period] if start + period < len(words) else "end" for k in range(len(words)))))
    got = collapse_runs(table(spark, rows)).collect()
    assert len(got) == len(rows)
    found = Counter((r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in got)
    want = Counter()
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 12)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want[doc_id, len(words), tuple(runs), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    assert found == want
    assert collapse_runs(table(spark, [])).collect() == []


def test_merge_can_start_anywhere():
    rng = np.random.default_rng(5)
    one, other = (np.append(np.unique(rng.integers(1, 30_000, size)), 30_000) for size in (6000, 9000))
    a, b, cut = merge_ends(one, other)
    assert one[a[cut]].tolist() == np.intersect1d(one, other).tolist()
    begin = lambda ends, at: np.where(at > 0, ends[at - 1], 0)
    assert (np.maximum(begin(one, a), begin(other, b)) < np.minimum(one[a], other[b])).all()
    assert len(a) == len(one) + len(other) - cut.sum()


@pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="needs the public tokenizers' files")
def test_aligned_tokens_equal_brute_force(spark):
    whole = WordTable(*FILES)
    rng = random.Random(6)
    texts = [None, "", " ", "  two  spaces ", "<|endoftext|> and </s>", "a ▁ b", "naïve 日本語テキスト 🙂🙂", "a" * 5000, "\n\n\tx  y\x1c z\r\n", "It's 12,5 %."]
    texts += [" ".join(rng.choices(SYLLABLES, k=rng.randint(1, 60))).title() for _ in range(40)]
    rows = [(k, text) for k, text in enumerate(texts)] + [(3, texts[3]), (None, "It's 12,5 %.")]
    groups, links = {}, {}
    for _, text in rows:
        one = whole.one.encode(" " + text, add_special_tokens=False).ids if text else []
        other = whole.other.encode(text) if text else []
        pieces = [[whole.bytes_of_one[k] for k in one], [whole.bytes_of_other[k] for k in other]]
        if text and any(b"".join(p) != b" " + text.encode() for p in pieces):
            one, other, pieces = [], [], [[], []]
        ends = [np.cumsum(list(map(len, p))).tolist() for p in pieces]
        start, groups[text] = 0, []
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups[text].append([[k for k, e in zip(ids, at, strict=True) if start < e <= end] for ids, at in zip((one, other), ends, strict=True)])
            start = end
        links[text] = Counter((a, b) for left, right in groups[text] for a in left for b in right)
    count = Counter(pair for _, text in rows for pair in links[text])
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    want = Counter((
        doc_id, sum(len(a) for a, _ in groups[text]), sum(len(b) for _, b in groups[text]), len(groups[text]), links[text].total(),
        ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups[text]),
        sum(n for pair, n in links[text].items() if count[pair] == most[pair[0]]), sum(n * count[pair] for pair, n in links[text].items())) for doc_id, text in rows)
    got = count_links(align_tokens(table(spark, rows), *FILES))
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert Counter(map(tuple, got.collect())) == want
    assert count_links(align_tokens(table(spark, []), *FILES)).collect() == []


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    both, rest = rng.integers(0, 1 << 64, 700, dtype=np.uint64), rng.integers(0, 1 << 64, 300, dtype=np.uint64)
    one, other = signatures([np.concatenate((both, rest[:150])), np.concatenate((both, rest[150:]))])
    assert abs((one == other).mean() - 0.7) < 0.15


def test_minhash_groups_equal_brute_force(spark):
    rng, rows = random.Random(14), []
    for family in range(10):
        base = random.Random(family).choices(SYLLABLES, k=rng.choice([4, 8, 40, 150, 600]))
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(SYLLABLES)
            rows.append((len(rows) + 1, " ".join(copy)))
    rows += [(900, rows[0][1].upper() + "\n"), (901, None), (902, " \t"), (903, "one two"), (904, "One  TWO"), (905, "one two"), (905, rows[20][1]), rows[0], (None, rows[0][1])]
    sets = []
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets.append((doc_id, {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()))
    near = defaultdict(set)
    for a, one in sets:
        for b, other in sets:
            if None not in (a, b) and one and 100 * len(one & other) >= 85 * len(one | other):
                near[a].add(b)

    def smallest(doc_id):
        seen, waiting = {doc_id}, [doc_id]
        while waiting:
            new = near[waiting.pop()] - seen
            seen |= new
            waiting += new
        return min(seen)

    want = Counter((i, len(s), None, True) if i is None else (i, len(s), smallest(i), smallest(i) == i) for i, s in sets)
    assert Counter(map(tuple, minhash_groups(table(spark, rows), shingle_words=3, min_percent=85).collect())) == want
    assert minhash_groups(table(spark, [])).collect() == []
    other = near_duplicate_groups(table(spark, rows), shingle_words=3, min_percent=85).collect()
    assert Counter(map(tuple, other)) == Counter(w[:3] for w in want.elements())


def test_bitmap_passes_all_wanted_rows(spark):
    rows = spark.range(5000).union(spark.createDataFrame([(None,)], "id long"))
    got = {r.id for r in rows_with_ids(rows, spark.range(0, 5000, 7)).collect()}
    assert got >= set(range(0, 5000, 7)) and len(got) < 800 and None not in got
    assert rows_with_ids(rows, spark.range(0)).count() == 0


def test_pipeline_stages_judge_rows_without_an_id_and_with_the_same(spark, tmp_path):
    item, other = (" ".join(random.Random(seed).choices(SYLLABLES, k=60)) for seed in (1, 2))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"before {item} after"), (None, other), (1, item), (2, other), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and Counter(map(tuple, left.collect())) == Counter([(None, other), (2, other), (3, None), (4, "")])
    assert drop_benchmark_leaks(spark, docs.limit(0), str(tmp_path)).collect() == []
    twice = spark.createDataFrame([(7, "b c"), (7, "a b"), (None, "b c")], "doc_id long, text string")
    assert {tuple(r) for r in keep_one_of_near_duplicates(spark, twice, "").collect()} == {(7, "a b"), (None, "b c")}
