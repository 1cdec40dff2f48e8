"""Each operator against a brute-force version or hand-computed results.

All texts, passwords and keys in this file are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from gridlens.llm import backoff_model
from gridlens.llm.backoff_model import PRIOR, score_texts
from gridlens.llm.benchmark_leaks import benchmark_leaks
from gridlens.llm.components import connected_components
from gridlens.llm.language_mixture import language_of, train_languages
from gridlens.llm.licences import find_licences, recognise
from gridlens.llm.parity_join import near_duplicate_groups
from gridlens.llm.passage_dedup import drop_repeated_passages
from gridlens.llm.secret_scan import find_secrets, redact, span_list
from gridlens.llm.source_mix import emit_copies, mix_sources
from gridlens.llm.url_templates import judge_urls
from gridlens.llm.weighted_sampling import fingerprints, likeness
from gridlens.llm.words import PIECE_BYTES, word_hashes

DOCS = "doc_id long, text string, source string, lang string"
WORDS = [a + b for a in "ba ke li mo nu pra sto vi".split() for b in "dan fel gor hum jis kol mer nat pos rit".split()]


def prose(seed: int, size: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=size)


def docs(spark, rows):
    return spark.createDataFrame([(*row, *[None] * (4 - len(row))) for row in rows], DOCS)


def test_word_hashes_do_not_depend_on_position_or_piece():
    long = b"x" * (PIECE_BYTES + 5)
    text = b" Alpha\tbeta alpha\n" + long + b" " + b"beta " * (PIECE_BYTES // 4) + b"ALPHA"
    found = word_hashes(text)
    assert len(found) == 4 + PIECE_BYTES // 4 + 1
    assert found[0] == found[2] == found[-1] != found[1] == found[4]
    assert found[3] == word_hashes(long)[0]
    assert len(word_hashes(b"")) == len(word_hashes(b" \n")) == 0


def test_components_of_chain_star_and_pair(spark):
    edges = [(k, k + 1) for k in range(1, 30)] + [(100, k) for k in range(101, 140)] + [(200, 201), (201, 200), (201, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 31), 1), **dict.fromkeys(range(100, 140), 100), 200: 200, 201: 200}


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(4), []
    for family in range(12):
        base = prose(family, rng.choice([5, 9, 40, 150, 600]))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append((len(rows) + 1, " ".join(copy)))
    rows += [(900, rows[0][1].upper() + "\n"), (901, None), (902, " \t"), (903, "one two"), (904, "One  TWO"), rows[0], (None, rows[0][1])]
    sets = {}
    for doc_id, text in rows:
        if doc_id is not None:
            words = (text or "").lower().split()
            sets[doc_id] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = near_duplicate_groups(docs(spark, rows), shingle_words=4, min_percent=85).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {(i, len(s), root(i)) for i, s in sets.items()}
    assert [r.component_id for r in got if r.doc_id is None] == [None]


def test_repeated_passage_stays_in_its_first_place_only(spark):
    passage = ". ".join(" ".join(prose(70 + k, 11)) for k in range(6)) + "."
    own = [". ".join(" ".join(prose(seed + k, 9)) for k in range(3)) + "." for seed in (10, 20, 30)]
    rows = [(3, f"{own[0]}\n{passage}"), (1, f"{own[1]}\n{passage}\n{own[2]}"), (5, passage), (7, None), (8, ""), (None, passage)]
    got = {r.doc_id: r for r in drop_repeated_passages(docs(spark, rows)).collect()}
    assert got[1].text == rows[1][1] and got[None].text == passage
    assert got[3].text == own[0] + "\n" and got[5].text == ""
    assert got[7].text is None and got[8].text == ""


def test_licences_by_sentences_and_rules(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
           "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
           "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
           "subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.")
    rows = [(1, mit), (2, "Licensed under CC BY-NC 4.0.\nMore."), (3, "A text about a driving licence."), (4, None),
            (5, "This work is licensed under the GNU General Public License, version 3. All rights reserved."), (6, "Some words\nReleased under the MIT License\nand more")]
    got = {r.doc_id: r.licences for r in find_licences(docs(spark, rows)).collect()}
    assert got == {1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: [], 4: [], 5: ["GPL-3.0", "all-rights-reserved"], 6: ["MIT"]}


GNU = """This {what} is free software{mark} you can redistribute it and/or modify
it under the terms of the GNU {kind}General Public License as published by
the Free Software Foundation{comma} either version {version} of the License, or
(at your option) any later version.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NOTICES = {
    APACHE: ["Apache-2.0"],
    "/*\n" + "".join(f" * {line}\n" for line in APACHE.splitlines()) + " */\nint x;": ["Apache-2.0"],
    GNU.format(what="program", mark=";", kind="", comma=";", version=2): ["GPL-2.0"],
    GNU.format(what="program", mark=":", kind="", comma=",", version=3): ["GPL-3.0"],
    GNU.format(what="library", mark=";", kind="Lesser ", comma=";", version=2.1): ["LGPL-2.1"],
    GNU.format(what="program", mark=":", kind="Affero ", comma=",", version=3): ["AGPL-3.0"],
    BSD: ["BSD-2-Clause"],
    BSD + """3. Neither the name of Example Inc. nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
""": ["BSD-3-Clause"],
    """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""": ["MPL-2.0"],
    """This program and the accompanying materials are made available under the
terms of the Eclipse Public License 2.0 which is available at
https://www.eclipse.org/legal/epl-2.0/""": ["EPL-2.0"],
    """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain worldwide.""": ["CC0-1.0"],
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
    "# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT\nimport os": ["GPL-2.0", "MIT"],
    "<!-- SPDX-License-Identifier: ISC -->": ["ISC"],
    "Start each file with SPDX-License-Identifier: MIT and a name.": ["MIT"],
}


@pytest.mark.parametrize("text", NOTICES)
def test_standard_notices(text):
    assert recognise(text)[1] == NOTICES[text]


BSD_TERMS = """Copyright (c) 2001, Example Ltd.
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright
   notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright
   notice, this list of conditions and the following disclaimer in the
   documentation and/or other materials provided with the distribution.
"""


@pytest.mark.parametrize(("text", "licence"), [
    (BSD_TERMS, "BSD-2-Clause"),
    (BSD_TERMS + """3. All advertising materials mentioning features or use of this software
   must display the following acknowledgement:
   This product includes software developed by Example Ltd.
4. Neither the name of Example Ltd. nor the
   names of its contributors may be used to endorse or promote products
   derived from this software without specific prior written permission.
""", "BSD-4-Clause"),
    ("Licensed under MIT.", "MIT"),
    ("MIT License\n\nCopyright (c) 2020 Example Ltd.", "MIT"),
    ("The MIT License (MIT)\n\nCopyright (c) 2020 Example Ltd.", "MIT"),
    ("""Permission is granted to anyone to use this software for any purpose,
including commercial applications, and to alter it and redistribute it
freely, subject to the following restrictions:""", "Zlib"),
    ("This is free and unencumbered software released into the public domain.\n", "Unlicense"),
    ("Mozilla Public License Version 2.0\n==================================\n\n1. Definitions", "MPL-2.0"),
    ("                   GNU LESSER GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007", "LGPL-3.0"),
    ("                                 Apache License\n                           Version 2.0, January 2004\n                        http://www.apache.org/licenses/\n\n", "Apache-2.0"),
    ("Copyright 2020 Example Ltd. All rights reserved.", "all-rights-reserved"),
])
def test_full_texts_headings_and_short_names(text, licence):
    assert recognise(text)[1] == [licence]


def test_model_scores_equal_counts_and_states_sum_to_one(spark):
    training = docs(spark, [(k, " ".join(prose(k, 80))) for k in range(20)])
    tested = docs(spark, [(1, "badan KEFEL unseen"), (2, None), (3, " "), (3, " "), (None, "badan")] + [(100 + k, w) for k, w in enumerate([*WORDS, "unseen"])])
    counts = Counter(w for k in range(20) for w in [*prose(k, 80), None])
    total, distinct = sum(counts.values()), len(counts)
    base = lambda words: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in [*words, None])
    got = score_texts(tested, training).collect()
    assert len(got) == tested.count()
    one = next(r for r in got if r.doc_id == 1)
    assert (one.n_tokens, one.n_known, one.train_tokens) == (4, 3, total)
    assert one.base_score == pytest.approx(base(["badan", "kefel", "unseen"]))
    # over all continuations of one state, probabilities sum to one: first word w, then the end
    single = {r.doc_id: r.score for r in got}
    ends = {}
    for k, word in enumerate([*WORDS, "unseen"]):
        ended = sum(prose(s, 80)[-1] == word for s in range(20))
        alone = (counts[None] + 0.1) / (total + 0.1 * (distinct + 1))
        ends[100 + k] = math.log10((ended + PRIOR * alone) / (counts[word] + PRIOR))
    first = sum(10 ** (single[i] - ends[i]) for i in ends)
    end_first = 10 ** single[2]
    assert first + end_first == pytest.approx(1)


def test_packed_counts_equal_plain_ones_in_many_parts(spark, monkeypatch):
    training, tested = docs(spark, [(k, " ".join(prose(k, 300))) for k in range(30)]), docs(spark, [(k, " ".join(prose(k, 90))) for k in range(25, 60)])
    whole = {r.doc_id: tuple(r) for r in score_texts(tested, training).collect()}
    monkeypatch.setattr(backoff_model, "CHUNK_BYTES", 3000)
    assert {r.doc_id: tuple(r) for r in score_texts(tested, training).collect()} == whole
    texts = [[*prose(k, 300), None] for k in range(30)]
    words, pairs = Counter(w for t in texts for w in t), Counter(p for t in texts for p in zip([None, *t], t, strict=False))
    alone = lambda w: (words[w] + 0.1) / (words.total() + 0.1 * (len(words) + 1))
    for k, row in whole.items():
        text = [*prose(k, 90), None]
        want = sum(math.log10((pairs[p] + PRIOR * alone(p[1])) / (words[p[0]] + PRIOR)) for p in zip([None, *text], text, strict=False))
        assert row[5] == pytest.approx(want)


def test_texts_learned_by_condition_are_moved_once(spark, monkeypatch):
    monkeypatch.setattr(backoff_model, "CHUNK_BYTES", 3000)
    rows = docs(spark, [*((k, " ".join(prose(k, 90))) for k in range(40)), (7, None), (None, "badan kefel")])
    learned = F.col("doc_id") % 3 != 0
    scored = score_texts(rows, learned)
    order = lambda found: sorted(map(tuple, found), key=str)
    assert order(scored.collect()) == order(score_texts(rows, rows.where(learned)).collect())
    assert re.search(r"ReusedExchange \[[^]]*\btext#", scored._jdf.queryExecution().executedPlan().toString())


def test_pairs_of_rare_words_are_scored_as_pairs(spark):
    # 30,000 different words, each far below a ten-thousandth of all
    training = docs(spark, [(k, " ".join(f"w{k}x{j}" for j in range(100))) for k in range(300)])
    got = {r.doc_id: r for r in score_texts(docs(spark, [(1, "w7x4 w7x5"), (2, "w7x5 w7x4")]), training).collect()}
    total, distinct = 300 * 101, 300 * 100 + 1
    word, end = (n + 0.1 for n in (1, 300))
    word, end = word / (total + 0.1 * (distinct + 1)), end / (total + 0.1 * (distinct + 1))
    start = PRIOR * word / (300 + PRIOR)  # no text starts with either
    assert got[1].score == pytest.approx(math.log10(start * (1 + PRIOR * word) / (1 + PRIOR) * PRIOR * end / (1 + PRIOR)))
    assert got[2].score == pytest.approx(math.log10(start * (PRIOR / (1 + PRIOR)) ** 2 * word * end))


def test_secret_spans_equal_patterns_and_random_strings_are_added(spark):
    rng = random.Random(1)
    key = lambda n, letters="0123456789abcdef": "".join(rng.choices(letters, k=n))
    rows = [(k, f"é password={key(18)} {' '.join(prose(k, 40))} token = \"{key(40)}\" secret: ab1 AKIA{key(16, 'ABCDEFGH234567')}") for k in range(60)]
    rows += [(200 + k, " ".join(prose(k + 500, 60))) for k in range(40)]
    rows += [(100, "secret=token:abcdefgh api_key:'xyz123'"), (101, None), (102, ""), (103, f"see {key(22)} and internationalisierung-der-woerter")]
    shapes = [("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]
    found = find_secrets(docs(spark, rows)).select("doc_id", span_list(F.col("known_spans")).alias("known"), span_list(F.col("spans")).alias("all")).collect()
    texts = dict(rows)
    for row in found:
        spans = sorted((m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, p, g, least) in enumerate(shapes) for m in p.finditer(texts[row.doc_id] or "") if len(m[g]) >= least)
        assert row.known == ",".join(s[2] for s in spans)
    assert {r.doc_id: r["all"] for r in found}[103] == "random:4:26"
    clean = {r.doc_id: r for r in redact(docs(spark, rows)).collect()}
    assert clean[103].text == "see [SECRET] and internationalisierung-der-woerter" and clean[101].text is None


def test_a_text_of_very_many_secrets_takes_little_time(spark):
    rng = random.Random(5)
    keys = ["%040x" % rng.getrandbits(160) for _ in range(40_000)]  # made up for the test
    text = "é " + " ".join(keys)
    began = time.monotonic()
    spans = find_secrets(docs(spark, [(1, text)])).selectExpr("transform(spans, s -> s.begin) as begins").first().begins
    assert spans == [m.start() for m in re.finditer("[0-9a-f]{24,}", text)]
    assert redact(docs(spark, [(1, text)])).first().text == "é " + " ".join(["[SECRET]"] * len(keys))
    assert time.monotonic() - began < 300


def test_mix_meets_targets_and_limits(spark):
    rows = [(k, " ".join(prose(k, 5 + k % 40)), source) for k, source in enumerate(["a"] * 900 + ["b"] * 300 + ["c"] * 20 + [None] * 300)]
    mixed = mix_sources(docs(spark, [*rows, (5000, None, "a"), (5001, "", "empty")]).withColumn("size", F.lit("clash")))
    got = mixed.collect()
    assert len(got) == len(rows) + 2
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    total, weights = sum(sizes.values()), {"a": 1, "b": 2, "c": 3, None: 2}  # "empty" has weight 1
    level, full = 0.0, {"c"}
    level = (total - 3 * sizes["c"]) / 5
    full |= {s for s in weights if 3 * sizes[s] < weights[s] * level}
    level = (total - sum(3 * sizes[s] for s in full)) / sum(weights[s] for s in weights if s not in full)
    for source in weights:
        of = [r for r in got if r.source == source]
        target = 3 * sizes[source] if source in full else weights[source] * level
        assert of[0].target == pytest.approx(target)
        assert sum(r.taken for r in of) == pytest.approx(target, rel=0.03)
        assert all(r.taken <= 3 * r.size for r in of)
    assert sorted(map(str, got)) == sorted(map(str, mixed.collect()))
    assert emit_copies(mixed).count() == sum(r.copies for r in got)


def test_url_rules_and_templates(spark):
    rules = spark.createDataFrame([("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")], "rule string, verdict string")
    urls = ["http://A.Example.COM/en/1?x", "https://www.example.com/en/2#t", "http://notexample.com/en/3", "http://example.com", "example.com/en/", None, "x://y.org/a/b"]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {
        0: ("a.example.com", "/en/1", "example.com/en/", "block"), 1: ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        2: ("notexample.com", "/en/3", "com/", "allow"), 3: ("example.com", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("y.org", "/a/b", None, "allow")}


def test_template_of_blocked_addresses_is_rejected(spark):
    rules = spark.createDataFrame([(f"s.org/ads/{d}", "block") for d in range(1, 10)], "rule string, verdict string")
    urls = [f"http://s.org/{part}/{k}" for part in ("ads", "news") for k in range(1000)]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r.verdict for r in got if r.path.startswith("/news")} == {"allow"}
    assert [r.verdict for r in got if r.path == "/ads/0"] == ["block"] and not [r for r in got if r.path == "/ads/0" and r.rule]


def test_small_and_deep_branches_keep_their_templates(spark):
    rules = spark.createDataFrame([("net/es/", "block"), *[(f"deep.org/a/b/c/d/ads/{d}", "block") for d in range(1, 10)]], "rule string, verdict string")
    urls = [f"http://s.net/{part}/{k}" for part in ["es", *[f"s{j}" for j in range(59)]] for k in range(8)]
    urls += [f"http://deep.org/a/b/c/d/{part}/{k}" for part in ("ads", "news") for k in range(100)]
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {(r.path.startswith("/es/"), r.verdict) for r in got if r.host == "s.net"} == {(True, "block"), (False, "allow")}
    assert {(r.path.split("/")[5], r.verdict) for r in got if r.host == "deep.org"} == {("ads", "block"), ("news", "allow")}
    assert "/a/b/c/d/ads/0" in {r.path for r in got if r.verdict == "block" and not r.rule}


def test_language_shares(spark):
    english = "the weather was fine and they were walking through the old town with their friends "
    german = "das wetter war schön und sie gingen mit ihren freunden durch die alte stadt "
    labelled = docs(spark, [(1, english * 5, None, "en"), (2, german * 5, None, "de"), (3, None, None, "en"), (4, "x", None, None)])
    model = train_languages(labelled)
    rows = [(1, english), (2, german), (3, english * 4 + german * 4), (4, None), (5, "12 % 34"), (6, "")]
    got = {r.doc_id: r.l for r in docs(spark, rows).select("doc_id", language_of(F.col("text"), model).alias("l")).collect()}
    assert [got[k].language for k in (1, 2, 4, 5, 6)] == ["en", "de", "und", "und", "und"]
    assert len(got[1].languages) == 1 and {x.language for x in got[3].languages} == {"en", "de"}
    assert 0.4 < got[3].share < 0.6
    assert docs(spark, rows[:1]).select(language_of(F.col("text"), train_languages(labelled.limit(0))).alias("l")).first().l.language == "und"


def test_texts_stay_without_a_language_to_learn_from(spark):
    frame = docs(spark, [(1, "some words"), (2, "12 % 34"), (3, None), (4, "слово"), (5, "")])
    assert sorted(r.doc_id for r in keep_known_languages(spark, frame, "").collect()) == [1, 4]


def test_leaks_are_found_whole_and_edited(spark):
    item, other = prose(1, 40), prose(2, 30)
    edited = [w if k % 9 else "changed" for k, w in enumerate(item)]
    rows = [(1, " ".join(prose(5, 200) + item + prose(6, 50))), (2, " ".join(prose(7, 90) + edited)), (3, " ".join(prose(8, 3000))), (4, None), (5, " ".join(item[:12])), (6, "Short one")]
    items = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(other)), (12, None), (13, "short ONE"), (10, " ".join(item))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in benchmark_leaks(docs(spark, rows), items).collect()}
    assert set(got) == {(1, 10), (2, 10), (6, 13)}
    assert got[1, 10].similarity == 1 and got[1, 10].end_word == 240


def test_edited_item_is_found_in_many_documents(spark):
    item, short = prose(1, 30), prose(3, 5)
    edited = [w if k % 5 != 4 or k == 29 else "changed" for k, w in enumerate(item)]
    rows = [(k, " ".join(prose(100 + k, 60) + edited + prose(200 + k, 20))) for k in range(12)]
    rows += [(50 + k, " ".join([*short[:2], "changed", *short[3:]])) for k in range(4)]
    items = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(short))], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in benchmark_leaks(docs(spark, rows), items).collect()}
    assert got == {**{(k, 10): pytest.approx(20 / 30) for k in range(12)}, **{(50 + k, 11): pytest.approx(0.6) for k in range(4)}}


def weighted_jaccard(one: str, other: str) -> float:
    a, b = Counter(one.split()), Counter(other.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_likeness_estimates_the_similarity_of_weighted_words(spark):
    texts = {k: " ".join(prose(k // 2, 300 - 100 * (k % 2)) + prose(900 + k, 60)) for k in range(40)}
    # one word that makes up most of two texts weighs in every sample
    texts |= {50 + k: " ".join(["same"] * 1000 + [f"{side}{n}" for n in range(100)]) for k, side in enumerate("ab")}
    rows = [*texts.items(), (60, None), (61, " \n"), (62, texts[0]), (62, texts[0])]
    found = {r.doc_id: r.fingerprint for r in fingerprints(docs(spark, rows).select("doc_id", "text")).collect()}
    assert len(found) == 45 and found[60] == found[61] == [] and found[62] == found[0]
    pairs = [(k, k + 1) for k in range(0, 40, 2)] + [(k, k + 2) for k in range(0, 38)] + [(50, 51), (60, 61), (60, 0)]
    frame = spark.createDataFrame([(found[a], found[b]) for a, b in pairs], "a array<int>, b array<int>")
    near = [r.near for r in frame.select(likeness(F.col("a"), F.col("b")).alias("near")).collect()]
    assert near[-2:] == [1, 0]
    errors = [got - weighted_jaccard(texts[a], texts[b]) for got, (a, b) in zip(near[:-2], pairs[:-2], strict=True)]
    assert abs(sum(errors) / len(errors)) < 0.05 and max(map(abs, errors)) < 0.4 and abs(errors[-1]) < 0.25


OPERATORS = {
    "near duplicates": near_duplicate_groups,
    "passages": drop_repeated_passages,
    "licences": find_licences,
    "scores": lambda d: score_texts(d, d),
    "secrets": find_secrets,
    "redaction": redact,
    "mix": mix_sources,
    "languages": lambda d: d.select(language_of(F.col("text"), train_languages(d))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_clashing_columns(spark, name):
    frame = docs(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (None, None), (2, "")])
    for column in ("component", "key", "id", "chunk", "n", "spans", "target", "copies", "head", "place", "removed"):
        frame = frame.withColumn(column, F.lit("clash"))
    assert len(OPERATORS[name](frame).collect()) == 4
    assert OPERATORS[name](frame.limit(0)).collect() == []
