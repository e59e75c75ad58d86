import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from wxflow.llm import decontamination, licenses, quality, secrets, urls

PASSAGE = "A farmer has seventeen sheep and sells all but nine of them at the market. How many sheep are left in the evening?"


def plain_repeats(words):
    n = len(words)
    same = lambda i, j: next((k for k in range(n - max(i, j)) if words[i + k] != words[j + k]), n - max(i, j))
    return [max((same(i, j) for j in range(n) if j != i), default=0) for i in range(n)]


def test_longest_repeats_equal_all_pairs():
    random.seed(5)
    for size in (1, 2, 5, 40, 90):
        for letters in (1, 2, 6):
            words = [random.randrange(letters) for _ in range(size)] + [99]
            assert quality.longest_repeats(np.array(words)).tolist() == plain_repeats(words)


def test_quality_measures(make_docs, odd_rows):
    docs = make_docs(odd_rows)
    for row in quality.with_measures(docs, "found").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        found = row.found
        assert (found.n_words, found.word_chars, found.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [6]
    assert quality.keep_good(make_docs([])).count() == 0


def test_a_long_repeated_passage_fails(make_docs):
    fresh = " ".join(f"a{i}" for i in range(900))
    copied = " ".join(f"b{i}" for i in range(150))
    kept = quality.keep_good(make_docs([(1, fresh), (2, f"{fresh} {copied} c {copied}"), (3, "same words here " * 40)]))
    assert [r.doc_id for r in kept.collect()] == [1]


def test_benchmark_passages(spark, make_docs):
    filler = " ".join(f"filler{i}" for i in range(400))
    edited = PASSAGE.replace("seventeen", "seventen").replace("market", "markets").upper()
    docs = make_docs(
        [(1, f"{filler} {PASSAGE} {filler}"), (2, f"é{edited}"), (3, filler), (4, PASSAGE[:60]), (5, None), (6, "")]
    )
    benchmark = spark.createDataFrame([(10, PASSAGE), (11, None), (12, "absent")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_matches(docs, benchmark).collect()}
    assert set(found) == {1, 2} and found[1].edits == 0 and 0 < found[2].edits <= 6
    assert (found[1].start, found[1].end) == (len(filler) + 1, len(filler) + 1 + len(PASSAGE))
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6]
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == 6


def test_many_repeated_passages_fail_though_most_words_are_fresh(make_docs):
    copied = [" ".join(f"{name}{i}" for i in range(10)) for name in "abcd"]
    text = lambda n: " ".join(f"{c} x{k} {c} y{k}" for k, c in enumerate(copied)) + "".join(f" z{i}" for i in range(n))
    docs = make_docs([(1, text(112)), (2, text(312))])
    measured = quality.with_measures(docs, "m").select("doc_id", "m.*", quality.fails_outright(F.col("m")).alias("outright"))
    found = {r.doc_id: (r.n_words, r.n_covered_words, r.outright) for r in measured.collect()}
    assert found == {1: (200, 80, False), 2: (400, 80, False)}
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [2]


def fewest_edits(passage, text):
    """Edits between the passage and the stretch of text most like it, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(passage, 1):
        before, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return min(row)


def test_edited_passages_equal_the_full_table():
    random.seed(11)
    words = ["".join(random.choices("abcdefgh", k=random.randint(2, 7))) for _ in range(60)]
    opening = "which of these statements is the true one "
    items = [(i, opening * (i % 2) + " ".join(random.choices(words, k=14))) for i in range(6)]
    passages = decontamination.index_passages(items)
    budgets = dict(enumerate(passages.budgets.tolist()))
    texts = []
    for i in range(36):
        copy = list(items[i % 6][1])
        for _ in range(random.randint(0, budgets[i % 6] + 2)):
            copy[random.randrange(len(copy))] = random.choice(["", "x", "yz"])
        texts.append((" ".join(random.choices(words, k=8)) + " " + "".join(copy) + opening).encode())
    found = {(n, item) for n, item, *_ in decontamination.find_passages(texts, passages)}
    expected = {
        (n, item)
        for n, text in enumerate(texts)
        for item, (_, passage) in enumerate(items)
        if fewest_edits(passage.encode(), text) <= budgets[item]
    }
    assert found == expected and 10 < len(found) < 36


def test_a_shared_opening_needs_no_alignment(monkeypatch):
    random.seed(12)
    opening = "Which of the following statements is true? "
    invented = lambda: "".join(random.choices("abcdefghijklmnop ", k=60))
    passages = decontamination.index_passages([(i, opening + invented()) for i in range(300)])
    text = "".join(opening + invented() for _ in range(10)).encode().lower()
    monkeypatch.setattr(decontamination, "banded_alignment", None)
    assert list(decontamination.find_passages([text], passages)) == []


def test_short_benchmark_items_count_as_they_are(spark, make_docs):
    items = [(1, "What is the capital of Peru?"), (2, "Lima"), (3, " "), (4, "7 x 8"), (5, "Lima"), (6, "an island in it")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = [
        (1, "So what is the\ncapital of peru? Say it."),
        (2, "climate and limas"),
        (3, "é lima"),
        (4, "Lima"),
        (5, "17 x 8 or 7 x 8"),
        (6, "what is the capital of Perú?"),
        (7, " "),
        (8, "than island in it"),
        (8, "than island in it"),
    ]
    rows = decontamination.benchmark_matches(make_docs(docs), benchmark).collect()
    found = {(r.doc_id, r.item_id, r.start, r.end) for r in rows}
    assert found == {(1, 1, 3, 31), (3, 2, 2, 6), (3, 5, 2, 6), (4, 2, 0, 4), (4, 5, 0, 4), (5, 4, 10, 15)}
    assert decontamination.benchmark_matches(make_docs([]), benchmark).isEmpty()


def test_licences(make_docs):
    rows = [
        (1, "Licensed under the Apache License, Version 2.0."),
        (2, "x CC-BY y cc by. All rights reserved"),
        (3, "This program is free software: you may redistribute it and/or modify it under the terms of the GNU General Public License"),
        (4, None),
        (5, "license"),
        (6, "under the terms of the"),
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(make_docs(rows)).collect()}
    assert got[1].labels == ["apache-2.0"] and got[1].phrases == 0 and got[1].score == 1
    assert (got[2].phrases, got[2].first_word, got[2].last_word) == (3, 1, 6)
    assert got[2].phrase_labels == ["cc-by", "reserved"]
    assert got[3].labels == ["gpl"] and got[3].phrase_labels == ["gpl"]
    assert all(got[i].labels == [] and got[i].score == 0 for i in (4, 5, 6)) and got[4].n_words == 0


def test_short_licence_statements_and_tags(make_docs):
    wordings = {
        "Licensed under the Apache License 2.0": ["apache-2.0"],
        "Released under MIT License": ["mit"],
        "// SPDX-License-Identifier: MIT": ["mit"],
        "SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"],
        "SPDX-License-Identifier: unknown": [],
        "Licensed under the city license": [],
        "The Apache released the MIT students under a license": [],
    }
    rows = [(i, f"before it\n{wording}\nafter it") for i, wording in enumerate(wordings)]
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(make_docs(rows + rows[:1])).collect()}
    assert got == dict(enumerate(wordings.values()))
    assert licenses.scan_licenses(make_docs([])).isEmpty()


def test_secrets(make_docs):
    # All credentials here are made up for the test.
    random.seed(2)
    token = "".join(random.choice("ABCDEFGHIJKLMNOPabcdefghijklmnop0123456789") for _ in range(40))
    rows = [
        (1, 'é password: "hunter22" and AKIA' + "Q7" * 8),
        (2, f"the key {token} was here"),
        (3, "token=abc, chapter-one-of-the-long-introduction, 1234567890123456789012"),
        (4, None),
    ]
    got = {r.doc_id: r for r in secrets.find_secrets(make_docs(rows)).collect()}
    assert [(s.kind, s.start, s.end) for s in got[1].base] == [("assign", 2, 21), ("access", 27, 47)]
    assert [(s.start, s.end) for s in got[2].random] == [(8, 48)] and got[2].base == []
    assert all(got[i].base == got[i].random == [] for i in (3, 4))


def test_url_verdicts(spark):
    pages = spark.createDataFrame(
        [
            (1, "https://WWW.Example.net/en/1?x"),
            (2, "http://example.net/de/1"),
            (3, "http://a.org/fr/"),
            (4, "http://notexample.org/x"),
            (5, "http://bad.example.org/a#b"),
            (6, None),
            (7, "no scheme/en/"),
            (7, "no scheme/en/"),
            (8, "http://example.net"),
        ],
        "page_id long, url string",
    )
    rules = spark.createDataFrame(urls.RULES, "entry string, verdict string")
    blocked = spark.createDataFrame([("bad.example.org/",)], "entry string")
    rows = urls.judge_urls(pages, rules, blocked).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == 9
    assert got == {
        1: ("www.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("example.net", "/de/1", "net/", "block"),
        3: ("a.org", "/fr/", "org/fr/", "allow"),
        4: ("notexample.org", "/x", None, "allow"),
        5: ("bad.example.org", "/a", None, "block"),
        6: ("", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("example.net", "", None, "allow"),
    }


def test_blocked_sites_are_found_under_every_domain_ending(spark, tmp_path):
    # Made-up pages.
    hosts = {
        1: "cheap-pills.example.com",
        2: "WWW.Cheap-Pills.co.uk:80",
        3: "m.casino-win.example.org",
        4: "not-cheap-pills.example.com",
        5: "cheap-pills",
        6: "example.com",
    }
    rows = [(i, f"https://{host}/en/1") for i, host in hosts.items()] + [(7, None), (8, "https://cheap-pills.example.net/en/1")]
    spark.createDataFrame(rows, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: (r.verdict, r.listed) for r in urls.page_verdicts(spark, str(tmp_path)).collect()}
    assert got == {
        1: ("block", "cheap-pills.example.com/"),
        2: ("block", "cheap-pills.co.uk:80/"),
        3: ("block", "casino-win.example.org/"),
        4: ("allow", None),
        5: ("allow", None),
        6: ("allow", None),
        7: ("allow", None),
        8: ("allow", "cheap-pills.example.net/"),
    }


def test_license_scan_cuts_texts_into_words_once(spark):
    found = licenses.scan_licenses(spark.sql("SELECT 1L doc_id, 'Released under the MIT license' text UNION ALL SELECT 2L, null"))
    assert "regexp" not in found._jdf.queryExecution().optimizedPlan().toString().lower()
    assert sorted((r.doc_id, r.n_words) for r in found.collect()) == [(1, 5), (2, 0)]
