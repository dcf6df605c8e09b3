"""Toxicity, language, URL and quality judgements on small invented tables."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reelstat.llm import language, quality, toxicity, url_rules
from tests.llm.texts import ODD, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_toxicity_learns_terms_and_sees_through_disguise(table):
    draw = random.Random(5)
    docs = [(i, f"{prose(i, 40)} {draw.choice(['grumblefool', 'zonkhead'])}{draw.choice('smt')} {prose(i + 900, 20)}" if i % 4 == 0
             else prose(i, 60)) for i in range(400)]  # the insults are made up for this test
    labels = [(i, int(i % 4 == 0)) for i, _ in docs] + [(1, None), (None, 1)]
    lexicon = toxicity.learn(table("doc_id long, text string", docs), table("doc_id long, toxic int", labels),
                             exceptions=("zonkhead valley",))
    assert {"grumblefool", "zonkhead"} <= {w[:11] for w in lexicon.weights}
    trials = [(0, "you GRUMBLEF00L"), (1, "a zоnkhead"), (2, "we saw zonkhead valley"), (3, "megazonkhead"), (4, prose(5, 50))]
    found = toxicity.score(table("doc_id long, text string, rate string", [(*t, "clash") for t in trials]), lexicon)
    assert {r.doc_id: r.predicted for r in found.collect()} == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0}
    clashing = table("Rate string, rate_ long, text string", [("clash", 1, "some text"), ("clash", 2, "you GRUMBLEF00L")])
    assert toxicity.without_toxic(clashing, lexicon).collect() == clashing.where("rate_ = 1").collect()
    odd = table("doc_id long, text string", [(i, t) for i, t in enumerate(ODD)])
    assert {(r.score, r.predicted) for r in toxicity.score(odd, lexicon).collect()} == {(0.0, 0)}
    assert toxicity.without_toxic(odd, lexicon).collect() == odd.collect()


def test_toxicity_learns_short_words_as_whole_words(table):
    docs = [(i, f"{prose(i, 40)} {'you zug!' if i % 4 == 0 else 'the zugan'} {prose(i + 900, 20)}") for i in range(400)]
    # The insult is made up for this test.
    lexicon = toxicity.learn(table("doc_id long, text string", docs), table("doc_id long, toxic int", [(i, int(i % 4 == 0)) for i, _ in docs]))
    trials = [(0, "what a ZUG"), (1, "zug!!"), (2, "a zugan"), (3, "bezug"), (4, "z.u.g")]
    found = toxicity.score(table("doc_id long, text string", trials), lexicon)
    assert {r.doc_id: r.predicted for r in found.collect()} == {0: 1, 1: 1, 2: 0, 3: 0, 4: 0}


def test_toxicity_without_labels_scores_nothing(table):
    docs = table("doc_id long, text string", [(1, "some text")])
    lexicon = toxicity.learn(docs, table("doc_id long, toxic int", []))
    assert [r.score for r in toxicity.score(docs, lexicon).collect()] == [0.0]


def test_language_of_held_out_texts(table):
    draw = random.Random(6)
    sounds = {"aa": ["ka", "to", "ri", "mo"], "bb": ["sch", "ung", "ei", "ber"], "cc": ["que", "ois", "eau", "lé"]}

    def text(lang: str) -> str:
        return " ".join("".join(draw.choice(sounds[lang]) for _ in range(3)) for _ in range(40))

    rows = [(i, text(lang), lang) for i in range(100) for lang in [draw.choice(list(sounds))]]
    docs = table("doc_id long, text string, lang string", rows + [(200, None, "aa"), (201, "12 % 7", "bb")])
    found = {r.doc_id: r for r in language.identify(docs, language.learn(docs)).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows)
    assert [found[i].lang_pred for i in (200, 201)] == ["und", "und"]
    assert language.identify(docs, {}).where("lang_pred != 'und'").count() == 0


def test_stated_rules_and_odd_urls(table):
    urls = {"http://a.Example.ORG/es/x?y": ("a.example.org", "/es/x", "example.org/es/", "block"),
            "https://example.org/en/12#z": ("example.org", "/en/12", "example.org/en/1", "block"),
            "http://b.org": ("b.org", "", None, "allow"), "http://borg/x": ("borg", "/x", None, "allow"),
            "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"), "no scheme": ("", "", None, "allow"),
            "a://b://c/d": ("b:", "//c/d", None, "allow"), None: ("", "", None, "allow")}
    pages = table("page_id long, url string, host string", [(i, u, "clash") for i, u in enumerate(urls)])
    none = url_rules.mine(table("url string, bad boolean", []))
    found = url_rules.judge(pages, none).orderBy("page_id").select("host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in found] == list(urls.values())


def test_mined_rules_block_what_labels_show(table):
    labelled = [(f"http://s{i % 9}.net/{'casino/win' if i % 5 == 0 else 'news/a'}/{i}", i % 5 == 0) for i in range(300)]
    mined = url_rules.mine(table("url string, bad boolean", labelled))
    pages = table("page_id long, url string", [(1, "http://new.net/casino/77"), (2, "http://new.net/news/7"), (3, None)])
    assert {r.page_id: r.verdict for r in url_rules.judge(pages, mined).collect()} == {1: "block", 2: "allow", 3: "allow"}
    assert mined.where(F.size("tokens") > 1).count() == 0  # shorter rules say the same


def test_a_small_bad_host_gets_a_rule_among_many_urls(table):
    labelled = [(f"http://{'spam' if i < 25 else f'h{i % 90}'}.net/a/{i}", i < 25 or i % 7 == 0) for i in range(8000)]
    mined = url_rules.mine(table("url string, bad boolean", labelled))
    pages = table("page_id long, url string", [(1, "http://spam.net/b"), (2, "http://h1.net/a")])
    assert {r.page_id: r.verdict for r in url_rules.judge(pages, mined).collect()} == {1: "block", 2: "allow"}


def test_rules_see_the_end_of_long_urls(table):
    folders = "/".join(f"f{i}" for i in range(40))
    labelled = [(f"http://a.net/{folders}/{i}?page=1&{'win' if i % 4 == 0 else 'id'}={i}", i % 4 == 0) for i in range(200)]
    mined = url_rules.mine(table("url string, bad boolean", labelled))
    pages = table("page_id long, url string", [(1, "http://b.net/x?win=3"), (2, f"http://a.net/{folders}?id=4")])
    assert {r.page_id: r.verdict for r in url_rules.judge(pages, mined).collect()} == {1: "block", 2: "allow"}


def test_quality_counts_equal_brute_force(table):
    texts = ODD + [prose(1, 30) + " " + prose(1, 30), "a | b\n#x\na | b\n \n \n", "one two three four five six seven eight " * 3]
    rows = [(i, t, "s", "clash") for i, t in enumerate(texts)]
    found = quality.measured(table("doc_id long, text string, stratum string, words string", rows)).collect()
    for row in found:
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_binomial_tail_is_exact(table):
    cases = [(k, n) for n in (10, 500, 40_000) for k in (0, 1, n // 100, n // 60)]
    rate = 0.02
    found = table("k double, n double", [tuple(map(float, c)) for c in cases]).select(
        quality.binomial_tail(F.col("k"), F.col("n"), rate)).collect()
    for (k, n), (tail,) in zip(cases, found):
        want = math.fsum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                                  + i * math.log(rate) + (n - i) * math.log(1 - rate)) for i in range(k + 1))
        assert math.isclose(tail, want, rel_tol=1e-6)


def test_cutoffs_keep_good_texts_and_need_enough_labels(table):
    # Counts as of texts of 100 words: the bad ones are full of symbols, the stratum "few" has hardly any labels.
    def row(i: int, stratum: str, symbols: int) -> tuple:
        return i, stratum, 100, 500, symbols, 5, 4, 0, 0

    rows = [row(i, "many", 150 if i % 5 == 0 else i % 4) for i in range(3000)] + [row(i, "few", 150) for i in range(5000, 5010)]
    counted = table("doc_id long, stratum string, n_words long, word_chars long, n_symbols long, n_capitals long, "
                    "n_lines long, n_dup_lines long, n_repeat_words long", rows)
    labels = table("doc_id long, quality int", [(i, int(i % 5 != 0)) for i in range(3000)] + [(5001, 1), (None, 1)])
    kept = {r.doc_id: r.kept for r in quality.judge(counted, quality.cutoffs(counted, labels)).collect()}
    assert all(kept[i] == (i % 5 != 0) for i in range(3000)) and all(kept[i] for i in range(5000, 5010))
