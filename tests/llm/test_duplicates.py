"""Repeated text, near duplicates and contamination against brute force on invented texts."""

import random
import re
from itertools import combinations

from reelstat.llm import contamination, near_duplicates, repeats
from tests.llm.texts import ODD, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def edited(text: str, seed: int, edits: int) -> str:
    draw, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"edit{draw.randrange(99)}"
    return " ".join(words)


def corpus() -> list[tuple]:
    """Copies, near copies, a shared passage, a text that repeats itself, and odd rows."""
    passage, base = prose(90, 40), prose(91, 120)
    texts = [prose(i, 60) for i in range(6)] + [f"{prose(i, 50)}\n{passage} {prose(i + 50, 20)}" for i in range(6)]
    texts += [base, base, base.upper()] + [edited(base, i, i % 7) for i in range(20)] + ["round and round it goes " * 12] + ODD
    return [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash"), (None, base, None)]


def test_repeated_windows_are_cut_as_by_brute_force(table):
    rows = corpus()
    found = repeats.without_repeats(table("doc_id long, text string, node string", rows)).collect()
    seen, want = {}, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 19):
            first = seen.setdefault(tuple(words[i:i + 20]), (doc_id, i))
            if first != (doc_id, i):
                gone.update(range(i, i + 20))
        want.append((doc_id, len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]))
    key = lambda r: (r[0] is not None, r[0] or 0)
    assert sorted(((r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in found), key=key) == want
    untouched = {r[0]: r[1] for r in rows}
    assert all(r.text == untouched[r.doc_id] for r in found if not r.n_removed)


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_groups_are_those_of_all_pairs(table):
    rows = [r for r in corpus() if r[0] is not None]
    found = near_duplicates.near_duplicates(table("doc_id long, text string, digest string", rows)).collect()
    sets, group = {r[0]: shingles(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if g == high else g for k, g in group.items()}
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}


def test_long_texts_without_links_are_ruled_out_before_their_texts_are_read(table, monkeypatch):
    shared, compared, write = prose(400, 3000), [], near_duplicates.written

    def watched(df, name):
        result = write(df, name)
        compared.extend(result.collect() if name == "near-pairs" else [])
        return result

    monkeypatch.setattr(near_duplicates, "written", watched)
    rows = [(i, f"{shared} {prose(401 + i, 1500)}") for i in range(6)] + [(9, f"{shared} {prose(401, 1400)}")]
    found = near_duplicates.near_duplicates(table("doc_id long, text string", rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i in range(6)} | {9: 0}
    assert len(compared) == 1


def test_sets_are_stored_once_however_many_regions_stay_open(table, monkeypatch):
    stored, write = [], near_duplicates.written

    def spy(df, name):
        stored.append((name, "odd" in df.schema.simpleString()))
        return write(df, name)

    monkeypatch.setattr(near_duplicates, "written", spy)
    passage = prose(7, 60)
    rows = [(i, f"{passage} {prose(100 + i, 60)}") for i in range(12)]
    assert {r.component_id for r in near_duplicates.near_duplicates(table("doc_id long, text string", rows)).collect()} == set(range(12))
    assert "open-regions" in [name for name, _ in stored]
    assert [name for name, whole in stored if whole] == ["shingle-sets", "distinct-sets"]


def test_contamination_finds_copies_and_edited_copies_only(table):
    items = [(i, prose(i + 200, 30)) for i in range(5)] + [(8, "too short"), (9, None)]
    docs = [(0, prose(1, 300)), (1, f"{prose(2, 100)} {items[0][1].upper()}! {prose(3, 100)}"),
            (2, f"{prose(4, 30)} {edited(items[1][1], 1, 3)}"), (3, items[2][1]), (4, items[3][1][:40])]
    docs += [(i + 10, t) for i, t in enumerate(ODD)]
    found = contamination.contaminated(table("doc_id long, text string", docs), table("item_id long, text string", items))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 0), (2, 1), (3, 2)}
    assert {r.doc_id for r in found.where("score = 1").collect()} == {1, 3}


def test_contamination_finds_an_edited_copy_beside_full_copies(table):
    item = prose(300, 42)
    words = item.split(" ")
    changed = " ".join("changed" if i % 6 == 5 else w for i, w in enumerate(words))
    for copies in (1, 5):
        docs = [(0, f"{prose(301, 50)} {changed} {prose(302, 50)}"), (None, changed)]
        docs += [(i + 1, f"{prose(i + 310, 40)} {item}") for i in range(copies)]
        found = contamination.contaminated(table("doc_id long, text string", docs), table("item_id long, text string", [(7, item)]))
        scores = {r.doc_id: r.score for r in found.collect()}
        assert scores == {0: 29 / 42, None: 29 / 42} | {i + 1: 1.0 for i in range(copies)}


def test_empty_tables(table):
    empty = table("doc_id long, text string", [])
    assert repeats.without_repeats(empty).count() == near_duplicates.near_duplicates(empty).count() == 0
    assert contamination.contaminated(empty, table("item_id long, text string", [])).count() == 0
