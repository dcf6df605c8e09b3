"""Token alignment against a plain count over all links."""

from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from reelstat.llm import alignment, pieces
from tests.llm.texts import ODD, prose

TEXTS = [*ODD, *(prose(i, 60) for i in range(15)), prose(3, 60), "▁ mark", "<|endoftext|> [INST] 12,5 don't", "naïve 😀😀 tab\tend", "　 x"]
LETTERS = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
LETTERS = {chr(b): b for b in LETTERS} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in LETTERS)}


@pytest.fixture(scope="module")
def expected(tokenizers):
    """Each text's groups, and its links as pairs of ids, from the two libraries."""
    left = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    rows = []
    for text in TEXTS:
        groups, links = [], []
        if text:
            a = [(i, bytes(LETTERS[c] for c in left.id_to_token(i))) for i in left.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i) else right.id_to_piece(i).replace("▁", " ").encode())
                 for i in right.encode(text)]
            if b"".join(x for _, x in a) == b"".join(x for _, x in b) == f" {text}".encode():
                spans = []
                for tokens in (a, b):
                    at, side = 0, []
                    for i, content in tokens:
                        side.append((at, at + len(content), i))
                        at += len(content)
                    spans.append(side)
                links = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
                start = 0
                for end in sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]}):
                    groups.append("|".join(",".join(str(i) for s, _, i in side if start <= s < end) for side in spans))
                    start = end
        rows.append((groups, links, sum(g.split("|")[0].count(",") + 1 for g in groups), sum(g.split("|")[1].count(",") + 1 for g in groups)))
    return rows


@pytest.fixture(scope="module")
def models(tokenizers):
    with open(f"{tokenizers}/byte_bpe_50k.json", encoding="utf-8") as file:
        return file.read(), pieces.Vocabulary.load(f"{tokenizers}/piece_bpe_32k.model")


def test_alignment_equals_a_plain_count(table, models, expected, monkeypatch):
    monkeypatch.setattr(alignment, "RUNS_AT_ONCE", 2)
    docs = table("doc_id long, text string, n_a string", [(i if i else None, t, "clash") for i, t in enumerate(TEXTS)])
    counts = Counter(link for _, links, _, _ in expected for link in links)
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    want = {i if i else None: (n_a, n_b, len(groups), len(links), ";".join(groups), sum(counts[x] == highest[x[1]] for x in links),
                               sum(counts[x] for x in links)) for i, (groups, links, n_a, n_b) in enumerate(expected)}
    found = alignment.align(docs.repartition(5), *models, parts=8).collect()
    assert len(found) == len(TEXTS) and {r.doc_id: tuple(r)[1:] for r in found} == {
        k: (a, b, g, n, text, best, total) for k, (a, b, g, n, text, best, total) in want.items()}
    pairs = alignment.pair_counts(docs, *models, parts=8).collect()
    assert {(r.a, r.b): (r.links, r.best) for r in pairs} == {x: (n, n == highest[x[1]]) for x, n in counts.items()}


def test_blocks_of_any_size_give_the_same_counts(table, models, monkeypatch):
    docs = table("doc_id long, text string", list(enumerate(TEXTS)))
    want = sorted(map(tuple, alignment.align(docs, *models, describe=lambda g: g[:9]).collect()))
    whole = alignment.spilled
    monkeypatch.setattr(alignment, "spilled", lambda *args: whole(*args, block_links=100))
    assert sorted(map(tuple, alignment.align(docs, *models, describe=lambda g: g[:9]).collect())) == want


def test_no_documents(table, models):
    empty = table("doc_id long, text string", [])
    assert alignment.align(empty, *models).count() == alignment.pair_counts(empty, *models).count() == 0
