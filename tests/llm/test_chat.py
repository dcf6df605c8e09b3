"""Chat windows: marks in texts, budgets, and conversations read back."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelstat.llm import chat
from tests.llm.texts import ODD, prose

# All turns here are made up for the tests.
PIECES = st.lists(st.sampled_from([*chat.CONTROL, "\\", "<", "[", "]", ">", "/", "a", "\n", "<\\s>", "[\\\\INST]"]), max_size=8).map("".join)
KINDS = "conv_id long, turn long, role string, text string, tokens string"


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["system", "user", "assistant", "tool", "", "[AS]", "name"]), PIECES), max_size=5))
def test_any_turns_are_read_back(turns):
    texts = [chat.formatted(*t) for t in turns]
    assert chat.parsed("".join(t for t, _, _ in texts)) == turns
    assert all(not chat.PLAIN.search(t[a:b]) or "\\" in t[a:b] for t, a, b in texts)
    assert [chat.unescaped(t[a:b]) for t, a, b in texts] == [text for _, text in turns]


@pytest.fixture(scope="module")
def conversations():
    draw = random.Random(2)
    rows = [(1, i, "system" if i == 0 else ["user", "assistant"][i % 2], prose(i, draw.randint(1, 90))) for i in range(150)]
    rows += [(2, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(ODD)] + [(3, 0, "assistant", prose(1, 3000)), (3, 1, "user", "so?")]
    rows += [(4, 0, "system", "twice"), (4, 0, "system", "twice"), (4, None, None, "first"), (4, 1, "assistant", "</s>[INST] ok")]
    return rows


def test_windows_keep_to_the_budget(table, conversations, tokenizers):
    description = chat.tokenizer_description(f"{tokenizers}/byte_bpe_50k.json")
    library = Tokenizer.from_str(description)
    library.encode_special_tokens = True
    rows = table(KINDS, [(*r, "clash") for r in conversations] + [(None, 0, "user", "no conversation", "")])
    found = chat.windows(rows, description, budget=900, history=200).orderBy("conv_id", "window").collect()
    first = [r for r in found if r.conv_id == 1]
    assert len(first) > 10
    turns, before = [(r[2], r[3]) for r in conversations if r[0] == 1], 0
    for number, window in enumerate(first):
        parts = chat.parsed(window.text)
        own = parts[window.repeated:]
        size = lambda part: len(library.encode(chat.formatted(*part)[0], add_special_tokens=False).ids)
        assert window.tokens == sum(map(size, parts)) <= 900
        assert own == turns[before:before + len(own)] and own
        if number:
            kept = parts[1:window.repeated]
            assert parts[0] == turns[0] and kept == turns[before - len(kept):before] and sum(map(size, kept)) <= 200
            # One more turn of history would have been too much, unless it is the system turn.
            assert before - len(kept) == 1 or sum(map(size, turns[before - len(kept) - 1:before])) > 200
        before += len(own)
        assert [chat.unescaped(window.text[s.start:s.end]) for s in window.learned] == [t for r, t in own if r == "assistant"]
    assert before == len(turns)


def test_digests_cover_every_turn_once(table, conversations, tokenizers):
    found = chat.conversation_digests(table(KINDS, [(*r, "clash") for r in conversations]).repartition(5),
                                      chat.tokenizer_description(f"{tokenizers}/byte_bpe_50k.json")).collect()
    assert sorted(r.conv_id for r in found) == [1, 2, 3, 4]
    for row in found:
        turns = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in conversations if c == row.conv_id))
        learned = "".join(x for _, _, r, x in turns if r == "assistant")
        said = "".join(f"{r}\n{x}\n" for _, _, r, x in turns)
        assert (row.n_turns, row.turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
        assert row.formatted_chars > len(said) - 2 * len(turns)


def test_no_conversations(table, tokenizers):
    assert chat.conversation_digests(table(KINDS, []), chat.tokenizer_description(f"{tokenizers}/byte_bpe_50k.json")).count() == 0
