"""Encoders against the libraries' own results, and wavelet files against plain arrays."""

import random
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelstat.llm import pieces, token_files
from reelstat.llm.encoding import TextEncoder
from reelstat.llm.wavelet import WaveletFile, build
from tests.llm.texts import ODD, prose

MIXED = st.text(st.sampled_from(list(" \n\tab!'s1é😀▁\0\x1c　")), max_size=30)


@pytest.fixture(scope="module")
def description(tokenizers):
    with open(f"{tokenizers}/byte_bpe_50k.json", encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("special", [True, False])
def test_text_encoder_equals_the_library(description, special):
    library, encoder = Tokenizer.from_str(description), TextEncoder(description, special)
    library.encode_special_tokens = not special

    @settings(max_examples=300, deadline=None)
    @given(MIXED)
    def check(text):
        assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids

    check()
    texts = [prose(i, 80) + ", word's don't, can't! <|endoftext|> end. é, ªb; ü? x.. 5, 5." for i in range(20)]
    texts += [t.replace("<|", "") for t in texts]
    assert [e.tolist() for e in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_at_line_ends_are_encoded_once(description):
    encoder, library = TextEncoder(description), Tokenizer.from_str(description)
    words = ["one", "déjà", "two.", "three!?", "4th"]
    texts = [f"start {a}\n{b} end" for a in words for b in words] + ["start one \ntwo", "start one\n\n\ttwo\r\n four"]
    assert [e.tolist() for e in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    # Each word once after a space and once after a line end, not once for each pair of words.
    assert len(encoder.cut) <= 2 * len(words) + 5


def test_piece_encoder_equals_the_library_and_decodes(tokenizers):
    path = pieces.model_path(f"{tokenizers}/piece_bpe_32k.model")
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Vocabulary.load(path)
    encoder, decoder = pieces.PieceEncoder(vocabulary), pieces.PieceDecoder(vocabulary)
    draw = random.Random(3)
    texts = [t or "" for t in ODD] + [prose(i, 50) for i in range(20)]
    texts += ["".join(draw.choice(["th", "e", " ", "in", "é", "\n", "▁", "1", "😀", "\0"]) for _ in range(15)) for _ in range(500)]
    found = encoder.encode(texts)
    assert [f.tolist() for f in found] == [library.encode(t) for t in texts]
    assert [decoder.decode(f) for f in found] == [t.replace("▁", " ") for t in texts]


@pytest.mark.parametrize("ids", [[], [7], [7, 7, 7], [1, 2, 70_000], list(np.random.default_rng(1).integers(0, 300, 2000))])
def test_wavelet_file_answers_like_an_array(ids):
    ids = np.array(ids, np.uint32)
    file = WaveletFile(build(ids, [5], np.array([len(ids)])))
    assert file.ids.tolist() == ids.tolist()
    for at in range(0, len(ids), 97):
        token = int(ids[at])
        before = int((ids[:at] == token).sum())
        assert (file.token(at), file.count(token, at), file.occurrence(token, before)) == (token, before, at)
    assert file.count(12_345_678) == 0
    with pytest.raises(IndexError):
        file.token(len(ids))


def test_token_files_hold_all_documents_in_order(table, description, tmp_path):
    rows = [(i if i % 7 else None, text, "clash") for i, text in enumerate(ODD * 2)]
    docs = table("doc_id long, text string, start string", rows)
    files = token_files.write_token_files(docs, description, str(tmp_path), file_tokens=50)
    found = token_files.read_token_files(files, "crc long", lambda ids: (zlib.crc32(ids.astype("<u4").tobytes()),)).collect()
    library, at, want = Tokenizer.from_str(description), 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        want.append((doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    assert sorted(map(tuple, found), key=lambda r: r[1]) == want


def test_empty_tables_give_empty_results(table, description, tokenizers, tmp_path):
    empty = table("doc_id long, text string", [])
    files = token_files.write_token_files(empty, description, str(tmp_path))
    assert token_files.read_token_files(files, "n long", lambda ids: (len(ids),)).count() == 0
    vocabulary = pieces.Vocabulary.load(f"{tokenizers}/piece_bpe_32k.model")
    assert pieces.decode(pieces.encode(empty, vocabulary), vocabulary).count() == 0
