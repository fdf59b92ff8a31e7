"""Encoding, packing and token files against the tokenizers library itself."""

import binascii
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablekit.llm import packing, token_files, tokens
from tablekit.llm.tokens import PieceEncoder, piece_encoder

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_pieces_encode_like_whole_texts(texts, name):
    encoder, whole = piece_encoder(path(name)), Tokenizer.from_file(path(name))
    more = ["a \n b", "a\n b", "a\n \n b", " a", "a ", "  a", "a   ", "it 's", "it's ok", "x\t y", "e\u0301 \u0301a", "ΟΔΟΣ. ΣΑΣ", "a\x85 \x85b", "9 99 a9 9a", "x <|endoftext|>\n y", "a, b.) c'd; \u2003 q", "ǅ ﬁ ⅷ ²", "-- --- a-- -a"]
    for text in [*texts.values(), *more]:
        expected = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected, repr(text)[:200]


@pytest.mark.parametrize("name", FILES)
def test_known_pieces_do_not_change_longer_ones(name):
    encoder, whole = PieceEncoder(path(name)), Tokenizer.from_file(path(name))
    for text in ["[1] and [1],", "see [1] and [1], or [1].", "of it' and it'. or a/ and a/.", 'so (b) and (b). or "c" and "c",']:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", FILES)
def test_one_encoder_for_many_texts(name):
    """Made-up texts of letters that change when they are lower-cased or composed, beside all kinds of punctuation."""
    encoder, whole, draw = PieceEncoder(path(name)), Tokenizer.from_file(path(name)), random.Random(11)
    words = ["GAZETESİ", "İ", "क़", "ΟΔΟΣ", "ﬁn", "straße", "e\u0301t", "Wort", "it's", "中文", "ab12", "ǅ"]
    for text in ["a GAZETESİ ve GAZETESİ, x", *("".join(draw.choice(words) + draw.choice(["", ",", ".", '"', "-", ")", "'"]) + draw.choice([" ", " ", "\n", "  "]) for _ in range(12)) for _ in range(3000))]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name", FILES)
def test_letters_of_all_scripts(name):
    """Random letters beside combining marks, digits, punctuation and line ends."""
    encoder, whole, draw = PieceEncoder(path(name)), Tokenizer.from_file(path(name)), random.Random(4)
    letters, others = [chr(code) for code in range(0x30000) if chr(code).isalpha()], [*map(chr, range(0x300, 0x370)), *" .,\n'-1"]
    for _ in range(5000):
        common = draw.random() < 0.7
        text = "".join(draw.choice(letters[:3000] if common else letters) if draw.random() < 0.7 else draw.choice(others) for _ in range(20))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, ascii(text)


def test_encoder_keeps_bounded_memory(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_BYTES", 20_000)
    encoder, whole = PieceEncoder(path(FILES[1])), Tokenizer.from_file(path(FILES[1]))
    for start in range(0, 5000, 50):
        text = " ".join(f"word{i}. {'x' * (i % 60)}y" for i in range(start, start + 50))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
        assert encoder.size < 60_000 and len(encoder) + len(encoder.old) < 600


def test_packed_pieces_hold_every_token_once(docs, texts, no_docs, odd_docs):
    whole = Tokenizer.from_file(path(FILES[0]))
    rows = packing.pack_documents(docs, path(FILES[0]), end_id=1, size=256).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
        documents[row["doc_id"]].append((row["start"], bytes(row["token_bytes"]), row["doc_tokens"]))
    for pieces in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and (ends[-1] == 256 or ends[-1] < 256 and ends[-1] & ends[-1] - 1 == 0)
    for doc_id, text in texts.items():
        ids = b"".join(part for _, part, _ in sorted(documents[doc_id]))
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert {total for _, _, total in documents[doc_id]} == {len(ids) // 4}
    assert packing.pack_documents(no_docs, path(FILES[0]), end_id=1).count() == 0
    assert packing.pack_documents(odd_docs, path(FILES[0]), end_id=1).count() >= odd_docs.count()


def test_packing_rule_keeps_squares_small():
    packer = packing.SquaresPacker(10)
    packer.levels[[4, 6]] = [1, 3]
    assert packer.level_for(4) == 6  # completes a common level
    assert packer.level_for(7) == 0  # fits nowhere


def test_token_files_round_trip(spark, docs, texts, no_docs, odd_docs, scratch):
    token_files.write_token_files(docs, f"{scratch}/tokens", path(FILES[1]), end_id=2)
    found = {row["doc_id"]: row for row in token_files.with_checksums(token_files.read_token_files(spark, f"{scratch}/tokens")).collect()}
    whole, start = Tokenizer.from_file(path(FILES[1])), 0
    for doc_id in sorted(texts):
        ids = np.array([*whole.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (found[doc_id]["start"], found[doc_id]["n_tokens"], found[doc_id]["ids_crc32"]) == (start, len(ids), binascii.crc32(ids.tobytes()))
        start += len(ids)
    for i, rows in enumerate((no_docs, odd_docs)):
        token_files.write_token_files(rows, f"{scratch}/{i}", path(FILES[1]), end_id=2)
        assert token_files.read_token_files(spark, f"{scratch}/{i}").count() == rows.count()
