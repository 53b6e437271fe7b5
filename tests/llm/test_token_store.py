"""Codes, random access, and whole stores against the tokenizer itself."""

import os
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meshrank.llm.token_store import PackedIds, _Encoder, pack_ids, read_tokens, write_tokens
from rows import documents, odd_texts, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("ids", [[], [0], [255, 256], [2**32 - 1, 0, 65536], list(range(0, 60_000, 7))])
def test_codes_round_trip_and_random_access(ids):
    packed = PackedIds(pack_ids(np.array(ids, np.uint32)))
    assert packed.all().tolist() == ids and len(packed) == len(ids)
    for i in range(0, len(ids), max(1, len(ids) // 300)):
        assert packed[i] == ids[i]
    with pytest.raises(IndexError):
        packed[len(ids)]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda t: tokenizer.encode(t, add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab1.'s é\n\t\r  \x1c\x85\U0001f600<|>", max_size=14))
def test_cutting_at_spaces_changes_no_id(plain, text):
    assert np.frombuffer(_Encoder_once().encode([text])[0], "<u4").tolist() == plain(text)


def _Encoder_once(held=[]):
    held or held.append(_Encoder(PATH))
    return held[0]


def test_store_gives_every_document_in_order(spark, scratch, plain):
    texts = odd_texts() + ["a <|endoftext|> b", "x  y \n z ", " lead", "tail "] + [prose(i, 40) for i in range(300)]
    docs = documents(spark, texts, extra=True).repartition(7)
    write_tokens(docs, PATH, f"{scratch}/store")
    rows = read_tokens(spark, f"{scratch}/store").orderBy("start").collect()
    assert len(rows) == docs.count()
    keys = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert keys == sorted(keys)
    start = 0
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        text = "no id at all" if r.doc_id is None else texts[r.doc_id]
        assert (r.start, r.n_tokens, ids) == (start, len(ids), plain(text or "") + [0])
        start += len(ids)


def test_empty_store(spark, scratch):
    write_tokens(documents(spark, []).limit(0), PATH, f"{scratch}/none")
    assert read_tokens(spark, f"{scratch}/none").count() == 0


def test_known_words_cost_nothing_to_hold():
    """Looking up one word doesn't walk through all others."""
    encoder = _Encoder(PATH)
    encoder.words = {f"word{i}": b"" for i in range(390_000)}
    start = time.process_time()
    for _ in range(300):
        encoder._learn({"word7"})
    assert time.process_time() - start < 0.5


def test_an_interrupted_batch_leaves_no_gaps(plain, monkeypatch):
    encoder, texts = _Encoder(PATH), ["some new words", "and new words again"]
    with monkeypatch.context() as patch:
        patch.setattr(encoder, "_learn", lambda new: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            encoder.encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [plain(t) for t in texts]
