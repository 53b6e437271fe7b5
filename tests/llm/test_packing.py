"""Pieces and sequences against the tokenizer itself."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meshrank.llm.packing import power_pieces, read_sequences, write_sequences
from rows import documents, odd_texts, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@given(st.lists(st.integers(1, 300), max_size=12))
def test_pieces_cover_each_document_in_powers_of_two(counts):
    covered = defaultdict(list)
    for owner, start, length in zip(*(x.tolist() for x in power_pieces(np.array(counts, np.int64), 32))):
        assert length <= 32 and length & (length - 1) == 0
        covered[owner] += range(start, start + length)
    assert covered == {i: list(range(n)) for i, n in enumerate(counts)}


def test_sequences_give_every_document_back(spark, scratch):
    texts = odd_texts() + ["a <|endoftext|> b"] + [prose(i, 1 + 7 * i) for i in range(150)]
    docs = documents(spark, texts, extra=True).repartition(5)
    write_sequences(docs, PATH, f"{scratch}/store", longest=256)
    rows = read_sequences(spark, f"{scratch}/store").collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert {r.length for r in rows} <= {2**i for i in range(9)}
    tokenizer, pieces = Tokenizer.from_file(PATH), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, r.length, r.ids, r.doc_tokens))
    assert set(pieces) == {None, *range(len(texts))}
    for doc, parts in pieces.items():
        ids = tokenizer.encode("no id at all" if doc is None else texts[doc] or "", add_special_tokens=False).ids + [1]
        times = 2 if doc in (0, 1, 2) else 1  # three rows repeat
        want = np.array(ids, "<u4").tobytes()
        for start, length, held, total in parts:
            assert total == len(ids) and held == want[4 * start:4 * (start + length)]
        assert sorted(i for s, n, *_ in parts for i in range(s, s + n)) == sorted(list(range(len(ids))) * times)


def test_empty_table_and_wrong_length(spark, scratch):
    write_sequences(documents(spark, []).limit(0), PATH, f"{scratch}/none")
    assert read_sequences(spark, f"{scratch}/none").count() == 0
    with pytest.raises(ValueError):
        write_sequences(documents(spark, []), PATH, f"{scratch}/wrong", longest=1000)
