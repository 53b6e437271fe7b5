"""What the corpus jobs return for delivered tables, column by column, against plain versions."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from meshrank.llm import queries
from meshrank.llm.sharding import lookup_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(f"{folder}/documents.parquet").to_pylist()


def _by_id(rows):
    return {r.doc_id: r.asDict() for r in rows.collect()}


def _lower(text):
    return (text or "").encode().lower().decode()


def _sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_mix_takes_words_near_the_targets(spark, folder, docs):
    got = _by_id(queries.mix_corpus(spark, folder))
    assert got.keys() == {d["doc_id"] for d in docs}
    taken, size, largest = Counter(), Counter(), Counter()
    for d in docs:
        r = got[d["doc_id"]]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", d["text"] or "")) and 0 <= r["taken"] <= 3 * r["size"]
        taken[d["source"]] += r["taken"]
        size[d["source"]] += r["size"]
        largest[d["source"]] = max(largest[d["source"]], r["size"])
    targets = {d["source"]: got[d["doc_id"]]["target"] for d in docs}
    assert all(got[d["doc_id"]]["source_size"] == size[d["source"]] for d in docs)
    assert sum(targets.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - t) <= largest[s] for s, t in targets.items())


def test_leaks_name_every_repeated_window(spark, folder, docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item in pq.read_table(f"{folder}/benchmark.parquet").to_pylist():
        w = word.findall(_lower(item["text"]))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add(str(item["item_id"]))
    lengths = {len(w) for w in windows}
    got = _by_id(queries.benchmark_leaks(spark, folder))
    for d in docs:
        w, hit, items = word.findall(_lower(d["text"])), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                found = windows.get(tuple(w[i:i + n]))
                if found:
                    hit.update(range(i, i + n))
                    items |= found
        assert got[d["doc_id"]] == {"doc_id": d["doc_id"], "n_words": len(w), "n_hit": len(hit), "n_items": len(items),
                                    "items_sha256": _sha(",".join(sorted(items))), "contaminated": bool(hit)}
    assert any(r["contaminated"] for r in got.values())


def test_repeated_passages_go_and_the_rest_stays(spark, folder, docs):
    texts = {d["doc_id"]: (d["text"] or "").encode() for d in docs}
    seen = Counter(hash(t[i:i + 400]) for t in texts.values() for i in range(len(t) - 399))
    got = _by_id(queries.repeated_passages(spark, folder))
    for doc_id, t in texts.items():
        kept, spans, end = [], 0, 0
        for i in range(len(t) - 399):
            if seen[hash(t[i:i + 400])] > 1:
                if i > end or not spans:
                    spans += 1
                    kept.append(t[end:i])
                end = i + 400
        kept = b"".join(kept) + t[end:]
        assert got[doc_id] == {"doc_id": doc_id, "n_bytes": len(t), "n_removed": len(t) - len(kept), "n_spans": spans, "kept_sha256": _sha(kept)}
    assert any(r["n_spans"] > 1 for r in got.values())


def test_stored_ids_and_packed_pieces_are_the_tokenizers(spark, folder, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {d["doc_id"]: tokenizer.encode(d["text"] or "", add_special_tokens=False).ids for d in docs}
    crc = lambda part: zlib.crc32(struct.pack(f"<{len(part)}I", *part))
    got, start = _by_id(queries.tokenize_corpus(spark, folder)), 0
    for doc_id in sorted(ids):
        whole = [*ids[doc_id], 0]
        assert got[doc_id] == {"doc_id": doc_id, "start": start, "n_tokens": len(whole), "ids_crc32": crc(whole)}
        start += len(whole)
    pieces, used = defaultdict(list), defaultdict(list)
    for r in queries.pack_corpus(spark, folder).collect():
        whole = [*ids[r.doc_id], 1]
        assert r.ids_crc32 == crc(whole[r.start:r.start + r.length]) and r.doc_tokens == len(whole)
        pieces[r.doc_id].append((r.start, r.length))
        used[r.sequence_id].append((r.offset, r.length))
    for rows, ends in ((pieces, {d: len(x) + 1 for d, x in ids.items()}), (used, None)):
        for key, parts in rows.items():
            at = 0
            for begin, length in sorted(parts):
                assert begin == at
                at += length
            assert at == ends[key] if ends else at <= 2048
    assert pieces.keys() == ids.keys()


def test_shards_follow_the_lookup_table(spark, folder, docs):
    got, table = _by_id(queries.shard_corpus(spark, folder)), lookup_table(queries.SHARDS)
    for d in docs:
        h, = struct.unpack("<q", struct.pack("<Q", xxhash.xxh64_intdigest(struct.pack("<q", d["doc_id"]), 42)))
        assert got[d["doc_id"]]["shard"] == queries.SHARDS[table[h % len(table)]]


def test_chat_digests_tell_what_was_said_and_learnt(spark, folder):
    turns = spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
    said = defaultdict(list)
    for r in turns.distinct().collect():
        said[r.conv_id].append((r.turn, r.role, r.text or ""))
    clear = {c for c, t in said.items() if c is not None and len({turn for turn, _, _ in t}) == len(t) and all(role and turn is not None for turn, role, _ in t)}
    once = turns.groupBy("conv_id", "turn").count().where("count > 1").select("conv_id").distinct()
    clear -= {r.conv_id for r in once.collect()}
    got = {r.conv_id: r for r in queries.chat_digests(turns).collect()}
    assert clear and got.keys() == said.keys()
    for c in clear:
        learnt = "".join(text for _, role, text in sorted(said[c]) if role == "assistant")
        assert (got[c].n_turns, got[c].loss_chars, got[c].loss_sha256) == (len(said[c]), len(learnt), _sha(learnt))
        assert got[c].turns_sha256 == _sha("".join(f"{role}\n{text}\n" for _, role, text in sorted(said[c])))


def test_held_out_toxic_texts_score_higher(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    toxic = {r["doc_id"]: r["toxic"] for r in pq.read_table(f"{folder}/labels.parquet").to_pylist()}
    rows = _by_id(queries.toxic_documents(spark, folder)).values()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in rows)
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    scores = {label: [r["score"] for r in rows if r["held_out"] and toxic.get(r["doc_id"]) == label] for label in (0, 1)}
    wins = [(a > b) + (a == b) / 2 for a in scores[1] for b in scores[0]]
    assert len(wins) > 100 and sum(wins) / len(wins) > 0.85
