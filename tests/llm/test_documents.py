"""Operators on documents against direct computations on small tables, odd rows included."""

import collections
import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import documents
from velostream.llm import jaccard, mixing, packing, personal_data, quality, repeats, token_files
from velostream.llm.tables import written
from velostream.llm.tokens import default_tokenizer, encoder

WORDS = [f"w{k}" for k in range(400)]
LONG = " ".join(WORDS)
# Made up for the tests: empty, blank, repeated and very long texts.
ODD = [None, "", " \n\t ", "one", "one", LONG, LONG, LONG.replace("w7 ", "x "), LONG.upper(), "a b\n\na b\r\na b",
       "x" * 5000, LONG * 20, "É ñ 𝒳 . , ..", "<|endoftext|> ends", "a <|endoftext|> b<|endoftext|>."]


def _tokens(text):
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")


def test_pieces_give_the_ids_of_the_whole_text():
    texts = [*ODD, " a", "a ", "a  b", "it's, 'tis", "4.0,5", "a\n b", "\0 a", "a b. c", "!., ?"]
    assert encoder(default_tokenizer()).encode(texts) == [_tokens(t).tobytes() for t in texts]


def test_token_files_round_trip(spark, scratch):
    docs = documents(spark, [(7 - k, t) for k, t in enumerate(ODD)])
    manifest = token_files.write_token_files(docs, f"{scratch}/tokens-{os.urandom(4).hex()}", default_tokenizer())
    rows = token_files.read_token_files(manifest).orderBy("doc_id").collect()
    before = 0
    for row, text in zip(rows, reversed(ODD), strict=True):
        ids = np.append(_tokens(text), 2).astype("<u4")
        assert (row.start, bytes(row.ids)) == (before, ids.tobytes())
        before += len(ids)
    path = manifest.first()["path"]
    store, place = token_files.open_folder(path)
    with store.open_input_file(place) as source:
        reader = token_files.TokenFileReader(source)
        some = next(e["doc_id"] for e in reader.index)
        assert [x[0] for x in reader.documents({some})] == [some]


def test_a_damaged_frame_is_noticed(tmp_path):
    import pyarrow as pa
    with pa.OSFile(str(tmp_path / "x"), "wb") as sink:
        writer = token_files.TokenFileWriter(sink)
        writer.add(1, b"\1\0\0\0" * 100)
        writer.close()
    data = bytearray((tmp_path / "x").read_bytes())
    data[8] ^= 255
    with pytest.raises(Exception):
        list(token_files.TokenFileReader(pa.BufferReader(bytes(data))).documents())


def test_packing_places_every_id_once(spark):
    rows = packing.pack_documents(documents(spark, ODD).coalesce(1), default_tokenizer(), size=64).collect()
    ids = collections.defaultdict(dict)
    windows = collections.defaultdict(dict)
    for r in rows:
        ids[r.doc_id][r.start] = bytes(r.ids)
        windows[r.sequence_id][r.offset] = r.length
    for k, text in enumerate(ODD):
        assert b"".join(x for _, x in sorted(ids[k].items())) == np.append(_tokens(text), 0).astype("<u4").tobytes()
    fills = []
    for pieces in windows.values():
        at = 0
        for offset, length in sorted(pieces.items()):
            assert offset == at
            at += length
        fills.append(at)
    assert max(fills) == 64 and sum(fill < 64 for fill in fills) <= 1


def test_the_packer_pours_when_too_many_windows_are_open():
    packer = packing.SumOfSquaresPacker(10, 0, max_open=3)
    for k in range(50):
        packer.add(k, np.full(6, k, "<u4"))
        assert packer.n_open <= 4
    packer.finish()
    assert sum(piece[2] for piece in packer.closed) == 300
    assert len({piece[5] for piece in packer.closed}) == 30


def test_statistics_match_a_direct_count(spark):
    rows = {r.doc_id: r for r in quality.text_statistics(documents(spark, ODD)).collect()}
    for k, text in enumerate(ODD):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[i:i + 3]) for i in range(len(found) - 2)]
        counts = collections.Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        assert (rows[k].n_words, rows[k].word_chars, rows[k].n_repeat_words) == (
            len(found), sum(map(len, found)), len(repeated)), text


def test_rules_separate_held_out_documents(spark):
    # Made up: low quality means many signs between the words.
    texts = [" ".join(f"{w}{' #' if k % 3 == 0 and n % 2 else ''}" for n, w in enumerate(WORDS[k:k + 90])) for k in range(240)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(160)] + [(None, 1), (5, None)], "doc_id long, quality int")
    judged = quality.judge(written(quality.text_statistics(docs), "t"), labels).filter("doc_id >= 160").collect()
    assert len(judged) == 80 and all(r.kept == (r.doc_id % 3 > 0) for r in judged)


def test_no_labels_mean_no_rules(spark):
    statistics = written(quality.text_statistics(documents(spark, [LONG, "short"])), "t")
    judged = quality.judge(statistics, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.doc_id: r.kept for r in judged.collect()} == {0: True, 1: False}


def test_similar_documents_on_odd_rows(spark):
    edited = " ".join("y" if k in (50, 150) else w for k, w in enumerate(WORDS))
    docs = documents(spark, [*ODD, edited, (None, LONG)][:-1] + [(None, LONG), (99, "w1 w2 w3"), (98, "W1  w2\nw3")])
    groups = {r.doc_id: r.component_id for r in jaccard.similar_documents(docs).collect()}
    assert {groups[k] for k in (5, 6, 7, 8, len(ODD))} == {5}
    assert groups[3] == groups[4] == 3 and groups[98] == groups[99] == 98
    assert (groups[0], groups[1], groups[2]) == (0, 1, 2) and groups[None] is None


def test_all_copies_join_an_original_that_only_links_them(spark):
    random = np.random.default_rng(5)
    original = [f"w{k}" for k in range(300)]
    texts = []
    for copy in range(400):
        words = list(original)
        for k in random.choice(60, 7, replace=False) * 5:
            words[k] = f"c{copy}x{k}"
        texts.append(" ".join(words))
    texts.insert(200, " ".join(original))
    groups = jaccard.similar_documents(documents(spark, texts)).collect()
    assert {r.component_id for r in groups} == {0} and len(groups) == 401


def test_keys_of_all_texts_are_moved_bare(spark, monkeypatch):
    # There are some eighty keys a text: what goes with each of them is moved as often.
    plans = []
    monkeypatch.setattr(jaccard, "written", lambda frame, job: plans.append(
        frame._jdf.queryExecution().optimizedPlan().toString()) or written(frame, job))
    edited = [" ".join(f"e{copy}" if k == 50 + copy else w for k, w in enumerate(WORDS)) for copy in range(12)]
    assert {r.component_id for r in jaccard.similar_documents(documents(spark, edited)).collect()} == {0}
    below = [line for plan in plans for line in re.findall(r"Generate explode\(keys.*\n(.*)", plan)]
    assert below and not any("minima" in line for line in below)


def test_repeated_windows_by_brute_force():
    random = np.random.default_rng(5)
    for _ in range(200):
        text = random.integers(1, 4, random.integers(2, 90)).astype(np.uint8)
        length = int(random.integers(1, 12))
        around = bytes(text) * 14
        windows = [around[i:i + length] for i in range(len(text))]
        assert repeats.repeated_windows(text, length).tolist() == [windows.count(w) > 1 for w in windows]


def test_repeats_go_in_all_places(spark):
    passage = LONG[300:700]
    rows = [("a" + LONG[:150] + "|" + passage + "end é"), "xy" + passage, passage[:199], None, "same " * 60, LONG[1000:1300], LONG[1000:1300]]
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(documents(spark, rows)).collect()}
    assert got[0] == (400, 1, (rows[0].replace(passage, "")).encode())
    assert got[1] == (400, 1, b"xy")
    assert got[2] == (0, 0, passage[:199].encode()) and got[3] == (0, 0, b"")
    assert got[4] == (300, 1, b"") and got[5] == got[6] == (300, 1, b"")


def test_places_of_many_matches_by_direct_search(spark):
    # Made-up addresses; more matches than fit in one run, and none at all.
    made = [" 𝒳é".join(f"u{k}@ex{k}.org 10.0.{k % 300}.1" for k in range(n)) for n in (0, 1, 255, 256, 257, 1500)]
    found = personal_data.find_personal_data(documents(spark, made)).select("doc_id", "spans").collect()
    for r in found:
        text = made[r.doc_id]
        expected = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)]
        expected += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(?:\.[0-9]+){3}", text)
                     if max(map(int, m[0].split("."))) <= 255]
        assert [(s.start, s.kind, s.end) for s in r.spans] == sorted(expected)


def test_personal_data(spark):
    # Made-up addresses and numbers of the documented test ranges.
    text = ("mail a.b@example.org, host 192.0.2.7 not 1.2.3.400, card 4111 1111 1111 1111 or 4111 1111 1111 1112, "
            "call +1 (202) 555-0143, iban GB82 WEST 1234 5698 7654 32, ssn 078-05-1120, part 078-05-1121" + "é" * 3)
    docs = documents(spark, [text, None, "", "1" * 30000, "a" * 30000 + "@"])
    found = personal_data.find_personal_data(docs)
    spans = {r.doc_id: [(personal_data.KINDS[s.kind].name, text[s.start:s.end]) for s in r.spans] for r in found.collect()}
    assert [k for k, _ in spans[0]] == ["email", "ip", "card", "phone", "iban", "national_id"]
    assert spans[0][2][1] == "4111 1111 1111 1111" and not any(spans[k] for k in (1, 2, 3, 4))
    red = found.select(personal_data.redacted(found.text, found.spans)).first()[0]
    assert red.startswith("mail [email], host [ip] not 1.2.3.400, card [card] or 4111") and red.endswith("é" * 3)


def test_mix_meets_its_targets(spark):
    rows = [(k, f"s{k % 3}" if k % 10 else None, k % 40) for k in range(3000)] + [(5, "s2", 5)] * 3
    sized = written(spark.createDataFrame(rows, "doc_id long, source string, size long"), "t")
    mix = mixing.mix_sources(sized).collect()
    assert len(mix) == len(rows) and all(0 <= r.copies <= 3 for r in mix)
    taken = collections.Counter()
    for r in mix:
        taken[r.source] += r.copies * r.size
    targets = {r.source: r.target for r in mix}
    assert sum(targets.values()) == pytest.approx(sum(r[2] for r in rows))
    assert all(abs(taken[s] - t) <= 0.03 * t for s, t in targets.items())
    assert sorted(map(tuple, mixing.mix_sources(sized).collect()), key=str) == sorted(map(tuple, mix), key=str)


@pytest.mark.parametrize("operator", [
    jaccard.similar_documents, repeats.remove_repeats, personal_data.find_personal_data, quality.text_statistics,
    lambda d: packing.pack_documents(d, default_tokenizer()), lambda d: mixing.mix_sources(mixing.document_sizes(d))])
def test_an_empty_table_gives_no_rows(spark, operator):
    assert operator(documents(spark, [])).count() == 0


