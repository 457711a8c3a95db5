"""Operations on documents against brute-force versions, on small rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import pack_sequences
from paymart.llm import cluster
from paymart.llm import near_duplicates as near_duplicate_steps
from paymart.llm.licenses import scan_licenses
from paymart.llm.mixing import mix_sources, mixed
from paymart.llm.near_duplicates import near_duplicates, without_near_duplicates
from paymart.llm.packing import least_bins, pack, token_pieces
from paymart.llm.repeated_passages import without_repeats
from paymart.llm.secrets import LEDGER, SCANNED, describe, findings, scan_unseen, stored_ledger, without_secrets
from paymart.llm.sharding import shard_by_bytes
from paymart.llm.toxicity import score, train, without_toxic
from paymart.sources.warehouse import Warehouse

SCHEMA = "doc_id long, text string, source string, spans string, n long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows() -> list[tuple]:
    """Random prose with copies, near copies, shared passages, and null, empty and very long texts."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randrange(1, 8))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return [rng.choice(vocabulary) for _ in range(n)]

    passage, base = prose(40), prose(300)
    texts: list[str | None] = [None, "", " \n\t", "One", "one two", " ".join(base), " ".join(base), "a " * 90, " ".join(prose(30_000))]
    for i in range(60):
        edited = list(base)
        for _ in range(i // 3):
            edited[rng.randrange(300)] = "edited"
        texts += [" ".join(edited), " ".join(prose(20) + passage + prose(i))]
    rows = [(i, t, (None, "x", "y", "z")[i % 4], "clash", 1) for i, t in enumerate(texts)]
    return [*rows, (None, "no id " * 30, "x", None, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("block", [512, 8])  # short blocks make most lists long ones
def test_near_duplicates_match_all_pairs(docs, rows, block, monkeypatch):
    monkeypatch.setattr("paymart.llm.near_duplicates.BLOCK", block)
    monkeypatch.setattr("paymart.llm.near_duplicates.CELL", 100 * block)
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall((text or "").lower())
        if i is not None:
            sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert found.pop(None)[1:] == (None, True)
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in sets if group[i] == i} | {None}


def test_links_are_confirmed_without_moving_texts(spark, rows, monkeypatch):
    plans = []

    def cut(frame):
        if "shingles" in frame.columns:
            plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return cluster.cut(frame)

    expected = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    monkeypatch.setattr("paymart.llm.near_duplicates.cut", cut)
    # Negative ids and ids far apart find their bits too.
    moved = spark.createDataFrame([(i and (i - 40) * 2**40, *rest) for i, *rest in rows], SCHEMA)
    found = {r.doc_id: r.component_id for r in near_duplicates(moved).collect() if r.doc_id}
    assert found == {(r.doc_id - 40) * 2**40: (r.component_id - 40) * 2**40 for r in expected if r.doc_id and r.doc_id != 40}
    assert len(plans) == 1 and "Exchange" not in plans[0]


@pytest.mark.parametrize(("cell", "most"), [(500_000, 1), (100, 4)])
def test_a_shingle_set_is_not_sent_once_per_pair(spark, cell, most, monkeypatch):
    monkeypatch.setattr("paymart.llm.near_duplicates.CELL", cell)
    sets = spark.createDataFrame([(i, bytes(8 * 10)) for i in range(30)], "doc_id long, shingles binary")
    candidates = spark.createDataFrame([(a, b) for a in range(30) for b in range(a + 1, 30)], "a long, b long")
    pairs, dealt = near_duplicate_steps._in_cells(candidates, sets)
    assert pairs.select("a", "b").distinct().count() == pairs.count() == 30 * 29 // 2
    needed = {(r.low, r.high, i) for r in pairs.collect() for i in (r.a, r.b)}
    sent = [(r["from"], r["to"], r.doc_id) for r in dealt.collect()]
    assert sorted(sent) == sorted(needed) and len(sent) <= 30 * most


def test_one_row_of_repeated_documents_stays(spark):
    first, second, third = (" ".join(f"{c}{i}" for i in range(50)) for c in "abc")
    rows = [(1, first), (1, first), (2, second), (2, first + " more"), (3, third), (3, second), (4, ""), (4, ""), (None, first), (None, first)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, first), (2, second), (3, third), (4, ""), (None, first), (None, first)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, expected))


def test_repeated_windows_match_a_scan(docs, rows):
    seen, expected = set(), {}
    for i, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        w = WORD.findall(text or "")
        gone = set()
        for j in range(len(w) - 19):
            window = tuple(w[j : j + 20])
            if window in seen:
                gone |= set(range(j, j + 20))
            seen.add(window)
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone).encode())
    found = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert found.pop(None)[1] == 0
    assert found == expected


def test_a_passage_in_many_documents_is_not_gathered(spark, monkeypatch):
    from paymart.llm import repeated_passages

    indexed = repeated_passages._indexed

    def bounded(length):
        index = indexed(length)

        def checked(shard):
            assert len(shard) <= 128, f"{len(shard)} stretches in one index"
            return index(shard)

        return checked

    monkeypatch.setattr(repeated_passages, "SHARD", 32)
    monkeypatch.setattr(repeated_passages, "_indexed", bounded)
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(i, " ".join([*(f"a{i}_{j}" for j in range(25)), passage, *(f"b{i}_{j}" for j in range(25))])) for i in range(400)]
    found = {r.doc_id: r.n_removed for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: 30 if i else 0 for i in range(400)}


def test_secrets_are_found_masked_and_scanned_once(spark):
    # Credentials made up for this test.
    text = 'é password: "hunter22x" token=ab secret=token: abcdefg AKIA' + "A1" * 8 + " " + "0a" * 13
    docs = spark.createDataFrame([(1, text), (2, text), (3, None), (4, "clean")], "doc_id long, text string")
    found = {r.doc_id: r.s for r in findings(docs).select("doc_id", describe(F.col("spans")).alias("s")).collect()}
    key = text.index("AKIA")
    assert found == {1: f"assign:2:22,access:{key}:{key + 20},hex:{key + 21}:{key + 47}", 2: found[1], 3: "", 4: ""}
    assert {r.doc_id: r.text for r in without_secrets(docs).collect()}[1] == 'é [secret]" token=ab secret=token: abcdefg [secret] [secret]'
    ledger = scan_unseen(docs).cache()
    assert ledger.count() == 3
    assert scan_unseen(docs.union(spark.createDataFrame([(5, "new")], docs.schema)), ledger).count() == 1


def test_later_scans_read_new_texts_only(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    # Made-up credentials.
    key = "AKIA" + "Q" * 16
    docs = spark.createDataFrame([(1, f"a {key}"), (2, "clean"), (3, None), (4, "clean")], "doc_id long, text string")

    def scanned():
        return [r.blob for r in stored_ledger(store).collect()]

    assert stored_ledger(store) is None
    first = findings(docs, store)
    assert len(scanned()) == 3
    more = docs.union(spark.createDataFrame([(5, f"b {key}"), (6, f"a {key}")], docs.schema))
    both = {r.doc_id: len(r.spans) for r in findings(more, store).collect()}
    assert both == {1: 1, 2: 0, 3: 0, 4: 0, 5: 1, 6: 1} and len(scanned()) == len(set(scanned())) == 4
    assert {r.doc_id: len(r.spans) for r in first.collect()} == {1: 1, 2: 0, 3: 0, 4: 0}
    assert {r.doc_id: r.text for r in without_secrets(more, store=store).collect()}[5] == "b [secret]" and len(scanned()) == 4
    # Entries made under other rules are not used.
    store.spark.createDataFrame([(b, -1, []) for b in scanned()], LEDGER).write.parquet(store.new_folder(SCANNED))
    assert {r.doc_id: len(r.spans) for r in findings(more, store).collect()} == both


def test_mix_meets_its_targets(docs, rows, empty):
    taken = mix_sources(docs).toPandas()
    assert len(taken) == len(rows) and taken["copies"].between(0, 3).all() and (taken["taken"] <= 3 * taken["size"]).all()
    sums = taken.groupby("source", dropna=False).agg(target=("target", "max"), taken=("taken", "sum"))
    assert ((sums["taken"] - sums["target"]).abs() <= 0.01 * sums["target"] + 1).all()
    assert sums["target"].sum() == pytest.approx(taken["size"].sum())
    assert mixed(docs).columns == docs.columns
    assert mix_sources(empty).count() == 0


def test_one_long_document_per_source_is_taken_in_part(spark):
    text = "".join(f" word{i}\n" for i in range(1000))
    docs = spark.createDataFrame([(i, text, f"s{i}", i, "kept") for i in range(3)] + [(3, None, None, 3, "kept")], "doc_id long, text string, source string, _source int, _copy string")
    taken = {r["doc_id"]: r["taken"] for r in mix_sources(docs).collect()}
    assert taken == {0: 1875, 1: 750, 2: 375, 3: 0}
    copies = mixed(docs).collect()
    for i in range(3):
        own = [r["text"] for r in copies if r["doc_id"] == i]
        assert sum(len(WORD.findall(t)) for t in own) == taken[i] and all(text.startswith(t) for t in own)
    assert all(r["_source"] == r["doc_id"] and r["_copy"] == "kept" for r in copies) and any(r["doc_id"] == 3 for r in copies)


def test_packing_is_whole_and_tight(docs, rows, empty):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    packed = pack(token_pieces(docs, folder, with_ids=True)).toPandas().sort_values("piece")
    for i, text, *_ in rows:
        if i is not None:
            ids = b"".join(packed.loc[packed["doc_id"] == i, "ids"])
            assert ids == b"".join(x.to_bytes(4, "little") for x in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
    assert all(zlib.crc32(ids) == crc for ids, crc in zip(packed["ids"], packed["ids_crc32"], strict=True))
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all() and sequence["length"].sum() <= 2048
    assert packed["sequence_id"].nunique() <= least_bins(packed["length"].to_numpy(), 2048) + 1
    assert pack(token_pieces(empty, folder)).count() == 0


def test_training_sequences_hold_their_tokens(spark):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    texts = [(1, "one two"), (1, "one two"), (1, "other text"), (None, "no id"), (None, None), (2, "long " * 5000)]
    packed = pack_sequences(spark, spark.createDataFrame(texts, "doc_id long, text string"), "").toPandas()
    assert all(len(ids) == 4 * n and zlib.crc32(ids) == crc for ids, n, crc in zip(packed["ids"], packed["length"], packed["ids_crc32"], strict=True))
    long = packed["doc_id"] == 2
    found = [*packed.loc[~long, "ids"], b"".join(packed[long].sort_values("piece")["ids"])]
    expected = [b"".join(x.to_bytes(4, "little") for x in [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for _, t in texts]
    assert sorted(found) == sorted(expected)
    assert not packed.duplicated(["sequence_id", "offset"]).any()


def test_shards_are_even_and_keep_copies_together(docs, rows, empty):
    dealt = shard_by_bytes(docs.where("doc_id <> 8"), 4).toPandas()
    assert len(dealt) == len(rows) - 2
    sizes = dealt.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 0.02 * sizes.mean()
    assert dealt.groupby(["text_crc32", "size"])["shard"].nunique().max() == 1
    assert all(sorted(s) == list(range(len(s))) for _, s in dealt.groupby("shard")["slot"])
    assert shard_by_bytes(empty).count() == 0


def test_a_common_text_is_dealt_evenly(spark):
    rows = [(i, "common text " * 20 if i % 2 else f"x{i} " * (i * 7919 % 120)) for i in range(2000)] + [(1, "common text " * 20)] * 3
    shards = shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), 8).toPandas()
    assert len(shards) == len(rows)
    sizes = shards.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 0.002 * sizes.mean()
    assert all(sorted(own) == list(range(len(own))) for _, own in shards.groupby("shard")["slot"])


def test_many_and_overlapping_secrets_are_masked(spark):
    # Made-up credentials; the second text has one finding inside another, blocks apart.
    many = " ".join(f"password=abc{i:07d}x" for i in range(3000))
    inside = f"é token={'ab12' * 3000} password=abcdef1 end"
    docs = spark.createDataFrame([(1, many, 5, "x"), (2, inside, 6, "y"), (3, None, 7, "z")], "doc_id long, text string, spans int, _blob string")
    got = {r["doc_id"]: r for r in without_secrets(docs).collect()}
    assert got[1]["text"] == " ".join(["[secret]"] * 3000) and got[2]["text"] == "é [secret] [secret] end" and got[3]["text"] is None
    assert [(r["spans"], r["_blob"]) for _, r in sorted(got.items())] == [(5, "x"), (6, "y"), (7, "z")]


def test_licenses(spark):
    texts = {1: "Licensed under the Apache License, Version 2.0. É GNU General\nPublic LICENSE", 2: None, 3: "mit licenses cc, by"}
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word) == (13, 2, 3, 9)
    assert (found[1].base_labels, found[1].labels) == ("apache,gpl", "apache,apache-2.0,gpl")
    assert (found[2].n_words, found[2].first_word, found[2].score) == (0, None, 0.0)
    assert (found[3].base_labels, found[3].first_word) == ("cc-by", 2)


def test_licence_versions_are_told_apart(spark):
    notice = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version"
    texts = {
        "Licensed under the GNU General Public License, version 2": "gpl,gpl-2.0",
        "Licensed under the GNU General Public License (GPL), version 3": "gpl,gpl-3.0",
        "Licensed under the GNU General Public License": "gpl",
        notice.format("", 2): "gpl,gpl-2.0",
        notice.format("", 3): "gpl,gpl-3.0",
        notice.format("Lesser ", "2.1"): "lgpl-2.1",
        "Licensed under the Apache License, Version 1.1": "apache,apache-1.1",
        "Licensed under the Apache License, Version 2.0. Licensed under the GNU General Public License, version 3": "apache,apache-2.0,gpl,gpl-3.0",
        "Licensed under CC BY-SA 4.0": "cc-by,cc-by-sa-4.0",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {list(texts)[r.doc_id]: r.labels for r in scan_licenses(docs).collect()} == texts


def test_toxicity_is_learnt(spark, docs):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(["calm", "kind", "green", "tall", "road"], k=30) + ["vile"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(frame, frame.where("doc_id < 600").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in score(frame, model).collect()}
    assert all((scores[i] >= 0.7) == bool(toxic) for i, _, toxic in rows if i >= 600)
    assert without_toxic(frame, model).count() == 600
    assert score(docs, model).count() == docs.count()
