"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hiresight.llm import (
    byte_bpe,
    fingerprints,
    packing,
    passages,
    pii,
    quality_classifier,
    quality_rules,
    queries,
    sharding,
    simhash,
    toxicity,
)
from hiresight.operators.graph import connected_components

SCHEMA = "doc_id bigint, text string, kept string, quality string"  # the last two clash with added columns


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(2, 7))) for _ in range(words))


def odd_texts() -> list[str | None]:
    long = prose(1, 400)
    return [long, long, prose(2, 60) + " " + " ".join(long.split()[100:180]), None, "", " ", "one", long.upper(),
            "a\nb\na\n\nb  c\t", "été 你好  <|endoftext|> x", "spam " * 300, prose(3, 20_000), long.replace("e", "o", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "k", "q") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)  # one repeated row


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_rules(docs, empty):
    found = quality_rules.apply_rules(docs, measures=["n_words", "n_repeat_words"]).collect()
    assert len(found) == 14
    for row in found:
        words = (row["text"] or "").encode().split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 1000 else set()
        assert (row["quality"]["n_words"], row["quality"]["n_repeat_words"]) == (len(words), len(repeated))
        assert row["quality"]["kept"] == (len(words) >= 20 and len(repeated) <= 0.3 * len(words) and not row["text"].isupper())
    assert quality_rules.apply_rules(empty).count() == 0


def test_rules_with_more_rejections_per_cost_come_first(docs):
    never = quality_rules.Rule("never", lambda m: m.n_repeat_words < 0)
    always = quality_rules.Rule("always", lambda m: True)
    assert [r.name for r in quality_rules.order_rules(docs, [never, always], fraction=1.0)] == ["always", "never"]


def test_simhash_components(docs, empty):
    def brute(text):
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    found = simhash.near_duplicates(docs).collect()
    prints = {i: brute(t) for i, t in enumerate(odd_texts())}
    assert all(int(r["fingerprint"], 16) == prints[r["doc_id"]] for r in found) and len(found) == 14
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.permutations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = min(group[a], group[b])
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one_of_each(docs).count() == len(set(group.values()))


def test_crowded_drawers_lose_no_link(spark):
    rng = random.Random(5)
    centre = rng.getrandbits(62)
    values = list({centre ^ (1 << rng.randrange(60)) ^ (1 << rng.randrange(60)) for _ in range(150)})
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fp bigint"), compare=8)
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    group = {v: v for v in values}
    for _ in range(12):
        for a, b in itertools.combinations(values, 2):
            if (a ^ b).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    assert {v: found.get(v, v) for v in values} == group


def test_repeated_passages(docs, empty):
    seen, expected = {}, {}
    for i, text in enumerate(odd_texts()):
        words = (text or "").split()
        windows = [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
        gone = {k + j for k, w in enumerate(windows) if seen.get(w, i) < i for j in range(50)}
        for w in windows:
            seen.setdefault(w, i)
        expected[i] = (len(words), len(gone), [w for k, w in enumerate(words) if k not in gone])
    found = passages.remove_repeated_passages(docs, shard_bytes=2000).collect()
    assert len(found) == 14
    assert all((r["n_words"], r["n_removed"], r["text"].split()) == expected[r["doc_id"]] for r in found)
    assert passages.remove_repeated_passages(empty).count() == 0


def test_tokens_round_trip_and_equal_the_tokenizer_file(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = docs.select("text", byte_bpe.token_ids(docs.text).alias("ids"))
    for row in ids.select("text", "ids", byte_bpe.decoded(ids.ids).alias("bytes")).collect():
        assert bytes(row["bytes"]) == (row["text"] or "").encode()
        assert row["ids"] == tokenizer.encode(row["text"] or "", add_special_tokens=False).ids


def test_long_texts_are_cut_safely():
    encoding = byte_bpe.load_encoding(byte_bpe.rank_file())
    text = prose(4, 300).replace("e ", "e  \n ").replace("t ", "t. 12 ")
    pieces = list(byte_bpe.safe_pieces(text, 40))
    assert len(pieces) > 10 and "".join(pieces) == text
    assert [i for p in pieces for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_long_runs_of_white_space(spark):
    encoding = byte_bpe.load_encoding(byte_bpe.rank_file())
    for run in (" " * 20_000, "\n" * 15_000, "\u3000 \n" * 7000):
        for text in (f"a{run}word", f"a{run}", f"{run}.{run}1"):
            assert byte_bpe.encode(text, byte_bpe.rank_file()).tolist() == encoding.encode_ordinary(text)
    docs = spark.createDataFrame([(1, " " * 2_000_000 + "word"), (2, "\n" * 2_000_000 + "word")], "doc_id bigint, text string")
    for row in docs.select("text", byte_bpe.decoded(byte_bpe.token_ids(docs.text)).alias("bytes")).collect():
        assert bytes(row["bytes"]).decode() == row["text"]
    assert packing.pack_documents(docs).agg({"length": "sum"}).first()[0] > 2_000_000


def test_packing_gives_every_token_one_place(docs, empty):
    rows = packing.pack_documents(docs.limit(13), capacity=64).toPandas()
    for doc, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.append(byte_bpe.encode(odd_texts()[doc] or "", byte_bpe.rank_file()), 0).astype("<u4")
        assert pieces.length.sum() == len(ids) == pieces.doc_tokens.iloc[0]
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces.itertuples())
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 64
    assert packing.pack_documents(empty).count() == 0


def test_patterns_cover_demand_with_few_sequences():
    units, demand = np.array([3, 5, 7]), np.array([40, 40, 20])
    used = packing.cutting_patterns(units, demand, 15)
    assert (sum(p * n for p, n in used) == demand).all() and all(p @ units <= 15 for p, _ in used)
    assert sum(n for _, n in used) <= 32  # 460 units need 31


def test_shard_rows_keep_any_column(spark):
    rows = spark.createDataFrame([(i % 50, 1, i, "x", 7, {"a": i}) for i in range(500)],
                                 "key bigint, size int, place bigint, part string, shard int, row map<string,int>")
    found = sharding.shard_by_bytes(rows, "key", "size", shards=3)
    assert found.columns == ["key", "size", "place", "part", "row", "shard", "slot"]
    got = sorted(found.collect(), key=lambda r: (r.shard, r.slot))
    assert [(r.key, r.place) for r in got] == sorted((i % 50, i) for i in range(500)) and all(r.row == {"a": r.place} for r in got)


def test_shards_hold_equal_bytes(spark, empty):
    rows = spark.createDataFrame([(i, "copy" if i % 3 == 0 else f"text {i}") for i in range(4000)], "doc_id bigint, text string")
    keyed = rows.select("doc_id", sharding.shard_key(rows.text, rows.doc_id).alias("key")).selectExpr("*", "10L as size")
    found = sharding.shard_by_bytes(keyed, "key", "size").toPandas()
    assert found.groupby("shard").size().between(498, 502).all() and len(found) == 4000
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in found.groupby("shard"))
    none = empty.select("doc_id", sharding.shard_key(empty.text, empty.doc_id).alias("key")).selectExpr("*", "10L as size")
    assert sharding.shard_by_bytes(none, "key", "size").count() == 0


def test_personal_data(spark, empty):
    # Made-up addresses and numbers; the badge numbers have no listed format.
    rows = [(f"write to x{i}@mail.example.org or badge AB-{i}77{i}-Q9") for i in range(8)]
    rows += [f"badge user{i}@example.org" for i in range(40)] + ["host 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "doc_id bigint, text string")
    masked = {r["doc_id"]: r["text"] for r in pii.mask_personal_data(docs).collect()}
    assert masked[0] == "write to <email> or badge <learnt>" and masked[8] == "badge <email>"
    assert [masked[i] for i in range(48, 52)] == ["host <ip> not 10.0.0.256", "card <card>", "", ""]
    assert pii.mask_personal_data(empty).count() == 0


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Personal data by the plain form of each pattern."""
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) < 256 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(pattern, text) if passes(m[0], re.sub("[^0-9]", "", m[0]))]
            for kind, (pattern, passes) in kinds.items()}


def test_known_formats_equal_their_plain_patterns(spark):
    # Made-up strings that look like addresses and numbers.
    rng = random.Random(8)
    parts = ["a@b.co", "@", "x.y@z", ".org", "-", " ", "\n", "é🎉", "10.2.3.4", ".5", "999", "4111 1111 1111 1111", "411", "+1 (555) 010-99", "+", "word", "<", "("]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)] + [f"{i} +49 30 {i * 7}" * 90 for i in range(5000, 5004)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in pii.find_personal_data(docs, ["doc_id"]).collect():
        assert {kind: [(s.start, s.stop) for s in row[kind]] for kind, *_ in pii.KINDS} == plain_spans(texts[row.doc_id])


def test_time_grows_with_the_number_of_matches(spark):
    # Made-up member numbers and addresses in one text; the last ones stand in quotes and after very long words.
    label = "member" * 30
    text = " ".join(f'{label} ("QX-{i:07}") x{i}@example.org' for i in range(12_000)) + f' {label} "seed@example.org"'
    seeds = [(i, f"the {label} (u{i}@example.org) left") for i in range(1, 9)]
    docs = spark.createDataFrame([(0, text), *seeds], "doc_id bigint, text string")
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[0] == " ".join([f"{label} <learnt> <email>"] * 12_000) + f' {label} "<email>"' and masked[3] == f"the {label} (<email>) left"
    found = {r.doc_id: r for r in pii.find_personal_data(docs, ["doc_id"]).collect()}
    assert len(found[0].learnt) == 12_000 and all(text[s.start:s.stop] == s.value for s in found[0].learnt[::997])
    # Nothing is believed without seeds.
    alone = docs.where("doc_id = 0").select("doc_id", F.regexp_replace("text", "@", " at ").alias("text"))
    assert not pii.find_personal_data(alone, ["doc_id"]).first().learnt


def test_identifiers_that_fill_their_own_context(spark):
    # Made-up tokens, member numbers and addresses; neither kind of number has a listed format.
    rows = [f'this is token = "{i:04x}{i * 7919:036x}" here' for i in range(20)]
    rows += [f"{prose(i, 5)} member number is QX{i:03}-77{i:03} today" for i in range(30)]
    rows += [f"{prose(i, 5)} member number is user{i}@example.org today" for i in range(6)]
    rows += [f"it is a part of {prose(i, 9)}" for i in range(60)] + [f"a part of user{i}@example.org" for i in range(9)]
    rows += ["a part of build-2041", *(f"account 411111111111{i}112" for i in range(1000, 1010)), *(f"dated 2024-01-{i}" for i in range(10, 30))]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    learnt = {r.doc_id: [s.value for s in r.learnt] for r in pii.find_personal_data(docs, ["doc_id"]).collect()}
    assert all(learnt[i] == [rows[i].split()[4]] for i in range(20))
    assert all(learnt[i] == [rows[i].split()[-2]] for i in range(20, 50))
    assert not any(learnt[i] for i in range(50, len(rows)))


def test_sketches_recover_differences(spark):
    texts = [("\n".join(map(str, range(n))), "\n".join(map(str, range(k, n + k)))) for n, k in ((1, 0), (5, 2), (60, 3), (300, 300), (200, 50))]
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id bigint, a string, b string")
    keys = rows.select("doc_id", *(fingerprints.paragraph_keys(rows[c]).alias(c) for c in "ab"))
    pairs = keys.selectExpr("doc_id", "a AS old", "b AS new").join(keys.select("doc_id", fingerprints.subtract(
        fingerprints.sketch(keys.a), fingerprints.sketch(keys.b)).alias("cells")), "doc_id")
    lines = spark.createDataFrame([(str(i),) for i in range(600)], "line string")
    line_of = {r[0][0]: r[1] for r in lines.select(fingerprints.paragraph_keys(lines.line), "line").collect()}
    found = sorted((r.doc_id, line_of[r.paragraph], r.added) for r in fingerprints.find_differences(pairs, ["doc_id"]).collect())
    assert found == sorted((i, line, added) for i, (a, b) in enumerate(texts) for added, new, old in ((False, a, b), (True, b, a))
                           for line in set(new.split("\n")) - set(old.split("\n")))


def test_version_likeness_counts_differing_paragraphs(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/odd"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    order = sorted(texts, reverse=True)
    found = {r.doc_id: r for r in queries.version_fingerprints(spark, folder).collect()}
    assert found.keys() == texts.keys()

    def alike(a: str, b: str) -> float:
        a, b = set(a.split("\n")), set(b.split("\n"))
        return 1 - len(a ^ b) / (len(a) + len(b))
    for i, doc in enumerate(order):
        text, following = texts[doc], texts[order[(i + 1) % len(order)]]
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc].near_edited == pytest.approx(alike(text, edited)) and found[doc].near_next == pytest.approx(alike(text, following))


def test_next_text_wraps_around(spark, empty):
    rows = spark.createDataFrame([(i * i, str(i)) for i in range(50)], "doc_id bigint, text string")
    found = {r["text"]: r["next_text"] for r in fingerprints.with_next_text(rows).collect()}
    assert found == {str(i): str(i - 1 if i else 49) for i in range(50)}
    assert fingerprints.with_next_text(empty).count() == 0


def test_classifiers_on_held_out_texts(spark, empty):
    # Made-up texts: "grumf..." stands for insults, capitals and marks for poor text.
    rows = []
    for i in range(400):
        poor, toxic = i % 4 == 0, i % 5 == 0
        words = prose(i + 10, 80).split()
        if toxic:
            words[i % 80] = "grumf" + "abcdefgh"[i // 5 % 8]
        rows.append((i, " ".join(w.upper() + "!!" if poor else w for w in words), int(not poor), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "quality", "toxic")
    kept = {r["doc_id"]: r["kept"] for r in quality_classifier.select_documents(docs, labels).collect()}
    assert np.mean([kept[i] == (i % 4 > 0) for i in range(300, 400)]) > 0.95
    model = toxicity.train_toxicity(docs, labels, labels.toxic)
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.toxicity(docs, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == (i % 5 == 0) for i in range(300, 400)]) > 0.95
    nobody = labels.limit(0)
    assert quality_classifier.select_documents(empty, nobody).count() == 0
    assert toxicity.toxicity(docs, toxicity.train_toxicity(docs, nobody, nobody.toxic)).count() == 400
