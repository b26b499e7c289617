"""Corpus operators on small tables built here, against direct computations. All texts, ids and
contact data are made up for these tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from demandcast.llm import exact_copies, language, mixing, near_copies, packing, personal_spans, quality, redaction, token_files, tokens
from demandcast.llm.components import connected_components
from demandcast.llm.fingerprints import shingle_hashes, simhash
from demandcast.llm.perfect_hash import PerfectHash
from demandcast.llm.texts import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, kept string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def _text(rng, n):
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = [(i, _text(rng, rng.randrange(1, 300)), "xx", f"s{i % 3}", "clash") for i in range(60)]
    long_text = _text(rng, 20000)
    made += [
        (60, None, None, None, None), (61, "", "xx", "s1", None), (62, " \t\n", None, "s1", None), (63, long_text, "xx", None, None),
        (64, made[3][1].replace(" ", "\n\n"), "xx", "s0", None), (65, made[3][1], "xx", "s0", None), (66, made[4][1] + " more", "xx", "s2", None),
        (None, "no id here", None, "s0", None), (5, made[5][1], "xx", "s2", "again"), (67, "a  b \n c  d <|endoftext|>", "xx", "s1", None),
    ]
    return made


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, empty):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), -1 if doc_id is None else doc_id, doc_id))
    expected = Counter()
    for packed, members in groups.items():
        keep = min(members)[2]
        digest = hashlib.sha256(packed.encode()).hexdigest()
        expected.update((m[2], keep, len(members), m[2] == keep, digest) for m in members)
    for size in (16, 1):  # digests of one byte collide, and must be told apart
        assert Counter(map(tuple, exact_copies.find_copies(docs, size).collect())) == expected
    assert exact_copies.find_copies(empty).count() == 0
    assert exact_copies.drop_copies(docs).columns == docs.columns


def test_near_copies(docs, rows, empty):
    def brute(text):
        words = (text or "").lower().encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(r[0], brute(r[1])) for r in rows]
    group = list(range(len(prints)))
    for i, (_, a) in enumerate(prints):
        for j, (_, b) in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((p[0] for p, h in zip(prints, group) if h == g and p[0] is not None), default=None) for g in group}
    expected = Counter((p[0], f"{p[1]:016x}", smallest[g]) for p, g in zip(prints, group))
    assert Counter(map(tuple, near_copies.near_copy_groups(docs).collect())) == expected
    assert near_copies.near_copy_groups(empty).count() == 0
    assert simhash(shingle_hashes(b"", 4)) == 0


@pytest.mark.parametrize("distance,segments", [(4, 2), (4, 3), (4, 4), (3, 4), (6, 3)])
def test_near_pairs_miss_nothing(spark, distance, segments):
    rng = random.Random(distance)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for flips in (1, distance, distance + 1):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = {(r.a, r.b) for r in near_copies.near_pairs(spark.createDataFrame([(v,) for v in signed], "v long"), distance, segments).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}


def test_wider_segments_for_many_fingerprints():
    assert near_copies.best_segments(10**6, 4) == 3 and near_copies.best_segments(10**9, 4) == 2


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 80)] + [(200, 201), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 81)} | {201: 200}


def test_quality_rules(docs, rows, empty):
    def repeated(words):
        seen = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        return len({i + k for i in range(len(words) - 7) if seen[tuple(words[i : i + 8])] > 1 for k in range(8)})

    rng = random.Random(1)
    for n in (7, 8, 9, 200):
        words = [bytes([rng.choice(b"ab")]) for _ in range(n)] + [b"x"] * (n % 3) * 5
        assert quality.repeated_words(words) == repeated(words)
    found = quality.judge_documents(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert by_id[60].base_failed and not by_id[60].kept and by_id[60].n_words == 0
    assert by_id[64].n_words == by_id[65].n_words and by_id[64].n_dup_lines == sum(n - 1 for n in Counter(rows[3][1].split()).values())
    assert by_id[67].n_symbols == 4
    assert quality.judge_documents(empty).count() == 0


def test_bad_host_is_rejected_as_a_whole(spark):
    rng = random.Random(2)
    rows = [(i, _text(rng, 3 if i % 5 else 60), None, "bad", None) for i in range(100)]
    rows += [(100 + i, _text(rng, 60), None, f"good{i % 9}", None) for i in range(300)]
    found = quality.keep_good_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id for r in found) == list(range(100, 400))


def test_few_failures_do_not_condemn_a_small_host(spark):
    hosts = [(f"h{i}", k < 2 and i < 30) for i in range(300) for k in range(3)] + [("big", k % 10 > 0) for k in range(1000)]
    verdicts = quality.host_verdicts(spark.createDataFrame(hosts, "host string, base_failed boolean"))
    assert [r.host for r in verdicts.where("host_rejected").collect()] == ["big"]


def test_columns_of_any_name_survive(spark):
    text = _text(random.Random(4), 90)
    names = ["doc_id", "text", "source", "_row_id", "dropped_id", "row", "host", "base_failed", "rejected_host"]
    table = spark.createDataFrame([(1, text, "s", 7, "a", 1, "h", "b", "r"), (2, text, "s", 8, "a", 1, "h", "b", "r")], names)
    for operator in (exact_copies.drop_copies, near_copies.drop_near_copies):
        assert [tuple(r) for r in operator(table).collect()] == [(1, text, "s", 7, "a", 1, "h", "b", "r")]


def test_rows_are_kept_by_row_not_by_doc_id(spark):
    rng = random.Random(8)
    a, b, c, d = (" ".join(f"{rng.getrandbits(40):x}" for _ in range(80)) for _ in range(4))
    near = a.rsplit(" ", 1)[0] + " end"
    rows = [(None, a), (None, "short"), (None, b), (7, c), (7, "short too"), (7, d), (8, d)]
    good = quality.keep_good_documents(spark.createDataFrame([(i, t, None, f"s{n}", None) for n, (i, t) in enumerate(rows * 3)], SCHEMA))
    assert Counter((r.doc_id, r.text) for r in good.collect()) == Counter([r for r in rows if "short" not in r[1]] * 3)
    once = exact_copies.drop_copies(good)
    assert Counter((r.doc_id, r.text) for r in once.collect()) == Counter([(None, a), (None, b), (7, c), (7, d)])
    assert fingerprint_distance(a, near) <= near_copies.MAX_DISTANCE
    again = spark.createDataFrame([(None, a), (None, near), (None, a), (None, b), (7, c), (7, c), (None, c), (7, d)], "doc_id long, text string")
    kept = Counter((r.doc_id, r.text) for r in near_copies.drop_near_copies(again).collect())
    assert kept.total() == 4 and kept[None, a] + kept[None, near] == 1 and kept[None, b] == kept[7, c] == kept[7, d] == 1


def fingerprint_distance(a, b):
    return (simhash(shingle_hashes(a.encode(), 4)) ^ simhash(shingle_hashes(b.encode(), 4))).bit_count()


def test_mixture_meets_targets(spark, docs, empty):
    rng = random.Random(3)
    rows = [(i, _text(rng, rng.randrange(5, 60)), None, rng.choice(["a", "a", "a", "b", "c", None]), None) for i in range(3000)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mixture(table).join(table.select("doc_id", "source"), "doc_id").collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"])
    weights = dict(zip(["a", "b", "c", None], [3, 1, 2, 3]))
    expected, open_, left = {}, set(weights), 1.5 * sum(sizes.values())
    while over := {s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 2 * sizes[s]}:
        expected |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        open_ -= over
    expected |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    for s in weights:
        assert targets[s] == pytest.approx(expected[s]) and abs(taken[s] - expected[s]) <= 60
    assert sorted(map(tuple, mixing.mixture(table).collect())) == sorted(tuple(r)[:5] for r in found)
    counts = Counter(r.doc_id for r in mixing.take_mixture(table).collect())
    assert all(counts[r.doc_id] * r["size"] == r.taken for r in found)
    assert mixing.mixture(docs).count() == docs.count() and mixing.mixture(empty).count() == 0


def _ids(text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _bytes(ids):
    return b"".join(i.to_bytes(4, "little") for i in ids)


def test_packing_round_trip(docs, rows, empty):
    found = packing.pack_documents(docs, tokenizer_file(), capacity=256, with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, text, *_ in rows:
        if doc_id != 5:  # given twice
            assert b"".join(b for _, b in sorted(pieces[doc_id])) == _bytes([*_ids(text), 1])
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at == 256 or at.bit_count() == 1
    assert packing.pack_documents(empty, tokenizer_file()).count() == 0


def test_texts_are_encoded_as_by_the_tokenizer():
    texts = ["", " ", "a", " a", "a ", "a  b", "a\n b", "a \n b c", "\n a b", "é  b", "x\u3000y z", "don't stop 12 3!", "a b\t", "a <|endoftext|> b"]
    texts += [" ".join(f"w{i}" for i in range(at, at + 300)) for at in (0, 100)]
    encoder = tokens.TokenEncoder(tokenizer_file())
    for _ in range(2):  # the second time from what it has learned
        assert encoder.encode(texts) == [_bytes(_ids(t)) for t in texts]


def test_packing_balances_cost():
    lengths = [random.Random(9).randrange(1, 900) for _ in range(900)]
    cost = Counter()
    for _, _, length, sequence, _ in packing.deal(lengths, 1024):
        cost[sequence] += length * (packing.LINEAR_COST + length)
    full = [c for s, c in cost.items() if s < sum(lengths) // 1024]
    assert max(full) < 1.25 * min(full)


def test_token_files_round_trip(spark, docs, rows, empty, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "a"), tokenizer_file())
    found = token_files.read_token_files(docs, str(tmp_path / "a"), with_ids=True).collect()
    expected = sorted(((-1 if r[0] is None else r[0], _bytes([*_ids(r[1]), 2])) for r in rows), key=lambda r: r[0])
    assert sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.ids)) for r in found) == sorted(expected)
    start = 0
    for r in sorted(found, key=lambda r: r.start):
        assert r.start == start and r.ids_crc32 == zlib.crc32(r.ids)
        start += r.n_tokens
    strangers = spark.createDataFrame([(-5,), (10**12,), (3,)], "doc_id long")
    assert [r.doc_id for r in token_files.read_token_files(strangers, str(tmp_path / "a")).collect()] == [3]
    token_files.write_token_files(empty, str(tmp_path / "b"), tokenizer_file())
    assert token_files.read_token_files(docs, str(tmp_path / "b")).count() == 0


def test_perfect_hash_is_minimal():
    import numpy as np

    keys = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, 20000))
    assert sorted(PerfectHash.build(keys)(keys).tolist()) == list(range(len(keys)))


def test_language_accuracy_on_held_out_documents(spark, docs, empty):
    table = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    held = language.is_held_out(3)
    found = language.identify_languages(table.where(held), table.where(~held)).join(table.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, docs).collect()}
    assert odd[60] == odd[61] == odd[62] == "und" and odd[0] == "xx"
    assert {r.lang_pred for r in language.identify_languages(docs, empty).collect()} == {"und"}
    signs = docs.sparkSession.createDataFrame([(1, "\u00bd \u00b2 3 _"), (2, "\u00e9")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred == "und" for r in language.identify_languages(signs, docs).collect()} == {1: True, 2: False}


def test_language_of_long_documents_only_is_learned(spark):
    rng = random.Random(4)
    other = [w[::-1] + "o" for w in WORDS]
    rows = [(i, _text(rng, 100), "xx") for i in range(10)]
    rows += [(10 + i, " ".join(rng.choices(other, k=4000)), "yy") for i in range(4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert min(len(t) for _, t, lang in rows if lang == "yy") > language.SAMPLE_CHARACTERS
    dictionaries = language.learn_dictionaries(table)
    assert len(dictionaries["yy"]) <= 4 * language.SAMPLE_CHARACTERS + 3
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(table, table).collect()} == {i: lang for i, _, lang in rows}


def test_personal_data(spark, empty):
    text = "Write to ann.b@mail.example.org, call +1 (202) 555-0143 or pay 4111 1111 1111 1111 from 10.0.0.7; not 300.1.1.1 or a@b."
    spans = [(personal_spans.KINDS[k], text[a:b]) for k, a, b in personal_spans.base_spans(text)]
    assert spans == [("email", "ann.b@mail.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (202) 555-0143")]
    table = spark.createDataFrame([(1, text), (2, None), (3, "é" * 50000 + " 1" * 9), (1, text), (None, "9" * 6000)], "doc_id long, text string")
    found = redaction.find_personal_data(table).collect()
    assert sorted((r.doc_id or 0, r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found) == [(0, 0, 0, 0, 0), (1, 1, 1, 1, 1), (1, 1, 1, 1, 1), (2, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    clean = redaction.redact(text, next(r.spans for r in found if r.doc_id == 1))
    assert clean.startswith("Write to [email], call [phone] or pay [card] from [ip];")
    assert redaction.find_personal_data(empty).count() == 0


def test_numbers_in_lists_are_proposed():
    numbers = ["202 555 0143", "(202) 555-0199", "4111 1111 1111 1111", "10 0 0 7"]  # made up
    for text in (", ".join(numbers), "12 / 7, " * 40 + ", ".join(numbers) + ", 3.50" * 40):
        found = {(personal_spans.KINDS[k], text[a:b]) for k, a, b in personal_spans.candidates(text)}
        assert {("phone", numbers[0]), ("phone", numbers[1]), ("card", numbers[2]), ("ip", numbers[3])} <= found
    long_list = "1 " * 20000
    assert sum(1 for _ in personal_spans.candidates(long_list)) < 20 * 20000


def test_candidates_are_told_from_standard_spans():
    text = "call +1 202 555 0143 or 202 555 0199"  # made up
    stands = personal_spans.standing(text, personal_spans.base_spans(text))
    found = {text[a:b]: stands(k, a, b) for k, a, b in personal_spans.candidates(text) if k == 3}
    assert found["1 202 555 0143"] and found["202 555 0143"] and found["555 0143"] is None
    assert found["202 555 0199"] is False


def test_likeliest_of_overlapping_spans_stay():
    rng = random.Random(6)
    spans = [{"kind": 3, "start": a, "stop": a + rng.randrange(1, 30), "p": rng.random()} for a in rng.choices(range(900), k=300)]
    kept = []
    for s in sorted(spans, key=lambda s: (-s["p"], s["start"], s["stop"])):
        if all(s["stop"] <= a or b <= s["start"] for _, a, b in kept):
            kept.append((3, s["start"], s["stop"]))
    assert sorted(redaction.without_overlaps(spans)) == sorted(kept)


def test_thresholds_need_precision():
    rows = [(0.9 - i / 1000, 1.0) for i in range(50)] + [(0.5, 0.0)] * 50
    assert redaction.lowest_threshold(rows) == pytest.approx(0.851)
    assert redaction.lowest_threshold([(0.9, 0.0)] * 50) is None


def test_thresholds_count_every_row(spark):
    rng = random.Random(8)
    held = [(k, float(rng.random() < p ** (k / 9)), p) for k in range(3) for p in (rng.randrange(1, 400) / 400 for _ in range(3000))]
    held += [(3, 0.0, 0.9)] * 50
    found = {r.kind: r.threshold for r in redaction.lowest_thresholds(spark.createDataFrame(held, "kind int, label double, p double")).collect()}
    expected = {k: redaction.lowest_threshold([(p, label) for kind, label, p in held if kind == k]) for k in range(4)}
    assert found == {k: t for k, t in expected.items() if t is not None} and 0 in found and 3 not in found


def test_trees_learn_from_every_candidate(spark, monkeypatch):
    # Made-up candidates, more than 20,000.
    rows = spark.range(24_000).selectExpr(
        "id doc_id", "0L start", "9L stop", "3 kind", "id % 3 = 0 standard", "array(double(id % 3), double(id % 7)) features"
    )
    learnt = []
    fit = redaction.GBTClassifier.fit
    monkeypatch.setattr(redaction.GBTClassifier, "fit", lambda self, table: learnt.append(table.count()) or fit(self, table))
    _, thresholds = redaction.fit_trees(rows)
    assert learnt == [rows.where("pmod(xxhash64(doc_id, start, stop, kind), 4) > 0").count()] and learnt[0] > 17_000
    assert thresholds[3] > 0.5
