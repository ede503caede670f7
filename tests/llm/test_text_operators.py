"""The corpus operators on small rows, against brute-force versions. All texts and personal data are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from cardsieve.llm import contamination, digests, language, personal_data, quality, repeats, simhash, tokens
from cardsieve.operators.components import connected_components
from tests.conftest import bag, rows_of

DOCUMENTS = "doc_id long, text string, fingerprint string, spans string, language string, content int"


def documents(spark, texts):
    """Rows with extra columns whose names clash with those the operators make."""
    return spark.createDataFrame([(i, text, "x", "y", "z", 1) for i, text in texts], DOCUMENTS)


def sentences(seed, n, words=60):
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(500)]
    return [" ".join(pick.choices(vocabulary, k=words)) for _ in range(n)]


def brute_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_pairs(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(7, 7), (300, 200), (200, 300)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)} | {200: 200, 300: 200}


def test_no_links_have_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_anchors_find_every_close_pair(spark):
    pick = random.Random(5)
    found = set()
    for _ in range(60):
        base = pick.getrandbits(64)
        found.add(base)
        for bits in range(1, 6):
            found.add(base ^ sum(1 << b for b in pick.sample(range(64), bits)))
    signed = sorted(x - (1 << 64) if x >> 63 else x for x in found)
    close = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert set(map(tuple, simhash.close_fingerprints(spark.createDataFrame([(x,) for x in signed], "f long")).collect())) == close


def test_anchors_are_never_broadcast(spark, capsys):
    simhash.close_fingerprints(spark.range(100)).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_documents_meet_their_component_without_a_broadcast(spark, capsys):
    simhash.near_duplicate_components(documents(spark, list(enumerate(sentences(9, 20))))).explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out)[0] == "SortMergeJoin"


def test_near_duplicate_components_match_brute_force(spark):
    base = sentences(1, 12, 300)
    texts = [None, "", " \n", "one two", "One\tTWO", *base, *base[:4], *(t + " tail" for t in base[:6]), *(t.replace("a", "a", 1).upper() for t in base[:3])]
    rows = list(enumerate(texts, 10)) + [(10, None)]
    prints = [brute_fingerprint(t or "") for _, t in rows]
    component = {i: {i} for i in range(len(rows))}
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and component[i] is not component[j]:
                component[i] |= component[j]
                for k in component[j]:
                    component[k] = component[i]
    want = sorted((rows[i][0], f"{prints[i]:016x}", min(rows[k][0] for k in component[i])) for i in range(len(rows)))
    assert sorted(map(tuple, simhash.near_duplicate_components(documents(spark, rows)).collect())) == want


def test_one_document_of_each_component_stays(spark):
    text = sentences(2, 3, 100)
    docs = documents(spark, [(5, text[0]), (3, text[0]), (3, text[0]), (None, text[0]), (None, text[1]), (None, text[1]), (9, text[2])])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert rows_of(kept.select("doc_id", "text")) == sorted([(3, text[0]), (9, text[2]), (None, text[1])], key=lambda r: (r[0] is None, str(r[0])))
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_digests_follow_edits(spark):
    texts = sentences(3, 20, 200)
    rows = [(t, t[: len(t) * 2 // 3] + o[: len(t) // 3], o) for t, o in zip(texts, texts[1:] + texts[:1])]
    rows += [("", "", "a"), (None, "", "b" * 5000)]
    found = spark.createDataFrame(rows, "a string, b string, c string").select(*[digests.text_digest(c).alias(c) for c in "abc"])
    found = found.select("a", "b", digests.digest_likeness("a", "b").alias("edited"), digests.digest_likeness("a", "c").alias("other")).collect()
    assert all(0 <= r["other"] < r["edited"] <= 1 for r in found)
    assert all(r["a"] == r["b"] and r["edited"] == 1 for r in found[-2:])


@pytest.mark.parametrize("size", [0, 1, 11, 12, 300, 5000])
def test_digests_match_counted_triplets(size):
    """The digest of one text among others, from triplets counted one by one."""
    data = random.Random(size).randbytes(size).hex()[:size].encode()
    counts = [0] * digests.BUCKETS
    for triplet in zip(data, data[5:], data[11:]):
        mixed = 0
        for byte, factor in zip(triplet, (2654435761, 2246822519, 3266489917)):
            mixed ^= byte * factor % 2**32
        counts[mixed * 668265263 % 2**32 >> 24] += 1
    limits = [sorted(counts)[i] for i in (64, 128, 192)]
    quarters = [sum(n > limit for limit in limits) for n in counts]
    packed = bytes(sum(q << 2 * i for i, q in enumerate(quarters[at : at + 4])) for at in range(0, 256, 4))
    digest = digests._digests(pa.array([b"before", data, b"", b"after" * 9]))[1]
    assert digest[2:] == packed.hex() and int(digest[:2], 16) == min(int(math.log2(size + 1) * 8), 255)


def test_contained_items_match_brute_force(spark):
    items = sentences(4, 10, 30) + ["only three words", "", None, sentences(5, 1, 3)[0] * 3]
    long = sentences(6, 8, 4000)
    texts = [*long, f"{long[0][:9000]} ({items[0].upper()}). {long[0][9000:]}", items[1], f"x, {items[2].replace(' ', ', ')}!", " ".join(items[3].split()[:24]), "Only three, words", None, "", "𝒳 é"]

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    want = sorted((i, k) for i, t in enumerate(texts) for k, x in enumerate(items) if shingles(x) and len(shingles(x) & shingles(t)) / len(shingles(x)) >= 0.8)
    unnamed = [(i, None) for i, k in want if k == 0]
    tests = spark.createDataFrame(list(enumerate(items)) + [(None, items[0]), (0, items[0])], "item_id long, text string")
    docs = documents(spark, list(enumerate(texts)) + [(1, texts[1])])
    found = contamination.contained_items(docs, tests)
    assert bag((r["doc_id"], r["item_id"]) for r in found.collect()) == bag(want + unnamed)
    assert {r["doc_id"] for r in contamination.without_contamination(docs, tests).collect()} == set(range(len(texts))) - {i for i, _ in want}
    assert contamination.contained_items(docs, tests.limit(0)).count() == 0


def test_short_items_are_never_missed(spark):
    """Every run of five or six words of a long text is found in it."""
    words = " ".join(sentences(7, 2, 1500)).split()
    items = [" ".join(words[i : i + 5 + i % 2]) for i in range(0, len(words) - 6, 2)] + ["none of these words here"]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.contained_items(documents(spark, [(1, " ".join(words))]), tests).collect()
    assert {r["item_id"] for r in found} == set(range(len(items) - 1))


def test_documents_without_id_are_judged_by_their_text(spark):
    item, clean, other = sentences(8, 3, 40)
    docs = documents(spark, [(None, f"{clean} {item}"), (None, clean), (None, None), (4, other), (4, item)])
    tests = spark.createDataFrame([(None, item)], "item_id long, text string")
    assert rows_of(contamination.without_contamination(docs, tests).select("doc_id", "text")) == bag([(None, clean), (None, None), (4, other)])


def test_personal_data_is_found_and_masked(spark):
    texts = {
        1: "mail a.b@x.co_d@y.org, card 4111 1111-1111 1111 or 4111111111111112",
        2: "é +1 (415) 555-0100 at 10.0.0.255 not 10.0.0.256 or 1.2.3.4.5",
        3: "IBAN GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32",
        4: "social security 078-05-1120", 5: "order 078-05-1120", 6: "", 7: None, 8: "a" * 200_000 + "@",
    }
    found = personal_data.with_personal_data(documents(spark, texts.items())).select("doc_id", "spans").collect()
    found = {r["doc_id"]: [(s["kind"], texts[r["doc_id"]][s["start"] : s["end"]]) for s in r["spans"]] for r in found}
    assert found == {
        1: [("email", "a.b@x.co"), ("email", "_d@y.org"), ("card", "4111 1111-1111 1111")],
        2: [("ip", "10.0.0.255"), ("ip", "1.2.3.4"), ("phone", "+1 (415) 555-0100")],
        3: [("iban", "GB82 WEST 1234 5698 7654 32")], 4: [("ssn", "078-05-1120")], 5: [], 6: [], 7: [], 8: [],
    }
    masked = dict(personal_data.without_personal_data(documents(spark, texts.items())).select("doc_id", "text").collect())
    assert masked[1] == "mail <EMAIL><EMAIL>, card <CARD> or 4111111111111112"
    assert masked[2] == "é <PHONE> at <IP> not 10.0.0.256 or <IP>.5"
    assert [masked[i] for i in (5, 6, 7, 8)] == [texts[i] for i in (5, 6, 7, 8)]


def test_ibans_end_where_their_country_says(spark):
    # The usual printed examples of IBANs, not real accounts.
    ibans = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "SE45 5000 0000 0583 9825 7466", "MT84 MALT 0110 0001 2345 MTLC AST0 01S", "NO93 8601 1117 947"]
    behind = ["", " 12 days", " 1234", " PAID", " PAIDBACK", ", then"]
    rows = list(enumerate(f"to {iban}{after}" for iban in ibans for after in behind))
    masked = personal_data.without_personal_data(documents(spark, rows)).select("doc_id", "text").collect()
    assert [text for _, text in sorted(masked)] == [f"to <IBAN>{after}" for _ in ibans for after in behind]


def test_tokens_equal_the_library(spark):
    definition = tokens.tokenizer_definition()
    library = Tokenizer.from_str(definition)
    texts = ["Don't  stop now", "", None, " \t", "x<|endoftext|>y <|startoftext|>", "ΣΑΣ ́é ﬁ 12 ３", "日本語 🙂🙂", "word " * 3000, "a" * 5000]
    found = tokens.with_tokens(documents(spark, enumerate(texts)), definition).select("doc_id", "token_ids").collect()
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [list(r["token_ids"]) for r in sorted(found)] == want
    digested = [tuple(r) for r in sorted(tokens.round_trip(documents(spark, enumerate(texts)), definition).collect())]
    assert digested == [
        (i, len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest())
        for i, ids in enumerate(want)
    ]


def test_code_lengths_match_a_plain_ppm_coder():
    import pyarrow as pa

    texts = {"aa": ["the cat sat on the mat", "that hat"], "bb": ["le chat est la", "la table é"]}
    counts = Counter()
    for lang, lines in texts.items():
        for line in lines:
            kinds = language._KINDS[np.frombuffer(f"   {line}".encode(), np.uint8)].tolist()
            counts.update((lang, *kinds[i - 3 : i + 1]) for i in range(3, len(kinds)))
    table = pa.table({"lang": [k[0] for k in counts], "run": [((k[1] * 256 + k[2]) * 256 + k[3]) * 256 + k[4] for k in counts], "n": list(counts.values())})
    model = language._compiled(table)
    size = int(model.symbols.max()) + 1

    def bits(lang, context, symbol):
        """Method C by its definition: the longest seen context, or an escape to the next shorter one."""
        seen = Counter()
        for (of, *kinds), n in counts.items():
            if of == lang and tuple(kinds[3 - len(context) : 3]) == context:
                seen[kinds[3]] += n
        shorter = (lambda: bits(lang, context[1:], symbol)) if context else (lambda: np.log2(size))
        total = sum(seen.values()) + len(seen)
        if not seen:
            return shorter()
        return -np.log2(seen[symbol] / total) if seen[symbol] else -np.log2(len(seen) / total) + shorter()

    for text in ("that cat", "la chatte", "q"):
        kinds = language._KINDS[np.frombuffer(f"   {text}".encode(), np.uint8)].tolist()
        known = [k if model.symbols[ord(chr(k)) if k < 128 else k] else -1 for k in kinds]
        want = [sum(bits(lang, tuple(known[i - 3 : i]), known[i]) for i in range(3, len(known))) for lang in ("aa", "bb")]
        assert np.allclose(model.code_lengths(pa.array([f"   {text}".encode()]))[0], want, rtol=1e-4)


def test_languages_of_odd_texts(spark):
    rows = [(i, t, lang) for lang, k in (("aa", 11), ("bb", 12)) for i, t in enumerate(sentences(k, 30))]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = documents(spark, [(0, sentences(11, 1)[0]), (1, sentences(12, 1)[0]), (2, None), (3, ""), (4, "12 !?"), (5, "é")])
    found = {r["doc_id"]: r["language"] for r in language.with_language(asked, model).select("doc_id", "language").collect()}
    assert [found[i]["lang"] for i in range(5)] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= f["score"] <= 1 for f in found.values())
    assert language.learn_languages(spark.createDataFrame([], "doc_id long, text string, lang string")) is None
    assert {r["language"]["lang"] for r in language.with_language(asked, None).collect()} == {"und"}


def test_a_language_with_one_short_text_is_learned_beside_a_rich_one(spark):
    pick = random.Random(4)
    rich = ["".join(map(chr, pick.choices(range(0x80, 0x800), k=300_000))) for _ in range(4)]
    rows = [*((i, text, "aa") for i, text in enumerate(rich)), (9, "the quick fox", "zz")]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ("aa", "zz")


@pytest.mark.parametrize("table_set", ["sf0.01"])
def test_held_out_accuracy(spark, data_root, table_set):
    tables = os.path.join(data_root, table_set)
    stored = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = language.predicted_languages(spark, tables).where("held_out").join(stored, "doc_id").where("lang IS NOT NULL").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    found = quality.scored_documents(spark, tables).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r["score"] for r in found if r["quality"] == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.85


def test_quality_without_labels_or_texts(spark):
    docs = documents(spark, [(1, "a good text"), (2, None), (3, "")])
    model = quality.learn_quality(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    assert {r["quality_score"] for r in quality.with_quality(docs, model).collect()} == {0.5}


@pytest.mark.parametrize("shard_bytes", [200, 1 << 20])
def test_repeats_match_brute_force(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard_bytes)
    length, pick = 24, random.Random(9)
    shared = ["".join(pick.choices("abcé", k=40)) for _ in range(3)]
    texts = ["".join(pick.choices("abcdefg ", k=30)) + pick.choice(shared) + "".join(pick.choices("abcdefg ", k=pick.randint(0, 40))) for _ in range(40)]
    texts += ["a" * 80, "ab" * 11, None, "", texts[0], "x" * 24, "x" * 23]
    rows = list(enumerate(texts)) + [(3, texts[3]), (None, texts[5])]
    starts, want = Counter(), []
    for _, text in rows:
        data = (text or "").encode()
        starts.update(data[i : i + length] for i in range(len(data) - length + 1))
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if starts[data[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        want.append((i, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(data, gone) if not g)))
    found = [(*r[:4], bytes(r[4])) for r in repeats.without_repeats(documents(spark, rows), length).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert repeats.without_repeats(documents(spark, rows).limit(0), length).count() == 0


@pytest.mark.parametrize("first", ["12", "21"])
def test_a_passage_behind_different_rare_bytes_goes_from_both_texts(spark, first):
    passage = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=450))
    rows = [(i, 0, 0, 7, 1, (byte + passage).encode()) for i, byte in enumerate(first)]
    assert [r[:4] for r in repeats._shard(rows, 400) if r[4] is None] == [(0, 0, 1, 51), (1, 0, 1, 51)]
    found = repeats.without_repeats(documents(spark, [(i, byte + passage) for i, byte in enumerate(first)]))
    assert sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in found.collect()) == list(enumerate(first))


def test_a_shard_hands_over_each_repeated_window_once():
    pick = random.Random(2)
    passage, *around = ("".join(pick.choices("abcdefgh", k=k)) for k in (60, *[20] * 10))
    rows = [(i, 0, 0, 7, 1, (text + passage).encode()) for i, text in enumerate(around)]
    handed = np.concatenate([np.frombuffer(r[5], np.int64).reshape(-1, 5) for r in repeats._shard(rows, 24) if r[4] is not None])
    windows = Counter(r[5][i : i + 24] for r in rows for i in range(57))
    assert len(handed) == len(set(handed[:, 0])) == len(windows)
    assert handed[:, 4].sum() == sum(n > 1 for n in windows.values())
