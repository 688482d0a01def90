"""Text operators against direct computations on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter
from unicodedata import normalize

import numpy as np
import pytest
import xxhash

from llm_rows import odd_texts, prose, table
from meteoscope.llm import (bpe, classifier, lines, mixing, pii, quality_rules, simhash, substrings,
                            token_files)
from meteoscope.llm.common import connected_components, staged

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(ids, linked):
    root = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
    return root


def slow_fingerprint(text):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_copies(seed, n):
    rng, base, out = random.Random(seed), prose(seed, 400).split(" "), []
    for _ in range(n):
        copy = list(base)
        copy[rng.randrange(len(copy))] = "changed"
        out.append(" ".join(copy))
    return out


def test_simhash_groups_match_all_pairs(spark):
    texts = odd_texts() + near_copies(5, 25) + [prose(i, 60) for i in range(30, 50)]
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, texts)).collect()}
    prints = {i: slow_fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fp % 2 ** 64 for i, r in got.items()} == prints
    want = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r.component_id for i, r in got.items()} == want
    assert len(set(want.values())) < len(texts) - 10


@pytest.mark.parametrize("block", [8, 2048])
def test_close_fingerprints_are_linked_in_any_block_size(spark, block):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(100)}
    for p in list(prints)[:20]:
        for _ in range(20):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))))
    prints = dict(enumerate(sorted(prints)))
    df = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in prints.items()], "id long, fp long")
    links = [tuple(r) for r in simhash.link_close(df, block=block).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 4 for a, b in links)
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        root[find(a)] = find(b)
    assert all(find(a) == find(b) for a in prints for b in range(a)
               if (prints[a] ^ prints[b]).bit_count() <= 4)


def sparse_graph(seed, n=60):
    rng = random.Random(seed)
    return [(rng.randrange(n), rng.randrange(n)) for _ in range(n)]


def test_keys_of_fingerprints_are_not_broadcast(spark):
    made = staged(spark.range(2000).selectExpr("id", "xxhash64(id) AS fp"), "prints")
    plan = simhash.link_close(made)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("links", [[(2, 10), (10, 5), (5, 3), (3, 1)], *map(sparse_graph, range(4))])
def test_every_linked_node_gets_its_one_smallest_root(spark, links):
    root = {i: i for link in links for i in link}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(i, find(i)) for i in sorted(root) if find(i) != i]


def test_quality_counts_match_their_definitions(spark):
    texts = odd_texts() + [prose(9, 100) * 2, "# a | b <c>\n" * 3, "\n\na b\na b\n \n \n"]
    got = {r.doc_id: r for r in quality_rules.judge(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words, rows = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(rows) - len(set(rows)), len(covered)), i
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert got[0].kept and got[8].kept


@pytest.mark.parametrize("script", ["абвгдежз", "αβγδεζηθ", "ابتثجحخد", "אבגדהוזח", ["कि", "खी", "गु", "में"]])
def test_clean_text_of_any_script_is_kept(spark, script):
    rng = random.Random(4)
    words = ["".join(rng.choices(script, k=5)) for _ in range(80)]
    texts = [" ".join(words), " ".join("\U0001f600—。" + w[:1] for w in words)]
    got = {r.doc_id: r.kept for r in quality_rules.judge(table(spark, texts)).collect()}
    assert got == {0: True, 1: False}


def test_rule_order_changes_no_verdict():
    texts = [quality_rules.measure(t.encode()) for t in (
        prose(1, 50), prose(2, 60).upper(), prose(3, 50).replace(" ", "%%% "), prose(4, 70))]
    cascade = quality_rules.Cascade(quality_rules.RULES, sample=4)
    want = [any(rule(t) for rule in quality_rules.RULES.values()) for t in texts]
    assert [cascade.rejects(t) for t in texts * 2] == want * 2 and any(want) and not all(want)


def test_mix_meets_targets_and_limits(spark):
    rng = random.Random(1)
    texts = [None, "", "x"] + ["w " * rng.randint(1, 60) for _ in range(900)] + ["w " * 30] * 300
    sources = [None, "a", "b"] + [rng.choice(["a", "b", "c", "d", None, "z"] + ["hot"] * 6) for _ in texts[3:]]
    rows = mixing.mix(table(spark, texts, sources)).collect()
    again = mixing.mix(table(spark, texts, sources).repartition(7)).collect()
    assert sorted(rows, key=str) == sorted(again, key=str) and len(rows) == len(texts)
    size = Counter()
    for t, s in zip(texts, sources):
        size[s] += len((t or "").split())
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    left, open_, target = 1.5 * sum(size.values()), set(size), {}
    while over := [s for s in open_ if left * weight[s] / sum(weight[x] for x in open_) > 2 * size[s]]:
        open_ -= set(over)
        target |= {s: 2.0 * size[s] for s in over}
        left -= sum(target[s] for s in over)
    target |= {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
    taken = Counter()
    for r in rows:
        assert r.source_size == size[r.source] and abs(r.target - target[r.source]) < 1e-6
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - target[s]) <= 61 for s in size)


def test_site_lines_go_and_whole_copies_stay(spark):
    texts = [f"{prose(i, 12)}\nWe use cookies.\nunique {i}" for i in range(20)] + ["We use cookies.", None, ""]
    docs = table(spark, texts, ["a"] * 20 + ["a", "a", None])
    got = {r.doc_id: r for r in lines.drop_site_lines(docs, ratio=0.5).collect()}
    assert all(got[i].text == texts[i].replace("\nWe use cookies.", "") for i in range(20))
    assert [got[i].text for i in (20, 21, 22)] == ["We use cookies.", None, ""]
    assert sum(r.lines_dropped for r in got.values()) == 20
    by_shuffle = lines.drop_site_lines(docs, ratio=0.5, broadcast_lines=0)
    assert sorted(by_shuffle.collect(), key=str) == sorted(got.values(), key=str)
    assert by_shuffle.columns == docs.columns + ["lines_dropped"]


def test_rare_footers_go_and_lines_of_copied_pages_stay(spark):
    texts = [f"{prose(i, 12)}\nunique {i}" + "\nAll rights reserved." * (i < 6) for i in range(200)]
    texts += [f"{prose(300, 12)}\nrarely said"] * 20 + [f"{prose(301, 12)}\nrarely said"]
    got = {r.doc_id: r for r in lines.drop_site_lines(table(spark, texts, ["a"] * 221)).collect()}
    assert all(got[i].text == t.replace("\nAll rights reserved.", "") for i, t in enumerate(texts))
    assert sum(r.lines_dropped for r in got.values()) == 6


def test_small_sites_lose_the_footer_of_all_their_pages(spark):
    sites = ["one"] + ["two"] * 2 + ["four"] * 4
    texts = [f"{prose(i, 12)}\nunique {i}\nContact {s}." for i, s in enumerate(sites)]
    got = {r.doc_id: r for r in lines.drop_site_lines(table(spark, texts, sites)).collect()}
    assert [got[i].lines_dropped for i in range(7)] == [0] + [1] * 6
    assert got[0].text == texts[0] and not any("Contact" in got[i].text for i in range(1, 7))


def test_repeated_passages_match_all_windows(spark):
    shared, rng = prose(77, 70), random.Random(2)
    texts = odd_texts() + [f"{prose(i, rng.randint(0, 90))} {shared} {prose(i + 500, 40)}" for i in range(12)]
    texts += near_copies(8, 6) + [" ".join(shared.split()[:49]), "la " * 60, "la " * 49, shared]
    texts += [("la lu " * 90), "x " + "la lu " * 40]
    for limit in (0, 1 << 24):
        got = {r.doc_id: r for r in substrings.drop_repeated_passages(
            table(spark, texts), broadcast_bytes=limit).collect()}
        first = {}
        for i, text in enumerate(texts):
            words = WORD.findall(text or "")
            gone, windows = set(), [tuple(words[k:k + 50]) for k in range(len(words) - 49)]
            for k, w in enumerate(windows):
                if first.setdefault(w, i) < i:
                    gone.update(range(k, k + 50))
            kept = " ".join(w for k, w in enumerate(words) if k not in gone)
            assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), len(gone), kept), i


def test_token_files_give_back_every_id(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    texts = odd_texts()
    token_files.write_token_files(table(spark, texts), f"{scratch}/ids", path, tokens_a_row=500)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    start = 0
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want, i
        assert (got[i].start, got[i].n_tokens) == (start, len(want))
        start += len(want)


def test_every_character_is_encoded_as_by_the_tokenizer():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, words = Tokenizer.from_file(path), token_files.WordEncoder(path)
    whole.encode_special_tokens = True
    for c in map(chr, [*range(0x600), *range(0x1C80, 0x1C90), *range(0x2000, 0x2100), 0x3000]):
        text = f"foo{c}bar b{c}. {c}az"
        assert words(text).tolist() == whole.encode(text, add_special_tokens=False).ids, ascii(text)


def test_single_tokens_are_read_directly():
    ids = np.random.default_rng(0).choice([0, 5, 255, 256, 49407, 65536, 2 ** 32 - 1], 5000).astype(np.uint32)
    codes = token_files.Codes(token_files.pack(ids))
    assert len(codes) == 5000 and [codes[i] for i in range(5000)] == ids.tolist()
    for a, b in ((0, 5000), (511, 513), (4999, 5000), (7, 7), (0, 0), (5000, 5000), (1000, 3000)):
        assert codes.slice(a, b).tolist() == ids[a:b].tolist()
    assert len(token_files.Codes(token_files.pack(ids[:0]))) == 0


def test_chunked_encoding_equals_whole_texts(spark):
    ranks = bpe.ranks_file()
    whole = bpe._encoding(ranks, bpe.PATTERN).encode_ordinary
    texts = odd_texts() + [prose(3, 500) + " " * 300 + prose(4, 300), "it's " * 700]
    docs = table(spark, texts).union(table(spark, texts[:1]))
    got = bpe.decode_documents(bpe.encode_documents(docs, ranks, step=1000, overlap=100), ranks).collect()
    assert Counter(r.doc_id for r in got) == Counter([*range(len(texts)), 0])
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.ids == whole(text) and bytes(r.decoded) == text.encode(), r.doc_id


def test_classifier_separates_held_out_texts(spark):
    good = [prose(i, 80) for i in range(150)]
    junk = [" ".join(w + "%%%" for w in prose(i, 80).split()) for i in range(150, 250)]
    junk += [prose(i, 80).upper() for i in range(250, 300)]
    docs = table(spark, good + junk + odd_texts())
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3] + [(1, None), (2, 5)],
                                   "doc_id long, label int")
    model = classifier.fit(docs, labels)
    rows = {r.doc_id: r for r in classifier.score_documents(docs, model).collect()}
    assert len(rows) == 300 + len(odd_texts()) and all(0 <= r.score <= 1 for r in rows.values())
    held = [i for i in range(300) if not i % 3]
    assert sum(rows[i].predicted == (i < 150) for i in held) >= 0.95 * len(held)
    empty = classifier.fit(docs, labels.limit(0))
    assert {r.score for r in classifier.score_documents(docs, empty).collect()} == {0.5}


VALUES = {  # made up; numbers with a check digit have a right one
    "card": "4111 1111 1111 1111", "iban": "GB82 WEST 1234 5698 7654 32", "social": "123-45-6789",
    "phone": "+1 (555) 010-9999", "address": "203.0.113.77", "mail": "jo.doe7@mail.example.com",
    "token": "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", "date": "1984-02-29"}


@pytest.mark.parametrize("kind", VALUES)
def test_pseudonyms_keep_the_format_and_can_be_undone(kind):
    value, key = VALUES[kind], b"made-up key"
    text, n = pii.pseudonymise(f"see {value}, or {value}.", key)
    first, second = re.fullmatch(r"see (.+), or (.+)\.", text).groups()
    assert n == 2 and first == second != value
    shape = lambda s: re.sub(r"[a-z]", "a", re.sub(r"\d", "a", s.lower()))
    assert kind == "address" or shape(first) == shape(value)
    assert pii.pseudonymise(text, key, back=True)[0] == f"see {value}, or {value}."
    assert pii.pseudonymise(value, b"another key")[0] != first


@pytest.mark.parametrize("ways", [  # made-up numbers
    ["+1 (555) 010-9999", "+15550109999", "+1 555 010 9999", "+1-555-010-9999", "(555) 010-9999", "555.010.9999"],
    ["+44 (0)20 7946 0958", "+442079460958", "+44 20 7946 0958"], ["+353 1 234 5678", "+35312345678"]])
def test_one_phone_number_has_one_pseudonym(ways):
    national = set()
    for value in ways:
        text, n = pii.pseudonymise(value, b"k")
        code = re.match(r"\+(44|353|1|)(?: \(0\))?|", value)[0]
        assert n == 1 and text.startswith(code) and text != value
        national.add(re.sub(r"\D", "", text[len(code):]))
    assert len(national) == 1


@pytest.mark.parametrize("name", ["müller", "O'Neil.Müller", "иван.п", "mu\u0308ller", "_.x+y", "a" * 200])  # made up
def test_no_part_of_a_mail_name_stays(name):
    text, n = pii.pseudonymise(f"to {name}@x.org.", b"k")
    new = re.fullmatch(r"to (.+)@x\.org\.", text)[1]
    assert n == 1 and not any(len(part) > 1 and part in new for part in re.split(r"\W", name.lower()))
    assert pii.pseudonymise(text, b"k", back=True)[0] == f"to {normalize('NFC', name.lower())}@x.org."


@pytest.mark.parametrize("text", ["a1" * 500_000, "a@" * 500_000, "x@" + "a." * 500_000, "1" * 1_000_000])
def test_long_unbroken_texts_take_seconds(text):
    start = time.monotonic()
    assert pii.pseudonymise(text, b"k") == (text, 0)
    assert time.monotonic() - start < 20


@pytest.mark.parametrize("before, value, after", [  # made up, with right check digits
    ("", "4111 1111 1111 1111", " 12/26"), ("", "4111 1111 1111 1111", " 123"),
    ("no 12 ", "4111 1111 1111 1111", ""), ("1234 5678 ", "4111 1111 1111 1111", " 12/26"),
    ("", "3782 822463 10005", " 12/26"), ("", "ES91 2100 0418 4502 0005 1332", " BIC"),
    ("", "DE89370400440532013000", " COBADEFF"), ("AB12 3456 ", "GB82 WEST 1234 5698 7654 32", " BIC")])
def test_values_are_found_beside_other_groups(before, value, after):
    alone = pii.pseudonymise(value, b"k")[0]
    text, n = pii.pseudonymise(before + value + after, b"k")
    assert (text, n) == (before + alone + after, 1) and alone != value
    if len(before) < 8:  # beside longer numbers, new digits can read as another value
        assert pii.pseudonymise(text, b"k", back=True)[0] == before + value + after


@pytest.mark.parametrize("value", ["12/31/2020", "02-29-1984", "31/12/2020", "05/06/2020"])
def test_dates_are_replaced_in_their_own_order(value):
    for key in (b"a", b"b", b"c", b"d"):
        text, n = pii.pseudonymise(value, key)
        first, second = int(text[:2]), int(text[3:5])
        assert n == 1 and text != value and text[2] == text[5] == value[2]
        assert first <= 12 < second if int(value[3:5]) > 12 else second <= 12
        assert pii.pseudonymise(text, key, back=True) == (value, 1)


def test_numbers_that_fail_validation_stay():
    text = "4111111111111112, 1984-02-30, 300.1.2.3, 000-12-3456, version 3.0, 12345 and 2,500"
    assert pii.pseudonymise(text, b"k") == (text, 0)


def test_permutation_is_one_to_one():
    for size in (1, 2, 10, 97, 1000):
        seen = [pii.permute(i, size, b"k", "t") for i in range(size)]
        assert sorted(seen) == list(range(size))
        assert [pii.permute(v, size, b"k", "t", back=True) for v in seen] == list(range(size))


def test_pseudonymised_table_keeps_odd_rows(spark):
    texts = odd_texts() + [VALUES["mail"], VALUES["card"]]
    got = {r.doc_id: r for r in pii.pseudonymise_documents(table(spark, texts), b"k").collect()}
    assert all(got[i].text == t and not got[i].n_replaced for i, t in enumerate(odd_texts()))
    assert got[len(texts) - 1].n_replaced == got[len(texts) - 2].n_replaced == 1


def test_empty_tables_give_empty_results(spark, scratch):
    docs = table(spark, ["x"]).limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, f"{scratch}/none", path)
    for df in (simhash.near_duplicates(docs), quality_rules.judge(docs), mixing.mix(docs),
               lines.drop_site_lines(docs), substrings.drop_repeated_passages(docs),
               bpe.encode_documents(docs, bpe.ranks_file()), pii.pseudonymise_documents(docs, b"k"),
               token_files.read_token_files(spark, f"{scratch}/none")):
        assert df.count() == 0


def test_queries_cover_whole_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    digests = {r.doc_id: r for r in bpe.bpe_round_trip(spark, folder).collect()}
    assert {i: hashlib.sha256(t.encode()).hexdigest() for i, t in texts.items()} == {
        i: r.decoded_sha256 for i, r in digests.items()}
    places = sorted(token_files.token_file_digests(spark, folder).collect())
    assert [r.doc_id for r in places] == sorted(texts)
    assert all(a.start + a.n_tokens == b.start for a, b in zip(places, places[1:]))
    assert places[0].ids_crc32 != zlib.crc32(b"")
