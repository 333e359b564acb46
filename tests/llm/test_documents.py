"""Corpus operators on small made-up documents, against plain Python readings of what they compute."""

from __future__ import annotations

import os
import random
import re
import time
import zlib

import pytest

from churnlens.llm import (decontamination, language_id, line_dedup, near_dedup, packing, secret_scan, sharding,
                           token_counts)
from churnlens.llm.byte_tokens import ByteVocabulary

SCHEMA = "doc_id long, text string, lang string, n_chars int, found string, row string, lines string, score string"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def as_docs(spark, texts):
    """Documents with extra columns named like the operators' own."""
    rows = [(i, t, None, None if t is None else len(t), "f", "r", "l", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = [words(rng, 60) for _ in range(8)]
    near = [t.rsplit(" ", 3)[0] + " " + words(rng, 3) for t in base[:4]]
    return [None, "", " \n ", "one", "Two words", base[0], *base, *near, *near, "x" * 50_000, "é ß 😀 " * 3000]


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def test_token_counts_equal_the_library(spark, texts):
    from sentencepiece import SentencePieceProcessor
    path = tokenizer_file(token_counts.MODEL_FILE)
    with open(path, "rb") as f:
        model = f.read()
    library = SentencePieceProcessor(model_file=path)
    texts = [*texts, "  two  spaces ", "▁", " ", "a\n\n b<s>", "x\x00y"]
    for common in (5, 1000):
        got = {r["doc_id"]: r for r in token_counts.count_tokens(as_docs(spark, texts), model, common).collect()}
        assert [got[i]["n_tokens"] for i in range(len(texts))] == [len(library.encode(t or "")) for t in texts]
        assert [got[i]["n_bytes"] for i in range(len(texts))] == [len((t or "").encode()) for t in texts]


def test_packing_keeps_every_token_once(spark, texts):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = [*texts, "a<|endoftext|> b", "tab\t\x1c end  "]
    # The last two are made up: runs of blanks that the fast tokenizer refuses.
    texts += [" " * 1_000_000, "a" + "\n" * 1_000_000 + "b"]
    vocabulary = ByteVocabulary.read(os.environ["TOKENIZER_DIR"])
    rows = packing.pack_documents(as_docs(spark, texts), vocabulary, capacity=128, block=4000).collect()
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["length"] for r in own[1:]] == [128] * (len(own) - 1)
        assert sum(r["length"] for r in own) == len(ids)
        for r in own:
            part = ids[r["start"]:r["start"] + r["length"]]
            assert zlib.crc32(b"".join(n.to_bytes(4, "little") for n in part)) == r["ids_crc32"]
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 128


def test_local_search_only_saves_sequences():
    rng = random.Random(3)
    for capacity in (20, 100, 1024):
        lengths = [rng.randint(capacity // 10, capacity // 3) for _ in range(1000)]
        first, bins = packing.best_fit(lengths, capacity), packing.pack(lengths, capacity)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= capacity for b in bins)
        assert -(-sum(lengths) // capacity) <= len(bins) <= len(first)
    assert len(packing.pack(lengths)) < len(packing.best_fit(lengths, 1024))


def test_local_search_tries_every_length():
    lengths = [*range(2, 35), 1, 1023]
    bins = packing.improve([list(range(34)), [34]], lengths, 1024)
    assert sorted(sum(lengths[i] for i in b) for b in bins) == [sum(range(2, 35)), 1024]


def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch):
    def shingle_set(text):
        w = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()

    sets = [shingle_set(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    expected = [(i, len(s), component[i], component[i] == i) for i, s in enumerate(sets)]
    docs = as_docs(spark, texts)
    assert sorted(map(tuple, near_dedup.near_duplicates(docs).collect())) == expected
    # The ways for large nodes and groups give the same.
    monkeypatch.setattr(near_dedup, "SMALL", 2)
    monkeypatch.setattr(near_dedup, "GROUP_SHINGLES", 70)
    assert sorted(map(tuple, near_dedup.near_duplicates(docs).collect())) == expected
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == sum(e[3] for e in expected)


def test_many_variants_of_one_text_are_compared_quickly():
    """Each variant has a near copy and is too different from the others."""
    rng = random.Random(3)
    base, sets = [str(n) for n in range(400)], []      # made-up words
    for variant in range(1500):
        words = base.copy()
        for place in rng.sample(range(1, 400), 30):
            words[place] = f"{variant}-{place}"
        sets += [near_dedup.shingles(" ".join(words)), near_dedup.shingles(" ".join(["other", *words[1:]]))]
    start = time.process_time()
    assert near_dedup.connect(sets).tolist() == [n - n % 2 for n in range(3000)]
    assert time.process_time() - start < 8             # reading all shingles for every set takes several times that


def test_rows_without_an_id_of_their_own_are_compared_too(spark):
    rng = random.Random(12)
    a, b, c, d = (words(rng, 60) for _ in range(4))
    rows = [(1, a), (1, a), (1, b), (None, c), (None, c), (None, a), (2, d), (3, f"{d} end"), (None, d)]
    kept = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    got = [tuple(r) for r in kept.collect()]
    assert sorted(t for _, t in got) == sorted([a, b, c, d]) and (2, d) in got


def test_repeated_passages_leave_later_documents(spark):
    rng = random.Random(5)
    passage = "".join(f"{words(rng, 9)}. {words(rng, 8)}\n" for _ in range(4))
    own = [f"{words(rng, 12)}.\n" for _ in range(6)]
    texts = [own[0] + passage + own[1], own[2] + passage + own[3], passage, None, "", own[4] + "Yes.\nNo.\n",
             own[5] + "Yes.\nNo.\n", own[4] + "Yes.\nNo.\n"]
    docs = as_docs(spark, texts)
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 4, 5, 6)] == [texts[0], own[2] + own[3], "", None, "", texts[5], texts[6]]
    left = line_dedup.drop_repeated_lines(docs)
    assert left.columns == docs.columns and 2 not in {r["doc_id"] for r in left.collect()}
    assert all(r["n_chars"] == len(r["text"]) for r in left.collect() if r["text"] is not None)


def longest_repeats(texts, length):
    """Plain reading of the rule: words in runs of ``length`` that also stand earlier, by text."""
    seen, gone = {}, []
    for n, text in enumerate(texts):
        w, own = text.split(), set()
        for i in range(len(w) - length + 1):
            first = seen.setdefault(tuple(w[i:i + length]), (n, i))
            if first[0] != n or i >= first[1] + length:
                own |= set(range(i, i + length))
        gone.append(own)
    return gone


def test_passages_inside_long_lines_are_found(spark):
    """From the length that is always found up, exactly the repeated words go; of shorter passages, none but those."""
    rng = random.Random(8)
    sure = 2 * line_dedup.LINE - 1
    passages = [words(rng, n) for n in (sure, sure, sure + 1, 60, 120, 400)]
    long = [f" \n{words(rng, rng.randint(0, 90))} {p} {words(rng, rng.randint(0, 90))}" for p in passages * 2 for _ in range(2)]
    passages = [words(rng, n) for n in (19, 20, 24, 30, 40, sure - 1)]
    short = [f"{words(rng, 30)} {p} {words(rng, 30)}" for p in passages for _ in range(3)]
    texts = [*long, *short]
    got = {r["doc_id"]: r for r in line_dedup.remove_repeated_lines(as_docs(spark, texts)).collect()}
    for n, (text, gone) in enumerate(zip(texts, longest_repeats(texts, line_dedup.LINE))):
        left = [w for i, w in enumerate(text.split()) if i not in gone]
        assert got[n]["text"].split() in ([left] if n < len(long) else [left, text.split()])
        assert (got[n]["removed_lines"] > 0) == (got[n]["text"] != text)


def test_text_repeating_itself_keeps_its_beginning(spark):
    rng = random.Random(10)
    part = words(rng, 60)
    texts = ["again and " * 100, f"{words(rng, 30)} {part} {part} {words(rng, 30)}"]
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(as_docs(spark, texts)).collect()}
    assert got[0].startswith("again and " * 12) and len(got[0]) < len(texts[0]) / 2
    assert got[1] == texts[1].replace(f"{part} {part}", part)


def test_common_lines_neither_hide_nor_make_up_a_passage(spark):
    rng = random.Random(9)
    lines = [f"{words(rng, 7)}.\n" for _ in range(20)]
    # Each pair of lines also stands in an earlier text of its own.
    pairs = [f"{words(rng, 9)}.\n{a}{b}{words(rng, 9)}.\n" for a, b in zip(lines, lines[1:])]
    repeated, single = "".join(lines[:10]), "".join(lines[10:])
    texts = [*pairs, repeated, f"{words(rng, 9)}.\n{repeated}", single]
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_lines(as_docs(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == [*pairs, repeated, texts[-2][:-len(repeated)], single]


def test_benchmark_words_are_found_in_any_number_of_passes(spark, texts):
    rng = random.Random(6)
    items = [words(rng, 30), words(rng, 4), None, "", words(rng, 13)]
    texts = [*texts, items[0], f"Before, {items[0].upper()} after", " ".join(items[0].split()[5:20]), items[1],
             f"{words(rng, 300)} {items[4]}", f"{words(rng, 20)} {items[4]} {items[1]}"]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(9, items[1])],
                                      "item_id long, text string")
    patterns = {}
    for item, text in [*enumerate(items), (9, items[1])]:
        w = (text or "").split()
        for start in range(max(len(w) - 12, 1) if w else 0):
            patterns.setdefault(tuple(w[start:start + 13]), set()).add(str(item))
    for size in (1 << 20, 100):
        found = decontamination.find_items(as_docs(spark, texts).select("doc_id", "text"), benchmark, item_bytes=size)
        got = {r["doc_id"]: r["found"] for r in found.collect()}
        for i, text in enumerate(texts):
            w = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
            hit, names = set(), set()
            for length in {len(p) for p in patterns}:
                for start in range(len(w) - length + 1):
                    if tuple(w[start:start + length]) in patterns:
                        hit |= set(range(start, start + length))
                        names |= patterns[tuple(w[start:start + length])]
            spans = {p for s, e in zip(got[i]["starts"], got[i]["ends"]) for p in range(s, e)}
            assert (got[i]["n_words"], spans, set(got[i]["items"])) == (len(w), hit, names)
    docs = as_docs(spark, texts)
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns


def test_held_out_documents_get_their_language(spark, small_dir):
    docs = spark.read.parquet(os.path.join(os.path.dirname(small_dir), "sf0.01", "documents.parquet"))
    lang = {r["doc_id"]: r["lang"] for r in docs.select("doc_id", "lang").collect()}
    rows = language_id.document_languages(spark, os.path.join(os.path.dirname(small_dir), "sf0.01")).collect()
    held_out = [r for r in rows if r["held_out"]]
    assert len(rows) == len(lang) and all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1) for r in rows)
    assert sum(lang[r["doc_id"]] == r["lang_pred"] for r in held_out) >= 0.98 * len(held_out)


def test_many_ngrams_do_not_fill_the_language_filter(spark):
    rng = random.Random(10)
    # Made-up texts without spaces in two scripts of many letters.
    texts = ["".join(chr(start + rng.randrange(5000)) for _ in range(300)) for start in (0x4E00, 0xAC00) * 40]
    docs = as_docs(spark, texts).withColumn("lang", near_dedup.F.when(near_dedup.F.col("doc_id") % 2 == 0, "a").otherwise("b"))
    model = language_id.fit_filter(docs, slots=1 << 10)
    assert max(model.false_positives) < 0.6 ** language_id.HASHES
    assert [language_id.predict(t, model)[0] for t in texts] == ["a", "b"] * 40


def test_the_language_filter_learns_from_every_labelled_text(spark):
    # Made-up texts, each letter of rare standing in 2 of 8,000.
    rare = [chr(0x4E00 + i) for i in range(20)]
    docs = as_docs(spark, rare * 2 + ["word"] * 7960).withColumn("lang", near_dedup.F.lit("a"))
    model = language_id.fit_filter(docs)
    assert all(language_id.known_share(t, model)[1] > 0.9 for t in rare)


def test_texts_without_letters_have_no_language(spark):
    docs = as_docs(spark, [None, "", "123 !?", "some words"]).withColumn("lang", near_dedup.F.lit("xx"))
    kept = language_id.drop_unidentified(docs)
    assert [r["doc_id"] for r in kept.collect()] == [3] and kept.columns == docs.columns


def test_texts_of_no_known_language_go_only_if_there_are_labels(spark):
    rng = random.Random(11)
    known = {"a": [words(rng, 1, "abcdefgh") for _ in range(200)], "b": [words(rng, 1, "mnopqrst") for _ in range(200)]}
    texts = [" ".join(rng.choices(known[k], k=60)) for k in "ab" * 40]
    # Made-up texts in letters that no labelled text has, one of them with a wrong label.
    texts += [words(rng, 60, "жзийклмн"), words(rng, 60, "αβγδεζηθ"), "ab"]
    lang = near_dedup.F.when(near_dedup.F.col("doc_id") == 81, None).when(
        near_dedup.F.col("doc_id") % 2 == 0, "a").otherwise("b")
    docs = as_docs(spark, texts)
    kept = language_id.drop_unidentified(docs.withColumn("lang", lang)).collect()
    assert sorted(r["doc_id"] for r in kept) == [*range(80), 82]
    assert language_id.drop_unidentified(docs).count() == len(texts)


def test_new_shards_take_rows_only_into_themselves(spark):
    docs = as_docs(spark, [f"t{i}" for i in range(3000)])
    tree = sharding.even_tree(16)
    grown = sharding.with_new_shard(tree)
    rows = sharding.assign_shards(docs, tree).withColumn("grown", sharding.shard_of(near_dedup.F.col("doc_id"), grown))
    by_shard = {}
    for r in rows.collect():
        assert r["grown"] in (r["shard"], 16)
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(by_shard) == list(range(16))
    assert all(sorted(slots) == list(range(len(slots))) and 110 < len(slots) < 270 for slots in by_shard.values())


def test_secrets_match_plain_expressions():
    # All credentials here are made up for the test.
    kinds = (("assign", r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              8, 1), ("access", "AKIA[A-Z0-9]+", 16, 0), ("hex", "[0-9a-f]+", 32, 0))
    parts = ["password", "Token", "api_key", "apikey", " ", "=", ":", '"', "AKIA", "ABCD1234", "0123456789abcdef",
             "abcdefgh", ",", "\n", "é", "😀", "ſecret", "token=secret", "1234567"]
    compiled = secret_scan.compile_rules(secret_scan.RULES)
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        expected = sorted((m.start(), i, kind, m.end()) for i, (kind, pattern, least, group) in enumerate(kinds)
                          for m in re.finditer(pattern, text) if len(m[group]) >= least)
        found = [s for s in secret_scan.find_secrets(text, compiled) if s[0] in secret_scan.BASE_KINDS]
        assert found == [(kind, start, end) for start, _, kind, end in expected], text


def test_empty_tables_give_empty_results(spark):
    docs = as_docs(spark, ["x"]).limit(0)
    assert packing.pack_documents(docs, ByteVocabulary.read(os.environ["TOKENIZER_DIR"])).count() == 0
    with open(tokenizer_file(token_counts.MODEL_FILE), "rb") as f:
        assert token_counts.count_tokens(docs, f.read()).count() == 0
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (language_id.drop_unidentified(docs), line_dedup.drop_repeated_lines(docs),
                   near_dedup.near_duplicates(docs), decontamination.drop_contaminated(docs, benchmark),
                   sharding.assign_shards(docs, sharding.even_tree(4))):
        assert result.count() == 0
