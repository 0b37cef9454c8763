"""Text operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tokenizers import Tokenizer

from ashmap.llm import digests, jobs, language_id, licenses, packing, pieces, quality, simhash, toxicity
from ashmap.llm.text_arrays import word_hash
from ashmap.llm.licenses import words_of

ODD = [None, "", " ", "a", "É", "  two  spaces ", "\n\t x\n", "x" * 30_000, "ab " * 9_000, "MIT License MIT license, mit\u00a0license",
       "Licensed under CC BY-NC 4.0.", "gnu general public", "GNU General Public License, version 3.", "日本語 テキスト 😀", "a", "a"]
SYLLABLES = {"en": "the ing er th on re and st".split(), "de": "ung sch ein keit der ö ß ver".split(), "fr": "eau oi é les tion è que aux".split()}


def invented(lang: str, words: int, seed: int) -> str:
    """Prose of random syllables, made up for the tests."""
    r = random.Random(f"{lang}{seed}")
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(words)) + "."


def table(spark, texts, **more):
    """Documents with a clashing extra column; ids from 0."""
    rows = [(i, t, "extra", *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    types = {"lang": "string", "toxic": "int"}
    return spark.createDataFrame(rows, "doc_id long, text string, score string" + "".join(f", {c} {types[c]}" for c in more)).repartition(3)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_words_are_those_of_the_pattern():
    texts = pa.array(ODD, pa.string())
    for first, end, words, offsets in words_of(texts):
        for k in range(first, end):
            lowered = re.sub("[A-Z]", lambda m: m[0].lower(), ODD[k] or "")
            expected = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
            own = words[offsets[k - first]:offsets[k - first + 1]]
            assert len(own) == len(expected)
            assert [int(h) for h in own[:20]] == [word_hash(w) for w in expected[:20]]


def test_phrases_are_the_longest_that_the_reference_has():
    reference, text = b"banana bandana nab", b"nananab banban zan"
    model = language_id.build({"x": reference})
    phrases, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at:at + size + 1] in reference:
            size += 1
        at, phrases = at + size, phrases + 1
    counts, lengths = language_id.phrase_counts(pa.array([text.decode()]), model)
    assert (counts[0, 0], lengths[0]) == (phrases, len(text))


def test_language_of_held_out_texts(spark):
    texts = [invented(lang, 30, i) for i in range(60) for lang in SYLLABLES]
    langs = [lang for _ in range(60) for lang in SYLLABLES]
    model = language_id.fit(table(spark, texts[:90] + ODD, lang=langs[:90] + [None] * len(ODD)))
    found = rows(language_id.predict(table(spark, texts[90:] + ODD), model))
    assert sum(found[i]["lang_pred"] == lang for i, lang in enumerate(langs[90:])) >= 88
    for i, text in enumerate(ODD):
        r = found[90 + i]
        assert (r["lang_pred"] == "und") == (text is None or not any(c.isalpha() for c in text))
        assert 0 <= r["score"] <= 1
    untaught = language_id.predict(table(spark, ["text"]), language_id.fit(table(spark, ["text"], lang=[None])))
    assert [r["lang_pred"] for r in untaught.collect()] == ["und"]


def test_language_with_few_texts_in_many_copies_has_a_reference(spark):
    copied, other = [invented("de", 30, i) for i in range(3)], [invented("en", 30, i) for i in range(30)]
    rows_of = table(spark, copied + other, lang=["de"] * 3 + ["en"] * 30)
    many = rows_of.withColumn("copy", F.explode(F.expr("sequence(1, if(lang = 'de', 400000, 1))"))).drop("copy")
    assert language_id.fit(many).languages == ["de", "en"]


def test_license_versions_in_titles_headers_and_short_names(spark):
    named = {"GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007": "gpl-3.0", "Apache License, Version 2.0": "apache-2.0",
             "CC BY-SA 4.0": "cc-by-sa-4.0", "SPDX-License-Identifier: GPL-2.0-only": "gpl-2.0", "GPLv3+": "gpl-3.0",
             "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3": "gpl-3.0",
             "Creative Commons Attribution 4.0": "cc-by-4.0", "Mozilla Public License, v. 2.0": "mpl-2.0", "BSD-3-Clause": "bsd"}
    found = rows(licenses.scan(table(spark, [*named, "Mozilla Public License 1.1"])))
    for i, label in enumerate(named.values()):
        assert [x for x in found[i]["labels"].split(",") if x not in ("gpl", "apache", "cc-by")] == [label]
    assert found[len(named)]["labels"] == ""


def test_license_places_equal_a_plain_search(spark):
    r, words = random.Random(3), "gnu general public license apache cc by mit version 3 the".split()
    texts = ODD + [r.choice([" ", "-", ", "]).join(r.choices(words, k=r.randint(0, 60))) for _ in range(200)]
    found = rows(licenses.scan(table(spark, texts)))
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, t.label) for t in licenses.PHRASES for k in range(len(own)) if own[k:k + len(t.text.split())] == t.text.split()]
        row = found[i]
        assert (row["n_words"], row["n_phrases"]) == (len(own), len(places))
        assert row["first_word"] == min((k for k, _ in places), default=None)
        assert row["last_word"] == max((k for k, _ in places), default=None)
        assert row["phrase_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["phrase_labels"].split(",")) <= set(row["labels"].split(",")) or not places
    assert "cc-by-nc-4.0" in found[ODD.index("Licensed under CC BY-NC 4.0.")]["labels"]


@pytest.mark.parametrize("count", [0, 1, 2, 40])
def test_edited_text_takes_from_the_next_document(spark, count):
    texts = (ODD + [invented("en", 40, i) for i in range(40)])[:count]
    found = rows(digests.against_next(spark, table(spark, texts)))
    assert len(found) == count
    for i in range(count):
        text, other = texts[i] or "", texts[(i - 1) % count] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        r = found[i]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r["fingerprint"] == digests.digest(text.encode()).hex()
        assert 0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1
        if text == other:
            assert r["near_next"] == r["near_edited"] == 1
    if count == 40:
        prose = [found[i] for i in range(len(ODD) + 1, 40)]
        assert sum(r["near_edited"] > r["near_next"] for r in prose) >= len(prose) - 1


def plain_simhash(text: str) -> int:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    runs = [" ".join(words[k:k + 3]) for k in range(len(words) - 2)] if len(words) >= 3 else [" ".join(words)] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


@pytest.mark.parametrize("paired", [2, 64])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED", paired)  # 2: nearly every key takes the way for crowded ones
    r, texts = random.Random(9), list(ODD)
    for i in range(25):
        words = invented("en", 60, i).split()
        for _ in range(6):
            words[r.randrange(60)] = "changed"
            texts.append(" ".join(words))
    prints = [plain_simhash(t or "") for t in texts]
    parent = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    parent[a] = parent[b] = min(parent[a], parent[b])
        if all(parent[a] == parent[b] for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2):
            break
    found = rows(simhash.near_duplicates(spark, table(spark, texts)))
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [found[i]["component_id"] for i in range(len(texts))] == parent
    kept = simhash.keep_first(spark, table(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(parent))
    assert simhash.near_duplicates(spark, table(spark, texts).where("false")).count() == 0


def test_packing_holds_every_token_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ODD + ["a <|endoftext|> b"] + [invented("en", 20 * i, i) for i in range(60)]
    with open(path, encoding="utf-8") as file:
        found = packing.pack(table(spark, texts), file.read(), with_ids=True).collect()
    sequences, documents = {}, {}
    for r in found:
        assert r["length"] == len(r["ids"]) > 0
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], dtype="<u4").tobytes())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        documents.setdefault(r["doc_id"], []).append((r["start"], r["ids"], r["doc_tokens"]))
    for i, text in enumerate(texts):
        ids = [x for _, part, _ in sorted(documents[i]) for x in part]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert {n for _, _, n in documents[i]} == {len(ids)}
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist()
        assert ends[-1] <= 1024 and ends[-1] & (ends[-1] - 1) == 0  # a power of two needs no padding
    assert packing.pack(table(spark, texts).where("false"), open(path, encoding="utf-8").read()).count() == 0


def test_seed_is_followed_by_its_nearest_document():
    r = np.random.default_rng(1)
    documents = [np.concatenate([r.integers(0, 50, 80), np.full(20, 1000 + k % 30)]).astype(np.uint32) for k in range(60)]
    first = [d for d, _, _, s, o in sorted(packing.pack_shard(documents, 256), key=lambda p: p[3:]) if s == 0]
    assert first[:2] == [0, 30]


def test_copies_and_seeds_with_ids_of_their_own_find_their_like():
    r = np.random.default_rng(2)
    own = lambda k, n: np.arange(n) + 1000 * (k + 1)
    copied = own(99, 60)
    documents = [(copied if k % 2 == 0 else r.permutation(own(k, 60))).astype(np.uint32) for k in range(40)]
    first = [d for d, _, _, s, o in sorted(packing.pack_shard(documents, 256), key=lambda p: p[3:]) if s == 0]
    assert all(d % 2 == 0 for d in first)
    documents = [np.concatenate([own(k, 90), np.arange(10) + k % 30]).astype(np.uint32) for k in range(0, 600, 10)]
    documents[1:] = [d if k % 3 == 2 else own(k + 700, 100).astype(np.uint32) for k, d in enumerate(documents[1:])]
    first = [d for d, _, _, s, o in sorted(packing.pack_shard(documents, 256), key=lambda p: p[3:]) if s == 0]
    assert first[:2] == [0, 3]


def test_related_documents_of_different_partitions_share_sequences(spark):
    texts = [invented("en", 150, i) for i in range(30)]
    parts = [spark.createDataFrame([(100 * k + i, f"{text} {k}") for i, text in enumerate(texts)], "doc_id long, text string").coalesce(1)
             for k in range(2)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        found = packing.pack(parts[0].union(parts[1]), file.read()).collect()
    held = {}
    for row in found:
        held.setdefault(row["doc_id"], set()).add(row["sequence_id"])
    assert sum(bool(held[i] & held[100 + i]) for i in range(30)) >= 15


def test_piece_ids_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load(path)
    texts = ODD + ["aaaaaaa", "anananana", "”.», 12.5", "def f(x):\n        return x"] + [invented(lang, 50, i) for i in range(20) for lang in SYLLABLES]
    encoded = pieces.encode(table(spark, texts), model, check=True)
    found = rows(encoded)
    for i, text in enumerate(texts):
        assert found[i]["ids"] == (None if text is None else library.encode(text))
        assert found[i]["exact"] == (None if text is None else True)
    assert {i: r["text"] for i, r in rows(pieces.decode(encoded, model)).items()} == dict(enumerate(texts))


def test_long_words_are_joined_from_blocks():
    import sentencepiece

    path, r = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), random.Random(3)
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load(path)
    signs = ["0123456789abcdef", "漢字かな交じり文東京都", "😀\u0001ab", ["the", "inter", "nation", "ing"], ["ab"], ["=-"], "a", "="]
    texts = ["".join(r.choice(s) for _ in range(n)) for s in signs for n in (256, 257, 5_000)] + ["internalizations." * 900, " " * 3_000 + "x"]
    for text, ids in zip(texts, pieces.encode_texts(texts, model, {})):
        assert ids.tolist() == library.encode(text)


def test_votes_reveal_poor_texts():
    """Three labellers that err in known ways: EM finds the poor texts from agreement alone."""
    r, counts = np.random.default_rng(2), {}
    poor = r.random(20_000) < 0.3
    pattern = np.zeros(len(poor), dtype=np.int64)
    for k in range(len(quality.LABELLERS)):
        vote = np.where(poor, r.random(len(poor)) < 0.7, r.random(len(poor)) < 0.02)
        pattern += np.where(r.random(len(poor)) < 0.1, quality.ABSTAIN, np.where(vote, quality.POOR, quality.FINE)) * 3**k
    for p in pattern.tolist():
        counts[p] = counts.get(p, 0) + 1
    assert ((quality.estimate(counts)[pattern] >= 0.5) == poor).mean() > 0.97


def test_quality_of_texts_unseen_in_fitting(spark):
    def spoil(text, i):  # the kinds of junk are made up for the test
        return [text.upper().replace(" ", "!! "), text.replace(" ", "*** "), text.replace(" ", " | "), "again " * 40][i % 4]

    texts = [spoil(invented("en", 50, i), i // 3) if i % 3 == 0 else invented("en", 50, i) for i in range(600)]
    weights = quality.fit(table(spark, texts[:450] + ODD))
    found = rows(quality.score(table(spark, texts[450:] + ODD), weights))
    right = sum(found[i]["accepted"] == ((450 + i) % 3 != 0) for i in range(150))
    assert right >= 145
    assert not found[150]["accepted"] and not found[151]["accepted"]
    kept = quality.remove_poor(table(spark, texts[450:]), weights)
    assert kept.columns == ["doc_id", "text", "score"]
    assert {r["doc_id"] for r in kept.collect()} == {i for i in range(150) if found[i]["accepted"]}
    assert quality.score(table(spark, ["a"]), quality.fit(table(spark, ["a"]).where("false"))).count() == 1


def test_long_clean_text_is_as_varied_as_its_windows():
    r = random.Random(5)
    texts = [" ".join(r.choices([f"w{k}" for k in range(900)], k=n)) for n in (0, 1, 40, 100, 101, 350)]
    texts.append(" ".join(r.choices([f"w{k}" for k in range(3000)], k=60_000)))
    found = [p for _, _, p in quality.profiles(pa.array(texts))]
    variety = np.concatenate([p.variety for p in found])
    for text, value in zip(texts, variety):
        words = text.split()
        windows = [words[k:k + quality.WINDOW] for k in range(max(1, len(words) - quality.WINDOW + 1))]
        assert math.isclose(value, np.mean([len(set(w)) / len(w) for w in windows]) if words else 1)
    sameness = 3 ** [name for name, *_ in quality.LABELLERS].index("sameness")
    assert quality.votes(found[-1])[-1] // sameness % 3 == quality.FINE


def test_toxic_texts_unseen_in_fitting(spark):
    texts, toxic = [], []
    for i in range(700):
        words = invented("en", 60, i).split()
        if i % 4 == 0:  # the insults are made up for the test
            words[i % 50:i % 50 + 3] = random.Random(i).sample(["vilefoo", "vilebar", "vilebaz", "vilequx"], 3)
        texts.append(" ".join(words))
        toxic.append(int(i % 4 == 0))
    documents = table(spark, texts + ODD)
    labels = spark.createDataFrame([*enumerate(toxic[:500]), (500, None), (9999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(documents, labels)
    found = rows(toxicity.score(documents, model))
    assert sum(found[i]["predicted"] == toxic[i] for i in range(500, 700)) >= 198
    assert all(found[700 + i]["predicted"] == 0 for i in range(len(ODD)))
    assert {r["doc_id"] for r in toxicity.remove_toxic(documents, model).collect()} == {i for i, r in found.items() if not r["predicted"]}
    none = rows(toxicity.score(documents, toxicity.fit(documents, labels.where("false"))))
    assert all(math.isclose(r["score"], 0.5) for r in none.values())


def test_reference_passages_reach_a_texts_end(spark):
    """The text is made up: its language shows only after 5,000 characters."""
    texts = [(k, "123 " * 1250 + word * 200, lang) for k, (word, lang) in enumerate([("straße über ", "de"), ("château élevé ", "fr")])]
    model = language_id.fit(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    new = spark.createDataFrame([(1, "über straße"), (2, "élevé château")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.predict(new, model).collect()} == {1: "de", 2: "fr"}


def test_packing_survives_long_runs_of_white_space(spark):
    definition = jobs.shared_text(jobs.TOKENIZER)
    texts = {1: "a" + " " * 2_000_000 + "b", 2: "\n" * 150_000, 3: "plain  text"}
    rows = packing.pack(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), definition, with_ids=True).collect()
    plain = Tokenizer.from_str(definition)
    for doc_id, text in texts.items():
        ids = [i for r in sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["start"]) for i in r["ids"]]
        assert ids == [*plain.encode(text, add_special_tokens=False).ids, 0]


def test_repeated_rows_are_one_document(spark):
    rows = [(1, "one two three four", "a"), (1, "one two three four", "a"), (2, "One two three four", "b"), (3, "other words", "c"), (3, "with one id", "d")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(map(tuple, simhash.keep_first(spark, documents).collect())) == [rows[0], rows[3], rows[4]]
