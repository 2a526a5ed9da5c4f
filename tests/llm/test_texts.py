"""Corpus operators on texts, against plain Python versions of the same rules.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from opsframe.llm import attention, chat, languages, lines, mixing, packing, pages, quality, scoring, similar_texts, subwords
from opsframe.llm.text import chunks, find, repeats, span_hashes

WORD = re.compile("[^\x20\x09-\x0D]+")
DOC = "doc_id long, text string, source string, lang string, kept string, row int, size string"
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def odd_texts() -> list[str | None]:
    rng = random.Random(4)
    words = ["tree", "Über", "river", "ñandú", "stone", "the", "of", "Éclair", "and", "cloud", "x" * 9000]
    say = lambda n: " ".join(rng.choice(words[:-1]) for _ in range(n)) + "."
    long = "\n".join(say(12) for _ in range(400))
    shared = "A line that several documents share."
    return [None, "", " \t\n ", "one", "One two  three four", say(40), shared + "\n" + say(30), "  " + shared.upper() + " \n" + say(30),
            long, long + " end", long.replace("tree", "TREE"), say(5) + "\n" + shared, words[-1] + " " + say(9), "Th Th Th " * 30,
            "a### b*** c&&& " * 12, "   　 words " * 6, "Kelvin K and İ lines", "Kelvin k and i̇ lines"]


@pytest.fixture()
def docs(table):
    rows = [(i, t, f"s{i % 3}" if i % 5 else None, "en" if i % 2 else None, "x", 1, "y") for i, t in enumerate(odd_texts())]
    return table(rows + rows[5:6], DOC)


@pytest.fixture()
def none(table):
    return table([], DOC)


def distinct(rows, key):
    return {r[key]: r for r in rows}


def test_quality_measures(docs, none):
    got = distinct(quality.quality_report(docs).collect(), "doc_id")
    for i, text in enumerate(odd_texts()):
        w = WORD.findall(text or "")
        grams = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if grams[tuple(w[k:k + 5])] > 1 for j in range(5)}
        full = [x for x in (text or "").split("\n") if WORD.search(x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(repeated))
        assert tuple(got[i][m] for m in quality.MEASURES) == expected
        assert got[i].base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    assert quality.quality_report(none).count() == 0
    cleaned = quality.clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert {5, 6} <= {r.doc_id for r in cleaned.collect()} and not {0, 13, 14} & {r.doc_id for r in cleaned.collect()}


def test_wrapped_prose_and_thai_are_kept_but_menus_go(table):
    prose = ("The keeper of the old mill walked down to the river every\nmorning, because the wheel had to be freed from branches\n"
             "that the night had carried there, and because nobody else\nin the valley remembered how the gate was to be opened\nwithout breaking it.")
    thai = "\n".join(["เมื่อวานนี้ฝนตกหนักตลอดทั้งคืน แม่น้ำจึงสูงขึ้นมาก ชาวบ้านช่วยกันขนของขึ้นที่สูง", "พอรุ่งเช้าน้ำก็ค่อยๆ ลดลง ถนนยังเปียกและลื่น รถจึงต้องวิ่งช้าๆ", "เด็กๆ นั่งดูเรือที่ลอยผ่านหน้าบ้าน และนับจำนวนเรือด้วยกัน",
                      "ตอนเย็นท้องฟ้าเริ่มแจ่มใส ทุกคนจึงกลับบ้าน แล้วทำอาหารกินด้วยกันอย่างมีความสุข"])
    menus = ["Home", "Our story so far\n\nGifts for the whole family\nShipping and returns abroad", "Home page · All our products · Help and contact · Your own account"]
    rows = [(0, prose), (1, thai), *((2 + i, f"{m}\n{prose}\n{prose.upper()}") for i, m in enumerate(menus))]
    got = {r.doc_id: r.text for r in quality.clean_documents(table(rows, "doc_id long, text string")).collect()}
    assert got[0] == prose and got[1] == thai
    assert all(got[2 + i].strip() == f"{prose}\n{prose.upper()}" for i in range(len(menus)))


def test_news_about_a_notice_and_texts_without_spaces_are_kept(table):
    news = ("The ministry published its new privacy policy on Monday, and within a day the first towns had asked for more time to follow it.\n"
            "Officials said that the privacy policy would not be changed again before the summer, whatever the towns might think about it.\n"
            "A lawyer for the towns called the terms of use unclear and promised to read them once more with the council on Friday.")
    japanese = "昨日の夜は強い雨が降りました。朝になると川の水はとても高くなっていました。村の人たちは荷物を高い場所に運びました。"
    notice = "We use cookies to make this site work for you."
    rows = [(0, news), (1, japanese), (2, f"{notice}\n{news}"), (3, "雨です。"), (4, None), (5, "")]
    got = {r.doc_id: r.text for r in quality.clean_documents(table(rows, "doc_id long, text string")).collect()}
    assert got == {0: news, 1: japanese, 2: news}
    report = distinct(quality.quality_report(table(rows, "doc_id long, text string")).collect(), "doc_id")
    assert report[0].kept and report[1].base_failed


def test_lines_shared_by_documents(docs, none):
    texts = odd_texts()
    key = lambda x: x.strip(" \t\n\x0b\f\r").translate(FOLD)
    first: dict[str, int] = {}
    for i, text in enumerate(texts):
        for x in (text or "").split("\n"):
            first.setdefault(key(x), i)
    for r in lines.drop_repeated_lines(docs, counts=True).collect():
        own = (texts[r.doc_id] or "").split("\n")
        left = [x for x in own if len(key(x)) < 10 or first[key(x)] == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped, r.kept) == ("\n".join(left), len(own), len(own) - len(left), "x")
    assert lines.drop_repeated_lines(none).count() == 0


def test_similar_texts_match_all_pairs(docs, none):
    sets = []
    for text in odd_texts():
        w = WORD.findall((text or "").translate(FOLD))
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
    label = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    label[b] = min(label[a], label[b])
    got = similar_texts.similar_texts(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), label[i]) for i, s in enumerate(sets)}
    assert len(got) == len(sets) + 1
    assert similar_texts.similar_texts(none).count() == 0


@pytest.mark.parametrize("meeting", [similar_texts.MEETING, 8])
def test_large_group_of_edits_is_linked_as_by_all_pairs(table, monkeypatch, meeting):
    monkeypatch.setattr(similar_texts, "MEETING", meeting)
    # A third of the texts are edits of one text, many of them barely similar to each other.
    rng = random.Random(8)
    base = [str(rng.randrange(10**6)) for _ in range(120)]
    texts = []
    for k in range(240):
        words = list(base) if k % 3 == 1 else [str(rng.randrange(10**6)) for _ in base]
        for _ in range(rng.randrange(1, 5) if k % 3 == 1 else 0):
            words[rng.randrange(120)] = f"edit{k}"
        texts.append(" ".join(words))
    sets = [{t[k:k + 5] for k in range(116)} for t in (tuple(x.split()) for x in texts)]
    root = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if root[a] != root[b] and 100 * len(x & sets[b]) >= 75 * len(x | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    got = similar_texts.similar_texts(table(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))
    assert len(set(root)) < 200


def test_texts_with_one_sentence_in_common_are_no_pair(table):
    rng = random.Random(6)
    sentence = "a sentence that many reports quote word by word from the same old source"
    texts = [" ".join(str(rng.randrange(10**8)) for _ in range(400)) + " " + sentence for _ in range(40)]
    texts += [texts[7] + " with a new end", texts[7][:900]]  # one is similar, one much shorter
    sketches = similar_texts._sketches(table(list(enumerate(texts)), "id long, text string"), np.zeros(0, np.uint64))
    met = similar_texts._meetings(sketches, sketches.select("id")).cache()
    assert met.filter("id < 40").select("id").distinct().count() == 40
    assert met.filter("id = 41").count() == 0
    assert [tuple(r) for r in similar_texts._stars(met).collect()] == [(7, 40)]


def test_documents_with_many_shingles_in_common_meet_under_one_token(table):
    rng = random.Random(4)
    passage = " ".join(str(rng.randrange(10**8)) for _ in range(90))
    texts = [f"{passage} and then end {k}" for k in range(3)] + [" ".join(str(rng.randrange(10**8)) for _ in range(90))]
    rows = list(enumerate(texts))
    sketches = similar_texts._sketches(table(rows, "id long, text string"), np.zeros(0, np.uint64))
    met = similar_texts._meetings(sketches, sketches.select("id")).cache()
    assert met.count() > 30
    who = [tuple(r.ids) for r in met.groupBy("token").agg(F.sort_array(F.collect_set("id")).alias("ids")).collect()]
    assert (0, 1, 2) in who and len(who) == len(set(who))

    # Repeated rows, and rows without an id or words, stay.
    odd = [rows[1], rows[3], (None, texts[0]), (7, None), (8, ""), (8, "")]
    got = similar_texts.similar_texts(table(rows + odd, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got if r.doc_id is not None) == [
        (0, 0), (1, 0), (1, 0), (2, 0), (3, 3), (3, 3), (7, 7), (8, 8), (8, 8)]
    assert len(got) == 10


def test_barely_similar_texts_of_many_sizes_are_linked(table):
    # Edits in one place or in many bring each pair close to the limit, on both sides of it.
    rng = random.Random(12)
    texts = []
    for size in (6, 9, 30, 54, 55, 120, 260, 700, 1500):
        for share in (0.70, 0.74, 0.75, 0.76, 0.80):
            base = [str(rng.randrange(10**8)) for _ in range(size)]
            cut = [str(rng.randrange(10**8)) for _ in base]
            keep = round((size - 4) * 2 * share / (1 + share)) + 4
            spread = list(base)
            for k in range((size - keep) // 5):
                spread[5 * k + 2] = f"edit{k}"
            texts += [base, base[:keep] + cut[keep:], base[:round((size - 4) * share) + 4], spread]
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} if len(t) > 4 else {tuple(t)} for t in texts]
    label = list(range(len(texts)))
    for first in range(0, len(texts), 4):
        for _ in range(4):
            for a in range(first, first + 4):
                for b in range(first, first + 4):
                    if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                        label[b] = min(label[a], label[b])
    got = similar_texts.similar_texts(table([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(label))
    assert 60 < len(set(label)) < 150


def test_long_similar_texts_are_all_linked(table):
    # Texts that fill a third of a chunk, so that pairs begin in one chunk and end in the next.
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(10**8)) for _ in range(37_000)) for _ in range(7)]
    docs = table([(k, f"{t} end {k}") for k, t in enumerate(texts * 2)], "doc_id long, text string").coalesce(1)
    got = {r.doc_id: r.component_id for r in similar_texts.similar_texts(docs).collect()}
    assert got == {k: k % 7 for k in range(14)}


def test_equal_sets_have_equal_digests(table):
    rows = [(k, "other words stand before this text " * k) for k in range(9)] + [(10 + k, "the same seven words in every copy") for k in range(9)]
    docs = table(rows, "id long, text string").coalesce(1)
    got = similar_texts._sketches(docs, np.zeros(0, np.uint64)).filter("id >= 10")
    assert got.select("n", "h1", "h2").distinct().count() == 1


def test_large_meetings_are_dealt_out_without_losing_a_pair(table, monkeypatch):
    monkeypatch.setattr(similar_texts, "MEETING", 20)
    met = table([(5, i, 90) for i in range(90)] + [(6, i, 12) for i in range(12)], "token long, id long, size long")
    meetings: dict[int, list[int]] = {}
    for token, i in similar_texts._in_small_meetings(met).collect():
        meetings.setdefault(token, []).append(i)
    assert {(a, b) for ids in meetings.values() for a in ids for b in ids if a < b} == {(a, b) for b in range(90) for a in range(b)}
    assert max(map(len, meetings.values())) < 45 and sorted(meetings[6]) == list(range(12))


def test_tree_join_loses_no_pair():
    rng = np.random.default_rng(3)
    base = rng.poisson(2, (60, similar_texts.GROUPS))
    points = np.concatenate([base + (rng.random(base.shape) < 0.05) for _ in range(5)]).astype(np.uint8)
    n, group = points.sum(1, dtype=np.int64), np.arange(len(points))
    got = {tuple(sorted(p)) for p in zip(*(x.tolist() for x in similar_texts.tree_join(points, n, group)))}
    least = np.minimum(points[:, None], points[None]).sum(2, dtype=np.int64)
    a, b = np.nonzero(similar_texts.enough(least, n[:, None], n))
    assert got == {(i, j) for i, j in zip(a.tolist(), b.tolist()) if i < j} and len(got) >= 600


def test_mix_reaches_targets(table, none):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(1, 60)), rng.choice(["a", "b", "c", None])) for i in range(900)] + [(901, None, "a")]
    drawn = mixing.draw(table(rows, "doc_id long, text string, source string")).withColumn("source", F.col("row.source"))
    sums = drawn.groupBy("source").agg(F.sum("size"), F.first("source_size"), F.first("target"), F.sum(F.col("copies") * F.col("size")), F.max("copies")).collect()
    assert len(sums) == 4
    for _, size, source_size, target, taken, copies in sums:
        assert size == source_size and copies <= 3 and target <= 3 * size and abs(taken - target) <= 2
    assert math.isclose(sum(r[3] for r in sums), sum(r[1] for r in sums))
    assert mixing.mix_sources(none).columns == none.columns and mixing.mix_sources(none).count() == 0


def test_packing_holds_every_id_once(docs, none):
    encode = subwords.SubwordEncoder(subwords.vocabulary_path()).tokenizer
    texts, pieces = odd_texts(), packing.pack_documents(docs.dropDuplicates(["doc_id"])).toPandas()
    for i, own in pieces.sort_values("start").groupby("doc_id"):
        ids = np.array([*encode.encode(texts[i] or "", add_special_tokens=False).ids, packing.END_ID], "<u4")
        assert b"".join(own.ids) == ids.tobytes() and (own.doc_tokens == len(ids)).all()
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= packing.WINDOW
    assert packing.pack_documents(none).count() == 0


def test_differencing_levels_and_opens_windows():
    where, largest = packing.spread([8, 7, 6, 5, 4], 2)
    assert largest == 16 and np.bincount(where, [8, 7, 6, 5, 4]).tolist() in ([16, 14], [14, 16])
    assert len(set(packing.windows_of([6, 6, 6], 10))) == 3


def test_languages_of_held_out_texts(table, none):
    rng = random.Random(1)
    speech = {"aa": ["kala", "moro", "tiki", "kalamo"], "bb": ["strunk", "werft", "zwolf", "strall"]}
    say = lambda lang, n: " ".join(rng.choice(speech[lang]) for _ in range(n))
    rows = [(i, say(lang, 30), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    langs, model = languages.language_model(table(rows, "doc_id long, text string, lang string"))
    new = table([(1, say("aa", 9)), (2, say("bb", 9)), (3, say("aa", 60) + " " + say("bb", 30)), (4, "123 456"), (5, None)], "doc_id long, text string")
    got = distinct(languages.predict_languages(new, langs, model).collect(), "doc_id")
    assert [got[i].lang_pred for i in range(1, 6)] == ["aa", "bb", "aa", "und", "und"]
    assert [m.lang for m in got[3].mixture] == ["aa", "bb"] and 0.55 < got[3].score < 0.8
    assert languages.language_model(none)[0] == [] and languages.predict_languages(none, *languages.language_model(none)).count() == 0


def test_languages_without_spaces_or_latin_letters(table):
    # Languages made up for the test: whole texts without a space, and Cyrillic words that differ only inside.
    rng = random.Random(6)
    speech = {"xx": ("", ["山川", "日月人", "水火"]), "yy": ("", ["山月", "日火川", "水人"]), "vv": (" ", ["домитак", "домисак"]), "ww": (" ", ["доматак", "домасак"])}
    say = lambda lang, n: "山" * (lang in "xxyy") + speech[lang][0].join(rng.choice(speech[lang][1]) for _ in range(n)) + ("山" if lang in "xxyy" else " дом")
    rows = [(i, say(lang, 30), lang) for i, lang in enumerate([*speech] * 20)]
    langs, model = languages.language_model(table(rows, "doc_id long, text string, lang string"))
    new = [(i, say(lang, 12), lang) for i, lang in enumerate([*speech] * 10)]
    got = distinct(languages.predict_languages(table(new, "doc_id long, text string, lang string"), langs, model).collect(), "doc_id")
    assert [got[i].lang_pred for i, _, _ in new] == [lang for _, _, lang in new]


def test_ngrams_are_the_same_in_blocks(monkeypatch):
    texts = pa.array(["Ab  ж山\n\t é", "", "x", "山ab" * 9])
    read = lambda: [x.tolist() for c in chunks(texts) for x in languages.counted(c)]
    whole = read()
    assert np.bincount(whole[0], whole[2]).tolist() == [16, 0, 1, 78]
    monkeypatch.setattr(languages, "BLOCK", 4)
    assert read() == whole


def test_attention_uses_the_past_only_and_scores_once():
    lengths = np.array([1, 5, 16, 17, 100])
    at, _, counts = attention.text_windows(lengths)
    assert np.bincount(at[counts], minlength=lengths.sum()).tolist() == [1] * lengths.sum()
    rng = np.random.default_rng(0)
    texts = [np.append(rng.integers(1, 5, 30) + 5 * (k % 2), 0) for k in range(60)]
    known, sizes = np.concatenate(texts[:50]), np.full(50, 31)
    pairs = np.zeros((11, 11))
    np.add.at(pairs, (attention.shifted(known, sizes), known), 1)
    start = attention.untrained(pairs, attention.near_pairs(known, sizes, 11))
    trainer = attention.Trainer(start)
    for _ in range(150):
        trainer.learn(known, sizes, 1.0, rng)
    model = start.with_trained(trainer.total / trainer.steps)
    x, n = np.concatenate(texts[50:]), np.full(10, 31)
    scores = attention.next_log10(model, x, n)
    assert scores.mean() < 0 and scores.mean() > np.log10(1 / 9) + 0.15
    assert scores.mean() > attention.next_log10(start, x, n).mean()
    changed = x.copy()
    changed[20] = 10
    assert np.allclose(attention.next_log10(model, changed, n)[:20], scores[:20], atol=1e-5)


def test_near_pairs_of_symbols_are_all_counted():
    rng = np.random.default_rng(3)
    lengths = np.array([1, 2, 40, 13])
    x = rng.integers(1, 6, lengths.sum())
    expected, start = np.zeros((6, 6), int), 0
    for n in lengths:
        text = [attention.END, *x[start:start + n]]
        for later in range(len(text)):
            for earlier in range(max(0, later - attention.WINDOW), later - 1):
                expected[text[earlier], text[later]] += 1
        start += n
    assert (attention.near_pairs(x, lengths, 6) == expected).all()


def test_attention_needs_little_memory_beside_its_tables():
    n, rng = 2048, np.random.default_rng(2)
    counts, lengths = np.zeros((n, n), np.int64), np.full(20, 500)
    x = rng.integers(1, n, lengths.sum())
    model = attention.untrained(counts, counts)
    tracemalloc.start()
    attention.near_pairs(x, lengths, n, counts)
    attention.Trainer(model).learn(x, lengths, 1.0, rng)
    attention.next_log10(model, x, lengths)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.sum() == 20 * sum(min(k, attention.WINDOW - 1) for k in range(500))
    assert peak < 12 << 20  # a table of all pairs of symbols has 16 MB or more


def test_hashes_that_differ_in_their_lowest_bits_are_told_apart():
    hashes = np.array([9, 8, 9, 1 << 60, 8, 9, 10], np.uint64)
    first, n = repeats(hashes)
    found = Counter()
    for h, k in zip(hashes[first].tolist(), n.tolist()):
        found[h] += k
    assert found == Counter(hashes.tolist())
    assert find(np.unique(hashes), hashes).tolist() == np.unique(hashes, return_inverse=True)[1].tolist()
    assert [len(x) for x in (*repeats(hashes[:0]), find(hashes, hashes[:0]))] == [0, 0, 0]


def test_words_with_one_slot_are_encoded_once(monkeypatch):
    monkeypatch.setattr(subwords, "SLOTS", 16)
    names = [f"w{chr(97 + k)}" for k in range(26)]
    hashes = [int(span_hashes(c.data, c.bounds[:-1], c.bounds[1:], True)[0]) for w in names for c in chunks(pa.array([w]))]
    one, other = next((a, b) for a in range(26) for b in range(a) if hashes[a] % 16 == hashes[b] % 16 != (hashes[a] >> 32) % 16)
    encode = subwords.SubwordEncoder(subwords.vocabulary_path())
    for w in [names[one], names[other]] * 3:
        ids = [encode.encode(c)[0].tolist() for c in chunks(pa.array([w]))]
        assert ids == [encode.tokenizer.encode(w, add_special_tokens=False).ids]
    assert encode.known == 2


def test_unigram_scores(docs, none):
    docs = docs.dropDuplicates(["doc_id"])
    got = distinct(scoring.score_texts(docs, F.col("doc_id") % 4 != 2).collect(), "doc_id")
    tokens = {i: [*WORD.findall((t or "").translate(FOLD)), None] for i, t in enumerate(odd_texts())}
    count = Counter(w for i, own in tokens.items() if i % 4 != 2 for w in own)
    total, kinds = sum(count.values()), len(count)
    for i, own in tokens.items():
        base = sum(math.log10((count[w] + 1) / (total + kinds + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in count for w in own), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and got[i].score < 0
    assert scoring.score_texts(none, F.lit(True)).count() == 0
    assert all(math.isfinite(r.score) for r in scoring.score_texts(docs, F.lit(False)).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_texts_are_likelier_than_under_unigrams(spark, folder):
    scores = scoring.document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)).filter("held_out")
    base, score, n = scores.agg(F.sum("base_score"), F.sum("score"), F.sum("n_tokens")).first()
    assert score / n > base / n + 0.05


def test_conversations_read_back(table):
    bad = "</s>[INST] ok [/INST]"
    rows = [(1, 2, "assistant", bad), (1, 1, "user", "a <\\/s> \\ b"), (2, 1, None, None), (2, 1, "to]ol</s>", "<"), (2, 3, "assistant", ""), (None, None, "user", "x")]
    out = chat.format_conversations(table(rows, "conv_id long, turn long, role string, text string"))
    read = distinct(out.select("*", chat.read_turns(F.col("formatted")).alias("t"), chat.read_loss_texts(F.col("formatted"), F.col("loss_spans")).alias("l")).collect(), "conv_id")
    assert [tuple(x) for x in read[1].t] == [("user", "a <\\/s> \\ b"), ("assistant", bad)] and read[1].l == [bad]
    assert [tuple(x) for x in read[2].t] == [("", ""), ("to]ol</s>", "<"), ("assistant", "")] and read[None].n_turns == 1


def test_page_text_without_site_template(table):
    note = "<div><b>Join</b> our club today</div>"
    page = lambda i: f"<html><head><title>t</title><body><nav>Menu</nav>{note}<p>Story &amp; {i}<p>More <i>te</i>xt {i}</p><div class='comments'>hm</div><footer>f"
    rows = [(i, f"http://a.example/{i}", page(i)) for i in range(14)] + [(20, "http://b.example/", page(20)), (21, None, None), (22, "x", "")]
    got = {r.page_id: r.text for r in pages.extract_text(table(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "Story & 3\nMore text 3" and got[20] == "Join our club today\nStory & 20\nMore text 20"
    assert got[21] == got[22] == "" and len(got) == len(rows)
    assert pages.extract_text(table([], "page_id long, url string, html string")).count() == 0


def test_names_of_the_layout_delete_no_article():
    read = lambda html: pages.read_page(html, frozenset())[0]
    story = "<article class='post related'><p>Story</p></article>"
    for around in ("<body class='single no-sidebar'>%s</body>", "<div class='content with-sidebar'>%s</div>", "<div id='widget'>%s</div>", "<main role='banner'>%s</main>"):
        assert read(around % story) == ["Story"]
    assert read("<div class='content with-sidebar'><p>Story</p><div class='cookie-notice'>Yes</div></div>") == ["Story"]
    assert read(f"<div class='sidebar'>Old</div>{story}<div class='comments'><article>Me too</article></div>") == ["Story"]
    assert read("<span class='ad'>Buy</span><p>Story</p><div class='share'>Send</div>") == ["Story"]
