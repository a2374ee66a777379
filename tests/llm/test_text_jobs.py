"""Jobs over texts, compared with plain readings of the same small rows."""

import hashlib
import os
import re
import zlib

import corpus_pipeline
import numpy as np
import pytest
from opinionlens.llm.tables import saved
from opinionlens.llm import (
    decontamination,
    personal_data,
    repeated_text,
    shingle_join,
    source_mixing,
    token_files,
    toxicity,
    word_packing,
)

WORDS = "amber birch cedar delta ember fjord grove haven inlet jetty knoll lagoon meadow north ocean pier quay ridge".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    base = prose(1, 300)
    words = base.split()
    return {
        1: base, 2: base, 3: " ".join(words[:290] + ["other"] * 5), 4: None, 5: "", 6: " \n", 7: "two words",
        8: "Two WORDS", 9: prose(2, 400), 10: "start " + base[40:900] + " end " + prose(3, 50), 11: "é" * 900,
        12: prose(4, 20) + "\n" + base[300:800], 13: prose(5, 60_000),
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in texts.items()], "doc_id long, text string, component string, links int")


def test_packing_returns_all_ids():
    rng = np.random.default_rng(3)
    for n in (0, 1, 4095, 4097, 20_000):
        ids = rng.integers(0, 2**32, n) >> rng.integers(0, 33, n)
        words, counts = word_packing.pack(ids)
        assert counts.sum() == len(words) and (word_packing.unpack(words) == ids).all()


def test_token_files_hold_the_tokenizers_ids(docs, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    at, expected = 0, set()
    for doc_id, text in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        expected.add((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert {tuple(r) for r in token_files.encode_documents(docs).collect()} == expected
    assert token_files.encode_documents(docs.limit(0)).count() == 0


def test_ids_of_any_script_equal_the_library(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(token_files.tokenizer_path())
    rng = np.random.default_rng(8)
    ranges = [(0x20, 0x7F), (0xA0, 0x250), (0x300, 0x370), (0x370, 0x530), (0x590, 0x700), (0x900, 0xA00), (0xE00, 0xE80), (0x1E00, 0x2070),
              (0x3040, 0x3100), (0x4E00, 0x4F00), (0xAC00, 0xAD00), (0xFB00, 0xFB50), (0xFF00, 0xFF60), (0x1F600, 0x1F640)]
    often = list("İıßΣςẞǅŉé\u0301\u0307\u0958\u212b.,.,.,''  \n-") + ["TÜRKİYE CUMHURİYETİ.", "e\u0301.", "क़,", "İ."]

    def text():
        low, high = ranges[rng.integers(len(ranges))]
        return "".join(rng.choice(often) if rng.random() < 0.4 else chr(rng.integers(low, high)) for _ in range(rng.integers(1, 30)))

    texts = [text() for _ in range(6_000)] + often
    found = {r.doc_id: (r.n_tokens, r.ids_crc32) for r in token_files.encode_documents(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 1], dtype="<u4")
        assert found[i] == (len(ids), zlib.crc32(ids.tobytes())), t


def test_a_document_without_an_id_is_an_error(spark):
    rows = spark.createDataFrame([(2**60 + 1, "a"), (None, "b")], "doc_id long, text string")
    with pytest.raises(Exception, match="without an id"):
        token_files.encode_documents(rows)


def test_repeats_are_removed_bytewise(docs, texts):
    size, seen = repeated_text.LENGTH, {}
    bodies = {i: (t or "").encode() for i, t in texts.items()}
    for body in bodies.values():
        for p in range(len(body) - size + 1):
            seen[body[p : p + size]] = seen.get(body[p : p + size], 0) + 1
    found = {r.doc_id: r for r in repeated_text.remove_repeats(docs).collect()}
    for doc_id, body in bodies.items():
        gone = np.zeros(len(body) + 1, dtype=int)
        for p in range(len(body) - size + 1):
            if seen[body[p : p + size]] > 1:
                gone[p] += 1
                gone[p + size] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = bytes(b for b, g in zip(body, gone) if not g)
        assert (found[doc_id].n_removed, found[doc_id].kept_sha256) == (gone.sum(), hashlib.sha256(kept).hexdigest()), doc_id


def test_similar_sets_share_a_component(docs, texts):
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = shingle_join.near_copy_components(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), group[i]) for i, s in sets.items()}


def test_large_neighbourhoods_join_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 3)
    base = prose(8, 200)
    rows = spark.createDataFrame([(i, f"{base} tail {i}") for i in range(10)], "doc_id long, text string")
    assert {r.component_id for r in shingle_join.near_copy_components(rows).collect()} == {0}


def test_a_number_without_its_country_code_follows_its_other_mention(spark):
    # Invented numbers and addresses.
    rows = spark.createDataFrame([
        (1, "Call +1 (200) 555-0142 or later (200) 555-0142 again."), (2, "Part 200 555 0142 is sold out."),
        (3, None), (4, ""), (5, "a@b and x.y@mail.example.com, 10.0.0.1, 10.0.0.999, 4111 1111 1111 1111"),
    ], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    assert found[1].base == "phone:5:22" and found[1].spans == "phone:5:22,phone:33:46"
    assert found[2].spans == found[3].spans == found[4].spans == ""
    assert found[5].base == "email:8:28,ip:30:38,card:52:71"


def test_the_word_before_a_number_decides_where_its_digits_do_not(spark):
    # Invented numbers.
    known = [(i, f"Please call +1 415 {2000000 + i} today, about invoice {7000000 + 13 * i} of spring.") for i in range(200)]
    rows = spark.createDataFrame(known + [
        (900, "Please call +1 415 5550142 today. Or call 5550142 later."),
        (901, "Please call +1 415 5550142 today. See invoice 5550142 too."),
        (902, "Paid by 4111 1111 1111 1111 for invoice 31111111 in full."),
        (903, "Please call +49 30 5550142 today. The number 030 5550142 is shared."),
        (904, "Please call 5550142 later. Please call 5550142 today."),
    ], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(rows).collect()}
    assert found[900].spans == "phone:12:26,phone:42:49" and found[903].spans == "phone:12:26,phone:45:56"
    for doc_id in (901, 902, 904, *range(200)):
        assert found[doc_id].spans == found[doc_id].base, doc_id


def test_patterns_equal_a_plain_reading():
    rng = np.random.default_rng(4)
    pieces = list("0123456789+-. ()@a%\n") + ["4111 1111 1111 1111", "+49 170 ", "10.0.0.", "x@y.z", "é"]
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def holds(kind: int, found: str) -> bool:
        digits = [int(d) for d in found if d in "0123456789"]
        if kind == 2:
            total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
            return 13 <= len(digits) <= 19 and total % 10 == 0
        return [True, all(int(p) <= 255 for p in found.split(".")) if kind == 1 else True, True, 9 <= len(digits) <= 15][kind]

    for _ in range(20_000):
        text = "".join(rng.choice(pieces, rng.integers(1, 40)))
        expected = [(k, *m.span()) for k, p in enumerate(plain) for m in re.finditer(p, text) if holds(k, m[0])]
        assert sorted(map(tuple, personal_data.base_spans(text))) == expected, text


def test_the_fields_potentials_are_counted_on_all_documents(spark, monkeypatch):
    # Invented addresses.
    counted, fit = [], personal_data._potentials
    monkeypatch.setattr(personal_data, "_potentials", lambda rows: counted.extend(rows) or fit(rows))
    personal_data.find_personal_data(spark.range(20_500).selectExpr("id doc_id", "'write to x.y@mail.example.com' text"))
    assert sum(n for _, _, following, n in counted if following < 0) == 20_500


def test_maximal_segments_match_their_definition():
    assert toxicity.maximal_segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0])) == [(0, 0, 4), (2, 2, 3), (4, 10, 7)]


def test_toxic_documents_are_told_from_clean_ones(spark):
    rows = [(i, prose(i, 80) + (" vilest grubby" if i % 4 == 0 else "")) for i in range(800)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert np.mean([(found[i] >= 0.5) == (i % 4 == 0) for i in range(600, 800)]) > 0.95
    assert found[900] < 0.5 and found[901] < 0.5
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_toxic_passages_are_found_in_scripts_without_spaces(spark):
    # Texts made up for the test: random characters, in every fourth text a fixed insult.
    signs = list("天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏")
    def text(i: int) -> str:
        drawn = "".join(np.random.default_rng(i).choice(signs, 120))
        return drawn[:60] + ("笨蛋傻瓜" if i % 4 == 0 else "") + drawn[60:]
    docs = spark.createDataFrame([(i, text(i)) for i in range(800)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert np.mean([(found[i] >= 0.5) == (i % 4 == 0) for i in range(600, 800)]) > 0.95


def test_words_with_the_same_beginning_are_told_apart(spark):
    # Texts made up for the test: "grubbs" stands for an insult, "grubbery" for a harmless word.
    rows = [(i, prose(i, 80) + (" grubbs" if i % 4 == 0 else " grubbery")) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert np.mean([(found[i] >= 0.5) == (i % 4 == 0) for i in range(600, 800)]) > 0.95


def test_rare_words_do_not_take_over_toxic_scores(spark):
    # Texts made up for the test: each has 500 random words of its own, every fourth two insults.
    letters = np.random.default_rng(0).integers(97, 123, (800, 500, 8), dtype=np.uint8)
    rows = [(i, " ".join(bytes(w).decode() for w in own) + (" vilest grubby" if i % 4 == 0 else "")) for i, own in enumerate(letters)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels).collect()}
    assert np.mean([(found[i] >= 0.5) == (i % 4 == 0) for i in range(600, 800)]) > 0.95


def test_leaks_are_found_with_values_replaced_consistently(spark):
    item = "A train leaves at 40 km from town and 40 minutes later another train covers 90 km before both trains meet"
    changed = item.replace("40", "55").replace("90", "70")
    mixed = item.replace("40 km", "55 km").replace("90", "55").replace("40 min", "12 min")
    docs = spark.createDataFrame([(1, prose(1, 30) + ". " + item), (2, changed), (3, mixed), (4, prose(2, 90)), (5, None), (6, "")],
                                 "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, item), (8, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.altered) for r in found.collect()} == {(1, 7, False), (2, 7, True)}


def test_short_items_are_found_inside_longer_documents(spark):
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "Name three primes")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{prose(1, 30)}. What is the capital of France? {prose(2, 30)}"), (2, "name three primes"),
                                  (3, prose(3, 60)), (4, "what is the capital")], "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 1), (2, 2)}


def test_leaks_are_found_with_other_names_and_many_numbers(spark):
    apples = "Tom has 12 red apples in a box. Tom gives 5 apples to his sister. Tom then buys 7 more apples."
    sums = "Add 12 31 45 16 72 and 18 27 36 54 63 then halve 81 92 14 25 37 and round 49 58 to tens"
    docs = spark.createDataFrame([(1, f"{prose(1, 30)}. {apples.replace('Tom', 'Ben')} The end. The {prose(2, 30)}"),
                                  (2, "".join({"1": "3", "3": "1"}.get(c, c) for c in sums)), (3, prose(3, 60))], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, apples), (2, sums)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.altered) for r in found.collect()} == {(1, 1, True), (2, 2, True)}


def test_long_copied_passages_are_leaks_of_long_items(spark):
    item = prose(6, 300)
    part = lambda n: " ".join(item.split()[90 : 90 + n])
    docs = spark.createDataFrame([(1, f"{prose(7, 80)} {part(100)} {prose(8, 80)}"), (2, f"{prose(7, 80)} {part(30)}")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 1)] and found[0].coverage < decontamination.COVERAGE


def test_leaks_among_shared_wording_equal_brute_force(spark):
    size, run = decontamination.WINDOW, decontamination.LONG_RUN
    rng = np.random.default_rng(6)
    stock, passages = prose(20, 24), [prose(100 + i, 70) for i in range(12)]

    def text(seed: int) -> str:
        parts = [stock] + [" ".join(passages[k].split()[: rng.integers(8, 70)]) for k in rng.integers(0, 12, 2)] + [prose(1000 + seed, 30)]
        return " ".join(parts[k] for k in rng.permutation(4))

    items, texts = {i: text(i) for i in range(40)}, {i: text(100 + i) for i in range(60)}
    cut = lambda t, n: [" ".join(t.split()[k : k + n]) for k in range(len(t.split()) - n + 1)]
    held = {d: (set(cut(t, size)), set(cut(t, run + size - 1))) for d, t in texts.items()}
    expected = {(d, i) for i, t in items.items() for d, (short, long) in held.items()
                if sum(w in short for w in cut(t, size)) >= decontamination.COVERAGE * len(cut(t, size)) or long & set(cut(t, run + size - 1))}
    table = lambda rows, key: spark.createDataFrame(list(rows.items()), f"{key} long, text string")
    found = decontamination.find_leaks(table(texts, "doc_id"), table(items, "item_id"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected and 0 < len(expected) < 2000


def test_wording_shared_by_all_texts_brings_none_together(spark):
    windows = lambda first: spark.createDataFrame(
        [(i, at, at if at < 10 else 1000 * (first + i) + at, 33) for i in range(first, first + 50) for at in range(33)],
        "id long, at int, window long, n_windows int")
    items, docs = windows(0), windows(100)
    assert docs.join(items, "window").count() == 50 * 50 * 10
    assert docs.join(decontamination.rare_places(items, docs), "window").isEmpty()


def test_sources_of_all_scripts_are_measured_alike(spark):
    rows = [(i, "the fox runs over the hill and sleeps" if i < 500 else "狐狸跑過山丘睡著了", "en" if i < 500 else "zh") for i in range(1000)]
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("source").count()
    times = {r.source: r["count"] for r in mixed.collect()}
    assert times["en"] + times["zh"] < 1200


def test_token_files_keep_the_mixture_throughout(spark):
    rows = [(i, prose(i, 30), "large" if i < 900 else "small") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = saved(corpus_pipeline.mix(spark, docs, ""), "mixed")
    found = corpus_pipeline.write_tokens(spark, mixed, "").collect()
    total = sum(r.n_tokens for r in found)
    share = lambda part: sum(r.n_tokens for r in part if r.doc_id >= 900) / sum(r.n_tokens for r in part)
    assert len(found) == mixed.count() > 1000
    for tenth in range(10):
        part = [r for r in found if tenth * total <= 10 * r.start < (tenth + 1) * total]
        assert abs(share(part) - share(found)) < 0.08


def test_few_labels_leave_a_corpus_clean(spark):
    docs = spark.createDataFrame([(i, prose(i, 80)) for i in range(20)], "doc_id long, text string")
    for n in (2, 6, 12):
        labels = spark.createDataFrame([(i, i % 2) for i in range(n)], "doc_id long, toxic int")
        assert toxicity.score_toxicity(docs, labels).where("score >= 0.5").count() <= n // 2


def test_mixing_keeps_all_documents_and_meets_the_limit(spark):
    rows = [(i, "one two three four", "large" if i < 900 else None if i < 950 else "small", i) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix_pass int")
    mixed = source_mixing.mix_sources(docs, max_passes=3.0).collect()
    times = {s: sum(r.source == s for r in mixed) for s in ("large", None, "small")}
    assert len({r.doc_id for r in mixed}) == 1000 and times["large"] == 900
    assert 145 <= times[None] <= 150 and 145 <= times["small"] <= 150
    assert all(0 <= r.mix_position < 1 for r in mixed)
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_the_pipeline_reads_small_sources_as_often_as_the_mixture_allows(spark):
    docs = spark.createDataFrame([(i, "one two three four", "large" if i < 900 else "small") for i in range(1000)],
                                 "doc_id long, text string, source string")
    small = corpus_pipeline.mix(spark, docs, "").where("source = 'small'").count()
    assert 100 * source_mixing.MAX_PASSES - 5 <= small <= 100 * source_mixing.MAX_PASSES
