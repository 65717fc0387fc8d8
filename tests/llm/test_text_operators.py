"""Operators on made-up texts, with null, empty, long, equal and repeated rows."""

import os
import random
import re
import string

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import data_dir
from wanderlens.llm import language, minhash, mixing, packing, personal, quality, queries, search, simhash, toxicity
from wanderlens.llm.features import bounded_sample, labelled_sample
from wanderlens.llm.tokens import token_ids

SCHEMA = "doc_id bigint, text string, source string, mix string, turn int"
WORDS = "river stone lamp cloud paper green walk seven table north bread music".split()


def sentence(rng, n):
    return " ".join(rng.choices(WORDS, k=n)).capitalize() + "."


def odd_rows(rng):
    """Made-up documents; the last columns clash with names the operators use inside."""
    texts = [sentence(rng, rng.randint(5, 90)) for _ in range(60)]
    texts += [None, "", "  \n ", "x", texts[0], texts[1] + " again", "long " * 30_000, "é \U0001f600 tail\n\n  double"]
    rows = [(i, t, None if i % 9 == 0 else f"s{min(i % 7, 3)}", "m", 1) for i, t in enumerate(texts)]
    return rows + [rows[5], (None, "no id here", "s1", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(random.Random(5)), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_simhash(text, words=4):
    tokens = [t for t in re.split(r"[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if t]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_follows_its_definition():
    for _, text, *_ in odd_rows(random.Random(1)):
        if len(text or "") < 10_000:
            assert simhash.simhash(text) % (1 << 64) == plain_simhash(text)


def test_near_groups_equal_brute_force(docs):
    got = simhash.near_groups(docs).collect()
    rows = [(r["id"], r["fingerprint"] % (1 << 64)) for r in got]
    assert len(rows) == docs.count()
    label = {i: i for i, _ in rows if i is not None}
    for _ in rows:
        for i, a in rows:
            for j, b in rows:
                if i is not None and j is not None and (a ^ b).bit_count() <= 4:
                    label[i] = label[j] = min(label[i], label[j])
    assert {r["id"]: r["component"] for r in got if r["id"] is not None} == label


def test_tiles_find_every_link():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    prints[1000:2000] = prints[:1000] ^ (np.uint64(1) << rng.integers(0, 63, 1000).astype(np.uint64))
    together = simhash.linked_rows(prints, None, 4)
    assert (together[1000:2000] == together[:1000]).all()
    across = simhash.linked_rows(prints[:1000], prints[1000:], 4)
    assert (across[1000:2000] == np.arange(1000)).all()


def test_one_document_of_each_group_stays(docs, empty):
    kept = simhash.drop_near_copies(docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == docs.columns
    assert {0, 1, 5} <= set(ids) and 64 not in ids and ids.count(5) == 1
    assert simhash.drop_near_copies(empty).count() == 0


def test_packing_keeps_every_token_once(docs, empty):
    pieces = packing.pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    ends, room = {}, {}
    for p in sorted(pieces, key=lambda p: (p["id"], p["start"])):
        assert p["start"] == len(ends.get(p["id"], b"")) // 4 and len(p["ids"]) == 4 * p["length"]
        ends[p["id"]] = ends.get(p["id"], b"") + p["ids"]
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == room.get(p["sequence_id"], 0)
        room[p["sequence_id"]] = p["offset"] + p["length"]
    coder = token_ids()
    texts = {r["doc_id"]: r["text"] for r in docs.where("doc_id is not null").collect()}
    assert ends == {i: coder.encode(t or "") + (1).to_bytes(4, "little") for i, t in texts.items()}
    assert max(room.values()) <= packing.WINDOW and sum(room.values()) > 0.9 * packing.WINDOW * (len(room) - 1)
    assert packing.pack_documents(empty).count() == 0


def test_token_ids_equal_the_tokenizer():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t ", "a", "don't", "Été", "42", "...", " ", "\x1c", "\x85", "<|endoftext|>", "\U0001f600", "word"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        want = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(token_ids().encode(text), "<u4").tolist() == want, repr(text)


def mixture(spark, weights, blocks):
    """The source number at each of the first ``blocks`` places, and the weights as parts of 1."""
    sizes = spark.createDataFrame([(f"={i}", 10) for i in range(len(weights))], "key string, chars bigint")
    paths = mixing.source_paths(sizes, spark.createDataFrame(list(enumerate(weights)), "source int, weight double"))
    parts = np.array(weights) / sum(weights)
    counts = spark.createDataFrame([(f"={i}", int(part * blocks) + 3) for i, part in enumerate(parts)], "key string, n bigint")
    each = paths.join(counts, "key").select("key", "path", F.explode(F.expr("sequence(0, n - 1)")).alias("block"))
    at = mixing.block_position(F.col("path"), F.col("block"))
    rows = each.select(F.expr("int(substring(key, 2))").alias("i"), at.alias("at")).toPandas()
    rows = rows[rows["at"] < blocks].sort_values("at")
    assert rows["at"].tolist() == list(range(blocks))
    return rows["i"].to_numpy(), parts


def test_mixture_stays_within_a_block_of_its_weights(spark):
    for weights in ([0.61, 0.24, 0.1, 0.05], [0.61234, 0.23777, 0.10041, 0.04948]):
        order, parts = mixture(spark, weights, 300_000)
        for i, part in enumerate(parts):
            assert np.abs(np.cumsum(order == i) - np.arange(1, len(order) + 1) * part).max() < 1


def test_mixture_keeps_the_weights_of_many_sources(spark):
    order, parts = mixture(spark, [1.0] * 5000 + [50.0], 100_000)
    for i in (0, 1234, 4999, 5000):
        assert np.abs(np.cumsum(order == i) - np.arange(1, len(order) + 1) * parts[i]).max() < 1.7


def test_sources_without_a_weight_follow_the_others(spark):
    docs = spark.createDataFrame([(i, "abc"[i % 3], "x" * 50) for i in range(300)], "doc_id int, source string, text string")
    weights = spark.createDataFrame([("a", 2.0), ("b", float("nan"))], "source string, weight double")
    rows = mixing.mix_positions(docs, "place", weights, block_chars=100).select("source", "place.position").collect()
    assert len(rows) == 300
    assert max(r["position"] for r in rows if r["source"] == "a") < min(r["position"] for r in rows if r["source"] != "a")


def test_mixing_keeps_all_rows_and_orders_blocks(docs, empty):
    assert sorted(map(str, mixing.mixed(docs).collect())) == sorted(map(str, docs.collect()))
    placed = mixing.mix_positions(docs, "place", block_chars=100).select("source", "place.*").collect()
    assert len(placed) == docs.count() and all(r["position"] is not None for r in placed)
    for source in {r["source"] for r in placed}:
        own = sorted((r["before"], r["block"], r["position"]) for r in placed if r["source"] == source)
        assert [p for _, _, p in own] == sorted(p for _, _, p in own) and own[0][0] == 0
    assert mixing.mixed(empty).count() == 0


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and personal.luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if ok[kind]:
                found.append((kind, m.start(), m.end()))
    return sorted(found)


def test_pattern_spans_equal_plain_regular_expressions():
    rng = random.Random(4)
    for _ in range(20_000):
        text = "".join(rng.choice(rng.choice(["0123456789", ".-+@ (ab%", ".", "@", "1", "+"])) for _ in range(rng.randint(0, 40)))
        assert sorted(personal.base_spans(text)) == plain_spans(text), text


def test_model_adds_spans_that_patterns_miss(spark):
    # Made-up values, no real person's data.
    texts = {
        "reach me at (743) 555-0124 today": "phone",
        "write to bob.smith (at) example (dot) com please": "email",
        'token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff" end': "secret",
        "in 2023-01-05 12:30:11 we sold 1,234,567 items": None,
    }
    model = personal.span_model()
    for text, kind in texts.items():
        assert [s[0] for s in personal.personal_spans(text, model)] == ([kind] if kind else []), text
    assert personal.masked("at a@b.org or 10.0.0.1", model) == "at [EMAIL] or [IP]"
    df = spark.createDataFrame([(None,), ("",), ("1" * 200_000,), ("a" * 200_000 + "@",)], "text string")
    assert [r[0] for r in df.select(F.size(personal.personal_spans_column("text"))).collect()] == [0, 0, 0, 0]


def test_keys_with_few_digits_are_found():
    # Made-up keys and names, generated for the test.
    rng, model = random.Random(11), personal.span_model()
    found = 0
    for _ in range(200):
        key = "".join(rng.sample(rng.choices(string.ascii_letters, k=32 - 5) + rng.choices(string.digits, k=5), k=32))
        found += [s[:3] for s in personal.personal_spans(f"the key is {key} for now", model)] == [("secret", 11, 43)]
    assert found >= 196
    for name in ("InternationalConference2019", "annualreportofthecompany2021final", "SummerFestivalProgramme1998v2"):
        assert personal.personal_spans(f"see {name} for more", model) == []


def test_spans_do_not_depend_on_what_follows():
    # Made-up values, no real person's data.
    model = personal.span_model()
    written = "write to bob.smith (at) example (dot) com"
    for rest in ("", " please", " and then come to the big hall at 7", " " * 150 + "room 7"):
        assert personal.masked(written + rest, model) == "write to [EMAIL]" + rest
    numbers = [f"({200 + i % 700}) 555-{i:04}" for i in range(1500)]
    for lead in ("", "call ", "please call "):
        text = lead + " or ".join(numbers)
        found = [text[a:b] for _, a, b, _ in personal.personal_spans(text, model)]
        assert found == numbers


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-9, 9, (300, 8))
    vectors[50:200] = vectors[50]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (401, [1, None]), (402, [1, 2]), (None, [1] * 8), (7, vectors[7].tolist())]
    df = spark.createDataFrame(rows, "id bigint, v array<bigint>")
    got = {}
    for r in search.top_matches(df, df.where("id % 50 = 0"), 5).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    scores = vectors @ vectors.T
    want = {q: [(i, scores[q, i]) for i in sorted(range(300), key=lambda i: (-scores[q, i], i)) if i != q][:5] for q in range(0, 300, 50)}
    assert got == want
    few = df.where("id < 3")
    assert search.top_matches(few, few, 5).count() == 6
    assert search.top_matches(df.limit(0), df.limit(0), 5).count() == 0


def test_minhash_estimates_common_shingles(spark):
    rng = random.Random(8)
    base = [f"w{rng.randint(0, 10**6)}" for _ in range(800)]
    pairs = [(" ".join(base), " ".join(base[:k] + [f"x{i}" for i in range(800 - k)]), max(0, k - 4) / (1600 - 8 - max(0, k - 4))) for k in (0, 200, 400, 700, 800)]
    pairs += [("", None, 1.0), ("", "a b", 0.0), ("Same text", "same  text", 1.0)]
    df = spark.createDataFrame(pairs, "a string, b string, want double")
    prints = df.select("want", minhash.fingerprint_column("a").alias("a"), minhash.fingerprint_column("b").alias("b"))
    for r in prints.select("want", minhash.likeness("a", "b").alias("got")).collect():
        assert abs(r["got"] - r["want"]) < 0.09


def test_unrelated_short_texts_have_unlike_fingerprints():
    rng, fingerprint = random.Random(12), minhash.fingerprinter()()
    for words in range(1, 11):
        prints = [fingerprint(" ".join(f"w{rng.randint(0, 10**9)}" for _ in range(words))) for _ in range(60)]
        agree = [sum(a == b for a, b in zip(prints[i], prints[j])) / minhash.BINS for i in range(60) for j in range(i)]
        assert max(agree) < 0.2 and 0.055 < sum(agree) / len(agree) < 0.07


def test_language_of_unseen_texts(spark, empty):
    # Made-up languages: each has its own syllables.
    rng = random.Random(9)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schu", "bre", "lont"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 5))) for _ in range(n))

    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(["aa", "bb"] * 40)] + [(900, None, "aa"), (901, "ka", None)]
    model = language.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = spark.createDataFrame([(text("aa", 6), "aa"), (text("bb", 6), "bb"), (None, "und"), ("12 !", "und")], "text string, want string")
    assert all(r["got"]["lang"] == r["want"] and 0 <= r["got"]["score"] <= 1 for r in asked.select("want", language.language_column(model, "text").alias("got")).collect())
    none = language.fit(empty.select("doc_id", "text", F.col("source").alias("lang")))
    assert asked.select(language.language_column(none, "text").alias("got")).where("got.lang != 'und'").count() == 0


def test_unseen_words_are_covered_by_ngrams():
    known = ["word", " wo", "rd", "r", " "]
    rows = [{k: i for i, k in enumerate(known) if (len(k) if i else 0) == size} for size in range(language.LONGEST_NGRAM + 1)]
    model = language.LanguageModel(["a"], rows, np.zeros((5, 1)))
    assert model.cover("word") == [0]
    # " wo", "rd" and the last space; then "x" is in no n-gram.
    assert [known[i] for i in model.cover("word" * 2)] == [" wo", "rd", "rd", " "]
    assert [known[i] for i in model.cover("xr")] == [" ", "r", " "]


def test_a_rare_language_keeps_its_vocabulary(spark):
    # Made-up languages without common letters; the second has two texts only.
    rows = [(i, " ".join(random.Random(i).choices(["abc", "acb", "bac", "bca", "cab", "cba"], k=40)), "often") for i in range(100)]
    rows += [(200 + i, "xyz zyx xyz", "rare") for i in range(2)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.fit(df, most_words=4, most_ngrams=6)
    assert {"xyz", "zyx"} < set(model.rows[0])
    # One long run of letters, as in scripts without spaces: all of it counts, not its end alone.
    identify = language.identifier(model)()
    assert identify("zyxxyzzyxyzxab")[0] == "rare" and identify("abcbacxbacabcab")[0] == "often"


def test_language_accuracy_on_held_out_documents(spark):
    folder = data_dir("sf0.01")
    found = queries.document_languages(spark, folder).join(queries.table(spark, folder, "documents").select("doc_id", "lang"), "doc_id")
    found = found.where("held_out and lang is not null and lang_pred != 'und'").selectExpr("avg(int(lang = lang_pred)) as right", "count(*) as n").first()
    assert found["n"] > 100 and found["right"] > 0.98


def test_toxicity_finds_documents_and_sentences(spark, docs):
    # Made-up insults for the test.
    rng = random.Random(10)
    rows = []
    for i in range(300):
        parts = [sentence(rng, 8) for _ in range(6)]
        if i % 3 == 0:
            parts[rng.randrange(6)] = f"You {rng.choice(['blorg', 'snarfle'])} {rng.choice(WORDS)}."
        rows.append((i, " ".join(parts), int(i % 3 == 0)))
    known = [*rows[:200], (999, None, 1), (998, "x", None), (None, "x", 1)]
    texts = spark.createDataFrame([(i, text) for i, text, _ in known], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in known], "doc_id bigint, toxic int")
    model = toxicity.fit(texts, labels)
    score = toxicity.scorer(model)()
    assert all((score(text)[0] >= 0.5) == (toxic == 1) for _, text, toxic in rows[200:])
    text = "All is well. You snarfle river. Good night."
    assert [text[a:b] for a, b, _ in score(text)[1]] == [" You snarfle river"]
    kept = toxicity.drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == docs.count()


def test_training_samples_stay_bounded(spark):
    rows = [(i if i % 2 else None, f"text number {i}", i % 2) for i in range(4000)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    sizes = {r["group"]: r["count"] for r in bounded_sample(texts, F.col("toxic"), "doc_id", "text", 100, 10**6).groupBy("group").count().collect()}
    assert all(50 < sizes[label] < 200 for label in (0, 1))
    picked = labelled_sample(texts, texts, "doc_id", "text", "toxic", 100, 10**6)
    assert 50 < picked.count() < 200 and {r["rate"] for r in picked.collect()} == {100 / 2000}


def test_quality_is_learnt_without_labels(spark, docs):
    rng = random.Random(11)
    pairs = [a + b for a in WORDS for b in WORDS]
    good = [" ".join(" ".join(rng.choices(pairs, k=9)) + "." for _ in range(8)) for _ in range(300)]
    bad = [t.upper().replace(" ", "!! ") for t in good[:25]] + [t.replace(" ", "### ") for t in good[25:50]]
    rows = list(enumerate([*good[50:], *bad, None, ""]))
    model = quality.fit(spark.createDataFrame(rows, "doc_id bigint, text string"))
    score = quality.scorer(model)()
    assert all(score(t) >= 0.5 for t in good) and all(score(t) < 0.5 for t in bad) and score(None) == 0.0
    assert quality.keep_good(docs, model).columns == docs.columns
