"""Licence phrases are found wherever they stand; reworded notices are found too."""

import random
import re

from wanderlens.llm import licenses, queries

SCHEMA = "doc_id bigint, text string, label string, code int, id string"


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_places(text):
    words, found = plain_words(text), []
    for notice in licenses.PHRASES:
        phrase = notice.text.split()
        found += [(i, notice.label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    return words, found


def odd_texts():
    """Made-up texts that mix pieces of phrases."""
    rng = random.Random(1)
    pieces = ["under the MIT License", "under the", "mit", "license", "Apache-License, (Version) 2.0", "apache license", "version 2"]
    pieces += ["CC BY", "NC", "cc-by-nc", "été", "K", "word", "\n", "under the mit lİcense"]
    texts = [rng.choice([" ", " -- ", "\t"]).join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(300)]
    return [*texts, None, "", "...", "cc by", "cc by nc " * 30_000, texts[3]]


def test_query_equals_plain_search(spark, scratch_dir):
    texts = odd_texts()
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)] + [(4, texts[4], None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    got = queries.document_licenses(spark, scratch_dir).collect()
    assert len(got) == len(rows)
    for r in got:
        words, places = plain_places(texts[r["doc_id"]])
        starts = [i for i, _ in places]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places)), texts[r["doc_id"]]
        assert (r["first_word"], r["last_word"]) == ((min(starts), max(starts)) if starts else (None, None))
        assert r["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) or not r["base_labels"]
        assert r["score"] == (1.0 if places else r["score"]) and 0 <= r["score"] <= 1


def test_reworded_notices_are_found(spark):
    notice = licenses.NOTICES[9].text
    words = notice.split()
    cases = {
        "whole": (f"some text before {notice} and after", "mit"),
        "word changed": (" ".join([*words[:6], "cost", *words[7:]]), "mit"),
        "words added": (" ".join([*words[:8], "and", "gladly", *words[8:]]), "mit"),
        "half": (" ".join(words[: len(words) // 2]), None),
        "scattered": (" or so it goes on and on ".join(" ".join(words[i : i + 3]) for i in range(0, len(words), 3)), None),
        "gpl": ("Under the GNU General Public License, Version 3 or later", "gpl-3"),
    }
    rows = [(i, text, None, None, None) for i, (text, _) in enumerate(cases.values())] + [(0, "same id, another text", None, None, None), (None, notice, None, None, None)]
    got = {(r["id"], r["n_words"]): r for r in licenses.license_labels(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, (text, label) in enumerate(cases.values()):
        assert got[i, len(text.replace(",", "").split())]["labels"] == ([label] if label else []), text
    assert got[0, 4]["labels"] == [] and got[None, len(words)]["labels"] == ["mit"]
    assert licenses.license_labels(spark.createDataFrame([], SCHEMA)).count() == 0
