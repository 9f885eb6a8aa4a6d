"""Collocations against a plain count. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tally.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, part int"  # the last two clash with inner names


def plain_counts(texts):
    counts = defaultdict(Counter)
    for lang, text in texts:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    return counts


def plain_collocations(texts, least, top):
    rows = set()
    for lang, f in plain_counts(texts).items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for phrase, a in candidates.items():
            if any(len(q) > len(phrase) and phrase in (q[:2], q[1:]) and 2 * b >= a for q, b in candidates.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                 for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        rows |= {(lang, i + 1, phrase.decode(), -a, l, r, n, -score)
                 for i, (score, a, phrase, l, r) in enumerate(sorted(found)[:top])}
    return rows


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["the", "The", "of", "new", "york", "city", "Été", "a", "\x00", "x\xa0y", *(f"w{i}" for i in range(30))]
    weights = [1 / (i + 1) for i in range(len(words))]
    gaps = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\r\n", "! "]
    made = [(rng.choice(["en", "fr", "fr", None]), "".join(w + rng.choice(gaps) for w in rng.choices(words, weights, k=rng.randint(0, 90))))
            for _ in range(300)]
    made += [("en", "new york city " * 40), ("de", None), ("de", ""), ("ja", " \n."), ("und", "of the new york " * 9), ("en", "a a a a " * 30)]
    return made


def test_collocations(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "RANGE", 5000)
    documents = spark.createDataFrame([(i, lang, text, "p", 1) for i, (lang, text) in enumerate(texts)], SCHEMA).repartition(4)
    found = phrases.collocations(documents, least=10, top=60)
    assert set(map(tuple, found.collect())) == plain_collocations(texts, 10, 60)


def test_automata_hold_all_phrases_of_texts_that_are_cut(texts, monkeypatch):
    monkeypatch.setattr(phrases, "STRETCH", 300)
    counted = Counter()
    for lang, text in texts:
        for data, lead in phrases.stretches((text or "").encode().translate(phrases._FOLD)):
            for _, words, *automaton in phrases.automata(data, lead, 5):
                labels = ["", *words.decode().split(" ")]
                rows, weights = phrases._phrases(*automaton)
                for row, weight in zip(rows.T.tolist(), weights.tolist()):
                    counted[lang or "und", tuple(labels[i] for i in row if i)] += weight
    assert counted == Counter({(lang, p): n for lang, f in plain_counts(texts).items() for p, n in f.items()})


def test_empty_table_has_no_rows(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).collect() == []
