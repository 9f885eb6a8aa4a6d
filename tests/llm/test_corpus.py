"""Corpus jobs against plain Python versions, on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tally.llm import chat, exact, fingerprints, licenses, lines, mixing, near, packing, secrets, toxicity

SCHEMA = "doc_id long, text string, source string, id string"  # id clashes with a name used inside
WORDS = [f"w{i}" for i in range(300)]


def made_up_texts() -> list[str | None]:
    rng = random.Random(1)
    base = [" ".join(rng.choices(WORDS, k=60)) for _ in range(8)]
    edited = [text.replace(text.split()[30], "changed", 1) for text in base[:4]]
    long = "\n".join(" ".join(rng.choices(WORDS, k=200)) for _ in range(60))
    return [*base, *edited, base[0], base[0].upper(), long, long + " end", None, "", "  \n ", "one two", "One  two", "\x00 é",
            *(" ".join([*base[7].split()[:45], *rng.choices(WORDS, k=extra)]) for extra in (5, 9, 14, 20))]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(3 * i + 1, text, [None, "a", "b", "é"][i % 4], "x") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts(documents):
    return {row.doc_id: row.text or "" for row in documents.collect()}


def test_exact_duplicates(documents, texts):
    groups = defaultdict(list)
    for doc, text in texts.items():
        groups[text].append(doc)
    expected = {(d, max(g), len(g), d == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for d in g}
    assert {tuple(row) for row in exact.exact_duplicates(documents).collect()} == expected


def test_chunks_make_up_the_text_and_follow_their_content():
    data = np.random.default_rng(3).integers(0, 256, 400_000, dtype=np.uint8).tobytes()
    cuts = exact.cut_points(data)
    assert cuts == sorted(set(cuts)) and cuts[-1] == len(data) and max(np.diff([0, *cuts])) <= exact.LONGEST
    moved = {data[a:b] for a, b in zip(cuts, cuts[1:])} & set(exact._chunks(b"something before" + data))
    assert len(moved) > 0.8 * len(cuts)


def test_near_duplicates(documents, texts):
    sets = {}
    for doc, text in texts.items():
        words = text.encode().lower().split()
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {doc: doc for doc in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    found = {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in near.near_duplicates(documents).collect()}
    assert found == {doc: (len(sets[doc]), label[doc], label[doc] == doc) for doc in sets}


def test_packing_gives_back_all_tokens(documents, texts):
    from tokenizers import Tokenizer

    pieces = sorted(packing.pack(documents, packing.default_tokenizer(), length=128).collect(),
                    key=lambda p: (p.sequence_id, p.offset))
    joined = defaultdict(bytes)
    for piece in pieces:
        assert piece.start * 4 == len(joined[piece.doc_id])
        joined[piece.doc_id] += piece.ids
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    assert joined == {doc: np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4").tobytes()
                      for doc, text in texts.items()}
    at = np.cumsum([0, *(piece.length for piece in pieces)])
    assert [p.sequence_id * 128 + p.offset for p in pieces] == at[:-1].tolist()


def test_words_are_encoded_once_whatever_mark_follows():
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    # Made up for the test.
    texts = ["Word! word? (word) word... WORD; word:", None, "it's! don't.\nÉté. x|y", "a <|endoftext|> b.", "a <|ENDOFTEXT|> b."]
    words, tokenizer = packing.WordTokenizer(path), Tokenizer.from_file(path)
    ids = words.encode(pa.array(texts)).to_pylist()
    assert ids == [np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    assert {word for word in words.known if "word" in word} == {"word", "(word"}


def test_mixing_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.choice([0, 1, 5, 20, 90])), rng.choice(["a", "a", "a", "b", None]), "x") for i in range(900)]
    documents = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix(documents, mixing.cycled_weights(documents)).collect()
    size = {row.doc_id: row.size for row in mixed}
    assert size == {i: len(text.split()) for i, text, _, _ in rows} and max(row.copies for row in mixed) <= 2
    taken, target = defaultdict(int), {}
    for row in mixed:
        taken[rows[row.doc_id][2]] += row.copies * row.size
        target[rows[row.doc_id][2]] = row.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] for s in target)
    assert mixing.repeated(documents, mixing.mix(documents, mixing.cycled_weights(documents))).count() == sum(
        row.copies for row in mixed)


def test_rates_are_those_of_a_plain_solver(spark):
    rng = random.Random(12)
    rows = [(i, " ".join(["w"] * int(rng.paretovariate(1.1) * 9)), rng.choice(["a", "a", "a", "a", "b", "c", None]), "x")
            for i in range(900)]
    documents = spark.createDataFrame(rows, SCHEMA)
    mixed = {row.doc_id: row for row in mixing.mix(documents, mixing.cycled_weights(documents)).collect()}
    differ = 0
    for source in ("a", "b", "c", None):
        own = [mixed[i] for i, _, of, _ in rows if of == source]
        sizes, target = np.array([row.size for row in own], float), own[0].target
        low, high = -10.0, np.log(2)
        for _ in range(200):
            tilt = (low + high) / 2
            low, high = (tilt, high) if (sizes * np.exp(np.minimum(np.log(2), tilt * sizes))).sum() < target else (low, tilt)
        assert np.allclose([row.rate for row in own], np.minimum(2, np.exp(tilt * sizes)), atol=2e-3)
        assert abs(sum(row.copies * row.size for row in own) - target) <= 0.03 * target
        differ += len({row.rate for row in own}) > 1
    assert differ


def test_repeated_rows_keep_columns_of_any_name(spark):
    documents = spark.createDataFrame([(1, 5, 6), (2, 7, 8)], "doc_id long, copies int, _copies int")
    copies = spark.createDataFrame([(1, 2), (2, 0)], "doc_id long, copies int")
    assert [tuple(row) for row in mixing.repeated(documents, copies).collect()] == [(1, 5, 6)] * 2


def test_severity_on_held_out_texts(spark):
    rng = random.Random(4)
    # "bad0" to "bad4" stand for insults.
    rows = [(i, " ".join([*rng.choices(WORDS, k=40), *(rng.choices([f"bad{k}" for k in range(5)], k=rng.choice([2, 6])) if i % 5 == 0
                                                         else [])]), None, "x") for i in range(800)]
    documents = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, grade int")
    scores = toxicity.score_severity(documents, toxicity.fit_severity(documents, labels)).where("doc_id >= 400").collect()
    assert sum(row.rejected == (row.doc_id % 5 == 0) for row in scores) >= 396
    nothing = toxicity.fit_severity(documents, labels.where("grade > 1"))
    assert toxicity.score_severity(documents, nothing).where("rejected").count() == 0


def test_secrets_in_known_and_inferred_formats(spark):
    rng = random.Random(5)
    key = lambda: "tk" + "".join(rng.choices("0123456789", k=14))
    rows = [(i, f"é token = '{key()}' and", None, "x") for i in range(200)] + [(200, f"see {key()} or mail7.example.com", None, "x"),
                                                                             (201, None, None, "x")]
    found = {row.doc_id: row.spans for row in secrets.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(s.kind, s.start, s.end) for s in found[0]] == [("assign", 2, 27)]
    assert [(s.kind, s.start, s.end) for s in found[200]] == [("format", 4, 20)] and found[201] == []


def test_secrets_inside_longer_strings_and_without_digits(spark):
    rng = random.Random(7)
    # All credentials are made up for the test.
    key = lambda: "tk" + "".join(rng.choices("0123456789", k=14))
    letters = lambda: "".join(rng.choices("bcdfgXYZ", k=20))
    a, b, c, d = key(), key(), key(), letters()
    texts = [f"auth={a} ok", f"https://example.com/v1/{b}/list.html", f"x/{c}/AKIA{'Q7' * 8}", f"see {d} there",
             "see extraordinarily.internationalisation/misunderstandings"]

    def found(example):
        rows = [(i, text, None, "x") for i, text in enumerate([*texts, *(f"token = {example()}" for _ in range(200))])]
        return {row.doc_id: [s.secret for s in row.spans] for row in secrets.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}

    spans = found(key)
    assert [spans[i] for i in range(5)] == [[a], [b], [c, "AKIA" + "Q7" * 8], [], []]
    spans = found(letters)
    assert spans[3] == [d] and spans[4] == []


def test_words_do_not_pass_for_random_letters():
    rng = random.Random(8)
    # Random strings stand for credentials, joined syllables for words.
    alphabet = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
    random_strings = ["".join(rng.choices(alphabet, k=24)) for _ in range(400)]
    words = ["".join(rng.choices(["tion", "er", "ing", "the", "on", "an", "re", "ment"], k=7)) for _ in range(600)]
    automaton, ordinary = secrets.Automaton(random_strings[:300]).merge(), secrets.Automaton(words[:500]).merge()
    formats = [(automaton, min(map(automaton.log_likelihood, random_strings[300:])) - secrets.SLACK)]
    letters = ["".join(rng.choices(alphabet[:52], k=24)) for _ in range(100)]
    assert not any(secrets.formatted_parts(word, formats, ordinary) for word in words[500:])
    assert sum(bool(secrets.formatted_parts(text, formats, ordinary)) for text in letters) >= 95


def test_license_notices(spark):
    rows = [(1, "x\nReleased under the MIT license!\ny", None, "x"), (2, "Released under a cloud", None, "x"), (3, None, None, "x")]
    found = licenses.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(row) for row in found] == [(1, 1, "MIT", 1.0)]


def test_license_notices_across_and_inside_lines(spark):
    notices = [(name, text) for name, text in licenses.TEMPLATES if len(text) > 100 and not text.endswith("without restriction.")]
    wrapped = ["int x;\n" + "\n".join(f" * {line}" for line in textwrap.wrap(text, 60)) + "\nint main() { return 0; }" for _, text in notices]
    inside = "some words come first " * 5 + "released under the MIT License. " + "and others follow it " * 5
    both = "Released under the MIT License.\n\nLicensed under CC BY-NC 4.0.\nReleased under the MIT License."
    rows = [(i, text, None, "x") for i, text in enumerate([*wrapped, inside, both])]
    found = sorted(tuple(row) for row in licenses.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect())
    n = len(notices)
    assert found == [*((i, 1, name, 1.0) for i, (name, _) in enumerate(notices)), (n, 0, "MIT", 1.0),
                     (n + 1, 0, "MIT", 1.0), (n + 1, 2, "CC-BY-NC-4.0", 1.0), (n + 1, 3, "MIT", 1.0)]


def test_related_licenses_have_names_of_their_own(spark):
    """Notices with other words in places, against a plain search of the best stretch."""
    def pairs(words):
        return {*zip(words, words[1:])}

    def plain(text):
        words, best = re.findall(r"[a-z0-9]+", text.lower()), []
        for name, template in licenses.TEMPLATES:
            known = re.findall(r"[a-z0-9]+", template.lower())
            for start, end in {(0, len(words)), *((i, min(len(words), i + len(known))) for i in range(len(words)))}:
                a, b = pairs(words[start:end]), pairs(known)
                if a and 2 * len(a & b) >= 0.8 * (len(a) + len(b)):
                    best.append((3 * len(a & b) - len(a) - len(b), 2 * len(a & b) / (len(a) + len(b)), -start, name))
        return max(best)

    notices = dict(licenses.TEMPLATES)
    texts = {name: notices[name] for name in ("BSD-2-Clause", "BSD-3-Clause", "AGPL-3.0", "GPL-3.0", "GPL-2.0", "LGPL-2.1", "LGPL-3.0",
                                              "CC-BY-SA-4.0", "CC-BY-ND-4.0", "CC-BY-4.0", "ISC", "0BSD")}
    texts |= {name: text for name, text in licenses.TEMPLATES if name.startswith("CC-") and "work" in text}
    texts["BSD-3-Clause"] = texts["BSD-3-Clause"].replace("the copyright holder", "Example Works")
    texts["ISC"] = texts["ISC"].replace("and/or", "and")
    texts["LGPL-2.1"] = texts["LGPL-2.1"].replace("library", "file")
    rows = [(i, "Copyright 2020 A. Person. " + text + " This comes as it is.", name, "x") for i, (name, text) in enumerate(texts.items())]
    found = {row.doc_id: (row.license, row.score) for row in licenses.find_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, name, _ in rows:
        best = plain(text)
        assert found[i] == (name, pytest.approx(best[1])) and best[3] == name


def test_similar_lines_stay_once(spark):
    rng = random.Random(6)
    line = " ".join(rng.choices(WORDS, k=120))
    rows = [(1, f"first\n{line}", None, "x"), (2, f"{line.upper()}.\nsecond\n\nfirst!", None, "x"), (3, None, None, "x"), (4, "", None, "x")]
    found = {row.doc_id: (row.text, row.removed_lines) for row in lines.dedupe_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: (f"first\n{line}", 0), 2: ("second\n", 2), 3: (None, 0), 4: ("", 0)}


def test_edited_lines_are_found_as_by_comparing_all(spark):
    rng, said = random.Random(9), []
    for n in (4, 9, 10, 11, 14, 15, 20, 29, 30, 40, 100):
        for edits in (1, n // 10, n // 10 + 1):
            line = rng.choices([f"{a}{b}" for a in "bcdfghklm" for b in "aeiouy"], k=n)
            other = list(line)
            for at in rng.sample(range(n), edits):
                other[at] = f"new{rng.choice('abcdefgh')}"
            said += [line, other, line[1:]]
    label = list(range(len(said)))
    for _ in range(3):
        for i, a in enumerate(said):
            for j, b in enumerate(said[:i]):
                if 10 * lines.word_edits(a, b) <= max(len(a), len(b)):
                    label[i] = label[j] = min(label[i], label[j])
    rows = [(i, " ".join(line), None, "x") for i, line in enumerate(said)]
    found = {row.doc_id: row.removed_lines for row in lines.dedupe_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    expected = {i: int(label[i] != i) for i in range(len(said))}
    assert all(found[i] <= expected[i] for i in found)
    assert sum(found.values()) >= 0.9 * sum(expected.values())


def test_unlike_lines_share_no_block_by_repeating_a_word():
    keys = [lines.block_keys(lines.word_hashes(" ".join(
        "the" if i % 3 == 0 else f"{name}{i}" for i in range(60)).encode())[0], np.array([60]))[0] for name in "abcdefgh"]
    assert len(np.unique(np.concatenate(keys))) == sum(map(len, keys))


def test_edited_lines_of_documents_share_a_block(spark, sf001):
    """With as many words edited as similar lines may differ in, at least nine of ten are found."""
    rng = random.Random(11)
    texts = spark.read.parquet(f"{sf001}/documents.parquet").select("text").where("text is not null").collect()
    said = [line for line in {line for row in texts for line in row.text.encode().translate(lines.NORMALISED).split(b"\n")}
            | {row.text.encode().translate(lines.NORMALISED) for row in texts} if len(line.split()) >= 10]
    vocabulary = sorted({word for line in said[:500] for word in line.split()})

    def keys(words):
        return set(lines.block_keys(lines.word_hashes(b" ".join(words))[0], np.array([len(words)]))[0].tolist())

    for edit in ("replace", "insert", "leave out"):
        found = 0
        for line in (tried := rng.sample(said, min(len(said), 600))):
            words = line.split()
            other = list(words)
            for at in sorted(rng.sample(range(len(words)), len(words) // 10), reverse=True):
                other[at : at + (edit != "insert")] = [] if edit == "leave out" else [rng.choice(vocabulary)]
            found += bool(keys(words) & keys(other))
        assert found >= 0.9 * len(tried), (edit, found, len(tried))


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", "<\\/s> [\\\\INST]", "", "é\n\n [", "<|endoftext|>"])
def test_conversations_can_be_read_back(spark, text):
    rows = [(1, 0, "user", text), (1, 1, "assistant", text), (1, 2, None, None), (1, 3, "assistant", "b" + text)]
    row = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"),
                                    chat.default_tokenizer()).first()
    assert chat.parse(row.formatted) == [("user", text), ("assistant", text), ("", ""), ("assistant", "b" + text)]
    assert "".join(chat.unescape(row.formatted[s.start : s.end]) for s in row.loss_spans) == text + "b" + text
    assert len(row.loss_mask) == len(row.token_ids)


def test_differences_are_recovered_whatever_their_number():
    rng = np.random.default_rng(8)
    for common, own in ((0, 0), (5, 3), (1000, 2), (10, 4000)):
        keys = np.unique(rng.integers(0, 2**63, common + 2 * own + 9, dtype=np.uint64))
        both, a, b = keys[:common], keys[common : common + own], keys[common + own : common + 2 * own]
        only_a, only_b = fingerprints.difference(np.concatenate((both, a)), np.concatenate((both, b)))
        assert sorted(only_a) == a.tolist() and sorted(only_b) == b.tolist()


@pytest.mark.parametrize("job", [exact.exact_duplicates, near.near_duplicates, lines.dedupe_lines, secrets.find_secrets,
                                 licenses.find_licenses, lambda d: packing.pack(d, packing.default_tokenizer()),
                                 lambda d: mixing.mix(d, mixing.cycled_weights(d)),
                                 lambda d: fingerprints.compare_versions(d, "text", ["source"])])
def test_empty_tables_give_no_rows(documents, job):
    assert job(documents.where(F.lit(False))).count() == 0


def test_repeated_short_paragraphs_have_digests_of_their_own():
    text = "\n".join(f"{chr(97 + i % 26)}." for i in range(2000))
    assert len(set(fingerprints.paragraph_digests(text).tolist())) == len(fingerprints.paragraph_digests(text))


def test_word_edits_match_the_table_of_distances():
    random = np.random.default_rng(5)
    for _ in range(200):
        a, b = ([b"%d" % w for w in random.integers(0, 4, random.integers(0, 12))] for _ in range(2))
        row = list(range(len(b) + 1))
        for i, word in enumerate(a, 1):
            above, row = row, [i]
            for j, other in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (word != other)))
        assert lines.word_edits(a, b) == row[-1]
