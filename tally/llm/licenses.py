"""Licence notices in texts, found by their likeness to templates."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tally.session import read_table

LEAST_DICE = 0.8
_GNU = ("This {work} is free software you can redistribute it and/or modify it under the terms of the GNU {name} as published "
        "by the Free Software Foundation either version {version} of the License, or (at your option) any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:")
_BSD_2 = (_BSD + " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
          "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
          "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_3 = (_BSD_2 + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
          "promote products derived from this software without specific prior written permission.")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted")
_GNU_LICENSES = [("GPL", "General Public License", "2"), ("GPL", "General Public License", "3"),
                 ("AGPL", "Affero General Public License", "3"), ("LGPL", "Lesser General Public License", "2.1"),
                 ("LGPL", "Lesser General Public License", "3")]
_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
#: Notices by licence, long and short. Where related licences share words, each has a notice with those that tell it apart.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("BSD-2-Clause OR BSD-3-Clause", _BSD),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_3),
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for code, name in _COMMONS),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0.") for code, _ in _COMMONS),
    *((f"{code}-{version if '.' in version else version + '.0'}", f"This work is licensed under the GNU {name}, version {version}.")
      for code, name, version in _GNU_LICENSES),
    *((f"{code}-{version if '.' in version else version + '.0'}", _GNU.format(
        work="library" if code == "LGPL" else "program", name=name, version=version))
      for code, name, version in _GNU_LICENSES),
    ("0BSD", _ISC + "."),
    ("ISC", _ISC + ", provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License."),
    ("MIT", _MIT + "."),
    ("MIT", _MIT + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
            "the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def _pairs(words: list[str]) -> list[str]:
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _words(line: Column) -> Column:
    """The words in lower case, without punctuation."""
    return F.filter(F.split(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "), " "), lambda word: word != "")


def word_pairs(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat(a, F.lit(" "), b))


def _anchors(templates: list[list[str]], least: float) -> dict[str, list[tuple[int, int]]]:
    """Word pairs where a comparison starts, with the templates that have them and their places there.

    A text that scores ``least`` has at least least / (2 - least) of a template's
    pairs. So it has one of any choice of more than the rest; long words are rare,
    so the longest pairs are chosen.
    """
    anchors: dict[str, list[tuple[int, int]]] = {}
    for number, pairs in enumerate(templates):
        distinct = sorted(set(pairs), key=lambda pair: (-len(pair), pair))
        chosen = set(distinct[: int(len(distinct) * (1 - least / (2 - least)) + 1e-9) + 1])
        for place, pair in enumerate(pairs):
            if pair in chosen:
                anchors.setdefault(pair, []).append((number, place))
    return anchors


def find_licenses(documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST_DICE,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in texts: id, line where the notice starts (from 0), license and score.

    The score is the Dice coefficient of the word pairs of a template and a
    stretch of the text, and at least ``least``. Stretches are as long as the
    template, whatever lines they span, or one whole line. They are only compared
    where the text has one of the template's longer word pairs, and if their number
    of pairs allows the score. Of stretches that overlap that one counts which
    shares the most pairs with its template, less those that only one of the two
    has: so a longer notice is not taken for a shorter one that it contains. Null
    texts have no notices. There is no shuffle: every
    text is judged where it is read.
    """
    known = [(name, pairs) for name, text in templates if (pairs := _pairs(re.findall(r"[a-z0-9]+", text.lower())))]
    anchors = _anchors([pairs for _, pairs in known], least)
    places = F.create_map(*(x for pair, found in anchors.items() for x in (F.lit(pair), F.array(*(
        F.struct(F.lit(number).alias("template"), F.lit(place).alias("place")) for number, place in found)))))
    names = F.array(*(F.lit(name) for name, _ in known))
    sets = F.array(*(F.array(*map(F.lit, sorted(set(pairs)))) for _, pairs in known))
    sizes = F.array(*(F.lit(len(pairs) + 1) for _, pairs in known))

    # Generators keep each step from being computed again wherever the next one uses it.
    lines = documents.select(F.col(id_col), F.explode(F.array(F.transform(F.split(text_col, "\n"), _words))).alias("lines"))
    words = lines.select(id_col, F.inline(F.array(F.struct(
        F.flatten("lines").alias("words"),
        F.flatten(F.transform("lines", lambda own, i: F.transform(own, lambda _, place: F.struct(
            i.alias("line"), place.alias("place"), F.size(own).alias("length"))))).alias("line_of")))))
    hits = words.select("*", F.explode(F.array(F.filter(
        F.transform(word_pairs(F.col("words")), lambda pair, i: F.struct(pair.alias("pair"), i.alias("at"))),
        lambda hit: hit["pair"].isin(list(anchors))))).alias("hits")).where(F.size("hits") > 0)

    def stretch(template: Column, start: Column, end: Column) -> Column:
        return F.struct(template.alias("template"), F.greatest(start, F.lit(0)).cast("int").alias("start"),
                        F.least(end, F.size("words")).cast("int").alias("end"))

    def stretches(hit: Column) -> Column:
        first = hit["at"] - F.get("line_of", hit["at"])["place"]
        last = first + F.get("line_of", hit["at"])["length"]
        return F.flatten(F.transform(places[hit["pair"]], lambda known: F.array(
            stretch(known["template"], hit["at"] - known["place"],
                    hit["at"] - known["place"] + F.get(sizes, known["template"])),
            stretch(known["template"], first, last))))

    def shared(own: Column) -> Column:
        """How many pairs a stretch has, and how many of them are its template's; none if its size rules out the score."""
        template = F.get(sets, own["template"])
        pairs = F.array_distinct(word_pairs(F.slice("words", own["start"] + 1, own["end"] - own["start"])))
        fits = F.least(F.size(pairs), F.size(template)) * 2 >= least * (F.size(pairs) + F.size(template))
        return F.struct(F.size(pairs).alias("pairs"), F.size(template).alias("known"),
                        F.when(fits, F.size(F.array_intersect(pairs, template))).otherwise(0).alias("shared"))

    def scored_stretch(own: Column, found: Column) -> Column:
        both = found["pairs"] + found["known"]
        return F.struct((3 * found["shared"] - both).alias("balance"), (2.0 * found["shared"] / both).alias("score"),
                        (-own["start"]).alias("before"), own["start"].alias("start"), own["end"].alias("end"),
                        own["template"].alias("template"))

    compared = hits.select(id_col, "words", "line_of", F.explode(F.array(F.array_distinct(F.flatten(
        F.transform("hits", stretches))))).alias("stretches"))
    # A stretch can't score with fewer words than its template's pairs allow.
    long_enough = F.filter("stretches", lambda own: (own["end"] - own["start"] - 1) * (2 - least) >= least * F.size(
        F.get(sets, own["template"])) - 1e-9)
    counted = compared.select("*", F.explode(F.array(long_enough)).alias("long")).select(
        "*", F.explode(F.array(F.transform("long", shared))).alias("counts"))
    scored = counted.select(id_col, "line_of", F.explode(F.array(F.filter(
        F.zip_with("long", "counts", scored_stretch), lambda own: own["score"] >= least))).alias("found"))
    best = F.filter("found", lambda own: ~F.exists("found", lambda other: (other > own) & (
        other["start"] < own["end"]) & (own["start"] < other["end"])))
    return scored.select(id_col, F.inline(F.transform(best, lambda own: F.struct(
        F.get("line_of", own["start"])["line"].alias("line"), F.get(names, own["template"]).alias("license"), own["score"].alias("score")))))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the table ``documents``."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
