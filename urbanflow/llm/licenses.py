"""Finds licences in texts by their sentences.

Texts are cut into sentences, which lose case and punctuation. Known sentences
become identifiers, and ordered rules match the sequence of identifiers: a
licence is what its sentences say together, not a word in passing. All steps
are built-in column functions and nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier, without case and punctuation.
SENTENCES = {
    "ApacheGrant": ["licensed under the apache license version 2 0", "licensed under the apache license version 2 0 the license"],
    "ApacheComply": ["you may not use this file except in compliance with the license"],
    "ApacheCopy": ["you may obtain a copy of the license at http www apache org licenses license 2 0"],
    "MitGrant": ["released under the mit license", "licensed under the mit license", "this project is licensed under the mit license"],
    "MitPermission": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation "
        "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to "
        "permit persons to whom the software is furnished to do so subject to the following conditions"
    ],
    "MitNotice": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the software"
    ],
    "Gpl3Grant": [
        "this work is licensed under the gnu general public license version 3",
        "licensed under the gnu general public license version 3",
    ],
    "GplFree": [
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
        "public license as published by the free software foundation either version 3 of the license or at your "
        "option any later version"
    ],
    "GplWarranty": [
        "this program is distributed in the hope that it will be useful but without any warranty without even the "
        "implied warranty of merchantability or fitness for a particular purpose"
    ],
    "CcByNcGrant": [
        "licensed under cc by nc 4 0",
        "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    ],
    "CcByGrant": [
        "licensed under cc by 4 0",
        "this work is licensed under a creative commons attribution 4 0 international license",
    ],
    "BsdGrant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "BsdSource": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "BsdBinary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution"
    ],
    "BsdEndorse": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"
    ],
    "AllRights": ["all rights reserved"],
}

#: Rules in the order they are tried: the licence, and the identifiers that follow each other in it.
RULES = [
    ("BSD-3-Clause", "BsdGrant BsdSource BsdBinary BsdEndorse"),
    ("BSD-2-Clause", "BsdGrant BsdSource BsdBinary"),
    ("Apache-2.0", "ApacheGrant ApacheComply ApacheCopy"),
    ("Apache-2.0", "ApacheGrant"),
    ("MIT", "MitPermission MitNotice"),
    ("MIT", "MitGrant"),
    ("GPL-3.0-or-later", "GplFree GplWarranty"),
    ("GPL-3.0-or-later", "GplFree"),
    ("GPL-3.0-only", "Gpl3Grant"),
    ("CC-BY-NC-4.0", "CcByNcGrant"),
    ("CC-BY-4.0", "CcByGrant"),
    ("proprietary", "AllRights"),
]


#: One of these is in every known sentence.
STEMS = ("licen", "permi", "copyright", "redistrib", "warrant", "rights")

#: Stands between the clauses of a sentence.
CLAUSE_END = "\x1e"


def has_stem(text: Column) -> Column:
    return reduce(or_, (F.contains(F.lower(text), F.lit(stem)) for stem in STEMS))


def sentence_identifiers(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in their order.

    A sentence ends at ``. ! ?`` before white space and at the end of the text. It has
    clauses, which end at ``: ;`` before white space, at an empty line and
    at a line end that a capital follows. A known sentence is one clause or
    several in a row, as notices are wrapped at any width and also hold colons.
    Comment signs at the start of a line don't count.
    """
    variants = sorted(((s, k) for k, v in SENTENCES.items() for s in v), key=lambda x: -len(x[0]))
    known = F.create_map(*(F.lit(x) for x in chain.from_iterable(variants)))
    possible = F.filter(
        F.split(F.coalesce(text, F.lit("")), r"[.!?]++(?=\s|$)"),
        lambda s: (F.char_length(s) >= len(variants[-1][0])) & has_stem(s),
    )
    gap = f"[ {CLAUSE_END}]+"
    sought = "|".join(s.replace(" ", gap) for s, _ in variants)

    def identifiers(sentence: Column) -> Column:
        clauses = F.regexp_replace(sentence, r"[:;]++(?=\s|$)|\n[^\p{L}\p{N}\n]*+(?:\n|(?=\p{Lu}))", CLAUSE_END)
        normal = F.lower(F.regexp_replace(clauses, rf"[^\p{{L}}\p{{N}}{CLAUSE_END}]+", " "))
        found = F.regexp_extract_all(normal, F.lit(f"(?:^|{CLAUSE_END}) ?({sought})(?= ?(?:{CLAUSE_END}|$))"), F.lit(1))
        return F.transform(found, lambda s: known[F.regexp_replace(s, gap, " ")])

    return F.flatten(F.transform(possible, identifiers))


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` that has a known licence sentence:
    ``doc_id``, ``licenses`` (in rule order, each once), ``sentences`` (their
    identifiers in text order) and ``unmatched`` (identifiers that no rule used).

    Rules are tried in order and use up the sentences that they match, so that
    a part of a long licence doesn't count again as a short one. Null and
    empty texts have no licence; repeated rows are scanned each; other columns
    are ignored.
    """
    found = docs.where(has_stem(F.col("text"))).select("doc_id", sentence_identifiers(F.col("text")).alias("sentences")).where("size(sentences) > 0")
    # identifiers with a space on each side, so that one never matches inside another
    found = found.withColumn("left", F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" ")))
    names = []
    for i, (_, rule) in enumerate(RULES):
        pattern = F.lit(" " + rule.replace(" ", "  ") + " ")
        names.append(f"rule_{i}")
        found = found.withColumn(names[-1], F.contains("left", pattern)).withColumn("left", F.replace("left", pattern, F.lit("")))
    licenses = F.array_compact(F.array(*(F.when(F.col(n), F.lit(name)) for n, (name, _) in zip(names, RULES))))
    unmatched = F.filter(F.split("left", " +"), lambda x: x != "")
    return found.select("doc_id", F.array_distinct(licenses).alias("licenses"), "sentences", unmatched.alias("unmatched"))
