"""Licences that texts state, recognised by their sentences.

Sentences are normalised to lower-case words and looked up among known licence sentences.
What a text holds of them, in order, is a sequence of identifiers, and each licence has rules:
sequences that state it.  Texts are split both at line ends and across them, so wrapped
notices are found as well as one-line ones.  A line without words and a copyright line end a
sentence in either split, as notices stand below headings that have no full stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.common import documents

# Known licence sentences, as published with the licences; case, signs and wrapping don't matter.
SENTENCES = {
    "apache-2": "Licensed under the Apache License, Version 2.0",
    "apache-2-the": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-comply": "you may not use this file except in compliance with the License",
    "mit": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-this": "This project is licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
                 "this software and associated documentation files (the \"Software\"), to deal in "
                 "the Software without restriction, including without limitation the rights to "
                 "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
                 "the Software, and to permit persons to whom the Software is furnished to do so, "
                 "subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all "
                  "copies or substantial portions of the Software",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU General "
                   "Public License as published by the Free Software Foundation, either version 3 "
                   "of the License, or (at your option) any later version",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General "
                 "Public License as published by the Free Software Foundation",
    "gpl-2-later": "either version 2 of the License, or (at your option) any later version",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4": "Licensed under CC BY 4.0",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0",
    "cc-by-4-this": "This work is licensed under a Creative Commons Attribution 4.0 International "
                    "License",
    "bsd-use": "Redistribution and use in source and binary forms, with or without modification, "
               "are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this "
                  "list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this "
                  "list of conditions and the following disclaimer in the documentation and/or "
                  "other materials provided with the distribution",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must "
                       "display the following acknowledgement",
    "bsd-endorse": "may be used to endorse or promote products derived from this software without "
                   "specific prior written permission",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

# Sequences of sentences that state a licence, by its short identifier.
RULES = [
    ("Apache-2.0", ["apache-2"]), ("Apache-2.0", ["apache-2-the", "apache-comply"]),
    ("MIT", ["mit"]), ("MIT", ["mit-licensed"]), ("MIT", ["mit-this"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("GPL-3.0-only", ["gpl-3"]), ("GPL-3.0-or-later", ["gpl-free", "gpl-3-later"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-terms", "gpl-2-later"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]), ("CC-BY-4.0", ["cc-by-4"]), ("CC-BY-4.0", ["cc-by-4-this"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]), ("BSD-2-Clause", ["bsd-use", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-4-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorse"]),
    ("MPL-2.0", ["mpl-2"]),
]

# Every rule has a sentence with one of these words; texts without any are not split.
TRIGGERS = "(?i)licen[sc]ed?|permi(?:tted|ssion)|copyright|redistribut|free software" \
           "|advertising materials"
LINE_END = r"\r\n|[\r\n]"
# A full stop or colon ends a sentence before white space or the end, a semicolon anywhere; the
# full stop of "v. 2.0" doesn't.
SENTENCE_END = r"(?!(?<=\b[vV])\.\s+\d)[.:!?]+(?=\s|$)|;|\*/"
# A line without words, such as a blank one or a lone comment sign, with the line ends around it.
EMPTY_LINE = r"(?>\r\n|[\r\n])[^\p{L}\p{N}\r\n]*+(?:\r\n|[\r\n])"
# A line that only names a year and holders, whose initials and addresses may have full stops.
COPYRIGHT_LINE = (r"(?im)^([^\w\r\n]*+copyright\W+(?:c\W+)?\d{4}"
                  r"(?![^\r\n]*?(?:[;!?]|(?<!\b\p{L})\.(?!\S)|:(?!\S)))[^\r\n]*+)$")
# Conditions that name a holder or are told apart by their first words, however they are wrapped.
CONDITIONS = {
    "bsd-advertising": r"(?i)\ball\W+advertising\W+materials\W+mentioning\b",
    "bsd-endorse": r"(?i)\bmay\W+(?:not\W+)?be\W+used\W+to\W+endorse\W+or\W+promote\b",
}


def normalised(sentence: Column) -> Column:
    """Lower-case words and numbers, joined by one space."""
    return F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def _plain(sentence: str) -> str:
    words = "".join(c if c.isascii() and c.isalnum() else " " for c in sentence.lower())
    return " ".join(words.split())


def _known_parts() -> dict[str, str]:
    """Normalised sentence to identifier."""
    return {_plain(sentence): name for name, sentence in SENTENCES.items()}


def _sequence(text: Column) -> Column:
    """The identifiers of the known sentences in ``text``, in order."""
    known = F.create_map(*[F.lit(x) for pair in _known_parts().items() for x in pair])
    parts = F.transform(F.split(text, SENTENCE_END), lambda s: F.element_at(known, normalised(s)))
    return F.filter(parts, lambda name: name.isNotNull())


def _marked(text: Column) -> Column:
    """``text`` with each of the ``CONDITIONS`` and copyright lines as sentences of their own."""
    for name, words in CONDITIONS.items():
        text = F.regexp_replace(text, words, f". {SENTENCES[name]}. ")
    return F.regexp_replace(text, COPYRIGHT_LINE, "$1. ")


def _states(sequence: Column, names: list[str]) -> Column:
    """Whether ``sequence`` holds ``names`` other than as the beginning of a longer rule."""
    size = len(names)
    longer = [rule[size] for _, rule in RULES if len(rule) > size and rule[:size] == names]
    if not longer:
        return sequence.contains(f",{','.join(names)},")
    return sequence.rlike(f",{','.join(names)},(?!(?:{'|'.join(longer)}),)")


def find_licenses(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, licenses, sentences)`` per row: the licences stated, and the sentences known.

    ``licenses`` is sorted and without repeats; ``sentences`` keeps the order of the text.  Null
    and empty texts state none.  A sentence of a rule that stands without the others states
    nothing.  Repeated rows each return a row; an empty table gives an empty result.
    """
    text = F.col(text_col)
    marked = _marked(text)
    by_line = _sequence(F.regexp_replace(marked, LINE_END, ". "))
    wrapped = _sequence(F.regexp_replace(F.regexp_replace(marked, EMPTY_LINE, ". "), LINE_END, " "))
    none = F.expr("cast(array() as array<string>)")
    split = df.select(F.col(id_col).cast("long").alias("id"), F.when(
        text.rlike(TRIGGERS), F.array(by_line, wrapped)).otherwise(F.array(none, none))
        .alias("found"))
    lines = [F.concat(F.lit(","), F.array_join(F.get("found", F.lit(i)), ","), F.lit(","))
             for i in (0, 1)]
    stated = [F.when(_states(lines[0], names) | _states(lines[1], names), F.lit(name))
              for name, names in RULES]
    longer = F.size(F.get("found", F.lit(1))) > F.size(F.get("found", F.lit(0)))
    return split.select("id", F.array_sort(F.array_distinct(F.array_compact(F.array(*stated))))
                        .alias("licenses"),
                        F.when(longer, F.get("found", F.lit(1))).otherwise(
                            F.get("found", F.lit(0))).alias("sentences"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states, with the sentences that state them."""
    return find_licenses(documents(spark, folder)).withColumnRenamed("id", "doc_id")
