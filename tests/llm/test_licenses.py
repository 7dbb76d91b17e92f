"""Licence notices in one line, wrapped, incomplete and absent."""

from __future__ import annotations

import re

from barflow.llm import licenses
from tests.llm.rows import documents, odd_texts, table

MIT = f"{licenses.SENTENCES['mit-grant']}:\n\n{licenses.SENTENCES['mit-notice']}.\n"


def wrapped(text: str) -> str:
    return re.sub(r"(.{30,50}) ", r"\1\n# ", text)


CASES = {
    100: ("words before.\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
    101: ("no full stop before\nReleased under the MIT License", ["MIT"]),
    102: (MIT, ["MIT"]), 103: (wrapped(MIT), ["MIT"]),
    104: (licenses.SENTENCES["mit-grant"], []),
    105: ("This program is free software: " + licenses.SENTENCES["gpl-3-later"] + ".",
          ["GPL-3.0-or-later"]),
    106: ("This program is free software; " + wrapped(
        f"{licenses.SENTENCES['gpl-terms']}; {licenses.SENTENCES['gpl-2-later']}."),
          ["GPL-2.0-or-later"]),
    107: ("LICENSED UNDER CC BY-NC 4.0. Then: Released under the MIT License!",
          ["CC-BY-NC-4.0", "MIT"]),
    108: ("The licence of the pub was licensed under no such terms.", []),
    109: ("// " + licenses.SENTENCES["apache-2-the"] + ";\n// "
          + licenses.SENTENCES["apache-comply"] + ".\n", ["Apache-2.0"]),
    110: (licenses.SENTENCES["apache-comply"] + ". " + licenses.SENTENCES["apache-2-the"], []),
}


# Licences and notices as they are published, under headings made up for the test.
PUBLISHED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.
""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
""",
}
PUBLISHED["BSD-3-Clause"] = PUBLISHED["BSD-2-Clause"] + """
3. Neither the name of Example Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
PUBLISHED["BSD-4-Clause"] = PUBLISHED["BSD-2-Clause"] + """
3. All advertising materials mentioning features or use of this software must
   display the following acknowledgement:
     This product includes software developed by the Example project.

4. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software without
   specific prior written permission.
"""


def test_published_layouts(spark):
    texts, names = {}, {}
    for name, notice in PUBLISHED.items():
        headed = f"The title\n\nCopyright (c) 2020 J. Doe\n\n{notice}\nTHE SOFTWARE IS PROVIDED"
        for text in (headed, headed.replace("\n", "\r\n"), headed.replace("Doe\n\n", "Doe\n"),
                     re.sub("(?m)^", "# ", headed), f"/*\n{re.sub('(?m)^', ' * ', headed)}\n */\n",
                     headed.replace("\n\n", "\0").replace("\n", " ").replace("\0", "\n\n")):
            names[len(texts)] = [name]
            texts[len(texts)] = text
    names[len(texts)] = ["BSD-2-Clause", "BSD-3-Clause"]
    texts[len(texts)] = PUBLISHED["BSD-2-Clause"] + "\n" + PUBLISHED["BSD-3-Clause"]
    got = licenses.find_licenses(documents(spark, texts)).collect()
    assert {r["id"]: r["licenses"] for r in got} == names


def test_a_copyright_line_may_name_any_number_of_holders(spark):
    held = "Copyright (c) 2020 " + ", ".join(f"J. Doe{i} <doe{i}@example.org>" for i in range(5000))
    got = licenses.find_licenses(documents(spark, {1: f"{held}\n{PUBLISHED['MIT']}"})).collect()
    assert got[0]["licenses"] == ["MIT"]


def test_notices(spark):
    texts = {i: t for i, (t, _) in CASES.items()} | odd_texts()
    got = {r["id"]: r["licenses"] for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert got == {i: CASES[i][1] if i in CASES else [] for i in texts}


def test_every_known_sentence_passes_the_trigger():
    pattern = re.compile(licenses.TRIGGERS.removeprefix("(?i)"), re.IGNORECASE)
    assert all(pattern.search(sentence) for sentence in licenses.SENTENCES.values())
    assert {name for _, names in licenses.RULES for name in names} == set(licenses.SENTENCES)


def test_odd_tables(spark):
    df = table(spark, [(None, CASES[100][0], 1), (1, None, 2), (1, None, 2)],
               "doc_id long, text string, found int")
    assert sorted(len(r["licenses"]) for r in licenses.find_licenses(df).collect()) == [0, 0, 1]
    assert licenses.find_licenses(df.limit(0)).collect() == []
