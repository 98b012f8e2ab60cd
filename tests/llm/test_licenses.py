import re

from weekcast.llm import licenses

MIT = """My tool
The MIT License (MIT)

Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions are met:
#
# 1. Redistributions of source code must retain the above copyright notice, this
#    list of conditions and the following disclaimer.
# 2. Redistributions in binary form must reproduce the above copyright notice,
#    this list of conditions and the following disclaimer in the documentation
#    and/or other materials provided with the distribution.
"""


def test_licenses_of_texts(spark):
    cases = {
        "Some prose. Nothing about terms.": [],
        "A line.\nReleased under the MIT License.\nMore text, of a kind.": ["MIT"],
        "A title\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under the Apache License, Version 2.0.\nThis work is licensed under the GNU General Public License,"
        " version 3.": ["Apache-2.0", "GPL-3.0-only"],
        MIT: ["MIT"],
        BSD: ["BSD-2-Clause"],
        BSD + MIT: ["MIT", "BSD-2-Clause"],
        "// This Source Code Form is subject to the terms of the Mozilla Public\n// License, v. 2.0.": ["MPL-2.0"],
        "The license of a driver was found.": [],
        "All rights reserved.": [],
        "": [],
        "x " * 200_000 + ". MIT License": ["MIT"],
    }
    rows = [(i, t, "old") for i, t in enumerate(cases)] + [(99, None, "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, licenses string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(docs).collect()}
    assert got == dict(enumerate(cases.values())) | {99: []}
    assert licenses.find_licenses(docs.where("false")).count() == 0


def test_licenses_of_named_owners_and_works(spark):
    endorse = (
        "# 3. Neither the name of {} nor the names of its\n#    contributors may be used to endorse or promote products"
        " derived from\n#    this software without specific prior written permission.\n"
    )
    gnu = (
        "{} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by"
        " the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
    )
    cases = {
        BSD + endorse.format("Google Inc."): ["BSD-3-Clause"],
        BSD + endorse.format("the St. Example Hospital"): ["BSD-3-Clause"],
        gnu.format("This library", ";", "Lesser General Public License", ";", "2.1"): ["LGPL-2.1-or-later"],
        gnu.format("Frobnicator", ":", "Affero General Public License", ",", "3"): ["AGPL-3.0-or-later"],
        gnu.format("This program", ";", "General Public License", ";", "2"): ["GPL-2.0-or-later"],
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License version 2 as published by the Free Software Foundation.": ["GPL-2.0-only"],
        "To the extent possible under law, Jo Doe has waived all copyright and related or neighboring rights to"
        " Frobnicator.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Frobnicator is released under the BSD 3-Clause License.": ["BSD-3-Clause"],
        "The driver is licensed under state law.": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.find_licenses(docs).collect()}
    assert got == dict(enumerate(cases.values()))


def test_licenses_named_in_tags_lists_and_longer_sentences(spark):
    cases = {
        "// SPDX-License-Identifier: MIT\n// Copyright 2020 Someone\nint main;": ["MIT"],
        "/* SPDX-License-Identifier: GPL-2.0+ */": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause)": ["BSD-3-Clause", "GPL-2.0-only"],
        "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
        "This project is licensed under the MIT license - see the LICENSE file for details.": ["MIT"],
        "Frobnicator is licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "Licensed under the GNU General Public License, version 3 or later.": ["GPL-3.0-or-later"],
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "The photos are licensed under CC BY-NC-ND 4.0.": ["CC-BY-NC-ND-4.0"],
        "It was released under the terms of a treaty or the like.": [],
        "The plumber is licensed under state and federal law, see the annex.": [],
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    got = {r.doc_id: sorted(r.licenses) for r in licenses.find_licenses(docs).collect()}
    assert got == dict(enumerate(cases.values()))


def test_every_rule_is_reached_by_the_sentences_it_names(spark):
    wordings = dict(reversed(licenses.SENTENCES))
    cases = [(i, name, "\n\n".join(wordings[s] for s in ids)) for i, (name, ids) in enumerate(licenses.RULES)]
    docs = spark.createDataFrame(cases, "rule int, name string, text string")
    assert [r.name for r in licenses.find_licenses(docs).where("licenses != array(name)").collect()] == []


def test_hint_covers_every_sentence_and_rules_use_known_ones():
    assert all(re.search(licenses._HINT, wording) for _, wording in licenses.SENTENCES)
    known = {name for name, _ in licenses.SENTENCES}
    assert all(known.issuperset(ids) for _, ids in licenses.RULES)
