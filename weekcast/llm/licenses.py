"""Licences named or quoted in documents, recognised sentence by sentence.

Known licence sentences have identifiers. A text becomes the sequence of the
identifiers of its sentences, and ordered rules say which sequences make up
which licence; what one rule has used, later rules no longer see. Everything is
column expressions, and texts without any of the words that all known sentences
contain are done after one search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Identifier, name and version of the GNU licences.
_GNU = (
    ("gpl-2", "General Public License", "2"),
    ("gpl-3", "General Public License", "3"),
    ("lgpl-2", "Library General Public License", "2"),
    ("lgpl-2.1", "Lesser General Public License", "2.1"),
    ("lgpl-3", "Lesser General Public License", "3"),
    ("agpl-3", "Affero General Public License", "3"),
)
_FREE = "This program is free software: you can redistribute it and/or modify it under the terms of the"
#: Terms of the Creative Commons licences, short and long, and their versions.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _gnu_titles(name: str, kind: str, version: str) -> list[str]:
    """What a GNU licence is called, with and without the ``.0`` of whole versions."""
    short = name.split("-")[0].upper()
    numbers = dict.fromkeys((version, version if "." in version else f"{version}.0"))
    return [f"{title}{number}" for number in numbers for title in (f"GNU {kind}, version ", f"GNU {kind} v", f"{short} ", f"{short}v", f"{short} v")]


#: What licences are called where a text says only that it is under one.
_TITLES = {
    "mit-name": ("MIT License",),
    "bsd-2-name": ("BSD 2-Clause License", "Simplified BSD License"),
    "bsd-3-name": ("BSD 3-Clause License", "New BSD License", "Modified BSD License"),
    "bsd-4-name": ("BSD 4-Clause License", "Original BSD License"),
    "0bsd-name": ("0BSD License", "Zero-Clause BSD License"),
    "isc-name": ("ISC License",),
    "zlib-name": ("Zlib License",),
    "apache-2-name": ("Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License"),
    "mpl-2-name": ("Mozilla Public License 2.0", "Mozilla Public License, Version 2.0", "Mozilla Public License v2.0", "MPL 2.0"),
    "epl-2-name": ("Eclipse Public License 2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v2.0", "EPL 2.0"),
    "bsl-1-name": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "BSL 1.0"),
    "unlicense-name": ("Unlicense",),
    "cc0-name": ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal License"),
    **{
        f"{name}-{form}": tuple(
            f"{title}{end}" for title in _gnu_titles(name, kind, version) for end in ends
        )
        for name, kind, version in _GNU
        for form, ends in (("name", ("", " only")), ("later", (" or later", " or any later version", " or newer")))
    },
    **{
        f"cc-{terms.lower()}-{number}-name": (
            f"CC {terms} {number}",
            *(f"Creative Commons {name} {number} {scope}".rstrip() for scope in ("International", "Unported", "Generic", "")),
        )
        for terms, name in _CREATIVE_COMMONS
        for number in _CC_VERSIONS
    },
}

#: Identifier and wording of known sentences; one identifier can have several wordings.
SENTENCES = (
    ("mit-name", "Released under the MIT License."),
    ("mit-name", "Licensed under the MIT License."),
    ("mit-name", "This project is licensed under the MIT License."),
    ("mit-name", "The MIT License (MIT)"),
    ("mit-name", "MIT License"),
    (
        "mit-grant",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:",
    ),
    (
        "mit-notice",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions"
        " of the Software.",
    ),
    (
        "isc-grant",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "bsd-grant",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:",
    ),
    (
        "bsd-source",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer.",
    ),
    (
        "bsd-binary",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
        " following disclaimer in the documentation and/or other materials provided with the distribution.",
    ),
    (
        "bsd-endorse",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission.",
    ),
    ("apache-2-name", "Licensed under the Apache License, Version 2.0."),
    ("apache-2-name", "This project is licensed under the Apache License 2.0."),
    (
        "apache-2-notice",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License.",
    ),
    ("gpl-3-name", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-3-name", "Licensed under the GNU General Public License v3.0."),
    (
        "gpl-3-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or (at your"
        " option) any later version.",
    ),
    (
        "gpl-2-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation; either version 2 of the License, or (at your"
        " option) any later version.",
    ),
    (
        "mpl-2-notice",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("all-rights", "All rights reserved."),
    (
        "bsd-endorse",
        "The name of the author may not be used to endorse or promote products derived from this software without"
        " specific prior written permission.",
    ),
    (
        "bsd-advertise",
        "All advertising materials mentioning features or use of this software must display the following"
        " acknowledgement:",
    ),
    (
        "isc-grant",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "0bsd-grant",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted.",
    ),
    (
        "zlib-grant",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
        " alter it and redistribute it freely, subject to the following restrictions:",
    ),
    ("unlicense-grant", "This is free and unencumbered software released into the public domain."),
    ("cc0-waiver", "To the extent possible under law, the owner has waived all copyright"),
    (
        "cc0-waiver",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights"
        " to this software to the public domain worldwide.",
    ),
    ("cc0-name", "CC0 1.0 Universal"),
    *(
        (f"{name}-later", f"{_FREE} GNU {kind} as published by the Free Software Foundation, either version {version} of"
         " the License, or (at your option) any later version.")
        for name, kind, version in _GNU
    ),
    *(
        (f"{name}-only", f"{_FREE} GNU {kind} {wording}")
        for name, kind, version in _GNU
        for wording in (
            f"as published by the Free Software Foundation, version {version} of the License.",
            f"as published by the Free Software Foundation, version {version}.",
            f"version {version} as published by the Free Software Foundation.",
            f"version {version} only, as published by the Free Software Foundation.",
        )
    ),
    *((name, f"Licensed under the {title}.") for name, titles in _TITLES.items() for title in titles),
)

#: Licence and the consecutive sentences that make it up; the first rules are tried first.
RULES = (
    ("MIT", ("mit-name", "mit-grant", "mit-notice")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertise", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-2-notice",)),
    ("Apache-2.0", ("apache-2-name",)),
    ("GPL-3.0-or-later", ("gpl-3-later",)),
    ("GPL-2.0-or-later", ("gpl-2-later",)),
    ("GPL-3.0-only", ("gpl-3-name",)),
    ("MPL-2.0", ("mpl-2-notice",)),
    *((f"CC-{terms}-{number}", (f"cc-{terms.lower()}-{number}-name",)) for terms, _ in _CREATIVE_COMMONS for number in _CC_VERSIONS),
    ("MIT", ("mit-name",)),
    ("BSD-4-Clause", ("bsd-4-name",)),
    ("0BSD", ("0bsd-name",)),
    ("Zlib", ("zlib-name",)),
    ("BSD-2-Clause", ("bsd-2-name",)),
    ("BSD-3-Clause", ("bsd-3-name",)),
    ("ISC", ("isc-name",)),
    ("0BSD", ("0bsd-grant",)),
    ("Zlib", ("zlib-grant",)),
    ("MPL-2.0", ("mpl-2-name",)),
    ("EPL-2.0", ("epl-2-name",)),
    ("BSL-1.0", ("bsl-1-name",)),
    ("Unlicense", ("unlicense-grant",)),
    ("Unlicense", ("unlicense-name",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC0-1.0", ("cc0-name",)),
    ("GPL-2.0-only", ("gpl-2-only",)),
    ("GPL-2.0-only", ("gpl-2-name",)),
    ("GPL-3.0-only", ("gpl-3-only",)),
    *(
        (f"{licence}-{'or-later' if form == 'later' else 'only'}", (f"{name}-{form}",))
        for name, licence in (
            ("lgpl-2", "LGPL-2.0"),
            ("lgpl-2.1", "LGPL-2.1"),
            ("lgpl-3", "LGPL-3.0"),
            ("agpl-3", "AGPL-3.0"),
        )
        for form in ("later", "only", "name")
    ),
)

#: Every known sentence contains one of these.
_HINT = r"(?i)licen[sc]e|permi(?:ssion|tted)|redistribution|endorse|all rights reserved|advertising|public domain|waived|cc0"
#: Sentences end at a sign before a capital, at an empty line, and before an item of a list.
_SENTENCE_END = r"(?<=[.:!?])\s+(?=[^\p{Ll}\p{N}])|\n\s*\n|\s*\n\s*(?=[(]?[0-9a-z][.)]\s)"
#: Comment signs at the start of a line.
_MARGIN = r"(?m)^[ \t]*(?:[#*;]+|//+|/\*+|--)[ \t]*"
#: An owner's name can have full stops, so it is replaced before a text is split into sentences.
_OWNER = r"(?is)\bneither\s+the\s+names?\s+of\s.{1,300}?\snor\s+the\s+names?\s+of\s+(?:\w+\s+){0,2}?contributors\b"
_ANY_OWNER = "Neither the name of the copyright holder nor the names of its contributors"
#: Tags that name licences by their short identifiers read as sentences; they can stand anywhere in a comment.
_TAG = r"(?i)SPDX-License-Identifier:[ \t]*([\w.() \t-]+)"
#: A plus sign after a GNU version allows later ones.
_PLUS = r"(?i)\b([al]?gpl[- ]?v?\d(?:\.\d)?)\+"
#: Between the names of several licences, but not before "or later" and the like.
_BETWEEN = r" (?:or|and) (?!(?:any )?(?:later|newer|greater|above)\b)(?:the )?"
_UNDER = "licensed under "
#: Parts that differ with the owner or the work, in normalised sentences, and the form they are looked up in.
_VARIANTS = (
    (r"^.{1,100}? is free software you can redistribute it", "this program is free software you can redistribute it"),
    (
        r"^(?:.{1,100}? (?:is|are) )?(?:licensed|released|distributed|available) under (?:the terms of )?(?:(?:either|both)(?: of)? )?(?:the |an? )?",
        _UNDER,
    ),
    (r"^(licensed under .{1,300}?) (?:please )?(?:see|refer to|at your option)\b.*", "$1"),
    (r"^(licensed under .{1,100}?) licen[sc]e$", "$1"),
    (
        r"^to the extent possible under law .{1,200}? has waived all copyright.*",
        "to the extent possible under law the owner has waived all copyright",
    ),
)


def normalised(sentence: Column) -> Column:
    """Lower-case words and numbers only, without the number of a list item and the names of owner and work."""
    bare = F.regexp_replace(F.lower(sentence), r"^\s*[(]?[0-9a-z][.)]\s", "")
    words = F.btrim(F.regexp_replace(bare, r"[^\p{L}\p{N}]+", " "))
    for variant, known in _VARIANTS:
        words = F.regexp_replace(words, variant, known)
    return words


def _known_sentences(spark: SparkSession) -> Column:
    """A map of normalised sentences to identifiers, as one constant."""
    lines = F.explode(F.split(F.lit("\n".join(f"{name}\t{wording}" for name, wording in SENTENCES)), "\n"))
    pairs = spark.range(1).select(lines.alias("line")).select(
        normalised(F.substring_index("line", "\t", -1)).alias("sentence"), F.substring_index("line", "\t", 1).alias("name")
    )
    # Some wordings are the same once normalised.
    return F.str_to_map(F.lit("\n".join("\t".join(r) for r in pairs.distinct().collect())), F.lit("\n"), F.lit("\t"))


def _identifiers(sentence: Column, known: Column) -> Column:
    """The sentence's identifier, that of its last line where a heading precedes it, or those of the licences it lists."""
    whole, last_line = normalised(sentence), normalised(F.substring_index(sentence, "\n", -1))
    one = F.coalesce(F.try_element_at(known, whole), F.try_element_at(known, last_line))
    listed = F.when(last_line.startswith(_UNDER), last_line).when(whole.startswith(_UNDER), whole)
    names = F.split(F.substring(listed, len(_UNDER) + 1, 1000), _BETWEEN)
    each = F.transform(names, lambda n: F.try_element_at(known, normalised(F.concat(F.lit(_UNDER), n))))
    return F.when(one.isNotNull(), F.array(one)).otherwise(F.coalesce(F.array_compact(each), F.array().cast("array<string>")))


def _match_rules(identifiers: Column) -> Column:
    """Licences in the order of the rules, with the identifiers that no rule has used."""
    rules = F.array(
        *(F.struct(F.lit(name).alias("name"), F.lit(f" {'  '.join(ids)} ").alias("ids")) for name, ids in RULES)
    )
    text = F.array_join(F.transform(identifiers, lambda i: F.concat(F.lit(" "), i, F.lit(" "))), "")
    start = F.struct(text.alias("left"), F.array().cast("array<string>").alias("found"))
    return F.aggregate(
        rules,
        start,
        lambda acc, rule: F.when(
            F.contains(acc["left"], rule["ids"]),
            F.struct(
                F.replace(acc["left"], rule["ids"], F.lit(" | ")).alias("left"),
                F.array_union(acc["found"], F.array(rule["name"])).alias("found"),
            ),
        ).otherwise(acc),
    )


def find_licenses(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``license_sentences`` (identifiers in order) and ``licenses`` (each once).

    Both are empty for texts that are null or have no known sentence. Existing
    columns of these names are replaced; repeated rows are kept.
    """
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("license_sentences", "licenses")]
    none = F.array().cast("array<string>")
    bare = F.regexp_replace(F.regexp_replace(F.col(text), _MARGIN, ""), _OWNER, _ANY_OWNER)
    tagged = F.regexp_replace(F.regexp_replace(bare, _PLUS, "$1-or-later"), _TAG, "\n\nLicensed under $1\n\n")
    sentences = F.split(tagged, _SENTENCE_END)
    known = _known_sentences(documents.sparkSession)
    identifiers = F.flatten(F.transform(sentences, lambda s: _identifiers(s, known)))
    found = documents.select(
        *kept, F.when(F.col(text).rlike(_HINT), identifiers).otherwise(none).alias("license_sentences")
    )
    licenses = F.when(F.size("license_sentences") > 0, _match_rules(F.col("license_sentences"))["found"])
    return found.withColumn("licenses", F.coalesce(licenses, none))
