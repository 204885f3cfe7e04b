"""Recognise licences by their sentences.

Wherever a text has the words of a sentence that a licence or a licence notice
is known to contain, it gets that sentence's identifier, whatever the line breaks
and punctuation. The sequence of identifiers is then matched against ordered
rules, one or more per licence: at each place the longest rule that fits names
the licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Sentences of well-known licences and notices.
SENTENCES = {
    "mit-released": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                 "copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                   "or promote products derived from this software without specific prior written permission.",
    "apache-2-short": "Licensed under the Apache License, Version 2.0.",
    "apache-2-notice": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-2-comply": "you may not use this file except in compliance with the License.",
    "gpl-3-work": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-3-work-later": "This work is licensed under the GNU General Public License, version 3 or later.",
    "gpl-3-work-option": "This work is licensed under the GNU General Public License, version 3, or (at your option) "
                         "any later version.",
    "gpl-free": "This program is free software:",
    "gpl-3-later": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                   "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                   "any later version.",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                 "published by the Free Software Foundation;",
    "gpl-2-later": "either version 2 of the License, or (at your option) any later version.",
    "gpl-2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 "
                  "as published by the Free Software Foundation",
    "gpl-2-only-of": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                     "published by the Free Software Foundation; version 2 of the License",
    "lgpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                  "published by the Free Software Foundation;",
    "gpl-2.1-later": "either version 2.1 of the License, or (at your option) any later version.",
    "version-3-later": "either version 3 of the License, or (at your option) any later version.",
    "agpl-terms": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                  "published by the Free Software Foundation,",
    "epl-1": "made available under the terms of the Eclipse Public License v1.0",
    "epl-2": "made available under the terms of the Eclipse Public License 2.0",
    "epl-2-v": "made available under the terms of the Eclipse Public License v. 2.0",
    "epl-2-v2": "made available under the terms of the Eclipse Public License v2.0",
    "mpl-2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc-by-4": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-4": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-4": "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "cc-by-nd-4": "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    "cc-by-nc-sa-4": "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    "cc-by-nc-nd-4": "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    "cc-by-4-short": "Licensed under CC BY 4.0.",
    "cc-by-sa-4-short": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-nd-4-short": "Licensed under CC BY-ND 4.0.",
    "cc-by-nc-sa-4-short": "Licensed under CC BY-NC-SA 4.0.",
    "cc-by-nc-nd-4-short": "Licensed under CC BY-NC-ND 4.0.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "all-rights": "All rights reserved.",
}

#: Licences (SPDX names where there are any) and the sentences that show them, in order.
RULES = [
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("Apache-2.0", ["apache-2-short"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("Apache-2.0", ["apache-2-notice", "apache-2-comply"]),
    ("GPL-3.0-only", ["gpl-3-work"]),
    ("GPL-3.0-or-later", ["gpl-3-work-later"]),
    ("GPL-3.0-or-later", ["gpl-3-work-option"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-3-later"]),
    ("GPL-2.0-or-later", ["gpl-terms", "gpl-2-later"]),
    ("GPL-2.0-only", ["gpl-2-only"]),
    ("GPL-2.0-only", ["gpl-2-only-of"]),
    ("LGPL-2.1-or-later", ["lgpl-terms", "gpl-2.1-later"]),
    ("LGPL-3.0-or-later", ["lgpl-terms", "version-3-later"]),
    ("AGPL-3.0-or-later", ["agpl-terms", "version-3-later"]),
    ("EPL-1.0", ["epl-1"]),
    ("EPL-2.0", ["epl-2"]),
    ("EPL-2.0", ["epl-2-v"]),
    ("EPL-2.0", ["epl-2-v2"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-terms", "gpl-2-later"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("Unlicense", ["unlicense"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-4.0", ["cc-by-4-short"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-short"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-short"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-4"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-4-short"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-4"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-4-short"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd-4"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd-4-short"]),
    ("CC0-1.0", ["cc0"]),
    ("all-rights-reserved", ["all-rights"]),
]

#: Source files often name their licence in a line of its own.
SPDX_LINES = {f"spdx-{name}": name for name, _ in RULES if name != "all-rights-reserved"}
SENTENCES |= {sentence: f"SPDX-License-Identifier: {name}" for sentence, name in SPDX_LINES.items()}
RULES += [(name, [sentence]) for sentence, name in SPDX_LINES.items()]

#: Stands in most licence texts too, so it only counts where no licence is found.
WITHOUT_LICENCE = "all-rights-reserved"

WORDS = re.compile(r"[^\W_]+")


def normalised(sentence: str) -> str:
    return " ".join(WORDS.findall(sentence.lower()))


class LicenceRules:
    """Looks up sentences and matches rules; both tables can be replaced."""

    def __init__(self, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES):
        self.known = {normalised(text): name for name, text in sentences.items()}
        self.rules = sorted(rules, key=lambda rule: -len(rule[1]))

    def sentence_ids(self, text: str) -> list[str]:
        """Identifiers of the known sentences, in order; of those that overlap, the first and longest.

        A sentence after the word "not" says the opposite and is left out.
        """
        words = f" {normalised(text)} "
        places = []
        for sentence, name in self.known.items():
            at = words.find(f" {sentence} ")
            while at >= 0:
                if not words.endswith(" not", 0, at):
                    places.append((at, -len(sentence), name))
                at = words.find(f" {sentence} ", at + 1)
        found, end = [], 0
        for at, size, name in sorted(places):
            if at >= end:
                found.append(name)
                end = at + 1 - size
        return found

    def licences(self, ids: list[str]) -> list[str]:
        """The licences that the sequence shows, each once; sentences that fit no rule show none."""
        found, at = [], 0
        while at < len(ids):
            rule = next((r for r in self.rules if ids[at:at + len(r[1])] == r[1]), (None, [None]))
            found += [rule[0]] if rule[0] and rule[0] not in found else []
            at += len(rule[1])
        return [name for name in found if name != WITHOUT_LICENCE] or found


def scan_licences(text: Column, rules: LicenceRules | None = None) -> Column:
    """A struct of ``sentences`` (identifiers in order, repeats included) and ``licences``; both empty for a null text."""
    own = rules or LicenceRules()

    @F.pandas_udf("sentences array<string>, licences array<string>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids = [own.sentence_ids(text) for text in texts]
            yield pd.DataFrame({"sentences": ids, "licences": [own.licences(each) for each in ids]})

    return scanned(F.coalesce(text, F.lit("")))
