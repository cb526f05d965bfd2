"""Licence scans: known licence sentences, and rules over their order in a text.

Everything runs as DataFrame functions: texts are reduced to words and sentence
edges, known sentences are found whole, and the sequence of their identifiers is
matched against the rules. A rule takes the identifiers it matched, so that a
full licence text isn't reported again by a shorter rule. Licences that a text
declares in ``SPDX-License-Identifier`` lines are taken as they are written there.

Known by their texts, notices or titles are MIT, MIT-0, ISC, 0BSD, Apache-2.0, BSD with two,
three and four clauses, GPL 2 and 3, LGPL 2, 2.1 and 3, AGPL 3, MPL 1.1 and 2.0, EPL 1.0 and
2.0, BSL-1.0, Zlib, WTFPL, the Unlicense, CC0 and the six CC BY licences in versions
2.0 to 4.0. Other licences are found by their SPDX lines only.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lantern.llm.batches import whole_text

# Licence sentences by identifier, as published with the licences. <name> stands for one to forty words, and a
# sentence that begins with ... may have others before it.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-short": "Released under the MIT License.",
    "mit-short-2": "Licensed under the MIT License.",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-names": "Neither the name of <name> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3.",
    "mit-next": "The above copyright notice and this permission notice (including the next paragraph) shall be included in all copies or substantial portions of the Software.",
    "mit0-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "apache-title-2": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "apache-title-3": "Apache License Version 2.0, January 2004 https://www.apache.org/licenses/",
    "bsd-ads": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-names-2": "Neither the names of <name> nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-names-3": "Neither the name of <name> nor the names of their contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-names-4": "Neither the names of <name> nor the names of their contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-names-5": "The name of <name> may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-names-6": "The names of <name> may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-2": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "mpl2-title": "Mozilla Public License Version 2.0",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl11-title": "Mozilla Public License Version 1.1",
    "mpl11-notice": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\");",
    "epl1-title": "Eclipse Public License - v 1.0",
    "epl2-title": "Eclipse Public License - v 2.0",
    "epl1-notice": "... made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at <name>",
    "epl2-notice": "... made available under the terms of the Eclipse Public License 2.0 which is available at <name>",
    "bsl-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "bsl-notice": "Distributed under the Boost Software License, Version 1.0.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "wtfpl-title": "Do What The Fuck You Want To Public License",
    "unlicense-free": "This is free and unencumbered software released into the public domain.",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-waiver": "... has waived all copyright and related or neighboring rights to <name>",
    "cc0-waiver-2": "... have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide.",
}
# Rules in order of precedence: the licence, and the sentences that must follow each other.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-next"]),
    ("MIT-0", ["mit0-grant"]),
    ("Apache-2.0", ["apache-grant", "apache-comply"]),
    *[("BSD-4-Clause", ["bsd-grant", "bsd-ads", i]) for i in SENTENCES if i.startswith("bsd-names")],
    *[("BSD-3-Clause", ["bsd-grant", i]) for i in SENTENCES if i.startswith("bsd-names")],
    ("BSD-2-Clause", ["bsd-grant"]),
    ("Apache-2.0", ["apache-grant"]),
    ("Apache-2.0", ["apache-short"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-short-2"]),
    ("GPL-3.0-only", ["gpl3-short"]),
    ("Apache-2.0", ["apache-title"]),
    ("Apache-2.0", ["apache-title-2"]),
    ("Apache-2.0", ["apache-title-3"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-2"]),
    ("0BSD", ["0bsd-grant"]),
    ("MPL-2.0", ["mpl2-title"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-1.1", ["mpl11-title"]),
    ("MPL-1.1", ["mpl11-notice"]),
    ("EPL-1.0", ["epl1-title"]),
    ("EPL-1.0", ["epl1-notice"]),
    ("EPL-2.0", ["epl2-title"]),
    ("EPL-2.0", ["epl2-notice"]),
    ("BSL-1.0", ["bsl-title"]),
    ("BSL-1.0", ["bsl-notice"]),
    ("Zlib", ["zlib-grant"]),
    ("WTFPL", ["wtfpl-title"]),
    ("Unlicense", ["unlicense-free"]),
    ("CC0-1.0", ["cc0-title"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-waiver-2"]),
]
# Lines that name a licence.
for _licence, _names in {
    "MIT": ["MIT License"], "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License"], "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"], "ISC": ["ISC License"], "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"], "Unlicense": ["Unlicense"],
    "GPL-2.0-only": ["GNU General Public License v2.0", "GPL 2.0"], "GPL-3.0-only": ["GNU General Public License v3.0", "GPL 3.0"],
    "LGPL-2.1-only": ["GNU Lesser General Public License v2.1"], "LGPL-3.0-only": ["GNU Lesser General Public License v3.0"],
    "AGPL-3.0-only": ["GNU Affero General Public License v3.0"],
}.items():
    for _name in _names:
        _forms = {f"{_name}: {_start}": f"{_start} the {_name}." for _start in ("Released under", "Licensed under", "This project is licensed under")
                  if _name != "MIT License" or _start.startswith("This")}
        _forms[f"{_name}: see"] = f"This project is licensed under the {_name} - see the <name>"
        SENTENCES |= _forms
        RULES += [(_licence, [_form]) for _form in _forms]
# The GNU licences share their wordings: identifier, licence, name, version and date of the title.
GNU = [
    ("gpl", "GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("gpl2", "GPL-2.0", "General Public License", "2", "June 1991"),
    ("lgpl", "LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("lgpl21", "LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("lgpl2", "LGPL-2.0", "Library General Public License", "2", "June 1991"),
    ("agpl", "AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
]
for _id, _licence, _name, _version, _date in GNU:
    _terms = f"... is free software: you can redistribute it and/or modify it under the terms of the GNU {_name}"
    SENTENCES |= {
        f"{_id}-title": f"GNU {_name} Version {_version}, {_date}",
        f"{_id}-free": f"{_terms} as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.",
        f"{_id}-only": f"{_terms} as published by the Free Software Foundation, version {_version} of the License.",
        f"{_id}-only-2": f"{_terms} as published by the Free Software Foundation, either version {_version} of the License.",
        f"{_id}-only-3": f"{_terms} version {_version} as published by the Free Software Foundation.",
        f"{_id}-only-4": f"{_terms.replace('terms of', 'terms and conditions of')}, version {_version}, as published by the Free Software Foundation.",
    }
    # The text of a licence ends with the notice that grants later versions, too.
    RULES += [(f"{_licence}-or-later", [f"{_id}-title", f"{_id}-free"]), (f"{_licence}-or-later", [f"{_id}-free"])]
    RULES += [(f"{_licence}-only", [f"{_id}-{_form}"]) for _form in ("title", "only", "only-2", "only-3", "only-4")]
# So do the Creative Commons licences.
for _kind, _name in {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial", "by-nd": "Attribution-NoDerivatives",
                     "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version, _reach in {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}.items():
        _id = _kind if _version == "4.0" else f"{_kind}-{_version}"
        _full = f"{_name if _version == '4.0' else _name.replace('NoDerivatives', 'NoDerivs')} {_version} {_reach}"
        _forms = {
            f"{_id}-short": f"Licensed under CC {_kind.upper()} {_version}.",
            f"{_id}-short-2": f"... is licensed under CC {_kind.upper()} {_version}.",
            f"{_id}-long": f"... licensed under a Creative Commons {_full} License.",
            f"{_id}-long-2": f"... licensed under the Creative Commons {_full} License.",
            f"{_id}-title": f"Creative Commons {_full}",
            f"{_id}-title-2": f"{_full}",
        }
        SENTENCES |= _forms
        RULES += [(f"CC-{_kind.upper()}-{_version}", [_form]) for _form in _forms]
# Sentences end at a full stop or the like, and at a line break, which may follow a line without a full stop. A line
# break before a small letter only wraps a sentence. Each end becomes one EDGE, with all signs around it. The look
# ahead for plain letters only saves time.
EDGE = "\u2029"
NOISE = r"[^\p{L}\p{N}]"
BOUNDARY = rf"(?![A-Za-z0-9])(?<!{NOISE})(?:{NOISE}*?(?:[.!?;:]\s|{EDGE}){NOISE}*+|[^\p{{L}}\p{{N}}\n]*+\n{NOISE}*+(?!\p{{Ll}}))"
# A declared licence expression, such as (MIT OR Apache-2.0), ends with its line or before what else stands there.
_SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?\)*"
SPDX = rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_ID})*+)"


def _normalised(sentence: str) -> str:
    return re.sub(r"[\W_]+", " ", sentence.lower()).strip()


def _pattern(sentence: str) -> str:
    """Matches a known sentence however it is wrapped: an edge may also lie within it."""
    name = f"[^ {EDGE}]++(?: [^ {EDGE}]++){{0,39}}?"
    return f" {name} ".join(map(_normalised, sentence.split("<name>"))).strip().replace(" ", f"[ {EDGE}]").replace(f"[^[ {EDGE}]{EDGE}]", f"[^ {EDGE}]")


def _any_of(sentences: list[str]) -> str:
    """Matches any of the sentences, which are told apart by their first word first."""
    rests: dict[str, list[str]] = {}
    for first, edge, rest in (_pattern(s).partition(f"[ {EDGE}]") for s in sentences):
        rests.setdefault(first, []).append(edge + rest)
    return "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in rests.items())


def _table(rows: list[dict[str, str]]) -> Column:
    """An array of structs as one literal, as thousands of single ones take Spark minutes to plan."""
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{','.join(f'{k}:string' for k in rows[0])}>>")


def licence_sentences(text: Column, sentences: dict[str, str] | None = None) -> Column:
    """Identifiers of the known licence sentences of a text, in order."""
    wordings = sentences or SENTENCES
    known: dict[tuple[str, ...], str] = {}
    for name, wording in wordings.items():
        if known.setdefault(tuple(map(_normalised, wording.split("<name>"))), name) != name:
            raise ValueError(f"{name} is the same sentence as another")
    table = _table([{"name": name, "head": parts[0], "tail": parts[-1]} for parts, name in known.items()])
    words = F.regexp_replace(F.regexp_replace(text, BOUNDARY, EDGE), rf"(?![A-Za-z0-9])[^\p{{L}}\p{{N}}{EDGE}]+", " ")
    edged = F.concat(F.lit(EDGE), F.trim(F.lower(words)), F.lit(EDGE))
    inner = [w for w in wordings.values() if w.startswith("...")]
    whole = [w for w in wordings.values() if not w.startswith("...")]
    wanted = "|".join(f"{before}(?:{_any_of(some)})" for before, some in ((EDGE, whole), (f"[ {EDGE}]", inner)) if some)
    found = F.transform(F.regexp_extract_all(edged, F.lit(f"(?:{wanted})(?={EDGE})"), F.lit(0)), lambda s: F.trim(F.translate(s, EDGE, " ")))
    return F.transform(found, lambda s: F.filter(table, lambda k: F.startswith(s, k["head"]) & F.endswith(s, k["tail"]))[0]["name"])


def declared_licences(text: Column) -> Column:
    """Licences named in the ``SPDX-License-Identifier`` lines of a text, in order; exceptions stay with their licence."""
    named = F.transform(F.regexp_extract_all(text, F.lit(SPDX), F.lit(1)), lambda s: F.split(F.translate(s, "()", ""), r"\s+(?:AND|OR)\s+"))
    return F.array_distinct(F.flatten(named))


def matched_rules(ids: Column, rules: list[tuple[str, list[str]]] | None = None) -> Column:
    """Licences whose rules match a sequence of sentence identifiers, in order of the rules."""
    steps = _table([{"licence": name, "wanted": "".join(f"<{i}>" for i in wanted)} for name, wanted in rules or RULES])
    start = F.struct(F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">")).alias("rest"), F.array().cast("array<string>").alias("found"))
    take = lambda state, rule: F.when(
        F.contains(state["rest"], rule["wanted"]),
        F.struct(F.replace(state["rest"], rule["wanted"], F.lit("|")).alias("rest"), F.array_append(state["found"], rule["licence"]).alias("found")),
    ).otherwise(state)
    return F.array_distinct(F.aggregate(steps, start, take, lambda state: state["found"]))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, ``licences`` and the recognised ``sentences`` of every whole text.

    Declared licences follow those that sentences show. Texts without a licence,
    null and empty ones have empty arrays. Repeated rows stay, an empty table
    gives an empty result, other columns are left out.
    """
    text = whole_text(text_col)
    found = docs.select(F.col(id_col).alias("id"), licence_sentences(text).alias("sentences"), declared_licences(text).alias("declared"))
    shown = F.when(F.size("sentences") > 0, matched_rules(F.col("sentences"))).otherwise(F.array().cast("array<string>"))
    return found.select(F.col("id").alias(id_col), F.array_union(shown, F.col("declared")).alias("licences"), "sentences")
