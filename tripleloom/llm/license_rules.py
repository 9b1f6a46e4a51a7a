"""Signature rules for licence statements.

Rules apply to texts reduced to words: lower case, one space between words, so ``2.0`` reads ``2 0``.
Their order is their priority: the first to match claims its words.  So full licence texts come first,
then names with a version, then names without one, then loose mentions.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    stem: str  # part of every match; a text without any stem is not searched
    keyword: str  # part of every match; a text without it skips this rule
    label: str
    pattern: str  # with groups: a match and a gap by turns, all groups side by side; without: the whole is the match
    confidence: float


def _then(*sentences: str) -> str:
    """Sentences that follow each other, however far apart; sentences and gaps are groups by turns.

    A gap does not run over the sentence before it again, so repeated first sentences cost no repeated searches.
    """
    return f"({sentences[0]})" + "".join(
        f"((?:(?! {before} )[^|])*? )({after})" for before, after in zip(sentences, sentences[1:]))


#: What BSD licences begin with.
REDISTRIBUTION = "redistribution and use in source and binary forms with or without modification"

#: Sentences that only one licence has: stem, which is the keyword too, label and pattern.
SENTENCES = [
    ("permission", "x11", _then("permission is hereby granted free of charge to any person obtaining a copy of this software",
                                "except as contained in this notice the name of")),
    ("permission", "mit", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("permission", "isc", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("permission", "hpnd", r"permission to use copy modify and distribute this software and its documentation"),
    ("permission", "bsl-1.0", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("permission", "ofl-1.1", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("permission", "bsd-4-clause", _then(REDISTRIBUTION, "all advertising materials mentioning", "specific prior written permission")),
    ("permission", "bsd-3-clause", _then(REDISTRIBUTION, "specific prior written permission")),
    ("redistribution", "bsd-2-clause", REDISTRIBUTION),
    ("redistribut", "gpl", r"this program is free software you can redistribute it and or modify it"),
    ("redistribut", "lgpl", r"this library is free software you can redistribute it and or modify it"),
    ("redistribut", "zlib", _then("permission is granted to anyone to use this software for any purpose",
                                  "alter it and redistribute it freely")),
    ("public domain", "unlicense", r"this is free and unencumbered software released into the public domain"),
    ("public domain", "public-domain", r"(?:dedicated|released|placed|placed in|is in|are in)(?: in| into| to)? the public domain"),
    ("public domain", "cc0-1.0", r"cc0 1 0 universal public domain dedication"),
    ("licen", "beerware", r"the beer ware licen[cs]e"),
    ("licen", "commons-clause", _then("the software is provided to you", "subject to the following condition", "licen[cs]e")),
    ("used for good", "json", r"the software shall be used for good not evil"),
    ("reproduc", "all-rights-reserved", r"no part of this (?:publication|book|work|document|site) may be reproduced"),
    ("proprietary", "proprietary", r"(?:confidential and proprietary|proprietary and confidential)"),
    ("copyright", "proprietary", _then("unauthori[sz]ed (?:copying|use|distribution)", "copyright")),
]

#: Licences by name: label, keyword, name, versions if any, newest first.
VERSIONED = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ["3.0", "1.0"]),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[cs]e", ["3.0", "2.1", "2.0"]),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", ["3.0", "2.0", "1.0"]),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e", ["1.3", "1.2", "1.1"]),
    ("apache", "apache", r"apache(?: software)? licen[cs]e", ["2.0", "1.1", "1.0"]),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ["2.0", "1.1", "1.0"]),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ["2.0", "1.0"]),
    ("eupl", "european union", r"european union public licen[cs]e", ["1.2", "1.1", "1.0"]),
    ("cddl", "common development", r"common development and distribution licen[cs]e", ["1.1", "1.0"]),
    ("cpl", "common public", r"common public licen[cs]e", ["1.0"]),
    ("osl", "open software", r"open software licen[cs]e", ["3.0", "2.1", "2.0", "1.1", "1.0"]),
    ("afl", "academic free", r"academic free licen[cs]e", ["3.0", "2.1", "2.0", "1.2", "1.1"]),
    ("artistic", "artistic", r"artistic licen[cs]e", ["2.0", "1.0"]),
    ("lppl", "latex project", r"latex project public licen[cs]e", ["1.3", "1.2", "1.1", "1.0"]),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", ["1.1", "1.0"]),
    ("bsl", "boost", r"boost software licen[cs]e", ["1.0"]),
    ("busl", "business source", r"business source licen[cs]e", ["1.1", "1.0"]),
    ("sspl", "server side", r"server side public licen[cs]e", ["1.0"]),
    ("elastic", "elastic", r"elastic licen[cs]e", ["2.0", "1.0"]),
    ("php", "php", r"php licen[cs]e", ["3.01", "3.0"]),
    ("psf", "python software", r"python software foundation licen[cs]e", ["2.0"]),
    ("zpl", "zope", r"zope public licen[cs]e", ["2.1", "2.0", "1.1"]),
    ("odbl", "database", r"open (?:data commons open )?database licen[cs]e", ["1.0"]),
    ("odc-by", "data commons attribution", r"open data commons attribution licen[cs]e", ["1.0"]),
    ("ogl-uk", "government", r"open government licen[cs]e", ["3.0", "2.0", "1.0"]),
    ("etalab", "etalab", r"etalab(?: open)? licen[cs]e", ["2.0", "1.0"]),
    ("cecill", "cecill", r"cecill(?: free software)? licen[cs]e", ["2.1", "2.0", "1.1", "1.0"]),
    ("apsl", "apple public", r"apple public source licen[cs]e", ["2.0", "1.2", "1.1", "1.0"]),
    ("ecl", "educational community", r"educational community licen[cs]e", ["2.0", "1.0"]),
    ("upl", "universal permissive", r"universal permissive licen[cs]e", ["1.0"]),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e", []),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e", []),
    ("bsd-4-clause", "bsd", r"(?:4 clause|original) bsd licen[cs]e", []),
    ("bsd-3-clause", "bsd", r"(?:3 clause bsd|new bsd|modified bsd|revised bsd|bsd 3 clause) licen[cs]e", []),
    ("bsd-2-clause", "bsd", r"(?:2 clause bsd|simplified bsd|freebsd|bsd 2 clause) licen[cs]e", []),
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd|bsd zero clause) licen[cs]e", []),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e", []),
    ("mit-0", "mit no", r"mit no attribution licen[cs]e", []),
    ("mit", "mit", r"mit(?: style)? licen[cs]e", []),
    ("mit", "expat", r"expat licen[cs]e", []),
    ("isc", "isc", r"isc licen[cs]e", []),
    ("zlib", "lib", r"(?:zlib|zlib libpng|libpng) licen[cs]e", []),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[cs]e", []),
    ("openssl", "openssl", r"openssl licen[cs]e", []),
    ("qpl", "q public", r"q public licen[cs]e", []),
    ("ruby", "ruby", r"ruby licen[cs]e", []),
    ("vim", "vim", r"vim licen[cs]e", []),
    ("w3c", "w3c", r"w3c software(?: notice and)? licen[cs]e", []),
    ("sleepycat", "sleepycat", r"sleepycat licen[cs]e", []),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", []),
    ("unicode", "unicode", r"unicode licen[cs]e(?: agreement)?", []),
    ("wtfpl", "want to public", r"do what the fuck you want to public licen[cs]e", []),
    ("unlicense", "unlicen", r"(?:the |under )unlicen[cs]e", []),
    ("royalty-free", "royalty free", r"royalty free licen[cs]e", []),
    ("commercial", "commercial", r"commercial licen[cs]e", []),
]

#: Creative Commons terms, the most restrictive first: label, short words, long words.
COMMONS = [
    ("by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative|atives|s)"),
    ("by-nc", "by nc", "attribution non ?commercial"),
    ("by-sa", "by sa", "attribution share ?alike"),
    ("by-nd", "by nd", "attribution no ?deriv(?:ative|atives|s)"),
    ("by", "by", "attribution"),
]
COMMONS_VERSIONS = ["4.0", "3.0", "2.5", "2.0", "1.0"]

#: Loose mentions, tried last: stem, keyword, label, pattern.
MENTIONS = [
    ("spdx", "spdx", "spdx", r"spdx licen[cs]e identifier [a-z0-9]+(?: [0-9]+)*"),
    ("creative commons", "creative commons", "creative-commons", r"creative commons"),
    ("cc0", "cc0", "cc0-1.0", r"cc0(?: 1 0)?"),
    ("copyright", "copyright", "copyright", r"copyright(?: c)?(?: [0-9]{4})+"),
    ("copyright", "copyright", "copyright", r"copyright (?:holder|owner|notice|by)s?"),
    ("licen", "under", "licensed", r"licen[cs]ed under"),
]


def _version(number: str) -> str:
    """``2.0`` as words: ``2 0``, ``v2 0``, ``version 2``."""
    main, _, rest = number.partition(".")
    return rf"(?: version| ver| v)? v?{main}" + (rf"(?: {rest})?" if rest == "0" else f" {rest}")


def _rules() -> list[Rule]:
    found = [Rule(stem, stem, label, pattern, 1.0) for stem, label, pattern in SENTENCES]
    for label, short, long in COMMONS:
        for stem, name in (("cc by", f"cc {short}"), ("creative commons", f"creative commons {long}"),
                           ("creative commons", f"creative commons {short}")):
            found += [Rule(stem, stem, f"cc-{label}-{v}", f"{name}(?: licen[cs]e)?{_version(v)}", 0.95)
                      for v in COMMONS_VERSIONS]
            found.append(Rule(stem, stem, f"cc-{label}", name, 0.8))
    for label, keyword, name, versions in VERSIONED:
        for v in versions:
            if "general public" in name:
                found.append(Rule("licen", keyword, f"{label}-{v}-or-later", f"{name}{_version(v)} or any later version", 0.95))
            found.append(Rule("licen", keyword, f"{label}-{v}", name + _version(v), 0.95))
        found.append(Rule("licen", keyword, label, name, 0.8))
    for label in ("agpl", "lgpl", "gpl"):
        found += [Rule("gpl", label, f"{label}-{v}", label + _version(v), 0.9) for v in ("3.0", "2.1", "2.0", "1.0")]
        found.append(Rule("gpl", label, label, label, 0.6))
    return found + [Rule(stem, keyword, label, pattern, 0.4) for stem, keyword, label, pattern in MENTIONS]


RULES = _rules()
