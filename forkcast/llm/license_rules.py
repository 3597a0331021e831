"""Signature rules for licence detection, ordered by descending confidence.

Patterns are Java regular expressions matched against normalized text (lower case, single-spaced, no punctuation), so
"GPL-2.0" becomes `gpl 2 0`. A pattern must match one or more whole words, and only in texts that contain one of the
rule's keywords.
"""

from collections.abc import Iterable
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence signature. `confidence` is also its priority. Matches of a `pinned` rule are never suppressed."""

    label: str
    keywords: str
    pattern: str
    confidence: float
    pinned: bool = False


# Upper-case macros that are expanded in the patterns below.
PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "VERSION ": "(?:version |ver |v |v)?",
    "UNDER": "(?:licen[cs]ed|released|distributed|available|published|provided) under(?: the terms of)?(?: the| an?)?",
    "COMMONS": "creative commons attribution",
    "NONCOMMERCIAL": "non ?commercial",
    "SHAREALIKE": "share ?alike",
    "NODERIVATIVES": "no ?deriv(?:s|atives|ative works)",
    "PUBLISHED": "as published by the free software foundation(?: either)?",
    "LATER": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?later(?: version)?",
}
LICENSE = "license licence"

# Identifiers that follow "SPDX-License-Identifier:", by label.
SPDX_TAGS = {
    "0bsd": "0bsd",
    "afl-3": "afl 3 0",
    "agpl-3": "agpl 3 0(?: only)?",
    "agpl-3-or-later": "agpl 3 0 or later",
    "apache-1.1": "apache 1 1",
    "apache-2": "apache 2 0",
    "apache-2-llvm": "apache 2 0 with llvm exception",
    "artistic-2": "artistic 2 0",
    "bsd-2-clause": "bsd 2 clause",
    "bsd-2-clause-patent": "bsd 2 clause patent",
    "bsd-3-clause": "bsd 3 clause",
    "bsd-3-clause-clear": "bsd 3 clause clear",
    "bsd-4-clause": "bsd 4 clause",
    "bsl-1": "bsl 1 0",
    "busl-1.1": "busl 1 1",
    "cc-by-4": "cc by 4 0",
    "cc-by-sa-4": "cc by sa 4 0",
    "cc0": "cc0 1 0",
    "cddl-1": "cddl 1 0",
    "epl-1": "epl 1 0",
    "epl-2": "epl 2 0",
    "eupl-1.2": "eupl 1 2",
    "gpl-2": "gpl 2 0(?: only)?",
    "gpl-2-classpath": "gpl 2 0(?: only)? with classpath exception(?: 2 0)?",
    "gpl-2-or-later": "gpl 2 0 or later",
    "gpl-3": "gpl 3 0(?: only)?",
    "gpl-3-or-later": "gpl 3 0 or later",
    "isc": "isc",
    "lgpl-2.1": "lgpl 2 1(?: only)?",
    "lgpl-2.1-or-later": "lgpl 2 1 or later",
    "lgpl-3": "lgpl 3 0(?: only)?",
    "lgpl-3-or-later": "lgpl 3 0 or later",
    "mit": "mit",
    "mit-0": "mit 0",
    "mpl-2": "mpl 2 0",
    "ofl-1.1": "ofl 1 1",
    "unlicense": "unlicense",
    "zlib": "zlib",
}

# Licence grant notices, as (label, keywords, pattern).
NOTICE_SIGNATURES = (
    (
        "agpl-3-or-later",
        "affero",
        "gnu affero general public LICENSE (?:PUBLISHED )?VERSION 3(?: 0)? LATER",
    ),
    (
        "agpl-3",
        "affero",
        "(?:UNDER )?gnu affero general public LICENSE (?:PUBLISHED )?VERSION 3(?: 0)?+(?! LATER)",
    ),
    (
        "lgpl-3-or-later",
        "lesser",
        "gnu lesser general public LICENSE (?:PUBLISHED )?VERSION 3(?: 0)? LATER",
    ),
    (
        "lgpl-3",
        "lesser",
        "(?:UNDER )?gnu lesser general public LICENSE (?:PUBLISHED )?VERSION 3(?: 0)?+(?! LATER)",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser",
        "gnu lesser general public LICENSE (?:PUBLISHED )?VERSION 2 1 LATER",
    ),
    (
        "lgpl-2.1",
        "lesser",
        "(?:UNDER )?gnu lesser general public LICENSE (?:PUBLISHED )?VERSION 2 1(?! LATER)",
    ),
    (
        "lgpl-2",
        "gnu",
        "gnu library general public LICENSE (?:PUBLISHED )?VERSION 2(?: 0)?",
    ),
    (
        "gpl-3-or-later",
        "gnu",
        "gnu general public LICENSE (?:gpl )?(?:PUBLISHED )?VERSION 3(?: 0)? LATER",
    ),
    (
        "gpl-3",
        "gnu",
        "(?:UNDER )?gnu general public LICENSE (?:gpl )?(?:PUBLISHED )?VERSION 3(?: 0)?+(?! LATER)",
    ),
    (
        "gpl-2-or-later",
        "gnu",
        "gnu general public LICENSE (?:gpl )?(?:PUBLISHED )?VERSION 2(?: 0)? LATER",
    ),
    (
        "gpl-2",
        "gnu",
        "(?:UNDER )?gnu general public LICENSE (?:gpl )?(?:PUBLISHED )?VERSION 2(?: 0)?+(?! LATER)",
    ),
    ("gpl-1", "gnu", "gnu general public LICENSE (?:PUBLISHED )?version 1"),
    ("gpl-2-classpath", "classpath", "subject to the classpath exception"),
    ("gfdl-1.3", "gnu", "gnu free documentation LICENSE VERSION 1 3"),
    ("gfdl-1.2", "gnu", "gnu free documentation LICENSE VERSION 1 2"),
    ("gfdl-1.1", "gnu", "gnu free documentation LICENSE VERSION 1 1"),
    (
        "apache-2",
        "apache",
        "UNDER apache (?:software )?(?:LICENSE )?VERSION 2(?: 0)?(?: LICENSE)?",
    ),
    ("apache-2", "asf", "the asf licenses this file to you"),
    ("mit", "mit", "UNDER mit(?! 0| no attribution)(?: LICENSE)?"),
    ("mit", "mit", "governed by an? mit style LICENSE"),
    ("bsd", "bsd", "governed by a bsd style LICENSE"),
    ("isc", "isc", "UNDER isc LICENSE"),
    (
        "mpl-2",
        "mozilla",
        "subject to the terms of the mozilla public LICENSE VERSION 2 0",
    ),
    ("mpl-1.1", "mozilla", "subject to the mozilla public LICENSE VERSION 1 1"),
    ("epl-2", "eclipse", "UNDER eclipse public LICENSE VERSION 2(?: 0)?"),
    ("epl-1", "eclipse", "UNDER eclipse public LICENSE VERSION 1(?: 0)?"),
    (
        "cddl",
        LICENSE,
        "subject to the terms of the common development and distribution LICENSE",
    ),
    (
        "perl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself",
    ),
    ("ruby", "ruby", "under the same (?:terms|LICENSE) as ruby"),
    ("php-3", "php", "subject to version 3 01? of the php LICENSE"),
    ("lppl", "latex", "under the conditions of the latex project public LICENSE"),
    (
        "ofl-1.1",
        "sil",
        "font software is licen[cs]ed under the sil open font LICENSE VERSION 1 1",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "ogl-uk",
        "sector",
        "contains public sector information licen[cs]ed under the open government LICENSE",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated)(?: it| this [^ ]+)? (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|software|image|text) is in the public domain",
    ),
    (
        "us-government-work",
        "government",
        "work of the (?:united states|u s|us)(?: federal)? government",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|use)(?: [^ ]+){0,8} is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|document|work|website) may be reproduced",
    ),
    (
        "no-ai-training",
        "train training",
        "(?:may|must|shall) not be used (?:to train|for training) (?:ai|artificial)",
    ),
    (
        "no-ai-training",
        "mining",
        "(?:including those for|reserves? the rights? (?:to|of|for)) text and data mining",
    ),
)

# Excerpts from the licence texts.
LICENSE_TEXT_SIGNATURES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of(?: [^ ]+){1,16} may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "apache",
        "products derived from this software may not be called apache",
    ),
    (
        "openssl",
        "openssl",
        "software developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1",
        "hereby",
        "hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("sqlite-blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "unlicense",
        "compile",
        "anyone is free to copy modify publish use compile sell or distribute this software",
    ),
    (
        "fsf-all-permissive",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsf-unlimited",
        "unlimited",
        "gives unlimited permission to copy (?:and or distribute|distribute and modify) it",
    ),
    ("gpl-3", "copyleft", "the gnu general public license is a free copyleft license"),
    (
        "agpl-3",
        "copyleft",
        "the gnu affero general public license is a free copyleft license",
    ),
    (
        "lgpl-3",
        "lesser",
        "this version of the gnu lesser general public license incorporates the terms",
    ),
    ("gfdl", "invariant", "with no invariant sections(?: with)? no front cover texts"),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ms-pl", "governs", "this license governs use of the accompanying software"),
    (
        "artistic-1",
        "semblance",
        "copyright holder maintains some semblance of artistic control",
    ),
    (
        "python-2",
        "psf",
        "this license agreement is between the python software foundation psf",
    ),
    ("unicode", "unicode", "obtaining a copy of the unicode data files"),
    (
        "ofl-1.1",
        "font",
        "to stimulate worldwide development of collaborative font projects",
    ),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "elastic-2",
        "hosted",
        "may not provide the software to third parties as a hosted or managed service",
    ),
    ("project-gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
)

# URLs of licence texts.
URL_SIGNATURES = (
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit(?! 0)(?: license)?"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("gpl-2", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1", "boost", "boost org license 1 0 txt"),
    ("unlicense", "unlicense", "unlicense org"),
    ("ofl-1.1", "sil", "scripts sil org ofl"),
    ("cc-by", "creativecommons", "creativecommons org licenses by [1-4] [05]"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
)

# Licence names. A match may be only a mention rather than a grant.
NAME_SIGNATURES = (
    ("cc-by-4", "cc", "cc by 4 0"),
    ("cc-by-3", "cc", "cc by 3 0"),
    ("cc-by-2", "cc", "cc by 2 [05]"),
    ("cc-by-sa-4", "cc", "cc by sa 4 0"),
    ("cc-by-sa-3", "cc", "cc by sa 3 0"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc-4", "cc", "cc by nc 4 0"),
    ("cc-by-nc-3", "cc", "cc by nc 3 0"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by", "cc", "cc by LICENSE"),
    ("cc-by", "commons", "COMMONS"),
    ("cc-by-4", "commons", "COMMONS (?:LICENSE )?4 0"),
    ("cc-by-3", "commons", "COMMONS (?:LICENSE )?3 0"),
    ("cc-by-sa", "commons", "COMMONS SHAREALIKE"),
    ("cc-by-sa-4", "commons", "COMMONS SHAREALIKE (?:LICENSE )?4 0"),
    ("cc-by-sa-3", "commons", "COMMONS SHAREALIKE (?:LICENSE )?3 0"),
    ("cc-by-nd", "commons", "COMMONS NODERIVATIVES"),
    ("cc-by-nc", "commons", "COMMONS NONCOMMERCIAL"),
    ("cc-by-nc-sa", "commons", "COMMONS NONCOMMERCIAL SHAREALIKE"),
    ("cc-by-nc-nd", "commons", "COMMONS NONCOMMERCIAL NODERIVATIVES"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung (?:nicht ?kommerziell|keine kommerzielle)",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d[ ’]utilisation commerciale",
    ),
    ("cc-by-sa", "atribución", "(?:creative commons )?atribución compartir ?igual"),
    ("cc-by-nc", "atribución", "(?:creative commons )?atribución no ?comercial"),
    (
        "cc0",
        "cc0 commons",
        "cc0 (?:1 0|LICENSE|public domain)|creative commons (?:zero|cc0)",
    ),
    ("gpl-2", "gpl gplv2 gpl2", "gpl(?: VERSION |v)?2(?: 0)?"),
    ("gpl-3", "gpl gplv3 gpl3", "gpl(?: VERSION |v)?3(?: 0)?"),
    ("gpl-2-or-later", "gpl gplv2 gpl2", "gpl(?: VERSION |v)?2(?: 0)? LATER"),
    ("gpl-3-or-later", "gpl gplv3 gpl3", "gpl(?: VERSION |v)?3(?: 0)? LATER"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", "lgpl(?: VERSION |v)?2 1"),
    ("lgpl-3", "lgpl lgplv3 lgpl3", "lgpl(?: VERSION |v)?3(?: 0)?"),
    ("agpl-3", "agpl agplv3 agpl3", "agpl(?: VERSION |v)?3(?: 0)?"),
    (
        "apache-2",
        "apache",
        "apache (?:software )?LICENSE VERSION 2(?: 0)?|apache VERSION 2(?: 0)? LICENSE",
    ),
    ("apache-1.1", "apache", "apache (?:software )?LICENSE VERSION 1 1"),
    ("mit", "mit expat", "(?:mit|expat) LICENSEd?"),
    ("mit-0", "mit", "mit (?:no attribution|0 LICENSE)"),
    (
        "bsd-2-clause",
        "bsd",
        "bsd (?:2|two) clause|(?:2 clause|two clause|simplified) bsd(?: LICENSE)?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        "bsd (?:3|three) clause|(?:3 clause|three clause|new|revised|modified) bsd LICENSE",
    ),
    (
        "bsd-4-clause",
        "bsd",
        "bsd (?:4|four) clause|(?:4 clause|four clause|original) bsd LICENSE",
    ),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    ("isc", "isc", "isc LICENSE"),
    ("mpl-2", "mozilla mpl", "(?:mozilla public LICENSE|mpl) VERSION 2 0"),
    ("mpl-1.1", "mozilla mpl", "(?:mozilla public LICENSE|mpl) VERSION 1 1"),
    ("epl-1", "eclipse", "eclipse public LICENSE VERSION 1 0"),
    ("epl-2", "eclipse", "eclipse public LICENSE VERSION 2 0"),
    ("edl-1", "eclipse", "eclipse distribution LICENSE"),
    ("eupl-1.1", "eupl", "eupl VERSION 1 1"),
    ("eupl-1.2", "eupl", "eupl VERSION 1 2"),
    ("eupl", "european", "european union public LICENSE"),
    ("cddl", LICENSE, "common development and distribution LICENSE"),
    ("cpl-1", LICENSE, "common public LICENSE"),
    ("cpal-1", "attribution", "common public attribution LICENSE"),
    ("cecill", "cecill", "cecill (?:[bc] )?LICENSE|LICENSE cecill"),
    ("artistic-1", "artistic", "artistic LICENSE VERSION 1 0"),
    ("artistic-2", "artistic", "artistic LICENSE VERSION 2 0"),
    ("afl", "academic", "academic free LICENSE"),
    ("osl", LICENSE, "open software LICENSE VERSION [123] [01]"),
    ("ecl-2", "educational", "educational community LICENSE"),
    ("bsl-1", "boost", "boost software LICENSE"),
    ("zlib", "zlib", "zlib (?:libpng )?LICENSE"),
    ("python-2", "python psf", "(?:python software foundation|psf) LICENSE"),
    ("postgresql", "postgresql", "postgresql LICENSE"),
    ("ncsa", "ncsa", "ncsa open source LICENSE"),
    ("ms-pl", "microsoft", "microsoft public LICENSE"),
    ("ms-rl", "microsoft", "microsoft reciprocal LICENSE"),
    ("apsl", "apple", "apple public source LICENSE"),
    ("upl-1", "permissive", "universal permissive LICENSE"),
    ("zpl", "zope", "zope public LICENSE"),
    (
        "w3c",
        "w3c",
        "w3c (?:software (?:and document )?(?:notice and )?|document )LICENSE",
    ),
    ("mulan-2", "mulan", "mulan (?:psl|permissive software LICENSE) VERSION 2"),
    ("blue-oak-1", "oak", "blue oak model LICENSE"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "the unlicense"),
    ("lppl", "latex", "latex project public LICENSE"),
    ("ofl-1.1", "sil", "sil open font LICENSE"),
    ("odbl", "odbl database", "odbl|open database LICENSE"),
    ("odc-by", "commons", "open data commons attribution LICENSE"),
    ("pddl", "dedication", "public domain dedication and LICENSE"),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|community data LICENSE agreement) permissive",
    ),
    ("cdla-sharing", "sharing", "(?:cdla|community data LICENSE agreement) sharing"),
    ("ogl-uk", "government", "open government licence VERSION [123] 0"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", LICENSE, "free art LICENSE|licence art libre"),
    ("busl-1.1", LICENSE, "business source LICENSE"),
    ("sspl-1", LICENSE, "server side public LICENSE"),
    ("elastic-2", "elastic", "elastic LICENSE VERSION 2(?: 0)?"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform-noncommercial", "polyform", "polyform NONCOMMERCIAL"),
    ("hippocratic", "hippocratic", "hippocratic LICENSE"),
    ("openrail", "rail openrail", "open ?rail m"),
)

# Licence families and reservation-of-rights phrases.
HINT_SIGNATURES = (
    ("gpl", "gnu", "gnu (?:general public LICENSE|gpl)"),
    ("lgpl", "lesser lgpl", "lesser general public LICENSE|lgpl"),
    ("agpl", "affero agpl", "affero general public LICENSE|agpl"),
    ("gfdl", "gnu gfdl", "gnu free documentation LICENSE|gfdl"),
    ("apache", "apache", "apache (?:software )?LICENSE"),
    ("bsd", "bsd", "bsd (?:style )?LICENSEd?"),
    ("mpl", "mozilla", "mozilla public LICENSE"),
    ("epl", "eclipse", "eclipse public LICENSE"),
    ("creative-commons", "commons", "creative commons"),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal (?:and )?)?NONCOMMERCIAL (?:use|purposes) only",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[éÉe]serv[éÉe]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

# Phrases that are always reported, even when contained in a longer match.
PINNED_SIGNATURES = (
    ("mit", "license", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "cc", "cc by nc"),
)


def _build_rules(
    signatures: Iterable[tuple[str, str, str]], confidence: float, pinned: bool = False
) -> Iterable[LicenseRule]:
    for label, keywords, pattern in signatures:
        for macro, expansion in PATTERN_MACROS.items():
            pattern = pattern.replace(macro, expansion)
        yield LicenseRule(label, keywords, pattern, confidence, pinned)


RULES = (
    *_build_rules(
        (
            (label, "spdx", f"spdx license identifier {tag}")
            for label, tag in SPDX_TAGS.items()
        ),
        1.0,
    ),
    *_build_rules(NOTICE_SIGNATURES, 0.9),
    *_build_rules(LICENSE_TEXT_SIGNATURES + URL_SIGNATURES, 0.8),
    *_build_rules(PINNED_SIGNATURES, 0.6, pinned=True),
    *_build_rules(NAME_SIGNATURES, 0.6),
    *_build_rules(HINT_SIGNATURES, 0.4),
)
