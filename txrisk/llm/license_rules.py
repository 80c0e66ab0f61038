"""License detection rules, grouped into tiers from the strongest evidence to the weakest.

A rule is (label, keyword, pattern). Patterns match text normalized to lower-case words separated by single spaces, so
"GPL-2.0+" becomes "gpl 2 0". A pattern runs only on texts that contain its keyword, which must be a whole word in every
match. Labels follow SPDX identifiers where one exists, and may contain backreferences to the pattern's groups.
"""

from typing import NamedTuple

LICENSE = "licen[sc]e"
VERSION = "(?:version |ver |v ?)?"
GRANT_VERBS = (
    "(?:licen[sc]ed|released|distributed|published|available|provided|covered)"
)
LICENSED_UNDER = f"{GRANT_VERBS} (?:under|by) (?:the terms of )?(?:the |an? )?"
GPL = f"general public {LICENSE}"
AS_PUBLISHED = "(?:as published by the free software foundation )?(?:either )?"
OR_LATER = f"(?:of the {LICENSE} )?or (?:at your option )?(?:any )?later(?: version)?"
SPDX = "spdx license identifier"
CC = "creative commons"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"
YEARS = "(?:19|20)[0-9]{2}(?: (?:19|20)[0-9]{2}){0,9}"
WORD_GAP = "(?:[^ ]+ ){0,8}?"

# Phrases that resemble a license grant but are not one. They have no label and suppress overlapping matches.
DISCLAIMER_RULES = (
    (
        "",
        "not",
        f"not {LICENSED_UNDER}(?:gnu )?(?:[al]?gpl|{GPL})(?: {VERSION}[0-9](?: [0-9])?)?",
    ),
    (
        "",
        "not",
        f"not {LICENSED_UNDER}(?:mit|bsd|apache|isc|mozilla public)(?: {LICENSE})?",
    ),
    ("", "not", f"not {LICENSED_UNDER}(?:{CC}|cc by)"),
    ("", "longer", f"no longer {LICENSED_UNDER}(?:gnu )?[^ ]+"),
    ("", "domain", "not (?:yet )?in the public domain"),
    ("", "compatible", f"compatible with the (?:gnu )?(?:[al]?gpl|{GPL})"),
    ("", "incompatible", f"incompatible with the (?:gnu )?(?:[al]?gpl|{GPL})"),
    ("", "gpl", "gpl (?:in)?compatible"),
)

# Machine-readable SPDX tags and license URLs.
IDENTIFIER_RULES = (
    (r"\1-\2.\3-or-later", "spdx", f"{SPDX} ([al]?gpl|gfdl) ([123]) ([0-3]) or later"),
    (r"\1-\2.\3", "spdx", f"{SPDX} ([al]?gpl|gfdl) ([123]) ([0-3])(?: only)?"),
    (
        r"\1-\2.\3",
        "spdx",
        f"{SPDX} (apache|mpl|epl|eupl|cddl|afl|osl|ofl|bsl|artistic) ([0-9]) ([0-9])",
    ),
    (r"bsd-\1-clause", "spdx", f"{SPDX} bsd ([1-4]) clause"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    (
        r"\1",
        "spdx",
        f"{SPDX} (mit|isc|zlib|unlicense|wtfpl|0bsd|x11|ncsa|postgresql|curl)",
    ),
    ("cc0-1.0", "spdx", f"{SPDX} cc0 1 0"),
    (r"apache-\1.\2", "apache", "apache org licenses license ([12]) ([01])"),
    (r"gpl-\1.0", "gnu", "gnu org licenses (?:old licenses )?gpl ([123]) 0"),
    (r"lgpl-\1.\2", "gnu", "gnu org licenses (?:old licenses )?lgpl ([23]) ([01])"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    (r"bsd-\1-clause", "opensource", "opensource org licenses? bsd ([23]) clause"),
    ("mit", "mit", "mit license org"),
    (r"mpl-\1.\2", "mozilla", "mozilla org (?:en us )?mpl (?:mpl )?([12]) ([01])"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "sil", "scripts sil org ofl"),
    (
        r"cc-by-\1.\2",
        "creativecommons",
        "creativecommons org licenses by ([1-4]) ([05])",
    ),
    (
        r"cc-by-\1-\2.\3",
        "creativecommons",
        "creativecommons org licenses by (sa|nc|nd) ([1-4]) ([05])",
    ),
    (
        r"cc-by-nc-\1-\2.\3",
        "creativecommons",
        "creativecommons org licenses by nc (sa|nd) ([1-4]) ([05])",
    ),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
)

# Sentences from license texts and standard license headers.
LICENSE_TEXT_RULES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "isc",
        "fee",
        "to use copy modify and (?:or )?distribute this software for any purpose with or without fee",
    ),
    (
        "hpnd",
        "fee",
        "distribute this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd-3-clause",
        "endorse",
        f"neither the name of {WORD_GAP}nor the names of {WORD_GAP}may be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "applicable",
        "unless required by applicable law or agreed to in writing software distributed",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php(?: software)? freely available from"),
    ("gpl-3.0", "copyleft", f"the gnu {GPL} is a free copyleft license for software"),
    (
        "gpl-2.0",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("wtfpl", "want", f"do what the [^ ]+ you want to public {LICENSE}"),
    (
        "beerware",
        "beer",
        "you think this stuff is worth it you can buy me a beer in return",
    ),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("ruby", "ruby", "under the same terms as ruby(?: itself)?"),
    (
        "cc0-1.0",
        "waived",
        "(?:has|have) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    (
        "gutenberg",
        "gutenberg",
        f"re use it under the terms of the project gutenberg {LICENSE}",
    ),
    (
        "us-government-work",
        "government",
        "is a work of the (?:u s|us|united states)(?: federal)? government",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|work|document|website) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "prohibited",
        f"unauthori[sz]ed (?:copying|reproduction|distribution) {WORD_GAP}prohibited",
    ),
)

# License names with a version.
VERSIONED_NAME_RULES = (
    (
        r"gpl-\1.0-or-later",
        "general",
        f"(?:gnu )?{GPL} {AS_PUBLISHED}{VERSION}([123])(?: 0)? {OR_LATER}",
    ),
    (
        r"gpl-\1.0",
        "general",
        f"(?:gnu )?{GPL} (?:gpl )?{AS_PUBLISHED}{VERSION}([123])(?: 0)?",
    ),
    (r"gpl-\1.0", "general", f"version ([123]) of the (?:gnu )?{GPL}"),
    (r"gpl-\1.0-or-later", "gpl", f"(?:gnu )?gpl {VERSION}([123])(?: 0)? {OR_LATER}"),
    (r"gpl-\1.0", "gpl", f"(?:gnu )?gpl {VERSION}([123])(?: 0)?"),
    ("gpl-2.0-or-later", "gplv2", f"gplv2 {OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3", f"gplv3 {OR_LATER}"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "lgpl-2.1-or-later",
        "lesser",
        f"(?:gnu )?lesser {GPL} {AS_PUBLISHED}{VERSION}2 1 {OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser",
        f"(?:gnu )?lesser {GPL} {AS_PUBLISHED}{VERSION}3(?: 0)? {OR_LATER}",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser {GPL} {AS_PUBLISHED}{VERSION}2(?: 1)?(?: {OR_LATER})?",
    ),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser {GPL} {AS_PUBLISHED}{VERSION}3(?: 0)?"),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library {GPL} {AS_PUBLISHED}{VERSION}2(?: 0)?(?: {OR_LATER})?",
    ),
    ("lgpl-2.1", "lgpl", f"lgpl {VERSION}2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"(?:gnu )?affero {GPL} {AS_PUBLISHED}{VERSION}3(?: 0)? {OR_LATER}",
    ),
    (
        r"agpl-\1.0",
        "affero",
        f"(?:gnu )?affero (?:{GPL}|gpl) {AS_PUBLISHED}{VERSION}([13])(?: 0)?",
    ),
    ("agpl-3.0", "agpl", f"agpl {VERSION}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    (
        r"gfdl-1.\1",
        "documentation",
        f"(?:gnu )?free documentation {LICENSE} {VERSION}1 ([123])",
    ),
    (r"gfdl-1.\1", "gfdl", f"gfdl {VERSION}1 ([123])"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software |public )?{LICENSE} {VERSION}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {VERSION}2(?: 0)? {LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{LICENSED_UNDER}|{LICENSE} )apache {VERSION}2(?: 0)?",
    ),
    (r"apache-1.\1", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 ([01])"),
    (r"bsd-\1-clause", "bsd", "bsd ([1-4]) clause"),
    (r"bsd-\1-clause", "bsd", "([1-4]) clause bsd"),
    ("bsd-2-clause", "bsd", f"(?:simplified|two clause) bsd {LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised|three clause) bsd {LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:original|old|four clause) bsd {LICENSE}"),
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)"),
    ("mit-0", "attribution", "mit no attribution"),
    (
        r"mpl-\1.\2",
        "mozilla",
        f"mozilla public {LICENSE} (?:mpl )?{VERSION}([12]) ([01])",
    ),
    (r"mpl-\1.\2", "mpl", f"mpl {VERSION}([12]) ([01])"),
    (r"npl-1.\1", "netscape", f"netscape public {LICENSE} {VERSION}1 ([01])"),
    (r"epl-\1.0", "eclipse", f"eclipse public {LICENSE} (?:epl )?{VERSION}([12]) 0"),
    (r"epl-\1.0", "epl", f"epl {VERSION}([12]) 0"),
    ("cpl-1.0", "common", f"common public {LICENSE} {VERSION}1 0"),
    (
        r"cddl-1.\1",
        "distribution",
        f"common development and distribution {LICENSE} (?:cddl )?{VERSION}1 ([01])",
    ),
    (r"cddl-1.\1", "cddl", f"cddl {VERSION}1 ([01])"),
    (
        r"eupl-1.\1",
        "european",
        f"european union public {LICENSE} (?:eupl )?{VERSION}1 ([012])",
    ),
    (r"eupl-1.\1", "eupl", f"eupl {VERSION}1 ([012])"),
    (r"artistic-\1.0", "artistic", f"artistic {LICENSE} {VERSION}([12]) 0"),
    (
        r"afl-\1.\2",
        "academic",
        f"academic free {LICENSE} (?:afl )?{VERSION}([123]) ([012])",
    ),
    (
        r"osl-\1.\2",
        "software",
        f"open software {LICENSE} (?:osl )?{VERSION}([123]) ([01])",
    ),
    (r"ecl-\1.0", "educational", f"educational community {LICENSE} {VERSION}([12]) 0"),
    ("bsl-1.0", "boost", f"boost software {LICENSE} {VERSION}1 0"),
    ("busl-1.1", "business", f"business source {LICENSE} {VERSION}1 1"),
    ("elastic-2.0", "elastic", f"elastic {LICENSE} {VERSION}2(?: 0)?"),
    (r"ofl-1.\1", "font", f"(?:sil )?open font {LICENSE} (?:ofl )?{VERSION}1 ([01])"),
    (
        r"lppl-1.\1",
        "latex",
        f"latex project public {LICENSE} (?:either )?{VERSION}1 ([0-3][a-c]?)",
    ),
    (r"php-3.\1", "php", f"php {LICENSE} {VERSION}3 (01?)"),
    (r"zpl-2.\1", "zope", f"zope public {LICENSE} (?:zpl )?{VERSION}2 ([01])"),
    (r"apsl-\1.\2", "apple", f"apple public source {LICENSE} {VERSION}([12]) ([012])"),
    (r"cecill-\1.\2", "cecill", f"cecill (?:{LICENSE} )?{VERSION}([12]) ([01])"),
    (r"cecill-\1", "cecill", "cecill ([bc])"),
    (
        r"mulanpsl-\1.0",
        "mulan",
        f"mulan (?:psl|permissive software {LICENSE}) {VERSION}([12])",
    ),
    (r"ogl-uk-\1.0", "government", f"open government licence {VERSION}([123]) 0"),
    (r"cdla-\1-\2.0", "cdla", "cdla (permissive|sharing) ([12]) 0"),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        f"datenlizenz deutschland (?:– )?namensnennung (?:– )?{VERSION}2 0",
    ),
    (
        "etalab-2.0",
        "ouverte",
        f"licence ouverte (?:open licence |etalab )?{VERSION}2 0",
    ),
    (r"cc-by-\1.\2", "cc", "cc by ([1-4]) ([05])"),
    (r"cc-by-\1-\2.\3", "cc", "cc by (sa|nc|nd) ([1-4]) ([05])"),
    (r"cc-by-nc-\1-\2.\3", "cc", "cc by nc (sa|nd) ([1-4]) ([05])"),
    (r"cc-by-\1.\2", "attribution", f"{CC} attribution (?:{LICENSE} )?([1-4]) ([05])"),
    (r"cc-by-\1.0", "attribution", "attribution ([34]) 0 (?:international|unported)"),
    (
        r"cc-by-sa-\1.\2",
        "attribution",
        f"(?:{CC} )?attribution {SA} (?:{LICENSE} )?([1-4]) ([05])",
    ),
    (
        r"cc-by-nc-\1.\2",
        "attribution",
        f"(?:{CC} )?attribution {NC} (?:{LICENSE} )?([1-4]) ([05])",
    ),
    (
        r"cc-by-nd-\1.\2",
        "attribution",
        f"(?:{CC} )?attribution {ND} (?:{LICENSE} )?([1-4]) ([05])",
    ),
    (
        r"cc-by-nc-sa-\1.\2",
        "attribution",
        f"(?:{CC} )?attribution {NC} {SA} (?:{LICENSE} )?([1-4]) ([05])",
    ),
    (
        r"cc-by-nc-nd-\1.\2",
        "attribution",
        f"(?:{CC} )?attribution {NC} {ND} (?:{LICENSE} )?([1-4]) ([05])",
    ),
    ("cc0-1.0", "cc0", "cc0 1 0(?: universal)?"),
)

# License names without a version, and rights-reserved notices.
NAME_RULES = (
    ("mit", "mit", f"(?:mit|mit x11|mit expat|mit style) {LICENSE}d?"),
    ("mit", "mit", f"{LICENSE} mit"),
    ("mit", "mit", "(?:licen[sc]ed|released|distributed) under (?:the )?mit"),
    ("mit", "lizenz", "unter der mit lizenz"),
    ("mit", "licencia", "licencia mit"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("apache", "apache", f"apache (?:software )?{LICENSE}d?"),
    ("apache", "apache", "(?:apache lizenz|licen(?:ce|cia) apache)"),
    ("gpl", "gnu", f"gnu (?:{GPL}|public {LICENSE}|gpl)"),
    ("gpl", "gpl", f"(?:{LICENSED_UNDER}gpl|gpl {LICENSE}d?)"),
    ("gpl", "gnu", "licence publique générale gnu"),
    ("gpl", "gnu", "licencia pública general (?:de )?gnu"),
    ("lgpl", "lesser", f"(?:gnu )?lesser (?:{GPL}|gpl)"),
    ("lgpl", "library", f"(?:gnu )?library {GPL}"),
    ("agpl", "affero", f"(?:gnu )?affero (?:{GPL}|gpl)"),
    ("gfdl", "documentation", f"gnu free documentation {LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {LICENSE}"),
    ("eupl", "european", f"european union public {LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {LICENSE}"),
    ("spl-1.0", "sun", f"sun public {LICENSE}"),
    ("qpl-1.0", "q", f"q public {LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang public {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {LICENSE}"),
    ("sspl-1.0", "server", f"server side public {LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {LICENSE}"),
    (
        r"polyform-\1",
        "polyform",
        f"polyform (noncommercial|shield|strict|perimeter) {LICENSE}",
    ),
    ("commons-clause", "clause", f"commons clause {LICENSE} condition"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("openrail", "openrail", f"openrail (?:m )?{LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("psf-2.0", "python", f"python software foundation {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("oldap", "openldap", f"openldap public {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{LICENSE}",
    ),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}"),
    ("artistic", "artistic", f"{LICENSED_UNDER}(?:perl )?artistic {LICENSE}"),
    ("ofl", "font", f"open font {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("odbl-1.0", "database", f"open database {LICENSE}"),
    ("odc-by-1.0", "commons", f"open data commons attribution {LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{LICENSE}"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("open-game", "game", f"open game {LICENSE}"),
    ("opubl-1.0", "publication", f"open publication {LICENSE}"),
    ("lal", "art", f"(?:free art {LICENSE}|licence art libre)"),
    (r"cc-by-\1", "cc", "cc by (sa|nc|nd)"),
    (r"cc-by-nc-\1", "cc", "cc by nc (sa|nd)"),
    (
        "cc-by",
        "commons",
        f"{CC} (?:attribution|namensnennung|paternité|atribución|reconocimiento)",
    ),
    ("cc-by-sa", "attribution", f"(?:{CC} )?attribution {SA}"),
    ("cc-by-nc", "attribution", f"(?:{CC} )?attribution {NC}"),
    ("cc-by-nd", "attribution", f"(?:{CC} )?attribution {ND}"),
    ("cc-by-nc-sa", "attribution", f"(?:{CC} )?attribution {NC} {SA}"),
    ("cc-by-nc-nd", "attribution", f"(?:{CC} )?attribution {NC} {ND}"),
    (
        "cc-by-sa",
        "namensnennung",
        f"(?:{CC} )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", f"(?:{CC} )?namensnennung nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung", f"(?:{CC} )?namensnennung keine ?bearbeitung(?:en)?"),
    ("cc-by-sa", "partage", f"(?:{CC} )?attribution partage dans les mêmes conditions"),
    (
        "cc-by-nc",
        "commerciale",
        f"(?:{CC} )?attribution pas d[ ’]utilisation commerciale",
    ),
    (
        "cc-by-sa",
        "compartirigual",
        f"(?:{CC} )?(?:atribución|reconocimiento) compartirigual",
    ),
    ("cc-by-nc", "nocomercial", f"(?:{CC} )?(?:atribución|reconocimiento) nocomercial"),
    ("cc0-1.0", "commons", f"{CC} (?:zero|cc0)"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|text|code|image|document) is in the public domain",
    ),
    ("public-domain", "domain", "public domain (?:mark|dedication)"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "(?:placée?|tombée?) dans le domaine public"),
    ("public-domain", "dominio", "obra (?:es|está) (?:de|en el) dominio público"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r[éÉe]serv[éÉe]s"),
    (
        "reserved",
        "derechos",
        "(?:todos los derechos reservados|reservados todos los derechos)",
    ),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "proprietary",
        "written",
        f"be (?:copied|reproduced|republished) {WORD_GAP}written (?:permission|consent)",
    ),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only",
    ),
    ("no-mining", "mining", f"text and data mining {WORD_GAP}(?:reserved|prohibited)"),
)

# The three base phrases. Their labels are reported even when a higher-priority match suppresses them.
BASE_PHRASE_RULES = (
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

# Mentions that suggest license terms without stating them.
MENTION_RULES = (
    ("gpl", "gpl", "gpl"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cc0-1.0", "cc0", "cc0"),
    ("odbl-1.0", "odbl", "odbl"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc", "commons", CC),
    ("cc", "reserved", "some rights reserved"),
    ("copyright", "copyright", f"copyright (?:c |© ?)?{YEARS}"),
    ("copyright", "©", f"© {YEARS}"),
    (
        "see-license-file",
        "file",
        "see the (?:accompanying )?(?:(?:license|copying) file|file (?:license|copying))",
    ),
)


class RuleTier(NamedTuple):
    name: str
    confidence: float
    rules: tuple[tuple[str, str, str], ...]


BASE_TIER = "phrase"

# Ordered from highest to lowest priority.
TIERS = (
    RuleTier("disclaimer", 0.0, DISCLAIMER_RULES),
    RuleTier("identifier", 1.0, IDENTIFIER_RULES),
    RuleTier("wording", 0.95, LICENSE_TEXT_RULES),
    RuleTier("versioned name", 0.9, VERSIONED_NAME_RULES),
    RuleTier("name", 0.8, NAME_RULES),
    RuleTier(BASE_TIER, 0.7, BASE_PHRASE_RULES),
    RuleTier("mention", 0.4, MENTION_RULES),
)
