"""Signature rules for detecting licence declarations and rights notices in text.

Patterns match whole words in normalised text, which is lowercased and has punctuation collapsed to
single spaces: ``GPL-2.0+`` becomes ``gpl 2 0``. Each entry is a (label, keywords, pattern) tuple.
The keywords act as a prefilter, so every match of the pattern must contain at least one of them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Signature:
    """A licence detection rule.

    A rule without a ``label`` only suppresses other matches. A ``pinned`` rule is never suppressed.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float
    pinned: bool = False


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)"
_LICENSED_UNDER = (
    "(?:licen[cs]ed|released|distributed|published|available|provided|offered) under"
)
_UNDER_TERMS_OF = f"{_LICENSED_UNDER} (?:the terms of )?(?:the |an? )?"
_GENERAL_PUBLIC_LICENSE = f"general public {_LICENSE}"
_PUBLISHED_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CC_SITE = "creativecommons org licenses"
_SPDX = f"spdx {_LICENSE} identifier"
_YEAR = r"(?:19|20)\d\d"

# Phrases that are always reported, regardless of context.
_CORE_PHRASES = (
    ("mit", "license", "under the mit license"),
    ("apache-2", "apache", "apache license version 2"),
    ("cc-by-nc", "nc", "cc by nc"),
)

# Phrases that mention a licence without granting it, used to suppress false positives.
_NEGATIONS = (
    (
        None,
        "not longer never",
        f"(?:not|no longer|never) {_UNDER_TERMS_OF}(?:gnu )?[a-z0-9]+",
    ),
    (None, "incompatible", "incompatible with (?:the )?(?:gnu )?[a-z0-9]+"),
    (
        None,
        "domain",
        "(?:not|never) (?:yet )?(?:been )?(?:placed )?in the public domain",
    ),
    (None, "domain", "public domain (?:names?|registry|registrar)"),
    (None, "plate plates", f"[a-z]+ {_LICENSE} plates?"),
    (None, "server manager", f"[a-z]+ {_LICENSE} (?:server|manager)"),
)

# SPDX identifiers and licence URLs.
_IDENTIFIERS = (
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("agpl-3", "spdx", f"{_SPDX} agpl 3 0"),
    ("apache-2", "spdx", f"{_SPDX} apache 2 0"),
    ("artistic-2", "spdx", f"{_SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx", f"{_SPDX} bsd 4 clause"),
    ("boost-1", "spdx", f"{_SPDX} bsl 1 0"),
    ("busl-1.1", "spdx", f"{_SPDX} busl 1 1"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
    ("cddl", "spdx", f"{_SPDX} cddl 1 [01]"),
    ("epl-1", "spdx", f"{_SPDX} epl 1 0"),
    ("epl-2", "spdx", f"{_SPDX} epl 2 0"),
    ("eupl", "spdx", f"{_SPDX} eupl 1 [012]"),
    ("gfdl", "spdx", f"{_SPDX} gfdl 1 [123]"),
    ("gpl-2", "spdx", f"{_SPDX} gpl 2 0"),
    ("gpl-2-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3", "spdx", f"{_SPDX} gpl 3 0"),
    ("gpl-3-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("lgpl-2", "spdx", f"{_SPDX} lgpl 2 0"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1"),
    ("lgpl-3", "spdx", f"{_SPDX} lgpl 3 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mpl-2", "spdx", f"{_SPDX} mpl 2 0"),
    ("ofl", "spdx", f"{_SPDX} ofl 1 [01]"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("custom", "licenseref", f"{_SPDX} licenseref"),
    ("agpl-3", "agpl", "gnu org licenses agpl"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("boost-1", "boost", "boost org license 1 0"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("epl-1", "eclipse", "eclipse org legal epl v10"),
    ("epl-2", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("gfdl", "fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl-2", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "lgpl", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", "lgpl", "gnu org licenses lgpl 3 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mpl-2", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("unlicense", "unlicense", "unlicense org"),
)

# Sentences unique to the full text or standard header of a single licence.
_LICENSE_TEXTS = (
    (
        "0bsd",
        "hereby",
        "with or without fee is hereby granted the software is provided",
    ),
    (
        "agpl-3",
        "remote",
        f"remote network interaction use with the gnu {_GENERAL_PUBLIC_LICENSE}",
    ),
    (
        "apache-2",
        "apache",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    (
        "boost-1",
        "organization",
        "to any person or organization obtaining a copy of the software",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "fsf-permissive",
        "royalty",
        "are permitted in any medium without royalty provided",
    ),
    ("gfdl", "invariant", "with no invariant sections no front cover texts"),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    ("isc", "hereby", "with or without fee is hereby granted provided that the above"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ofl", "font", "with reserved font names?"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
)

# Full licence names, and abbreviations with a version.
_LICENSE_NAMES = (
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GENERAL_PUBLIC_LICENSE}|gpl)"),
    (
        "agpl-3",
        "affero",
        f"(?:gnu )?affero (?:{_GENERAL_PUBLIC_LICENSE}|gpl) {_PUBLISHED_BY_FSF}{_VERSION_PREFIX}3",
    ),
    ("agpl-3", "agpl agpl3 agplv3", f"agpl(?: {_VERSION_PREFIX}|v)?3"),
    ("gfdl", "documentation", f"gnu free documentation {_LICENSE}"),
    ("gpl", "gnu", f"gnu (?:{_GENERAL_PUBLIC_LICENSE}|public {_LICENSE}|gpl)"),
    (
        "gpl-1",
        "gnu",
        f"gnu (?:{_GENERAL_PUBLIC_LICENSE}|gpl) {_PUBLISHED_BY_FSF}{_VERSION_PREFIX}1",
    ),
    (
        "gpl-2",
        "gnu",
        f"gnu (?:{_GENERAL_PUBLIC_LICENSE}|gpl) {_PUBLISHED_BY_FSF}{_VERSION_PREFIX}2",
    ),
    ("gpl-2", "gnu", f"version 2 of the gnu {_GENERAL_PUBLIC_LICENSE}"),
    ("gpl-2", "gpl gpl2 gplv2", f"gpl(?: {_VERSION_PREFIX}|v)?2"),
    (
        "gpl-2-or-later",
        "gnu",
        f"gnu {_GENERAL_PUBLIC_LICENSE} {_PUBLISHED_BY_FSF}{_VERSION_PREFIX}2 (?:of the {_LICENSE} )?{_OR_LATER}",
    ),
    (
        "gpl-2-or-later",
        "gpl gpl2 gplv2",
        f"(?:gnu )?gpl(?: {_VERSION_PREFIX}|v)?2 (?:0 )?{_OR_LATER}",
    ),
    (
        "gpl-3",
        "gnu",
        f"gnu (?:{_GENERAL_PUBLIC_LICENSE}|gpl) {_PUBLISHED_BY_FSF}{_VERSION_PREFIX}3",
    ),
    ("gpl-3", "gnu", f"version 3 of the gnu {_GENERAL_PUBLIC_LICENSE}"),
    ("gpl-3", "gpl gpl3 gplv3", f"gpl(?: {_VERSION_PREFIX}|v)?3"),
    (
        "gpl-3-or-later",
        "gnu",
        f"gnu {_GENERAL_PUBLIC_LICENSE} {_PUBLISHED_BY_FSF}{_VERSION_PREFIX}3 (?:of the {_LICENSE} )?{_OR_LATER}",
    ),
    (
        "gpl-3-or-later",
        "gpl gpl3 gplv3",
        f"(?:gnu )?gpl(?: {_VERSION_PREFIX}|v)?3 (?:0 )?{_OR_LATER}",
    ),
    (
        "lgpl",
        "lesser library",
        f"(?:gnu )?(?:lesser|library) (?:{_GENERAL_PUBLIC_LICENSE}|gpl)",
    ),
    (
        "lgpl-2",
        "library",
        f"(?:gnu )?library (?:{_GENERAL_PUBLIC_LICENSE}|gpl) {_PUBLISHED_BY_FSF}{_VERSION_PREFIX}2",
    ),
    ("lgpl-2", "lgpl lgpl2 lgplv2", f"lgpl(?: {_VERSION_PREFIX}|v)?2"),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser (?:{_GENERAL_PUBLIC_LICENSE}|gpl) {_PUBLISHED_BY_FSF}{_VERSION_PREFIX}2 1",
    ),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", f"lgpl(?: {_VERSION_PREFIX}|v)?2 1"),
    (
        "lgpl-3",
        "lesser",
        f"(?:gnu )?lesser (?:{_GENERAL_PUBLIC_LICENSE}|gpl) {_PUBLISHED_BY_FSF}{_VERSION_PREFIX}3",
    ),
    ("lgpl-3", "lgpl lgpl3 lgplv3", f"lgpl(?: {_VERSION_PREFIX}|v)?3"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    (
        "cecill",
        "cecill",
        f"{_LICENSE} cecill|cecill (?:[bc] )?(?:free software )?{_LICENSE}",
    ),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cpl", "license licence", f"common public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("epl-1", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1"),
    ("epl-2", "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    ("mpl-2", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("osl", "license licence", f"open software {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("apache-2", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2"),
    ("apache-2", "apache", f"apache {_VERSION_PREFIX}2 (?:0 )?{_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    (
        "artistic-1",
        "artistic",
        f"perl artistic {_LICENSE}|artistic {_LICENSE} {_VERSION_PREFIX}1",
    ),
    ("artistic-1", "perl", "under the same terms as perl(?: 5)? itself"),
    ("artistic-2", "artistic", f"(?:perl )?artistic {_LICENSE} {_VERSION_PREFIX}2"),
    ("beerware", "beerware ware", f"beer ?ware {_LICENSE}"),
    ("blue-oak", "oak", f"blue oak model {_LICENSE}"),
    ("boost-1", "boost", f"boost software {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:(?:2|two) clause|simplified) bsd(?: {_LICENSE})?|bsd 2 clause",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:3|three) clause bsd(?: {_LICENSE})?|bsd 3 clause"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:(?:4|four) clause|original) bsd {_LICENSE}|bsd 4 clause",
    ),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("mit", "license licence", f"(?:mit|expat|x11) (?:style )?{_LICENSE}"),
    ("mit-0", "attribution", "mit no attribution"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    (
        "php",
        "php",
        f"php {_LICENSE} {_VERSION_PREFIX}3|version 3 01? of the php {_LICENSE}",
    ),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document|software and document) (?:notice and )?{_LICENSE}",
    ),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("cc-by", "cc", "cc by"),
    ("cc-by", "commons", _CC),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by",
        "atribución reconocimiento",
        "creative commons (?:atribución|reconocimiento)",
    ),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc", "commerciale", f"{_CC} pas d(?: |’)utilisation commerciale"),
    ("cc-by-nc", "kommerziell", "creative commons namensnennung nicht kommerziell"),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    ("cc-by-nc-nd", "nc", "cc by nc nd"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "nc", "cc by nc sa"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by-sa", "commons", f"{_CC} partage dans les mêmes conditions"),
    (
        "cc-by-sa",
        "commons",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc0", "cc0 commons", "creative commons (?:zero|cc0)|cc0 1 0"),
    ("cdla", "community", f"community data {_LICENSE} agreement"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("etalab", "ouverte", "licence ouverte"),
    ("free-art", "license licence", f"free art {_LICENSE}|licence art libre"),
    ("gutenberg", "gutenberg", f"project gutenberg (?:tm )?{_LICENSE}"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("ogl", "license licence", f"open government {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {_LICENSE}"),
    ("busl-1.1", "license licence", f"business source {_LICENSE}"),
    ("commons-clause", "commons", f"commons clause {_LICENSE} condition"),
    ("elastic", "elastic", f"elastic {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail rail", f"open ?rail (?:m )?{_LICENSE}"),
    (
        "polyform",
        "polyform",
        f"polyform (?:{_NC}|shield|strict|perimeter|small business)",
    ),
    ("sspl", "server", f"server side public {_LICENSE}"),
)

# Rights notices that do not name a licence.
_NOTICES = (
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés reserves", "tous droits (?:réservés|reserves)"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "zastrzeżone", "wszelkie prawa zastrzeżone"),
    ("confidential", "confidential", "(?:proprietary|privileged) and confidential"),
    ("confidential", "confidential", "confidential and (?:proprietary|privileged)"),
    ("confidential", "internal", "for internal use only"),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    (
        "no-ai-training",
        "train",
        "not be used to train (?:any )?(?:ai|artificial intelligence)",
    ),
    (
        "no-ai-training",
        "mining",
        "text and data mining (?:is |are )?(?:prohibited|reserved)",
    ),
    ("no-ai-training", "mining", "including those for text and data mining"),
    ("no-redistribution", "reproduced", "no part of this [a-z]+ may be reproduced"),
    ("no-redistribution", "redistributed", "may not be (?:[a-z]+ ){0,5}redistributed"),
    (
        "no-redistribution",
        "prohibited",
        "unauthori[sz]ed copying (?:[a-z]+ ){0,8}prohibited",
    ),
    ("no-redistribution", "interdite", "(?:toute )?reproduction (?:est )?interdite"),
    ("no-redistribution", "nachdruck", "nachdruck (?:verboten|nur mit genehmigung)"),
    ("no-redistribution", "prohibida", "prohibida (?:su|la) reproducción"),
    ("non-commercial", "commercial noncommercial", f"{_NC} (?:use|purposes) only"),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is prohibited",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", "this [a-z]+ is in the public domain"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "copyright", "no known copyright restrictions"),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
)

# Low-confidence hints, suppressed by any overlapping higher-priority match.
_HINTS = (
    ("agpl", "agpl", f"{_UNDER_TERMS_OF}(?:gnu )?agpl"),
    ("apache", "apache", f"{_UNDER_TERMS_OF}apache"),
    ("apache-2", "apache", f"{_UNDER_TERMS_OF}apache {_VERSION_PREFIX}2"),
    ("bsd", "bsd", f"{_UNDER_TERMS_OF}bsd|bsd licen[cs]ed"),
    ("copyright", "copyright", f"copyright (?:c |© ?)?{_YEAR}"),
    ("copyright", "©", f"© {_YEAR}"),
    (
        "creative-commons",
        "commons",
        f"creative commons {_LICENSE}|{_UNDER_TERMS_OF}creative commons",
    ),
    ("creative-commons", "reserved", "some rights reserved"),
    ("cc0", "cc0", f"{_UNDER_TERMS_OF}cc0"),
    ("gfdl", "gfdl", f"{_UNDER_TERMS_OF}gfdl"),
    ("gpl", "gpl", f"{_UNDER_TERMS_OF}gpl|gpl licen[cs]ed?"),
    ("lgpl", "lgpl", f"{_UNDER_TERMS_OF}(?:gnu )?lgpl|lgpl licen[cs]ed?"),
    ("mit", "under", f"{_UNDER_TERMS_OF}mit"),
    ("mit", "licensed licenced", "mit licen[cs]ed"),
    ("mpl", "mpl", f"{_UNDER_TERMS_OF}mpl"),
    ("unlicense", "unlicense", f"{_UNDER_TERMS_OF}unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
)


def _build_signatures(
    entries: Iterable[tuple], priority: int, confidence: float, pinned: bool = False
) -> list[Signature]:
    return [
        Signature(label, tuple(keywords.split()), pattern, priority, confidence, pinned)
        for label, keywords, pattern in entries
    ]


SIGNATURES = (
    *_build_signatures(_NEGATIONS, 60, 0.0),
    *_build_signatures(_IDENTIFIERS, 50, 1.0),
    *_build_signatures(_LICENSE_TEXTS, 40, 0.95),
    *_build_signatures(_CORE_PHRASES, 30, 0.9, pinned=True),
    *_build_signatures(_LICENSE_NAMES, 30, 0.85),
    *_build_signatures(_NOTICES, 20, 0.7),
    *_build_signatures(_HINTS, 10, 0.5),
)
