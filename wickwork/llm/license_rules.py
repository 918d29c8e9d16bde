"""License detection signatures, ordered from highest to lowest confidence.

A signature pairs a label with a regex over normalized text (lowercase words separated by single
spaces): "Apache License, Version 2.0" becomes ``apache license version 2 0``. Patterns match whole
words. The uppercase part of a pattern is its prefilter keyword: every match must contain it at the
start of a word, and the regex is skipped if it is absent. Labels use SPDX IDs where available.
"""

import re
from typing import NamedTuple

# Optional text between a license name and its version number, written as "~" in the tables.
_VERSION_PATTERN = "( as published by( [a-z]+){4,5})? ?(version |ver |v ?)?"


class Signature(NamedTuple):
    """A pattern that identifies a license, with a match confidence from 0 to 1."""

    label: str
    keyword: str
    regex: str
    confidence: float
    is_pinned: bool = False
    """Whether to keep a match even when a higher-priority match contains it."""


def parse_signatures(
    confidence: float, table: str, is_pinned: bool = False
) -> tuple[Signature, ...]:
    """Parse signatures from a table with one label and pattern per line."""
    signatures = []
    for line in table.strip().splitlines():
        label, pattern = line.split(maxsplit=1)
        (keyword,) = re.findall(r"[A-Z]+(?: [A-Z]+)*", pattern)
        regex = pattern.lower().replace("~", _VERSION_PATTERN)
        signatures.append(
            Signature(label, keyword.lower(), regex, confidence, is_pinned)
        )
    return tuple(signatures)


SPDX_IDENTIFIERS = parse_signatures(
    1.0,
    """
    mit-0           SPDX license identifier mit 0
    mit             SPDX license identifier mit
    apache-2.0      SPDX license identifier apache 2 0
    apache-1.1      SPDX license identifier apache 1 1
    agpl-3.0        SPDX license identifier agpl 3 0( only| or later)?
    lgpl-3.0        SPDX license identifier lgpl 3 0( only| or later)?
    lgpl-2.1        SPDX license identifier lgpl 2 1( only| or later)?
    lgpl-2.0        SPDX license identifier lgpl 2 0( only| or later)?
    gpl-3.0         SPDX license identifier gpl 3 0( only| or later)?
    gpl-2.0         SPDX license identifier gpl 2 0( only| or later)?
    gfdl-1.3        SPDX license identifier gfdl 1 3( only| or later)?
    bsd-4-clause    SPDX license identifier bsd 4 clause
    bsd-3-clause    SPDX license identifier bsd 3 clause
    bsd-2-clause    SPDX license identifier bsd 2 clause
    0bsd            SPDX license identifier 0bsd
    isc             SPDX license identifier isc
    mpl-2.0         SPDX license identifier mpl 2 0
    epl-2.0         SPDX license identifier epl 2 0
    epl-1.0         SPDX license identifier epl 1 0
    eupl-1.2        SPDX license identifier eupl 1 2
    bsl-1.0         SPDX license identifier bsl 1 0
    busl-1.1        SPDX license identifier busl 1 1
    cc0-1.0         SPDX license identifier cc0 1 0
    unlicense       SPDX license identifier unlicense
    zlib            SPDX license identifier zlib
    """,
)

LICENSE_TEXTS = parse_signatures(
    0.95,
    """
    mit             permission is HEREBY granted free of charge to any person obtaining a copy
    bsl-1.0         permission is HEREBY granted free of charge to any person or organization
    mit             this PERMISSION notice shall be included in all copies or substantial portions
    ncsa            to deal with the SOFTWARE without restriction
    isc             for any purpose with or without fee is HEREBY granted provided that
    0bsd            for any purpose with or without fee is HEREBY granted the software is
    hpnd            documentation for any purpose and without fee is HEREBY granted
    postgresql      without fee and without a written agreement is HEREBY granted
    bsd-4-clause    all ADVERTISING materials mentioning features or use of this software
    bsd-3-clause    be used to ENDORSE or promote products derived from this software
    bsd             REDISTRIBUTION and use in source and binary forms
    bsd             REDISTRIBUTIONs of source code must retain the above copyright notice
    apache-2.0      you may not use this file except in COMPLIANCE with the license
    apache-2.0      licensed to the APACHE software foundation asf under one or more
    apache-1.1      includes software developed by the APACHE software foundation
    mpl-2.0         if a copy of the MPL was not distributed with this file
    mpl-2.0         this source code form is INCOMPATIBLE with secondary licenses
    agpl-3.0        ensure COOPERATION with the community in the case of network server software
    gpl-3.0         is a free COPYLEFT license for software and other kinds of works the
    zlib            the origin of this software must not be MISREPRESENTED
    zlib            ALTERED source versions must be plainly marked as such
    unlicense       this is free and UNENCUMBERED software released into the public domain
    json            the SOFTWARE shall be used for good not evil
    beerware        you can BUY ME A BEER in return
    blessing        in place of a legal notice here is a BLESSING
    ofl-1.1         neither the font SOFTWARE nor any of its individual components
    fsfap           permitted in any medium without ROYALTY provided the copyright notice
    fsful           gives UNLIMITED permission to copy (and or )?distribute (and modify )?it
    cc0-1.0         has WAIVED all copyright and related or neighbou?ring rights
    ms-pl           this license GOVERNS use of the accompanying software
    artistic        maintains some SEMBLANCE of artistic control
    fair            usage of the works is permitted provided that this INSTRUMENT is retained
    """,
)

LICENSE_URLS = parse_signatures(
    0.95,
    """
    cc-by-nc-nd     CREATIVECOMMONS org licenses by (nc nd|nd nc)
    cc-by-nc-sa     CREATIVECOMMONS org licenses by nc sa
    cc-by-nc        CREATIVECOMMONS org licenses by nc
    cc-by-nd        CREATIVECOMMONS org licenses by nd
    cc-by-sa        CREATIVECOMMONS org licenses by sa
    cc-by           CREATIVECOMMONS org licenses by
    cc0-1.0         CREATIVECOMMONS org publicdomain zero
    public-domain   CREATIVECOMMONS org publicdomain mark
    apache-2.0      APACHE org licenses license 2 0
    agpl-3.0        GNU org licenses agpl
    lgpl-2.1        GNU org licenses (old licenses )?lgpl 2 1
    lgpl            GNU org (licenses lgpl|copyleft lesser)
    gpl-3.0         GNU org licenses gpl 3 0
    gpl-2.0         GNU org licenses (old licenses )?gpl 2 0
    gpl             GNU org (licenses|copyleft) gpl
    gfdl            GNU org (licenses|copyleft) fdl
    mpl-2.0         MOZILLA org (en us )?mpl 2 0
    mpl             MOZILLA org (en us )?mpl
    epl-2.0         ECLIPSE org legal epl (2 0|v20)
    epl-1.0         ECLIPSE org legal epl v10
    mit             OPENSOURCE org licenses? mit
    bsd-3-clause    OPENSOURCE org licenses? bsd 3 clause
    bsd-2-clause    OPENSOURCE org licenses? bsd 2 clause
    isc             OPENSOURCE org licenses? isc
    bsl-1.0         BOOST org license 1 0
    unlicense       UNLICENSE org
    odbl-1.0        OPENDATACOMMONS org licenses odbl
    odc-by-1.0      OPENDATACOMMONS org licenses by
    pddl-1.0        OPENDATACOMMONS org licenses pddl
    ofl-1.1         scripts SIL ORG ofl
    lppl            LATEX project org lppl
    ogl-uk          NATIONALARCHIVES gov uk doc open government licence
    """,
)

FULL_NAMES = parse_signatures(
    0.9,
    """
    apache-2.0      APACHE (software )?licen[sc]e~2( 0)?
    apache-1.1      APACHE (software )?licen[sc]e~1 1
    apache-1.0      APACHE (software )?licen[sc]e~1 0
    apache-2.0      APACHE~2( 0)? licen[sc]ed?
    agpl-3.0        AFFERO general public licen[sc]e( agpl)?~3( 0)?
    agpl-1.0        AFFERO general public licen[sc]e~1( 0)?
    agpl            AFFERO (general public licen[sc]e|gpl)
    lgpl-3.0        LESSER general public licen[sc]e( lgpl)?~3( 0)?
    lgpl-2.1        LESSER general public licen[sc]e( lgpl)?~2 1
    lgpl-2.0        (library|lesser) GENERAL PUBLIC licen[sc]e~2( 0)?
    lgpl            (library|lesser) GENERAL PUBLIC licen[sc]e
    gpl-3.0         GENERAL PUBLIC licen[sc]e( gpl)?~3( 0)?
    gpl-2.0         GENERAL PUBLIC licen[sc]e( gpl)?~2( 0)?
    gpl-1.0         GENERAL PUBLIC licen[sc]e( gpl)?~1( 0)?
    gpl-3.0         version 3 of the GNU (general public licen[sc]e|gpl)
    gpl-2.0         version 2 of the GNU (general public licen[sc]e|gpl)
    gfdl-1.3        free DOCUMENTATION licen[sc]e~1 3
    gfdl-1.2        free DOCUMENTATION licen[sc]e~1 2
    gfdl-1.1        free DOCUMENTATION licen[sc]e~1 1
    mpl-2.0         MOZILLA public licen[sc]e~2( 0)?
    mpl-1.1         MOZILLA public licen[sc]e~1 1
    mpl-1.0         MOZILLA public licen[sc]e~1 0
    epl-2.0         ECLIPSE public licen[sc]e~2( 0)?
    epl-1.0         ECLIPSE public licen[sc]e~1( 0)?
    eupl-1.2        EUROPEAN union public licen[sc]e( eupl)?~1 2
    eupl-1.1        EUROPEAN union public licen[sc]e( eupl)?~1 1
    cddl-1.1        common DEVELOPMENT and distribution licen[sc]e( cddl)?~1 1
    cddl-1.0        common DEVELOPMENT and distribution licen[sc]e( cddl)?~1 0
    artistic-2.0    ARTISTIC licen[sc]e~2( 0)?
    artistic-1.0    ARTISTIC licen[sc]e~1 0
    afl-3.0         ACADEMIC free licen[sc]e( afl)?~3 0
    osl-3.0         open SOFTWARE licen[sc]e( osl)?~3 0
    ofl-1.1         OPEN FONT licen[sc]e~1 1
    lppl-1.3        LATEX project public licen[sc]e( either)?~1 3[abc]?
    ecl-2.0         EDUCATIONAL community licen[sc]e~2 0
    elastic-2.0     ELASTIC licen[sc]e~2( 0)?
    php-3.01        PHP licen[sc]e~3 01
    zpl-2.1         ZOPE public licen[sc]e( zpl)?~2 1
    bsd-4-clause    (4|four) clause BSD( licen[sc]e)?
    bsd-3-clause    (3|three) clause BSD( licen[sc]e)?
    bsd-2-clause    (2|two) clause BSD( licen[sc]e)?
    0bsd            (0|zero) clause BSD( licen[sc]e)?
    bsd-3-clause    (new|modified|revised) BSD licen[sc]e
    bsd-2-clause    simplified BSD licen[sc]e
    bsd-2-clause    FREEBSD licen[sc]e
    bsd-4-clause    (original|old) BSD licen[sc]e
    mit-0           MIT NO ATTRIBUTION
    cc-by-nc-nd     (creative commons )?ATTRIBUTION non ?commercial no ?deriv[a-z]*
    cc-by-nc-sa     (creative commons )?ATTRIBUTION non ?commercial share ?alike
    cc-by-nc        (creative commons )?ATTRIBUTION non ?commercial
    cc-by-nd        (creative commons )?ATTRIBUTION no ?deriv[a-z]*
    cc-by-sa        (creative commons )?ATTRIBUTION share ?alike
    cc-by-nc-nd     (creative commons )?NAMENSNENNUNG nicht ?kommerziell keine ?bearbeitung(en)?
    cc-by-nc-sa     (creative commons )?NAMENSNENNUNG nicht ?kommerziell weitergabe unter gleichen
    cc-by-nc        (creative commons )?NAMENSNENNUNG nicht ?kommerziell
    cc-by-sa        (creative commons )?NAMENSNENNUNG weitergabe unter gleichen bedingungen
    cc-by-nc        (creative commons )?ATTRIBUTION pas d( |’)utilisation commerciale
    cc-by-sa        (creative commons )?ATTRIBUTION partage dans les mêmes conditions
    cc-by-nc        (creative commons )?(atribución|reconocimiento) NOCOMERCIAL
    cc-by-sa        (creative commons )?(atribución|reconocimiento) COMPARTIR ?igual
    cc-by           CREATIVE COMMONS (attribution|namensnennung|atribución|reconocimiento)
    cc0-1.0         CREATIVE COMMONS (zero|cc0)
    pddl-1.0        PUBLIC DOMAIN dedication and licen[sc]e
    cc0-1.0         PUBLIC DOMAIN dedication
    """,
)

# The three most common license names. Pinned so that other matches never suppress them.
COMMON_NAMES = parse_signatures(
    0.8,
    """
    mit             MIT LICENSE
    apache          APACHE license
    gpl             GENERAL PUBLIC license
    """,
    is_pinned=True,
)

NAMES = parse_signatures(
    0.8,
    """
    mit             (mit (style |x11 )?|expat |x11 )LICEN[sc]ed?
    mit             LICEN(ce|cia) mit
    mit             unter der mit LIZENZ
    apache          APACHE (software license|licence|lizenz)
    apache          licen(ce|cia) APACHE
    gpl             GENERAL PUBLIC licence
    gpl             GNU public licen[sc]e
    gpl             LICENCE publique générale
    gpl             LICENCIA pública general
    gpl             ALLGEMEINE öffentliche (gnu )?lizenz
    gfdl            free DOCUMENTATION licen[sc]e
    bsd             BSD (style |like )?licen[sc]ed?
    isc             ISC licen[sc]ed?
    mpl             MOZILLA public licen[sc]e
    npl             NETSCAPE public licen[sc]e
    epl             ECLIPSE public licen[sc]e
    bsd-3-clause    ECLIPSE distribution licen[sc]e
    eupl            EUROPEAN union public licen[sc]e
    cddl            common DEVELOPMENT and distribution licen[sc]e
    cpl-1.0         COMMON PUBLIC licen[sc]e
    cpal-1.0        COMMON PUBLIC attribution licen[sc]e
    ipl-1.0         IBM public licen[sc]e
    apsl            APPLE public source licen[sc]e
    ms-pl           MICROSOFT (public|permissive) licen[sc]e
    ms-rl           MICROSOFT reciprocal licen[sc]e
    bsl-1.0         BOOST software licen[sc]e
    busl-1.1        BUSINESS SOURCE licen[sc]e
    sspl-1.0        SERVER SIDE public licen[sc]e
    artistic        (perl|clarified) ARTISTIC licen[sc]e
    afl             ACADEMIC free licen[sc]e
    osl             open SOFTWARE licen[sc]e
    ofl             OPEN FONT licen[sc]e
    lppl            LATEX project public licen[sc]e
    psf-2.0         PYTHON software foundation licen[sc]e
    php             PHP licen[sc]e
    ruby            RUBY licen[sc]e
    zlib            ZLIB (libpng )?licen[sc]e
    openssl         OPENSSL licen[sc]e
    postgresql      POSTGRESQL licen[sc]e
    ncsa            NCSA open source licen[sc]e
    upl-1.0         UNIVERSAL PERMISSIVE licen[sc]e
    blueoak-1.0.0   BLUE OAK model licen[sc]e
    mulanpsl        MULAN (permissive software licen[sc]e|psl)
    cecill          CECILL( [bc])?
    qpl-1.0         q PUBLIC LICEN[sc]e
    oldap           OPENLDAP public licen[sc]e
    sleepycat       SLEEPYCAT (public )?licen[sc]e
    unicode         UNICODE (inc )?licen[sc]e
    vim             VIM licen[sc]e
    nasa-1.3        NASA open source agreement
    cpol            CODE PROJECT open licen[sc]e
    polyform        POLYFORM (noncommercial|small business|shield|strict|perimeter)
    hippocratic     HIPPOCRATIC licen[sc]e
    commons-clause  COMMONS CLAUSE
    odbl-1.0        open DATABASE licen[sc]e
    odc-by-1.0      open data COMMONS ATTRIBUTION licen[sc]e
    cdla            COMMUNITY DATA licen[sc]e agreement
    ogl             open GOVERNMENT licen[sc]e
    etalab          LICENCE ouverte
    dl-de           DATENLIZENZ deutschland
    lal             LICENCE art libre
    lal             FREE ART licen[sc]e
    openrail        OPENRAIL( m)?
    unlicense       the UNLICENSE
    beerware        BEERWARE
    """,
)

ABBREVIATIONS = parse_signatures(
    0.7,
    """
    cc-by-nc-nd     CC BY nc nd
    cc-by-nc-sa     CC BY nc sa
    cc-by-nc        CC BY nc
    cc-by-nd        CC BY nd
    cc-by-sa        CC BY sa
    cc-by           CC BY ([1-4] [05]|licen[sc]e)
    cc0-1.0         (under|license|licence) CC(0| zero)
    cc0-1.0         CC0 (1 0|licen[sc]e)
    agpl-3.0        AGPL~3( 0)?
    lgpl-3.0        LGPL~3( 0)?
    lgpl-2.1        LGPL~2 1
    gpl-3.0         (under the )?(gnu )?GPL~3( 0)?
    gpl-2.0         (under the )?(gnu )?GPL~2( 0)?
    agpl            AGPL
    lgpl            LGPL
    gpl             (gnu|under the) GPL
    gpl             GPL licen[sc]ed?
    gfdl            GFDL
    bsd-4-clause    BSD 4 clause
    bsd-3-clause    BSD 3 clause
    bsd-2-clause    BSD 2 clause
    apache-2.0      (under|under the|license) APACHE~2( 0)?
    mit             LICEN[sc]e(d under( the)?)? mit
    mpl-2.0         MPL~2( 0)?
    mpl-1.1         MPL~1 1
    epl-2.0         EPL~2 0
    epl-1.0         EPL~1 0
    eupl            EUPL
    cddl            CDDL~1 [01]
    odbl-1.0        ODBL
    sspl-1.0        SSPL
    wtfpl           WTFPL
    """,
)

NOTICES = parse_signatures(
    0.5,
    """
    creative-commons     CREATIVE COMMONS
    public-domain        (released|placed|dedicated|is) (in|into|to) the PUBLIC DOMAIN
    public-domain        no known COPYRIGHT restrictions
    public-domain        GEMEINFREI
    public-domain        dans le DOMAINE public
    public-domain        (de|en el) DOMINIO público
    all-rights-reserved  all RIGHTS reserved
    all-rights-reserved  alle rechte VORBEHALTEN
    all-rights-reserved  tous DROITS réservés
    all-rights-reserved  todos los DERECHOS reservados
    all-rights-reserved  todos os DIREITOS reservados
    all-rights-reserved  tutti i DIRITTI (sono )?riservati
    all-rights-reserved  alle rechten VOORBEHOUDEN
    proprietary          PROPRIETARY and confidential
    proprietary          confidential and PROPRIETARY
    proprietary          END USER licen[sc]e agreement
    proprietary          UNAUTHORI[sz]ed (copying|reproduction)( [^ ]+){0,9} prohibited
    proprietary          may (not )?be REPRODUCED( [^ ]+){0,30} without( [^ ]+){0,3} permission
    non-commercial       for (personal (and )?)?non COMMERCIAL (use|purposes) only
    non-commercial       not for COMMERCIAL use
    research-only        for (academic|research|educational) PURPOSES only
    no-mining            text and data MINING( [^ ]+){0,8} (is prohibited|are reserved)
    """,
)

SIGNATURES = (
    SPDX_IDENTIFIERS
    + LICENSE_TEXTS
    + LICENSE_URLS
    + FULL_NAMES
    + COMMON_NAMES
    + NAMES
    + ABBREVIATIONS
    + NOTICES
)
