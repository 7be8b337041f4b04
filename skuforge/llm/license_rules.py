"""Signatures of licenses and copyright notices, matched on lower-case words with one space between them.

A line has a label, keywords of which its text always holds one, and an expression. In
expressions ``license`` also matches ``licence``, and ``@`` stands for an optional
"version" or "v" before a number. A full stop inside a number is a space.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# Sentences that only a license or notice itself holds.
CLAUSES = """
mit                  permission is          permission is hereby granted free of charge to any person obtaining a copy of this software
mit                  permission notice      the above copyright notice and this permission notice shall be included in all copies or substantial portions
isc                  permission to use      permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd                 permission to use      permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
hpnd                 permission to use      permission to use copy modify and distribute this software and its documentation for any purpose
bsd                  redistribution         redistribution and use in source and binary forms with or without modification are permitted
bsd-2-clause         redistributions        redistributions in binary form must reproduce the above copyright notice
bsd-3-clause         endorse                neither the name of .{1,120} may be used to endorse or promote products derived from this software
bsd-4-clause         advertising            all advertising materials mentioning features or use of this software must display the following acknowledgement
apache-2.0           apache                 licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0           as is                  unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis
gpl                  redistribute it        this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
lgpl                 redistribute it        this library is free software you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license
agpl                 redistribute it        this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license
gpl                  gnu                    you should have received a copy of the gnu general public license
lgpl                 gnu                    you should have received a copy of the gnu (lesser|library) general public license
agpl                 gnu                    you should have received a copy of the gnu affero general public license
gfdl                 gnu                    permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0              mozilla                this source code form is subject to the terms of the mozilla public license @2 0
mpl-1.1              mozilla                the contents of this file are subject to the mozilla public license @1 1
epl-1.0              eclipse                this program and the accompanying materials are made available under the terms of the eclipse public license @1 0
epl-2.0              eclipse                this program and the accompanying materials are made available under the terms of the eclipse public license @2 0
zlib                 misrepresented         the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib                 altered                altered source versions must be plainly marked as such
unlicense            unencumbered           this is free and unencumbered software released into the public domain
wtfpl                what the               you just do what the fuck you want to
boost-1.0            machine                permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
cc0-1.0              waive                  to the extent possible under law .{1,120} has waived all copyright and related or neighboring rights
cc-by                remix                  you are free to share copy and redistribute the material in any medium or format
cc-by-sa             share alike            if you remix transform or build upon the material you must distribute your contributions under the same license
cc-by-nc             commercial             you may not use the material for commercial purposes
cc-by-nd             remix                  if you remix transform or build upon the material you may not distribute the modified material
ofl-1.1              font                   this font software is licensed under the sil open font license
beerware             beer                   if we meet some day and you think this stuff is worth it you can buy me a beer
json                 evil                   the software shall be used for good not evil
artistic             artistic               you may distribute this (package|module) under the terms of (either )?the artistic license
perl                 perl                   you can redistribute it and or modify it under the same terms as perl itself
php-3.01             php                    this product includes php software freely available from
openssl              openssl                this product includes software developed by the openssl project
ijg                  jpeg                   this software is based in part on the work of the independent jpeg group
ms-pl                microsoft              this license governs use of the accompanying software if you use the software you accept this license
public-domain        public domain          (this|the) (work|file|text|software|code|document|article|image) (is|has been placed) in the public domain
public-domain        public domain          (dedicated|released) (in)?to the public domain
reserved             reproduced             no part of this (publication|book|work|document|site) may be reproduced
reserved             reproduction           (unauthori[sz]ed )?reproduction (or|and) distribution .{0,60}prohibited
reserved             permission             (without|with) (the )?(prior|express|written)( written)? permission of the (publisher|author|copyright (holder|owner))
proprietary          confidential           (proprietary and confidential|confidential and proprietary)
proprietary          end user               end user license agreement
proprietary          trade secrets          contains (valuable )?trade secrets
no-warranty          warranty               without warranty of any kind
no-warranty          merchantability        implied warrant(y|ies) of merchantability
terms                terms of               (subject to|governed by) (the |our )?terms of (use|service)
"""

# Names of licenses. Each also matches behind "licensed under the", and its label as a declared identifier.
NAMES = """
mit                  mit                    (mit|expat|x11) license
mit-0                mit no                 mit no attribution( license)?
isc                  isc                    isc license
bsd-2-clause         bsd                    (simplified bsd|freebsd|bsd 2 clause|2 clause bsd|two clause bsd)( license)?
bsd-3-clause         bsd                    (new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)( license)?
bsd-4-clause         bsd                    (original bsd|bsd 4 clause|4 clause bsd|four clause bsd)( license)?
0bsd                 bsd                    (0bsd|zero clause bsd|bsd zero clause)( license)?
bsd                  bsd                    bsd( style)? license
apache-1.0           apache                 apache( software)? license @1( 0)?
apache-1.1           apache                 apache( software)? license @1 1
apache-2.0           apache                 (apache( software)? license @2( 0)?|apache 2 0( license)?)
apache               apache                 apache( software)? license
gpl-1.0              general public|gpl     (gnu )?(general public license|gpl) @1( 0)?( or( any)? later( version)?)?
gpl-2.0              general public|gpl     (gnu )?(general public license|gpl) @2( 0)?( only| or( any)? later( version)?)?
gpl-3.0              general public|gpl     (gnu )?(general public license|gpl) @3( 0)?( only| or( any)? later( version)?)?
gpl                  general public         (gnu )?general public license
gpl                  gpl                    (gnu gpl|gpl( license)?)
lgpl-2.0             library general|lgpl   (gnu )?(library general public license|lgpl) @2( 0)?( only| or( any)? later( version)?)?
lgpl-2.1             lesser general|lgpl    (gnu )?(lesser general public license|lgpl) @2 1( only| or( any)? later( version)?)?
lgpl-3.0             lesser general|lgpl    (gnu )?(lesser general public license|lgpl) @3( 0)?( only| or( any)? later( version)?)?
lgpl                 general public         (gnu )?(lesser|library) general public license
lgpl                 lgpl                   (gnu )?lgpl( license)?
agpl-1.0             affero                 affero general public license @1( 0)?
agpl-3.0             affero|agpl            (gnu )?(affero general public license|agpl) @3( 0)?( only| or( any)? later( version)?)?
agpl                 affero                 (gnu )?affero general public license
agpl                 agpl                   (gnu )?agpl( license)?
gfdl-1.1             free doc               (gnu )?free documentation license @1 1
gfdl-1.2             free doc               (gnu )?free documentation license @1 2
gfdl-1.3             free doc               (gnu )?free documentation license @1 3
gfdl                 free doc               (gnu )?free documentation license
mpl-1.0              mozilla                mozilla public license @1 0
mpl-1.1              mozilla                mozilla public license @1 1
mpl-2.0              mozilla                mozilla public license @2( 0)?
mpl                  mozilla                mozilla public license
mpl-2.0              mpl                    mpl @2( 0)?
epl-1.0              eclipse                eclipse public license @1( 0)?
epl-2.0              eclipse                eclipse public license @2( 0)?
epl                  eclipse                eclipse public license
cddl-1.0             common dev             common development and distribution license @1 0
cddl-1.1             common dev             common development and distribution license @1 1
cddl                 common dev             common development and distribution license
cpl-1.0              common pub             common public license( @1 0)?
ipl-1.0              ibm                    ibm public license( @1 0)?
apsl-2.0             apple                  apple public source license( @2 0)?
artistic-1.0         artistic               artistic license @1( 0)?
artistic-2.0         artistic               artistic license @2( 0)?
artistic             artistic               artistic license
boost-1.0            boost                  boost software license( @1 0)?
zlib                 zlib                   zlib( libpng)? license
libpng               libpng                 libpng license
unlicense            unlicense              (the )?unlicense
wtfpl                public license         do what the fuck you want to public license
wtfpl                wtfpl                  wtfpl
cc0-1.0              cc0                    (cc0|creative commons (zero|cc0))( @1 0)?( universal)?
cc-pdm-1.0           public domain          (creative commons )?public domain mark( @1 0)?
cc-by-1.0            cc by|commons          (cc by|creative commons attribution)( license)? @1 0
cc-by-2.0            cc by|commons          (cc by|creative commons attribution)( license)? @2 0
cc-by-2.5            cc by|commons          (cc by|creative commons attribution)( license)? @2 5
cc-by-3.0            cc by|commons          (cc by|creative commons attribution)( license)? @3 0
cc-by-4.0            cc by|commons          (cc by|creative commons attribution)( license)? @4 0
cc-by-sa-2.0         cc by|commons          (cc by sa|creative commons attribution share ?alike)( license)? @2 0
cc-by-sa-3.0         cc by|commons          (cc by sa|creative commons attribution share ?alike)( license)? @3 0
cc-by-sa-4.0         cc by|commons          (cc by sa|creative commons attribution share ?alike)( license)? @4 0
cc-by-sa             cc by                  cc by sa
cc-by-sa             share                  (creative commons )?attribution share ?alike( license)?
cc-by-nc-2.0         cc by|commons          (cc by nc|creative commons attribution non ?commercial)( license)? @2 0
cc-by-nc-3.0         cc by|commons          (cc by nc|creative commons attribution non ?commercial)( license)? @3 0
cc-by-nc-4.0         cc by|commons          (cc by nc|creative commons attribution non ?commercial)( license)? @4 0
cc-by-nc             cc by                  cc by nc
cc-by-nc             commercial             (creative commons )?attribution non ?commercial( license)?
cc-by-nd-4.0         cc by|commons          (cc by nd|creative commons attribution no ?deriv(ative)?s)( license)? @4 0
cc-by-nd             cc by                  cc by nd
cc-by-nd             deriv                  (creative commons )?attribution no ?deriv(ative)?s( license)?
cc-by-nc-sa-3.0      cc by|commons          (cc by nc sa|creative commons attribution non ?commercial share ?alike)( license)? @3 0
cc-by-nc-sa-4.0      cc by|commons          (cc by nc sa|creative commons attribution non ?commercial share ?alike)( license)? @4 0
cc-by-nc-sa          cc by                  cc by nc sa
cc-by-nc-nd-3.0      cc by|commons          (cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s)( license)? @3 0
cc-by-nc-nd-4.0      cc by|commons          (cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s)( license)? @4 0
cc-by-nc-nd          cc by                  cc by nc nd
cc                   commons                creative commons( public)? license
odbl-1.0             database               open (data commons )?(open )?database license( @1 0)?
odc-by-1.0           commons                open data commons attribution license( @1 0)?
pddl-1.0             dedication             (open data commons )?public domain dedication and license( @1 0)?
ogl-uk-3.0           government             open government license( @3 0)?
etalab-2.0           ouverte                licence ouverte( open license)?( @2 0)?
ofl-1.1              font                   (sil )?open font license( @1 1)?
psf-2.0              python                 python( software foundation)? license( @2( 0)?)?
php-3.01             php                    php license( @3 01)?
ruby                 ruby                   ruby license
openssl              openssl                openssl license
qpl-1.0              q public               q public license( @1 0)?
eupl-1.1             european               european union public license @1 1
eupl-1.2             european               european union public license( @1 2)?
osl-3.0              open soft              open software license( @3 0)?
afl-3.0              academic               academic free license( @3 0)?
ecl-2.0              educational            educational community license( @2 0)?
ncsa                 illinois               university of illinois ncsa open source license
upl-1.0              universal              universal permissive license( @1 0)?
ms-pl                microsoft              microsoft public license
ms-rl                microsoft              microsoft reciprocal license
mulan-psl-2.0        mulan                  mulan permissive software license( @2)?
bsl-1.1              business               business source license( @1 1)?
sspl-1.0             server side            server side public license( @1( 0)?)?
elastic-2.0          elastic                elastic license( @2( 0)?)?
openrail             rail                   (creativeml )?(open ?)?rail( m)? license
llama                llama                  llama( [234])? community license( agreement)?
vim                  vim                    vim license
postgresql           postgresql             postgresql license
curl                 curl                   curl license
latex-1.3c           latex                  latex project public license( @1 3c?)?
"""

# Signs of ownership or licensing in general.
HINTS = """
copyright            copyright              copyright( c)? (19|20)[0-9][0-9]
copyright            copyright              (19|20)[0-9][0-9] copyright
copyright            copyright              copyright (holder|owner|notice)s?
reserved             reserved               (all|some) rights (are )?reserved
licensed             under                  (licensed|released|distributed|made available) under (a|an|the)
open-source          source                 open source license
terms                license                license (agreement|terms)
"""

NOTICE = r"(?:(?:dual )?licensed|released|distributed|published|provided|available|covered) (?:under|by) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?"
# Priorities, and how surely a label found at each tells of a license.
CLAUSE, DECLARED, NOTICED, NAMED, HINT = range(5, 0, -1)
CERTAINTY = {CLAUSE: 0.95, DECLARED: 0.95, NOTICED: 0.9, NAMED: 0.6, HINT: 0.3}


@dataclass(frozen=True)
class Rule:
    """A signature: where ``pattern`` matches, ``label`` is detected with ``priority``."""

    label: str
    keywords: tuple[bytes, ...]
    pattern: re.Pattern
    priority: int


def _expression(text: str) -> str:
    text = text.replace("license", "licen[sc]e")
    return text.replace("(", "(?:").replace(" @", "(?: version)? v?").replace("@", "v?")


def _rule(label: str, keywords: str, expression: str, priority: int) -> Rule:
    return Rule(label, tuple(keywords.encode().split(b"|")), re.compile(rf"(?<= )(?:{expression})(?= )".encode()), priority)


def build_rules() -> list[Rule]:
    """All signatures, from the highest priority to the lowest."""
    rules = []
    lines = {name: [re.split(r"  +", line.strip(), maxsplit=2) for line in table.strip().splitlines()] for name, table in (("clauses", CLAUSES), ("names", NAMES), ("hints", HINTS))}
    rules += [_rule(label, keyword, _expression(text), CLAUSE) for label, keyword, text in lines["clauses"]]
    for label in dict.fromkeys(label for label, *_ in lines["names"]):
        rules.append(_rule(label, "identifier", f"spdx licen[sc]e identifier {re.sub('[-.]', ' ', label)}(?: only| or later)?", DECLARED))
    rules += [_rule(label, keyword, f"{NOTICE}(?:{_expression(text)})(?: licen[sc]e)?", NOTICED) for label, keyword, text in lines["names"]]
    rules += [_rule(label, keyword, _expression(text), NAMED) for label, keyword, text in lines["names"]]
    rules += [_rule(label, keyword, _expression(text), HINT) for label, keyword, text in lines["hints"]]
    return rules
