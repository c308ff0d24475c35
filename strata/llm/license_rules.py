"""Signatures of licenses, as ordered rules over a text's words.

A rule is tried only on texts that hold all of its keywords.  Its pattern matches whole words,
lower-cased and joined by single spaces, so line breaks, punctuation and case don't matter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: How much a finding says: wording that only grants or reserves rights, a license's name, its name with
#: a version, and words of the license's own notice or text.
HINT, NAMED, VERSIONED, NOTICE = range(4)

#: One rule a line: label; keywords; pattern.  A line with versions stands for one rule for each, with the
#: version in place of <v>.  LICENSE, V and GNU are short for the patterns below.
_RULES = {
    NOTICE: r"""
gpl-<v>-or-later; general foundation later; GNUgeneral public LICENSE as published by the free software foundation either version <v>(?: of the LICENSE)? or (?:at your option )?any later version; 1.0 2.0 3.0
gpl-<v>-only; general foundation; GNUgeneral public LICENSE version <v> (?:only )?as published by the free software foundation; 1.0 2.0 3.0
lgpl-<v>-or-later; general foundation later; GNU(?:lesser|library) general public LICENSE as published by the free software foundation either version <v>(?: of the LICENSE)? or (?:at your option )?any later version; 2.0 2.1 3.0
lgpl-<v>-only; general foundation; GNU(?:lesser|library) general public LICENSE version <v> (?:only )?as published by the free software foundation; 2.0 2.1 3.0
agpl-<v>-or-later; affero foundation later; GNUaffero general public LICENSE as published by the free software foundation either version <v>(?: of the LICENSE)? or (?:at your option )?any later version; 3.0
gfdl-<v>-or-later; documentation foundation later; GNUfree documentation LICENSE version <v> or any later version published by the free software foundation; 1.1 1.2 1.3
mit; permission obtaining deal; permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
mit-0; furnished permit provided; to permit persons to whom the software is furnished to do so the software is provided as is
apache-2.0; apache compliance; licensed under the apache LICENSE version 2 0 the LICENSE you may not use this file except in compliance with the LICENSE
bsd-4-clause; advertising mentioning; all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause; endorse promote; neither the names? of .{1,200}? may be used to endorse or promote products derived from this software without specific prior written permission
bsd; redistribution binary; redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
isc; permission distribute fee; permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd; permission distribute fee; permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided
mpl-2.0; mozilla subject; this source code form is subject to the terms of the mozilla public LICENSE V2 0
mpl-1.1; mozilla subject; the contents of this file are subject to the mozilla public LICENSE version 1 1
epl-2.0; eclipse available; made available under the terms of the eclipse public LICENSE V2 0
epl-1.0; eclipse available; made available under the terms of the eclipse public LICENSE V1 0
cddl-1.0; common development distribution; subject to the terms of the common development and distribution LICENSE
zlib; warranty damages arising; this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
bsl-1.0; permission obtaining accompanying; permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this LICENSE
unlicense; unencumbered domain; this is free and unencumbered software released into the public domain
cc0-1.0; dedicated waiving; dedicated the work to the public domain by waiving all
psf-2.0; psf grants licensee; psf (?:hereby )?grants licensee a nonexclusive royalty free world wide LICENSE
ofl-1.1; font software sil; this font software is licensed under the sil open font LICENSE version 1 1
""",
    VERSIONED: r"""
gpl-<v>; general public; GNUgeneral public LICENSE V<v>; 1.0 2.0 3.0
gpl-<v>; gpl; GNUgpl V<v>; 1.0 2.0 3.0
gpl-1.0; gplv1; GNUgplv1
gpl-2.0; gplv2; GNUgplv2
gpl-3.0; gplv3; GNUgplv3
gpl-2.0; gpl2; GNUgpl2
gpl-3.0; gpl3; GNUgpl3
lgpl-<v>; general public; GNU(?:lesser|library) general public LICENSE V<v>; 2.0 2.1 3.0
lgpl-<v>; lgpl; GNUlgpl V<v>; 2.0 2.1 3.0
lgpl-2.1; lgplv2; GNUlgplv2 1
lgpl-3.0; lgplv3; GNUlgplv3
agpl-<v>; affero; GNUaffero general public LICENSE V<v>; 1.0 3.0
agpl-<v>; agpl; GNUagpl V<v>; 1.0 3.0
agpl-3.0; agplv3; GNUagplv3
gfdl-<v>; documentation; GNUfree documentation LICENSE V<v>; 1.1 1.2 1.3
apache-<v>; apache; apache (?:software )?(?:LICENSE )?V<v>; 1.0 1.1 2.0
apache-2.0; asl; asl V2 0
bsd-<v>-clause; bsd; bsd <v> clause; 1 2 3 4
bsd-<v>-clause; bsd; <v> clause bsd; 1 2 3 4
bsd-2-clause; simplified bsd; simplified bsd
bsd-3-clause; modified bsd; (?:new or )?modified bsd
bsd-3-clause; new bsd; new bsd
bsd-4-clause; original bsd; original bsd
mpl-<v>; mozilla; mozilla public LICENSE V<v>; 1.0 1.1 2.0
mpl-<v>; mpl; mpl V<v>; 1.0 1.1 2.0
epl-<v>; eclipse; eclipse public LICENSE V<v>; 1.0 2.0
epl-<v>; epl; epl V<v>; 1.0 2.0
eupl-<v>; eupl; eupl V<v>; 1.0 1.1 1.2
eupl-<v>; european union; european union public LICENSE V<v>; 1.0 1.1 1.2
cpl-1.0; common public; common public LICENSE V1 0
cddl-<v>; cddl; cddl V<v>; 1.0 1.1
artistic-<v>; artistic; artistic LICENSE V<v>; 1.0 2.0
ecl-<v>; educational community; educational community LICENSE V<v>; 1.0 2.0
afl-<v>; academic free; academic free LICENSE V<v>; 1.1 1.2 2.0 2.1 3.0
osl-<v>; open software; open software LICENSE V<v>; 1.0 1.1 2.0 2.1 3.0
ofl-<v>; font; (?:sil )?open font LICENSE V<v>; 1.0 1.1
lppl-<v>; latex; latex project public LICENSE V<v>; 1.0 1.1 1.2 1.3
zpl-<v>; zope; zope public LICENSE V<v>; 1.1 2.0 2.1
apsl-<v>; apple; apple public source LICENSE V<v>; 1.0 1.1 1.2 2.0
php-<v>; php; php LICENSE V<v>; 3.0 3.01
odbl-1.0; open database; open(?: data commons)? database LICENSE V1 0
cecill-<v>; cecill; cecill V<v>; 1.0 1.1 2.0 2.1
ms-rl; microsoft reciprocal; microsoft reciprocal LICENSE
ms-pl; microsoft public; microsoft public LICENSE
busl-1.1; business source; business source LICENSE V1 1
sspl-1.0; server side public; server side public LICENSE
cc-by-<v>; cc by; cc by V<v>; 1.0 2.0 2.5 3.0 4.0
cc-by-sa-<v>; cc by sa; cc by sa V<v>; 1.0 2.0 2.5 3.0 4.0
cc-by-nc-<v>; cc by nc; cc by nc V<v>; 1.0 2.0 2.5 3.0 4.0
cc-by-nd-<v>; cc by nd; cc by nd V<v>; 1.0 2.0 2.5 3.0 4.0
cc-by-nc-sa-<v>; cc by nc sa; cc by nc sa V<v>; 1.0 2.0 2.5 3.0 4.0
cc-by-nc-nd-<v>; cc by nc nd; cc by nc nd V<v>; 1.0 2.0 2.5 3.0 4.0
cc-by-<v>; commons attribution; creative commons attribution (?:international )?(?:LICENSE )?V<v>; 1.0 2.0 2.5 3.0 4.0
cc-by-sa-<v>; commons attribution; creative commons attribution share ?alike (?:international )?(?:LICENSE )?V<v>; 1.0 2.0 2.5 3.0 4.0
cc-by-nc-<v>; commons attribution; creative commons attribution non ?commercial (?:international )?(?:LICENSE )?V<v>; 1.0 2.0 2.5 3.0 4.0
cc-by-nd-<v>; commons attribution; creative commons attribution no ?deriv(?:ative)?s (?:international )?(?:LICENSE )?V<v>; 1.0 2.0 2.5 3.0 4.0
cc-by-nc-sa-<v>; commons attribution; creative commons attribution non ?commercial share ?alike (?:international )?(?:LICENSE )?V<v>; 1.0 2.0 2.5 3.0 4.0
cc-by-nc-nd-<v>; commons attribution; creative commons attribution non ?commercial no ?deriv(?:ative)?s (?:international )?(?:LICENSE )?V<v>; 1.0 2.0 2.5 3.0 4.0
cc0-1.0; cc0; cc0(?: V1 0)?(?: universal)?
""",
    NAMED: r"""
gpl; gpl; GNUgpl(?: LICENSE)?
gpl; gnu general public; gnu general public LICENSE
lgpl; lgpl; GNUlgpl(?: LICENSE)?
lgpl; lesser general public; GNUlesser general public LICENSE
lgpl; library general public; GNUlibrary general public LICENSE
agpl; agpl; GNUagpl(?: LICENSE)?
agpl; affero; GNUaffero general public LICENSE
gfdl; gnu documentation; gnu free documentation LICENSE
mit; mit; (?:expat )?mit LICENSE
mit; mit; (?:released|licensed|available|distributed) under (?:the )?mit
mit; expat; expat LICENSE
mit; x11; x11 LICENSE
apache; apache; apache (?:software )?LICENSE
bsd; bsd; bsd(?: style)? LICENSE
isc; isc; isc LICENSE
mpl; mozilla; mozilla public LICENSE
epl; eclipse; eclipse public LICENSE
eupl; european union; european union public LICENSE
cddl; common development distribution; common development and distribution LICENSE
artistic; artistic; artistic LICENSE
zlib; zlib; zlib(?: libpng)? LICENSE
bsl-1.0; boost; boost software LICENSE
psf-2.0; python; python software foundation LICENSE
postgresql; postgresql; postgresql LICENSE
ofl; font; (?:sil )?open font LICENSE
odbl; open database; open database LICENSE
lppl; latex; latex project public LICENSE
ncsa; illinois; university of illinois ncsa open source LICENSE
unlicense; unlicense; (?:the )?unlicense
wtfpl; wtfpl; wtfpl
cecill; cecill; cecill
cc; creative commons; creative commons LICENSE
cc-by; commons attribution; creative commons attribution
cc-by-sa; commons attribution; creative commons attribution share ?alike
cc-by-nc; commons attribution; creative commons attribution non ?commercial
cc-by-nd; commons attribution; creative commons attribution no ?deriv(?:ative)?s
cc-by-nc-sa; commons attribution; creative commons attribution non ?commercial share ?alike
cc-by-nc-nd; commons attribution; creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-sa; cc by sa; cc by sa
cc-by-nc; cc by nc; cc by nc
cc-by-nd; cc by nd; cc by nd
cc-by-nc-sa; cc by nc sa; cc by nc sa
cc-by-nc-nd; cc by nc nd; cc by nc nd
""",
    HINT: r"""
public-domain; public domain; (?:released|dedicated|placed|is) (?:in ?to |to |in )?the public domain
proprietary; proprietary confidential; proprietary and confidential
proprietary; reproduced permission; (?:may|must) not be reproduced (?:\S+ ){0,12}without (?:the )?(?:prior )?(?:written )?permission
non-commercial; commercial use; (?:for )?non commercial use only
non-commercial; noncommercial use; (?:for )?noncommercial use only
no-derivatives; derivative; no derivative works
""",
}
_SHORT = {"LICENSE": "licen[cs]e", "GNU": "(?:gnu )?", "V": "(?:v ?|ver(?:sion)? )?"}


@dataclass(frozen=True)
class Rule:
    """A signature: what it shows, how strongly, the words every match holds, and the pattern."""

    label: str
    strength: int
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]


def whole_words(pattern: str) -> re.Pattern[bytes]:
    """A pattern for text that has one space before and after every word; a match begins with one."""
    return re.compile(f" (?:{pattern})(?= )".encode())


def _rule(label: str, strength: int, keywords: str, pattern: str) -> Rule:
    pattern = re.sub("|".join(_SHORT), lambda name: _SHORT[name[0]], pattern)
    return Rule(label, strength, frozenset(keywords.encode().split()), whole_words(pattern))


def license_rules() -> list[Rule]:
    """All rules, the strongest first.  Each label with a version also has a rule for its machine-readable
    tag, ``SPDX-License-Identifier``."""
    rules = []
    for strength, lines in _RULES.items():
        for line in lines.strip().splitlines():
            label, keywords, pattern, *versions = line.split("; ")
            for version in versions[0].split() if versions else [""]:
                major, _, minor = version.partition(".")
                spoken = f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}".strip()
                rules.append(_rule(label.replace("<v>", version), strength, keywords, pattern.replace("<v>", spoken)))
    named = dict.fromkeys(rule.label for rule in rules if rule.strength > HINT)
    return [_rule(label, NOTICE, "spdx identifier", "spdx license identifier " + re.sub(r"[-.]", " ", label)) for label in named] + rules
