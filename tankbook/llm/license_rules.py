"""License detection rules, ordered from highest to lowest confidence.

Each table row has a label, a list of keywords (every match must contain at least one), and a
regular expression. Patterns match whole words in normalized text: lowercase and separated by single
spaces, so "GPL-2.0" becomes "gpl 2 0". Labels are lowercase SPDX identifiers, or a license family
name when the text doesn't specify a version. Rules labeled ``-`` emit no label and only suppress
matches nested inside their own.
"""

import re
from typing import NamedTuple

from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)

# Rule kind for the four literal phrases that reports count regardless of context.
BASE = "base"


class Rule(NamedTuple):
    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    kind: str
    confidence: float


# Shared regex fragments, referenced in rule patterns as <name>.
_FRAGMENTS = {
    "license": "licen[cs]e",
    "v": "(?:version |ver |v ?)?",
    "spdx": "spdx license identifier",
    "later": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "under": "(?:licen[cs]ed|released|distributed|available|published) under (?:the terms of )?(?:the |an? )?",
    "fsf": "(?:as published by the free software foundation )?(?:either )?",
    "gpl": "(?:gnu )?general public licen[cs]e(?: gpl)?",
    "lgpl": "(?:gnu )?(?:lesser|library) (?:gnu )?general public licen[cs]e(?: lgpl)?",
    "agpl": "(?:gnu )?affero (?:gnu )?general public licen[cs]e(?: agpl)?",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "cc_url": "creativecommons org licenses",
    "osi_url": "opensource org licenses?",
}

_DENIALS = r"""
-  under    not (?:be )?<under>(?:\S+ ){1,4}?<license>(?: <v>\d(?: \d)?)?
-  longer   no longer <under>(?:\S+ ){1,4}?<license>(?: <v>\d(?: \d)?)?
-  covered  not covered by (?:the |an? )?(?:\S+ ){1,4}?<license>(?: <v>\d(?: \d)?)?
-  cc       not <under>cc by(?: nc)?(?: sa| nd)?(?: \d \d)?
-  domain   (?:not|no longer) (?:yet )?in the public domain
-  incompatible  incompatible with (?:the )?(?:gnu )?(?:[al]?gpl(?: ?v\d)?|general public <license>)
"""

_TAGS = r"""
agpl-3.0-or-later  spdx  <spdx> agpl 3 0 or later
agpl-3.0           spdx  <spdx> agpl 3 0(?: only)?
lgpl-3.0-or-later  spdx  <spdx> lgpl 3 0 or later
lgpl-3.0           spdx  <spdx> lgpl 3 0(?: only)?
lgpl-2.1-or-later  spdx  <spdx> lgpl 2 1 or later
lgpl-2.1           spdx  <spdx> lgpl 2 1(?: only)?
gpl-3.0-or-later   spdx  <spdx> gpl 3 0 or later
gpl-3.0            spdx  <spdx> gpl 3 0(?: only)?
gpl-2.0-or-later   spdx  <spdx> gpl 2 0 or later
gpl-2.0            spdx  <spdx> gpl 2 0(?: only)?
apache-2.0         spdx  <spdx> apache 2 0
mit-0              spdx  <spdx> mit 0
mit                spdx  <spdx> mit
bsd-4-clause       spdx  <spdx> bsd 4 clause
bsd-3-clause       spdx  <spdx> bsd 3 clause
bsd-2-clause       spdx  <spdx> bsd 2 clause
0bsd               spdx  <spdx> 0bsd
isc                spdx  <spdx> isc
mpl-2.0            spdx  <spdx> mpl 2 0
epl-2.0            spdx  <spdx> epl 2 0
bsl-1.0            spdx  <spdx> bsl 1 0
cc0-1.0            spdx  <spdx> cc0 1 0
unlicense          spdx  <spdx> unlicense
zlib               spdx  <spdx> zlib
"""

_TEXTS = r"""
mit            hereby           permission is hereby granted free of charge to any person obtaining a copy of this software
mit            substantial      this permission notice (?:including the next paragraph )?shall be included in all copies or substantial portions
bsl-1.0        organization     permission is hereby granted free of charge to any person or organization obtaining a copy
ofl-1.1        font             to any person obtaining a copy of the font software to use study copy merge embed
unicode        unicode          to any person obtaining a copy of the unicode data files
isc            fee              permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee
postgresql     fee              for any purpose without fee and without a written agreement is hereby granted
hpnd           fee              this software and its documentation for any purpose and without fee is hereby granted
bsd-4-clause   advertising      (?:redistribution and use in source and binary forms (?:\S+ ){1,120}?)?all advertising materials mentioning features or use of this software(?: (?:\S+ ){1,80}?to endorse or promote products derived from this software)?
bsd-3-clause   endorse          (?:redistribution and use in source and binary forms (?:\S+ ){1,120}?)?to endorse or promote products derived from this software
bsd-2-clause   redistribution   redistribution and use in source and binary forms (?:\S+ ){1,90}?provided with the distribution this software is provided
bsd            redistribution   redistribution and use in source and binary forms with or without modification are permitted
zlib           misrepresented   the origin of this software must not be misrepresented
apache-2.0     reproduction     terms and conditions for use reproduction and distribution 1 definitions
apache-2.0     asf              licensed to the apache software foundation asf under one or more contributor license agreements
gpl-3.0        copyleft         the gnu general public license is a free copyleft license for software and other kinds of works
agpl-3.0       affero           the gnu affero general public license is a free copyleft license
lgpl-3.0       incorporates     this version of the <lgpl> incorporates the terms and conditions of version 3 of the <gpl>
mpl-2.0        mozilla          this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1        mozilla          the contents of this file are subject to the mozilla public license version 1 1
cddl           development      subject to the terms of the common development and distribution license
gfdl           invariant        with no invariant sections (?:with )?no front cover texts and (?:with )?no back cover texts
fsfap          royalty          are permitted in any medium without royalty provided the copyright notice and this notice are preserved
artistic       perl             under the same terms as perl(?: 5)? itself
ruby           ruby             under the same (?:terms|<license>) as ruby(?: itself)?
unlicense      unencumbered     this is free and unencumbered software released into the public domain
cc0-1.0        waived           ha(?:s|ve) waived all copyright and related or neighbou?ring rights
blessing       blessing         in place of a legal notice here is a blessing
beerware       beer             you can buy me a beer in return
json           evil             the software shall be used for good not evil
openssl        openssl          includes software developed by the openssl project for use in the openssl toolkit
gutenberg      ebook            this ebook is for the use of anyone anywhere (?:\S+ ){0,12}?at no cost and with almost no restrictions
cc-by          unrestricted     permits unrestricted (?:re ?)?use distribution and reproduction in any medium provided the original
cc-by-nc       reproduction     permits (?:any |unrestricted )?<nc> (?:re ?)?use distribution and reproduction in any medium
commons-clause sell             the license does not grant to you the right to sell the software
"""

_LINKS = r"""
cc-by-nc-sa-4.0  creativecommons  <cc_url> by nc sa 4 0
cc-by-nc-nd-4.0  creativecommons  <cc_url> by nc nd 4 0
cc-by-nc-4.0     creativecommons  <cc_url> by nc 4 0
cc-by-sa-4.0     creativecommons  <cc_url> by sa 4 0
cc-by-nd-4.0     creativecommons  <cc_url> by nd 4 0
cc-by-4.0        creativecommons  <cc_url> by 4 0
cc-by-sa-3.0     creativecommons  <cc_url> by sa 3 0
cc-by-3.0        creativecommons  <cc_url> by 3 0
cc-by-nc-sa      creativecommons  <cc_url> by nc sa
cc-by-nc-nd      creativecommons  <cc_url> by (?:nc nd|nd nc)
cc-by-nc         creativecommons  <cc_url> by nc
cc-by-sa         creativecommons  <cc_url> by sa
cc-by-nd         creativecommons  <cc_url> by nd
cc-by            creativecommons  <cc_url> by
cc0-1.0          creativecommons  creativecommons org publicdomain zero
public-domain    creativecommons  creativecommons org (?:publicdomain mark|licenses publicdomain)
agpl-3.0         gnu              gnu org licenses agpl 3 0
lgpl-3.0         gnu              gnu org licenses lgpl 3 0
lgpl-2.1         gnu              gnu org licenses (?:old licenses )?lgpl 2 1
gpl-3.0          gnu              gnu org licenses gpl 3 0
gpl-2.0          gnu              gnu org licenses (?:old licenses )?gpl 2 0
gfdl             fdl              gnu org (?:licenses|copyleft) fdl
apache-2.0       apache           apache org licenses license 2 0
mit              opensource       <osi_url> mit(?: license)?
isc              opensource       <osi_url> isc(?: license)?
bsd-3-clause     opensource       <osi_url> bsd 3 clause
bsd-2-clause     opensource       <osi_url> bsd 2 clause
mpl-2.0          mozilla          mozilla org (?:en us )?mpl 2 0
epl-2.0          eclipse          eclipse org legal epl (?:2 0|v20)
epl-1.0          eclipse          eclipse org legal epl v10
bsl-1.0          boost            boost org license 1 0
odbl             opendatacommons  opendatacommons org licenses odbl
odc-by           opendatacommons  opendatacommons org licenses by
pddl             opendatacommons  opendatacommons org licenses pddl
ofl-1.1          sil              scripts sil org ofl
unlicense        unlicense        unlicense org
"""

_VERSIONS = r"""
agpl-3.0-or-later  affero         <agpl> <fsf><v>3(?: 0)? (?:of the <license> )?<later>
agpl-3.0           affero         <agpl> <fsf><v>3(?: 0)?
agpl-3.0-or-later  agpl,agplv3    (?:gnu )?(?:agpl <v>3|agplv3)(?: 0)? <later>
agpl-3.0           agpl,agplv3    (?:gnu )?(?:agpl <v>3|agplv3)(?: 0)?
lgpl-3.0-or-later  general        <lgpl> <fsf><v>3(?: 0)? (?:of the <license> )?<later>
lgpl-3.0           general        <lgpl> <fsf><v>3(?: 0)?
lgpl-2.1-or-later  general        <lgpl> <fsf><v>2 1 (?:of the <license> )?<later>
lgpl-2.1           general        <lgpl> <fsf><v>2 1
lgpl-2.0-or-later  general        <lgpl> <fsf><v>2(?: 0)? (?:of the <license> )?<later>
lgpl-2.0           general        <lgpl> <fsf><v>2(?: 0)?
lgpl-3.0-or-later  lgpl,lgplv3    (?:gnu )?(?:lgpl <v>3|lgplv3)(?: 0)? <later>
lgpl-3.0           lgpl,lgplv3    (?:gnu )?(?:lgpl <v>3|lgplv3)(?: 0)?
lgpl-2.1-or-later  lgpl,lgplv2    (?:gnu )?(?:lgpl <v>2|lgplv2) 1 <later>
lgpl-2.1           lgpl,lgplv2    (?:gnu )?(?:lgpl <v>2|lgplv2) 1
gpl-3.0-or-later   general        <gpl> <fsf><v>3(?: 0)? (?:of the <license> )?<later>
gpl-3.0            general        <gpl> <fsf><v>3(?: 0)?|version 3 of the <gpl>
gpl-2.0-or-later   general        <gpl> <fsf><v>2(?: 0)? (?:of the <license> )?<later>
gpl-2.0            general        <gpl> <fsf><v>2(?: 0)?|version 2 of the <gpl>
gpl-1.0-or-later   general        <gpl> <fsf>version 1 <later>
gpl-3.0-or-later   gpl,gplv3      (?:gnu )?(?:gpl <v>3|gplv3)(?: 0)? <later>
gpl-3.0            gpl,gplv3,gpl3 (?:gnu )?(?:gpl <v>3|gplv?3)(?: 0)?
gpl-2.0-or-later   gpl,gplv2      (?:gnu )?(?:gpl <v>2|gplv2)(?: 0)? <later>
gpl-2.0            gpl,gplv2,gpl2 (?:gnu )?(?:gpl <v>2|gplv?2)(?: 0)?
gfdl-1.3           documentation,gfdl  (?:(?:gnu )?free documentation <license>|gfdl) <v>1 3
gfdl-1.2           documentation,gfdl  (?:(?:gnu )?free documentation <license>|gfdl) <v>1 2
apache-2.0         apache         apache (?:software )?<license> <v>2(?: 0)?
apache-2.0         apache         apache <v>2(?: 0)? <license>d?|(?:<under>|<license> |or )apache <v>2(?: 0)?
apache-1.1         apache         apache (?:software )?<license> <v>1 1
mpl-2.0            mozilla,mpl    (?:mozilla public <license>|mpl) <v>2 0
mpl-1.1            mozilla,mpl    (?:mozilla public <license>|mpl) <v>1 1
epl-2.0            eclipse,epl    (?:eclipse public <license>|epl) <v>2 0
epl-1.0            eclipse,epl    (?:eclipse public <license>|epl) <v>1 0
eupl-1.2           european,eupl  (?:european union public <license>|eupl) <v>1 2
eupl-1.1           european,eupl  (?:european union public <license>|eupl) <v>1 1
artistic-2.0       artistic       artistic <license> <v>2 0
afl-3.0            academic       academic free <license> (?:afl )?<v>3 0
osl-3.0            software       open software <license> (?:osl )?<v>3 0
ecl-2.0            educational    educational community <license> <v>2 0
elastic-2.0        elastic        elastic <license> <v>2 0
bsd-4-clause       bsd            (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: <license>)?|original bsd <license>
bsd-3-clause       bsd            (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: <license>)?
bsd-3-clause       bsd            (?:new|modified|revised) bsd <license>
bsd-2-clause       bsd            (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: <license>)?
bsd-2-clause       bsd,freebsd    (?:simplified bsd|freebsd) <license>
0bsd               bsd            (?:bsd zero clause|zero clause bsd)(?: <license>)?
mit-0              attribution    mit no attribution(?: <license>)?
cc-by-nc-sa-4.0    cc,attribution (?:cc by nc sa|(?:creative commons )?attribution <nc> <sa>) <v>4 0
cc-by-nc-nd-4.0    cc,attribution (?:cc by nc nd|(?:creative commons )?attribution <nc> <nd>) <v>4 0
cc-by-nc-4.0       cc,attribution (?:cc by nc|(?:creative commons )?attribution <nc>) <v>4 0
cc-by-sa-4.0       cc,attribution (?:cc by sa|(?:creative commons )?attribution <sa>) (?:<license> )?<v>4 0
cc-by-nd-4.0       cc,attribution (?:cc by nd|(?:creative commons )?attribution <nd>) <v>4 0
cc-by-4.0          cc,attribution (?:cc by|creative commons attribution) (?:<license> )?<v>4 0
cc-by-nc-sa-3.0    cc,attribution (?:cc by nc sa|(?:creative commons )?attribution <nc> <sa>) <v>3 0
cc-by-nc-nd-3.0    cc,attribution (?:cc by nc nd|(?:creative commons )?attribution <nc> <nd>) <v>3 0
cc-by-nc-3.0       cc,attribution (?:cc by nc|(?:creative commons )?attribution <nc>) <v>3 0
cc-by-sa-3.0       cc,attribution (?:cc by sa|(?:creative commons )?attribution <sa>) (?:<license> )?<v>3 0
cc-by-nd-3.0       cc,attribution (?:cc by nd|(?:creative commons )?attribution <nd>) <v>3 0
cc-by-3.0          cc,attribution (?:cc by|creative commons attribution) (?:<license> )?<v>3 0
cc-by-sa-2.0       cc,attribution (?:cc by sa|(?:creative commons )?attribution <sa>) <v>2 0
cc-by-2.0          cc,attribution (?:cc by|creative commons attribution) <v>2 0
cc0-1.0            cc0,zero       cc0 <v>1 0|creative commons (?:cc0|zero)
"""

_NAMES = r"""
agpl           affero         <agpl>
lgpl           general        <lgpl>
gpl            gnu            gnu (?:general public licence|public <license>|gpl)
gfdl           documentation  (?:gnu )?free documentation <license>
apache         apache         apache (?:software <license>|licence)
mit            mit            mit (?:licence|licen[cs]ed|(?:style|x11|expat) <license>)|<under>mit(?: <license>)?
mit            expat,x11      (?:expat|x11) <license>
bsd            bsd            bsd (?:style )?<license>d?
isc            isc            isc <license>
zlib           zlib           zlib (?:libpng )?<license>
bsl-1.0        boost          boost software <license>
busl           business       business source <license>
sspl           server         server side public <license>
mpl            mozilla        mozilla public <license>
epl            eclipse        eclipse public <license>
bsd-3-clause   eclipse        eclipse distribution <license>
eupl           european       european union public <license>
cddl           development    common development and distribution <license>
cpl            common         common public <license>
cpal           attribution    common public attribution <license>
ms-pl          microsoft      microsoft public <license>
ms-rl          microsoft      microsoft reciprocal <license>
apsl           apple          apple public source <license>
ncsa           ncsa           ncsa open source <license>
psf            python,psf     (?:python software foundation|psf) <license>
php            php            php <license>
postgresql     postgresql     postgresql <license>
openssl        openssl        (?:openssl|openssl and ssleay) <license>
artistic       artistic       (?:perl|clarified) artistic <license>|<under>artistic <license>(?! <v>2)
lppl           latex          latex project public <license>
ofl-1.1        font           (?:sil )?open font <license>
upl            permissive     universal permissive <license>
cecill         cecill         cecill(?: [bc])? (?:free software )?<license>|licence cecill
mulanpsl       mulan          mulan (?:permissive software <license>|psl)
blueoak        oak            blue oak model <license>
w3c            w3c            w3c (?:software|document) (?:and document )?(?:notice and )?<license>
polyform-nc    polyform       polyform <nc>(?: <license>)?
commons-clause clause         commons clause <license>
odbl           database       open database <license>
odc-by         commons        open data commons attribution <license>
pddl           dedication     public domain dedication and <license>
cdla           community      community data <license> agreement
ogl            government     open government <license>
etalab         ouverte        licence ouverte
dl-de          datenlizenz    datenlizenz deutschland
openrail       openrail,rail  (?:creativeml|bigscience|bigcode) open ?rail(?: m)?
gutenberg      gutenberg      project gutenberg(?: tm)? <license>
cc-by-nc-sa    cc,attribution cc by nc sa|(?:creative commons )?attribution <nc> <sa>
cc-by-nc-nd    cc,attribution cc by nc nd|(?:creative commons )?attribution <nc> <nd>
cc-by-nc       cc,attribution cc by nc|creative commons attribution <nc>
cc-by-sa       cc,attribution cc by sa|(?:creative commons )?attribution <sa>
cc-by-nd       cc,attribution cc by nd|(?:creative commons )?attribution <nd>
cc-by          attribution    creative commons attribution
cc-by-nc-sa    namensnennung  (?:creative commons )?namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-nd    namensnennung  (?:creative commons )?namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc       namensnennung  (?:creative commons )?namensnennung nicht ?kommerziell
cc-by-sa       namensnennung  (?:creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by          namensnennung  creative commons namensnennung
cc-by-nc-sa    atribución,reconocimiento  (?:creative commons )?(?:atribución|reconocimiento) no ?comercial compartir ?igual
cc-by-nc-nd    atribución,reconocimiento  (?:creative commons )?(?:atribución|reconocimiento) no ?comercial sin ?(?:derivadas|obra ?derivada)
cc-by-nc       atribución,reconocimiento  (?:creative commons )?(?:atribución|reconocimiento) no ?comercial
cc-by-sa       atribución,reconocimiento  (?:creative commons )?(?:atribución|reconocimiento) compartir ?igual
cc-by          atribución,reconocimiento  creative commons (?:atribución|reconocimiento)
cc-by-nc       commerciale    (?:creative commons )?attribution pas d(?: |’)utilisation commerciale
cc-by-sa       partage        (?:creative commons )?attribution partage dans les mêmes conditions
cc-by-nd       modification   (?:creative commons )?attribution pas de modification
gpl            pública        licencia pública general(?: de)? gnu
gpl            publique       licence publique générale gnu
apache         apache         (?:licencia|licence) apache|apache lizenz
mit            licencia,sous,lizenz  licencia mit|sous (?:la )?licence mit|unter der mit lizenz
"""

_PHRASES = r"""
gpl     gnu      gnu general public license
apache  apache   apache license
cc-by   cc       cc by
mit     license  mit license
"""

_NOTICES = r"""
all-rights-reserved  reserved      all rights (?:are )?reserved
all-rights-reserved  vorbehalten   alle rechte (?:sind )?vorbehalten
all-rights-reserved  réservés      tous (?:les )?droits (?:sont )?réservés
all-rights-reserved  reservados    todos los derechos (?:están )?reservados|reservados todos los derechos
all-rights-reserved  direitos      todos os direitos reservados
all-rights-reserved  riservati     tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
all-rights-reserved  reproduced    no part of this \S+ may be reproduced
all-rights-reserved  rewritten     may not be published broadcast rewritten or redistributed
all-rights-reserved  prohibida     prohibida (?:su|la) reproducción(?: total o parcial)?
all-rights-reserved  interdite     reproduction (?:même partielle )?(?:est )?interdite
all-rights-reserved  nachdruck     nachdruck (?:auch auszugsweise )?(?:verboten|nur mit genehmigung)
proprietary          proprietary   proprietary and confidential|confidential and proprietary
proprietary          prohibited    unauthori[sz]ed (?:copying|reproduction|distribution) (?:\S+ ){0,8}?is (?:strictly )?prohibited
proprietary          agreement     end user <license> agreement
proprietary          sold          is licensed not sold
non-commercial       only          for (?:personal (?:and )?)?<nc> (?:use|purposes) only
non-commercial       only          for (?:academic|research|educational) (?:use|purposes) only
non-commercial       commercial    not (?:be used )?for commercial (?:use|purposes)
no-ai-training       train         may not be used to train (?:ai|artificial intelligence|machine learning|language models)
no-ai-training       mining        including (?:those|rights) for text and data mining
public-domain        domain        (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain        domain        this \S+ is (?:now )?in the public domain
public-domain        gemeinfrei    (?:ist|sind) gemeinfrei
public-domain        dominio       (?:es de|está en el) dominio público
public-domain        domaine       (?:est dans le|appartient au) domaine public
public-domain        restrictions  no known copyright restrictions
us-government-work   government    is a work of the (?:u s|united states) (?:federal )?government
"""

_MENTIONS = r"""
agpl       agpl       (?:gnu )?agpl
lgpl       lgpl       (?:gnu )?lgpl
gpl        gpl        gpl <license>d?|<under>gpl(?! <v>\d)
gfdl       gfdl       gfdl
cddl       cddl       cddl
eupl       eupl       eupl
odbl       odbl       odbl
wtfpl      wtfpl      wtfpl
cc0-1.0    cc0        cc0
unlicense  unlicense  the unlicense
cc         commons    creative commons (?:<license>|lizenz)|licen(?:ce|cia) creative commons
cc         reserved   some rights reserved
"""


def _rules(kind: str, confidence: float, table: str) -> list[Rule]:
    rules = []
    for line in table.strip().splitlines():
        label, keywords, pattern = line.split(maxsplit=2)
        pattern = re.sub(
            r"<(\w+)>", lambda match: f"(?:{_FRAGMENTS[match[1]]})", pattern
        )
        label = None if label == "-" else label
        rules.append(Rule(label, tuple(keywords.split(",")), pattern, kind, confidence))
    return rules


RULES = (
    *_rules("denial", 0.0, _DENIALS),
    *_rules("tag", 0.99, _TAGS),
    *_rules("text", 0.97, _TEXTS),
    *_rules("link", 0.92, _LINKS),
    *_rules("version", 0.9, _VERSIONS),
    *_rules("name", 0.75, _NAMES),
    *_rules(BASE, 0.7, _PHRASES),
    *_rules("notice", 0.6, _NOTICES),
    *_rules("mention", 0.4, _MENTIONS),
)
