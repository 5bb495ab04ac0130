"""Licence detection rules, listed in tie-breaking order.

Each line has a label, keywords (at least one must occur in the text), and a pattern. A number in
brackets sets the priority of the lines below it. Patterns match whole words after the text is
lowercased and its punctuation collapsed to single spaces. The label ``-`` marks a known false
positive: it suppresses the detections it contains and reports no licence.
"""

# Reusable regex fragments, referenced in patterns as <name>.
PHRASES = {
    "lic": r"licen[sc]e",
    "v": r"(?:version |ver |v ?)?",
    "later": r"(?:of the licen[sc]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "gpl": r"general public licen[sc]e(?: as published by the free software foundation)?",
    "either": r"(?:either )?(?:version |v ?)?",
    "lesser": r"(?:gnu )?(?:lesser|library)",
    "spdx": r"spdx licen[sc]e identifier",
    "cc": r"creative commons(?: licen[sc]e)? attribution",
    "nc": r"non ?commercial",
    "nd": r"no ?deriv(?:s|atives?)(?: works)?",
    "sa": r"share ?alike",
    "ccurl": r"creativecommons org licenses",
    "under": r"(?:licen[sc]ed|released|distributed|available|published) under (?:the )?",
}

# The three plain licence names for which every occurrence should be counted.
CORE_RULES = r"""
[40]
mit                 mit               mit license
apache              apache            apache license
gpl                 general           general public license
"""

RULES = r"""
[100]
mit                 spdx              <spdx> mit
mit-0               spdx              <spdx> mit 0
apache-1.1          spdx              <spdx> apache 1 1
apache-2.0          spdx              <spdx> apache 2 0
gpl-2.0             spdx              <spdx> gpl 2 0(?: only)?
gpl-2.0-or-later    spdx              <spdx> gpl 2 0 or later
gpl-3.0             spdx              <spdx> gpl 3 0(?: only)?
gpl-3.0-or-later    spdx              <spdx> gpl 3 0 or later
lgpl-2.1            spdx              <spdx> lgpl 2 1(?: only)?
lgpl-2.1-or-later   spdx              <spdx> lgpl 2 1 or later
lgpl-3.0            spdx              <spdx> lgpl 3 0(?: only)?
lgpl-3.0-or-later   spdx              <spdx> lgpl 3 0 or later
agpl-3.0            spdx              <spdx> agpl 3 0(?: only)?
agpl-3.0-or-later   spdx              <spdx> agpl 3 0 or later
bsd-2-clause        spdx              <spdx> bsd 2 clause
bsd-3-clause        spdx              <spdx> bsd 3 clause
0bsd                spdx              <spdx> 0bsd
isc                 spdx              <spdx> isc
mpl-2.0             spdx              <spdx> mpl 2 0
epl-1.0             spdx              <spdx> epl 1 0
epl-2.0             spdx              <spdx> epl 2 0
bsl-1.0             spdx              <spdx> bsl 1 0
zlib                spdx              <spdx> zlib
unlicense           spdx              <spdx> unlicense
cc0-1.0             spdx              <spdx> cc0 1 0

[95]
-                   under             (?:not|never|no longer) <under>(?:mit|bsd|isc)(?: <lic>)?
-                   under             (?:not|never|no longer) <under>apache(?: <lic>)?(?: <v>2 0)?
-                   under             (?:not|never|no longer) <under>(?:gnu )?(?:gpl|<gpl>)
-                   domain            (?:not|never) (?:yet )?in the public domain
-                   gpl               (?:in)?compatible with the (?:gnu )?gpl
-                   gpl               (?:gnu )?gpl (?:in)?compatible
-                   artistic          (?:takes?|took|taken|taking) (?:some )?artistic <lic>
-                   plate,plates      (?:mit|apache|bsd) <lic> plates?

[90]
mit                 hereby            free of charge to any person obtaining a copy of this software
mit                 substantial       included in all copies or substantial portions of the software
x11                 consortium        the name of the x consortium shall not be used in advertising
isc                 hereby            software for any purpose with or without fee is hereby granted
hpnd                hereby            documentation for any purpose and without fee is hereby
bsd                 redistribution    redistribution and use in source and binary forms
bsd-3-clause        endorse           be used to endorse or promote products derived from this
bsd-4-clause        advertising       all advertising materials mentioning features or use of this
apache-2.0          apache            apache org licenses <lic> 2 0
apache-2.0          apache            licensed to the apache software foundation(?: asf)? under one
apache-1.1          apache            products derived from this software may not be called apache
gpl-2.0             gnu               gnu <gpl> version 2 june 1991
gpl-3.0             gnu               gnu <gpl> version 3 29 june 2007
lgpl-2.1            lesser            <lesser> <gpl> version 2 1 february 1999
lgpl-3.0            lesser            <lesser> <gpl> version 3 29 june 2007
agpl-3.0            affero            (?:gnu )?affero <gpl> version 3 19 november 2007
gfdl                invariant         with no invariant sections (?:with )?no front cover texts
classpath-exception independent       permission to link this library with independent modules
mpl-2.0             mpl               if a copy of the mpl was not distributed with this file
mpl-2.0             mozilla           mozilla org mpl 2 0
epl-1.0             eclipse           eclipse org legal epl v10
epl-2.0             eclipse           eclipse org legal epl (?:2 0|v20)
cddl                cddl              include this cddl header in each file
zlib                misrepresented    the origin of this software must not be misrepresented
bsl-1.0             organization      to any person or organization obtaining a copy of the software
bsl-1.0             boost             boost org <lic> 1 0 txt
unlicense           unencumbered      free and unencumbered software released into the public domain
beerware            beer              you can buy (?:me|us) a beer in return
blessing            blessing          in place of a legal notice here is a blessing
json                evil              the software shall be used for good not evil
postgresql          hereby            without fee and without a written agreement is hereby granted
ncsa                restriction       to deal with the software without restriction
fsfap               royalty           are permitted in any medium without royalty provided
fsful               unlimited         gives unlimited permission to copy (?:and or )?distribute
perl                perl              under the same terms as perl(?: 5)? itself
ruby                ruby              under the same terms as ruby(?: itself)?
ofl                 font              neither the font software nor any of its individual components
cc0-1.0             waived            waived all copyright and related or neighbou?ring rights
cc0-1.0             creativecommons   creativecommons org publicdomain zero 1 0
cc-pdm-1.0          creativecommons   creativecommons org publicdomain mark 1 0
cc-by               creativecommons   <ccurl> by
cc-by-sa            creativecommons   <ccurl> by sa
cc-by-nd            creativecommons   <ccurl> by nd
cc-by-nc            creativecommons   <ccurl> by nc
cc-by-nc-sa         creativecommons   <ccurl> by nc sa
cc-by-nc-nd         creativecommons   <ccurl> by nc nd
odbl-1.0            opendatacommons   opendatacommons org licenses odbl
mit                 opensource        opensource org licenses? mit(?: <lic>)?
bsd-2-clause        opensource        opensource org licenses? bsd 2 clause
bsd-3-clause        opensource        opensource org licenses? bsd 3 clause
gpl                 gnu               gnu org (?:licenses|copyleft) gpl html
lgpl                gnu               gnu org (?:licenses|copyleft) (?:lgpl|lesser) html
gfdl                gnu               gnu org (?:licenses|copyleft) fdl
ogl-uk              nationalarchives  nationalarchives gov uk doc open government <lic>

[80]
gpl-1.0-or-later    general           (?:gnu )?<gpl> <either>1(?: 0)? <later>
gpl-2.0-or-later    general           (?:gnu )?<gpl> <either>2(?: 0)? <later>
gpl-3.0-or-later    general           (?:gnu )?<gpl> <either>3(?: 0)? <later>
gpl-2.0-or-later    gpl,gplv2         (?:gnu )?gpl ?<v>2(?: 0)? <later>
gpl-3.0-or-later    gpl,gplv3         (?:gnu )?gpl ?<v>3(?: 0)? <later>
lgpl-2.0-or-later   lesser,library    <lesser> <gpl> <either>2(?: 0)? <later>
lgpl-2.1-or-later   lesser,library    <lesser> <gpl> <either>2 1 <later>
lgpl-3.0-or-later   lesser            <lesser> <gpl> <either>3(?: 0)? <later>
lgpl-2.1-or-later   lgpl,lgplv2       (?:gnu )?lgpl ?<v>2 1 <later>
lgpl-3.0-or-later   lgpl,lgplv3       (?:gnu )?lgpl ?<v>3(?: 0)? <later>
agpl-3.0-or-later   affero            (?:gnu )?affero <gpl> <either>3(?: 0)? <later>
agpl-3.0-or-later   agpl,agplv3       (?:gnu )?agpl ?<v>3(?: 0)? <later>
gfdl-1.2-or-later   documentation     (?:gnu )?free documentation <lic> <v>1 2 <later>
gfdl-1.3-or-later   documentation     (?:gnu )?free documentation <lic> <v>1 3 <later>

[70]
gpl-1.0             general           (?:gnu )?<gpl> <either>1(?: 0)?
gpl-2.0             general           (?:gnu )?<gpl> <either>2(?: 0)?
gpl-3.0             general           (?:gnu )?<gpl> <either>3(?: 0)?
gpl-2.0             general           version 2(?: 0)? of the (?:gnu )?<gpl>
gpl-3.0             general           version 3(?: 0)? of the (?:gnu )?<gpl>
gpl-2.0             gpl,gplv2,gpl2    (?:gnu )?gpl ?<v>2(?: 0)?(?: <lic>)?
gpl-3.0             gpl,gplv3,gpl3    (?:gnu )?gpl ?<v>3(?: 0)?(?: <lic>)?
lgpl-2.0            lesser,library    <lesser> <gpl> <either>2(?: 0)?
lgpl-2.1            lesser,library    <lesser> <gpl> <either>2 1
lgpl-3.0            lesser            <lesser> <gpl> <either>3(?: 0)?
lgpl-2.1            lgpl,lgplv2       (?:gnu )?lgpl ?<v>2 1
lgpl-3.0            lgpl,lgplv3,lgpl3 (?:gnu )?lgpl ?<v>3(?: 0)?
agpl-3.0            affero            (?:gnu )?affero <gpl> <either>3(?: 0)?
agpl-3.0            agpl,agplv3,agpl3 (?:gnu )?agpl ?<v>3(?: 0)?
gfdl-1.2            documentation     (?:gnu )?free documentation <lic> <v>1 2
gfdl-1.3            documentation     (?:gnu )?free documentation <lic> <v>1 3
apache-1.0          apache            apache (?:software )?<lic> <v>1 0
apache-1.1          apache            apache (?:software )?<lic> <v>1 1
apache-2.0          apache            apache (?:software |public )?<lic> <v>2(?: 0)?
apache-2.0          apache            apache <v>2(?: 0)? <lic>d?
apache-2.0          apache            <under>apache <v>2(?: 0)?
mit-0               mit               mit no attribution(?: <lic>)?
0bsd                bsd               (?:bsd zero clause|zero clause bsd)(?: <lic>)?
bsd-2-clause        bsd               (?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: <lic>)?
bsd-3-clause        bsd               (?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: <lic>)?
bsd-4-clause        bsd               (?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: <lic>)?
bsd-2-clause        bsd,freebsd       (?:simplified bsd|freebsd) <lic>
bsd-3-clause        bsd               (?:new|modified|revised) bsd <lic>
bsd-4-clause        bsd               (?:original|old) bsd <lic>
bsd-3-clause-clear  bsd               (?:clear bsd|bsd 3 clause clear) <lic>
mpl-1.0             mozilla           mozilla public <lic> <v>1 0
mpl-1.1             mozilla,mpl       (?:mozilla public <lic>|mpl) <v>1 1
mpl-2.0             mozilla,mpl       (?:mozilla public <lic>|mpl) <v>2 0
epl-1.0             eclipse           eclipse public <lic> <v>1 0
epl-2.0             eclipse           eclipse public <lic> <v>2 0
cpl-1.0             common            common public <lic> <v>1 0
cddl-1.0            cddl,distribution (?:cddl|common development and distribution <lic>) <v>1 0
cddl-1.1            cddl,distribution (?:cddl|common development and distribution <lic>) <v>1 1
eupl-1.1            eupl,european     (?:eupl|european union public <lic>) <v>1 1
eupl-1.2            eupl,european     (?:eupl|european union public <lic>) <v>1 2
artistic-1.0        artistic          artistic <lic> <v>1 0
artistic-2.0        artistic          artistic <lic> <v>2 0
afl-2.1             academic          academic free <lic> <v>2 1
afl-3.0             academic          academic free <lic> <v>3 0
osl-3.0             software          open software <lic> <v>3 0
ecl-2.0             educational       educational community <lic> <v>2 0
ofl-1.1             font              (?:sil )?open font <lic> <v>1 1
lppl-1.3            latex             latex project public <lic> <either>1 3[abc]?
php-3.0             php               (?:php <lic> <v>3 01?|version 3 01? of the php <lic>)
cecill-2.1          cecill            cecill (?:<lic> )?<v>2 1
cecill-b            cecill            cecill b(?: <lic>)?
cecill-c            cecill            cecill c(?: <lic>)?
mulanpsl-2.0        mulan             mulan (?:psl|permissive software <lic>) <v>2
ogl-uk-3.0          government        open government <lic> <v>3(?: 0)?
cdla-permissive     cdla,agreement    (?:cdla|community data <lic> agreement) permissive
cdla-sharing        cdla,agreement    (?:cdla|community data <lic> agreement) sharing
cc0-1.0             cc0               cc0 1 0(?: universal)?(?: public domain dedication)?
cc-by-2.0           cc,commons        (?:cc by|<cc>) <v>2 0
cc-by-2.5           cc,commons        (?:cc by|<cc>) <v>2 5
cc-by-3.0           cc,commons        (?:cc by|<cc>) <v>3 0
cc-by-4.0           cc,commons        (?:cc by|<cc>) <v>4 0
cc-by-sa-2.0        cc,commons        (?:cc by sa|<cc> <sa>) <v>2 0
cc-by-sa-2.5        cc,commons        (?:cc by sa|<cc> <sa>) <v>2 5
cc-by-sa-3.0        cc,commons        (?:cc by sa|<cc> <sa>) <v>3 0
cc-by-sa-4.0        cc,commons        (?:cc by sa|<cc> <sa>) <v>4 0
cc-by-nd-3.0        cc,commons        (?:cc by nd|<cc> <nd>) <v>3 0
cc-by-nd-4.0        cc,commons        (?:cc by nd|<cc> <nd>) <v>4 0
cc-by-nc-2.0        cc,commons        (?:cc by nc|<cc> <nc>) <v>2 0
cc-by-nc-3.0        cc,commons        (?:cc by nc|<cc> <nc>) <v>3 0
cc-by-nc-4.0        cc,commons        (?:cc by nc|<cc> <nc>) <v>4 0
cc-by-nc-sa-3.0     cc,commons        (?:cc by nc sa|<cc> <nc> <sa>) <v>3 0
cc-by-nc-sa-4.0     cc,commons        (?:cc by nc sa|<cc> <nc> <sa>) <v>4 0
cc-by-nc-nd-3.0     cc,commons        (?:cc by nc nd|<cc> <nc> <nd>) <v>3 0
cc-by-nc-nd-4.0     cc,commons        (?:cc by nc nd|<cc> <nc> <nd>) <v>4 0
dl-de-by-2.0        datenlizenz       datenlizenz deutschland namensnennung <v>2 0
dl-de-zero-2.0      datenlizenz       datenlizenz deutschland zero <v>2 0
etalab-2.0          ouverte,etalab    (?:licence ouverte|etalab(?: open <lic>)?) <v>2 0

[50]
mit                 mit               <under>(?:terms of the )?mit(?: <lic>)?
mit                 mit               mit (?:licence|<lic>d|style <lic>)
mit                 expat             expat <lic>
mit                 lizenz            (?:der|die|einer) mit lizenz
mit                 mit               (?:licence|licencia|licenza|licença) mit
apache              apache            apache (?:licence|lizenz|software <lic>)
apache              apache            (?:licence|licencia|licenza|licença) apache
gpl                 general           (?:gnu )?general public licence
gpl                 gpl,gnu           (?:gnu gpl|gpl <lic>d?|gnu public <lic>)
gpl                 publique          licence publique générale(?: gnu)?
gpl                 licencia          licencia pública general(?: de gnu| gnu)?
lgpl                lesser,library    <lesser> <gpl>
lgpl                lgpl              (?:gnu lgpl|lgpl <lic>d?)
agpl                affero            (?:gnu )?affero (?:<gpl>|gpl)
agpl                agpl              (?:gnu agpl|agpl <lic>d?)
gfdl                documentation,fdl (?:(?:gnu )?free documentation <lic>|gnu fdl)
gcc-exception       gcc               gcc runtime library exception
llvm-exception      llvm              with llvm exceptions?
bsd                 bsd               bsd (?:style |like )?<lic>d?
isc                 isc               isc <lic>d?
x11                 x11               x11 <lic>
zlib                zlib              zlib (?:libpng )?<lic>
mpl                 mozilla           mozilla public <lic>
npl                 netscape          netscape public <lic>
epl                 eclipse           eclipse public <lic>
bsd-3-clause        eclipse           eclipse distribution <lic>
cddl                distribution      common development and distribution <lic>
cpal                attribution       common public attribution <lic>
eupl                european          european union public <lic>
artistic            artistic          (?:perl artistic|<under>artistic) <lic>
afl                 academic          academic free <lic>
bsl-1.0             boost             boost software <lic>
busl                business          business source <lic>
sspl                server            server side public <lic>
elastic             elastic           elastic <lic> <v>2(?: 0)?
commons-clause      clause            commons clause <lic> condition
polyform            polyform          polyform (?:<nc>|shield|strict|small business) <lic>
ms-pl               microsoft         microsoft (?:public|permissive) <lic>
ms-rl               microsoft         microsoft reciprocal <lic>
apsl                apple             apple public source <lic>
ipl                 ibm               ibm public <lic>
upl                 permissive        universal permissive <lic>
blueoak             oak               blue oak model <lic>
ncsa                ncsa              (?:illinois )?ncsa open source <lic>
psf                 python,psf        (?:python software foundation|psf) <lic>
postgresql          postgresql        postgresql <lic>
openssl             openssl           openssl <lic>
openldap            openldap          openldap public <lic>
zpl                 zope              zope public <lic>
w3c                 w3c               w3c (?:software |document )(?:notice and )?<lic>
unicode             unicode           unicode (?:inc )?<lic>(?: agreement)?
lppl                latex             latex project public <lic>
ofl                 font              (?:sil )?open font <lic>
ufl                 ubuntu            ubuntu font <lic>
cecill              cecill            (?:cecill <lic>|licence cecill)
wtfpl               wtfpl             wtfpl
unlicense           unlicense         (?:the unlicense|unlicense org)
beerware            beerware,ware     beer ?ware <lic>
openrail            openrail,rail     (?:creativeml |bigscience )?open ?rail(?: m)? <lic>
odbl-1.0            database,odbl     (?:open database <lic>|odbl)
odc-by              odc,commons       (?:odc by|open data commons attribution <lic>)
pddl                dedication        public domain dedication and <lic>
ogl                 government        open government <lic>
opl                 publication       open publication <lic>
fal                 art               (?:free art <lic>|licence art libre)
cc0-1.0             cc0,zero          (?:<under>cc0|cc0 <lic>|(?:cc|creative commons) zero)
cc-by               cc,commons        (?:<under>cc by|cc by <lic>|<cc>)(?! (?:sa|nc|nd) )
cc-by-sa            cc,commons        (?:cc by sa|<cc> <sa>)
cc-by-nd            cc,commons        (?:cc by nd|<cc> <nd>)
cc-by-nc            cc,commons        (?:cc by nc|<cc> <nc>)
cc-by-nc-sa         cc,commons        (?:cc by nc sa|<cc> <nc> <sa>)
cc-by-nc-nd         cc,commons        (?:cc by nc nd|<cc> <nc> <nd>)

[30]
public-domain       domain            (?:released|placed|dedicated) (?:in|into|to) the public domain
public-domain       domain            (?:work|text|file|image|code) is in the public domain
public-domain       gemeinfrei        (?:ist|sind) gemeinfrei
public-domain       domaine           est dans le domaine public
public-domain       dominio           (?:es de|está en el) dominio público
creative-commons    commons           (?:creative commons <lic>|licen(?:ce|cia) creative commons)
proprietary         confidential      (?:proprietary and confidential|confidential and proprietary)
proprietary         prohibited        unauthori[sz]ed (?:copying|use)(?: \S+){0,9} prohibited
proprietary         reproduced        no part of this \S+ may be reproduced
proprietary         rewritten         may not be published broadcast rewritten or redistributed
eula                agreement         end user <lic> agreement
non-commercial      only              for (?:personal (?:and )?)?<nc> (?:use|purposes) only
research-only       research          for (?:academic )?research (?:use|purposes) only
no-text-mining      mining            text and data mining (?:rights )?(?:are |is )?reserved

[20]
all-rights-reserved reserved          all rights reserved
all-rights-reserved vorbehalten       alle rechte vorbehalten
all-rights-reserved droits            tous droits r(?:é|É|e)serv(?:é|É|e)s
all-rights-reserved reservados        todos (?:los derechos|os direitos) reservados
all-rights-reserved riservati         tutti i diritti (?:sono )?riservati
all-rights-reserved voorbehouden      alle rechten voorbehouden
"""
