"""Signature rules of licence texts, notices, identifiers and names.

One rule a line: label, priority, required word, pattern. Patterns see a text as lower-case
words with one space between them, so ``apache-2.0`` reads ``apache 2 0``; ``~`` stands for up
to four words in between. Priority 9 is a licence's own wording, 7 a notice that grants it, 5 an
identifier or link, 3 a name.
"""

RULES = """
mit 9 permission permission is hereby granted free of charge to any person obtaining a copy of this software
mit 9 warranty the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
mit 7 mit (?:licensed|released|distributed|available) under ~the mit licen[cs]e
mit 7 mit licen[cs]ed? (?:under )?mit
mit 5 spdx spdx license identifier mit
mit 5 mit opensource org licenses? mit
mit 3 mit (?:the )?mit licen[cs]e
mit-0 5 mit (?:spdx license identifier )?mit 0
x11 9 consortium except as contained in this notice the name of the x consortium shall not be used in advertising
x11 3 x11 x11 licen[cs]e
apache-2.0 9 apache licensed under the apache license version 2 0 the license you may not use this file except in compliance
apache-2.0 9 perpetual each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
apache-2.0 7 apache (?:licensed|released|distributed|available) under ~apache (?:software )?(?:license )?(?:version |v)?2(?: 0)?
apache-2.0 5 apache spdx license identifier apache 2 0
apache-2.0 5 apache apache org licenses license 2 0
apache-2.0 3 apache apache (?:software )?license (?:version |v )?2(?: 0)?
apache-2.0 3 asl2 asl2(?: 0)?
apache-1.1 9 apache the names apache server and apache (?:group|software foundation) must not be used
apache-1.1 3 apache apache (?:software )?license (?:version )?1 1
apache-1.0 3 apache apache (?:software )?license (?:version )?1 0
apache 3 apache apache licen[cs]ed?
bsd 9 redistributions redistributions of source code must retain the above copyright notice
bsd 9 redistribution redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause 9 endorse neither the name of ~(?:nor the names of its contributors )?may be used to endorse or promote products
bsd-3-clause 9 endorse neither the name of .{1,120}? may be used to endorse or promote products derived from this software
bsd-4-clause 9 advertising all advertising materials mentioning features or use of this software must display
bsd-3-clause 5 bsd (?:spdx license identifier )?bsd 3 clause
bsd-2-clause 5 bsd (?:spdx license identifier )?bsd 2 clause
bsd-4-clause 5 bsd (?:spdx license identifier )?bsd 4 clause
bsd-3-clause 3 bsd (?:new|modified|revised|3 clause|three clause) bsd(?: licen[cs]e)?
bsd-2-clause 3 bsd (?:simplified|freebsd|2 clause|two clause) bsd(?: licen[cs]e)?
bsd 3 bsd bsd (?:style )?licen[cs]ed?
0bsd 9 purpose permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
0bsd 5 0bsd (?:spdx license identifier )?0bsd
isc 9 fee permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that
isc 5 isc spdx license identifier isc
isc 3 isc isc licen[cs]e
gpl 9 gnu you can redistribute it and or modify it under the terms of the gnu general public license
gpl 9 gnu you should have received a copy of the gnu general public license
gpl 9 freedom the gnu general public license is intended to guarantee your freedom to share
gpl 7 gpl (?:licensed|released|distributed|available) under ~gpl
gpl-1.0 5 gpl (?:spdx license identifier )?gpl 1 0(?: only| or later)?
gpl-2.0 9 gnu gnu general public license ~version 2(?: of the license)?
gpl-2.0 5 gpl (?:spdx license identifier )?gpl ?(?:v|version )?2(?: 0)?(?: only)?
gpl-2.0 5 gplv2 gplv2
gpl-2.0-or-later 9 later general public license ~version 2 (?:of the license )?or (?:at your option )?any later version
gpl-2.0-or-later 5 gpl gpl 2 0 or later
gpl-2.0-or-later 5 gplv2 gplv2 or later
gpl-3.0 9 gnu gnu general public license ~version 3(?: of the license)?
gpl-3.0 5 gpl (?:spdx license identifier )?gpl ?(?:v|version )?3(?: 0)?(?: only)?
gpl-3.0 5 gplv3 gplv3
gpl-3.0-or-later 9 later general public license ~version 3 (?:of the license )?or (?:at your option )?any later version
gpl-3.0-or-later 5 gpl gpl 3 0 or later
gpl-3.0-or-later 5 gplv3 gplv3 or later
gpl 5 gnu gnu org licenses gpl(?: \\w+)?
gpl 3 gpl gnu gpl
classpath-exception 7 linking linking this library statically or dynamically with other modules is making a combined work
classpath-exception 5 classpath (?:with )?classpath exception(?: 2 0)?
gcc-exception 5 gcc (?:with )?gcc (?:runtime library )?exception(?: 3 1)?
lgpl 9 gnu gnu (?:lesser|library) general public license
lgpl 9 library gnu library general public license
lgpl-2.0 5 lgpl (?:spdx license identifier )?lgpl 2 0
lgpl-2.1 9 lesser gnu lesser general public license ~version 2 1
lgpl-2.1 5 lgpl (?:spdx license identifier )?lgpl ?(?:v|version )?2 1(?: only| or later)?
lgpl-2.1 5 lgplv2 lgplv2(?: 1)?
lgpl-3.0 9 lesser gnu lesser general public license ~version 3
lgpl-3.0 5 lgpl (?:spdx license identifier )?lgpl ?(?:v|version )?3(?: 0)?(?: only| or later)?
lgpl-3.0 5 lgplv3 lgplv3
lgpl 5 gnu gnu org licenses lgpl(?: \\w+)?
lgpl 3 lgpl (?:gnu )?lgpl
agpl-3.0 9 affero gnu affero general public license(?: ~version 3)?
agpl-3.0 5 agpl (?:spdx license identifier )?agpl ?(?:v|version )?3(?: 0)?(?: only| or later)?
agpl-3.0 5 agplv3 agplv3
agpl-1.0 9 affero affero general public license ~version 1
agpl 3 agpl (?:gnu )?agpl
gfdl 9 documentation permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gfdl 3 documentation gnu free documentation license
gfdl-1.1 5 documentation free documentation license version 1 1
gfdl-1.2 5 documentation free documentation license version 1 2
gfdl-1.3 5 documentation free documentation license version 1 3
gfdl 5 gfdl gfdl(?: 1 [123])?(?: only| or later)?
mpl-2.0 9 mozilla this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 5 mpl (?:spdx license identifier )?mpl 2 0
mpl-2.0 3 mozilla mozilla public license (?:version |v )?2(?: 0)?
mpl-1.1 9 mozilla the contents of this file are subject to the mozilla public license version 1 1
mpl-1.1 5 mpl (?:spdx license identifier )?mpl 1 1
mpl-1.0 5 mpl (?:spdx license identifier )?mpl 1 0
mpl 5 mozilla mozilla org mpl
mpl 3 mozilla mozilla public license
npl-1.1 3 netscape netscape public license(?: version 1 1)?
epl-1.0 9 eclipse made available under the terms of the eclipse public license v ?1 0
epl-2.0 9 eclipse made available under the terms of the eclipse public license (?:v )?2 0
epl-1.0 5 epl (?:spdx license identifier )?epl 1 0
epl-2.0 5 epl (?:spdx license identifier )?epl 2 0
epl 5 eclipse eclipse org legal epl(?: \\w+)?
epl 3 eclipse eclipse public license
edl-1.0 3 eclipse eclipse distribution license(?: v?1 0)?
cpl-1.0 3 common common public license(?: version 1 0| 1 0)?
ipl-1.0 3 ibm ibm public license(?: version 1 0| 1 0)?
cddl-1.0 9 development subject to the terms of the common development and distribution license
cddl-1.0 5 cddl cddl (?:version )?1 0
cddl-1.1 5 cddl cddl (?:version )?1 1
cddl 3 distribution common development and distribution license
eupl-1.1 5 eupl eupl (?:v |version )?1 1
eupl-1.2 5 eupl eupl (?:v |version )?1 2
eupl 3 union european union public licen[cs]e
cecill-2.1 5 cecill cecill (?:version )?2 1
cecill-b 5 cecill cecill b
cecill-c 5 cecill cecill c
cecill 3 cecill (?:licence |license )?cecill
ofl-1.1 9 font this font software is licensed under the sil open font license version 1 1
ofl-1.1 5 ofl (?:spdx license identifier )?ofl 1 1
ofl 5 sil scripts sil org ofl
ofl 3 font (?:sil )?open font license
cc0-1.0 9 dedicated the person who associated a work with this deed has dedicated the work to the public domain
cc0-1.0 5 cc0 (?:spdx license identifier )?cc0(?: 1 0)?(?: universal)?
cc0-1.0 5 creativecommons creativecommons org publicdomain zero(?: 1 0)?
cc-by 9 creative licensed under ~creative commons attribution(?: \\d \\d)?(?: international| unported| generic)?(?: public)? licen[cs]e
cc-by-sa 9 creative licensed under ~creative commons attribution share ?alike(?: \\d \\d)?(?: international| unported| generic)?(?: public)? licen[cs]e
cc-by-nc 9 creative licensed under ~creative commons attribution non ?commercial(?: \\d \\d)?(?: international| unported| generic)?(?: public)? licen[cs]e
cc-by-nd 9 creative licensed under ~creative commons attribution no ?deriv(?:ative)?s?(?: \\d \\d)?(?: international| unported| generic)?(?: public)? licen[cs]e
cc-by-nc-sa 9 creative licensed under ~creative commons attribution non ?commercial share ?alike(?: \\d \\d)?(?: international| unported| generic)?(?: public)? licen[cs]e
cc-by-nc-nd 9 creative licensed under ~creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: \\d \\d)?(?: international| unported| generic)?(?: public)? licen[cs]e
cc-by-1.0 5 cc cc by 1 0
cc-by-2.0 5 cc cc by 2 0
cc-by-2.5 5 cc cc by 2 5
cc-by-3.0 5 cc cc by 3 0
cc-by-4.0 5 cc cc by 4 0
cc-by-sa-1.0 5 cc cc by sa 1 0
cc-by-sa-2.0 5 cc cc by sa 2 0
cc-by-sa-2.5 5 cc cc by sa 2 5
cc-by-sa-3.0 5 cc cc by sa 3 0
cc-by-sa-4.0 5 cc cc by sa 4 0
cc-by-nc-2.0 5 cc cc by nc 2 0
cc-by-nc-3.0 5 cc cc by nc 3 0
cc-by-nc-4.0 5 cc cc by nc 4 0
cc-by-nd-3.0 5 cc cc by nd 3 0
cc-by-nd-4.0 5 cc cc by nd 4 0
cc-by-nc-sa-3.0 5 cc cc by nc sa 3 0
cc-by-nc-sa-4.0 5 cc cc by nc sa 4 0
cc-by-nc-nd-3.0 5 cc cc by nc nd 3 0
cc-by-nc-nd-4.0 5 cc cc by nc nd 4 0
cc-by-sa 3 cc cc by sa
cc-by-nc 3 cc cc by nc
cc-by-nd 3 cc cc by nd
cc-by-nc-sa 3 cc cc by nc sa
cc-by-nc-nd 3 cc cc by nc nd
cc-by 5 creativecommons creativecommons org licenses by(?: \\d \\d)?
cc-by-sa 5 creativecommons creativecommons org licenses by sa(?: \\d \\d)?
cc-by-nc 5 creativecommons creativecommons org licenses by nc(?: \\d \\d)?
cc-by-nd 5 creativecommons creativecommons org licenses by nd(?: \\d \\d)?
cc-by-nc-sa 5 creativecommons creativecommons org licenses by nc sa(?: \\d \\d)?
cc-by-nc-nd 5 creativecommons creativecommons org licenses by nc nd(?: \\d \\d)?
creative-commons 3 creative creative commons(?: licen[cs]ed?)?
odbl-1.0 9 database this ~database is made available under the open database license
odbl-1.0 3 odbl odbl(?: 1 0)?
odbl-1.0 3 database open database license
odc-by-1.0 3 odc odc by(?: 1 0)?
pddl-1.0 3 pddl pddl(?: 1 0)?
unlicense 9 unencumbered this is free and unencumbered software released into the public domain
unlicense 5 unlicense (?:the )?unlicense(?: org)?
public-domain 7 domain (?:released|dedicated|placed|donated) (?:in|in ?to) the public domain
public-domain 3 domain (?:in|is) (?:the )?public domain
wtfpl 9 fuck do what the fuck you want to public license
wtfpl 3 wtfpl wtfpl
beerware 9 beer buy me a beer in return
beerware 3 beerware beerware licen[cs]e
zlib 9 origin the origin of this software must not be misrepresented
zlib 3 zlib zlib(?: libpng)? licen[cs]e
libpng 3 libpng libpng licen[cs]e
openssl 9 openssl this product includes software developed by the openssl project
openssl 3 openssl openssl licen[cs]e
ssleay 9 cryptographic this product includes cryptographic software written by eric young
artistic-1.0 3 artistic artistic licen[cs]e 1 0
artistic-2.0 3 artistic artistic licen[cs]e (?:version )?2 0
artistic 3 artistic (?:the )?artistic licen[cs]e
perl 9 perl under the same terms as perl itself
psf-2.0 3 python python software foundation licen[cs]e(?: version 2)?
python-2.0 5 python spdx license identifier python 2 0
ruby 3 ruby ruby s? ?licen[cs]e
php-3.01 9 php subject to version 3 01 of the php license
php 3 php php licen[cs]e
postgresql 3 postgresql postgresql licen[cs]e
bsl-1.0 9 boost distributed under the boost software license version 1 0
bsl-1.0 3 boost boost software licen[cs]e
busl-1.1 3 business business source licen[cs]e(?: 1 1)?
sspl-1.0 3 server server side public licen[cs]e
sspl-1.0 5 sspl sspl(?: 1 0)?
elastic-2.0 3 elastic elastic licen[cs]e(?: 2 0| v2)?
commons-clause 9 commons commons clause licen[cs]e condition
commons-clause 3 commons commons clause
ms-pl 3 microsoft microsoft public licen[cs]e
ms-rl 3 microsoft microsoft reciprocal licen[cs]e
ncsa 3 ncsa (?:university of illinois )?ncsa open source licen[cs]e
w3c 3 w3c w3c software (?:notice and )?licen[cs]e
afl-3.0 3 academic academic free licen[cs]e(?: version 3 0| 3 0)?
osl-3.0 3 osl (?:open software licen[cs]e )?osl 3 0
ecl-2.0 3 educational educational community licen[cs]e(?: version 2 0)?
upl-1.0 3 universal universal permissive licen[cs]e(?: v?1 0)?
mulan-psl-2.0 3 mulan mulan (?:permissive software license|psl) ?v?2?
json 9 evil the software shall be used for good not evil
vim 3 vim vim licen[cs]e
unicode 3 unicode unicode (?:data files and software )?licen[cs]e(?: agreement)?
icu 3 icu icu licen[cs]e
curl 3 curl curl licen[cs]e
hpnd 3 historical historical permission notice and disclaimer
sleepycat 3 sleepycat sleepycat licen[cs]e
qpl-1.0 3 public q public licen[cs]e
llama 3 llama llama \\d? ?\\d? ?community licen[cs]e
openrail 3 openrail (?:creativeml )?(?:bigscience )?openrail(?: m)?
proprietary 7 proprietary (?:confidential and proprietary|proprietary and confidential)
proprietary 7 broadcast (?:may|shall|must) not be published broadcast rewritten or redistributed
proprietary 7 reproduced (?:may|shall|must) not be reproduced
proprietary 7 copied (?:may|shall|must) not be copied or redistributed
proprietary 7 prohibited unauthori[sz]ed (?:copying|reproduction|use|distribution) ~is strictly prohibited
proprietary 7 written without (?:the )?(?:express |prior )*written (?:permission|consent)
proprietary 5 licenseref licenseref \\w+
end-user-licence 3 eula (?:end user license agreement )?eula
end-user-licence 3 agreement end user licen[cs]e agreement
copyright 3 copyright copyright (?:c )?(?:\\d{4}(?: \\d{4})?)
"""
