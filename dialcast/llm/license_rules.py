"""Signatures of licence notices, in order of priority.

One rule per line: label | confidence | keyword | regular expression.
Expressions run on text in lower case whose words are separated by single
spaces ("GPL-3.0" reads "gpl 3 0") and match whole words. The keyword must
start a word of a text before its expression is tried. Earlier rules win.
"""

RULES = r"""
mit | 1.0 | spdx | spdx license identifier mit
mit-0 | 1.0 | spdx | spdx license identifier mit 0
apache-2 | 1.0 | spdx | spdx license identifier apache 2( 0)?
apache-1 | 1.0 | spdx | spdx license identifier apache 1 [01]
gpl-2 | 1.0 | spdx | spdx license identifier gpl 2 0( only| or later)?
gpl-3 | 1.0 | spdx | spdx license identifier gpl 3 0( only| or later)?
lgpl-2 | 1.0 | spdx | spdx license identifier lgpl 2 [01]( only| or later)?
lgpl-3 | 1.0 | spdx | spdx license identifier lgpl 3 0( only| or later)?
agpl-3 | 1.0 | spdx | spdx license identifier agpl 3 0( only| or later)?
bsd-2 | 1.0 | spdx | spdx license identifier bsd 2 clause
bsd-3 | 1.0 | spdx | spdx license identifier bsd 3 clause
bsd-0 | 1.0 | spdx | spdx license identifier 0bsd
isc | 1.0 | spdx | spdx license identifier isc
mpl-2 | 1.0 | spdx | spdx license identifier mpl 2 0
epl-1 | 1.0 | spdx | spdx license identifier epl 1 0
epl-2 | 1.0 | spdx | spdx license identifier epl 2 0
cddl-1 | 1.0 | spdx | spdx license identifier cddl 1 [01]
unlicense | 1.0 | spdx | spdx license identifier unlicense
zlib | 1.0 | spdx | spdx license identifier zlib
boost-1 | 1.0 | spdx | spdx license identifier bsl 1 0
cc0 | 1.0 | spdx | spdx license identifier cc0 1 0
cc-by-nc-nd | 1.0 | spdx | spdx license identifier cc by nc nd \d 0
cc-by-nc-sa | 1.0 | spdx | spdx license identifier cc by nc sa \d 0
cc-by-nc | 1.0 | spdx | spdx license identifier cc by nc \d 0
cc-by-nd | 1.0 | spdx | spdx license identifier cc by nd \d 0
cc-by-sa | 1.0 | spdx | spdx license identifier cc by sa \d 0
cc-by | 1.0 | spdx | spdx license identifier cc by \d 0
mit | 0.95 | free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | 0.95 | shall be included | the above copyright notice and this permission notice shall be included in all copies
isc | 0.95 | with or without fee | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd-3 | 0.95 | endorse or promote | neither the name of .{1,120}? may be used to endorse or promote products
bsd-4 | 0.95 | advertising materials | all advertising materials mentioning features or use of this software
bsd-2 | 0.85 | source and binary forms | redistribution and use in source and binary forms with or without modification are permitted
apache-2 | 0.95 | you may not use this file | you may not use this file except in compliance with the license
apache-2 | 0.95 | www apache org | (http|https) www apache org licenses license 2 0( txt| html)?
apache-1 | 0.95 | www apache org | (http|https) www apache org licenses license 1 [01]
gpl-2 | 0.95 | either version 2 | gnu general public license as published by the free software foundation either version 2
gpl-3 | 0.95 | either version 3 | gnu general public license as published by the free software foundation either version 3
lgpl-2 | 0.95 | lesser general public | gnu lesser general public license as published by the free software foundation either version 2( 1)?
lgpl-3 | 0.95 | lesser general public | gnu lesser general public license as published by the free software foundation either version 3
agpl-3 | 0.95 | affero general public | gnu affero general public license as published by the free software foundation either version 3
gpl | 0.9 | www gnu org | (http|https) www gnu org licenses( old licenses)? gpl( [23] 0)?( html| txt)?
lgpl | 0.9 | www gnu org | (http|https) www gnu org licenses( old licenses)? lgpl( [23] [01])?( html| txt)?
agpl-3 | 0.9 | www gnu org | (http|https) www gnu org licenses agpl( 3 0)?( html| txt)?
gfdl | 0.9 | www gnu org | (http|https) www gnu org licenses fdl( 1 [123])?( html| txt)?
mpl-2 | 0.95 | mozilla public | this source code form is subject to the terms of the mozilla public license v(ersion)? 2 0
mpl-2 | 0.95 | mozilla org | mozilla org mpl 2 0
mpl-1 | 0.95 | mozilla public | subject to the mozilla public license version 1 [01]
epl-2 | 0.95 | eclipse org | eclipse org legal epl (2 0|v20)( html)?
epl-1 | 0.95 | eclipse org | eclipse org legal epl (1 0|v10)( html)?
unlicense | 0.95 | unencumbered software | this is free and unencumbered software released into the public domain
unlicense | 0.95 | unlicense org | (http|https) unlicense org
wtfpl | 0.95 | do what the fuck | do what the fuck you want to( public license)?
zlib | 0.95 | origin of this software | the origin of this software must not be misrepresented
boost-1 | 0.95 | boost org | boost org license 1 0( txt)?
boost-1 | 0.95 | boost software | distributed under the boost software license version 1 0
artistic-2 | 0.95 | perlfoundation | perlfoundation org artistic license 2 0
postgresql | 0.95 | without a written agreement | without fee and without a written agreement is hereby granted
beerware | 0.95 | buy me a beer | you can buy me a beer in return
cc-by-nc-nd | 0.95 | creativecommons | creativecommons org licenses by nc nd( \d \d)?
cc-by-nc-sa | 0.95 | creativecommons | creativecommons org licenses by nc sa( \d \d)?
cc-by-nc | 0.95 | creativecommons | creativecommons org licenses by nc( \d \d)?
cc-by-nd | 0.95 | creativecommons | creativecommons org licenses by nd( \d \d)?
cc-by-sa | 0.95 | creativecommons | creativecommons org licenses by sa( \d \d)?
cc-by | 0.95 | creativecommons | creativecommons org licenses by( \d \d)?
cc0 | 0.95 | creativecommons | creativecommons org publicdomain zero( 1 0)?
public-domain | 0.95 | creativecommons | creativecommons org publicdomain mark( 1 0)?
cc-by-nc-nd | 0.9 | creative commons | creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( \d \d)?
cc-by-nc-sa | 0.9 | creative commons | creative commons attribution non ?commercial share ?alike( \d \d)?
cc-by-nc | 0.9 | creative commons | creative commons attribution non ?commercial( \d \d)?
cc-by-nd | 0.9 | creative commons | creative commons attribution no ?deriv(ative)?s?( \d \d)?
cc-by-sa | 0.9 | creative commons | creative commons attribution share ?alike( \d \d)?
cc-by | 0.9 | creative commons | creative commons attribution( \d \d)?
cc0 | 0.9 | creative commons | creative commons (cc0|zero)( 1 0)?
cc0 | 0.9 | public domain dedication | cc0( 1 0)?( universal)? public domain dedication
mit | 0.9 | mit license | (released|licensed|distributed|available|provided) under( the)?( terms of)?( the)? mit license
mit | 0.9 | mit license | under the mit license
apache-2 | 0.9 | apache license | (released|licensed|distributed|available|provided) under( the)?( terms of)?( the)? apache license( version)? 2( 0)?
apache-2 | 0.9 | apache license | apache license( version)? v?2( 0)?
apache-1 | 0.9 | apache license | apache license( version)? v?1( [01])?
apache-1 | 0.9 | apache software license | apache software license( version)? 1( [01])?
apache-2 | 0.8 | apache software license | apache software license( version)? 2( 0)?
agpl-3 | 0.9 | affero general public | (gnu )?affero general public license( version| v)? ?3( 0)?
agpl | 0.8 | affero general public | (gnu )?affero general public license
lgpl-3 | 0.9 | lesser general public | (gnu )?lesser general public license( version| v)? ?3( 0)?
lgpl-2 | 0.9 | lesser general public | (gnu )?lesser general public license( version| v)? ?2( [01])?
lgpl-2 | 0.9 | library general public | (gnu )?library general public license( version| v)? ?2( 0)?
lgpl | 0.8 | lesser general public | (gnu )?lesser general public license
lgpl | 0.8 | library general public | (gnu )?library general public license
gpl-3 | 0.9 | general public license | (gnu )?general public license( version| v)? ?3( 0)?
gpl-2 | 0.9 | general public license | (gnu )?general public license( version| v)? ?2( 0)?
gpl-1 | 0.9 | general public license | (gnu )?general public license( version| v)? ?1( 0)?
gpl | 0.8 | general public license | gnu general public license
gfdl | 0.9 | free documentation | (gnu )?free documentation license( version)?( 1 [0123])?
agpl-3 | 0.8 | agpl | (gnu )?agpl ?v? ?3( 0)?( only| or later)?
lgpl-3 | 0.8 | lgpl | (gnu )?lgpl ?v? ?3( 0)?( only| or later)?
lgpl-2 | 0.8 | lgpl | (gnu )?lgpl ?v? ?2( [01])?( only| or later)?
gpl-3 | 0.8 | gpl | (gnu )?gpl ?v? ?3( 0)?( only| or later)?
gpl-2 | 0.8 | gpl | (gnu )?gpl ?v? ?2( 0)?( only| or later)?
gpl | 0.6 | gnu gpl | gnu gpl
agpl | 0.6 | agpl | agpl licen[cs]ed?
lgpl | 0.6 | lgpl | lgpl licen[cs]ed?
gpl | 0.6 | gpl | gpl licen[cs]ed?
bsd-0 | 0.9 | zero clause | (bsd )?zero clause( bsd)?( license)?
bsd-2 | 0.9 | clause bsd | (2|two) clause bsd( license)?
bsd-3 | 0.9 | clause bsd | (3|three) clause bsd( license)?
bsd-4 | 0.9 | clause bsd | (4|four) clause bsd( license)?
bsd-2 | 0.9 | simplified bsd | simplified bsd license
bsd-2 | 0.9 | freebsd license | freebsd license
bsd-3 | 0.9 | bsd license | (new|revised|modified) bsd license
bsd-2 | 0.9 | bsd 2 clause | bsd 2 clause( license)?
bsd-3 | 0.9 | bsd 3 clause | bsd 3 clause( license)?
bsd | 0.8 | bsd licen | (under )?(the |a )?bsd licen[cs]e
bsd | 0.7 | bsd style | bsd style licen[cs]e
isc | 0.9 | isc license | (under )?(the )?isc license
mpl-2 | 0.9 | mozilla public | mozilla public license( version| v)? ?2( 0)?
mpl-1 | 0.9 | mozilla public | mozilla public license( version| v)? ?1( [01])?
mpl | 0.8 | mozilla public | mozilla public license
mpl-2 | 0.7 | mpl 2 | mpl 2 0
mpl-1 | 0.7 | mpl 1 | mpl 1 [01]
epl-2 | 0.9 | eclipse public | eclipse public license( version| v)? ?2( 0)?
epl-1 | 0.9 | eclipse public | eclipse public license( version| v)? ?1( 0)?
epl | 0.8 | eclipse public | eclipse public license
edl-1 | 0.9 | eclipse distribution | eclipse distribution license( v| version)? ?1( 0)?
cddl-1 | 0.9 | common development | common development and distribution license( version)?( 1 [01])?
cddl-1 | 0.7 | cddl | cddl( license| 1 [01])
cpl-1 | 0.9 | common public license | common public license( version)?( 1 0)?
ipl-1 | 0.9 | ibm public | ibm public license( version)?( 1 0)?
cpal-1 | 0.9 | common public attribution | common public attribution license( version)?( 1 0)?
eupl-1 | 0.9 | european union public | european union public licen[cs]e( v| version)?( ?1 [0-2])?
eupl-1 | 0.7 | eupl | eupl( v)?( ?1 [0-2])?
osl-3 | 0.9 | open software license | open software license( v| version)?( ?3 0)?
afl-3 | 0.9 | academic free | academic free license( v| version)?( ?3 0)?
artistic-2 | 0.9 | artistic license | artistic license( version)? 2( 0)?
artistic-1 | 0.8 | artistic license | artistic license( version)?( 1( 0)?)?
perl | 0.8 | same terms as perl | (under )?the same terms as perl( itself)?
boost-1 | 0.9 | boost software | boost software license( version)?( 1 0)?
zlib | 0.9 | zlib | zlib( libpng)? license
libpng | 0.9 | libpng | libpng license( version)?( 2)?
python-2 | 0.9 | python software foundation | python software foundation license( version)?( 2)?
python-2 | 0.7 | psf license | psf license( agreement)?
php-3 | 0.9 | php license | php license( version)?( 3 0[01]?)?
ruby | 0.9 | ruby license | ruby license
openssl | 0.9 | openssl | openssl license
postgresql | 0.9 | postgresql license | postgresql license
ncsa | 0.9 | ncsa | (university of illinois )?ncsa( open source)? license
unlicense | 0.8 | the unlicense | (under )?the unlicense
wtfpl | 0.8 | wtfpl | wtfpl( license| 2 0)?
beerware | 0.8 | beerware | beerware( license)?
vim | 0.9 | vim license | vim license
w3c | 0.9 | w3c | w3c( software)?( notice and)?( document)? license
ofl-1 | 0.9 | open font license | (sil )?open font license( version)?( 1 [01])?
ofl-1 | 0.7 | ofl | (sil )?ofl 1 [01]
ubuntu-font-1 | 0.9 | ubuntu font | ubuntu font licen[cs]e( version)?( 1 0)?
lppl-1 | 0.9 | latex project public | latex project public license( version)?( 1 [0-3][abc]?)?
ms-pl | 0.9 | microsoft public | microsoft public license
ms-rl | 0.9 | microsoft reciprocal | microsoft reciprocal license
apsl-2 | 0.9 | apple public source | apple public source license( version)?( 2 0)?
upl-1 | 0.9 | universal permissive | universal permissive license( v| version)?( ?1 0)?
sspl-1 | 0.9 | server side public | server side public license( v| version)?( ?1)?
busl-1 | 0.9 | business source | business source license( version)?( 1 1)?
elastic-2 | 0.9 | elastic license | elastic license( version)?( 2 0)?
commons-clause | 0.9 | commons clause | commons clause( license condition)?( v1 0)?
polyform | 0.9 | polyform | polyform (noncommercial|small business|shield|perimeter|strict|internal use) license
blueoak-1 | 0.9 | blue oak | blue oak model license( 1 0 0)?
mulan-2 | 0.9 | mulan | mulan (psl|permissive software license)( v2| version 2)?
cecill-2 | 0.9 | cecill | cecill( free software)? license( agreement)?( version)?( 2 [01])?
odbl-1 | 0.9 | open database | open (data commons open |open )?database license( v| version)?( ?1 0)?
odbl-1 | 0.9 | open data commons database | open data commons database license( v| version)?( ?1 0)?
odc-by-1 | 0.9 | open data commons attribution | open data commons attribution license( v| version)?( ?1 0)?
pddl-1 | 0.9 | public domain dedication and license | (open data commons )?public domain dedication and license
cdla-permissive | 0.9 | community data license | community data license agreement permissive( version)?( [12] 0)?
cdla-sharing | 0.9 | community data license | community data license agreement sharing( version)?( 1 0)?
ogl-3 | 0.9 | open government | open government licen[cs]e( v| version)?( ?[123] 0)?
etalab-2 | 0.9 | licence ouverte | licence ouverte( open licence)?( v| version)?( ?[12] 0)?
dl-de-by-2 | 0.9 | datenlizenz deutschland | datenlizenz deutschland namensnennung( version)?( 2 0)?
free-art-1 | 0.9 | free art license | free art license( 1 [23])?
openrail | 0.9 | openrail | (creativeml |bigscience |bigcode )?openrail( m)?( license)?
openrail | 0.9 | open rail | (creativeml |bigscience |bigcode )?open rail( m)?( license)?
cc-by-nc-nd | 0.8 | cc by nc | cc by nc nd( \d \d)?
cc-by-nc-sa | 0.8 | cc by nc | cc by nc sa( \d \d)?
cc-by-nc | 0.8 | cc by nc | cc by nc( \d \d)?
cc-by-nd | 0.8 | cc by nd | cc by nd( \d \d)?
cc-by-sa | 0.8 | cc by sa | cc by sa( \d \d)?
cc-by | 0.7 | cc by | cc by \d \d
cc0 | 0.8 | cc0 | cc0( 1 0)?( universal)?( license)?
public-domain | 0.7 | public domain | (released into|placed in|dedicated to|is in|in) the public domain
all-rights-reserved | 0.7 | all rights reserved | (copyright .{0,80}?)?all rights reserved
proprietary | 0.7 | confidential | proprietary and confidential
proprietary | 0.7 | unauthorized | unauthorized (copying|use|distribution|reproduction) (of this .{1,40}? )?(is )?(strictly )?prohibited
no-redistribution | 0.7 | redistribut | (may|must) not( be)? redistribut(e|ed)
non-commercial | 0.6 | noncommercial | (for )?noncommercial (use|purposes)( only)?
non-commercial | 0.6 | non commercial | (for )?non commercial (use|purposes)( only)?
mit | 0.6 | mit licen | mit licen[cs]ed?
apache | 0.6 | apache licen | apache licen[cs]ed?
"""

#: Phrases that are always reported where their words stand consecutively.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def parse_rules(text: str = RULES) -> list[tuple[str, float, str, str]]:
    """(label, confidence, keyword, expression) per rule, highest priority first."""
    rows = [line.split(" | ", 3) for line in text.strip().splitlines()]
    return [(label.strip(), float(confidence), keyword.strip(), regex.strip()) for label, confidence, keyword, regex in rows]
