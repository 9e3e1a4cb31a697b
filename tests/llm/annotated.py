"""Sentences with hand-annotated PII, marked as `{kind:value}`. All addresses and numbers are synthetic."""

import re

HARMLESS = """\
See years 2019 2020 2021 2022 for data.
Unix time 1700000000123 was logged.
The ISBN is 978-3-16-148410-0 for this book.
Version 10.0.19045.3803 of the system.
""".splitlines()

# Development set: no regex matches these values. The seed examples were tuned until the tagger did well on this set.
DEVELOPMENT = """\
Our Sydney desk answers on {phone:(02) 5550 1234} during business hours.
In Tokyo, ring {phone:03-5550-0142} and ask for the night porter.
Questions? The Leeds branch is on {phone:0113 496 0123}.
Rückfragen bitte an {phone:0221 / 555 01 42}, danke.
From abroad use {phone:0044 20 7946 0958} instead.
The toll-free line {phone:1 (800) 555-0199} closes at six.
She left her number, {phone:(020) 7946 0321}, with the porter.
Text {phone:212 555-0187} when you land.
Bel ons op {phone:06-55501428} voor een afspraak.
Emergency contact: {phone:(01632) 960 555}
Applications go to {email:hiring.team[at]example[dot]org} before Friday.
Ask {email:marta (at) example (dot) com} for the slides.
The maintainer is {email:j_smith[at]mail.example.net}, who answers slowly.
Bug reports: {email:dev42(at)lists.example.org}
You can reach the editor via {email:anna-lena [at] example.de} as well.
The login came from {ip:2001:db8::ff00:42:8329} last night.
Block {ip:2001:db8:85a3:8d3::7348} on the edge router.
The beacon contacted {ip:203.0.113[.]77} twice.
The test account uses {card:3056.930902.5904} as its card.
Charge {card:4242.4242-4242.4242} once the parcel ships.
The treaty was in force 1815-1848, 1871-1914 and again later.
Light travels 299 792 458 metres in a second.
The census counted 1,428,627,663 people.
Parcel 1Z 999 AA1 01 2345 6784 left the depot.
The ISSN 2049-3630 belongs to a quarterly.
Its older ISBN 0-19-852663-6 is still in catalogues.
The draw gave 4 8 15 16 23 42 this week.
Opening hours are 09.00-12.30 and 14.00-18.00.
The job ran at 2024-03-09T07:15:42.123456Z without errors.
Euler's number is 2.718281828459045 or so.
The summit lies at 45.832622 6.865175 on the map.
See CVE-2021-44228 and RFC 9110 for details.
The resolution rose from 1920x1080 to 3840x2160.
Powers of two run 128 256 512 1024 2048 4096 and on.
Patent US 10,123,456 B2 was granted in 2018.
The file is 4294967296 bytes long.
Directive 2009/138/EC replaced 73/239/EEC.
We met at noon and looked at example.com together.
In C++ you write std::vector or table[at].first here.
The match ended 6-4 3-6 7-5 6-2 after three hours.
Revenue was 12.345.678.901 euros in 2023.
""".splitlines()

# Held-out set, written later and never used for tuning. No regex matches these values, and no seed format covers them.
UNSEEN_FORMS = """\
The Paris studio takes bookings on {phone:01 99 00 1234} until noon.
For the Dublin office dial {phone:(01) 555 0142} or drop by.
Hotline: {phone:0800 555 0 142} (free of charge)
Lost dog! Please ring {phone:07700 9000 77} at any hour.
Our Mumbai partner can be reached at {phone:022 - 5550 1428} on weekdays.
Reservations {phone:(415)555-0134}, walk-ins welcome.
The helpline {phone:1 (877) 555-0163} is staffed all night.
Kontakt unter {phone:0043 1 555 01 42 0} oder am Schalter.
Call {phone:(0161) 4960 00 12} before you come.
Send the draft to {email:first.m.last [at] dept.example.edu} when it is ready.
Press enquiries: {email:press+uk(at)example(dot)co(dot)uk}
My address is {email:o_brien99 [AT] example [DOT] com} if you need it.
Contact {email:info[at]my-shop[dot]example[dot]net} about returns.
Write to {email:k.tanaka (at) example [dot] jp} with questions.
The resolver at {ip:2001:db8:0:1:1:1::53} timed out.
Traffic from {ip:2001:0db8:0000:0000:0000:ff00::8329} was dropped.
The sample called home to {ip:198[.]51[.]100.23} every hour.
She paid with {card:5555.5555.55554444} at the desk.
The refund went to {card:3782.8224.6310.005} yesterday.
Billing kept {card:60111111.11111117} on file by mistake.
The company was founded in 1998 and listed in 2004 2007 and 2011.
The moon is about 384 400 000 metres away.
World population passed 8,000,000,000 in November.
Flight LH 4412 leaves at 06:35 from gate 12.
The paperback has ISBN 978-0-306-40615-7 on its back.
Firmware 4.19.0-21.1138 fixes the crash.
The sequence starts 1 1 2 3 5 8 13 21 34 55 89.
The deal closed on 31.12.2019 at 23.59 local time.
A light year is 9.4607e15 metres.
Row 17 reads 0.125 0.250 0.375 0.500 in the table.
The statute is 42 U.S.C. 1983-1988 as amended.
The checksum was 3735928559 on both machines.
Rooms 101-115, 201-215 and 301-315 are closed.
The budget for 2025/2026 is 1 250 000 000 crowns.
The meeting runs 10:00-11:30 on 2026-04-17.
Use the colour #1a2b3c at 300 dpi and 210 x 297 mm.
He scored 98 87 93 and 100 in the four tests.
The patch is commit 9fceb02d0ae598e95dc970b74767f19372d61af8 upstream.
Look at the dot product of (a) and (b) first.
The clock showed 12:34:56:789 when it stopped.
""".splitlines()


def parsed(line):
    """Parse an annotated line into its plain text and a list of (kind, start, end) spans."""
    spans = []
    while match := re.search(r"\{(\w+):(.+?)\}", line):
        spans.append((match[1], match.start(), match.start() + len(match[2])))
        line = line[: match.start()] + match[2] + line[match.end() :]
    return line, spans
