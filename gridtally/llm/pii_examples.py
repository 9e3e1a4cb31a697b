"""Synthetic labelled examples for bootstrapping a PII tagger until real annotations are available.

All addresses and numbers are randomly generated. The examples cover formats that the regex patterns miss, as well as
hard negatives (long numbers that resemble PII). Each value is embedded in filler text, often after a typical cue word.
"""

import random
import string

from gridtally.llm.tagger import Example, Span

# Template placeholders: # digit, % non-zero digit, ~ hex digit, ^ uppercase letter or digit, N number up to 255, Y year,
# M month or day, H up to four hex digits, A area code, S grouped subscriber number, W word,
# D top-level domain, I first digit of a card, T and O bracketed "at" and "dot", _ separator.
PII_TEMPLATES = {
    "email": (
        "W@W.D",
        "W.W@W.D",
        "W.##@W#.W.D",
        "W-W#@W-W.D",
        "W+W@W.W.D",
        "W##@W.D",
        "WTWOD",
        "W.WTWOD",
        "W.WTW.D",
        "W#TW.W.D",
        "WTW-W.D",
    ),
    "ip": (
        "N.N.N.N",
        "N.N.N.N",
        "N[.]N[.]N[.]N",
        "%~~~:H:H:H:H:H:H:H",
        "%~~~:H::H",
        "%~~~:H:H::H:H",
        "~~~0::H:H:H:H",
    ),
    "card": (
        "I###############",
        "I##############",
        "I###_####_####_####",
        "I###.####.####.####",
        "I###_######_#####",
    ),
    "phone": (
        "+% (%##) ###-####",
        "+%#_A_S",
        "+%##########",
        "(%##) %##_####",
        "%##_%##_####",
        "%##-%##-####",
        "1_%##_%##_####",
        "(0A) S",
        "(0A) S",
        "0A_S",
        "0A_S",
        "0%_##_##_##_##",
        "00%#_A_S",
    ),
}
_PII_CUES = {
    "email": "email|e-mail:|mail|write to|contact|from:|send it to",
    "ip": "ip|ip:|address|host|server|from|client",
    "card": "card|card number|visa|paid with|card no.",
    "phone": "call|call us on|tel|tel.|tel:|phone|phone:|mobile|fax|ring|dial|reach me at|telefon|contact",
}
# Templates for long non-PII values, keyed by the cue words that precede them.
_HARD_NEGATIVE_TEMPLATES = {
    "isbn|isbn:|isbn is|ean": (
        "9%%-#-##-######-#",
        "9%%-#-####-####-#",
        "9%%##########",
        "0-###-#####-#",
    ),
    "version|build|release|kernel": (
        "%#.#.#####.####",
        "%##.0.####.###",
        "%.##.#-###",
        "Y.M.M.####",
    ),
    "years|in|from|since|seasons": (
        "Y Y Y",
        "Y Y Y Y",
        "Y, Y, Y",
        "Y-Y",
        "Y-Y Y-Y",
        "Y/Y/Y",
    ),
    "time|timestamp|epoch|at": (
        "1#########",
        "1############",
        "1%00000000###",
        "1#########.###",
        "YMM######",
    ),
    "on|date:|dated|until": (
        "Y-M-M M:##:##",
        "M/M/Y M:##",
        "M.M.Y - M.M.Y",
        "M-M-Y",
        "Y-M-M-####",
        "M/M/Y ###",
    ),
    "order|invoice|ref|id|serial|part no.": (
        "%##-#######-#######",
        "Y-######",
        "^^-####-######",
        "%#########",
    ),
    "total|costs|about|eur|population of": (
        "% ### ### ###",
        "%##,###,###",
        "%##.###.###,##",
        "%## ### ###",
    ),
    "value|scores|near|pi is|numbers": (
        "%#.######, %.######",
        "0.###########",
        "%# %# %# %# %# %#",
        "%## %## %## %##",
    ),
    "doi|see|arxiv|pp.": ("10.####/####-####.Y.###", "%###.#####", "%#(%), ####-####"),
    "mac|uuid|commit|key": (
        "~~:~~:~~:~~:~~:~~",
        "~~~~~~~~-~~~~-~~~~-~~~~-" + "~" * 12,
        "~" * 40,
        "^" * 20,
    ),
}
_FILLER_TEMPLATES = (
    "#",
    "##",
    "###",
    "Y",
    "#####",
    "#.#",
    "#.##.#",
    "v#.#",
    "$#,###.##",
    "Y-M-M",
    "M:##",
    "(Y)",
    "[##]",
    "+#",
    "W#",
    "W-W",
    "W.W",
    "W.W.D",
    "@W",
    "(W)",
    "[W]",
    "W(W)",
    "W[#]",
    "W::W",
    "https://W.D/W/####",
    "W=" + "~" * 18,
)
_COMMON_WORDS = (
    "the of and to in is was for on at with by from that this it as or be are not we you our please more see after "
    "data book system number office today der die und mit le la les et de el en que"
).split()
_PHONE_NUMBER_FORMATS = [
    (area, subscriber)
    for area in ("%", "%#", "%##", "%###")
    for subscriber in (
        "%#####",
        "%######",
        "%#######",
        "%##_###",
        "%##_####",
        "%###_####",
        "%##_##_##",
    )
    if 9 <= len(area + subscriber.replace("_", "")) <= 11
]
_SEPARATORS = "    ---./"
_DOMAINS = ("com", "com", "org", "net", "edu", "de", "fr", "es", "io", "co.uk")
_LETTERS = string.ascii_lowercase + "eeeeettttaaaooonnniiisssrrhh"
_WORD_DELIMITERS = (" ",) * 36 + (
    ". ",
    ". ",
    ", ",
    ", ",
    ".\n",
    "\n",
    "\n" * 12,
    ": ",
    "; ",
    " - ",
    " | ",
    "'s ",
)
_VALUE_DELIMITERS = (" ",) * 8 + (". ", ". ", ", ", ".\n", "\n", "." + "\n" * 12)
_NOISE_SYMBOLS = "!?#*$%&"


def generate_seed_examples(count: int = 8000, seed: int = 0) -> list[Example]:
    """Generate texts of common and random words, each with one labelled PII value among non-PII values."""
    rng = random.Random(seed)
    examples = []
    for _ in range(count):
        kind = rng.choice([*PII_TEMPLATES, "phone"])
        prefix, value = _random_filler(rng) + _random_cue(
            _PII_CUES[kind], rng
        ), _render_template(rng.choice(PII_TEMPLATES[kind]), rng)
        if kind == "card":
            value = next(
                value[:-1] + digit
                for digit in string.digits
                if passes_luhn(value[:-1] + digit)
            )
        text = (
            prefix
            + value
            + _random_delimiter(_VALUE_DELIMITERS, rng)
            + _random_filler(rng)
        )
        examples.append((text, [Span(kind, len(prefix), len(prefix) + len(value))]))
    return examples


def passes_luhn(number: str) -> bool:
    """Return whether the digits in `number` pass the Luhn checksum used by card numbers."""
    digits = [
        int(character) for character in reversed(number) if character in string.digits
    ]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _random_filler(rng: random.Random) -> str:
    letters = _LETTERS + rng.choice(("", "éüñ" * 3))
    common_word_prob = rng.random()
    parts = []
    for _ in range(rng.randrange(12)):
        if (draw := rng.random()) < 0.12:
            cues, templates = rng.choice(list(_HARD_NEGATIVE_TEMPLATES.items()))
            parts += (
                _random_cue(cues, rng),
                _render_template(rng.choice(templates), rng),
                _random_delimiter(_VALUE_DELIMITERS, rng),
            )
        elif draw < 0.22:
            parts += _render_template(
                rng.choice(_FILLER_TEMPLATES), rng
            ), _random_delimiter(_WORD_DELIMITERS, rng)
        else:
            word = (
                rng.choice(_COMMON_WORDS)
                if rng.random() < common_word_prob
                else _random_word(rng, letters, shortest=1)
            )
            parts += word, _random_delimiter(_WORD_DELIMITERS, rng)
    return "".join(parts)


def _random_cue(cues: str, rng: random.Random) -> str:
    return (
        rng.choice(
            cues.split("|")
            if rng.random() < 0.6
            else [*_COMMON_WORDS, *[_random_word(rng)] * 20]
        )
        + " "
    )


def _random_delimiter(delimiters: tuple[str, ...], rng: random.Random) -> str:
    return (
        rng.choice(_NOISE_SYMBOLS) * rng.randint(1, 3) + " "
        if rng.random() < 0.06
        else rng.choice(delimiters)
    )


def _random_word(rng: random.Random, letters: str = _LETTERS, shortest: int = 2) -> str:
    return "".join(
        rng.choices(letters, k=rng.randint(shortest, rng.choice((4, 8, 14))))
    )


def _render_template(template: str, rng: random.Random) -> str:
    separator = rng.choice(_SEPARATORS)
    padding = rng.choice(("", " "))
    brackets = rng.choice(("[]", "()"))
    generators = {
        "_": lambda: separator if rng.random() < 0.75 else rng.choice(_SEPARATORS),
        "T": lambda: padding + "at".join(brackets) + padding,
        "O": lambda: padding + "dot".join(brackets) + padding,
        "#": lambda: rng.choice(string.digits),
        "%": lambda: rng.choice(string.digits[1:]),
        "I": lambda: rng.choice("3456"),
        "~": lambda: rng.choice(string.digits + "abcdef"),
        "^": lambda: rng.choice(string.digits + string.ascii_uppercase),
        "N": lambda: str(rng.randrange(rng.choice((10, 256, 256, 256)))),
        "Y": lambda: str(rng.randrange(rng.choice((1900, 2000)), 2040)),
        "M": lambda: f"{rng.randint(1, rng.choice((12, 31))):02}",
        "H": lambda: f"{rng.randrange(16 ** rng.choice((1, 2, 3, 4, 4, 4))):x}",
        "W": lambda: _random_word(rng),
        "D": lambda: rng.choice(_DOMAINS),
    }
    area, subscriber = rng.choice(_PHONE_NUMBER_FORMATS)
    template = template.replace("A", area).replace("S", subscriber)
    return "".join(
        generators[char]() if char in generators else char for char in template
    )
