"""Synthetic PII and hard negatives for training the tagger on formats that the labelled corpus may lack."""

import random
import re
import string

from dunlin.llm.personal_patterns import TAGGED_KINDS, Span

# Template syntax: # is a digit, N a digit from 2 to 9 and X a hex digit. <name> and <host> are random words, <loop> is
# a repeated word, <hex> and <random> are long random strings, and _CHOICES lists the other placeholders.
# Braces mark the PII span when it is only part of the template. Templates under None are hard negatives (not PII).
_TEMPLATES = {
    "email": (
        "<name>@<host>.<tld>",
        "<name>.##@<host>#.<host>.<tld>",
        "<name>.<name>@<host>.<tld>",
        "<name> @ <host>.<tld>",
        "<name> [at] <host> [dot] <tld>",
        "<name>[at]<host>[dot]<tld>",
        "<name>.<name> (at) <host> (dot) <tld>",
        "<name>##(at)<host>.<tld>",
        "<name> at <host> dot <tld>",
        "<name>.## [at] <host> [dot] <host> [dot] <tld>",
        "<name>(at)<host>.<tld>",
    ),
    "ip": (
        "<byte>.<byte>.<byte>.<byte>",
        "2XXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX",
        "2XXX:XXX:XXXX::XXXX:XXX:XXXX",
        "fe80::XXX:XXXX:XXXX:XXXX",
        "2XXX:XXX::XX:X",
    ),
    "card": (
        "N###############",
        "N### #### #### ####",
        "N###-####-####-####",
        "N###.####.####.####",
        "3### ###### #####",
        "3###-######-#####",
    ),
    "phone": (
        "+# (N##) N##-####",
        "+N# ## #### ####",
        "+N##########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "1-N##-N##-####",
        "(0##) #### ####",
        "0## #### ####",
        "0# ## ## ## ##",
        "0###/#######",
        "00N# ### ### ###",
    ),
    "secret": (
        '<secret><is>"{<hex>}"',
        '<secret><is>"{<random>}"',
        "<secret><is>'{<hex>}'",
        "<secret><is>'{<random>}'",
        '"<secret>": "{<hex>}"',
        "<secret><is>{<random>}",
        "Bearer {<random>}",
        "{<issuer><random>}",
    ),
    None: (
        "20##-0#-1#",
        "1#/0#/19##",
        "2#.0#.20##",
        "1#:##:##",
        "20##-0#-2# 1#:##",
        "19##-20##",
        "v#.##.#",
        "#.#",
        "Version #.#.",
        "#,###.##",
        "$N##.##",
        "N## ### ###",
        "N#,###,###",
        "##%",
        "N###",
        "N##",
        "#",
        "(19##)",
        "[##]",
        "no. #######",
        "ISBN 978-#-###-#####-#",
        "pp. ###-###",
        "N#.######",
        "@<name>",
        "at <name>",
        "<host>.<tld>",
        "https://<host>.<tld>/<name>/####",
        "XXXXXXXX-XXXX-XXXX-XXXX-XXXXXXXXXXXX",
        "<hex>",
        "commit <hex>",
        "sha256: <hex>",
        "<name>=XXXXXXXXXXXXXXXX",
        "<name>::<name>",
        '<name><is>"<name>"',
        '"<name><name> <name>"',
        "<secret><is><name>()",
        "<name>_<name>_<name>",
        "<name><noise> <name><noise> <name><noise>",
        "(c) 20## <name>",
        "<number> <number> <number> <number> <number> <number>",
        "<number> <name> <number> <number> <name>",
        "<loop>",
    ),
}
_SECRET_NAMES = (
    "token",
    "secret",
    "password",
    "api_key",
    "apiKey",
    "access_token",
    "client_secret",
    "private_key",
)
_CHOICES = {
    "#": string.digits,
    "N": "23456789",
    "X": "0123456789abcdef",
    "<byte>": range(256),
    "<tld>": ("com", "org", "net", "edu", "io", "de", "fr", "es", "info"),
    "<secret>": (*_SECRET_NAMES, *map(str.upper, _SECRET_NAMES)),
    "<is>": (" = ", "=", ": "),
    "<issuer>": ("sk-", "sk_live_", "ghp_", "xoxb-", "AKIA"),
    "<noise>": [char * count for char in string.punctuation for count in (2, 3)],
}
_PLACEHOLDER = re.compile(r"<\w+>|(?<!ISB)N|[#X]")


def generate_synthetic_mention(rng: random.Random) -> tuple[str, list[Span]]:
    """Return a short random text and its PII spans: one for a positive example, none for a hard negative."""
    kind = rng.choice((*TAGGED_KINDS, None, None, None))
    template = rng.choice(_TEMPLATES[kind])
    parts = re.split("[{}]", template) if "{" in template else ("", template, "")
    prefix, value, suffix = (
        _PLACEHOLDER.sub(lambda match: _fill_placeholder(match[0], rng), part)
        for part in parts
    )
    return prefix + value + suffix, (
        [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    )


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder in ("<name>", "<host>"):
        pairs = (
            rng.choice(string.ascii_lowercase) + rng.choice("aeiounrstl")
            for _ in range(5)
        )
        return "".join(pairs)[: rng.randint(2, 9)]
    if placeholder == "<loop>":
        return " ".join([_fill_placeholder("<name>", rng)[: rng.randint(1, 5)]] * 30)
    if placeholder == "<hex>":
        digits = rng.randbytes(rng.randint(10, 24)).hex()
        return digits.upper() if rng.random() < 0.25 else digits
    if placeholder == "<random>":
        return "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(16, 44))
        )
    if placeholder == "<number>":
        return str(rng.randrange(10 ** rng.randint(1, 7)))
    return str(rng.choice(_CHOICES[placeholder]))
