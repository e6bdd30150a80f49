"""Made-up sentences with labelled personal data, to train and test the tagger of :mod:`postpulse.llm.personal_data`.

No given table marks such data. All names, numbers and addresses are drawn at
random. Besides the four kinds in many spellings, sentences hold numbers that are
none of them: dates, prices, versions, codes and measures.
"""

from __future__ import annotations

import random

KINDS = ("email", "ip", "card", "phone")

_LETTERS = "etaoinshrdlucmfwypvbgk"
_ACCENTS = "éèäöüßñçóàê"
_CALLS = {
    "email": ("mail", "write to", "contact", "e-mail:", "From:", "reach me:"),
    "ip": ("host", "IP", "server", "from", "login at"),
    "card": ("card", "card no.", "paid with", "Visa", "account:"),
    "phone": ("call", "tel.", "phone:", "fax", "mobile", "Tel:", "ring"),
}


def _word(rng: random.Random) -> str:
    letters = _LETTERS + (_ACCENTS if rng.random() < 0.3 else "")
    word = "".join(rng.choices(letters, k=rng.randint(1, 10)))
    return rng.choice((word, word, word, word.capitalize(), word.upper())) + rng.choice(("", "", "", "", ",", ".", "!!", "&&&"))


def _fill(rng: random.Random, pattern: str) -> str:
    """The pattern with a random digit for each ``#`` and a random name for each ``~``."""
    digits = iter(str(rng.randrange(10**24)).zfill(24))
    return "".join(next(digits) if c == "#" else _name(rng) if c == "~" else c for c in pattern)


def _name(rng: random.Random) -> str:
    return "".join(rng.choices(_LETTERS, k=rng.randint(2, 9)))


_USERS = ("~", "~.~", "~_~", "~.##", "~##")
_HOSTS = ("~", "~", "~#", "~.~")
_ENDS = ("com", "org", "net", "de", "fr", "es")
_AT_AND_DOT = (
    ("@", "."), ("@", "."), (" @ ", "."), (" at ", " dot "), ("(at)", "."), (" (at) ", " (dot) "), ("[at]", "[dot]"), (" [at] ", "."), (" AT ", " DOT ")
)
_CARDS = ("#### #### #### ####", "#### #### #### ####", "#### ###### #####", "#### #### #### #### ###", "#### #### #####")
_PHONES = (
    "+# (###) ###-####", "(###) ###-####", "###-###-####", "###.###.####", "### ### ####", "+## ### #######", "0### #######", "0###/######",
    "0# ## ## ## ##", "00## ### ######", "1-###-###-####", "(###)###-####", "+###########",
)
_HARMLESS = (
    "19##", "20##", "#", "##", "###", "#####", "#######", "#########", "#.#", "#.##.#", "$###.##", "#,###,###", "20##-1#-2#", "2#/1#/20##", "1#:##",
    "##-##", "##%", "### km", "## x ##", "CC BY #.0", "~###", 'token = "##a##c#e##f0#b##d#a##c#e##f#"', 'token = "a#f##c0e#b##d##"', "##.####, ##.####",
    "at ~", "~ at ~. ~", "###, ###, ###", "~ at the ~. dot", "#### ~ ####", "#######", "§ ###", "####-####",
)


def _email(rng: random.Random) -> str:
    at, dot = rng.choice(_AT_AND_DOT)
    host = f"{rng.choice(_HOSTS)}.{rng.choice(_ENDS)}".replace(".", dot)
    return _fill(rng, rng.choice(_USERS) + at + host)


def _ip(rng: random.Random) -> str:
    if rng.random() < 0.2:
        return ":".join(f"{rng.randrange(65536):x}" for _ in range(8))
    return rng.choice((".", ".", ".", "[.]", "(.)", " . ")).join(str(rng.randrange(256)) for _ in range(4))


def _card(rng: random.Random) -> str:
    return _fill(rng, rng.choice(_CARDS).replace(" ", rng.choice(("", " ", "-", ".", "  ", "_", "/"))))


def _phone(rng: random.Random) -> str:
    return _fill(rng, rng.choice(_PHONES))


_MAKERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone}


def sentence(rng: random.Random, length: int) -> tuple[str, list[tuple[str, int, int]]]:
    """About ``length`` characters of text, and its spans as (kind, start, end)."""
    text, spans = "", []
    while len(text) < length:
        draw = rng.random()
        if draw < 0.12:
            kind = rng.choice(KINDS)
            if rng.random() < 0.4:
                text += rng.choice(_CALLS[kind]) + " "
            start = len(text) + (quoted := rng.random() < 0.1)
            value = _MAKERS[kind](rng)
            text += '"' * quoted + value + '"' * quoted
            spans.append((kind, start, start + len(value)))
            text += rng.choice(("", "", "", ".", ",", "!!", "###"))
        else:
            text += _fill(rng, rng.choice(_HARMLESS)) if draw < 0.22 else _word(rng)
        text += rng.choice((" ", " ", " ", " ", " ", " ", "\n"))
    return text, spans
