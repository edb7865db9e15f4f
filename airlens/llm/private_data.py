"""Personal data in texts, found by anchors that are expanded on the spot.

One Aho-Corasick pass over a text finds at-signs, plus signs, digits, URL schemes
and words that announce an identifier. Small parsers then expand each anchor to
the span's exact boundaries and validate it, so most text is read once and only
the neighbourhood of an anchor is looked at again.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in report order. The first four are the base kinds.
KINDS = ("email", "ip", "card", "phone", "login", "account", "secret", "address")
BASE_KINDS = KINDS[:4]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
#: Between an announcing word and its value: ``number`` or the like, then a sign, ``is`` or only a space.
LINK = r"""(?:[ _-]?(?:number|no\.?|nr\.?|id|key))?(?:[ ]?(?P<sign>[:=#])|[ ]is)?[ ]?["']?"""
#: An identifier with digits, perhaps in groups; it counts from six characters with four digits.
NUMBER = re.compile(LINK + r"(?P<value>(?:[A-Z]{1,3}-?)?[0-9][A-Z0-9]*(?:[ -][0-9][A-Z0-9]*)*)", re.IGNORECASE)
SOCIAL = re.compile(LINK + r"(?P<value>[0-9]{3}([ -]?)[0-9]{2}\3[0-9]{4})(?![0-9])", re.IGNORECASE)
BANK = re.compile(LINK + r"(?P<value>[A-Z]{2}[0-9]{2}(?:[ ]?[A-Z0-9]{4}){2,7}(?:[ ]?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])", re.IGNORECASE)
HIDDEN = re.compile(LINK + r"""(?P<value>[^\s"',;<>]{8,})""", re.IGNORECASE)
#: Words that announce an identifier or a secret, and the kind and form of what follows them.
CUES = {
    "account": ("account", NUMBER), "passport": ("account", NUMBER), "iban": ("account", BANK),
    "ssn": ("account", SOCIAL), "social security": ("account", SOCIAL),
    "password": ("secret", HIDDEN), "token": ("secret", HIDDEN), "secret": ("secret", HIDDEN), "api_key": ("secret", HIDDEN), "apikey": ("secret", HIDDEN),
}
#: House number, one to three capitalised words, the kind of street; then perhaps town, state and postal code.
ADDRESS = re.compile(
    r"[0-9]{1,5}[A-Za-z]?[ ](?:(?:[NSEW]\.?|[A-Z][a-z]+|[0-9]+(?:st|nd|rd|th))[ ]){1,3}?"
    r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Place|Pl|Square|Terrace|Way)\b"
    r"(?:\.?,?[ ](?:[A-Z][a-z]+[ ]?){1,3},?[ ][A-Z]{2}[ ][0-9]{5}(?:-[0-9]{4})?\b)?")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for sign in "@+":
        automaton.add_word(sign, (sign, 1))
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    automaton.add_word("://", ("scheme", 3))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            automaton.add_word(form, (cue, len(form)))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_iban(text: str) -> bool:
    """Whether the check digits of a bank account number fit: its rearranged value leaves 1 when divided by 97."""
    plain = text.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _announced(cue: str, text: str, at: int) -> tuple[str, int, int] | None:
    """Kind and boundaries of the identifier or secret that follows a cue ending at ``at``."""
    kind, form = CUES[cue]
    if not (m := form.match(text, at)) or m.start("value") == at:
        return None
    value = m["value"]
    if form is BANK:
        # words behind the number may look like more of it
        while not passes_iban(value):
            value, space, _ = value.rpartition(" ")
            if not space:
                return None
    elif form is NUMBER:
        if not m["sign"]:
            value = value.partition(" ")[0]
        if len(value) < 6 or len(_digits(value)) < 4:
            return None
    elif form is HIDDEN:
        value = value.rstrip(".)")
        # a plain word after a space is prose
        if value.isalpha() and text[m.start("value") - 1] == " " or not m["sign"] and not any(c.isdigit() for c in value):
            return None
    return kind, m.start("value"), m.start("value") + len(value)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans (start, end) in code points by kind, in order; spans of one kind don't overlap."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    over = dict.fromkeys((*KINDS, "run", "cue"), 0)
    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "digit":
            if at >= over["run"]:
                # a match can only begin where a run of digits begins
                end = at + 1
                while end < len(text) and "0" <= text[end] <= "9":
                    end += 1
                over["run"] = end
                if at >= over["ip"] and (m := IP.match(text, at)):
                    over["ip"] = m.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
                        spans["ip"].append(m.span())
                if at >= over["address"] and (at == 0 or not text[at - 1].isalnum()) and (m := ADDRESS.match(text, at)):
                    over["address"] = m.end()
                    spans["address"].append(m.span())
                if at >= over["card"] and (m := CARD.match(text, at)):
                    over["card"] = m.end()
                    digits = _digits(m[0])
                    if 13 <= len(digits) <= 19 and passes_luhn(digits):
                        spans["card"].append(m.span())
        elif anchor == "@":
            start = at
            while start > over["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                over["email"] = m.end()
                spans["email"].append((start, m.end()))
        elif anchor == "+":
            if at >= over["phone"] and (m := PHONE.match(text, at)):
                over["phone"] = m.end()
                if 9 <= len(_digits(m[0])) <= 15:
                    spans["phone"].append(m.span())
        elif anchor == "scheme":
            if at >= over["login"] and (m := LOGIN.match(text, at)):
                over["login"] = m.end()
                spans["login"].append((at + 3, m.end()))
        elif at >= over["cue"] and (at == 0 or not text[at - 1].isalnum()) and (found := _announced(anchor, text, last + 1)):
            kind, start, over["cue"] = found
            spans[kind].append((start, over["cue"]))
    return spans


def written(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...] = KINDS) -> str:
    """``kind:start:end`` of every span by kind, then start, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def describe(texts: pd.Series) -> pd.DataFrame:
    """Counts by kind, a digest of the base spans, and all spans, for each text."""
    rows = []
    for text in texts:
        spans = find_spans(text or "")
        digest = hashlib.sha256(written(spans, BASE_KINDS).encode()).hexdigest()
        rows.append((*(len(spans[kind]) for kind in KINDS), digest, written(spans)))
    return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])


def find_private_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """All columns, and a struct ``private`` with counts by kind, every span, and a digest of the base spans.

    Base kinds: e-mail addresses, IPv4 addresses, payment cards that pass the Luhn
    check, international phone numbers. Added: ``login`` (user, password and host in
    a URL), ``account`` (bank account, passport and social security numbers after the
    word that announces them), ``secret`` (what follows ``password``, ``token`` and the
    like) and ``address`` (house number and street). A null text counts as empty;
    repeated texts give equal rows.
    """
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    private_spans = F.pandas_udf(describe, f"{counts}, base_sha256 string, spans string")
    return documents.withColumn("private", private_spans(F.col(text)))
