"""Pseudonyms for personal data that keep its format.

Card numbers, telephone numbers, addresses, account numbers, dates and access
keys are found by pattern and checked by their own rules.  Each is read as one whole number in
the range of its format and permuted there by a keyed Feistel network.  Equal
values get equal pseudonyms in every document, and different values different
ones; without the key nothing leads back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import ipaddress
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidytables.llm.portions import portions

ROUNDS = 8

FOUND = re.compile(
    # An address is tried only at the start of a run of its characters, so that long runs take no longer.
    r"(?<![\w.+-])(?:(?![A-Za-z0-9])[\w.+-])*+(?P<email>[A-Za-z0-9][\w.+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?P<secret>(?i:\b(?:token|password|secret|api[_-]?key)\s*[=:]\s*\"?)[0-9A-Za-z]{16,64}\b|\bAKIA[0-9A-Z]{16}\b)"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{1,4})(?:(?:[ .-]?\d{3,4}){2}|(?:[ .-]?\d{2}){3,4})(?!\d)|(?<![\d-])\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\d-]))"
    r"|(?P<date>(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\d/-]|\.\d))"
    r"|(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    r"|(?P<ip>(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d))"
    r"|(?P<card>(?<!\d)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d))"
)
# All of them hold a digit or an at sign.
MAYBE = re.compile(r"[0-9@]")
IBAN_START = re.compile(r"\b[A-Z]{2}\d{2}")
# Characters of an account number by country.
IBAN_LENGTHS = {
    country[:2]: int(country[2:])
    for country in (
        "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 ES24 FI18 FK18 "
        "FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 "
        "LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 "
        "SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30"
    ).split()
}
# Telephone country codes of one and of two digits; all others have three.
SHORT_CODES = frozenset("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())
FIRST_DAY, DAYS = dt.date(1900, 1, 1).toordinal(), 73049  # up to 2099-12-31


def _mix(tweak: str, i: int, half: int, key: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(f"{tweak}|{i}|{half}".encode(), key=key, digest_size=16).digest())


def permute(value: int, high: int, low: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of ``0 .. high * low - 1``: a Feistel network on quotient and remainder."""
    left, right = divmod(value, low)
    for i in range(ROUNDS):
        if i % 2:
            right = (right + _mix(tweak, i, left, key)) % low
        else:
            left = (left + _mix(tweak, i, right, key)) % high
    return left * low + right


def unpermute(value: int, high: int, low: int, key: bytes, tweak: str) -> int:
    """The value that ``permute`` turns into this one."""
    left, right = divmod(value, low)
    for i in reversed(range(ROUNDS)):
        if i % 2:
            right = (right - _mix(tweak, i, left, key)) % low
        else:
            left = (left - _mix(tweak, i, right, key)) % high
    return left * low + right


def stand_in(value: int, high: int, low: int, key: bytes, tweak: str) -> int:
    """Another number for each one of ``0 .. high * low - 1``: one-to-one, and none stands for itself.

    The numbers are put in keyed order, and each gets the one after it.
    """
    return unpermute((permute(value, high, low, key, tweak) + 1) % (high * low), high, low, key, tweak)


def permute_characters(text: str, key: bytes, tweak: str, hexadecimal: bool = False) -> str:
    """Permute digits among digits and letters among letters of the same case; the rest stays."""
    kinds = []
    for c in text:
        if hexadecimal and c in "0123456789abcdefABCDEF":
            kinds.append("0123456789ABCDEF" if text.upper() == text else "0123456789abcdef")
        else:
            kinds.append(next((k for k in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ") if c in k), c))
    value, sizes = 0, [len(k) for k in kinds]
    for c, kind in zip(text, kinds):
        value = value * len(kind) + max(0, kind.find(c))
    free = [i for i, n in enumerate(sizes) if n > 1]
    high = low = 1
    for i in free[: len(free) // 2]:
        high *= sizes[i]
    for i in free[len(free) // 2 :]:
        low *= sizes[i]
    shape = tweak + "|" + "".join(c if n == 1 else str(n)[0] for c, n in zip(text, sizes))
    out = stand_in(value, high, low, key, shape)
    letters = []
    for kind in reversed(kinds):
        out, place = divmod(out, len(kind))
        letters.append(kind[place])
    return "".join(reversed(letters))


def luhn_digit(digits: str) -> int:
    """The check digit that belongs after ``digits``."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or len(set(digits)) == 1:
        return None
    if luhn_digit(digits[:-1]) == int(digits[-1]):
        body = permute_characters(digits[:-1], key, "card")
        new = iter(body + str(luhn_digit(body)))
    elif len(digits) == 16:  # as long as a card number: an account number without a check digit, or one mistyped
        new = iter(permute_characters(digits, key, "account"))
    else:
        return None
    return "".join(next(new) if c.isdigit() else c for c in text)


def _iban_rest(compact: str) -> int:
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97


def _iban_end(text: str) -> int:
    """Where the account number at the start of ``text`` ends, as capital words or numbers may follow it; 0 if there is none."""
    ends = [m.end() for m in re.finditer(r"[A-Z0-9]+", text)][::-1]
    length = IBAN_LENGTHS.get(text[:2])
    if length:  # the whole text is tried too, for numbers longer than the country's
        ends = [e for e in ends if e - text.count(" ", 0, e) == length] + ends[:1]
    for end in ends:
        compact = text[:end].replace(" ", "")
        if 15 <= len(compact) <= 34 and _iban_rest(compact) == 1:
            return end
    return 0


def _iban(text: str, key: bytes) -> str:
    compact = text.replace(" ", "")
    body = permute_characters(compact[4:], key, "iban" + compact[:2])
    new = iter(f"{compact[:2]}{98 - _iban_rest(compact[:2] + '00' + body):02d}{body}")
    return "".join(c if c == " " else next(new) for c in text)


def _day_of_month(day: int) -> int:
    return dt.date.fromordinal(FIRST_DAY + day).day


def _date(text: str, key: bytes) -> str | None:
    mark = re.search(r"\D", text)[0]
    parts = [int(p) for p in text.split(mark)]
    order = (0, 1, 2) if mark == "-" else (2, 0, 1) if mark == "/" and parts[1] > 12 else (2, 1, 0)
    try:
        day = dt.date(*[parts[i] for i in order]).toordinal() - FIRST_DAY
    except ValueError:
        return None
    if not 0 <= day < DAYS:
        return None
    # Walk on until it is a day again, and one after the 12th for such days only: their month may come first.
    new = day
    while (new := stand_in(new, 271, 271, key, "date")) >= DAYS or (_day_of_month(new) > 12) != (_day_of_month(day) > 12):
        pass
    when = dt.date.fromordinal(FIRST_DAY + new)
    fields = dict(zip(order, (when.year, when.month, when.day)))
    widths = [len(p) if len(p) > 1 else 1 for p in text.split(mark)]
    return mark.join(f"{fields[i]:0{w}d}" for i, w in enumerate(widths))


def _ip(text: str, key: bytes) -> str | None:
    try:
        value = int(ipaddress.IPv4Address(text))
    except ValueError:
        return None
    return str(ipaddress.IPv4Address(stand_in(value, 1 << 16, 1 << 16, key, "ip")))


def _ssn(text: str, key: bytes) -> str | None:
    if text[:3] in ("000", "666") or text[0] == "9" or text[4:6] == "00" or text[7:] == "0000":
        return None
    return permute_characters(text, key, "ssn")


def _email(text: str, key: bytes) -> str:
    name, _, ending = text.rpartition(".")
    return f"{permute_characters(name.lower(), key, 'email')}.{ending}"


def _secret(text: str, key: bytes) -> str:
    value = re.search(r"[0-9A-Za-z]+\Z", text)[0]
    head, body = (text[:4], text[4:]) if value == text else (text[: -len(value)], value)
    return head + permute_characters(body, key, "secret", hexadecimal=not re.search("[^0-9a-fA-F]", body))


def _phone(text: str, key: bytes) -> str | None:
    """The bare number is replaced, and its marks put back, so every notation gets the same; the country stays."""
    digits = re.sub(r"\D", "", text)
    if not 7 <= len(digits) <= 15:
        return None
    # The notations without a country are those of North America.
    code = next((digits[:n] for n in (1, 2) if digits[:n] in SHORT_CODES), digits[:3]) if text[0] == "+" else ""
    new = iter(code + permute_characters(digits[len(code) :], key, f"phone{code or 1}"))
    return "".join(next(new) if c.isdigit() else c for c in text)


RULES = {
    "email": _email,
    "secret": _secret,
    "iban": _iban,
    "phone": _phone,
    "date": _date,
    "ssn": _ssn,
    "ip": _ip,
    "card": _card,
}


def pseudonymize_text(text: str, key: bytes) -> tuple[str, int]:
    """A text with its personal data replaced, and how many values were."""
    if not MAYBE.search(text):
        return text, 0
    parts, done, at, replaced = [], 0, 0, 0
    while m := FOUND.search(text, at):
        start, at = m.span(m.lastgroup)
        if m.lastgroup == "iban":
            end = _iban_end(m[0])
            if not end:  # another may begin inside
                later = IBAN_START.search(text, start + 4, at)
                at = later.start() if later else at
                continue
            at = start + end
        new = RULES[m.lastgroup](text[start:at], key)
        if new is not None:
            parts += text[done:start], new
            done = at
            replaced += 1
    return "".join([*parts, text[done:]]), replaced


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_replaced`` (int), the number of values replaced.

    Whole texts are searched.  Values that break the rules of their kind, such
    as a date in month 13, stay.  A null text stays null with 0 replaced; all
    other columns, nulls and repeated rows are kept.  A column already named
    ``n_replaced`` is overwritten.
    """
    kept = [f for f in docs.schema.fields if f.name != "n_replaced"]
    names = [f.name for f in kept]
    schema = docs.select(*names).schema.add("n_replaced", "integer")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            done = [(None, 0) if t is None else pseudonymize_text(t, key) for t in batch.column("text").to_pylist()]
            columns = {n: batch.column(n) for n in names} | {"text": pa.array([t for t, _ in done], pa.string())}
            yield pa.RecordBatch.from_arrays([*columns.values(), pa.array([n for _, n in done], pa.int32())], [*names, "n_replaced"])

    return docs.select(*names).mapInArrow(replace, schema)
