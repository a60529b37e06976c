"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

The first search of a text takes identifiers as they stand.  More searches
follow once disguises are undone: look-alike letters, invisible characters and
bracketed signs first, then addresses and numbers in words, in English, French,
German and Spanish.  The rewriting keeps track of where each character came from,
so what is found in the rewritten text is reported by its place in the original.

Words such as "at" and "one" are part of ordinary sentences.  So words only count
as signs where they give a whole address with a known ending, and digits are only
joined over commas or brackets where their groups are those of a number.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# All numbers lie within runs of these characters.
NUMERIC = re.compile(r"[0-9+][\x20().0-9+-]{6,}")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGITS = re.compile(r"[^0-9]+")

# Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("АВЕЅІЈКМНОРСТХҮаеіјорсухѕԁԛԝһΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα", "ABESIJKMHOPCTXYaeijopcyxsdqwhABEZHIKMNOPTYXoa", strict=True))
INVISIBLE = "­​‌‍⁠﻿"
# Full-width forms and mathematical letters and digits stand for their plain forms.
FOREIGN = re.compile(f"[{''.join(LOOKALIKES)}{INVISIBLE}！-～\U0001d400-\U0001d7ff]")
DISGUISED = re.compile(
    rf"(?P<foreign>{FOREIGN.pattern})"
    r"|(?P<at>[ ]?[\[({<][ ]?(?:at|@)[ ]?[\])}>][ ]?)"
    r"|(?P<dot>[ ]?[\[({<][ ]?(?:dot|\.)[ ]?[\])}>][ ]?)",
    re.IGNORECASE,
)
# Every bracketed "at" or "dot" has one of these.
BRACKETED = re.compile(r"[\[({<][ ]?(?:[aA][tT]|@|[dD][oO][tT]|\.)")

# Addresses in words.  Countries' endings that are words in a sentence after "at"
# and "dot" ("it", "in", "on", "so") are not among the known ones.
AT_WORD = re.compile(r"[ ](?:@|at|arroba|arobase|klammeraffe)[ ]", re.IGNORECASE)
DOT_WORD = r"[ ](?:dot|point|punkt|punto)[ ]"
ENDINGS = "com|org|net|edu|gov|info|biz|io|eu|uk|de|fr|es|ch|nl|pl|se|dk|pt|br|mx|ca|au|jp|cn|ru"
SPOKEN_LOCAL = re.compile(rf"[a-z0-9._%+-]+(?:{DOT_WORD}[a-z0-9_%+-]+)*\Z", re.IGNORECASE)
SPOKEN_DOMAIN = re.compile(rf"(?:[a-z0-9-]+(?:\.|{DOT_WORD}))+(?:{ENDINGS})(?![\w-]|{DOT_WORD}[a-z])", re.IGNORECASE)
SPOKEN_DOT = re.compile(DOT_WORD, re.IGNORECASE)
LONGEST_LOCAL = 320
# A plain word before "at" is a name if it starts a phrase or follows one of
# these, and isn't itself a word that is usual before "at" and a site's name.
BEFORE_NAME = re.compile(r"(?:^|[^\w\s]\s*|\n\s*|\b(?:e-?mail|mail|write to|contact|reach|address|adresse|courriel|correo|an|à|a)\s+)\Z", re.IGNORECASE)
NOT_NAMES = re.compile(r"(?:\w+(?:ed|ing|able|ly)|look|see|us|me|him|her|them|it|is|are|was|be|here|there|more|now|live|home|shop|order|buy|read|visit|find|found|meet|met|stop|work|works|online|free|only|and|or|also|both|but|even|not|just|start)\Z", re.IGNORECASE)

# Digits in words, by language.
SPELLED = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DIGITS = {word: str(k) for line in SPELLED for k, word in enumerate(line.split())}
# Runs of figures and digit words with what people put between them: a dot only
# between digits, as one after which a blank follows ends a sentence.
WORD = rf"(?:{'|'.join(sorted(DIGITS, key=len, reverse=True))})(?!\w)"
GAP = r"(?:\.(?!\s)|[\s,;/()\[\]{}–-]++(?:(?:dot|point|punkt|punto)[\s,]++)?)"
NUMBER = re.compile(rf"(?<!\w)(?:(?:plus|más)[\s-]++)?(?:{WORD}|[0-9]++)(?:{GAP}(?:{WORD}|[0-9]++))++", re.IGNORECASE)
NUMBER_PART = re.compile(rf"plus|más|{WORD}|[0-9]+", re.IGNORECASE)
LETTER = re.compile(r"[^\W\d_]")
BREAK = re.compile(r"[,;/()\[\]{}\n–]")
# Sizes of the groups in which card numbers are written.
CARD_GROUPS = ([4, 4, 4, 4], [4, 6, 5], [4, 4, 4, 4, 3])


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers as they stand: per kind leftmost first, without overlaps.

    Card numbers have 13 to 19 digits and a valid check digit, phone numbers a
    plus and 9 to 15 digits, and no part of an IP address is over 255.
    """
    found: list[Span] = []
    if "@" in text:
        done = 0
        for domain in DOMAIN.finditer(text):
            at = start = domain.start()
            while start > done and text[start - 1] in LOCAL_CHARACTERS:
                start -= 1
            if start < at:
                done = domain.end()
                found.append(("email", start, done))
    ips, cards, phones = [], [], []
    for zone in NUMERIC.finditer(text):
        part, at = zone[0], zone.start()
        if part.count(".") >= 3:
            for m in IP.finditer(part):
                if all(len(n.lstrip("0")) <= 3 and int(n.lstrip("0") or 0) <= 255 for n in m[0].split(".")):
                    ips.append(("ip", at + m.start(), at + m.end()))
        for m in CARD.finditer(part):
            digits = NOT_DIGITS.sub("", m[0]) if len(m[0]) >= 13 else ""
            if 13 <= len(digits) <= 19 and _luhn(digits):
                cards.append(("card", at + m.start(), at + m.end()))
        if "+" in part:
            for m in PHONE.finditer(part):
                if 9 <= len(NOT_DIGITS.sub("", m[0])) <= 15:
                    phones.append(("phone", at + m.start(), at + m.end()))
    return found + ips + cards + phones


def rewrite(text: str, changes: Iterable[Span]) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """The text with ``changes`` made, and a function that finds the original
    range of a range of the new text.

    A change is a new text, a character long at most, and the range it replaces.
    """
    parts, starts, sources = [], [], []
    size = done = 0

    def add(new: str, a: int, b: int) -> None:
        nonlocal size
        if new:
            parts.append(new)
            starts.append(size)
            sources.append((a, b))
            size += len(new)

    for new, a, b in changes:
        add(text[done:a], done, a)
        add(new, a, b)
        done = b
    add(text[done:], done, len(text))
    starts.append(size)

    def source(at: int) -> tuple[int, int]:
        part = bisect_right(starts, at) - 1
        a, b = sources[part]
        if starts[part + 1] - starts[part] == b - a:
            a += at - starts[part]
            b = a + 1
        return a, b

    return "".join(parts), lambda a, b: (source(a)[0], source(b - 1)[1])


def _signs(text: str) -> Iterator[Span]:
    """Changes that put plain letters and signs in place of disguised ones."""
    if not (BRACKETED.search(text) or not text.isascii() and FOREIGN.search(text)):
        return
    for m in DISGUISED.finditer(text):
        if m["foreign"]:
            yield LOOKALIKES.get(m[0], "" if m[0] in INVISIBLE else unicodedata.normalize("NFKC", m[0])), m.start(), m.end()
        else:
            yield "@" if m["at"] else ".", m.start(), m.end()


def _spoken(text: str) -> Iterator[Span]:
    """Changes that put signs in place of the words of spoken e-mail addresses."""
    done = 0
    for at in AT_WORD.finditer(text):
        domain = SPOKEN_DOMAIN.match(text, at.end())
        first = max(done, at.start() - LONGEST_LOCAL)
        local = domain and SPOKEN_LOCAL.search(text[first : at.start()])
        if not local:
            continue
        start = first + local.start()
        plain_word = at[0] != " @ " and local[0].isalpha()
        if plain_word and (NOT_NAMES.match(local[0]) or not BEFORE_NAME.search(text[max(0, start - 20) : start])):
            continue
        dots = [(".", m.start(), m.end()) for a, b in ((start, at.start()), domain.span()) for m in SPOKEN_DOT.finditer(text, a, b)]
        yield from sorted([("@", at.start(), at.end()), *dots], key=lambda change: change[1])
        done = domain.end()


def _spelled(text: str) -> list[list[re.Match[str]]]:
    """The parts of each number in words; no identifier has fewer than four digits."""
    runs = (list(NUMBER_PART.finditer(text, *run.span())) for run in NUMBER.finditer(text) if LETTER.search(run[0]))
    return [parts for parts in runs if sum(map(_size, parts)) >= 4]


def _size(part: re.Match[str]) -> int:
    return len(part[0]) if part[0].isdigit() else part[0].lower() in DIGITS


def _belong_together(text: str, parts: list[re.Match[str]]) -> bool:
    """Whether groups of digits that commas or brackets part make one number.

    They do if they are grouped like a card number, or follow a plus and have two
    digits or more, the country code aside.  Lists of numbers don't.
    """
    groups, last = [0], parts[0].start()
    for part in parts:
        if BREAK.search(text, last, part.start()):
            groups.append(0)
        groups[-1] += _size(part)
        last = part.end()
    return len(groups) == 1 or groups in CARD_GROUPS or parts[0][0].lower() in ("plus", "más") and min(groups[1:]) > 1


def _figures(text: str, numbers: list[list[re.Match[str]]], joined: bool) -> Iterator[Span]:
    """Changes that put figures in place of digit words.

    Blanks and hyphens between digit words go.  With ``joined``, so does all else
    between the groups of a number, except dots.
    """
    for parts in numbers:
        whole = joined and _belong_together(text, parts)
        last, was_word = parts[0].start(), False
        for part in parts:
            name, gap = part[0].lower(), text[last : part.start()]
            is_word = not name.isdigit()
            if LETTER.search(gap) or gap == ".":
                yield ".", last, part.start()
            elif gap and (whole or was_word and is_word and not gap.strip(" -")):
                yield "", last, part.start()
            if is_word:
                yield DIGITS.get(name, "+"), part.start(), part.end()
            last, was_word = part.end(), is_word


def disguised_spans(text: str) -> list[Span]:
    """Identifiers that only show once disguises are undone."""
    found = []
    signs = list(_signs(text))
    plain, origin = rewrite(text, signs)
    if signs:
        found += [(kind, *origin(a, b)) for kind, a, b in plain_spans(plain)]
    numbers = _spelled(plain)
    rewritings = [list(_spoken(plain)), *(list(_figures(plain, numbers, joined)) for joined in (False, True) if numbers)]
    for k, changes in enumerate(rewritings):
        if changes:
            new, place = rewrite(plain, changes)
            found += [(kind, *origin(*place(a, b))) for kind, a, b in plain_spans(new) if (kind == "email") == (k == 0)]
    return found


def find_personal_data(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans; each ordered by kind and start."""
    if not text:
        return [], []
    base = plain_spans(text)
    known = set(base)
    more = set(disguised_spans(text)) - known
    return base, sorted([*base, *more], key=lambda s: (KINDS.index(s[0]), s[1], s[2])) if more else base


def redact(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in brackets; where
    spans overlap, the first names the whole."""
    if not text:
        return text
    out, done = [], 0
    for kind, start, end in sorted(find_personal_data(text)[1], key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:] if out else text


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored whatever
    their names.  Returns one row per input row, repeated ones included:
    ``doc_id``, the numbers of plain spans by kind, ``base_sha256`` (digest of
    the plain spans) and ``spans`` (all spans), both written as
    ``kind:start:end`` with commas between them.  Places count characters, and
    the end is exclusive.  A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
        for batch in batches:
            found = [find_personal_data(t.as_py()) for t in batch["text"]]
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in KINDS]
            digests = [hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *counts, pa.array(digests, pa.string()), pa.array([_listed(s) for _, s in found], pa.string())], names)

    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


@F.arrow_udf(StringType())
def redacted(texts: pa.Array) -> pa.Array:
    """Column of texts with personal data replaced; null stays null."""
    return pa.array([redact(t.as_py()) for t in texts], pa.string())
