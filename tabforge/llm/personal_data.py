"""Finding personal data, plain or disguised, at its place in the original text.

Plain emails, IP addresses, card and phone numbers are found by their patterns. Then a
transducer rewrites the disguises people use: look-alike letters, invisible characters, "at"
and "dot" in words or brackets, digits spelled out. It remembers which source characters every
written character stands for, so what the same patterns find in the rewritten text is mapped
back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.tables import read_table, text_of

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string, start:long, end:long, disguised:boolean>>"

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
_LOOKALIKES = dict(zip("авекмнорстухіѕјԁԛԝАВЕКМНОРСТУХІЅЈαονρτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "abekmhopctyxisjdqwABEKMHOPCTYXISJaovptuxABEZHIKMNOPTYX"))
_INVISIBLE = "­​‌‍⁠﻿"
_FULLWIDTH = "！-～"
_DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
                "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(_DIGIT_WORDS) + ")"
_DOT = r"(?:\s*[\[({<]\s*dot\s*[\])}>]\s*|\s+dot\s+)"
_LABEL = rf"[\w{_INVISIBLE}-]+"
# A bare "at" needs a domain after it, whose last part has no digits: not "at 3.5 percent".
_DISGUISE = re.compile(
    rf"(?P<at>(?<!\s)\s*[\[({{<]\s*at\s*[\])}}>]\s*"
    rf"|(?<!\s)\s+at\s+(?={_LABEL}(?:(?:{_DOT}|\.){_LABEL})*?(?:{_DOT}|\.)[^\W\d_]))"
    rf"|(?P<dot>(?<=\w){_DOT}(?=\w))"
    rf"|(?P<plus>\bplus\s+(?=[0-9]|{_DIGIT}\b))"
    rf"|(?P<digit>\b{_DIGIT}\b)"
    rf"|(?P<hidden>[{_INVISIBLE}]+)"
    rf"|(?P<alike>[{''.join(_LOOKALIKES)}{_FULLWIDTH}])", re.IGNORECASE)

# Words that stand before "at" and a web address in ordinary sentences, where no mailbox is meant.
_NO_MAILBOX = frozenset(
    "a about again all also always and anyone appear apply are article articles as ask available away back "
    "be begin below blog book books browse but buy by call can check click code come copy data day demo "
    "details directly do document documentation documents download each else email ends even everyone "
    "example explore files find first follow for forum found free from full get go got guide have he help "
    "her here him his home hosted how i images in instructions is it item items join just know latest learn "
    "left list listen live log login look looked looks made mail me meet met more my new news not now of "
    "off on once one online only or order orders our out page pages paper people photos play post posts "
    "price prices project questions read recipe register remain report reports resources review reviews "
    "search see seen sell she shop shopping sign site soon starts stay still stop store stories story "
    "stuff submit that the their them there they things this those tickets time to today together tools "
    "try tutorial up us version video videos view visit vote was watch we webpage website week were what "
    "where which who will with work works write you your".split())
_LAST_WORD = re.compile(r"[^\s<>()\[\]{},;:]+\Z")
_SENTENCE_END = re.compile(rf"{_LABEL}\.[A-Z][a-z]")

_GAP = " \t\r\n\u00a0,-"
_NUMBER_GAP = _GAP + ".()"
_DIGIT_AHEAD = re.compile(rf"(?:{_DOT}|[{re.escape(_NUMBER_GAP)}]*)(?:[0-9]|{_DIGIT}\b)|{_DOT}",
                          re.IGNORECASE)
_LONE_FIGURE_AHEAD = re.compile(rf"[{re.escape(_GAP)}]+(?=[0-9](?!\w))")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping emails, found from each @ outwards in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of what the patterns find, by kind and place."""
    found = [("email", *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255
               for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if len(match[0]) >= 13:
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append(("phone", *match.span()))
    return found


def _skip_back(text: str, end: int, gap: str) -> int:
    """Where the characters of ``gap`` that lead up to ``end`` begin."""
    while end and text[end - 1] in gap:
        end -= 1
    return end


def _is_lone_figure(text: str, end: int) -> bool:
    """Whether a single figure that belongs to no longer number or word ends here."""
    return end > 0 and text[end - 1] in "0123456789" and not (
        end > 1 and (text[end - 2].isalnum() or text[end - 2] == "."))


def _is_prose(text: str, start: int, end: int) -> bool:
    """Whether a bare "at" is the preposition: after a word that is no mailbox, or before a
    sentence's last word with the next sentence close behind."""
    before = _LAST_WORD.search(text, max(start - 64, 0), start)
    word = before[0].lower() if before else ""
    return (word in _NO_MAILBOX or len(word) > 4 and word.endswith(("ed", "ing"))
            or _SENTENCE_END.match(text, end) is not None)


def undisguise(text: str) -> tuple[str, list[int], list[int]]:
    """The text with disguises rewritten, and where each of its characters begins and ends in
    the source.

    A spelled digit is rewritten beside another digit, spelled or not, or a spelled dot. Single
    digits in a row are written together, longer figures keep their distance.
    """
    written, starts, ends, done = [], [], [], 0
    number_end = spelled_end = -1  # of the last spelled digit or dot, and of the last digit

    def copy(until: int) -> None:
        written.append(text[done:until])
        starts.extend(range(done, until))
        ends.extend(range(done + 1, until + 1))

    def write(character: str, start: int, end: int) -> None:
        written.append(character)
        starts.append(start)
        ends.append(end)

    for match in _DISGUISE.finditer(text):
        if match["digit"]:
            near = _skip_back(text, match.start(), _NUMBER_GAP)
            beside = near <= number_end or near > 0 and text[near - 1] in "0123456789"
            number_end = match.end()
            if not beside and not _DIGIT_AHEAD.match(text, match.end()):
                continue
            near = _skip_back(text, match.start(), _GAP)
            copy(near if near == spelled_end or _is_lone_figure(text, near) else match.start())
            write(_DIGIT_WORDS[match[0].lower()], *match.span())
            gap = _LONE_FIGURE_AHEAD.match(text, match.end())
            done = gap.end() if gap else match.end()
            spelled_end = match.end()
            continue
        if match["at"] and match[0].strip().lower() == "at" and _is_prose(text, *match.span()):
            continue
        copy(match.start())
        done = match.end()
        if match["at"]:
            write("@", *match.span())
        elif match["dot"]:
            write(".", *match.span())
            number_end = match.end()
        elif match["plus"]:
            write("+", *match.span())
        elif match["alike"]:
            plain = _LOOKALIKES.get(match[0]) or unicodedata.normalize("NFKC", match[0])
            write(plain[0], *match.span())
    copy(len(text))
    return "".join(written), starts, ends


def find_disguised(text: str, plain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """What shows only once disguises are rewritten, as source spans.

    A find that a ``plain`` one of its kind covers is none; one that reaches further is."""
    if not _DISGUISE.search(text):
        return []
    rewritten, starts, ends = undisguise(text)
    if rewritten == text:
        return []
    known = {kind: ([], []) for kind in KINDS}
    for kind, start, end in plain:
        known[kind][0].append(start)
        known[kind][1].append(end)
    found = []
    for kind, start, end in find_plain(rewritten):
        span = kind, starts[start], ends[end - 1]
        before = bisect_right(known[kind][0], span[1])
        if not before or known[kind][1][before - 1] < span[2]:
            found.append(span)
    return found


def _spans(column: pa.Array) -> pa.Array:
    rows = []
    for text in column.to_pylist():
        text = text or ""
        plain = find_plain(text)
        rows.append([{"kind": kind, "start": start, "end": end, "disguised": disguised}
                     for spans, disguised in ((plain, False), (find_disguised(text, plain), True))
                     for kind, start, end in spans])
    return pa.array(rows, pa.list_(pa.struct([
        ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
        ("disguised", pa.bool_())])))


def find_personal_data(text: Column) -> Column:
    """All spans of personal data in a text: kind, start, end and whether it was disguised.

    "john at example.com" is an email, "look at example.com" is not: common words before a bare
    "at" are no mailboxes.

    Places count code points and ends are exclusive. Null and empty texts have none. Spans of
    different kinds may overlap, and a disguised one may hold a plain one that is a part of it.
    """
    return F.arrow_udf(_spans, SPANS)(text)


def _joined(spans: str) -> str:
    """SQL joining spans as kind:start:end, by kind as listed, then start."""
    ranked = " ".join(f"when '{kind}' then {i}" for i, kind in enumerate(KINDS))
    rows = (f"transform({spans}, s -> named_struct('rank', case s.kind {ranked} end, "
            "'start', s.start, 'end', s.end, 'kind', s.kind))")
    return (f"array_join(transform(array_sort({rows}), "
            "s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def report_personal_data(docs: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """Personal data per document: counts of plain finds, their digest, and every span.

    One row per row of ``docs``: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``
    (plain finds), ``base_sha256`` (of the plain spans, joined), ``spans`` (all, joined) and
    ``n_disguised``. An empty table gives an empty result.
    """
    found = docs.select(F.col(id_column).alias("doc_id"),
                        find_personal_data(text_of(text_column)).alias("found"))
    plain = "filter(found, s -> not s.disguised)"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(found, s -> not s.disguised and s.kind = '{kind}'))"
                           " as long)").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(F.expr(_joined(plain)), 256).alias("base_sha256"),
        F.expr(_joined("found")).alias("spans"),
        F.expr("cast(size(filter(found, s -> s.disguised)) as long)").alias("n_disguised"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find personal data in the documents of a folder of tables."""
    return report_personal_data(read_table(spark, data_dir, "documents"))
