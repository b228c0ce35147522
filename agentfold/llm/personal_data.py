"""Personal data in texts, found from anchors.

One pass of an Aho-Corasick automaton finds the anchors: at-signs, digits, plus signs, schemes and cues such as
"account". From each anchor a small parser expands to both sides as far as its kind of span may reach, and checks what
it has found, so that the cost follows the anchors and not the patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentfold.llm.base import counted_spans, documents

KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("login", "iban", "account")
SCHEMES = ("http://", "https://", "ftp://", "ssh://", "postgres://", "mysql://", "mongodb://", "redis://")
CUES = ("account", "acct", "konto", "cuenta", "compte")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED, ADDRESS = re.compile(r"[0-9.]+"), re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
SPACED, NUMBER = re.compile(r"[0-9 -]+"), re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
IBAN = re.compile(r"[ :=]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"(?: (?:no|nr|number|id))?\.?[ :#=]{1,3}([0-9][0-9-]{4,18}[0-9])(?![0-9A-Za-z])")


@cache
def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for word, kind in [("@", "email"), ("+", "phone"), *((d, "digit") for d in "0123456789"),
                       *((s, "login") for s in SCHEMES), ("IBAN", "iban"),
                       *((form, "account") for c in CUES for form in (c, c.capitalize(), c.upper()))]:
        found.add_word(word, kind)
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def is_iban(text: str) -> bool:
    code = text.replace(" ", "")
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def personal_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in a text, in characters; none for a null text.

    Spans of one kind don't overlap. A candidate that fails its check is dropped as a whole, not tried in part.
    """
    out: list[tuple[str, int, int]] = []
    email_end = dotted_end = spaced_end = 0
    for last, kind in anchors().iter(text or ""):
        if kind == "digit":
            if last >= dotted_end:
                dotted_end = DOTTED.match(text, last).end()
                for m in ADDRESS.finditer(text, last, dotted_end):
                    if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
                        out.append(("ip", *m.span()))
            if last >= spaced_end:
                spaced_end = SPACED.match(text, last).end()
                for m in NUMBER.finditer(text, last, spaced_end):
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and passes_luhn(digits):
                        out.append(("card", *m.span()))
        elif kind == "email":
            start = last
            while start > email_end and text[start - 1] in LOCAL:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last + 1)):
                email_end = m.end()
                out.append(("email", start, email_end))
        elif kind == "phone":
            if (m := PHONE.match(text, last)) and 9 <= sum(map(str.isdigit, m[0])) <= 15:
                out.append(("phone", *m.span()))
        elif kind == "login":
            if m := LOGIN.match(text, last + 1):
                out.append(("login", *m.span()))
        elif (m := (IBAN if kind == "iban" else ACCOUNT).match(text, last + 1)) and (kind == "account" or is_iban(m[1])):
            out.append((kind, *m.span(1)))
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans: an array of structs of kind, start and end, over the whole text of every row of ``docs``.

    KINDS are e-mail and IPv4 addresses, card numbers that pass the Luhn check, and international phone numbers;
    MORE_KINDS are logins inside addresses, valid IBANs, and numbers after a word for account. A null or empty text has
    no spans. Each row is searched by itself.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t)])

    return docs.select("doc_id", search("text").alias("spans"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the number of spans of each base kind, a digest of those spans, and all spans as text."""
    return counted_spans(find_personal_data(documents(spark, root)), KINDS, MORE_KINDS)
