"""Personal data in texts: exact forms, and identifiers their contexts give away.

E-mail and IP addresses, card and phone numbers have exact forms. Other writings of them
are found by bootstrapping: the words before known entities are patterns; a pattern is
trusted as far as what follows it is known, and an unknown identifier as far as its
patterns are. A few rounds over the graph of patterns and identifiers let trusted patterns
bring in new identifiers. These then count as known and support further patterns, until
no more identifiers are found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.workspace import Workspace
from tabscore.session import read_table

KINDS = ("email", "ip", "card", "phone")
#: Least trust in an identifier to count it, and least known identifiers behind a pattern.
MIN_TRUST = 0.8
MIN_SUPPORT = 5

_ROUNDS = 3

_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match never begins inside a run of digits: what fails at its start fails further in.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may be an identifier in another writing: around an at sign, or digits in groups.
_LOOSE = re.compile(r"[^\s@]{1,64}(?:@|\[at\]|\(at\))[^\s@]{1,255}|\(?[0-9][0-9() ./-]{5,28}[0-9]")
_WORD_BEFORE = re.compile(r"(\S{1,40})\s+(\S{1,40})[\s:=]*$")
_CONTEXT = 96


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(found: str) -> str:
    return "".join(filter(str.isdecimal, found))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of e-mail addresses: a domain after an at sign, with all characters
    of a name before it that no earlier address has taken. Each character is read a
    bounded number of times, also in long runs without white space."""
    taken = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > taken and text[start - 1] in _EMAIL_NAME:
            start -= 1
        if start < domain.start():
            taken = domain.end()
            yield start, taken


def exact_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of all identifiers in exact form, in code points."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _pattern(text: str, start: int) -> str | None:
    words = _WORD_BEFORE.search(text, max(0, start - _CONTEXT), start)
    return f"{words[1]} {words[2]}".lower().rstrip(":=") if words else None


def _seen(text: str | None) -> tuple[list, list]:
    """Exact spans and everything else that may be an identifier, each with its value and
    the two words before it, or None where there are fewer."""
    text = text or ""
    exact = exact_spans(text)
    known = [(kind, start, end, text[start:end].lower(), _pattern(text, start)) for kind, start, end in exact]
    loose, i = [], 0
    for m in _LOOSE.finditer(text):
        start, end = m.span()
        while i < len(exact) and exact[i][2] <= start:
            i += 1
        if any(s[1] < end and s[2] > start for s in exact[i:i + len(KINDS)]):
            continue
        form = "number" if (m[0][0] == "(" or m[0][0].isdecimal()) and "@" not in m[0] else "email"
        if form == "email" or 7 <= len(_digits(m[0])) <= 19:
            loose.append((form, start, end, m[0].lower(), _pattern(text, start)))
    return known, loose


_SPANS = "array<struct<kind:string,start:int,end:int,value:string,pattern:string>>"


def trusted_identifiers(seen: DataFrame, space: Workspace, min_trust: float = MIN_TRUST, min_support: int = MIN_SUPPORT) -> DataFrame:
    """From ``known`` and ``loose`` spans: the ``kind`` of each ``value`` in ``form`` and
    ``pattern`` to be trusted.

    A pattern's trust in a kind is the trust in the different identifiers of that kind
    after it, by the number of all identifiers of that form after it; it needs at least
    ``min_support`` known or already trusted ones. An identifier has the trust of its best
    pattern. Spans without a pattern have no say here, but their values may be trusted
    for others."""
    form = F.when(F.col("s.kind") == "email", "email").otherwise("number")
    loose = space.store(seen.select(F.explode("loose").alias("s")).where("s.pattern is not null").select(
        F.col("s.kind").alias("form"), F.col("s.pattern").alias("pattern"), F.col("s.value").alias("value")).distinct(), "loose")
    # Only patterns before unknown identifiers can find any.
    known = (seen.select(F.explode("known").alias("s")).where("s.pattern is not null")
             .select(form.alias("form"), F.col("s.pattern").alias("pattern"), F.col("s.kind").alias("kind"), F.col("s.value").alias("value"))
             .distinct().join(loose.select("form", "pattern").distinct(), ["form", "pattern"], "left_semi"))
    known = space.store(known.groupBy("form", "pattern", "kind").agg(F.count("*").alias("support")), "known")
    after = space.store(
        loose.groupBy("form", "pattern").agg(F.count("*").alias("unknown"))
        .join(known.groupBy("form", "pattern").agg(F.sum("support").alias("n")), ["form", "pattern"], "left")
        .select("form", "pattern", (F.coalesce("n", F.lit(0)) + F.col("unknown")).alias("all")), "after")
    trusted, support, rest, step = None, known, loose, 0
    while True:
        candidates = space.store(rest.join(support.where(F.col("support") >= min_support), ["form", "pattern"]), f"candidates-{step}")
        trust = candidates.select("form", "value", "kind", F.lit(0.0).alias("trust")).distinct()
        for turn in range(_ROUNDS):
            patterns = (candidates.join(trust, ["form", "value", "kind"]).groupBy("form", "pattern", "kind")
                        .agg((F.first("support") + F.sum("trust")).alias("trusted")).join(after, ["form", "pattern"])
                        .select("form", "pattern", "kind", (F.col("trusted") / F.col("all")).alias("rate")))
            trust = space.store(candidates.join(patterns, ["form", "pattern", "kind"]).groupBy("form", "value", "kind")
                                .agg(F.max("rate").alias("trust")), f"trust-{step}-{turn}")
        new = trust.where(F.col("trust") >= min_trust).groupBy("form", "value").agg(F.max_by("kind", "trust").alias("kind"))
        found = space.store(new, f"found-{step}")
        trusted = found if trusted is None else trusted.unionByName(found)
        if found.isEmpty():
            return trusted
        # What is trusted now counts as known, and may give further patterns their least support.
        gained = loose.join(trusted, ["form", "value"]).groupBy("form", "pattern", "kind").agg(F.count("*").alias("support"))
        support = known.unionByName(gained).groupBy("form", "pattern", "kind").agg(F.sum("support").alias("support"))
        rest, step = loose.join(trusted, ["form", "value"], "left_anti"), step + 1


def personal_data(docs: DataFrame, space: Workspace, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text), ``base`` and
    ``spans``, both arrays of (``start``, ``order``, ``end``, ``kind``): the identifiers
    in exact form, and those together with what contexts have shown.

    NULL and empty texts have no spans. Equal texts have equal spans, whatever their ids."""

    @F.pandas_udf(f"known {_SPANS}, loose {_SPANS}")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_seen(t) for t in texts], columns=["known", "loose"])

    text = F.col(f"`{text_col}`").cast("string")
    seen = space.store(docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), text_key(text).alias("text_key"), find(text).alias("f"))
                       .select("doc_id", "text_key", "f.known", "f.loose"), "seen")
    trusted = trusted_identifiers(seen, space)
    extra = (seen.where(F.size("loose") > 0).select("text_key", "loose").dropDuplicates(["text_key"])
             .select("text_key", F.explode("loose").alias("s"))
             .select("text_key", F.col("s.kind").alias("form"), F.col("s.value").alias("value"), F.col("s.start").alias("start"), F.col("s.end").alias("end"))
             .join(trusted, ["form", "value"]))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    extra = space.store(extra.groupBy("text_key").agg(F.collect_list(F.struct("start", order.alias("order"), "end", "kind")).alias("extra")), "extra")
    base = F.transform("known", lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).cast("int").alias("order"), s["end"].alias("end"), s["kind"].alias("kind")))
    return (seen.select("doc_id", "text_key", base.alias("base")).join(extra, "text_key", "left")
            .select("doc_id", "text_key", "base", F.when(F.col("extra").isNull(), F.col("base")).otherwise(
                F.array_sort(F.concat("base", "extra"))).alias("spans")))


def text_key(text: Column) -> Column:
    """Names a text by its digest, so that equal texts share their spans."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, space: Workspace, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with each identifier replaced by its kind in brackets, as ``[EMAIL]``; of
    overlapping ones the first names the whole. Other columns and texts stay."""

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text, found):
            if text is None or found is None or not len(found):
                return text
            parts, at = [], 0
            for s in found:
                if s["start"] >= at:
                    parts += [text[at:s["start"]], f"[{s['kind'].upper()}]"]
                at = max(at, s["end"])
            return "".join([*parts, text[at:]])

        return pd.Series([one(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)

    text = F.col(f"`{text_col}`")
    found = space.store(personal_data(docs, space, id_col, text_col).where(F.size("spans") > 0)
                        .select(F.col("text_key").alias("__text_key"), F.col("spans").alias("__spans")).dropDuplicates(["__text_key"]), "found")
    # Every identifier holds a digit or an at sign; other texts need not meet any spans.
    plain = ~F.coalesce(F.regexp_like(text.cast("string"), F.lit(r"[0-9@]|[\[(]at[\])]")), F.lit(False))
    joined = docs.where(~plain).withColumn("__text_key", text_key(text.cast("string"))).join(found, "__text_key", "left")
    changed = F.when(F.col("__spans").isNull(), text).otherwise(replaced(text.cast("string"), "__spans"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return docs.where(plain).unionByName(joined.withColumn(text_col, changed).select(*columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers in every document: counts by kind, a digest of the exact ones, and all."""
    found = personal_data(read_table(spark, data_dir, "documents"), Workspace(spark, "personal-data"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(span_text(F.col("base")), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
