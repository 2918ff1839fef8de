"""Personal data in texts: fixed patterns first, then identifiers found by the words they stand behind.

E-mail addresses, IP addresses, card and phone numbers have a known form, and long strings that mix letters and digits
look like keys. They are the seeds. The two words before a
seed are a lexical pattern, such as "account number". Spark holds the graph of patterns and the values seen behind
them, scores each pattern by the share of its values that are known, and takes the values behind good patterns as
known in turn, which lets further patterns prove themselves. Values with many digits that are known at the end are
personal data wherever they stand, even if no fixed form describes them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.common import arrow_schema, batch_of, text_rows
from tessera.sources.store import materialized

KINDS = ("email", "ip", "card", "phone")
LEARNED = "id"

# Digit runs are matched whole and from their first digit, which finds the same and stays linear on long ones.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*+")
_NAMED = re.compile(r"^[^\d=:]*[=:]")
_EDGES = "\"'`.,;:!?()[]{}<>|*#&%$=+"
_GROUP = r"[0-9]{1,5}+(?!\w|[.,][0-9])"
#: Digits written in groups, such as an account number in fours, with the letters of its country and bank.
_GROUPS = re.compile(rf"(?<![^\s\"'`(\[{{<|*#:=])[A-Za-z]{{0,4}}+{_GROUP}(?: (?:[A-Z]{{4}} )?{_GROUP})++")
_KEY = re.compile(r"[A-Za-z0-9_+/=-]{20,}+")
_TURN = re.compile(r"[A-Za-z][0-9]")
#: A value counts as an identifier from this many digits on.
MIN_DIGITS = 6
#: Longer rows of groups are tables of numbers.
MAX_GROUPED_DIGITS = 40
#: A pattern is read from this many characters before a value.
CONTEXT_CHARS = 80

_SPAN = "struct<kind:string,start:int,stop:int>"
_CANDIDATE = T.StructType(
    [
        T.StructField("start", T.IntegerType()),
        T.StructField("stop", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("seed", T.BooleanType()),
        T.StructField("fixed", T.BooleanType()),
    ]
)
_SPAN_TYPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("start", T.IntegerType()),
        T.StructField("stop", T.IntegerType()),
    ]
)
_FOUND = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("base", T.ArrayType(_SPAN_TYPE)),
        T.StructField("candidates", T.ArrayType(_CANDIDATE)),
    ]
)


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards: the start is that of the run of allowed characters before it."""
    free, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at + 1):
            before = text[free:at][::-1]
            start = at - _LOCAL.match(before).end()
            if start < at:
                yield start, domain.end()
                free = domain.end()
        at = text.find("@", at + 1)


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the four fixed forms by start, then kind; a match that fails its check isn't tried again."""
    spans = [("email", *s) for s in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                spans.append(("ip", *m.span()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append(("phone", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _pattern(text: str, start: int) -> str | None:
    """The two words before a value, in lower case and with all digits as 0; None without two words."""
    before = text[max(0, start - CONTEXT_CHARS) : start].rstrip("\"'`([{<").lower().split()[-2:]
    pattern = " ".join(re.sub(r"[0-9]", "0", w) for w in before)
    return pattern if len(before) == 2 and re.search(r"[^\W\d_]", pattern) else None


def key_like(word: str) -> bool:
    """Whether a word changes from letters to digits as often as generated keys do."""
    return bool(_KEY.fullmatch(word)) and len(_TURN.findall(word)) >= max(3, len(word) // 10)


def _words(text: str) -> Iterator[tuple[int, str]]:
    """Words with digits and digits in groups, by start."""
    found = [(m.start(), m[0]) for m in _GROUPS.finditer(text) if len(_DIGIT.findall(m[0])) <= MAX_GROUPED_DIGITS]
    for m in _TOKEN.finditer(text):
        # In "name=value" the name belongs to the pattern.
        word = _NAMED.sub("", m[0]).lstrip(_EDGES)
        found.append((m.end() - len(word), word.rstrip(_EDGES)))
    yield from sorted(found)


def candidates(text: str, base: list[tuple[str, int, int]]) -> list[tuple]:
    """Values that may be personal data: the fixed spans and keys as seeds, and others with enough digits."""
    out = [(a, b, text[a:b].lower(), _pattern(text, a), True, True) for _, a, b in base]
    if not _DIGIT.search(text):
        return out
    k, stops = 0, sorted((a, b) for _, a, b in base)
    for start, word in _words(text):
        key = key_like(word)
        if not key and len(_DIGIT.findall(word)) < MIN_DIGITS:
            continue
        while k < len(stops) and stops[k][1] <= start:
            k += 1
        if k < len(stops) and stops[k][0] < start + len(word):
            continue
        out.append((start, start + len(word), word.lower(), _pattern(text, start), key, False))
    return out


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = arrow_schema(_FOUND)
    for batch in batches:
        spans, found = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            base = fixed_spans(text)
            spans.append([dict(zip(("kind", "start", "stop"), s)) for s in base])
            found.append([dict(zip(_CANDIDATE.names, c)) for c in candidates(text, base)])
        yield batch_of(schema, [batch.column("doc_id"), spans, found])


def known_values(seen: DataFrame, min_known: int, min_share: float) -> DataFrame:
    """Values that good patterns vouch for. ``seen`` has ``pattern``, ``value`` and ``seed``, once for each pair.

    A pattern is good when at least ``min_known`` different known values stand behind it and make up ``min_share``
    of all its values. Each round counts the whole graph anew with what the last one learned, until one adds nothing.
    """
    learned = seen.where("false").select("value")
    size, before = 0, -1
    while size > before:
        graph = seen.join(learned.withColumn("new", F.lit(True)), "value", "left")
        known = F.count_if(F.col("seed") | F.coalesce("new", F.lit(False)))
        good = graph.groupBy("pattern").agg(known.alias("known"), F.count("*").alias("n"))
        good = good.where((F.col("known") >= min_known) & (F.col("known") >= min_share * F.col("n")))
        learned = materialized(seen.where(~F.col("seed")).join(good, "pattern").select("value").distinct(), "values")
        size, before = learned.count(), size
    return learned


def find_personal_data(
    docs: DataFrame,
    min_known: int = 3,
    min_share: float = 0.6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per document: ``doc_id``, ``base`` (spans of fixed form) and ``spans`` (those, keys and the learned ones).

    Spans are ``kind``, ``start`` and ``stop`` in characters, by start and then kind; keys and learned ones have kind ``id``.
    Null and empty texts have none. Repeated documents keep their rows; other columns are ignored.
    """
    found = text_rows(docs, id_col, text_col).mapInArrow(_scan, _FOUND)
    found = materialized(found.withColumn("row", F.monotonically_increasing_id()), "candidates")
    each = found.select("row", F.explode("candidates").alias("c")).select("row", "c.*")
    seen = each.where(F.col("pattern").isNotNull()).groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    learned = known_values(seen, min_known, min_share)
    more = (
        each.where(~F.col("fixed"))
        .join(learned.withColumn("new", F.lit(True)), "value", "left")
        .where(F.col("seed") | F.col("new"))
        .groupBy("row")
        .agg(F.collect_list(F.struct(F.lit(LEARNED).alias("kind"), "start", "stop")).alias("more"))
    )
    # Kinds in their fixed order; learned spans never overlap the others.
    place = F.transform(
        F.concat("base", F.coalesce("more", F.array().cast(f"array<{_SPAN}>"))),
        lambda s: F.struct(
            s["start"].alias("start"), F.array_position(F.lit([*KINDS, LEARNED]), s["kind"]).alias("place"), s["stop"].alias("stop"), s["kind"].alias("kind")
        ),
    )
    spans = F.transform(F.array_sort(place), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))
    return found.join(more, "row", "left").select("doc_id", "base", spans.alias("spans"))


def masked(text: str | None, spans: list) -> str | None:
    """The text with each span replaced by its kind in angle brackets; spans that overlap become one."""
    if not text or not spans:
        return text
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            out += [text[at : s["start"]], f"<{s['kind'].upper()}>"]
        at = max(at, s["stop"])
    return "".join([*out, text[at:]])
