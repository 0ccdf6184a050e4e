"""Personal data in texts: regular expressions propose spans, checksums and context decide.

Everything is a column expression. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear; the guards skip starts inside a run that was already tried.
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
    "national_phone": r"(?<![0-9+()-])(?<!\+[0-9]{1,3}[\x20.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
_PHONE_CONTEXT = r"(?i)\b(?:phone|tel|telefon|teléfono|téléphone|call|mobile|fax)\b"
CONTEXT_CHARS = 40
#: Matches whose positions are added up together.
BLOCK = 256
MIN_SCORE = 0.5
_SPAN = "array<struct<start:int,end:int,found:string,score:double>>"


def _placed(found: Column, gaps: Column) -> Column:
    """Matches with their positions, from the lengths of the matches and of the gaps between them.

    Lengths are added up within blocks of matches and then over the blocks, so
    that a text full of matches takes time in proportion to its length.
    """
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"), F.lit(1.0).alias("score"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def block(first: Column) -> Column:
        pairs = F.zip_with(F.slice(found, first, BLOCK), F.slice(gaps, first, F.least(F.lit(BLOCK), F.size(found) - first + 1)),
                           lambda m, g: F.struct(m.alias("found"), g.alias("gap")))
        return F.aggregate(pairs, empty, add)

    def shift(state: Column, part: Column) -> Column:
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts"))

    def moved(part: Column, by: Column) -> Column:
        return F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + by).alias("start"), (s["end"] + by).alias("end"), s["found"].alias("found"), s["score"].alias("score")))

    def joined(blocks: Column) -> Column:
        none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        return F.flatten(F.zip_with(blocks, F.aggregate(blocks, none, shift, lambda s: s["starts"]), moved))

    # A one-element array names the blocks, so that they are computed once.
    blocks = F.array(F.transform(F.sequence(F.lit(1), F.size(found), F.lit(BLOCK)), block))
    return F.when(F.size(found) > BLOCK, F.flatten(F.transform(blocks, joined))).when(
        F.size(found) > 0, block(F.lit(1))["spans"]).otherwise(F.array().cast(_SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod97(value: Column) -> Column:
    """Remainder of an account number by 97, its first four characters moved to the end, letters as 10 to 35."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substring(plain, 5, 60), F.substring(plain, 1, 4))
    return F.aggregate(
        F.split(moved, ""), F.lit(0),
        lambda rest, c: F.when(c == "", rest)
        .when(c.between("0", "9"), (rest * 10 + F.ascii(c) - 48) % 97)
        .otherwise((rest * 100 + F.ascii(c) - 55) % 97),
    )


def _confirmed(kind: str, span: Column) -> Column:
    found = span["found"]
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        number = _digits(found)
        return F.when(F.length(number).between(16, 19), F.call_function("luhn_check", number)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    if kind == "iban":
        return _mod97(found) == 1
    if kind == "national_phone":
        return span["score"] >= MIN_SCORE
    return F.lit(True)


def _in_context(text: Column, span: Column) -> Column:
    """A number without country code scores 0.3, and 0.5 more with a word for telephone just before it."""
    first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
    before = F.substring(text, first + 1, span["start"] - first)
    score = F.when(before.rlike(_PHONE_CONTEXT), 0.8).otherwise(0.3)
    return F.struct(span["start"].alias("start"), span["end"].alias("end"), span["found"].alias("found"), score.alias("score"))


def _kept_spans(kind: str, text: Column) -> Column:
    spans = F.col(f"_pii_{kind}")
    if kind == "national_phone":
        spans = F.transform(spans, lambda s: _in_context(text, s))
    return F.transform(
        F.filter(spans, lambda s: _confirmed(kind, s)),
        lambda s: F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                           s["score"].alias("score")),
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``pii``, an array of ``kind, start, end, score`` by kind and start, to ``docs(text, ...)``.

    A null or empty text has an empty array. Spans of different kinds may
    overlap; a proposal that fails its checksum is dropped.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    columns = [c for c in docs.columns if c != "pii"]
    # Each expensive value is a column of its own, so that it is computed once a row.
    out = docs.select(*columns, *(F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(f"_found_{k}")
                                  for k, p in PATTERNS.items()))
    gaps = {k: F.when(F.size(f"_found_{k}") > 0, F.split(text, p, -1)) for k, p in PATTERNS.items()}
    out = out.withColumns({f"_gaps_{k}": g for k, g in gaps.items()})
    out = out.withColumns({f"_pii_{k}": _placed(F.col(f"_found_{k}"), F.col(f"_gaps_{k}")) for k in PATTERNS})
    kinds = [_kept_spans(kind, text) for kind in PATTERNS]
    return out.select(*columns, F.concat(*kinds).alias("pii"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame) -> DataFrame:
    """Replace every span of ``docs(text, pii, ...)`` by ``[KIND]`` and drop ``pii``.

    Where spans overlap, the text up to the furthest end is removed once. A
    text without spans stays as it is, null included.
    """
    spans = F.array_sort(F.transform("pii", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                              s["kind"].alias("kind"))))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, s: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, s["start"] - state["at"])
        parts = F.when(s["start"] >= state["at"],
                       F.concat(state["parts"], F.array(gap, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.coalesce(parts, state["parts"]).alias("parts"))

    def finish(state: Column) -> Column:
        rest = F.substring(F.col("text"), state["at"] + 1, F.length("text"))
        return F.concat(F.array_join(state["parts"], ""), rest)

    cleaned = F.when(F.size("pii") > 0, F.aggregate(spans, empty, cut, finish)).otherwise(F.col("text"))
    return docs.withColumn("text", cleaned).drop("pii")
