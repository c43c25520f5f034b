"""Scan texts for secrets: known shapes, then strings of high entropy.

Everything is a column expression; a text yields an array of spans
``(start, kind, end)`` in code points, ends exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of known shape in reporting order: pattern, its value group, least length of the value.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN = (("assign", ASSIGN, 1, 12), ("access", r"AKIA[A-Z0-9]+", 0, 18), ("hex", r"[0-9a-f]+", 0, 16))
#: Candidate strings for the entropy test, and their character classes with the least bits per character of a window.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
CLASSES = (("entropy_hex", r"^[0-9a-fA-F]+$", "0123456789abcdefABCDEF", 3.0),
           ("entropy_base64", r"[0-9]", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.7))
WINDOW = 20
#: Whole strings that are no secrets: UUIDs, one character repeated, paths and names made of words in one case or capitalised.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^(.)\1*$", r"^(?:[/_=-]*+(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+))++[/_=-]*+[0-9]{0,4}$")
#: Words by which a stretch of high entropy names itself a placeholder.
PLACEHOLDER = r"(?i)example|placeholder|changeme|x{6}"
KINDS = [k for k, *_ in KNOWN] + [k for k, *_ in CLASSES]
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def _matches(text: Column, quick: str, pattern: str, kind: int) -> Column:
    """All leftmost matches that do not overlap, with their places.

    Each find starts where the last match ended and takes the gap before the
    next match along, so places are running sums of lengths.
    """
    whole = F.lit(rf"\G([\s\S]*?)({pattern})")
    parts = F.arrays_zip(F.regexp_extract_all(text, whole, F.lit(1)).alias("gap"), F.regexp_extract_all(text, whole, F.lit(2)).alias("hit"))
    empty = F.array().cast(f"array<{SPAN}>")

    def step(a: Column, x: Column) -> Column:
        start = a["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["hit"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["hit"].alias("value"))
        return F.struct(end.alias("at"), F.concat(a["spans"], F.array(span)).alias("spans"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda a: a["spans"])
    return F.when(text.rlike(quick), found).otherwise(empty)


def _dense(value: Column, alphabet: str, least: float) -> Column:
    """Ends of the windows of ``value`` whose Shannon entropy is at least ``least`` bits a character.

    The window slides by one character: two counts change, and with them the
    sum of c*log2(c) from which the entropy follows.
    """
    term = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(F.lit(0.0))

    def step(a: Column, i: Column) -> Column:
        new = F.instr(F.lit(alphabet), F.substr(value, i, F.lit(1)))
        old = F.when(i > WINDOW, F.instr(F.lit(alphabet), F.substr(value, i - WINDOW, F.lit(1)))).otherwise(F.lit(0))
        change = lambda k: (k == new).cast("int") - (k == old).cast("int")
        at = lambda k: F.coalesce(F.get(a["counts"], k - 1), F.lit(0))
        total = F.when(new == old, a["sum"]).otherwise(
            a["sum"] + term(at(new) + 1) - term(at(new)) + F.when(old > 0, term(at(old) - 1) - term(at(old))).otherwise(F.lit(0.0))
        )
        bits = F.lit(math.log2(WINDOW)) - total / WINDOW
        return F.struct(
            F.transform(a["counts"], lambda c, k: c + change(k + 1)).alias("counts"), total.alias("sum"),
            F.when((i >= WINDOW) & (bits >= least), F.concat(a["ends"], F.array(i))).otherwise(a["ends"]).alias("ends"),
        )

    start = F.struct(F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.array().cast("array<int>").alias("ends"))
    return F.aggregate(F.sequence(F.lit(1), F.char_length(value)), start, step, lambda a: a["ends"])


def _stretches(candidates: Column, kind: int, alphabet: str, least: float) -> Column:
    """For each candidate with dense windows, the span from the first to the last of them."""
    scored = F.transform(candidates, lambda s: F.struct(s.alias("s"), _dense(s["value"], alphabet, least).alias("e")))

    def span(x: Column) -> Column:
        first, last = F.element_at(x["e"], 1) - WINDOW, F.element_at(x["e"], -1)
        start = x["s"]["start"]
        value = F.substr(x["s"]["value"], first + 1, last - first)
        return F.struct((start + first).alias("start"), F.lit(kind).alias("kind"), (start + last).alias("end"), value.alias("value"))

    return F.transform(F.filter(scored, lambda x: F.size(x["e"]) > 0), span)


def _outside(s: Column, known: Column) -> Column:
    """The parts of span ``s`` that no span of ``known``, sorted by start, covers, if a window fits in them."""
    def part(start: Column, end: Column) -> Column:
        value = F.substr(s["value"], start - s["start"] + 1, end - start)
        one = F.array(F.struct(start.alias("start"), s["kind"].alias("kind"), end.alias("end"), value.alias("value")))
        return F.when(end - start >= WINDOW, one).otherwise(F.array().cast(f"array<{SPAN}>"))

    over = F.filter(known, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    first = F.struct(s["start"].alias("at"), F.array().cast(f"array<{SPAN}>").alias("parts"))
    step = lambda a, b: F.struct(F.greatest(a["at"], b["end"]).alias("at"), F.concat(a["parts"], part(a["at"], b["start"])).alias("parts"))
    return F.when(F.size(over) == 0, F.array(s)).otherwise(
        F.aggregate(over, first, step, lambda a: F.concat(a["parts"], part(a["at"], s["end"])))
    )


def _longer_value(pattern: str, group: int, least: int):
    return lambda s: F.char_length(F.regexp_extract(s["value"], pattern, group)) >= least


def secret_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``known`` and ``dense``, arrays of spans ``(start, kind, end, value)``, to ``docs``.

    ``known`` has the strings of known shape.  ``dense`` adds the stretches of
    candidate strings, outside the known spans, whose sliding-window entropy is
    high for their character class, unless the allow-list names the string or
    the stretch a placeholder.  A null text counts as empty; rows are never moved.
    Columns of ``docs`` named ``known`` or ``dense`` are replaced, all others stay.
    """
    left = "_left"
    while left in docs.columns:
        left += "_"
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = []
    for k, (_, pattern, group, least) in enumerate(KNOWN):
        quick = pattern if group else pattern[:-1] + f"{{{least - 4 * pattern.startswith('AKIA')},}}"
        spans = _matches(text, quick, pattern if group else quick, k)
        if group:
            spans = F.filter(spans, _longer_value(pattern, group, least))
        known.append(spans)
    step = docs.withColumn("known", F.array_sort(F.concat(*known)))
    allowed = lambda s: F.greatest(*[s["value"].rlike(p) for p in ALLOWED])
    parts = F.flatten(F.transform(_matches(text, CANDIDATE, CANDIDATE, -1), lambda s: _outside(s, F.col("known"))))
    step = step.withColumn(left, F.filter(parts, lambda s: ~allowed(s)))
    is_hex = lambda s: s["value"].rlike(CLASSES[0][1])
    narrowed = [
        _stretches(F.filter(left, is_hex), len(KNOWN), *CLASSES[0][2:]),
        _stretches(F.filter(left, lambda s: s["value"].rlike(CLASSES[1][1]) & ~is_hex(s)), len(KNOWN) + 1, *CLASSES[1][2:]),
    ]
    dense = F.filter(F.concat(*narrowed), lambda s: ~s["value"].rlike(PLACEHOLDER))
    return step.withColumn("dense", dense).drop(left)


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined, by start and then kind."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
