"""Secret scans: credential patterns and windowed entropy, in SQL expressions only.

Positions are counted in characters, end exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of spans, in the order that spans with one start take.
KINDS = ("assign", "access", "hex", "entropy")

#: A named credential and its value, an access key id, and a long lower-case hexadecimal string.
ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

#: Strings whose entropy is measured: 20 and more characters with a letter among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}"

#: Character classes of a candidate, each with the entropy in bits a character that a secret reaches.
#: A window of 20 random hexadecimal digits has about 3.4 bits, one of random letters and digits about 4.
#: Without a digit, a string may be of words, so more is asked: least where capitals stand as in no word,
#: more of long runs of one case, and most of words in regular case or between separators.
CLASSES = ((r"^[^0-9]*[a-z][A-Z](?![a-z]{2}|[a-z][A-Z][a-z]{2})[^0-9]*$", 3.7), (r"^(?:[^0-9]*[^A-Za-z0-9])?(?:[a-z]{20,}|[A-Z]{20,})(?:[^A-Za-z0-9][^0-9]*)?$", 3.5),
           (r"^[^0-9]+$", 4.1), (r"^[0-9a-fA-F]+$", 2.9), (r"^[0-9A-Z]+$", 3.4), (r"^[0-9a-z]+$", 3.4), (r"", 3.6))

#: Characters of an entropy window.
WINDOW = 20

#: Matches of a text that are gathered at a time.
STRETCH = 128

#: Strings that look random but are not secret: identifiers in UUID form.
IDENTIFIER = r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
#: Counted-up alphabets and placeholders; the part between separators that holds one is not secret.
ALLOWED = r"0123456789|abcdefghij|example|placeholder|changeme|x{6}"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), 0)


def _gathered(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column, Column]]) -> Column:
    """The values of type ``kind`` that ``step`` keeps of the items, in order.

    ``step(number, item)`` gives the number handed to the next item (0 at first),
    a value, and whether it is kept.  Adding a value to an array copies the array,
    so values are gathered in stretches, which are put together at the end.
    """
    none = F.array().cast(f"array<{kind}>")
    parts = F.transform(F.sequence(F.lit(1), F.size(items), F.lit(STRETCH)), lambda k: F.slice(items, k, F.lit(STRETCH)))

    def add(state: Column, item: Column) -> Column:
        number, value, kept = step(state["number"], item)
        return F.struct(number.alias("number"), F.when(kept, F.array_append(state["found"], value)).otherwise(state["found"]).alias("found"))

    def add_part(state: Column, part: Column) -> Column:
        found = F.aggregate(part, F.struct(state["number"].alias("number"), none.alias("found")), add)
        return bound(found, lambda f: F.struct(f["number"].alias("number"), F.array_append(state["found"], f["found"]).alias("found")))

    start = F.struct(F.lit(0).alias("number"), F.array().cast(f"array<array<{kind}>>").alias("found"))
    return F.when(F.size(items) > 0, F.flatten(F.aggregate(parts, start, add_part, lambda s: s["found"]))).otherwise(none)


def _located(text: Column, pattern: str) -> Column:
    """``start, end, value`` of every match, leftmost first, without overlaps."""
    def place(at: Column, pair: Column) -> tuple[Column, Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        return end, F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value")), F.lit(True)

    pairs = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda matches: F.arrays_zip(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)).alias("gap"), matches.alias("value")))
    kind = "struct<start: int, end: int, value: string>"
    return F.when(text.rlike(pattern), bound(pairs, lambda p: _gathered(p, kind, place))).otherwise(F.array().cast(f"array<{kind}>"))


def _spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def _weight(count: Column) -> Column:
    """count * log2(count), 0 for none."""
    return F.when(count > 0, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def top_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of any window of a string.

    The entropy of a window of w characters is log2(w) - sum(n * log2(n)) / w over
    the counts n of its characters.  The counts are carried from window to window:
    as it moves by one character, only those of the character that leaves and of
    the one that enters change, and the sum with them.  They stand in a string,
    which Spark changes in one place faster than an array: one character for each
    distinct one of ``value``, whose code is the count.
    """
    def entropy(places: Column) -> Column:
        """``places`` gives, for each character of the string, its place among the distinct ones."""
        first = F.slice(places, F.lit(1), F.lit(window))
        counts = F.transform(F.sequence(F.lit(1), F.array_max(places)), lambda p: F.size(F.filter(first, lambda q: q == p)))
        count = lambda written, place: F.ascii(F.substring(written, place, F.lit(1)))
        put = lambda written, place, n: F.overlay(written, F.char(n), place)

        def move(state: Column, at: Column) -> Column:
            gone, new = F.get(places, at), F.get(places, at + F.lit(window))
            n, m = count(state["counts"], gone), count(state["counts"], new)
            total = state["total"] - _weight(n) + _weight(n - 1) + _weight(m + 1) - _weight(m)
            return F.when(gone == new, state).otherwise(F.struct(
                put(put(state["counts"], gone, n - 1), new, m + 1).alias("counts"),
                total.alias("total"), F.least(state["least"], total).alias("least")))

        moves = F.when(F.size(places) > window, F.sequence(F.lit(0), F.size(places) - window - 1)).otherwise(F.array().cast("array<int>"))
        total = F.aggregate(counts, F.lit(0.0), lambda s, c: s + _weight(c))
        written = F.array_join(F.transform(counts, lambda n: F.char(n)), "")
        return F.aggregate(moves, F.struct(written.alias("counts"), total.alias("total"), total.alias("least")), move, lambda s: s["least"])

    places = bound(F.split(value, ""), lambda chars: bound(F.array_distinct(chars), lambda distinct: F.transform(
        chars, lambda c: F.array_position(distinct, c).cast("int"))))
    return F.log2(F.lit(float(window))) - bound(places, entropy) / window


def _random(value: Column) -> Column:
    """Whether a candidate reaches the entropy of its narrowest character class."""
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(value.rlike(pattern), F.lit(bits)).otherwise(least)
    return top_entropy(value) >= least


def _outside(candidates: Column, known: Column) -> Column:
    """The candidates that lie within no known span, found in one pass over both by start."""
    spans = F.array_sort(F.concat(
        F.transform(known, lambda k: F.struct(k["start"].alias("start"), F.lit(0).alias("rank"), k["end"].alias("end"), F.lit("").alias("value"))),
        F.transform(candidates, lambda m: F.struct(m["start"].alias("start"), F.lit(1).alias("rank"), m["end"].alias("end"), m["value"].alias("value")))))

    def free(reach: Column, s: Column) -> tuple[Column, Column, Column]:
        return F.when(s["rank"] == 0, F.greatest(reach, s["end"])).otherwise(reach), s, (s["rank"] == 1) & (s["end"] > reach)

    return bound(spans, lambda s: _gathered(s, "struct<start: int, rank: int, end: int, value: string>", free))


def secrets(documents: DataFrame, allowed: str = ALLOWED) -> DataFrame:
    """All columns of ``documents`` and ``secret_spans``: the secrets in ``text``, by start, then kind.

    Kinds: ``assign`` (a named credential with a value of six and more
    characters), ``access`` (an access key id), ``hex`` (24 and more hexadecimal
    digits) and ``entropy`` (other strings with a window as random as a key, unless
    they lie within one of the former).
    Parts of a string, between separators, that hold a match of ``allowed`` do not
    count for its entropy; patterns always count.
    A null text is treated as empty and has no spans.  Very long texts are read
    whole; the entropy of a string takes time in proportion to its length.
    """
    text = F.coalesce("text", F.lit(""))
    assign = F.filter(_located(text, ASSIGN), lambda m: F.length(F.regexp_extract(m["value"], ASSIGN, 2)) >= 6)
    known = F.concat(_spans(assign, "assign"), _spans(_located(text, ACCESS), "access"), _spans(_located(text, HEX), "hex"))
    part = rf"(?i)(?<![A-Za-z0-9])[A-Za-z0-9]*?(?:{allowed})[A-Za-z0-9]*"

    def odd(m: Column) -> Column:
        return ~m["value"].rlike(IDENTIFIER) & bound(F.regexp_replace(m["value"], part, ""), lambda rest: (
            F.when(F.length(rest) >= WINDOW, _random(rest)).otherwise(F.lit(False))))

    def all_spans(known: Column) -> Column:
        found = F.filter(_outside(_located(text, CANDIDATE), known), odd)
        return F.array_sort(F.concat(known, _spans(found, "entropy")))

    return documents.withColumn("secret_spans", bound(known, all_spans))


def joined(spans: Column) -> Column:
    """Spans as one string, ``kind:start:end`` separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by a mark."""
    def cut(state: Column, s: Column) -> Column:
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
            s["start"] >= state["at"], F.concat(state["kept"], before, F.lit(mark))).otherwise(state["kept"]).alias("kept"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("kept")), cut,
        lambda s: F.concat(s["kept"], F.substring(text, s["at"] + 1, F.length(text)))))
