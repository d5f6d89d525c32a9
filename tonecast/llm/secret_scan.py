"""Secret scan: known key formats, and strings too random to be words.

Known formats are matched by pattern. Other long strings are candidates for
a sliding window that measures the Shannon entropy of its characters; the
window's sum changes only by the count of the character that leaves and of
the one that enters. What is known already, spans of known formats and
placeholder words that stand by themselves in a path, is cut out of a
candidate first. The rest is reported where a window reaches the threshold of
its character class, unless it is harmless as a whole or its random part
holds a placeholder.

Every row is handled by itself with built-in functions, so nothing is
shuffled. Positions are code points, ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# kind, pattern, group that must have a least length, that length
FORMATS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]{24,}", 0, 24),
)
ENTROPY = "entropy"
_PART = "A-Za-z0-9+/_=-"
# Long unbroken strings with a digit in them.
CANDIDATE = f"(?<![{_PART}])(?=[A-Za-z+/_=-]*[0-9])[{_PART}]{{20,}}"
WINDOW = 20
# Window starts per stretch of a long candidate.
STRETCH = 100
# Bits per character in a window, by character class of the candidate.
THRESHOLDS = (("[0-9a-fA-F]+", 3.0), ("[a-z0-9_-]+|[A-Z0-9_-]+", 3.6), (f"[{_PART}]+", 3.8))
# Harmless strings: numbers, UUIDs, words joined by dashes.
ALLOWED = (
    r"[0-9+/_=-]+",
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    # Possessive, as a repeated group that can give back would use the stack for each word.
    r"[A-Za-z]+(?:[/_-][A-Za-z]+)*+[/_-]?[0-9]{1,4}",
)
# Placeholders and alphabets: a random part that holds one is no secret.
PLACEHOLDER = "(?i:example|sample|dummy|placeholder|changeme|x{6}|abcdefgh|12345678)"
# A word or number with a placeholder in it, between separators: it says nothing about what is beside it.
_PLACEHOLDER_WORD = (
    f"(?<![A-Za-z0-9])(?=[A-Za-z0-9]*?{PLACEHOLDER})"
    "(?:[A-Za-z][a-z]*[0-9]{0,4}(?:[A-Z][a-z]+[0-9]{0,4}){0,8}|[A-Z]+|)[0-9]*(?![A-Za-z0-9])"
)
_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"
_MATCHES = "array<struct<start:int,found:string,part:string>>"
# Lists are built and searched in blocks of this size, so that a text with many
# matches takes time in proportion to them.
_BLOCK = 128


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    count = F.ceil(F.size(items) / _BLOCK).cast("int")
    starts = F.filter(F.sequence(F.lit(0), count), lambda i: i < count)
    return F.transform(starts, lambda i: F.slice(items, i * _BLOCK + 1, F.lit(_BLOCK)))


def _located(text: Column, pattern: str, group: int) -> Column:
    """``start, found, part`` of each match of ``pattern``, leftmost first, none overlapping."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    matches = F.filter(F.arrays_zip(gaps.alias("gap"), found.alias("found"), parts.alias("part")), lambda m: m["found"].isNotNull())

    def add(state: Column, m: Column) -> Column:
        start = state["at"] + F.char_length(m["gap"])
        match = F.struct(start.alias("start"), m["found"].alias("found"), m["part"].alias("part"))
        return F.struct(
            (start + F.char_length(m["found"])).alias("at"), F.concat(state["out"], F.array(match)).alias("out")
        )

    def begun(at: Column, kind: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(kind).alias("out"))

    def add_block(state: Column, block: Column) -> Column:
        return _with(
            F.aggregate(block, begun(state["at"], _MATCHES), add),
            lambda added: F.struct(added["at"].alias("at"), F.concat(state["out"], F.array(added["out"])).alias("out")),
        )

    all_matches = F.aggregate(_with(matches, _blocks), begun(F.lit(0), f"array<{_MATCHES}>"), add_block, lambda state: F.flatten(state["out"]))
    return F.when(text.rlike(pattern), all_matches).otherwise(F.array().cast(_MATCHES))


def _span(start: Column, end: Column, kind: str, rank: int) -> Column:
    return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"))


def _x_log_x(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))


def _random_part(candidate: Column, threshold: Column) -> Column:
    """``first, last``: start of the first and end of the last window of
    ``candidate`` whose entropy reaches ``threshold``; nulls if none does.

    The candidate is cut into stretches that overlap by one character less
    than a window, so every window lies in one of them and the time grows in
    proportion to the candidate's length.
    """
    overlapping = f"(?=(.{{{WINDOW},{STRETCH + WINDOW - 1}}})).{{1,{STRETCH}}}"
    stretches = F.regexp_extract_all(candidate, F.lit(overlapping), F.lit(1))
    parts = F.transform(stretches, lambda s, i: F.struct((i * STRETCH).alias("at"), _random_windows(s, threshold).alias("part")))
    none = F.struct(F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def extend(state: Column, stretch: Column) -> Column:
        return F.struct(
            F.coalesce(state["first"], stretch["at"] + stretch["part"]["first"]).alias("first"),
            F.coalesce(stretch["at"] + stretch["part"]["last"], state["last"]).alias("last"),
        )

    return F.aggregate(parts, none, extend)


def _random_windows(candidate: Column, threshold: Column) -> Column:
    """``_random_part`` of a short string, one character at a time."""
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))

    def count(window: Column, char: Column) -> Column:
        return F.char_length(window) - F.char_length(F.replace(window, char, F.lit("")))

    def step(i: Column) -> Column:
        # The window before this step: up to WINDOW characters before character i.
        return F.struct(
            i.alias("i"),
            F.substring(candidate, F.greatest(i - WINDOW, F.lit(1)), F.least(i - 1, F.lit(WINDOW))).alias("window"),
            F.substring(candidate, i, F.lit(1)).alias("enters"),
            F.when(i > WINDOW, F.substring(candidate, i - WINDOW, F.lit(1))).otherwise(F.lit("")).alias("leaves"),
        )

    def counted(s: Column) -> Column:
        gone = F.when(s["leaves"] == "", F.lit(0)).otherwise(count(s["window"], s["leaves"]))
        kept = count(s["window"], s["enters"]) - F.when(s["leaves"] == s["enters"], 1).otherwise(0)
        return F.struct(s["i"].alias("i"), gone.alias("gone"), kept.alias("kept"))

    def slide(state: Column, s: Column) -> Column:
        i, gone, kept = s["i"], s["gone"], s["kept"]
        total = state["sum"] - _x_log_x(gone) + _x_log_x(gone - 1) - _x_log_x(kept) + _x_log_x(kept + 1)
        high = (i >= WINDOW) & (F.log2(F.lit(float(WINDOW))) - total / WINDOW >= threshold)
        return F.struct(
            total.alias("sum"),
            F.coalesce(state["first"], F.when(high, i - WINDOW)).alias("first"),
            F.when(high, i).otherwise(state["last"]).alias("last"),
        )

    steps = F.transform(F.sequence(F.lit(1), F.char_length(candidate)), step)
    return F.aggregate(F.transform(steps, counted), start, slide)


def _searchable(spans: Column) -> Column:
    """Sorted ``spans`` in blocks, each with the ``start`` and ``end`` that it covers."""
    block = lambda b: F.struct(b[0]["start"].alias("start"), F.array_max(b["end"]).alias("end"), b.alias("spans"))
    return F.transform(_with(F.array_sort(spans), _blocks), block)


def _rest(m: Column, known: Column) -> Column:
    """``start, found`` of what is left of candidate ``m`` without ``known`` spans
    (``_searchable``) and placeholder words."""
    start, end = m["start"], m["start"] + F.char_length(m["found"])
    meets = lambda k: (k["start"] < end) & (start < k["end"])
    inside = F.filter(F.flatten(F.filter(known, meets)["spans"]), meets)
    cuts = F.concat(
        F.transform(inside, lambda k: F.struct(k["start"].alias("start"), k["end"].alias("end"))),
        F.transform(
            _located(m["found"], _PLACEHOLDER_WORD, 0),
            lambda w: F.struct((start + w["start"]).alias("start"), (start + w["start"] + F.char_length(w["found"])).alias("end")),
        ),
        F.array(F.struct(end.alias("start"), end.alias("end"))),
    )
    none = F.struct(start.alias("at"), F.array().cast("array<struct<start:int,found:string>>").alias("out"))

    def cut(state: Column, c: Column) -> Column:
        at = state["at"]
        part = F.substring(m["found"], at - start + 1, c["start"] - at)
        # Separators beside a cut belong to neither side.
        tail = F.when(at > start, F.ltrim(part, F.lit("/_=-"))).otherwise(part)
        kept = F.when(c["start"] < end, F.rtrim(tail, F.lit("/_=-"))).otherwise(tail)
        piece = F.struct((c["start"] - F.char_length(tail)).alias("start"), kept.alias("found"))
        return F.struct(
            F.greatest(at, c["end"]).alias("at"),
            F.when(c["start"] > at, F.concat(state["out"], F.array(piece))).otherwise(state["out"]).alias("out"),
        )

    return F.aggregate(F.array_sort(cuts), none, cut, lambda state: state["out"])


def _random_strings(text: Column, known: Column) -> Column:
    """Spans of the candidates in ``text`` that are random and not explained, outside ``known`` spans."""

    def rated(m: Column) -> Column:
        threshold = F.lit(None).cast("double")
        for pattern, bits in reversed(THRESHOLDS):
            threshold = F.when(m["found"].rlike(f"^(?:{pattern})$"), F.lit(bits)).otherwise(threshold)
        return F.struct(m["start"].alias("start"), m["found"].alias("found"), threshold.alias("bits"))

    def judged(m: Column) -> Column:
        return F.struct(m["start"].alias("start"), m["found"].alias("found"), _random_part(m["found"], m["bits"]).alias("at"))

    def unexplained(m: Column) -> Column:
        first, last = m["at"]["first"], m["at"]["last"]
        return first.isNotNull() & ~F.substring(m["found"], first + 1, last - first).rlike(PLACEHOLDER)

    candidates = _located(text, CANDIDATE, 0)
    suspects = F.flatten(_with(_searchable(known), lambda spans: F.transform(candidates, lambda m: _rest(m, spans))))
    allowed = "|".join(f"(?:{pattern})" for pattern in ALLOWED)
    suspects = F.filter(suspects, lambda m: m["found"].rlike(f"^{CANDIDATE}$") & ~m["found"].rlike(f"^(?:{allowed})$"))
    # The threshold is a value of its own, so that windows do not work it out again.
    random = F.filter(F.transform(F.transform(suspects, rated), judged), unexplained)
    return F.transform(random, lambda m: _span(m["start"] + m["at"]["first"], m["start"] + m["at"]["last"], ENTROPY, len(FORMATS)))


def _known_format(text: Column, rank: int) -> Column:
    """Spans of one of ``FORMATS`` in ``text``."""
    kind, pattern, group, least = FORMATS[rank]
    matches = F.filter(_located(text, pattern, group), lambda m: F.char_length(m["part"]) >= least)
    return F.transform(matches, lambda m: _span(m["start"], m["start"] + F.char_length(m["found"]), kind, rank))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_assign, n_access, n_hex``,
    ``base_sha256`` over the spans of known formats, and ``spans``, all of
    them as ``kind:start:end`` in order of their start.

    Spans of kind ``entropy`` never overlap those of known formats. Null text
    counts as empty; repeated rows are returned as often as they occur; other
    columns are ignored.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = docs.select(docs[id_col].alias("doc_id"), text.alias("text"))
    kinds = [kind for kind, *_ in FORMATS]
    known = [_known_format(F.col("text"), rank).cast(_SPANS).alias(kind) for rank, kind in enumerate(kinds)]
    found = rows.select("doc_id", "text", *known).withColumn("base", F.concat(*kinds))
    new = _random_strings(F.col("text"), F.col("base")).cast(_SPANS)
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.concat("base", new)).alias("spans"),
    )
