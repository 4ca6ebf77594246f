"""Removing personal data, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Masking these is not enough if the words around them are enough to tell whose
they were. How much a word reveals is estimated from the documents that hold both:
the pointwise mutual information between the word and a protected value, as a
share of the value's own information. A word that tells at least ``DISCLOSURE``
of any value, and has it in at least about ``MIN_CHANCE`` of its documents, is
removed from every document.

Everything is built-in Spark functions; positions are code points, end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreflow.session import materialize

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers keep long inputs from deep recursion. Look-arounds only skip starts that cannot match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?=(?:[0-9][ -]?){12}[0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_PART = "0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_DIGITS = "regexp_replace(x.value, '[^0-9]', '')"
RULES = {
    "email": "true",
    "ip": rf"x.value rlike '^{_PART}([.]{_PART}){{3}}$'",
    "card": f"length({_DIGITS}) between 13 and 19 and luhn_check({_DIGITS})",
    "phone": f"length({_DIGITS}) between 9 and 15",
}
NEEDED = {"email": "@", "ip": ".", "phone": "+"}
WORD = r"\p{L}{3,}+"
DISCLOSURE = 0.8
MIN_CHANCE = 0.2  # and the least chance of the value, given the word: a share of information alone weakens as the corpus grows
RUN = 200
FILTER_BITS = 24


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def matches(text: str, pattern: str) -> str:
    """SQL for the leftmost non-overlapping matches of ``pattern``, SQL too, in ``text`` as structs of start, end and value.

    A match begins after all matches and gaps before it; gaps come from splitting at the same pattern. Matches are
    placed in runs of :data:`RUN`, as a list that grows by one is copied each time.
    """
    found = "array<struct<start: int, end: int, value: string>>"
    runs = f"""transform(sequence(0, size(p.m) div {RUN}), r -> zip_with(slice(p.m, r * {RUN} + 1, {RUN}), slice(p.g, r * {RUN} + 1, {RUN}),
        (m, g) -> named_struct('m', m, 'g', g)))"""
    run = f"""aggregate(run, named_struct('at', a.at, 'out', cast(array() as {found})),
        (b, x) -> if(x.m is null, b, named_struct('at', b.at + length(x.g) + length(x.m),
            'out', concat(b.out, array(named_struct('start', b.at + length(x.g), 'end', b.at + length(x.g) + length(x.m), 'value', x.m))))))"""
    placed = f"""aggregate({runs}, named_struct('at', 0, 'out', cast(array() as array<{found}>)),
        (a, run) -> element_at(transform(array({run}), done -> named_struct('at', done.at, 'out', concat(a.out, array(done.out)))), 1),
        a -> flatten(a.out))"""
    return f"""element_at(transform(array(named_struct('m', regexp_extract_all({text}, {pattern}, 0), 'g', split({text}, {pattern}, -1))),
        p -> {placed}), 1)"""


def base_spans(text: str = "text") -> Column:
    """All pattern matches of a text that pass their kind's rule, as structs of kind, start, end and value."""
    parts = []
    for kind in KINDS:
        found = f"filter({matches(text, _quoted(PATTERNS[kind]))}, x -> {RULES[kind]})"
        tagged = f"transform({found}, x -> named_struct('kind', '{kind}', 'start', x.start, 'end', x.end, 'value', x.value))"
        needed = f"contains({text}, '{NEEDED[kind]}')" if kind in NEEDED else f"{text} rlike '[0-9][0-9 -]{{11,}}[0-9]'"
        parts.append(f"if({needed}, {tagged}, cast(array() as array<struct<kind: string, start: int, end: int, value: string>>))")
    return F.expr(f"concat({', '.join(parts)})")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _words(text: str) -> Column:
    return F.array_distinct(F.expr(f"regexp_extract_all({text}, {_quoted(WORD)}, 0)"))


def find(docs: DataFrame) -> DataFrame:
    """``row_key``, ``spans`` and distinct lower-case ``words`` of the documents with protected values, kept in the checkpoint folder."""
    texts = docs.where("text is not null").select(_row_key().alias("row_key"), "text")
    # A one-row generator stands between the steps, so that no pattern runs again for each use of its result.
    spans = texts.select("row_key", "text", F.explode(F.array(base_spans())).alias("spans")).where(F.size("spans") > 0)
    return materialize(spans.select("row_key", "spans", _words("lower(text)").alias("words")))


def revealing_terms(docs: DataFrame, found: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``term``: the lower-case words that reveal at least a share of ``disclosure`` of some protected value.

    The chance of a value given a word is smoothed by one more document with
    the word, which holds the value as often as any document does. So a word
    seen once is judged too, and counts for less than one seen often.
    """
    values = found.select("row_key", F.explode(F.array_distinct(F.expr("transform(spans, s -> concat(s.kind, ':', s.value))"))).alias("value"))
    # Values of the same documents share all their counts, so one stands for all: a long list of addresses is judged once.
    alike = values.groupBy("value").agg(F.struct(F.count("*").alias("docs"), F.sum(F.col("row_key").cast("decimal(38,0)")).alias("rows")).alias("group"))
    groups = values.join(alike, "value").groupBy("row_key").agg(F.collect_set("group").alias("groups"))
    near = found.select("row_key", "words").join(groups, "row_key").select(F.explode("groups").alias("group"), "words")
    together = near.select("group", F.explode("words").alias("term")).groupBy("group", "term").agg(F.count("*").alias("together"))
    term_docs = docs.select(F.explode(_words("lower(text)")).alias("term")).groupBy("term").agg(F.count("*").alias("term_docs"))
    chance = F.col("group.docs") / F.lit(docs.count())
    given = (F.col("together") + chance) / (F.col("term_docs") + 1)
    share = 1 - F.try_divide(F.log(given), F.log(chance))
    return together.join(term_docs, "term").where((share >= disclosure) & (given >= MIN_CHANCE)).select("term").distinct()


def _occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``row_key`` and ``terms``, as they are written there, of the documents that hold any of ``terms``."""
    slot = lambda word: F.pmod(F.xxhash64(word), F.lit(1 << FILTER_BITS))
    block, bit = (lambda s: F.shiftright(s, 6)), (lambda s: s.bitwiseAND(63).cast("int"))
    # A filter of fixed size keeps most other words from being exchanged.
    bits = terms.select(slot("term").alias("slot")).groupBy(block(F.col("slot")).alias("block")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(F.col("slot")))).alias("bits"))
    words = docs.select(_row_key().alias("row_key"), F.explode(_words("text")).alias("word")).withColumn("term", F.lower("word"))
    words = words.withColumn("slot", slot("term")).withColumn("block", block(F.col("slot")))
    words = words.join(F.broadcast(bits), "block").where(F.bit_get("bits", bit(F.col("slot"))) == 1)
    return words.join(terms, "term").groupBy("row_key").agg(F.collect_set("word").alias("terms"))


def _marked(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its ``text``, the ``spans`` of protected values and those of revealing words (``terms``)."""
    found = find(docs)
    terms = materialize(revealing_terms(docs, found))
    marks = found.select("row_key", "spans").dropDuplicates(["row_key"]).join(_occurrences(docs, terms), "row_key", "full")
    # The added columns travel beside the row in one struct, so that no name of ``docs`` can clash with them.
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), _row_key().alias("row_key")).join(marks, "row_key", "left")
    rows = rows.select("row", F.col("row.text").alias("text"), "terms", F.expr(
        "coalesce(spans, cast(array() as array<struct<kind: string, start: int, end: int, value: string>>))").alias("spans"))
    either = rf"concat(r'(?<!\p{{L}})(?:', array_join(terms, '|'), r')(?!\p{{L}})')"
    places = F.expr(f"""if(terms is null, cast(array() as array<struct<start: int, end: int, value: string>>),
        filter({matches("text", either)}, t -> not exists(spans, s -> t.start < s.end and t.end > s.start)))""")
    return rows.select("row", "text", "spans", F.explode(F.array(places)).alias("terms"))


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts per kind, and base and all spans as ``kind:start:end`` by kind, then start.

    Null and empty texts have no spans; repeated rows have the same ones.
    """
    written = F.expr("transform(spans, s -> concat_ws(':', s.kind, s.start, s.end))")
    terms = F.expr("transform(terms, t -> concat_ws(':', 'term', t.start, t.end))")
    count = lambda kind: F.size(F.expr(f"filter(spans, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}")
    return _marked(docs.select("doc_id", "text")).select("row.doc_id", *map(count, KINDS), F.array_join(written, ",").alias("base_spans"),
                                                         F.array_join(F.concat(written, terms), ",").alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with protected values replaced by their kind, such as ``<EMAIL>``, and revealing words by ``<TERM>``.

    All columns and rows stay; texts with neither are unchanged.
    """
    changes = F.expr("""array_sort(concat(transform(spans, s -> named_struct('start', s.start, 'end', s.end, 'label', upper(s.kind))),
        transform(terms, t -> named_struct('start', t.start, 'end', t.end, 'label', 'TERM'))))""")
    # In runs too: each works on its own part of the text, which the steps inside it copy.
    run = """aggregate(run, named_struct('at', a.at, 'out', ''),
        (b, s) -> if(s.start < b.at, named_struct('at', greatest(b.at, s.end), 'out', b.out),
            named_struct('at', s.end, 'out', concat(b.out, substring(part, b.at - a.at + 1, s.start - b.at), '<', s.label, '>'))))"""
    masked = F.expr(f"""aggregate(transform(sequence(0, size(changes) div {RUN}), r -> slice(changes, r * {RUN} + 1, {RUN})),
        named_struct('at', 0, 'out', cast(array() as array<string>)),
        (a, run) -> element_at(transform(transform(array(substring(text, a.at + 1, coalesce(array_max(transform(run, s -> s.end)), 0) - a.at)),
            part -> {run}), done -> named_struct('at', done.at, 'out', concat(a.out, array(done.out)))), 1),
        a -> concat(array_join(a.out, ''), substring(text, a.at + 1)))""")
    rows = _marked(docs).select("row", "text", changes.alias("changes")).withColumn("text", masked)
    return rows.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
