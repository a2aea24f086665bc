"""Find personal data and other identifiers in texts.

Mail addresses, IP addresses, card numbers and telephone numbers have fixed formats. Together
with long keys of digits and letters they seed a search for identifiers without a known format:
what stands before seeds ("password=", "customer no. ") and how they begin are lexical patterns.
Spark links patterns with the strings they extract and scores both in turns: a pattern by the
share of its strings that are known or trusted, a string by its patterns. Strings that trusted
patterns extract are identifiers too. This goes on until no more strings are found. Patterns and strings are counted before they are joined,
so a frequent one is a single row.

A trusted context extracts any word that follows it, of digits or letters alone too. The words
after a context are looked up in the texts only once its other strings speak for it.

Everything is built-in functions. Spans are in characters, the end excluded.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketrecon.llm.words import documents, text_key, text_or_empty
from marketrecon.session import materialize

KINDS = ("email", "ip", "card", "phone")
#: Distinct strings that a trusted pattern has at least, and its score.
SUPPORT, TRUST = 5, 0.8

# ``\G`` lets a match start where the last one ended; elsewhere one starts at the first character
# of a run, since a later start in the run fails as the first does. Possessive groups match the
# same strings without a stack frame for each repetition.
_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "key": r"(?<![A-Za-z0-9])(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{6,}+",
}
#: A text without this has no match.
_HINTS = {"email": "@", "ip": "[0-9][.][0-9]", "card": "[0-9][ -]?[0-9]", "phone": "[+][0-9]", "key": "[0-9][A-Za-z]|[A-Za-z][0-9]"}
_SEED_KEY = "^(?:[0-9a-f]{16,}|[A-Z0-9]{16,})$"
#: What separates a word from its context; a context's length at most; one context and the word after it.
_BREAK, _CONTEXT = r"\s\"'<>=:,;()\[\]{}", 24
_WORD = rf"[^{_BREAK}]*[\p{{L}}\p{{N}}]"
# Numbers written with spaces are matched as a whole by their own formats, so their first part is no word.
_SPACED = r"\+[0-9][ ().0-9-]{8}|(?=[0-9-]*[0-9] [0-9])[0-9](?:[ -]?[0-9]){13}"
_FOLLOWED = rf"(?<![^{_BREAK}])([^{_BREAK}]++[{_BREAK}]++)(?!{_SPACED})(?=({_WORD}))"
#: One in so many texts is searched first, which rules out the contexts of ordinary words.
_FIRST = 64
#: Trusted contexts that are broadcast at most (up to 24 characters each).
BROADCAST_CONTEXTS = 100_000
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


_SPANS = "array<struct<start: int, end: int, kind: string, value: string, patterns: array<string>>>"


#: Matches whose places are summed one by one; whole groups of them are summed once.
_GROUP = 256


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _length(pairs: Column) -> Column:
    return F.aggregate(pairs, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.length(p["value"]))


def _found(kind: str, pattern: Column | None = None) -> Column:
    """Valid matches in column ``text``, in order, with their lexical patterns.

    What lies between matches gives their places: splitting at the pattern returns it.
    """
    pattern = F.lit(_PATTERNS[kind]) if pattern is None else pattern
    gaps, values = F.split("text", pattern, -1), F.regexp_extract_all("text", pattern, F.lit(0))
    pairs = F.filter(
        F.zip_with(gaps, values, lambda g, v: F.struct(g.alias("gap"), v.alias("value"))), lambda p: p["value"].isNotNull()
    )

    def group_starts(pairs: Column) -> Column:
        groups = F.sequence(F.lit(0), F.floor(F.size(pairs) / _GROUP).cast("int"))
        return F.aggregate(
            groups,
            F.array(F.lit(0)),
            lambda out, g: F.concat(
                out, F.array(F.element_at(out, -1) + _length(F.slice(pairs, g * _GROUP + 1, F.lit(_GROUP))))
            ),
        )

    def span(pairs: Column, starts: Column) -> Callable[[Column, Column], Column]:
        def place(pair: Column, i: Column) -> Column:
            group = F.floor(i / _GROUP).cast("int")
            before = F.get(starts, group) + _length(F.slice(pairs, group * _GROUP + 1, i % _GROUP))
            last = F.coalesce(F.get(pairs, i - 1)["value"], F.lit(""))
            context = F.right(F.concat(last, F.right(pair["gap"], F.lit(_CONTEXT))), F.lit(_CONTEXT))
            patterns = F.array(
                F.concat(F.lit("after "), F.regexp_extract(context, rf"([^{_BREAK}]+[{_BREAK}]*)$", 1)),
                F.concat(F.lit("starts "), F.substring(pair["value"], 1, 4)),
            )
            return _with(
                before + F.length(pair["gap"]),
                lambda start: F.struct(
                    start.alias("start"),
                    (start + F.length(pair["value"])).alias("end"),
                    F.lit(kind).alias("kind"),
                    pair["value"].alias("value"),
                    patterns.alias("patterns"),
                ),
            )

        return place

    spans = _with(pairs, lambda p: _with(group_starts(p), lambda s: F.transform(p, span(p, s))))
    if kind in _HINTS:
        spans = F.when(F.col("text").rlike(_HINTS[kind]), spans).otherwise(F.expr(f"cast(array() as {_SPANS})"))
    return F.filter(spans, lambda x: _valid(kind, x["value"]))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(f"^{_BYTE}([.]{_BYTE}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), F.call_function("luhn_check", digits)).otherwise(False)
    return F.lit(True)


def _spans(docs: DataFrame, text: str) -> DataFrame:
    """(``id``, ``row``, ``digest`` of the text, ``known``, ``keys``): spans of the four kinds, and other strings with digits."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    row = F.struct(*rest) if rest else F.struct(F.lit(None).alias("none"))
    rows = docs.select(row.alias("row"), text_or_empty(text).alias("text"))
    # Written before the lists are compared, or each comparison would search the text again.
    found = materialize(
        rows.select(
            F.monotonically_increasing_id().alias("id"),
            "row",
            text_key("text").alias("digest"),
            F.concat(*[_found(kind) for kind in KINDS]).alias("known"),
            _found("key").alias("keys"),
        ),
        "identifier-spans",
    )
    free = F.expr("filter(keys, k -> not exists(known, x -> x.start < k.end and k.start < x.end))")
    return found.select("id", "row", "digest", "known", free.alias("keys"))


def _words(texts: DataFrame, wanted: DataFrame, by: str) -> DataFrame:
    """Words with the context before them, where the ``by`` of both is in ``wanted``."""
    contexts, words = (F.regexp_extract_all("text", F.lit(_FOLLOWED), F.lit(i)) for i in (1, 2))
    return (
        texts.select(F.explode(F.arrays_zip(contexts.alias("context"), words.alias("word"))).alias("x"))
        .select(
            F.concat(F.lit("after "), F.right("x.context", F.lit(_CONTEXT))).alias("pattern"),
            F.col("x.word").alias("value"),
            F.lit(0.0).alias("score"),
        )
        .join(wanted.select(by), by, "left_semi")
    )


def _merged(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("pattern", "value").agg(F.max("score").alias("score")), "identifier-patterns")


def _scored(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Patterns whose strings are mostly known or in ``values``."""
    found = edges.join(values.withColumn("found", F.lit(1.0)), "value", "left")
    patterns = found.groupBy("pattern").agg(F.avg(F.greatest("score", "found")).alias("trust"), F.count("*").alias("values"))
    patterns = patterns.where((F.col("values") >= SUPPORT) & (F.col("trust") >= TRUST) & (F.col("pattern") != "after "))
    return materialize(patterns.select("pattern"), "identifier-patterns")


def _trusted(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """(``pattern``): those whose strings are mostly seeds or extracted by other trusted patterns."""
    known = F.col("x.kind").isin(*KINDS) | F.col("x.value").rlike(_SEED_KEY)
    edges = _merged(
        spans.select(F.explode(F.concat("known", "keys")).alias("x")).select(
            F.col("x.value").alias("value"), known.cast("double").alias("score"), F.explode("x.patterns").alias("pattern")
        )
    )
    first = texts.where(F.pmod(F.xxhash64("text"), F.lit(_FIRST)) == 0)
    searched = edges.select("pattern").limit(0)
    values = materialize(edges.where("score = 1").select("value").distinct(), "identifier-values")
    while True:
        patterns = _scored(edges, values)
        for part in (first, texts):
            new = patterns.where(F.col("pattern").startswith("after ")).join(searched, "pattern", "left_anti")
            if new.isEmpty():
                break
            edges = _merged(edges.union(_words(part, new, "pattern").select(edges.columns)))
            patterns = _scored(edges, values)
        searched = materialize(searched.union(new).distinct(), "identifier-patterns")
        fresh = edges.join(patterns, "pattern", "left_semi").select("value").distinct().join(values, "value", "left_anti")
        fresh = materialize(fresh, "identifier-values")
        if fresh.isEmpty():
            return patterns
        values = values.union(fresh)
        edges = _merged(edges.union(_words(texts, fresh, "value").select(edges.columns)))


def _extracted(texts: DataFrame, trusted: DataFrame) -> DataFrame:
    """(``digest``, ``words``): for each text with trusted contexts, the words after them."""
    contexts = trusted.where(F.col("pattern").startswith("after ")).select(F.expr("substring(pattern, 7)").alias("context"))
    there = F.transform(F.regexp_extract_all("text", F.lit(_FOLLOWED), F.lit(1)), lambda c: F.right(c, F.lit(_CONTEXT)))
    # A shortened context may start within a word.
    start = lambda c: F.when(F.length(c) < _CONTEXT, F.lit(rf"(?<![^{_BREAK}])")).otherwise("")
    quoted = lambda c: F.concat(start(c), F.lit(r"\Q"), F.replace(c, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    after = F.concat(F.lit("(?<="), F.array_join(F.transform("here", quoted), "|"), F.lit(f"){_WORD}"))
    if contexts.count() <= BROADCAST_CONTEXTS:
        row = contexts.agg(F.collect_list("context").alias("contexts"))
        found = texts.crossJoin(F.broadcast(row)).select("text", F.array_intersect(there, "contexts").alias("here"))
    else:
        keyed = texts.select("text", text_key("text").alias("digest"))
        here = keyed.select("digest", F.explode(F.array_distinct(there)).alias("context")).join(contexts, "context")
        found = keyed.join(here.groupBy("digest").agg(F.collect_set("context").alias("here")), "digest")
    found = found.where(F.size("here") > 0).select(text_key("text").alias("digest"), _found("word", after).alias("words"))
    return found.dropDuplicates(["digest"])


def find_identifiers(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, as struct ``row``, with ``known`` spans and ``others``.

    ``known`` has the four kinds, ``others`` long keys and what trusted patterns discover; the
    latter never overlap the former, but a key may lie within a longer word. A null or empty text has no spans. Repeated rows stay apart.
    """
    spans = _spans(docs, text)
    keys = spans.select("id", F.explode("keys").alias("x"))
    span = F.struct("x.start", "x.end", "x.kind", "x.value").alias("span")
    by_format = keys.where(F.col("x.value").rlike(_SEED_KEY)).select("id", span)
    texts = docs.select(text_or_empty(text).alias("text"))
    trusted = _trusted(spans, texts)
    by_pattern = keys.select("id", span, F.explode("x.patterns").alias("pattern")).join(trusted, "pattern").select("id", "span")
    words = spans.join(materialize(_extracted(texts, trusted), "identifier-words"), "digest")
    free = F.expr("filter(words, k -> not exists(known, x -> x.start < k.end and k.start < x.end))")
    by_context = words.select("id", F.explode(free).alias("x")).select(
        "id", F.struct("x.start", "x.end", F.lit("key").alias("kind"), "x.value").alias("span")
    )
    others = by_format.union(by_pattern).union(by_context).groupBy("id").agg(F.array_sort(F.collect_set("span")).alias("others"))
    none = F.expr("cast(array() as array<struct<start: int, end: int, kind: string, value: string>>)")
    plain = F.expr("transform(known, x -> struct(x.start, x.end, x.kind, x.value))")
    return spans.join(others, "id", "left").select("row", plain.alias("known"), F.coalesce("others", none).alias("others"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then in the order of the kinds."""
    order = F.array(*[F.lit(kind) for kind in _PATTERNS])
    ranked = F.transform(spans, lambda x: F.struct(x["start"], F.array_position(order, x["kind"]), x["end"], x["kind"]))
    return F.array_join(
        F.transform(F.array_sort(ranked), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )


def identifier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its counts by kind, a digest of the known spans, and all spans."""
    found = find_identifiers(documents(spark, folder).select("doc_id", "text"))
    return found.select(
        "row.doc_id",
        *[F.expr(f"cast(size(filter(known, x -> x.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.concat("known", "others")).alias("spans"),
    )
