"""Personal data in texts: known formats, and identifiers learnt from the words around them.

Matches of the known formats are seeds, and so are long keys in hexadecimal. The words around a value are its
patterns: the word before, the two words before, and the words on both sides. A pattern that introduces
enough different seeds, and hardly ever a plain word, is trusted; so are the values that stand in it, and they
count as seeds for further patterns. This reaches identifiers of formats that nobody listed. Everything runs
as column expressions, joins and aggregates, in time linear in the text and its matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.llm.scratch import saved
from hiresight.operators.skew import join_facts

_SPACE = r"\x20\x09-\x0D"
_SPAN = "struct<start: int, stop: int, value: string, before: string, contexts: array<bigint>>"
_NONE = f"array<{_SPAN}>"
_TAKEN = "\x01"  # stands for each character of a known span where other words are looked for

# Each pattern finds what its plain form in the comment finds, in time linear in the text: runs are
# entered at their start (or where the last match ended) and not given back.
#: [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
#: [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
#: [0-9]([\x20-]?[0-9])+
CARD = r"[0-9](?:[\x20-]?[0-9])++"
#: \+[0-9][\x20().0-9-]+[0-9]
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word with a digit in it.
NUMBERED_WORD = rf"(?<![^{_SPACE}])[^{_SPACE}0-9]*+[0-9][^{_SPACE}]*+"
#: A whole word in the form of a card number or an IP address.
LISTED_FORM = r"^[^A-Za-z0-9]*(?:[0-9](?:-?[0-9]){15,18}|[0-9]+(?:\.[0-9]+){3})[^A-Za-z0-9]*$"
#: Dates, times, decimals and amounts, which are never identifiers.
MEASURE = (r"^[^A-Za-z0-9]*(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}(?:T.*)?|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}"
           r"|[0-9]+(?::[0-9]+)+(?:\.[0-9]+)?|[0-9]{1,3}(?:[,.][0-9]{3})+(?:[.,][0-9]+)?|[0-9]+[.,][0-9]+)[^A-Za-z0-9]*$")
#: A whole word that is a long key in hexadecimal: a seed, but reported only where a pattern introduces it.
KEY = r"^[^A-Za-z0-9]*[0-9A-Fa-f]{32,}[^A-Za-z0-9]*$"
_OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _contexts(last: Column, second: Column, after: Column) -> list[Column]:
    """Keys of the word before a place, the two words before it, and the words on both sides."""
    return [F.xxhash64(last), F.xxhash64(second, last), F.xxhash64(last, F.lit(" "), after)]


def text_contexts(text: Column) -> Column:
    """The keys of all contexts in a text, whatever word they hold."""
    words = F.split(F.lower(text), f"[{_SPACE}]+")
    later = [F.slice(words, k, F.greatest(F.size(words) - k + 1, F.lit(0))) for k in (2, 3)]
    return F.concat(F.transform(words, lambda w: _contexts(w, w, w)[0]),
                    F.zip_with(words, later[0], lambda a, b: _contexts(b, a, b)[1]),
                    F.zip_with(words, later[1], lambda a, b: _contexts(a, a, b)[2]))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_starts(lengths: Column, levels: int = 2) -> Column:
    """The sum of the elements before each element of an ``array<int>``.

    Sums are built in blocks of blocks: one growing list would be copied for every element.
    """
    def grown(array: Column, start: Column) -> Column:
        sums = F.aggregate(array, F.array(start), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))
        return F.slice(sums, 1, F.size(array))
    if levels == 0:
        return grown(lengths, F.lit(0))
    size = 64

    def in_blocks(n: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(1), F.size(n) + 1, F.lit(size)), lambda i: i <= F.size(n))
        return _let(F.transform(firsts, lambda i: F.slice(n, i, F.lit(size))), lambda blocks: F.flatten(F.zip_with(
            blocks, running_starts(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)), levels - 1), grown)))
    return _let(lengths, in_blocks)


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches in order: ``gap`` (text since the last one), ``value``, and ``then`` (text up to
    the next). The text after the last match comes as one more gap, without a value."""
    def around(gaps: Column) -> Column:
        return F.zip_with(gaps, F.slice(gaps, 2, F.size(gaps)), lambda gap, then: F.struct(gap.alias("gap"), then.alias("then")))
    return F.zip_with(_let(F.split(text, pattern, -1), around), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                      lambda gap, value: F.struct(gap["gap"].alias("gap"), value.alias("value"), gap["then"].alias("then")))


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code point offsets, the word before each, and its contexts.

    Quotes, brackets and the like may stand between that word and the match.
    """
    def starts(matches: Column) -> Column:
        return running_starts(F.transform(matches, lambda m: F.char_length(m["gap"]) + F.char_length(m["value"])))

    def span(match: Column, earlier: Column) -> Column:
        start = earlier + F.char_length(match["gap"])
        back = F.reverse(F.lower(match["gap"]))  # read from the match backwards, so that only near words are read
        nearest = rf"^[^{_SPACE}\p{{L}}\p{{N}}]*+[{_SPACE}]++([^{_SPACE}]++)"
        before = F.reverse(F.regexp_extract(back, nearest, 1))
        second = F.reverse(F.regexp_extract(back, rf"{nearest}[{_SPACE}]++([^{_SPACE}]++)", 2))
        after = F.regexp_extract(F.lower(match["then"]), rf"^[^{_SPACE}]*+[{_SPACE}]++([^{_SPACE}]++)", 1)
        one, two, both = _contexts(before, second, after)
        contexts = F.when(before != "", F.array_compact(F.array(one, F.when(second != "", two), F.when(after != "", both)))
                          ).otherwise(F.array().cast("array<bigint>"))
        return F.struct(start.alias("start"), (start + F.char_length(match["value"])).alias("stop"), match["value"].alias("value"),
                        before.alias("before"), contexts.alias("contexts"))
    return _let(F.filter(_matches(text, pattern), lambda m: m["value"].isNotNull()), lambda matches: F.zip_with(matches, starts(matches), span))


def replace_matches(text: Column, pattern: str, put: Column | None, passes) -> Column:
    """``text`` with each match that ``passes`` replaced by ``put`` (none: as many marks as it has characters)."""
    def piece(match: Column) -> Column:
        new = F.repeat(F.lit(_TAKEN), F.char_length(match["value"])) if put is None else put
        return F.concat(match["gap"], F.when(match["value"].isNull(), "").when(passes(match), new).otherwise(match["value"]))
    return F.array_join(F.transform(_matches(text, pattern), piece), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(span: Column) -> Column:
    digits = _digits(span["value"])
    return F.char_length(digits).between(16, 19) & F.call_function("luhn_check", digits)


#: Kind, pattern, a character or class without which a text has no match, and what a match must pass.
KINDS = (
    ("email", EMAIL, "@", lambda span: F.lit(True)),
    ("ip", IP, "[0-9]\\.[0-9]", lambda span: span["value"].rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
    ("card", CARD, "[0-9][\\x20-]?[0-9]", _is_card),
    ("phone", PHONE, "\\+[0-9]", lambda span: F.char_length(_digits(span["value"])).between(8, 15)),
)


def known_spans(text: Column) -> Column:
    """An array for each kind of :data:`KINDS`, as a struct column."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(*(F.when(text.rlike(needs), F.filter(find_spans(text, pattern), passes))
                      .otherwise(F.array().cast(_NONE)).alias(kind) for kind, pattern, needs, passes in KINDS))


def _without_known(text: Column, known: Column, put) -> Column:
    """``text`` with the spans of each kind in ``known`` replaced by ``put(kind)``, kind by kind."""
    for kind, pattern, _, passes in KINDS:
        text = _let(text, lambda t: F.when(F.size(known[kind]) > 0, replace_matches(t, pattern, put(kind), passes)).otherwise(t))
    return text


def _unlisted(text: Column, known: Column) -> Column:
    """Words of eight or more characters with a digit that touch no known span and failed no format's check."""
    free = _without_known(text, known, lambda kind: None)
    words = F.when(text.rlike("[0-9]"), find_spans(free, NUMBERED_WORD)).otherwise(F.array().cast(_NONE))
    return F.filter(words, lambda w: (w["stop"] - w["start"] >= 8) & ~w["value"].rlike(LISTED_FORM) & ~w["value"].contains(_TAKEN))


def introducing_contexts(links: DataFrame, texts: DataFrame, share: float, support: int) -> DataFrame:
    """Each ``context`` with ``support`` distinct values that fill at least ``share`` of its places in ``texts``."""
    held = saved(links.groupBy("context").agg(F.count("*").alias("n_values"), F.sum("n").alias("held"))
                 .where(F.col("n_values") >= support).select("context", "held"), "pii-contexts")
    places = (texts.select(F.explode(text_contexts(F.col(texts.columns[0]))).alias("context"))
              .join(held, "context").groupBy("context", "held").agg(F.count("*").alias("places")))
    return saved(places.where(F.col("held") >= share * F.col("places")).select("context"), "pii-introducing")


def trusted_values(links: DataFrame, texts: DataFrame, rounds: int = 3, share: float = 0.8, support: int = 5) -> DataFrame:
    """Each unlisted ``value`` to believe, from distinct ``context, value, listed, seed`` links and their number ``n``.

    ``texts`` has the texts in its first column. A context is trusted once it holds ``support`` distinct values
    that are seeds or believed, if values fill ``share`` of its places; then its unlisted values are believed,
    measures aside. Each round carries belief one context further. Without seeds nothing is believed.
    """
    introducing = introducing_contexts(links, texts, share, support)
    links = saved(links.join(introducing, "context").select("context", "value", "listed", "seed"), "pii-introduced")
    unlisted = links.where(~F.col("listed") & ~F.col("value").rlike(MEASURE)).select("context", "value")
    believed = links.where("false").select("value", F.lit(True).alias("held"))
    for _ in range(rounds):
        held = join_facts(links, believed, "value")
        trusted = (held.groupBy("context").agg(F.count_if(F.col("seed") | F.coalesce("held", F.lit(False))).alias("n"))
                   .where(F.col("n") >= support))
        believed = saved(unlisted.join(trusted, "context").select("value", F.lit(True).alias("held")).distinct(), "pii-beliefs")
    return believed.select("value")


def _detect(docs: DataFrame, keep: list[str], text: str) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``_row``, known spans and unlisted words, and the unlisted values to believe."""
    known = known_spans(F.col(text))
    found = docs.select(*keep, F.monotonically_increasing_id().alias("_row"), F.coalesce(text, F.lit("")).alias("_text"), known.alias("_known"))
    found = saved(found.select(*keep, "_row", "_known.*", _unlisted(F.col("_text"), F.col("_known")).alias("_words")), "pii-spans")

    def links(spans: str, listed: bool) -> DataFrame:
        return found.select(F.inline(spans)).select(F.explode("contexts").alias("context"), "value", F.lit(listed).alias("listed"),
                                                    (F.lit(listed) | F.col("value").rlike(KEY)).alias("seed"))
    graph = reduce(DataFrame.unionByName, [links(kind, True) for kind, *_ in KINDS], links("_words", False))
    graph = saved(graph.groupBy("context", "value", "listed", "seed").agg(F.count("*").alias("n")), "pii-links")
    return found, trusted_values(graph, docs.select(text))


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of ``docs`` with an array column for each kind and one named ``learnt``.

    Spans have ``start`` and ``stop`` in code points (end exclusive), ``value`` and ``before``. Null texts
    count as empty; each row has its own result, also repeated ones.
    """
    found, trusted = _detect(docs, keep, text)
    words = found.select("_row", F.inline("_words")).drop("contexts")
    learnt = (join_facts(words, trusted.withColumn("_learnt", F.lit(True)), "value").where("_learnt").groupBy("_row")
              .agg(F.sort_array(F.collect_list(F.struct("start", "stop", "value", "before"))).alias("learnt")))
    plain = {kind: F.transform(kind, lambda s: s.dropFields("contexts")) for kind, *_ in KINDS}
    return (found.drop("_words").withColumns(plain).join(learnt, "_row", "left")
            .withColumn("learnt", F.coalesce("learnt", F.array().cast(learnt.schema["learnt"].dataType))).drop("_row"))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``<email>``.

    Kinds are replaced in the order of :data:`KINDS`, so where spans overlap, the first kind counts. Null texts
    become empty. Only texts with learnt identifiers are taken apart and put together again.
    """
    kept = [c for c in docs.columns if c != text]
    names = [f"_{i}" for i in range(len(docs.columns))]  # may clash with nothing that detection adds
    plain = docs.select(*(F.col(c).alias(n) for c, n in zip(kept, names)), F.coalesce(text, F.lit("")).alias("_plain"))
    found, trusted = _detect(plain, [*names[:len(kept)], "_plain"], "_plain")
    masked = _without_known(F.col("_plain"), F.struct(*(kind for kind, *_ in KINDS)), lambda kind: F.lit(f"<{kind}>"))
    rows = found.select("_row", *names[:len(kept)], masked.alias("_masked"), "_words.value")

    learnt = (join_facts(rows.select("_row", F.explode("value").alias("value")), trusted.withColumn("_learnt", F.lit(True)), "value")
              .where("_learnt").select("_row").distinct())
    rows = saved(rows.drop("value").join(learnt.withColumn("_learnt", F.lit(True)), "_row", "left"), "pii-masked")
    pieces = rows.where("_learnt").select("_row", F.posexplode(_matches(F.col("_masked"), NUMBERED_WORD)).alias("_at", "_match")).select(
        "_row", "_at", F.col("_match.gap").alias("gap"), F.col("_match.value").alias("value"))
    word = F.when(F.col("_believed"), "<learnt>").otherwise(F.coalesce("value", F.lit("")))
    joined = (join_facts(pieces, trusted.withColumn("_believed", F.lit(True)), "value").groupBy("_row")
              .agg(F.sort_array(F.collect_list(F.struct("_at", F.concat("gap", word).alias("piece")))).alias("_pieces"))
              .select("_row", F.array_join("_pieces.piece", "").alias("_whole")))
    named, whole = dict(zip(kept, names)), F.coalesce("_whole", "_masked")
    return rows.join(joined, "_row", "left").select(*(whole.alias(c) if c == text else F.col(named[c]).alias(c) for c in docs.columns))
