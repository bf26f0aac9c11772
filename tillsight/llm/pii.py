"""Personal data in texts, found by candidate generation and gradient-boosted trees.

Strict formats (e-mail and IP addresses, card numbers that pass the Luhn check, international
phone numbers) always count. Further generators propose anything that looks remotely alike: spelled
out addresses, long IP addresses, number groups of any format. They propose several overlapping spans
at each place, since only the judgement tells where one of several numbers in a row ends. Boosted trees,
trained on invented examples with known labels, judge each proposal by its format and the words around
it. Thresholds are set on examples in formats that the trees never saw, as real texts hold such too.
Of the accepted spans, the best that do not overlap stay.

Everything runs in Spark's own expressions: the trees are turned into one column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.tables import free_names

KINDS = ("email", "ip", "card", "phone")
# Java patterns. Starts are tried only where a run of characters begins or the last match ended,
# and runs are taken whole, so that matching time grows with the length of the text.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
AT = r"(?:@|[\[(]at[\])]| at )"
DOT = r"(?:\.|[\[(]dot[\])]| dot )"
NUMBER_DOT = r"(?:[\[(](?:dot|\.)[\])]| dot | ?\. ?)"
# Eight groups, or fewer around a double colon.
LONG_IP = r"(?=(?:[0-9A-Fa-f]++:){7}|[0-9A-Fa-f:]*?::)(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}"
# The longest span to propose from a place; a phone number has up to 15 digits after a leading 00, a card number
# 13 to 19 digits.
PROPOSED = {
    "email": rf"[A-Za-z0-9._%+-]{{1,64}}+ ?{AT} ?[A-Za-z0-9-]{{1,63}}+(?: ?{DOT} ?[A-Za-z0-9-]{{2,63}}+){{1,4}}",
    "ip": rf"(?:[0-9]{{1,3}}(?:{NUMBER_DOT}[0-9]{{1,3}}){{3}}|{LONG_IP})(?![0-9A-Za-z:])",
    "card": r"[0-9]{4}(?:[ ._/-]{0,3}[0-9]){9,15}(?![0-9A-Za-z])",
    "phone": r"[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,16}(?![0-9A-Za-z])",
}
# What each span starts with; the next one may start right after it.
STARTS = {
    "email": rf"(?<![A-Za-z0-9._%+-])(?=({PROPOSED['email']}))[A-Za-z0-9._%+-]++",
    "ip": rf"(?<![0-9A-Za-z:])(?=({PROPOSED['ip']}))[0-9A-Fa-f:]++",
    "card": rf"(?<![0-9A-Za-z+])(?=({PROPOSED['card']}))[0-9]++",
    "phone": rf"(?<![0-9A-Za-z+])(?=({PROPOSED['phone']}))[+(]?[0-9]++",
}
# Where a span may end earlier; an IP address has no shorter form.
ENDS = {"email": rf"(?= ?{DOT})", "ip": r"(?!)", "card": r"(?<=[0-9])(?=[^0-9])", "phone": r"(?<=[0-9])(?=[^0-9])"}
PHONE_WORDS = r"(?i)(phone|tel|call|mobile|cell|fax|whatsapp|sms)[^a-z]*$"
CARD_WORDS = r"(?i)(card|visa|mastercard|amex|credit|debit)[^a-z]*$"
NUMBER_WORDS = r"(?i)(order|invoice|ref|no|isbn|version|date|total|price|item|id|code)[^a-z]*$"
FEATURES = (
    "digits", "groups", "plus", "brackets", "dots", "slashes", "dashes", "spaces", "first_zero",
    "phone_word", "number_word", "at_sign", "spelled_at", "spelled_dot", "loose_dot", "first_group", "last_group",
    "kind", "card_word", "check_digit", "colons", "letters",
)
# Each match copies its block's earlier ones, so long lists are gathered in blocks.
MATCHES_PER_BLOCK = 100
TREES = 16
DEPTH = 4
EXAMPLES = 4000
# Share of the examples without personal data that may pass, and of personal data in unseen formats that may be missed.
FALSE_ALARMS = 0.002
MISSED = 0.05
# Between examples in a row.
GAPS = (" ", "  ", "/")
# Formats of the invented examples: # becomes a digit, & a hexadecimal one, % the check digit of a card number and
# ! a wrong one. (kind, is personal data, words before, value)
EXAMPLE_FORMATS = (
    ("phone", 1, "", "(###) ###-####"), ("phone", 1, "call ", "(###) ###-####"),
    ("phone", 1, "phone: ", "###-###-####"), ("phone", 1, "tel. ", "0# ## ## ## ##"),
    ("phone", 1, "mobile ", "### ### ####"), ("phone", 1, "fax ", "0##/#######"),
    ("phone", 1, "whatsapp ", "##########"), ("phone", 1, "", "1 (###) ###-####"),
    ("phone", 1, "", "0## #######"), ("phone", 1, "", "00## ## #######"), ("phone", 1, "call ", "00## ### ### ###"),
    ("phone", 0, "", "20##-##-##"), ("phone", 0, "date ", "##.##.20##"), ("phone", 0, "on ", "##/##/20##"),
    ("phone", 0, "order no. ", "##########"), ("phone", 0, "ISBN ", "978-#-##-######-#"),
    ("phone", 0, "total ", "#.###.###"), ("phone", 0, "", "########"), ("phone", 0, "", "################"),
    ("phone", 0, "with ", "### ### ###"), ("phone", 0, "version ", "#.##.####"), ("phone", 0, "id ", "###-###-####"),
    ("phone", 0, "from ", "19## - 20##"), ("phone", 0, "", "#### #### #### ####"), ("phone", 0, "", "#.#######"),
    ("email", 1, "write to ", "ann## [at] mail# [dot] example [dot] org"), ("email", 1, "", "bo# (at) example# (dot) com"),
    ("email", 1, "mail ", "eve.## at example# dot org"), ("email", 1, "", "joe##@mail# dot example dot com"),
    ("email", 1, "", "kim#(at)example.org"), ("email", 1, "", "lee## at mail# dot example dot net"),
    ("email", 0, "", "arrive at noon#. Then"), ("email", 0, "we met ", "them at ##. And"),
    ("email", 0, "", "look at page##. There"), ("email", 0, "", "sold @ ##.## each"), ("email", 0, "", "stay at home. Maybe"),
    ("email", 0, "", "point at dot dot dot"), ("email", 0, "", "rooms @ hotel. Book"),
    ("ip", 1, "", "1##[.]1##[.]#[.]##"), ("ip", 1, "host ", "1## dot 1## dot ## dot #"), ("ip", 1, "", "1##(dot)##(dot)#(dot)1##"),
    ("ip", 1, "", "2&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&"), ("ip", 1, "from ", "2&&&:&&&::&&"), ("ip", 1, "", "fe80::&&&&:&&&&:&&&&:&&&&"),
    ("ip", 0, "see ", "#. #. #. #"), ("ip", 0, "", "a::b"), ("ip", 0, "", "## . ## . ## . ##"), ("ip", 0, "", "::"),
    ("ip", 0, "", "fee::add"),
    ("card", 1, "card ", "####.####.####.###%"), ("card", 1, "", "####/####/####/###%"), ("card", 1, "visa ", "####  ####  ####  ###%"),
    ("card", 1, "", "####.####.####.###%"), ("card", 1, "amex ", "37## ###### ####%"), ("card", 1, "", "34## ###### ####%"),
    ("card", 0, "", "####.####.####.###!"), ("card", 0, "order no. ", "####/####/####/###!"), ("card", 0, "ISBN ", "9780########!"),
    ("card", 0, "", "20## 20## 20## 20##"), ("card", 0, "id ", "#### ###### ####!"), ("card", 0, "", "20##-##-## 20##-##-##"),
    ("card", 0, "", "#### #### #### ###!"),
)
# Formats that the trees never see; the thresholds are set on them.
UNSEEN_FORMATS = (
    ("phone", 1, "mobile: ", "0### ######"), ("phone", 1, "", "(0##) ### ## ##"), ("phone", 1, "tel ", "###.###.####"),
    ("phone", 0, "", "####-####"), ("phone", 0, "no. ", "### ### ## ##"), ("phone", 0, "price ", "##.###.###"), ("phone", 0, "", "20## 20## 20##"),
    ("email", 1, "", "max##[at]example#[dot]com"), ("email", 1, "ask ", "liv# (at) mail.example.org"),
    ("email", 0, "", "laughed at him##. Later"), ("email", 0, "", "look at this dot pattern"), ("email", 0, "", "##@ #.## for"),
    ("ip", 1, "", "1##(.)1##(.)##(.)##"), ("ip", 1, "server ", "2&&&:&&&&:&&::&&&&:&"),
    ("ip", 0, "", "#.# . # . #"), ("ip", 0, "", "add::"), ("ip", 0, "type ", "::face"),
    ("card", 1, "", "####_####_####_###%"), ("card", 1, "credit card: ", "#### / #### / #### / ###%"),
    ("card", 0, "", "####_####_####_###!"), ("card", 0, "ref ", "#### #### #####!"), ("card", 0, "", "19## - 20## - 19## - 20##"),
)


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees as (weight, nested nodes), and the lowest margin to accept for each kind."""

    trees: tuple
    thresholds: dict[str, float]


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """array<struct<kind, start, end, value, before>>: the matches of ``pattern``, with positions in
    code points, from the pieces between the matches."""
    pieces = F.split(text, pattern, -1)
    pairs = F.zip_with(pieces, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda piece, hit: F.struct(piece.alias("piece"), hit.alias("hit")))
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string,before:string>>)")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["piece"])
        end = start + F.char_length(pair["hit"])
        # The words before a row of numbers count for each of them.
        before = F.when(pair["piece"].rlike("[^ ()./-]"), F.right(pair["piece"], F.lit(20))).otherwise(state["before"])
        found = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                         pair["hit"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), before.alias("before"), F.concat(state["found"], F.array(found)).alias("found"))

    def block(done: Column, hits: Column, number: Column) -> Column:
        """``done`` and the next block's matches, which start where the last block ended."""
        last = F.element_at(done, -1)
        begin = F.struct(last["at"].alias("at"), last["before"].alias("before"), none.alias("found"))
        return F.concat(done, F.array(F.aggregate(F.slice(hits, number * MATCHES_PER_BLOCK + 1, MATCHES_PER_BLOCK), begin, step)))

    def all_blocks(hits: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(hits) / MATCHES_PER_BLOCK).cast("int"))
        start = F.array(F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), none.alias("found")))
        return F.aggregate(numbers, start, lambda done, number: block(done, hits, number))

    # The lambda's argument holds the hits, so that the text is searched once and not for every block.
    hits = F.array(F.filter(pairs, lambda p: p["hit"].isNotNull()))
    found = F.flatten(F.transform(F.transform(hits, all_blocks)[0], lambda done: done["found"]))
    return F.when(text.rlike(pattern), found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_strict(kind: str, span: Column) -> Column:
    count = F.length(_digits(span["value"]))
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
        return span["value"].rlike(rf"^{part}(\.{part}){{3}}$")
    if kind == "card":
        return count.between(16, 19) & F.call_function("luhn_check", _digits(span["value"]))
    return count.between(8, 15) if kind == "phone" else F.lit(True)


def strict_spans(text: Column) -> Column:
    """The spans of the strict formats, by kind and start."""
    return F.concat(*[F.filter(_matches(text, STRICT[kind], kind), partial(_is_strict, kind)) for kind in KINDS])


def _count(value: Column, pattern: str) -> Column:
    return (F.length(value) - F.length(F.regexp_replace(value, pattern, ""))).cast("double")


def _features(span: Column) -> Column:
    value, before = span["value"], span["before"]
    flag = lambda c: c.cast("double")
    made = (
        _count(value, "[0-9]"), F.size(F.split(value, "[^0-9]+")).cast("double"), flag(value.startswith("+")),
        _count(value, "[()\\[\\]]"), _count(value, "[.]"), _count(value, "/"), _count(value, "-"), _count(value, " "),
        flag(value.rlike("^[(]?0")), flag(before.rlike(PHONE_WORDS)), flag(before.rlike(NUMBER_WORDS)),
        flag(value.contains("@")), flag(value.rlike("[\\[(]at[\\])]")), flag(value.rlike("[ \\])\\[(]dot[ \\])\\[(]")),
        flag(value.rlike("[.] ")), F.length(F.regexp_extract(value, "[0-9]+", 0)).cast("double"),
        F.length(F.regexp_extract(value, "[0-9]*$", 0)).cast("double"),
        F.array_position(F.array(*map(F.lit, KINDS)), span["kind"]).cast("double"), flag(before.rlike(CARD_WORDS)),
        flag(F.call_function("luhn_check", _digits(value))), _count(value, ":"), _count(value, "[A-Za-z]"),
    )
    return F.struct(*[column.alias(name) for name, column in zip(FEATURES, made)])


def _spans_from_each_start(text: Column, kind: str) -> Column:
    """The longest span from each place where one can start, and its beginnings that are spans too."""
    starts = F.zip_with(_matches(text, STARTS[kind], kind), F.regexp_extract_all(text, F.lit(STARTS[kind]), F.lit(1)),
                        lambda span, longest: span.withField("value", longest))

    def beginnings(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), ""))

    def spans(start: Column) -> Column:
        values = F.flatten(F.transform(F.array(F.split(start["value"], ENDS[kind])), beginnings))
        return F.transform(F.filter(values, lambda v: v.rlike(f"^(?:{PROPOSED[kind]})$")), lambda v: start.withField(
            "end", start["start"] + F.char_length(v)).withField("value", v))

    return F.flatten(F.transform(starts, spans))


def _proposals(text: Column) -> Column:
    """Everything the loose generators find, by kind and start."""
    return F.concat(*[_spans_from_each_start(text, kind) for kind in PROPOSED])


def _with_check_digit(value: Column) -> Column:
    """``value`` with the digit in place of % that makes its digits pass the Luhn check, or in place of ! the next one."""
    digits = F.array(*[F.lit(str(d)) for d in range(10)])
    passes = lambda d: F.call_function("luhn_check", _digits(F.regexp_replace(value, F.lit("[%!]"), d)))
    right = F.filter(digits, passes)[0]
    wrong = F.pmod(right.cast("int") + 1, F.lit(10)).cast("string")
    return F.when(value.rlike("[%!]"), F.replace(F.replace(value, F.lit("%"), right), F.lit("!"), wrong)).otherwise(value)


def examples(spark: SparkSession, formats: tuple = EXAMPLE_FORMATS, count: int = EXAMPLES) -> DataFrame:
    """(of: kind, label, format, personal: of the format, features...): ``count`` invented values in ``formats``, alone and three in a row, as the
    generators propose them. Spans across two values are no personal data; mere parts of personal data are left out."""
    listed = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(label).alias("label"), F.lit(b).alias("before"),
                                F.lit(v).alias("format")) for k, label, b, v in formats])
    rows = spark.range(0, count, 1, 2).withColumn("f", F.element_at(listed, (F.col("id") % len(formats) + 1).cast("int")))
    draw = lambda n, *of: F.pmod(F.xxhash64("id", *of), F.lit(n))
    digit = lambda k: lambda c, i: (
        F.when(c == "#", draw(10, i, F.lit(k)).cast("string")).when(c == "&", F.lower(F.hex(draw(16, i, F.lit(k))))).otherwise(c)
    )
    values = F.array(*[F.array_join(F.transform(F.split("f.format", ""), digit(k)), "") for k in range(3)])
    values = F.transform(values, _with_check_digit)
    gap = F.element_at(F.array(*map(F.lit, GAPS)), (draw(len(GAPS), F.lit("gap")) + 1).cast("int"))
    in_a_row = F.when(draw(2, F.lit("count")) == 0, 1).otherwise(3)
    lead = F.concat(F.lit("some words "), F.col("f.before"))
    text = F.concat(lead, F.concat_ws("", F.slice(F.transform(values, lambda v, i: F.when(i > 0, F.concat("gap", v)).otherwise(v)), 1, in_a_row)),
                    F.lit(" and more"))
    spans = F.filter(_proposals(F.col("text")), lambda s: s["kind"] == F.col("f.kind"))
    size, length = F.length("f.format"), F.col("span.end") - F.col("span.start")
    offset = F.pmod(F.col("span.start") - F.length(lead), size + F.length("gap"))
    whole = (offset == 0) & (length == size)
    return (
        rows.withColumn("gap", gap).withColumn("text", text).select("*", F.explode(spans).alias("span"))
        .where((F.col("f.label") == 0) | whole | (offset + length > size))
        .select(F.when(whole, F.col("f.label")).otherwise(0).alias("label"), F.col("span.kind").alias("of"), "f.format",
                (F.col("f.label") == 1).alias("personal"), _features(F.col("span")).alias("x"))
        .select("of", "label", "format", "personal", "x.*")
    )


def _nodes(node) -> tuple | float:
    """A tree of the fitted model as nested (feature, threshold, left, right)."""
    if node.getClass().getSimpleName() == "LeafNode":
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _nodes(node.leftChild()), _nodes(node.rightChild())


def _tree_value(node: tuple | float, x: Column) -> Column:
    if isinstance(node, float):
        return F.lit(node)
    feature, threshold, left, right = node
    return F.when(x[FEATURES[feature]] <= threshold, _tree_value(left, x)).otherwise(_tree_value(right, x))


def _margin(trees: tuple, x: Column) -> Column:
    total = F.lit(0.0)
    for weight, tree in trees:
        total = total + weight * _tree_value(tree, x)
    return total


def _thresholds(unseen: DataFrame, seen: DataFrame) -> dict[str, float]:
    """The lowest margin to accept for each kind: halfway between what the formats without personal data reach and what
    personal data in unseen formats reaches, or just above the former where the two overlap."""
    rows = unseen.unionByName(seen.where("not personal"))
    false = F.percentile(F.when(~F.col("personal"), F.col("margin")), F.lit(1 - FALSE_ALARMS))
    true = F.percentile(F.when(F.col("label") == 1, F.col("margin")), F.lit(MISSED))
    limits = rows.groupBy("of").agg(false.alias("false"), F.greatest(false, true).alias("true"))
    return {r["of"]: (r["false"] + r["true"]) / 2 for r in limits.collect()}


def fit(spark: SparkSession) -> PiiModel:
    """Train the trees on the invented examples and set each kind's threshold with the help of those in unseen formats."""
    rows = examples(spark).cache()
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(assembled)
    trees = tuple((w, _nodes(t._call_java("rootNode"))) for w, t in zip(model.treeWeights, model.trees))
    judged = lambda made: made.select("of", "label", "personal", _margin(trees, F.struct(*FEATURES)).alias("margin"))
    thresholds = _thresholds(judged(examples(spark, UNSEEN_FORMATS, EXAMPLES // 2)), judged(rows))
    rows.unpersist()
    return PiiModel(trees, thresholds)


def _best_apart(spans: Column) -> Column:
    """Of ``spans`` (with margins, by start), those that do not overlap and have the highest sum of
    margin times length.

    Each path is a choice among the spans so far, with a 1 for every span it keeps. Of the paths that
    end before the next span starts only the best can win, so few stay open."""
    begin = F.array(F.struct(F.lit(0.0).alias("total"), F.lit(0).alias("end"), F.lit("").alias("kept")))

    def step(paths: Column, span: Column) -> Column:
        best = F.array_max(F.filter(paths, lambda p: p["end"] <= span["start"]))
        total = best["total"] + span["margin"] * (span["end"] - span["start"])
        kept = F.concat(F.rpad(best["kept"], span["number"], "0"), F.lit("1"))
        added = F.struct(total.alias("total"), span["end"].alias("end"), kept.alias("kept"))
        return F.concat(F.array(best, added), F.filter(paths, lambda p: p["end"] > span["start"]))

    def choose(spans: Column) -> Column:
        numbered = F.transform(spans, lambda s, i: s.withField("number", i))
        marks = F.split(F.array_max(F.aggregate(numbered, begin, step))["kept"], "")
        marked = F.zip_with(spans, marks, lambda s, mark: F.struct(s.alias("span"), mark.alias("mark")))
        return F.transform(F.filter(marked, lambda m: m["mark"] == "1"), lambda m: m["span"])

    # The lambda's argument holds the spans, so that they are judged once.
    return F.transform(F.array(spans), choose)[0]


def _touches(ordered: Column, span: Column) -> Column:
    """Whether ``span`` overlaps one of ``ordered``, spans that lie apart and follow their start. The last one that starts
    before the span's end is found by halving the steps, so long lists cost little more than short ones."""
    steps = F.sequence(F.floor(F.log2(F.size(ordered) + 1)).cast("int"), F.lit(0), F.lit(-1))

    def step(count: Column, k: Column) -> Column:
        further = count + F.call_function("shiftleft", F.lit(1), k)
        return F.when(F.get(ordered, further - 1)["start"] < span["end"], further).otherwise(count)

    last = F.get(ordered, F.aggregate(steps, F.lit(0), step) - 1)
    return F.coalesce(last["end"] > span["start"], F.lit(False))


def _accepted(model: PiiModel, strict: Column, proposals: Column) -> Column:
    """The best proposals of each kind that touch no strict span and whose margin lies above the threshold of their kind."""

    def good(by_kind: Column, span: Column) -> Column:
        passed = span["margin"] > 0
        for kind in KINDS:
            passed = passed & ~_touches(by_kind[kind], span)
        return passed

    thresholds = F.create_map(*[F.lit(v) for pair in model.thresholds.items() for v in pair])
    above = lambda span: _margin(model.trees, span["x"]) - thresholds[span["kind"]]
    judged = F.transform(proposals, lambda s: s.withField("x", _features(s)))
    judged = F.transform(judged, lambda s: s.withField("margin", above(s)).dropFields("x"))
    # The lambda's argument holds the strict spans of each kind, so that they are picked once.
    by_kind = F.array(F.struct(*[of_kind(strict, kind).alias(kind) for kind in KINDS]))
    free = F.transform(by_kind, lambda spans: F.filter(judged, lambda s: good(spans, s)))
    apart = lambda spans: F.concat(*[_best_apart(of_kind(spans, kind)) for kind in PROPOSED])
    best = F.transform(free, apart)[0]
    return F.transform(best, lambda s: s.dropFields("margin"))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def find_personal_data(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """``docs`` with ``strict_spans`` and ``spans`` (all of them): arrays of (kind, start, end, value,
    before) in the order of :data:`KINDS`, then start. Positions count code points, ends are
    exclusive. A null text has no spans; earlier columns of these names are replaced."""
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.drop("strict_spans", "spans").withColumns({"strict_spans": strict_spans(whole), "_loose": _proposals(whole)})
    found = found.withColumn("_loose", _accepted(model, F.col("strict_spans"), F.col("_loose")))
    every = F.concat("strict_spans", "_loose")
    spans = F.concat(*[F.sort_array(of_kind(every, kind)) for kind in KINDS])
    return found.withColumn("spans", spans).drop("_loose")


def spans_text(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


# Columns that finding personal data adds or uses.
ADDED = ("strict_spans", "spans", "_loose")


def redact(docs: DataFrame, model: PiiModel, text: str = "text") -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind, as in ``[EMAIL]``; spans that overlap
    become one. A null text stays null; all other columns stay as they are."""
    columns = docs.columns
    own = {name: free for name, free in zip(ADDED, free_names(docs, *ADDED)) if name != free}
    docs, text = docs.withColumnsRenamed(own), own.get(text, text)
    found = find_personal_data(docs, model, text)
    whole = F.col(text)
    ordered = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"].alias("kind"))))
    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(whole, state["at"] + 1, span["start"] - state["at"])
        added = F.array(F.concat(before, F.lit("["), F.upper(span["kind"]), F.lit("]")))
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], added)).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(whole, state["at"] + 1, F.char_length(whole)))

    clean = F.when(F.size("spans") > 0, F.aggregate(ordered, begin, step, finish)).otherwise(whole)
    return found.withColumn(text, clean).select(*docs.columns).toDF(*columns)
