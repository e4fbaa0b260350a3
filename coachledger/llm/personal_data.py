"""Finding and redacting personal data with strict formats and a boosted-tree filter.

Strict formats (e-mail and IP addresses, payment cards with a right check
digit, international phone numbers) are always reported. Generators with wide
patterns propose further spans, which may overlap: number groups that could be
phone or card numbers, and addresses written with "(at)" or "[at]". Gradient-
boosted trees score each by its format and the words before it.

The trees decide on spans that no strict format confirms, so they learn from
such spans: number groups in all documents, which count as phone numbers where
a word such as "call" stands before them, unless they read as dates; confirmed
phone numbers without their country code and addresses with "(at)"; and numbers
made up in usual formats of phone numbers, dates and amounts. A threshold is set
so that nearly all examples above it are personal data, each scored by trees
that have not seen it.

Everything runs as built-in functions on the row that holds the text: matches
are found in place, the trees become a column expression, and no text moves
between machines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from math import isqrt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachledger.llm.staging import staged

# Strict formats in the order in which spans with equal starts are listed. They
# are possessive, and start at a run's first character, so that long runs of
# digits or letters take linear time.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

# Wide patterns of the generators, by the kind of their spans.
GENERATORS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
    "phone": r"[+(]?[0-9](?:[ ().-]{0,2}+[0-9]){6,}+",
}

# For so many documents the made-up examples count once, so that they keep their part in large tables.
DOCUMENTS_PER_MADE_SET = 20_000
CONFIRMED_SHARE = 0.95
PARTS = 2
BLOCK = 1000

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_FEATURES = ["digits", "others", "groups", "longest_group", "last_group", "date", "is_email", "phone_cue", "card_cue", "letter_before"]
_PHONE_CUE = r"\b(?:tel|phone|call|fax|mobil|fon|ring|dial|text)[a-zé]*\b"
_DATE = r"^(?:[0-9]{4}([.-])[0-9]{2}\1[0-9]{2}|[0-9]{1,2}([.-])[0-9]{1,2}\2[0-9]{4})\b"

# Made-up examples take thirteen digits in groups of 3, 3, 3, 2 and 2.
_DIGIT_GROUPS = "^(...)(...)(...)(..)(..).*$"
_LOCAL_PHONES = ["$1 $2 $4$5", "($1) $2-$4$5", "$1-$2-$4$5", "$1.$2.$4$5", "$1-$4$5", "0$1 $2$3", "0$4 $5 $4 $5 $4", "0$1-$2$4"]
_PLAIN_NUMBERS = ["$1$2$3", "$4 $1 $2", "$1 $2 $3", "$1.$2.$3", "20$4-$5-$4", "$4.$5.20$4", "$4-$5-20$4", "$1$2$3$4$5", "$1$2$4", "20$4 20$5"]


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def is_valid(kind: str, found: Column) -> Column:
    """Whether a match of a strict format also passes that format's check."""
    digits = digits_of(found)
    if kind == "ip":
        return found.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def with_matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Add, under each name in ``patterns``, the matches in ``text``: each with its text and the text since the last one."""
    none = F.array().cast("array<string>")
    marks = {name: F.col("text").contains("@") | F.col("text").rlike(r"[(\[]at[)\]]") if "email" in name else F.lit(True) for name in patterns}
    docs = docs.withColumns(
        {
            name: F.when(marks[name], F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none)
            for name, pattern in patterns.items()
        }
    )
    return docs.withColumns(
        {
            name: F.zip_with(
                F.when(F.size(name) > 0, F.slice(F.split("text", pattern, -1), F.lit(1), F.size(name))).otherwise(none),
                F.col(name),
                lambda before, found: F.struct(before.alias("before"), found.alias("found")),
            )
            for name, pattern in patterns.items()
        }
    )


def running_starts(lengths: Column) -> Column:
    """For each of ``lengths`` the sum of those before it, in blocks so that long arrays stay cheap."""

    def sums(values: Column, start: Column) -> Column:
        first = F.struct(start.alias("at"), F.array().cast("array<bigint>").alias("starts"))
        return F.aggregate(
            values, first, lambda done, n: F.struct((done["at"] + n).alias("at"), F.array_append(done["starts"], done["at"]).alias("starts"))
        )

    numbers = F.sequence(F.lit(0), F.ceil(F.size(lengths) / BLOCK).cast("int") - 1)
    blocks = F.transform(numbers, lambda block: F.slice(lengths, block * BLOCK + 1, F.lit(BLOCK)))
    totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0).cast("bigint"), lambda total, n: total + n))
    parts = F.zip_with(blocks, sums(totals, F.lit(0).cast("bigint"))["starts"], lambda block, start: sums(block, start)["starts"])
    return F.when(F.size(lengths) > 0, F.flatten(parts)).otherwise(F.array().cast("array<bigint>"))


def spans_of(kind: str, matches: Column, keep: Callable[[Column], Column]) -> Column:
    """(start, rank, end, kind) in characters of the ``matches`` that ``keep`` accepts; ``rank`` orders the kinds."""
    sizes = F.transform(matches, lambda m: (F.length(m["before"]) + F.length(m["found"])).cast("bigint"))
    placed = F.zip_with(
        matches, running_starts(sizes), lambda m, at: F.struct(m.alias("match"), (at + F.length(m["before"])).alias("start"))
    )
    return F.transform(
        F.filter(placed, lambda p: keep(p["match"])),
        lambda p: F.struct(
            p["start"].alias("start"),
            F.lit(list(FORMATS).index(kind)).alias("rank"),
            (p["start"] + F.length(p["match"]["found"])).alias("end"),
            F.lit(kind).alias("kind"),
        ),
    )


def holds_format(kind: str, found: Column) -> Column:
    """Whether a generator's span of ``kind`` holds a valid strict format."""
    kinds = ["email"] if kind == "email" else ["ip", "card", "phone"]
    checks = [is_valid(k, F.regexp_extract(found, FORMATS[k], 0)) & found.rlike(FORMATS[k]) for k in kinds]
    return F.coalesce(F.greatest(*checks) if len(checks) > 1 else checks[0], F.lit(False))


def features_of(kind: str, match: Column) -> dict[str, Column]:
    """What the trees see of a generator's match: its format and the words before it, not what the strict checks test."""
    found, before = match["found"], F.lower(F.substring(match["before"], -24, 24))
    digits, groups = digits_of(found), F.split(found, "[^0-9]+")
    values = [
        F.length(digits),
        F.length(found) - F.length(digits),
        F.size(groups),
        F.array_max(F.transform(groups, F.length)),
        F.length(F.regexp_extract(found, "[0-9]*$", 0)),
        found.rlike(_DATE).cast("int"),
        F.lit(int(kind == "email")),
        before.rlike(_PHONE_CUE).cast("int"),
        before.rlike("card|visa|credit|account|tarjeta|carte|karte").cast("int"),
        before.rlike("[a-z]$").cast("int"),
    ]
    return {name: value.cast("double") for name, value in zip(_FEATURES, values)}


Score = Callable[[str, Column], Column]


def examples(texts: DataFrame, made_weight: float = 1.0) -> DataFrame:
    """(content, pos, hash, kind, match, label, weight) of spans without a strict format: from ``texts``, rewritten from confirmed ones there, and made up.

    ``content`` stands for the text and ``pos`` for the span's place among its own, so copies of a text give equal rows.
    """

    def example(kind: str, before: Column, found: Column, label: Column | int, weight: float = 1.0) -> list[Column | str]:
        match = F.struct(before.alias("before"), found.alias("found"))
        known = [F.lit(label).cast("double").alias("label"), F.lit(weight).alias("weight")]
        return ["content", "pos", F.xxhash64(before, found).alias("hash"), F.lit(kind).alias("kind"), match.alias("match"), *known]

    found = with_matches(texts, {f"{kind}_wide": pattern for kind, pattern in GENERATORS.items()})
    content = F.xxhash64("text").alias("content")
    phones, emails = (found.select(content, F.posexplode(f"{kind}_wide").alias("pos", "m")).select("content", "pos", "m.*") for kind in ("phone", "email"))
    seen, before = F.col("found"), F.col("before")
    cue = (F.lower(F.substring(before, -24, 24)).rlike(_PHONE_CUE) & ~seen.rlike(_DATE)).cast("int")
    local = F.regexp_replace(seen, r"^\+[0-9]{1,3}[ ().-]*", "")
    parts = [
        phones.where(~holds_format("phone", seen)).select(*example("phone", before, seen, cue)),
        phones.where(seen.startswith("+") & is_valid("phone", seen) & (F.length(digits_of(local)) > 6)).select(*example("phone", before, local, 1)),
        emails.select(*example("email", before, F.replace(seen, F.lit("@"), F.lit(" (at) ")), 1)),
    ]
    made = texts.sparkSession.range(2000, numPartitions=1).select(F.lpad(F.abs(F.xxhash64("id")).cast("string"), 19, "7").alias("digits"), "id")
    made = made.withColumns({"content": F.col("id"), "pos": F.lit(-1)})
    for label, formats, words in ((1, _LOCAL_PHONES, ["call me at ", "and then "]), (0, _PLAIN_NUMBERS, ["a total of ", "and then "])):
        form = F.array(*map(F.lit, formats))[F.pmod("id", F.lit(len(formats)))]
        start = F.when(F.col("id") % 3 == 0, F.lit(words[0])).otherwise(F.lit(words[1]))
        parts.append(made.select(*example("phone", start, F.regexp_replace("digits", F.lit(_DIGIT_GROUPS), form), label, made_weight)))
    return reduce(DataFrame.unionByName, parts)


def weighted_examples(docs: DataFrame) -> DataFrame:
    """What the trees see of the examples in all of ``docs``, with a label and the weight of all that look the same.

    Copies of a text count once. ``part`` divides the examples by chance.
    """
    texts = docs.where(F.col("text").isNotNull()).select("text")
    of_kind = {kind: features_of(kind, F.col("match")) for kind in GENERATORS}
    features = [F.when(F.col("kind") == "email", of_kind["email"][name]).otherwise(of_kind["phone"][name]).alias(name) for name in _FEATURES]
    known = examples(texts, max(1.0, docs.count() / DOCUMENTS_PER_MADE_SET)).select("content", "pos", "hash", "label", "weight", *features).distinct()
    return known.groupBy(F.pmod("hash", F.lit(PARTS)).alias("part"), "label", *_FEATURES).agg(F.sum("weight").alias("weight"))


def boosted_trees(spans: DataFrame) -> Callable[[Sequence[Column]], Column]:
    """Trees learned from all of ``spans``, as an expression over the features."""
    # With fewer bins than this, the places to split at would come from a sample of the rows.
    bins = max(32, isqrt(spans.count()) + 1)
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    model = GBTClassifier(maxIter=10, maxDepth=3, maxBins=bins, seed=7, weightCol="weight").fit(vectors.transform(spans))
    trees = [(weight, tree._call_java("rootNode")) for weight, tree in zip(model.treeWeights, model.trees)]

    def value(node, features: Sequence[Column]) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        low, high = value(node.leftChild(), features), value(node.rightChild(), features)
        return F.when(features[split.featureIndex()] <= F.lit(float(split.threshold())), low).otherwise(high)

    return lambda features: sum((F.lit(weight) * value(root, features) for weight, root in trees), F.lit(0.0))


def learn_score(docs: DataFrame) -> tuple[Score, float] | None:
    """A scoring expression for generators' matches, and the threshold from which a span is redacted.

    Both come from all documents and from made-up numbers. For the threshold,
    each part of the examples is scored by trees learned from the others. None
    when no threshold is good enough; then only strict formats are reported.
    """
    spans = staged(weighted_examples(docs), "personal-data-examples")
    margin = boosted_trees(spans)
    unseen = [F.when(F.col("part") == part, boosted_trees(spans.where(F.col("part") != part))([F.col(c) for c in _FEATURES])) for part in range(PARTS)]
    scored = spans.select(F.round(F.coalesce(*unseen), 6).alias("score"), "label", "weight")
    levels = scored.groupBy("score").agg(F.sum(F.col("label") * F.col("weight")).alias("confirmed"), F.sum("weight").alias("all"))
    threshold, confirmed, total = None, 0.0, 0.0
    for level in levels.orderBy(F.desc("score")).collect():
        confirmed, total = confirmed + level["confirmed"], total + level["all"]
        if confirmed >= CONFIRMED_SHARE * total:
            threshold = level["score"]
    if threshold is None:
        return None
    return lambda kind, match: margin(list(features_of(kind, match).values())), threshold - 1e-6


def accepts(kind: str, learned: tuple[Score, float]) -> Callable[[Column], Column]:
    """Whether a generator's match has no strict format in it and scores high enough."""
    score, threshold = learned
    return lambda match: ~holds_format(kind, match["found"]) & (score(kind, match) >= threshold)


def listed(spans: Sequence[str]) -> Column:
    """The spans in the columns ``spans`` as text, in the order of their starts."""
    return F.array_join(
        F.transform(F.array_sort(F.concat(*spans)), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: counts of each strict format, a digest of their spans, and all spans.

    One row per row of ``docs``. A NULL or empty text has no spans. Spans read
    ``kind:start:end`` in characters from 0, the end exclusive.
    """
    learned = learn_score(docs)
    wide = {f"{kind}_wide": pattern for kind, pattern in GENERATORS.items()} if learned else {}
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = with_matches(texts, FORMATS | wide).drop("text")
    spans = found.select(
        "doc_id",
        *[spans_of(kind, F.col(kind), lambda m, k=kind: is_valid(k, m["found"])).alias(kind) for kind in FORMATS],
        *[spans_of(name.removesuffix("_wide"), F.col(name), accepts(name.removesuffix("_wide"), learned)).alias(name) for name in wide],
    )
    return spans.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in FORMATS],
        F.sha2(listed(FORMATS), 256).alias("base_sha256"),
        listed([*FORMATS, *wide]).alias("spans"),
    )


def masked(kind: str, keep: Callable[[Column], Column]) -> Callable[[Column], Column]:
    """A match and the text before it, with the match masked if ``keep`` accepts it."""
    return lambda match: F.concat(match["before"], F.when(keep(match), F.lit(f"<{kind.upper()}>")).otherwise(match["found"]))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, such as ``<EMAIL>``; NULL texts stay."""
    learned = learn_score(docs)
    passes = [(kind, pattern, lambda m, k=kind: is_valid(k, m["found"])) for kind, pattern in FORMATS.items()]
    if learned:
        passes += [(kind, pattern, accepts(kind, learned)) for kind, pattern in GENERATORS.items()]
    columns = docs.columns
    for kind, pattern, keep in passes:
        docs = with_matches(docs, {f"_{kind}": pattern})
        rest = F.element_at(F.split("text", pattern, -1), -1)
        whole = F.concat(F.array_join(F.transform(f"_{kind}", masked(kind, keep)), ""), rest)
        docs = docs.withColumn("text", F.when(F.size(f"_{kind}") > 0, whole).otherwise(F.col("text"))).select(*columns)
    return docs


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents under ``root``."""
    return find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
