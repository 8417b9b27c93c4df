"""Finding personal data: exact formats, and looser candidates judged by boosted trees.

Four strict formats are always found.  High-recall generators also propose spans that
only may be personal data (numbers written like local phone or card numbers, spelled
out mail addresses, long keys such as access tokens), which can overlap.  Gradient-boosted trees judge each from its
form and the words before it; a threshold calibrated on held-out examples decides.
The trees are applied as a SQL expression inside the row, so nothing is shuffled.
Positions count characters (code points); ends are exclusive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.columns import unused

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "secret")
# Matches start where a run of their characters does, or where the last match ended, and
# never give back what they took: time stays linear in the text.
_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
FORMATS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_DOT = r"(?: ?(?:\(dot\)|\[dot\]| dot ) ?|\.)"
# Looser forms: addresses with a spelled-out at sign, numbers without a country code, long
# numbers, and long runs of letters and digits that may be keys.
CANDIDATES = {
    "email": r"(?i)[a-z0-9._%+-]{2,40} ?(?:\(at\)|\[at\]| at ) ?[a-z0-9-]{2,40}"
             rf"(?:{_DOT}[a-z0-9-]{{2,40}}){{0,3}}{_DOT}[a-z]{{2,10}}(?![a-z0-9])",
    "phone": r"(?<![0-9+.-])(?:\(?[0-9]{2,5}\)?(?:[ .-][0-9]{2,5}){2,4}|(?=(?:[() .-]{0,2}[0-9]){7})"
             r"\(?[0-9]{2,5}\)?[ .-]?[0-9]{3,9}(?:[ .-][0-9]{2,8}){0,3})(?![0-9])",
    "card": r"(?<![0-9-])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9-])",
    "secret": r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+",
}
CONTEXTS = {
    "reach": "phone|call|tel|mobile|fax|whatsapp|contact",
    "pay": "card|visa|credit|debit|account|payment",
    "write": "mail|write|reach|contact",
    "keep": "token|secret|password|passwd|api.?key|access.?key|bearer",
    "digest": "commit|sha|md5|checksum|digest|revision|hash|build|file",
    "count": "order|invoice|version|total|page|date|item|serial|ref|no\\.",
}
CONTEXT_CHARS = 24
EXAMPLES = 4_000  # generated training examples
PRECISION = 0.98  # share of redactions that must be right on held-out examples


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches, as structs of start, end and the matched text."""
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.lit([]).cast("array<struct<start: int, end: int, said: string>>")
    steps = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), found.alias("said")), F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda done, x: F.when(x["said"].isNull(), done).otherwise(F.struct(
            (done["at"] + F.length(x["gap"]) + F.length(x["said"])).alias("at"),
            F.array_append(done["spans"], F.struct(
                (done["at"] + F.length(x["gap"])).alias("start"),
                (done["at"] + F.length(x["gap"]) + F.length(x["said"])).alias("end"),
                x["said"].alias("said"))).alias("spans"))))
    return F.when(text.rlike(pattern), steps["spans"]).otherwise(empty)


def _digits(said: Column) -> Column:
    return F.regexp_replace(said, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def strict_spans(text: Column) -> Column:
    """Spans of the four strict formats, as structs of start, kind number and end."""
    byte = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    holds = {
        "email": lambda said: F.lit(True),
        "ip": lambda said: said.rlike(rf"^{byte}(?:\.{byte}){{3}}$"),
        "card": lambda said: F.length(_digits(said)).between(14, 19) & _luhn(_digits(said)),
        "phone": lambda said: F.length(_digits(said)).between(10, 15),
    }

    def spans(k: int, kind: str) -> Column:
        held = F.filter(matches(text, FORMATS[kind]), lambda s: holds[kind](s["said"]))
        return F.transform(held, lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("kind"), s["end"].alias("end")))

    return F.array_sort(F.concat(*(spans(k, kind) for k, kind in enumerate(STRICT_KINDS))))


def candidates(text: Column) -> Column:
    """Proposed spans with their features, an array of doubles."""

    def features(kind: int, s: Column) -> Column:
        lead, said, digits = F.least(s["start"], F.lit(CONTEXT_CHARS)), s["said"], _digits(s["said"])
        near = F.lower(F.substring(text, s["start"] - lead + 1, lead + F.length(said) + 1))
        before = F.substring(near, F.lit(1), lead)
        form = [F.lit(kind), F.length(said), F.length(digits), F.length(F.regexp_replace(said, "[^ .-]", "")),
                said.contains("("), F.coalesce(_luhn(digits), F.lit(False)), said.rlike("[(\\[]"),
                said.rlike(r"(?i)^[a-z]+ at [a-z0-9.-]+$"), said.rlike("^(?:1[89]|20)[0-9]{2}[ -](?:1[89]|20)[0-9]{2}$"),
                before.rlike("[a-z]$") | near.rlike("[a-z]$")]
        context = [before.rlike(rf"\b(?:{words})") for words in CONTEXTS.values()]
        return F.array(*(f.cast("double") for f in (*form, *context)))

    def proposed(k: int, pattern: str) -> Column:
        return F.transform(matches(text, pattern), lambda s: F.struct(
            s["start"].alias("start"), F.lit(k).alias("kind"), s["end"].alias("end"), features(k, s).alias("features")))

    return F.concat(*(proposed(KINDS.index(kind), pattern) for kind, pattern in CANDIDATES.items()))


def _examples(spark: SparkSession) -> DataFrame:
    """Invented sentences with one number or address each, and whether it is personal."""
    def pick(seed: int, *options: str) -> Column:
        return one_of(seed, *map(F.lit, options))

    def one_of(seed: int, *options: Column) -> Column:
        return F.element_at(F.array(*options), (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(len(options))) + 1).cast("int"))

    def digits(seed: int, n: int) -> Column:
        return F.lpad(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(10**n)).cast("string"), n, "0")

    phone = one_of(
        26, F.concat(digits(1, 3), pick(2, "-", " ", "."), digits(3, 3), pick(2, "-", " ", "."), digits(4, 4)),
        F.concat(F.lit("0"), digits(27, 2), pick(2, "-", " "), digits(28, 8)),
        F.concat(F.lit("01"), digits(27, 2), pick(2, "-", " "), digits(28, 8)),
        F.concat(digits(1, 3), pick(2, "-", " "), digits(4, 4)), digits(29, 10))
    years = F.concat(pick(30, "19", "20"), digits(31, 2), pick(2, "-", " "), pick(32, "19", "20"), digits(33, 2))
    card = F.concat(*(x for k in range(4) for x in (digits(10 + k, 4), pick(5, "", " ", "-"))))
    mail = F.concat(pick(6, "jane.roe", "info", "sam99"), pick(7, " (at) ", " at ", " [at] "),
                    pick(8, "example", "post-box"), pick(9, " (dot) ", " dot ", " [dot] "), pick(20, "org", "com"))
    host = F.concat(pick(8, "example", "post-box"), F.lit("."), pick(20, "org", "com"))
    half = F.concat(one_of(34, F.concat(pick(6, "jane", "info", "sam99"), pick(7, " (at) ", "(at)", " [at] ")),
                           F.concat(pick(6, "jane.roe", "j.doe", "sam99"), F.lit(" at "))), host)
    site = F.concat(pick(35, "us", "found", "me", "more", "available"), F.lit(" at "), host)
    told = pick(21, "phone ", "call me on ", "tel. ", "mobile: ", "contact ")
    other = pick(22, "order ", "invoice no. ", "version ", "total ", "serial ", "", "and then ", "the ")
    write, look = pick(24, "mail ", "write to ", "contact "), pick(25, "look ", "the page ", "version ")
    drawn = F.sha2(F.concat(F.lit("key"), F.col("id").cast("string")), 256)
    key = one_of(37, F.substring(drawn, 1, 40), F.substring(drawn, 1, 32), F.upper(F.substring(drawn, 1, 40)), drawn,
                 F.regexp_replace(F.base64(F.unhex(drawn)), "[+/=]", ""))
    held = F.concat(pick(38, "token", "secret", "password", "api_key", "access key", "Bearer"), pick(39, " = \"", ": ", "=", " "))
    named = F.concat(pick(40, "commit", "sha1", "checksum", "file", "build", "md5", "page", "the"), pick(39, " = \"", ": ", "=", " "))
    rows = [(held, key, 1), (named, key, 0), (other, key, 0), (told, phone, 1), (other, phone, 0), (pick(23, "my card is ", "credit card ", "visa "), card, 1), (other, card, 0),
            (write, mail, 1), (look, mail, 0), (write, half, 1), (look, half, 0), (one_of(36, write, look), site, 0),
            (one_of(36, told, other), years, 0)]
    made = F.array(*(F.struct(F.concat(F.lit("it says "), a, b, F.lit(" here")).alias("text"), F.lit(y).alias("label"),
                              F.length(b).alias("long"))
                     for a, b, y in rows))
    row = F.element_at(made, (F.expr("id div 5") % len(rows) + 1).cast("int"))  # every fifth id is held out
    return spark.range(EXAMPLES).select("id", row["text"].alias("text"), row["label"].alias("label"), row["long"].alias("long"))


def train_judge(spark: SparkSession):
    """A function from a features column to whether the span is to be redacted."""
    found = _examples(spark).select("id", "label", "long", F.explode(candidates(F.col("text"))).alias("c"))
    # A number inside a key is no finding of its own.
    whole = F.col("c.end") - F.col("c.start") >= F.col("long") / 2
    found = found.withColumn("label", F.when(whole, F.col("label")).otherwise(0))
    size = 10 + len(CONTEXTS)
    flat = found.select("id", "label", *(F.col("c.features")[k].alias(f"f{k}") for k in range(size))).coalesce(1)
    data = VectorAssembler(inputCols=[f"f{k}" for k in range(size)], outputCol="features").transform(flat)
    fit = F.col("id") % 5 > 0
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=3).fit(data.where(fit))

    def grow(node, features: Column) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(features[split.featureIndex()] <= split.threshold(), grow(node.leftChild(), features)) \
            .otherwise(grow(node.rightChild(), features))

    def chance(features: Column) -> Column:
        trees = [grow(t._call_java("rootNode"), features) * float(w) for t, w in zip(model.trees, model.treeWeights)]
        return 1 / (1 + F.exp(-2 * reduce(Column.__add__, trees)))

    held = found.where(~fit).select(F.round(chance(F.col("c.features")), 2).alias("p"), "label") \
        .groupBy("p").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("all")).orderBy(F.desc("p")).collect()
    right = total = 0
    threshold = 1.01  # nothing, unless some threshold is precise enough
    for row in held:
        right, total = right + row["right"], total + row["all"]
        if right >= PRECISION * total:
            threshold = row["p"]
    return lambda features: F.round(chance(features), 2) >= threshold


def personal_spans(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``strict`` and ``spans``, arrays of (start, kind, end) in order; ``kind``
    is a place in ``KINDS``.

    ``spans`` holds all strict spans and the candidates that the model selects where
    they touch no strict one.  NULL and empty texts have none.  Columns named ``strict`` and
    ``spans`` are replaced; others stay."""
    judge, loose = train_judge(docs.sparkSession), unused("loose", docs)
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn("strict", strict_spans(text)).withColumn(loose, candidates(text))
    free = F.filter(loose, lambda c: judge(c["features"]) & ~F.exists(
        "strict", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"])))
    added = F.transform(free, lambda c: F.struct(c["start"].alias("start"), c["kind"].alias("kind"), c["end"].alias("end")))
    return found.withColumn("spans", F.array_sort(F.concat("strict", added))).drop(loose)


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans count as one."""
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    last = F.aggregate(spans, state, lambda x, s: F.struct(
        F.greatest(x["at"], s["end"]).alias("at"),
        F.when(s["start"] < x["at"], x["done"]).otherwise(F.concat(
            x["done"], F.substring(text, x["at"] + 1, s["start"] - x["at"]), F.get(names, s["kind"]))).alias("done")))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.concat(last["done"], F.substring(text, last["at"] + 1, F.length(text))))


def span_report(docs: DataFrame) -> DataFrame:
    """Per document: strict spans by kind, a digest of them, all spans as
    ``kind:start:end`` joined by commas, and their number."""
    def listed(spans: str) -> Column:
        names = F.array(*map(F.lit, KINDS))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    found = personal_spans(docs.select("doc_id", "text"))
    def count(k: int) -> Column:
        return F.size(F.filter("strict", lambda s: s["kind"] == k)).cast("long")

    return found.select("doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(STRICT_KINDS)), F.sha2(listed("strict"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))
