"""Find personal data in text by weak supervision, with built-in expressions only.

Patterns propose spans. Labelers then vote on each span: a strict format, a gazetteer of
known prefixes, cue words in front of it, and the look of its characters. Expectation-
maximisation over the counted vote patterns estimates how reliable each labeler is, and
the spans' probabilities train a final classifier on their features. Spans that meet
the base rules of a kind and JSON web tokens are always kept; the classifier decides on the others.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: Base patterns. Possessive repetition and the look-behind keep the time linear in the
#: text; \G lets a match begin where the one before it ended.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Texts without this can't hold a match.
NEEDED = {"email": "@", "ip": "[0-9]\\.[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": "\\+[0-9]", "secret": "[0-9]"}
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: A JSON web token: a header and two parts, or four where it is encrypted, the first of them at times empty.
WEB_TOKEN = (r"eyJ[A-Za-z0-9_-]{10,}+\.(?:[A-Za-z0-9_-]*+(?:\.[A-Za-z0-9_-]++){3}|"
             r"[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++)")
#: Further proposals: numbers next to other digits, which the base patterns take for one
#: longer number, and keys or passwords.
MORE = {
    "card": r"(?<![0-9])(?:[0-9]{16,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
    "secret": rf"(?<![A-Za-z0-9_-]){WEB_TOKEN}|"
              r"(?<![A-Za-z0-9_/+@.-])(?=[A-Za-z_/+-]{0,64}+[0-9])(?=[0-9_/+-]{0,64}+[A-Za-z])"
              r"[A-Za-z0-9_/+-]{12,}+(?![@.][A-Za-z0-9])",
}
#: Labelers that look at the span itself: a format that hardly anything else has.
STRICT = {
    "email": r"^[A-Za-z0-9][^@]*@.*\.[A-Za-z]{2,}$", "ip": rf"^[1-9].*$", "card": r"^[0-9]{16}$|^[0-9]{4}([ -][0-9]{4}){3}$",
    "phone": r"^\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}$",
    "secret": rf"^(AKIA[0-9A-Z]{{16}}|[0-9a-f]{{16,}}|[A-Za-z]{{2,4}}_[0-9A-Za-z_]{{16,}}|{WEB_TOKEN})$",
}
#: Gazetteer: first characters of card networks, country codes, mail domains and vendors' keys.
KNOWN = {
    "email": r"\.(com|org|net|edu|gov|info|io|[a-z]{2})$", "ip": r"^(10|127|172|192|[1-9][0-9]{1,2})\.",
    "card": r"^(4|5[1-5]|2[2-7]|3[47]|6)", "phone": r"^\+(1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(AKIA|ASIA|AIza|ghp_|gho_|glpat-|sk_|pk_|xox[abp]-|eyJ)",
}
CUES = (r"(?i)(e-?mail|mail|contact|phone|tel|call|mobile|fax|card|visa|account|server|host|address|password|passwd|pwd|"
        r"secret|token|api|key|login|user)[^\n]{0,12}$")
SPAN = "array<struct<kind: string, start: int, end: int, match: string, before: string>>"
LABELERS = ("strict", "known", "cued", "mixed")
CONTEXT = 32


def spans_of(text: Column, kind: str, pattern: str) -> Column:
    """All matches with their places in code points and the characters in front of them."""
    pieces = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
        lambda match, gap: F.struct(match.alias("match"), F.length(gap).alias("gap"),
                                    F.substring(gap, -CONTEXT, CONTEXT).alias("before")))
    empty = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPAN})").alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        start = done["at"] + piece["gap"]
        end = start + F.length(piece["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), piece["match"], piece["before"])
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    # The last gap has no match after it.
    found = F.aggregate(F.filter(pieces, lambda piece: piece["match"].isNotNull()), empty, add, lambda done: done["spans"])
    return F.when(text.rlike(NEEDED[kind]), found).otherwise(F.expr(f"cast(array() as {SPAN})"))


def luhn(number: Column) -> Column:
    """Whether the digits of ``number`` end in the right check digit."""
    digits = F.reverse(F.regexp_replace(number, "[^0-9]", ""))

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def valid(span: Column, kind: str) -> Column:
    """The rule that a match of a kind must meet besides its pattern."""
    if kind == "ip":
        return span["match"].rlike(rf"^{PART}(?:\.{PART}){{3}}$")
    if kind == "card":
        return luhn(span["match"])
    if kind == "phone":
        return F.length(F.regexp_replace(span["match"], "[^0-9]", "")).between(8, 15)
    return F.lit(True)


def matches(text: Column, kind: str, pattern: str) -> Column:
    """The matches that meet the further rule of their kind."""
    return F.filter(spans_of(text, kind, pattern), lambda span: valid(span, kind))


def proposals(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``base``, the spans that meet the base rules by kind and start, and ``more``, proposals that touch none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.withColumn("base", F.concat(*[matches(text, kind, BASE[kind]) for kind in KINDS]))
    more = F.concat(*[matches(text, kind, pattern) for kind, pattern in MORE.items()])
    return found.withColumn("more", F.filter(more, lambda span: ~F.exists(
        "base", lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))))


def by_kind(span: Column, patterns: dict[str, str]) -> Column:
    """Whether the span matches the pattern of its kind."""
    return F.coalesce(*[F.when(span["kind"] == kind, span["match"].rlike(pattern)) for kind, pattern in patterns.items()])


def votes(span: Column) -> dict[str, Column]:
    """Each labeler's vote that the span is personal data."""
    return {
        "strict": by_kind(span, STRICT),
        "known": by_kind(span, KNOWN),
        "cued": span["before"].rlike(CUES),
        # Digits often follow letters and letters digits in keys, but not in words.
        "mixed": F.regexp_count(span["match"], F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]|[0-9]{4}")) >= 2,
    }


def features(span: Column) -> dict[str, Column]:
    """What the final classifier looks at, each with few values."""
    size = F.length(span["match"])
    digits = F.length(F.regexp_replace(span["match"], "[^0-9]", ""))
    return {"kind": span["kind"], "size": F.least(size / 4, F.lit(12)).cast("int").cast("string"),
            "digits": F.floor(4 * digits / size).cast("string"),
            "cued": votes(span)["cued"].cast("string"), "strict": votes(span)["strict"].cast("string")}


def estimate(counts: dict[tuple, int], rounds: int = 50) -> dict[tuple, float]:
    """Probability of personal data for each vote pattern, by expectation-maximisation.

    Labelers are taken to err independently. The start, and a weak prior throughout, is
    that each is right in 8 of 10 cases; it also settles which of the two classes is which.
    """
    size = len(next(iter(counts), ()))
    share, hit, false = 0.5, [0.8] * size, [0.2] * size
    found: dict[tuple, float] = {}
    for _ in range(rounds):
        for pattern in counts:
            yes = math.log(share) + sum(math.log(p if vote else 1 - p) for vote, p in zip(pattern, hit, strict=True))
            no = math.log(1 - share) + sum(math.log(p if vote else 1 - p) for vote, p in zip(pattern, false, strict=True))
            found[pattern] = 1 / (1 + math.exp(min(700, no - yes)))
        private = sum(n * found[p] for p, n in counts.items())
        total = sum(counts.values())
        share = (private + 5) / (total + 10)
        hit = [(sum(n * found[p] for p, n in counts.items() if p[i]) + 8) / (private + 10) for i in range(size)]
        false = [(sum(n * (1 - found[p]) for p, n in counts.items() if p[i]) + 2) / (total - private + 10) for i in range(size)]
    return found


def train(proposed: DataFrame) -> Callable[[Column], Column]:
    """Fit the span classifier on all proposals; returns the log-odds of a span as an expression.

    Only counts leave the executors: one per pattern of votes and one per pattern of
    features, of which there are a few thousand at most.
    """
    spans = proposed.select(F.explode(F.concat("base", "more")).alias("span"))
    span = F.col("span")
    looks = features(span)
    counted = (spans.select(*[v.alias(f"vote_{k}") for k, v in votes(span).items()], *[v.alias(k) for k, v in looks.items()])
               .groupBy(*[f"vote_{k}" for k in LABELERS], *looks).count().collect())
    patterns: dict[tuple, int] = {}
    for row in counted:
        pattern = tuple(row[f"vote_{k}"] for k in LABELERS)
        patterns[pattern] = patterns.get(pattern, 0) + row["count"]
    known = estimate(patterns)
    sums: dict[str, dict[str, list[float]]] = {name: {} for name in looks}
    private = rest = 1.0
    for row in counted:
        yes = known[tuple(row[f"vote_{k}"] for k in LABELERS)] * row["count"]
        private, rest = private + yes, rest + row["count"] - yes
        for name, values in sums.items():
            pair = values.setdefault(row[name], [1.0, 1.0])
            pair[0] += yes
            pair[1] += row["count"] - yes
    prior = math.log(private / rest)

    def odds(span: Column) -> Column:
        total = F.lit(prior)
        for name, value in features(span).items():
            weights = [x for key, (yes, no) in sums[name].items()
                       for x in (F.lit(key), F.lit(math.log(yes / private) - math.log(no / rest)))]
            if weights:
                total = total + F.coalesce(F.element_at(F.create_map(*weights), value), F.lit(0.0))
        # The format of a web token leaves no doubt, whatever stands in front of it.
        return F.when(span["match"].rlike(f"^{WEB_TOKEN}$"), math.inf).otherwise(total)
    return odds


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def in_order(spans: Column) -> Column:
    """Spans by kind, in the order of KINDS with others last, then by start."""
    place = F.create_map(*[x for i, kind in enumerate((*KINDS, "secret")) for x in (F.lit(kind), F.lit(i))])
    keyed = F.transform(spans, lambda s: F.struct(F.element_at(place, s["kind"]).alias("place"), s["start"], s["end"], s["kind"]))
    return F.array_sort(keyed)


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every document: (doc_id, base, spans).

    ``base`` has the spans that meet the base rules and ``spans`` these and the ones
    that the classifier accepts, each in order of kind and start, as structs with kind,
    start and end in code points. A null text is empty; repeated rows give equal results.
    """
    found = stored(proposals(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))).drop("text"), "proposals")
    odds = train(found)
    return found.select("doc_id", in_order(F.col("base")).alias("base"), in_order(
        F.concat("base", F.filter("more", lambda span: odds(span) > 0))).alias("spans"))


def mask_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """The documents with each found span replaced by its kind, as in ``[EMAIL]``; other columns stay."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    found = stored(proposals(rows).drop("text"), "proposals")
    odds = train(found)
    spans = F.array_sort(F.transform(F.concat("base", F.filter("more", lambda span: odds(span) > 0)),
                                     lambda s: F.struct(s["start"], s["end"], s["kind"])))
    text = F.col(f"row.`{text_col}`")
    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def cut(done: Column, span: Column) -> Column:
        # Where spans overlap, the later one only adds what lies beyond the earlier.
        gap = F.substr(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        mark = F.when(span["start"] < done["at"], "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.concat(done["text"], gap, mark).alias("text"))

    masked = F.aggregate("spans", empty, cut, lambda done: F.concat(done["text"], F.substr(text, done["at"] + 1)))
    found = found.select("row", spans.alias("spans"))
    return found.select(*[F.when(F.size("spans") > 0, masked).otherwise(text).alias(c) if c == text_col else F.col(f"row.`{c}`")
                          for c in docs.columns])
