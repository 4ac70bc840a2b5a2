"""Find secrets in texts with patterns and two character Markov models.

Three patterns find assignments, access keys and long hexadecimal strings.
Beyond those, every long token is scored by two first-order character models,
one of random strings and one of ordinary identifiers; tokens that the first
explains far better are secrets too. All work is in DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.llm.shared import in_blocks, let, starts_of

#: Pattern of each kind, in the order in which kinds are listed.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
#: An assignment counts if its value is this long.
ASSIGNED = r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""
#: Kind of the spans that the character models add.
RANDOM = "random"
#: Tokens the models learn ordinary identifiers from, and those they judge.
IDENTIFIER = r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z0-9+/_=-]{11,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
#: Characters that tokens are made of, for smoothing.
ALPHABET = 67
SPANS = "array<struct<start:long,end:long,kind:string,value:string>>"


def find_all(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, kind, value) spans.

    Positions count code points; ``end`` is exclusive.
    """
    # Splitting at the matches gives the gaps between them, hence their places.
    pairs = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda gap, hit: F.struct(F.length(gap).cast("long").alias("gap"), hit.alias("hit")),
    )

    def span(pair: Column, before: Column) -> Column:
        start = before + pair["gap"]
        end = start + F.length(pair["hit"])
        return F.struct(start.alias("start"), end.alias("end"), F.lit(kind).alias("kind"), pair["hit"].alias("value"))

    def placed(pairs: Column) -> Column:
        before = starts_of(F.transform(pairs, lambda pair: pair["gap"] + F.coalesce(F.length(pair["hit"]), F.lit(0))))
        return F.filter(F.zip_with(pairs, before, span), lambda s: s["value"].isNotNull())

    return F.when(text.rlike(pattern), let(pairs, placed).cast(SPANS)).otherwise(F.array().cast(SPANS))


def pattern_spans(text: Column) -> Column:
    """Spans of the three patterns, kind by kind."""
    found = {kind: find_all(text, pattern, kind) for kind, pattern in PATTERNS.items()}
    found["assign"] = F.filter(found["assign"], lambda s: s["value"].rlike(ASSIGNED))
    return F.concat(*found.values())


def labelled_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """(sample, is_random) rows: values the patterns found, and identifiers.

    An identifier inside an assignment or key can be a secret and is left out
    by learning only from texts in which no pattern matched.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    any_secret = body.rlike("|".join(PATTERNS.values()))
    value = F.regexp_extract(F.col("span.value"), r"[A-Za-z0-9+/_=-]{6,}[.=]*$", 0)
    secret = docs.where(any_secret).select(F.explode(pattern_spans(body)).alias("span"))
    plain = docs.where(~any_secret).select(F.explode(F.regexp_extract_all(body, F.lit(IDENTIFIER), 0)).alias("sample"))
    return secret.select(value.alias("sample"), F.lit(True).alias("is_random")).unionByName(
        plain.withColumn("is_random", F.lit(False))
    )


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every pair of ASCII characters, random to ordinary.

    ``samples`` has ``sample`` and ``is_random``. Pairs are counted over all
    samples; at most 128 x 128 counts reach the driver. With no sample of one
    kind its model is uniform.
    """
    places = F.sequence(F.lit(1), F.length("sample") - 1)
    pairs = samples.where(F.length("sample") > 1).select(
        "is_random", F.explode(F.transform(places, lambda i: F.col("sample").substr(i, F.lit(2)))).alias("pair")
    )
    counts = pairs.where(F.col("pair").rlike(r"^[\x00-\x7F]{2}$")).groupBy("pair").agg(
        F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary")
    )
    seen = {(ord(r.pair[0]), ord(r.pair[1])): (r.random, r.ordinary) for r in counts.collect()}
    first = [[0, 0] for _ in range(128)]
    for (a, _), (random, ordinary) in seen.items():
        first[a][0] += random
        first[a][1] += ordinary

    def ratio(a: int, b: int) -> float:
        random, ordinary = seen.get((a, b), (0, 0))
        return math.log((random + 1) / (first[a][0] + ALPHABET)) - math.log((ordinary + 1) / (first[a][1] + ALPHABET))

    return [ratio(a, b) for a in range(128) for b in range(128)]


def log_likelihood_ratio(token: Column, model: list[float]) -> Column:
    """Sum of the model's ratios over the token's pairs of characters."""
    ratios = F.from_json(F.lit(str([round(x, 4) for x in model])), "array<double>")
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c))
    pairs = F.zip_with(F.slice(codes, 1, F.length(token) - 1), F.slice(codes, 2, F.length(token) - 1), lambda a, b: a * 128 + b + 1)
    return F.aggregate(pairs, F.lit(0.0), lambda total, i: total + F.element_at(ratios, i))


def find_secrets(docs: DataFrame, model: list[float], text: str = "text", min_ratio: float = 14.0) -> DataFrame:
    """``docs`` with ``secret_spans``: (start, end, kind, value) by start, then kind.

    Pattern spans always stay; the models add tokens of 16 or more characters
    with a letter and a digit whose log-likelihood ratio is at least
    ``min_ratio`` and that overlap no pattern span. Null text counts as empty.
    A ``secret_spans`` column of the input is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    order = F.array(*(F.lit(kind) for kind in [*PATTERNS, RANDOM]))
    rows = docs.withColumn("secret_spans", F.struct(pattern_spans(body).alias("base"), find_all(body, CANDIDATE, RANDOM).alias("tokens")))

    def random(span: Column) -> Column:
        mixed = span["value"].rlike("[0-9]") & span["value"].rlike("[A-Za-z]")
        return mixed & (log_likelihood_ratio(span["value"], model) >= min_ratio)

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def free(tokens: Column) -> Column:
        """Tokens, in the order of the text, that overlap no pattern span."""
        reach = F.struct(F.element_at(tokens, 1)["start"].alias("start"), F.element_at(tokens, -1)["end"].alias("end"))
        near = let(reach, lambda r: F.filter("secret_spans.base", lambda base: overlap(base, r)))
        return let(near, lambda bases: F.filter(tokens, lambda token: ~F.exists(bases, lambda base: overlap(base, token))))

    tokens = let(F.filter("secret_spans.tokens", random), lambda t: F.when(F.size(t) > 0, F.flatten(in_blocks(t, free))).otherwise(t))
    spans = F.concat("secret_spans.base", tokens)
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("order"), s.alias("span")))
    return rows.withColumn("secret_spans", F.transform(F.array_sort(keyed), lambda k: k["span"]))


def redact(docs: DataFrame, text: str = "text", mark: str = "<secret>") -> DataFrame:
    """``docs`` with each group of overlapping ``secret_spans`` replaced by ``mark``."""
    body = F.col(text)

    def step(done: Column, span: Column) -> Column:
        gap = body.substr((done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    def rest(done: Column) -> Column:
        return F.concat(done["out"], body.substr((done["at"] + 1).cast("int"), F.length(body)))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    clean = F.when(F.size("secret_spans") > 0, F.aggregate("secret_spans", begin, step, rest)).otherwise(body)
    return docs.withColumn(text, clean)


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
