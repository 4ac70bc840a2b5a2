"""Judge web addresses by given rules, and by rules mined from what those decide.

A given rule is a host and a path; it fits addresses of that host and its
subdomains whose path starts with the rule's, and the longest fitting rule
decides. The addresses it decides are labelled examples: FP-growth mines
combinations of address tokens that go with a verdict, pruned by support and
confidence, and an inverted index from token to rules judges the other addresses.
Every token takes part, however long an address is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from farewatch.session import written

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def given_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """(rule, verdict) of the longest rule that fits, else null.

    ``rules`` maps ``host/path`` to a verdict; of two equally long rules that fit,
    the one with the longer host decides.
    """
    fitting = F.lit(None)
    for rule in sorted(rules, key=lambda r: (len(r), len(r.partition("/")[0]))):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rest)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(fitting)
    return fitting


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path words; numbers count as one word."""
    words = F.transform(F.split(path, r"[^\p{L}\p{N}]+"), lambda w: F.concat(F.lit("/"), F.regexp_replace(w, r"\p{N}+", "0")))
    tokens = F.concat(F.split(host, r"\."), words)
    return F.array_distinct(F.filter(tokens, lambda t: ~t.isin("", "/")))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> list[tuple[frozenset, str, float]]:
    """(tokens, verdict, confidence) rules from columns ``tokens`` and ``verdict``.

    Rows with the same tokens and verdict are mined as one. A rule's tokens occur with
    its verdict in at least ``min_support`` of all rows. A rule that adds tokens to a
    rule of the same verdict without more confidence is dropped.

    Combinations grow token by token, all of one length at once. As in FP-growth, each
    keeps its conditional patterns: what else the rows that hold it have, equal rows as
    one with their counts. Only those grow that a further token can still make a better rule.
    """
    counts = [F.count_if(F.col("verdict") == v).alias(v) for v in (ALLOW, BLOCK)]
    patterns = labelled.distinct().groupBy(F.array_sort("tokens").alias("others")).agg(*counts)
    patterns = written(patterns.withColumn("combination", F.array().cast("array<string>")), "url-patterns")
    sums = [F.sum(v).alias(v) for v in (ALLOW, BLOCK)]
    grown = {(): patterns.agg(*sums).first()}
    least = min_support * sum(n or 0 for n in grown[()])
    purest = [F.max(F.col(v) / (F.col(ALLOW) + F.col(BLOCK))).alias(f"purest_{v}") for v in (ALLOW, BLOCK)]
    rules: list[tuple[frozenset, str, float]] = []
    while grown:
        longer = patterns.withColumn("token", F.explode("others"))
        frequent = longer.groupBy("combination", "token").agg(*sums, *purest).where(F.greatest(ALLOW, BLOCK) >= least)
        found = defaultdict(list)
        for row in frequent.collect():
            found[tuple(row.combination)].append(row)
        ends = []
        for combination, rows in found.items():
            rules += _confident(rows, least, min_confidence)
            ends += [(row, sorted(further)) for row, further in _worth_growing(grown[combination], rows, least, min_confidence)]
        grown = {(*row.combination, row.token): row for row, _ in ends}
        if grown:
            further = patterns.sparkSession.createDataFrame(
                [(row.combination, row.token, tokens) for row, tokens in ends], "combination array<string>, token string, further array<string>"
            )
            held = longer.join(F.broadcast(further), ["combination", "token"]).select(
                F.concat("combination", F.array("token")).alias("combination"), F.array_intersect("others", "further").alias("others"), ALLOW, BLOCK
            )
            patterns = written(held.where(F.size("others") > 0).groupBy("combination", "others").agg(*sums), "url-patterns")
    kept: list[tuple[frozenset, str, float]] = []
    for tokens, verdict, confidence in sorted(rules, key=lambda r: (len(r[0]), sorted(r[0]))):
        if len(tokens) == 1 or not any(v == verdict and c >= confidence and t < tokens for t, v, c in kept):
            kept.append((tokens, verdict, confidence))
    return kept


def _confident(rows: list[Row], least: float, min_confidence: float) -> list[tuple[frozenset, str, float]]:
    """The rules among combinations with their counts."""
    return [
        (frozenset((*row.combination, row.token)), verdict, row[verdict] / (row[ALLOW] + row[BLOCK]))
        for row in rows
        for verdict in (ALLOW, BLOCK)
        if row[verdict] >= least and row[verdict] / (row[ALLOW] + row[BLOCK]) >= min_confidence
    ]


def _worth_growing(parent: Row, rows: list[Row], least: float, min_confidence: float) -> list[tuple[Row, set[str]]]:
    """Of a combination's extensions by one token, those to extend again, and by which tokens.

    A token helps a verdict if it rules out rows of the other one; if it rules out all,
    that rule can't be bettered. Together tokens rule out at most the sum of what each
    does, and a combination is no purer than the purest pattern that holds it.
    """
    further: dict[str, set[str]] = defaultdict(set)
    for verdict, other in ((ALLOW, BLOCK), (BLOCK, ALLOW)):
        later: list[str] = []
        ruled_out = 0
        for row in sorted(rows, key=lambda r: r.token, reverse=True):
            if row[verdict] < least or not 0 < row[other] < parent[other]:
                continue
            best = row[verdict] / (row[verdict] + max(0, row[other] - ruled_out))
            if min(best, row[f"purest_{verdict}"]) >= min_confidence:
                further[row.token].update(later)
            later.append(row.token)
            ruled_out += parent[other] - row[other]
    return [(row, further[row.token]) for row in rows if further.get(row.token)]


def mined_verdict(tokens: Column, rules: list[tuple[frozenset, str, float]], default: str) -> Column:
    """Verdict of the most confident rule whose tokens all occur; block wins ties."""
    index = defaultdict(list)
    for i, (items, _, _) in enumerate(rules):
        for token in items:
            index[token].append(i)
    index = dict(index)

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            verdicts = []
            for url in batch:
                seen: dict[int, int] = defaultdict(int)
                for token in url:
                    for i in index.get(token, ()):
                        seen[i] += 1
                fitting = [(rules[i][2], rules[i][1] == BLOCK, rules[i][1]) for i, n in seen.items() if n == len(rules[i][0])]
                verdicts.append(max(fitting)[2] if fitting else default)
            yield pd.Series(verdicts, dtype=object)

    return F.pandas_udf(judge, "string")(tokens)


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    url: str = "url",
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    default: str = ALLOW,
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the given rule that decided, else null; then mined rules decide,
    or ``default`` where none fits. A null address has an empty host and path.
    Columns of those four names are replaced.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    parts = pages.select(host.alias("host"), path.alias("path"))
    decided = given_rule(F.col("host"), F.col("path"), rules)
    tokens = url_tokens(F.col("host"), F.col("path"))
    labelled = parts.select(tokens.alias("tokens"), decided["verdict"].alias("verdict")).where("verdict is not null")
    mined = mine_rules(labelled, min_support, min_confidence) if rules else []
    judged = pages.withColumns({"host": host, "path": path})
    decided = judged.withColumn("rule", given_rule(F.col("host"), F.col("path"), rules) if rules else F.lit(None).cast("struct<rule:string,verdict:string>"))
    return decided.withColumn("verdict", F.coalesce("rule.verdict", mined_verdict(tokens, mined, default))).withColumn("rule", F.col("rule.rule"))
