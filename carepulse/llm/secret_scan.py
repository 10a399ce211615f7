"""Secrets in text, found through a trigram index.

Each rule is a regular expression. The trigrams that any match must contain form a Boolean query; the
index lists, for every such trigram, the documents that hold it. Only documents that answer a rule's
query are searched with its expression. A rule without mandatory trigrams searches every document.
Everything runs in Spark SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.llm.rows import row_key, text_digest
from carepulse.session import saved


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
]
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    # A start without the rest is passed over whole, with an empty group, so no part of it is tried again.
    Rule("web_token", r"(eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+)|eyJ[A-Za-z0-9_-]*+", 1),
    Rule("cloud_api_key", r"AIza[A-Za-z0-9_-]{35}"),
]


def trigram_query(pattern: str, most: int = 64) -> list[set[str]] | None:
    """Sets of lower-case trigrams; every match holds all trigrams of at least one set.

    None if some match may hold none, or if the expression has more than ``most`` alternatives.
    """
    branches = _literals(regex_parser.parse(pattern), most)
    query = [{run[i:i + 3] for run in branch for i in range(len(run) - 2)} for branch in branches]
    fewest = [a for i, a in enumerate(query) if not any(b < a or b == a and j < i for j, b in enumerate(query))]
    return fewest if all(fewest) and len(fewest) <= most else None


def _literals(parsed, most: int) -> list[tuple[str, ...]]:
    """For each alternative, the runs of literal text that a match must contain, in order."""
    done: list[tuple[str, ...]] = [("",)]
    for name, value in parsed:
        kind = str(name)
        gap = [("", "")]
        if kind == "LITERAL":
            parts = [(chr(value).lower(),)]
        elif kind == "IN" and all(str(n) == "LITERAL" for n, _ in value):
            parts = [(chr(v).lower(),) for _, v in value]
        elif kind == "SUBPATTERN":
            parts = _literals(value[-1], most)
        elif kind == "BRANCH":
            parts = [x for branch in value[1] for x in _literals(branch, most)]
        elif kind == "MAX_REPEAT" and value[:2] == (0, 1):
            parts = [("",), *_literals(value[2], most)]
        elif kind == "MAX_REPEAT" and value[0] > 0:
            parts = [(*x, "") for x in _literals(value[2], most)]
        else:
            parts = gap
        if len(done) * len(parts) > most:
            parts = gap
        done = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(done, parts)]
    return done


def find_secrets(docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) for every row: spans are (start, rule, end, kind) in code points, by start and then rule.

    Matches of one rule are leftmost and don't overlap. A null or empty text has none. Rows that agree in
    id and text have the same spans. An empty table gives an empty result.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    keyed = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        row_key(F.col(id_col), text_digest(F.col(text_col))).alias("key"))
    candidates = _candidates(build_index(keyed, queries), queries)
    searched = keyed.join(candidates, "key", "left").select("key", "text", "kinds")
    full = [rule.kind for rule in rules if queries[rule.kind] is None]
    found = searched.select("key", F.explode(F.filter(F.array(*[
        F.when(F.lit(rule.kind in full) | F.array_contains("kinds", rule.kind), _matches(F.col("text"), rule, i))
        for i, rule in enumerate(rules)]), lambda m: F.size(m["gaps"]) > 1)).alias("m"))
    each = found.distinct().select("key", "m.rule", "m.kind", F.posexplode(F.arrays_zip("m.gaps", "m.lengths", "m.values")))
    through = Window.partitionBy("key", "rule").orderBy("pos")
    least = F.element_at(F.array(*[F.lit(r.least) for r in rules]), F.col("rule") + 1)
    spans = (
        each.select("key", "rule", "kind", F.col("col.lengths").alias("length"), F.col("col.values").alias("value"),
                    F.sum(F.col("col.gaps") + F.coalesce("col.lengths", F.lit(0))).over(through).alias("end"))
        .filter(F.col("value") >= least)
        .groupBy("key").agg(F.sort_array(F.collect_list(F.struct(
            (F.col("end") - F.col("length")).alias("start"), "rule", "end", "kind"))).alias("spans"))
    )
    return keyed.select("id", "key").join(spans, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def build_index(keyed: DataFrame, queries: dict[str, list[set[str]] | None]) -> DataFrame:
    """Postings (trigram, key) of the trigrams that some rule asks for, in lower-cased text."""
    asked = sorted({t for query in queries.values() for branch in query or [] for t in branch})
    lower = keyed.select("key", F.lower("text").alias("text"))
    held = F.filter(F.array(*[F.lit(t) for t in asked]).cast("array<string>"), lambda t: F.contains(F.col("text"), t))
    return saved(lower.select(F.explode(held).alias("trigram"), "key"), "trigram_index")


def _candidates(postings: DataFrame, queries: dict[str, list[set[str]] | None]) -> DataFrame:
    """(key, kinds): for each document, the kinds whose query it answers."""
    def answers(query: list[set[str]]) -> Column:
        any_branch = F.lit(False)
        for branch in query:
            wanted = F.array(*[F.lit(t) for t in sorted(branch)])
            any_branch |= F.size(F.array_intersect(wanted, F.col("held"))) == len(branch)
        return any_branch

    kinds = F.array_compact(F.array(*[F.when(answers(query), F.lit(kind)) for kind, query in queries.items() if query]))
    return (postings.groupBy("key").agg(F.collect_set("trigram").alias("held"))
            .select("key", kinds.cast("array<string>").alias("kinds")).filter(F.size("kinds") > 0))


def _matches(text: Column, rule: Rule, number: int) -> Column:
    """Lengths of the text before, between and after the matches, of the matches, and of their values."""
    def lengths(strings: Column) -> Column:
        return F.transform(strings, F.char_length)

    whole = lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)))
    value = lengths(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))) if rule.group else whole
    return F.struct(F.lit(number).alias("rule"), F.lit(rule.kind).alias("kind"),
                    lengths(F.split(text, rule.pattern, -1)).alias("gaps"), whole.alias("lengths"), value.alias("values"))
