"""Mixing domains to target weights with soft membership. Tokens are what white space separates.

A classifier learnt from labelled rows gives each document a probability for each domain, so a
document counts towards every domain in part. Projected gradient descent then finds a rate for each
document, never below a given bound, such that the expected tokens of each domain meet their targets
in the least-squares sense. A step needs only the domain totals, one small distributed aggregation;
rates are an expression of a document's own probabilities and are never gathered.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.llm.language import LanguageModel, fit_on_table
from carepulse.session import saved


def membership(text: Column, model: LanguageModel) -> Column:
    """Struct (tokens, p): words of the text and its domain probabilities in the order of ``model.classes``."""
    @F.pandas_udf("tokens long, p array<double>")
    def measured(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"tokens": [len((t or "").encode().split()) for t in texts],
                             "p": list(model.posteriors(texts.tolist()).astype(float))})

    return measured(text)


def targets(totals: np.ndarray, classes: list[str], shares: dict[str, float]) -> np.ndarray:
    """Token target of each class: proportional to its share and large enough that no class with a share
    must shrink. A class that ``shares`` doesn't name keeps its tokens."""
    share = np.array([shares.get(c, np.nan) for c in classes])
    wanted = share > 0
    size = (totals[wanted] / share[wanted]).max(initial=0)
    return np.where(np.isnan(share), totals, np.nan_to_num(share) * size)


def stepped(steps: list[list[float]], least_rate: float, start: Column) -> Column:
    """``start``, a struct (rate, before, origin), after ``steps`` on a row with probabilities ``p``.

    A step is its momentum, followed by the move for each domain. It goes from ``origin``, the rate carried
    on by the momentum, and never below ``least_rate``; ``before`` is the rate ahead of the step. The steps
    are one array, so the expression stays the same size however many there are.
    """
    if not steps:
        return start

    def taken(state: Column, step: Column) -> Column:
        origin = state["rate"] + step[0] * (state["rate"] - state["before"])
        move = sum(F.col("p")[i] * step[i + 1] for i in range(len(steps[0]) - 1))
        return F.struct(F.greatest(F.lit(float(least_rate)), origin - move).alias("rate"),
                        state["rate"].alias("before"), origin.alias("origin"))

    return F.aggregate(F.lit(steps), start, taken)


def fit_rates(rows: DataFrame, classes: list[str], shares: dict[str, float], least_rate: float = 0.0,
              tolerance: float = 1e-3, flat: float = 1e-5, save_every: int = 10) -> Column:
    """The rate of a row of ``rows`` (tokens, p) as an expression over its columns.

    Starting from rate 1, each step moves along the gradient of the squared miss, measured in the scale
    of the domains' own spread so that a full step is right wherever no rate meets the bound, and
    projects back. Where many rates meet the bound such steps are short, so they carry momentum, which
    is dropped whenever it points uphill. The fit ends when the miss is below ``tolerance`` of the tokens,
    or when the projected gradient moves less than ``flat`` of them, as happens at the best rates when the
    bound keeps a target out of reach. Rates so far are saved every ``save_every`` steps, so a step costs
    the same late as early. Documents without tokens keep a rate like any other; with no rows the rate is 1.
    """
    k = range(len(classes))
    p = [F.col("p")[i] for i in k]
    first = rows.select(*[F.sum(F.col("tokens") * p[i] * p[j]).alias(f"m{i}_{j}") for i in k for j in k],
                        *[F.sum(F.col("tokens") * p[i]).alias(f"t{i}") for i in k]).first()
    if first[0] is None:
        return F.lit(1.0)
    spread = np.linalg.pinv(np.array(first[:len(k) ** 2], float).reshape(len(k), len(k)), rcond=1e-9)
    totals = before = np.array(first[len(k) ** 2:], float)
    target = targets(totals, classes, shares)
    size = max(target.sum(), 1)
    ones = F.struct(*[F.lit(1.0).alias(name) for name in ("rate", "before", "origin")])
    at, steps, saved_steps, pace = rows.select("tokens", "p", ones.alias("s")), [], 0, 1.0
    moved = np.inf
    while np.abs(totals - target).sum() >= tolerance * size and moved >= flat * size:
        pace, last = (1 + np.sqrt(1 + 4 * pace ** 2)) / 2, pace
        momentum = (last - 1) / pace
        miss = totals + momentum * (totals - before) - target
        steps.append([float(momentum), *(spread @ miss).tolist()])
        now = at.select("tokens", "p", stepped(steps[saved_steps:], least_rate, F.col("s")).alias("s"))
        if len(steps) - saved_steps == save_every:
            now = at = saved(now, "rates")
            saved_steps = len(steps)
        back = F.col("s.origin") - F.col("s.rate")
        *sums, moved, uphill = now.select(
            *[F.sum(F.col("tokens") * p[i] * F.col("s.rate")) for i in k], F.sum(F.col("tokens") * F.abs(back)),
            F.sum(F.col("tokens") * back * (F.col("s.rate") - F.col("s.before")))).first()
        before, totals = totals, np.array(sums, float)
        if uphill > 0:
            pace = 1.0
    return stepped(steps, least_rate, ones)["rate"]


def copies(rate: Column, key: Column) -> Column:
    """Whole copies of a document: its rate rounded up or down by a hash of ``key``, right on average."""
    share = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    return F.floor(rate + share).cast("int")


def document_rates(docs: DataFrame, shares: dict[str, float], domain_col: str = "lang", id_col: str = "doc_id",
                   text_col: str = "text", least_rate: float = 0.0, train_rows: int = 2000) -> DataFrame:
    """(id, tokens, domains, rate, copies) for every row; ``domains`` maps each domain to its probability.

    ``shares`` gives the wanted token share of each domain in ``domain_col``, whose non-null values label
    the rows that the classifier learns from (about ``train_rows`` of them). A null text has no tokens.
    """
    if docs.isEmpty():
        return docs.select(F.col(id_col), F.lit(0).cast("long").alias("tokens"),
                           F.lit(None).cast("map<string, double>").alias("domains"),
                           F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    model = fit_on_table(docs, domain_col, text_col, train_rows)
    rows = saved(docs.select(F.col(id_col).alias("id"), membership(F.col(text_col), model).alias("m"))
                 .select("id", "m.*"), "memberships")
    rate = fit_rates(rows, model.classes, shares, least_rate)
    names = F.array(*[F.lit(c) for c in model.classes])
    return rows.select(F.col("id").alias(id_col), "tokens", F.map_from_arrays(names, "p").alias("domains"),
                       rate.alias("rate"), copies(rate, F.col("id")).alias("copies"))


def mix(docs: DataFrame, shares: dict[str, float], domain_col: str = "lang", id_col: str = "doc_id",
        text_col: str = "text", least_rate: float = 1.0, train_rows: int = 2000) -> DataFrame:
    """``docs`` with each row repeated as often as its rate says, columns as they were.

    With ``least_rate`` 1 every document stays and scarce domains are repeated; with 0 documents of
    domains that have too much can go. An empty table stays empty.
    """
    if docs.isEmpty():
        return docs
    model = fit_on_table(docs, domain_col, text_col, train_rows)
    rows = saved(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                             membership(F.col(text_col), model).alias("m")).select("row", "m.*"), "memberships")
    times = copies(fit_rates(rows, model.classes, shares, least_rate), F.col("row")[id_col])
    return rows.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")
