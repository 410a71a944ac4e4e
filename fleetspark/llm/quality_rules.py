"""Quality rules: per-document text statistics, fixed base limits, and rejection of
multivariate outliers among the documents of the same language and source.

Each document's statistics become a vector (word length, symbols per word, share of
repeated lines, share of repeated words). For every language and source a minimum
covariance determinant (MCD) estimate gives the centre and spread of the most
concentrated three quarters of its documents, so junk does not distort what it is
judged by; documents at a large Mahalanobis distance are rejected.

The fit sees every document: vectors are rounded to a fixed grid and counted, which
leaves a table per group whose size depends on the grid alone, and the MCD search
runs on those weighted cells. A source that holds most of the corpus is thereby no
larger a task than any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.texts import split_words, unused_name, window_hashes, word_hashes
from fleetspark.operators.joins import fits_broadcast

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
SYMBOLS = b"#*$%&|<>"
#: Vector components with the grid step of each.
GRID_STEPS = {"word_length": 0.25, "symbols": 0.05, "dup_lines": 0.025, "repeat_words": 0.025}
#: Spread added to each component, so that a statistic that is constant in a group
#: tolerates small changes. Six times as much is an outlier on its own, which for
#: repeated words is well below the base limit.
LEAST_SPREAD = {"word_length": 0.25, "symbols": 0.05, "dup_lines": 0.05, "repeat_words": 0.05}
GRID_LEVELS = 40
#: Share of a group's documents that the MCD estimate rests on.
CORE_SHARE = 0.75
#: How much wider the whole group spreads than its core, for normal data with four components.
CORE_TO_WHOLE = 1.487
#: Groups with fewer documents are judged by their whole language, or by the whole corpus.
MIN_GROUP = 200
#: Squared Mahalanobis distance from which a document is an outlier (the chi-square
#: quantile with four degrees of freedom at 1 - 1e-6).
MAX_DISTANCE = 33.4
#: Estimates (about 300 bytes each) that are sent to the documents; with more, the join shuffles.
MAX_BROADCAST = 100_000

_NOT_SYMBOLS = bytes(b for b in range(256) if b not in SYMBOLS)
_CONTINUATION = bytes(range(0x80, 0xC0))


def _repeat_words(words: list[bytes]) -> int:
    """Words covered by three-word windows that occur at least twice."""
    windows = window_hashes(word_hashes(words), 3)
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.flatnonzero(counts[inverse] > 1)
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[repeated + k] = True
    return int(covered.sum())


def measure(text: bytes | None) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one UTF-8 text; zeros for a null text."""
    words = split_words(text)
    if not words:
        return (0,) * len(STATISTICS)
    lines = [line for line in text.split(b"\n") if line.split()]
    return (
        len(words),
        sum(map(len, words)) - len(text) + len(text.translate(None, _CONTINUATION)),
        len(text.translate(None, _NOT_SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeat_words(words) if len(words) > 3 else 0,
        len(lines),
    )


def _measure_all(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(text.as_py()) for text in texts], np.int64).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names=list(STATISTICS))


def text_statistics(text: Column) -> Column:
    """A struct of ``STATISTICS`` for a text column."""
    kind = "struct<" + ",".join(f"{name}:bigint" for name in STATISTICS) + ">"
    # Declared nondeterministic so that Spark computes it once, not again for each filter on its fields.
    return F.arrow_udf(_measure_all, kind).asNondeterministic()(text.cast("binary"))


def base_failed(stats: Column) -> Column:
    """Too short, or more than half of the words lie in repeated phrases."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def _levels(stats: Column) -> Column:
    """The document's vector in grid steps, each component capped at the grid's end."""
    words, lines = F.greatest(stats["n_words"], F.lit(1)), F.greatest(stats["n_lines"], F.lit(1))
    values = {
        "word_length": stats["word_chars"] / words,
        "symbols": F.sqrt(stats["n_symbols"] / words) / 2,
        "dup_lines": stats["n_dup_lines"] / lines,
        "repeat_words": stats["n_repeat_words"] / words,
    }
    return F.array(*(F.least(F.round(values[name] / step), F.lit(float(GRID_LEVELS))) for name, step in GRID_STEPS.items()))


def mcd(cells: np.ndarray, weights: np.ndarray, core_share: float = CORE_SHARE) -> tuple[np.ndarray, np.ndarray]:
    """Centre and inverse covariance of the weighted core of ``cells`` with the
    smallest covariance determinant, by concentration steps from several starts.

    ``LEAST_SPREAD`` is added to every component, which also keeps the covariance
    invertible when components are constant."""
    need = core_share * weights.sum()
    scale = np.diag([(LEAST_SPREAD[name] / step) ** 2 for name, step in GRID_STEPS.items()])

    def estimate(index: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        centre = np.average(cells[index], axis=0, weights=weight)
        off = cells[index] - centre
        return centre, CORE_TO_WHOLE * (off * weight[:, None]).T @ off / weight.sum() + scale

    order = np.argsort(cells, axis=0, kind="stable")
    total = np.cumsum(weights[order], axis=0)
    median = cells[[order[np.searchsorted(total[:, j], total[-1, j] / 2), j] for j in range(cells.shape[1])], range(cells.shape[1])]
    heaviest = cells[np.argmax(weights)]
    best = None
    for centre in (median, heaviest, np.average(cells, axis=0, weights=weights)):
        precision, last = np.linalg.inv(scale), np.inf
        for _ in range(50):
            off = cells - centre
            nearest = np.argsort(np.einsum("ij,jk,ik->i", off, precision, off), kind="stable")
            reached = np.cumsum(weights[nearest])
            core = nearest[: np.searchsorted(reached, need) + 1]
            weight = weights[core].astype(float)
            weight[-1] -= max(0.0, weight.sum() - need)  # of the last cell only what completes the core
            centre, covariance = estimate(core, weight)
            precision, size = np.linalg.inv(covariance), np.linalg.det(covariance)
            if size >= last * (1 - 1e-9):
                break
            last = size
        if best is None or last < best[0]:
            best = last, centre, precision
    return best[1], best[2]


def _fit_group(group: pd.DataFrame) -> pd.DataFrame:
    centre, precision = mcd(np.array(group["levels"].tolist()), group["documents"].to_numpy())
    return pd.DataFrame({"scope": [group["scope"].iloc[0]], "centre": [centre.tolist()], "precision": [precision.ravel().tolist()]})


def fit_estimates(stats: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """``lang, source, centre, precision`` for each pair in ``stats`` (columns lang,
    source, stats) with documents that pass the base limits; only those count. A pair
    with fewer than ``min_group`` of them uses the estimate of all documents of its
    language, and that of the whole corpus if the language has fewer too."""
    cells = (stats.filter(~base_failed(F.col("stats"))).groupBy("lang", "source", _levels(F.col("stats")).alias("levels"))
             .agg(F.count(F.lit(1)).alias("documents")))
    cells = cells.checkpoint()  # a small table of counts, read for the group sizes and again for the fit
    none = F.lit(None).cast("string")
    scope = lambda rank, lang, source: F.struct(F.lit(rank).alias("rank"), lang.alias("lang"), source.alias("source"))
    scopes = F.explode(F.array(scope(0, none, none), scope(1, F.col("lang"), none), scope(2, F.col("lang"), F.col("source")))).alias("scope")
    sizes = cells.groupBy("lang", "source").agg(F.sum("documents").alias("documents")).select("lang", "source", "documents", scopes)
    large = sizes.groupBy("scope").agg(F.sum("documents").alias("n")).filter((F.col("n") >= min_group) | (F.col("scope.rank") == 0)).drop("n")
    narrowest = sizes.join(large, "scope").groupBy("lang", "source").agg(F.max("scope").alias("scope")).checkpoint()
    fits = (cells.select("levels", "documents", scopes).join(narrowest.select("scope").distinct(), "scope")
            .groupBy("scope", "levels").agg(F.sum("documents").alias("documents"))
            .groupBy("scope").applyInPandas(_fit_group, "scope struct<rank:int,lang:string,source:string>, centre array<double>, precision array<double>"))
    return narrowest.join(fits, "scope").select("lang", "source", "centre", "precision")


def _distance(levels: Column, centre: Column, precision: Column) -> Column:
    """Squared Mahalanobis distance."""
    n = len(GRID_STEPS)
    off = [levels[i] - centre[i] for i in range(n)]
    return sum(off[i] * off[j] * precision[i * n + j] for i in range(n) for j in range(n))


def judge(docs: DataFrame, estimates: DataFrame, stats: str, kept: str, failed: str) -> DataFrame:
    """Add the booleans ``failed`` (base limits) and ``kept`` to ``docs``, whose
    column ``stats`` holds the statistics. Rows meet the small table of estimates;
    their texts move only if that table is too large to broadcast."""
    names = {c: unused_name(docs, f"estimate_{c}") for c in estimates.columns}
    renamed = estimates.select(*(F.col(c).alias(name) for c, name in names.items()))
    joined = docs.join(renamed, docs["lang"].eqNullSafe(renamed[names["lang"]]) & docs["source"].eqNullSafe(renamed[names["source"]]), "left")
    distance = _distance(_levels(F.col(stats)), F.col(names["centre"]), F.col(names["precision"]))
    return (joined.withColumn(failed, base_failed(F.col(stats)))
            .withColumn(kept, ~F.col(failed) & (F.coalesce(distance, F.lit(0.0)) < MAX_DISTANCE)).drop(*names.values()))


def assess(docs: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per document: doc_id, the statistics, base_failed and kept.

    Null and empty texts have no words, so they fail the base limits. Null
    languages and sources form groups of their own. Repeated rows are judged alike,
    each for itself; an empty table gives an empty result; other columns are ignored."""
    stats = docs.select("doc_id", "lang", "source", text_statistics(F.col("text")).alias("stats")).checkpoint()
    judged = judge(stats, fit_estimates(stats, min_group), "stats", "kept", "base_failed")
    return judged.select("doc_id", *(F.col("stats")[name].alias(name) for name in STATISTICS[:-1]), "base_failed", "kept")


def keep_good(docs: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged. Texts are
    measured once for the estimates and once more as they are filtered, which
    costs less than moving them to a join."""
    name = unused_name(docs, "text_stats")
    measured = lambda df: df.withColumn(name, text_statistics(F.col("text")))
    estimates = fit_estimates(measured(docs).select("lang", "source", F.col(name).alias("stats")), min_group).checkpoint()
    if fits_broadcast(estimates, MAX_BROADCAST):
        estimates = F.broadcast(estimates)
    kept, failed = unused_name(docs, "is_kept"), unused_name(docs, "has_failed")
    return judge(measured(docs), estimates, name, kept, failed).filter(F.col(kept)).select(*docs.columns)
