"""Quality rules as a short-circuit cascade ordered by what a sample says about cost and effect.

Each rule looks at one measure of a text and rejects or passes it. A text is rejected by the first
rule that objects, and later rules are not evaluated for it. Which rule comes first does not change
what is kept, only how much work is done: on a sample every rule is timed and its rejections are
recorded, then rules are picked one by one, each time the one with the most rejections per second
among the sampled texts that the rules before it let through.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiresight.llm.words import covered, window_hashes, word_bounds, word_hashes

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CONTINUATION = (np.arange(256) & 0xC0) == 0x80
_UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_LOWER = np.isin(np.arange(256), np.arange(ord("a"), ord("z") + 1))
REPEAT_WINDOW = 8


class Measures:
    """Measures of one text (UTF-8 bytes); each is computed once, when it is first asked for."""

    def __init__(self, data: bytes | None):
        self.data = data or b""

    @cached_property
    def _counts(self) -> np.ndarray:
        return np.bincount(np.frombuffer(self.data, np.uint8), minlength=256)

    @cached_property
    def n_words(self) -> int:
        return len(word_bounds(self.data)[0])

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        space = self._counts[[9, 10, 11, 12, 13, 32]].sum()
        return int(len(self.data) - self._counts[_CONTINUATION].sum() - space)

    @cached_property
    def n_symbols(self) -> int:
        return int(self._counts[_SYMBOL].sum())

    @cached_property
    def _lines(self) -> list[bytes]:
        return [line for line in self.data.split(b"\n") if line.strip()]

    @cached_property
    def n_lines(self) -> int:
        """Lines with a word."""
        return len(self._lines)

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        return len(self._lines) - len(set(self._lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in 8-word windows that occur twice or more in the text, the first one included."""
        windows = window_hashes(word_hashes(self.data), REPEAT_WINDOW)
        ordered = np.sort(windows)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(repeated):
            return 0
        starts = np.flatnonzero(np.isin(windows, repeated))
        return int(covered(starts, REPEAT_WINDOW, len(windows) + REPEAT_WINDOW - 1).sum())

    @cached_property
    def upper_share(self) -> float:
        """Share of capitals among the ASCII letters."""
        upper, lower = self._counts[_UPPER].sum(), self._counts[_LOWER].sum()
        return float(upper / max(1, upper + lower))


@dataclass(frozen=True)
class Rule:
    """A named test that rejects a text on its measures."""

    name: str
    rejects: Callable[[Measures], bool]


#: Texts too short to learn from, and texts that mostly repeat themselves.
BASE_RULES = (
    Rule("few_words", lambda m: m.n_words < 20),
    Rule("repeated_passages", lambda m: 100 * m.n_repeat_words > 30 * m.n_words),
)
#: The base rules with thresholds usual for web prose: symbols per word, repeated lines, word length, capitals.
PROSE_RULES = (
    *BASE_RULES,
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: 10 * m.n_dup_lines > 3 * m.n_lines),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("capitals", lambda m: m.upper_share > 0.5),
)


def _probe(rules: Sequence[Rule]) -> Callable[[pa.Array], pa.Array]:
    def probe(texts: pa.Array) -> pa.Array:
        out = []
        for data in texts.to_pylist():
            row = []
            for rule in rules:
                began = time.perf_counter_ns()
                row += [float(rule.rejects(Measures(data))), float(time.perf_counter_ns() - began)]
            out.append(row)
        return pa.array(out, pa.list_(pa.float64()))
    return probe


def order_rules(docs: DataFrame, rules: Sequence[Rule], text: str = "text", fraction: float = 0.02,
                sample_rows: int = 1000, seed: int = 7) -> list[Rule]:
    """``rules`` in the order in which a cascade should ask them.

    At most ``sample_rows`` of about ``fraction`` of the rows are looked at; an empty sample leaves the
    order as given.
    """
    probe = F.arrow_udf(_probe(rules), "array<double>")
    rows = (docs.select(F.col(text).cast("binary").alias("data")).sample(fraction, seed)
            .select(probe("data").alias("probe")).limit(sample_rows).collect())
    if not rows:
        return list(rules)
    found = np.array([r.probe for r in rows]).reshape(len(rows), len(rules), 2)
    rejected, cost = found[:, :, 0] > 0, found[:, :, 1].mean(axis=0) + 1
    left, alive, order = list(range(len(rules))), np.ones(len(rows), bool), []
    while left:
        # Without rejections left to win, the cheaper rule goes first.
        best = max(left, key=lambda i: (rejected[alive, i].sum() / cost[i], -cost[i]))
        order.append(best)
        left.remove(best)
        alive &= ~rejected[:, best]
    return [rules[i] for i in order]


def _cascade(rules: Sequence[Rule], measures: Sequence[str]) -> Callable[[Iterator[pa.Array]], pa.Array]:
    kind = pa.struct([("kept", pa.bool_()), ("rejected_by", pa.string()), *((m, pa.int64()) for m in measures)])

    def judge(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            found = Measures(text.as_py())
            name = next((rule.name for rule in rules if rule.rejects(found)), None)
            out.append({"kept": name is None, "rejected_by": name, **{m: getattr(found, m) for m in measures}})
        return pa.array(out, kind)
    return judge


def judge_texts(text: Column, rules: Sequence[Rule], measures: Sequence[str] = ()) -> Column:
    """A struct column: ``kept``, ``rejected_by`` (the rule, null if kept) and the ``measures`` asked for.

    Null texts count as empty. Rules are asked in the given order until one rejects; integer measures
    named in ``measures`` are returned for every text, rejected or not.
    """
    fields = ["kept boolean", "rejected_by string", *(f"{m} bigint" for m in measures)]
    return F.arrow_udf(_cascade(rules, measures), f"struct<{', '.join(fields)}>").asNondeterministic()(text.cast("binary"))


def apply_rules(docs: DataFrame, rules: Sequence[Rule] = PROSE_RULES, measures: Sequence[str] = (),
                text: str = "text") -> DataFrame:
    """``docs`` with a column ``quality`` (see :func:`judge_texts`), judged by the cascade in its best order.

    An existing column ``quality`` is replaced; every row stays, also repeated ones.
    """
    return docs.withColumn("quality", judge_texts(F.col(text), order_rules(docs, rules, text), measures))
