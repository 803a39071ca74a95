"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for the rest.

Tokens of a secret's shape are tagged as begin, inside or outside.  Their
features are the shape, the words before and after, and the kind of file the
text looks like.  Any other token is outside by definition and cuts the
chain, so Viterbi decoding of each run is exact for the whole text.  The
field learns from a bounded sample in which the fixed patterns are the labels.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")

ASSIGNED = ("passw", "secret", "token", "api")  # every assigned name holds one of these
SHORTEST = 16
TOKEN_CHARACTER = np.array([chr(c) in string.ascii_letters + string.digits + "+/_=-" for c in range(128)] + [False])
SECRET_SHAPE = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])", re.ASCII)
BEFORE, AFTER = re.compile(r"[A-Za-z_]+"), re.compile(r"[^\sA-Za-z0-9]")
BEGIN, INSIDE, OUTSIDE = range(3)
FEATURES = 4096


def long_runs(text: str) -> list[tuple[int, int]]:
    """Start and end of all runs of at least ``SHORTEST`` token characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    breaks = np.flatnonzero(~TOKEN_CHARACTER[np.minimum(codes, 128)])
    edges = np.concatenate([[-1], breaks, [len(codes)]])
    found = np.flatnonzero(np.diff(edges) > SHORTEST)
    return list(zip((edges[found] + 1).tolist(), edges[found + 1].tolist()))


def fixed_spans(text: str, runs: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of the fixed patterns' matches, in order.

    Access keys and hex strings are longer than ``SHORTEST``, so they lie in the ``long_runs``.
    """
    lower, spans = text.lower(), []
    if any(name in lower for name in ASSIGNED):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    for start, end in runs:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text, start, end) if len(m[0]) >= 20]
        spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text, start, end)]
    return sorted(spans)


def _feature(name: str) -> int:
    return zlib.crc32(name.encode("utf-8")) % FEATURES


def file_kind(text: str) -> str:
    """What the text's marks make it look like: markup, code or prose."""
    marks = sum(text.count(c) for c in "{};=")
    return "markup" if text.count("</") > 2 else "code" if marks * 50 > len(text) else "prose"


def candidate_runs(text: str, tokens: list[tuple[int, int]]) -> list[list[tuple[int, int, list[int]]]]:
    """Secret-shaped ones of the ``tokens`` in runs with at most one character between them: start, end, features."""
    runs, last, kind = [], None, None
    for start, end in tokens:
        token = text[start:end]
        if not SECRET_SHAPE.match(token):
            continue
        kind = kind or file_kind(text)
        before = BEFORE.findall(text[max(0, start - 24) : start])
        after = AFTER.match(text[end : end + 1])
        digits = sum(c.isdigit() for c in token) / len(token)
        counts = np.unique(list(token), return_counts=True)[1] / len(token)
        entropy = -float((counts * np.log2(counts)).sum())
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:])) / len(token)
        names = [
            "bias",
            f"file={kind}",
            f"before={before[-1].lower() if before else ''}",
            f"after={after[0] if after else ''}",
            f"length={min(len(token) // 8, 8)}",
            f"digits={math.floor(digits * 5)}",
            f"entropy={math.floor(entropy * 2)}",
            f"changes={math.floor(changes * 6)}",
            f"cases={token != token.lower()}{token != token.upper()}",
            f"marks={'/' in token}{'-' in token}{'_' in token}",
        ]
        item = (start, end, [_feature(n) for n in names])
        if last is not None and start - last <= 1:
            runs[-1].append(item)
        else:
            runs.append([item])
        last = end
    return runs


@dataclass
class SecretField:
    """Weights of the field: per feature and tag, and between neighbouring tags."""

    emission: np.ndarray
    transition: np.ndarray

    def scores(self, run) -> np.ndarray:
        return np.array([self.emission[features].sum(axis=0) for _, _, features in run])

    def decode(self, run) -> list[int]:
        """The best tags of a run by Viterbi; a run cannot start inside a secret."""
        scores = self.scores(run)
        best, back = scores[0] + np.array([0, -1e9, 0]), []
        for score in scores[1:]:
            options = best[:, None] + self.transition
            back.append(options.argmax(axis=0))
            best = options.max(axis=0) + score
        tags = [int(best.argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def expectations(self, run) -> tuple[np.ndarray, np.ndarray]:
        """Tag and tag-pair probabilities by the forward-backward algorithm."""
        scores = self.scores(run)
        n = len(run)
        ahead, behind = np.zeros((n, 3)), np.zeros((n, 3))
        ahead[0] = scores[0] + np.array([0, -1e9, 0])
        for i in range(1, n):
            ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, None] + self.transition, axis=0) + scores[i]
        for i in range(n - 2, -1, -1):
            behind[i] = np.logaddexp.reduce(self.transition + scores[i + 1] + behind[i + 1], axis=1)
        total = np.logaddexp.reduce(ahead[-1])
        pairs = np.zeros((3, 3))
        for i in range(1, n):
            pairs += np.exp(ahead[i - 1][:, None] + self.transition + scores[i] + behind[i] - total)
        return np.exp(ahead + behind - total), pairs


def run_tags(run, secrets: list[tuple[int, int, int]]) -> list[int]:
    """Tags of a run under known secrets: the first token inside one begins it."""
    tags, current = [], None
    for start, end, _ in run:
        inside = next((s for s in secrets if s[0] < end and start < s[2]), None)
        tags.append(OUTSIDE if inside is None else INSIDE if inside == current else BEGIN)
        current = inside
    return tags


def train_field(texts: list[str], epochs: int = 8, rate: float = 0.2) -> SecretField | None:
    """A field fitted by stochastic gradient ascent; none if the texts hold no known secret."""
    examples = []
    for text in texts:
        tokens = long_runs(text)
        secrets = fixed_spans(text, tokens)
        examples.extend((run, run_tags(run, secrets)) for run in candidate_runs(text, tokens))
    if not any(BEGIN in tags for _, tags in examples):
        return None
    field = SecretField(np.zeros((FEATURES, 3)), np.array([[0, 0, 0], [0, 0, 0], [0, -1e9, 0]], float))
    # Without known secrets to contrast with, a token stays outside.
    field.emission[_feature("bias"), OUTSIDE] = 1.0
    rng = np.random.default_rng(5)
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for n in rng.permutation(len(examples)):
            run, tags = examples[n]
            single, pairs = field.expectations(run)
            for (_, _, features), tag, p in zip(run, tags, single):
                gain = -p
                gain[tag] += 1
                np.add.at(field.emission, features, step * gain)
            for a, b in zip(tags, tags[1:]):
                pairs[a, b] -= 1
            field.transition -= step * pairs
    return field


def excerpts(text: str, most: int = 20) -> list[str]:
    """Surroundings of the secret-shaped tokens; their number and length bound what a very long text adds."""
    shaped = [(s, e) for s, e in long_runs(text) if SECRET_SHAPE.match(text, s, e)]
    return [text[max(0, s - 60) : min(e, s + 400) + 20] for s, e in shaped[:most]]


def fit_secret_field(docs: DataFrame, sample_rows: int = 2000) -> SecretField | None:
    """Train on at most ``sample_rows`` texts that hold a secret-shaped token, drawn by a hash of the text."""

    @F.pandas_udf("array<string>")
    def around(texts: pd.Series) -> pd.Series:
        return pd.Series([excerpts(t) for t in texts], dtype=object)

    # Marked as nondeterministic, the function is not run a second time for the filter on its result.
    found = around.asNondeterministic()(F.coalesce("text", F.lit("")))
    shaped = docs.select(F.xxhash64("text").alias("draw"), found.alias("excerpts"))
    sample = shaped.filter(F.size("excerpts") > 0).orderBy("draw").limit(sample_rows)
    return train_field([e for row in sample.collect() for e in row["excerpts"]])


def all_spans(text: str, field: SecretField | None) -> list[tuple[int, int, int]]:
    """Fixed matches plus tagged secrets that overlap none of them, in order."""
    tokens = long_runs(text)
    fixed = fixed_spans(text, tokens)
    if field is None:
        return fixed
    found = []
    for run in candidate_runs(text, tokens):
        for (start, end, _), tag in zip(run, field.decode(run)):
            if tag == BEGIN:
                found.append([start, 3, end])
            elif tag == INSIDE:
                found[-1][2] = end
    taken = np.zeros(len(text) + 1, bool) if found and fixed else None
    if taken is not None:
        for start, _, end in fixed:
            taken[start:end] = True
        found = [s for s in found if not taken[s[0] : s[2]].any()]
    return sorted([*fixed, *map(tuple, found)])


def find_secrets(docs: DataFrame, field: SecretField | None) -> DataFrame:
    """``docs`` with ``secrets``, an array of ``kind, start, end`` in code points by start.

    Null and empty texts have none; all rows and columns are kept.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in all_spans(t, field)] for t in texts], dtype=object)

    return docs.withColumn("secrets", spans(F.coalesce("text", F.lit(""))))


def redact_secrets(docs: DataFrame, field: SecretField | None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping ones become one mark."""

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            parts, at = [], 0
            for start, _, end in all_spans(text, field) if text is not None else []:
                if start >= at:
                    parts += [text[at:start], mark]
                at = max(at, end)
            out.append(text if not parts else "".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    return docs.withColumn("text", redact("text"))
