"""Find abusive documents by a lexicon that tolerates misspelling and looks at the words around a hit.

The lexicon is learned from labelled documents: word beginnings that are typical of toxic texts. Its
trie is intersected with Levenshtein automata of one edit and turned into a single deterministic
automaton over bytes, which a task runs over all words of a block in step. Each hit is then weighed
by its context: reported or quoted words count less than words used on someone.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyway.llm.blocks import split_blocks, utf8
from keyway.llm.samples import drop_near_copies, held_out, labelled_sample

# Word bytes: ASCII letters and digits and everything outside ASCII.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
WORD = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")
# Words near a hit that report speech, and words that address someone.
REPORTING = frozenset("said says say wrote writes called quote quoted quotes term word words insult slur reads".split())
ADDRESSING = frozenset("you your yours youre u ur".split())
FEATURES = ("exact", "misspelled", "quoted", "density")


@dataclass(frozen=True)
class Term:
    """A lexicon entry: the start of a word, or a whole word.

    ``slack`` says which misspelling is tolerated: 0 none, 1 one edit behind the first letter, 2 one edit
    anywhere.
    """

    text: str
    whole: bool
    slack: int


@dataclass(frozen=True)
class Automaton:
    """``step[state, letter[byte]]`` is the next state; ``label`` is 0 for no hit, 1 for an exact and
    2 for a misspelled one; in a ``final`` state further bytes change nothing."""

    letter: np.ndarray
    step: np.ndarray
    label: np.ndarray
    final: np.ndarray


def build_automaton(terms: Sequence[Term]) -> Automaton:
    """Intersects the lexicon's trie with Levenshtein automata and makes the result deterministic.

    An edit inserts, leaves out or replaces a byte, or swaps two neighbours. A state of the search is a
    set of (trie node, byte still owed by a swap or -1) with the slack that each has used: an edit at the
    first byte uses 2, any other 1, and only one is made. An empty lexicon gives an automaton without hits.
    """
    nodes: list[dict[int, int]] = [{}]
    slack, ends = [0], [None]
    for term in terms:
        at = 0
        slack[0] = max(slack[0], term.slack)
        for b in term.text.encode():
            if b not in nodes[at]:
                nodes[at][b] = len(nodes)
                nodes.append({})
                slack.append(0)
                ends.append(None)
            at = nodes[at][b]
            slack[at] = max(slack[at], term.slack)
        ends[at] = term
    letters = sorted({b for node in nodes for b in node})
    letter = np.zeros(256, np.int64)
    letter[letters] = np.arange(1, len(letters) + 1)

    def after(state: frozenset[tuple[int, int, int]], b: int) -> frozenset[tuple[int, int, int]]:
        best: dict[tuple[int, int], int] = {}

        def reach(at: int, owed: int, used: int) -> None:
            if used <= slack[at]:
                best[at, owed] = min(used, best.get((at, owed), used))

        for at, owed, used in state:
            if owed >= 0:
                if owed == b:
                    reach(at, -1, used)
                continue
            end = ends[at]
            if end is not None and not end.whole and used <= end.slack:
                reach(at, -1, used)
            if b in nodes[at]:
                reach(nodes[at][b], -1, used)
            if used:
                continue
            edit = 1 if at else 2
            reach(at, -1, edit)
            for c, to in nodes[at].items():
                reach(to, -1, edit)
                if b in nodes[to]:
                    reach(nodes[to][b], -1, edit)  # c is left out
                    reach(nodes[to][b], c, edit)  # c follows b
        return frozenset((at, owed, used) for (at, owed), used in best.items())

    def label_of(state: frozenset[tuple[int, int, int]]) -> int:
        found = [0 if used else 1 for at, owed, used in state if owed < 0 and ends[at] and used <= ends[at].slack]
        last = any(
            ends[to] and ends[to].slack >= (1 if at else 2)
            for at, owed, used in state
            if owed < 0 and not used
            for to in nodes[at].values()
        )  # the term's last byte is left out
        return 1 if 1 in found else 2 if found or last else 0

    start = frozenset({(0, -1, 0)})
    known, todo, step = {frozenset(): 0, start: 1}, deque([start]), [[0] * (len(letters) + 1)]
    order = [frozenset(), start]
    while todo:
        state = todo.popleft()
        row = []
        for b in (-1, *letters):
            to = after(state, b)
            if to not in known:
                known[to] = len(order)
                order.append(to)
                todo.append(to)
            row.append(known[to])
        step.append(row)
    table = np.array(step, np.int32)
    return Automaton(letter, table, np.array([label_of(state) for state in order], np.int8), (table == np.arange(len(table))[:, None]).all(1))


def run_automaton(machine: Automaton, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The label of every word ``data[start:end]``; words leave the run once their label is settled."""
    state = np.ones(len(start), np.int32)
    letters = machine.letter[data].astype(np.int32)
    width = machine.step.shape[1]
    flat = machine.step.ravel()
    active, at = np.arange(len(start)), start.copy()
    while len(active):
        now = flat[state[active] * width + letters[at]]
        state[active] = now
        at = at + 1
        on = (at < end[active]) & ~machine.final[now]
        active, at = active[on], at[on]
    return machine.label[state]


def _letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte ranges of the runs of letters and digits; none crosses the end of a text."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = _LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def is_quoted(before: str, after: str, window: int = 5) -> bool:
    """Whether a hit between two pieces of its line is reported rather than meant.

    It is when quotation marks enclose it, or when more of the ``window`` words around it report
    speech than address someone.
    """
    opened = before.count('"') % 2 == 1 or before.count("“") > before.count("”") or before.count("«") > before.count("»")
    if opened and re.search('["”»]', after):
        return True
    near = WORD.findall(before.lower())[-window:] + WORD.findall(after.lower())[:window]
    return sum(w in REPORTING for w in near) > sum(w in ADDRESSING for w in near)


def hit_features(texts: pa.Array, machine: Automaton, reach: int = 400) -> np.ndarray:
    """Per text the values named in ``FEATURES``; ``reach`` bytes of the line are looked at around a hit."""
    data, offsets = utf8(pc.utf8_lower(texts))
    start, end = _letter_runs(data, offsets)
    labels = run_automaton(machine, data, start, end)
    hits = np.flatnonzero(labels)
    out = np.zeros((len(texts), len(FEATURES)))
    owner = np.searchsorted(offsets, start[hits], "right") - 1
    for i, k in zip(owner, hits):
        s, e = int(start[k]), int(end[k])
        before = bytes(data[max(offsets[i], s - reach) : s]).rpartition(b"\n")[2].decode(errors="replace")
        after = bytes(data[e : min(offsets[i + 1], e + reach)]).partition(b"\n")[0].decode(errors="replace")
        out[i, 2 if is_quoted(before, after) else labels[k] - 1] += 1
    words = np.diff(np.searchsorted(start, offsets))
    out[:, 3] = np.sqrt(out[:, :2].sum(1) / np.maximum(words, 1))
    out[:, :3] = np.minimum(out[:, :3], 1) + np.log1p(out[:, :3])
    return out


def learn_lexicon(sample: Sequence[tuple[str, int]], min_share: float = 0.02, max_terms: int = 200) -> list[Term]:
    """Word beginnings that mark toxic texts, from ``(text, label)`` pairs.

    A beginning counts when at least ``min_share`` of the toxic texts have a word with it and clean
    ones hardly do. It is lengthened while that loses next to none of its texts. A term of four letters or
    more keeps as much slack as hits next to no further clean texts.
    """
    counts = {0: Counter(), 1: Counter()}
    wholes: Counter = Counter()
    clean_words: Counter = Counter()
    size = Counter(label for _, label in sample)
    least = max(3, min_share * size[1])
    for wanted in (1, 0):
        for text in (text for text, label in sample if label == wanted):
            words = {w for w in WORD.findall(text.lower()) if len(w) >= 3}
            begins = {w[:k] for w in words for k in range(3, min(len(w), 15) + 1)}
            # In clean texts only the beginnings count that enough toxic ones have.
            counts[wanted].update(begins if wanted else begins & counts[1].keys())
            (wholes if wanted else clean_words).update(words)
        if wanted:
            counts[1] = Counter({p: n for p, n in counts[1].items() if n >= least})

    def typical(p: str) -> bool:
        return counts[1][p] >= least and counts[1][p] * (size[0] + 1) > 20 * (counts[0][p] + 0.5) * (size[1] + 1)

    children: dict[str, list[str]] = {}
    for p in counts[1]:
        if len(p) > 3 and counts[1][p] >= least:
            children.setdefault(p[:-1], []).append(p)
    found = []
    todo = [p for p in counts[1] if len(p) == 3 and counts[1][p] >= least]
    while todo:
        p = todo.pop()
        longer = children.get(p, [])
        if typical(p) and not any(counts[1][c] >= 0.95 * counts[1][p] for c in longer) and (len(p) > 3 or not longer):
            found.append(p)
        else:
            todo += longer
    found = sorted(found, key=lambda p: (-counts[1][p], p))[:max_terms]
    alike = sorted(clean_words)
    data, offsets = utf8(pa.array(alike, pa.string()))
    texts = np.array([clean_words[w] for w in alike])
    terms = []
    for p in found:
        whole = wholes[p] >= 0.95 * counts[1][p]
        for slack in (2, 1, 0) if len(p) >= 4 else (0,):
            term = Term(p, whole, slack)
            labels = run_automaton(build_automaton([term]), data, offsets[:-1], offsets[1:]) if slack else np.zeros(0)
            if texts[np.flatnonzero(labels == 2)].sum() <= 0.0005 * size[0]:
                terms.append(term)
                break
    return terms


@dataclass(frozen=True)
class ToxicityModel:
    machine: Automaton
    weights: np.ndarray
    terms: tuple[Term, ...]

    def score(self, texts: pa.Array) -> np.ndarray:
        z = hit_features(texts, self.machine) @ self.weights[1:] + self.weights[0]
        return 1 / (1 + np.exp(-z))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 25) -> np.ndarray:
    """Intercept and weights by Newton's method; only the weights are penalised."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [penalty] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: Column | None = None, per_class: int = 2000
) -> ToxicityModel:
    """Learns lexicon and weights from at most about ``per_class`` labelled documents of each class.

    Without documents of both classes nothing is learned and every text scores 0.
    """
    training = F.lit(True) if training is None else training
    sample = drop_near_copies(labelled_sample(docs, labels, "toxic", training, per_class))
    y = np.array([label for _, label in sample], float)
    if len(set(y)) < 2:
        return ToxicityModel(build_automaton([]), np.array([-50.0, 0, 0, 0, 0]), ())
    terms = learn_lexicon(sample)
    machine = build_automaton(terms)
    x = hit_features(pa.array([text for text, _ in sample]), machine)
    return ToxicityModel(machine, fit_logistic(x, y), tuple(terms))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """``docs`` with its columns and a last one, named ``column``, from 0 to 1.

    Null and empty texts have no hits and get the score of a text without any. A column of ``docs``
    that has the name already is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in split_blocks(batch):
                score = pa.array(model.score(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, score], [*part.schema.names, column])

    docs = docs.drop(column)
    return docs.mapInArrow(run, docs.withColumn(column, F.lit(0.0)).schema)


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    out = held_out(F.col("doc_id"), 5, 0)
    model = fit_toxicity(docs, labels, ~out)
    return score_toxicity(docs, model).select(
        "doc_id",
        out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The documents, with their own columns, that score below ``threshold``."""
    return score_toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < threshold).drop("_toxicity")
