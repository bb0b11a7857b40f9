"""Find secrets in texts by known patterns and by formats learned from them.

Credentials that the patterns find are labelled examples. A prefix tree of the
examples of a kind is turned into a probabilistic automaton by merging states
whose outgoing frequencies do not differ significantly. It then scores every
other string of a text that ends at spaces or punctuation marks: one that fits
the format well, and far better than ordinary text would, is reported too,
whatever stands around it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adlytics.llm.shared import stored

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MARKS = frozenset("+/_.=-")
KINDS = ("assign", "access", "hex", "format")
#: Labelled credentials of each kind that an automaton is learned from, at most.
EXAMPLES = 2_000
#: A format must explain a string this many times better than ordinary text (natural logarithm).
MARGIN = 20.0
#: Strings whose result a worker remembers, as most words of a text come again, and how long they may be.
REMEMBERED, REMEMBERED_CHARS = 1 << 16, 64
SPANS = "array<struct<kind:string,start:long,end:long>>"


def known_secrets(text: str) -> Iterator[tuple[str, int, int, str]]:
    """(kind, start, end, credential) of the patterns' matches, kind by kind."""
    if "=" in text or ":" in text:
        for match in ASSIGN.finditer(text):
            if len(match[2]) >= 6:
                yield "assign", *match.span(), match[2]
    if "AKIA" in text:
        for match in ACCESS.finditer(text):
            yield "access", *match.span(), match[0]
    for match in HEX.finditer(text):
        yield "hex", *match.span(), match[0]


@dataclass
class Automaton:
    """States with counts of what follows; state 0 starts a string."""

    moves: list[dict[str, int]] = field(default_factory=lambda: [{}])
    counts: list[Counter] = field(default_factory=lambda: [Counter()])
    floor: float = -math.inf
    lengths: range = range(0)
    #: For each state, what may follow with its log-likelihood and the next state.
    steps: list[dict[str, tuple[float, int]]] = field(default_factory=list)

    def add(self, text: str) -> None:
        state = 0
        for symbol in [*text, ""]:
            self.counts[state][symbol] += 1
            if symbol and symbol not in self.moves[state]:
                self.moves[state][symbol] = len(self.moves)
                self.moves.append({})
                self.counts.append(Counter())
            state = self.moves[state].get(symbol, state)

    def compatible(self, left: int, right: int, bound: float) -> bool:
        """Whether two states and all that follow them may be one (Hoeffding's bound)."""
        rest = [(left, right)]
        while rest:
            left, right = rest.pop()
            ours, theirs = self.counts[left], self.counts[right]
            n, m = ours.total(), theirs.total()
            if not n or not m:
                continue
            gap = bound * (n ** -0.5 + m ** -0.5)
            if gap < 1 and any(abs(ours[x] / n - theirs[x] / m) > gap for x in ours.keys() | theirs.keys()):
                return False
            rest += [(self.moves[left][x], target) for x, target in self.moves[right].items() if x in self.moves[left]]
        return True

    def merge(self, into: int, state: int) -> None:
        """Fold a state that heads a tree, and the tree, into another state."""
        rest = [(into, state)]
        while rest:
            into, state = rest.pop()
            self.counts[into] += self.counts[state]
            for symbol, target in self.moves[state].items():
                if symbol in self.moves[into]:
                    rest.append((self.moves[into][symbol], target))
                else:
                    self.moves[into][symbol] = target

    def log_likelihood(self, text: str) -> float:
        total, state = 0.0, 0
        for symbol in [*text, ""]:
            n = self.counts[state][symbol]
            if not n:
                return -math.inf
            total += math.log(n / self.counts[state].total())
            state = self.moves[state].get(symbol, state)
        return total

    def pieces(self, text: str, start: int, edges: set[int]) -> Iterator[tuple[int, float]]:
        """(end, log-likelihood) of the pieces from `start` to an edge that fit the format."""
        total, state = 0.0, 0
        for end in range(start + 1, min(len(text), start + self.lengths.stop - 1) + 1):
            step = self.steps[state].get(text[end - 1])
            if step is None or total + step[0] < self.floor * self.lengths.stop:
                return
            total, state = total + step[0], step[1]
            if end in edges and end - start in self.lengths and "" in self.steps[state]:
                score = total + self.steps[state][""][0]
                if score >= self.floor * (end - start + 1):
                    yield end, score


def learn_automaton(examples: list[str], confidence: float = 0.05) -> Automaton:
    """Merge compatible prefix-tree states of the examples, most frequent first.

    Every fifth example is held back; the least likely of these set the
    automaton's floor, the log-likelihood per symbol that a string must reach.
    Merging forgets how long strings are, so the range of lengths is kept too.
    """
    examples = sorted(examples)
    held = examples[::5] if len(examples) >= 10 else examples
    automaton = Automaton()
    for text in examples if held is examples else [x for i, x in enumerate(examples) if i % 5]:
        automaton.add(text)
    bound = math.sqrt(0.5 * math.log(2 / confidence))
    kept, moves = [0], automaton.moves
    while True:
        settled = set(kept)
        open_moves = [(automaton.counts[state][symbol], state, symbol) for state in kept
                      for symbol, target in moves[state].items() if target not in settled]
        if not open_moves:
            break
        _, state, symbol = max(open_moves)
        target = moves[state][symbol]
        twin = next((other for other in kept if automaton.compatible(other, target, bound)), None)
        if twin is None:
            kept.append(target)
        else:
            moves[state][symbol] = twin
            automaton.merge(twin, target)
    scores = sorted(automaton.log_likelihood(text) / (len(text) + 1) for text in held)
    scores = [score for score in scores if score > -math.inf]
    automaton.floor = scores[len(scores) // 50] if scores else math.inf
    sizes = [len(text) for text in examples] or [0]
    automaton.lengths = range(min(sizes), max(sizes) + 1)
    reached = set(kept)
    automaton.steps = [{x: (math.log(n / own.total()), moves[state].get(x, state)) for x, n in own.items()} if state in reached else {}
                       for state, own in enumerate(automaton.counts)]
    return automaton


@dataclass(frozen=True)
class CredentialFormats:
    """Automata by kind, and how often ordinary text has each character."""

    automata: dict[str, Automaton]
    ordinary: dict[str, float]

    def pieces(self, text: str, taken: tuple[tuple[int, int], ...] = ()) -> list[tuple[int, int]]:
        """Spans of a string outside `taken` that some automaton explains well and better than ordinary text.

        Of those that overlap, the one with the greatest advantage is kept.
        """
        plain = list(accumulate((self.ordinary.get(x, -9.0) for x in text), initial=0.0))
        if -plain[-1] <= MARGIN:
            return []
        inner = [i for i in range(1, len(text)) if text[i - 1] != text[i] and (text[i - 1] in MARKS or text[i] in MARKS)]
        starts, edges = [0, *inner], {*inner, len(text)}
        found = [(plain[end] - plain[start] - score, start, end) for automaton in self.automata.values() for start in starts
                 for end, score in automaton.pieces(text, start, edges)]
        spans = list(taken)
        for loss, start, end in sorted(found):
            if -loss > MARGIN and not any(start < other_end and other < end for other, other_end in spans):
                spans.append((start, end))
        return spans[len(taken):]

    def finder(self) -> Callable[[str], list[tuple[str, int, int]]]:
        """A function from a text to its spans by start, then kind: the patterns' and, outside these, the learned formats'."""
        remembered = lru_cache(REMEMBERED)(self.pieces)
        shortest = min((automaton.lengths.start for automaton in self.automata.values()), default=1)
        candidate = re.compile(rf"[A-Za-z0-9+/_.=-]{{{shortest},}}")

        def secrets(text: str) -> list[tuple[str, int, int]]:
            spans = [found[:3] for found in known_secrets(text)]
            known = [(start, end) for _, start, end in spans]
            for match in candidate.finditer(text) if self.automata else ():
                first, last = match.span()
                taken = tuple((start - first, end - first) for start, end in known if start < last and first < end)
                pieces = remembered if last - first <= REMEMBERED_CHARS else self.pieces
                spans += [("format", first + start, first + end) for start, end in pieces(match[0], taken)]
            return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))

        return secrets


def learn_formats(docs: DataFrame, text: str = "text", examples: int = EXAMPLES) -> CredentialFormats:
    """Learn the format of each kind from the credentials found in all texts.

    All texts are searched; of the distinct credentials of a kind, those with
    the smallest hashes are learned from, `examples` at most. The same pass
    counts the characters of all texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Counter()
        rows = lambda kinds, found, counts: pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(found, pa.string()), pa.array(counts, pa.int64())], ["kind", "found", "n"])
        for batch in batches:
            secrets = set()
            for value in batch.column(0):
                own = value.as_py() or ""
                letters.update(own)
                secrets.update((kind, secret) for kind, _, _, secret in known_secrets(own))
            yield rows([x[0] for x in secrets], [x[1] for x in secrets], [1] * len(secrets))
        yield rows(["letter"] * len(letters), list(letters), list(letters.values()))

    counted = docs.select(text).mapInArrow(run, "kind string, found string, n long").groupBy("kind", "found").agg(F.sum("n").alias("n"))
    labelled = stored(counted, "labelled-credentials")
    automata = {}
    for kind in KINDS[:-1]:
        own = labelled.where(F.col("kind") == kind).orderBy(F.xxhash64("found"), "found").limit(examples).collect()
        if own:
            automata[kind] = learn_automaton([row["found"] for row in own])
    letters = {row["found"]: row["n"] for row in labelled.where("kind = 'letter'").collect()}
    total = sum(letters.values()) + 100
    return CredentialFormats(automata, {x: math.log((n + 1) / total) for x, n in letters.items()})


def find_secrets(docs: DataFrame, formats: CredentialFormats, text: str = "text",
                 keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Return the columns `keep` and `secrets`, an array of (kind, start, end).

    Positions count characters; `end` is exclusive. NULL counts as the empty text.
    """
    rows = docs.select(F.col(text).alias("text"), F.struct(*keep).alias("kept"))
    shared = rows.sparkSession.sparkContext.broadcast(formats)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        secrets = shared.value.finder()
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), span)) for span in secrets(value.as_py() or "")]
                     for value in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(spans, kind)], ["kept", "secrets"])

    return rows.mapInArrow(run, f"kept {rows.schema['kept'].dataType.simpleString()}, secrets {SPANS}").select("kept.*", "secrets")
