"""Finding personal data: fixed patterns, widened by a semi-Markov conditional random field."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wanderlens.llm.texts import per_text

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "secret")
LABELS = ("", *KINDS)  # the first: no personal data
LONGEST = 6  # chunks in an entity
PASSAGE = 400  # chunks after which a passage is cut

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)*+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
CHUNK = re.compile(r"\S+")
SEED = re.compile(r"[0-9]|@|[(\[](?:at|dot)[)\]]", re.IGNORECASE)
SPELLED = re.compile(r"[(\[](?:at|dot)[)\]]", re.IGNORECASE)
EDGE = ".,;:!?\"'*#$%&|<>=`"

SPANS = "array<struct<kind: string, start: int, end: int, base: boolean>>"
SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or "0") <= 255


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the fixed patterns, leftmost and non-overlapping within a kind.

    Written so that a long run of letters or digits is read once, not once from
    each of its characters.
    """
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            end = m.end()
            found.append(("email", start, end))
        at = text.find("@", at + 1)
    if not DIGIT.search(text):
        return found
    if "." in text:
        for m in DOTTED.finditer(text):
            if m[0].count(".") >= 3:
                parts, start = m[0].split("."), m.start()
                for i in range(0, len(parts) - 3, 4):
                    size = sum(map(len, parts[i : i + 4])) + 3
                    if all(map(_octet, parts[i : i + 4])):
                        found.append(("ip", start, start + size))
                    start += size + 1
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append(("phone", m.start(), m.end()))
    return found


def mixed_key(span: str) -> bool:
    """Whether a span is one long word of letters and digits, as access keys are."""
    return len(span) >= 20 and span.isalnum() and span.isascii() and len(DIGIT.findall(span)) >= 4 and sum(map(str.isalpha, span)) >= 4


def span_features(span: str, chunks: int, before: str) -> list[str]:
    """Features of a whole candidate span and the word before it."""
    digits = "".join(c for c in span if "0" <= c <= "9")
    groups = "-".join(str(min(len(g), 20)) for g in re.findall(r"[0-9]+", span)[:8])
    letters = sum(map(str.isalpha, span))
    features = [f"digits {min(len(digits), 20)}", f"letters {min(letters, 4)}", f"chunks {chunks}", f"word {before[-12:].lower()}"]
    features.append(f"groups {groups} {letters > 0}")
    if not letters:
        features.append("marks " + "".join(sorted(set(re.sub(r"[0-9]", "", span)))))
        if 12 <= len(digits) <= 19 and luhn(digits):
            features.append("check digit")
    if re.fullmatch(r"[^@\s]+@[^@\s]+\.[^@\s.]+", span) or len(SPELLED.findall(span)) > 1:
        features.append("address")
    if mixed_key(span):
        # Names with a year or a version hold their digits together; keys have them scattered.
        features += ["mixed key", f"key groups {min(len(re.findall('[0-9]+', span)), 4)}"]
    return features


def may_be_personal(span: str) -> bool:
    """Whether a span is worth scoring as an entity: enough digits, the marks of an address, or the form of a key."""
    return len(DIGIT.findall(span)) >= 7 or "@" in span or SPELLED.search(span) is not None or mixed_key(span)


Segment = tuple[int, int, list[str] | None]


def segments(cores: list[str], seeds: list[bool], before: str) -> list[Segment]:
    """Candidate segments (first chunk, end chunk, features) of a passage; None marks a chunk outside any entity."""
    found: list[Segment] = []
    for i in range(len(cores)):
        found.append((i, i + 1, None))
        for j in range(i + 1, min(i + LONGEST, len(cores)) + 1):
            if seeds[i] and seeds[j - 1] and may_be_personal(span := " ".join(cores[i:j])):
                found.append((i, j, span_features(span, j - i, cores[i - 1] if i else before)))
    return found


class SpanModel:
    """Weights of (label, feature) and of label pairs; scores whole segmentations of a passage."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(LABELS)))
        self.moves = np.zeros((len(LABELS), len(LABELS)))

    def __reduce__(self):
        return _restored, (dict(self.weights), self.moves)

    def score(self, segment: Segment) -> np.ndarray:
        """Score of a segment under every label; impossible ones are -inf."""
        scores = np.full(len(LABELS), -np.inf)
        if segment[2] is None:
            scores[0] = 0.0
        else:
            scores[1:] = sum((self.weights[f] for f in segment[2] if f in self.weights), np.zeros(len(LABELS)))[1:]
        return scores

    def best(self, found: list[Segment], size: int) -> list[tuple[int, int, str]]:
        """The highest-scoring segmentation, as its entities (first chunk, end chunk, kind)."""
        value = np.full((size + 1, len(LABELS)), -np.inf)
        value[0, 0] = 0.0
        back: dict[tuple[int, int], tuple[int, int]] = {}
        for segment in found:
            i, j = segment[:2]
            arrived = value[i][:, None] + self.moves
            previous = arrived.argmax(axis=0)
            total = arrived.max(axis=0) + self.score(segment)
            for label in np.flatnonzero(total > value[j]).tolist():
                value[j, label] = total[label]
                back[j, label] = (i, int(previous[label]))
        at, label, entities = size, int(value[size].argmax()), []
        while at:
            i, previous = back[at, label]
            if label:
                entities.append((i, at, LABELS[label]))
            at, label = i, previous
        return entities[::-1]

    def learn(self, found: list[Segment], size: int, gold: set[tuple[int, int, str]], rate: float) -> None:
        """One gradient step on the log-likelihood of the right segmentation."""
        scores = [self.score(s) for s in found]
        ahead = np.full((size + 1, len(LABELS)), -np.inf)
        behind = np.full((size + 1, len(LABELS)), -np.inf)
        ahead[0, 0] = 0.0
        behind[size] = 0.0
        with np.errstate(divide="ignore", invalid="ignore"):
            for (i, j, _), score in zip(found, scores):
                ahead[j] = np.logaddexp(ahead[j], np.logaddexp.reduce(ahead[i][:, None] + self.moves, axis=0) + score)
            for (i, j, _), score in zip(found[::-1], scores[::-1]):
                behind[i] = np.logaddexp(behind[i], np.logaddexp.reduce(self.moves + (score + behind[j])[None, :], axis=1))
            total = np.logaddexp.reduce(ahead[size])
            moved, last = np.zeros_like(self.moves), 0
            for (i, j, features), score in zip(found, scores):
                chance = np.exp(ahead[i][:, None] + self.moves + (score + behind[j])[None, :] - total)
                right = np.zeros(len(LABELS))
                kind = next((k for a, b, k in gold if (a, b) == (i, j)), None)
                inside = any(a <= i < b for a, b, _ in gold)
                if kind and features is not None:
                    right[LABELS.index(kind)] = 1.0
                elif features is None and not inside:
                    right[0] = 1.0
                if right.any():
                    moved[last, right.argmax()] += 1
                    last = int(right.argmax())
                moved -= chance
                for feature in features or ():
                    self.weights[feature] += rate * (right - chance.sum(axis=0))
        self.moves += 0.1 * rate * moved


def _restored(weights: dict, moves: np.ndarray) -> SpanModel:
    model = SpanModel()
    model.weights.update(weights)
    model.moves = moves
    return model


# Made-up values to learn from: "9" stands for any digit, "x" for a hex digit, "w" for a word. KEY is a random key, NAME a long name with a year. No real person's data.
EXAMPLES = {
    "email": ("w.w@w.com", "w99@w.example.org", "w_w@w9.net", "w (at) w (dot) com", "w [at] w [dot] org"),
    "ip": ("19.2.13.9", "1.1.1.9", "10.9.9.99"),
    "card": ("CARD", "CARD4"),
    "phone": (
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "+99 999 999 999",
        "+9-999-999-9999",
    ),
    "secret": (
        "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
        "xxxxxxxxxxxxxxxxxxxxxxxxxxxxxxxx",
        "xxxxxxxxxxxxxxxxxxxxxxxx",
        "KEY",
        "KEY",
    ),
    "": (
        "99999999",
        "9999999999",
        "999999999999",
        "9999999999999999",
        "2029-19-19",
        "2029-19-19 19:99:99",
        "19/19/2029",
        "9,999,999.99",
        "$9,999,999",
        "99.99",
        "1999 2009 2019",
        "999 999 999",
        "http://w.com/9999999",
        "w9999999.txt",
        "@w",
        "@w99",
        "999-9999999-9999999",
        "9 99 999 9999",
        "99999999-9999",
        "w@w",
        "9.9.9",
        "NAME",
        "NAME",
    ),
}
KEY_CHARS = (string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits)
FILLERS = "the of and to a in was order number page call mail from id ref total year see at for code le de que und".split()


def _written(pattern: str, rng: random.Random) -> str:
    if pattern.startswith("CARD"):
        body = "4" + "".join(rng.choice("0123456789") for _ in range(14))
        number = next(body + d for d in "0123456789" if luhn(body + d))
        return " ".join(re.findall("....", number)) if pattern == "CARD4" else number
    if pattern == "KEY":
        size = rng.randint(20, 48)
        while not mixed_key(key := "".join(rng.choices(rng.choice(KEY_CHARS), k=size))):
            pass
        return key
    letters = {"9": "0123456789", "x": "0123456789abcdef"}
    if pattern == "NAME":
        words = ["".join(rng.choices("abcdefghiklmnoprstuv", k=rng.randint(6, 9))).capitalize() for _ in range(4)]
        words.insert(rng.randint(1, 4), str(rng.randint(1000, 2099)))
        return "".join(words) + rng.choice(("", "", "v2"))
    word = "".join(rng.choice("abcdefghiklmnoprstuv") for _ in range(rng.randint(3, 8)))
    return re.sub(r"\bw|w\b", word, "".join(rng.choice(letters[c]) if c in letters else c for c in pattern))


@lru_cache(maxsize=1)
def span_model(passages: int = 900, rounds: int = 3, seed: int = 7) -> SpanModel:
    """A model trained on passages generated from written forms of each kind and of harmless numbers."""
    rng, model = random.Random(seed), SpanModel()
    data = []
    for _ in range(passages):
        cores, gold = [], set()
        for _ in range(rng.randint(1, 3)):
            cores += rng.choices(FILLERS, k=rng.randint(1, 3))
            kind = rng.choice([*KINDS, "", "", "", "", ""])
            value = _written(rng.choice(EXAMPLES[kind]), rng).split()
            if kind:
                gold.add((len(cores), len(cores) + len(value), kind))
            cores += value
        data.append((segments(cores, _seeds(cores), ""), len(cores), gold))
    for turn in range(rounds):
        for found, size, gold in data:
            model.learn(found, size, gold, 0.3 / (1 + turn))
    return model


def _seeds(chunks: list[str]) -> list[bool]:
    """Chunks that may start or end an entity: with a digit or @, or next to a spelled-out mark."""
    marks = [SPELLED.search(c) is not None for c in chunks]
    return [
        SEED.search(c) is not None or (i > 0 and marks[i - 1]) or (i + 1 < len(chunks) and marks[i + 1]) for i, c in enumerate(chunks)
    ]


def model_spans(text: str, model: SpanModel) -> list[tuple[str, int, int]]:
    """Spans that the model finds in the passages of a text that hold digits or address marks."""
    found = []
    passage: list[re.Match] = []
    before, idle = "", 0

    def decode(ahead: int = 0) -> int:
        """Keep the entities that start before the last ``ahead`` chunks; returns how many chunks are settled."""
        edges = []
        for m in passage:
            left = m.end() - len(m[0].lstrip(EDGE))
            edges.append((left, left + len(text[left : m.end()].rstrip(EDGE))))
        cores = [text[a:b] for a, b in edges]
        seeds = _seeds(cores)
        candidates = segments(cores, seeds, before)
        settled = last = len(cores) - ahead
        if len(candidates) > len(cores):
            for i, j, kind in model.best(candidates, len(cores)):
                if i < last:
                    found.append((kind, edges[i][0], edges[j - 1][1]))
                    settled = max(settled, j)
        return settled

    def close() -> int:
        """Decode a whole passage, with the word after a spelled-out mark at its end; returns where it ends."""
        if SPELLED.search(passage[-1][0]):
            passage.extend(list(CHUNK.finditer(text, end, end + 60))[:1])
        decode()
        return passage[-1].end()

    end = 0
    for seed in SEED.finditer(text):
        if seed.start() < end:
            continue
        # The chunk with the seed; a passage goes on while seeds are at most two chunks apart.
        start = seed.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        chunk = CHUNK.match(text, start)
        between = list(CHUNK.finditer(text, end, start)) if passage and start - end < 100 else None
        if between is None or len(between) > 2:
            if passage:
                end = close()
            lead = list(CHUNK.finditer(text, max(end, start - 60), start))[-2:]
            passage, before = lead, ""
        else:
            if len(passage) > PASSAGE:
                # Entities near the cut are left to the next passage, which sees them and their rivals whole.
                settled = decode(2 * LONGEST)
                before = passage[settled - 1][0].strip(EDGE)
                passage = passage[settled:]
            passage += between
        passage.append(chunk)
        end = chunk.end()
    if passage:
        close()
    return found


def personal_spans(text: str | None, model: SpanModel) -> list[tuple[str, int, int, bool]]:
    """All spans (kind, start, end, whether a fixed pattern found it), by start, then kind.

    Offsets count code points, ends are exclusive. Spans of the fixed patterns
    all stay; the model adds those that overlap none of them. Null is empty.
    """
    if not text or not SEED.search(text):
        return []
    base = base_spans(text)
    spans = [(*s, True) for s in base]
    taken = sorted((a, b) for _, a, b in base)
    at = 0
    for kind, a, b in model_spans(text, model):
        while at < len(taken) and taken[at][1] <= a:
            at += 1
        if at == len(taken) or taken[at][0] >= b:
            spans.append((kind, a, b, False))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def personal_spans_column(text: Column | str, model: SpanModel | None = None) -> Column:
    """:func:`personal_spans` of a text column, as an array of (kind, start, end, base)."""
    model = model or span_model()
    return per_text(lambda: lambda t: personal_spans(t, model), SPANS, SPANS_ARROW)(text)


def masked(text: str | None, model: SpanModel) -> str | None:
    """The text with every span replaced by its kind in brackets; overlapping spans become one. Null stays null."""
    parts, at = [], 0
    for kind, start, end, _ in personal_spans(text, model):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return text if text is None or not parts else "".join(parts) + text[at:]


def masked_column(text: Column | str, model: SpanModel | None = None) -> Column:
    """:func:`masked` of a text column."""
    model = model or span_model()
    return per_text(lambda: lambda t: masked(t, model), "string", pa.string())(text)
