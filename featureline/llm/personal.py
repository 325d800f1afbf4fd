"""Personal data: fixed patterns, and a conditional random field for what they miss.

The patterns find addresses, card and phone numbers written in full. The field reads
sequences of words that hold a digit or an at sign and labels each word by its shape and
the shapes beside it, so it also finds numbers without a country code, numbers in groups
or with a typing error. A word without digits and at signs is outside by construction; a
text therefore falls into short independent sequences, which are decoded together.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.llm.spans import Span, apart_from, find_spans

#: A text and the (kind, start, end) of the personal data in it.
Labelled = tuple[str, list[tuple[str, int, int]]]

KINDS = ("email", "ip", "card", "phone")
STATES = ("out", *(f"{part} {kind}" for kind in KINDS for part in ("first", "next")))

WORD = re.compile(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A number starts where no digit stands before it, which keeps long numbers linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = str.maketrans("123456789", "000000000")
#: Characters of the longest words whose scores are kept for the next time.
LONGEST_REMEMBERED = 64
EDGES = ".,;:!?\"'*$%&#|<>[]{}"

#: Made-up lines with the personal data in them marked; the rest is ordinary text.
EXAMPLES = """
call [phone (555) 010-4477] after noon
the office is at [phone 555-010-2234] or [phone 555-010-2235] all day
her number, [phone (017) 555-7713], has changed
fax [phone 555-0142-77] is off
reach me under [phone 0171 5550 142] today
mobile [phone 06 55 50 10 42] only
[phone (020) 555 0199] is the new line
ring [phone 212.555.0147] twice
[phone 555 010 9988] or by mail
home [phone (303) 555-0110]!! work [phone (303) 555-0111]!!
pay with [card 4000 1234 5678 9017] please
card [card 4000-1234-5678-9017] was refused
the card [card 4000123456789017] expires soon
old [card 3400 123456 78901] and new [card 5100 1234 5678 9012]
charge [card 5100123456789012]. thanks
number [card 4929123456789013]$$$ again
[card 6011 0000 1234 5678] belongs to them
write to [email jo.doe@mailhost] now
send it to [email "ann"@example.com] soon
mail [email sam_k@localhost]. bye
ask [email info@intranet] first
ask [email lee@home-server], not me
host [ip 10.0.0.12:8080] is down
from [ip 192.168.7.1/24] to [ip 10.1.0.0/16] only
ping [ip 172.16.4.9:22] again
in 2019 the 14 members met 3 times
version 2.0 follows version 1.12.3 and 1.4
section 3. of part 12. and chapter 4.
it cost 1,299.00 or 15% less in 2021
the years 1914-1918 and 1939-1945 changed it
on 2024-03-17 at 10:45 and 12:30:15
on 17.03.2024 or 3/17/2024 at noon
pages 112-119 and 230-241 of volume 7
room 101, floor 2, building 14b
about 12 000 people and 1 500 000 more
a total of 120 000 000 in 10 years
isbn 978-3-16-148410-0 in any shop
token 04dbebab91ab85687d33eeaaf9ac699e1188f962 is old
hash 9f14a7029c8514dfe98aba92898d323168e199da was found
commit 4c14c50dfeb44 and 7fcb6e1
@anna and @team42 liked it
3 + 4 = 7 and 12 x 12 = 144
scores were 3-2, 4-0 and 11-9
temperatures of 21.5 and -4.0 degrees
order 48213 has 2 items
the 1st, 2nd and 23rd of may
a4 paper, mp3 files and 4k video
12 34 56 78 are even or odd
zip 80331 and 10115
id 1002003 or row 88412907
"""


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> list[Span]:
    """Addresses, found from their at signs, so that long words without one cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free, True))
        else:
            free = max(free, at + 1)
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[Span]:
    """What the fixed patterns find, each kind from left to right without overlaps.

    A match that breaks its kind's rule (a part of an address above 255, a wrong number of
    digits, a wrong checksum) is dropped, and the search goes on behind it.
    """
    found = emails(text)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            found.append(("ip", m.start(), m.end(), True))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m.group().replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", m.start(), m.end(), True))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in m.group()) <= 15:
                found.append(("phone", m.start(), m.end(), True))
    return found


def shape(word: str) -> tuple[str, ...]:
    """Features of a word: its shape, the shape without repeats, and coarse traits."""
    core = word.strip(EDGES)
    digits = sum(map(core.count, "0123456789"))
    full = re.sub("[0-9]", "0", re.sub(r"[^\W0-9_]+", "a", core))
    # What goes on repeating says no more after twenty times.
    full = re.sub(r"(.)\1{20,}", lambda m: m[1] * 20, full)
    runs = re.sub("0+", "0", full)
    alternating = runs.count("0a") > 1
    return (
        "full " + ("mixed" if alternating else full), "runs " + ("mixed" if alternating else runs), f"digits {min(digits, 20)}",
        f"at {'@' in core[1:]}", f"letters {'a' in full}", f"dots {min(core.count('.'), 4)}",
    )


def sequences(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit or an at sign, as (start, end) pairs."""
    runs: list[list[tuple[int, int]]] = []
    last = -1
    for m in WORD.finditer(text):
        if last >= 0 and text[last : m.start()].isspace():
            runs[-1].append(m.span())
        else:
            runs.append([m.span()])
        last = m.end()
    return runs


@dataclass
class LabelField:
    """A linear-chain conditional random field: weights of features and of state changes.

    Row 0 of ``steps`` also serves both ends of a sequence, where the state is "out".
    """

    features: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def __post_init__(self) -> None:
        self.known: dict[tuple[str, str], np.ndarray] = {}

    def part(self, place: str, word: str) -> np.ndarray:
        """What a word adds to the state scores at, before or after its own place."""
        key = (place, word.translate(DIGITS))
        if key not in self.known:
            ids = [self.features[f] for x in shape(word) if (f := f"{place} {x}") in self.features]
            score = self.weights[ids].sum(0)
            if len(word) > LONGEST_REMEMBERED:
                return score
            if len(self.known) > 200_000:
                self.known.clear()
            self.known[key] = score
        return self.known[key]

    def emissions(self, words: list[str]) -> np.ndarray:
        out = np.array([self.part("here", w) for w in words])
        out[1:] += [self.part("before", w) for w in words[:-1]] if len(words) > 1 else 0
        out[:-1] += [self.part("after", w) for w in words[1:]] if len(words) > 1 else 0
        return out

    def decode(self, runs: list[list[str]]) -> list[np.ndarray]:
        """The likeliest states of each run, by Viterbi over runs of equal length at once."""
        result: list[np.ndarray] = [np.zeros(0, int)] * len(runs)
        by_length = defaultdict(list)
        for i, words in enumerate(runs):
            by_length[len(words)].append(i)
        for length, members in by_length.items():
            score = np.stack([self.emissions(runs[i]) for i in members])
            best, back = score[:, 0] + self.steps[0], []
            for t in range(1, length):
                ways = best[:, :, None] + self.steps
                back.append(ways.argmax(1))
                best = ways.max(1) + score[:, t]
            state = (best + self.steps[:, 0]).argmax(1)
            path = [state]
            for step in reversed(back):
                state = np.take_along_axis(step, state[:, None], 1)[:, 0]
                path.append(state)
            for i, states in zip(members, np.stack(path[::-1], 1)):
                result[i] = states
        return result


def marked_lines(examples: str) -> list[Labelled]:
    """Texts with their spans, from lines with [kind ...] marks."""
    result = []
    for line in examples.strip().splitlines():
        text, marks, at = "", [], 0
        for m in re.finditer(r"\[(\w+) ([^\]]+)\]", line):
            text += line[at : m.start()]
            marks.append((m[1], len(text), len(text) + len(m[2])))
            text, at = text + m[2], m.end()
        result.append((text + line[at:], marks))
    return result


def labelled_runs(texts: list[Labelled]) -> list[tuple[list[str], list[int]]]:
    """Sequences of words with their states."""
    result = []
    for text, marks in texts:
        for run in sequences(text):
            states = []
            for start, end in run:
                kind, begin = next(((k, a) for k, a, b in marks if a < end and start < b), (None, 0))
                states.append(STATES.index(f"{'next' if start > begin else 'first'} {kind}") if kind else 0)
            result.append(([text[a:b] for a, b in run], states))
    return result


def learn(labelled: DataFrame, most: int = 1_000) -> LabelField:
    """A field trained from a table of texts with marked personal data.

    ``labelled`` has the columns ``text`` and ``spans``, an array of (kind, start, end) in code
    points, as ``personal_data`` returns them; null spans mean that there are none. At most
    ``most`` texts and ``most`` sequences of words are used, chosen by a hash of the text. Spans
    of other kinds are ordinary text. Without any sequence the made-up lines are used instead.
    """
    chosen = labelled.where("text IS NOT NULL").select("text", "spans").orderBy(F.xxhash64("text")).limit(most)
    texts = [(r["text"], [(s["kind"], s["start"], s["end"]) for s in r["spans"] or [] if s["kind"] in KINDS]) for r in chosen.collect()]
    runs = labelled_runs(texts)[:most]
    return train(runs) if runs else train()


def train(
    runs: list[tuple[list[str], list[int]]] | None = None, rounds: int = 300, rate: float = 0.3, decay: float = 0.02
) -> LabelField:
    """Fit by gradient steps on the regularised likelihood of labelled sequences (default: the made-up lines)."""
    runs = runs or labelled_runs(marked_lines(EXAMPLES))
    features: dict[str, int] = {}
    rows = []
    for words, _ in runs:
        for t in range(len(words)):
            near = [("here", t), ("before", t - 1), ("after", t + 1)]
            rows.append([features.setdefault(f"{p} {x}", len(features)) for p, i in near if 0 <= i < len(words) for x in shape(words[i])])
    x = np.zeros((len(rows), len(features)))
    for i, ids in enumerate(rows):
        x[i, ids] = 1
    n, longest = len(STATES), max(len(w) for w, _ in runs)
    place = np.full((len(runs), longest), -1)
    truth = np.zeros((len(rows), n))
    true_steps = np.zeros((n, n))
    at = 0
    for r, (words, states) in enumerate(runs):
        place[r, : len(words)] = np.arange(at, at + len(words))
        truth[np.arange(at, at + len(words)), states] = 1
        for a, b in zip([0, *states], [*states, 0]):
            true_steps[a, b] += 1
        at += len(words)
    weights, steps = np.zeros((len(features), n)), np.zeros((n, n))
    past = [np.full_like(weights, 1e-6), np.full_like(steps, 1e-6)]
    lengths = (place >= 0).sum(1)
    for _ in range(rounds):
        score, change = np.exp(np.clip(x @ weights, -30, 30)), np.exp(steps)
        state_share, step_share = np.zeros_like(truth), np.zeros_like(steps)
        for length in np.unique(lengths):
            where = place[lengths == length, :length]
            e = score[where]
            ahead = [change[0] * e[:, 0]]
            for t in range(1, length):
                ahead.append((ahead[-1] @ change) * e[:, t])
            behind = [np.broadcast_to(change[:, 0], e[:, 0].shape)]
            for t in range(length - 1, 0, -1):
                behind.insert(0, (e[:, t] * behind[0]) @ change.T)
            total = (ahead[-1] * behind[-1]).sum(1, keepdims=True)
            for t in range(length):
                state_share[where[:, t]] = ahead[t] * behind[t] / total
                if t:
                    step_share += change * ((ahead[t - 1] / total).T @ (e[:, t] * behind[t]))
            step_share[0] += (ahead[0] * behind[0] / total).sum(0)
            step_share[:, 0] += (ahead[-1] * behind[-1] / total).sum(0)
        for value, slope, seen in (
            (weights, x.T @ (truth - state_share) - decay * weights, past[0]),
            (steps, true_steps - step_share - decay * steps, past[1]),
        ):
            seen += slope**2
            value += rate * slope / np.sqrt(seen)
    # A kind may only go on where it began.
    for k in range(len(KINDS)):
        allowed = [2 * k + 1, 2 * k + 2]
        steps[[s for s in range(n) if s not in allowed], 2 * k + 2] = -1e9
    return LabelField(features, weights, steps)


def field_spans(field: LabelField, texts: list[str]) -> list[list[Span]]:
    """What the field finds, without the punctuation around it."""
    runs = [(i, run) for i, text in enumerate(texts) for run in sequences(text)]
    found: list[list[Span]] = [[] for _ in texts]
    for (i, run), states in zip(runs, field.decode([[texts[i][a:b] for a, b in run] for i, run in runs])):
        open_span = None
        for (start, end), state in [*zip(run, states), ((0, 0), 0)]:
            if open_span and STATES[state] == f"next {open_span[0]}":
                open_span = (open_span[0], open_span[1], end)
                continue
            if open_span:
                kind, a, b = open_span
                text = texts[i][a:b]
                a += len(text) - len(text.lstrip(EDGES))
                b -= len(text) - len(text.rstrip(EDGES))
                found[i].append((kind, a, b, False))
            open_span = (STATES[state].split()[1], start, end) if state else None
    return found


def personal_data(docs: DataFrame, field: LabelField | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id and ``spans`` (kind, start, end, base), in code points.

    Spans with ``base`` come from the fixed patterns and are all kept; the field adds spans
    that touch none of them (``learn`` trains one from a labelled table). Null and empty texts have no spans; repeated rows and null
    identifiers are searched like any other row.
    """
    field = field or train()

    def finder(texts: list[str]) -> list[list[Span]]:
        result = []
        for text, more in zip(texts, field_spans(field, texts)):
            base = pattern_spans(text)
            result.append(base + apart_from(more, base))
        return result

    return find_spans(docs, finder, KINDS, id_col, text_col)
