"""Personal data in texts: fixed patterns plus a learned tagger.

Four patterns find e-mail addresses, IP addresses, payment cards and phone numbers. A
character-level bidirectional LSTM with CRF transitions, trained here in numpy on generated
labelled sentences, adds what patterns miss, such as addresses with the at sign written out, phone
numbers without a plus sign and secrets. Texts are cut into overlapping windows, whose scores are
joined before the whole text is decoded. Windows that can't change the result are left out: every
span must hold a trigger, such as a digit or an at sign, so the tagger reads on from each trigger,
however far, to the places on both sides that are certain to lie outside of all spans.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.llm.common import prepare_workers, read_table, slices_by_size

KINDS = ["email", "ip", "card", "phone"]
#: Kinds that only the tagger finds come after the four above where spans start together.
TAGGED = [*KINDS, "secret"]

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A search never starts inside a run of digits: it would end as the search from its start did.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def is_card(digits: str) -> bool:
    return 14 <= len(digits) <= 19 and luhn(digits)


def is_byte(digits: str) -> bool:
    """Whether a number is 255 at most; it may have any number of leading zeros."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or "0") <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """As a search for the whole address pattern, in time linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every pattern match that passes its check, in order."""
    found = [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(map(is_byte, m[0].split("."))):
            found.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        if is_card(re.sub("[^0-9]", "", m[0])):
            found.append((m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], TAGGED.index(s[2])))


# --- the tagger ---

#: Tags: 0 outside, then a first and a further character of each kind.
N_TAGS = 1 + 2 * len(TAGGED)
ALPHABET = "abcdefghijklmnopqrstuvwxyz@.:-+()[]=\"'_/# \n,"
HIDDEN, EMBEDDED = 24, 12
WINDOW, OVERLAP = 160, 40
#: Bytes of text that are tagged at once; the scores take about 80 times as much.
TEXT_BYTES = 1 << 20
#: What a tagged span must hold to count as its kind; cards must pass their checksum too.
HOLDS = {"email": re.compile(r"(?<!\S)\S+\s?(?:@|[(\[]at[)\]])\s?\S+(?:\s?[(\[]dot[)\]]\s?\S+)*", re.IGNORECASE),
         "ip": re.compile(r"[0-9]\.[0-9]"), "card": re.compile("[0-9]"), "phone": re.compile("([^0-9]*[0-9]){7}"),
         "secret": re.compile(r"(?<!\S)(?:\S+\s?=\s?\S+|\S*(?:[0-9]|[A-Z]{16})\S*)")}
#: Kinds whose spans are cut to what they must hold, so that no word beside it counts.
CUT = {"email", "secret"}
#: Every span that passes HOLDS has a character in one of these.
TRIGGER = re.compile(r"[0-9@=]+|[(\[][Aa][Tt][)\]]|[A-Z]{16,}")


def encode(text: str) -> np.ndarray:
    """Character classes: lower-case letters and signs, upper case, digits, anything else."""
    table = _classes()
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return table[np.minimum(points, len(table) - 1)]


@functools.cache
def _classes() -> np.ndarray:
    table = np.full(128, len(ALPHABET) + 2, np.int64)
    for i, c in enumerate(ALPHABET):
        table[ord(c)] = i
    table[ord("A"):ord("Z") + 1] = len(ALPHABET)
    table[ord("0"):ord("9") + 1] = len(ALPHABET) + 1
    return table


def labelled_sentences(n: int, seed: int = 5) -> list[tuple[str, list[tuple[int, int, str]]]]:
    """Generated sentences of invented words with labelled spans of personal data."""
    rng = np.random.default_rng(seed)
    plain = ["at", "the", "of", "and", "License, version 3.", "CC BY-NC 4.0.", "GNU", "Version 2.0,", "ISO-8859",
             "|", "en***", "of###", "a%%%"]
    syllables = "an re ti on the sh er ing ou le che au de en mo ra ci ber ge la é è ñ ü ß ê ción ö ó".split()

    def word() -> str:
        return "".join(rng.choice(syllables, rng.integers(1, 4)))

    def digits(k: int) -> str:
        return "".join(map(str, rng.integers(0, 10, k)))

    def card() -> str:
        body = str(rng.integers(3, 6)) + digits(14)
        whole = next(body + str(c) for c in range(10) if luhn(body + str(c)))
        return rng.choice(["", " ", "-"]).join(whole[i:i + 4] for i in range(0, 16, 4))

    def value(kind: str) -> str:
        a, b, end = word(), word(), str(rng.choice(["com", "org", "net", "edu"]))
        # Written-out addresses have names and hosts of one to four parts.
        name = a + "".join(str(rng.choice([".", ".", "-"])) + word() for _ in range(rng.integers(0, 4)))
        sign = str(rng.choice(["at", "at", "AT"]))
        options = {
            "email": [f"{a}.{digits(2)}@{b}{digits(1)}.example.{end}", f"{a}@{b}.{end}",
                      f"{name} [{sign}] {b}.{end}", f"{name} [{sign}] {b} [dot] {end}", f"{name}({sign}){b}.{end}"],
            "ip": [".".join(map(str, rng.integers(1, 255, 4)))],
            "card": [card()],
            "phone": [f"+{digits(1)} ({digits(3)}) 555-{digits(4)}", f"({digits(3)}) 555-{digits(4)}",
                      f"{digits(3)}-555-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}"],
            "secret": [f"password={a}{b}{word()}" if rng.random() < 0.3 else
                       f"password={hashlib.md5(digits(9).encode()).hexdigest()[:18]}",
                       f'token = "{hashlib.sha1(digits(9).encode()).hexdigest()}"',
                       "AKIA" + "".join(rng.choice(list("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), 16))],
        }[kind]
        return str(rng.choice(options))

    out = []
    for _ in range(n):
        text, spans = "", []
        for _ in range(rng.integers(6, 14)):
            kind = str(rng.choice([*TAGGED, "number", "word"], p=[0.05, 0.03, 0.03, 0.05, 0.05, 0.06, 0.73]))
            item = str(rng.choice([word(), word().capitalize(), *plain])) if kind == "word" else digits(rng.integers(1, 6)) if kind == "number" else value(kind)
            if kind in TAGGED:
                spans.append((len(text), len(text) + len(item), kind))
            text += item + str(rng.choice([" ", " ", " ", ", ", ". ", "\n"]))
        out.append((text, spans))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _lstm(x: np.ndarray, w: np.ndarray, u: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States over ``x`` (time, batch, inputs); ``keep`` collects what the gradient needs."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    out = np.empty((*x.shape[:2], HIDDEN), np.float32)
    given = x @ w
    for t in range(len(x)):
        gates = given[t] + h @ u
        sig = _sigmoid(gates[:, :3 * HIDDEN])
        i, f, o, g = sig[:, :HIDDEN], sig[:, HIDDEN:2 * HIDDEN], sig[:, 2 * HIDDEN:], np.tanh(gates[:, 3 * HIDDEN:])
        before = (h, c)
        c = f * c + i * g
        th = np.tanh(c)
        h = o * th
        out[t] = h
        if keep is not None:
            keep.append((i, f, o, g, th, *before))
    return out


def _lstm_gradient(x, w, u, kept, dout) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    dw, du, dx = np.zeros_like(w), np.zeros_like(u), np.empty_like(x)
    dh = dc = np.zeros_like(dout[0])
    for t in range(len(x) - 1, -1, -1):
        i, f, o, g, th, h0, c0 = kept[t]
        dh = dh + dout[t]
        dc = dc + dh * o * (1 - th * th)
        d = np.concatenate([dc * g * i * (1 - i), dc * c0 * f * (1 - f), dh * th * o * (1 - o),
                            dc * i * (1 - g * g)], axis=1)
        dw += x[t].T @ d
        du += h0.T @ d
        dx[t] = d @ w.T
        dh, dc = d @ u.T, dc * f
    return dw, du, dx


def _with_bias(x: np.ndarray) -> np.ndarray:
    return np.concatenate([x, np.ones((*x.shape[:2], 1), np.float32)], axis=2)


def scores(model: dict, codes: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Tag scores (time, batch, tags) for ``codes`` (time, batch)."""
    x = _with_bias(model["embed"][codes])
    left, right = ([], []) if keep is not None else (None, None)
    both = _with_bias(np.concatenate([_lstm(x, model["wf"], model["uf"], left),
                                      _lstm(x[::-1], model["wb"], model["ub"], right)[::-1]], axis=2))
    if keep is not None:
        keep |= {"x": x, "left": left, "right": right, "both": both}
    return both @ model["out"]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def crf_gradient(e: np.ndarray, move: np.ndarray, tags: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss of the tag paths and its gradient for scores and transitions (forward-backward)."""
    steps, batch, _ = e.shape
    ahead, behind = np.empty_like(e), np.zeros_like(e)
    ahead[0] = e[0]
    for t in range(1, steps):
        ahead[t] = e[t] + _log_sum(ahead[t - 1][:, :, None] + move, 1)
    for t in range(steps - 2, -1, -1):
        behind[t] = _log_sum(move + (e[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)
    de = np.exp(ahead + behind - total[:, None])
    pairs = np.exp(ahead[:-1, :, :, None] + move + (e[1:] + behind[1:])[:, :, None, :] - total[:, None, None])
    dmove = pairs.sum(axis=(0, 1))
    column = np.arange(batch)
    gold = -total.sum()
    for t in range(steps):
        gold += e[t, column, tags[t]].sum()
        de[t, column, tags[t]] -= 1
    gold += move[tags[:-1], tags[1:]].sum()
    np.subtract.at(dmove, (tags[:-1], tags[1:]), 1)
    return -gold / batch, de / batch, dmove / batch


def train_tagger(sentences: int = 2400, epochs: int = 5, batch: int = 64, seed: int = 5) -> dict:
    """Fit the tagger with Adam; the same arguments always give the same weights."""
    rng = np.random.default_rng(seed)
    n, steps = len(ALPHABET) + 3, 110
    codes, tags = np.zeros((sentences, steps), np.int64), np.zeros((sentences, steps), np.int64)
    codes[:] = ALPHABET.index(" ")
    for row, (text, spans) in enumerate(labelled_sentences(sentences, seed)):
        codes[row, :len(text)] = encode(text)[:steps]
        for start, end, kind in spans:
            first = 1 + 2 * TAGGED.index(kind)
            tags[row, start:end] = first + 1
            tags[row, start:start + 1] = first

    def weights(a: int, b: int) -> np.ndarray:
        return (rng.standard_normal((a, b)) / np.sqrt(a)).astype(np.float32)

    model = {"embed": weights(n, EMBEDDED), "out": weights(2 * HIDDEN + 1, N_TAGS),
             "move": np.zeros((N_TAGS, N_TAGS), np.float32)}
    for side in "fb":
        model |= {f"w{side}": weights(EMBEDDED + 1, 4 * HIDDEN), f"u{side}": weights(HIDDEN, 4 * HIDDEN)}
    mean, square = ({k: np.zeros_like(v) for k, v in model.items()} for _ in range(2))
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(sentences)
        for at in range(0, sentences - batch + 1, batch):
            rows = order[at:at + batch]
            x, kept = codes[rows].T, {}
            e = scores(model, x, kept)
            _, de, dmove = crf_gradient(e, model["move"], tags[rows].T)
            dboth = de @ model["out"].T
            gwf, guf, dxf = _lstm_gradient(kept["x"], model["wf"], model["uf"], kept["left"], dboth[:, :, :HIDDEN])
            gwb, gub, dxb = _lstm_gradient(kept["x"][::-1], model["wb"], model["ub"], kept["right"],
                                           dboth[::-1, :, HIDDEN:2 * HIDDEN])
            dembed = np.zeros_like(model["embed"])
            np.add.at(dembed, x, (dxf + dxb[::-1])[:, :, :EMBEDDED])
            gradient = {"embed": dembed, "move": dmove, "wf": gwf, "uf": guf, "wb": gwb, "ub": gub,
                        "out": np.tensordot(kept["both"], de, ((0, 1), (0, 1)))}
            step += 1
            rate = 0.01 * (1 - epoch / epochs) + 0.001
            for k, g in gradient.items():
                g = np.clip(g, -1, 1)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                model[k] -= (rate * (mean[k] / (1 - 0.9**step))
                             / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return model


def decode(e: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Best tag path for the scores (time, tags) of one stretch."""
    best, back = e[0], np.empty(e.shape, np.int64)
    for t in range(1, len(e)):
        paths = best[:, None] + move
        back[t] = paths.argmax(axis=0)
        best = paths.max(axis=0) + e[t]
    path = np.empty(len(e), np.int64)
    path[-1] = best.argmax()
    for t in range(len(e) - 1, 0, -1):
        path[t - 1] = back[t][path[t]]
    return path


def _certain(move: np.ndarray) -> float:
    """If tag 0 leads all others by more than this at a place, the best path has it there."""
    gain = np.maximum(0, (move - move[:, :1]).max(axis=0)) + np.maximum(0, (move - move[:1]).max(axis=1))
    return float(gain[1:].max())


def _add_scores(model: dict, codes: np.ndarray, windows: np.ndarray, total: np.ndarray) -> None:
    """Add the weighted scores of ``windows`` to ``total``, whose last column sums the weights."""
    windows = windows[np.argsort(windows[:, 1] - windows[:, 0], kind="stable")]
    for at in range(0, len(windows), 1024):
        chunk = windows[at:at + 1024]
        part = np.full(((chunk[:, 1] - chunk[:, 0]).max(), len(chunk)), ALPHABET.index(" "), np.int64)
        for column, (a, b) in enumerate(chunk):
            part[:b - a, column] = codes[a:b]
        e = scores(model, part)
        for column, (a, b) in enumerate(chunk):
            # Where windows overlap, each counts more the farther the place is from its ends.
            weight = np.minimum(np.arange(1, b - a + 1), np.arange(b - a, 0, -1)).astype(np.float32)[:, None]
            total[a:b, :-1] += weight * e[:b - a, column]
            total[a:b, -1:] += weight


def tagged_spans(model: dict, texts: list[str]) -> list[list[tuple[int, int, str]]]:
    """Spans the tagger finds in each text, as if all windows of the text had been scored."""
    # All texts in one row, with one place before, between and after them that has no scores.
    whole = "\0".join(["", *texts, ""])
    begins = np.cumsum([1, *(len(text) + 1 for text in texts)])
    windows = np.array([(at, min(at + WINDOW, end - 1)) for begin, end in zip(begins[:-1], begins[1:], strict=True)
                        if end - begin > 1 for at in range(begin, max(begin + 1, end - 1 - OVERLAP), WINDOW - OVERLAP)],
                       np.int64).reshape(-1, 2)
    codes, total = encode(whole), np.zeros((len(whole), N_TAGS + 1), np.float32)
    triggers = np.array([k for m in TRIGGER.finditer(whole) for k in range(*m.span())], np.int64)
    certain, todo, reached = _certain(model["move"]), np.ones(len(windows), bool), triggers
    stretches = np.zeros((0, 2), np.int64)
    while len(reached):
        marks = np.zeros(len(whole) + 1, np.int64)
        marks[reached + 1] = 1
        marks = marks.cumsum()
        now = todo & (marks[windows[:, 1]] > marks[windows[:, 0]])
        _add_scores(model, codes, windows[now], total)
        todo &= ~now
        # Places that a window is still missing for end a stretch for now.
        missing = np.zeros(len(whole) + 1, np.int64)
        np.add.at(missing, windows[todo, 0], 1)
        np.subtract.at(missing, windows[todo, 1], 1)
        missing = missing.cumsum()[:-1] > 0
        lead = total[:, 0] - total[:, 1:-1].max(axis=1)
        ends = missing | (lead > certain * total[:, -1]) | (total[:, -1] == 0)
        inside, places = triggers[~ends[triggers]], np.flatnonzero(ends)
        right = np.searchsorted(places, inside)
        stretches = np.unique(np.stack([places[right - 1], places[right]], axis=1), axis=0)
        reached = np.unique(stretches[missing[stretches]])
    out: list[list[tuple[int, int, str]]] = [[] for _ in texts]
    for a, b in stretches.tolist():
        a, b = a + (total[a, -1] == 0), b + (total[b, -1] > 0)
        row = int(np.searchsorted(begins, a, "right")) - 1
        path = decode(total[a:b, :-1] / total[a:b, -1:], model["move"])
        edges = np.flatnonzero(np.r_[True, ((path[1:] + 1) // 2 != (path[:-1] + 1) // 2) | (path[1:] % 2 == 1), True])
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            kind = TAGGED[(path[start] - 1) // 2]
            found = whole[a + start:a + end]
            if (path[start] and end - start >= 6 and (held := HOLDS[kind].search(found))
                    and (kind != "card" or is_card(re.sub("[^0-9]", "", found)))):
                first, last = held.span() if kind in CUT else (0, len(found))
                at = int(a + start - begins[row])
                out[row].append((at + first, at + last, kind))
    return out


def merge_spans(base: list[tuple[int, int, str]], added: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """All pattern spans, and those tagged spans that touch none of them."""
    taken = sorted((a, b) for a, b, _ in base)
    out, k, reach = list(base), 0, 0
    for start, end, kind in sorted(added):
        while k < len(taken) and taken[k][0] < end:
            reach = max(reach, taken[k][1])
            k += 1
        if reach <= start:
            out.append((start, end, kind))
    return sorted(out, key=lambda s: (s[0], TAGGED.index(s[2])))


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_personal_data(docs: DataFrame, model: dict | None = None) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` of every row: pattern spans alone, and all spans.

    Both are texts of ``kind:start:end`` in code points, end exclusive, joined by commas. NULL and
    empty texts have none; repeated rows are each searched.
    """
    prepare_workers(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model or train_tagger())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices_by_size(batches, "text", TEXT_BYTES):
            texts = [t or "" for t in part.column("text").to_pylist()]
            base = [pattern_spans(t) for t in texts]
            both = map(merge_spans, base, tagged_spans(shared.value, texts))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(map(_listed, base), pa.string()),
                 pa.array(map(_listed, both), pa.string())], ["doc_id", "base", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, base string, spans string")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts by kind, a digest of the pattern spans and all spans of every document."""
    found = find_personal_data(read_table(spark, root, "documents"))
    return found.select("doc_id", *[F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
                                    for kind in KINDS],
                        F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")
