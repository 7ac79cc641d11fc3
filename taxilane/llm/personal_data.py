"""Find personal data: by patterns where its form is fixed, by a trained sequence model where it isn't.

The model is a linear-chain conditional random field. Its features are the shapes of a word and of its neighbours (digits,
capitals, signs) and the few words that announce personal data, such as "call" or "Karte". It is trained from
:data:`LABELLED`, and so finds national phone numbers, spelt-out addresses and the like in texts of any subject.

Most words can't be anything but ordinary, whatever their neighbours are. They part a text into short chains, of
which a whole batch is decoded at once with Viterbi's algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilane.llm.hashing import in_parts, text_buffer
from taxilane.llm.words import split_words

KINDS = ("email", "ip", "card", "phone")
#: Training table, made up: personal data stands in brackets after its kind.
LABELLED = """
Call me at [phone 555-123-4567] after six.
My phone number is [phone (212) 555-0147] .
Phone: [phone 020 7946 0958]
Tel. [phone 030 901820] oder per Mail.
Telefon [phone 0171/5551234] , bitte abends.
Rufen Sie [phone 089 / 5550 123] an.
Ruf mich unter [phone 0151-55501234] an!
Appelez le [phone 01 55 50 12 34] pour en savoir plus.
Tél. : [phone 06.55.50.12.34]
Mon numéro de téléphone est le [phone 0655501234]
Llame al [phone 91 555 01 23] hoy.
Teléfono: [phone 655-550-123]
Mi móvil es [phone 655 550 123] , gracias.
Fax [phone 555.867.5309] or call [phone 555.867.5310]
Text [phone 5558675309] to win.
Mobile: [phone 07700 900123] (work)
Reach her on [phone 001 212 555 0199] at night.
Our number: [phone 1-800-555-0100] .
Write to [email jane at example dot com] today.
Mail: [email john.smith (at) example.org] please.
Email [email info [at] example [dot] net] for help.
Contact [email sales AT example DOT org] with questions.
Mail an [email peter (at) beispiel (dot) de] schicken.
Schreiben Sie an [email anna.maier at beispiel punkt de] , danke.
Écrivez à [email marie arobase exemple point fr] ce soir.
Escriba a [email luis arroba ejemplo punto es] hoy.
My email is [email bob at mail dot example dot com]
E-mail: [email support@localhost] on this machine.
Card number [card 4000 1234 5678 9010] expires soon.
My credit card is [card 4000-1234-5678-9011] .
Visa [card 4000123456789012] , valid until May.
Karte [card 5100 1234 5678 9010] gesperrt.
Meine Kreditkarte hat die Nummer [card 5100123456789012] .
Carte bancaire [card 4970 1234 5678 9010] refusée.
Número de tarjeta [card 4500 1234 5678 9010] caducada.
Mastercard: [card 5500 0000 1111 2223]
Log in from IP [ip 10.0.0.300] failed.
Server address [ip 2001:db8::8a2e:370:7334] is down.
The host [ip fe80::1ff:fe23:4567:890a] answered.
Adresse IP [ip 2001:db8:0:1::2] bloquée.
IP [ip 192.168.1.xxx] was seen again.
The meeting is at 10 on Monday.
We met at the station at 5:30 and left.
She looked at him and laughed.
He lives at 24 High Street since 1998.
The order 6625883203433323 was shipped.
And then 9000426309966109 of them were there.
Part number 12-3456-789 is out of stock.
Version 2.0.1 came out on 2013-05-17 .
It costs $1,299.99 or 1.299,99 euros.
In 1987 about 3,500,000 people lived there.
token = "9c8b45435718dcc700c184a7e303cdc64c6a8f7f"
Section 4.2.1 explains why 3.14159 matters.
Das Haus von 1875 hat 12 Zimmer und 3 Bäder.
Am 17.05.2013 um 14:30 Uhr beginnt es.
Le 17/05/2013 nous étions 250 à Paris.
El 3 de mayo de 1808 , hace 200 años.
They dot the landscape, one point at a time.
Der Punkt ist wichtig, le point est important, el punto es claro.
Licensed under the Apache License, Version 2.0.
Call it what you want, the number of people grew.
Phone calls and email are part of the work.
Page 12 of 345 , line 6789
1 2 3 4 5 6 7 8 9 10 11 12
12345 67890 13579 24680
0.5 1.25 3.75 10.0 99.9
ISBN 978-3-16-148410-0 was printed in 2004.
THE TOTAL WAS 1500 !! AND MORE !!
The ratio of 16:9 and a range of 10-20 km
This card is for you, the host is at home.
Most of the text has no such thing in it at all.
The file notes.txt lies below www.example.org and so does index.html there.
The end.The start. One sentence.Another one.Und so.weiter
one.two one.two one.two one.two one.two
A request from [ip 10.20.30.40] came in.
Le serveur [ip 172.16.254.1] ne répond pas.
The The The The The The
to to to to to to to to
pour pour pour pour pour pour
En En En En En En En
On this, this, this, this, this, this, this
de de de de de at at at at at dot dot dot dot
Und so weiter, bis es Abend wird. Ainsi de suite. Y así todo.
"""
NEAR = (-2, -1, 0, 1, 2)  # neighbours whose features count
STEPS, RATE, DECAY = 400, 0.05, 0.002  # of the training
EDGE = ""  # stands for the neighbour beyond the end of a line

_APART = np.zeros(256, dtype=bool)
_APART[[9, 10, 11, 12, 13, 32]] = True
_MARKED = re.compile(r"\[(%s) ((?:[^\[\]]|\[[a-z]+\])+)\]" % "|".join(KINDS))

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


@dataclass(frozen=True)
class PersonalDataModel:
    """Weights of features for each of the kinds, the first being ordinary words, and of one kind following another."""

    features: dict[str, int]
    weights: np.ndarray  # neighbour, feature, kind
    follows: np.ndarray


def _shapes(words: pa.Array) -> pa.Array:
    """Words with runs of capitals as A, of other letters as a, and digits as 9."""
    for pattern, sign in ((r"\p{Lu}+", "A"), (r"[\p{L}\p{M}]*[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Nd}", "9")):
        words = pc.replace_substring_regex(words, pattern, sign)
    return words


def _features(shape: str) -> list[str]:
    """What counts of a shape: itself, its order of parts, its number of digits and its signs."""
    digits = shape.count("9")
    bare = shape.strip("\"'.,;:!?*#$%&<>")
    return [f"shape {bare[:40]}", f"parts {re.sub('9+', '9', bare)[:40]}", f"digits {min(digits, 20)}", "any",
            *{f"sign {c}" for c in bare if not c.isalnum()}]


def _plain(words: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_trim(words, "\"'.,;:!?*#$%&<>"))


class _Tokens:
    """Words of a batch and the lines that they stand in."""

    def __init__(self, column: pa.Array) -> None:
        self.data, self.offsets = text_buffer(column)
        self.starts, words = split_words(self.data, self.offsets, _APART)
        self.words, self.ids = words.dictionary, words.indices.to_numpy().astype(np.int64)
        new_line = np.append(self.data == 10, False)
        new_line[self.offsets] = True
        self.lines = np.cumsum(new_line)[self.starts]

    def near(self, shift: int) -> np.ndarray:
        """The id of each word's neighbour, or that of the edge where the line ends."""
        out = np.full(len(self.ids), len(self.words))
        here = np.arange(max(0, -shift), len(out) - max(0, shift))
        here = here[self.lines[here] == self.lines[here + shift]] if len(here) else here
        out[here] = self.ids[here + shift]
        return out

    def features(self, known: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of a shape and a feature, the shape of every word, and the feature of every word itself or -1; the edge comes last."""
        shapes = _shapes(self.words).dictionary_encode()
        names = [_features(s) for s in shapes.dictionary.to_pylist()] + [["edge"]]
        pairs = [(i, known[f]) for i, fs in enumerate(names) for f in fs if f in known]
        plain = _plain(self.words)
        own = pc.index_in(plain, value_set=pa.array([f[5:] if f.startswith("word ") else "\n" for f in known], plain.type))
        return (np.array(pairs, dtype=np.int64).reshape(-1, 2), np.append(shapes.indices.to_numpy(), len(names) - 1).astype(np.int64),
                np.append(pc.fill_null(own, -1).to_numpy(), -1).astype(np.int64))


def _labelled() -> tuple[pa.Array, list[list[tuple[int, int, int]]]]:
    """The lines of :data:`LABELLED` without brackets, and the spans (start, end, kind) in their UTF-8 bytes."""
    lines, spans = [], []
    for line in LABELLED.strip().split("\n"):
        text, found, at = "", [], 0
        for m in _MARKED.finditer(line):
            text += line[at:m.start()]
            found.append((len(text.encode()), len((text + m[2]).encode()), KINDS.index(m[1]) + 1))
            text, at = text + m[2], m.end()
        lines.append(text + line[at:])
        spans.append(found)
    return pa.array(lines, pa.large_string()), spans


def _log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis=axis)) + top.squeeze(axis)


def train_personal_data() -> PersonalDataModel:
    """Fit the random field to :data:`LABELLED` by gradient ascent on its penalised likelihood."""
    column, spans = _labelled()
    tokens = _Tokens(column)
    names = {f for s in _shapes(tokens.words).to_pylist() for f in _features(s)} | {"edge"}
    names |= {f"word {w}" for w in _plain(tokens.words).to_pylist() if w.isalpha()}
    known = {f: i for i, f in enumerate(sorted(names))}
    pairs, shape_of, own = tokens.features(known)
    by_shape = np.zeros((shape_of[-1] + 1, len(known)))
    by_shape[pairs[:, 0], pairs[:, 1]] = 1
    by_word = by_shape[shape_of]
    by_word[own >= 0, own[own >= 0]] = 1
    inputs = np.concatenate([by_word[tokens.near(k)] for k in NEAR], axis=1)

    row = np.searchsorted(tokens.offsets, tokens.starts, side="right") - 1
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kinds, size = len(KINDS) + 1, (len(spans), int(place.max()) + 1)
    truth, real = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=bool)
    real[row, place] = True
    for i, start in enumerate(tokens.starts - tokens.offsets[row]):
        truth[row[i], place[i]] = next((k for a, b, k in spans[row[i]] if a <= start < b), 0)
    one = np.eye(kinds)
    last = real & ~np.append(real[:, 1:], np.zeros((len(real), 1), dtype=bool), axis=1)
    # A line begins and ends among ordinary words.
    before = np.append(np.zeros((len(truth), 1), dtype=np.int64), truth[:, :-1], axis=1)
    used = np.einsum("na,nb->ab", one[before[real]], one[truth[real]]) + np.einsum("na,b->ab", one[truth[last]], one[0])

    params = np.zeros((inputs.shape[1] + kinds, kinds))
    speed, scale = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, STEPS + 1):
        weights, follows = params[:-kinds], params[-kinds:]
        scores = np.zeros((*size, kinds))
        scores[row, place] = inputs @ weights
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        for t in range(size[1]):
            ahead[:, t] = scores[:, t] + (follows[0] if t == 0 else _log_sum(ahead[:, t - 1, :, None] + follows, 1))
        for t in reversed(range(size[1])):
            later = behind[:, t + 1] + scores[:, t + 1] if t + 1 < size[1] else np.zeros_like(scores[:, t])
            behind[:, t] = np.where(last[:, t, None], follows[:, 0], _log_sum(follows + later[:, None, :], 2))
        total = _log_sum(ahead[:, 0] + behind[:, 0], 1)
        here = np.exp(ahead + behind - total[:, None, None])
        pair = np.exp(ahead[:, :-1, :, None] + follows + (behind + scores)[:, 1:, None, :] - total[:, None, None, None])
        expected = (pair[real[:, 1:]].sum(axis=0) + np.einsum("na,b->ab", here[last], one[0]) + np.einsum("a,nb->ab", one[0], here[:, 0]))
        gradient = np.concatenate([inputs.T @ (one[truth[row, place]] - here[row, place]), used - expected]) - DECAY * params
        speed, scale = 0.9 * speed + 0.1 * gradient, 0.99 * scale + 0.01 * gradient ** 2
        params = params + RATE * (speed / (1 - 0.9 ** step)) / (np.sqrt(scale / (1 - 0.99 ** step)) + 1e-8)
    return PersonalDataModel(known, params[:-kinds].reshape(len(NEAR), len(known), kinds), params[-kinds:])


def _viterbi(scores: np.ndarray, lengths: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The best kinds of all chains, whose scores lie one after the other; chains begin and end among ordinary words."""
    order = np.argsort(-lengths, kind="stable")
    first, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    best, came, longest = np.zeros((0, 0)), [], int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")  # chains longer than t
    ends = np.zeros(len(lengths), dtype=np.int64)
    for t in range(longest):
        n = active[t]
        ways = best[:n, :, None] + follows if t else np.repeat(follows[None, :1], n, axis=0)
        came.append(ways.argmax(axis=1).astype(np.int8))
        best = ways.max(axis=1) + scores[first[:n] + t]
        upto = active[t + 1] if t + 1 < longest else 0
        ends[upto:n] = (best[upto:] + follows[:, 0]).argmax(axis=1)
    out = np.zeros(len(scores), dtype=np.int64)
    for t in reversed(range(longest)):
        n = active[t]
        out[first[:n] + t] = ends[:n]
        ends[:n] = came[t][np.arange(n), ends[:n]]
    return out


def _open_words(scores: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """Which words the best decoding may call personal data.

    A run of such words is only worth it if it gains on ordinary ones in sum, transitions included. So a word is ordinary for certain
    if no run through it can, and these greatest sums follow from running sums.
    """
    into, out, within = ((f - follows[0, 0]).max() for f in (follows[0, 1:], follows[1:, 0], follows[1:, 1:]))
    gains = scores[:, 1:].max(axis=1) - scores[:, 0] + within
    sums = np.append(0, np.cumsum(gains))
    best_end = np.maximum.accumulate(sums[:0:-1])[::-1]
    return best_end - np.minimum.accumulate(sums)[:-1] >= within - into - out


def _decode(tokens: _Tokens, model: PersonalDataModel) -> np.ndarray:
    """The kind of every word, 0 for ordinary ones."""
    pairs, shape_of, own = tokens.features(model.features)
    scores = np.zeros((len(tokens.ids), len(KINDS) + 1))
    for shift, weights in zip(NEAR, model.weights):
        by_shape = np.zeros((shape_of[-1] + 1, scores.shape[1]))
        np.add.at(by_shape, pairs[:, 0], weights[pairs[:, 1]])
        by_word = by_shape[shape_of]
        by_word[own >= 0] += weights[own[own >= 0]]
        scores += by_word[tokens.near(shift)]
    follows = model.follows
    unsure = np.flatnonzero(_open_words(scores, follows))
    out = np.zeros(len(scores), dtype=np.int64)
    opens = np.append(True, (np.diff(unsure) > 1) | (np.diff(tokens.lines[unsure]) > 0))[:len(unsure)]
    out[unsure] = _viterbi(scores[unsure], np.diff(np.append(np.flatnonzero(opens), len(unsure))), follows)
    return out


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of personal data with a fixed form, in order."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            free = m.end()
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def _learned_spans(tokens: _Tokens, model: PersonalDataModel) -> dict[int, list[tuple[int, int, int]]]:
    """By row, the spans (start, kind, end) that the model finds, in code points."""
    kinds = _decode(tokens, model)
    words = np.flatnonzero(kinds)
    if not len(words):
        return {}
    new = np.append(True, (np.diff(words) > 1) | (np.diff(kinds[words]) != 0) | (np.diff(tokens.lines[words]) > 0))
    firsts, lasts = words[new], words[np.append(new[1:], True)]
    points = np.append(0, np.cumsum(tokens.data & 0xC0 != 0x80))
    out: dict[int, list[tuple[int, int, int]]] = {}
    for first, last in zip(firsts, lasts):
        row = int(np.searchsorted(tokens.offsets, tokens.starts[first], side="right")) - 1
        start = int(tokens.starts[first])
        text = bytes(tokens.data[start:tokens.starts[last]]).decode() + tokens.words[int(tokens.ids[last])].as_py()
        inner = re.search(r"[\w+(\[].*[\w)\]]", text, re.S)
        if inner:
            begin = int(points[start] - points[tokens.offsets[row]]) + inner.start()
            out.setdefault(row, []).append((begin, int(kinds[first]) - 1, begin + len(inner[0])))
    return out


def find_personal_data(documents: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row of ``documents (doc_id, text, ...)``.

    ``spans`` holds ``kind``, ``start`` and ``end`` in code points, the end exclusive, and ``fixed``: whether a pattern found the span
    or the model. They ascend by start, then in the order of :data:`KINDS`. The model's spans never overlap those of patterns.
    Null and empty texts have no spans; repeated rows stay; a null ``doc_id`` is kept; an empty table gives an empty result.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            learned, rows = _learned_spans(_Tokens(batch.column("text")), model), []
            for row, text in enumerate(batch.column("text").to_pylist()):
                fixed = find_patterns(text or "")
                spans = [(*s, True) for s in fixed] + [(*s, False) for s in _apart(learned.get(row, []), fixed)]
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "fixed": f} for a, k, b, f in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, _SPANS)], names=["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, spans array<struct<kind:string,start:long,end:long,fixed:boolean>>")


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("fixed", pa.bool_())]))


def _apart(learned: list[tuple[int, int, int]], fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The learned spans that no fixed one overlaps; both ascend."""
    out, ends = [], np.maximum.accumulate([0, *(b for _, _, b in fixed)])
    starts = [a for a, _, _ in fixed]
    for start, kind, end in learned:
        before = int(np.searchsorted(starts, end))  # fixed spans that start before this one's end
        if ends[before] <= start:
            out.append((start, kind, end))
    return out
