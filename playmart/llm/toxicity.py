"""Score texts for toxicity with a string kernel that sees through altered insults.

Two words are alike if they share short subsequences: four letters in order, or with one more
in between, which lowers the weight. So ``idiot`` is close to ``id-iot``,
``i d i o t`` and ``idxiot``, and a word with an unknown ending to others of its stem. A support
vector machine over this kernel is fitted on sentences of labelled texts, by Nyström's
method: words are described by their likeness to a few hundred landmark words. A sentence
is as toxic as its worst word. All sentences of a harmless text are harmless; of a toxic
text, those that look worst are taken to be toxic, which is settled in a few rounds.

As the kernel is a sum over subsequences, the fitted machine comes down to one weight for
each of them. Scoring a text is a look-up per subsequence, whatever the number of landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.words import NOT_SPACE, mix, slices, text_bytes
from playmart.sources.tables import read_table

SAMPLE = 2000          # labelled texts of each kind to learn from, at most
LONGEST = 100_000      # characters; longer texts are scored, but not learned from
LANDMARKS = 256        # at most, half of them words of toxic texts
ROUNDS = 3             # in which the toxic sentences are settled
SURE = 0.9995          # share of harmless sentences that a sentence must surpass to be toxic for sure
GAP = 0.5              # weight of a subsequence for each letter that it leaves out
ALTERED = 20           # different altered forms of an insult to learn from, at most
WORDS = 100_000        # looked at in one go
SLOTS = 1 << 20        # subsequences are numbered by a hash below this
# Places of a subsequence's letters, counted from its first one, and the letters left out.
SHAPES = [(a, b, c, c - 3) for c in (3, 4) for b in range(2, c) for a in range(1, b)]
_BEGIN, _END = ord("^"), ord("$")
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_STOP = np.array([chr(b) in ".!?\n" for b in range(256)])
_CODES = (mix(np.arange(1, 1025, dtype=np.uint64)) % np.uint64(SLOTS)).astype(np.uint32).reshape(4, 256)
# By the length of a word with its two marks: the norm that keeps long words from counting more.
_NORM = np.sqrt(np.maximum(1, sum(GAP ** (2 * gaps) * np.maximum(np.arange(4096) - last, 0) for _, _, last, gaps in SHAPES)))
NOTHING = -2.0         # score of a text without words


@dataclass
class Letters:
    """The letters of each word between two marks, with the word's sentence and text."""

    data: np.ndarray      # all words, one after the other
    start: np.ndarray     # where each begins in data
    length: np.ndarray
    sentence: np.ndarray  # its number over all texts, ascending
    row: np.ndarray

    @property
    def keys(self) -> np.ndarray:
        """A fingerprint of each word."""
        place = np.arange(len(self.data)) - np.repeat(self.start, self.length)
        return np.add.reduceat(mix(self.data + np.uint64(256) * place.astype(np.uint64)), self.start) if len(self.start) else np.zeros(0, np.uint64)

    @classmethod
    def of(cls, texts: pa.Array) -> Letters:
        """Words in small letters. Signs and digits within a word are left out; letters that stand
        alone side by side are one word."""
        raw, offsets = text_bytes(pc.utf8_lower(texts.cast(pa.large_string())))
        at = np.flatnonzero(_LETTER[raw])
        data = raw[at]
        if not len(at):
            none = np.zeros(0, np.int64)
            return cls(data, none, none, none, none)
        row = np.searchsorted(offsets, at, side="right") - 1
        spaces = np.cumsum(~NOT_SPACE[raw])[at]
        sentence = np.cumsum(_STOP[raw])[at] + row  # a text's end is the end of a sentence, too
        first = np.flatnonzero(np.concatenate([[True], (np.diff(spaces) > 0) | (np.diff(row) > 0)]))
        alone = np.diff(np.append(first, len(at))) == 1
        joined = np.concatenate([[False], alone[1:] & alone[:-1] & (np.diff(sentence[first]) == 0)])
        first = first[~joined]
        length = np.diff(np.append(first, len(at)))
        word = np.repeat(np.arange(len(first)), length)
        out = np.full(len(at) + 2 * len(first), _END, np.uint8)
        start = first + 2 * np.arange(len(first))
        out[start] = _BEGIN
        out[np.arange(len(at)) + 2 * word + 1] = data
        return cls(out, start, length + 2, sentence[first], row[first])

    def take(self, words: np.ndarray) -> Letters:
        length = self.length[words]
        ends = np.cumsum(length)
        start = ends - length
        at = np.arange(ends[-1] if len(ends) else 0) - np.repeat(start - self.start[words], length)
        return Letters(self.data[at], start, length, self.sentence[words], self.row[words])

    @property
    def norm(self) -> np.ndarray:
        return _NORM[np.minimum(self.length, len(_NORM) - 1)]

    def subsequences(self, shapes=SHAPES) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """For each shape: where such a subsequence begins, its number, and its weight."""
        codes = [c[self.data] for c in _CODES]
        room = np.repeat(self.start + self.length, self.length) - np.arange(len(self.data))
        for a, b, last, gaps in shapes:
            if len(self.data) > last:
                slot = codes[0][:-last] ^ codes[1][a:a - last] ^ codes[2][b:b - last] ^ codes[3][last:]
                yield room[:-last] > last, slot, GAP ** gaps

    def weighed(self, weights: np.ndarray) -> np.ndarray:
        """Per word: the sum of its subsequences' ``weights``, over its norm."""
        if len(self.start) > WORDS:
            return np.concatenate([self.take(np.arange(at, min(at + WORDS, len(self.start)))).weighed(weights)
                                   for at in range(0, len(self.start), WORDS)])
        total = np.zeros(len(self.data), np.float32)
        for inside, slot, weight in self.subsequences():
            total[:len(slot)] += weights[slot] * (inside * np.float32(weight))
        return np.add.reduceat(total, self.start) / self.norm if len(self.start) else np.zeros(0)


def _worst(values: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the greatest value of each group, and of the second greatest (-1 if none).
    ``group`` is ascending."""
    order = np.lexsort((-values, group))
    first = np.flatnonzero(np.diff(group, prepend=-1))
    second = np.append(first[1:], len(group)) - first > 1
    return order[first], np.where(second, order[np.minimum(first + 1, len(group) - 1)], -1)


def _telling(words: Letters, toxic: np.ndarray) -> np.ndarray:
    """In how many toxic (1) and harmless (0) texts each subsequence without gaps occurs."""
    counts = np.zeros((2, SLOTS), np.float32)
    for inside, slot, _ in words.subsequences(SHAPES[:1]):
        text = np.repeat(words.row, words.length)[:len(slot)]
        pairs = np.unique(text[inside] * SLOTS + slot[inside])
        for label in (0, 1):
            counts[label] = np.bincount(pairs[toxic[pairs // SLOTS] == label] % SLOTS, minlength=SLOTS)
    return counts


def _likeness(words: Letters, landmarks: Letters) -> np.ndarray:
    """The kernel between all words and all landmarks."""
    used = np.unique(np.concatenate([slot[inside] for inside, slot, _ in landmarks.subsequences()]))
    number = np.full(SLOTS, -1, np.int32)
    number[used] = np.arange(len(used))
    table = np.zeros((len(used), len(landmarks.start)), np.float32)
    owner = np.repeat(np.arange(len(landmarks.start)), landmarks.length)
    for inside, slot, weight in landmarks.subsequences():
        np.add.at(table, (number[slot[inside]], owner[:len(slot)][inside]), weight)
    out = np.zeros((len(words.start), len(landmarks.start)), np.float32)
    for inside, slot, weight in words.subsequences():
        row = np.where(inside, number[slot], -1)
        for place in range(int(words.length.max(initial=0))):
            at = words.start + place
            own = np.flatnonzero((place < words.length) & (at < len(row)))
            own = own[row[at[own]] >= 0]
            out[own] += np.float32(weight) * table[row[at[own]]]
    return out / words.norm[:, None].astype(np.float32) / landmarks.norm[None, :].astype(np.float32)


def _separate(x: np.ndarray, y: np.ndarray, cost: float) -> np.ndarray:
    """Support vector machine with squared hinge loss, by Newton's method; the last weight is the bias.
    ``y`` is 1 or -1, and both classes weigh the same."""
    x = np.column_stack([x, np.ones(len(x))])
    per = cost * len(y) / 2 / np.where(y > 0, max(1, (y > 0).sum()), max(1, (y < 0).sum()))
    keep = np.ones(x.shape[1])
    keep[-1] = 1e-3

    def loss(w):
        return w @ (keep * w) / 2 + per @ np.maximum(0, 1 - y * (x @ w)) ** 2

    w = np.zeros(x.shape[1])
    for _ in range(30):
        short = y * (x @ w) < 1
        held, c = x[short], per[short]
        slope = keep * w - 2 * held.T @ (c * (y[short] - held @ w))
        step = np.linalg.solve(np.diag(keep) + 2 * held.T @ (held * c[:, None]), slope)
        size, before = 1.0, loss(w)
        while size > 1e-4 and loss(w - size * step) > before:
            size /= 2
        w = w - size * step
        if before - loss(w) < 1e-6 * before:
            break
    return w


def _altered(words: Letters, r: np.random.Generator) -> Letters:
    """The words with one letter more, at a random place inside."""
    place = words.start + 2 + (r.random(len(words.start)) * np.maximum(1, words.length - 4)).astype(int)
    data = np.insert(words.data, place, r.integers(ord("a"), ord("z") + 1, len(place)).astype(np.uint8))
    return Letters(data, words.start + np.arange(len(place)), words.length + 1, words.sentence, words.row)


def _together(a: Letters, b: Letters) -> Letters:
    return Letters(*(np.concatenate(p) for p in (
        (a.data, b.data), (a.start, b.start + len(a.data)), (a.length, b.length), (a.sentence, b.sentence), (a.row, b.row))))


@dataclass
class Machine:
    weights: np.ndarray      # of each subsequence
    bias: float
    scale: np.ndarray        # turn a text's two worst sentences into a probability

    def sentences(self, texts: pa.Array) -> np.ndarray:
        """Per text: the scores of its worst and its second worst sentence."""
        out = np.full((len(texts), 2), NOTHING)
        words = Letters.of(texts)
        if len(words.start):
            values = np.maximum(words.weighed(self.weights) + self.bias, NOTHING)
            top, _ = _worst(values, words.sentence)
            worst, second = _worst(values[top], words.row[top])
            rows = words.row[top][worst]
            out[rows, 0] = values[top][worst]
            out[rows, 1] = np.where(second >= 0, values[top][second], NOTHING)
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.column_stack([self.sentences(texts), np.ones(len(texts))]) @ self.scale, -500, 500)))


def fit(texts: pa.Array, toxic: np.ndarray, odds: float) -> Machine:
    """Fit the machine on whole texts, of which ``toxic`` says whether they are.

    ``odds``: how many toxic texts there are for a harmless one where the texts come from.
    Without texts of both kinds, every text gets the share of toxic ones.
    """
    counts, known, keys, sentence, row, at = np.zeros((2, SLOTS), np.float32), None, [], [], [], 0
    for part in slices(pa.record_batch([texts], ["text"])):
        words = Letters.of(part.column(0))
        if len(words.start):
            counts += _telling(words, toxic[at:])
            keys.append(words.keys)
            sentence.append(words.sentence + (sentence[-1][-1] + 1 if sentence else 0))
            row.append(words.row + at)
            words = words.take(np.unique(keys[-1], return_index=True)[1])
            known = _together(known, words) if known else words
        at += part.num_rows
    if toxic.all() or not toxic.any() or not known:
        return Machine(np.zeros(SLOTS, np.float32), 0.0, np.array([0, 0, np.log(odds)]))
    sentence, row = np.concatenate(sentence), np.concatenate(row)
    keep, first = np.unique(known.keys, return_index=True)
    known, number = known.take(first), np.searchsorted(keep, np.concatenate(keys))
    r = np.random.default_rng(1)
    # At first, a subsequence weighs by how much more frequent it is in toxic texts than chance allows.
    expected = counts[0] * (toxic.sum() / (~toxic).sum())
    values = known.weighed((np.maximum(0, counts[1] - expected) / np.sqrt(expected + 1)).astype(np.float32))
    hard = np.zeros(0, np.int64)
    seen = np.zeros(len(known.start), bool)  # in harmless texts
    seen[number[~toxic[row]]] = True
    for _ in range(ROUNDS):
        top, _ = _worst(values[number], sentence)
        bad = top[toxic[row[top]]]
        good = top[~toxic[row[top]]]
        worst, _ = _worst(values[number[bad]], row[bad])
        clear = np.flatnonzero(values[number[bad]] > np.quantile(values[number[good]], SURE)) if len(good) else worst
        often = np.bincount(number[bad[np.union1d(worst, clear)]], minlength=len(known.start))
        harmless = np.unique(number[good])
        positive = np.flatnonzero((often > 0) & ~seen)
        hard = np.union1d(hard, harmless[np.argsort(-values[harmless], kind="stable")[:4000]])
        some = np.union1d(hard, r.choice(harmless, min(len(harmless), 3000), replace=False))
        many = known.take(np.repeat(positive, np.minimum(often[positive], ALTERED)))
        good = _together(many, _altered(many, r))
        half = LANDMARKS // 2
        landmarks = _together(known.take(r.permutation(positive)[:half]),
                              known.take(hard[np.argsort(-values[hard], kind="stable")[:half]]))
        size, turn = np.linalg.eigh(_likeness(landmarks, landmarks).astype(float))
        turn = turn[:, size > 1e-4 * size[-1]] / np.sqrt(size[size > 1e-4 * size[-1]])
        x = np.concatenate([_likeness(good, landmarks), _likeness(known.take(some), landmarks)]) @ turn
        y = np.repeat([1.0, -1.0], [len(good.start), len(some)])
        found = _separate(x, y, 1.0)
        share_of = (turn @ found[:-1]) / landmarks.norm
        weights = np.zeros(SLOTS)
        owner = np.repeat(np.arange(len(landmarks.start)), landmarks.length)
        for inside, slot, weight in landmarks.subsequences():
            np.add.at(weights, slot[inside], weight * share_of[owner[:len(slot)][inside]])
        machine = Machine(weights.astype(np.float32), float(found[-1]), np.zeros(3))
        values = known.weighed(machine.weights) + machine.bias
    per_text = np.concatenate([machine.sentences(part.column(0)) for part in slices(pa.record_batch([texts], ["text"]))])
    machine.scale = _probability(per_text, toxic, np.where(toxic, odds * (~toxic).sum() / toxic.sum(), 1.0))
    return machine


def _probability(x: np.ndarray, y: np.ndarray, per: np.ndarray) -> np.ndarray:
    """Logistic regression with a slight pull towards zero; ``per`` weighs the rows."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (per * p * (1 - p))[:, None]) + 0.01 * np.eye(len(w)), x.T @ (per * (p - y)) + 0.01 * w)
        w = w - step / max(1, np.abs(step).max() / 2)
        if np.abs(step).max() < 1e-8:
            break
    return w


def _held_out(doc_id: str = "doc_id"):
    """A fifth of all documents, told by their id; their labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learned(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit the machine on up to ``SAMPLE`` toxic and as many harmless ones of the labelled ``docs``.

    ``labels`` has ``doc_id`` and ``toxic``; a row with a null in either is left out, and a document
    with several is toxic if one of them says so.
    """
    known = labels.where("doc_id is not null and toxic is not null").where(~_held_out()).groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("toxic = 1").orderBy(*order).limit(SAMPLE).union(known.where("toxic = 0").orderBy(*order).limit(SAMPLE))
    odds = (counts.get(1, 0) + 0.5) / (counts.get(0, 0) + 0.5)

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [pa.array([], pa.large_string())], [np.zeros(0, bool)]
        for batch in batches:
            texts.append(batch.column(0).cast(pa.large_string()))
            toxic.append(batch.column(1).to_numpy() == 1)
        machine = fit(pa.concat_arrays(texts), np.concatenate(toxic), odds)
        yield pa.record_batch({"weights": pa.array([machine.weights.tobytes()], pa.binary()), "rest": pa.array([[machine.bias, *machine.scale]])})

    # The sample is bounded, so one task can hold it.
    found = (docs.where(F.char_length("text") <= LONGEST).join(F.broadcast(chosen), "doc_id").repartition(1)
             .sortWithinPartitions("doc_id", F.xxhash64("text")).select("text", "toxic")
             .mapInArrow(fitted, "weights binary, rest array<double>").head())
    if not found:
        return fit(pa.array([], pa.large_string()), np.zeros(0, bool), odds)
    return Machine(np.frombuffer(found["weights"], np.float32), found["rest"][0], np.array(found["rest"][1:]))


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 if the score is 0.5 or more).

    A null or empty text, and one without letters, gets the score of a text in which nothing is found. Equal
    texts get equal scores. Other columns are not looked at.
    """
    machine = learned(docs.select("doc_id", "text"), labels.select("doc_id", "toxic"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch):
                yield pa.record_batch([rows.column("doc_id"), pa.array(machine.scores(rows.column("text")))], ["doc_id", "score"])

    rows = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")
    return rows.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return scored_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
