"""Language of texts, word by word, by a linear-chain conditional random field.

Every word gets a score for each language from its letters: beginnings, ends
and all other stretches of up to four letters, and the languages in which the
word was seen in a lexicon. The chain adds a score for each pair of languages
of neighbouring words. Forward and backward passes then give the chance of each
language for each word, so that a text that switches languages is labelled
part by part. The language with the largest share of words names the text.

The field is fitted on a bounded sample of labelled texts. Labelled texts are
hardly mixed, so training sequences are put together from passages in several
languages; otherwise no switch could be learned.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import with_text_columns

#: Labelled texts per language that the field is fitted on, and words of each.
SAMPLE_PER_LANGUAGE = 500
SAMPLE_WORDS = 48
MAX_LANGUAGES = 100
#: Texts without any letter are given this language.
UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")  # also matches signs such as a half, which are no letters
_SLOTS = 1 << 18  # weights for each language; stretches of letters are hashed to them
_LONGEST = 4
_PASSAGE, _SEQUENCE = 24, 96  # words of a training passage and sequence
_MIN_TEXTS = 3  # texts of the sample that have a word of the lexicon
_STEPS = 40
_RESCALE = 4  # steps after which small chances are scaled up again
_LEAST = -60.0  # logarithm of the least factor of a word or pair, so that chances stay above 0 until then
_KNOWN_WORDS = 200_000  # words whose scores a task remembers


def words_of(text: bytes) -> list[str]:
    """Stretches of letters, in small letters."""
    words = _WORD.findall(text.decode("utf-8", "replace").lower())
    if all(map(str.isalpha, words)):
        return words
    return [word for word in words if any(map(str.isalpha, word))]


def letter_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, slot) of each stretch of one to four letters.

    Marks stand at both ends of a word, so its beginnings and ends differ from the same letters inside.
    """
    letters = np.frombuffer("".join(f"<{word}>" for word in words).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    lengths = np.array([len(word) + 2 for word in words], np.int64)
    word = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(letters))
    found = np.zeros(len(letters), np.uint64)
    rows, slots = [], []
    for n in range(1, _LONGEST + 1):
        found = found[: len(letters) - n + 1] * np.uint64(0x100000001B3) + letters[n - 1 :] + np.uint64(n)
        inside = left[: len(found)] >= n
        mixed = found[inside] * np.uint64(0x9E3779B97F4A7C15)
        rows.append(word[: len(found)][inside])
        slots.append((mixed >> np.uint64(64 - 18)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(slots)


def _pass(scores: np.ndarray, fresh: np.ndarray, switch: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Chances of each language at each word, given the words before it in its text.

    ``scores`` are factors of each word, ``fresh`` marks the first word of a
    text. All words are cut into lanes of equal length. The effect of a lane on
    any beginning is a matrix, so the lanes' beginnings follow from each other
    and all lanes are then worked through side by side, whatever the texts' lengths.
    """
    size, languages = scores.shape
    steps = max(1, int(np.sqrt(size) / 2))
    lanes = -(-size // steps)
    padded = np.ones((lanes * steps, languages))
    padded[:size] = scores
    # Lanes come last, so every operation runs over all of them at once.
    factors = np.ascontiguousarray(padded.reshape(lanes, steps, languages).transpose(1, 2, 0))
    fresh = np.concatenate([fresh, np.zeros(lanes * steps - size, bool)]).reshape(lanes, steps).T.copy()
    onward = np.ascontiguousarray(switch.T)

    def step(state: np.ndarray, at: int) -> np.ndarray:
        after = onward @ state
        if (first := np.flatnonzero(fresh[at])).size:
            after[..., first] = state[..., first].sum(-2, keepdims=True) * start[:, None]
        after *= factors[at]
        if at % _RESCALE == 0:
            after /= after.max((0, 1) if after.ndim == 3 else 0)
        return after

    effect = np.repeat(np.eye(languages)[:, :, None], lanes, 2)
    for at in range(steps):
        effect = step(effect, at)
    begin = np.empty((languages, lanes))
    state = np.full(languages, 1 / languages)
    for lane, one in enumerate(np.ascontiguousarray(effect.transpose(2, 0, 1))):
        begin[:, lane] = state
        state = state @ one
        state /= state.sum()
    found = np.empty((steps, languages, lanes))
    state = begin
    for at in range(steps):
        found[at] = state = step(state, at)
    return found.transpose(2, 0, 1).reshape(-1, languages)[:size]


@dataclass
class Chain:
    """Forward and backward passes over the words of some texts.

    ``scores`` and ``switch`` are logarithms; ``lengths`` are the words of each text, none of them 0.
    """

    scores: np.ndarray
    lengths: np.ndarray
    switch: np.ndarray

    def __post_init__(self):
        self.factors = np.exp(np.maximum(self.scores - self.scores.max(1, keepdims=True), _LEAST))
        self.steps = np.exp(np.maximum(self.switch - self.switch.max(), _LEAST))
        ends = np.cumsum(self.lengths)
        first = np.zeros(len(self.scores), bool)
        self.last = first.copy()
        first[ends - self.lengths] = True
        self.last[ends - 1] = True
        every = np.ones(self.scores.shape[1])
        self.forward = _pass(self.factors, first, self.steps, every)
        self.backward = _pass(self.factors[::-1], self.last[::-1], self.steps.T, every)[::-1]

    def word_chances(self) -> np.ndarray:
        """Chance of each language for each word."""
        # Both passes hold a word's own factor, which counts once.
        both = self.forward * self.backward / self.factors
        return both / both.sum(1, keepdims=True)

    def expected_pairs(self) -> np.ndarray:
        """Expected number of neighbouring words in each pair of languages."""
        at = np.flatnonzero(~self.last)
        joint = self.forward[at][:, :, None] * self.steps * self.backward[at + 1][:, None, :]
        return (joint / joint.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class LanguageModel:
    """Weights of the field.

    ``letters`` has a row for each slot, ``lexicon`` the log shares of the
    languages for each word it knows, ``trust`` their weight, ``switch`` a
    score for each pair of neighbouring languages.
    """

    languages: list[str]
    letters: np.ndarray
    lexicon: dict[str, np.ndarray]
    trust: float
    switch: np.ndarray
    _known: dict[str, int] = field(default_factory=dict, repr=False)
    _scores: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_scores": None}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Score of each language for each of some different words; 0 for all if it has no letter."""
        found = np.zeros((len(words), len(self.languages)))
        if words:
            row, slot = letter_features(words)
            for language in range(len(self.languages)):
                found[:, language] = np.bincount(row, self.letters[slot, language], len(words))
            for at, word in enumerate(words):
                if word in self.lexicon:
                    found[at] += self.trust * self.lexicon[word]
        return found

    def scores(self, words: list[str]) -> np.ndarray:
        """Scores of the words of a batch. Those of different words are computed once and remembered."""
        if self._scores is None or len(self._known) > _KNOWN_WORDS:
            self._known, self._scores = {}, np.empty((0, len(self.languages)), np.float32)
        new = list(set(words) - self._known.keys())
        if new:
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new)), strict=True))
            self._scores = np.concatenate([self._scores, self.word_scores(new).astype(np.float32)])
        return self._scores[np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))]

    def label(self, texts: list[bytes]) -> list[tuple[list[str], np.ndarray]]:
        """The words of each text with their chances for each language."""
        words = [words_of(text) for text in texts]
        lengths = np.array([len(x) for x in words], np.int64)
        chances = np.empty((0, len(self.languages)))
        if lengths.sum() and self.languages:
            scores = self.scores([word for x in words for word in x])
            chances = Chain(scores.astype(float), lengths[lengths > 0], self.switch).word_chances()
        ends = np.cumsum(lengths)
        return [(x, chances[end - len(x) : end]) for x, end in zip(words, ends.tolist(), strict=True)]

    def predict(self, texts: list[bytes]) -> list[list]:
        """The language with the largest share of each text's words, and that share."""
        languages, shares = [], []
        for _, chances in self.label(texts):
            share = chances.mean(0) if len(chances) else np.zeros(0)
            languages.append(self.languages[int(share.argmax())] if len(share) else UNDETERMINED)
            shares.append(min(1.0, float(share.max(initial=0))))
        return [languages, shares]


def _training_sequences(passages: list[tuple[int, list[str]]], seed: int = 0) -> list[list[tuple[int, list[str]]]]:
    """Short passages of labelled texts, shuffled and joined to sequences of about equal length."""
    parts = [(y, words[at : at + _PASSAGE]) for y, words in passages for at in range(0, len(words), _PASSAGE)]
    order = np.random.default_rng(seed).permutation(len(parts))
    per_sequence = _SEQUENCE // _PASSAGE
    return [[parts[i] for i in order[at : at + per_sequence]] for at in range(0, len(order), per_sequence)]


def fit_field(passages: list[tuple[str, list[str]]], steps: int = _STEPS) -> LanguageModel:
    """Fit the field to passages of one language each by gradient steps on its likelihood."""
    languages = sorted({language for language, words in passages if words})
    if not languages:
        return LanguageModel([], np.zeros((_SLOTS, 0), np.float32), {}, 0.0, np.zeros((0, 0)))
    number = {language: at for at, language in enumerate(languages)}
    coded = [(number[language], words) for language, words in passages if words]
    size = len(languages)

    texts_with: dict[str, np.ndarray] = {}
    for y, words in coded:
        for word in set(words):
            texts_with.setdefault(word, np.zeros(size))[y] += 1
    lexicon = {word: np.log((n + 0.1) / (n.sum() + 0.1 * size)) for word, n in texts_with.items() if n.sum() >= _MIN_TEXTS}

    sequences = _training_sequences(coded)
    words = [word for sequence in sequences for _, part in sequence for word in part]
    gold = np.array([y for sequence in sequences for y, part in sequence for _ in part])
    lengths = np.array([sum(len(part) for _, part in sequence) for sequence in sequences])
    different = list(dict.fromkeys(words))
    place = {word: at for at, word in enumerate(different)}
    token = np.array([place[word] for word in words])
    row, slot = letter_features(different)
    used, slot = np.unique(slot, return_inverse=True)
    shares = np.array([lexicon.get(word, np.zeros(size)) for word in different])

    last = np.zeros(len(words), bool)
    last[np.cumsum(lengths) - 1] = True
    pair = np.flatnonzero(~last)
    letters, trust, switch = np.zeros((len(used), size)), np.ones(1), np.zeros((size, size))
    weights = [letters, trust, switch]
    mean = [np.zeros_like(x) for x in weights]
    square = [np.zeros_like(x) for x in weights]
    truth = np.eye(size)[gold]
    seen_pairs = np.bincount(gold[pair] * size + gold[pair + 1], minlength=size * size).reshape(size, size)
    for n in range(1, steps + 1):
        scores = np.stack([np.bincount(row, letters[slot, y], len(different)) for y in range(size)], 1) + trust * shares
        chain = Chain(scores[token], lengths, switch)
        off = chain.word_chances() - truth
        by_word = np.stack([np.bincount(token, off[:, y], len(different)) for y in range(size)], 1)
        slopes = [
            np.stack([np.bincount(slot, by_word[row, y], len(used)) for y in range(size)], 1) + 0.5 * letters,
            np.array([(by_word * shares).sum()]),
            chain.expected_pairs() - seen_pairs + 0.5 * switch,
        ]
        for x, slope, m, v in zip(weights, slopes, mean, square, strict=True):
            m += 0.1 * (slope - m)
            v += 0.01 * (slope**2 - v)
            x -= 0.1 * (m / (1 - 0.9**n)) / (np.sqrt(v / (1 - 0.99**n)) + 1e-8)
    every = np.zeros((_SLOTS, size), np.float32)
    every[used] = letters
    return LanguageModel(languages, every, lexicon, float(trust[0]), switch)


def fit_languages(texts: DataFrame, key: str = "doc_id") -> LanguageModel:
    """Fit a model to labelled texts (``key``, ``text``, ``lang``).

    Up to 500 texts of each of the 100 most frequent languages are used,
    chosen by a hash of their key, and 48 words of each from a place that
    depends on its length. Rows without a label or text are left out. Without
    any, the model knows no language.
    """
    labelled = texts.where(F.col("lang").isNotNull() & F.col(key).isNotNull())
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    if not counts:
        return fit_field([])
    order = [F.xxhash64(key), F.col(key)]
    chosen = [labelled.where(F.col("lang") == row.lang).select(key, "lang").orderBy(*order).limit(SAMPLE_PER_LANGUAGE) for row in counts]
    # At most 50,000 keys, so the broadcast has a fixed bound.
    keys = reduce(DataFrame.unionAll, chosen).distinct()

    def passages(rows: list[bytes]) -> list[list]:
        words = [words_of(text) for text in rows]
        starts = [zlib.crc32(b"%d" % len(x)) % max(1, len(x) - SAMPLE_WORDS + 1) for x in words]
        return [[x[at : at + SAMPLE_WORDS] for x, at in zip(words, starts, strict=True)]]

    sample = labelled.select(key, "lang", "text").join(F.broadcast(keys), [key, "lang"]).where("text is not null")
    sample = with_text_columns(sample, "text", "words array<string>", passages).select(key, "lang", "words")
    rows = sample.dropDuplicates([key, "lang"]).collect()
    return fit_field(sorted((row.lang, row.words) for row in rows))


def identify_languages(df: DataFrame, model: LanguageModel, column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the text's words in that language.

    Texts that are null or have no letter get ``und`` and 0, as all do from a
    model that knows no language. Whole texts are read, each row alone. All
    other columns stay; ones named like a new column are replaced.
    """
    return with_text_columns(df, column, "lang_pred string, score double", model.predict)


def label_passages(df: DataFrame, model: LanguageModel, column: str = "text") -> DataFrame:
    """Add ``passages``: neighbouring words in one language, each with the language and its words.

    Texts that are null or have no letter have none.
    """

    def compute(texts: list[bytes]) -> list[list]:
        rows = []
        for words, chances in model.label(texts):
            labels = chances.argmax(1) if len(chances) else np.zeros(len(words), int)
            cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(words)] if len(chances) else []
            rows.append([{"lang": model.languages[labels[a]], "words": words[a:b]} for a, b in zip(cuts, cuts[1:], strict=False)])
        return [rows]

    return with_text_columns(df, column, "passages array<struct<lang: string, words: array<string>>>", compute)


def is_held_out(key: str) -> Column:
    """Rows kept from learning, to measure the model: a fifth, by a checksum of the key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model learned from those that aren't held out."""
    documents = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(documents.where(~is_held_out("doc_id")))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out("doc_id").alias("held_out"), "lang_pred", "score")
