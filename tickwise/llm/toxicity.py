"""Toxicity scores from a learned lexicon, misspellings and context.

Terms that mark toxic texts are learned from labelled rows and kept in a trie.
A Levenshtein automaton runs over that trie, so one walk along a word finds
any term it misspells. Each hit is weighed by the words around it: a term that
is quoted or reported counts apart from one that is aimed at somebody. A
logistic model turns the counts into a score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import read_texts, with_text_columns

#: Labelled texts of each class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 2000
#: Terms in the lexicon, at most: those found in most toxic texts.
LEXICON_SIZE = 1000
MIN_TERM_LENGTH = 4
#: Shorter terms must match exactly.
MIN_FUZZY_LENGTH = 5
MAX_EDITS = 1
#: How much likelier, in nats, a term's counts must be if it marks toxic texts than by chance.
MIN_EVIDENCE = 16.0
#: Share of toxic texts among those with a term, at least. Clean texts that only quote
#: it don't count, and the fitted weights allow for some that use it outright.
MIN_PURITY = 0.8
#: Words on either side of a hit that tell whether it is quoted.
CONTEXT_WORDS = 6
REPORTING_WORDS = frozenset("called quote quoted quoting said says term word wrote".split())
QUOTE_MARKS = re.compile(r"[\"“”„«»‹›]")
#: Words whose verdict a task remembers; it starts afresh beyond that.
REMEMBERED = 500_000
THRESHOLD = 0.3
EDGES = ".,;:!?()[]{}\"'“”„«»‹›…-–—*_"


class FuzzyLexicon:
    """A trie of terms, with a Levenshtein automaton over it made as words need it."""

    def __init__(self, terms: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.length_at: list[int] = [0]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.length_at.append(0)
                node = self.children[node][letter]
            self.length_at[node] = len(term)
        start = self._closed({(0, 0)})
        self.numbers = {start: 0}
        self.sets = [start]
        self.accepting = [self._accepts(start)]
        self.moves: list[dict[str, int]] = [{}]

    def _closed(self, states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Add the states reached by leaving out letters of a term."""
        todo = list(states)
        while todo:
            node, edits = todo.pop()
            if edits < MAX_EDITS:
                for child in self.children[node].values():
                    if (child, edits + 1) not in states:
                        states.add((child, edits + 1))
                        todo.append((child, edits + 1))
        return frozenset(states)

    def _accepts(self, states: frozenset[tuple[int, int]]) -> bool:
        return any(self.length_at[node] >= (MIN_FUZZY_LENGTH if edits else 1) for node, edits in states)

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.sets[state]:
            children = self.children[node]
            if letter in children:
                reached.add((children[letter], edits))
            if edits < MAX_EDITS:
                reached.add((node, edits + 1))
                reached.update((child, edits + 1) for child in children.values())
        closed = self._closed(reached)
        if closed not in self.numbers:
            self.numbers[closed] = len(self.sets)
            self.sets.append(closed)
            self.accepting.append(self._accepts(closed))
            self.moves.append({})
        self.moves[state][letter] = self.numbers[closed]
        return self.numbers[closed]

    def starts_with_term(self, word: str) -> bool:
        node = 0
        for letter in word:
            node = self.children[node].get(letter, -1)
            if node < 0:
                return False
            if self.length_at[node]:
                return True
        return False

    def misspells_term(self, word: str) -> bool:
        state = 0
        for letter in word:
            following = self.moves[state].get(letter)
            state = self._move(state, letter) if following is None else following
            if not self.sets[state]:
                return False
        return self.accepting[state]


class _Verdicts(dict):
    """For each word as it stands in a text: 1 holds a term, 2 misspells one, 0 neither."""

    def __init__(self, lexicon: FuzzyLexicon) -> None:
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> int:
        bare = word.strip(EDGES)
        verdict = 1 if self.lexicon.starts_with_term(bare) else 2 if self.lexicon.misspells_term(bare) else 0
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = verdict
        return verdict


def is_quoted(words: list[str], at: int) -> bool:
    """Whether quotation marks stand on both sides of a word, or a reporting word is near."""
    before, after = words[max(0, at - CONTEXT_WORDS) : at], words[at + 1 : at + 1 + CONTEXT_WORDS]
    own = words[at]
    opened = len(QUOTE_MARKS.findall(" ".join(before))) % 2 == 1 or bool(QUOTE_MARKS.match(own))
    closed = bool(QUOTE_MARKS.search(" ".join(after))) or bool(QUOTE_MARKS.search(own[1:]))
    return opened and closed or any(word.strip(EDGES) in REPORTING_WORDS for word in before)


def unquoted_words(words: list[str]) -> set[str]:
    """The words that stand outside quotation at least once."""
    near: set[int] = set()
    for at, word in enumerate(words):
        if QUOTE_MARKS.search(word) or word.strip(EDGES) in REPORTING_WORDS:
            near.update(range(at - CONTEXT_WORDS, at + CONTEXT_WORDS + 1))
    return {word for at, word in enumerate(words) if at not in near or not is_quoted(words, at)}


def count_hits(text: str, verdicts: _Verdicts) -> tuple[int, int, int, int]:
    """Words of a text, and its terms aimed at somebody, misspelled, and quoted."""
    words = text.lower().split()
    found = [(at, kind) for at, kind in enumerate(map(verdicts.__getitem__, words)) if kind]
    aimed = misspelled = quoted = 0
    for at, kind in found:
        if is_quoted(words, at):
            quoted += 1
        elif kind == 1:
            aimed += 1
        else:
            misspelled += 1
    return len(words), aimed, misspelled, quoted


def model_inputs(counts: np.ndarray) -> np.ndarray:
    """Logs of the counts and their rate in the text, with a constant."""
    words, hits = counts[:, :1], counts[:, 1:]
    rate = 100 * hits / np.maximum(words, 20)
    return np.hstack([np.ones_like(words), np.log1p(hits), np.log1p(rate)]).astype(float)


@dataclass
class ToxicityModel:
    """Terms and the weights of the logistic model over their counts."""

    terms: list[str]
    weights: list[float]
    _verdicts: _Verdicts | None = field(default=None, repr=False)

    def counts(self, texts: list[bytes]) -> np.ndarray:
        if self._verdicts is None:
            self._verdicts = _Verdicts(FuzzyLexicon(self.terms))
        return np.array([count_hits(text.decode(), self._verdicts) for text in texts], dtype=float).reshape(-1, 4)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-model_inputs(counts) @ np.array(self.weights)))


def marking_terms(sample: DataFrame) -> list[str]:
    """Words and word beginnings that mark the toxic texts of a sample (``text``, ``toxic``).

    A term counts wherever a toxic text has it, but in a clean one only outside quotation.
    """

    def beginnings(texts: list[bytes]) -> list[list]:
        def of(words: set[str]) -> set[str]:
            bare = {word.strip(EDGES) for word in words}
            return {word[:n] for word in bare for n in range(MIN_TERM_LENGTH, min(len(word), 16) + 1)}

        rows = []
        for text in texts:
            words = text.decode().lower().split()
            used = of(unquoted_words(words))
            rows.append((list(used), list(of(set(words)) - used)))
        return list(zip(*rows, strict=True))

    totals = sample.agg(F.sum("toxic"), F.count("*")).first()
    if not totals[0] or totals[0] == totals[1]:
        return []
    share = totals[0] / totals[1]
    terms = with_text_columns(sample, "text", "used array<string>, quoted array<string>", beginnings)
    terms = terms.withColumn("terms", F.when(F.col("toxic") == 1, F.concat("used", "quoted")).otherwise(F.col("used")))
    both, toxic = F.col("texts"), F.col("toxic_texts")
    clean = both - toxic
    evidence = toxic * F.log(toxic / both / share) + F.when(clean > 0, clean * F.log(clean / both / (1 - share))).otherwise(0)
    rows = (
        terms.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.count("*").alias("texts"), F.sum("toxic").alias("toxic_texts"))
        .where((toxic > 0) & (toxic / both >= MIN_PURITY) & (evidence > MIN_EVIDENCE))
        .orderBy(F.desc(evidence), F.desc(F.length("term")), "term")
        .limit(20 * LEXICON_SIZE)
        .collect()
    )
    chosen: list[str] = []
    for row in rows:
        if len(chosen) < LEXICON_SIZE and not any(row.term.startswith(x) or x.startswith(row.term) for x in chosen):
            chosen.append(row.term)
    return chosen


def fit_weights(inputs: np.ndarray, labels: np.ndarray, importance: np.ndarray, penalty: float = 0.1) -> list[float]:
    """Logistic regression by Newton's method; the constant isn't penalised."""
    weights = np.zeros(inputs.shape[1])
    ridge = penalty * np.eye(len(weights))
    ridge[0, 0] = 1e-6
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (importance * (chance - labels)) + ridge @ weights
        curve = (inputs * (importance * chance * (1 - chance))[:, None]).T @ inputs + ridge
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights.tolist()


def fit_toxicity(texts: DataFrame, labels: DataFrame, key: str = "doc_id") -> ToxicityModel:
    """Fit a model to labelled texts (``key``, ``text``) and (``key``, ``toxic`` 0 or 1).

    Up to 2,000 texts of each class are used, chosen by a hash of their key;
    the classes keep their true shares as weights. Rows without a label or a
    text are left out. Without examples of both classes every score is the
    share of toxic labels, or 0.
    """
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col(key).isNotNull()).select(key, F.col("toxic").cast("int"))
    totals = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    order = [F.xxhash64(key), F.col(key)]
    chosen = [labels.where(F.col("toxic") == x).orderBy(*order).limit(SAMPLE_PER_CLASS) for x in (0, 1)]
    # At most 4,000 keys, so the broadcast has a fixed bound.
    sample = texts.select(key, "text").join(F.broadcast(chosen[0].unionAll(chosen[1])), key).where("text is not null")
    sample = sample.select("text", "toxic")
    model = ToxicityModel(marking_terms(sample), [])

    def counts(rows: list[bytes]) -> list[list]:
        return [model.counts(rows).tolist()]

    rows = with_text_columns(sample, "text", "counts array<double>", counts).select("counts", "toxic").collect()
    found = np.array([row.toxic for row in rows], dtype=float)
    if not rows or found.min() == found.max():
        share = totals.get(1, 0) / max(1, sum(totals.values()))
        constant = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
        return ToxicityModel(model.terms, [constant] + [0.0] * 6)
    importance = np.where(found == 1, totals[1] / found.sum(), totals[0] / (len(found) - found.sum()))
    importance *= len(found) / importance.sum()
    return ToxicityModel(model.terms, fit_weights(model_inputs(np.array([row.counts for row in rows])), found, importance))


def score_toxicity(df: DataFrame, model: ToxicityModel, column: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and the counts behind it.

    ``n_aimed`` terms are used outright, ``n_misspelled`` are one edit away
    from a term, and ``n_quoted`` stand in quotation. Null and empty texts are
    scored as texts without terms. Clashing columns are replaced.
    """

    def compute(texts: list[bytes]) -> list[list]:
        counts = model.counts(texts)
        return [model.scores(counts).tolist(), *counts[:, 1:].astype(int).T.tolist()]

    return with_text_columns(df, column, "score double, n_aimed bigint, n_misspelled bigint, n_quoted bigint", compute)


def is_held_out(key: str) -> Column:
    """Rows kept from learning, to measure the model: a quarter, by a checksum of the key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def fit_on_folder(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """The model learned from the labelled documents of a data folder, without the held-out ones."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").where(~is_held_out("doc_id"))
    return fit_toxicity(read_texts(spark, data_dir, "documents", "doc_id"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and mark those that a filter would reject."""
    scored = score_toxicity(read_texts(spark, data_dir, "documents", "doc_id"), fit_on_folder(spark, data_dir))
    return scored.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "n_aimed",
        "n_misspelled",
        "n_quoted",
    )
