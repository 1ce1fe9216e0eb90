"""Replace personal data by surrogates that look alike.

Each detected entity gets a replacement derived from a secret key: a number
keeps its length, separators and, for cards, its valid check digit; a name
keeps its gender, script and letter case. One entity gets the same surrogate
everywhere, and names are replaced word by word, so references stay intact. Surrogates are compared across the whole
corpus, and one that two entities would share, or that is itself an entity of
the corpus, is drawn again.
"""

from __future__ import annotations

import functools
import hmac
import itertools
import re
import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.common import byte_texts, read_texts, slices, with_text_columns, write_table

#: Names of fields that hold a secret. After those that are also common words, and after a colon, as in
#: "password: required", a bare value must have a digit.
KEY_NAME = r"(?i:pass(?:word|wd|phrase|code)|pwd|(?:api|access|private|secret|auth)[ _-]?key|(?P<prose>token|secret|credentials?))"
#: Only capitalised words after a title are names.
CAPITALISED = r"[A-ZÀ-ÖØ-ÞŁŚŠŻŽА-ЯЁ][^\W\d_]+"
#: What is looked for, in order; where matches overlap, the earlier kind counts.
PATTERNS = {
    "email": r"[\w.+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}",
    "secret": r"\bAKIA[0-9A-Z]{16}\b|" + KEY_NAME + r"[\"']?[ \t]*(?:=>|:=|=|(?P<colon>:))[ \t]*(?:(?P<quote>[\"'`])(?P<quoted>(?:\\.|(?!(?P=quote))[^\\\n]){4,})(?P=quote)|(?P<bare>(?(prose)(?=\S*\d))(?(colon)(?=\S*\d))\S{6,}))",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d.]\d)",
    "card": r"(?<!\d)[2-6](?:[ -]?\d){12,18}(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\w+])(?:\+?\d{0,3}[ .-]?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)|(?:\+|00)[1-9](?:[ ./()-]{0,3}\d){7,14}(?![.]?\d)|0[1-9](?:[ .-]\d\d){4}(?![.]?\d)|0[1-9]\d{1,3}[ /-]\d{5,8}(?![.]?\d))",
    "name": rf"\b(?:Mr|Mrs|Ms|Herr|Frau|Monsieur|Madame|Señor|Señora|господин|госпожа)\.? (?:(?:von|van|de|der|di) )*{CAPITALISED}(?: {CAPITALISED})?",
}
#: One of these must stand in a text that holds the kind, for secrets in any letter case.
SIGNS = {
    "email": ("@",),
    "secret": ("akia", "pass", "pwd", "key", "token", "secret", "credential"),
    "name": ("Mr", "Ms", "Herr", "Frau", "Monsieur", "Madame", "Señor", "господин", "госпожа"),
}
LATIN_FAMILY_NAMES = """
Albers Alonso Arnaud Bailey Barnes Becker Berg Bianchi Blake Bonnet Brandt Brooks Caron Carter Castro Chapman
Cole Conti Costa Cruz Dahl Delgado Dixon Dubois Ebert Ellis Engel Esteban Fabre Ferrer Fischer Foster Franke
Gallo Garnier Gibson Graf Greco Haas Hall Hansen Hayes Herrera Hoffmann Hunt Iglesias Jensen Keller Klein
Kramer Lambert Larsen Leroy Lopez Lorenz Lund Marin Marsh Martel Mercier Meyer Molina Moreau Mills Navarro
Nilsson Novak Olsen Ortega Palmer Peters Pohl Pons Reed Renard Richter Rios Roth Rossi Sanders Santos Sauer
Serrano Silva Simon Stein Sutter Torres Vega Vidal Vogel Walsh Weber Winter Wolf York Zeller
""".split()
#: Given and family names by script, and titles that tell the gender.
NAMES = {
    "latin": {"f": ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"], "m": ["Adam", "Daniel", "Felix", "Jonas", "Leo", "Martin", "Paul", "Tomas"], "last": LATIN_FAMILY_NAMES},
    "cyrillic": {"f": ["Анна", "Вера", "Елена", "Мария", "Нина", "Ольга"], "m": ["Антон", "Борис", "Виктор", "Иван", "Олег", "Павел"], "last": ["Коваль", "Мороз", "Бондарь", "Ткач", "Гончар", "Мельник"]},
}
WORD = re.compile(r"[^\W\d_]+")
FEMALE_TITLES = frozenset(["mrs", "ms", "frau", "madame", "señora", "госпожа"])
#: Country codes have one, two or three digits, which the first two tell.
COUNTRY_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
KEPT_START = {"phone": re.compile(rf"(?:(?:\+|00)(?:{COUNTRY_CODE}))?"), "card": re.compile(r"\d"), "secret": re.compile("(?:AKIA)?")}
#: Draws of the same length; each later one is a character longer, so that one is free in the end.
SAME_LENGTH_DRAWS = 8


def is_card(number: str) -> bool:
    """Whether the digits pass the Luhn check of payment cards."""
    digits = [int(x) for x in reversed(number) if x.isdigit()]
    return sum(x if at % 2 == 0 else sum(divmod(2 * x, 10)) for at, x in enumerate(digits)) % 10 == 0


@functools.cache
def _finder(kinds: frozenset[str]) -> re.Pattern[str]:
    """A pattern for the numbers, which all soon show a digit, and for some of the other kinds."""
    named = {kind: f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()}
    numbers = "|".join(named[kind] for kind in PATTERNS if kind not in SIGNS)
    before, after = ([named[x] for x in some if x in kinds] for some in (("email", "secret"), ("name",)))
    return re.compile("|".join([*before, rf"(?=\+?[ .-]?\(?\d)(?:{numbers})", *after]))


def _matches(text: str) -> Iterator[re.Match[str]]:
    """Matches of all patterns; those that can't match in this text aren't tried."""
    folded = text.casefold()
    return _finder(frozenset(x for x in SIGNS if any(sign in (folded if x == "secret" else text) for sign in SIGNS[x]))).finditer(text)


def find_entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of each entity, in order and without overlaps.

    Each word of a name is an entity: ``given-f`` or ``given-m``, or ``family``. A
    title tells that a name follows; its words are then found in the whole text.
    """
    found, names = [], {}
    for match in _matches(text):
        if match.lastgroup == "name":
            title = match.group().partition(" ")[0]
            words = [word for word in WORD.finditer(text, match.start() + len(title), match.end()) if word.group()[0].isupper()]
            given = "given-f" if title.rstrip(".").lower() in FEMALE_TITLES else "given-m"
            for at, word in enumerate(words):
                kind, value = given if at == 0 and len(words) > 1 else "family", word.group().capitalize()
                found.append((*word.span(), kind, value))
                if word.group()[0].isupper() and len(value) > 1:
                    names.setdefault(value, kind)
            continue
        if match.lastgroup == "card" and not is_card(match.group()):
            continue  # an order number or the like
        value = next((x for x in ("quoted", "bare") if match.lastgroup == "secret" and match[x]), 0)
        start, end = match.span(value)
        # A value without letters or digits, such as a row of asterisks, is masked already.
        if any(map(str.isalnum, text[start:end])):
            found.append((start, end, match.lastgroup, text[start:end]))
    if names:
        at, mentions = 0, []
        for start, end, *_ in [*found, (len(text), len(text))]:
            for word in WORD.finditer(text, at, start):
                value = word.group().capitalize()
                if value in names and word.group()[0].isupper():
                    mentions.append((*word.span(), names[value], value))
            at = end
        found = sorted(found + mentions)
    return found


def _random_digits(key: bytes, message: str) -> Iterator[int]:
    """An endless stream of numbers from 0 to 255 for one message."""
    block = 0
    while True:
        yield from hmac.digest(key, f"{block}:{message}".encode(), "sha256")
        block += 1


def surrogate(key: bytes, kind: str, value: str, draw: int = 0) -> str:
    """The replacement of an entity; other draws give others of the same form."""
    stream = _random_digits(key, f"{draw}:{kind}:{value}")

    def pick(choices: str | list[str]) -> str:
        return choices[int.from_bytes(next(stream) for _ in range(3)) % len(choices)]

    if kind == "family" or kind.startswith("given"):
        names = NAMES["cyrillic" if re.search("[Ѐ-ӿ]", value) else "latin"][kind.removeprefix("given-").replace("family", "last")]
        return "-".join(pick(names) for _ in range(draw + 1))
    longer = max(0, draw - SAME_LENGTH_DRAWS + 1)
    if kind == "ip" and longer:
        return "fd" + ":".join(f"{next(stream):02x}{next(stream):02x}" for _ in range(8))[2:]
    if kind == "ip":
        return ".".join(str(x) for x in [10, *(next(stream) for _ in range(3))])
    local, at, domain = value.partition("@") if kind == "email" else (value, "", "")
    # The country code of a phone and the issuer digit of a card belong to the format.
    kept = KEPT_START[kind].match(local).end() if kind in KEPT_START else 0
    small = "abcdef" if re.fullmatch("[0-9a-f]+", local) else "abcdefghijklmnopqrstuvwxyz"
    fresh = local[:kept] + "".join(
        pick(small.upper()) if x.isupper() else pick(small) if x.isalpha() else pick("0123456789") if x.isalnum() else x
        for x in local[kept:]
    )
    if kind != "email":
        fresh += "".join(pick("0123456789") for _ in range(longer))
    if kind == "card":
        last = max(at for at, x in enumerate(fresh) if x.isdigit())
        fresh = next(x for x in (fresh[:last] + str(n) + fresh[last + 1 :] for n in range(10)) if is_card(x))
    if kind == "email":
        fresh += "".join(pick("abcdefghijklmnopqrstuvwxyz") for _ in range(draw))
        return f"{fresh}{at}example.{'org' if domain.endswith('.com') else 'com'}"
    return fresh


def choose_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``kind, value, surrogate`` for distinct entities, with no surrogate twice.

    All entities draw; of those that drew the same, or drew an entity of the
    corpus, all but the smallest draw again. Where the form of an entity has no
    free surrogate, later draws give longer ones.
    """

    def draw(number: int) -> Column:
        return F.udf(lambda kind, value: surrogate(key, kind, value, number), "string")("kind", "value")

    settled, waiting = None, entities
    taken = entities.select(F.col("value").alias("surrogate"))
    for number in itertools.count():
        drawn = write_table(waiting.select("kind", "value", draw(number).alias("surrogate")), "surrogates")
        free = drawn.join(taken, "surrogate", "left_anti")
        chosen = write_table(free.groupBy("surrogate").agg(F.min(F.struct("value", "kind")).alias("one")).select("one.kind", "one.value", "surrogate"), "surrogates")
        settled = chosen if settled is None else settled.unionAll(chosen)
        waiting = drawn.select("kind", "value").join(chosen, ["kind", "value"], "left_anti")
        if waiting.isEmpty():
            return settled
        taken = taken.unionAll(chosen.select("surrogate"))


def replace_personal_data(df: DataFrame, key: bytes, column: str = "text") -> DataFrame:
    """Replace the personal data in a text column; adds ``n_replaced``, which counts each word of a name.

    All rows and columns stay. Null texts stay null, with nothing replaced.
    Equal entities get equal surrogates, different ones different surrogates.
    """

    def entities(texts: list[bytes]) -> list[list]:
        rows = []
        for text in map(bytes.decode, texts):
            rows.append([{"kind": kind, "value": value} for _, _, kind, value in find_entities(text)])
        return [rows]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, column):
                texts, counts = [], []
                for raw, pairs in zip(byte_texts(batch, column), batch.column(f"{digest}pairs").to_pylist(), strict=True):
                    text, known, parts, at = raw.decode(), {(x["kind"], x["value"]): x["surrogate"] for x in pairs or ()}, [], 0
                    found = find_entities(text) if known else []
                    for start, end, kind, value in found:
                        fresh = known[kind, value]
                        # Names are the only entities whose value isn't the text as it stands.
                        parts += [text[at:start], fresh.upper() if text[start:end] == value.upper() != value else fresh]
                        at = end
                    texts.append("".join([*parts, text[at:]]))
                    counts.append(len(found))
                valid = batch.column(column).is_valid().to_pylist()
                made = {column: pa.array([x if ok else None for x, ok in zip(texts, valid, strict=True)], type=pa.string()), "n_replaced": pa.array(counts, type=pa.int64())}
                yield pa.RecordBatch.from_arrays([made[c] if c in made else batch.column(c) for c in names], names=names)

    df = df.select(*(c for c in df.columns if c.lower() != "n_replaced"))
    digest = "_text" + "_" * max(map(len, df.columns))  # longer than any column's name, so it clashes with none
    names = [*df.columns, "n_replaced"]
    found = with_text_columns(df.select(F.col(column).alias("text")), "text", "found array<struct<kind:string,value:string>>", entities)
    found = found.where(F.size("found") > 0).select(F.xxhash64("text").alias(digest), F.explode(F.array_distinct("found")).alias("one"))
    found = write_table(found.select(digest, "one.*").distinct(), "entities")
    chosen = choose_surrogates(found.select("kind", "value").distinct(), key)
    pairs = found.join(chosen, ["kind", "value"]).groupBy(digest).agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias(f"{digest}pairs"))
    schema = df.withColumn("n_replaced", F.lit(0).cast("bigint")).schema
    return df.withColumn(digest, F.xxhash64(column)).join(pairs, digest, "left").mapInArrow(replace, schema)


def pseudonymous_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """The documents with surrogates in place of personal data.

    Whoever has the key can tell which surrogate a known value gets. Without
    one a new key is made and forgotten, so surrogates differ from run to run.
    """
    return replace_personal_data(read_texts(spark, data_dir, "documents", "doc_id"), key or secrets.token_bytes(32))
