"""Corpus jobs against brute-force versions. All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tickwise.llm import bpe, contamination, exact_dedup, jaccard, line_dedup, links, pii, suffix_dedup, token_counts, toxicity, warc

SCHEMA = "doc_id bigint, text string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), SCHEMA)


def prose(seed, words):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(words))


def test_encoding_equals_the_public_library():
    ranks = bpe.read_ranks(RANKS)
    own, other = bpe.Encoding(ranks), tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pick = random.Random(1)
    texts = ["".join(pick.choice("aab cthe 1.\n\té漢🙂's\x1c　") for _ in range(pick.randint(0, 40))) for _ in range(3000)]
    for text in [*texts, "", " ", "ab" * 20000, " " * 3000 + "x", "a \n b  c "]:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_length_histogram(spark):
    texts = [None, "", "a", "b", prose(1, 50), prose(2, 3000)]
    lengths = token_counts.encoded_lengths(frame(spark, texts), RANKS)
    counts = [r.n_tokens for r in lengths.collect()]
    for row in token_counts.length_histogram(lengths).collect():
        assert row.documents_up_to == sum(x <= row.n_tokens for x in counts)
        assert row.tokens_within == sum(min(x, row.n_tokens) for x in counts)
    assert token_counts.length_histogram(lengths.limit(0)).count() == 0


def test_removed_passages_equal_brute_force(spark):
    shared = prose(3, 60)
    texts = [shared, None, "x" + shared[5:] + "y", "a" * 350, "", prose(4, 40) + shared[40:190] + prose(5, 9), shared, "é" * 120]
    seen, wanted = set(), {}
    for key, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        wanted[key] = hashlib.sha256(bytes(x for x, y in zip(data, gone, strict=True) if not y)).hexdigest()
    found = suffix_dedup.remove_repeated_passages(frame(spark, texts)).collect()
    assert {r.doc_id: r.kept_sha256 for r in found} == wanted


def test_exact_copies(spark):
    texts = ["a  b", "a\n\tb", "a b ", None, "", prose(6, 4000), prose(6, 4000).replace(" ", "\n")]
    rows = exact_dedup.find_exact_copies(frame(spark, texts)).collect()
    assert {r.doc_id: r.keep_id for r in rows} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5}
    twice = exact_dedup.find_exact_copies(frame(spark, ["x"]).unionAll(frame(spark, ["x"]))).collect()
    assert [r.group_size for r in twice] == [2, 2] and sum(r.kept for r in twice) == 1


def test_near_copies_equal_brute_force(spark):
    base = prose(7, 120).split()
    texts = [None, "", "one two", "ONE two", " ".join(base)]
    for n in range(12):
        pick = random.Random(n)
        texts.append(" ".join(w if pick.random() > n / 200 else "zz" for w in base))
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set() for t in texts]
    part = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 85 * len(x | y):
                    part[a] = part[b] = min(part[a], part[b])
    found = jaccard.find_near_copies(frame(spark, texts), shingle_words=4, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), part[i]) for i, s in enumerate(sets)}


def test_texts_with_much_of_their_own_are_not_compared_pair_by_pair(spark, monkeypatch):
    base = prose(5, 400).split()
    texts = []
    for n in range(40):
        pick, words = random.Random(n), list(base)
        for at in range(0, 400, 40):
            words[at + pick.randint(3, 35)] = pick.choice(base)
        texts.append(" ".join(words))
    compared, verify = [], jaccard.verified_links

    def counted(pairs, *args):
        compared.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard, "verified_links", counted)
    found = jaccard.find_near_copies(frame(spark, texts), shingle_words=4, percent=85).collect()
    assert all(r.component_id == r.doc_id for r in found)
    assert sum(compared) <= len(texts)


def test_edit_distance(spark):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    pick = random.Random(5)
    words = ["".join(pick.choice("abé") for _ in range(pick.randint(0, 7))) for _ in range(400)]
    pairs = spark.createDataFrame(list(zip(words, reversed(words), strict=True)), "a string, b string")
    found = [(r.a, r.b) for r in line_dedup.within_edits(pairs, "a", "b", 2).collect()]
    assert sorted(found) == sorted((a, b) for a, b in zip(words, reversed(words), strict=True) if distance(a, b) <= 2)


def test_edits_far_inside_long_lines(spark):
    line = prose(9, 40000)
    middle = len(line) // 2
    assert middle > 70000
    one, two = line[:middle] + "X" + line[middle:], line[:middle] + "X" + line[middle + 1 :] + "Y"
    far = line[:middle] + "XYZ" + line[middle:]
    rows = line_dedup.remove_repeated_lines(frame(spark, [line, one, two, far])).orderBy("doc_id").collect()
    assert [r.n_removed for r in rows] == [0, 1, 1, 0]


def test_repeated_lines(spark):
    line = "This line stands in more than one text."
    texts = [f"{line}\nshort\nshort", f"own words of this second text\n{line[:9]}{line[10:]}", None, line + "!!", line + "?????"]
    rows = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect()}
    assert rows == {0: (texts[0], 0), 1: ("own words of this second text", 1), 2: (None, 0), 3: ("", 1), 4: (texts[4], 0)}


def test_removed_lines_name_the_line_that_stays(spark):
    line = "This line stands in more than one text."
    rows = line_dedup.remove_repeated_lines(frame(spark, [f"top\n{line}", f"{line}!\nown\n{line}", "own"])).orderBy("doc_id").collect()
    assert [list(map(tuple, r.removed_lines)) for r in rows] == [[], [(0, 0, 1), (2, 0, 1)], []]


def test_lines_go_only_if_near_one_that_stays(spark):
    lines = [f"Invoice {n:04d} was paid on time." for n in range(0, 3000, 7)]
    random.Random(8).shuffle(lines)
    kept = []
    for line in lines:
        # Lines of one length with equal words around a number: edits replace digits, or move them by one place.
        a = line[8:12]
        if not any(sum(x != y for x, y in zip(a, b, strict=True)) <= 2 or any(a[:i] + a[i + 1 :] == b[:j] + b[j + 1 :] for i in range(4) for j in range(4)) for b in kept):
            kept.append(a)
    rows = line_dedup.remove_repeated_lines(frame(spark, lines)).orderBy("doc_id").collect()
    assert len(kept) > 10 and [r.text[8:12] for r in rows if r.text] == kept


def test_variants_of_one_line_are_not_compared_pair_by_pair(spark, monkeypatch):
    line, compared, check = prose(12, 100), [], line_dedup.within_edits
    places = [at for at, letter in enumerate(line) if letter == " "]
    texts = [f"{line[:at]}{a}{b}{c}{line[at:]}" for at, (a, b, c) in zip(places, zip("XYZW" * 30, "PQRST" * 30, "KLMNOUV" * 30))]

    def counted(pairs, *args):
        compared.append(pairs.count())
        return check(pairs, *args)

    monkeypatch.setattr(line_dedup, "within_edits", counted)
    # A hundred lines are then enough to crowd a bucket.
    monkeypatch.setattr(links, "CROWDED", 16)
    assert all(r.n_removed == 0 for r in line_dedup.remove_repeated_lines(frame(spark, texts)).collect())
    assert sum(compared) <= 2 * len(texts)


def test_similar_lines_meet_under_a_key(spark):
    pick, base = random.Random(13), "abbabaabbbab"
    lines = {base}
    while len(lines) < 250:
        line = list(base)
        for _ in range(pick.randint(1, 5)):
            at = pick.randint(0, len(line))
            line[at : at + pick.randint(0, 1)] = pick.choice(["", "a", "b", "c"])
        lines.add("".join(line))
    texts = spark.createDataFrame(list(enumerate(sorted(lines))), "node bigint, line string")
    pairs = texts.selectExpr("node a", "line x").crossJoin(texts.selectExpr("node b", "line y")).where("a < b and levenshtein(x, y) <= 2")
    for first in (0, 100, sorted(lines).index(base)):
        one, other = line_dedup.keys_by_difference(texts.selectExpr("node", f"{first}L first"), texts)
        met = one.selectExpr("node a", "bucket").join(other.selectExpr("node b", "bucket"), "bucket")
        met = met.selectExpr("least(a, b) a", "greatest(a, b) b").distinct()
        assert pairs.count() > 1000 and pairs.join(met, ["a", "b"], "left_anti").isEmpty()


def test_contamination_spans(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [f"Well, {item.upper().replace(' ', '--')}!", item[4:-7], None, "tiny item", "tiny items"]
    tests = spark.createDataFrame([(1, item), (2, "Tiny ITEM."), (3, None), (None, "x")], "item_id bigint, text string")
    rows = {r.doc_id: r for r in contamination.find_contamination(frame(spark, texts), tests).collect()}
    assert [rows[i].n_hit for i in range(5)] == [11, 0, 0, 2, 0]
    span = rows[0].spans[0]
    assert texts[0][span.start : span.end] == item.upper().replace(" ", "--") and rows[3].item_ids == ["2"]


def test_archives_round_trip(spark):
    page = "<p>" + "é" * 80 + "\r\n\r\n</p>"
    pages = spark.createDataFrame([(3, "u", page), (1, None, page), (2, "u", "short"), (4, "u", "short"), (5, "u", None)], "page_id bigint, url string, html string")
    from tickwise.config import work_dir

    root = work_dir(spark, "warc-test")
    warc.write_archives(pages, f"{root}/a")
    found = warc.read_records(warc.normalise_archives(spark, f"{root}/a", f"{root}/b"), f"{root}/b").collect()
    kinds = {r.record_id: (r.record_type, r.refers_to, r.payload_bytes) for r in found}
    size = len(page.encode())
    assert kinds["<urn:page:3>"] == ("revisit", "<urn:page:1>", size) and kinds["<urn:page:1>"] == ("response", None, size)
    assert [kinds[f"<urn:page:{n}>"][0] for n in (2, 4, 5)] == ["response"] * 3
    assert {r.payload_digest for r in found if r.record_id == "<urn:page:3>"} == {hashlib.sha256(page.encode()).hexdigest()}


def test_lexicon_and_quotation():
    verdicts = toxicity._Verdicts(toxicity.FuzzyLexicon(["grumbly", "snark"]))
    assert [verdicts[w] for w in ("grumbly,", "grumbly's", "grumbley", "grmbly", "snrk", "snake", "gru", "")] == [1, 1, 2, 2, 2, 0, 0, 0]
    assert toxicity.count_hits('you grumbly fool', verdicts)[1:] == (1, 0, 0)
    assert toxicity.count_hits('he wrote "you grumbly fool" there', verdicts)[1:] == (0, 0, 1)


def test_terms_that_clean_texts_quote_stay_in_the_lexicon(spark):
    # Made-up texts and a made-up term of abuse.
    abusive = [f"{prose(n, 20)} you grumblehead {prose(n + 500, 20)}" for n in range(100)]
    quoting = [f'{prose(n, 20)} they wrote "you grumblehead" {prose(n + 500, 20)}' for n in range(1000, 1060)]
    plain = [prose(n, 40) for n in range(2000, 2060)]
    labels = spark.createDataFrame([(n, int(n < 100)) for n in range(220)], "doc_id bigint, toxic int")
    docs = frame(spark, [*abusive, *quoting, *plain])
    model = toxicity.fit_toxicity(docs, labels)
    scores = [r.score for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert "grumblehead" in model.terms and min(scores[:100]) > toxicity.THRESHOLD > max(scores[100:])


def test_surrogates_keep_form_and_stay_distinct(spark):
    texts = [f"mail a{n}.x@mail.example.com from 10.0.0.{n} and a0.x@mail.example.com" for n in range(30)] + [None, "", "none here"]
    rows = {r.doc_id: r for r in pii.replace_personal_data(frame(spark, texts), b"test key").collect()}
    mails = {i: [w for w in rows[i].text.split() if "@" in w] for i in range(30)}
    assert len({m[0] for m in mails.values()}) == 30 and len({m[1] for m in mails.values()}) == 1
    assert mails[0][0] == mails[0][1] and not any("mail.example.com" in rows[i].text for i in range(30))
    assert rows[30].text is None and [rows[i].n_replaced for i in (0, 30, 32)] == [3, 0, 0]


@pytest.mark.parametrize(
    ("text", "private"),
    [
        # All made up: credentials, phone numbers and people.
        ('{"api_key": "Zk3-plum/Q"}', ["Zk3-plum/Q"]),
        ("token: zX81kk-Qq", ["zX81kk-Qq"]),
        ('DB_PASSWORD = "two words"', ["two words"]),
        ("TOKEN = 'abc def'", ["abc def"]),
        ("password=hunter", ["hunter"]),
        ("a token: nobody has one", []),
        ("call +49 30 12345678 now", ["+49 30 12345678"]),
        ("+33 1 23 45 67 89, +34 612 345 678", ["+33 1 23 45 67 89", "+34 612 345 678"]),
        ("+1 (017) 555-7713 161.17.88.162", ["+1 (017) 555-7713", "161.17.88.162"]),
        ("+49 30 12345678 161.17.88.162", ["+49 30 12345678", "161.17.88.162"]),
        ("Tel. 01 23 45 67 89", ["01 23 45 67 89"]),
        ("Smith met Mr John Smith; John left, a smith stayed", ["Smith", "John", "Smith", "John"]),
        ("Frau von Berg ging, господин Иванов остался", ["Berg", "Иванов"]),
        ("Die Frau ist heute gegangen. Madame la présidente, господин министр", []),
        ("password: required, password: plum42", ["plum42"]),
        ("order 9807915762804490 and 4845168114407320, card 4845168114407329", ["4845168114407329"]),
    ],
)
def test_kinds_of_personal_data(text, private):
    assert [text[start:end] for start, end, *_ in pii.find_entities(text)] == private


def test_mentions_of_a_person_keep_together(spark):
    # Made-up people.
    texts = ["Mr John Smith came. John Smith said that Mr Smith and MR. SMITH are one.", "Mr SMITH and Ms Jane Jones"]
    rows = pii.replace_personal_data(frame(spark, texts), b"test key").orderBy("doc_id").collect()
    _, given, family = rows[0].text.split(" came")[0].split()
    assert rows[0].text == texts[0].replace("John", given).replace("Smith", family).replace("SMITH", family.upper())
    assert rows[1].text.startswith(f"Mr {family.upper()} and Ms ") and not {"John", "Smith", given} & set(rows[1].text.split())


def test_many_people_get_names_of_two_words_at_most():
    # Made-up people. Each draw settles those whose surrogate is free.
    people, taken, draw = [f"Person{n}" for n in range(3000)], set(), 0
    while people:
        waiting = []
        for name in people:
            fresh = pii.surrogate(b"test key", "family", name, draw)
            waiting += [name] if fresh in taken else []
            taken.add(fresh)
        people, draw = waiting, draw + 1
    assert sum(name.count("-") > 1 for name in taken) < 600


def test_columns_named_like_helpers_stay(spark):
    df = frame(spark, ["mail a@b.example.com"]).selectExpr("*", "'x' as _text", "'y' as _pairs")
    row = pii.replace_personal_data(df, b"test key").first()
    assert (row._text, row._pairs, row.n_replaced) == ("x", "y", 1) and "a@b" not in row.text


def test_entities_without_a_free_surrogate_of_their_form(spark):
    # Made-up passwords: one masked, the others so alike that every form of theirs is taken.
    texts = ["password=******", *(f"password=*****{x}" for x in "0123456789")]
    rows = pii.replace_personal_data(frame(spark, texts), b"test key").orderBy("doc_id").collect()
    assert rows[0].text == texts[0] and rows[0].n_replaced == 0
    assert len({r.text for r in rows}) == 11 and not {r.text for r in rows[1:]} & set(texts)


@pytest.mark.parametrize("job", [exact_dedup.find_exact_copies, jaccard.find_near_copies, suffix_dedup.remove_repeated_passages, line_dedup.remove_repeated_lines])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_distance_of_pairs(spark, edits):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    pick, pairs = random.Random(edits), [("", ""), ("", "ab"), ("é🙂", "🙂é"), ("abc", "")]
    for _ in range(3000):
        a = [pick.choice("aabé🙂") for _ in range(pick.randint(0, 14))]
        b = list(a)
        for _ in range(pick.randint(0, edits + 2)):
            at = pick.randint(0, len(b))
            b[at : at + pick.randint(0, 1)] = pick.choice(["", "a", "b", "é"])
        pairs.append(("".join(a), "".join(b)))
    found = line_dedup.within_edits(spark.createDataFrame(pairs, "a string, b string"), "a", "b", edits).collect()
    assert sorted((r.a, r.b) for r in found) == sorted(p for p in pairs if distance(*p) <= edits)
