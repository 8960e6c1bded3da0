"""Fill-in-the-middle examples and spelling variants against plain Python, on small texts made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from carelake.llm import fill_in_middle, spelling_variants


def plain_example(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, _, order = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    a, b = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return doc_id, len(lines), "plain", text, None, None
    if order % 100 < 50:
        return doc_id, len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return doc_id, len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def test_examples_equal_plain_python_and_can_be_undone(spark, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "BATCH_BYTES", 200)
    pick = random.Random(8)
    parts = ["a line", "\n", "\n\n", "é", "日本\n", "\r\n", "<", "<S", ">", "<P>", " "]
    texts = ["".join(pick.choices(parts, weights=[9, 9, 3, 3, 3, 1, 1, 1, 1, 0.2, 3], k=pick.randint(0, 30))) for _ in range(400)]
    rows = [*enumerate([*texts, "x\n" * 50_000, "\n"]), (-1, None), (None, "a\nb"), (3, "same id\n" * 3)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, n int")
    examples = fill_in_middle.fill_in_middle(docs)
    got = examples.withColumn("original", fill_in_middle.original_text(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(r)[:-1] for r in got), key=repr) == sorted((plain_example(i, t) for i, t in rows), key=repr)
    assert Counter(r.original for r in got) == Counter(t or "" for _, t in rows)
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_only_the_drawn_share_is_rearranged(spark):
    docs = spark.range(2_000).select(F.col("id").alias("doc_id"), F.lit("a\nb\n").alias("text"))
    shares = Counter(r.form for r in fill_in_middle.fill_in_middle(docs, rearranged_percent=30, suffix_first_percent=0).collect())
    assert set(shares) == {"plain", "psm"} and 500 < shares["psm"] < 700


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_groups(counts):
    near = {w: [v for v in counts if abs(len(v) - len(w)) <= 1 and one_edit_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None

    def root(word):
        while form[word]:
            word = form[word]
        return word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def test_variants_equal_a_comparison_of_all_words(spark):
    pick = random.Random(9)
    words = {"".join(pick.choices("abé", k=pick.randint(7, 9))) for _ in range(250)} | {"aaaaaaa" + "a" * i for i in range(20)}
    counts = {w: int(10 ** pick.uniform(0.4, 4)) for w in words}
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert {tuple(r) for r in spelling_variants.group_variants(vocabulary).collect()} == plain_groups(counts)
    assert spelling_variants.group_variants(vocabulary.limit(0)).count() == 0


def test_neighbourhoods_hold_every_string_once(spark):
    words = spark.createDataFrame([("0011120",), ("",), ("3",)], "w string")
    got = {r.w: r.all for r in spelling_variants.neighbourhood(words, "w").groupBy("w").agg(F.collect_list("neighbour").alias("all")).collect()}
    for word, found in got.items():
        places = range(len(word) + 1)
        want = {word} | {word[:i] + word[i + 1 :] for i in places}
        want |= {word[:i] + s + word[i + skip :] for i in places for s in "0123" for skip in (0, 1)}
        assert sorted(found) == sorted(want)


def test_words_are_counted_with_simulated_slips(spark):
    pick = random.Random(10)
    pieces = ["Ordinary", "ordinary", "ÉTRANGER", "étranger", "short", "x", "ﬁ", "1", "Zusammen×heit"]
    texts = [*enumerate(" ".join(pick.choices(pieces, k=40)) for _ in range(80)), (None, "ordinary ordinary"), (5, None), (6, "")]
    counts = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            checksum = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            at = checksum % len(run)
            counts[run[:at] + run[at + 1 :] if checksum % 31 == 0 else run] += 1
    docs = spark.createDataFrame([(i, t, "w") for i, t in texts], "doc_id long, text string, word string")
    got = {r.word: r.n for r in spelling_variants.count_words(docs, slip_rate=31).collect()}
    assert got == {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
