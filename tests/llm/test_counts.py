"""Token counts, periodic runs and phrases against plain versions of the same rules, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlens.llm import periods, phrases, recompression, tokens

LETTERS = "  \t\n\r\x0b\x0c\x1c\x85\xa0　aAbzß'sStrevmld0129½²٣éü漢字😀#$%_-\x00"


def test_tokens_counted_as_by_the_library(spark):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(tokens.default_merges())
    draw = random.Random(1)
    texts = ["".join(draw.choice(LETTERS) for _ in range(draw.randint(0, 30))) for _ in range(3000)]
    texts += ["", " ", "a<|endoftext|> b  <|endoftext|>", "  <|endoftext|>  ", "ab" * 20_000, "ab cd " * 20_000, texts[0]]
    table = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string").withColumn("n_tokens", F.lit("other"))
    merges = tokens.Merges.load(tokens.default_merges())
    found = {r.doc_id: r for r in tokens.document_tokens(table, merges, limit=20).collect()}
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [found[i].n_tokens for i in range(len(texts))] == want
    assert all((r.n_bytes, r.over_limit) == (len((texts[i] if i >= 0 else "").encode()), r.n_tokens > 20) for i, r in found.items())
    assert (found[-1].n_bytes, found[-1].n_tokens) == (0, 0)
    assert tokens.document_tokens(table.limit(0), merges).count() == 0


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def repeating(draw):
    words = [draw.choice("abcd"[: draw.randint(1, 4)]) for _ in range(draw.randint(0, 70))]
    cut, size = draw.randint(0, len(words)), draw.randint(1, 9)
    return words[:cut] + words[cut : cut + size] * draw.randint(1, 14) + words[cut:]


def test_runs_found_as_by_brute_force(spark):
    draw = random.Random(5)
    texts = [repeating(draw) for _ in range(400)] + [["x", "y"] * 3000, ["é ", "\x1c"] * 4, []]
    joined = [draw.choice([" ", "\t", " \n"]).join(t) for t in texts]
    table = spark.createDataFrame([*enumerate(joined), (-1, None), (-2, " \n"), (-3, joined[0])], "doc_id long, text string").withColumn("runs", F.lit(1))
    found = {r.doc_id: r for r in periods.periodic_runs(table).withColumn("top", periods.strongest(F.col("runs"))).collect()}
    for number, words in enumerate(texts):
        runs = plain_runs(words)
        assert [tuple(r) for r in found[number].runs] == runs
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert found[number].collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        assert (found[number].top and tuple(found[number].top)) == best
    assert (found[-1].runs, found[-1].collapsed, found[-2].runs, found[-2].collapsed) == ([], "", [], "")
    assert found[-3].runs == found[0].runs
    assert periods.periodic_runs(table.limit(0)).count() == 0


def test_grammar_tells_how_far_two_places_agree():
    draw = np.random.default_rng(3)
    text = np.r_[-1, np.tile(draw.integers(0, 2, 90), 3), draw.integers(0, 2, 300), [1] * 50, -2]
    x, y = np.sort(np.stack([draw.integers(1, len(text) - 1, 3000), draw.integers(1, len(text) - 1, 3000)]), axis=0)
    x, y = x[x < y], y[x < y]
    grammar = recompression.Grammar(text)
    for step in (1, -1):
        want = []
        for i, j in zip(x.tolist(), y.tolist()):
            size = 0
            while text[i + step * size] == text[j + step * size]:
                size += 1
            want.append(size)
        assert grammar.agree(x, y, step).tolist() == want


def plain_collocations(rows, least, top):
    total, counts = Counter(), {}
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if a >= least}
        within = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        found = []
        for p, a in often.items():
            if len(p) > 1 and not any(b >= a and within(p, q) for q, b in often.items()):
                score, k = min((1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("least", [4, 15])
def test_phrases_ranked_as_by_brute_force(spark, least):
    """With few documents the sample misses phrases, which the second pass must find."""
    draw = random.Random(2)
    words = ["the", "The", "of", "é", "naïve", "c-d", "x\x1cy", "\x00", "😀"] + [f"w{i}" for i in range(25)]
    text = lambda: "".join(draw.choice(words[: draw.randint(2, 34)]) + draw.choice([" "] * 12 + ["\t", ". ", ",", "\n", " ! "]) for _ in range(draw.randint(0, 60)))
    rows = [(text() + " in the long run of things to come" * (i % 4 == 0), draw.choice(["en", "de", None])) for i in range(300)]
    rows += [(None, "en"), ("", None), ("a b " * 5000, "xx"), rows[0], rows[0]]
    table = spark.createDataFrame(rows, "text string, lang string").withColumn("phrase", F.lit("other")).repartition(5)
    found = phrases.collocations(table, least, 300).select("lang", "rank", "phrase", "a", "l", "r", "n", "score").collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, least, 300)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    """Counts as large as a corpus of 10**15 words would have them."""
    counts = [("en", "", 10**15 + 7), ("en", "a", 10**12 + 1), ("en", "b", 10**11 + 3), ("en", "a b", 10**10 + 9)]
    table = spark.createDataFrame(counts, "lang string, phrase string, count long")
    row = phrases.ranked(table, 10).collect()[0]
    assert row.score == 1000 * (10**10 + 9) * (10**15 + 7) // ((10**12 + 1) * (10**11 + 3))
