"""Corpus operators on small made-up texts, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterlens.llm import chat, components, fmindex, language, mixing, neighbours, pieces, quality, secrets, simhash, sketches, substrings

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fp string"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 9))) for _ in range(300)]
    made = [" ".join(draw.choice(words) for _ in range(draw.randint(1, 120))) + draw.choice([".", "!\n", ""]) for _ in range(60)]
    passage = " ".join(draw.choice(words) for _ in range(40))
    made += [made[3], made[3], made[5] + " end", f"{made[7]} {passage} {made[8]}", f"{made[9]} {passage}", passage]
    return made + [None, "", " ", "\n\t", "word", "▁ a▁b é😀\x00", "x" * 5000, "ab " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows included: null and empty texts, null languages and sources, and a column named like an internal one."""
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_pieces_decode_to_the_text_and_vary(docs, empty, texts):
    vocabulary = pieces.Pieces.load(pieces.default_model())
    coded = {s: pieces.encode_documents(docs, vocabulary, 0.3, s).orderBy("doc_id").collect() for s in (1, 2)}
    assert all(r.lossless for r in coded[1] + coded[2])
    assert coded[1] == pieces.encode_documents(docs, vocabulary, 0.3, 1).orderBy("doc_id").collect()
    assert [r.token_ids for r in coded[1]] != [r.token_ids for r in coded[2]]
    assert pieces.encode_documents(empty, vocabulary).count() == 0
    sentencepiece = pytest.importorskip("sentencepiece")
    model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    for row in pieces.encode_documents(docs, vocabulary, 0).collect():
        text = texts[row.doc_id]
        if text is None or "▁" in text:
            continue
        assert row.token_ids == model.encode(text)


def test_each_occurrence_and_copy_is_segmented_on_its_own(spark):
    vocabulary = pieces.Pieces.load(pieces.default_model())
    table = spark.createDataFrame([(i, "information " * 500) for i in range(4)], "doc_id long, text string")
    plan = table.select("doc_id", F.lit(2).alias("copies"))
    copies = mixing.repeated(table, plan)
    rows = pieces.encode_documents(copies, vocabulary, 0.3, 1, F.xxhash64("doc_id", "copy")).collect()
    assert len(rows) == 8 == len({tuple(r.token_ids) for r in rows}) and all(r.lossless for r in rows)
    words = "".join("|" * vocabulary.pieces[i].startswith("▁") + vocabulary.pieces[i] + " " for r in rows for i in r.token_ids).split("|")
    assert len(set(words)) > 20


def test_merges_are_skipped_at_the_given_rate():
    """Occurrences that share a segmentation skip the same merges as they would on their own."""
    vocabulary = pieces.Pieces.load(pieces.default_model())
    keys = pieces.drawn(np.arange(20_000, dtype=np.uint32), 7)
    limit = int(0.1 * (1 << 32))
    skipped = pieces.skips(keys, np.full(len(keys), 6), limit)
    assert (skipped == 0).mean() == pytest.approx(0.9**6, abs=0.02)
    ids, width = pieces.merger(vocabulary).segment(["▁meters"] * len(keys), keys, 0.1)
    found = {}
    for bits, part in zip(skipped.tolist(), np.split(ids, np.cumsum(width)[:-1])):
        found.setdefault(bits, set()).add(tuple(part.tolist()))
    assert all(len(parts) == 1 for parts in found.values())


def plain_fingerprint(text):
    xxhash = pytest.importorskip("xxhash")
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values, budget):
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= budget and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_simhash_links_what_brute_force_links(docs, empty, texts):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, budget=12).collect()}
    values = [plain_fingerprint(t) for t in texts]
    assert [found[i].fp % (1 << 64) for i in range(len(texts))] == values
    assert [found[i].component_id for i in range(len(texts))] == plain_components(values, 12)
    kept = simhash.keep_first(docs.union(docs.limit(3)), budget=12)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(plain_components(values, 12)))
    assert simhash.near_duplicates(empty).count() == 0


def test_documents_without_an_id_are_kept(spark, tmp_path):
    """Made-up words and credentials; every third document has no id, and one of these is there twice."""
    draw = random.Random(4)
    text = lambda i: " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(60)) + f" token = made-up-{i}"
    rows = [(i if i % 3 else None, text(i), "en", "s", None, None) for i in range(30)]
    table = spark.createDataFrame([*rows, rows[3]], DOCS)
    kept = simhash.keep_first(table)
    assert sorted(r.text for r in kept.collect()) == sorted(r[1] for r in rows)
    assert all(r.text.endswith("token = [secret]") for r in secrets.redact(table).collect())
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = table
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    assert docs.select("doc_id").distinct().count() == 30


def test_columns_named_like_internal_ones_stay(spark):
    """Made-up credentials."""
    names = ["_id", "_key", "_numbers", "_copies", "__ID"]
    table = spark.createDataFrame([(i, f"words of text {i} token = made-up-{i}") for i in range(3)], "doc_id long, text string")
    for name in [*names, "Copy"]:
        table = table.withColumn(name, F.lit(f"own {name}"))
    kept = secrets.redact(simhash.keep_first(table, budget=0))
    copies = mixing.repeated(kept, table.select("doc_id", F.lit(2).alias("copies")))
    assert kept.columns == table.columns and copies.columns == ["doc_id", "text", *names, "copy"]
    rows = copies.collect()
    assert len(rows) == 6 and all(r[n] == f"own {n}" and r.copy in (1, 2) for r in rows for n in names)


def test_trie_join_deals_subtries_without_losing_links(spark):
    draw = np.random.default_rng(1)
    base = draw.integers(0, 1 << 63, 400, dtype=np.uint64)
    values = np.unique(np.r_[base, base ^ np.uint64(1 << 62), base[:50] ^ np.uint64(1 << 61 | 1), base[:9] ^ np.uint64(7)])
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    found = {r.node: r.component for r in components.connected(simhash.links(table, 2, subtrie=20)).collect()}
    groups = {}
    for value in values.view(np.int64).tolist():
        groups.setdefault(found.get(value, value), set()).add(value)
    want = {}
    for value, group in zip(values.view(np.int64).tolist(), plain_components([int(v) for v in values], 2)):
        want.setdefault(group, set()).add(value)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, want.values()))


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in components.connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(200, 260)}}


def test_mix_meets_targets_and_repeats_none_more_than_twice(spark, empty):
    rows = [(i, ["a", "b", "c", None][i % 4] if i % 3 else "a", i % 50, [1.0, None, -1.0, 3.0][i % 4]) for i in range(4000)]
    plan = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    found = mixing.mix(plan, bucket_rows=100).join(plan.select("doc_id", "source"), "doc_id").collect()
    assert len(found) == 4000 and all(r.taken <= 2 * r.size for r in found)
    total = sum(r.size for r in found)
    by_source = {}
    for r in found:
        by_source.setdefault(r.source, []).append(r)
    assert abs(sum(rs[0].target for rs in by_source.values()) - 1.5 * total) < 1
    for rs in by_source.values():
        assert abs(sum(r.taken for r in rs) - rs[0].target) <= 50
    assert mixing.targets([10, 100, 0], [5, 2, 1], 165, 2) == [20, 145, 0]
    assert mixing.mix(empty.select("doc_id", "source", F.lit(1).alias("size"), F.lit(1.0).alias("quality"))).count() == 0


def test_buckets_are_even_for_weights_far_apart(spark):
    weights = [100.0, 0.01, 1.7] * 10_000
    levels = F.array(*[F.struct(F.lit(w).alias("weight"), F.lit(1 / 3).alias("share")) for w in (64.0, 2.0 ** -7, 1.0)])
    rows = spark.createDataFrame(list(enumerate(weights)), "id long, weight double")
    key = -F.log(F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / (1 << 40)) / F.col("weight")
    keyed = rows.select(key.alias("key")).select("key", mixing.bucket_of(F.col("key"), levels, F.lit(50)).alias("bucket"))
    found = keyed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).orderBy("bucket").collect()
    assert max(r.n for r in found) < 2.2 * len(weights) / 50
    assert all(a.high < b.low for a, b in zip(found, found[1:]))


def test_substrings_removed_as_by_brute_force(docs, empty, texts, monkeypatch):
    seen, want = {}, {}
    for number, text in enumerate(texts):
        words = (text or "").split()
        keep = [True] * len(words)
        for i in range(len(words) - 12):
            if seen.setdefault(tuple(words[i : i + 13]), number) < number:
                keep[i : i + 13] = [False] * 13
        want[number] = (len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k))
    for crowd in (5000, 1):
        monkeypatch.setattr(substrings, "CROWD", crowd)
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.dedup(docs).collect()} == want
    assert substrings.dedup(empty).count() == 0


def test_index_finds_every_occurrence():
    text = np.random.default_rng(2).integers(1, 5, 500)
    patterns = np.lib.stride_tricks.sliding_window_view(text, 4)
    index = fmindex.FMIndex(np.r_[text, 0])
    for low, high, pattern in zip(*index.search(patterns), patterns):
        assert sorted(index.suffixes[low:high]) == [i for i in range(497) if (text[i : i + 4] == pattern).all()]
    for low, high, all_low, all_high in zip(*index.search(patterns, least=3), *index.search(patterns)):
        assert (low, high) == (all_low, all_high) if all_high - all_low >= 3 else low == high


def test_word_codes_tell_words_apart():
    for text in (None, "", " \t", "a", "  b a\x0bb ", "é ü\u00a0x \u2003 é", "ab " * 700_000, "x" * 3_000_000 + " x y x"):
        words, codes = (text or "").encode().split(), substrings.word_codes(text).tolist()
        assert len(words) == len(codes) and len(set(zip(words, codes))) == len(set(words)) == len(set(codes))


def test_sketches_recover_all_differences(docs, empty, texts):
    found = {r.doc_id: r for r in sketches.compare(sketches.with_edits(docs)).collect()}
    cut = lambda text: set(re.findall(sketches.PARAGRAPH, text))
    like = lambda a, b: len(cut(a) & cut(b)) / len(cut(a) | cut(b)) if cut(a) | cut(b) else 1.0
    for number, text in enumerate(texts):
        text, following = text or "", texts[number - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[number]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row.near_edited == pytest.approx(like(text, edited)) and row.near_next == pytest.approx(like(text, following))
    assert found[3].fingerprint == found[60].fingerprint != found[4].fingerprint
    assert sketches.compare(sketches.with_edits(empty)).count() == 0


def test_subtracted_tables_give_back_the_differing_digests(spark):
    pairs = [(0, 0, list(range(900)), list(range(300, 1000))), (0, 1, [5], []), (1, 0, [7, 8], [7, 8]), (2, 0, [], [])]
    table = spark.createDataFrame(pairs, "doc_id long, kind int, own array<long>, other array<long>")
    found = {}
    for r in sketches.differences(table).collect():
        found.setdefault((r.doc_id, r.kind), []).extend((d.x, d.s) for d in r.differing)
    assert {key: sorted(values) for key, values in found.items()} == {
        (0, 0): [(x, 1) for x in range(300)] + [(x, -1) for x in range(900, 1000)], (0, 1): [(5, 1)], (1, 0): []}


def test_chat_texts_read_back_as_the_conversation(spark):
    """Made-up turns, some of which imitate the template or lack a role or text."""
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|", "<", "|>", "", None, "word " * 700, "a\nb"]
    rows = [(c, t, ["system", "user", "assistant", None][(t + c) % 4 if t or c % 2 else 0], odd[(t * c) % 8] if t % 3 else f"turn {t}") for c in range(12) for t in range(c * 4 + 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    texts = chat.chat_texts(table, budget=200, history=40)
    found = {r.conv_id: r for r in chat.digests(texts).collect()}
    for c in range(12):
        turns = [(r[2] or "", r[3] or "") for r in rows if r[0] == c]
        loss = "".join(text for role, text in turns if role == "assistant")
        told = "".join(f"{role}\n{text}\n" for role, text in turns)
        row = found[c]
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss))
        assert (row.turns_sha256, row.loss_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (told, loss))
    assert texts.where("repeated > 0").count() > 0
    assert chat.digests(chat.chat_texts(table.limit(0))).count() == 0


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(1500, 16)) + 2 * draw.normal(size=(10, 16))[draw.integers(0, 10, 1500)]
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [None] * 16), (9080, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=20, cell_rows=300).collect()
    hits = 0
    for query in range(0, 1500, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21)) and [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        hits += len(set(np.lexsort((np.arange(1500), -scores))[:20].tolist()) & {r.vec_id for r in mine})
    assert hits / (75 * 20) >= 0.9 and len(found) == 75 * 20
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_of_a_vector_with_many_copies():
    """A third of the rows are copies of one vector; rounding must not hide them from its search."""
    for seed in range(60):
        draw = np.random.default_rng(seed)
        vectors = draw.normal(size=(900, 32))
        vectors[::3] = vectors[0]
        vectors /= np.sqrt((vectors**2).sum(axis=1, keepdims=True))
        space = neighbours.Space(vectors, (vectors**2).sum(axis=1).max(), 1, 20, 0.8, seed)
        found = space.search(np.arange(900), vectors, np.array([0]), vectors[:1])
        assert found["vec_id"].tolist() == list(range(3, 63, 3))
    # A block without near vectors still gives k of them.
    far = space.search(np.arange(900), -np.abs(vectors), np.array([-1]), np.abs(vectors[:1]))
    assert len(far) == 20


def test_neighbours_of_many_queries_take_bounded_memory():
    draw = np.random.default_rng(3)
    vectors, queries = draw.normal(size=(4096, 8)), draw.normal(size=(20_000, 8))
    space = neighbours.Space(vectors, (vectors**2).sum(axis=1).max(), 1, 5, 0.8, 0)
    tracemalloc.start()
    found = space.search(np.arange(300), vectors[:300], -1 - np.arange(20_000), queries)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 100_000 and peak < 300e6


def test_secrets_found_and_taken_out(spark, empty):
    """Made-up credentials and look-alikes."""
    digest = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(3 * i, f'set token = "{digest(i)}" and go on') for i in range(30)]
    rows += [(3 * i + 1, f"order 49{i:014d} from 10.20.30.{i} by user{i}@mail.example.com") for i in range(30)]
    rows += [(2, None), (5, ""), (8, f"TOKEN = '{digest(99).upper()}'!! and TOKEN = '{digest(99).upper()}'")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secrets.redact(table).collect()}
    assert all(clean[3 * i] == 'set token = "[secret]" and go on' for i in range(30))
    assert all(clean[i] == text for i, text in rows if i % 3 == 1)
    assert (clean[2], clean[5], clean[8]) == (None, "", "TOKEN = '[secret]'!! and TOKEN = '[secret]'")
    assert secrets.redact(empty).count() == 0 and secrets.redact(empty).columns == empty.columns


def test_secrets_without_digits_in_urls_and_repeated(spark):
    """Made-up credentials."""
    key = hashlib.sha1(b"made up").hexdigest()
    cases = [
        ('password = "correct-horse-battery"', 'password = "[secret]"'),
        ('password = "Tr0ub4dor&3", a', 'password = "[secret]", a'),
        ("PASSWORD=Tr0ub4dor&3; a horse", "PASSWORD=[secret]; a horse"),
        ("{'db_password': 'a b', 'auth': null}", "{'db_password': '[secret]', 'auth': null}"),
        ("postgres://admin:S3cretPassw0rd@db.example.com/x1", "postgres://admin:[secret]@db.example.com/x1"),
        ("see https://a.example.com/?token=abc&page=2", "see https://a.example.com/?token=[secret]&page=2"),
        ("api_key:abcdef123456789", "api_key:[secret]"),
        ("author: Smith, password: a, and a cat", "author: Smith, password: [secret], and a cat"),
        ("mail 1ann@mail.example.com and https://www.example.com/page/12", None),
        (f"é😀 {key} is named; token = {key}", None),
    ]
    table = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secrets.redact(table).collect()}
    assert [clean[i] for i in range(8)] == [want for _, want in cases[:8]]
    assert clean[8] == cases[8][0] and clean[9].endswith("token = [secret]")
    found = secrets.scan(table).where("doc_id = 9").orderBy("start").collect()
    assert [(r.start, r.value) for r in found] == [(4, key), (cases[9][0].rindex(key) + 1, key)]
    assert found[1].score == 1


def test_language_of_words_in_mixed_text(spark, empty):
    """Two made-up languages with endings of their own."""
    draw = random.Random(1)
    word = {"aa": lambda: draw.choice("bdgkmt") + "a" + draw.choice("lnrs") + "ama", "oo": lambda: draw.choice("bdgkmt") + "o" + draw.choice("lnrs") + "osto"}
    made = [(i, " ".join(word[lang]() for _ in range(60)), lang) for i in range(80) for lang in [("aa", "oo")[i % 2]]]
    model = language.fit_sample(spark.createDataFrame([*made, (90, None, "aa"), (91, "ba", None)], "doc_id long, text string, lang string"))
    switched = [word["aa"]() for _ in range(20)] + [word["oo"]() for _ in range(20)]
    assert model.label_words([" ".join(switched)])[0].argmax(axis=1).tolist() == [0] * 20 + [1] * 20
    asked = spark.createDataFrame([(1, " ".join(word["oo"]() for _ in range(9))), (2, None), (3, "12 34!"), (4, ""), (5, "½ ²")], "doc_id long, text string")
    found = {r.doc_id: r.f for r in asked.select("doc_id", language.identify(F.col("text"), model).alias("f")).collect()}
    assert found[1].lang == "oo" and found[1].score > 0.9
    assert all(tuple(found[i]) == ("und", 0.0) for i in (2, 3, 4, 5))
    assert [r.doc_id for r in language.keep_identified(asked, model).collect()] == [1]
    assert language.keep_identified(empty, language.fit_sample(empty)).count() == 0


def test_keys_of_known_formats_in_plain_text(spark):
    # All keys are made up for the test: the service's prefix and a repeated filler.
    filler = "a1B2c3D4e5F6g7H8i9J0" * 4
    keys = ["AKIA" + filler.upper()[:16], "ghp_" + filler[:36], "glpat-" + filler[:20], "xoxb-" + filler[:24],
            "sk_live_" + filler[:24], "AIza" + filler[:35], "npm_" + filler[:36], "pypi-" + filler[:40],
            f"SG.{filler[:22]}.{filler[:43]}", f"eyJ{filler[:20]}.eyJ{filler[:30]}.{filler[:40]}", "sk-" + filler[:40]]
    harmless = ["commit 9fceb02d0ae598e95dc970b74767f19372d61af8", "id 123e4567-e89b-12d3-a456-426614174000",
                "see holiday-photos-2024.jpg", "on 2024-01-02T10:20:30", "mail jo.smith1984@example.com"]
    texts = [f"We saw {key} there." for key in keys] + [f"Please {text} today." for text in harmless]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in secrets.redact(table).orderBy("doc_id").collect()]
    assert all(filler[:16] not in text and "[secret]" in text for text in clean[:len(keys)])
    assert clean[len(keys):] == texts[len(keys):]


def test_dictionary_holds_the_most_frequent_words(spark, empty):
    table = spark.createDataFrame([("Plain words, plain WORDS here",), ("plain x9words a1plain",), (None,)], "text string")
    assert secrets.common_words(table, 2) == ["plain", "words"]
    assert secrets.common_words(empty) == []


def test_nothing_taken_out_of_a_corpus_without_secrets(spark):
    texts = ["a 1990s-inspired song", "order 4900000000000012 of 10.20.30.40:8080", "the 1980s-inspired one"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert secrets.scan(table).count() == 4
    assert [r.text for r in secrets.redact(table).orderBy("doc_id").collect()] == texts


def test_quality_learned_from_labels(spark, empty):
    good, bad = "The meter was read at noon. It showed little use.", "BUY### NOW$$$ %%% WIN&&&"
    rows = [(i, (good if i % 2 else bad) * (1 + i % 7)) for i in range(200)] + [(900, None), (901, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(150, None), (900, 5)], "doc_id long, quality int")
    model = quality.fit_sample(table, labels)
    found = {r.doc_id: r.s for r in table.select("doc_id", quality.quality_score(F.col("text"), model).alias("s")).collect()}
    assert all((found[i] > 0.5) == bool(i % 2) for i in range(100, 200))
    assert found[900] == found[901] and 0 <= found[900] <= 1
    nothing = quality.fit_sample(empty, labels)
    assert {r.s for r in table.select(quality.quality_score(F.col("text"), nothing).alias("s")).collect()} == {0.5}
