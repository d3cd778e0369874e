"""Text operators against plain Python versions, on small made-up tables with odd rows."""

from __future__ import annotations

import base64
import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import decontamination, kneser_ney, lines, maxent, near_copies, pieces, sampling, sharding, token_counts, toxicity
from reelhouse.operators.ids import run_folder

SCHEMA = "doc_id long, text string, lang string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: ordinary ones, copies, edited copies, nulls, empties and one very long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abdeorstäß") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    speak = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n)) + "."
    texts = [speak(rng.randint(1, 120)) for _ in range(60)]
    base = speak(150).split()
    texts += [" ".join(w if k != j * 7 % 150 else "changed" for k, w in enumerate(base)) for j in range(20)]
    texts += texts[:10] + ["One two", "one TWO", "", None, None, " \n\t", "x" * 50_000, speak(30_000), "a b É é", "!?"]
    out = [(k, t, rng.choice(["en", "de", None]), "s") for k, t in enumerate(texts)]
    return out + [out[3], (None, texts[4], None, None), (None, None, None, None), (7, "another text under a used id", "en", "s")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def bag(found):
    return sorted(map(tuple, found), key=str)


@pytest.mark.parametrize("n, bound", [(3_000, 100_000), (1_000_000, 5_000)])
def test_samples_come_near_their_bound_whatever_the_input(spark, n, bound):
    ordinary = spark.range(n).select("id", F.lit(100).alias("size"))
    for long_text in (bound + 1, bound - 1):
        rows = ordinary.union(spark.range(n, n + 40).select("id", F.lit(long_text)))
        sizes = [r["size"] for r in rows.where(sampling.within(rows, "id", "size", bound)).collect()]
        assert 0.9 * bound <= sum(sizes) <= bound and set(sizes) == {100}
    assert ordinary.where(sampling.within(ordinary, "id", "size", 100 * n)).count() == n


def test_near_copies_equal_all_pairs(docs, rows, none):
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = [(r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(rows, sets, group)]
    assert bag(near_copies.link(docs).select("doc_id", "n_shingles", "component_id").collect()) == bag(want)
    kept = near_copies.keep_one(docs).collect()
    assert len(kept) == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)
    assert near_copies.link(none).count() == 0 and near_copies.keep_one(none).count() == 0


def test_benchmark_words_equal_brute_force(spark, docs, rows, none):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [("i1", rows[65][1][:300]), ("i2", "one two"), ("i3", None), ("i4", "?!"), ("i4", "É"), ("i5", rows[0][1]), ("i1", rows[65][1][:300])]
    windows = collections.defaultdict(set)
    for item, text in items:
        words = word.findall(lower(text))
        for k in range(max(1, len(words) - 9)) if words else []:
            windows[tuple(words[k : k + 10])].add(item)
    want = []
    for doc_id, text, *_ in rows:
        words, hits, found = word.findall(lower(text)), set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hits.update(range(k, k + len(window)))
                    found |= ids
        want.append((doc_id, len(words), sorted(hits), sorted(found)))
    bench = spark.createDataFrame(items, "item_id string, text string")
    clashing = docs.withColumn("hits", F.lit("old")).withColumn("words", F.lit(1))
    found = decontamination.find_items(clashing, bench).select("doc_id", "n_words", "hits", "item_ids").collect()
    assert bag(found) == bag(want) and any(w[2] for w in want)
    assert decontamination.find_items(docs, bench.limit(0)).where("size(hits) > 0").count() == 0
    assert decontamination.find_items(none, bench).count() == 0


def test_token_counts_equal_the_library_and_reuse_the_cache(spark, docs, rows, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, cache = Tokenizer.from_file(path), run_folder(spark, "test-cache")
    want = bag((r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)
    for _ in range(2):
        assert bag(token_counts.count_tokens(docs, path, cache).select("doc_id", "n_bytes", "n_tokens").collect()) == want
        assert spark.read.parquet(cache).count() == len({r[1] or "" for r in rows})
    assert token_counts.count_tokens(none, path, cache).count() == 0


def test_shards_hold_near_equal_bytes_and_keep_most_rows_when_edited(spark, docs, rows, none):
    path = run_folder(spark, "test-map")
    many = docs.where("length(text) < 2000").crossJoin(spark.range(40)).withColumn("doc_id", F.expr("doc_id * 100 + id"))
    first = sharding.assign_shards(many, 4, path).collect()
    sizes = collections.Counter()
    for r in first:
        sizes[r["shard"]] += r["size"]
    assert len(first) == many.count() and max(sizes.values()) < 1.02 * min(sizes.values())
    for shard in range(4):
        assert sorted(r["slot"] for r in first if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in first)))
    grown = {(r["virtual_slot"]): r["shard"] for r in sharding.assign_shards(many, 5, path, version=2).collect()}
    assert sum(grown[r["virtual_slot"]] != r["shard"] for r in first) < 0.35 * len(first)
    assert sharding.assign_shards(none, 4, run_folder(spark, "test-map")).count() == 0


def test_scores_follow_smoothed_counts_and_sum_to_one(spark, docs, rows, none):
    import math

    import numpy as np

    folder = run_folder(spark, "test-scores")
    model = maxent.fit(docs.where("doc_id % 5 <> 1"), folder)
    split = lambda t: [*WORD.findall(lower(t)), None]
    counts = collections.Counter(w for r in rows if r[0] is not None and r[0] % 5 != 1 for w in split(r[1]))
    total, kinds = sum(counts.values()), len(counts)
    found = maxent.score(docs, model, folder, {"doc_id": F.col("doc_id"), "text": F.col("text")}).collect()
    assert len(found) == len(rows) and total == model.class_tokens.sum()
    for r in found:
        words = split(r["text"])
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert r["base_score"] == pytest.approx(base) and r["n_tokens"] == len(words)
        assert r["n_known"] == sum(w in counts for w in words) and r["score"] < 0
    odds = maxent.class_odds(model.weights, np.zeros((1, maxent.TEMPLATES), np.uint16))
    assert np.exp(odds).sum() == pytest.approx(1, abs=1e-5)
    assert maxent.score(none, model, run_folder(spark, "test-scores"), {"doc_id": F.col("doc_id")}).count() == 0


def test_each_of_three_words_before_a_token_tells_on_its_own():
    import pyarrow as pa

    from reelhouse.llm import words

    (block,) = words.blocks(pa.array(["far b c x", "far d e x", " ".join(f"w{k}" for k in range(1000))]))
    found = maxent.tokens(block)
    rows = maxent.features(found)
    assert set(rows[3]) & set(rows[found.bounds[1] + 3])
    assert len(set(found.classes)) > 32


def test_ngram_probabilities_sum_to_one_and_odd_text_is_refused(spark, docs, rows, none):
    import numpy as np

    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    model = kneser_ney.fit(docs, labels)
    for context in (b"\n\n\n\n", b"er o", b"\x00zz\xff"):
        start = int.from_bytes(context, "big") << 8
        assert np.exp(model.log_probabilities(start + np.arange(256))).sum() == pytest.approx(1, abs=1e-3)
    odd = spark.createDataFrame([(900, "#%% 0x7F$$ @@ ~~ <<>> " * 20, "en", "s")], SCHEMA)
    judged = {r["doc_id"]: r["kept"] for r in kneser_ney.judge(docs.union(odd).withColumn("kept", F.lit("old")), labels, model).collect()}
    assert not judged[900] and not judged[92] and sum(judged.values()) > 0.8 * len(judged)
    empty = kneser_ney.fit(none, labels)
    assert kneser_ney.judge(docs, labels.limit(0), empty).where("kept").count() == docs.where("length(text) > 0").count()
    assert kneser_ney.judge(none, labels, model).count() == 0


def test_all_good_text_is_learnt_whatever_tasks_can_hold(spark, docs, none):
    #: Made-up texts of 45 MB in all, each with n-grams of its own.
    long = spark.range(1000, 1064).select("id", F.repeat(F.concat(F.lit("w"), "id", F.lit(" ")), 120_000), F.lit("en"), F.lit("s"))
    made_up = docs.union(long)
    labels = made_up.select("doc_id", F.lit(1).alias("quality"))
    learnt = made_up.where(~kneser_ney._for_limits()).join(labels.distinct(), "doc_id", "left_semi")
    whole = kneser_ney.fit(made_up, labels)
    parted = kneser_ney.fit(made_up, labels, 3000)
    grams = kneser_ney.count_grams(learnt.where("text is not null")).count()
    assert whole.whole and len(whole.tables[5].keys[whole.tables[5].keys >= 0]) == grams
    assert not parted.whole and 0 < (parted.tables[5].keys >= 0).sum() <= 3300
    unseen = spark.createDataFrame([(None, "Wörter 0x7F$$ qqzz " * 9, None, None)] * 2, SCHEMA)
    sums = [
        sorted((r["text_bytes"], r["log_probability"]) for r in kneser_ney.score(docs.union(unseen), m).select("text_bytes", "log_probability").collect())
        for m in (whole, parted)
    ]
    assert len(sums[0]) == len(sums[1]) == docs.count() + 2
    np.testing.assert_allclose(sums[1], sums[0], rtol=1e-4)
    assert kneser_ney.score(none, parted).count() == 0


def test_a_rare_language_is_judged_around_its_own_middle(spark):
    rng, scored = random.Random(2), []
    for lang, n, middle in (("en", 3000, 1.0), ("few", 5, 2.0), ("under", 49, 2.0), ("over", 51, 2.0)):
        scored += [(lang, -400.0 * (middle + 0.1 * rng.gauss(0, 1)), 400) for _ in range(n)]
    found = {r["lang"]: r for r in kneser_ney.limits(spark.createDataFrame(scored, "lang string, log_probability double, text_bytes long")).collect()}
    for lang in ("few", "under", "over"):
        assert 1.5 < found[lang]["low"] < 1.9 and 2.1 < found[lang]["high"] < 2.5
    assert found[None]["low"] < found["en"]["low"] + 0.1 and found[None]["high"] > 1.9


def test_toxicity_finds_unseen_texts_with_known_insults(spark, docs, none):
    rng = random.Random(3)
    words = ["".join(rng.choice("abdeorst") for _ in range(rng.randint(2, 6))) for _ in range(300)]
    data = []
    for k in range(500):
        text = [rng.choice(words) for _ in range(rng.randint(10, 90))]
        if k % 4 == 0:  # made-up insults
            for _ in range(3):
                text[rng.randrange(len(text))] = rng.choice(["blorfhead", "zugwit"])
        data.append((k, " ".join(text), "en", "s", int(k % 4 == 0)))
    table = spark.createDataFrame(data, SCHEMA + ", toxic int")
    net = toxicity.fit(table.where("doc_id < 400").drop("toxic"), table)
    found = toxicity.score(table.where("doc_id >= 400"), net).collect()
    assert sum((r["toxicity"] >= toxicity.THRESHOLD) == r["toxic"] for r in found) >= 0.95 * len(found)
    odd = toxicity.score(docs.withColumn("toxicity", F.lit("old")), net).collect()
    assert all(0 <= r["toxicity"] <= 1 for r in odd) and all(r["toxicity"] == 0 for r in odd if not r["text"])
    assert toxicity.score(none, toxicity.fit(none, table)).count() == 0


def test_line_counts_equal_plain_python(spark, docs, rows, none):
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    found = lines.judge(docs, lines.fit(docs, labels)).collect()
    want = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        inside = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        filled = [x for x in text.split("\n") if WORD.search(x)]
        failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(filled) - len(set(filled)), len(inside), failed))
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert bag(tuple(r[n] for n in names) for r in found) == bag(want)
    assert not any(r["kept"] and r["base_failed"] for r in found)
    assert lines.judge(none, lines.fit(none, labels)).count() == 0


def test_pieces_restore_every_text_and_equal_the_library(spark, docs, rows, none):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = pieces.encode(docs, path)
    assert encoded.where("not restored").count() == 0
    assert bag(pieces.decode(encoded, path).collect()) == bag((r[0], r[1] or "") for r in rows)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    more = [(1000 + k, t, None, None) for k, t in enumerate(["processing the unhappiness of internationalisation", "aaaaaaa  bbb\n\n  ====== 1000000", "Größe 東京 🙂"])]
    found = pieces.encode(docs.union(spark.createDataFrame(more, SCHEMA)), path).select("doc_id", "pieces").collect()
    assert bag(found) == bag((r[0], library.encode(r[1] or "")) for r in rows + more)
    assert pieces.encode(none, path).count() == 0


def test_long_texts_without_blanks_have_the_pieces_of_the_library():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pick = random.Random(7)
    texts = [
        base64.b64encode(pick.randbytes(60_000)).decode(),
        "".join(chr(pick.randint(0x4E00, 0x9FA5)) for _ in range(30_000)),
        "".join(pick.choice("etaoinshr") for _ in range(40_000)),
        "a" * 1001 + "=" * 700 + "😀👍" * 100,
        "x" * 257 + " " * 600 + "é" * 300,
    ]
    auto, model = pieces.automaton(pieces.read_vocabulary(path)), sentencepiece.SentencePieceProcessor(model_file=path)
    found = list(pieces.encode_column(auto, pa.array(texts)))
    assert np.concatenate([ids for ids, _, _ in found]).tolist() == [i for text in texts for i in model.encode(text)]
    assert all(restored.all() for _, _, restored in found)


def test_pieces_with_log_probabilities_have_the_highest_sum():
    import dataclasses

    vocabulary = dataclasses.replace(pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), merges=False)
    scores = {p: s for p, s, u in zip(vocabulary.pieces, vocabulary.scores, vocabulary.usable) if u}
    text = b" a hello world"
    best = [0.0] + [float("-inf")] * len(text)
    for end in range(1, len(text) + 1):
        best[end] = max(best[k] + scores.get(text[k:end], float("-inf")) for k in range(end))
    ids, _ = pieces.best_pieces(pieces.Automaton(vocabulary), np.frombuffer(text, np.uint8), np.array([0]), np.array([len(text)]))
    assert sum(vocabulary.scores[i] for i in ids) == pytest.approx(best[-1])


def test_tokens_of_very_long_blanks_equal_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, library = token_counts.Encoder(*token_counts.read_vocabulary(path)), Tokenizer.from_file(path)
    special = next(iter(encoder.special))
    for text in (" " * 2_000_000, "\n" * 1_000_001, "a" + " " * 1_500_000 + "b", "\t" * 10_000 + special + " \n" * 9_000 + "1" + "\u3000" * 12_000 + "?"):
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids
