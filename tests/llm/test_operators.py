"""Each corpus operator against a plain version of what it does, on small made-up rows with odd ones."""

import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tessera.llm import (
    components, decontamination, language_id, line_dedup, near_dedup, ngram_model, personal_data, source_mixing,
    substring_dedup, token_files, vector_search,
)
from tessera.llm.words import hash_words

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = "the quick brown fox jumps over a lazy dog while seven old wizards mix jade potions under bright stars".split()


def made_up_texts():
    """Texts with copies, near copies, shared lines, and empty, null and very long ones."""
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(WORDS, n)) + f" w{n}" for n in rng.integers(1, 120, 40)]
    texts += texts[:5] + [t + " end" for t in texts[5:12]] + [None, "", " \n\t ", "x" * 70_000, "é" * 60, "42 !!"]
    texts += ["A line that many texts share\n" + t for t in texts[12:18]] + ["  a LINE that many texts share \nlast"]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en" if i % 2 else "xx", f"s{i % 4}" if i % 9 else None) for i, t in made_up_texts()], SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def test_passages_of_earlier_documents_go(docs, none):
    seen, want = set(), {}
    for i, text in made_up_texts():
        data = (text or "").encode()
        windows = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data), bool)
        for k, window in enumerate(windows):
            if window in seen:
                gone[k : k + 50] = True
        seen.update(windows)
        want[i] = (len(data), int(gone.sum()), int((np.diff(np.append(0, gone.astype(int))) == 1).sum()), bytes(np.frombuffer(data, np.uint8)[~gone]))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == want
    assert substring_dedup.remove_repeats(none).count() == 0


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, none, size):
    sets = {}
    for i, text in made_up_texts():
        w = words(text)
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, size).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_dedup.near_duplicates(none).count() == 0


def test_rows_meet_only_in_equal_regions():
    values = np.tile(np.arange(near_dedup.VALUES, dtype=np.uint64), (3, 1))
    values[1, ::near_dedup.DEPTH] += np.uint64(256)  # the last byte stays
    values[1, -near_dedup.DEPTH] = values[0, -near_dedup.DEPTH]
    keys, tree = near_dedup.tree_keys(values), near_dedup.TREES - 1
    apart = dict(near_dedup.rows_apart(values.astype(np.uint8), keys, tree, np.array([5, 7, 5]), 60))
    assert {row: sorted(others) for row, others in apart.items()} == {1: [0, 2]}


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 51), (51, 50), (7, 7)], "a long, b long")
    got = dict(map(tuple, components.connected_components(chain).collect()))
    assert got == {i: 0 for i in range(41)} | {50: 50, 51: 50}


def test_token_files_round_trip(spark, docs, none, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in token_files.encode_table(docs, path=str(tmp_path / "files")).collect()}
    for i, text in made_up_texts():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    block = spark.read.parquet(str(tmp_path / "files")).orderBy("shard", "block").first().asDict()
    whole = token_files.read_range(block, 0, block["n_tokens"])
    assert (token_files.read_range(block, 3, 9) == whole[3:9]).all()
    assert token_files.encode_table(none).count() == 0


def test_words_encoded_one_by_one_give_the_ids_of_the_text():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts: contractions, marks after letters and symbols, combining accents, other scripts and spaces.
    texts = ["It's D'S. 'LL ..a. a.b. x€. e\u0301a. A\u0301. \u0130I. ª. ẞ.", "", "a.", ".", "\u3000x\u00a0y. \u2028z 12,5% 東京. Привет!"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.append(0, np.cumsum([len(t.encode()) for t in texts]))
    encoder = token_files.WordEncoder(tokenizer.to_str())
    for _ in range(2):  # the second time every word is known
        ids, starts = encoder.encode(data, offsets)
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_languages_of_unseen_texts(spark, docs, none):
    text = {"en": "the weather is nice and the people are happy with it", "de": "das Wetter ist schön und die Leute sind zufrieden damit"}
    labelled = spark.createDataFrame([(t, lang) for lang, t in text.items()] * 3, "text string, lang string")
    asked = spark.createDataFrame([(1, "the people are nice"), (2, "die Leute und das Wetter"), (3, None), (4, "12 !?")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify_languages(asked, labelled).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und"}
    assert {r.lang_pred for r in language_id.identify_languages(docs, none).collect()} == {"und"}


def test_personal_data_spans(spark):
    # Addresses and numbers are made up for the test.
    text = "é a.b@mail.example.org, 10.0.0.256 10.0.0.25 +1 (555) 010-9999, 4111111111111112"
    asked = spark.createDataFrame([(1, text), (2, None), (3, "@" * 5000 + "9" * 5000)], "doc_id long, text string")
    got = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.base] for r in personal_data.find_personal_data(asked).collect()}
    assert got[1] == [("email", "a.b@mail.example.org"), ("ip", "10.0.0.25"), ("phone", "+1 (555) 010-9999")]
    assert got[2] == got[3] == []


def test_shared_lines_stay_once(docs, none):
    holders = defaultdict(set)
    for i, text in made_up_texts():
        for line in (text or "").split("\n"):
            holders[lower(line).strip(" \t\n\v\f\r")].add(i)
    want = {}
    for i, text in made_up_texts():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(k := lower(x).strip(" \t\n\v\f\r")) >= 20 and len(holders[k]) >= 3 and max(holders[k]) != i)]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(w[2] for w in want.values()) > 3
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in line_dedup.drop_shared_lines(docs).collect()} == want
    assert line_dedup.drop_shared_lines(none).count() == 0


def test_mix_reaches_targets(docs, none):
    sized = docs.select("doc_id", "source", source_mixing.word_count(docs["text"]).alias("size"))
    rows = source_mixing.mix_sources(sized).collect()
    taken, target, largest = Counter(), {}, Counter()
    for r in rows:
        taken[r.row.source] += r.copies * r.row["size"]
        target[r.row.source] = r.target
        largest[r.row.source] = max(largest[r.row.source], r.row["size"])
        assert 0 <= r.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(len(words(t)) for _, t in made_up_texts()))
    assert all(abs(taken[s] - target[s]) <= 2 * max(largest.values()) for s in target)
    assert source_mixing.mixed_documents(docs).columns == docs.columns
    assert source_mixing.mixed_documents(none).count() == 0


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-9, 9, (900, 6))
    x[5] = x[6]
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())] + [(None, [1] * 6), (1000, [1, 2])], "vec_id long, vector array<bigint>")
    want = set()
    for q in range(0, 900, 90):
        scores = sorted((-int(x[q] @ x[i]), i) for i in range(900) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert set(map(tuple, vector_search.nearest(vectors, vectors.filter("vec_id % 90 = 0")).collect())) == want


def test_benchmark_items_with_other_values(spark, docs, none):
    item = "Tom Miller has 5 apples and gives Anna 5 apples after walking 12 km to the old market near the river bank."
    same = "Today Bob has 7 apples and gives Clara 7 apples after walking 90 miles to the old market near the river bank."
    benchmark = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    asked = spark.createDataFrame([(1, same), (2, same.replace("Clara 7", "Clara 8")[:80]), (3, "clean text with 5 apples"), (4, None)], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(asked, benchmark).collect()] == [(1, 1)]
    assert decontamination.without_benchmark_items(docs, benchmark).count() == docs.count()
    assert decontamination.find_benchmark_items(none, benchmark).count() == 0


def test_benchmark_items_with_names_that_open_sentences(spark):
    items = ["Tom has 5 apples. Tom eats 2 apples. How many apples does Tom have?", "Why does the river bend near the old stone mill?"]
    texts = [items[0].replace("Tom", "Ana").replace("5", "7").replace("2", "3"), "as they asked " + items[1],
             "Tom has 5 apples. Ana eats 2 apples. How many apples does Bob have?"]
    benchmark, asked = (spark.createDataFrame(list(enumerate(x)), f"{name} long, text string") for name, x in (("item_id", items), ("doc_id", texts)))
    assert {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(asked, benchmark).collect()} == {(0, 0), (1, 1)}


def test_benchmark_items_of_little_but_values(spark):
    items = ["What is 12 times 35?", "Ana 5 kg, Bob 7 kg, Tom 9 kg, Eve 3 kg, Kim 8 kg", "12 + 35"]
    texts = [f"They asked: {items[0]} And more.", f"So {items[1]}.", "What is 12 times 36?", "Ana 5 kg, Bob 7 kg, Tom 9 kg, Eve 4 kg, Kim 8 kg", "12 and 35"]
    benchmark, asked = (spark.createDataFrame(list(enumerate(x)), f"{name} long, text string") for name, x in (("item_id", items), ("doc_id", texts)))
    assert {(r.doc_id, r.item_id) for r in decontamination.find_benchmark_items(asked, benchmark).collect()} == {(0, 0), (1, 1)}


def test_pair_model_is_a_distribution(spark, docs, none):
    model = ngram_model.train(docs)
    vocabulary = sorted({w for _, t in made_up_texts() for w in words(t)})
    tokens = Counter(w for _, t in made_up_texts() for w in [*words(t), None])
    assert (model.tokens, model.words) == (sum(tokens.values()), len(tokens))
    # After "the", the probabilities of all words, the end and one unknown word add up to 1.
    data = np.frombuffer(" ".join(["the", *vocabulary, "never-seen"]).encode(), np.uint8)
    the, *rest = hash_words(data, np.array([0, len(data)]))[0]
    token = np.array([*rest, ngram_model.END])
    log_p, _ = ngram_model.Scorer(model).score(np.full(len(token), the), token)
    assert (10**log_p).sum() == pytest.approx(1)
    assert ngram_model.score_texts(docs, ngram_model.train(none)).count() == docs.count()


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_a_plain_ngram_model(spark, docs, order):
    counts = [Counter() for _ in range(order + 1)]
    texts = {i: ["<s>", *words(t), "</s>"] for i, t in made_up_texts()}
    for t in texts.values():
        for end in range(1, len(t)):
            counts[min(order, end + 1)][tuple(t[max(0, end + 1 - order) : end + 1])] += 1
    for k in range(order, 1, -1):
        for gram in counts[k]:
            counts[k - 1][gram[1:]] += 1
    off = [ngram_model.discounts(np.array([sum(c == k for c in x.values()) for k in (1, 2, 3, 4)])) for x in counts]
    followers = defaultdict(list)
    for k in range(1, order + 1):
        for gram, c in counts[k].items():
            followers[gram[:-1]].append(c)

    def probability(gram):
        lower = probability(gram[1:]) if len(gram) > 1 else 1 / (len(counts[1]) + 1)
        after, cut = followers.get(gram[:-1]), off[len(gram)]
        if not after:
            return lower
        c = counts[len(gram)][gram]
        return (c - cut[min(c, 3)] + sum(cut[min(x, 3)] for x in after) * lower) / sum(after)

    asked = texts | {1000: ["<s>", "the", "quick", "never-seen", "fox", "the", "quick", "brown", "</s>"]}
    want = {i: sum(np.log10(probability(tuple(t[max(0, end + 1 - order) : end + 1]))) for end in range(1, len(t))) for i, t in asked.items()}
    model = ngram_model.train(docs, order=order)
    more = spark.createDataFrame([(1000, " ".join(asked[1000][1:-1]))], "doc_id long, text string")
    got = {r.doc_id: r.score for r in ngram_model.score_texts(docs.select("doc_id", "text").union(more), model).collect()}
    assert got == pytest.approx(want)


def test_words_further_back_change_the_score(spark):
    texts = ["red tea cup", "blue tea pot"] * 5
    model = ngram_model.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    asked = spark.createDataFrame([(1, "red tea cup"), (2, "red tea pot")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in ngram_model.score_texts(asked, model).collect()}
    assert score[1] > score[2] + 0.5
