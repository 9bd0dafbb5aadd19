"""Page archives, vector codes and the filter audit against plain versions, on small made-up rows with odd ones."""

import io
import math
import re
from collections import Counter, defaultdict
from hashlib import sha1
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tessera.llm import filter_audit, page_archive, vector_codes, vector_search
from tessera.llm.words import text_chunks
from tessera.session import new_run_dir

PAGES = "page_id long, url string, html string, extra string"


def made_up_pages():
    big = "<p>" + "copy " * 300
    rows = [(i, f"http://made.up/{i} é", f"<p>page {i}</p>" * (i % 90 + 1), "x") for i in range(1, 60)]
    rows += [(i, "http://made.up/copy", big, None) for i in (70, 71, 75, 72, None)] + [(75, "http://made.up/again", big, "same id")]
    rows += [(80, None, "<p>small</p>", ""), (81, "", "<p>small</p>", ""), (82, "u", None, ""), (83, "u\r\nWARC-Type: x", "", ""), (84, "u", "é" * 999_999, "")]
    return rows


def test_archived_pages_come_back(spark):
    rows = made_up_pages()
    folder = new_run_dir(spark, "archive")
    index = page_archive.archive_pages(spark.createDataFrame(rows, PAGES).repartition(3), folder)
    got = page_archive.read_archive(index, folder).collect()
    want = []
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        ids = [i for i, _, h, _ in rows if (h or "").encode() == data and i is not None]
        revisit = len(data) >= 1000 and ids and page_id != max(ids)
        want.append((page_id, "revisit" if revisit else "response", max(ids) if revisit else None, len(data), sha1(data).hexdigest(), None if revisit else data))
    key = lambda r: tuple((x is None, x or 0) for x in r[:1]) + (r[4], r[1])
    assert sorted([(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if r.payload is not None else None)
                   for r in got], key=key) == sorted(want, key=key)
    assert {r.url for r in got if r.page_id == 83} == {"u%0D%0AWARC-Type:%20x"}


def test_one_page_is_read_from_its_frame(spark):
    folder = new_run_dir(spark, "archive")
    index = page_archive.archive_pages(spark.createDataFrame(made_up_pages(), PAGES), folder)
    found = page_archive.read_archive(index.filter("page_id in (3, 84)"), folder).collect()
    assert {(r.page_id, bytes(r.payload).decode()) for r in found} == {(3, "<p>page 3</p>" * 4), (84, "é" * 999_999)}


def test_no_pages_give_an_empty_archive(spark):
    folder = new_run_dir(spark, "archive")
    index = page_archive.archive_pages(spark.createDataFrame([], PAGES), folder)
    assert page_archive.read_archive(index, folder).collect() == []


class _Kept(io.BytesIO):
    def close(self):
        pass


def test_bundles_are_plain_zstandard_with_a_seek_table():
    out = _Kept()
    writer = page_archive.BundleWriter(out)
    records = [bytes([65 + i]) * size for i, size in enumerate([10, 700_000, 600_000, 2_000_000, 5])]
    places = [writer.add(r) for r in records]
    writer.close()
    assert places == [(0, 0), (0, 10), (1, 0), (2, 0), (3, 0)]
    data = out.getvalue()
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data), read_across_frames=True).read() == b"".join(records)
    reader = page_archive.BundleReader(pa.PythonFile(io.BytesIO(data), "r"))
    assert [reader.frame(frame)[at : at + len(r)] for (frame, at), r in zip(places, records)] == records
    with pytest.raises(ValueError, match="seek table"):
        page_archive.BundleReader(pa.PythonFile(io.BytesIO(data[:-1]), "r"))


def test_a_damaged_record_is_found():
    record = page_archive.page_record(1, "u", "2024-01-01T00:00:00Z", sha1(b"made up").hexdigest(), 7, b"made up", None)
    assert page_archive.parse_record(b"xx" + record, 2)[-1] == b"made up"
    with pytest.raises(ValueError, match="damaged"):
        page_archive.parse_record(record.replace(b"made up", b"made UP"), 0)


def test_stores_go_by_their_hadoop_names():
    assert page_archive.file_system("file:/a/b")[1] == page_archive.file_system("file:///a/b")[1] == page_archive.file_system("/a/b")[1] == "/a/b"
    assert page_archive.file_system("dbfs:/a/b")[1] == "/dbfs/a/b"


def plain_codes(vectors, positions, entries, steps):
    """Lloyd's method in Python integers over (id, vector) rows in order of id; codes, errors and codebooks."""
    width = -(-max(len(v) for v in vectors) // positions)
    parts = [[math.floor(1024 * x) for x in v] + [0] * (positions * width - len(v)) for v in vectors]
    parts = [[p[k * width : (k + 1) * width] for k in range(positions)] for p in parts]
    books = [[p[k] for p in parts[:entries]] for k in range(positions)]

    def nearest(k, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(books[k]))

    for _ in range(steps):
        for k in range(positions):
            held = defaultdict(list)
            for p in parts:
                held[nearest(k, p[k])[1]].append(p[k])
            for i, members in held.items():
                books[k][i] = [sum(c) // len(members) for c in zip(*members)]
    coded = [[nearest(k, p[k]) for k in range(positions)] for p in parts]
    return [([i for _, i in c], sum(d for d, _ in c)) for c in coded], books


@pytest.mark.parametrize("largest", [1, 3000])
def test_vector_codes_match_plain_lloyd(spark, monkeypatch, largest):
    monkeypatch.setattr(vector_codes, "OWNED", 50)  # several owners for an entry
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in rng.normal(size=10) * largest] for _ in range(300)]
    vectors[100:200] = [vectors[5]] * 100  # a vector that many rows share
    vectors += [[], [1.5], vectors[7]]
    rows = [(i, v, i % 3 or None, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [None] * 10, 1, "x"), (902, [float("nan")] * 10, 1, "x"), (903, [float("-inf")] * 10, 1, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, v array<double>, label int, codes_ string").repartition(4)
    got, books = vector_codes.compress_vectors(df, "v", ["vec_id"], entries=16)
    want, plain = plain_codes(vectors, 4, 16, 4)
    assert books.tolist() == plain
    assert [(r.codes, r.error) for r in got.orderBy("vec_id").collect()] == want
    assert got.columns == ["vec_id", "label", "codes_", "codes", "error"]


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, v array<float>"
    empty, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None)], schema), "v", ["vec_id"])
    assert empty.collect() == [] and books.size == 0
    same = spark.createDataFrame([(1, [0.5] * 4), (1, [0.5] * 4), (None, [0.25] * 4)], schema)
    coded = vector_codes.compress_vectors(same, "v", ["vec_id"])[0].collect()
    assert sorted((r.vec_id or 0, r.codes, r.error) for r in coded) == [(0, [2] * 4, 0), (1, [0] * 4, 0), (1, [0] * 4, 0)]
    with pytest.raises(ValueError, match="beyond"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1e30])], schema), "v", ["vec_id"])


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def made_up_documents():
    rng = np.random.default_rng(4)
    pool = [f"w{i}" for i in range(200)] + ["CAPS", "a&b", "é|ü", "𝄞"] + [f"v{i}" for i in range(200)]
    texts = [" ".join(rng.choice(pool[: rng.integers(3, 404)], rng.integers(1, 500))) for _ in range(60)]
    texts += texts[:20] + [None, "", " \n\t ", "A" * 30_000, "same same", "same same", "longwordlongword longwordlongworx " * 150]
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts)]
    return rows + [(90, texts[0], "", "a part without name")]


def test_filter_audit_matches_plain_counts(spark):
    docs = made_up_documents()
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 70, 2)] + [(3, None, None), (None, 1, 1), (1, 1, 0)]
    found = filter_audit.failed_filters(spark.createDataFrame(docs, "doc_id long, text string, source string, n_words string"),
                                        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): r for r in filter_audit.audit_orders(found).collect()}
    seen, fails = set(), {}
    for i, text, _, _ in docs:
        text = text or ""
        w = words(text)
        fails[i] = {name for name, failed in (
            ("A", len(w) < 200), ("B", 100 * len(set(w)) < 50 * len(w)), ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)),
            ("D", bool(re.search(r"[#$%&*|]", text))), ("E", text in seen)) if failed}
        seen.add(text)
    assert set("ABCDE") == set().union(*fails.values())
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    parts = {s or "" for _, _, s, _ in docs}
    assert len(got) == len(parts) * 600
    for part in parts:
        ids = [i for i, _, s, _ in docs if (s or "") == part]
        removed, shapley = {}, Counter()
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in fails[i]}
                left -= gone
                failing = {i for i in ids if letter in fails[i]}
                removed[order, step] = (len(left), len(gone), len(failing - gone), sum(fails[i] == {letter} for i in ids), len(gone & good), len(gone & toxic))
                shapley[letter] += len(gone)
        for (order, step), want in removed.items():
            r = got[part, order, step]
            assert (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) == want
            assert r.shapley == shapley[order[step - 1]]


def test_filter_audit_without_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_orders(filter_audit.failed_filters(none, spark.createDataFrame([], "doc_id long, quality int, toxic int"))).collect() == []


def test_words_with_one_hash_are_told_apart(monkeypatch):
    """The table compares words, so counts hold even if every word has the same hash."""
    monkeypatch.setattr(filter_audit, "hash_slices", lambda data, begin, end: np.zeros(len(begin), np.uint64))
    texts = ["a b a c abcdefghij abcdefghik abcdefghij", "", "a a"]
    for _, data, offsets in text_chunks(pa.array(texts)):
        counts, begin, end = filter_audit.transduce(data, offsets)
        row = np.searchsorted(offsets, begin, "right") - 1
        assert counts["n_words"].tolist() == [7, 0, 2]
        assert np.bincount(row[filter_audit.first_of_equal(data, begin, end, row)], minlength=3).tolist() == [5, 0, 1]


def test_empty_vectors_are_searched(spark):
    rows = spark.createDataFrame([(1, []), (2, []), (3, [2]), (4, [3])], "vec_id long, vector array<long>")
    got = {(r.query_id, r.vec_id, r.score) for r in vector_search.nearest(rows, rows).collect()}
    assert got == {(1, 2, 0), (2, 1, 0), (3, 4, 6), (4, 3, 6)}
    assert vector_search.nearest(rows.limit(0), rows.limit(0)).count() == 0
