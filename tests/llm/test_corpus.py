"""Corpus operators against brute force, round trips and held-out accuracy, on small
texts that the tests make up, odd rows included."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash

from timberline.llm import bpe, exact, language, mixing, near, passages, pii, quality, shards, versions
from timberline.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list[str | None]:
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgéß日", k=rng.randint(1, 7))) for _ in range(300)]
    some = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 260))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=75))
    shared = [f"{a[:150]} {passage} {a[150:]}" for a in some[:12]]
    respaced = [t.replace(" ", "\n ", 3) for t in some[:9]]
    changed = [" ".join(w if i != 40 else "other" for i, w in enumerate(t.split(" "))) for t in some[:20]]
    return [*some, *shared, *respaced, *changed, *some[:5], None, "", " \t\n", None, "one", "One  one",
            "ab " * 9000, "x" * 30000, "same same " * 70, "same same " * 90]


@pytest.fixture(scope="module")
def rows():
    return [(i * 7 % 1009, t, "en", None if i % 9 == 0 else f"s{i % 4}", len(t or "")) for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4, "doc_id").cache()


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_equal_texts(docs, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    want = {}
    for text, members in groups.items():
        keep = min(members, key=lambda r: (-len(r[1] or ""), r[0]))[0]
        want |= {r[0]: (keep, len(members), r[0] == keep, hashlib.sha256(text.encode()).hexdigest()) for r in members}
    found = exact.equal_text_groups(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want


def test_equal_texts_keeps_one_of_repeated_rows_and_all_columns(spark):
    rows = spark.createDataFrame([(1, "a b", "mine")] * 3 + [(None, "ab", "x"), (2, None, "y")],
                                 "doc_id long, text string, kept string")
    found = exact.drop_equal_texts(rows)
    assert found.columns == ["doc_id", "text", "kept"]
    assert sorted(map(tuple, found.collect())) == [(1, "a b", "mine"), (2, None, "y")]


def test_near_duplicates(docs, rows):
    def fingerprint(text):
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    prints = {r[0]: fingerprint(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in range(len(prints)):
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        if new == group:
            break
        group = new
    found = near.near_duplicates(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id) for r in found} == {i: (prints[i], group[i]) for i in prints}
    assert near.drop_near_duplicates(docs).count() == len(set(group.values()))


def test_long_runs_are_probed_like_short_ones(monkeypatch):
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 12, 400).astype("u8"))
    runs = np.array([0, len(values)])

    def pairs():
        return {tuple(sorted(p)) for a, b in near.close_pairs(values, runs, 2) for p in zip(a.tolist(), b.tolist())}

    short = pairs()
    monkeypatch.setattr(near, "PAIRWISE", 10)
    assert pairs() == short


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(1, 41)}, 95: 90, 100: 90}


@pytest.mark.parametrize("limit", [4096, 2])
def test_repeated_passages(docs, rows, monkeypatch, limit):
    monkeypatch.setattr(passages, "GROUP_LIMIT", limit)
    words = {r[0]: WORDS.findall(r[1] or "") for r in rows}
    first, want = {}, {}
    for doc_id in sorted(words):
        gone = set()
        for i in range(len(words[doc_id]) - 49):
            if first.setdefault(tuple(words[doc_id][i:i + 50]), doc_id) < doc_id:
                gone.update(range(i, i + 50))
        want[doc_id] = (len(words[doc_id]), len(gone), " ".join(w for i, w in enumerate(words[doc_id]) if i not in gone))
    assert any(n for _, n, _ in want.values())
    found = passages.remove_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == want


def test_groups_are_bounded_by_stretches(spark, monkeypatch):
    limit, search, rng = 30, passages.search_groups, random.Random(3)

    def watched(batches, window):
        batches = list(batches)
        assert max(Counter(p for batch in batches for p in batch["prefix"]).values(), default=0) <= limit
        yield from search(iter(batches), window)

    def fresh(n):
        return [f"{rng.getrandbits(60):x}" for _ in range(n)]

    # Of many phrases, the one with the least hash marks every window it stands in.
    phrase = min((fresh(12) for _ in range(3000)),
                 key=lambda words: passages.prefixes([w.encode() for w in words], 12)[0].view("u8")[0])
    texts = [[w for _ in range(40) for w in (*fresh(40), *phrase, *fresh(40))] for _ in range(3)]
    texts[1] += texts[0][:92]
    monkeypatch.setattr(passages, "GROUP_LIMIT", limit)
    monkeypatch.setattr(passages, "search_groups", watched)
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in passages.remove_repeats(docs).collect()} == {0: 0, 1: 92, 2: 0}


def test_byte_pairs_equal_tiktoken(spark, docs, rows):
    ranks = bpe.read_vocabulary()
    vocabulary = bpe.Vocabulary(ranks)
    oracle = tiktoken.Encoding("own", pat_str=bpe.SPLIT, mergeable_ranks=vocabulary.rank, special_tokens={})
    rng = random.Random(5)
    odd = ["".join(rng.choices(" \n\tabcs'tdll12²Ⅷé日😀.!-\x1c\xa0", k=rng.randint(0, 50))) for _ in range(1500)]
    odd += [r[1] for r in rows] + ["<|endoftext|>", "  a's  's ''ll ", "a" * 999]
    for text, ids in zip(odd, vocabulary.encode(odd)):
        assert np.frombuffer(ids, "<u4").tolist() == oracle.encode_ordinary(text or "")
        assert vocabulary.decode(ids) == (text or "").encode()
    coded = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).select("text", "decoded").collect()
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in coded)


def test_mix_reaches_its_targets(docs):
    found = mixing.sample_copies(docs).collect()
    assert found and sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.sample_copies(docs).collect()), key=str)
    by = defaultdict(list)
    for r in found:
        assert r.copies <= 2
        by[r.source].append(r)
    total = sum(r.size for r in found)
    assert sum(v[0].target for v in by.values()) == pytest.approx(1.5 * total)
    for members in by.values():
        assert sum(r.size for r in members) == members[0].source_size
        assert members[0].target <= 2 * members[0].source_size
        assert abs(sum(r.size * r.copies for r in members) - members[0].target) <= max(r.size for r in members)
    mixed = Counter(r.doc_id for r in mixing.mix_sources(docs).collect())
    assert mixed == Counter({r.doc_id: r.copies for r in found if r.copies})


def test_shards_are_even_runs_of_the_curve(docs):
    cells = np.array([(i, j, k) for i in range(8) for j in range(8) for k in range(8)])
    order = np.argsort(shards.hilbert_index(cells, 3))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()
    found = shards.hilbert_shards(docs, {"source": shards.name_cell(docs, "source"), "length": shards.length_cell("n_chars")}, 7)
    slots = defaultdict(list)
    for r in found.collect():
        slots[r.shard].append(r.slot)
    assert sorted(map(len, slots.values()))[-1] - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    made = [(i, " ".join(("junk!!" if i % 4 == 0 else "").upper() + "".join(rng.choices("abcdef", k=5)) for _ in range(80)))
            for i in range(400)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)] + [(5, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.of_text("text").alias("score")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.3) == (i % 4 != 0) for i in range(300, 400))
    assert quality.keep_good(docs, labels.filter("quality = 7")).count() == len(made)


def test_isotonic_pools_falling_neighbours():
    assert quality.isotonic(np.array([0, 3, 1, 4]), np.array([4, 4, 4, 4])).tolist() == [0, 0.5, 0.5, 1]


def test_language_follows_text_markup_and_host(spark):
    examples = spark.createDataFrame([("the cat and the dog " * 9, "en"), ("der hund und die katze " * 9, "de"), ("x", None)],
                                     "text string, lang string")
    page = '<html lang="{}"><script>var the="the"</script><p>{}</p></html>'
    pages = [(i, f"http://a.example.de/{i}", page.format("de", "der hund und die katze")) for i in range(8)]
    pages += [(20 + i, f"http://b.example.com/{i}", page.format("en", "the dog and the cat")) for i in range(8)]
    pages += [(50, "http://a.example.de/x", ""), (51, None, page.format("de", "the dog and the cat " * 5)), (52, None, None)]
    found = {r.page_id: r for r in language.identify_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), examples).collect()}
    assert {found[i].language for i in range(8)} | {found[50].language} == {"de"}
    assert {found[20 + i].language for i in range(8)} | {found[51].language} == {"en"}
    assert found[52].language in ("de", "en") and found[51].declared == "de" and found[52].declared is None


def test_versions_show_their_differences(spark):
    old = "\n".join(f"line {i}" for i in range(300)) + "\nagain\nagain"
    rows = [(3, old, old.replace("line 7\n", "changed\n")), (2, old, None), (1, None, ""), (0, old, old)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, other string")
    found = {r.doc_id: r.found for r in docs.select("doc_id", versions.compare_versions("text", {"other": "other"}).alias("found")).collect()}
    assert (len(found[3].other_removed), len(found[3].other_added)) == (1, 1)
    assert found[3].other_likeness == pytest.approx(1 - 2 / 604)
    assert (found[2].other_likeness, found[1].other_likeness, found[0].other_likeness) == (0, 1, 1)
    assert found[0].fingerprint == found[2].fingerprint == found[0].other_fingerprint != found[3].other_fingerprint
    following = {r.doc_id: r.next for r in versions.with_next(docs, "doc_id", "text", "next").collect()}
    assert following == {3: old, 2: None, 1: old, 0: old}


def test_stored_fingerprints_can_be_subtracted(spark):
    old = "\n".join(f"line {i}" for i in range(300))
    rows = [(0, old, old), (1, old, old.replace("line 7\n", "changed\n")), (2, old, None), (3, None, ""), (4, "x" * 300_000, "x" * 299_999)]
    docs = spark.createDataFrame(rows, "id long, a string, b string")
    for cells, shown in ((versions.FIRST_CELLS, [0, 1, 3, 4]), (400, [0, 1, 2, 3, 4])):
        prints = docs.select("id", versions.fingerprint("a", cells).alias("a"), versions.fingerprint("b", cells).alias("b"))
        found = {r.id: r.d for r in prints.select("id", versions.compare_fingerprints("a", "b").alias("d")).collect()}
        assert [i for i, d in found.items() if d.likeness is not None] == shown
        assert (found[0].likeness, found[3].likeness, len(found[1].removed), len(found[1].added)) == (1, 1, 1, 1)
        direct = docs.select("id", versions.compare_versions("a", {"b": "b"}).alias("d")).collect()
        assert all(r.d.b_likeness == found[r.id].likeness for r in direct if r.id in shown)
    assert len(found[2].removed) == 300


def test_edited_versions(spark, tmp_path):
    texts = texts_of_all_lengths()
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, edited string").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in versions.edited_versions(spark, str(tmp_path)).collect()}
    falling = [(i, t or "") for i, t, _ in sorted(rows, reverse=True)]
    for (i, text), (_, following) in zip(falling, falling[1:] + falling[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (found[i].fingerprint == found[i].edited_fingerprint) == (text == edited) == (found[i].near_edited == 1)
        assert found[i].near_edited > 0 or len(text) < 16


def texts_of_all_lengths():
    rng = random.Random(2)
    return ["".join(rng.choices("abc é\n", [9, 9, 9, 9, 9, 1], k=n)) for n in [*range(1, 40), 64, 100, 130, 5000, 100_000]] + [None, "", "a"]


# Invented addresses and numbers; the card numbers are public test numbers.
PERSONAL = ["mail bo.x@a-b.example.com now", "a@b.c.d@e.f x_1@q.w.", "1.2.3.4.5.6.7.8 and 256.1.1.1", "4111 1111 1111 1111",
            "4111 1111 1111 1112", "é😀 +1 (555) 555-0100, +12", "1" * 20000, "1." * 9000, "a@" * 4000, None, "",
            "call 555 555-0100", "on 555 555-0100", "GB82WEST12345698765432", "GB82WEST12345698765433"]


def test_personal_data(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.all_spans] for r in pii.find_personal_data(docs).collect()}
    assert [found[i] for i in range(6)] == [
        ["email:5:25"], ["email:0:7", "email:12:19"], ["ip:0:7", "ip:8:15"], ["card:0:19"], [], ["phone:3:20"]]
    assert not any(found[i] for i in (6, 8, 9, 10, 12, 14))
    assert (found[11], found[13]) == (["local_phone:5:17"], ["iban:0:22"])


def test_one_context_word_serves_a_list_of_numbers(spark):
    # The numbers are made up for this test.
    numbers = [f"555 555-01{i:02}" for i in range(9)]
    texts = ["call " + " or ".join(numbers[:2]), "Phone list:\n" + "\n".join(f"Person {n[-2:]}: {n}" for n in numbers),
             " or ".join(numbers), f"call {numbers[0]} {'and so on ' * 5}{numbers[1]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [s.text for s in r.all_spans] for r in pii.find_personal_data(docs).collect()}
    assert found == {0: numbers[:2], 1: numbers, 2: [], 3: numbers[:1]}


def test_empty_tables(spark):
    docs, ranks = empty(spark), bpe.read_vocabulary()
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (exact.drop_equal_texts(docs), near.drop_near_duplicates(docs), passages.remove_repeats(docs),
                  bpe.encode_texts(docs, ranks), mixing.mix_sources(docs), quality.keep_good(docs, labels),
                  shards.hilbert_shards(docs, {"source": shards.name_cell(docs, "source"), "length": shards.length_cell("n_chars")}),
                  language.identify_languages(pages, docs), versions.with_next(docs, "doc_id", "text", "next"),
                  pii.find_personal_data(docs)):
        assert found.count() == 0


def test_pipeline_keeps_clean_documents(spark, sf_dir):
    import corpus_pipeline
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    found = corpus_pipeline.run(spark, sf_dir)
    assert found.count() > 0 and found.filter("not round_trip").count() == 0
