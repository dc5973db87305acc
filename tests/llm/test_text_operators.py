"""Text operators against plain Python versions, on small made-up rows with odd cases."""

import random
import re

import pytest
from pyspark.sql import functions as F

from wayfarer.llm.components import connected_components
from wayfarer.llm.decontamination import cut_passages, drop_contaminated, find_passages
from wayfarer.llm.html_text import extract_main_text
from wayfarer.llm.language_id import identify_language
from wayfarer.llm.mixing import curriculum, plan_mixture
from wayfarer.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from wayfarer.llm.neighbours import nearest
from wayfarer.llm.quality import learn_quality, score_quality
from wayfarer.llm.sharding import shuffle_into_shards
from wayfarer.llm.token_counts import count_tokens

SCHEMA = "doc_id long, text string, lang string, source string, size int, slice string, node long"


def words(rng, n):
    return [rng.choice("abcdefghij") + rng.choice("klmnopqrst") + str(rng.randint(0, 99)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: originals, edited and exact copies, null, empty, blank, short and long ones."""
    rng = random.Random(3)
    rows, originals = [], []
    for i in range(60):
        if i % 3 and originals:
            text = list(rng.choice(originals))
            for _ in range(rng.randint(0, 6)):
                text[rng.randrange(len(text))] = "edit" + str(rng.randint(0, 9))
        else:
            text = words(rng, rng.choice([3, 40, 90, 4000 if i == 30 else 60]))
            originals.append(text)
        rows.append((i, " ".join(text), "xx", f"s{i % 4}" if i % 5 else None))
    rows += [(60, None, "xx", "s1"), (61, "", None, None), (62, " \n\t", "xx", "s0"),
             (63, "Ünïcode … WORD", "xx", "s9"), (7, rows[7][1], "xx", "s3"), (None, "lonely", "xx", "s0")]
    return spark.createDataFrame([(*r, 5, "clash", 9) for r in rows], SCHEMA).repartition(3)


def test_near_duplicates_match_all_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    key = lambda r: tuple((x is not None, x) for x in r)
    least = lambda g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None),
                          default=None)
    want = sorted(((rows[i][0], len(sets[i]), least(group[i])) for i in range(len(rows))), key=key)
    found = near_duplicate_groups(docs, shingle=4).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect()), key=key) == want

    kept = drop_near_duplicates(docs, shingle=4)
    assert kept.columns == docs.columns
    assert kept.count() == len({group[i] for i in range(len(rows)) if sets[i]}) + 3  # 3 without words


def test_near_copies_amid_many_texts_of_one_template(spark):
    # made-up texts: any two share 78 % of their words, and 40 pairs share 80.2 %
    rows = []
    for i in range(800):
        pair = i // 2 if i < 80 else i
        own = [f"pair{pair}w{k}" for k in range(3)] + [f"text{i}w{k}" for k in range(22)]
        rows.append((i, " ".join([f"form{k}" for k in range(175)] + own)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    groups = near_duplicate_groups(table, shingle=1).select("doc_id", "component_id").collect()
    assert dict(groups) == {i: i - i % 2 if i < 80 else i for i in range(800)}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(50, 52), (51, 52), (60, 60)]
    roots = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert roots == {**{i: 0 for i in range(41)}, 50: 50, 51: 50, 52: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_passages_match_plain_scan(spark, docs):
    long = docs.where("doc_id = 0").first().text.split()
    items = [(1, " ".join(long[:12]).upper()), (1, "WORD"), (2, None), (None, "edit1"), (3, "..."), (4, "edit2, edit3")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = [(i, w[k:k + 10]) for i, w in ((i, split(t)) for i, t in items if i) if w
               for k in range(max(1, len(w) - 9))]
    for row in find_passages(docs, benchmark).collect():
        own, hit, ids = split(row.text), set(), set()
        for i, w in windows:
            for k in range(len(own) - len(w) + 1):
                if own[k:k + len(w)] == w:
                    ids.add(i)
                    hit.update(range(k, k + len(w)))
        assert (row.passages.n_words, row.passages.n_hit, row.passages["items"]) == (len(own), len(hit), sorted(ids))
    cut = find_passages(cut_passages(find_passages(docs, benchmark)), benchmark)
    assert cut.where("doc_id IN (0, 63) AND passages.n_hit > 0").count() == 0
    assert cut.where("doc_id = 63").first().text == "Ünïcode … "
    clean = drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and 0 < clean.count() < docs.count()
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_large_benchmark_is_scanned_in_parts(spark, docs, monkeypatch):
    long = docs.where("doc_id = 0").first().text.split()
    items = [(1, " ".join(long[:12])), (2, " ".join(long[8:20])), (3, " ".join(long[20:31])), (4, "edit2"),
             (5, "Ünïcode"), (5, "word")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = lambda: sorted(map(str, find_passages(docs, benchmark).collect()))
    whole = found()
    monkeypatch.setattr("wayfarer.llm.decontamination.MAX_BENCHMARK_BYTES", 60)
    assert found() == whole


def test_languages_of_held_out_text(spark):
    rng = random.Random(1)
    stems = {"aa": ["lorem", "ipsum", "dolor"], "bb": ["fjord", "skål", "bjørn"], "cc": ["привет", "мир", "да"]}
    say = lambda k: " ".join(rng.choice(stems[k]) + rng.choice(["", "a", "is"]) for _ in range(12))
    known = spark.createDataFrame([(i, say(k), k) for i, k in enumerate(list(stems) * 20)]
                                  + [(99, "?", None)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([(i, say(k), k) for i, k in enumerate(list(stems) * 9)]
                                  + [(90, None, "und"), (91, "12 - 3!", "und"), (92, "", "und")], known.schema)
    rows = identify_language(asked, known).collect()
    assert all(r.language.lang == r.lang and 0 <= r.language.score <= 1 for r in rows) and len(rows) == 30
    assert identify_language(asked, known.limit(0)).where("language.lang = 'und'").count() == 30


def test_languages_behind_a_common_notice(spark):
    # made up: every text opens with the same long notice in one of the languages
    rng = random.Random(9)
    syllables = {"aa": "the of and ing er", "bb": "der und sch ein ge", "cc": "что на ск ов ть"}
    say = lambda k, n: " ".join("".join(rng.choices(syllables[k].split(), k=2)) for _ in range(n))
    notice = say("aa", 120)
    rows = [(i, f"{notice} {say(k, 400)}", k) for i, k in enumerate(list(syllables) * 30)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows + rows[:2]] + [(900, "x" * 300_000 + " " + say("bb", 9), None, "", 2)],
                                 "doc_id long, text string, lang string, seed string, bucket int")
    found = identify_language(docs.where("doc_id >= 45"), docs.where("doc_id < 45"))
    assert found.where("lang IS NOT NULL AND language.lang != lang").count() == 0 and found.count() == 46
    assert identify_language(docs.limit(0), docs).count() == 0


def test_quality_of_held_out_text(spark):
    rng = random.Random(2)
    text = lambda good: " ".join(w if good else w + "$$" for w in words(rng, 30))
    rows = [(i, text(i % 2), i % 2) for i in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:200]] + [(5, None)], "doc_id long, quality int")
    scored = {r.doc_id: r.quality_score for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert all((scored[i] >= 0.5) == bool(good) for i, _, good in rows[200:])
    assert scored[900] == scored[901] and 0 < scored[900] < 1
    assert {r.quality_score for r in score_quality(docs, learn_quality(docs, labels.limit(0))).collect()} == {0.5}


def test_shards_hold_every_row_once(docs):
    rows = shuffle_into_shards(docs, 7, bucket_bytes=500).collect()
    assert sorted(str(r[:-1]) for r in rows) == sorted(str(tuple(r)) for r in docs.collect())
    slots = [sorted(r.place.slot for r in rows if r.place.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert shuffle_into_shards(docs.limit(0), 7).count() == 0


def test_mixture_meets_targets_over_time(spark, docs):
    rows = spark.createDataFrame([(i, "w " * (1 + i % 5), "ab"[i % 3 > 0]) for i in range(3000)],
                                 "doc_id long, text string, source string")
    plan = plan_mixture(rows, schedules=((1, 3), (4, 0)), share=1.0)
    taken = plan.select("source", "mix.*").withColumn("n", F.size("positions")).groupBy("source").agg(
        F.sum(F.expr("n * size")).alias("taken"), F.first("target").alias("target"),
        F.sum(F.expr("size(filter(positions, p -> p < 0.5)) * size")).alias("early")).orderBy("source").collect()
    assert all(abs(t.taken - t.target) <= 5 for t in taken)
    assert all(abs(t.early / t.taken - e) < 0.02 for t, e in zip(taken, (0.375, 0.75)))
    assert plan_mixture(docs).count() == docs.count()
    run = curriculum(docs)
    assert run.columns == docs.columns and run.groupBy("doc_id", "text").count().where("count > 4").count() == 0
    assert curriculum(docs.limit(0)).count() == 0


def test_neighbours_match_all_products(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    vectors += [(i, list(vectors[20][1])) for i in range(300, 330)]
    odd = [(400, None), (401, [0.0] * 6), (402, [float("nan")] * 6), (403, [1.0, None] * 3), (404, []), (405, [2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>").repartition(4)
    found = nearest(table, table.where("vec_id % 20 = 0"), k=5, query_block=7).collect()
    have = {(r.query_id, r["rank"]): (r.vec_id, round(r.score, 9)) for r in found}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    want = {}
    for q, a in vectors:
        if q % 20 == 0:
            best = sorted(((-round(dot(a, b), 9), v) for v, b in vectors if v != q))[:5]
            want |= {(q, k + 1): (v, -s) for k, (s, v) in enumerate(best)}
    assert have == want
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_articles_without_page_furniture(spark):
    page = ("<html><body><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class='cookie-notice'>"
            "We use cookies</div><article><h1>Title &amp; more</h1><p>First <b>bo</b>ld\n line.<p>Second, longer line "
            "of the article text.</p></article><div id=comments><p>Nice post!</p></div><footer>&copy; us</footer>")
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav>"), (5, "</p></b>< >")], "text long, html string")
    got = {r.text: r.article for r in extract_main_text(rows, into="article").collect()}
    assert got[1] == "Title & more First bold line. Second, longer line of the article text."
    assert got[2] == got[3] == got[4] == ""


def test_token_counts_across_blocks(spark, tmp_path):
    counts = [5, 0, 0, 300, 1, 17]
    tokens = [x for n in counts for x in [*range(n), 9999]][:-1]  # the last document is not ended
    (tmp_path / "part-0").write_bytes(b"".join(t.to_bytes(2, "little") for t in tokens))
    (tmp_path / "part-1").write_bytes(b"")
    for block in (2, 6, 64, 1 << 20):
        rows = count_tokens(spark, str(tmp_path), 9999, block_bytes=block).orderBy("document").collect()
        assert [r.n_tokens for r in rows] == counts and [r.document for r in rows] == list(range(6))
