"""Phrases, source divergence and toxicity against plain Python versions, with odd rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from wayfarer.llm.divergence import source_divergence
from wayfarer.llm.lexicon import Lexicon
from wayfarer.llm.phrases import collocations
from wayfarer.llm.toxicity import cover_toxic_texts, find_mentions, learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n long, first string, block int"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with frequent phrases, and null, empty, very long, repeated and unlabelled ones."""
    rng = random.Random(8)
    vocabulary = ["the", "Of", "new", "york", "City", "äh", "x9", "hot", "dog", "ÉTÉ", "a b", "in"]

    def text(n):
        out = []
        while len(out) < n:
            out += rng.choice([["new", "York", "City"], ["hot", "dog"], [rng.choice(vocabulary)], [f"r{rng.randint(0, 500)}"]])
        return "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\v", " - "]) for w in out)

    rows = [(i, text(rng.choice([1, 5, 30, 80])), rng.choice(["en", "en", "de", None]), f"s{rng.randint(0, 18)}")
            for i in range(150)]
    rows += [(200, None, "en", "s0"), (201, "", "fr", "only"), (202, text(20_000), "en", None), rows[3], rows[3],
             (203, ".,;", "", "s1"), (None, "new york", "de", "lone"), (204, "few words", "xx", "a"), (205, None, "xx", "b")]
    return spark.createDataFrame([(*r, 7, "clash", 1) for r in rows], SCHEMA).repartition(5)


def plain_phrases(rows, least, top):
    total, count = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            count[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in count.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 2 * a >= f[q]}
        rows = []
        for p in found.keys() - inside:
            score, cut = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(10, 2000), (2, 40)])
def test_phrases_match_plain_counts(docs, least, top):
    want = plain_phrases([(r.lang, r.text) for r in docs.collect()], least, top)
    assert len(want) > 20
    assert sorted(map(tuple, collocations(docs, least=least, top=top).collect())) == want


def test_phrases_of_empty_and_huge_counts(spark, docs):
    assert collocations(docs.limit(0)).count() == 0
    # a b occurs so often that its squared count passes 64 bits once it is scaled
    often = spark.createDataFrame([("zz", "a b " * 4_000_000)], "lang string, text string")
    row = {r.phrase: r for r in collocations(often).collect()}["a b a"]
    assert (row.a, row.l, row.r, row.score) == (3_999_999, 4_000_000, 3_999_999, 1_000_000 * 3_999_999 // 4_000_000)


def plain_divergence(rows, least, top):
    uses, texts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        uses[lang or "", source or ""].update(words)
        texts[lang or ""].update(set(words))
        sources[lang or ""].add(source or "")
    out = []
    for lang, own in sources.items():
        terms = [t for t, n in texts[lang].items() if n >= least]
        count = {s: {t: uses[lang, s][t] for t in terms} for s in own}
        count[None] = {t: sum(count[s][t] for s in own) for t in terms}
        p = {s: {t: 1 + 10 ** 9 * (n + 1) // (sum(c.values()) + len(terms)) for t, n in c.items()} for s, c in count.items()}
        worth = lambda s, o, t: (p[s][t] - p[o][t]) ** 2 // p[o][t]
        for s in own:
            pairs = [(-sum(worth(s, o, t) for t in terms), o.encode()) for o in own - {s}]
            best = [(-worth(s, None, t), t.encode()) for t in terms if count[s][t] and p[s][t] > p[None][t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(best)[:top])):
                out += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("least, top", [(3, 200), (1, 4)])
def test_divergence_matches_plain_sums(docs, least, top):
    want = plain_divergence([(r.lang, r.source, r.text) for r in docs.collect()], least, top)
    assert ("xx", "a", "pair", "b", 0, 1) in want or least == 1
    assert sorted(map(tuple, source_divergence(docs, least_docs=least, top_terms=top).collect())) == want


def test_divergence_of_nothing(docs):
    assert source_divergence(docs.limit(0)).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
    return row[-1]


def test_lexicon_finds_exactly_the_near_words():
    rng = random.Random(3)
    terms = {"scum": 1.0, "moron": 0.9, "disgusting": 0.8, "ünfug": 0.7, "abc": 1.0}
    words = sorted({"".join(rng.choice("scumornz") for _ in range(rng.randint(1, 6))) for _ in range(20_000)}
                   | {"disgusting", "disgustin", "dizguztin", "dizguztim", "ünfug", "unfug", "unfog", "abc", "abd", "boring", "boringly"})
    allowed = lambda t: (len(t) > 3) + (len(t) > 7)
    want = {}
    for i, w in enumerate(words):
        near = [(edits(w, t), -trust, t) for t, trust in terms.items() if edits(w, t) <= allowed(t)]
        if w.startswith("boring"):
            near.append((0, -0.5, "boring*"))
        if near and w != "moroz":
            want[i] = (min(near)[2], min(near)[0])
    assert Lexicon(terms | {"boring*": 0.5}, ["moroz"]).find(pa.array(words)) == want


def test_quoted_and_reported_terms_count_for_less():
    # made-up insults
    texts = ["You moron!", 'He wrote “moron” there', "the word moron is rude", "« moron » and moron", None, "", "a\nMORRON"]
    found = find_mentions(pa.array(texts), Lexicon({"moron": 0.9})).to_pylist()
    use = [[round(-np.log10(1 - m["weight"]), 3) for m in f["mentions"]] for f in found]
    assert use == [[1.0], [0.15], [0.5], [0.3, 1.0], [], [], [0.85]]
    assert [(m["start"], m["length"]) for m in found[3]["mentions"]] == [(2, 5), (14, 5)]  # in characters
    assert [f["n_words"] for f in found] == [2, 4, 5, 3, 0, 0, 2]


def test_cover_takes_two_words_of_a_group_of_copies():
    texts = {f"copy{i}": set(range(20)) for i in range(50)} | {"real": set(range(15, 60))}
    assert cover_toxic_texts(texts, dict.fromkeys(texts, 0.0), 3) == ["real", "copy49", "copy48"]


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghiklnoprstu") for _ in range(rng.randint(2, 7)))
    plain = [word() for _ in range(400)]

    def text(toxic, spell=lambda w: w):
        out = [rng.choice(plain) for _ in range(rng.randint(8, 60))]
        for _ in range(rng.randint(1, 3) if toxic else 0):
            out.insert(rng.randrange(len(out)), spell(rng.choice(["worthless", "disgusting", "moronic"])))
        return " ".join(out)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(900)]
    rows += [(1000 + i, text(True, lambda w: w.replace("s", "z", 1)), 1) for i in range(40)]
    odd = [(2000, None), (2001, ""), (2002, "fine " * 50_000), (2003, "fine " * 50_000 + "disgusting moronic")]
    docs = spark.createDataFrame([r[:2] for r in rows] + odd + [rows[0][:2]], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:600]] + [(700, None), (None, 1), (0, 1)], "doc_id long, toxic int")
    score = {r.doc_id: r.toxicity.score for r in score_toxicity(docs, learn_toxicity(docs, labels)).collect()}
    right = [(score[i] >= 0.5) == bool(label) for i, _, label in rows[600:]]
    assert np.mean(right) > 0.98
    assert max(score[2000], score[2001], score[2002]) < 0.5 and score[2003] > score[2002]
    none = learn_toxicity(docs, labels.limit(0))
    assert {r.toxicity.score for r in score_toxicity(docs, none).collect()} == {0.0}
    assert score_toxicity(docs.limit(0), none).count() == 0
