"""Similar sets, token alignment and the filter audit against plain versions of what they compute. All texts are made up."""

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from wordrank.llm import filter_audit, similar_sets, token_alignment
from wordrank.llm.shingles import bitmap

FILES = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not FILES, reason="TOKENIZER_DIR names no folder of tokenizer files")
WORDS = [f"{a}{b}{c}" for a in "bdkl" for b in "aeio" for c in ("n", "rt", "sk", "mu")]
SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return [pick.choice(WORDS) for _ in range(count)]


def edited(words: list[str], edits: int, seed: int) -> str:
    pick, words = random.Random(seed), list(words)
    for at in pick.sample(range(len(words)), edits):
        words[at] = pick.choice(WORDS + ["Neu", "alt"])
    return " ".join(words)


def rows_of(texts: list) -> list[tuple]:
    return [(3 * k + 5, t, "x", k) for k, t in enumerate(texts)]


def components_by_pairs(rows: list[tuple], percent: int) -> dict:
    sets = {}
    for doc_id, text, *_ in rows:
        words = SPACE.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    root = {d: d for d in sets}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {d: (len(s), top(d)) for d, s in sets.items()}


def test_shingles_of_every_text_are_counted(spark):
    texts = [" ".join(prose(k, 20)) for k in range(40)]
    usual = similar_sets.usual_shingles(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert usual.sum() == sum(len(similar_sets.shingle_set(t)) for t in texts)


def test_components_match_all_pairs(spark):
    base, long = prose(1, 150), prose(2, 2000)
    texts = [edited(base, k % 7, k) for k in range(150)] + [edited(long, k, k) for k in range(0, 120, 8)]
    # Each differs from the one before, so the ends are only linked over the others.
    texts += [" ".join(prose(3, 200)[k : k + 120]) for k in range(0, 60, 3)] + ["a b", "A  b\n", "a", "", None, "\x0b ", "a b c", "c a b"]
    rows = rows_of(texts) + [(2, texts[0], "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, size int")
    for percent in (90, 75):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_sets.similar_components(docs, percent).collect()}
        assert got == components_by_pairs(rows, percent)
    assert similar_sets.similar_components(docs.where("false")).count() == 0
    odd = spark.createDataFrame([(None, texts[0]), (4, texts[0]), (4, texts[0]), (None, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in similar_sets.similar_components(odd).where("n_shingles > 0").collect())
    assert got == [(0, 4), (4, 4), (4, 4)]


@needs_tokenizers
def test_alignment_matches_byte_ranges_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "PARTS", 50)
    texts = [edited(prose(k, 40), 3, k) for k in range(12)] + ["", None, " ", "a ", "a  b", " \n x\t y ", "<|endoftext|> <s>", "é漢字\U0001f600 ab", "a▁b"]
    texts += [texts[0]] * 5 + ["line\n\n  next   \nend", "x" * 5000, "don't  'll", "\x00 a  b　c"]
    a_file, b_file = os.path.join(FILES, "byte_bpe_50k.json"), os.path.join(FILES, "piece_bpe_32k.model")
    a_tokens, b_tokens = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a_tokens.encode_special_tokens = True

    def size_b(k):
        piece = b_tokens.id_to_piece(k)
        return 1 if b_tokens.is_byte(k) else len(piece.replace("▁", " ").encode())

    found, held = {}, Counter()
    for doc_id, text, *_ in (rows := rows_of(texts)):
        # The made-up text with the piece mark loses it in decoding.
        if not text or "▁" in text:
            found[doc_id] = ([], [], [], "")
            continue
        coded = a_tokens.encode(" " + text, add_special_tokens=False)
        a, b = coded.ids, b_tokens.encode(text)
        owner_a, owner_b = [], [k for k, i in enumerate(b) for _ in range(size_b(i))]
        for k, i in enumerate(a):
            owner_a += [k] * len(a_tokens.id_to_token(i))
        assert len(owner_a) == len(owner_b) == len(text.encode()) + 1
        links = sorted(set(zip(owner_a, owner_b)))
        ends = [p for p in range(1, len(owner_a) + 1) if p == len(owner_a) or owner_a[p] != owner_a[p - 1] and owner_b[p] != owner_b[p - 1]]
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(ids[k]) for k in sorted(set(own[start:end]))) for ids, own in ((a, owner_a), (b, owner_b))))
            start = end
        found[doc_id] = (a, b, [(a[i], b[j]) for i, j in links], ";".join(groups))
        held.update(set(found[doc_id][2]))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string, pairs int").repartition(3)
    got = {r["doc_id"]: r for r in token_alignment.align_tokens(docs, a_file, b_file).collect()}
    for doc_id, (a, b, links, groups) in found.items():
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        n_best = sum(held[p] == best[p[0]] for p in links)
        expected = (len(a), len(b), groups.count("|"), len(links), n_best, sum(held[p] for p in links), digest)
        assert tuple(got[doc_id])[1:] == expected, texts[(doc_id - 5) // 3]
    assert token_alignment.align_tokens(docs.where("false"), a_file, b_file).count() == 0


def test_audit_matches_filters_applied_in_every_order(spark):
    texts = [" ".join(prose(k, 150 + 20 * (k % 6))) + " " + "AB cd" * (k % 4) + "#" * (k % 5 == 0) for k in range(30)]
    texts += [" ".join(w + str(n) for n, w in enumerate(prose(k, 230))) for k in range(10)] * 2 + ["", None, "", "\x0b\x0c"]
    rows = [(97 * k % 101, t, (None, "s", "", "t")[k % 4], 1) for k, t in enumerate(texts)]
    labels = [(d, d % 2, int(d % 3 == 0)) for d, *_ in rows if d % 5] + [(500, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n int")
    first = {}
    for d, t, *_ in sorted(rows):
        first.setdefault(t or "", d)
    fails = {}
    for d, t, *_ in rows:
        t = t or ""
        words = SPACE.findall(t)
        capitals = len(re.findall("[A-Z]", t))
        tests = (len(words) < 200, 2 * len(set(words)) < len(words), 50 * capitals > len(t), re.search("[#$%&*|]", t), first[t] != d)
        fails[d] = {name for name, failed in zip("ABCDE", tests) if failed}
    assert {len(f) for f in fails.values()} >= {0, 1, 2, 3}
    good, toxic = {d for d, q, _ in labels if q}, {d for d, _, x in labels if x}
    expected, share = {}, Counter()
    for part in {s or "" for _, _, s, _ in rows}:
        own = {d for d, _, s, _ in rows if (s or "") == part}
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, name in enumerate(order, 1):
                failing = {d for d in own if name in fails[d]}
                gone, before = failing & left, own - left
                left -= gone
                only = sum(fails[d] == {name} for d in own)
                expected[part, order, step] = (len(left), len(gone), len(failing & before), only, len(gone & good), len(gone & toxic))
                share[part, name] += len(gone)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    assert got == {k: (*v, share[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert filter_audit.audit_filters(docs.where("false"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).count() == 0


def test_a_full_bitmap_reaches_the_driver_in_little_memory(spark):
    numbers = spark.range(1 << 18).select((F.col("id") * 64).alias("n"))
    tracemalloc.start()
    try:
        found = bitmap(numbers, "n", 24)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (found == 1).all()
    assert peak < 8 * found.nbytes
